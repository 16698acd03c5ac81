"""Exact token counts of a corpus for every context limit."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatterlens.llm.storage import materialize
from chatterlens.llm.tokens import encoder, vocabulary
from chatterlens.sources.tables import read_table


def encoded_lengths(df: DataFrame, text: str = "text", ranks: bytes | None = None) -> DataFrame:
    """``tokens``: the number of token ids of each text; null and empty texts have 0."""
    words = df.sparkSession.sparkContext.broadcast(ranks or vocabulary())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(words.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(
                [len(encode(t.as_py() or "")) // 4 for t in batch.column(0)], pa.int64())], ["tokens"])

    return df.select(text).mapInArrow(count, "tokens bigint")


def context_limits(lengths: DataFrame, block: int = 1024) -> DataFrame:
    """One row per length that occurs, read as a context limit of ``tokens``:

    ``documents`` of just that length, ``documents_within`` it and the ``share_within``
    (so the p-quantile is the first row whose share reaches p), ``tokens_within`` (sum over
    those documents) and ``tokens_truncated`` (sum over all documents cut to the limit).

    The lengths are counted first; sums over longer and shorter documents then run over
    that histogram, in blocks of lengths. An empty table gives no rows.
    """
    counts = lengths.groupBy("tokens").agg(F.count("*").alias("documents")).withColumn("block", F.floor(F.col("tokens") / block))
    counts = materialize(counts, "length-histogram")  # read twice below, while texts are encoded once
    totals = counts.groupBy("block").agg(F.sum("documents").alias("n"), F.sum(F.col("documents") * F.col("tokens")).alias("t"))
    before, after = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1), Window.orderBy("block").rowsBetween(1, Window.unboundedFollowing)
    offsets = totals.select("block", *(F.coalesce(F.sum(c).over(w), F.lit(0)).alias(name) for c, w, name in (
        ("n", before, "n_below"), ("t", before, "t_below"), ("n", after, "n_above"))))
    inside = Window.partitionBy("block").orderBy("tokens")
    up, down = inside.rowsBetween(Window.unboundedPreceding, 0), inside.rowsBetween(1, Window.unboundedFollowing)
    rows = counts.join(offsets, "block").select(
        "tokens", "documents",
        (F.col("n_below") + F.sum("documents").over(up)).alias("documents_within"),
        (F.col("t_below") + F.sum(F.col("documents") * F.col("tokens")).over(up)).alias("tokens_within"),
        (F.col("n_above") + F.coalesce(F.sum("documents").over(down), F.lit(0))).alias("above"))
    return rows.select(
        "tokens", "documents", "documents_within", (F.col("documents_within") / (F.col("documents_within") + F.col("above"))).alias("share_within"),
        "tokens_within", (F.col("tokens_within") + F.col("above") * F.col("tokens")).alias("tokens_truncated"))


def document_token_counts(spark: SparkSession, base: str, ranks: bytes | None = None) -> DataFrame:
    """Token totals, quantiles and truncated totals of all documents for every context limit."""
    return context_limits(encoded_lengths(read_table(spark, base, "documents"), ranks=ranks))
