"""Rows that a stream's per-batch step keeps for its next micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.sources.posts import ingest_posts
from chatterlens.streaming.runner import path_exists

SEEN_POSTS = "post_id bigint, received_at timestamp, day string, batch bigint"


class HeldRows:
    """A table handed from each micro-batch to the next.

    Batch ids follow each other and only the latest batch can be replayed, so two folders
    in turn are enough: a batch reads what the one before it kept and writes the other
    folder. A replay reads the same rows again. ``folder`` belongs to one checkpoint.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def before(self, spark: SparkSession, batch_id: int, schema) -> DataFrame:
        """What the batch before ``batch_id`` kept; no rows for the first batch."""
        if batch_id == 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{self.folder}/{(batch_id - 1) % 2}")

    def keep(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write ``rows`` for the next batch and read them back."""
        path = f"{self.folder}/{batch_id % 2}"
        rows.write.mode("overwrite").parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)


class FirstDeliveries:
    """The posts of a stream by their first delivery.

    A micro-batch often holds both deliveries of a post, or the second one lands first. Each
    call gives the posts that are new, taken by the least ``received_at`` of the batch, and
    those of which it brings an earlier delivery than any before: their ``replaces`` is the
    arrival time known so far (null for new posts).

    Ids seen are kept below ``folder`` by day of posting. A batch reads only the days that
    its own posts are from, so the cost of a batch doesn't grow with the stream's age.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, batch: DataFrame, batch_id: int) -> DataFrame:
        spark = batch.sparkSession
        first = ingest_posts(batch).withColumn("_day", F.date_format("created_at", "yyyyMMdd"))
        days = [r[0] for r in batch.select(F.date_format("created_at", "yyyyMMdd")).distinct().collect()]
        seen = spark.createDataFrame([], SEEN_POSTS)
        if path_exists(spark, self.folder):
            seen = spark.read.schema(SEEN_POSTS).parquet(self.folder).where(F.col("day").isin(days) & (F.col("batch") < batch_id))
        known = seen.groupBy(F.col("post_id").alias("_id")).agg(F.min("received_at").alias("replaces"))
        found = first.join(known, F.col("post_id") == F.col("_id"), "left").where("replaces IS NULL OR received_at < replaces")
        found.select("post_id", "received_at", F.col("_day").alias("day"), F.lit(batch_id).alias("batch")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(self.folder)
        return found.drop("_id", "_day")


def new_posts(folder: str, step: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A per-batch callback that gives ``step`` every post once (see :class:`FirstDeliveries`)."""
    first = FirstDeliveries(folder)

    def run(batch: DataFrame, batch_id: int) -> None:
        step(first(batch, batch_id).where("replaces IS NULL").drop("replaces"), batch_id)

    return run


def whole_seconds(held: HeldRows, batch: DataFrame, batch_id: int, time: str = "received_at", hold_s: int = 600) -> DataFrame:
    """All rows of the arrival seconds from the first that ``batch`` adds to, with the second in
    ``batch_start``.

    Seconds often span two micro-batches, and files may land out of order. The rows of the
    last ``hold_s`` seconds are therefore kept, and a step that replaces what it wrote for
    these seconds ends with the result that the input in order of arrival gives. Rows that
    come later than that are left out, as their second can't be made whole any more.
    """
    rows = batch.withColumn("batch_start", F.date_trunc("second", F.col(time)))
    second = F.unix_seconds("batch_start")
    before = held.before(batch.sparkSession, batch_id, rows.schema)
    newest = before.agg(F.max(second)).first()[0]
    if newest is not None:
        rows = rows.where(second >= newest - hold_s)
    first, last = rows.agg(F.min(second), F.max(second)).first()
    last = max((s for s in (newest, last) if s is not None), default=None)
    every = before.unionByName(rows)
    held.keep(every if last is None else every.where(second >= last - hold_s), batch_id)
    return every.where(second >= first) if first is not None else rows
