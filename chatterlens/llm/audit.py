"""What each of several text filters removes, in every order in which they could run."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.llm.storage import materialize
from chatterlens.llm.tries import flag_repeats
from chatterlens.sources.tables import read_table

CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = b"#$%&*|"
CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8 bytes that don't begin a character


def text_faults(text: bytes, min_words: int = 50, min_distinct: int = 65, max_capitals: int = 5) -> int:
    """Filters that a text fails, as bits: 1 too few words, 2 less than ``min_distinct`` percent
    distinct words, 4 more than ``max_capitals`` percent capital letters, 8 a mark of ``MARKS``."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    characters = len(text.translate(None, CONTINUATION))
    return ((len(words) < min_words) + 2 * (100 * len(set(words)) < min_distinct * len(words))
            + 4 * (100 * capitals > max_capitals * characters) + 8 * (len(text.translate(None, MARKS)) < len(text)))


def filter_interactions(masks: DataFrame, filters: str) -> DataFrame:
    """Effect of every step of every order of ``filters`` (one letter each) on every ``part``.

    ``masks`` counts rows per ``part`` and ``mask`` (bit i: fails the i-th filter) in ``n``,
    with those labelled good and toxic in ``good`` and ``toxic``. So the work doesn't depend
    on the number of rows that were filtered. One row per part, order and step:

    * ``kept`` after the step, ``removed`` by it, ``redundant``: fail it but were removed before;
    * ``unique_fails``: fail this filter only; ``good_lost``, ``toxic_lost``: removed by this step;
    * ``shapley``: rows this filter removes, summed over all orders.
    """
    orders = ["".join(p) for p in permutations(filters)]
    masks_of = np.arange(1 << len(filters))
    bits = np.array([[1 << filters.index(f) for f in order] for order in orders])
    earlier = np.cumsum(bits, axis=1) - bits
    fails = (masks_of & bits[..., None]) > 0
    gone = (masks_of & earlier[..., None]) > 0

    def measure(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in parts:
            for part, counts in zip(frame["part"], frame["counts"]):
                n, good, toxic = np.zeros((3, len(masks_of)), np.int64)
                for c in counts:
                    n[c["mask"]], good[c["mask"]], toxic[c["mask"]] = c["n"], c["good"], c["toxic"]
                removed = (fails & ~gone) @ n
                total = np.bincount(bits.ravel(), removed.ravel(), 1 << len(filters)).astype(np.int64)
                yield pd.DataFrame({
                    "part": part, "filter_order": np.repeat(orders, len(filters)), "step": np.tile(np.arange(1, len(filters) + 1), len(orders)),
                    "kept": ((~fails & ~gone) @ n).ravel(), "removed": removed.ravel(), "redundant": ((fails & gone) @ n).ravel(),
                    "unique_fails": n[bits].ravel(), "good_lost": ((fails & ~gone) @ good).ravel(),
                    "toxic_lost": ((fails & ~gone) @ toxic).ravel(), "shapley": total[bits].ravel()})

    grouped = masks.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("counts"))
    numbers = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return grouped.mapInPandas(measure, "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in numbers))


def document_filter_audit(spark: SparkSession, base: str) -> DataFrame:
    """Audit of five filters on ``documents``, per source: A short, B repetitive, C many capitals,
    D marks of code or markup, E text that a document with a smaller id has too.

    Labels are joined to the filters' results, not to the texts. Null texts count as empty,
    documents without a source form the part ``''``.
    """
    documents = read_table(spark, base, "documents").select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text")
    faults = materialize(flag_repeats(documents, "text", "doc_id", {"part": "string"}, text_faults), "filter-faults")
    labels = read_table(spark, base, "labels").groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    mask = F.col("note") + F.when(F.col("repeated"), 16).otherwise(0)
    counts = faults.join(labels, "id", "left").groupBy("part", mask.cast("int").alias("mask")).agg(
        F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    return filter_interactions(counts, "ABCDE")
