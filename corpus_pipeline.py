"""Clean a document corpus and pack it for language-model training, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatterlens.llm.contamination import without_contaminated
from chatterlens.llm.language import in_known_language
from chatterlens.llm.packing import packed_documents
from chatterlens.llm.simhash import without_near_duplicates
from chatterlens.llm.storage import materialize
from chatterlens.llm.substrings import without_repeats
from chatterlens.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return in_known_language(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates (SimHash, at most 4 differing bits)."""
    return without_near_duplicates(docs, words=4, radius=4)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 50 words that an earlier one holds too."""
    return without_repeats(docs, window=50).select(*docs.columns)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 1024 tokens."""
    return packed_documents(docs, 1024)


STAGES = [
    ("language", known_language),
    ("near-duplicates", one_of_each_group),
    ("repeated passages", no_repeated_passages),
    ("benchmark items", no_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the written result of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
