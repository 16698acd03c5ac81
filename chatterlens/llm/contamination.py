"""Benchmark items that occur inside documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.llm.storage import materialize
from chatterlens.sources.tables import read_table


# Scripts written without spaces between words: each of their characters counts as a word.
# The range spares most letters of other scripts the slow look-up of their script.
UNSPACED = r"[\x{E00}-\x{10FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]]"


def _hashed_words(text: str) -> Column:
    """Hashes of the words of column ``text``, lower-cased and without punctuation; null has none."""
    spaced = F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), UNSPACED, " $0 ")
    return F.transform(F.array_remove(F.split(spaced, r"[^\p{L}\p{N}]+"), ""), lambda word: F.xxhash64(word))


def _runs(found: Column, words: int) -> Column:
    """Hashes of every run of ``words`` words."""
    return F.when(F.size(found) >= words, F.transform(
        F.sequence(F.lit(0), F.size(found) - words), lambda i: F.xxhash64(*(found[i + k] for k in range(words)))
    )).otherwise(F.array().cast("array<bigint>"))


def _shingled(df: DataFrame, text: str, lengths: list[int]) -> DataFrame:
    """Add ``shingles``: hashes of every run of as many words as one of ``lengths`` says."""

    def runs(found: Column) -> Column:
        return F.concat(*(_runs(found, n) for n in lengths)) if len(lengths) > 1 else _runs(found, lengths[0])

    # the outer transform binds the words to a variable, so that they are hashed once and not per run
    return df.withColumn("shingles", F.transform(F.array(_hashed_words(text)), runs)[0])


def _item_shingles(items: DataFrame, words: int) -> DataFrame:
    """Add ``length``, the words of a shingle, and ``shingles``. An item of fewer than ``words``
    words is one shingle as a whole."""
    hashed = items.withColumn("_hashed", _hashed_words("text"))
    shingles = _runs(F.col("_hashed"), words)
    for n in range(1, words):
        shingles = F.when(F.size("_hashed") == n, _runs(F.col("_hashed"), n)).otherwise(shingles)
    return hashed.select(*items.columns, F.least(F.size("_hashed"), F.lit(words)).alias("length"), shingles.alias("shingles"))


def _sketch_length(size: Column, containment: float) -> Column:
    """Hashes to keep of an item with ``size`` shingles.

    Items are partitioned by the power of two of their size, and a partition keeps what
    its largest items need: a document that holds the share ``containment`` of an item
    lacks at most the rest, so one more hash than that must be among those it holds.
    """
    largest = F.pow(F.lit(2.0), F.floor(F.log2(size)) + 1) - 1
    return (F.floor(largest * (1 - containment) + 1e-9) + 1).cast("int")


def contaminated_documents(documents: DataFrame, items: DataFrame, words: int = 5, containment: float = 0.8,
                           broadcast_rows: int = 2_000_000, doc: str = "doc_id", item: str = "item_id") -> DataFrame:
    """Pairs of a document and a test item at least ``containment`` of whose distinct
    ``words``-word shingles the document holds: ``doc_id, item_id, shared, shingles, containment``.

    Both tables need a ``text`` and their id. Each item is searched by a MinHash sketch (its
    smallest shingle hashes) whose length depends on its size partition, so that no such
    document is missed however long it is; exact containment then decides. An item of fewer
    than ``words`` words is a single shingle, held by documents with the same run of words;
    one without any word is never reported. Scripts without spaces count by characters. The
    sketches are broadcast if there are at most ``broadcast_rows`` of them and joined by hash
    partitions otherwise.
    Rows that repeat an id are judged by all their texts together. Null ids are ids.
    """
    texts = documents.select(F.col(doc).alias("doc"), "text")
    sized = _item_shingles(items.select(F.col(item).alias("item"), "text"), words).groupBy("item").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("shingles")))).alias("wanted"), F.collect_set("length").alias("lengths"))
    sized = materialize(sized.where(F.size("wanted") > 0), "test-items")
    lengths = sorted(r[0] for r in sized.select(F.explode("lengths")).distinct().collect() if r[0]) or [words]
    sketches = materialize(sized.select("item", F.explode(
        F.slice("wanted", F.lit(1), _sketch_length(F.size("wanted"), containment))).alias("hash")), "test-sketches")
    small = sketches.count() <= broadcast_rows
    found = _shingled(texts, "text", lengths).select("doc", F.explode_outer("shingles").alias("hash"))
    candidates = found.join(F.broadcast(sketches) if small else sketches, "hash").select("doc", "item").distinct()
    candidates = materialize(candidates, "test-candidates")

    suspects = candidates.select(F.col("doc").alias("suspect")).distinct()
    held = _shingled(texts.join(suspects, F.col("doc").eqNullSafe(F.col("suspect")), "left_semi"), "text", lengths)
    held = held.select("doc", F.explode_outer(F.array_distinct("shingles")).alias("hash"))
    wanted = candidates.join(sized, candidates["item"].eqNullSafe(sized["item"])).select(
        candidates["doc"], candidates["item"], F.size("wanted").alias("n"), F.explode("wanted").alias("hash"))
    pairs = wanted.join(held.distinct(), wanted["doc"].eqNullSafe(held["doc"]) & (wanted["hash"] == held["hash"])).groupBy(
        wanted["doc"], wanted["item"], "n").agg(F.count("*").alias("shared"))
    return pairs.where(F.col("shared") >= F.lit(containment) * F.col("n") - 1e-9).select(
        F.col("doc").alias(doc), F.col("item").alias(item), "shared", F.col("n").cast("bigint").alias("shingles"),
        (F.col("shared") / F.col("n")).alias("containment"))


def without_contaminated(documents: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``documents`` without those that hold a test item; see :func:`contaminated_documents`."""
    found = contaminated_documents(documents, items, **options).select(F.col("doc_id").alias("_found")).distinct()
    return documents.join(found, F.col("doc_id").eqNullSafe(F.col("_found")), "left_anti")


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it it holds."""
    return contaminated_documents(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
