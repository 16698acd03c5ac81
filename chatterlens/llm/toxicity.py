"""Toxicity scores from a linear classifier over character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from chatterlens.llm.storage import written_sample
from chatterlens.sources.tables import read_table

BUCKETS = 1 << 18
GRAMS = (3, 4, 5, 6)
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1, 0xD3A2646D], np.uint32)


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of the lower-cased text's character n-grams (bytes of UTF-8), one array
    for each length; white space of any kind counts as a space. Long texts come in parts."""
    raw = np.frombuffer(f" {' '.join(text.lower().split())} ".encode(errors="replace"), np.uint8)
    for first in range(0, len(raw), 1 << 20):
        part = raw[first:first + (1 << 20) + max(GRAMS) - 1].astype(np.uint32)
        total = np.zeros(len(part), np.uint32)
        for n in range(1, max(GRAMS) + 1):
            if len(part) < n:
                break
            total = total[:len(part) - n + 1] + part[n - 1:] * _FACTORS[n - 1]
            if n in GRAMS:
                mixed = (total ^ (total >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
                yield mixed >> np.uint32(14)


@dataclass
class ToxicityModel:
    """Weights of the kept n-gram buckets (zero elsewhere) and the intercept."""

    weights: np.ndarray
    kept: np.ndarray
    intercept: float

    def features(self, text: str) -> np.ndarray:
        """The kept buckets that occur in ``text``, each once."""
        found = [buckets[self.kept[buckets]] for buckets in gram_buckets(text)]
        return np.unique(np.concatenate([np.zeros(0, np.uint32), *found]))

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.intercept + self.weights[self.features(text)].sum(), -30, 30))))


def _bucket_counts(rows: DataFrame) -> np.ndarray:
    """How many texts of either label hold each bucket: 2 x ``BUCKETS`` numbers, summed in
    every partition before they are shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                held[label, np.unique(np.concatenate([np.zeros(0, np.uint32), *gram_buckets(text or "")]))] += 1
        at = np.flatnonzero(held.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[0, at]), pa.array(held[1, at])], ["bucket", "clean", "toxic"])

    sums = rows.mapInArrow(count, "bucket bigint, clean bigint, toxic bigint").groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas()
    out = np.zeros((2, BUCKETS))
    out[:, sums["bucket"]] = sums[["clean", "toxic"]].to_numpy().T
    return out


def fit_toxicity(labelled: DataFrame, max_rows: int = 24_000, features: int = 8192, steps: int = 300,
                 ridge: float = 1.0) -> ToxicityModel:
    """Fit on ``text, label`` (0 or 1; others are left out).

    An n-gram's feature is its naive Bayes log-count ratio between the labels if the text
    holds it, else 0, and a logistic regression weighs these features. A random sample of about
    ``max_rows`` rows is used, and the ``features`` n-grams whose ratio
    stands out most against its standard error. Without rows of both labels every text
    gets the labels' mean (0.5 if there are none).
    """
    rows = labelled.where("label in (0, 1)").select("text", F.col("label").cast("int").alias("label"))
    rows = written_sample(rows, max_rows, "toxicity-sample")
    totals = {r[0]: r[1] for r in rows.groupBy("label").count().collect()}
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    model = ToxicityModel(np.zeros(BUCKETS), np.zeros(BUCKETS, bool), 0.0)
    if not clean or not toxic:
        model.intercept = 30.0 * ((toxic > 0) - (clean > 0))
        return model
    held = _bucket_counts(rows)
    ratio = np.log((held[1] + 1) / (toxic + 2)) - np.log((held[0] + 1) / (clean + 2))
    clear = np.abs(ratio) / np.sqrt(1 / (held[1] + 1) + 1 / (held[0] + 1))
    model.kept[np.argsort(-clear)[:features]] = True
    model.kept &= clear > 3

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.features(t or "").astype(np.int32) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.list_(pa.int32()))], ["label", "buckets"])

    sample = rows.mapInArrow(encode, "label int, buckets array<int>").toArrow()  # max_rows rows of kept n-grams
    y = sample.column("label").to_numpy().astype(float)
    lists = sample.column("buckets").combine_chunks()
    row = np.repeat(np.arange(len(y)), lists.value_lengths().to_numpy(zero_copy_only=False))
    place = np.cumsum(model.kept) - 1
    column = place[lists.flatten().to_numpy()]
    scale = ratio[model.kept]
    weights, momentum, intercept = np.zeros(len(scale)), np.zeros(len(scale)), float(np.log(toxic / clean))
    curvature = np.bincount(column, scale[column] ** 2, len(scale)) / 4
    spread = np.bincount(row, minlength=len(y)).max() if len(row) else 1
    size = 1 / (ridge + curvature.max() * 1.0 + curvature.mean() * np.sqrt(spread))
    shift = 0.0
    for step in range(steps):
        ahead = weights + step / (step + 3) * momentum
        off = 1 / (1 + np.exp(-np.clip(intercept + np.bincount(row, (ahead * scale)[column], len(y)), -30, 30))) - y
        slope = np.bincount(column, off[row], len(scale)) * scale + ridge * ahead
        momentum = ahead - size * slope - weights
        weights = weights + momentum
        shift = off.sum() / max(1.0, (np.abs(off) * (1 - np.abs(off))).sum())
        intercept -= float(np.clip(shift, -0.5, 0.5))
    model.weights[model.kept] = weights * scale
    model.intercept = intercept
    return model


def with_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``df`` without its text but with ``score``: 0 to 1, higher where the label is likelier 1.
    Null and empty texts get the score of a text without any telling n-gram."""
    others = [c for c in df.columns if c not in (text, "score")]
    shared = df.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(t.as_py() or "") for t in batch.column(text)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(scores, pa.float64())], [*others, "score"])

    return df.select(*others, text).mapInArrow(score, df.select(*others).schema.add("score", DoubleType()))


def document_toxicity(spark: SparkSession, base: str, threshold: float = 0.3, max_rows: int = 24_000) -> DataFrame:
    """Toxicity of every document. Documents with crc32(doc_id) mod 4 = 2 are held out: their
    labels are never read, so they measure the classifier.

    The classifier learns from about ``max_rows`` labels. They are drawn before any text is
    read and go to where the documents are, so no text is shuffled but those of the sample.
    """
    documents = read_table(spark, base, "documents").select("doc_id", "text")
    labels = read_table(spark, base, "labels").select("doc_id", F.col("toxic").alias("label"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    drawn = written_sample(labels.where(~held_out & F.col("label").isin(0, 1)), max_rows, "toxicity-labels", 1)
    model = fit_toxicity(documents.join(F.broadcast(drawn), "doc_id").select("text", "label"), max_rows)
    scored = with_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
