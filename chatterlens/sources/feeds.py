"""Parsers for the text lines of the feature feeds.

Lines are parsed with anchored regular expressions and casts, all inside the JVM.
A malformed line gets ``valid = false`` and null values; :func:`learnable` tells which
lines of the feeds belong in a reject table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An unsigned-or-negative number: optional '-', digits, optional fraction and exponent.
CLUSTER_NUMBER = r"-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"
# A signed number for labelled lines: optional sign, digits, optional fraction and exponent.
SIGNED_NUMBER = r"[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"

# '[' a ',' b ']' with optional whitespace at the ends and around the numbers.
VECTOR_LINE = rf"\A\s*\[\s*({CLUSTER_NUMBER})\s*,\s*({CLUSTER_NUMBER})\s*\]\s*\z"
# '(' label ',' '[' x1 ',' x2 ... ']' ')'
BRACKETED_POINT = rf"\A\s*\(\s*({SIGNED_NUMBER})\s*,\s*\[\s*({SIGNED_NUMBER}(?:\s*,\s*{SIGNED_NUMBER})*)\s*\]\s*\)\s*\z"
# label ',' x1 ' ' x2 ...
PLAIN_POINT = rf"\A\s*({SIGNED_NUMBER})\s*,\s*({SIGNED_NUMBER}(?:\s+{SIGNED_NUMBER})*)\s*\z"


def _numbers(text: Column, separator: str) -> Column:
    return F.transform(F.split(text, separator), lambda x: x.cast("double"))


def parse_vectors(lines: DataFrame, value: str = "value") -> DataFrame:
    """``[x1,x2]`` lines -> ``features array<double>`` and ``valid``; invalid lines keep a
    null vector."""
    v = F.col(value)
    ok = v.isNotNull() & v.rlike(VECTOR_LINE)
    features = F.array(
        F.regexp_extract(v, VECTOR_LINE, 1).cast("double"), F.regexp_extract(v, VECTOR_LINE, 2).cast("double")
    )
    return lines.withColumn("features", F.when(ok, features)).withColumn("valid", ok)


def parse_labeled_points(lines: DataFrame, value: str = "value") -> DataFrame:
    """``(label,[x1,x2,...])`` or ``label,x1 x2 ...`` lines -> ``label double``,
    ``features array<double>`` and ``valid``. The label comes first."""
    v = F.col(value)
    bracketed = v.rlike(BRACKETED_POINT)
    plain = v.rlike(PLAIN_POINT)
    label = F.when(bracketed, F.regexp_extract(v, BRACKETED_POINT, 1)).when(plain, F.regexp_extract(v, PLAIN_POINT, 1))
    features = F.when(bracketed, _numbers(F.regexp_extract(v, BRACKETED_POINT, 2), r"\s*,\s*")).when(
        plain, _numbers(F.regexp_extract(v, PLAIN_POINT, 2), r"\s+")
    )
    ok = F.coalesce(bracketed | plain, F.lit(False))
    return lines.withColumn("label", label.cast("double")).withColumn("features", features).withColumn("valid", ok)


def learnable(lines: DataFrame) -> DataFrame:
    """Add ``usable`` to the lines of both feeds (``source, channel, value``): can the learner
    that its feed and channel feed read it? The clustering learner trains on vectors and
    scores labelled points of two numbers, the regression learner takes points of one."""
    parsed = parse_labeled_points(parse_vectors(lines).withColumnRenamed("valid", "_vector").drop("features"))
    cluster, size = F.col("source") == "cluster_feed", F.size("features")
    usable = F.when(cluster & (F.col("channel") == "train"), F.col("_vector")).when(
        cluster & (F.col("channel") == "score"), F.col("valid") & (size == 2)).when(
        F.col("source") == "regression_feed", F.col("valid") & (size == 1))
    return parsed.select(*lines.columns, F.coalesce(usable, F.lit(False)).alias("usable"))


# Names used for these parsers elsewhere in the documentation.
load_vectors = parse_vectors
load_labeled_points = parse_labeled_points
