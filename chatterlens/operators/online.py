"""Online learners over batches of a feature feed: streaming k-means and
one-feature least-squares regression.

Each batch depends on the model left by the one before, so batches are applied in
time order. The data work of a batch is distributed; only model-sized results
(k centres, a handful of sums per batch) reach the driver.

* Regression needs just five sums per batch (n, sum x, sum x^2, sum y, sum xy):
  one grouped aggregation computes them for every batch at once, and the
  gradient steps then run on those sums.
* K-means must assign each point with the centres its batch finds. These are first
  guessed for many batches at once, one Spark job sums all those batches under their
  guesses, and the steps taken on the sums correct the guesses, until none changes.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.session import scratch_path


# ---------------------------------------------------------------- k-means ---

KMEANS_VERSIONS = "batch_start timestamp, cluster int, center array<double>, weight double"

@dataclass
class KMeansModel:
    centers: np.ndarray          # k x d
    weights: np.ndarray          # k


def apply_cluster_sums(model: KMeansModel, counts: np.ndarray, sums: np.ndarray, decay: float = 1.0) -> None:
    """Apply one batch in place, given its point counts and coordinate sums per cluster:
    decay the weights, move each centre to the weighted mean of itself and its new points,
    and split the heaviest cluster when the lightest is dying."""
    c, w = model.centers, model.weights
    w *= decay
    for j in range(len(c)):
        m = counts[j]
        if m:
            c[j] = (c[j] * w[j] + sums[j]) / (w[j] + m)
            w[j] = w[j] + m
    _split_dying(c, w)


def _split_dying(c: np.ndarray, w: np.ndarray) -> None:
    largest, smallest = int(np.argmax(w)), int(np.argmin(w))
    if w[smallest] < 1e-8 * w[largest]:
        mean = (w[largest] + w[smallest]) / 2.0
        w[largest] = mean
        w[smallest] = mean
        x = c[largest].copy()
        p = 1e-14 * np.maximum(np.abs(x), 1.0)
        c[largest] = x + p
        c[smallest] = x - p


def nearest_center(features: Column, centers: Column) -> Column:
    """Index (0-based) of the centre nearest to ``features`` in squared Euclidean
    distance; the lowest index wins an exact tie."""
    dist = F.transform(
        centers,
        lambda c: F.aggregate(F.zip_with(c, features, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x),
    )
    return (F.array_position(dist, F.array_min(dist)) - 1).cast("int")


def initial_centers(points: DataFrame, k: int, order: str = "line_id") -> np.ndarray:
    """The first ``k`` points by ``order`` as starting centres (bounded top-k)."""
    rows = points.orderBy(order).limit(k).select("features").collect()
    if len(rows) < k:
        raise ValueError(f"need {k} points to start, found {len(rows)}")
    return np.array([r["features"] for r in rows], dtype=float)


def kmeans_versions(spark: SparkSession, points: DataFrame, k: int = 5, decay: float = 1.0,
                    init: np.ndarray | None = None, ahead: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Fit k-means batch by batch over ``points(batch_start, line_id, features)``.

    Returns the model versions ``(batch_start, cluster, center, weight)`` - one row per
    batch and cluster after that batch - and the initial centres.
    """
    if init is None:
        init = initial_centers(points, k)
    model = KMeansModel(centers=init.copy(), weights=np.zeros(len(init)))
    staged, path = scratch_path(spark, "kmeans_points"), scratch_path(spark, "kmeans_versions")
    # sorted by batch, so that a read of some batches skips the rest by file statistics
    points.select(F.unix_micros("batch_start").alias("batch"), "line_id", "features").repartitionByRange(
        "batch").sortWithinPartitions("batch").write.parquet(staged)
    for versions in apply_kmeans_batches(model, spark.read.parquet(staged), decay, ahead):
        kmeans_version_table(spark, versions).write.mode("append").parquet(path)
    return spark.read.schema(KMEANS_VERSIONS).parquet(path), init


def kmeans_version_table(spark: SparkSession, versions: list[tuple]) -> DataFrame:
    """Version rows (their batch in epoch microseconds) as a table with ``batch_start``."""
    rows = spark.createDataFrame(versions, "batch bigint, cluster int, center array<double>, weight double")
    return rows.select(F.timestamp_micros("batch").alias("batch_start"), "cluster", "center", "weight")


def apply_kmeans_batches(model: KMeansModel, points: DataFrame, decay: float = 1.0, ahead: int = 4096) -> Iterator[list[tuple]]:
    """Apply the batches of ``points(batch, line_id, features)`` to ``model`` in order of
    ``batch`` (epoch microseconds) and yield the version rows ``batch, cluster, center,
    weight``, those of up to ``ahead`` batches at a time.

    Points stay in Spark. The driver holds the centres and sums of ``ahead`` batches.
    """
    while True:
        batches = [r[0] for r in points.select("batch").distinct().orderBy("batch").limit(ahead).collect()]
        if not batches:
            return
        yield _settled(model, points.where(F.col("batch") <= batches[-1]), batches, decay)
        points = points.where(F.col("batch") > batches[-1])


def _settled(model: KMeansModel, points: DataFrame, batches: list[int], decay: float) -> list[tuple]:
    """Version rows of ``batches``, applied to ``model`` in place.

    A batch is final once it was summed under just the centres that the final batches
    before it leave. The first open batch always is, so each pass settles one at least,
    and all that follow up to the first wrong guess.
    """
    guesses = {b: model.centers.copy() for b in batches}
    sums: dict[int, tuple] = {}
    versions = []
    while guesses:
        for batch, new in _cluster_sums(points.where(F.col("batch") >= min(guesses)), guesses).items():
            if batch not in sums or sums[batch][0] != new[0]:  # same points: keep the sums to the last bit
                sums[batch] = new
        trial, final = KMeansModel(model.centers.copy(), model.weights.copy()), True
        for batch in list(guesses):
            final = final and np.array_equal(guesses[batch], trial.centers)
            guesses[batch] = trial.centers.copy()
            apply_cluster_sums(trial, *sums[batch][1:], decay)
            if final:
                del guesses[batch]
                model.centers, model.weights = trial.centers.copy(), trial.weights.copy()
                versions += [(batch, j, c.tolist(), float(w)) for j, (c, w) in enumerate(zip(model.centers, model.weights))]
    return versions


def _cluster_sums(points: DataFrame, centers: dict[int, np.ndarray]) -> dict[int, tuple]:
    """Per batch, with its points assigned to its own ``centers``: a mark that tells which
    points each cluster got, their counts and their coordinate sums."""
    k, d = next(iter(centers.values())).shape
    table = json.dumps([{"_batch": b, "_centers": c.tolist()} for b, c in centers.items()])
    models = points.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(table), "array<struct<_batch:bigint,_centers:array<array<double>>>>")))
    assigned = points.join(F.broadcast(models), F.col("batch") == F.col("_batch")).withColumn(
        "cluster", nearest_center(F.col("features"), F.col("_centers")))
    rows = assigned.groupBy("batch", "cluster").agg(
        F.count("*").alias("m"), F.bit_xor(F.xxhash64("line_id", "features")).alias("mark"),
        F.array(*[F.sum(F.col("features")[i]) for i in range(d)]).alias("s")).collect()
    found = {b: ({}, np.zeros(k), np.zeros((k, d))) for b in centers}
    for r in rows:
        marks, counts, sums = found[r["batch"]]
        marks[r["cluster"]] = (r["m"], r["mark"])
        counts[r["cluster"]], sums[r["cluster"]] = r["m"], r["s"]
    return found


def kmeans_scores(points: DataFrame, versions: DataFrame, init: np.ndarray, time: str = "score_second") -> DataFrame:
    """Assign each ``points`` row with the centres of the latest model version at or
    before its ``time`` (the initial centres before any). Adds ``cluster`` and
    ``model_batch``."""
    from chatterlens.operators.asof import asof_join

    models = versions.groupBy("batch_start").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("cluster", "center"))), lambda x: x["center"]).alias("centers")
    ).withColumnRenamed("batch_start", "model_batch")
    joined = asof_join(points, models, time, "model_batch")
    start = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in init])
    centers = F.coalesce(F.col("centers"), start)
    return joined.withColumn("cluster", nearest_center(F.col("features"), centers)).drop("centers")


# ------------------------------------------------------------- regression ---

def regression_batch_sums(points: DataFrame) -> DataFrame:
    """Per batch: n, sum x, sum x^2, sum y and sum xy of one-feature points."""
    x, y = F.col("features")[0], F.col("label")
    return points.groupBy("batch_start").agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(x * x).alias("sxx"),
        F.sum(y).alias("sy"), F.sum(x * y).alias("sxy"),
    )


def regression_step(theta: np.ndarray, n: float, sx: float, sxx: float, sy: float, sxy: float,
                    step: float = 0.1, iterations: int = 50, tol: float = 0.001, intercept: bool = True) -> np.ndarray:
    """Least-squares gradient descent on one batch from its sums.

    With rows (x, 1) in X: theta -= (step / sqrt(t)) * (X'X theta - X'y) / n for
    t = 1..iterations; from t = 2 stop once the step is shorter than
    ``tol * max(|theta|, 1)``.
    """
    if intercept:
        xtx = np.array([[sxx, sx], [sx, n]], dtype=float)
        xty = np.array([sxy, sy], dtype=float)
    else:  # rows (x, 0): the intercept stays at zero
        xtx = np.array([[sxx, 0.0], [0.0, 0.0]], dtype=float)
        xty = np.array([sxy, 0.0], dtype=float)
    theta = theta.astype(float).copy()
    for t in range(1, iterations + 1):
        new = theta - (step / math.sqrt(t)) * (xtx @ theta - xty) / n
        change = float(np.linalg.norm(new - theta))
        theta = new
        if t >= 2 and change < tol * max(float(np.linalg.norm(theta)), 1.0):
            break
    return theta


def regression_versions(spark: SparkSession, points: DataFrame, step: float = 0.1, iterations: int = 50,
                        reset_intercept: bool = False, intercept: bool = True) -> DataFrame:
    """Refit ``(weight, intercept)`` on each batch of ``points(batch_start, label,
    features)`` in time order, starting from zero and carrying weights over.

    ``reset_intercept`` restarts the intercept at 1.0 on every batch, as some online
    trainers do; the default carries it over. ``intercept=False`` fits a line
    through the origin.
    """
    sums = regression_batch_sums(points).orderBy("batch_start").collect()
    theta = np.zeros(2)
    rows = []
    for r in sums:
        if reset_intercept:
            theta[1] = 1.0
        theta = regression_step(theta, r["n"], r["sx"], r["sxx"], r["sy"], r["sxy"], step, iterations, intercept=intercept)
        rows.append((r["batch_start"], float(theta[0]), float(theta[1]), int(r["n"])))
    return spark.createDataFrame(rows, "batch_start timestamp, weight double, intercept double, points bigint")


def regression_predictions(points: DataFrame, versions: DataFrame, time: str = "score_second") -> DataFrame:
    """Predict ``weight * x + intercept`` with the latest version at or before each
    row's ``time`` (zero weights before any). Adds ``prediction`` and ``model_batch``."""
    from chatterlens.operators.asof import asof_join

    models = versions.select(F.col("batch_start").alias("model_batch"), "weight", "intercept")
    joined = asof_join(points, models, time, "model_batch")
    w = F.coalesce(F.col("weight"), F.lit(0.0))
    b = F.coalesce(F.col("intercept"), F.lit(0.0))
    return joined.withColumn("prediction", w * F.col("features")[0] + b).drop("weight", "intercept")


def kmeans_assign(points: DataFrame, centers: np.ndarray, features: str = "features") -> DataFrame:
    """Add ``cluster``: the nearest of ``centers`` (lowest index on exact ties)."""
    lit_centers = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    return points.withColumn("cluster", nearest_center(F.col(features), lit_centers))


def regression_predict(points: DataFrame, weights: list[float], intercept: float, features: str = "features") -> DataFrame:
    """Add ``prediction`` = weights . features + intercept."""
    w = F.array(*[F.lit(float(x)) for x in weights])
    dot = F.aggregate(F.zip_with(F.col(features), w, lambda a, b: a * b), F.lit(float(intercept)), lambda s, x: s + x)
    return points.withColumn("prediction", dot)
