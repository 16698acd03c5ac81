"""Jobs over the feature feeds: line parsing and the two online learners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.operators import online as O
from chatterlens.sources.feeds import learnable, parse_labeled_points, parse_vectors
from chatterlens.sources.tables import read_table


def parse_cluster_lines(spark: SparkSession, base: str) -> DataFrame:
    """Training lines of the clustering feed -> two-number feature vectors, with
    ``valid = false`` (and null features) for malformed lines."""
    train = read_table(spark, base, "cluster_feed").where(F.col("channel") == "train")
    return parse_vectors(train).select("line_id", "received_at", "features", "valid")


_NUM_SQL = r"-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"
_SNUM_SQL = r"[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"
_VECTOR_SQL = rf"\A\s*\[\s*({_NUM_SQL})\s*,\s*({_NUM_SQL})\s*\]\s*\z"
_BRACKETED_SQL = rf"\A\s*\(\s*({_SNUM_SQL})\s*,\s*\[\s*({_SNUM_SQL}(?:\s*,\s*{_SNUM_SQL})*)\s*\]\s*\)\s*\z"
_PLAIN_SQL = rf"\A\s*({_SNUM_SQL})\s*,\s*({_SNUM_SQL}(?:\s+{_SNUM_SQL})*)\s*\z"

PARSE_CLUSTER_LINES_SQL = f"""
SELECT line_id, received_at,
  CASE WHEN regexp_matches(value, '{_VECTOR_SQL}')
       THEN [CAST(regexp_extract(value, '{_VECTOR_SQL}', 1) AS DOUBLE), CAST(regexp_extract(value, '{_VECTOR_SQL}', 2) AS DOUBLE)] END AS features,
  regexp_matches(value, '{_VECTOR_SQL}') AS valid
FROM cluster_feed WHERE channel = 'train'
"""


def _labeled(spark: SparkSession, base: str) -> DataFrame:
    score = read_table(spark, base, "cluster_feed").where(F.col("channel") == "score").withColumn("source", F.lit("cluster_feed"))
    regression = read_table(spark, base, "regression_feed").withColumn("source", F.lit("regression_feed"))
    return parse_labeled_points(score.unionByName(regression))


def parse_labeled_lines(spark: SparkSession, base: str) -> DataFrame:
    """Labelled lines of both feeds, in either text form, -> label and feature vector,
    with ``valid = false`` for malformed lines."""
    return _labeled(spark, base).select("source", "line_id", "channel", "received_at", "label", "features", "valid")


def feed_lines(spark: SparkSession, base: str) -> DataFrame:
    """The lines of both learning feeds with the name of their feed in ``source``."""
    feeds = [read_table(spark, base, name).select(F.lit(name).alias("source"), "line_id", "channel", "received_at", "value")
             for name in ("cluster_feed", "regression_feed")]
    return feeds[0].unionByName(feeds[1])


def feed_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Lines of the two learning feeds that no learner can use, unchanged, for repair and replay
    (stream form: :func:`chatterlens.streaming.live.quarantine_stream`)."""
    return learnable(feed_lines(spark, base)).where("NOT usable").drop("usable")


_LABELED_SOURCE_SQL = """
SELECT 'cluster_feed' AS source, line_id, channel, received_at, value FROM cluster_feed WHERE channel = 'score'
UNION ALL SELECT 'regression_feed' AS source, line_id, channel, received_at, value FROM regression_feed
"""
PARSE_LABELED_LINES_SQL = f"""
SELECT source, line_id, channel, received_at,
  CASE WHEN regexp_matches(value, '{_BRACKETED_SQL}') THEN CAST(regexp_extract(value, '{_BRACKETED_SQL}', 1) AS DOUBLE)
       WHEN regexp_matches(value, '{_PLAIN_SQL}') THEN CAST(regexp_extract(value, '{_PLAIN_SQL}', 1) AS DOUBLE) END AS label,
  CASE WHEN regexp_matches(value, '{_BRACKETED_SQL}')
         THEN list_transform(regexp_split_to_array(regexp_extract(value, '{_BRACKETED_SQL}', 2), '\\s*,\\s*'), lambda x: CAST(x AS DOUBLE))
       WHEN regexp_matches(value, '{_PLAIN_SQL}')
         THEN list_transform(regexp_split_to_array(regexp_extract(value, '{_PLAIN_SQL}', 2), '\\s+'), lambda x: CAST(x AS DOUBLE)) END AS features,
  regexp_matches(value, '{_BRACKETED_SQL}') OR regexp_matches(value, '{_PLAIN_SQL}') AS valid
FROM ({_LABELED_SOURCE_SQL})
"""

FEED_REJECTS_SQL = f"""
WITH l AS (SELECT 'cluster_feed' AS source, * FROM cluster_feed UNION ALL SELECT 'regression_feed', * FROM regression_feed),
usable AS (
  SELECT 'cluster_feed' AS source, line_id FROM ({PARSE_CLUSTER_LINES_SQL}) WHERE valid
  UNION ALL SELECT source, line_id FROM ({PARSE_LABELED_LINES_SQL})
  WHERE valid AND len(features) = CASE source WHEN 'cluster_feed' THEN 2 ELSE 1 END)
SELECT source, line_id, channel, received_at, value FROM l ANTI JOIN usable USING (source, line_id)
"""


def _train_points(spark: SparkSession, base: str) -> DataFrame:
    parsed = parse_cluster_lines(spark, base).where(F.col("valid"))
    return parsed.select(F.date_trunc("second", "received_at").alias("batch_start"), "line_id", "features")


def kmeans_model_versions(spark: SparkSession, base: str, k: int = 5, decay: float = 1.0) -> DataFrame:
    """Five cluster centres updated with each one-second batch of the training feed;
    one row per batch and cluster."""
    versions, _ = O.kmeans_versions(spark, _train_points(spark, base), k, decay)
    return versions


def _kmeans_labels(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    versions, init = O.kmeans_versions(spark, _train_points(spark, base), k)
    scores = (
        _labeled(spark, base)
        .where((F.col("source") == "cluster_feed") & F.col("valid") & (F.size("features") == 2))
        .select("line_id", F.col("label").cast("int").alias("label"), "features",
                F.date_trunc("second", "received_at").alias("score_second"))
    )
    return O.kmeans_scores(scores, versions, init).select("line_id", "label", "cluster", "model_batch")


def streaming_kmeans_labels(spark: SparkSession, base: str) -> DataFrame:
    """Each valid scoring line assigned to its nearest centre under the model version
    current at its arrival second, with that version's batch."""
    return _kmeans_labels(spark, base)


def kmeans_label_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Cross-count of known group labels against assigned clusters."""
    return _kmeans_labels(spark, base).groupBy("label", "cluster").agg(F.count(F.lit(1)).alias("points"))


def _regression_points(spark: SparkSession, base: str, channel: str) -> DataFrame:
    return (
        _labeled(spark, base)
        .where((F.col("source") == "regression_feed") & (F.col("channel") == channel) & F.col("valid") & (F.size("features") == 1))
    )


def regression_model_versions(spark: SparkSession, base: str) -> DataFrame:
    """Weight and intercept after gradient descent on each one-second training batch."""
    train = _regression_points(spark, base, "train").withColumn("batch_start", F.date_trunc("second", "received_at"))
    return O.regression_versions(spark, train).select("batch_start", "weight", "intercept", "points")


def _regression_scores(spark: SparkSession, base: str) -> DataFrame:
    versions = regression_model_versions(spark, base)
    score = _regression_points(spark, base, "score").select(
        "line_id", "label", "features", "received_at", F.date_trunc("second", "received_at").alias("score_second")
    )
    return O.regression_predictions(score, versions)


def streaming_regression_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Prediction for each valid scoring line with the model current at its arrival."""
    return _regression_scores(spark, base).select("line_id", "label", "prediction", "model_batch")


def regression_batch_errors(spark: SparkSession, base: str) -> DataFrame:
    """Per arrival second of the scoring feed: points, RMSE and mean error."""
    preds = _regression_scores(spark, base)
    err = F.col("prediction") - F.col("label")
    return preds.groupBy(F.col("score_second").alias("batch_start")).agg(
        F.count(F.lit(1)).alias("points"), F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(err).alias("mean_error")
    )
