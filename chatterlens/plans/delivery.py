"""Delivery of finished records to other systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.plans.posts import THAI_AUTHOR_RECORDS_SQL, thai_author_records
from chatterlens.plans.sentiment import SENTIMENT_RECORDS_EXPORT_SQL, sentiment_records_export
from chatterlens.session import scratch_path
from chatterlens.sources.documents import as_documents, deliver, read_documents

INDEX_FIELDS = ("text string, length_tweet int, text_length int, sentiment string, sentiment_score double, user_id bigint, "
                "user_followers_ratio double, hash_tags string")


def search_index_delivery(spark: SparkSession, base: str, index: str | None = None) -> DataFrame:
    """Deliver sentiment records and author records to one search index and read back what arrived.

    ``index`` is the index's folder (a new one without it). Streams deliver through
    :func:`chatterlens.streaming.jobs.index_stream`.
    """
    index = index or scratch_path(spark, "search_index")
    deliver(as_documents(sentiment_records_export(spark, base), "sentiment"), index)
    deliver(as_documents(thai_author_records(spark, base), "author"), index)
    found = read_documents(spark, index).select("id", "kind", F.from_json("document", INDEX_FIELDS).alias("d"))
    return found.select(
        F.col("id").alias("post_id"), "kind", "d.text", F.coalesce("d.length_tweet", "d.text_length").alias("text_length"),
        "d.sentiment", "d.sentiment_score", "d.user_id", "d.user_followers_ratio", "d.hash_tags")


SEARCH_INDEX_DELIVERY_SQL = f"""
SELECT post_id, 'sentiment' AS kind, text, length_tweet AS text_length, sentiment, sentiment_score,
  NULL::BIGINT AS user_id, NULL::DOUBLE AS user_followers_ratio, NULL AS hash_tags FROM ({SENTIMENT_RECORDS_EXPORT_SQL})
UNION ALL
SELECT post_id, 'author', text, text_length, NULL, NULL, user_id, user_followers_ratio, hash_tags FROM ({THAI_AUTHOR_RECORDS_SQL})
"""
