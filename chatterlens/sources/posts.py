"""Delivery clean-up for posts and log lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ingest_posts(posts: DataFrame) -> DataFrame:
    """One row per ``post_id``: its first delivery (least ``received_at``).

    Collectors deliver some posts twice. Ranking inside ``post_id`` lets Spark cut
    each key to one row on the map side (a partial window-group limit) before the
    shuffle, so repeated deliveries never cross the network twice. Only columns the
    caller later uses are read, because pruning passes through the window.
    """
    first = Window.partitionBy("post_id").orderBy(F.col("received_at").asc())
    return (
        posts.withColumn("_delivery", F.row_number().over(first))
        .where(F.col("_delivery") == 1)
        .drop("_delivery")
    )


def first_deliveries(candidates: DataFrame, posts: DataFrame) -> DataFrame:
    """Those rows of ``candidates``, a selection from ``posts``, that are a post's first delivery.

    The first delivery time of every post comes from a narrow ``(post_id, received_at)``
    aggregate with map-side partial minimums. Identical copies stay.
    """
    firsts = posts.groupBy(F.col("post_id").alias("_id")).agg(F.min("received_at").alias("_first"))
    # Keyed on post_id alone (received_at <= the minimum means equal to it), so the
    # aggregate's partitioning serves the join and a later grouping by post as well.
    on = (candidates["post_id"] == firsts["_id"]) & (candidates["received_at"] <= firsts["_first"])
    return candidates.join(firsts, on, "left_semi")


def ingest_posts_where(posts: DataFrame, condition: Column) -> DataFrame:
    """First deliveries of the posts whose first delivery satisfies ``condition``.

    Equal to ``ingest_posts(posts).where(condition)``, but for selective conditions
    it moves far less data: the condition runs at the scan (and reaches Parquet as a
    pushed filter where it can), and only matching rows are shuffled.
    """
    return ingest_posts(first_deliveries(posts.where(condition), posts))


def unique_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Keep each ``(source_file, byte_offset)`` line once.

    Shipped copies of a line are identical rows, so a hash ``distinct`` over the
    key and the needed columns is exact and aggregates partially before its shuffle.
    """
    cols = ["source_file", "byte_offset", *[c for c in columns if c not in ("source_file", "byte_offset")]]
    return lines.select(*cols).distinct()
