"""As-of join: attach to each row the latest version row at or before its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(left: DataFrame, versions: DataFrame, left_time: str, version_time: str, bucket_s: int = 3600) -> DataFrame:
    """Left-join each ``left`` row to the ``versions`` row with the greatest
    ``version_time <= left_time`` (nulls when there is none).

    ``versions`` is a small model-version table (one row per training batch). Each
    version is valid until the next one; it is copied into the ``bucket_s`` time
    buckets its validity covers, and rows join on their bucket plus the validity
    range. That keeps an equi-join (hash or broadcast by size), so each left row
    meets only the few versions of its own bucket instead of all of them.
    """
    until = left.agg(F.max(left_time)).first()[0]
    order = Window.orderBy(version_time)
    valid = versions.withColumn("_valid_to", F.lead(version_time).over(order))
    end = F.coalesce(F.col("_valid_to"), F.greatest(F.lit(until).cast("timestamp"), F.col(version_time)) if until else F.col(version_time))
    first_bucket = F.floor(F.unix_micros(version_time) / (bucket_s * 1_000_000))
    last_bucket = F.floor((F.unix_micros(end) - F.when(F.col("_valid_to").isNotNull(), 1).otherwise(0)) / (bucket_s * 1_000_000))
    spread = valid.withColumn(
        "_bucket", F.explode(F.sequence(first_bucket.cast("long"), F.greatest(first_bucket, last_bucket).cast("long")))
    )
    keyed = left.withColumn("_bucket", F.floor(F.unix_micros(left_time) / (bucket_s * 1_000_000)).cast("long"))
    cond = (
        (keyed["_bucket"] == spread["_bucket"])
        & (spread[version_time] <= keyed[left_time])
        & (spread["_valid_to"].isNull() | (keyed[left_time] < spread["_valid_to"]))
    )
    joined = keyed.join(spread, cond, "left")
    return joined.drop(spread["_bucket"]).drop(keyed["_bucket"]).drop("_valid_to")
