"""Who mentions whom, and whose word carries weight in that network."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from chatterlens.session import scratch_path

# '@' and a handle, unless a handle's character stands right before the '@' (as in an address).
MENTION = r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)"


def mention_links(posts: DataFrame, text: str = "text", author: str = "user.screen_name") -> DataFrame:
    """``source, target, weight``: in how many posts an account mentions another. Handles are
    lower-cased; an account's mentions of itself don't count."""
    named = posts.where(F.col(author).isNotNull()).select(
        F.lower(author).alias("source"), F.explode(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(MENTION), 1))).alias("target"))
    return named.where("source <> target").groupBy("source", "target").agg(F.count(F.lit(1)).alias("weight"))


def link_influence(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-7, steps: int = 10, writes: int = 50) -> DataFrame:
    """``handle, influence, mentions`` of every account with a link.

    An account passes ``damping`` of its influence on along its links by weight; what is left,
    and all of an account without links out, goes to everyone alike. Shares sum to 1.

    As those equal gifts are the same for all accounts, the shares are proportional to one
    unit per account plus what it receives when everyone passes its units on. This is
    repeated, and written every ``steps`` times so that a lost executor costs little, until
    no account's units change by more than ``tolerance`` of themselves between two writes.

    All joins are merge joins: accounts small enough to broadcast would otherwise pass through the
    driver in every repetition.
    """
    spark, path = links.sparkSession, scratch_path(links.sparkSession, "influence")
    out = links.groupBy("source").agg(F.sum("weight").alias("_out")).hint("merge")
    links.join(out, "source").select("source", "target", "weight", (damping * F.col("weight") / F.col("_out")).alias("share")).write.parquet(f"{path}/links")
    links = spark.read.schema("source string, target string, weight bigint, share double").parquet(f"{path}/links")
    before = spark.createDataFrame([], "handle string, received double")
    for number in range(writes):
        received = before
        for _ in range(steps):
            units = 1 + F.coalesce("received", F.lit(0.0))
            received = links.join(received.hint("merge"), F.col("source") == F.col("handle"), "left").groupBy(F.col("target").alias("handle")).agg(
                F.sum(F.col("share") * units).alias("received"))
        known = before.select("handle", F.col("received").alias("_before"))
        change = (F.col("received") - F.coalesce("_before", F.lit(0.0))) / (1 + F.col("received"))
        seen = Observation()
        received.join(known.hint("merge"), "handle", "left").observe(seen, F.max(change).alias("change")).drop("_before").write.parquet(f"{path}/{number}")
        before = spark.read.schema("handle string, received double").parquet(f"{path}/{number}")
        if (seen.get["change"] or 0.0) <= tolerance:
            break
    accounts = links.select(F.col("source").alias("handle")).unionByName(links.select(F.col("target").alias("handle"))).distinct()
    units = accounts.join(before.hint("merge"), "handle", "left").select("handle", (1 + F.coalesce("received", F.lit(0.0))).alias("units"))
    whole = units.agg(F.sum("units")).first()[0] or 1.0
    mentions = links.groupBy(F.col("target").alias("handle")).agg(F.sum("weight").alias("mentions"))
    return units.join(mentions.hint("merge"), "handle", "left").select(
        "handle", (F.col("units") / whole).alias("influence"), F.coalesce("mentions", F.lit(0)).alias("mentions"))
