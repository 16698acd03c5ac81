"""Streams that keep an account of everything that arrived: moods, visitors and rejected lines."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from chatterlens.operators.sentiment import lexicon_sentiment, mood_batches, with_digest
from chatterlens.operators.weblogs import visitor_requests
from chatterlens.sources.posts import ingest_posts
from chatterlens.streaming.held import FirstDeliveries
from chatterlens.streaming.runner import run_stream

# ------------------------------------------------------------------- mood ---

SCORED_POSTS = "post_id bigint, received_at timestamp, score int, digest string"


def live_sentiment_stream(posts: DataFrame, lexicon: DataFrame, out_dir: str, checkpoint: str, every: str = "5 seconds",
                          say: Callable[[str], None] = print, trigger: dict | None = None) -> StreamingQuery:
    """Follow the mood of arriving posts: ``say`` the digest line of each that isn't neutral,
    under the start of its arrival batch, and keep them for :func:`live_sentiment`.

    A post is said once, whatever its deliveries. Lines reach the driver one partition at a time.
    """
    first = FirstDeliveries(f"{checkpoint}/held/seen")

    def score(batch: DataFrame, batch_id: int) -> None:
        scored = with_digest(lexicon_sentiment(first(batch, batch_id), lexicon))
        path = f"{out_dir}/batch={batch_id}"
        scored.select("post_id", "received_at", "score", "digest", F.col("replaces").isNull().alias("new")).write.mode("overwrite").parquet(path)
        start = F.window("received_at", every)["start"].cast("string")
        written = batch.sparkSession.read.schema(SCORED_POSTS + ", new boolean").parquet(path)
        before = None
        for row in written.where("new").select(start.alias("start"), "post_id", "digest").orderBy("start", "post_id").toLocalIterator():
            if row.start != before:
                say(f"{row.start}:")
            say(row.digest)
            before = row.start

    return run_stream(posts.select("post_id", "created_at", "received_at", "text"), score, checkpoint, trigger)


def live_sentiment(spark: SparkSession, out_dir: str, every: str = "5 seconds") -> DataFrame:
    """The mood per arrival batch of all posts that :func:`live_sentiment_stream` has seen. How
    they were spread over files and micro-batches changes nothing."""
    return mood_batches(ingest_posts(spark.read.schema(SCORED_POSTS).parquet(out_dir)), every)


# --------------------------------------------------------------- visitors ---

VISITOR_STATE = "requests bigint, times array<bigint>, urls array<string>"
UNTIMED = (1 << 63) - 1


def visitor_totals_stream(lines: DataFrame, out_dir: str, checkpoint: str, max_urls: int = 10, lanes: int = 16,
                          trigger: dict | None = None) -> StreamingQuery:
    """Count every line of a log stream by visitor, with the first pages, for :func:`visitor_totals`.

    Spark's state store holds a count and ``max_urls`` pages for each visitor, however many
    requests it makes, and one key per line so that a line shipped twice counts once. A
    busy visitor's lines are spread over ``lanes`` states.
    """
    requests = visitor_requests(lines.dropDuplicates(["source_file", "byte_offset"])).select(
        F.coalesce("visitor", F.lit("")).alias("visitor"), F.pmod(F.xxhash64("source_file", "byte_offset"), F.lit(lanes)).cast("int").alias("lane"),
        F.coalesce(F.unix_micros("ts"), F.lit(UNTIMED)).alias("time"), "url")

    def add(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        count, times, urls = state.get if state.exists else (0, [], [])
        first = list(zip(times, urls))
        for frame in frames:
            count += len(frame)
            first = heapq.nsmallest(max_urls, [*first, *zip(frame["time"].tolist(), frame["url"].tolist())])
        times, urls = [t for t, _ in first], [u for _, u in first]
        state.update((count, times, urls))
        yield pd.DataFrame({"visitor": [key[0]], "lane": [key[1]], "requests": [count], "times": [times], "urls": [urls]})

    changed = requests.groupBy("visitor", "lane").applyInPandasWithState(
        add, f"visitor string, lane int, {VISITOR_STATE}", VISITOR_STATE, "append", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    return run_stream(changed, write, checkpoint, trigger)


def visitor_totals(spark: SparkSession, out_dir: str, max_urls: int = 10) -> DataFrame:
    """Requests and first pages of every visitor by the latest state of :func:`visitor_totals_stream`."""
    states = spark.read.schema(f"visitor string, lane int, {VISITOR_STATE}, batch bigint").parquet(out_dir)
    latest = states.groupBy("visitor", "lane").agg(F.max_by(F.struct("requests", "times", "urls"), "batch").alias("s"))
    pages = F.array_sort(F.flatten(F.collect_list(F.arrays_zip("s.times", "s.urls"))))
    return latest.groupBy("visitor").agg(F.sum("s.requests").alias("requests"), F.slice(pages, 1, max_urls)["urls"].alias("clickstream")).select(
        F.nullif("visitor", F.lit("")).alias("visitor"), "requests", "clickstream")


# ---------------------------------------------------------------- rejects ---

def quarantine_stream(lines: DataFrame, usable: Column, good_dir: str, reject_dir: str, checkpoint: str,
                      reject_columns: list[str] | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Send each line of a stream to one of two tables: ``good_dir`` if ``usable``, else
    ``reject_dir`` with ``reject_columns`` (all by default), to be repaired and replayed.

    Both are written from the same reading of a micro-batch, to ``batch=<id>`` folders that
    a repeated batch replaces, so the tables together hold every line once.
    """
    kept = F.coalesce(usable, F.lit(False))

    def split(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_usable", kept).persist()
        rows.where("_usable").drop("_usable").write.mode("overwrite").parquet(f"{good_dir}/batch={batch_id}")
        rejected = rows.where("NOT _usable").select(*(reject_columns or batch.columns))
        rejected.write.mode("overwrite").parquet(f"{reject_dir}/batch={batch_id}")
        rows.unpersist()

    return run_stream(lines, split, checkpoint, trigger)
