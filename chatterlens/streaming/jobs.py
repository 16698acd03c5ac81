"""Streaming forms of the jobs.

Stateless jobs reuse the batch operators unchanged on streaming DataFrames. Jobs
with state use Spark's state store or per-batch callbacks that replace what an earlier
attempt of the same batch wrote, so a restart from the checkpoint neither loses nor
repeats output.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatterlens.functions.text import hashtag_pieces
from chatterlens.operators import online as O
from chatterlens.operators.posts import as_json_lines, author_records, filter_language
from chatterlens.operators.sessions import CARRIED, GAP_SECONDS, carry_sessions, session_snapshot, sessionize, track_clickstreams
from chatterlens.operators.trends import running_means, second_lengths, trending_hashtags
from chatterlens.operators.weblogs import access_log_table, page_requests, status_counts
from chatterlens.schemas import ACCESS_LINES
from chatterlens.sources.documents import DocumentIndex, as_documents
from chatterlens.sources.tables import watch_lines
from chatterlens.streaming.held import FirstDeliveries, HeldRows, new_posts, whole_seconds
from chatterlens.streaming.runner import path_exists, run_stream

# Tables that a stream writes and reads back are read with a declared schema: a first batch
# that died while writing leaves a folder without any file to infer one from.
SECOND_LENGTHS = "batch_start timestamp, n bigint, chars bigint"
LINE_TABLE = "source_file string, byte_offset bigint, value string, batch bigint"
KMEANS_VERSIONS = "batch_start timestamp, cluster int, center array<double>, weight double"
REGRESSION_VERSIONS = "batch_start timestamp, weight double, intercept double"


def dedupe_post_stream(posts: DataFrame, within: str | None = None) -> DataFrame:
    """Drop repeated deliveries of a post, for jobs that don't use the arrival time.

    The state store keeps every post id, so no post is lost or repeated however late its
    file is picked up. ``within`` bounds that state instead: ids are forgotten when their
    arrival is older than this, and posts that arrive still later are dropped. Jobs that
    batch posts by arrival use :class:`chatterlens.streaming.held.FirstDeliveries`.
    """
    if within is None:
        return posts.dropDuplicates(["post_id"])
    return posts.withWatermark("received_at", within).dropDuplicatesWithinWatermark(["post_id"])


# ------------------------------------------------------------------ posts ---

def post_creation_times_stream(posts: DataFrame, checkpoint: str, sink: str = "console",
                               trigger: dict | None = None, **options: str) -> StreamingQuery:
    """Each post's id and creation time, printed (or written) batch by batch."""
    return run_stream(posts.select("post_id", "created_at"), sink, checkpoint, trigger, **options)


def post_preview_stream(posts: DataFrame, checkpoint: str, n: int = 10, trigger: dict | None = None) -> StreamingQuery:
    """Print up to ``n`` posts of every arrival second as batches arrive."""
    from chatterlens.streaming.sinks import preview

    rows = posts.select("post_id", "created_at", "received_at", "text")
    return run_stream(rows, new_posts(f"{checkpoint}/held/seen", preview(n)), checkpoint, trigger)


def sentiment_export_stream(posts: DataFrame, terms: DataFrame | list[str], lexicon: DataFrame, target: str, checkpoint: str,
                            lang: str = "en", within: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Sentence-based sentiment records of tracked posts, written as one JSON search
    document per post (``_id`` = post id). Repeated deliveries are dropped
    (``within`` as in :func:`dedupe_post_stream`); per-batch folders make replays and restarts idempotent."""
    from chatterlens.operators.sentiment import sentiment_records
    from chatterlens.streaming.sinks import export_documents

    export = export_documents(target)
    return run_stream(dedupe_post_stream(posts, within), lambda batch, batch_id: export(
        sentiment_records(batch, terms, lexicon, lang), batch_id), checkpoint, trigger)


def index_stream(records: DataFrame, kind: str, index: str, checkpoint: str, name: str, trigger: dict | None = None) -> StreamingQuery:
    """Deliver a stream of records (with ``post_id``) to a document index. ``name`` tells this
    stream's batches from those of others and stays the same over restarts. Records must come
    row by row, as author records do; sentiment records are made per micro-batch, see
    :func:`sentiment_export_stream`."""
    records.sparkSession.dataSource.register(DocumentIndex)
    return run_stream(as_documents(records, kind), "documents", checkpoint, trigger, path=index, stream=name)


def author_lines_stream(posts: DataFrame, folder: str, checkpoint: str, lang: str = "th", within: str | None = None,
                        trigger: dict | None = None) -> StreamingQuery:
    """Author records of the posts of one language as JSON lines, one object per line."""
    records = author_records(dedupe_post_stream(filter_language(posts, lang), within))
    return run_stream(as_json_lines(records), "text", checkpoint, trigger, path=folder)


def archive_posts_stream(posts: DataFrame, folder: str, checkpoint: str, fmt: str = "json",
                         trigger: dict | None = None) -> StreamingQuery:
    """Archive every non-empty arrival second of posts to its own folder as JSON lines (or
    plain text with ``fmt="text"``). A post whose first delivery lands after a later one is
    archived in both seconds; :func:`chatterlens.streaming.sinks.read_post_archive` takes the first."""
    from chatterlens.streaming.sinks import archive_batches

    rows = posts.select("post_id", "created_at", "received_at", "text")
    first, write = FirstDeliveries(f"{checkpoint}/held/seen"), archive_batches(rows, folder, fmt)
    return run_stream(rows, lambda batch, batch_id: write(first(batch, batch_id).drop("replaces"), batch_id), checkpoint, trigger)


def _hashtag_windows(posts: DataFrame, delay: str, size: str, slide: str) -> DataFrame:
    """Uses of each hashtag per sliding window, given out when the window is ``delay`` past.

    Posts are first counted per ``slide`` and tag. Only those counts wait for late posts;
    they reach the overlapping windows (``size`` is a multiple of ``slide``) when final, so
    the windows in state at any time are those of about one ``size``.
    """
    # All deliveries of a post share its time of posting, so its id can leave the state with it.
    once = posts.select("post_id", "created_at", "text").withWatermark("created_at", delay).dropDuplicates(["post_id", "created_at"])
    tags = once.select("created_at", F.explode(hashtag_pieces("text")).alias("tag"))
    steps = tags.groupBy(F.window("created_at", slide).alias("step"), "tag").agg(F.count(F.lit(1)).alias("n"))
    counts = steps.groupBy(F.window(F.window_time("step"), size, slide).alias("w"), "tag").agg(F.sum("n").alias("count"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tag", "count")


def sliding_hashtag_counts_stream(posts: DataFrame, checkpoint: str, sink, size: str = "300 seconds",
                                  slide: str = "1 second", delay: str = "3 days", trigger: dict | None = None) -> StreamingQuery:
    """Sliding-window hashtag counts. Each window is emitted once, when the latest post is
    ``delay`` newer than its end; posts that come late by up to ``delay`` are counted."""
    return run_stream(_hashtag_windows(posts, delay, size, slide), sink, checkpoint, trigger)


def capped_archive_stream(posts: DataFrame, folder: str, checkpoint: str, cap: int = 1000,
                          trigger: dict | None = None, poll_s: float = 1.0) -> StreamingQuery:
    """Archive arriving posts by second until more than ``cap`` are written, then stop
    the query. A restart after the cap writes nothing and stops at once."""
    from chatterlens.streaming.sinks import capture_until

    writer = capture_until(folder, cap)
    spark = posts.sparkSession
    rows = posts.where(F.col("text").isNotNull()).select("post_id", "created_at", "received_at", "text")
    query = run_stream(rows, new_posts(f"{checkpoint}/held/seen", writer), checkpoint, trigger)
    while query.isActive:
        if writer.done(spark):
            query.stop()
            break
        query.awaitTermination(poll_s)
    if query.exception() is not None:
        raise query.exception()
    return query


# ------------------------------------------------------------- log lines ---

def ingest_log_files_stream(spark: SparkSession, watch_dir: str, table_dir: str, checkpoint: str,
                            fmt: str = "parquet", max_files_per_trigger: int = 1,
                            trigger: dict | None = None) -> StreamingQuery:
    """Land access-log line records from new files of ``watch_dir`` in a line table.

    At most ``max_files_per_trigger`` new files are read per micro-batch; the
    checkpoint remembers which files were read. Each ``(source_file, byte_offset)``
    is landed once even when a file is offered twice or a line is shipped twice:
    every batch drops keys already in the table and writes ``batch=<id>``, which a
    replay of the same batch overwrites.
    """
    lines = watch_lines(spark, watch_dir, max_files_per_trigger, fmt=fmt, schema=ACCESS_LINES)

    def land(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select("source_file", "byte_offset", "value").distinct()
        if path_exists(spark, table_dir):
            files = [r[0] for r in fresh.select("source_file").distinct().collect()]
            landed = (
                spark.read.schema(LINE_TABLE).parquet(table_dir)
                .where((F.col("batch") != batch_id) & F.col("source_file").isin(files))
                .select("source_file", "byte_offset")
            )
            fresh = fresh.join(landed, ["source_file", "byte_offset"], "left_anti")
        fresh.sortWithinPartitions("source_file", "byte_offset").write.mode("overwrite").parquet(
            f"{table_dir}/batch={batch_id}"
        )

    return run_stream(lines, land, checkpoint, trigger)


def read_line_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The landed line table as ``source_file, byte_offset, value``."""
    return spark.read.schema(LINE_TABLE).parquet(table_dir).select("source_file", "byte_offset", "value")


def hourly_status_counts_stream(lines: DataFrame, checkpoint: str, sink: str = "memory",
                                query_name: str = "hourly_status_counts", trigger: dict | None = None) -> StreamingQuery:
    """Requests per status and event-time hour over a stream of landed lines.

    No watermark: every window stays open so late lines count in their own hour,
    and complete mode re-emits all windows, ordered by window and status, on each
    trigger.
    """
    counts = status_counts(access_log_table(lines)).orderBy("window_start", "status")
    return run_stream(counts, sink, checkpoint, trigger, mode="complete", query_name=query_name)


def status_counts_with_watermark_stream(lines: DataFrame, checkpoint: str, delay: str = "30 minutes",
                                        sink: str = "memory", query_name: str | None = "status_counts_watermarked",
                                        trigger: dict | None = None, path: str | None = None) -> StreamingQuery:
    """Hourly status counts whose state is bounded by a watermark of ``delay``.

    A window is emitted once (append mode) when the watermark passes its end, and
    lines older than the watermark are dropped instead of reopening it.
    """
    entries = access_log_table(lines).where(F.col("ts").isNotNull()).withWatermark("ts", delay)
    counts = status_counts(entries)
    return run_stream(counts, sink, checkpoint, trigger, mode="append", query_name=query_name, path=path)


# --------------------------------------------------------------- sessions ---

REQUESTS = "source_file string, byte_offset bigint, ip string, ts timestamp, url string"
SECOND = 1_000_000


def _session_stream(lines: DataFrame, checkpoint: str, gap_s: int, max_urls: int, delay_s: int, trigger: dict | None, use) -> StreamingQuery:
    """Run ``use(requests, carried, since, until, batch_id)`` on the latest requests.

    Requests up to ``until``, which trails the latest request by ``delay_s``, are complete:
    lines can come in any order within that delay, and older ones are dropped. ``since`` is
    the batch before's ``until``; both are epoch microseconds. Only requests from ``since`` on
    are held, in a table below the checkpoint. Of older ones an open session is left as one
    row in ``carried``, so a session that never ends doesn't make the state grow.
    """
    requests = page_requests(access_log_table(lines, keep=("source_file", "byte_offset"))).select(
        "source_file", "byte_offset", "ip", "ts", "url")
    held, clock, sessions = (HeldRows(f"{checkpoint}/held/{name}") for name in ("requests", "clock", "sessions"))
    time = F.unix_micros("ts")

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        row = clock.before(spark, batch_id, "until bigint").first()
        since = row["until"] if row else None
        carried = sessions.before(spark, batch_id, CARRIED)
        before = held.before(spark, batch_id, REQUESTS)
        batch = before.unionByName(batch)
        if since is not None:
            carried = carry_sessions(before.where(time < since), carried, since, gap_s, max_urls)
            batch = batch.where(time >= since)
        carried = sessions.keep(carried, batch_id)
        rows = held.keep(batch.dropDuplicates(["source_file", "byte_offset"]), batch_id)
        newest = rows.agg(F.max(time)).first()[0]
        ends = [x for x in (since, None if newest is None else newest - delay_s * SECOND) if x is not None]
        until = max(ends, default=None)
        clock.keep(spark.createDataFrame([(until,)], "until bigint"), batch_id)
        if until is not None:
            use(rows, carried, since, until, batch_id)

    return run_stream(requests, step, checkpoint, trigger)


def clickstream_state_stream(lines: DataFrame, checkpoint: str, sink, gap_s: int = GAP_SECONDS, max_urls: int = 10,
                             delay_s: int = 3 * 3600, trigger: dict | None = None) -> StreamingQuery:
    """Session state after every request, given to ``sink(rows, batch_id)`` once.

    A request is given out when the latest one is ``delay_s`` newer, so that lines which
    come late by up to that time still count in their place.
    """
    def use(requests: DataFrame, carried: DataFrame, since: int | None, until: int, batch_id: int) -> None:
        time = F.unix_micros("ts")
        states = track_clickstreams(requests, gap_s, max_urls, carried).where(time < until)
        sink(states if since is None else states.where(time >= since), batch_id)

    return _session_stream(lines, checkpoint, gap_s, max_urls, delay_s, trigger, use)


def closed_sessions_stream(lines: DataFrame, checkpoint: str, sink, gap_s: int = GAP_SECONDS, max_urls: int = 10,
                           delay_s: int = 3 * 3600, trigger: dict | None = None) -> StreamingQuery:
    """Sessions, given to ``sink(rows, batch_id)`` once no request can join them any more:
    ``gap_s`` idle seconds have passed and lines late by ``delay_s`` have been waited for."""
    def use(requests: DataFrame, carried: DataFrame, since: int | None, until: int, batch_id: int) -> None:
        sink(sessionize(requests, gap_s, max_urls, carried).where(F.unix_micros("last_seen") + gap_s * SECOND < until), batch_id)

    return _session_stream(lines, checkpoint, gap_s, max_urls, delay_s, trigger, use)


def session_snapshot_stream(lines: DataFrame, checkpoint: str, snapshot_dir: str, view: str = "live_sessions",
                            sql: str | None = None, results: list | None = None, gap_s: int = GAP_SECONDS,
                            max_urls: int = 10, delay_s: int = 3 * 3600, trigger: dict | None = None) -> StreamingQuery:
    """Publish all live sessions, changed or not, after every micro-batch.

    They are written as ``version=<batch id>`` below ``snapshot_dir``, which a replay
    replaces, and shown to every session of the application as the global temporary view
    ``global_temp.<view>``. Then ``sql`` runs on it (``{view}`` names the view) and its rows
    are added to ``results``. A session is live if idle for at most ``gap_s`` at the time of
    the latest request.
    """
    def use(requests: DataFrame, carried: DataFrame, since: int | None, until: int, batch_id: int) -> None:
        spark, version = requests.sparkSession, f"{snapshot_dir}/version={batch_id}"
        session_snapshot(requests, None, gap_s, max_urls, carried).write.mode("overwrite").parquet(version)
        spark.read.parquet(version).createOrReplaceGlobalTempView(view)
        if sql:
            out = spark.sql(sql.format(view=f"global_temp.{view}"))
            if results is not None:
                results.append(out.collect())

    return _session_stream(lines, checkpoint, gap_s, max_urls, delay_s, trigger, use)


def _latest_version(spark: SparkSession, folder: str, before: int) -> DataFrame | None:
    if not path_exists(spark, folder):
        return None
    versions = spark.read.schema("version bigint").parquet(folder).select("version").distinct().where(F.col("version") < before)
    top = versions.agg(F.max("version")).first()[0]
    if top is None:
        return None
    return spark.read.parquet(f"{folder}/version={top}")


# ------------------------------------------------------------------ posts ---

def hourly_post_volume_stream(posts: DataFrame, ledger_dir: str, result_dir: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Posts and distinct authors per creation hour and language, late posts included.

    Each batch appends its posts to a ledger partitioned by hour and batch
    (``hour=<h>/batch=<id>``, rewritten on replay) and recomputes only the hours it
    touched, reading just those ledger partitions and replacing those hour
    partitions of the result. Counting distinct post ids makes replays and repeated
    deliveries harmless.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select("post_id", F.date_trunc("hour", "created_at").alias("hour_start"), "lang",
                            F.col("user.id").alias("user_id"))
        rows = rows.withColumn("hour", F.date_format("hour_start", "yyyyMMddHH")).withColumn("batch", F.lit(batch_id))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour", "batch").parquet(ledger_dir)
        hours = [r[0] for r in rows.select("hour").distinct().collect()]
        if not hours:
            return
        # partition pruning: only the touched hours' folders are read
        ledger = spark.read.parquet(ledger_dir).where(F.col("hour").isin(hours))
        # a post keeps the hour and language of its first delivery
        firsts = ledger.groupBy("post_id").agg(F.min_by(F.struct("hour_start", "lang", "user_id"), "batch").alias("p")).select("p.*")
        counts = firsts.groupBy("hour_start", "lang").agg(
            F.count(F.lit(1)).alias("posts"), F.count_distinct("user_id").alias("authors")
        )
        counts.withColumn("hour", F.date_format("hour_start", "yyyyMMddHH")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("hour").parquet(result_dir)

    return run_stream(posts, update, checkpoint, trigger)


def running_length_stream(posts: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep post counts and code-point totals per arrival second for :func:`running_lengths`.

    Each post counts once, in the second of its first delivery; when an earlier delivery
    lands later, the post is taken from the second where it was counted. A micro-batch
    writes the sums of its own posts to ``batch=<id>``, which a replay replaces.
    """
    first = FirstDeliveries(f"{checkpoint}/held/seen")

    def record(batch: DataFrame, batch_id: int) -> None:
        rows = first(batch, batch_id)
        moved = second_lengths(rows.where("replaces IS NOT NULL").drop("received_at").withColumnRenamed("replaces", "received_at"))
        lengths = second_lengths(rows).unionByName(moved.select("batch_start", (-F.col("n")).alias("n"), (-F.col("chars")).alias("chars")))
        lengths.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    return run_stream(posts.select("post_id", "created_at", "received_at", "text"), record, checkpoint, trigger)


def running_lengths(spark: SparkSession, out_dir: str) -> DataFrame:
    """Running post count, code-point total and integer mean after each arrival second that
    :func:`running_length_stream` has seen, however its posts were split into batches."""
    return running_means(spark.read.schema(SECOND_LENGTHS).parquet(out_dir))


def trending_hashtags_stream(posts: DataFrame, out_dir: str, checkpoint: str, delay: str = "3 days",
                             size: str = "300 seconds", slide: str = "1 second", k: int = 10,
                             trigger: dict | None = None) -> StreamingQuery:
    """Ranks of every sliding window, published once the window is final.

    A window is final when the latest post is ``delay`` newer than its end. All its rows
    are then emitted in the same batch, so each batch ranks complete windows.
    """
    def rank(batch: DataFrame, batch_id: int) -> None:
        trending_hashtags(batch, k).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    return run_stream(_hashtag_windows(posts, delay, size, slide), rank, checkpoint, trigger)


def upsert_authors(spark: SparkSession, table_dir: str, posts: DataFrame, version: int) -> DataFrame:
    """Merge new posts into the author table and write it as ``version``.

    The table keeps, per author, the newest profile (by post time, then post id),
    first and last post times, and a ledger of post ids so a replayed or overlapping
    load never counts a post twice. Loading the input in any split or order gives
    the table that all of it at once gives.
    """
    from chatterlens.plans.reports import PROFILE_FIELDS

    new = posts.where(F.col("user.id").isNotNull()).select(
        F.col("user.id").alias("user_id"), "post_id", "created_at",
        F.struct(*[F.col(f"user.{f}").alias(f) for f in PROFILE_FIELDS], F.col("user.created_at").alias("user_created_at")).alias("profile"),
    )
    previous = _latest_version(spark, table_dir, version)
    merged = new if previous is None else previous.select(new.columns).unionByName(new)
    merged = merged.dropDuplicates(["user_id", "post_id"])
    merged.write.mode("overwrite").parquet(f"{table_dir}/version={version}")
    return author_view(spark.read.parquet(f"{table_dir}/version={version}"))


def author_upsert_stream(posts: DataFrame, table_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the author table current from a post stream: each micro-batch is merged
    into a new version ``version=<batch id>`` built from the previous one, so a
    replayed batch rebuilds the same version and nothing is counted twice."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_authors(batch.sparkSession, table_dir, batch, batch_id)

    return run_stream(posts, merge, checkpoint, trigger)


def latest_authors(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest version of an author table kept by :func:`author_upsert_stream`."""
    ledger = _latest_version(spark, table_dir, 1 << 62)
    if ledger is None:
        raise ValueError(f"no author table under {table_dir}")
    return author_view(ledger)


def author_view(ledger: DataFrame) -> DataFrame:
    """Author rows from the post ledger of :func:`upsert_authors`."""
    from chatterlens.plans.reports import PROFILE_FIELDS

    return ledger.groupBy("user_id").agg(
        F.max_by("profile", F.struct("created_at", "post_id")).alias("p"),
        F.min("created_at").alias("first_post_at"),
        F.max("created_at").alias("last_post_at"),
        F.count(F.lit(1)).alias("posts"),
    ).select("user_id", *[f"p.{f}" for f in PROFILE_FIELDS], "p.user_created_at", "first_post_at", "last_post_at", "posts")


# --------------------------------------------------------------- learners ---

class OnlineKMeans:
    """Streaming k-means: a training stream updates centres batch by batch and a
    scoring stream assigns points with the latest version.

    Model versions live in ``model_dir`` as ``batch_start, cluster, center, weight``
    rows, one folder per training second. The newest second is applied anew, from the
    version before it, when more of its points arrive; so replays, restarts and seconds
    that span two micro-batches end with the model that whole seconds give.
    """

    def __init__(self, spark: SparkSession, model_dir: str, init: np.ndarray, decay: float = 1.0):
        self.spark, self.model_dir, self.init, self.decay = spark, model_dir, np.asarray(init, dtype=float), decay

    def _before(self, second: int) -> O.KMeansModel:
        """The model that the seconds before ``second`` (epoch microseconds) gave."""
        rows = []
        if path_exists(self.spark, self.model_dir):
            versions = self.spark.read.schema(KMEANS_VERSIONS).parquet(self.model_dir).where(F.unix_micros("batch_start") < second)
            last = versions.agg(F.max(F.unix_micros("batch_start"))).first()[0]
            if last is not None:
                rows = versions.where(F.unix_micros("batch_start") == last).orderBy("cluster").collect()
        if not rows:
            return O.KMeansModel(self.init.copy(), np.zeros(len(self.init)))
        return O.KMeansModel(np.array([r["center"] for r in rows]), np.array([r["weight"] for r in rows]))

    def train(self, points: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """``points``: a stream with ``line_id, received_at, features`` (valid only)."""

        held = HeldRows(f"{checkpoint}/held")

        def update(batch: DataFrame, batch_id: int) -> None:
            rows = whole_seconds(held, batch, batch_id).select(F.unix_micros("batch_start").alias("batch"), "line_id", "features").persist()
            first = rows.agg(F.min("batch")).first()[0]
            for versions in O.apply_kmeans_batches(self._before(first), rows, self.decay) if first is not None else ():
                for i in range(0, len(versions), len(self.init)):
                    second = pd.Timestamp(versions[i][0], unit="us").strftime("%Y%m%dT%H%M%S")
                    O.kmeans_version_table(self.spark, versions[i:i + len(self.init)]).write.mode("overwrite").parquet(
                        f"{self.model_dir}/second={second}")
            rows.unpersist()

        return run_stream(points, update, checkpoint, trigger)

    def score(self, points: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """``points``: a stream with ``line_id, label, features, received_at``; writes
        ``line_id, label, cluster, model_batch`` per batch."""

        def assign(batch: DataFrame, batch_id: int) -> None:
            scored = batch.withColumn("score_second", F.date_trunc("second", "received_at"))
            if path_exists(self.spark, self.model_dir):
                versions = self.spark.read.parquet(self.model_dir).select("batch_start", "cluster", "center", "weight")
                out = O.kmeans_scores(scored, versions, self.init)
            else:
                start = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in self.init])
                out = scored.withColumn("cluster", O.nearest_center(F.col("features"), start)).withColumn(
                    "model_batch", F.lit(None).cast("timestamp"))
            out.select("line_id", F.col("label").cast("int").alias("label"), "cluster", "model_batch").write.mode(
                "overwrite").parquet(f"{out_dir}/batch={batch_id}")

        return run_stream(points, assign, checkpoint, trigger)


class OnlineRegression:
    """Streaming one-feature least squares: training batches refit the weights from
    their sums, carrying them over; scoring batches predict with the latest version."""

    def __init__(self, spark: SparkSession, model_dir: str, step: float = 0.1, iterations: int = 50):
        self.spark, self.model_dir, self.step, self.iterations = spark, model_dir, step, iterations

    def train(self, points: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        held = HeldRows(f"{checkpoint}/held")

        def update(batch: DataFrame, batch_id: int) -> None:
            sums = O.regression_batch_sums(whole_seconds(held, batch, batch_id)).orderBy("batch_start").collect()
            theta = np.zeros(2)
            if sums and path_exists(self.spark, self.model_dir):
                versions = self.spark.read.schema(REGRESSION_VERSIONS).parquet(self.model_dir)
                top = versions.where(F.col("batch_start") < F.lit(sums[0]["batch_start"])).orderBy(F.desc("batch_start")).first()
                if top is not None:
                    theta = np.array([top["weight"], top["intercept"]])
            for r in sums:
                theta = O.regression_step(theta, r["n"], r["sx"], r["sxx"], r["sy"], r["sxy"], self.step, self.iterations)
                self.spark.createDataFrame([(r["batch_start"], float(theta[0]), float(theta[1]), int(r["n"]))],
                                           "batch_start timestamp, weight double, intercept double, points bigint").write.mode(
                    "overwrite").parquet(f"{self.model_dir}/second={r['batch_start'].strftime('%Y%m%dT%H%M%S')}")

        return run_stream(points, update, checkpoint, trigger)

    def score(self, points: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        def predict(batch: DataFrame, batch_id: int) -> None:
            scored = batch.withColumn("score_second", F.date_trunc("second", "received_at"))
            if path_exists(self.spark, self.model_dir):
                versions = self.spark.read.schema(REGRESSION_VERSIONS).parquet(self.model_dir)
            else:
                versions = self.spark.createDataFrame([], "batch_start timestamp, weight double, intercept double")
            out = O.regression_predictions(scored, versions)
            out.select("line_id", "label", "prediction", "model_batch").write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

        return run_stream(points, predict, checkpoint, trigger)
