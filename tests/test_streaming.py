"""Streaming forms equal their table forms, and restarts neither lose nor repeat output."""

import datetime as dt
import os
import shutil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chatterlens.operators.online import initial_centers
from chatterlens.plans import common as C
from chatterlens.plans import learners, reports, weblogs
from chatterlens.schemas import ACCESS_LINES, POSTS
from chatterlens.sources.feeds import parse_labeled_points, parse_vectors
from chatterlens.streaming import jobs as J
from tests.conftest import sf_dir
from tests.oracle import spark_rows

NOW = {"availableNow": True}


def _rows(df, cols):
    return sorted(spark_rows(df, cols), key=repr)


def _write_slices(table: pa.Table, folder: str, bounds, prefix="part"):
    os.makedirs(folder, exist_ok=True)
    for i, (lo, hi) in enumerate(bounds):
        path = os.path.join(folder, f"{prefix}-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        _stamp(path)


_CLOCK = [1_700_000_000]


def _stamp(path):
    """Give each new file a later modification time: the file source reads new
    files in that order."""
    _CLOCK[0] += 10
    os.utime(path, (_CLOCK[0], _CLOCK[0]))


def _split(n, parts):
    edges = np.linspace(0, n, parts + 1).astype(int)
    return list(zip(edges[:-1], edges[1:]))


def _run(query):
    query.awaitTermination()
    query.stop()


@pytest.fixture(scope="module")
def base():
    return sf_dir("sf0.001")


def test_ingest_lands_each_line_once_across_repeats_and_restart(spark, scratch_dir, base):
    lines = pq.read_table(f"{base}/access_lines.parquet")
    watch, table, ckpt = (os.path.join(scratch_dir, d) for d in ("watch", "lines", "ckpt"))
    _write_slices(lines, watch, _split(lines.num_rows, 3))
    shutil.copy(os.path.join(watch, "part-000.parquet"), os.path.join(watch, "offered-again.parquet"))
    _stamp(os.path.join(watch, "offered-again.parquet"))
    _run(J.ingest_log_files_stream(spark, watch, table, ckpt, max_files_per_trigger=1, trigger=NOW))
    _write_slices(lines, watch, [(0, lines.num_rows // 2)], prefix="late-copy")
    _run(J.ingest_log_files_stream(spark, watch, table, ckpt, max_files_per_trigger=1, trigger=NOW))
    landed = J.read_line_table(spark, table)
    expected = weblogs.ingest_log_files(spark, base)
    cols = ["source_file", "byte_offset", "value"]
    assert landed.count() == expected.count()
    assert _rows(landed, cols) == _rows(expected, cols)

    counts_ckpt = os.path.join(scratch_dir, "counts-ckpt")
    stream = spark.readStream.schema(ACCESS_LINES).parquet(table)
    q = J.hourly_status_counts_stream(stream, counts_ckpt, query_name="status_counts_test", trigger=NOW)
    _run(q)
    cols = ["window_start", "window_end", "status", "count"]
    assert _rows(spark.table("status_counts_test"), cols) == _rows(weblogs.hourly_status_counts(spark, base), cols)


def _late_lines(spark, base, folder, parts, complete=True):
    """The log in files whose lines are up to two hours late, some shipped again in the next
    file, then (``complete``) a made-up request far in the future that completes all others."""
    parsed = weblogs.ingest_log_files(spark, base).join(
        weblogs.parse_access_logs(spark, base).select("source_file", "byte_offset", "ts"), ["source_file", "byte_offset"])
    late = F.pmod(F.xxhash64("source_file", "byte_offset"), F.lit(7200))
    ordered = parsed.withColumn("at", F.unix_seconds("ts") + late).orderBy("at", "byte_offset").select(
        "source_file", "byte_offset", "value").toPandas()
    table = pa.Table.from_pandas(ordered, preserve_index=False)
    _write_slices(table, folder, [(max(0, low - 20), high) for low, high in _split(table.num_rows, parts)])
    if not complete:
        return
    end = '192.0.2.1 - - [01/Jan/2030:00:00:00 +0000] "GET /end HTTP/1.1" 200 1 "-" "test"'
    path = os.path.join(folder, "zz.parquet")
    pq.write_table(pa.table({"source_file": ["end"], "byte_offset": pa.array([0], pa.int64()), "value": [end]}), path)
    _stamp(path)


def test_session_streams_equal_tables_on_late_and_repeated_lines(spark, scratch_dir, base):
    watch = os.path.join(scratch_dir, "watch")
    _late_lines(spark, base, watch, 3)
    stream = spark.readStream.schema(ACCESS_LINES).option("maxFilesPerTrigger", 1).parquet(watch)
    for start, table, cols in [
        (J.clickstream_state_stream, weblogs.clickstream_state_log,
         ["source_file", "byte_offset", "ip", "ts", "session_start", "request_count", "clickstream"]),
        (J.closed_sessions_stream, weblogs.closed_ip_sessions,
         ["ip", "first_seen", "last_seen", "session_length", "clickstream"]),
    ]:
        out = os.path.join(scratch_dir, start.__name__)

        def sink(rows, batch_id, out=out):
            rows.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

        for _ in range(2):  # the second start finds nothing new
            _run(start(stream, out + "-ckpt", sink, trigger=NOW))
        assert _rows(spark.read.parquet(out).drop("batch"), cols) == _rows(table(spark, base), cols)


def _deduped_posts_by_arrival(spark, base, folder, parts):
    posts = C.posts(spark, base).orderBy("received_at", "post_id").toPandas()
    table = pa.Table.from_pandas(posts, preserve_index=False).cast(spark_schema_arrow(spark))
    _write_slices(table, folder, _split(table.num_rows, parts))
    return table


def spark_schema_arrow(spark):
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(spark.createDataFrame([], POSTS).schema)


def test_hourly_post_volume_stream_counts_repeats_once(spark, scratch_dir, base):
    watch, ledger, result = (os.path.join(scratch_dir, d) for d in ("watch", "ledger", "result"))
    raw = pq.read_table(f"{base}/posts.parquet")
    _write_slices(raw, watch, _split(raw.num_rows, 3))
    shutil.copy(os.path.join(watch, "part-001.parquet"), os.path.join(watch, "part-009.parquet"))
    _stamp(os.path.join(watch, "part-009.parquet"))
    stream = spark.readStream.schema(POSTS).option("maxFilesPerTrigger", 1).parquet(watch)
    ckpt = os.path.join(scratch_dir, "ckpt")
    _run(J.hourly_post_volume_stream(stream, ledger, result, ckpt, trigger=NOW))
    _run(J.hourly_post_volume_stream(stream, ledger, result, ckpt, trigger=NOW))
    cols = ["hour_start", "lang", "posts", "authors"]
    assert _rows(spark.read.parquet(result), cols) == _rows(reports.hourly_post_volume(spark, base), cols)


def test_author_upserts_are_order_and_replay_free(spark, scratch_dir, base):
    posts = C.posts(spark, base)
    first, second = posts.where(F.col("post_id") % 2 == 0), posts.where(F.col("post_id") % 2 == 1)
    table = os.path.join(scratch_dir, "authors")
    J.upsert_authors(spark, table, second, 1)
    J.upsert_authors(spark, table, first, 2)
    got = J.upsert_authors(spark, table, second, 3)
    cols = ["user_id", "screen_name", "description", "followers_count", "user_created_at", "first_post_at", "last_post_at", "posts"]
    assert _rows(got, cols) == _rows(reports.author_latest_profile(spark, base), cols)


def test_session_snapshot_publishes_all_live_sessions(spark, scratch_dir, base):
    watch, snap, ckpt = (os.path.join(scratch_dir, d) for d in ("watch", "snap", "ckpt"))
    _late_lines(spark, base, watch, 2, complete=False)
    stream = spark.readStream.schema(ACCESS_LINES).option("maxFilesPerTrigger", 1).parquet(watch)
    results = []
    _run(J.session_snapshot_stream(stream, ckpt, snap, sql="SELECT count(*) AS live FROM {view}", results=results, trigger=NOW))
    cols = ["ip", "first_seen", "last_seen", "session_length", "clickstream"]
    assert _rows(spark.table("global_temp.live_sessions"), cols) == _rows(weblogs.ip_session_snapshot(spark, base), cols)
    assert results[-1][0]["live"] == spark.table("global_temp.live_sessions").count()


def test_trending_stream_ranks_final_windows(spark, scratch_dir):
    t = dt.datetime(2024, 5, 6, 12, 0, 0)
    # made-up posts for the test: two tags at nearby times and a late sentinel
    rows = [(1, t, t, "en", "#a #b #a", None, None, None, None),
            (2, t + dt.timedelta(seconds=100), t, "en", "#b", None, None, None, None),
            (3, t + dt.timedelta(days=4), t, "en", "#z", None, None, None, None)]
    df = spark.createDataFrame(rows, POSTS)
    watch = os.path.join(scratch_dir, "watch")
    df.coalesce(1).write.parquet(watch + "/p0")
    stream = spark.readStream.schema(POSTS).parquet(watch + "/p0")
    out = os.path.join(scratch_dir, "ranks")
    _run(J.trending_hashtags_stream(stream, out, os.path.join(scratch_dir, "ckpt"), trigger=NOW))
    got = spark.read.parquet(out).drop("batch").where(F.col("tag") != "#z")
    from chatterlens.operators.trends import hashtag_counts, trending_hashtags

    expected = trending_hashtags(hashtag_counts(df.where(F.col("post_id") < 3)))
    cols = ["window_start", "tag", "count", "rank"]
    assert got.count() > 0 and _rows(got, cols) == _rows(expected, cols)


def test_online_learners_streams_equal_table_forms(spark, scratch_dir, base):
    feed = pq.read_table(f"{base}/cluster_feed.parquet")
    feed = feed.take(pc.sort_indices(feed, [("received_at", "ascending")]))
    watch = os.path.join(scratch_dir, "feed")
    _write_slices(feed, watch, _split(feed.num_rows, 3))
    schema = "line_id bigint, channel string, received_at timestamp, value string"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(watch)
    train = parse_vectors(stream.where(F.col("channel") == "train")).where("valid").select("line_id", "received_at", "features")
    init = initial_centers(learners._train_points(spark, base), 5)
    model = J.OnlineKMeans(spark, os.path.join(scratch_dir, "model"), init)
    _run(model.train(train, os.path.join(scratch_dir, "c-train"), NOW))
    versions = spark.read.parquet(os.path.join(scratch_dir, "model")).drop("second")
    expected = learners.kmeans_model_versions(spark, base)
    a = versions.toPandas().sort_values(["batch_start", "cluster"])
    b = expected.toPandas().sort_values(["batch_start", "cluster"])
    assert np.allclose(np.array(a.center.tolist()), np.array(b.center.tolist()))
    _run(model.train(train, os.path.join(scratch_dir, "c-train"), NOW))
    assert spark.read.parquet(os.path.join(scratch_dir, "model")).count() == len(b)

    scores = parse_labeled_points(stream.where(F.col("channel") == "score")).where("valid AND size(features) = 2")
    out = os.path.join(scratch_dir, "labels")
    _run(model.score(scores.select("line_id", "label", "features", "received_at"), out, os.path.join(scratch_dir, "c-score"), NOW))
    got = spark.read.parquet(out).drop("batch")
    assert got.count() == learners.streaming_kmeans_labels(spark, base).count()


def test_sliding_counts_stream_equals_table_on_final_windows(spark, scratch_dir):
    t = dt.datetime(2024, 5, 6, 12, 0, 0)
    # made-up posts for the test; the last one only moves the watermark on
    rows = [(1, t, t, "en", "#a #b", None, None, None, None),
            (2, t + dt.timedelta(seconds=30), t, "en", "#a", None, None, None, None),
            (3, t + dt.timedelta(days=4), t, "en", "#z", None, None, None, None)]
    df = spark.createDataFrame(rows, POSTS)
    df.coalesce(1).write.parquet(os.path.join(scratch_dir, "p0"))
    stream = spark.readStream.schema(POSTS).parquet(os.path.join(scratch_dir, "p0"))
    out = os.path.join(scratch_dir, "counts")
    sink = lambda b, i: b.write.mode("overwrite").parquet(f"{out}/batch={i}")
    _run(J.sliding_hashtag_counts_stream(stream, os.path.join(scratch_dir, "ckpt"), sink, trigger=NOW))
    from chatterlens.operators.trends import hashtag_counts

    got = spark.read.parquet(out).drop("batch").where(F.col("tag") != "#z")
    cols = ["window_start", "window_end", "tag", "count"]
    assert got.count() == 630 and _rows(got, cols) == _rows(hashtag_counts(df.where(F.col("post_id") < 3)), cols)


def test_author_records_as_a_stream_of_json_lines(spark, scratch_dir, base):
    import json

    from chatterlens.plans import posts as P

    records, out = P.thai_author_records(spark, base), os.path.join(scratch_dir, "authors")
    raw = pq.read_table(f"{base}/posts.parquet")
    _write_slices(raw, os.path.join(scratch_dir, "posts"), _split(raw.num_rows, 2))
    stream = spark.readStream.schema(POSTS).option("maxFilesPerTrigger", 1).parquet(os.path.join(scratch_dir, "posts"))
    for _ in range(2):
        _run(J.author_lines_stream(stream, out, os.path.join(scratch_dir, "c"), trigger=NOW))
    lines = [r["value"] for r in spark.read.text(out).collect()]
    assert len(lines) == records.count() and all("\n" not in line for line in lines)
    assert {json.loads(line)["post_id"] for line in lines} == {r["post_id"] for r in records.collect()}


def test_watermarked_status_counts_drop_lines_of_closed_windows(spark, scratch_dir):
    t = dt.datetime(2024, 5, 6, 10, 0, 0)

    def line(i, when):
        # made-up log line for the test
        return ("f", i, f'10.0.0.1 - - [{when:%d/%b/%Y:%H:%M:%S} +0000] "GET /x HTTP/1.1" 200 1 "-" "test"')

    watch = os.path.join(scratch_dir, "watch")
    # Spark drops late rows against the watermark of the batch before last, so a
    # quiet batch separates the jump of the watermark from the late line.
    batches = [
        [line(0, t), line(1, t + dt.timedelta(minutes=5))],
        [line(2, t + dt.timedelta(hours=3))],               # moves the watermark to 12:30
        [line(7, t + dt.timedelta(hours=3, seconds=30))],
        [line(3, t + dt.timedelta(minutes=10)), line(4, t + dt.timedelta(hours=3, minutes=1))],  # 10:10 is too late
        [line(5, t + dt.timedelta(hours=6))],               # closes the 13:00 window
        [line(6, t + dt.timedelta(hours=6, minutes=1))],
    ]
    for i, rows in enumerate(batches):
        path = os.path.join(watch, f"part-{i}.parquet")
        os.makedirs(watch, exist_ok=True)
        pq.write_table(pa.table({"source_file": [r[0] for r in rows], "byte_offset": pa.array([r[1] for r in rows], pa.int64()),
                                 "value": [r[2] for r in rows]}), path)
        _stamp(path)
    stream = spark.readStream.schema(ACCESS_LINES).option("maxFilesPerTrigger", 1).parquet(watch)
    q = J.status_counts_with_watermark_stream(stream, os.path.join(scratch_dir, "ckpt"), query_name="wm_counts", trigger=NOW)
    _run(q)
    got = {(r["window_start"], r["count"]) for r in spark.table("wm_counts").collect()}
    assert got == {(t, 2), (t + dt.timedelta(hours=3), 3)}


def test_line_feed_reads_any_streaming_source(spark, scratch_dir):
    from chatterlens.sources.tables import line_feed

    folder = os.path.join(scratch_dir, "lines")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w") as fh:
        fh.write("[1,2]\n[3,4]\n")
    feed = line_feed(spark, "text", path=folder)
    q = J.run_stream(feed, "memory", os.path.join(scratch_dir, "ckpt"), NOW, query_name="feed_lines")
    _run(q)
    assert sorted(r["value"] for r in spark.table("feed_lines").collect()) == ["[1,2]", "[3,4]"]


def test_author_upsert_stream_matches_table_and_restart_adds_nothing(spark, scratch_dir, base):
    watch, table, ckpt = (os.path.join(scratch_dir, d) for d in ("watch", "authors", "ckpt"))
    raw = pq.read_table(f"{base}/posts.parquet")
    _write_slices(raw, watch, _split(raw.num_rows, 3))
    stream = spark.readStream.schema(POSTS).option("maxFilesPerTrigger", 1).parquet(watch)
    _run(J.author_upsert_stream(stream, table, ckpt, trigger=NOW))
    _run(J.author_upsert_stream(stream, table, ckpt, trigger=NOW))
    cols = ["user_id", "screen_name", "followers_count", "first_post_at", "last_post_at", "posts"]
    assert _rows(J.latest_authors(spark, table), cols) == _rows(reports.author_latest_profile(spark, base), cols)


def test_status_counts_stream_restart_does_not_double_count(spark, scratch_dir, base):
    lines = weblogs.ingest_log_files(spark, base).toPandas()
    table = pa.Table.from_pandas(lines, preserve_index=False)
    watch, ckpt = os.path.join(scratch_dir, "watch"), os.path.join(scratch_dir, "ckpt")
    halves = _split(table.num_rows, 2)
    _write_slices(table, watch, halves[:1], prefix="first")
    stream = spark.readStream.schema(ACCESS_LINES).option("maxFilesPerTrigger", 1).parquet(watch)
    _run(J.hourly_status_counts_stream(stream, ckpt, query_name="counts_restart", trigger=NOW))
    _write_slices(table, watch, halves[1:], prefix="second")
    _run(J.hourly_status_counts_stream(stream, ckpt, query_name="counts_restart", trigger=NOW))
    cols = ["window_start", "window_end", "status", "count"]
    assert _rows(spark.table("counts_restart"), cols) == _rows(weblogs.hourly_status_counts(spark, base), cols)


def test_log_landing_restarts_after_a_first_batch_that_died_while_writing(spark, scratch_dir):
    watch, table, ckpt = (os.path.join(scratch_dir, d) for d in ("watch", "lines", "ckpt"))
    os.makedirs(os.path.join(table, "batch=0", "_temporary", "0"))
    spark.sql("SELECT 'a.log' AS source_file, id AS byte_offset, 'made-up line' AS value FROM range(5)").write.parquet(watch)
    _run(J.ingest_log_files_stream(spark, watch, table, ckpt, fmt="parquet", trigger=NOW))
    assert J.read_line_table(spark, table).count() == 5
