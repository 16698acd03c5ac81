"""Streams whose files land out of order, with repeated deliveries side by side, end with the
result of their table form."""

import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chatterlens.plans import common as C
from chatterlens.plans import learners, sentiment, weblogs
from chatterlens.schemas import ACCESS_LINES, POSTS
from chatterlens.sources.feeds import learnable
from chatterlens.streaming import live
from tests.conftest import sf_dir
from tests.test_streaming import NOW, _rows, _run, _split, _write_slices


@pytest.fixture(scope="module")
def base():
    return sf_dir("sf0.001")


def _shuffled(table, seed=3):
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    return table.take(order)


@pytest.fixture()
def posts(spark, base, scratch_dir):
    """All deliveries in four files, in no order."""
    raw = _shuffled(pq.read_table(f"{base}/posts.parquet"))
    watch = os.path.join(scratch_dir, "posts")
    _write_slices(raw, watch, _split(raw.num_rows, 4))
    return spark.readStream.schema(POSTS).option("maxFilesPerTrigger", 1).parquet(watch)


def test_live_sentiment_equals_its_table_after_restarts(spark, scratch_dir, base, posts):
    said = []
    for _ in range(2):  # the second run starts from the checkpoint and has nothing to add
        _run(live.live_sentiment_stream(posts, C.lexicon(spark, base), f"{scratch_dir}/mood", f"{scratch_dir}/c", say=said.append, trigger=NOW))
    columns = ["batch_start", "positive_posts", "negative_posts", "digests"]
    expected = sentiment.live_sentiment_feed(spark, base)
    assert _rows(live.live_sentiment(spark, f"{scratch_dir}/mood"), columns) == _rows(expected, columns)
    digests = sorted(r.d for r in expected.select(F.explode("digests").alias("d")).collect())
    assert sorted(line for line in said if line.startswith("[ ")) == digests


def test_visitor_totals_keep_their_state_over_a_restart(spark, scratch_dir, base):
    lines = _shuffled(pq.read_table(f"{base}/access_lines.parquet"))
    watch, out = f"{scratch_dir}/lines", f"{scratch_dir}/totals"
    cuts = _split(lines.num_rows, 3)
    for name, bounds in [("a", cuts[:2]), ("b", [*cuts[2:], (0, 50)])]:  # 50 lines are offered again
        _write_slices(lines, watch, bounds, prefix=name)
        stream = spark.readStream.schema(ACCESS_LINES).option("maxFilesPerTrigger", 1).parquet(watch)
        _run(live.visitor_totals_stream(stream, out, f"{scratch_dir}/c", trigger=NOW))
    columns = ["visitor", "requests", "clickstream"]
    assert _rows(live.visitor_totals(spark, out), columns) == _rows(weblogs.visitor_click_totals(spark, base), columns)


def test_quarantined_lines_are_written_once(spark, scratch_dir, base):
    feeds = learners.feed_lines(spark, base)
    watch, good, bad = (f"{scratch_dir}/{d}" for d in ("feed", "good", "bad"))
    feeds.repartition(3).write.parquet(watch)
    stream = learnable(spark.readStream.schema(feeds.schema).option("maxFilesPerTrigger", 1).parquet(watch))
    for _ in range(2):
        _run(live.quarantine_stream(stream, F.col("usable"), good, bad, f"{scratch_dir}/c", feeds.columns, trigger=NOW))
    assert _rows(spark.read.parquet(bad), feeds.columns) == _rows(learners.feed_rejects(spark, base), feeds.columns)
    both = spark.read.parquet(good).select(feeds.columns).unionByName(spark.read.parquet(bad).select(feeds.columns))
    assert _rows(both, ["source", "line_id"]) == _rows(feeds, ["source", "line_id"])
