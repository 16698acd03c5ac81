"""The mention network against plain iteration, and the compacted archive over failed and repeated runs."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from chatterlens.operators.influence import link_influence, mention_links
from chatterlens.plans import common as C
from chatterlens.plans import reports
from tests.conftest import sf_dir


def _shares(links):
    """Influence by repeated multiplication with the whole matrix."""
    names = sorted({h for link in links for h in link})
    place = {h: i for i, h in enumerate(names)}
    flow = np.zeros((len(names), len(names)))
    for (a, b), weight in links.items():
        flow[place[b], place[a]] = weight
    out = flow.sum(axis=0)
    flow[:, out > 0] /= out[out > 0]
    flow[:, out == 0] = 1 / len(names)
    x = np.full(len(names), 1 / len(names))
    for _ in range(400):
        x = 0.15 / len(names) + 0.85 * flow @ x
    return dict(zip(names, x))


def _check(found, links):
    rows = found.collect()
    want = _shares(links)
    assert {r.handle for r in rows} == set(want) and sum(r.influence for r in rows) == pytest.approx(1)
    for r in rows:
        assert r.influence == pytest.approx(want[r.handle], rel=3e-7)
        assert r.mentions == sum(w for (_, b), w in links.items() if b == r.handle)


def test_influence_of_loops_hubs_and_dead_ends(spark):
    links = {("a", "b"): 3, ("b", "a"): 1, ("b", "c"): 2, ("d", "c"): 1, ("c", "e"): 5, **{(f"x{i}", "a"): 1 for i in range(9)}}
    df = spark.createDataFrame([(a, b, w) for (a, b), w in links.items()], "source string, target string, weight bigint")
    _check(link_influence(df), links)
    assert link_influence(df.limit(0)).count() == 0


def test_influence_sends_no_table_through_the_driver(spark, monkeypatch):
    plans, write = [], DataFrameWriter.parquet

    def noted(writer, *args, **options):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        return write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    found = link_influence(spark.createDataFrame([("a", "b", 1), ("b", "c", 2)], "source string, target string, weight bigint"))
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert len(plans) > 2 and all("SortMergeJoin" in p and "Broadcast" not in p for p in plans)


def test_mention_influence_equals_plain_iteration(spark):
    base = sf_dir("sf0.001")
    links = Counter()
    for r in C.posts(spark, base).select("text", "user.screen_name").collect():
        if r.text is not None and r.screen_name is not None:
            own = r.screen_name.lower()
            links.update((own, h) for h in {h.lower() for h in re.findall(r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)", r.text)} if h != own)
    _check(reports.mention_influence(spark, base), links)


def test_mentions_in_addresses_repeats_and_odd_posts(spark):
    # made-up posts
    rows = [("Me", "@You @you! mail@you.example @me"), ("me", "(@you)"), ("me", None), (None, "@you"), ("you", "@@me_2@x")]
    found = mention_links(spark.createDataFrame(rows, "who string, text string"), author="who")
    assert sorted(map(tuple, found.collect())) == [("me", "you", 2), ("you", "me_2", 1)]
