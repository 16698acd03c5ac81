"""Online learners against a brute-force single-machine version, plus parsing and
the nearest-centre rule."""

import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chatterlens.operators import online as O
from chatterlens.plans import learners
from chatterlens.sources.feeds import parse_labeled_points, parse_vectors
from tests import brute_learners as B
from tests.conftest import sf_dir


def test_vector_and_labeled_line_forms(spark):
    vectors = ["[1,2]", " [ 1.5e+02 , -3 ] ", "[1,2,3]", "[1]", "[a,2]", "[1,2", "", None]
    got = [r["features"] for r in parse_vectors(spark.createDataFrame([(v,) for v in vectors], "value string")).collect()]
    assert got == [[1.0, 2.0], [150.0, -3.0], None, None, None, None, None, None]
    labeled = ["(1.0,[2,3])", "-0.5,1.25", " 2 , 1 2 3 ", "(1,[])", "1;2", "x,1", "(1,[2,3]", "1,"]
    rows = parse_labeled_points(spark.createDataFrame([(v,) for v in labeled], "value string")).collect()
    assert [(r["label"], r["features"], r["valid"]) for r in rows] == [
        (1.0, [2.0, 3.0], True), (-0.5, [1.25], True), (2.0, [1.0, 2.0, 3.0], True),
        (None, None, False), (None, None, False), (None, None, False), (None, None, False), (None, None, False),
    ]


def test_nearest_center_lowest_index_on_tie(spark):
    df = spark.createDataFrame([([1.0, 0.0],), ([0.0, 0.0],)], "features array<double>")
    centers = F.array(F.array(F.lit(0.0), F.lit(0.0)), F.array(F.lit(2.0), F.lit(0.0)))
    assert [r[0] for r in df.select(O.nearest_center(F.col("features"), centers)).collect()] == [0, 0]


def test_split_rule_revives_a_dead_cluster():
    model = O.KMeansModel(centers=np.array([[0.0, 0.0], [10.0, 10.0]]), weights=np.zeros(2))
    O.apply_cluster_sums(model, np.array([2, 0]), np.array([[3.0, 3.0], [0.0, 0.0]]))
    assert model.weights.tolist() == [1.0, 1.0]
    assert np.allclose(model.centers[0], [1.5, 1.5]) and np.allclose(model.centers[1], [1.5, 1.5])
    assert model.centers[0][0] > model.centers[1][0]


def test_kmeans_versions_match_brute_force(spark):
    base = sf_dir("sf0.001")
    feed = pd.read_parquet(f"{base}/cluster_feed.parquet")
    init, expected = B.kmeans_brute_force(feed)
    got = learners.kmeans_model_versions(spark, base).toPandas().sort_values(["batch_start", "cluster"])
    assert len(got) == 5 * len(expected)
    exp_centers = np.concatenate([v[1] for v in expected])
    assert np.allclose(np.array(got["center"].tolist()), exp_centers, rtol=1e-12, atol=1e-9)
    assert np.allclose(got["weight"].values, np.concatenate([v[2] for v in expected]))


def test_kmeans_is_the_same_however_many_batches_are_guessed_ahead(spark):
    points = learners._train_points(spark, sf_dir("sf0.001")).orderBy("line_id").limit(40)
    single, _ = O.kmeans_versions(spark, points, ahead=1)
    many, _ = O.kmeans_versions(spark, points)
    a = single.toPandas().sort_values(["batch_start", "cluster"])
    b = many.toPandas().sort_values(["batch_start", "cluster"])
    assert len(a) == len(b) > 0
    assert np.allclose(np.array(a["center"].tolist()), np.array(b["center"].tolist()), rtol=1e-9)
    assert np.allclose(a["weight"].values, b["weight"].values)


def test_kmeans_times_do_not_depend_on_the_hosts_zone(spark, monkeypatch):
    points = learners._train_points(spark, sf_dir("sf0.001")).orderBy("line_id").limit(40)
    expected = {r[0] for r in points.select(F.unix_micros("batch_start")).collect()}
    monkeypatch.setenv("TZ", "Asia/Bangkok")
    time.tzset()
    try:
        versions, _ = O.kmeans_versions(spark, points)
        assert {r[0] for r in versions.select(F.unix_micros("batch_start")).collect()} == expected
    finally:
        monkeypatch.undo()
        time.tzset()


def test_kmeans_labels_use_the_model_of_their_second(spark):
    base = sf_dir("sf0.001")
    feed = pd.read_parquet(f"{base}/cluster_feed.parquet")
    init, versions = B.kmeans_brute_force(feed)
    times = [v[0] for v in versions]
    score = feed[feed.channel == "score"].copy()
    score["parsed"] = score.value.map(B.parse_labeled)
    score = score[score.parsed.map(lambda p: p is not None and len(p[1]) == 2)]
    got = {r["line_id"]: r for r in learners.streaming_kmeans_labels(spark, base).collect()}
    assert len(got) == len(score)
    for row in score.itertuples():
        sec = row.received_at.floor("s")
        applied = [i for i, t in enumerate(times) if t <= sec]
        centers = versions[applied[-1]][1] if applied else init
        d = ((np.array(row.parsed[1]) - centers) ** 2).sum(axis=1)
        g = got[row.line_id]
        assert g["label"] == int(row.parsed[0])
        assert g["cluster"] == int(np.argmin(d)) or abs(d[g["cluster"]] - d.min()) <= 1e-9 * d.min()
        assert (g["model_batch"] is None) == (not applied)


def test_regression_versions_match_brute_force(spark):
    base = sf_dir("sf0.001")
    expected = B.regression_brute_force(pd.read_parquet(f"{base}/regression_feed.parquet"))
    got = learners.regression_model_versions(spark, base).toPandas().sort_values("batch_start")
    assert len(got) == len(expected)
    assert np.allclose(got["weight"].values, [e[1] for e in expected], atol=1e-12)
    assert np.allclose(got["intercept"].values, [e[2] for e in expected], atol=1e-12)
    assert got["points"].tolist() == [e[3] for e in expected]


def test_regression_predictions_and_errors(spark):
    base = sf_dir("sf0.001")
    versions = learners.regression_model_versions(spark, base).toPandas()
    preds = learners.streaming_regression_predictions(spark, base).toPandas()
    feed = pd.read_parquet(f"{base}/regression_feed.parquet").set_index("line_id")
    for row in preds.itertuples():
        sec = feed.loc[row.line_id, "received_at"].floor("s")
        applied = versions[versions.batch_start <= sec.tz_localize(None)]
        w, b = (applied.iloc[-1].weight, applied.iloc[-1].intercept) if len(applied) else (0.0, 0.0)
        x = B.parse_labeled(feed.loc[row.line_id, "value"])[1][0]
        assert row.prediction == pytest.approx(w * x + b, abs=1e-12)
    errors = learners.regression_batch_errors(spark, base).toPandas()
    assert errors.points.sum() == len(preds)


def test_regression_without_intercept_keeps_it_at_zero():
    theta = O.regression_step(np.zeros(2), 3, 6.0, 14.0, 12.0, 28.0, intercept=False)
    assert theta[1] == 0.0 and theta[0] > 0
