"""Sketch-based jobs stay within their stated error of the exact answer."""

import numpy as np

from chatterlens.plans import reports, weblogs
from chatterlens.plans.common import DEDUP_POSTS_SQL
from tests.conftest import sf_dir
from tests.oracle import duck


def _close(estimate, exact):
    return abs(estimate - exact) <= (1 if exact < 20 else 0.05 * exact)


def test_hourly_unique_visitors(spark):
    base = sf_dir("sf0.01")
    got = {r["hour_start"]: (r["requests"], r["visitors"]) for r in weblogs.approx_hourly_unique_visitors(spark, base).collect()}
    exact = duck(base).execute(
        f"SELECT date_trunc('hour', ts) h, count(*) n, count(DISTINCT ip) v FROM ({weblogs.ENTRIES_SQL}) "
        "WHERE ip IS NOT NULL AND ts IS NOT NULL GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for h, n, v in exact:
        requests, visitors = got[h.replace(tzinfo=None) if h.tzinfo else h]
        assert requests == n and _close(visitors, v)


def test_daily_hashtag_reach(spark):
    base = sf_dir("sf0.01")
    got = {(r["day"], r["tag"]): (r["posts"], r["reach"]) for r in reports.approx_daily_hashtag_reach(spark, base).collect()}
    exact = duck(base).execute(
        "SELECT day, tag, count(*), count(DISTINCT user_id) FROM (SELECT DISTINCT post_id, CAST(created_at AS DATE) AS day, "
        f"\"user\".id AS user_id, lower(unnest(hashtags)) AS tag FROM ({DEDUP_POSTS_SQL})) WHERE tag IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    assert len(got) == len(exact)
    for day, tag, n, v in exact:
        posts, reach = got[(day, tag)]
        assert posts == n and _close(reach, v)


def test_post_length_quantiles(spark):
    base = sf_dir("sf0.01")
    lengths = duck(base).execute(f"SELECT lang, length(coalesce(text, '')) FROM ({DEDUP_POSTS_SQL})").fetchall()
    groups = {}
    for lang, n in lengths:
        groups.setdefault(lang, []).append(n)
    got = {r["lang"]: r for r in reports.approx_post_length_quantiles(spark, base).collect()}
    assert set(got) == set(groups)
    for lang, values in groups.items():
        values = np.sort(values)
        row = got[lang]
        assert row["posts"] == len(values)
        assert row["p50"] <= row["p90"] <= row["p99"]
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = row[name]
            assert v in set(values.tolist())
            target = int(np.ceil(q * len(values)))
            lo, hi = np.searchsorted(values, v, "left") + 1, np.searchsorted(values, v, "right")
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1
