"""Randomised checks of the skew-safe algorithms against plain single-machine versions.

Inputs are generated: a few addresses or tags, one of them hot, times packed into a
short span so gaps, cell edges and ties all occur.
"""

import datetime as dt
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chatterlens.operators.sessions import page_transitions, sessionize, track_clickstreams
from chatterlens.operators.trends import sliding_counts, sliding_top_k

T0 = dt.datetime(2024, 5, 6, 0, 0, 0)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

requests_strategy = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "a", "b"]),
        st.integers(min_value=0, max_value=3 * 3600),          # seconds after T0
        st.sampled_from([0, 0, 0, 250_000]),                    # sub-second part, ties likely
        st.sampled_from(["/", "/a", "/b", "/c"]),
    ),
    min_size=1, max_size=120,
)


def _requests(spark, rows):
    data = [("f", i, ip, T0 + dt.timedelta(seconds=s, microseconds=us), url) for i, (ip, s, us, url) in enumerate(rows)]
    return data, spark.createDataFrame(data, "source_file string, byte_offset long, ip string, ts timestamp, url string")


def _brute_sessions(data, gap=dt.timedelta(minutes=30)):
    by_ip = defaultdict(list)
    for r in data:
        by_ip[r[2]].append(r)
    sessions, states, transitions = [], {}, Counter()
    for ip, rows in by_ip.items():
        rows.sort(key=lambda r: (r[3], r[4], r[0], r[1]))
        current = []
        for r in rows + [None]:
            if r is None or (current and r[3] - current[-1][3] > gap):
                urls = [x[4] for x in current]
                sessions.append((ip, current[0][3], current[-1][3], len(current), tuple(urls[:10])))
                for i, x in enumerate(current):
                    states[(x[0], x[1])] = (current[0][3], i + 1, tuple(urls[:min(i + 1, 10)]))
                transitions.update(zip(urls, urls[1:]))
                current = []
            if r is not None:
                current.append(r)
    return sorted(sessions), states, transitions


@SETTINGS
@given(rows=requests_strategy)
def test_sessions_states_and_transitions_match_brute_force(spark, rows):
    data, df = _requests(spark, rows)
    sessions, states, transitions = _brute_sessions(data)
    got = sorted((r["ip"], r["first_seen"], r["last_seen"], r["session_length"], tuple(r["clickstream"]))
                 for r in sessionize(df).collect())
    assert got == sessions
    got_states = {(r["source_file"], r["byte_offset"]): (r["session_start"], r["request_count"], tuple(r["clickstream"]))
                  for r in track_clickstreams(df).collect()}
    assert got_states == states
    got_moves = Counter({(r["from_url"], r["to_url"]): r["count"] for r in page_transitions(df).collect()})
    assert got_moves == transitions


events_strategy = st.lists(
    st.tuples(st.sampled_from(["#x", "#x", "#y", "#z", "#w"]), st.integers(min_value=0, max_value=900)),
    min_size=1, max_size=60,
)


@SETTINGS
@given(rows=events_strategy)
def test_sliding_counts_and_top_k_match_brute_force(spark, rows):
    df = spark.createDataFrame([(T0 + dt.timedelta(seconds=s, milliseconds=7), tag) for tag, s in rows], "ts timestamp, tag string")
    size, k = 60, 2
    counts = Counter()
    for tag, s in rows:
        for start in range(s - size + 1, s + 1):
            counts[(start, tag)] += 1
    got = {(int(r["window_start"].timestamp() - T0.timestamp()), r["tag"]): r["count"]
           for r in sliding_counts(df, "tag", size_s=size).collect()}
    assert got == dict(counts)
    by_window = defaultdict(list)
    for (start, tag), c in counts.items():
        by_window[start].append((-c, tag))
    expected = {(start, tag): (rank + 1, -negc) for start, items in by_window.items()
                for rank, (negc, tag) in enumerate(sorted(items)[:k])}
    top = {(int(r["window_start"].timestamp() - T0.timestamp()), r["tag"]): (r["rank"], r["count"])
           for r in sliding_top_k(df, "tag", k=k, size_s=size).collect()}
    assert top == expected
