"""Edge cases of spam rules, keyword matching, log lines, sessions, batches and words."""

import datetime as dt

import pytest
import regex
from pyspark.sql import functions as F

from chatterlens.operators.posts import filter_contains, flag_spam, track_keywords
from chatterlens.operators.sessions import sessionize, track_clickstreams
from chatterlens.operators.trends import capped_batches, running_length_stats, word_counts
from chatterlens.operators.weblogs import access_log_rejects, access_log_table, page_requests
from chatterlens.plans.weblogs import session_length_histogram, top_page_transitions
from chatterlens.schemas import POSTS

T0 = dt.datetime(2024, 5, 10, 12, 0, 0)


def _post(post_id, text="x" * 21, age_h=48, statuses=51, followers=2, friends=100, description="d" * 21, created=T0):
    user = {
        "id": 1, "name": "n", "screen_name": "s", "description": description, "lang": "en", "location": None,
        "verified": False, "friends_count": friends, "favourites_count": 0, "followers_count": followers,
        "statuses_count": statuses, "created_at": created - dt.timedelta(hours=age_h),
    }
    return (post_id, created, created, "en", text, [], user, None, None)


@pytest.mark.parametrize("kwargs,rule", [
    ({"age_h": 47}, "age_ok"),
    ({"statuses": 50}, "posts_ok"),
    ({"followers": 1, "friends": 100}, "ratio_ok"),
    ({"followers": 0, "friends": 0}, "ratio_ok"),
    ({"description": "d" * 20}, "description_ok"),
    ({"description": None}, "description_ok"),
    ({"text": "#a #b #c #d #e and more words"}, "tags_ok"),
    ({"text": "x" * 20}, "length_ok"),
    ({"text": "win now, Follow+RT quickly please"}, "phrase_ok"),
    ({"text": None}, "length_ok"),
])
def test_each_spam_rule_fires_alone(spark, kwargs, rule):
    df = spark.createDataFrame([_post(1, **kwargs)], POSTS)
    row = flag_spam(df).first()
    assert row["spam"] is True
    failed = [r for r in ["age_ok", "posts_ok", "ratio_ok", "description_ok", "tags_ok", "length_ok", "phrase_ok"] if not row[r]]
    assert failed == [rule]


def test_clean_boundary_post(spark):
    df = spark.createDataFrame([_post(1, text="#a #b #c #d " + "y" * 9), _post(2, friends=0, followers=1)], POSTS)
    assert [r["spam"] for r in flag_spam(df).orderBy("post_id").collect()] == [False, False]


def test_whole_term_matching(spark):
    texts = ["#Hexfall rocks", "hexfall!", "hexfalls and store", "a pro-arena night", "dusk  borne", "Dusk Borne", None]
    df = spark.createDataFrame(list(enumerate(texts)), "post_id long, text string")
    got = {r["post_id"]: r["matched"] for r in track_keywords(df, ["hexfall", "ore", "pro-arena", "arena", "dusk borne"]).collect()}
    assert got == {0: ["hexfall"], 1: ["hexfall"], 3: ["arena", "pro-arena"], 5: ["dusk borne"]}


def test_substring_needles(spark):
    df = spark.createDataFrame([(1, "the STORE"), (2, None), (3, "nothing")], "post_id long, text string")
    got = {r["post_id"]: r["matched"] for r in filter_contains(df, ["ore", "", "Store", "ORE"]).collect()}
    assert got == {1: ["ore", "store"]}


# Made-up log lines for the test, including malformed ones.
LINES = [
    ("f", 1, '10.0.0.1 - - [29/Nov/2015:03:50:05 +0000] "GET /a HTTP/1.1" 200 55 "-" "UA"'),
    ("f", 2, '10.0.0.1 - - [29/Nov/2015:04:00:00 +0700] "GET /b HTTP/1.1" 404 - "-" "UA"'),
    ("f", 3, '10.0.0.2 - - [29/Nov/2015:04:10:00 +0000] "-" 400 0 "-" "-"'),
    ("f", 4, '10.0.0.4 - - [29/Nov/2015:04:50:00] "GET /f HTTP/1.1" 200 1 "-" "UA"'),
    ("f", 5, ' - - [29/Nov/2015:03:50:05 +0000] "GET /a HTTP/1.1" 200 55 "-" "UA"'),
    ("f", 6, '::1 - - [29/Nov/2015:03:50:05 +0000] "GET /a HTTP/1.1" 200 55 "-" "UA"'),
    ("f", 7, '10.0.0.1 - - [29/Nov/2015:03:50:05 +0000] "GET /a HTTP/1.1" 200 55'),
    ("f", 8, '10.0.0.1 - - [32/Nov/2015:03:50:05 +0000] "GET /a?q="x" HTTP/1.1" 200 55 "-" "UA"'),
    ("f", 9, ""),
    ("f", 10, '10.0.0.9 - - [29/Nov/2015:03:50:05 +0000] "GET /z HTTP/1.1" 200 5 "-" "U\u0001A"'),
]


def test_access_log_lines(spark):
    lines = spark.createDataFrame(LINES, "source_file string, byte_offset long, value string")
    rows = {r["byte_offset"]: r for r in access_log_table(lines, keep=("byte_offset",)).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 8, 10]
    assert rows[10]["agent"] == "U\u0001A" and rows[10]["status"] == 200
    assert rows[1]["ts"] == dt.datetime(2015, 11, 29, 3, 50, 5) and rows[1]["bytes"] == 55
    assert rows[2]["ts"] == dt.datetime(2015, 11, 29, 4, 0, 0) and rows[2]["bytes"] is None
    assert rows[4]["ts"] is None
    assert rows[5]["ip"] is None
    assert rows[8]["ts"] is None and rows[8]["request"] == 'GET /a?q="x" HTTP/1.1'
    rejects = sorted(r["byte_offset"] for r in access_log_rejects(lines).collect())
    assert rejects == [6, 7, 9]
    urls = {r["byte_offset"]: r["url"] for r in page_requests(access_log_table(lines, keep=("byte_offset",))).collect()}
    assert urls == {1: "/a", 2: "/b", 3: "[error]", 10: "/z"}


def _requests(spark, rows):
    return spark.createDataFrame(
        [("f", i, ip, ts, url) for i, (ip, ts, url) in enumerate(rows)],
        "source_file string, byte_offset long, ip string, ts timestamp, url string",
    )


def test_session_gap_is_strictly_more_than_thirty_minutes(spark):
    t = dt.datetime(2024, 5, 6)
    rows = [("a", t, "/1"), ("a", t + dt.timedelta(minutes=30), "/2"), ("a", t + dt.timedelta(minutes=60, seconds=1), "/3")]
    got = sorted((r["session_length"], r["clickstream"]) for r in sessionize(_requests(spark, rows)).collect())
    assert got == [(1, ["/3"]), (2, ["/1", "/2"])]


def test_clickstream_keeps_first_ten(spark):
    t = dt.datetime(2024, 5, 6)
    rows = [("a", t + dt.timedelta(seconds=i), f"/{i + 1}") for i in range(12)]
    sessions = sessionize(_requests(spark, rows)).collect()
    assert [(s["session_length"], s["clickstream"]) for s in sessions] == [(12, [f"/{i}" for i in range(1, 11)])]
    states = track_clickstreams(_requests(spark, rows)).orderBy("request_count").collect()
    assert [s["request_count"] for s in states] == list(range(1, 13))
    assert states[2]["clickstream"] == ["/1", "/2", "/3"]
    assert states[11]["clickstream"] == states[9]["clickstream"]


def test_busy_address_split_over_cells_matches_plain_order(spark):
    t = dt.datetime(2024, 5, 6)
    rows = [("hot", t + dt.timedelta(seconds=i // 3), f"/{i % 7}") for i in range(300)] + [("cold", t, "/x")]
    states = track_clickstreams(_requests(spark, rows)).where(F.col("ip") == "hot").orderBy("request_count").collect()
    assert [s["request_count"] for s in states] == list(range(1, 301))
    ordered = sorted(rows[:300], key=lambda r: (r[1], r[2]))
    assert states[-1]["clickstream"] == [r[2] for r in ordered[:10]]


def test_page_moves_and_session_lengths_of_odd_log_lines(spark, scratch_dir):
    # made-up log lines: shipped twice, without address, time or page, and on the edges of cells and sessions
    line = '{} - - [29/Nov/2015:{} +0000] "{}" 200 5 "-" "UA"'
    lines = [line.format(*x) for x in [
        ("10.0.0.1", "03:04:59", "GET /a HTTP/1.1"), ("10.0.0.1", "03:05:00", "GET /b HTTP/1.1"), ("10.0.0.1", "03:05:00", "GET /b HTTP/1.1"),
        ("10.0.0.1", "03:35:00", "-"), ("10.0.0.1", "04:05:01", "GET /a HTTP/1.1"), ("10.0.0.1", "04:05:02", "GET /b HTTP/1.1"),
        ("", "03:04:59", "GET /a HTTP/1.1"), ("", "03:04:59", "GET /b HTTP/1.1"),
        ("10.0.0.2", "25:00:00", "GET /a HTTP/1.1"), ("10.0.0.2", "25:00:00", "GET /b HTTP/1.1"), ("10.0.0.2", "03:00:00", "GET /c HTTP/1.1")]]
    rows = [("f", i, value) for i, value in enumerate([*lines, "", "no log line"])]
    spark.createDataFrame(rows + rows[:4], "source_file string, byte_offset long, value string").write.parquet(f"{scratch_dir}/access_lines.parquet")
    got = [tuple(r) for r in top_page_transitions(spark, scratch_dir).collect()]
    assert got == [("/a", "/b", 2), ("/b", "/b", 1), ("/b", "[error]", 1)]
    lengths = sorted(tuple(r) for r in session_length_histogram(spark, scratch_dir).collect())
    assert lengths == [(1, 1, 1 / 3), (2, 1, 1 / 3), (4, 1, 1 / 3)]
    spark.createDataFrame(rows[-2:], "source_file string, byte_offset long, value string").write.parquet(f"{scratch_dir}/none/access_lines.parquet")
    assert session_length_histogram(spark, f"{scratch_dir}/none").collect() == []


def test_capped_batches_write_the_batch_that_passes_the_cap(spark):
    t = dt.datetime(2024, 5, 6)
    rows, pid = [], 0
    for sec, n in enumerate([600, 400, 5, 7]):
        for _ in range(n):
            rows.append((pid, t + dt.timedelta(seconds=sec)))
            pid += 1
    df = spark.createDataFrame(rows, "post_id long, received_at timestamp")
    assert capped_batches(df, 1000).count() == 1005
    assert capped_batches(df, 5000).count() == 1012


def test_running_length_stats_skip_empty_seconds(spark):
    t = dt.datetime(2024, 5, 6)
    rows = [(1, t, "abc"), (2, t, "abcd"), (3, t + dt.timedelta(seconds=1), None), (4, t + dt.timedelta(seconds=2), "x" * 10)]
    df = spark.createDataFrame(rows, "post_id long, received_at timestamp, text string")
    got = [(r["total_posts"], r["total_chars"], r["average_length"]) for r in running_length_stats(df).orderBy("batch_start").collect()]
    assert got == [(2, 7, 3), (3, 17, 5)]


def test_word_counts_split_the_java_way(spark):
    df = spark.createDataFrame([("A  a b ",), ("",), ("   ",)], "value string")
    got = {r["word"]: r["count"] for r in word_counts(df).collect()}
    assert got == {"a": 2, "": 2, "b": 1}


def whole_terms(text, terms):
    """The terms in a text with no letter or digit right beside them, one by one."""
    word = r"[\p{L}\p{Nd}]"
    low = (text or "").lower()
    return sorted(t for t in terms if regex.search(f"(?<!{word}){regex.escape(t)}(?!{word})", low))


def test_whole_terms_equal_brute_force(spark):
    # made-up texts probing boundaries, punctuation-led terms and overlapping terms
    texts = ["#Hexfall rocks", "hexfall!", "hexfalls and store", "a pro-arena night", "dusk  borne", "Dusk Borne",
             None, "", "x -ore- y", "(ore) and #tag", "arena,arena", "ärena Ärena", "a -- b", "a--b", "say c++ \\e :)"]
    terms = ["hexfall", "ore", "pro-arena", "arena", "dusk borne", "#tag", "-ore-", "ärena", "--", "c++", "\\e", ":)", "[x"]
    df = spark.createDataFrame(list(enumerate(texts)), "post_id long, text string")
    expected = {i: found for i, t in enumerate(texts) if (found := whole_terms(t, terms))}
    for given in (terms, spark.createDataFrame([(t,) for t in terms], "term string")):
        assert {r["post_id"]: r["matched"] for r in track_keywords(df, given).collect()} == expected
    assert track_keywords(df, []).count() == 0


def test_terms_and_needles_on_posts_equal_brute_force(spark):
    from chatterlens.plans import common as C
    from tests.conftest import sf_dir

    base = sf_dir("sf0.01")
    posts = C.posts(spark, base).select("post_id", "text").cache()
    texts = {r["post_id"]: r["text"] for r in posts.collect()}
    terms = [r["term"] for r in C.terms(spark, base).collect()]
    found = {r["post_id"]: r["matched"] for r in track_keywords(posts, C.terms(spark, base)).collect()}
    assert found == {i: m for i, t in texts.items() if (m := whole_terms(t, terms))}
    needles = [*terms, "a", "Ab", "ไทย", ""]
    found = {r["post_id"]: r["matched"] for r in filter_contains(posts, needles).collect()}
    lowered = sorted({n.lower() for n in needles if n})
    assert found == {i: m for i, t in texts.items() if (m := [n for n in lowered if n in (t or "").lower()])}
    posts.unpersist()


def test_ranking_per_boundary_equals_ranking_every_window(spark):
    from chatterlens.operators.trends import hashtag_counts, hashtag_occurrences, sliding_top_k, trending_hashtags
    from chatterlens.plans import common as C
    from tests.conftest import sf_dir
    from tests.oracle import spark_rows

    posts = C.posts(spark, sf_dir("sf0.001")).select("created_at", "text")
    cols = ["window_start", "window_end", "tag", "count", "rank"]
    fast = sorted(spark_rows(sliding_top_k(hashtag_occurrences(posts), "tag", 10), cols), key=repr)
    every = sorted(spark_rows(trending_hashtags(hashtag_counts(posts), 10), cols), key=repr)
    assert fast == every


def test_only_keys_that_can_rank_are_matched_to_windows(spark):
    from chatterlens.operators.trends import _contenders, hashtag_counts, hashtag_occurrences, sliding_top_k, trending_hashtags

    # forty tags that stay level for a minute, and one that is busier for its first half only
    level = [(0, f"#t{i:02}", i % 20, 0, 60) for i in range(40)]
    spans = spark.createDataFrame([*level, (0, "#up", 30, 0, 30), (0, "#up", 1, 30, 60)], "part long, tag string, count long, point long, next long")
    assert sorted(r["tag"] for r in _contenders(spans, "tag", 3, 60).collect()) == ["#t18", "#t19", "#t39", "#up"]
    # equal counts, repeated posts, missing texts and times
    texts = ["#a #b #b", "#c", None, "", "#d #A #a!", "# #a"]
    rows = [(T0 + dt.timedelta(seconds=7 * i % 400, milliseconds=i), texts[i % 6]) for i in range(90)] + [(None, "#a"), (T0, "#a"), (T0, "#a")]
    posts = spark.createDataFrame(rows, "created_at timestamp, text string")
    for k in (1, 3):
        fast = sliding_top_k(hashtag_occurrences(posts), "tag", k)
        assert sorted(fast.collect()) == sorted(trending_hashtags(hashtag_counts(posts), k).select(fast.columns).collect())
    unknown = hashtag_occurrences(posts).withColumn("tag", F.nullif("tag", F.lit("#a")))
    least = sliding_top_k(unknown, "tag", 2).where(F.col("tag").isNull())
    assert least.count() > 0 and least.agg(F.max("rank")).first()[0] <= 2


def test_endless_sessions_are_carried_as_one_row(spark):
    from chatterlens.operators.sessions import CARRIED, carry_sessions

    # made-up visitors: one never pauses, one comes back after an hour, one left early
    seen = [("crawler", 20 * i) for i in range(1500)] + [("guest", 60 * i) for i in (1, 2, 300, 301, 420)] + [("gone", 5)]
    rows = [(ip, T0 + dt.timedelta(seconds=s), f"/{ip}/{s % 7}", "f", n) for n, (ip, s) in enumerate(seen)]
    requests = spark.createDataFrame(rows, "ip string, ts timestamp, url string, source_file string, byte_offset bigint")
    start = requests.agg(F.min(F.unix_micros("ts"))).first()[0]
    time, carried, since = F.unix_micros("ts"), spark.createDataFrame([], CARRIED), start
    for until in (start + h * 3600 * 1_000_000 for h in (1, 3, 5)):
        carried = carry_sessions(requests.where((time >= since) & (time < until)), carried, until)
        since = until
    assert sorted((r["ip"], r["n"]) for r in carried.collect()) == [("crawler", 900)]
    later = requests.where(time >= since)
    key = lambda df: sorted(map(str, df.collect()))
    assert key(sessionize(later, carried=carried)) == key(sessionize(requests).where(F.unix_micros("last_seen") >= since))
    assert key(track_clickstreams(later, carried=carried)) == key(track_clickstreams(requests).where(time >= since))
