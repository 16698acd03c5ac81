"""Physical-plan properties: terms and word lists are looked up by joins that no list size
changes, filters reach the Parquet scan, and the log grammar runs once per line."""

import re

from pyspark.sql import functions as F

from chatterlens.operators.posts import filter_contains, filter_language, track_keywords
from chatterlens.operators.sentiment import lexicon_sentiment, sentiment_records
from chatterlens.operators.weblogs import access_log_table
from chatterlens.plans import common as C
from chatterlens.plans import posts as P
from chatterlens.plans import weblogs
from chatterlens.sources.tables import read_table
from tests.conftest import sf_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _nodes(df) -> list[str]:
    """Names of the logical operators, top down. How Spark runs a join is left to it."""
    return re.findall(r"^[\s:+\-]*([A-Z]\w+)", df._jdf.queryExecution().optimizedPlan().toString(), re.M)


def test_word_lists_are_looked_up_without_python_or_shuffled_texts(spark):
    base = sf_dir("sf0.001")
    posts = C.posts(spark, base).select("post_id", "text")
    plan = _plan(lexicon_sentiment(posts, C.lexicon(spark, base)))
    assert not any(node in plan for node in PYTHON_NODES)
    # texts move once, by post, for the first delivery; scores are summed in that layout
    assert set(re.findall(r"Exchange hashpartitioning\((\w+)#", plan)) == {"post_id", "word"}
    assert "Window" in plan and "SortMergeJoin" not in plan.split("Window")[-1]


def test_terms_are_looked_up_before_posts_are_shuffled(spark):
    posts = read_table(spark, sf_dir("sf0.001"), "posts").select("post_id", "lang", "text")
    plan = _plan(track_keywords(filter_language(posts, "en"), ["hexfall", "ore"]))
    assert plan.index("Exchange hashpartitioning(post_id") < plan.index("BroadcastHashJoin")
    assert "EqualTo(lang,en)" in plan or "In(lang, [en])" in plan


def test_no_list_size_changes_a_plan(spark, scratch_dir, size=20_000):
    posts = read_table(spark, sf_dir("sf0.001"), "posts")
    lists = {}
    for n in (3, size):
        rows = spark.range(n).select(F.concat(F.lit("w"), F.col("id").cast("string")).alias("word"), F.lit(1).alias("polarity"), F.lit(False).alias("is_stop"))
        rows.write.parquet(f"{scratch_dir}/{n}")
        lists[n] = spark.read.parquet(f"{scratch_dir}/{n}")
    for make in (lambda w: track_keywords(posts, w.select("word")), lambda w: filter_contains(posts, w.select("word")),
                 lambda w: lexicon_sentiment(posts, w), lambda w: sentiment_records(posts, w.select("word"), w)):
        assert _nodes(make(lists[3])) == _nodes(make(lists[size]))


def test_language_filter_reaches_the_scan(spark):
    df = P.thai_author_records(spark, sf_dir("sf0.001"))
    assert "EqualTo(lang,th)" in _plan(df)


def test_log_grammar_runs_once_per_line(spark):
    lines = read_table(spark, sf_dir("sf0.001"), "access_lines")
    entries = access_log_table(lines).where(F.col("ip").isNotNull() & F.col("ts").isNotNull()).select("ip", "ts")
    plan = _plan(entries)
    assert plan.count("regexp_replace(") == 1


def _shuffles(df) -> list[str]:
    """Keys of the shuffles that ran, without those whose output was used again."""
    df.collect()
    ran = _plan(df).split("== Initial Plan ==")[0]
    return re.findall(r"\+- Exchange hashpartitioning\((.*?), \d+\), [A-Z_]+", re.sub(r"#\d+L?", "", ran))


def test_page_moves_deal_out_the_requests_once(spark):
    moves = weblogs.top_page_transitions(spark, sf_dir("sf0.001"))
    keys = _shuffles(moves)
    assert sorted(k.split(",")[0] for k in keys) == ["from_url", "ip", "ip", "ip"]
    assert len([k for k in keys if "byte_offset" in k]) == len([k for k in keys if "FLOOR" in k]) == 1
    assert _plan(moves).split("== Initial Plan ==")[0].count("FileScan") == 1


def test_session_lengths_are_counted_without_ranking_pages(spark):
    lengths = weblogs.session_length_histogram(spark, sf_dir("sf0.001"))
    keys = _shuffles(lengths)
    assert sorted(k.split(",")[0] for k in keys) == ["ip", "ip", "ip", "session_length"]
    ran = _plan(lengths).split("== Initial Plan ==")[0]
    assert ran.count("FileScan") == 1 and "Join" not in ran
