"""Inputs shared by the jobs: de-duplicated posts, the lexicon and tracked terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatterlens.operators.posts import gather_hits, term_hits
from chatterlens.sources.lexicon import load_lexicon, term_table
from chatterlens.sources.posts import first_deliveries, ingest_posts, ingest_posts_where
from chatterlens.sources.tables import read_table


def posts(spark: SparkSession, base: str) -> DataFrame:
    """Posts, one row per post_id (its first delivery)."""
    return ingest_posts(read_table(spark, base, "posts"))


def posts_where(spark: SparkSession, base: str, condition, columns: list | None = None) -> DataFrame:
    """Posts (first deliveries) that satisfy a selective ``condition``; see
    :func:`chatterlens.sources.posts.ingest_posts_where`. ``columns`` (which must
    keep ``post_id``, ``received_at`` and what ``condition`` reads) narrows the scan
    to nested fields that the join would otherwise read whole."""
    posts = read_table(spark, base, "posts")
    if columns is not None:
        posts = posts.select(*columns)
    return ingest_posts_where(posts, condition)


def lexicon(spark: SparkSession, base: str) -> DataFrame:
    return load_lexicon(read_table(spark, base, "word_lists"))


def terms(spark: SparkSession, base: str) -> DataFrame:
    """Tracked terms, one per row."""
    return term_table(read_table(spark, base, "track_terms"))


def tracked_posts(spark: SparkSession, base: str, condition=None, columns: list | None = None) -> DataFrame:
    """First deliveries mentioning a tracked term (and meeting ``condition``), with the
    sorted ``matched`` terms. Terms are looked up at the scan, before anything is shuffled.
    ``columns`` narrows the scan as in :func:`posts_where` (keep ``text``)."""
    delivered = read_table(spark, base, "posts")
    if columns is not None:
        delivered = delivered.select(*columns)
    wanted = delivered if condition is None else delivered.where(condition)
    return gather_hits(first_deliveries(term_hits(wanted, terms(spark, base)), delivered))


# SQL fragments shared by the result statements of the jobs (DuckDB dialect).
DEDUP_POSTS_SQL = (
    "SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1"
)
LEXICON_SQL = """
SELECT word,
       CASE WHEN bool_or(list_name = 'positive') THEN 1
            WHEN bool_or(list_name = 'negative') THEN -1 ELSE 0 END AS polarity,
       bool_or(list_name = 'stop') AS is_stop
FROM word_lists GROUP BY word
"""
# One row with the scoring sets: positive and negative words that are not stop words.
SCORING_SETS_SQL = f"""
SELECT list(word) FILTER (WHERE polarity = 1 AND NOT is_stop) AS pos,
       list(word) FILTER (WHERE polarity = -1 AND NOT is_stop) AS neg
FROM ({LEXICON_SQL})
"""
TERMS_SQL = "SELECT DISTINCT lower(trim(term, ' ')) AS term FROM track_terms WHERE trim(term, ' ') <> ''"
# Whole-term test of a lower-cased text against a lower-cased term: split the text at
# the term's occurrences and accept one whose neighbouring characters are neither
# letters nor digits (a constant pattern, so the engine compiles it once).
TERM_MATCH_SQL = (
    "list_bool_or(list_transform(range(1, len(string_split(lower(p.text), t.term))), "
    "lambda k: NOT regexp_matches(right(string_split(lower(p.text), t.term)[k], 1), '[\\p{L}\\p{Nd}]') "
    "AND NOT regexp_matches(left(string_split(lower(p.text), t.term)[k + 1], 1), '[\\p{L}\\p{Nd}]')))"
)
# Sentences of a text, its per-sentence classes and the weighted mean (DuckDB lists).
SENTENCES_SQL = (
    "list_filter(string_split(regexp_replace(coalesce({text}, ''), '([.!?])[ \\t\\n\\v\\f\\r]+', "
    "'\\1' || chr(1), 'g'), chr(1)), lambda s: NOT regexp_full_match(s, '[ \\t\\n\\v\\f\\r]*'))"
)
SENTENCE_CLASS_SQL = (
    "greatest(0, least(4, 2 + len(list_filter(regexp_extract_all(lower(s), '[a-z]+'), "
    "lambda w: list_contains(coalesce(sets.pos, []), w))) - len(list_filter(regexp_extract_all(lower(s), '[a-z]+'), "
    "lambda w: list_contains(coalesce(sets.neg, []), w)))))"
)
LABEL_SQL = """CASE WHEN {w} <= 0 OR {w} >= 5 THEN 'NOT_UNDERSTOOD' WHEN {w} < 1 THEN 'VERY_NEGATIVE'
  WHEN {w} < 2 THEN 'NEGATIVE' WHEN {w} < 3 THEN 'NEUTRAL' WHEN {w} < 4 THEN 'POSITIVE' ELSE 'VERY_POSITIVE' END"""
SCORE_SQL = """CASE WHEN {w} <= 0 OR {w} >= 5 THEN 0.0 WHEN {w} < 1 THEN 1.0 WHEN {w} < 2 THEN 2.0
  WHEN {w} < 3 THEN 3.0 WHEN {w} < 4 THEN 4.0 ELSE 5.0 END"""
# Word-list score of a post's text (letters-only single-space pieces).
WORD_SCORE_SQL = (
    "(len(list_filter(list_transform(string_split(coalesce({text}, ''), ' '), lambda x: lower(x)), "
    "lambda w: regexp_full_match(w, '[a-z]+') AND list_contains(coalesce(sets.pos, []), w))) - "
    "len(list_filter(list_transform(string_split(coalesce({text}, ''), ' '), lambda x: lower(x)), "
    "lambda w: regexp_full_match(w, '[a-z]+') AND list_contains(coalesce(sets.neg, []), w))))"
)
