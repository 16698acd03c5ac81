"""Jobs that select, enrich and flag posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatterlens.functions.text import code_points, utf16_units
from chatterlens.operators import posts as P
from chatterlens.plans import common as C
from chatterlens.plans.common import DEDUP_POSTS_SQL, TERM_MATCH_SQL, TERMS_SQL
from chatterlens.sources.posts import first_deliveries
from chatterlens.sources.tables import read_table


def filter_posts_by_language(spark: SparkSession, base: str, langs: tuple[str, ...] = ("en", "th")) -> DataFrame:
    """Posts whose source language tag is exactly one of ``langs`` (no detection)."""
    return C.posts_where(spark, base, F.col("lang").isin(list(langs))).select("post_id", "lang", "text")


FILTER_POSTS_BY_LANGUAGE_SQL = f"""
SELECT post_id, lang, text FROM ({DEDUP_POSTS_SQL}) WHERE lang IN ('en', 'th')
"""


def post_creation_times(spark: SparkSession, base: str) -> DataFrame:
    """Each post's creation time (UTC)."""
    return C.posts(spark, base).select("post_id", "created_at")


POST_CREATION_TIMES_SQL = f"SELECT post_id, created_at FROM ({DEDUP_POSTS_SQL})"


def post_text_lengths(spark: SparkSession, base: str) -> DataFrame:
    """Text length in code points and in UTF-16 units (an astral emoji counts 2)."""
    return C.posts(spark, base).select(
        "post_id", code_points("text").alias("length_chars"), utf16_units("text").alias("length_utf16")
    )


POST_TEXT_LENGTHS_SQL = f"""
SELECT post_id, CAST(length(coalesce(text, '')) AS INTEGER) AS length_chars,
       CAST(length(coalesce(text, '')) + length(regexp_replace(coalesce(text, ''), '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')) AS INTEGER) AS length_utf16
FROM ({DEDUP_POSTS_SQL})
"""


def post_text_preview(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Up to ``n`` posts of each one-second arrival batch (lowest post ids shown).

    The per-batch limit runs partially on the map side before the shuffle, so a
    busy second never ships more than ``n`` rows per task.
    """
    posts = C.posts(spark, base).select(
        F.date_trunc("second", "received_at").alias("batch_start"), "post_id", "text"
    )
    rank = Window.partitionBy("batch_start").orderBy("post_id")
    return posts.withColumn("_r", F.row_number().over(rank)).where(F.col("_r") <= n).drop("_r")


def posts_containing_terms(spark: SparkSession, base: str, needles: list[str] | None = None) -> DataFrame:
    """Posts whose text contains any needle (default: every tracked term as stored)
    as a case-insensitive substring, with the sorted needles found."""
    posts = read_table(spark, base, "posts").select("post_id", "received_at", "text")
    if needles is None:
        needles = read_table(spark, base, "track_terms").select("term")
    return P.gather_hits(first_deliveries(P.needle_hits(posts, needles), posts)).select("post_id", "text", "matched")


POSTS_CONTAINING_TERMS_SQL = f"""
WITH p AS ({DEDUP_POSTS_SQL}),
n AS (SELECT DISTINCT lower(term) AS needle FROM track_terms WHERE term <> ''),
m AS (SELECT p.post_id, n.needle FROM p JOIN n ON contains(lower(p.text), n.needle))
SELECT p.post_id, p.text, list_sort(list(DISTINCT m.needle)) AS matched
FROM m JOIN p USING (post_id) GROUP BY p.post_id, p.text
"""


def track_keyword_posts(spark: SparkSession, base: str) -> DataFrame:
    """Posts mentioning a tracked term as a whole term in any case, with the terms."""
    return C.tracked_posts(spark, base).select("post_id", "created_at", "matched")


TRACK_KEYWORD_POSTS_SQL = f"""
WITH p AS ({DEDUP_POSTS_SQL}), t AS ({TERMS_SQL}),
m AS (SELECT p.post_id, t.term FROM p, t WHERE p.text IS NOT NULL AND {TERM_MATCH_SQL})
SELECT p.post_id, p.created_at, list_sort(list(DISTINCT m.term)) AS matched
FROM m JOIN p USING (post_id) GROUP BY p.post_id, p.created_at
"""


def thai_author_records(spark: SparkSession, base: str, lang: str = "th") -> DataFrame:
    """Flat author records of Thai-language posts (see :func:`author_records`)."""
    return P.author_records(C.posts_where(spark, base, F.col("lang") == lang))


THAI_AUTHOR_RECORDS_SQL = f"""
SELECT post_id, "user".id AS user_id, "user".description AS user_description,
  "user".screen_name AS user_screen_name, "user".friends_count AS user_friends_count,
  "user".favourites_count AS user_favourites_count, "user".followers_count AS user_followers_count,
  CASE WHEN "user".friends_count <> 0 THEN "user".followers_count::DOUBLE / "user".friends_count END AS user_followers_ratio,
  "user".lang AS user_lang, "user".location AS user_location, "user".verified AS user_verification,
  "user".name AS user_name, "user".statuses_count AS user_status_count,
  strftime("user".created_at, '%Y-%m-%dT%H:%M:%S.%g') || '+0000' AS user_created,
  text, CAST(length(coalesce(text, '')) AS INTEGER) AS text_length,
  array_to_string(list_filter(string_split(coalesce(text, ''), ' '), lambda x: starts_with(x, '#')), ' ') AS hash_tags
FROM ({DEDUP_POSTS_SQL}) WHERE lang = 'th'
"""


def post_geo_records(spark: SparkSession, base: str) -> DataFrame:
    """Optional "latitude,longitude" string, author location, place name and country."""
    return P.geo_records(C.posts(spark, base))


POST_GEO_RECORDS_SQL = f"""
SELECT post_id,
  CASE WHEN geo.latitude IS NOT NULL AND geo.longitude IS NOT NULL
       THEN CAST(geo.latitude AS VARCHAR) || ',' || CAST(geo.longitude AS VARCHAR) END AS lat_lon,
  "user".location AS user_location, place.name AS place_name, place.country AS country
FROM ({DEDUP_POSTS_SQL})
"""


def spam_flags(spark: SparkSession, base: str) -> DataFrame:
    """Seven clean-post rules per post and ``spam`` = not all of them hold."""
    flagged = P.flag_spam(C.posts(spark, base))
    return flagged.select(
        "post_id", F.col("user.id").alias("user_id"), "spam",
        "age_ok", "posts_ok", "ratio_ok", "description_ok", "tags_ok", "length_ok", "phrase_ok",
    )


SPAM_RULES_SQL = """
  coalesce(epoch_us(created_at) - epoch_us("user".created_at) >= 172800000000, false) AS age_ok,
  coalesce("user".statuses_count > 50, false) AS posts_ok,
  coalesce(CASE WHEN "user".friends_count = 0 THEN "user".followers_count > 0
                ELSE "user".followers_count::DOUBLE / "user".friends_count > 0.01 END, false) AS ratio_ok,
  length(coalesce("user".description, '')) > 20 AS description_ok,
  len(list_filter(string_split(coalesce(text, ''), ' '), lambda x: starts_with(x, '#'))) < 5 AS tags_ok,
  length(coalesce(text, '')) > 20 AS length_ok,
  NOT (contains(lower(coalesce(text, '')), 'rt and follow') OR contains(lower(coalesce(text, '')), 'rt & follow')
       OR contains(lower(coalesce(text, '')), 'rt+follow') OR contains(lower(coalesce(text, '')), 'follow and rt')
       OR contains(lower(coalesce(text, '')), 'follow & rt') OR contains(lower(coalesce(text, '')), 'follow+rt')) AS phrase_ok
"""
SPAM_FLAGS_SQL = f"""
WITH r AS (SELECT post_id, "user".id AS user_id, {SPAM_RULES_SQL} FROM ({DEDUP_POSTS_SQL}))
SELECT post_id, user_id,
  NOT (age_ok AND posts_ok AND ratio_ok AND description_ok AND tags_ok AND length_ok AND phrase_ok) AS spam,
  age_ok, posts_ok, ratio_ok, description_ok, tags_ok, length_ok, phrase_ok
FROM r
"""
