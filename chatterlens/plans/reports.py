"""Daily, hourly and per-author reports over posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatterlens.functions.sentiment import LABELS
from chatterlens.functions.text import code_points, hashtag_pieces, letter_words, lower_tags
from chatterlens.operators import posts as P
from chatterlens.operators import sentiment as M
from chatterlens.operators import weblogs as W
from chatterlens.operators.influence import link_influence, mention_links
from chatterlens.operators.ranking import top_k_per_group
from chatterlens.plans import common as C
from chatterlens.plans.common import (
    DEDUP_POSTS_SQL, LEXICON_SQL, SCORING_SETS_SQL, TERM_MATCH_SQL, TERMS_SQL, WORD_SCORE_SQL,
)
from chatterlens.plans.posts import SPAM_FLAGS_SQL
from chatterlens.plans.sentiment import SENTIMENT_RECORDS_EXPORT_SQL
from chatterlens.plans.weblogs import REQUESTS_SQL
from chatterlens.sources.lexicon import term_table
from chatterlens.sources.tables import read_table


def _day(col: str = "created_at"):
    return F.to_date(F.col(col)).alias("day")


def _hour(col: str = "created_at", name: str = "hour_start"):
    return F.date_trunc("hour", F.col(col)).alias(name)


def _scored_posts(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """Posts with their word-list score, score 0 kept."""
    posts = C.posts(spark, base).select("post_id", "text", *columns)
    return M.lexicon_sentiment(posts, C.lexicon(spark, base), drop_neutral=False)


def _post_tags(posts: DataFrame) -> DataFrame:
    """One row per post and distinct lower-cased tag entity."""
    return posts.select("*", F.explode(F.array_distinct(lower_tags("hashtags"))).alias("tag")).where(F.col("tag").isNotNull())


def _score_summary(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("score").alias("mean_score"),
        F.sum((F.col("score") > 0).cast("long")).alias("positive_posts"),
        F.sum((F.col("score") < 0).cast("long")).alias("negative_posts"),
    )


def hourly_term_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Sentence-based sentiment of tracked English posts per tracked term and hour."""
    records = _records(spark, base, carry=("matched",))
    per_term = records.select(F.explode("matched").alias("term"), _hour(), "sentiment", "sentiment_score")
    label = F.col("sentiment")
    return per_term.groupBy("term", "hour_start").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("sentiment_score").alias("mean_score"),
        F.sum(label.isin("NEGATIVE", "VERY_NEGATIVE").cast("long")).alias("negative_posts"),
        F.sum(label.isin("POSITIVE", "VERY_POSITIVE").cast("long")).alias("positive_posts"),
    )


HOURLY_TERM_SENTIMENT_SQL = f"""
WITH p AS ({DEDUP_POSTS_SQL}), t AS ({TERMS_SQL}),
m AS (SELECT DISTINCT p.post_id, t.term FROM p, t WHERE p.text IS NOT NULL AND {TERM_MATCH_SQL}),
r AS ({SENTIMENT_RECORDS_EXPORT_SQL})
SELECT m.term, date_trunc('hour', r.created_at) AS hour_start, count(*) AS posts, avg(r.sentiment_score) AS mean_score,
  count(*) FILTER (WHERE r.sentiment IN ('NEGATIVE', 'VERY_NEGATIVE')) AS negative_posts,
  count(*) FILTER (WHERE r.sentiment IN ('POSITIVE', 'VERY_POSITIVE')) AS positive_posts
FROM r JOIN m USING (post_id) GROUP BY 1, 2
"""


def hashtag_sentiment_summary(spark: SparkSession, base: str) -> DataFrame:
    """Word-list sentiment of posts per lower-cased hashtag (once per post)."""
    return _score_summary(_post_tags(_scored_posts(spark, base, "hashtags")), "tag")


_SCORED_POSTS_SQL = f"""
SELECT p.*, {WORD_SCORE_SQL.format(text="p.text")} AS score FROM ({DEDUP_POSTS_SQL}) p, ({SCORING_SETS_SQL}) sets
"""
HASHTAG_SENTIMENT_SUMMARY_SQL = f"""
WITH s AS ({_SCORED_POSTS_SQL}),
t AS (SELECT DISTINCT post_id, score, lower(unnest(hashtags)) AS tag FROM s)
SELECT tag, count(*) AS posts, avg(score) AS mean_score, count(*) FILTER (WHERE score > 0) AS positive_posts,
  count(*) FILTER (WHERE score < 0) AS negative_posts
FROM t WHERE tag IS NOT NULL GROUP BY tag
"""


def country_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Word-list sentiment of posts per place country (as stored)."""
    scored = _scored_posts(spark, base, F.col("place.country").alias("country")).where(F.col("country").isNotNull())
    return _score_summary(scored, "country")


COUNTRY_SENTIMENT_SQL = f"""
SELECT place.country AS country, count(*) AS posts, avg(score) AS mean_score,
  count(*) FILTER (WHERE score > 0) AS positive_posts, count(*) FILTER (WHERE score < 0) AS negative_posts
FROM ({_SCORED_POSTS_SQL}) WHERE place.country IS NOT NULL GROUP BY 1
"""


def daily_spam_share_by_language(spark: SparkSession, base: str) -> DataFrame:
    """Per day and language tag: posts, spam posts and their share."""
    flagged = P.flag_spam(C.posts(spark, base))
    return flagged.groupBy(_day(), "lang").agg(
        F.count(F.lit(1)).alias("posts"), F.sum(F.col("spam").cast("long")).alias("spam_posts")
    ).withColumn("spam_share", F.col("spam_posts") / F.col("posts"))


DAILY_SPAM_SHARE_BY_LANGUAGE_SQL = f"""
WITH f AS ({SPAM_FLAGS_SQL}), p AS ({DEDUP_POSTS_SQL})
SELECT CAST(p.created_at AS DATE) AS day, p.lang, count(*) AS posts, count(*) FILTER (WHERE f.spam) AS spam_posts,
  (count(*) FILTER (WHERE f.spam))::DOUBLE / count(*) AS spam_share
FROM f JOIN p USING (post_id) GROUP BY 1, 2
"""


def author_spam_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per author: posts, spam posts, spam share and whether the latest post is spam."""
    flagged = P.flag_spam(C.posts(spark, base)).where(F.col("user.id").isNotNull())
    return flagged.groupBy(F.col("user.id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(F.col("spam").cast("long")).alias("spam_posts"),
        F.max_by("spam", F.struct("created_at", "post_id")).alias("latest_spam"),
    ).select("user_id", "posts", "spam_posts", (F.col("spam_posts") / F.col("posts")).alias("spam_share"), "latest_spam")


AUTHOR_SPAM_SUMMARY_SQL = f"""
WITH f AS ({SPAM_FLAGS_SQL}), p AS ({DEDUP_POSTS_SQL})
SELECT f.user_id, count(*) AS posts, count(*) FILTER (WHERE f.spam) AS spam_posts,
  (count(*) FILTER (WHERE f.spam))::DOUBLE / count(*) AS spam_share,
  arg_max(f.spam, (p.created_at, p.post_id)) AS latest_spam
FROM f JOIN p USING (post_id) WHERE f.user_id IS NOT NULL GROUP BY 1
"""


def top_authors_by_posts(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The hundred authors with the most posts and their latest screen name."""
    posts = C.posts(spark, base).where(F.col("user.id").isNotNull())
    per_author = posts.groupBy(F.col("user.id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.max_by(F.col("user.screen_name"), F.struct("created_at", "post_id")).alias("screen_name"),
    )
    top = per_author.orderBy(F.desc("posts"), F.asc("user_id")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("posts"), F.asc("user_id"))).cast("int").alias("rank"),
        "user_id", "screen_name", "posts",
    )


TOP_AUTHORS_BY_POSTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY posts DESC, user_id) AS INTEGER) AS rank, user_id, screen_name, posts
FROM (SELECT "user".id AS user_id, count(*) AS posts, arg_max("user".screen_name, (created_at, post_id)) AS screen_name
      FROM ({DEDUP_POSTS_SQL}) WHERE "user".id IS NOT NULL GROUP BY 1)
ORDER BY posts DESC, user_id LIMIT 100
"""

PROFILE_FIELDS = [
    "screen_name", "name", "description", "location", "lang", "verified",
    "followers_count", "friends_count", "statuses_count",
]


def author_table(posts: DataFrame) -> DataFrame:
    """Author table from posts: newest profile snapshot per ``user.id`` (by created_at,
    then post_id), first and last post times and post count."""
    authored = posts.where(F.col("user.id").isNotNull())
    newest = F.max_by(
        F.struct(*[F.col(f"user.{f}").alias(f) for f in PROFILE_FIELDS], F.col("user.created_at").alias("user_created_at"),
                 F.col("post_id").alias("_post_id")),
        F.struct("created_at", "post_id"),
    )
    return authored.groupBy(F.col("user.id").alias("user_id")).agg(
        newest.alias("p"),
        F.min("created_at").alias("first_post_at"),
        F.max("created_at").alias("last_post_at"),
        F.count(F.lit(1)).alias("posts"),
    ).select("user_id", *[f"p.{f}" for f in PROFILE_FIELDS], "p.user_created_at", "first_post_at", "last_post_at", "posts")


def author_latest_profile(spark: SparkSession, base: str) -> DataFrame:
    """The author table: newest profile of each author with first and last post times
    and post count (see :func:`chatterlens.streaming.jobs.upsert_authors` for the
    incremental form)."""
    return author_table(C.posts(spark, base))


AUTHOR_LATEST_PROFILE_SQL = f"""
SELECT "user".id AS user_id,
  arg_max("user".screen_name, (created_at, post_id)) AS screen_name, arg_max("user".name, (created_at, post_id)) AS name,
  arg_max("user".description, (created_at, post_id)) AS description, arg_max("user".location, (created_at, post_id)) AS location,
  arg_max("user".lang, (created_at, post_id)) AS lang, arg_max("user".verified, (created_at, post_id)) AS verified,
  arg_max("user".followers_count, (created_at, post_id)) AS followers_count,
  arg_max("user".friends_count, (created_at, post_id)) AS friends_count,
  arg_max("user".statuses_count, (created_at, post_id)) AS statuses_count,
  arg_max("user".created_at, (created_at, post_id)) AS user_created_at,
  min(created_at) AS first_post_at, max(created_at) AS last_post_at, count(*) AS posts
FROM ({DEDUP_POSTS_SQL}) WHERE "user".id IS NOT NULL GROUP BY 1
"""


def daily_language_mix(spark: SparkSession, base: str) -> DataFrame:
    """Per day and language tag: posts and their share of the day."""
    counts = C.posts(spark, base).groupBy(_day(), "lang").agg(F.count(F.lit(1)).alias("posts"))
    day_total = F.sum("posts").over(Window.partitionBy("day"))
    return counts.withColumn("share", F.col("posts") / day_total)


DAILY_LANGUAGE_MIX_SQL = f"""
SELECT CAST(created_at AS DATE) AS day, lang, count(*) AS posts,
  count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY CAST(created_at AS DATE)) AS share
FROM ({DEDUP_POSTS_SQL}) GROUP BY 1, 2
"""


def daily_topic_report(spark: SparkSession, base: str) -> DataFrame:
    """Per day and tracked topic: posts, authors and spam posts, and of the posts that aren't spam
    how many have a sentiment record, its mean score and the hashtag in most of them."""
    flagged = P.flag_spam(C.tracked_posts(spark, base)).withColumn("user_id", F.col("user.id"))
    scored = M.score_records(flagged, C.lexicon(spark, base), ("matched", "spam", "lang", "user_id"))
    topics = read_table(spark, base, "track_terms").select(F.lower(F.trim("term")).alias("term"), "topic").distinct()
    found = scored.select(_day(), "post_id", "user_id", "spam", "lang", "sentiment_score", "tags", F.explode("matched").alias("term"))
    found = found.join(topics, "term").drop("term").dropDuplicates(["post_id", "topic"])
    recorded = ~F.col("spam") & (F.col("lang") == "en")
    report = found.groupBy("day", "topic").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("user_id").alias("authors"), F.count_if("spam").alias("spam_posts"),
        F.count_if(recorded).alias("scored_posts"), F.avg(F.when(recorded, F.col("sentiment_score"))).alias("mean_score"))
    tags = found.where(~F.col("spam")).select("day", "topic", F.explode(F.array_distinct("tags")).alias("top_hashtag"))
    tags = tags.where("top_hashtag IS NOT NULL").groupBy("day", "topic", "top_hashtag").agg(F.count(F.lit(1)).alias("n"))
    top = top_k_per_group(tags, ["day", "topic"], [F.desc("n"), F.asc("top_hashtag")], 1).select(
        F.col("day").alias("_day"), F.col("topic").alias("_topic"), "top_hashtag")
    same = (F.col("day") == F.col("_day")) & F.col("topic").eqNullSafe(F.col("_topic"))
    return report.join(top, same, "left").drop("_day", "_topic")


DAILY_TOPIC_REPORT_SQL = f"""
WITH p AS ({DEDUP_POSTS_SQL}),
t AS (SELECT DISTINCT lower(trim(term, ' ')) AS term, topic FROM track_terms WHERE trim(term, ' ') <> ''),
m AS (SELECT DISTINCT p.post_id, t.topic FROM p, t WHERE p.text IS NOT NULL AND {TERM_MATCH_SQL}),
s AS (SELECT post_id, spam FROM ({SPAM_FLAGS_SQL})), r AS (SELECT post_id, sentiment_score FROM ({SENTIMENT_RECORDS_EXPORT_SQL})),
x AS (SELECT CAST(p.created_at AS DATE) AS day, m.topic, post_id, p."user".id AS user_id, s.spam, r.sentiment_score, p.hashtags
      FROM m JOIN p USING (post_id) JOIN s USING (post_id) LEFT JOIN r USING (post_id)),
g AS (SELECT DISTINCT day, topic, post_id, lower(unnest(hashtags)) AS tag FROM x WHERE NOT spam),
c AS (SELECT day, topic, tag, row_number() OVER (PARTITION BY day, topic ORDER BY count(*) DESC, tag) AS rank
      FROM g WHERE tag IS NOT NULL GROUP BY day, topic, tag)
SELECT a.*, c.tag AS top_hashtag FROM (
  SELECT day, topic, count(*) AS posts, count(DISTINCT user_id) AS authors, count(*) FILTER (WHERE spam) AS spam_posts,
    count(sentiment_score) FILTER (WHERE NOT spam) AS scored_posts, avg(sentiment_score) FILTER (WHERE NOT spam) AS mean_score
  FROM x GROUP BY day, topic) a
LEFT JOIN c ON c.rank = 1 AND c.day = a.day AND c.topic IS NOT DISTINCT FROM a.topic
"""


def term_buzz_and_page_visits(spark: SparkSession, base: str, folder: str = "/games/") -> DataFrame:
    """Per tracked term and hour: posts and authors that mention it beside requests and visitors
    of its page (``folder`` and the term, in any case and with any query)."""
    terms = term_table(read_table(spark, base, "track_terms"))
    requests = W.page_requests(W.log_entries(read_table(spark, base, "access_lines"), "ip", "ts", "request"))
    page = F.lower(F.substring_index("url", "?", 1))
    visits = requests.select(F.date_trunc("hour", "ts").alias("hour_start"), "ip", page.alias("page")).join(
        terms.withColumn("page", F.concat(F.lit(folder), "term")), "page").groupBy("term", "hour_start").agg(
        F.count(F.lit(1)).alias("page_requests"), F.count_distinct("ip").alias("visitors"))
    counts = ["posts", "authors", "page_requests", "visitors"]
    return tracked_term_mentions_hourly(spark, base).join(visits, ["term", "hour_start"], "full").select(
        "term", "hour_start", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])


def mention_influence(spark: SparkSession, base: str) -> DataFrame:
    """Accounts ranked by influence in the network of who mentions whom, with their mentions."""
    return link_influence(mention_links(C.posts(spark, base).select("post_id", "text", "user.screen_name"), author="screen_name"))


def post_word_counts_by_language(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The twenty most frequent non-stop letter words of each language."""
    stops = C.lexicon(spark, base).where("is_stop").select("word")
    words = C.posts(spark, base).select("lang", F.explode(letter_words("text")).alias("word"))
    counts = words.join(stops, "word", "left_anti").groupBy("lang", "word").agg(F.count(F.lit(1)).alias("count"))
    ranked = top_k_per_group(counts, ["lang"], [F.desc("count"), F.asc("word")], k)
    return ranked.select("lang", F.col("rank").cast("int"), "word", "count")


POST_WORD_COUNTS_BY_LANGUAGE_SQL = f"""
WITH w AS (SELECT lang, lower(unnest(string_split(coalesce(text, ''), ' '))) AS word FROM ({DEDUP_POSTS_SQL})),
s AS (SELECT word FROM ({LEXICON_SQL}) WHERE is_stop),
c AS (SELECT lang, word, count(*) AS count FROM w
      WHERE regexp_full_match(word, '[a-z]+') AND word NOT IN (SELECT word FROM s) GROUP BY 1, 2)
SELECT * FROM (SELECT lang, CAST(row_number() OVER (PARTITION BY lang ORDER BY count DESC, word) AS INTEGER) AS rank, word, count FROM c)
WHERE rank <= 20
"""


def tag_pairs(tags):
    """Unordered pairs ``(a, b)`` with ``a < b`` of a distinct, sorted tag array,
    built inside the row."""
    n = F.size(tags)
    return F.flatten(
        F.transform(tags, lambda a, i: F.transform(F.slice(tags, i + 2, F.greatest(n - i - 1, F.lit(1))), lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b"))))
    )


def hashtag_pairs(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The hundred pairs of lower-cased hashtags that appear together in most posts.

    Pairs are formed inside each post from its own distinct tags (bounded by the
    post's length) and counted with a partially aggregated hash group-by.
    """
    tags = F.array_sort(F.array_distinct(F.filter(lower_tags("hashtags"), lambda t: t.isNotNull())))
    posts = C.posts(spark, base).select(tags.alias("tags")).where(F.size("tags") >= 2)
    pairs = posts.select(F.explode(tag_pairs(F.col("tags"))).alias("p")).select("p.tag_a", "p.tag_b")
    counts = pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts"))
    return counts.orderBy(F.desc("posts"), F.asc("tag_a"), F.asc("tag_b")).limit(k)


HASHTAG_PAIRS_SQL = f"""
WITH t AS (SELECT DISTINCT post_id, lower(unnest(hashtags)) AS tag FROM ({DEDUP_POSTS_SQL})),
t2 AS (SELECT * FROM t WHERE tag IS NOT NULL)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts
FROM t2 a JOIN t2 b ON a.post_id = b.post_id AND a.tag < b.tag
GROUP BY 1, 2 ORDER BY posts DESC, tag_a, tag_b LIMIT 100
"""


def daily_distinct_authors(spark: SparkSession, base: str) -> DataFrame:
    """Per day: posts, distinct authors and authors whose first post is that day."""
    posts = C.posts(spark, base).select(_day(), F.col("user.id").alias("user_id"), "created_at")
    daily = posts.groupBy("day").agg(F.count(F.lit(1)).alias("posts"), F.count_distinct("user_id").alias("authors"))
    firsts = (
        posts.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("created_at").alias("first"))
        .groupBy(F.to_date("first").alias("day")).agg(F.count(F.lit(1)).alias("new_authors"))
    )
    return daily.join(firsts, "day", "left").select(
        "day", "posts", "authors", F.coalesce("new_authors", F.lit(0)).cast("long").alias("new_authors")
    )


DAILY_DISTINCT_AUTHORS_SQL = f"""
WITH p AS ({DEDUP_POSTS_SQL}),
f AS (SELECT CAST(min(created_at) AS DATE) AS day FROM p WHERE "user".id IS NOT NULL GROUP BY "user".id),
n AS (SELECT day, count(*) AS new_authors FROM f GROUP BY 1)
SELECT d.day, d.posts, d.authors, coalesce(n.new_authors, 0) AS new_authors
FROM (SELECT CAST(created_at AS DATE) AS day, count(*) AS posts, count(DISTINCT "user".id) AS authors FROM p GROUP BY 1) d
LEFT JOIN n USING (day)
"""


def daily_top_hashtags(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ten most used lower-cased hashtags of each day (every entry counts)."""
    tags = C.posts(spark, base).select(_day(), F.explode(lower_tags("hashtags")).alias("tag")).where(F.col("tag").isNotNull())
    counts = tags.groupBy("day", "tag").agg(F.count(F.lit(1)).alias("count"))
    ranked = top_k_per_group(counts, ["day"], [F.desc("count"), F.asc("tag")], k)
    return ranked.select("day", F.col("rank").cast("int"), "tag", "count")


DAILY_TOP_HASHTAGS_SQL = f"""
SELECT * FROM (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY count DESC, tag) AS INTEGER) AS rank, tag, count
  FROM (SELECT CAST(created_at AS DATE) AS day, tag, count(*) AS count
        FROM (SELECT created_at, lower(unnest(hashtags)) AS tag FROM ({DEDUP_POSTS_SQL})) WHERE tag IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
"""


def hashtag_first_seen(spark: SparkSession, base: str) -> DataFrame:
    """Per lower-cased hashtag: first use, its day, and posts and authors that day.

    Aggregated per (tag, day) first - partial hash aggregation, so a hot tag is
    pre-counted in every task - and the earliest day is then picked per tag from a
    table bounded by tags x days.
    """
    post_tags = _post_tags(C.posts(spark, base).select("post_id", "created_at", "hashtags", F.col("user.id").alias("user_id")))
    daily = post_tags.groupBy("tag", _day()).agg(
        F.min("created_at").alias("first_seen"),
        F.count(F.lit(1)).alias("posts_first_day"),
        F.count_distinct("user_id").alias("authors_first_day"),
    )
    first = daily.groupBy("tag").agg(F.min_by(F.struct("first_seen", "day", "posts_first_day", "authors_first_day"), "day").alias("f"))
    return first.select("tag", "f.first_seen", F.col("f.day").alias("first_day"), "f.posts_first_day", "f.authors_first_day")


HASHTAG_FIRST_SEEN_SQL = f"""
WITH t AS (SELECT DISTINCT post_id, created_at, "user".id AS user_id, lower(unnest(hashtags)) AS tag FROM ({DEDUP_POSTS_SQL})),
f AS (SELECT tag, min(created_at) AS first_seen FROM t WHERE tag IS NOT NULL GROUP BY tag)
SELECT f.tag, f.first_seen, CAST(f.first_seen AS DATE) AS first_day, count(*) AS posts_first_day,
  count(DISTINCT t.user_id) AS authors_first_day
FROM f JOIN t ON t.tag = f.tag AND CAST(t.created_at AS DATE) = CAST(f.first_seen AS DATE)
GROUP BY f.tag, f.first_seen
"""


def geo_post_grid(spark: SparkSession, base: str) -> DataFrame:
    """Geotagged posts and authors per one-degree latitude/longitude cell."""
    columns = ["post_id", "received_at", F.col("geo.latitude").alias("lat"), F.col("geo.longitude").alias("lon"),
               F.col("user.id").alias("user_id")]
    posts = C.posts_where(spark, base, F.col("lat").isNotNull() & F.col("lon").isNotNull(), columns)
    return posts.groupBy(
        F.floor("lat").cast("int").alias("lat_cell"), F.floor("lon").cast("int").alias("lon_cell")
    ).agg(F.count(F.lit(1)).alias("posts"), F.count_distinct("user_id").alias("authors"))


GEO_POST_GRID_SQL = f"""
SELECT CAST(floor(geo.latitude) AS INTEGER) AS lat_cell, CAST(floor(geo.longitude) AS INTEGER) AS lon_cell,
  count(*) AS posts, count(DISTINCT "user".id) AS authors
FROM ({DEDUP_POSTS_SQL}) WHERE geo.latitude IS NOT NULL AND geo.longitude IS NOT NULL GROUP BY 1, 2
"""


def _records(spark: SparkSession, base: str, carry: tuple[str, ...] = ()) -> DataFrame:
    tracked = C.tracked_posts(spark, base, F.col("lang") == "en")
    return M.score_records(tracked, C.lexicon(spark, base), carry=carry)


def daily_sentiment_labels(spark: SparkSession, base: str) -> DataFrame:
    """Sentiment labels of tracked English posts counted per day."""
    return _records(spark, base).groupBy(_day(), "sentiment").agg(F.count(F.lit(1)).alias("posts"))


DAILY_SENTIMENT_LABELS_SQL = f"""
SELECT CAST(created_at AS DATE) AS day, sentiment, count(*) AS posts FROM ({SENTIMENT_RECORDS_EXPORT_SQL}) GROUP BY 1, 2
"""


def tracked_term_mentions_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Posts and authors mentioning each tracked term per hour, all languages."""
    columns = ["post_id", "received_at", "created_at", "text", F.col("user.id").alias("user_id")]
    tracked = C.tracked_posts(spark, base, columns=columns)
    return tracked.select(F.explode("matched").alias("term"), _hour(), "user_id").groupBy("term", "hour_start").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("user_id").alias("authors")
    )


TRACKED_TERM_MENTIONS_HOURLY_SQL = f"""
WITH p AS ({DEDUP_POSTS_SQL}), t AS ({TERMS_SQL}),
m AS (SELECT DISTINCT p.post_id, t.term, p.created_at, p."user".id AS user_id FROM p, t WHERE p.text IS NOT NULL AND {TERM_MATCH_SQL})
SELECT term, date_trunc('hour', created_at) AS hour_start, count(*) AS posts, count(DISTINCT user_id) AS authors
FROM m GROUP BY 1, 2
"""


def late_post_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Per arrival hour: posts, posts arriving over an hour late, and the largest delay."""
    posts = C.posts(spark, base).select("created_at", "received_at")
    delay_us = F.unix_micros("received_at") - F.unix_micros("created_at")
    return posts.groupBy(_hour("received_at")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum((delay_us > 3_600_000_000).cast("long")).alias("late_posts"),
        F.floor(F.max(delay_us) / 1_000_000).cast("long").alias("max_delay_seconds"),
    )


LATE_POST_ARRIVALS_SQL = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS posts,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(created_at) > 3600000000) AS late_posts,
  CAST(floor(max(epoch_us(received_at) - epoch_us(created_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM ({DEDUP_POSTS_SQL}) GROUP BY 1
"""


def author_activity_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per author and day: posts, mean text length and hashtag pieces used."""
    posts = C.posts(spark, base).where(F.col("user.id").isNotNull())
    return posts.groupBy(F.col("user.id").alias("user_id"), _day()).agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg(code_points("text")).alias("mean_length"),
        F.sum(F.size(hashtag_pieces("text")).cast("long")).alias("tag_tokens"),
    )


AUTHOR_ACTIVITY_DAILY_SQL = f"""
SELECT "user".id AS user_id, CAST(created_at AS DATE) AS day, count(*) AS posts, avg(length(coalesce(text, ''))) AS mean_length,
  sum(len(list_filter(string_split(coalesce(text, ''), ' '), lambda x: starts_with(x, '#')))) AS tag_tokens
FROM ({DEDUP_POSTS_SQL}) WHERE "user".id IS NOT NULL GROUP BY 1, 2
"""


def approx_post_length_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Per language: posts and approximate 50th, 90th and 99th percentile text lengths.

    ``percentile_approx`` keeps a fixed-size quantile summary per group (rank error
    at most 1/accuracy of the group) and returns values that occur in the data.
    """
    posts = C.posts(spark, base).select("lang", code_points("text").alias("length"))
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return posts.groupBy("lang").agg(F.count(F.lit(1)).alias("posts"), q.alias("q")).select(
        "lang", "posts", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_daily_hashtag_reach(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Per day and lower-cased hashtag: exact posts and a HyperLogLog++ estimate of
    distinct authors (fixed-size sketch per group)."""
    post_tags = _post_tags(C.posts(spark, base).select("created_at", "hashtags", F.col("user.id").alias("user_id")))
    return post_tags.groupBy(_day(), "tag").agg(
        F.count(F.lit(1)).alias("posts"), F.approx_count_distinct("user_id", rsd).cast("double").alias("reach")
    )


def hourly_post_volume(spark: SparkSession, base: str) -> DataFrame:
    """Posts and distinct authors per hour of creation and language, late posts
    included (table form of :func:`chatterlens.streaming.jobs.hourly_post_volume_stream`)."""
    posts = C.posts(spark, base)
    return posts.groupBy(_hour(), "lang").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("user.id").alias("authors")
    )


HOURLY_POST_VOLUME_SQL = f"""
SELECT date_trunc('hour', created_at) AS hour_start, lang, count(*) AS posts, count(DISTINCT "user".id) AS authors
FROM ({DEDUP_POSTS_SQL}) GROUP BY 1, 2
"""


def clean_hourly_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Hourly sentiment of tracked English posts after dropping posts flagged as spam."""
    records = _records(spark, base, carry=("user",))
    flagged = P.flag_spam(records).select(_hour(), "sentiment", "sentiment_score", "spam")
    clean = ~F.col("spam")
    label_counts = F.struct(*[F.sum((clean & (F.col("sentiment") == lab)).cast("long")).alias(lab) for lab in LABELS])
    return (
        flagged.groupBy("hour_start")
        .agg(
            F.sum(clean.cast("long")).alias("posts"),
            F.avg(F.when(clean, F.col("sentiment_score"))).alias("mean_score"),
            label_counts.alias("label_counts"),
            F.sum(F.col("spam").cast("long")).alias("removed_spam"),
        )
        .where(F.col("posts") > 0)
    )


CLEAN_HOURLY_SENTIMENT_SQL = f"""
WITH r AS ({SENTIMENT_RECORDS_EXPORT_SQL}), f AS ({SPAM_FLAGS_SQL}),
j AS (SELECT date_trunc('hour', r.created_at) AS hour_start, r.sentiment, r.sentiment_score, f.spam FROM r JOIN f USING (post_id))
SELECT hour_start, count(*) FILTER (WHERE NOT spam) AS posts, avg(sentiment_score) FILTER (WHERE NOT spam) AS mean_score,
  {{'NOT_UNDERSTOOD': count(*) FILTER (WHERE NOT spam AND sentiment = 'NOT_UNDERSTOOD'),
    'VERY_NEGATIVE': count(*) FILTER (WHERE NOT spam AND sentiment = 'VERY_NEGATIVE'),
    'NEGATIVE': count(*) FILTER (WHERE NOT spam AND sentiment = 'NEGATIVE'),
    'NEUTRAL': count(*) FILTER (WHERE NOT spam AND sentiment = 'NEUTRAL'),
    'POSITIVE': count(*) FILTER (WHERE NOT spam AND sentiment = 'POSITIVE'),
    'VERY_POSITIVE': count(*) FILTER (WHERE NOT spam AND sentiment = 'VERY_POSITIVE')}} AS label_counts,
  count(*) FILTER (WHERE spam) AS removed_spam
FROM j GROUP BY 1 HAVING count(*) FILTER (WHERE NOT spam) > 0
"""


def daily_language_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Word-list sentiment per day and language tag: posts, mean score and the
    positive and negative posts (score 0 kept)."""
    scored = _scored_posts(spark, base, "created_at", "lang")
    return scored.groupBy(_day(), "lang").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("score").alias("mean_score"),
        F.sum((F.col("score") > 0).cast("long")).alias("positive_posts"),
        F.sum((F.col("score") < 0).cast("long")).alias("negative_posts"),
    )


DAILY_LANGUAGE_SENTIMENT_SQL = f"""
SELECT CAST(created_at AS DATE) AS day, lang, count(*) AS posts, avg(score) AS mean_score,
  count(*) FILTER (WHERE score > 0) AS positive_posts, count(*) FILTER (WHERE score < 0) AS negative_posts
FROM ({_SCORED_POSTS_SQL}) GROUP BY 1, 2
"""


TERM_BUZZ_AND_PAGE_VISITS_SQL = f"""
WITH t AS ({TERMS_SQL}), talk AS ({TRACKED_TERM_MENTIONS_HOURLY_SQL}),
v AS (SELECT t.term, date_trunc('hour', ts) AS hour_start, count(*) AS page_requests, count(DISTINCT ip) AS visitors
      FROM ({REQUESTS_SQL}) r JOIN t ON lower(split_part(r.url, '?', 1)) = '/games/' || t.term GROUP BY 1, 2)
SELECT term, hour_start, coalesce(posts, 0) AS posts, coalesce(authors, 0) AS authors,
  coalesce(page_requests, 0) AS page_requests, coalesce(visitors, 0) AS visitors
FROM talk FULL JOIN v USING (term, hour_start)
"""
