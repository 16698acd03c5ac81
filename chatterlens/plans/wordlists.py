"""Jobs that help people keep the tracked terms and word lists up to date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.functions.text import letter_runs
from chatterlens.operators import posts as P
from chatterlens.operators.ranking import top_k_per_group
from chatterlens.plans import common as C
from chatterlens.plans.common import DEDUP_POSTS_SQL, LEXICON_SQL, TERM_MATCH_SQL
from chatterlens.plans.posts import SPAM_FLAGS_SQL
from chatterlens.sources.tables import read_table

# A word in any script: letters, the marks on them and decimal digits.
ANY_WORD = r"[\p{L}\p{M}\p{Nd}]+"


def _words(text: str) -> Column:
    return F.explode(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(ANY_WORD), 0))).alias("word")


def _surprise(count: Column, row: Column, column: Column, total: Column) -> Column:
    """One cell's part of the log-likelihood ratio of a two-by-two table."""
    return F.when(count > 0, count * F.log(count * total / (row * column))).otherwise(0.0)


def track_term_suggestions(spark: SparkSession, base: str, k: int = 50) -> DataFrame:
    """New terms to track: per topic the ``k`` words whose use sets its posts apart from all others.

    Words are scored by the log-likelihood ratio of posts with and without them, inside and
    outside the topic, each word once per post. Spam, stop words, words of one character and
    words of terms tracked already are left out.
    """
    posts = P.flag_spam(C.posts(spark, base)).where("NOT spam AND text IS NOT NULL").select("post_id", "text")
    tracked = read_table(spark, base, "track_terms")
    topics = tracked.where("topic IS NOT NULL").select(F.lower(F.trim("term")).alias("_hit"), "topic").distinct()
    members = P.term_hits(posts, C.terms(spark, base)).select("post_id", "_hit").join(topics, "_hit").select("post_id", "topic").distinct()
    known = C.lexicon(spark, base).where("is_stop").select("word").union(tracked.select(_words("term"))).distinct()
    words = posts.select("post_id", _words("text")).where(F.length("word") > 1).join(known, "word", "left_anti")

    everywhere = words.groupBy("word").agg(F.count(F.lit(1)).alias("_with"))
    sizes = members.groupBy("topic").agg(F.count(F.lit(1)).alias("_size"))
    used = words.join(members, "post_id").groupBy("topic", "word").agg(F.count(F.lit(1)).alias("topic_posts"))
    total = F.lit(float(posts.count()))
    counts = used.join(everywhere, "word").join(sizes, "topic").withColumn("other_posts", F.col("_with") - F.col("topic_posts"))
    a, c, size, holding = (F.col(x).cast("double") for x in ("topic_posts", "other_posts", "_size", "_with"))
    b, others = size - a, total - size
    d = others - c
    score = 2 * (_surprise(a, size, holding, total) + _surprise(b, size, total - holding, total)
                 + _surprise(c, others, holding, total) + _surprise(d, others, total - holding, total))
    scored = counts.where(a * d > b * c).withColumn("score", F.round(score, 6))
    ranked = top_k_per_group(scored, ["topic"], [F.desc("score"), F.asc("word")], k)
    return ranked.select("topic", F.col("rank").cast("int").alias("rank"), "word", "topic_posts", "other_posts", "score")


_TEXT_WORDS = r"unnest(list_distinct(regexp_extract_all(lower({text}), '[\p{{L}}\p{{M}}\p{{Nd}}]+')))"
_CELL_SQL = "CASE WHEN {n} > 0 THEN {n} * ln({n} * n / (({row}) * ({column}))) ELSE 0 END"
_SCORE_SQL = " + ".join(_CELL_SQL.format(n=n, row=row, column=column) for n, row, column in [
    ("a", "a + b", "a + c"), ("b", "a + b", "b + d"), ("c", "c + d", "a + c"), ("d", "c + d", "b + d")])
TRACK_TERM_SUGGESTIONS_SQL = f"""
WITH p AS (SELECT post_id, text FROM ({DEDUP_POSTS_SQL}) JOIN ({SPAM_FLAGS_SQL}) f USING (post_id) WHERE NOT f.spam AND text IS NOT NULL),
t AS (SELECT DISTINCT lower(trim(term, ' ')) AS term, topic FROM track_terms WHERE trim(term, ' ') <> '' AND topic IS NOT NULL),
m AS (SELECT DISTINCT p.post_id, t.topic FROM p, t WHERE {TERM_MATCH_SQL}),
known AS (SELECT word FROM ({LEXICON_SQL}) WHERE is_stop UNION SELECT {_TEXT_WORDS.format(text="term")} FROM track_terms),
w AS (SELECT * FROM (SELECT post_id, {_TEXT_WORDS.format(text="text")} AS word FROM p)
      WHERE length(word) > 1 AND word NOT IN (SELECT word FROM known WHERE word IS NOT NULL)),
u AS (SELECT topic, word, count(*)::DOUBLE AS a FROM w JOIN m USING (post_id) GROUP BY ALL),
x AS (SELECT topic, word, a, s.size - a AS b, e.uses - a AS c, every.n, every.n - s.size - c AS d
      FROM (SELECT count(*)::DOUBLE AS n FROM p) every, u JOIN (SELECT word, count(*) AS uses FROM w GROUP BY word) e USING (word)
      JOIN (SELECT topic, count(*) AS size FROM m GROUP BY topic) s USING (topic)),
r AS (SELECT *, round(2 * ({_SCORE_SQL}), 6) AS score FROM x WHERE a * d > b * c)
SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY score DESC, word) AS INTEGER) AS rank, word,
  a::BIGINT AS topic_posts, c::BIGINT AS other_posts, score
FROM r QUALIFY rank <= 50
"""


def word_list_review(spark: SparkSession, base: str, least_z: float = 3.0) -> DataFrame:
    """Words that readers' labels put on another side than the word lists do.

    A word's sentences are compared with all sentences: if their mean label is ``least_z``
    standard errors off, the word should count as positive or negative. Listed are those
    that are missing, silenced as stop words or on the wrong side. Only training sentences
    count, so the held-out ones stay fit for evaluation.
    """
    labelled = read_table(spark, base, "labeled_sentences").where("split = 'train' AND label BETWEEN 0 AND 4")
    mean, spread = labelled.agg(F.avg("label"), F.stddev_pop("label")).first()
    words = labelled.select("label", F.explode(F.array_distinct(letter_runs("text"))).alias("word"))
    usage = words.groupBy("word").agg(F.count(F.lit(1)).alias("sentences"), F.avg("label").alias("mean_label"))
    z = (F.col("mean_label") - F.lit(mean)) / F.lit(spread or None).cast("double") * F.sqrt("sentences")
    today = C.lexicon(spark, base).select("word", F.when(F.col("is_stop"), 0).otherwise(F.col("polarity")).alias("polarity"))
    judged = usage.withColumn("z", z).where(F.abs("z") >= least_z).withColumn("suggested", F.signum("z").cast("int"))
    reviewed = judged.join(today, "word", "left").withColumn("polarity", F.coalesce("polarity", F.lit(0)))
    return reviewed.where("polarity <> suggested").select("word", "polarity", "suggested", "sentences", "mean_label", "z")


WORD_LIST_REVIEW_SQL = f"""
WITH s AS (SELECT * FROM labeled_sentences WHERE split = 'train' AND label BETWEEN 0 AND 4),
g AS (SELECT avg(label) AS m, nullif(stddev_pop(label), 0) AS s FROM s),
w AS (SELECT label, unnest(list_distinct(regexp_extract_all(lower(text), '[a-z]+'))) AS word FROM s),
u AS (SELECT word, count(*) AS sentences, avg(label) AS mean_label FROM w GROUP BY word),
z AS (SELECT u.*, (mean_label - g.m) / g.s * sqrt(sentences) AS z FROM u, g),
r AS (SELECT word, CAST(coalesce(CASE WHEN l.is_stop THEN 0 ELSE l.polarity END, 0) AS INTEGER) AS polarity,
        CAST(sign(z) AS INTEGER) AS suggested, sentences, mean_label, z
      FROM z LEFT JOIN ({LEXICON_SQL}) l USING (word) WHERE abs(z) >= 3)
SELECT * FROM r WHERE polarity <> suggested
"""
