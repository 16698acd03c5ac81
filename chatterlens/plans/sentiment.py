"""Jobs scoring the sentiment of posts and author descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.functions.sentiment import split_sentences
from chatterlens.operators import sentiment as M
from chatterlens.plans import common as C
from chatterlens.plans.common import (
    DEDUP_POSTS_SQL, LABEL_SQL, LEXICON_SQL, SCORE_SQL, SCORING_SETS_SQL, SENTENCE_CLASS_SQL, SENTENCES_SQL,
    TERM_MATCH_SQL, TERMS_SQL, WORD_SCORE_SQL,
)
from chatterlens.session import scratch_path
from chatterlens.sources.tables import read_table


def load_word_lists(spark: SparkSession, base: str) -> DataFrame:
    """The positive, negative and stop lists as one lexicon: ``word, polarity, is_stop``."""
    return C.lexicon(spark, base)


LOAD_WORD_LISTS_SQL = LEXICON_SQL


def word_list_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Words listed in two or more distinct lists, with those lists and their line count."""
    return (
        read_table(spark, base, "word_lists")
        .groupBy("word")
        .agg(F.array_sort(F.collect_set("list_name")).alias("lists"), F.count(F.lit(1)).alias("lines"))
        .where(F.size("lists") >= 2)
    )


WORD_LIST_CONFLICTS_SQL = """
SELECT word, list_sort(list(DISTINCT list_name)) AS lists, count(*) AS lines
FROM word_lists GROUP BY word HAVING count(DISTINCT list_name) >= 2
"""


def word_list_sentiment_scores(spark: SparkSession, base: str) -> DataFrame:
    """Non-neutral word-list scores of all posts with a one-line digest each."""
    posts = C.posts(spark, base).select("post_id", "text")
    scored = M.lexicon_sentiment(posts, C.lexicon(spark, base))
    return M.with_digest(scored).select("post_id", "text", "score", "digest")


WORD_LIST_SENTIMENT_SCORES_SQL = f"""
WITH p AS ({DEDUP_POSTS_SQL}), sets AS ({SCORING_SETS_SQL}),
s AS (SELECT post_id, text, CAST({WORD_SCORE_SQL.format(text="text")} AS INTEGER) AS score FROM p, sets)
SELECT post_id, text, score,
  '[ ' || printf('%2d', score) || ' ] ' || left(split_part(coalesce(text, ''), chr(10), 1), 80) || '...' AS digest
FROM s WHERE score <> 0
"""


def sentiment_records_export(spark: SparkSession, base: str, lang: str = "en") -> DataFrame:
    """Sentence-based sentiment records of tracked English posts, one per post.

    The streaming form writes each record as a search document keyed by post_id
    (see :mod:`chatterlens.streaming.jobs`).
    """
    tracked = C.tracked_posts(spark, base, F.col("lang") == lang)
    return M.score_records(tracked, C.lexicon(spark, base))


_SCORED_SENTENCES_SQL = (
    f"list_transform({SENTENCES_SQL.format(text='text')}, "
    f"lambda s: {{'sentence': s, 'length': CAST(length(s) AS INTEGER), 'cls': CAST({SENTENCE_CLASS_SQL} AS INTEGER)}})"
)
_WEIGHTED_SQL = (
    "CASE WHEN len(sc) = 0 THEN -1.0 ELSE list_sum(list_transform(sc, lambda x: x.cls * x.length))::DOUBLE "
    "/ list_sum(list_transform(sc, lambda x: x.length)) END"
)
SENTIMENT_RECORDS_EXPORT_SQL = f"""
WITH p AS ({DEDUP_POSTS_SQL}), t AS ({TERMS_SQL}), sets AS ({SCORING_SETS_SQL}),
tracked AS (SELECT DISTINCT p.post_id FROM p, t WHERE p.lang = 'en' AND p.text IS NOT NULL AND {TERM_MATCH_SQL}),
s AS (SELECT p.post_id, p.created_at, coalesce(p.text, '') AS text, p.hashtags, {_SCORED_SENTENCES_SQL} AS sc
      FROM p JOIN tracked USING (post_id), sets),
w AS (SELECT *, {_WEIGHTED_SQL} AS w FROM s)
SELECT post_id, created_at, text, CAST(length(text) AS INTEGER) AS length_tweet,
  coalesce(list_transform(hashtags, lambda x: lower(x)), []) AS tags,
  {LABEL_SQL.format(w='w')} AS sentiment, {SCORE_SQL.format(w='w')} AS sentiment_score
FROM w
"""


def post_sentence_table(spark: SparkSession, base: str) -> DataFrame:
    """One row per sentence of every post: position, text, length and class."""
    posts = C.posts(spark, base).select("post_id", F.coalesce("text", F.lit("")).alias("text"))
    return M.sentence_table(posts, C.lexicon(spark, base))


POST_SENTENCE_TABLE_SQL = f"""
WITH p AS ({DEDUP_POSTS_SQL}), sets AS ({SCORING_SETS_SQL}),
s AS (SELECT post_id, {_SCORED_SENTENCES_SQL} AS sc FROM p, sets)
SELECT post_id, CAST(pos - 1 AS INTEGER) AS pos, sc[pos].sentence AS sentence, sc[pos].length AS length, sc[pos].cls AS cls
FROM (SELECT post_id, sc, generate_subscripts(sc, 1) AS pos FROM s)
"""


def post_sentiment_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Per post: class of the longest sentence, mean class, length-weighted mean,
    label and score."""
    posts = C.posts(spark, base).select("post_id", F.coalesce("text", F.lit("")).alias("text"))
    scored = M.rollup_sentiment(M.with_sentences(posts, C.lexicon(spark, base)))
    return scored.select("post_id", "longest_class", "mean_class", "weighted_mean", "sentiment", "sentiment_score")


POST_SENTIMENT_ROLLUP_SQL = f"""
WITH p AS ({DEDUP_POSTS_SQL}), sets AS ({SCORING_SETS_SQL}),
s AS (SELECT post_id, {_SCORED_SENTENCES_SQL} AS sc FROM p, sets),
w AS (SELECT post_id, sc, {_WEIGHTED_SQL} AS w,
        CASE WHEN len(sc) = 0 THEN -1.0 ELSE list_avg(list_transform(sc, lambda x: x.cls)) END AS mean_class,
        CASE WHEN len(sc) = 0 THEN -1 ELSE
          list_filter(sc, lambda x: x.length = list_max(list_transform(sc, lambda y: y.length)))[1].cls END AS longest_class
      FROM s)
SELECT post_id, CAST(longest_class AS INTEGER) AS longest_class, mean_class, w AS weighted_mean,
  {LABEL_SQL.format(w='w')} AS sentiment, {SCORE_SQL.format(w='w')} AS sentiment_score
FROM w
"""


def author_profile_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Each post's author location and description with the description's length and
    sentence-based label and score."""
    return M.profile_sentiment(C.posts(spark, base), C.lexicon(spark, base))


AUTHOR_PROFILE_SENTIMENT_SQL = f"""
WITH p AS ({DEDUP_POSTS_SQL}), sets AS ({SCORING_SETS_SQL}),
s AS (SELECT post_id, "user".location AS location, "user".description AS description,
        {_SCORED_SENTENCES_SQL.replace("coalesce(text, '')", "coalesce(\"user\".description, '')")} AS sc FROM p, sets),
w AS (SELECT *, {_WEIGHTED_SQL} AS w FROM s)
SELECT post_id, location, description, CAST(length(coalesce(description, '')) AS INTEGER) AS description_length,
  {LABEL_SQL.format(w='w')} AS description_sentiment, {SCORE_SQL.format(w='w')} AS description_score
FROM w
"""


def _sentence_model(spark: SparkSession, base: str, model_path: str | None = None):
    """The sentence model saved at ``model_path``. Without a path it is trained first, on the
    training rows of ``labeled_sentences``, and saved below the checkpoint folder."""
    from pyspark.ml import PipelineModel

    if model_path is None:
        model_path = scratch_path(spark, "sentence_model")
        labelled = read_table(spark, base, "labeled_sentences").where("split = 'train'")
        M.fit_sentence_model(labelled.select(F.col("text").alias("sentence"), "label")).write().overwrite().save(model_path)
    return PipelineModel.load(model_path)


def sentence_classes_pretrained(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Sentence table of all posts, classed by a model trained on readers' labels.

    Give the ``model_path`` of a saved model to class without training again; a model trained
    here is saved below the checkpoint folder. Equal sentences get equal classes.
    """
    posts = C.posts(spark, base).select("post_id", F.posexplode(split_sentences("text")).alias("pos", "sentence"))
    sentences = posts.withColumn("length", F.length("sentence").cast("int"))
    return M.apply_sentence_model(sentences, _sentence_model(spark, base, model_path))


def sentence_model_evaluation(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """The sentence model and the word lists beside readers' labels, on held-out sentences.

    Every text is classed whole, as one sentence. Prints the accuracy of both classifiers
    and their recall per label.
    """
    held_out = read_table(spark, base, "labeled_sentences").where("split = 'test' AND label BETWEEN 0 AND 4")
    listed = M.with_word_list_class(held_out.select("sentence_id", "label", F.col("text").alias("sentence")), C.lexicon(spark, base), "sentence_id")
    scored = M.apply_sentence_model(listed, _sentence_model(spark, base, model_path), name="predicted")
    out = scored.select("sentence_id", "label", "predicted", "word_list_class")
    M.classifier_report(out, ["predicted", "word_list_class"]).show(truncate=False)
    return out


def live_sentiment_feed(spark: SparkSession, base: str) -> DataFrame:
    """Mood of arriving posts: per five-second batch the positive and negative posts and their
    digest lines (table form of :func:`chatterlens.streaming.live.live_sentiment_stream`)."""
    posts = C.posts(spark, base).select("post_id", "received_at", "text")
    return M.mood_batches(M.with_digest(M.lexicon_sentiment(posts, C.lexicon(spark, base))))


LIVE_SENTIMENT_FEED_SQL = f"""
WITH p AS ({DEDUP_POSTS_SQL}), s AS ({WORD_LIST_SENTIMENT_SCORES_SQL})
SELECT time_bucket(INTERVAL 5 SECOND, received_at) AS batch_start, count(*) FILTER (WHERE score > 0) AS positive_posts,
  count(*) FILTER (WHERE score < 0) AS negative_posts, list(digest ORDER BY post_id) AS digests
FROM s JOIN (SELECT post_id, received_at FROM p) USING (post_id) GROUP BY 1
"""
