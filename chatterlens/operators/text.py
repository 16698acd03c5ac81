"""Row-level text operators: tokens, hashtags, stop words and word polarity.

Tokens and hashtags are built-in expressions, the same on tables and streams. Words are
looked up in a lexicon by a join, whatever its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.functions.text import hashtag_pieces, hashtag_string, letter_words, lower_tags


def tokenize(df: DataFrame, text: str = "text", name: str = "words") -> DataFrame:
    """Add ``words``: single-space pieces, lower-cased, kept only when wholly ``a-z``."""
    return df.withColumn(name, letter_words(text))


def hashtag_tokens(df: DataFrame, text: str = "text", prefix: str = "#", as_string: bool = False,
                   name: str = "hashtag_tokens") -> DataFrame:
    """Add the space-separated pieces starting with ``prefix`` (case, punctuation and
    repeats kept), as an array or joined by one space."""
    return df.withColumn(name, hashtag_string(text, prefix) if as_string else hashtag_pieces(text, prefix))


def hashtag_entities(df: DataFrame, tags: str = "hashtags", name: str = "tags") -> DataFrame:
    """Add the post's own tag entities lower-cased, order and repeats kept."""
    return df.withColumn(name, lower_tags(tags))


def _per_word(df: DataFrame, words: str, value: str, look_up) -> DataFrame:
    """Add array ``_out``: what ``look_up``, a join on column ``word``, gives as ``value`` for the
    words of each array, in order. Equal arrays are looked up once, so rows need no key."""
    lists = df.select(F.col(words).alias("_words")).distinct()
    found = look_up(lists.select("_words", F.posexplode("_words").alias("_pos", "word")))
    gathered = found.groupBy("_words").agg(F.array_sort(F.collect_list(F.struct("_pos", F.expr(value).alias("value")))).alias("_found"))
    return df.join(gathered, F.col(words) == F.col("_words"), "left").withColumn("_out", F.col("_found.value")).drop("_words", "_found")


def remove_stop_words(df: DataFrame, lexicon: DataFrame, words: str = "words", drop_empty: bool = True) -> DataFrame:
    """Drop stop words from a word array, keeping order and repeats; with
    ``drop_empty`` rows left without words go."""
    stops = lexicon.where("is_stop").select("word")
    kept = _per_word(df, words, "word", lambda each: each.join(stops, "word", "left_anti"))
    out = kept.withColumn(words, F.coalesce("_out", F.array().cast("array<string>"))).drop("_out")
    return out.where(F.size(words) > 0) if drop_empty else out


def word_polarity(df: DataFrame, lexicon: DataFrame, words: str = "words", name: str = "polarities") -> DataFrame:
    """Add each word's polarity: +1 if positive, else -1 if negative, else 0."""
    polar = lexicon.select("word", "polarity")
    found = _per_word(df, words, "coalesce(polarity, 0)", lambda each: each.join(polar, "word", "left"))
    return found.withColumn(name, F.coalesce("_out", F.array().cast("array<int>"))).drop("_out")
