"""Word lists and tracked terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_lexicon(word_lists: DataFrame) -> DataFrame:
    """``(list_name, line_no, word)`` rows -> ``(word, polarity, is_stop)``.

    Words are kept exactly as stored (no trimming or case folding). Polarity is +1
    for a word in the positive list, else -1 for one in the negative list, else 0;
    repeated lines change nothing.
    """
    lists = F.col("list_name")
    return (
        word_lists.groupBy("word")
        .agg(
            F.max((lists == "positive").cast("int")).alias("_pos"),
            F.max((lists == "negative").cast("int")).alias("_neg"),
            F.max((lists == "stop").cast("int")).alias("_stop"),
        )
        .select(
            "word",
            F.when(F.col("_pos") == 1, F.lit(1)).when(F.col("_neg") == 1, F.lit(-1)).otherwise(F.lit(0)).alias("polarity"),
            (F.col("_stop") == 1).alias("is_stop"),
        )
    )


def scoring_words(lexicon: DataFrame) -> DataFrame:
    """``word, polarity`` of the words that count in a score: polar and not stop words."""
    return lexicon.where(~F.col("is_stop") & (F.col("polarity") != 0)).select("word", "polarity")


def term_table(track_terms: DataFrame) -> DataFrame:
    """Tracked terms, trimmed of end spaces, lower-cased and de-duplicated; blanks dropped."""
    return (
        track_terms.select(F.lower(F.trim(F.col("term"))).alias("term"))
        .where(F.col("term").isNotNull() & (F.col("term") != ""))
        .distinct()
    )
