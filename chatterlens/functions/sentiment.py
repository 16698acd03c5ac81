"""Sentence and label expressions of the sentence-based sentiment model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatterlens.functions.text import as_text

# A cut point: a run of ASCII whitespace that follows '.', '!' or '?'.
SENTENCE_BREAK = r"(?<=[.!?])[ \t\n\x0B\f\r]+"
# A piece made only of ASCII whitespace (or nothing) is blank.
BLANK_PIECE = r"\A[ \t\n\x0B\f\r]*\z"

# Sentiment labels in order of the weighted class mean, with their numeric scores.
LABELS = ["NOT_UNDERSTOOD", "VERY_NEGATIVE", "NEGATIVE", "NEUTRAL", "POSITIVE", "VERY_POSITIVE"]
LABEL_SCORES = [0.0, 1.0, 2.0, 3.0, 4.0, 5.0]


def split_sentences(col: Column | str) -> Column:
    """Ordered, non-blank sentences of a text (null text has none)."""
    return F.filter(F.split(as_text(col), SENTENCE_BREAK, -1), lambda s: ~s.rlike(BLANK_PIECE))


def scored_sentences(text: Column | str, hits: Column | str) -> Column:
    """``array<struct<sentence, length, cls>>`` in text order. The class is 2 plus the polarities
    of a sentence's words, from 0 (very negative) to 4 (very positive). ``hits`` lists the polar
    words of the text as ``struct<pos, polarity>``, ``pos`` being the sentence; null if none."""
    found = F.coalesce(hits, F.array().cast("array<struct<pos:int,polarity:int>>"))

    def score(pos: Column) -> Column:
        return F.aggregate(found, F.lit(2), lambda total, hit: total + F.when(hit["pos"] == pos, hit["polarity"]).otherwise(0))

    return F.transform(
        split_sentences(text),
        lambda s, pos: F.struct(
            s.alias("sentence"),
            F.length(s).cast("int").alias("length"),
            F.greatest(F.lit(0), F.least(F.lit(4), score(pos))).alias("cls"),
        ),
    )


def weighted_mean(sentences: Column) -> Column:
    """Sum(class x length) / sum(length), or -1 without sentences."""
    acc = F.aggregate(
        sentences,
        F.struct(F.lit(0).cast("bigint").alias("wsum"), F.lit(0).cast("bigint").alias("lsum")),
        lambda a, s: F.struct(
            (a["wsum"] + s["cls"].cast("bigint") * s["length"]).alias("wsum"),
            (a["lsum"] + s["length"]).alias("lsum"),
        ),
    )
    return F.when(F.size(sentences) == 0, F.lit(-1.0)).otherwise(acc["wsum"].cast("double") / acc["lsum"])


def mean_class(sentences: Column) -> Column:
    """Mean sentence class, or -1 without sentences."""
    total = F.aggregate(sentences, F.lit(0).cast("bigint"), lambda a, s: a + s["cls"])
    return F.when(F.size(sentences) == 0, F.lit(-1.0)).otherwise(total.cast("double") / F.size(sentences))


def longest_class(sentences: Column) -> Column:
    """Class of the longest sentence, the first in text order on ties; -1 without sentences."""
    best = F.aggregate(
        sentences,
        F.struct(F.lit(-1).alias("length"), F.lit(-1).alias("cls")),
        lambda a, s: F.when(s["length"] > a["length"], F.struct(s["length"].alias("length"), s["cls"].alias("cls"))).otherwise(a),
    )
    return best["cls"].cast("int")


def _not_understood(w: Column, zero_is_very_negative: bool) -> Column:
    return ((w < 0) if zero_is_very_negative else (w <= 0)) | (w >= 5)


def sentiment_label(w: Column, zero_is_very_negative: bool = False) -> Column:
    """Label of a weighted class mean; ``w <= 0`` or ``w >= 5`` is NOT_UNDERSTOOD.

    With ``zero_is_very_negative`` a text whose sentences are all class 0 (w = 0)
    is VERY_NEGATIVE instead; texts without sentences (w = -1) stay NOT_UNDERSTOOD.
    """
    return (
        F.when(_not_understood(w, zero_is_very_negative), F.lit(LABELS[0]))
        .when(w < 1, F.lit(LABELS[1]))
        .when(w < 2, F.lit(LABELS[2]))
        .when(w < 3, F.lit(LABELS[3]))
        .when(w < 4, F.lit(LABELS[4]))
        .otherwise(F.lit(LABELS[5]))
    )


def sentiment_score(w: Column, zero_is_very_negative: bool = False) -> Column:
    """Numeric score 0.0 .. 5.0 matching :func:`sentiment_label`."""
    return (
        F.when(_not_understood(w, zero_is_very_negative), F.lit(LABEL_SCORES[0]))
        .when(w < 1, F.lit(LABEL_SCORES[1]))
        .when(w < 2, F.lit(LABEL_SCORES[2]))
        .when(w < 3, F.lit(LABEL_SCORES[3]))
        .when(w < 4, F.lit(LABEL_SCORES[4]))
        .otherwise(F.lit(LABEL_SCORES[5]))
    )
