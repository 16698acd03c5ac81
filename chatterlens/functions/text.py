"""Text expressions: pieces, tokens, hashtags, lengths and digests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token made wholly of ASCII lower-case letters; \A and \z so "abc\n" is rejected.
LETTERS_ONLY = r"\A[a-z]+\z"


def as_text(col: Column | str) -> Column:
    """Null text read as the empty string."""
    return F.coalesce(_c(col), F.lit(""))


def space_pieces(col: Column | str) -> Column:
    """Pieces of a text split on single spaces, empty pieces kept."""
    return F.split(as_text(col), " ", -1)


def letter_words(col: Column | str) -> Column:
    """Single-space pieces, lower-cased, kept only when wholly ``a-z``.

    ``great!`` and ``bad\\nday`` are dropped rather than trimmed.
    """
    return F.filter(F.transform(space_pieces(col), lambda w: F.lower(w)), lambda w: w.rlike(LETTERS_ONLY))


def letter_runs(col: Column | str) -> Column:
    """Maximal runs of ``a-z`` in the lower-cased text."""
    return F.regexp_extract_all(F.lower(as_text(col)), F.lit("[a-z]+"), 0)


def hashtag_pieces(col: Column | str, prefix: str = "#") -> Column:
    """Single-space pieces starting with ``prefix``, kept exactly as written."""
    return F.filter(space_pieces(col), lambda w: w.startswith(prefix))


def hashtag_string(col: Column | str, prefix: str = "#") -> Column:
    """Hashtag pieces joined with one space; empty string when there are none."""
    return F.array_join(hashtag_pieces(col, prefix), " ")


def lower_tags(col: Column | str) -> Column:
    """A tag entity list lower-cased, order and repeats kept, empty when null."""
    return F.transform(F.coalesce(_c(col), F.array().cast("array<string>")), lambda t: F.lower(t))


def code_points(col: Column | str) -> Column:
    """Length in Unicode code points; 0 for null."""
    return F.length(as_text(col)).cast("int")


def utf16_units(col: Column | str) -> Column:
    """Length in UTF-16 code units (a character outside the basic plane counts 2); 0 for null."""
    return (F.octet_length(F.encode(as_text(col), "UTF-16BE")) / 2).cast("int")


def first_line(col: Column | str) -> Column:
    """Text up to its first newline."""
    return F.substring_index(as_text(col), "\n", 1)


def score_digest(score: Column | str, text: Column | str, width: int = 80) -> Column:
    """Report line ``[ %2d ] <first line cut to width>...``; the ellipsis is always added."""
    return F.concat(
        F.lit("[ "),
        F.format_string("%2d", _c(score)),
        F.lit(" ] "),
        F.substring(first_line(text), 1, width),
        F.lit("..."),
    )


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
