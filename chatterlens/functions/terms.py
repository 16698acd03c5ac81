"""Anchors and patterns by which tracked terms are looked up in texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatterlens.functions.text import as_text

# A letter or decimal digit in any script; a whole term has none right before or after it.
WORD_CHAR = r"[\p{L}\p{Nd}]"
# A whole run of letters and digits, or any other single character but a space (terms are trimmed).
TOKEN = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd} ]"


def text_tokens(text: Column | str) -> Column:
    """Runs of letters and digits, and other characters, of the lower-cased text."""
    return F.regexp_extract_all(F.lower(as_text(text)), F.lit(TOKEN), 0)


def text_pieces(text: Column | str, length: int) -> Column:
    """The next ``length`` characters from every place of the lower-cased text, fewer at its end."""
    return F.regexp_extract_all(F.lower(as_text(text)), F.lit(f"(?s)(?=(.{{1,{length}}}))"), 1)


def term_anchor(term: Column | str) -> Column:
    """The token that every text with this whole term has: its first run of letters and
    digits, or the first character of a term without any."""
    run = F.regexp_extract(term, f"{WORD_CHAR}+", 0)
    return F.when(run != "", run).otherwise(F.substring(term, 1, 1))


def whole_term_pattern(term: Column | str) -> Column:
    """Pattern of a lower-cased term with no letter or digit right before or after it."""
    literal = F.regexp_replace(term, r"(\p{Punct})", r"\\$1")
    return F.concat(F.lit(f"(?<!{WORD_CHAR})"), literal, F.lit(f"(?!{WORD_CHAR})"))
