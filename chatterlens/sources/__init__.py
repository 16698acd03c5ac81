"""Readers for the raw inputs: posts, log lines, word lists and feature feeds."""

from chatterlens.sources.tables import line_feed, read_lines, read_posts, read_table, watch_lines
from chatterlens.sources.posts import ingest_posts, unique_lines
from chatterlens.sources.lexicon import load_lexicon, scoring_words, term_table

__all__ = [
    "read_table",
    "read_posts",
    "read_lines",
    "watch_lines",
    "line_feed",
    "ingest_posts",
    "unique_lines",
    "load_lexicon",
    "scoring_words",
    "term_table",
]
