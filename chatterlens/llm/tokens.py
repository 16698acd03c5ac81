"""Token ids of whole texts, fast on text whose words recur."""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable

import tiktoken

CACHED_WORDS = 400_000  # bounds a worker's memory; the cache starts afresh beyond it
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_WIDE_SPACE = re.compile(r" \s|\s |^ | $")
# White space as the tokenizer's own pattern has it, in runs too long for that pattern's engine.
_LONG_SPACE = re.compile("([\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{4096,})")


# How a byte-level BPE tokenizer splits text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary(path: str | None = None) -> bytes:
    """A byte-level BPE vocabulary (a rank file: base64 token and id per line), read where
    the job is started so that executors need no file.

    ``path`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def encoder(ranks: bytes, end_of_text: str = "<|endoftext|>") -> Callable[[str], bytes]:
    """A function from a text to its token ids (little-endian unsigned 32-bit).

    Byte-level BPE never merges over a single space between two words, so a text's ids are
    those of its pieces cut there, and pieces already met come from a cache. Where a text
    holds the string ``end_of_text`` it gets that special token, whose id follows the
    vocabulary's. White space of any length is encoded whole.
    """
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    coding = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    special = array("I", [len(table)]).tobytes()

    def ids(text: str) -> bytes:
        return array("I", coding.encode_ordinary(text)).tobytes()

    class Pieces(dict):
        def __missing__(self, piece: str) -> bytes:
            if len(self) >= CACHED_WORDS:
                self.clear()
            found = self[piece] = ids(" " + piece)
            return found

    pieces = Pieces()

    def plain(text: str) -> bytes:
        first, *rest = _BETWEEN_WORDS.split(text) if _WIDE_SPACE.search(text) else text.split(" ")
        return ids(first) + b"".join(map(pieces.__getitem__, rest))

    def spaced(text: str) -> bytes:
        """A run of white space is one piece, but for its last character if a word follows."""
        parts = _LONG_SPACE.split(text) if len(text) > 4096 else [text]
        found = []
        for i in range(1, len(parts), 2):
            if parts[i + 1]:
                parts[i], parts[i + 1] = parts[i][:-1], parts[i][-1] + parts[i + 1]
        for i, part in enumerate(parts):
            found.append(array("I", coding._encode_single_piece(part)).tobytes() if i % 2 else plain(part))
        return b"".join(found)

    def encode(text: str) -> bytes:
        return special.join(map(spaced, text.split(end_of_text)))

    return encode
