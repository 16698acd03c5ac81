"""A compressed full-text index over word sequences."""

from __future__ import annotations

import numpy as np


class FMIndex:
    """FM-index of segments of words, each with an owner.

    The Burrows-Wheeler transform of the joined segments is held in a wavelet matrix of
    bit vectors, so a word of the text costs about log2(distinct words) bits and a quarter
    more for rank counts. Suffixes are sorted by their first ``depth`` words, which is all
    that a search for up to ``depth`` - 1 words needs.
    """

    def __init__(self, segments: list[np.ndarray], owners: np.ndarray, depth: int):
        lengths = np.fromiter(map(len, segments), np.int64, len(segments))
        words = np.concatenate(segments)
        self.words, ranks = np.unique(words, return_inverse=True)
        text = np.zeros(len(words) + len(segments), np.int64)  # 0 ends each segment
        text[np.arange(len(words)) + np.repeat(np.arange(len(segments)), lengths)] = ranks + 1
        order = self._suffixes(text, depth)
        previous = text[order - 1]
        counts = np.bincount(text, minlength=len(self.words) + 2)
        self.size = len(text)
        self.levels = int(len(self.words)).bit_length()
        self._build(previous)
        below = np.concatenate([[0], np.cumsum(counts)])[:len(counts)]
        symbols = np.arange(len(counts))
        self.offset = below - self._walk(symbols, np.zeros(len(counts), np.int64))
        owned = np.repeat(owners, lengths + 1)[order]
        self.least = [owned]  # smallest owner of every 2**k suffixes from each place
        for k in range(max(1, self.size.bit_length()) - 1):
            last, step = self.least[-1], 1 << k
            self.least.append(np.minimum(last[:-step], last[step:]))

    @staticmethod
    def _suffixes(text: np.ndarray, depth: int) -> np.ndarray:
        """Suffixes in the order of their first ``depth`` words, by prefix doubling."""
        rank, width = text, 1
        while True:
            after = np.zeros_like(rank)
            after[:-width or None] = rank[width:] + 1
            key = rank * (int(after.max()) + 1) + after
            order = np.argsort(key)
            ordered = key[order]
            new = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
            rank = np.empty_like(rank)
            rank[order] = new
            width *= 2
            if width >= depth or new[-1] == len(text) - 1 or width >= len(text):
                return order

    def _build(self, symbols: np.ndarray) -> None:
        self.bits, self.ones, self.zeros = [], [], []
        for level in range(self.levels - 1, -1, -1):
            bit = (symbols >> level & 1).astype(bool)
            packed = np.packbits(np.pad(bit, (0, 64 + -len(bit) % 64)), bitorder="little").view(np.uint64)
            self.bits.append(packed)
            self.ones.append(np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)]).astype(np.int32))
            self.zeros.append(len(bit) - int(bit.sum()))
            symbols = np.concatenate([symbols[~bit], symbols[bit]])

    def _walk(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where ``places`` of the transform end up once the matrix has sorted out each symbol."""
        for level, packed, ones, zeros in zip(range(self.levels - 1, -1, -1), self.bits, self.ones, self.zeros):
            word = places >> 6
            rank = ones[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)))
            places = np.where(symbols >> level & 1, rank + zeros, places - rank)
        return places

    def _first_owner(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        level = np.frexp((high - low).astype(float))[1] - 1
        out = np.empty(len(low), self.least[0].dtype)
        for k in np.unique(level):
            at = level == k
            table = self.least[k]
            out[at] = np.minimum(table[low[at]], table[high[at] - (1 << int(k))])
        return out

    def symbols(self, words: np.ndarray) -> np.ndarray:
        """The index's symbol of each word; a word it does not hold gets one that never matches."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at + 1, len(self.words) + 1)

    def match_lengths(self, symbols: np.ndarray, ends: np.ndarray, owners: np.ndarray, longest: int) -> np.ndarray:
        """Matching statistics: how many words back from each of ``ends`` (exclusive places
        in ``symbols``) also occur in a segment of a smaller owner, ``longest`` at most."""
        matched = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), self.size)
        for back in range(1, longest + 1):
            c = symbols[ends[active] - back]
            known = c <= len(self.words)
            active, c, low, high = active[known], c[known], low[known], high[known]
            both = self._walk(np.concatenate([c, c]), np.concatenate([low, high])) + np.tile(self.offset[c], 2)
            low, high = both[:len(c)], both[len(c):]
            some = low < high
            some[some] = self._first_owner(low[some], high[some]) < owners[active[some]]
            active, low, high = active[some], low[some], high[some]
            if not len(active):
                break
            matched[active] = back
        return matched
