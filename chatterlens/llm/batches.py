"""Columns of Arrow batches for the vectorised text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def utf8(batch: pa.RecordBatch, name: str = "text") -> Iterator[bytes]:
    """The column's texts as UTF-8 bytes, one at a time; null becomes empty."""
    column = batch.column(name)
    column = column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary())
    for value in column:
        yield value.as_py() or b""


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where the words of ``text`` start and end. Words are separated by the
    ASCII white-space characters."""
    space = np.ones(len(text) + 2, bool)
    space[1:-1] = _SPACE[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[0::2], edges[1::2]


_RANDOM = np.random.default_rng(20240506)
_PLACES = _RANDOM.integers(0, 2**64, 4096, np.uint64, endpoint=False) | np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with their high bits spread over all bits (splitmix64's finaliser)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def word_hashes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word: a multilinear sum over its bytes and their places."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    raw = np.frombuffer(text, np.uint8)
    place = np.arange(len(raw))
    place[starts[0]:] -= np.repeat(starts, np.diff(np.append(starts, len(raw))))
    terms = (raw.astype(np.uint64) + np.uint64(1)) * _PLACES[place & 4095]
    terms[_SPACE[raw]] = 0
    return mixed(np.add.reduceat(terms, starts) + (ends - starts).astype(np.uint64))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive word hashes."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total += words[k:k + n] * _PLACES[k]
    return mixed(total)
