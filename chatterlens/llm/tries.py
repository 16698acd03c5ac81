"""Compressed tries of whole texts, and the rows whose text an earlier row has."""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.llm.batches import utf8

NO_ID = (1 << 63) - 1
HELD_BYTES = 64 << 20


class TextTrie:
    """A radix trie over UTF-8 texts. A node's path is ``text[:end]``, shared with the texts
    below it, and nodes where a text ends hold the least id inserted there."""

    __slots__ = ("text", "end", "below", "least")

    def __init__(self, text: bytes = b"", end: int = 0):
        self.text, self.end, self.below, self.least = text, end, None, None

    def insert(self, text: bytes, row_id: int) -> TextTrie:
        """The node where ``text`` ends; its ``least`` id takes ``row_id`` into account."""
        node = self
        while len(text) > node.end:
            branch = text[node.end]
            node.below = {} if node.below is None else node.below
            child = node.below.get(branch)
            if child is None:
                child = node.below[branch] = TextTrie(text, len(text))
            else:
                shared = common_prefix(text, child.text, node.end, child.end)
                if shared < child.end:  # the texts part inside the edge: cut it there
                    fork = node.below[branch] = TextTrie(child.text, shared)
                    fork.below = {child.text[shared]: child}
                    child = fork
            node = child
        node.least = row_id if node.least is None else min(node.least, row_id)
        return node


def common_prefix(a: bytes, b: bytes, start: int, end: int) -> int:
    """Length of the common prefix of ``a`` and ``b[:end]``, which agree up to ``start``."""
    end, step = min(end, len(a)), 32
    while start < end:
        stop = min(start + step, end)
        if a[start:stop] == b[start:stop]:
            start, step = stop, step * 2
        else:
            end, step = stop - 1, (stop - start + 1) // 2
    return start


def split_prefixes(df: DataFrame, text: str, range_bytes: int, sampled: int = 64) -> list[bytes]:
    """Prefixes that cut the sorted texts into ranges of about ``range_bytes``.

    About ``sampled`` random texts per range are sorted and every ``sampled``-th marks a
    range. Its prefix is as long as it takes to tell it from the text before it in the
    sample, so it is short where texts differ early and long where many begin alike.
    """
    size = df.agg(F.count("*").alias("rows"), F.sum(F.octet_length(text)).alias("bytes")).first()
    ranges = (size["bytes"] or 0) // range_bytes
    if not ranges:
        return []
    share = min(1.0, sampled * ranges / size["rows"])
    step = max(1, int(size["rows"] * share / ranges))
    start = F.substring("t", 1, 64)  # texts of one task of the sample begin unlike those of any other
    sample = df.select(F.coalesce(text, F.lit("")).alias("t")).sample(share, seed=20240506).distinct()

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, place, found = None, 0, []
        for batch in batches:
            for value in utf8(batch, "t"):
                place = zlib.crc32(value) % step if before is None else place + 1
                if place % step == 0:
                    found.append(value[:256 if before is None else common_prefix(value, before, 0, len(before)) + 1])
                before = value
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["prefix"])

    tasks = max(1, ranges // 64)
    marks = sample.repartitionByRange(tasks, start).sortWithinPartitions("t").mapInArrow(mark, "prefix binary")
    return sorted({bytes(r[0]) for r in marks.collect()})  # one short prefix per range


def flag_repeats(df: DataFrame, text: str, row_id: str, carry: dict[str, str], note=None, range_bytes: int = 8 << 20) -> DataFrame:
    """``row_id``, the ``carry`` columns (name to type) and ``repeated``: whether a row with a
    smaller id has exactly the same text, anywhere in the table.

    Texts are dealt to tasks by ranges that :func:`split_prefixes` finds. The texts of a
    range enter one trie, whose end nodes hold the least id; a task with several ranges
    takes one after the other, so its memory follows ``range_bytes``. Every input task
    first does the same with its own rows. Those it finds repeated need no further
    search, so of a text that fills much of the table only one row per task is sent on.

    ``note(text: bytes) -> int`` may add a number ``note`` per text. Null texts count as
    empty. A row without an id is repeated if any row with an id has its text, and rows
    of equal id don't make each other repeated. An empty table gives no rows.
    """
    splits = split_prefixes(df, text, range_bytes)
    names = ["id", *carry, "note"]
    rows = df.select(F.col(row_id).cast("bigint").alias("id"), *carry, F.col(text).cast("binary").alias("_text"))
    types = ", ".join(f"`{name}` {kind}" for name, kind in carry.items())
    kept = f"id bigint, {types + ', ' if types else ''}note bigint"

    def ids(batch: pa.RecordBatch) -> list[int]:
        return [NO_ID if i is None else i for i in batch.column("id").to_pylist()]

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of one input task; those with an earlier copy in it lose their text."""
        trie, held, size = TextTrie(), [], 0

        def out() -> Iterator[pa.RecordBatch]:
            for batch, found in held:
                first = [own == node.least for own, (node, _) in zip(ids(batch), found)]
                texts = pa.array([t if f else None for f, (_, t) in zip(first, found)], pa.large_binary())
                place = [bisect_right(splits, t) if f else (i & NO_ID) % (len(splits) + 1)
                         for f, i, (_, t) in zip(first, ids(batch), found)]
                notes = batch.column("note")
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in names[:-1]), notes, pa.array(place, pa.int32()), texts.cast(pa.binary())],
                    [*names, "_range", "_text"])

        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                found, notes = [], []
                for value, own in zip(utf8(part, "_text"), ids(part)):
                    node = trie.insert(value, own)
                    found.append((node, value))
                    notes.append(note(value) if note else 0)
                    size += len(value)
                narrow = pa.RecordBatch.from_arrays([*(part.column(c) for c in names[:-1]), pa.array(notes, pa.int64())], names)
                held.append((narrow, found))
                if size > HELD_BYTES:
                    yield from out()
                    trie, held, size = TextTrie(), [], 0
        yield from out()

    def flag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of one range of texts after the other."""
        trie, held, current = TextTrie(), [], None

        def out() -> Iterator[pa.RecordBatch]:
            for narrow, nodes in held:
                repeated = pa.array([node is None or node.least < own for node, own in zip(nodes, ids(narrow))], pa.bool_())
                yield pa.RecordBatch.from_arrays([*narrow.columns, repeated], [*names, "repeated"])

        for batch in batches:
            ranges = batch.column("_range").to_numpy()
            starts = [0, *(np.flatnonzero(np.diff(ranges)) + 1).tolist(), len(ranges)] if len(ranges) else []
            for first, past in zip(starts, starts[1:]):
                if ranges[first] != current:
                    yield from out()
                    trie, held, current = TextTrie(), [], ranges[first]
                part = batch.slice(first, past - first)
                nodes = [None if t is None else trie.insert(t, own) for t, own in zip(part.column("_text").to_pylist(), ids(part))]
                held.append((pa.RecordBatch.from_arrays([part.column(c) for c in names], names), nodes))
        yield from out()

    tasks = min(len(splits) + 1, max(64, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    dealt = rows.mapInArrow(settle, f"{kept}, _range int, _text binary").repartitionById(tasks, F.col("_range") % tasks)
    return dealt.sortWithinPartitions("_range").mapInArrow(flag, f"{kept}, repeated boolean")
