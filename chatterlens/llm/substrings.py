"""Passages that repeat across documents, found with an FM-index per shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from chatterlens.llm.batches import mixed, run_hashes, utf8, word_bounds, word_hashes
from chatterlens.llm.fmindex import FMIndex
from chatterlens.llm.storage import materialize
from chatterlens.sources.tables import read_table

GRAM = 10  # words of an anchor
SHARD_WORDS = 400_000  # words of an index; bounds a task's memory


def _window_anchors(words: np.ndarray, window: int) -> np.ndarray:
    """For every window of words its anchor: the smallest hash of the ``GRAM``-word runs in it.
    Equal windows have equal anchors, wherever they stand."""
    runs, span = run_hashes(words, GRAM), window - GRAM + 1
    have = 1
    while have * 2 <= span and len(runs):
        runs, have = np.minimum(runs[:-have or None], runs[have:]), have * 2
    rest = span - have
    return np.minimum(runs[:-rest], runs[rest:]) if rest and len(runs) else runs


def _anchors(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id, anchor``: the distinct anchors of each document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column("doc_id").to_numpy(zero_copy_only=False), []
            for text in utf8(batch):
                words = word_hashes(text, *word_bounds(text))
                found.append(np.unique(_window_anchors(words, window)) if len(words) >= window else np.zeros(0, np.uint64))
            counts = [len(f) for f in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, counts)), pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))],
                ["doc_id", "anchor"])

    return docs.mapInArrow(find, "doc_id bigint, anchor bigint")


def _segments(docs: DataFrame, window: int) -> DataFrame:
    """Runs of windows that share an anchor listed in the document's ``anchors``:
    ``anchor, content`` (hash of the words), ``doc_id, start`` (word), ``windows, words``.

    Where the anchor's words recur, a run can be of any length. It is cut into segments of
    at most ``window + 1`` windows, so that the first and last window of each still touch.
    """
    fields = ["anchor", "content", "doc_id", "start", "windows", "words"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, wanted in zip(batch.column("doc_id").to_pylist(), utf8(batch), batch.column("anchors")):
                words = word_hashes(text, *word_bounds(text))
                anchors = _window_anchors(words, window)
                short = (words >> np.uint64(32)).astype(np.uint32)
                edges = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1], [True]]))
                shared = np.isin(anchors[edges[:-1]].view(np.int64), wanted.values.to_numpy(zero_copy_only=False))
                runs = zip(edges[:-1][shared].tolist(), edges[1:][shared].tolist())
                for start, stop in ((at, min(at + window + 1, end)) for begin, end in runs for at in range(begin, end, window + 1)):
                    part = words[start:stop + window - 1]
                    content = mixed(np.array([(part * _weights(len(part))).sum()]))[0]
                    rows.append((int(anchors[start].view(np.int64)), int(content.view(np.int64)), doc, start, stop - start,
                                 short[start:stop + window - 1].tobytes()))
                if len(rows) > 2000:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], fields)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], fields)

    return docs.mapInArrow(cut, "anchor bigint, content bigint, doc_id bigint, start bigint, windows bigint, words binary")


_WEIGHTS = np.zeros(0, np.uint64)


def _weights(count: int) -> np.ndarray:
    global _WEIGHTS
    if len(_WEIGHTS) < count:
        _WEIGHTS = mixed(np.arange(1, 2 * count + 1, dtype=np.uint64)) | np.uint64(1)
    return _WEIGHTS[:count]


def _search(buffer: list[tuple], indexes: list[FMIndex], window: int) -> pa.RecordBatch:
    """First and last window of each buffered segment that a smaller document holds too.

    All windows of a segment overlap or touch, so these two tell which words are covered. The outer
    windows are searched first, and the others only where an outer one is not held.
    """
    anchors, contents, docs, windows, words = zip(*buffer)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    counts, docs = np.array(windows), np.array(docs)
    first, last = counts.copy(), np.full(len(buffer), -1)
    flat = np.concatenate(words)
    for index in indexes:
        symbols = index.symbols(flat)

        def note(segment: np.ndarray, at: np.ndarray) -> None:
            whole = index.match_lengths(symbols, starts[segment] + at + window, docs[segment], window) == window
            np.minimum.at(first, segment[whole], at[whole])
            np.maximum.at(last, segment[whole], at[whole])

        every = np.arange(len(buffer))
        note(np.tile(every, 2), np.concatenate([np.zeros_like(counts), counts - 1]))
        partly = np.flatnonzero(((first > 0) | (last < counts - 1)) & (counts > 2))
        inner = np.repeat(partly, counts[partly] - 2)
        note(inner, np.arange(len(inner)) - np.repeat(np.cumsum(counts[partly] - 2) - counts[partly] + 2, counts[partly] - 2) + 1)
    first[last < 0] = -1
    return pa.RecordBatch.from_arrays([pa.array(np.array(c)) for c in (anchors, contents, first, last)],
                                      ["anchor", "content", "first", "last"])


def _covered(contents: DataFrame, window: int) -> DataFrame:
    """``anchor, content, first, last`` for each distinct segment, as :func:`_search` tells.

    Rows come sorted by anchor. Whole anchors fill a shard's index up to ``SHARD_WORDS``;
    an anchor with more contents than that goes on in further indexes, which later segments
    search too. As segments follow in the order of their documents, none is missed.
    """

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, held, indexes = [], 0, []

        def flush() -> pa.RecordBatch:
            indexes.append(FMIndex([b[4] for b in buffer], np.array([b[2] for b in buffer]), window + 1))
            return _search(buffer, indexes, window)

        for batch in batches:
            for anchor, content, doc, windows, words in zip(*(batch.column(c).to_pylist() for c in (
                    "anchor", "content", "doc_id", "windows", "words"))):
                same = bool(buffer) and buffer[-1][0] == anchor
                if buffer and (held >= SHARD_WORDS and not same or held >= 2 * SHARD_WORDS):
                    yield flush()
                    buffer, held = [], 0
                    if not same:
                        indexes.clear()
                buffer.append((anchor, content, doc, windows, np.frombuffer(words, np.uint32)))
                held += len(words) // 4
        if buffer:
            yield flush()

    return contents.repartition("anchor").sortWithinPartitions("anchor", "doc_id").mapInArrow(
        sweep, "anchor bigint, content bigint, first bigint, last bigint")


def repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id, spans``: the words of each document (half-open ranges of word numbers) that lie
    in a run of ``window`` words which a document with a smaller ``doc_id`` holds too.

    Documents that share such a run share its anchor, the smallest hash among its 10-word
    runs. So only text round anchors of several documents is sent on, to the shard of the
    anchor. There each distinct segment of text is held once in an FM-index, under its first
    document, and searched backwards. Its copies in later documents are covered whole.
    ``window`` must be 10 at least. Documents without such words have no row; null ids take no part.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    anchors = materialize(_anchors(docs, window), "anchors")
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    listed = anchors.join(shared, "anchor", "left_semi").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    segments = materialize(_segments(docs.join(listed, "doc_id"), window), "segments")
    contents = segments.groupBy("anchor", "content").agg(
        F.min("doc_id").alias("doc_id"), F.first("windows").alias("windows"), F.first("words").alias("words"))
    least = segments.groupBy("anchor", "content").agg(F.min("doc_id").alias("owner"))
    covered = materialize(_covered(contents, window).join(least, ["anchor", "content"]), "covered")
    own = F.col("doc_id") == F.col("owner")
    first, last = F.when(own, F.col("first")).otherwise(0), F.when(own, F.col("last")).otherwise(F.col("windows") - 1)
    spans = segments.select("anchor", "content", "doc_id", "start", "windows").join(covered, ["anchor", "content"]).where(~own | (F.col("first") >= 0))
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct(
        (F.col("start") + first).alias("start"), (F.col("start") + last + window).alias("stop"))).alias("spans"))


def without_repeats(df: DataFrame, window: int = 50) -> DataFrame:
    """``df`` with repeated passages cut from ``text``, and with ``n_words`` and ``n_removed``.

    See :func:`repeated_spans` for what is cut. Kept runs of words keep their white space and
    are joined by one space; a text without cuts is returned unchanged, null included.
    """
    others = [c for c in df.columns if c not in ("text", "n_words", "n_removed")]
    spans = repeated_spans(df, window).select(F.col("doc_id").alias("_doc"), F.col("spans").alias("_spans"))
    joined = df.select(*others, "text").join(spans, df["doc_id"] == F.col("_doc"), "left").select(
        *others, "text", F.col("_spans.start").alias("_starts"), F.col("_spans.stop").alias("_stops"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, removed = [], [], []
            for text, null, cuts, stops in zip(utf8(batch), batch.column("text").is_null().to_pylist(),
                                               batch.column("_starts"), batch.column("_stops")):
                starts, ends = word_bounds(text)
                gone = np.zeros(len(starts) + 2, np.int64)
                if cuts.is_valid:
                    np.add.at(gone, cuts.values.to_numpy(zero_copy_only=False) + 1, 1)
                    np.add.at(gone, stops.values.to_numpy(zero_copy_only=False) + 1, -1)
                    keep = np.concatenate([[False], np.cumsum(gone)[1:-1] == 0, [False]])
                    edges = np.flatnonzero(keep[1:] != keep[:-1])
                    text = b" ".join(text[starts[a]:ends[b - 1]] for a, b in zip(edges[0::2], edges[1::2]))
                    removed.append(len(starts) - int(keep.sum()))
                else:
                    removed.append(0)
                texts.append(None if null else text)
                totals.append(len(starts))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()),
                 pa.array(removed, pa.int64())], [*others, "text", "n_words", "n_removed"])

    kept = df.select(*others, "text").schema.add("n_words", LongType()).add("n_removed", LongType())
    return joined.mapInArrow(cut, kept)


def document_substring_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its words, how many of them lie in passages of 50 words that an earlier
    document holds too, and a digest of the words left when those are cut."""
    cut = without_repeats(read_table(spark, base, "documents").select("doc_id", "text"), window=50)
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
