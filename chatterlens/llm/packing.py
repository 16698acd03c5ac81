"""Best-fit packing of tokenised documents into sequences of fixed length."""

from __future__ import annotations

import heapq
import json
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from chatterlens.llm.storage import materialize
from chatterlens.llm.tokens import encoder, vocabulary
from chatterlens.sources.tables import read_table

END = (2).to_bytes(4, "little")  # id that ends each document


def tokenized_pieces(df: DataFrame, key: str = "doc_id", text: str = "text", length: int = 1024,
                     ranks: bytes | None = None) -> DataFrame:
    """Each text's token ids and an end id, cut into pieces of at most ``length`` ids.

    ``key, piece`` (from 0), ``start`` (ids before it), ``length`` and ``ids_crc32``. Only
    documents over ``length`` are cut, and their first piece takes the odd rest. Null and
    empty texts have just the end id.
    """
    words = df.sparkSession.sparkContext.broadcast(ranks or vocabulary())
    names = [key, "piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(words.value)
        for batch in batches:
            at, rows = [], []
            for k, value in enumerate(batch.column(text)):
                ids = encode(value.as_py() or "") + END
                total = len(ids) // 4
                stops = range((total - 1) % length + 1, total + 1, length)
                for piece, stop in enumerate(stops):
                    start = stops[piece - 1] if piece else 0
                    at.append(k)
                    rows.append((piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(key).take(pa.array(at)), *(pa.array(c, pa.int64()) for c in zip(*rows))], names)

    schema = df.select(key).schema
    for name in names[1:]:
        schema = schema.add(name, LongType())
    return df.select(key, text).mapInArrow(cut, schema)


def best_fit(counts: dict[int, int], length: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[n]`` pieces of each length n in sequences of ``length``.

    Pieces and gaps are kept in order of size. Each round sweeps the gaps for the longest
    pieces left: the successor of their length, the smallest gap that holds them, takes
    them; pieces that compete for it go in by rank and the others to the next gap; the
    gaps shrink, and the next round begins. Pieces no gap can hold open new sequences.

    As equal pieces and equal gaps are interchangeable, a round moves whole runs of them.
    There are at most ``length`` runs of pieces, whatever the number of documents. Returns
    ``piece length, first rank, past rank, first sequence, pieces in each, offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # size: runs (first sequence, count)
    sizes: list[int] = []
    opened, placed = 0, []

    def leave(size: int, first: int, count: int) -> None:
        if size and count:
            if size not in gaps:
                gaps[size] = []
                heapq.heappush(sizes, size)
            gaps[size].append((first, count))

    for piece in sorted(counts, reverse=True):
        rank, total = 0, counts[piece]
        small = []
        while rank < total:
            while sizes and sizes[0] < piece:  # too small now, kept for shorter pieces
                small.append(heapq.heappop(sizes))
            if sizes:
                size = sizes[0]
                first, count = gaps[size].pop()
                if not gaps[size]:
                    del gaps[size]
                    heapq.heappop(sizes)
            else:
                size, first = length, opened
                count = -(-(total - rank) // (length // piece))
                opened += count
            each = size // piece
            full = min(count, (total - rank) // each)
            if full:
                placed.append((piece, rank, rank + full * each, first, each, length - size))
                rank += full * each
                leave(size - each * piece, first, full)
            rest = total - rank if full < count else 0
            if rest:
                placed.append((piece, rank, total, first + full, rest, length - size))
                rank = total
                leave(size - rest * piece, first + full, 1)
                full += 1
            leave(size, first + full, count - full)
        for size in small:
            heapq.heappush(sizes, size)
    return placed


def pack(pieces: DataFrame, ties: list[str], length: int = 1024, lanes: int = 64) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``length``: 1 to ``length``) so that they
    fill as few sequences as best-fit decreasing needs, without gaps before the last piece.

    Spark counts the pieces of each length, :func:`best_fit` decides on those counts, and
    each piece finds its place by its rank among pieces of its length. Ranks are counted in
    ``lanes`` so that a length that most pieces share is no single task's work. ``ties``
    are columns that tell pieces apart; equal rows are interchangeable.
    """
    spark = pieces.sparkSession
    dealt = materialize(pieces.withColumn("_lane", F.pmod(F.xxhash64(*ties), F.lit(lanes)).cast("int")), "pieces")
    cells = dealt.groupBy("length", "_lane").count()
    loads = sorted(tuple(r) for r in cells.collect())  # at most length x lanes rows
    counts: dict[int, int] = {}
    before = []
    for size, lane, count in loads:
        before.append({"_l": size, "_k": lane, "_before": counts.get(size, 0)})
        counts[size] = counts.get(size, 0) + count

    def table(rows: list[dict], kind: str) -> DataFrame:
        return F.broadcast(spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{kind}>>"))))

    names = ("_n", "_first", "_past", "_sequence", "_each", "_base")
    places = table([dict(zip(names, p)) for p in best_fit(counts, length)], ",".join(f"{n}:bigint" for n in names))
    ranked = dealt.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_lane").orderBy(*ties)) - 1)
    ranked = ranked.join(table(before, "_l:bigint,_k:int,_before:bigint"), (F.col("length") == F.col("_l")) & (F.col("_lane") == F.col("_k")))
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before"))
    found = ranked.join(places, (F.col("length") == F.col("_n")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_past")))
    nth = F.col("_rank") - F.col("_first")
    return found.select(*pieces.columns, (F.col("_sequence") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
                        (F.col("_base") + nth % F.col("_each") * F.col("length")).alias("offset"))


def packed_documents(documents: DataFrame, length: int = 1024, ranks: bytes | None = None) -> DataFrame:
    """Where each piece of each document goes; see :func:`tokenized_pieces` and :func:`pack`."""
    pieces = tokenized_pieces(documents, length=length, ranks=ranks)
    return pack(pieces, ["doc_id", "piece", "ids_crc32"], length)


def document_packing(spark: SparkSession, base: str, ranks: bytes | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packed_documents(read_table(spark, base, "documents"), 1024, ranks)
