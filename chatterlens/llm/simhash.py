"""Near-duplicate documents by SimHash fingerprints compared as bit slices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from chatterlens.llm.batches import utf8
from chatterlens.llm.components import connected_components
from chatterlens.llm.storage import materialize
from chatterlens.sources.tables import read_table

BITS = 64


def simhash(text: bytes, words: int = 4) -> int:
    """64-bit SimHash of a text's ``words``-word shingles, repeats included.

    ASCII letters are lower-cased and words split at ASCII white space. A bit is set if it
    is set in over half of the shingles' XXH64 (seed 42). A text with fewer words is one
    shingle; one without words has fingerprint 0.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    if len(tokens) <= words:
        return xxhash.xxh64_intdigest(b" ".join(tokens), 42)
    runs = zip(*(tokens[k:] for k in range(words)))
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((digest(join(run), 42) for run in runs), np.uint64, len(tokens) - words + 1)
    ones = sum(np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
               for part in np.array_split(hashes, len(hashes) // 65536 + 1))
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def with_fingerprint(df: DataFrame, text: str = "text", words: int = 4) -> DataFrame:
    """``df`` without its text but with ``fingerprint``, the 64 bits of :func:`simhash` as a bigint."""
    others = [c for c in df.columns if c != text]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((simhash(t, words) for t in utf8(batch, text)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(prints.view(np.int64))],
                                             [*others, "fingerprint"])

    kept = df.select(*others, text)
    schema = kept.drop(text).schema.add("fingerprint", LongType())
    return kept.mapInArrow(score, schema)


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Fingerprints turned on their side: row b holds bit b of all of them, packed in 64-bit words."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    packed = np.packbits(np.pad(bits, ((0, 0), (0, -len(prints) % 64))), axis=1, bitorder="little")
    return np.ascontiguousarray(packed).view(np.uint64)


def within_radius(queries: np.ndarray, planes: np.ndarray, count: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, column of ``planes``) at most ``radius`` differing bits apart.

    One XOR with a plane gives a bit of difference for 64 fingerprints at once, and
    carry-save adders keep the 64 distances as vertical binary counters. A counter that
    has passed the radius stays marked, and a query's block is abandoned as soon as all
    its fingerprints are marked.
    """
    width = (radius + 1).bit_length()
    full = np.uint64(2**64 - 1)
    valid = np.full(planes.shape[1], full)
    if count % 64:
        valid[-1] = np.uint64((1 << count % 64) - 1)
    near = np.tile(valid, (len(queries), 1))
    counters = np.zeros((width, len(queries), planes.shape[1]), np.uint64)
    rows = np.arange(len(queries))
    for bit in range(BITS):
        flip = np.where(queries[rows] >> np.uint64(bit) & np.uint64(1), full, np.uint64(0))
        carry = planes[bit][None, :] ^ flip[:, None]
        for level in range(width):
            counters[level], carry = counters[level] ^ carry, counters[level] & carry
        over = carry  # past the counters' range, or just at radius + 1
        hit = np.full_like(carry, full)
        for level in range(width):
            hit &= counters[level] if (radius + 1) >> level & 1 else ~counters[level]
        near &= ~(over | hit)
        if bit % 8 == 7:
            alive = near.any(axis=1)
            if not alive.all():
                rows, near, counters = rows[alive], near[alive], counters[:, alive]
                if not len(rows):
                    break
    bits = np.unpackbits(near.view(np.uint8), axis=1, bitorder="little")
    at, column = np.nonzero(bits[:, :count])
    return rows[at], column


def _forest(prints: np.ndarray, radius: int, block: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """Links that join each fingerprint to its group: for every linked fingerprint, the
    first one of its group within this set (never all pairs)."""
    root = np.arange(len(prints))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for first in range(0, len(prints), block * 8):
        part = prints[first:first + block * 8]
        planes = bit_planes(part)
        for start in range(0, first + len(part), block):
            a, b = within_radius(prints[start:start + block], planes, len(part), radius)
            a, b = a + start, b + first
            for x, y in zip(a[a < b].tolist(), b[a < b].tolist()):
                x, y = top(x), top(y)
                root[max(x, y)] = min(x, y)
    tops = np.array([top(i) for i in range(len(prints))], int)
    linked = np.flatnonzero(tops != np.arange(len(prints)))
    return linked, tops[linked]


def _bands(count: int, width: int) -> list[tuple[int, ...]]:
    edges = [round(k * BITS / count) for k in range(count + 1)]
    masks = [((1 << edges[k + 1]) - (1 << edges[k])) for k in range(count)]
    from itertools import combinations
    return [sum(c) for c in combinations(masks, width)]


def fingerprint_links(prints: DataFrame, radius: int = 4, members: int = 8192) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (bigint column ``fingerprint``) that join
    all fingerprints at most ``radius`` bits apart into the same groups.

    Cut into ``radius`` + 2 bands, two such fingerprints agree in two bands at least, so
    it suffices to compare those that share a pair of bands. A set of more than ``members``
    fingerprints is cut into blocks and each pair of blocks compared in its own task.
    """
    masks = _bands(radius + 2, 2)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m).cast("bigint")) for m in signed])).alias("band", "value"))
    sizes = keyed.groupBy("band", "value").count().where("count > 1").select(
        "band", "value", F.ceil(F.col("count") / members).cast("int").alias("blocks"))
    dealt = keyed.join(sizes, ["band", "value"]).withColumn(
        "own", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int"))
    cells = dealt.select("fingerprint", "band", "value", F.explode(F.expr(
        "transform(sequence(0, blocks - 1), k -> struct(least(own, k) as low, greatest(own, k) as high))")).alias("cell"))
    cells = cells.select("fingerprint", "band", "value", "cell.low", "cell.high")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Cells arrive sorted; one is compared when the next one starts."""
        held, key = [], None
        for batch in batches:
            columns = [batch[c].to_numpy() for c in ("band", "value", "low", "high")]
            prints_here = batch["fingerprint"].to_numpy()
            if not len(prints_here):
                continue
            new = np.any([c[1:] != c[:-1] for c in columns], axis=0)
            cuts = [0, *(np.flatnonzero(new) + 1).tolist(), len(prints_here)]
            out = []
            for start, stop in zip(cuts[:-1], cuts[1:]):
                now = tuple(int(c[start]) for c in columns)
                if now != key:
                    out += compare(held)
                    held, key = [], now
                held.append(prints_here[start:stop])
            yield pd.DataFrame(np.concatenate([np.zeros((0, 2), np.int64), *out]), columns=["a", "b"])
        yield pd.DataFrame(np.concatenate([np.zeros((0, 2), np.int64), *compare(held)]), columns=["a", "b"])

    def compare(held: list[np.ndarray]) -> list[np.ndarray]:
        values = np.sort(np.concatenate(held)) if held else np.zeros(0, np.int64)
        if len(values) < 2:
            return []
        if len(values) <= 32:  # too few to fill the bit slices
            bits = values.view(np.uint64)  # unsigned, as a signed number's bits are counted without its sign
            apart = np.bitwise_count(bits[:, None] ^ bits[None, :])
            a, b = np.nonzero(np.triu(apart <= radius, 1))
            return [np.stack([values[b], values[a]], axis=1)] if len(a) < len(values) else [_star(values, radius)]
        return [_star(values, radius)]

    def _star(values: np.ndarray, radius: int) -> np.ndarray:
        linked, tops = _forest(values.view(np.uint64), radius)
        return np.stack([values[linked], values[tops]], axis=1)

    return cells.repartition("band", "value", "low", "high").sortWithinPartitions(
        "band", "value", "low", "high").mapInPandas(link, "a bigint, b bigint")


def near_duplicate_groups(df: DataFrame, text: str = "text", key: str = "doc_id", words: int = 4, radius: int = 4) -> DataFrame:
    """``key, fingerprint`` (bigint) and ``component_id``: the smallest key reachable over
    links between fingerprints at most ``radius`` bits apart, the row's own included.

    Rows with equal fingerprints meet as one node, so groups of copies cost one row each.
    Null and empty texts have fingerprint 0 and link like any other. ``key`` is a bigint;
    rows without one are kept and never name a group others could join, unless all are null.
    """
    prints = materialize(with_fingerprint(df.select(key, text), text, words), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min(key).alias("least"))
    links = fingerprint_links(nodes.select("fingerprint"), radius)
    groups = connected_components(links)
    named = nodes.join(groups, nodes["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    named = materialize(named, "fingerprint-groups")
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return prints.join(named.join(least, "component").select("fingerprint", "component_id"), "fingerprint").select(
        key, "fingerprint", "component_id")


def without_near_duplicates(df: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """``df`` (``doc_id``, ``text`` and any other columns) with one document of each group:
    the one with the smallest ``doc_id``. Texts without a word are no duplicates of each other
    and all stay, as do rows without ``doc_id``."""
    groups = near_duplicate_groups(df.where(F.col("doc_id").isNotNull() & F.col("text").rlike(r"[^\x20\x09-\x0D]")),
                                   words=words, radius=radius)
    extra = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_copy"))
    return df.join(extra, df["doc_id"] == F.col("_copy"), "left_anti")


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document (4-word shingles, at most 4
    differing bits)."""
    groups = near_duplicate_groups(read_table(spark, base, "documents"), words=4, radius=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
