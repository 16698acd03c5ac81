"""Nearest vectors by vantage-point trees, one per shard."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatterlens.llm.storage import materialize
from chatterlens.sources.tables import read_table


class VantagePointTree:
    """A balanced vantage-point tree over points, held as arrays.

    Each inner node splits its points at the median distance from one of them; leaves
    hold about ``leaf`` points. :meth:`nearest` searches many queries at a time.
    """

    def __init__(self, points: np.ndarray, leaf: int = 96):
        self.depth = max(0, math.ceil(math.log2(max(1, len(points) / leaf))))
        self.order = np.arange(len(points))
        self.vantage, self.radius = [], []  # by level, from left to right
        bounds = np.array([0, len(points)])
        for _ in range(self.depth):
            middles = []
            for start, stop in zip(bounds[:-1], bounds[1:]):
                own = self.order[start:stop]
                centre = points[own].mean(axis=0)
                vantage = points[own[np.argmax(((points[own] - centre) ** 2).sum(axis=1))]]  # far out splits best
                apart = np.sqrt(np.maximum(((points[own] - vantage) ** 2).sum(axis=1), 0))
                half = len(own) // 2
                split = np.argpartition(apart, half)
                self.order[start:stop] = own[split]
                self.vantage.append(vantage)
                self.radius.append(apart[split[half]])
                middles.append(start + half)
            bounds = np.sort(np.concatenate([bounds, middles]))
        self.bounds, self.points = bounds, points[self.order]

    def bounds_below(self, queries: np.ndarray) -> np.ndarray:
        """For each query and leaf, the least distance the triangle inequality allows."""
        least = np.zeros((len(queries), 1))
        if not self.depth:
            return least
        vantage = np.array(self.vantage)
        apart = np.sqrt(np.maximum((queries ** 2).sum(1)[:, None] + (vantage ** 2).sum(1) - 2 * queries @ vantage.T, 0))
        margin, first = apart - np.array(self.radius), 0
        for level in range(self.depth):
            own = margin[:, first:first + (1 << level)]
            first += 1 << level
            least = np.stack([np.maximum(least, own), np.maximum(least, -own)], axis=2).reshape(len(queries), -1)
        return least

    def nearest(self, queries: np.ndarray, k: int, factor: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, point) that hold each query's ``k`` nearest points, and more.

        Two leaves of least bound give each query a first radius. Then a leaf is searched
        for those queries only whose bound is within ``factor`` times their radius: at 1 the
        result is exact, below it leaves that could hold a near point by a margin are skipped.
        """
        least = self.bounds_below(queries)
        leaves, squares = len(self.bounds) - 1, (queries ** 2).sum(1)
        best = np.full((len(queries), k), np.inf)
        radius = np.full(len(queries), np.inf)
        seeds = np.argsort(least, axis=1)[:, :2]
        for turn in range(3):
            for leaf in range(leaves):
                if turn < 2:
                    rows = np.flatnonzero(seeds[:, turn:turn + 1] == leaf)
                else:
                    rows = np.flatnonzero((seeds != leaf).all(axis=1) & (least[:, leaf] <= factor * radius))
                if not len(rows):
                    continue
                own = self.points[self.bounds[leaf]:self.bounds[leaf + 1]]
                apart = np.maximum(squares[rows][:, None] + (own ** 2).sum(1) - 2 * queries[rows] @ own.T, 0)
                near = apart <= (radius[rows] ** 2 * (1 + 1e-9) + 1e-9)[:, None]
                at, column = np.nonzero(near)
                yield rows[at], self.order[self.bounds[leaf] + column]
                some = near.any(axis=1)
                merged = np.concatenate([best[rows[some]], apart[some]], axis=1)
                best[rows[some]] = np.partition(merged, k - 1, axis=1)[:, :k]
                radius[rows[some]] = np.sqrt(best[rows[some]].max(axis=1))


def _usable(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows whose vector has only finite components, not all zero, as ``id, vector``."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    return df.where(fine).select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * b).sum(axis=1)  # each row summed in the same order, so equal vectors tie


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 0.9, shards: int | None = None,
                    shard_rows: int = 16_384, block_rows: int = 4_096, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors of largest inner product with each query, its own row left out:
    ``query_id, rank`` (from 1), ``vec_id, score``, ties to the smaller id.

    Vectors are dealt to shards of about ``shard_rows``, each with a vantage-point tree, and
    blocks of queries visit every shard. One more coordinate makes the nearest point the one
    of largest inner product. ``factor`` relaxes the pruning: 1 is exact, less is faster.

    Of equal vectors only the first ``k`` + 1 ids can be in a result, so no more enter a
    shard. Null, zero and non-finite vectors take no part; vectors of another length than
    the query's don't match it. Repeated ids count once for each distinct vector.
    """
    points = _usable(vectors, key, vector).withColumn("nth", F.row_number().over(Window.partitionBy("vector").orderBy("id")))
    points = materialize(points.where(F.col("nth") <= k + 1).groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")), "vectors")
    asked = materialize(_usable(queries, key, vector), "queries")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda t, x: t + x * x))
    rows, longest = points.agg(F.count("*"), F.max(norm)).first()
    shards = shards or max(1, math.ceil(rows / shard_rows))
    blocks = max(1, math.ceil(asked.count() / block_rows))
    longest = longest or 0.0

    held = points.select(F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"), F.lit(-1).alias("block"), "ids", "vector")
    sought = asked.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
                          F.array("id").alias("ids"), "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of each shard the points come first and then its blocks of queries."""
        trees, part, now = {}, [], None
        for batch in batches:
            keys = list(zip(batch.column("shard").to_pylist(), batch.column("block").to_pylist()))
            cuts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)] if keys else [0]
            for start, stop in zip(cuts[:-1], cuts[1:]):
                if keys[start] != now:
                    if part:
                        yield from finish(now, part, trees)
                    part, now = [], keys[start]
                part.append(batch.slice(start, stop - start))
        if part:
            yield from finish(now, part, trees)

    def finish(now: tuple[int, int], part: list[pa.RecordBatch], trees: dict) -> Iterator[pa.RecordBatch]:
        ids = [i for b in part for i in b.column("ids").to_pylist()]
        lengths = np.concatenate([b.column("vector").value_lengths().to_numpy(zero_copy_only=False) for b in part])
        flat = np.concatenate([b.column("vector").flatten().to_numpy() for b in part])
        starts = np.concatenate([[0], np.cumsum(lengths)])
        if now[1] < 0:
            trees.clear()
        for width in np.unique(lengths):
            own = np.flatnonzero(lengths == width)
            points = flat[starts[own][:, None] + np.arange(width)]
            if now[1] < 0:
                extra = np.sqrt(np.maximum(longest ** 2 - (points ** 2).sum(1), 0))
                trees[width] = (VantagePointTree(np.column_stack([points, extra])), points, [ids[i] for i in own])
            elif width in trees:
                yield answer(points, np.array([ids[i][0] for i in own]), *trees[width])

    def answer(points: np.ndarray, asked: np.ndarray, tree: VantagePointTree, others: np.ndarray, ids: list[list[int]]) -> pa.RecordBatch:
        pairs = list(tree.nearest(np.column_stack([points, np.zeros(len(points))]), k + 1, factor))
        row, at = (np.concatenate(p) for p in zip(*pairs))
        scores = _scores(points[row], others[at])
        counts = np.fromiter(map(len, ids), int, len(ids))[at]
        member = np.concatenate([ids[i] for i in at])
        row, scores = np.repeat(row, counts), np.repeat(scores, counts)
        other = member != asked[row]
        row, scores, member = row[other], scores[other], member[other]
        order = np.lexsort((member, -scores, row))
        row, scores, member = row[order], scores[order], member[order]
        nth = np.arange(len(row)) - np.searchsorted(row, row)
        top = nth < k
        return pa.RecordBatch.from_arrays([pa.array(asked[row[top]]), pa.array(member[top]), pa.array(scores[top])], ["query_id", "vec_id", "score"])

    found = held.unionByName(sought).repartition("shard").sortWithinPartitions("shard", "block").mapInArrow(
        search, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all embeddings."""
    vectors = read_table(spark, base, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)
