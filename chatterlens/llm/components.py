"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.llm.storage import materialize


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """``node, root``: the smallest of each node and its neighbours. Partial sums of the
    minimum keep a node with very many links from gathering them in one task."""
    return links.groupBy("node").agg(F.min("other").alias("least")).select(
        "node", F.least("node", "least").alias("root"))


def connected_components(links: DataFrame, rounds: int = 60) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b`` bigint), where the
    component is its smallest node.

    Alternates the large-star and small-star steps (Kiveris et al., 2014), which hang each
    node's neighbours on its smallest neighbour until only stars are left; the number of
    rounds grows with the logarithm of the longest chain. Nulls and self-links are dropped;
    no link gives no row.
    """
    edges = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), "components")
    before = None
    for _ in range(rounds):
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = both.join(_smallest_neighbour(both), "node").where("other > node").select(
            F.col("other").alias("node"), F.col("root").alias("other")).distinct()
        least = _smallest_neighbour(large)
        small = large.join(least, "node").select(
            F.explode(F.array(F.struct(F.col("other").alias("node"), F.col("root").alias("other")),
                              F.struct("node", F.col("root").alias("other")))).alias("edge")
        ).select("edge.*").where("node <> other").distinct()
        edges = materialize(small, "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if tuple(state) == before:
            break
        before = tuple(state)
    else:
        raise RuntimeError(f"components did not settle in {rounds} rounds")
    roots = edges.select(F.col("other").alias("node")).distinct()
    return edges.select("node", F.col("other").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
