"""Balanced shards on a consistent-hash ring with bounded loads."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from chatterlens.llm.storage import materialize
from chatterlens.sources.tables import read_table


def _clockwise_shards(spark: SparkSession, shards: int, virtual_nodes: int, ring: int) -> list[list[int]]:
    """For each of the ring's slots, all shards in the order met when walking clockwise."""
    nodes = spark.range(shards * virtual_nodes).select(
        (F.col("id") % shards).cast("int").alias("shard"),
        F.pmod(F.xxhash64(F.lit("node"), F.col("id") % shards, F.floor(F.col("id") / shards)), F.lit(ring)).alias("slot"),
        F.xxhash64(F.lit("tie"), "id").alias("tie"))
    at: list[list[int]] = [[] for _ in range(ring)]
    for row in nodes.orderBy("slot", "tie").collect():  # shards x virtual_nodes rows
        at[row.slot].append(row.shard)
    order: list[int] = []
    walks: list[list[int]] = []
    for slot in [*range(ring - 1, -1, -1), *range(ring - 1, -1, -1)]:  # twice round, against the clock
        order = list(dict.fromkeys(at[slot] + order))
        walks.append(order)
    return walks[:ring - 1:-1]


def _placements(loads: dict[tuple[int, int], int], walks: list[list[int]], shards: int) -> list[tuple[int, ...]]:
    """Rank ranges of each ring cell and the shard slots they fill.

    Every cell offers its keys to the first shard clockwise; a shard takes them up to its
    bound, and what is left walks on to the next shard, until all keys have a place.
    """
    total = sum(loads.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled = [0] * shards
    waiting = [(cell, 0, n) for cell, n in sorted(loads.items())]
    placed = []
    for hop in range(shards):
        left = []
        for cell, first, n in waiting:
            shard = walks[cell[0]][hop]
            taken = min(n, room[shard] - filled[shard])
            if taken:
                placed.append((*cell, first, first + taken, shard, filled[shard]))
                filled[shard] += taken
            if taken < n:
                left.append((cell, first + taken, n - taken))
        waiting = left
    return placed


def assign_shards(df: DataFrame, key: str, ties: list[Column], shards: int, virtual_nodes: int = 128,
                  ring: int = 2048, lanes: int = 8) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (its place there, gapless from 0).

    Keys hash to slots of a ring on which each shard owns ``virtual_nodes`` points. A
    shard is full at its equal share of the rows, and keys that find it full continue
    clockwise to the next shard with room. So row counts differ by one at most, and most
    keys keep their shard when the number of shards changes.

    Keys of one ring cell are alike for that walk, so it is decided on the cells' counts
    (``ring`` x ``lanes`` of them, whatever the number of rows) and rows find their place by
    their rank in the cell. ``ties`` orders rows of equal keys and spreads a hot key over
    ``lanes`` cells; give columns that tell such rows apart. Null keys are a key like any
    other. Rows equal in key and ties are interchangeable. An empty table gives no rows.
    """
    spark = df.sparkSession
    cells = df.withColumns({
        "_ring": F.pmod(F.xxhash64(F.lit("key"), F.col(key)), F.lit(ring)).cast("int"),
        "_lane": F.pmod(F.xxhash64(F.lit("lane"), F.col(key), *ties), F.lit(lanes)).cast("int"),
    })
    cells = materialize(cells, "shards")
    loads = {(r[0], r[1]): r[2] for r in cells.groupBy("_ring", "_lane").count().collect()}  # ring x lanes rows
    placed = _placements(loads, _clockwise_shards(spark, shards, virtual_nodes, ring), shards)
    kind = "array<struct<_r:int,_l:int,_first:bigint,_past:bigint,_shard:int,_base:bigint>>"
    names = ("_r", "_l", "_first", "_past", "_shard", "_base")
    plan = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps([dict(zip(names, p)) for p in placed])), kind)))
    rank = F.row_number().over(Window.partitionBy("_ring", "_lane").orderBy(F.col(key), *ties)) - 1
    ranked = cells.withColumn("_rank", rank)
    found = ranked.join(F.broadcast(plan), (F.col("_ring") == F.col("_r")) & (F.col("_lane") == F.col("_l"))
                        & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_past")))
    return found.select(*[c for c in df.columns if c not in ("shard", "slot")], F.col("_shard").alias("shard"),
                        (F.col("_base") + F.col("_rank") - F.col("_first")).alias("slot"))


def document_shards(spark: SparkSession, base: str, shards: int = 8) -> DataFrame:
    """All documents dealt into ``shards`` shards whose row counts differ by one at most.

    ``size`` is the text's UTF-8 bytes plus one for its separator, ``text_crc32`` checks a
    copied shard against its source; a null text counts as empty. Only these narrow
    columns are shuffled, never the texts.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, base, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = assign_shards(rows, "doc_id", [F.col("text_crc32"), F.col("size")], shards)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
