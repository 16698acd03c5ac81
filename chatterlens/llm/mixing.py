"""Mixing the sources of a corpus to target weights, with repeats up to a limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatterlens.llm.ranks import numbered
from chatterlens.llm.storage import materialize
from chatterlens.sources.tables import read_table

SLICES = 1 << 12


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources`` (with ``size`` and ``weight``): ``total`` shared by weight.

    No target exceeds ``max_epochs`` times the source's size. A source whose share does is
    held there, and what is left is shared among the others by weight, until no share is
    too large. If all sources together can't give ``total``, each gives what it can. Only
    two sums per round reach the driver. Null or negative weights and sizes count as 0.
    """
    weight, cap = F.greatest(F.coalesce("weight", F.lit(0)), F.lit(0)), F.greatest(F.coalesce("size", F.lit(0)), F.lit(0)) * max_epochs
    level, held = 0.0, -1
    while True:
        # ``level`` only grows from round to round, so a source once held stays held.
        over = cap <= weight * level
        r = sources.agg(F.sum(F.when(over, cap).otherwise(0.0)).alias("fixed"), F.sum(F.when(over, 0.0).otherwise(weight)).alias("free"),
                        F.count(F.when(over, 1)).alias("held")).first()
        if r["held"] == held or not r["free"]:
            break
        level, held = (total - r["fixed"]) / r["free"], r["held"]
    target = F.least(cap.cast("double"), weight * F.lit(float(level))) if r["free"] else F.when(weight > 0, cap.cast("double")).otherwise(0.0)
    return sources.withColumn("target", target)


def sample_mix(rows: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``taken``: how much of each row (``row_id, source, size``) the mix takes, repeats counted.

    A source whose target (``source, source_size, target``) is e.g. 1.4 times its size gives
    every row once, and a second time the rows that come first in a seeded random order,
    until the target is reached. The row at that point is taken in part, so a source's
    ``taken`` adds up to its target, rounded. The order depends on seed, id and size alone:
    reruns agree. Rows of size 0, or null taken as such, give 0. A null source is a source.

    Each source is cut into ``SLICES`` slices of that order, which are summed first. Rows are
    sorted only within the one slice where the target falls.
    """
    draw = F.xxhash64(F.lit(seed), "row_id", "size")
    rows = rows.withColumns({"_draw": draw, "_slice": F.pmod(draw, F.lit(SLICES))})
    whole = F.floor(F.col("target") / F.col("source_size"))
    plan = targets.where("source_size > 0").select(
        F.col("source").alias("_source"), "source_size", "target", whole.alias("_whole"),
        (F.round("target") - whole * F.col("source_size")).cast("bigint").alias("_rest"))
    slices = rows.groupBy("source", "_slice").agg(F.sum("size").alias("_sum"))
    before = F.sum("_sum").over(Window.partitionBy("source").orderBy("_slice")) - F.col("_sum")
    slices = slices.withColumn("_before", before).join(plan, F.col("source").eqNullSafe(F.col("_source")))
    cut = slices.where("_before < _rest and _before + _sum >= _rest").select(
        "_source", F.col("_slice").alias("_cut"), (F.col("_rest") - F.col("_before")).alias("_left"))
    plan = plan.withColumnRenamed("_source", "_s").join(cut, F.col("_s").eqNullSafe(F.col("_source")), "left").drop("_source")
    plan = materialize(plan, "mix-plan")  # one row per source
    planned = rows.join(plan, F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s")
    at_cut = F.coalesce(F.col("_slice") == F.col("_cut"), F.lit(False))
    inside = Window.partitionBy("source").orderBy("_draw", "row_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum("size").over(inside), F.lit(0))
    part = F.greatest(F.lit(0), F.least("size", F.col("_left") - earlier))
    repeated = planned.where(at_cut).withColumn("_extra", part).unionByName(
        planned.where(~at_cut).withColumn("_extra", F.when(F.col("_slice") < F.col("_cut"), F.col("size")).otherwise(0)))
    taken = F.coalesce(F.col("_whole") * F.col("size") + F.col("_extra"), F.lit(0)).cast("bigint")
    out = [c for c in rows.columns if c not in ("_draw", "_slice", "taken")]
    return repeated.select(*out, F.coalesce("source_size", F.lit(0)).alias("source_size"),
                           F.coalesce("target", F.lit(0.0)).alias("target"), taken.alias("taken"))


def document_mix(spark: SparkSession, base: str, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                 max_epochs: float = 2) -> DataFrame:
    """How many words of every document a mix takes that holds ``share`` times all words.

    ``weights`` go to the sources in order of their names, over and over; documents without
    a source are the last source. No source is repeated more than ``max_epochs`` times.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")
    documents = materialize(read_table(spark, base, "documents").select(F.col("doc_id").alias("row_id"), "source", words.alias("size")), "mix-sizes")
    sources = materialize(documents.groupBy("source").agg(F.sum("size").alias("size")), "mix-sources")
    ranked = numbered(sources.withColumn("_all", F.lit(0)), "_all", [F.col("source").isNull(), "source"], "mix-order")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("at") % len(weights) + 1).cast("int"))
    total = sources.agg(F.sum("size")).first()[0] or 0
    filled = water_fill(ranked.select("source", "size", weight.alias("weight")), share * total, max_epochs)
    mixed = sample_mix(documents, filled.select("source", F.col("size").alias("source_size"), "target"))
    return mixed.select(F.col("row_id").alias("doc_id"), "size", "source_size", "target", "taken")
