"""Places of rows in a sorted table that no single task could sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterlens.llm.storage import materialize


def numbered(df: DataFrame, group: str, order: list[str | Column], purpose: str) -> DataFrame:
    """Add ``at``, a row's place in its ``group`` (gapless from 0), and ``n``, the group's rows.

    Rows are dealt to tasks by ranges of group and order, so that a group with most of the
    rows is shared by many tasks, and only the ranges' row counts are summed up. ``group``
    has no nulls. Rows equal in group and order are interchangeable. ``df`` is read twice
    (once to find the ranges): give a written table.
    """
    row = F.monotonically_increasing_id()
    dealt = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn("_row", row)
    dealt = materialize(dealt, purpose).withColumn("_range", F.shiftright("_row", 33))
    ranges = dealt.groupBy(group, "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(group)
    before = F.sum("_rows").over(whole.orderBy("_range")) - F.col("_rows")
    ranges = ranges.select(group, "_range", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(whole).alias("n"))
    found = dealt.join(ranges, [group, "_range"])
    return found.select(*df.columns, (F.col("_row") + F.col("_shift")).alias("at"), "n")
