"""Top-k helpers and running totals that keep their work spread over tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k inside each group by ``order`` (ties must be broken by the caller).

    ``row_number() <= k`` lets Spark insert a partial window-group limit before the
    shuffle, so a busy group sends at most k rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def running_totals(df: DataFrame, order: str, sums: dict[str, str], span: str = "day") -> DataFrame:
    """Add inclusive running totals of ``sums`` (input column -> output name) along the
    timestamp column ``order``, whose values must be distinct.

    An unpartitioned running window would put every row in one task. Instead each
    ``span`` (a ``date_trunc`` unit) is summed in parallel, and the totals of all
    earlier spans - a table with one row per span - are added as an offset.
    """
    part = F.date_trunc(span, F.col(order))
    with_span = df.withColumn("_span", part)
    span_totals = with_span.groupBy("_span").agg(*[F.sum(c).alias(f"_span_{c}") for c in sums])
    before = Window.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    offsets = span_totals.select(
        "_span", *[F.coalesce(F.sum(f"_span_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sums]
    )
    inside = Window.partitionBy("_span").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = with_span.join(offsets, "_span")
    for c, name in sums.items():
        out = out.withColumn(name, (F.sum(c).over(inside) + F.col(f"_off_{c}")).cast("bigint"))
    return out.drop("_span", *[f"_off_{c}" for c in sums])
