"""Intermediate tables on the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chatterlens.session import scratch_path


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage at a table that every executor can read again, so a lost
    executor costs a re-read and not the whole computation, and later steps see the same
    rows however often they run. The cluster's expiry of that folder removes the files.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_sample(df: DataFrame, rows: int, purpose: str, parts: int = 24) -> DataFrame:
    """About ``rows`` random rows of ``df`` (all, if there are no more), materialized.

    Each row is drawn by itself, so no task gathers the sample and copies of one text
    get no more than their share of it.
    """
    share = rows / max(rows, df.count())
    return materialize((df.sample(share, seed=20240506) if share < 1 else df).repartition(parts), purpose)
