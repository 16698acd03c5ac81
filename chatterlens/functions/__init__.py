"""Column expressions shared by the operators. All are Spark built-ins, so they stay
inside whole-stage code generation and work unchanged on streams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated exactly once per row.

    Catalyst pushes filters below projections by substituting the projected
    expression, so a filter on an expensive column (a regex parse, a scored token
    array) would evaluate it a second time. A one-element generator is a boundary
    that filters on its output cannot cross.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
