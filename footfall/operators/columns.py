"""Evaluate expensive expressions only once per row.

Spark inlines a column's expression into every filter and expression that references it, which can
re-evaluate a split or a chain of regexes many times.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column through a single-element explode, which blocks predicate pushdown on that column."""
    return df.withColumn(name, expr).withColumn(name, F.explode(F.array(name)))
