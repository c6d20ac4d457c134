"""Compute distinct counts, singleton counts and most frequent values for several facets in one scan.

:func:`count_facet_values` counts rows per facet and value. The functions after it are aggregate expressions
over that result. Both steps use map-side partial aggregation, so hot values and hot groups do not cause skew.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_facets(df: DataFrame, facets: Mapping[str, Column]) -> DataFrame:
    """Unpivot each row into one row per non-null facet, adding ``facet`` and ``value`` (cast to string)."""
    value_cols = {f"_{name}": value.cast("string") for name, value in facets.items()}
    structs_sql = ", ".join(
        f"named_struct('facet', '{name}', 'value', _{name})" for name in facets
    )
    unpivoted = df.withColumns(value_cols).selectExpr(
        "*", f"inline(array({structs_sql}))"
    )
    return unpivoted.where("value IS NOT NULL").drop(*value_cols)


def count_facet_values(
    df: DataFrame, keys: Sequence[str], facets: Mapping[str, Column], *measures: Column
) -> DataFrame:
    """Compute the row count ``n`` and any extra ``measures`` per ``keys``, ``facet`` and non-null ``value``."""
    return (
        unpivot_facets(df, facets)
        .groupBy(*keys, "facet", "value")
        .agg(F.count("*").alias("n"), *measures)
    )


def _is_facet(facet: str) -> Column:
    return F.col("facet") == facet


def total(facet: str, measure: str = "n") -> Column:
    """Sum a measure over the facet; by default, count the rows where the facet is non-null."""
    return F.sum(F.when(_is_facet(facet), F.col(measure)).otherwise(0))


def distinct_count(facet: str) -> Column:
    """Count the facet's distinct values."""
    return F.count_if(_is_facet(facet))


def singleton_count(facet: str) -> Column:
    """Count the values that occur in exactly one row."""
    return F.count_if(_is_facet(facet) & (F.col("n") == 1))


def top_value(facet: str, measure: str = "n") -> Column:
    """Return the value with the highest measure, breaking ties by smallest value; null if there are no values."""
    return F.min(
        F.when(_is_facet(facet), F.struct((-F.col(measure)).alias("rank"), "value"))
    )["value"]
