"""Join and partitioning helpers for skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_OVERHEAD_BYTES = 32
BROADCAST_THRESHOLD_BYTES = 64 << 20


def fits_in_bytes(df: DataFrame, limit: int) -> bool:
    """Scan a DataFrame of numbers and strings to check if its estimated hash table size is at most ``limit`` bytes."""
    row_bytes = sum(
        (
            F.coalesce(F.octet_length(name), F.lit(0))
            for name, dtype in df.dtypes
            if dtype == "string"
        ),
        start=F.lit(ROW_OVERHEAD_BYTES + 8 * len(df.columns)),
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


def with_join_hint(df: DataFrame, limit: int = BROADCAST_THRESHOLD_BYTES) -> DataFrame:
    """Add a hint for joining with exploded rows: broadcast if ``df`` fits in ``limit`` bytes, otherwise sort-merge.

    Spark estimates the size of exploded rows from the input to the explode, so without a hint it might broadcast them.
    """
    return F.broadcast(df) if fits_in_bytes(df, limit) else df.hint("merge")


def join_skewed(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``left``, whose join keys may be skewed, with ``right``.

    Spark broadcasts ``right`` if it is small enough, and otherwise splits the skewed partitions. Splitting only
    works if both sides come directly from a shuffle and no later operator relies on the join's partitioning,
    which is not the case next to an aggregation on the same keys. Adding a hash of the keys as an extra join key
    gives the join its own partitioning.
    """
    left, right = (df.withColumn("_hash", F.xxhash64(*keys)) for df in (left, right))
    return left.join(right, [*keys, "_hash"], how).drop("_hash")


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` before a fan-out step, since Spark would otherwise size its tasks by input size."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
