"""Ranking rows within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.joins import join_skewed
from footfall.storage.scratch import materialize


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def rank_within_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``rank``, a 1-based row number within each group, sorting large groups across multiple tasks.

    Rows are range-partitioned, then sorted and numbered within each partition. The group's row counts in the
    preceding partitions give the offset to add.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    running_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.count("*").alias("_rows"), F.max("_position").alias("_last"))
        .select(*keys, "_range", (running_count - F.col("_last")).alias("_offset"))
    )
    with_offsets = join_skewed(partitioned, offsets, [*keys, "_range"])
    return with_offsets.select(
        *df.columns, (F.col("_position") + F.col("_offset")).alias("rank")
    )
