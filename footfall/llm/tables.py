"""Readers and join key helpers for the text tables, each stored as ``<data_dir>/<table_name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.storage import folders

SMALL_BYTES_PER_CORE = 4 << 20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table without repartitioning it."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table that is too small to give every core an input split. Large tables are never shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = folders.get_input_size_bytes(df) < n_cores * SMALL_BYTES_PER_CORE
    return df.repartition(n_cores) if is_small else df


def read_texts(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a text table, repartitioning it for parallelism if it is small."""
    return repartition_if_small(read_table(spark, data_dir, table_name))


def row_key() -> Column:
    """Build a composite join key from a document's id and a hash of its text.

    Unlike the id alone, the key is null-safe and distinguishes different texts that share an id. Keys sort by id,
    with nulls last.
    """
    fields = (
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    return F.struct(*fields).alias("row_key")


def filter_by_row_key(docs_df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Filter documents with a ``semi`` or ``anti`` join on :func:`row_key` against the single-column ``keys_df``."""
    key_col = "_" * max(map(len, docs_df.columns)) + "key"
    return (
        docs_df.withColumn(key_col, row_key())
        .join(keys_df.toDF(key_col), key_col, how)
        .drop(key_col)
    )


def sample_labels(labels_df: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Return ``doc_id`` and ``good`` for up to ``limit`` labelled documents, sampled deterministically by id hash.

    A label of 1 is good and 0 is bad. Null ids, null labels and ids with conflicting labels are excluded.
    """
    is_good = F.col(label_col).cast("int") > 0
    return (
        labels_df.where(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.bool_and(is_good).alias("good"), F.bool_or(is_good).alias("ever_good"))
        .where(F.col("good") == F.col("ever_good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
        .select("doc_id", "good")
    )
