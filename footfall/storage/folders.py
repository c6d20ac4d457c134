"""File system helpers that use the session's Hadoop configuration."""

import re
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from footfall.session import temporary_settings


def resolve_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def literal(location: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, with its scheme and no trailing slash."""
    filesystem, path = resolve_path(spark, location)
    return filesystem.makeQualified(path).toString().rstrip("/")


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = resolve_path(spark, location)
    return filesystem.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    filesystem, path = resolve_path(spark, location)
    filesystem.mkdirs(path)


def make_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    filesystem, path = resolve_path(spark, location)
    filesystem.create(path, False).close()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern, or an empty list if it is missing."""
    filesystem, path = resolve_path(spark, f"{literal(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or ()
    )


def get_input_size_bytes(source_df: DataFrame) -> int:
    """Return the on-disk size of an untransformed DataFrame's input files, reusing the reader's file listing."""
    return source_df._jdf.queryExecution().analyzed().stats().sizeInBytes()


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit parallel file listing to one task per core instead of one per path."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return temporary_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )
