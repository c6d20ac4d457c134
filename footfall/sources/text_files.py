"""List folders and read text files in place, regardless of file name.

Spark's built-in listing skips empty files and names starting with ``.`` or ``_``, and its reader infers compression
from the file extension. This module instead lists folders on the executors and detects gzip by its magic bytes.
Spark's reader handles the files it supports, and the few others are streamed as Arrow batches.

Gzip is not splittable, so one task must decompress each file. If a file exceeds the average input size per core, its
lines are repartitioned immediately to parallelize downstream processing. Other lines are not shuffled.
"""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from footfall.functions.paths import LOG_PREFIX, base_name
from footfall.operators.joins import join_skewed
from footfall.session import temporary_settings
from footfall.sinks.text_files import in_blocks
from footfall.storage import file_tasks, folders
from footfall.storage.commits import create_empty_df
from footfall.storage.scratch import checkpoint

LINES_SCHEMA = "path string, split bigint, position bigint, line string"
FOLDERS_PER_TASK = 256
BYTES_PER_TASK = 64 << 20
MIN_OVERSIZED_BYTES = 1 << 20
TASKS_PER_CORE = 2


def _decode_uri(uri: Column) -> Column:
    plus_escaped = F.replace(uri, F.lit("+"), F.lit("%2B"))
    return F.when(uri.contains("%"), F.url_decode(plus_escaped)).otherwise(uri)


def relative_input_path(spark: SparkSession, root: str) -> Column:
    """Return the path of each row's input file, relative to ``root``."""
    prefix = F.lit(folders.qualify_path(spark, root) + "/")
    return F.substr(
        _decode_uri(F.col("_metadata.file_path")), F.length(prefix) + 1
    ).alias("path")


def gzip_partition_sizing(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that sizes input partitions by the processing cost of compressed files.

    Spark's default file open cost is 4 MB. That much compressed text takes seconds to process, so small files would
    be bin-packed by count rather than size, putting the largest ones in the same task. Running a few tasks per core
    absorbs the skew that file sizes do not predict.
    """
    settings = {
        "spark.sql.files.openCostInBytes": "16k",
        "spark.sql.files.minPartitionNum": str(
            TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        ),
    }
    return temporary_settings(spark, settings)


def _distribute_paths(
    spark: SparkSession, paths: Sequence[str], sizes: Sequence[int] = ()
) -> DataFrame:
    """Return a DataFrame of paths, partitioned round-robin by descending file size to balance bytes per task."""
    if len(paths) == 1:
        return spark.range(0, 1, 1, 1).select(F.lit(paths[0]).alias("path"))
    n_tasks = min(
        max(spark.sparkContext.defaultParallelism, sum(sizes) // BYTES_PER_TASK),
        len(paths),
    )
    sorted_paths = [
        path for _, path in sorted(zip(sizes, paths), reverse=True)
    ] or paths
    table = pa.table(
        {
            "path": sorted_paths,
            "task": pa.array((i % n_tasks for i in range(len(paths))), pa.int32()),
        }
    )
    return spark.createDataFrame(table).repartitionById(n_tasks, "task").drop("task")


def _list_entries(
    folder_paths: DataFrame, root: str, budget: int = FOLDERS_PER_TASK
) -> DataFrame:
    walk = partial(
        file_tasks.list_folders,
        root=folders.qualify_path(folder_paths.sparkSession, root),
        budget=budget,
    )
    return folder_paths.mapInArrow(walk, from_arrow_schema(file_tasks.ENTRY))


def _with_inspection_results(files: DataFrame, root: str, as_gzip: bool) -> DataFrame:
    inspect = partial(
        file_tasks.inspect_files,
        root=folders.qualify_path(files.sparkSession, root),
        as_gzip=as_gzip,
    )
    return files.mapInArrow(
        inspect, StructType([*files.schema, *from_arrow_schema(file_tasks.FINDINGS)])
    )


def list_objects(
    spark: SparkSession, root: str, folders_per_task: int = FOLDERS_PER_TASK
) -> DataFrame:
    """Return a snapshot of ``path``, ``modified_at`` and ``size_bytes`` for every object under ``<root>/data/``.

    Each task lists a bounded number of folders and returns the rest, which are repartitioned for the next pass.
    """
    listings = [
        checkpoint(
            _list_entries(
                _distribute_paths(spark, [LOG_PREFIX]), root, folders_per_task
            )
        )
    ]
    while not (
        pending_folders := listings[-1].where("is_folder").select("path")
    ).isEmpty():
        repartitioned = pending_folders.repartition(
            TASKS_PER_CORE * spark.sparkContext.defaultParallelism, "path"
        )
        listings.append(
            checkpoint(_list_entries(repartitioned, root, folders_per_task))
        )
    return reduce(DataFrame.union, listings).where("NOT is_folder").drop("is_folder")


def inspect_files(
    spark: SparkSession,
    root: str,
    paths: Sequence[str],
    sizes: Sequence[int] = (),
    as_gzip: bool = False,
) -> DataFrame:
    """Return each ``path`` with its ``fault`` (``missing``, ``zero_bytes`` or ``bad_gzip``) and reader metadata.

    One corrupt file would fail the whole scan, and Spark's ``ignoreCorruptFiles`` would keep its partial contents.
    With ``as_gzip``, every file is therefore decompressed once up front, which is cheap compared to parsing its lines.
    """
    return _with_inspection_results(
        _distribute_paths(spark, paths, sizes), root, as_gzip
    )


def read_inspected_files(
    spark: SparkSession,
    root: str,
    files: Sequence[Row],
    repartition_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read files checked by :func:`inspect_files` into ``path``, ``split``, ``position`` and ``line`` columns.

    ``position`` increments by one per line within a ``split``. A gzip file is a single split. Callers that do not need
    ordering can pass ``repartition_fn`` to repartition oversized files; only ``path`` and ``line`` are then returned.
    """
    if bad_file := next(
        (file for file in files if file.fault not in (None, "zero_bytes")), None
    ):
        raise OSError(f"cannot read {root}/{bad_file.path}: {bad_file.fault}")
    files = [file for file in files if not file.fault]
    parallelism = spark.sparkContext.defaultParallelism
    size_threshold = max(
        sum(file.stored_bytes for file in files) // parallelism, MIN_OVERSIZED_BYTES
    )

    groups = {}
    for file in files:
        is_oversized = file.stored_bytes > size_threshold and (
            file.is_gzip or not file.ordinary
        )
        groups.setdefault((file.ordinary, is_oversized), []).append(file)
    drop_cols = ("split", "position") if repartition_fn else ()
    scans = []
    for (use_spark_reader, is_oversized), group in groups.items():
        lines = (_read_with_spark if use_spark_reader else _read_with_arrow)(
            spark, root, group
        ).drop(*drop_cols)
        scans.append((repartition_fn or in_blocks)(lines) if is_oversized else lines)
    return (
        reduce(DataFrame.union, scans)
        if scans
        else create_empty_df(spark, LINES_SCHEMA).drop(*drop_cols)
    )


def _read_with_spark(spark: SparkSession, root: str, files: Sequence[Row]) -> DataFrame:
    with folders.limit_listing_parallelism(spark):
        df = spark.read.text(
            [folders.literal(f"{root}/{file.path}") for file in files],
            recursiveFileLookup=True,
        )
    return df.select(
        relative_input_path(spark, root),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line"),
    )


def _read_with_arrow(spark: SparkSession, root: str, files: Sequence[Row]) -> DataFrame:
    paths = _distribute_paths(
        spark, [file.path for file in files], [file.stored_bytes for file in files]
    )
    return paths.mapInArrow(
        partial(file_tasks.read_lines, root=folders.qualify_path(spark, root)),
        LINES_SCHEMA,
    )


def read_files(spark: SparkSession, root: str, paths: Sequence[str]) -> DataFrame:
    """Inspect the given files and read their lines with :func:`read_inspected_files`."""
    return read_inspected_files(
        spark, root, inspect_files(spark, root, paths).collect()
    )


def _file_name() -> Column:
    return base_name(F.col("path")).alias("file_name")


def inspect_tree(
    spark: SparkSession, root: str, file_filter: Column | None = None
) -> list[Row]:
    """Recursively inspect the files under ``root``, with the same checks as :func:`inspect_files`.

    ``file_filter`` is a predicate on ``path`` or ``file_name``; non-matching files are not opened. Spark needs a list
    of paths to plan a scan, so the matching paths are collected to the driver.
    """
    if not folders.exists(spark, root):
        raise FileNotFoundError(root)
    files, pending_folders = [], [""]
    while pending_folders:
        entries = _list_entries(_distribute_paths(spark, pending_folders), root).select(
            "path", _file_name(), "is_folder"
        )
        filtered = (
            entries
            if file_filter is None
            else entries.where(F.col("is_folder") | file_filter)
        )
        repartitioned = filtered.select("path", "is_folder").repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
        inspected = _with_inspection_results(
            repartitioned, root, as_gzip=False
        ).collect()
        files += [entry for entry in inspected if not entry.is_folder]
        pending_folders = [entry.path for entry in inspected if entry.is_folder]
    return files


def read_tree(
    spark: SparkSession, root: str, file_filter: Column | None = None
) -> DataFrame:
    """Read the files found by :func:`inspect_tree` into ``path``, ``file_name`` and ``line`` columns."""
    lines = read_inspected_files(
        spark,
        root,
        inspect_tree(spark, root, file_filter),
        lambda df: df.hint("rebalance"),
    )
    return lines.select("path", _file_name(), "line")


def with_line_numbers(selected_lines: DataFrame, lines: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` to ``selected_lines``, a subset of the ``lines`` returned by :func:`read_files`.

    Split offsets come from a count-only scan, so no file has to be sorted or shuffled to a single partition.
    """
    running_window = Window.partitionBy("path").orderBy("split")
    offsets = (
        lines.groupBy("path", "split")
        .agg(F.count("*").alias("n_lines"), F.max("position").alias("last_position"))
        .select(
            "path",
            "split",
            (F.sum("n_lines").over(running_window) - F.col("last_position")).alias(
                "offset"
            ),
        )
    )
    with_offsets = join_skewed(selected_lines, offsets, ["path", "split"])
    return with_offsets.select(
        *selected_lines.columns, (F.col("position") + F.col("offset")).alias("line_no")
    )
