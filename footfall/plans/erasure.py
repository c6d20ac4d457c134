"""Apply user erasure requests to the record store and to a folder of JSON-lines files.

Every file that contains a requested user is atomically rewritten in place, so no stale copy remains and no file or
folder is deleted. Other files are not modified. A failed run can simply be restarted; its receipt then counts only
what was still left to erase. No other job may access the store or the folder concurrently.
"""

import logging
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from footfall.operators.joins import with_join_hint, join_skewed, repartition_by_keys
from footfall.operators.record_json import decode_lines
from footfall.plans.store import RecordStore
from footfall.session import SMALL_ARROW_BATCH_CONF, temporary_settings
from footfall.sinks.text_files import in_blocks, write_text_files
from footfall.sources.text_files import (
    inspect_tree,
    relative_input_path,
    read_inspected_files,
    read_tree,
    with_line_numbers,
)
from footfall.storage import file_tasks, folders
from footfall.storage.commits import save_table
from footfall.storage.scratch import materialize, release

log = logging.getLogger(__name__)


def erase_users(
    requests: DataFrame, store: RecordStore, records_path: str, receipts_path: str
) -> DataFrame:
    """Erase each ``user_id`` in ``requests`` (exact match) and add a receipt to the table at ``receipts_path``.

    Return the receipt, which contains no user IDs. It has one row per ``source`` file and ``holder`` (``store`` or
    ``folder``), including emptied files, with ``n_erased``, ``n_kept`` and ``kept_bytes`` (folder only). The last two
    are read back after erasure. Null and duplicate requests are ignored, and erasure is idempotent.
    """
    users = materialize(requests.select("user_id").dropna().distinct())
    store_erased_counts = _erase_from_store(users, store)
    folder_erased_counts = _erase_from_folder(users, records_path)

    retained_rows = store.read().select(F.col("source_path").alias("source"))
    retained_lines = read_tree(users.sparkSession, records_path).select(
        F.col("path").alias("source"), F.octet_length("line").alias("n_bytes")
    )
    store_summary = _summarize_erasure(
        "store", store_erased_counts, retained_rows, F.lit(None).cast("long")
    )
    folder_summary = _summarize_erasure(
        "folder", folder_erased_counts, retained_lines, F.zeroifnull(F.sum("n_bytes"))
    )
    receipt = save_table(store_summary.union(folder_summary), receipts_path)
    release(users, store_erased_counts, folder_erased_counts)
    return receipt


def _summarize_erasure(
    holder: str, erased_counts: DataFrame, retained: DataFrame, retained_bytes: Column
) -> DataFrame:
    return (
        erased_counts.unionByName(retained, allowMissingColumns=True)
        .groupBy(F.lit(holder).alias("holder"), "source")
        .agg(
            F.zeroifnull(F.sum("n_erased")).alias("n_erased"),
            F.count_if(F.isnull("n_erased")).alias("n_kept"),
            retained_bytes.alias("kept_bytes"),
        )
    )


def _erase_from_store(users: DataFrame, store: RecordStore) -> DataFrame:
    """Erase users from all store versions and return the current version's erased row count per ``source``."""
    spark = users.sparkSession
    root = store.table.commits.root
    matched_rows = join_skewed(store.read(), users, ["user_id"], "left_semi")
    erased_counts = materialize(
        matched_rows.groupBy("source_path").count().toDF("source", "n_erased")
    )

    all_versions = store.table.read_every_version()
    if not all_versions.isEmpty():
        file_users = all_versions.select(
            relative_input_path(spark, root), "user_id"
        ).distinct()
        by_file = repartition_by_keys(
            join_skewed(file_users, users, ["user_id"], "left_semi"), "path"
        ).groupBy("path")
        rewrite = partial(
            file_tasks.filter_parquet,
            root=folders.qualify_path(spark, root),
            column="user_id",
        )
        rewritten = by_file.agg(F.collect_list("user_id").alias("unwanted")).mapInArrow(
            rewrite, "path string"
        )
        with temporary_settings(spark, SMALL_ARROW_BATCH_CONF):
            log.info("rewrote %d files of the store", rewritten.count())
    for temp_dir in folders.glob_paths(spark, root, "commit=*/_temporary"):
        log.warning(
            "%s holds half-written files of an update that died, which cannot be checked: delete it",
            temp_dir,
        )
    return erased_counts


def _erase_from_folder(users: DataFrame, root: str) -> DataFrame:
    """Erase users from the files under ``root`` and return the erased line count for every ``source`` file."""
    spark = users.sparkSession
    files = inspect_tree(spark, root)
    lines_to_erase = _find_user_lines(read_inspected_files(spark, root, files), users)
    paths = spark.createDataFrame(
        pa.table({"path": pa.array([file.path for file in files], pa.string())})
    )
    counts = (
        lines_to_erase.unionByName(paths, allowMissingColumns=True)
        .groupBy("path")
        .agg(F.zeroifnull(F.sum("n_copies")))
    )
    erased_counts = materialize(counts.toDF("source", "n_erased"))

    affected_paths = {
        source
        for (source,) in erased_counts.where(F.col("n_erased") > 0)
        .select("source")
        .collect()
    }
    for is_gzip in (False, True):
        if files_to_rewrite := [
            file
            for file in files
            if file.path in affected_paths and file.is_gzip == is_gzip
        ]:
            _rewrite_without_lines(
                spark, root, files_to_rewrite, lines_to_erase, is_gzip
            )
    release(lines_to_erase)
    return erased_counts


def _line_digest() -> Column:
    return F.unhex(F.sha2("line", 256)).alias("digest")


def _find_user_lines(lines: DataFrame, users: DataFrame) -> DataFrame:
    """Return ``path``, ``digest`` and ``n_copies`` for the users' records and non-record lines containing their IDs.

    A record uses its user ID as the join key. Any other line is exploded into all byte substrings with the same
    length as a requested ID, so the search is a single equi-join regardless of the number of IDs.
    """
    ids = users.select(F.col("user_id").cast("binary").alias("id"))
    id_widths = F.lit(
        [width for (width,) in ids.select(F.length("id")).distinct().collect()]
    ).cast("array<int>")
    text, width = F.col("text"), F.col("width")
    candidates = (
        decode_lines(lines, nested=())
        .select(
            "path",
            "split",
            "position",
            _line_digest(),
            "is_record",
            F.coalesce("user_id", "line").alias("text"),
        )
        .withColumn("text", text.cast("binary"))
        .withColumn(
            "width",
            F.explode_outer(
                F.when(F.col("is_record"), F.array(F.length(text))).otherwise(id_widths)
            ),
        )
        .withColumn(
            "start",
            F.explode_outer(
                F.sequence(F.lit(1), F.greatest(F.length(text) - width + 1, F.lit(1)))
            ),
        )
        .select(
            "path",
            "split",
            "position",
            "digest",
            F.substring(text, F.col("start"), width).alias("id"),
        )
    )
    matches = candidates.join(with_join_hint(ids), "id", "left_semi")
    return materialize(
        matches.groupBy("path", "digest").agg(
            F.count_distinct("split", "position").alias("n_copies")
        )
    )


def _rewrite_without_lines(
    spark: SparkSession,
    root: str,
    files: Sequence[Row],
    lines_to_erase: DataFrame,
    is_gzip: bool,
) -> None:
    """Rewrite ``files`` without ``lines_to_erase``. Retained lines keep their order and text, and end in a line feed.

    They are materialized before any file is replaced, so a retried task never reads a modified file.
    """
    lines = read_inspected_files(spark, root, files)
    numbered = with_line_numbers(lines, lines).select("*", _line_digest())
    joined = join_skewed(numbered, lines_to_erase, ["path", "digest"], "left")
    line = F.when(F.isnull("n_copies"), F.col("line")).alias("line")
    retained_lines = materialize(
        joined.select("path", F.col("line_no").alias("position"), line)
    )
    write_text_files(in_blocks(retained_lines), root, compressed=is_gzip)
    release(retained_lines)
