"""Inspect a bucket before and after an ingest: line sizes, the upload manifest, name collisions and results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.paths import PUBLISH_PREFIX, base_name, day_folder
from footfall.operators.joins import join_skewed
from footfall.operators.record_json import flatten_nested_fields
from footfall.operators.selection import (
    FAILED,
    PROCESSED,
    flag_paths,
    filter_log_files,
    get_watermark,
    filter_new_files,
)
from footfall.operators.validation import filter_valid_files

# Nested fields of published records required by the result summaries.
COUNTED_FIELDS = ("location.latitude", "user_agent.mobile")


def compute_line_size_stats(lines: DataFrame) -> DataFrame:
    """Compute per-file line and empty-line counts, and total and maximum line size in bytes, excluding line endings."""
    size = F.octet_length("line").cast("long")
    return lines.groupBy("path").agg(
        F.count("*").alias("n_lines"),
        F.count_if(size == 0).alias("n_empty"),
        F.sum(size).alias("n_bytes"),
        F.max(size).alias("max_bytes"),
    )


def build_upload_manifest(
    listing: DataFrame, lines: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the new valid files with their target object keys. Previously failed files are flagged, not excluded."""
    files = filter_valid_files(filter_new_files(listing, get_watermark(ledger)), lines)
    path = F.col("path")
    return flag_paths(
        files, ledger.where(F.col("status") == FAILED), "failed_before"
    ).select(
        "path",
        F.concat(
            F.lit(PUBLISH_PREFIX), day_folder(path), F.lit("/"), base_name(path)
        ).alias("target"),
        F.col("n_valid").alias("n_records"),
        "failed_before",
    )


def find_name_collisions(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Find base names shared by multiple log files, where the newest would overwrite the others in a flat folder.

    The files are exact duplicates if every (``line_no``, ``line``) pair occurs in all of them. This is checked by
    counting, which avoids pairwise file comparisons, and only the lines of colliding files are shuffled.
    """
    name = base_name(F.col("path"))
    files = filter_log_files(listing).withColumn("base_name", name)
    collisions = (
        files.groupBy("base_name")
        .agg(
            F.sort_array(F.collect_list("path")).alias("paths"),
            F.max(F.struct("modified_at", "path"))["path"].alias("newest_path"),
            F.count("*").alias("n_files"),
        )
        .where(F.col("n_files") > 1)
    )
    colliding_files = join_skewed(
        files, collisions.drop("paths"), ["base_name"]
    ).select(
        "path",
        "base_name",
        "n_files",
        (F.col("path") != F.col("newest_path")).alias("hidden"),
    )
    content_stats = (
        join_skewed(lines, colliding_files, ["path"])
        .groupBy("base_name", "line_no", "line")
        .agg(
            F.count_if("hidden").alias("n_hidden"),
            (F.count("*") == F.max("n_files")).alias("in_all"),
        )
        .groupBy("base_name")
        .agg(
            F.sum("n_hidden").alias("hidden_lines"),
            F.every("in_all").alias("same_content"),
        )
    )
    return (
        collisions.drop("n_files")
        .join(content_stats, "base_name", "left")
        .fillna({"hidden_lines": 0, "same_content": True})
    )


def summarize_folders(entries: DataFrame, published: DataFrame) -> DataFrame:
    """Count ledger ``entries`` by status, and published records, users and geolocated records, per day folder."""
    status_counts = entries.groupBy(day_folder(F.col("path")).alias("folder")).agg(
        F.count_if(F.col("status") == PROCESSED).alias("n_processed"),
        F.count_if(F.col("status") == FAILED).alias("n_failed"),
    )
    record_counts = published.groupBy(day_folder(F.col("output")).alias("folder")).agg(
        F.count("*").alias("n_records"),
        F.count_distinct("user_id").alias("n_users"),
        F.count("location.latitude").alias("n_located"),
    )
    return status_counts.join(record_counts, "folder", "left").fillna(0)


def summarize_files(entries: DataFrame, published: DataFrame) -> DataFrame:
    """Return each ledger entry's status and output record counts, computed from the published records."""
    record_counts = published.groupBy("output").agg(
        F.count("*").alias("n_records"),
        F.count("location.latitude").alias("n_located"),
        F.count_if("user_agent.mobile").alias("n_mobile"),
    )
    return (
        entries.select("path", "status", "output")
        .join(record_counts, "output", "left")
        .drop("output")
        .fillna(0)
    )


def summarize_quarantine(entries: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Return each quarantined line with the number of records published from its source file."""
    files = entries.select("path", F.col("n_records").alias("file_records"))
    return join_skewed(quarantined, files, ["path"]).select(
        "path", "line_no", "line", "state", "file_records"
    )


def flatten_records(published: DataFrame) -> DataFrame:
    """Flatten the published records into top-level columns and add their day folder."""
    folder = day_folder(F.col("output")).alias("folder")
    return published.select(
        folder,
        "user_id",
        "url",
        F.col("event_epoch").cast("long"),
        *flatten_nested_fields()
    )
