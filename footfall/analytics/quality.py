"""Data quality audits that identify and quantify issues affecting report accuracy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.labels import percent
from footfall.functions.paths import day_folder
from footfall.functions.times import event_day, utc_date
from footfall.functions.urls import url_domain, url_host
from footfall.operators.selection import FAILED, PROCESSED, get_latest_entries
from footfall.operators.validation import judge_lines
from footfall.storage.scratch import materialize


def count_rejects(lines: DataFrame) -> DataFrame:
    """Count invalid raw lines and affected files by day folder and first failed validation rule.

    ``share_pct`` is relative to all lines in the folder, including valid ones.
    """
    return (
        judge_lines(lines)
        .groupBy("path", "reason")
        .agg(F.count("*").alias("n"))
        .groupBy(day_folder(F.col("path")).alias("folder"), "reason")
        .agg(F.sum("n").alias("n_lines"), F.count("*").alias("n_files"))
        .withColumn(
            "share_pct",
            percent("n_lines", F.sum("n_lines").over(Window.partitionBy("folder"))),
        )
        .where(F.col("reason").isNotNull())
    )


def audit_url_domains(views: DataFrame) -> DataFrame:
    """Find hosts for which domain extraction returns a path segment, and count the resulting spurious domains."""
    is_mismatch = F.col("domain") != F.col("host")
    return (
        views.groupBy(url_host(), url_domain())
        .agg(F.count("*").alias("n"))
        .groupBy("host")
        .agg(
            F.sum("n").alias("n_views"),
            F.sum(F.when(is_mismatch, F.col("n"))).alias("n_off"),
            F.count_if(is_mismatch).alias("n_false_domains"),
        )
        .where(F.col("n_off") > 0)
    )


def count_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Count originals, within-file duplicates and cross-file duplicates among each file's valid ``lines``.

    The original is attributed to the first file, in path order, that contains the line. Lines are grouped by SHA-256
    hash to avoid shuffling the full text.
    """
    counts = materialize(
        lines.groupBy(F.unhex(F.sha2("line", 256)).alias("text"), "path").agg(
            F.count("*").alias("n")
        )
    )
    originals = (
        counts.groupBy("text")
        .agg(F.min(F.struct("path", "n")).alias("home"))
        .groupBy("home.path")
        .agg(
            F.count("*").alias("n_original"),
            F.sum(F.col("home.n") - 1).alias("n_repeat_within"),
        )
    )
    files = (
        counts.groupBy("path")
        .agg(F.sum("n").alias("n_valid"))
        .join(originals, "path", "left")
        .fillna(0)
    )
    n_cross_file_duplicates = (
        F.col("n_valid") - F.col("n_original") - F.col("n_repeat_within")
    )
    return files.select(
        "path",
        "n_original",
        "n_repeat_within",
        n_cross_file_duplicates.alias("n_repeat_across"),
    )


def reconcile_store(views: DataFrame, ledger: DataFrame) -> DataFrame:
    """Reconcile each file's latest ledger status with its record count in the store."""
    stored_counts = views.groupBy(F.col("source_path").alias("path")).agg(
        F.count("*").alias("n_records")
    )
    status = F.col("status")
    n_records = F.coalesce("n_records", F.lit(0))
    finding = (
        F.when(status.isNull(), "unrecorded")
        .when((status == PROCESSED) & (n_records == 0), "missing_records")
        .when((status == FAILED) & (n_records > 0), "stale_records")
        .otherwise("ok")
    )
    joined = get_latest_entries(ledger).join(stored_counts, "path", "full")
    return joined.select(
        "path",
        status.alias("ledger_status"),
        n_records.alias("n_records"),
        finding.alias("finding"),
    )


def profile_late_arrivals(views: DataFrame) -> DataFrame:
    """Count views and files by event day and load delay in days, with each day's cumulative completeness."""
    days_late = F.datediff(utc_date(F.unix_seconds("loaded_at")), event_day())
    day_window = Window.partitionBy("event_day")
    cumulative_views = F.sum("n_views").over(day_window.orderBy("days_late"))
    return (
        views.groupBy(event_day(), days_late.alias("days_late"))
        .agg(
            F.count("*").alias("n_views"),
            F.count_distinct("source_path").alias("n_files"),
        )
        .withColumn(
            "complete_pct", percent(cumulative_views, F.sum("n_views").over(day_window))
        )
    )
