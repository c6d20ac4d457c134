"""Monitoring for the collectors that upload logs. Each collector names its files ``<collector>-<epoch>.gz``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.labels import percent
from footfall.functions.paths import base_name
from footfall.functions.times import ALLOWED_DELAY
from footfall.operators.joins import join_skewed
from footfall.operators.selection import (
    filter_log_files,
    modified_epoch,
    next_watermark,
)
from footfall.operators.validation import judge_lines, state_counts
from footfall.storage.scratch import checkpoint

UPLOAD_NAME = r"^(.+)-([0-9]{1,18})\.gz\z"


def _parse_uploads(files: DataFrame) -> DataFrame:
    """Filter to log files matching ``UPLOAD_NAME`` and parse ``collector`` and ``name_epoch`` from the file name."""
    file_name = base_name(F.col("path"))
    collector, epoch = (
        F.regexp_extract(file_name, UPLOAD_NAME, group) for group in (1, 2)
    )
    matching_files = filter_log_files(files).where(file_name.rlike(UPLOAD_NAME))
    return matching_files.withColumns(
        {"collector": collector, "name_epoch": epoch.try_cast("long")}
    )


def find_upload_gaps(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find gaps in each collector's uploads, which would otherwise go unnoticed in reports.

    A collector's ``cadence`` is the most common interval between its file name timestamps. Collectors with a single
    file fall back to the most common interval overall. A collector that has stopped uploading has an open-ended gap
    (null ``first_after``), measured up to the latest file name timestamp of any collector. The ledger supplies the
    files that are no longer in the bucket.
    """
    collector_window = Window.partitionBy("collector")
    interval = F.col("first_after") - F.col("last_before")
    uploads = checkpoint(
        _parse_uploads(listing.select("path").union(ledger.select("path")))
        .select("collector", F.col("name_epoch").alias("last_before"))
        .distinct()
        .withColumn(
            "first_after",
            F.lead("last_before").over(collector_window.orderBy("last_before")),
        )
    )
    modal_interval = F.mode(interval, deterministic=True)
    # Cap at the watermark so that one collector's fast clock does not make all the others look inactive.
    now = F.least(
        uploads.agg(F.max("last_before")).scalar(),
        listing.agg(F.floor(next_watermark())).scalar(),
    )
    gap_seconds = F.coalesce("first_after", now) - F.col("last_before")
    return (
        uploads.withColumn("cadence", modal_interval.over(collector_window))
        .withColumn(
            "cadence", F.coalesce("cadence", uploads.agg(modal_interval).scalar())
        )
        .withColumn(
            "n_missing", F.call_function("div", gap_seconds, F.col("cadence")) - 1
        )
        .where(F.col("n_missing") > 0)
    )


def compute_collector_health(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute total and failing file counts, the invalid line rate and clock skew indicators per collector.

    A valid line is *ahead* if its event time is after its file's upload time, and *stale* if over two days before it.
    """
    files = _parse_uploads(listing).select(
        "path", "collector", modified_epoch().alias("uploaded")
    )
    delay = F.col("uploaded") - F.col("event_epoch")
    is_ahead = delay < 0
    is_stale = delay > ALLOWED_DELAY
    counts = (
        judge_lines(join_skewed(lines, files.drop("collector"), ["path"]))
        .groupBy("path")
        .agg(
            *state_counts(),
            F.count_if(is_ahead).alias("n_ahead"),
            F.count_if(is_stale).alias("n_stale")
        )
    )
    n_invalid = F.sum(F.col("n_rejected") + F.col("n_poison"))
    n_lines = n_invalid + F.sum("n_valid")
    return (
        files.join(counts, "path", "left")
        .fillna(0)
        .groupBy("collector")
        .agg(
            F.count("*").alias("n_files"),
            F.count_if((F.col("n_valid") == 0) | (F.col("n_poison") > 0)).alias(
                "n_failing"
            ),
            n_lines.alias("n_lines"),
            percent(n_invalid, n_lines).alias("bad_pct"),
            F.sum("n_ahead").alias("n_ahead"),
            F.sum("n_stale").alias("n_stale"),
        )
    )
