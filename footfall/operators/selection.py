"""Selection of the log files for an ingest run, based on the bucket listing and the ingest ledger.

The listing has ``path``, ``modified_at`` and ``size_bytes``. The ledger has one row per run and attempted file:
``run_id``, ``path``, ``status`` and ``final_date``, the watermark stored by that run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.paths import LOG_PREFIX, is_log_file

# Watermark for a bucket that has no ledger yet, in epoch seconds.
INITIAL_WATERMARK = 1_000_000_000.0
PROCESSED, FAILED = "processed", "failed"


def modified_epoch() -> Column:
    """Return the upload time in fractional epoch seconds, so a later file in the watermark's second counts as new."""
    return F.unix_micros("modified_at") / 1_000_000


def stored_watermark() -> Column:
    """Return the aggregate expression for a ledger's current watermark."""
    return F.coalesce(F.max("final_date"), F.lit(INITIAL_WATERMARK))


def next_watermark() -> Column:
    """Return the aggregate expression for the next watermark: a listing's latest upload time under ``data/``."""
    return F.max(F.when(F.col("path").startswith(LOG_PREFIX), modified_epoch()))


def filter_log_files(listing: DataFrame) -> DataFrame:
    return listing.where(is_log_file(F.col("path")))


def get_watermark(ledger: DataFrame) -> Column:
    """Return the ledger's watermark as a scalar subquery."""
    return ledger.agg(stored_watermark()).scalar()


def filter_new_files(listing: DataFrame, watermark: Column | float) -> DataFrame:
    """Return the log files uploaded strictly after the watermark."""
    return filter_log_files(listing).where(modified_epoch() > watermark)


def get_distinct_attempts(ledger: DataFrame) -> DataFrame:
    """Deduplicate the ledger to one row per run and path."""
    return ledger.select("run_id", "path", "status", "final_date").distinct()


def get_latest_entries(ledger: DataFrame) -> DataFrame:
    """Return the ``status`` and ``final_date`` of each path from the latest run that attempted it."""
    latest = ledger.groupBy("path").agg(
        F.max(F.struct("run_id", "status", "final_date")).alias("latest")
    )
    return latest.select("path", "latest.status", "latest.final_date")


def find_pending_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the log files that need processing regardless of age, with a ``reason``: unseen, changed or retry."""
    reason = (
        F.when(F.col("status").isNull(), "unseen")
        .when(modified_epoch() > F.col("final_date"), "changed")
        .when(F.col("status") == FAILED, "retry")
    )
    with_status = filter_log_files(listing).join(
        get_latest_entries(ledger), "path", "left"
    )
    return with_status.select(*listing.columns, reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def flag_paths(files: DataFrame, entries: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column indicating whether the file's path appears in ``entries``."""
    flagged_paths = entries.select("path").distinct().withColumn(flag_col, F.lit(True))
    return files.join(flagged_paths, "path", "left").fillna({flag_col: False})


def preview_watermark(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return one row with the current and next watermarks and the counts of new and missed files.

    A log file is missed if it was never attempted but is at or below the watermark, so later runs will skip it.
    """
    watermark = F.lit(ledger.agg(stored_watermark()).first()[0])
    is_log = is_log_file(F.col("path"))
    n_new = F.count_if(is_log & (modified_epoch() > watermark))
    return flag_paths(listing, ledger, "tried").agg(
        watermark.alias("old_mark"),
        F.when(n_new > 0, next_watermark()).otherwise(watermark).alias("new_mark"),
        n_new.alias("n_new"),
        F.count_if(is_log & (modified_epoch() <= watermark) & ~F.col("tried")).alias(
            "n_missed"
        ),
    )
