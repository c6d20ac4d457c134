"""Approximate shares, heavy hitters and quantiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.labels import agent_labels, percent
from footfall.functions.sampling import in_sample
from footfall.functions.times import DAY, event_epoch, utc_date
from footfall.operators.record_json import decode_records
from footfall.operators.sequences import pair_consecutive_steps
from footfall.storage.scratch import checkpoint

# At this sample size, the standard error of a share is at most 0.3 percentage points.
RECORD_SAMPLE_SIZE = 28_000
SKETCHES_PER_MERGE = 256
GAP_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 1000


def estimate_browser_share(
    lines: DataFrame, sample_size: int = RECORD_SAMPLE_SIZE
) -> DataFrame:
    """Estimate browser shares from a sample of record lines, decoding only the sampled lines.

    The sampling rate is increased if the sample contains too few valid records.
    """
    rate = 1.1 * sample_size / max(lines.count(), 1)
    while True:
        sample = decode_records(
            lines.where(in_sample(rate, "file_name", "line_no")),
            ["user_agent.browser_family"],
        )
        counts = checkpoint(
            sample.groupBy(agent_labels()["browser"].alias("browser_family")).count()
        )
        n_records = counts.agg(F.sum("count")).first()[0] or 0
        if n_records >= sample_size or rate >= 1:
            return counts.select(
                "browser_family", percent("count", F.lit(n_records)).alias("est_pct")
            )
        rate *= 1.5 * sample_size / max(n_records, 1)


def find_heavy_hitter_urls(views: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return every URL with at least ``1 / inverse_support`` of all views, and none below half that threshold.

    A single scan builds a frequent-items sketch per task. With ``16 * inverse_support`` counters, the error stays
    below a quarter of the threshold, so a cutoff at three quarters of it meets both guarantees. Sketches are merged
    in two stages so that no task has to read them all.
    """
    n_counters = 16 * inverse_support
    merge_group = F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE).alias("tier")
    return (
        views.select("url", merge_group)
        .groupBy("tier")
        .agg(
            F.expr(f"approx_top_k_accumulate(url, {n_counters})").alias("sketch"),
            F.count("*").alias("n"),
        )
        # Without a grouping key, an empty partition would emit an empty sketch, which Spark cannot combine.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {n_counters})").alias("sketch"),
            F.sum("n").alias("total_views"),
        )
        .select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {2 * inverse_support})")),
            "total_views",
        )
        .where(4 * inverse_support * F.col("count") >= 3 * F.col("total_views"))
        .select(
            F.col("item").alias("url"), F.col("count").alias("est_views"), "total_views"
        )
    )


def gap_quantiles(views: DataFrame) -> DataFrame:
    """Return the daily count and approximate quantiles of gaps between a user's consecutive distinct view times."""
    pairs = pair_consecutive_steps(
        views.select("user_id", event_epoch()), slice_seconds=DAY
    )
    gap = F.col("after.epoch") - F.col("before.epoch")
    quantiles = F.percentile_approx(
        gap, list(GAP_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return pairs.groupBy(utc_date(F.col("after.epoch")).alias("event_day")).agg(
        F.count("*").alias("n_gaps"),
        *[quantiles[index].alias(name) for index, name in enumerate(GAP_QUANTILES)],
    )
