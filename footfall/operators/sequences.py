"""Per-user event sequencing and sessionization that avoids shuffling all of a user's rows to one task.

The data is skewed: the opt-out ID and high-traffic bots can account for a third of all rows. Each user's timeline is
therefore split into short time slices, which are processed independently and linked using one summary row each.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import MINUTE, event_epoch, period_number
from footfall.functions.urls import has_domain, url_domain

SESSION_GAP = 30 * MINUTE
SLICE_SECONDS = 10 * MINUTE
STEPS_PER_TASK = 250_000


def pair_consecutive_steps(
    steps: DataFrame, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Deduplicate each user's steps and pair each step with the previous one.

    ``steps`` has ``user_id``, ``epoch`` and any additional columns, which break ties in column order. The result
    has ``user_id`` and the structs ``before`` and ``after``.

    The rows are counted first to choose the number of partitions. Spark would otherwise size partitions by shuffle
    bytes, which greatly underestimate the memory the rows need in hash tables and sorts.
    """
    n_partitions = max(
        steps.count() // STEPS_PER_TASK + 1,
        int(steps.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    tiebreak_cols = [name for name in steps.columns if name not in ("user_id", "epoch")]
    sliced = (
        steps.select(
            "user_id",
            period_number(F.col("epoch"), slice_seconds).alias("slice"),
            F.struct("epoch", *tiebreak_cols).alias("step"),
        )
        .repartition(n_partitions, "user_id", "slice")
        .distinct()
    )
    within_slice_pairs = sliced.select(
        "user_id",
        F.lag("step")
        .over(Window.partitionBy("user_id", "slice").orderBy("step"))
        .alias("before"),
        F.col("step").alias("after"),
    )
    cross_slice_pairs = (
        sliced.groupBy("user_id", "slice")
        .agg(F.min("step").alias("after"), F.max("step").alias("last"))
        .repartition(n_partitions, "user_id")
        .select(
            "user_id",
            F.lag("last")
            .over(Window.partitionBy("user_id").orderBy("slice"))
            .alias("before"),
            "after",
        )
    )
    return within_slice_pairs.unionByName(cross_slice_pairs).where(
        F.col("before").isNotNull()
    )


def domain_moves(views: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return one row per pair of a user's consecutive views on different domains, at most ``gap`` seconds apart."""
    pairs = pair_consecutive_steps(
        views.where(has_domain()).select("user_id", event_epoch(), "url")
    )
    return (
        pairs.where(F.col("after.epoch") - F.col("before.epoch") <= gap)
        .select(
            "user_id",
            url_domain("before.url").alias("from_domain"),
            url_domain("after.url").alias("to_domain"),
        )
        .where(F.col("from_domain") != F.col("to_domain"))
    )


def sessions(views: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Sessionize each user's views, ordered by time and URL, splitting after more than ``gap`` seconds of inactivity.

    A slice of ``gap`` seconds cannot contain a session boundary, so each slice is simply aggregated to one row.
    ``single_page`` indicates whether all views in the session have the same URL.
    """
    step = F.struct("epoch", "url")
    slices = (
        views.select("user_id", event_epoch(), "url")
        .groupBy("user_id", period_number(F.col("epoch"), gap).alias("slice"))
        .agg(
            F.min(step).alias("first"),
            F.max(step).alias("last"),
            F.count("*").alias("n_views"),
            F.min("url").alias("least_url"),
            F.max("url").alias("greatest_url"),
        )
    )
    window = Window.partitionBy("user_id").orderBy("slice")
    idle_seconds = F.col("first.epoch") - F.lag("last.epoch").over(window)
    return (
        slices.withColumn("opens", F.when(idle_seconds <= gap, 0).otherwise(1))
        .withColumn("session_no", F.sum("opens").over(window))
        .groupBy("user_id", "session_no")
        .agg(
            F.min("first.epoch").alias("start_epoch"),
            F.max("last.epoch").alias("end_epoch"),
            F.sum("n_views").alias("n_views"),
            F.min("first")["url"].alias("entry_url"),
            F.max("last")["url"].alias("exit_url"),
            (F.min("least_url") == F.max("greatest_url")).alias("single_page"),
        )
    )
