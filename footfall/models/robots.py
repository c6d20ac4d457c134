"""Score users for robot-like behaviour so that undeclared robots can be excluded from reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import DAY, HOUR, MINUTE, event_epoch, period_number
from footfall.functions.urls import url_domain
from footfall.operators import facets
from footfall.operators.agents import OTHER
from footfall.operators.joins import join_skewed
from footfall.operators.reports import build_all_reports
from footfall.operators.sequences import SESSION_GAP, pair_consecutive_steps
from footfall.storage.scratch import materialize

# All visitors who opt out of tracking share this id. It looks like a robot but represents many people.
OPT_OUT_ID = "0" * 40
# The observation count at which a signal gets half weight, and the cap on a user's weight in the quartiles.
HALF_EVIDENCE, MOST_EVIDENCE = 3, 50
MIN_ROBUST_STDDEV = 0.25
# Signals by group. For every signal, higher values are more robot-like.
SIGNAL_GROUPS = {
    "timing": ("peak_rate", "haste", "regularity", "sleeplessness"),
    "breadth": ("domains_per_day",),
    "agent": ("agents", "unknown_agents"),
}


def compute_robot_scores(views: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Compute per-user timing, breadth and agent scores, their L2 norm ``robot_score``, and ``is_robot``.

    Each group's score is the highest robust z-score among its signals, relative to all users and floored at 0.
    Every user is scored, but signals based on few observations are shrunk towards 0.
    """
    signals = materialize(_compute_signals(views))
    signal_names = [
        name for group_signals in SIGNAL_GROUPS.values() for name in group_signals
    ]
    shrunk_z_scores = {
        name: _robust_z_score(F.col(name), quartiles)
        * _observation_count(name)
        / (_observation_count(name) + HALF_EVIDENCE)
        for name, quartiles in zip(
            signal_names, signals.agg(*map(_quartiles, signal_names)).first()
        )
    }
    scores = {
        f"{group}_score": F.greatest(
            F.lit(0.0), *[shrunk_z_scores[name] for name in group_signals]
        )
        for group, group_signals in SIGNAL_GROUPS.items()
    }
    return (
        signals.withColumns(scores)
        .select(
            "user_id",
            "n_views",
            *scores,
            F.sqrt(sum(F.pow(name, 2) for name in scores)).alias("robot_score"),
        )
        .withColumn(
            "is_robot",
            (F.col("robot_score") >= threshold) & (F.col("user_id") != OPT_OUT_ID),
        )
    )


def exclude_robots(views: DataFrame, scores: DataFrame) -> DataFrame:
    """Drop views from users that :func:`compute_robot_scores` flags as robots."""
    return join_skewed(
        views, scores.where("is_robot").select("user_id"), ["user_id"], "left_anti"
    )


def build_cleaned_reports(views: DataFrame, scores: DataFrame) -> DataFrame:
    """Build all seven reports from both the raw views (``answer``) and the cleaned views (``clean_answer``).

    Cleaning removes robots and the opt-out id, and deduplicates redelivered views. A family that appears only in
    removed views gets a clean share of 0. Shares are null only if no views remain.
    """
    human_views = exclude_robots(views.where(F.col("user_id") != OPT_OUT_ID), scores)
    agent = F.struct(
        "user_agent.browser_family", "user_agent.os_family", "user_agent.mobile"
    )
    distinct_views = human_views.groupBy("user_id", "url", "event_time").agg(
        F.min(agent).alias("user_agent")
    )
    raw_reports, clean_reports = (
        build_all_reports(df.withColumn("event_epoch", event_epoch())).select(
            "report", "label", "answer"
        )
        for df in (views, distinct_views)
    )
    joined = raw_reports.join(
        clean_reports.withColumnRenamed("answer", "clean_answer"),
        ["report", "label"],
        "left",
    )
    has_clean_rows = F.count("clean_answer").over(Window.partitionBy("report")) > 0
    return joined.withColumn(
        "clean_answer", F.coalesce("clean_answer", F.when(has_clean_rows, 0.0))
    )


def _observation_count(signal: str) -> Column:
    """Return a signal's sample size. A single view counts as 0, as does a single pause for ``regularity``."""
    n_pauses = F.col("n_pauses")
    return {"haste": n_pauses, "regularity": F.greatest(n_pauses - 1, F.lit(0))}.get(
        signal, F.col("n_views") - 1
    )


def _quartiles(signal: str) -> Column:
    """Compute weighted quartiles. Rounding bounds the exact percentile's state to a few thousand distinct values."""
    return F.percentile(
        F.round(signal, 2),
        [0.25, 0.5, 0.75],
        F.least(_observation_count(signal), F.lit(MOST_EVIDENCE)),
    )


def _robust_z_score(signal: Column, quartiles: list[float] | None) -> Column:
    q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
    # The interquartile range of a normal distribution is 1.349 standard deviations.
    return (signal - median) / max((q3 - q1) / 1.349, MIN_ROBUST_STDDEV)


def _compute_signals(views: DataFrame) -> DataFrame:
    epoch = event_epoch()
    is_unknown = (F.col("user_agent.browser_family") == OTHER) | (
        F.col("user_agent.os_family") == OTHER
    )
    facet_cols = {
        "minutes": period_number(epoch, MINUTE),
        "hours": F.pmod(period_number(epoch, HOUR), F.lit(24)),
        "days": period_number(epoch, DAY),
        "domains": url_domain(),
        "agents": F.col("user_agent.string"),
    }
    n_views = facets.total("days")
    activity = (
        facets.count_facet_values(
            views, ["user_id"], facet_cols, F.count_if(is_unknown).alias("unknown")
        )
        .groupBy("user_id")
        .agg(
            n_views.alias("n_views"),
            F.log(F.max(F.when(F.col("facet") == "minutes", F.col("n")))).alias(
                "peak_rate"
            ),
            (facets.distinct_count("hours") / 12).alias("sleeplessness"),
            F.log1p(
                facets.distinct_count("domains") / facets.distinct_count("days")
            ).alias("domains_per_day"),
            F.log1p(facets.distinct_count("agents")).alias("agents"),
            (facets.total("days", "unknown") / n_views).alias("unknown_agents"),
        )
    )
    speed = -F.avg(F.log("pause"))
    regularity = -F.stddev_pop(F.log("pause"))
    pause_stats = (
        pair_consecutive_steps(
            views.select("user_id", event_epoch()), slice_seconds=DAY
        )
        .select(
            "user_id", (F.col("after.epoch") - F.col("before.epoch")).alias("pause")
        )
        .where(F.col("pause") <= SESSION_GAP)
        .groupBy("user_id")
        .agg(
            speed.alias("haste"),
            regularity.alias("regularity"),
            F.count("*").alias("n_pauses"),
        )
    )
    return activity.join(pause_stats, "user_id", "left").fillna({"n_pauses": 0})
