"""User journey analytics: sessions, domain transitions and anomalies. All functions take stored page views."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.labels import percent
from footfall.functions.sphere import distance_km, has_valid_coordinates
from footfall.functions.times import HOUR, MINUTE, event_epoch, period_number
from footfall.functions.urls import has_domain, url_domain
from footfall.operators.communities import detect_communities
from footfall.operators.graphs import page_rank
from footfall.operators.joins import join_skewed
from footfall.operators.sequences import pair_consecutive_steps, domain_moves, sessions
from footfall.storage.scratch import materialize


def compute_landing_domain_bounce(views: DataFrame) -> DataFrame:
    """Compute session count, bounces (single-page sessions), bounce rate and mean duration per landing domain."""
    n_sessions = F.count("*")
    n_bounces = F.count_if("single_page")
    return (
        sessions(views)
        .where(has_domain("entry_url"))
        .groupBy(url_domain("entry_url"))
        .agg(
            n_sessions.alias("n_sessions"),
            n_bounces.alias("n_bounces"),
            percent(n_bounces, n_sessions).alias("bounce_pct"),
            F.avg(F.col("end_epoch") - F.col("start_epoch")).alias("mean_seconds"),
        )
    )


def count_concurrent_sessions(views: DataFrame) -> DataFrame:
    """Return the session count, peak concurrency and earliest peak time for each hour with an active session.

    Sessions are split at hour boundaries and their open and close events are aggregated per second, so each hour's
    running sum covers at most 3,601 rows.
    """
    hours = F.sequence(
        period_number(F.col("start_epoch"), HOUR),
        period_number(F.col("end_epoch"), HOUR),
    )
    open_epoch = F.greatest("start_epoch", "hour_epoch")
    close_epoch = F.least(F.col("end_epoch") + 1, F.col("hour_epoch") + HOUR)
    peak = F.max(F.struct("n_open", (-F.col("epoch")).alias("earliness")))
    return (
        sessions(views)
        .withColumn("hour", F.explode(hours))
        .withColumn("hour_epoch", F.col("hour") * HOUR)
        .select(
            "hour_epoch",
            F.stack(F.lit(2), open_epoch, F.lit(1), close_epoch, F.lit(-1)).alias(
                "epoch", "change"
            ),
        )
        .groupBy("hour_epoch", "epoch")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("n_opened"),
        )
        .withColumn(
            "n_open",
            F.sum("change").over(Window.partitionBy("hour_epoch").orderBy("epoch")),
        )
        .groupBy("hour_epoch")
        .agg(
            F.sum("n_opened").alias("n_sessions"),
            peak["n_open"].alias("peak_sessions"),
            (-peak["earliness"]).alias("peak_epoch"),
        )
    )


def compute_domain_transitions(views: DataFrame) -> DataFrame:
    """Count transitions and users per domain pair, with each pair's share of the source's outbound transitions."""
    transitions = materialize(
        domain_moves(views)
        .groupBy("from_domain", "to_domain")
        .agg(
            F.count("*").alias("n_moves"), F.count_distinct("user_id").alias("n_users")
        )
    )
    outbound_totals = transitions.groupBy("from_domain").agg(
        F.sum("n_moves").alias("n_leaving")
    )
    joined = join_skewed(transitions, outbound_totals, ["from_domain"])
    return joined.select(
        *transitions.columns, percent("n_moves", "n_leaving").alias("share_pct")
    )


def domain_rank(
    views: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each domain's PageRank, using transition counts as edge weights."""
    edges = (
        domain_moves(views)
        .groupBy("from_domain", "to_domain")
        .count()
        .toDF("node", "target", "weight")
    )
    nodes = views.where(has_domain()).select(url_domain().alias("node")).distinct()
    return page_rank(nodes, edges, iterations, damping).toDF("domain", "score")


def detect_domain_communities(views: DataFrame) -> DataFrame:
    """Return each domain's transition count, community and community size.

    A community is a group of domains with more internal transitions than expected by chance, labeled by the domain
    that sorts first. A domain with no transitions forms its own community.
    """
    edges = materialize(
        domain_moves(views)
        .groupBy("from_domain", "to_domain")
        .count()
        .toDF("a", "b", "weight")
    )
    members = materialize(
        edges.select(F.explode(F.array("a", "b")).alias("domain"), "weight")
        .union(views.where(has_domain()).select(url_domain(), F.lit(0)))
        .groupBy("domain")
        .agg(F.sum("weight").alias("n_moves"))
        .join(detect_communities(edges).toDF("domain", "root"), "domain", "left")
        .withColumn("root", F.coalesce("root", "domain"))
    )
    communities = members.groupBy("root").agg(
        F.min("domain").alias("community"), F.count("*").alias("community_size")
    )
    return join_skewed(members, communities, ["root"]).drop("root")


def impossible_travel(
    views: DataFrame, least_km: float = 500, top_speed_kmh: float = 1000
) -> DataFrame:
    """Find users whose consecutive locations are over ``least_km`` apart and imply a speed above ``top_speed_kmh``."""
    located = views.where(has_valid_coordinates(F.col("location")))
    pairs = pair_consecutive_steps(
        located.select(
            "user_id", event_epoch(), "location.latitude", "location.longitude"
        )
    )
    reachable_km = (F.col("after.epoch") - F.col("before.epoch")) * top_speed_kmh / HOUR
    return (
        pairs.withColumn("km", distance_km(F.col("before"), F.col("after")))
        .where(F.col("km") > F.greatest(reachable_km, F.lit(least_km)))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_jumps"),
            F.max("km").alias("max_km"),
            F.min("after.epoch").alias("first_jump_epoch"),
        )
    )


def compute_peak_rates(views: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Return each user's peak view count over a sliding window, the earliest peak start time and total views.

    Views are aggregated per second and partitioned by user into time buckets of ``60 * window_seconds``. Rows at the
    start of a bucket are replicated into the previous one so that windows crossing the boundary are complete.
    """
    epoch = F.col("epoch")
    time_bucket = period_number(epoch, 60 * window_seconds)
    earliest_bucket = period_number(epoch - (window_seconds - 1), 60 * window_seconds)
    sliding_window = (
        Window.partitionBy("user_id", "slice")
        .orderBy("epoch")
        .rangeBetween(0, window_seconds - 1)
    )
    peak = F.max(F.struct("span_views", (-epoch).alias("earliness")))
    return (
        views.groupBy("user_id", event_epoch())
        .agg(F.count("*").alias("n"))
        .withColumn("slice", F.explode(F.sequence(earliest_bucket, time_bucket)))
        .withColumn("span_views", F.sum("n").over(sliding_window))
        .where(F.col("slice") == time_bucket)
        .groupBy("user_id")
        .agg(
            peak["span_views"].alias("peak_views"),
            (-peak["earliness"]).alias("peak_epoch"),
            F.sum("n").alias("n_views"),
        )
    )


def burst_users(views: DataFrame, least_views: int = 20) -> DataFrame:
    """Find likely bots: users with at least ``least_views`` views within one minute."""
    return compute_peak_rates(views).where(F.col("peak_views") >= least_views)
