"""Traffic metrics by time, location and user agent. All functions take stored page views.

Window functions run over rows already aggregated by day, week or browser family, never over raw page views.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.labels import agent_labels, or_not_available, percent
from footfall.functions.sphere import has_valid_coordinates
from footfall.functions.times import (
    HOUR,
    event_day,
    event_epoch,
    period_number,
    week_start,
)
from footfall.functions.urls import has_domain, url_domain
from footfall.operators import facets
from footfall.operators.reports import count_report_facets

ALL = "All"


def daily_traffic(views: DataFrame) -> DataFrame:
    """Return daily view counts, with distinct and single-view counts of users and domains."""
    counts = facets.count_facet_values(
        views.select(event_day(), "user_id", "url"),
        ["event_day"],
        count_report_facets(),
    )
    return counts.groupBy("event_day").agg(
        facets.total("users").alias("n_views"),
        facets.distinct_count("users").alias("n_users"),
        facets.singleton_count("users").alias("once_users"),
        facets.distinct_count("domains").alias("n_domains"),
        facets.singleton_count("domains").alias("once_domains"),
    )


def compute_hourly_device_traffic(views: DataFrame) -> DataFrame:
    """Return views, users and device shares for all 24 hours of each day with traffic; empty hours get null shares."""
    hour_of_day = F.pmod(period_number(event_epoch(), HOUR), F.lit(24)).cast("int")
    metrics = F.struct(
        F.count("*").alias("n_views"),
        F.count_distinct("user_id").alias("n_users"),
        percent(F.count_if("mobile"), F.count("*")).alias("mobile"),
        percent(F.count_if(~F.col("mobile")), F.count("*")).alias("not_mobile"),
    )
    return (
        views.select(
            event_day(),
            hour_of_day.alias("hour_of_day"),
            "user_id",
            "user_agent.mobile",
        )
        .groupBy("event_day", "hour_of_day")
        .agg(metrics.alias("figures"))
        .groupBy("event_day")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("hour_of_day", "figures"))
            ).alias("hours")
        )
        .withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn("figures", F.try_element_at("hours", "hour_of_day"))
        .select("event_day", "hour_of_day", "figures.*")
        .fillna(0, ["n_views", "n_users"])
    )


def _subtotal_aggregates(views: DataFrame) -> list[Column]:
    """Return the view, user and share aggregates for rows with a per-user view count ``n``."""
    n_views = F.sum("n")
    return [
        n_views.alias("n_views"),
        F.count_distinct("user_id").alias("n_users"),
        percent(n_views, views.agg(F.count("*")).scalar()).alias("share_pct"),
    ]


def build_location_rollup(views: DataFrame) -> DataFrame:
    """Roll up views, users and traffic share by city, by country and overall."""
    location_cols = [
        or_not_available(f"location.{name}").alias(name) for name in ("country", "city")
    ]
    grain = (
        F.when(F.grouping("country") == 1, "all")
        .when(F.grouping("city") == 1, "country")
        .otherwise("city")
    )
    return (
        views.groupBy(*location_cols, "user_id")
        .agg(F.count("*").alias("n"))
        .rollup("country", "city")
        .agg(grain.alias("grain"), *_subtotal_aggregates(views))
        .select("grain", "country", "city", "n_views", "n_users", "share_pct")
        .fillna(ALL)
    )


def build_agent_cube(views: DataFrame) -> DataFrame:
    """Aggregate views, users and traffic share by browser, operating system and device, with all subtotals.

    ``rolled_up`` is the grouping ID, a bitmask of the rolled-up dimensions: browser (4), OS (2) and device (1).
    """
    dimensions = ["browser_family", "os_family", "device"]
    labels = [
        label.alias(name) for name, label in zip(dimensions, agent_labels().values())
    ]
    return (
        views.groupBy(*labels, "user_id")
        .agg(F.count("*").alias("n"))
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"), *_subtotal_aggregates(views)
        )
        .select("rolled_up", *dimensions, "n_views", "n_users", "share_pct")
        .fillna(ALL)
    )


def build_location_grid(views: DataFrame) -> DataFrame:
    """Return views, users and the top city for each one-degree grid cell, keyed by its south-west corner."""
    cells = views.where(has_valid_coordinates(F.col("location"))).select(
        F.floor("location.latitude").cast("int").alias("cell_lat"),
        F.floor("location.longitude").cast("int").alias("cell_lon"),
        "user_id",
        "location.city",
    )
    keys = ["cell_lat", "cell_lon"]
    counts = facets.count_facet_values(
        cells, keys, {"users": F.col("user_id"), "cities": F.col("city")}
    )
    return counts.groupBy(*keys).agg(
        facets.total("users").alias("n_views"),
        facets.distinct_count("users").alias("n_users"),
        facets.top_value("cities").alias("top_city"),
    )


def compute_browser_share_trend(views: DataFrame) -> DataFrame:
    """Return each browser family's weekly share alongside its share in the previous week.

    The previous share is 0 if the family had no views that week, and null if that week had no traffic at all.
    """
    weekly_counts = views.groupBy(
        week_start(event_day()).alias("week"),
        agent_labels()["browser"].alias("browser_family"),
    ).agg(F.count("*").alias("n"))
    # Emit each count twice: for its own week, and as the previous count for the following week.
    week_window = Window.partitionBy("week_start")
    return (
        weekly_counts.withColumn("shift", F.explode(F.lit([0, 7])))
        .groupBy(F.date_add("week", "shift").alias("week_start"), "browser_family")
        .agg(
            F.sum(F.when(F.col("shift") == 0, F.col("n")).otherwise(0)).alias(
                "n_views"
            ),
            F.sum(F.when(F.col("shift") == 7, F.col("n")).otherwise(0)).alias(
                "n_previous"
            ),
        )
        .withColumn("share_pct", percent("n_views", F.sum("n_views").over(week_window)))
        .withColumn(
            "previous_pct", percent("n_previous", F.sum("n_previous").over(week_window))
        )
        .where(F.col("n_views") > 0)
        .drop("n_previous")
    )


def detect_domain_traffic_spikes(
    views: DataFrame, days: int = 7, factor: int = 5, min_views: int = 10
) -> DataFrame:
    """Find days when a domain's views exceed ``factor`` times its daily mean over the preceding ``days`` days.

    A day is evaluated only if the store has traffic on every lookback day, so outages do not cause false positives.
    """
    eligible_days = (
        views.select(event_day())
        .distinct()
        .select(
            "event_day", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("ahead")
        )
        .groupBy(F.date_add("event_day", "ahead").alias("event_day"))
        .count()
        .where(F.col("count") == days)
    )
    lookback_window = (
        Window.partitionBy("domain")
        .orderBy(F.unix_date("event_day"))
        .rangeBetween(-days, -1)
    )
    spikes = (
        views.where(has_domain())
        .groupBy(url_domain(), event_day())
        .agg(
            F.count("*").alias("n_views"), F.count_distinct("user_id").alias("n_users")
        )
        .withColumn(
            "prior_views", F.coalesce(F.sum("n_views").over(lookback_window), F.lit(0))
        )
        .where(
            (F.col("n_views") >= min_views)
            & (days * F.col("n_views") > factor * F.col("prior_views"))
        )
    )
    eligible_spikes = spikes.join(eligible_days, "event_day", "left_semi")
    return eligible_spikes.select(
        "domain", "event_day", "n_views", "prior_views", "n_users"
    )
