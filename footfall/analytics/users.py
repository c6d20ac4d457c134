"""User profiles, activity and retention. All functions take stored page views.

Per-user windows run over distinct days or weeks, so partition size is bounded by the date range.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.labels import percent
from footfall.functions.times import (
    DAY,
    event_day,
    event_epoch,
    period_number,
    week_start,
)
from footfall.functions.urls import url_domain
from footfall.operators import facets

ACTIVE_WINDOW_DAYS = (1, 7, 28)


def user_profiles(views: DataFrame) -> DataFrame:
    """Return one row per user with activity metrics, most viewed domain and last known country."""
    events = views.select(
        "user_id", "url", event_epoch(), "location.country", "user_agent.mobile"
    )
    counts = facets.count_facet_values(
        events,
        ["user_id"],
        {
            "days": period_number(F.col("epoch"), DAY),
            "domains": url_domain(),
            "countries": F.col("country"),
        },
        F.count_if("mobile").alias("n_mobile"),
        F.min("epoch").alias("first"),
        F.max("epoch").alias("last"),
    )
    return counts.groupBy("user_id").agg(
        facets.total("days").alias("n_views"),
        facets.total("days", "n_mobile").alias("mobile_views"),
        facets.distinct_count("days").alias("active_days"),
        facets.distinct_count("domains").alias("n_domains"),
        F.min("first").alias("first_epoch"),
        F.max("last").alias("last_epoch"),
        facets.top_value("domains").alias("top_domain"),
        facets.top_value("countries", "last").alias("last_country"),
    )


def rolling_active_users(views: DataFrame) -> DataFrame:
    """Count rolling 1-, 7- and 28-day active users and new users for each day with traffic.

    A visit counts its user as active until the window ends or the user visits again. Visits are aggregated
    by active duration before being exploded into days, which avoids a 28x fan-out per user.
    """
    user_window = Window.partitionBy("user_id").orderBy("event_day")
    duration = F.least(
        F.datediff(F.lead("event_day").over(user_window), "event_day"),
        F.lit(max(ACTIVE_WINDOW_DAYS)),
    )
    visit_counts = (
        views.select("user_id", event_day())
        .distinct()
        .select(
            "event_day",
            duration.alias("lasts"),
            F.lag("event_day").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("event_day", "lasts")
        .agg(F.count("*").alias("n"), F.count_if("is_first").alias("n_first"))
    )
    age = F.col("age")
    return (
        visit_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1))
        )
        .groupBy(F.date_add("event_day", age).alias("event_day"))
        .agg(
            *[
                F.sum(F.when(age < days, F.col("n"))).alias(f"users_{days}d")
                for days in ACTIVE_WINDOW_DAYS
            ],
            F.sum(F.when(age == 0, F.col("n_first"))).alias("new_users"),
        )
        .where(F.col("users_1d").isNotNull())
    )


def compute_cohort_retention(views: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week, including week 0."""
    return (
        views.select("user_id", week_start(event_day()).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(F.count("*").alias("n_users"))
        .withColumn(
            "cohort_size", F.max("n_users").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retained_pct", percent("n_users", "cohort_size"))
    )
