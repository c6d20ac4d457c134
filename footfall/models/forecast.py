"""Forecast hourly traffic per country as the product of daily level, weekday factor and hour-of-day share."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.labels import or_not_available
from footfall.functions.times import HOUR, event_epoch, period_number
from footfall.storage.scratch import materialize

HALF_LIFE_DAYS = 21
# Prior strength, in views, for shrinking each country's hourly profile towards the global profile.
PRIOR_VIEWS = 100
# Prior strength, in days, for shrinking each weekday factor towards 1.
PRIOR_DAYS = 2
# Weights for smoothing each hour's views across a centred window of hours.
SMOOTHING_KERNEL = (1 / 9, 2 / 9, 3 / 9, 2 / 9, 1 / 9)


def traffic_forecast(views: DataFrame, cutoff: int) -> DataFrame:
    """Forecast hourly views in the week starting at the epoch ``cutoff`` for each country seen before it.

    Hours and days are relative to the cutoff. Weights decay with age, so rows from reset clocks have little effect.
    ``actual_views`` holds the observed traffic and is not used for the forecast.
    """
    hourly = materialize(
        views.groupBy(
            or_not_available("location.country").alias("country"),
            period_number(event_epoch() - cutoff, HOUR).alias("hour"),
        ).agg(F.count("*").alias("actual_views"))
    )
    hour = F.col("hour")
    history = hourly.where(hour < 0).withColumn("day", period_number(hour, 24))
    last_day = history.agg(F.max("day")).first()[0] or 0
    history = history.withColumn(
        "weight", F.pow(0.5, (last_day - F.col("day")) / HALF_LIFE_DAYS)
    )

    weekday_factor = F.get(F.lit(_compute_weekday_factors(history)), F.col("weekday"))
    forecast = (
        _compute_hourly_profiles(history)
        .withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .select(
            "country",
            (F.col("weekday") * 24 + F.col("hour_of_day")).cast("long").alias("hour"),
            (F.col("weighted_views") * weekday_factor).alias("forecast_views"),
        )
    )
    return forecast.join(hourly, ["country", "hour"], "left").select(
        "country",
        (cutoff + hour * HOUR).alias("hour_epoch"),
        F.coalesce("actual_views", F.lit(0)).alias("actual_views"),
        "forecast_views",
    )


def _weighted_views() -> Column:
    return F.col("actual_views") * F.col("weight")


def _compute_weekday_factors(history: DataFrame) -> list[float]:
    """Return one factor per weekday that scales the weighted total of historical views to a single day."""
    weekday_totals = (
        history.groupBy("day")
        .agg(F.max("weight").alias("weight"), F.sum(_weighted_views()).alias("views"))
        .groupBy(F.pmod("day", F.lit(7)).alias("weekday"))
        .agg(F.sum("weight").alias("days"), F.sum("views").alias("views"))
        .orderBy("weekday")
        .collect()
    )
    total_days = sum(row.days for row in weekday_totals)
    total_views = sum(row.views for row in weekday_totals)
    factors = {
        row.weekday: (row.views * total_days / total_views + PRIOR_DAYS)
        / (row.days + PRIOR_DAYS)
        for row in weekday_totals
    }
    return [factors.get(weekday, 1.0) / (total_days or 1) for weekday in range(7)]


def _compute_hourly_profiles(history: DataFrame) -> DataFrame:
    """Compute ``weighted_views`` per country and hour of day, smoothed and shrunk towards the global profile."""
    hour_of_day = F.pmod(
        F.col("hour") + F.col("offset") - len(SMOOTHING_KERNEL) // 2, F.lit(24)
    ).cast("int")
    smoothed = history.select(
        "*", F.posexplode(F.lit(list(SMOOTHING_KERNEL))).alias("offset", "part")
    ).select(
        "country",
        hour_of_day.alias("hour_of_day"),
        (_weighted_views() * F.col("part")).alias("views"),
    )
    global_views = dict(
        smoothed.groupBy("hour_of_day")
        .agg(F.sum("views"))
        .orderBy("hour_of_day")
        .collect()
    )
    global_shares = [
        global_views.get(hour, 0.0) / (sum(global_views.values()) or 1)
        for hour in range(24)
    ]

    countries = history.select("country").distinct()
    prior = countries.select(
        "country", F.posexplode(F.lit(global_shares)).alias("hour_of_day", "share")
    )
    country_total = F.sum("views").over(Window.partitionBy("country"))
    posterior_share = (F.col("views") + PRIOR_VIEWS * F.col("share")) / (
        country_total + PRIOR_VIEWS
    )
    return (
        smoothed.unionByName(prior, allowMissingColumns=True)
        .groupBy("country", "hour_of_day")
        .agg(
            F.coalesce(F.sum("views"), F.lit(0.0)).alias("views"),
            F.max("share").alias("share"),
        )
        .select(
            "country",
            "hour_of_day",
            (country_total * posterior_share).alias("weighted_views"),
        )
    )
