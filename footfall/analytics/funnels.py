"""Funnel analysis: conversion and drop-off across each domain's top pages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.labels import percent
from footfall.functions.times import event_epoch, period_number
from footfall.functions.urls import has_domain, url_domain
from footfall.operators.joins import join_skewed
from footfall.operators.ranking import top_n_per_group
from footfall.operators.sequences import SESSION_GAP
from footfall.storage.scratch import materialize


def compute_page_funnels(
    views: DataFrame, n_steps: int = 3, seconds: int = SESSION_GAP
) -> DataFrame:
    """Return the ``url``, user count and conversion rate from the first step for each domain and funnel step.

    The steps are the domain's ``n_steps`` most viewed URLs; domains with fewer URLs are excluded. A user reaches a step
    by viewing every step up to it in order, with strictly increasing timestamps, within ``seconds`` of the first.
    """
    pages = views.where(has_domain()).groupBy("url").count().select(url_domain(), "*")
    steps = materialize(
        top_n_per_group(pages, ["domain"], [F.desc("count"), "url"], n_steps)
        .withColumn("n_steps", F.count("*").over(Window.partitionBy("domain")))
        .where(F.col("n_steps") == n_steps)
        .select("domain", F.col("place").alias("step_no"), "url")
    )
    visits = join_skewed(
        views.select("user_id", "url", event_epoch()), steps, ["url"]
    ).drop("url")
    users = (
        _match_funnel_steps(visits, n_steps, seconds)
        .groupBy("domain", "step_no")
        .agg(F.count_distinct("user_id"))
    )
    funnels = steps.join(
        users.toDF("domain", "step_no", "n_users"), ["domain", "step_no"], "left"
    ).fillna(0)
    return funnels.withColumn(
        "conversion_pct",
        percent("n_users", F.max("n_users").over(Window.partitionBy("domain"))),
    )


def _match_funnel_steps(visits: DataFrame, n_steps: int, seconds: int) -> DataFrame:
    """Return the visits that complete the funnel up to their step within ``seconds``.

    Each step inherits the latest funnel start time from earlier visits to the previous step. A match spans at most two
    adjacent time buckets, so each window sorts only two buckets of visits, even for the most active user.
    """
    time_bucket = period_number(F.col("epoch"), seconds)
    matches = (
        visits.withColumn("slice", F.explode(F.array(time_bucket, time_bucket + 1)))
        .repartition("domain", "user_id", "slice")
        .withColumn("began", F.when(F.col("step_no") == 1, F.col("epoch")))
    )
    bucket_window = Window.partitionBy("domain", "user_id", "slice").orderBy("epoch")
    preceding_window = bucket_window.rangeBetween(Window.unboundedPreceding, -1)
    for step in range(2, n_steps + 1):
        latest_start = F.max(F.when(F.col("step_no") == step - 1, F.col("began"))).over(
            preceding_window
        )
        matches = matches.withColumn(
            "began",
            F.when(F.col("step_no") == step, latest_start).otherwise(F.col("began")),
        )
    return matches.where(F.col("epoch") - F.col("began") <= seconds)
