"""Approximate distinct and singleton counts of users and domains, computed from stored page views."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.sampling import in_sample
from footfall.functions.times import event_day
from footfall.functions.urls import has_domain, url_domain
from footfall.operators import facets
from footfall.operators.joins import repartition_by_keys
from footfall.operators.reports import count_report_facets

# 2**14 HyperLogLog buckets: at most 16 kB per sketch, for a standard error of 0.8%.
HLL_LG_K = 14
KEY_SAMPLE_SIZE = 40_000


def _hll_sketch(value: Column) -> Column:
    """Build a mergeable sketch of non-null values. Values are hashed first because it ignores empty strings."""
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), HLL_LG_K)


def estimate_domain_users(views: DataFrame) -> DataFrame:
    """Count views and estimate distinct users per domain. Only sketches are shuffled, never user IDs."""
    est_users = F.hll_sketch_estimate(_hll_sketch(F.col("user_id")))
    per_domain = views.where(has_domain()).groupBy(url_domain())
    return per_domain.agg(F.count("*").alias("n_views"), est_users.alias("est_users"))


def build_daily_sketches(views: DataFrame) -> DataFrame:
    """Return one bounded-size row per day with the view count and the ``users`` and ``domains`` sketches."""
    sketches = [
        _hll_sketch(value).alias(name) for name, value in count_report_facets().items()
    ]
    return views.groupBy(event_day()).agg(F.count("*").alias("n_views"), *sketches)


def estimate_range_totals(sketches: DataFrame) -> DataFrame:
    """Count views and estimate users and domains for every date range, using only :func:`build_daily_sketches` output.

    Ranges with the same start date share a cumulative union, so each range costs a single sketch merge.
    """
    days = sketches.agg(F.collect_list("event_day")).scalar()
    running_window = (
        Window.partitionBy("first_day")
        .orderBy("event_day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        repartition_by_keys(sketches, "event_day")
        .withColumn("days", days)
        .withColumn("first_day", F.explode("days"))
        .where(F.col("first_day") <= F.col("event_day"))
        .select(
            "first_day",
            F.col("event_day").alias("last_day"),
            F.sum("n_views").over(running_window).alias("n_views"),
            F.hll_sketch_estimate(F.hll_union_agg("users").over(running_window)).alias(
                "est_users"
            ),
            F.hll_sketch_estimate(
                F.hll_union_agg("domains").over(running_window)
            ).alias("est_domains"),
        )
    )


def estimate_singletons(
    views: DataFrame, sample_size: int = KEY_SAMPLE_SIZE
) -> DataFrame:
    """Estimate distinct and singleton (single-view) users and domains without counting rows for every key.

    A sketch estimates the key cardinality. About ``sample_size`` keys are then sampled by hash, so either all or
    none of a key's rows are included, and the sample's singleton fraction is extrapolated.
    """
    keys = count_report_facets()
    totals = views.agg(
        *[
            F.hll_sketch_estimate(_hll_sketch(value)).alias(name)
            for name, value in keys.items()
        ]
    ).first()
    rates = {name: sample_size / max(totals[name], 1) for name in keys}
    sampled_keys = {
        name: F.when(in_sample(rates[name], value), value)
        for name, value in keys.items()
    }

    def build_estimate(name: str) -> Column:
        total = F.lit(totals[name]).cast("long")
        fraction = F.coalesce(
            F.try_divide(facets.singleton_count(name), facets.distinct_count(name)),
            F.lit(0),
        )
        est_singletons = F.rint(total * fraction).cast("long")
        return F.struct(
            F.lit(name).alias("subject"),
            total.alias("est_total"),
            est_singletons.alias("est_once"),
        )

    estimates = facets.count_facet_values(views, [], sampled_keys).agg(
        F.array(*map(build_estimate, keys)).alias("both")
    )
    return estimates.select(F.inline("both"))
