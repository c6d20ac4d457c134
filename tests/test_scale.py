"""Test that query plans scale: columns are pruned, skewed keys are split, and there are no cross joins."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from footfall.analytics import domains, journeys, traffic, users
from footfall.analytics import queries as analytics
from footfall.cli import QUERIES
from footfall.models import recommendations
from footfall.operators import queries as operators
from footfall.operators import sequences
from footfall.operators.joins import (
    BROADCAST_THRESHOLD_BYTES,
    with_join_hint,
    join_skewed,
)
from footfall.plans import reports
from footfall.session import temporary_settings
from footfall.sources.tables import read_table
from footfall.storage.scratch import get_shared_folder
from tests.support.plans import get_plan_text, record_shuffles, measure_shuffle_sizes

# The JVM does not JIT-compile methods above this bytecode size, which makes a stage many times slower.
HUGE_METHOD_LIMIT = 8000
SINGLE_PLAN_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__ in (operators.__name__, analytics.__name__)
    and name not in ("domain_rank", "visitor_components")
]


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_plan_has_no_cross_join_row_udf_or_global_window(spark, awkward_tables, name):
    plan = get_plan_text(QUERIES[name](spark, awkward_tables), "simple")
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Window .*\n(?:.*Sort .*\n)?.*Exchange SinglePartition", plan)


def test_report_parses_json_once_with_pruned_schema(spark, sample_tables):
    lines_df = read_table(spark, sample_tables, "record_lines")
    plan = get_plan_text(
        reports.run_report_on_lines(lines_df, "stats_device"), "simple"
    )
    assert plan.count("from_json(") == 1
    assert "mobile" in plan and "latitude" not in plan and "os_family" not in plan


def test_scans_prune_unused_fields(spark, sample_tables):
    plan = get_plan_text(analytics.browser_share_trend(spark, sample_tables))
    assert (
        "ReadSchema: struct<event_time:timestamp,user_agent:struct<browser_family:string>>"
        in plan
    )


@pytest.mark.parametrize("name", ["validate_lines", "record_decode"])
def test_generated_methods_stay_within_jit_size_limit(spark, sample_tables, name):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = get_plan_text(QUERIES[name](spark, sample_tables), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) <= HUGE_METHOD_LIMIT
    )


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    skewed_df = spark.range(0, 60_000, 1, 8).select(key.alias("key"), "id")
    counts_df = skewed_df.groupBy("key").agg(F.count("*").alias("n"))
    joined_df = (
        join_skewed(skewed_df, counts_df, ["key"])
        .groupBy("key")
        .agg(F.struct(F.max("n"), F.sum("id")))
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with temporary_settings(spark, skew_join_settings):
        assert dict(joined_df.collect())[0] == (20_000, sum(range(0, 60_000, 3)))
        assert "skew=true" in get_plan_text(joined_df)


@pytest.fixture
def hot_views(spark):
    """Yield skewed synthetic views (a third from one user, another third on one domain) with 16 shuffle partitions."""

    def generate_key(salt: int, cardinality: int, hot_remainder: int | None = None):
        key_id = F.when(F.col("id") % 3 == hot_remainder, -1).otherwise(
            F.pmod(F.hash("id", F.lit(salt)), F.lit(cardinality))
        )
        return F.sha1(key_id.cast("string"))

    views_df = spark.range(0, 60_000, 1, 4).select(
        generate_key(1, 20_000, hot_remainder=0).alias("user_id"),
        F.format_string(
            "http://%s/%s",
            generate_key(2, 20_000, hot_remainder=1),
            generate_key(3, 60_000),
        ).alias("url"),
        F.timestamp_seconds(F.col("id")).alias("event_time"),
        F.struct(
            (F.rand(1) * 90).alias("latitude"),
            F.rand(2).alias("longitude"),
            F.lit("A").alias("country"),
        ),
        F.struct(F.lit(True).alias("mobile")),
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        yield views_df.toDF("user_id", "url", "event_time", "location", "user_agent")


def max_partition_fraction(df) -> float:
    """Return the size of the largest shuffle partition as a fraction of the largest shuffle's total size."""
    shuffle_sizes = measure_shuffle_sizes(df)
    return max(map(max, shuffle_sizes)) / max(map(sum, shuffle_sizes))


def test_repartitioning_by_hot_key_causes_skew(hot_views):
    assert max_partition_fraction(hot_views.repartition("user_id")) > 0.25
    assert (
        max_partition_fraction(hot_views.repartition(F.substring_index("url", "/", 3)))
        > 0.25
    )


@pytest.mark.parametrize(
    "analysis",
    [
        sequences.sessions,
        sequences.domain_moves,
        journeys.burst_users,
        journeys.impossible_travel,
        users.user_profiles,
        users.rolling_active_users,
        domains.domain_audience,
        domains.top_pages_by_domain,
        domains.top_domains_by_country,
        traffic.daily_traffic,
    ],
)
def test_analysis_avoids_partition_skew_on_hot_keys(hot_views, analysis):
    assert max_partition_fraction(analysis(hot_views)) < 0.125


def test_recommendations_shuffle_string_ids_only_for_indexing(hot_views, monkeypatch):
    shuffle_bytes = record_shuffles(monkeypatch, recommendations)
    views_df = hot_views.where(F.unix_seconds("event_time") < 6_000)
    with temporary_settings(
        views_df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        recommendations_df = recommendations.recommend_domains(
            views_df.withColumn("user_id", F.sha2("user_id", 512)), 6_000
        )
        total_bytes = sum(shuffle_bytes) + sum(
            map(sum, measure_shuffle_sizes(recommendations_df))
        )
    assert total_bytes < 1_800 * 6_000


@pytest.mark.parametrize(
    ("limit", "join"),
    [
        (BROADCAST_THRESHOLD_BYTES, "BroadcastHashJoin .* BuildRight"),
        (0, "SortMergeJoin"),
    ],
)
def test_exploded_rows_are_never_broadcast(spark, limit, join):
    exploded_df = spark.range(1).select(
        F.explode(F.sequence("id", F.lit(100_000))).alias("id")
    )
    assert re.search(
        join,
        get_plan_text(
            join_skewed(exploded_df, with_join_hint(spark.range(50), limit), ["id"]),
            "simple",
        ),
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
