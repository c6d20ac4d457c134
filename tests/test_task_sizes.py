"""Task count scales with page view volume while partition size stays bounded. Uses synthetic page views."""

import pytest
from pyspark.sql import functions as F

from footfall.analytics import journeys
from footfall.operators import sequences
from footfall.sketches import frequencies
from tests.support.plans import measure_shuffle_sizes

ANALYSES = [
    journeys.impossible_travel,
    frequencies.gap_quantiles,
]


@pytest.mark.parametrize("analysis", ANALYSES)
def test_step_pairing_keeps_partition_size_bounded(spark, monkeypatch, analysis):
    monkeypatch.setattr(sequences, "STEPS_PER_TASK", 1_000, raising=False)

    def measure_max_partition_size(n_views):
        views_df = spark.range(0, n_views, 1, 2).select(
            F.sha1(F.floor(F.col("id") / 4).cast("string")).alias("user_id"),
            F.timestamp_seconds(F.col("id") % 4 + 86_398).alias("event_time"),
            F.struct(
                (F.rand(1) * 90).alias("latitude"), F.rand(2).alias("longitude")
            ).alias("location"),
        )
        _result_shuffle_sizes, *step_shuffle_sizes = measure_shuffle_sizes(
            analysis(views_df)
        )
        return max(map(max, step_shuffle_sizes))

    baseline_count = 1_000 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert measure_max_partition_size(
        4 * baseline_count
    ) < 2 * measure_max_partition_size(baseline_count)
