"""Incrementally maintained view counts per day and user, so day-level user reports need not scan raw records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import event_day, event_epoch
from footfall.storage.commits import DatePartitionedTable

SUMMARY_SCHEMA = "user_id string, n_views bigint, first_epoch bigint, last_epoch bigint, event_day date"


class UserSummary:
    """The summary table stored at ``root``, partitioned by event day."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = DatePartitionedTable(spark, root, SUMMARY_SCHEMA, "event_day")

    def read(self) -> DataFrame:
        """Return the view count and the first and last event time per day and user."""
        return self.table.read().select(
            "event_day", "user_id", "n_views", "first_epoch", "last_epoch"
        )

    def merge(self, views: DataFrame, batch_id: str) -> None:
        """Merge a batch of page views, rewriting only affected partitions. Late views update their event day.

        The batch ID is committed atomically with the counts, so replaying a batch is a no-op.
        """
        label = f"batch-{batch_id}"
        if self.table.commits.has(label):
            return
        increments = views.select(
            event_day(),
            "user_id",
            F.lit(1).alias("n_views"),
            event_epoch().alias("first_epoch"),
            event_epoch().alias("last_epoch"),
        )
        merged = (
            increments.unionByName(self.table.read_days_of(increments))
            .groupBy("event_day", "user_id")
            .agg(
                F.sum("n_views").alias("n_views"),
                F.min("first_epoch").alias("first_epoch"),
                F.max("last_epoch").alias("last_epoch"),
            )
        )
        self.table.replace_days(merged, label)

    def user_counts(self, start_date: date, end_date: date) -> DataFrame:
        """Count distinct users and single-view users in an inclusive date range."""
        daily_counts = self.read().where(
            F.col("event_day").between(start_date, end_date)
        )
        user_totals = daily_counts.groupBy("user_id").agg(
            F.sum("n_views").alias("n_views")
        )
        return user_totals.agg(
            F.count("*").alias("n_users"),
            F.count_if(F.col("n_views") == 1).alias("n_once"),
        )
