"""Event-time jobs over a stream of page views that arrives in load order. Only on-time views are aggregated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.labels import agent_labels, percent
from footfall.functions.urls import has_domain, url_domain
from footfall.operators.facets import unpivot_facets
from footfall.operators.ranking import top_n_per_group
from footfall.operators.sequences import SESSION_GAP
from footfall.session import temporary_settings
from footfall.sources.tables import SCHEMAS
from footfall.streaming.feeds import is_on_time, filter_on_time_views
from footfall.streaming.jobs import StreamJob, WindowedJob, start_query


class HourlyShares(WindowedJob):
    """Compute hourly browser, OS and device shares. Late or future-dated views go to a side output."""

    schema = "hour_epoch bigint, report string, label string, n_views bigint, share_pct double"

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        facets_df = unpivot_facets(filter_on_time_views(stream_df), agent_labels())
        return facets_df.groupBy(
            F.window("event_time", "1 hour"), "facet", "value"
        ).count()

    def from_state(self, state_df: DataFrame) -> DataFrame:
        return state_df.select("key.*", "value.count")

    def finish(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.select(
            F.unix_seconds("window.start").alias("hour_epoch"),
            F.col("facet").alias("report"),
            F.col("value").alias("label"),
            F.col("count").alias("n_views"),
            percent(
                "count", F.sum("count").over(Window.partitionBy("window", "facet"))
            ).alias("share_pct"),
        )

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        side_output_writer = (
            stream_df.where(~is_on_time())
            .writeStream.format("parquet")
            .option("path", f"{self.root}/untimely")
        )
        return [
            *super().start(stream_df, trigger_interval),
            start_query(
                side_output_writer, f"{self.root}/untimely_progress", trigger_interval
            ),
        ]

    def read_untimely(self) -> DataFrame:
        return self.spark.read.schema(SCHEMAS["page_views"]).parquet(
            f"{self.root}/untimely"
        )


class TrendingDomains(WindowedJob):
    """Rank the top five domains by views in six-hour sliding windows that start at every even UTC hour."""

    schema = "window_epoch bigint, place int, domain string, n_views bigint"
    length, slide, size = "6 hours", "2 hours", 5

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        views_df = filter_on_time_views(stream_df.where(has_domain())).select(
            "event_time", url_domain()
        )
        return views_df.groupBy(
            F.window("event_time", self.length, self.slide), "domain"
        ).count()

    def from_state(self, state_df: DataFrame) -> DataFrame:
        return state_df.select("key.*", "value.count").toDF("window", "domain", "count")

    def finish(self, batch_df: DataFrame) -> DataFrame:
        counts_df = batch_df.select(
            F.unix_seconds("window.start").alias("window_epoch"), "domain", "count"
        )
        top_domains_df = top_n_per_group(
            counts_df, ["window_epoch"], [F.desc("count"), "domain"], self.size
        )
        return top_domains_df.select(
            "window_epoch", "place", "domain", F.col("count").alias("n_views")
        )


class Sessions(WindowedJob):
    """Sessionize page views by user. Out-of-order views extend or merge open sessions, which are written once final."""

    schema = "user_id string, start_epoch bigint, end_epoch bigint, n_views bigint"

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        # Add half a second so that views exactly SESSION_GAP apart stay in the same session.
        session_window = F.session_window("event_time", f"{SESSION_GAP}.5 seconds")
        event_epoch = F.unix_seconds("event_time")
        return (
            filter_on_time_views(stream_df)
            .groupBy("user_id", session_window)
            .agg(
                F.min(event_epoch).alias("min"),
                F.max(event_epoch).alias("max"),
                F.count("*").alias("count"),
            )
        )

    def from_state(self, state_df: DataFrame) -> DataFrame:
        return state_df.select("value.*")

    def finish(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.select("user_id", "min", "max", "count").toDF(
            "user_id", "start_epoch", "end_epoch", "n_views"
        )

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the job with sessions also merged before the shuffle, to reduce skew from hot user keys."""
        local_merge_conf = {
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
        }
        with temporary_settings(self.spark, local_merge_conf):
            return super().start(stream_df, trigger_interval)


class DistinctViews(StreamJob):
    """Deduplicate views by user, URL and event time, writing each in the batch where it first arrives.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily duplicated view
    does not overload one task. A view is new if its first and last occurrences are both in the current batch.
    """

    output_mode = "update"
    schema = "user_id string, url string, event_epoch bigint, source_path string"

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        is_new = F.min("batch_time") == F.max("batch_time")
        return (
            filter_on_time_views(stream_df)
            .withColumn("batch_time", F.current_timestamp())
            .groupBy("user_id", "url", "event_time")
            .agg(F.min("source_path").alias("source_path"), is_new.alias("is_new"))
        )

    def finish(self, batch_df: DataFrame) -> DataFrame:
        event_epoch = F.unix_seconds("event_time").alias("event_epoch")
        return batch_df.where("is_new").select(
            "user_id", "url", event_epoch, "source_path"
        )

    def read(self) -> DataFrame:
        return self.output.read_all(self.schema)
