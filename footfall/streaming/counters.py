"""Running aggregates over streams. There is no watermark, so late rows are always counted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.labels import percent
from footfall.functions.paths import day_folder
from footfall.operators.facets import count_facet_values
from footfall.operators.record_json import decode_records
from footfall.operators.reports import count_report_facets
from footfall.operators.validation import judge_lines, state_counts
from footfall.streaming.jobs import StreamJob


class LineQuality(StreamJob):
    """Count raw log lines per day folder by validation state, and compute the percentage of bad lines."""

    table = "log_lines"
    output_mode = "complete"
    schema = "folder string, n_valid bigint, n_rejected bigint, n_poison bigint, bad_pct double"

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        return (
            judge_lines(stream_df)
            .groupBy(day_folder(F.col("path")).alias("folder"))
            .agg(*state_counts())
        )

    def finish(self, batch_df: DataFrame) -> DataFrame:
        n_bad = F.col("n_rejected") + F.col("n_poison")
        return batch_df.withColumn("bad_pct", percent(n_bad, n_bad + F.col("n_valid")))

    def read(self) -> DataFrame:
        return self.output.read_latest(self.schema)


class ReportCounts(StreamJob):
    """Count records, distinct users and domains, and those seen exactly once, over a stream of record lines.

    The state store holds a count per user and per domain, but each micro-batch updates only the keys it contains.
    Each updated key yields a delta, and the deltas are added to the previous totals.
    """

    table = "record_lines"
    output_mode = "update"
    schema = "n_records bigint, n_users bigint, once_users bigint, n_domains bigint, once_domains bigint"

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        timestamped_df = decode_records(stream_df, []).withColumn(
            "stamp", _batch_timestamp()
        )
        timestamp_aggs = [
            F.min("stamp").alias("least"),
            F.max("stamp").alias("greatest"),
            F.sum("stamp").alias("summed"),
        ]
        counts_df = count_facet_values(
            timestamped_df,
            [],
            {"records": F.lit("all")} | count_report_facets(),
            *timestamp_aggs,
        )
        return counts_df.select("facet", "n", _prior_row_count().alias("earlier"))

    def finish(self, batch_df: DataFrame) -> DataFrame:
        def facet_indicator(facet: str, condition: Column) -> Column:
            return ((F.col("facet") == facet) & condition).cast("long")

        deltas = {}
        for facet in count_report_facets():
            deltas[f"n_{facet}"] = facet_indicator(facet, F.col("earlier") == 0)
            deltas[f"once_{facet}"] = facet_indicator(
                facet, F.col("n") == 1
            ) - facet_indicator(facet, F.col("earlier") == 1)
        deltas_df = batch_df.withColumns(
            {"n_records": F.when(F.col("facet") == "records", F.col("n")), **deltas}
        )
        combined_df = deltas_df.select("n_records", *deltas).unionByName(self.read())
        return combined_df.agg(
            F.max("n_records").alias("n_records"),
            *[F.sum(name).alias(name) for name in deltas],
        )

    def read(self) -> DataFrame:
        """Return the current totals as a single row, all zeros before the first batch."""
        latest_df = self.output.read_latest(self.schema)
        return latest_df.agg(
            *[
                F.coalesce(F.max(name), F.lit(0)).alias(name)
                for name in latest_df.columns
            ]
        )


def _batch_timestamp() -> Column:
    """Return the batch time in epoch millis. In a stream, ``current_timestamp`` is fixed per batch, even on replay."""
    return F.unix_millis(F.current_timestamp()).cast("decimal(18, 0)")


def _prior_row_count() -> Column:
    """Return how many of a key's ``n`` rows arrived in earlier batches, capped at 2.

    Spark emits a key's updated count but not its previous one, so it is inferred from the rows' batch timestamps.
    If they are all equal, all rows are new. If their sum is one other timestamp plus ``n - 1`` times the current
    one, exactly one row arrived earlier.
    """
    batch_ts = _batch_timestamp()
    min_ts = F.col("least")
    max_ts = F.col("greatest")
    other_ts = F.when(max_ts == batch_ts, min_ts).when(min_ts == batch_ts, max_ts)
    return (
        F.when(min_ts == max_ts, 0)
        .when(F.col("summed") == other_ts + (F.col("n") - 1) * batch_ts, 1)
        .otherwise(2)
    )
