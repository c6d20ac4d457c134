"""Streaming sources over folders of incoming Parquet files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import ALLOWED_DELAY
from footfall.sources.tables import SCHEMAS


def read_feed(
    spark: SparkSession,
    folder: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files under ``folder`` using the schema of ``table``, oldest upload first."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def is_on_time() -> Column:
    """Return whether a page view was loaded at or after its event time and within the allowed delay."""
    return (F.unix_seconds("loaded_at") - F.unix_seconds("event_time")).between(
        0, ALLOWED_DELAY
    )


def filter_on_time_views(views_df: DataFrame) -> DataFrame:
    """Keep on-time page views and apply a watermark. The stream must arrive in load order.

    Views with clock skew are dropped first so that they cannot advance the watermark. The watermark lags by just
    over the allowed delay, so it never drops an on-time view and results do not depend on batch boundaries.
    """
    return views_df.where(is_on_time()).withWatermark(
        "event_time", f"{ALLOWED_DELAY + 1} seconds"
    )
