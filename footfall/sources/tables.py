"""Readers for the Parquet tables in a data folder, each stored as ``<folder>/<name>.parquet``.

Timestamps are stored as timezone-naive UTC. Declaring them as ``timestamp`` reads them as UTC instants, regardless
of the session time zone. Page views may also be read from a record store at ``<folder>/page_views``.
"""

from pyspark.sql import DataFrame, SparkSession

from footfall.storage import folders
from footfall.storage.commits import DatePartitionedTable

LOCATION_TYPE = (
    "struct<latitude: double, longitude: double, city: string, country: string>"
)
USER_AGENT_TYPE = (
    "struct<mobile: boolean, string: string, os_family: string, browser_family: string>"
)

SCHEMAS = {
    "log_lines": "path string, line_no bigint, line string",
    "bucket_objects": "path string, modified_at timestamp, size_bytes bigint",
    "ingest_ledger": "run_id bigint, path string, status string, final_date double",
    "record_lines": "file_name string, line_no bigint, line string",
    "page_views": (
        f"user_id string, url string, event_time timestamp, location {LOCATION_TYPE}, user_agent {USER_AGENT_TYPE}, "
        "source_path string, loaded_at timestamp"
    ),
    "geo_blocks": "lo bigint, hi bigint, latitude double, longitude double, city string, country string",
    "agent_rules": "kind string, priority int, pattern string, family string",
    "report_requests": "request_id bigint, route string, start_date string, end_date string",
}
LINE_TABLES = ("log_lines", "record_lines")


def get_store_table(spark: SparkSession, root: str) -> DatePartitionedTable:
    """Return a record store's underlying table: page views partitioned by their source file's date folder."""
    return DatePartitionedTable(
        spark, root, f"{SCHEMAS['page_views']}, source_day date", "source_day"
    )


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table without repartitioning it."""
    if name == "page_views" and folders.exists(spark, f"{folder}/{name}"):
        return get_store_table(spark, f"{folder}/{name}").read().drop("source_day")
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, repartitioning it for parallelism if needed.

    Parsing a line costs far more than shuffling it, so a line table that would leave at least half the cores idle is
    first repartitioned across all cores. Large tables are never shuffled.
    """
    df = scan_table(spark, folder, name)
    parallelism = spark.sparkContext.defaultParallelism
    if name in LINE_TABLES and 2 * df.rdd.getNumPartitions() <= parallelism:
        return df.repartition(parallelism, *df.columns[:2])
    return df


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read each of the named tables with :func:`read_table`."""
    return [read_table(spark, folder, name) for name in names]
