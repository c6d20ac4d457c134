"""Convert records between JSON lines (the exchange format) and typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import (
    MAX_EPOCH,
    date_partition_columns,
    event_day,
    event_epoch,
    utc_date,
)
from footfall.operators.record_json import (
    NESTED_FIELD_TYPES,
    decode_lines,
    encode_record,
    json_number,
)
from footfall.plans.reports import validate_range
from footfall.sources.tables import LOCATION_TYPE, USER_AGENT_TYPE
from footfall.sources.text_files import read_tree
from footfall.storage.commits import CommitLog

DATE_PARTITION_COLUMNS = ("year", "month", "day")
COMPACT_SCHEMA = (
    f"file_name string, user_id string, url string, event_epoch double, location {LOCATION_TYPE}, "
    f"user_agent {USER_AGENT_TYPE}, year int, month int, day int"
)


def export_json(views: DataFrame, target: str) -> None:
    """Write page views as gzip JSON lines, partitioned by event year, month and day. ``target`` must not exist."""
    rebalanced = views.withColumns(date_partition_columns(event_day())).hint(
        "rebalance", *DATE_PARTITION_COLUMNS
    )
    lines = rebalanced.select(
        *DATE_PARTITION_COLUMNS, encode_record(event_epoch()).alias("line")
    )
    lines.write.partitionBy(*DATE_PARTITION_COLUMNS).text(target, compression="gzip")


def read_export(spark: SparkSession, export_path: str) -> DataFrame:
    """Each exported ``line`` with its members as a recipient sees them, ``Not available`` included."""
    schema = (
        "url string, user_id string, timestamp double, "
        "location struct<latitude: variant, longitude: variant, city: string, country: string>, "
        "user_agent struct<mobile: variant, string: string, os_family: string, browser_family: string>"
    )
    parsed = read_tree(spark, export_path).select(
        "line", F.inline(F.array(F.from_json("line", schema)))
    )
    return parsed.select(
        "line",
        "user_id",
        "url",
        F.col("timestamp").cast("long").alias("event_epoch"),
        json_number(F.col("location.latitude")).alias("latitude"),
        json_number(F.col("location.longitude")).alias("longitude"),
        "location.city",
        "location.country",
        F.to_json("user_agent.mobile").alias("mobile_json"),
        F.col("user_agent.string").alias("agent"),
        "user_agent.os_family",
        "user_agent.browser_family",
    )


class CompactedRecordTable:
    """A typed table of the records in a folder of JSON files, partitioned by event day.

    Range reports can prune day partitions without losing late-arriving records, unlike pruning by file name.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.commits = CommitLog(spark, root)

    def rebuild(self, lines: DataFrame) -> None:
        """Overwrite the table with the records parsed from ``file_name`` and ``line`` rows, and quarantine the rest.

        Records with a timestamp outside 1970 to 9999 are also quarantined. Both outputs are written in a single pass.
        """
        has_valid_epoch = F.col("event_epoch").between(0, MAX_EPOCH)
        day = utc_date(F.when(has_valid_epoch, F.col("event_epoch")))
        rows = decode_lines(lines).select(
            F.when(has_valid_epoch, "records").otherwise("quarantine").alias("kind"),
            *[value.alias(name) for name, value in date_partition_columns(day).items()],
            "file_name",
            "user_id",
            "url",
            "event_epoch",
            *NESTED_FIELD_TYPES,
            F.when(day.isNull(), F.col("line")).alias("line"),
        )
        with self.commits.open() as folder:
            rows.hint("rebalance", "kind", *DATE_PARTITION_COLUMNS).write.partitionBy(
                "kind", *DATE_PARTITION_COLUMNS
            ).parquet(folder)

    def read(self) -> DataFrame:
        """Read all records with their ``event_day``."""
        records = self.commits.read_latest(COMPACT_SCHEMA, "kind=records")
        return records.withColumn(
            "event_day", F.make_date(*DATE_PARTITION_COLUMNS)
        ).drop(*DATE_PARTITION_COLUMNS)

    def read_range(self, start: int, end: int) -> DataFrame:
        """Read the records from ``start`` to ``end`` inclusive, scanning only the matching day partitions."""
        validate_range(start, end)
        first_day, last_day = (
            utc_date(F.lit(min(max(bound, 0), MAX_EPOCH))) for bound in (start, end)
        )
        records = self.read().where(F.col("event_day").between(first_day, last_day))
        return records.where(F.col("event_epoch").between(start, end))

    def read_quarantine(self) -> DataFrame:
        """Read the lines that the last rebuild could not assign to a day partition."""
        return self.commits.read_latest(
            "file_name string, line string", "kind=quarantine"
        ).select("file_name", "line")


def summarize_by_day(records: DataFrame) -> DataFrame:
    """Count the records, source files, users and geolocated records of a compacted table per event day."""
    return records.groupBy("event_day").agg(
        F.count("*").alias("n_records"),
        F.count_distinct("file_name").alias("n_source_files"),
        F.count_distinct("user_id").alias("n_users"),
        F.count("location.latitude").alias("n_located"),
    )
