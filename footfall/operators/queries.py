"""Queries that run individual ingest and report steps on the tables in a data folder, for inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.starter_agents import starter_classes
from footfall.operators import agents, geo, record_json, selection, validation
from footfall.sources.tables import read_table, read_tables


def _read_valid_lines(spark: SparkSession, folder: str) -> DataFrame:
    return validation.filter_valid_lines(read_table(spark, folder, "log_lines"))


def list_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the log files that the next ingest run would process."""
    listing, ledger = read_tables(spark, folder, "bucket_objects", "ingest_ledger")
    files = selection.flag_paths(
        selection.filter_new_files(listing, selection.get_watermark(ledger)),
        ledger,
        "seen_before",
    )
    return files.select(
        "path",
        F.unix_seconds("modified_at").alias("modified_epoch"),
        "size_bytes",
        "seen_before",
    )


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current and next watermarks, with counts of new and missed files."""
    return selection.preview_watermark(
        *read_tables(spark, folder, "bucket_objects", "ingest_ledger")
    )


def file_status(spark: SparkSession, folder: str) -> DataFrame:
    """Report, as a dry run, whether each log file would be processed and, if not, why."""
    listing, lines = read_tables(spark, folder, "bucket_objects", "log_lines")
    validated = validation.validate_files(selection.filter_log_files(listing), lines)
    return validated.select(
        "path", "outcome", "n_valid", "n_rejected", "n_poison", "first_poison_line"
    )


def log_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Split each line into fields without validating it."""
    fields = validation.split_fields(read_table(spark, folder, "log_lines"))
    return fields.select("path", "line_no", "n_fields", *validation.FIELDS)


def validate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation state of each line, with the event epoch for valid lines."""
    validated = validation.judge_lines(read_table(spark, folder, "log_lines"))
    return validated.select("path", "line_no", "state", "event_epoch")


def starter_agent_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the user agents of valid lines using the built-in starter rules instead of a rule table."""
    return agents.classify_agents(
        agents.count_lines_by_agent(_read_valid_lines(spark, folder)), starter_classes
    )


def client_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per hop in the proxy chain of each valid line."""
    hops = geo.explode_addresses(_read_valid_lines(spark, folder))
    return hops.select("path", "line_no", "hop", "address", "address_number", "is_last")


def geo_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the IP range and location of each valid line."""
    located = geo.geolocate(
        geo.with_last_address(_read_valid_lines(spark, folder)),
        read_table(spark, folder, "geo_blocks"),
    )
    return located.select(
        "path",
        "line_no",
        "last_address",
        F.col("lo").alias("block_lo"),
        *geo.LOCATION_COLUMNS
    )


def ua_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each distinct user agent string."""
    return agents.classify_agents(
        agents.count_lines_by_agent(_read_valid_lines(spark, folder)),
        read_table(spark, folder, "agent_rules"),
    )


def agent_rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much traffic each user agent rule matches, and for how much it is the top-priority match."""
    counts = agents.count_lines_by_agent(_read_valid_lines(spark, folder))
    return agents.compute_rule_coverage(
        counts, read_table(spark, folder, "agent_rules")
    )


def record_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each JSON line into typed columns."""
    decoded = record_json.decode_lines(read_table(spark, folder, "record_lines"))
    base_cols = ["file_name", "line_no", "is_record", "user_id", "url", "event_epoch"]
    return decoded.select(*base_cols, *record_json.flatten_nested_fields())
