"""Run this package's jobs on the tables in a data folder. Output is written to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.geo import merge_blocks
from footfall.operators.reports import build_all_reports
from footfall.operators.selection import get_watermark, filter_new_files
from footfall.plans import bucket, exchange, reports, store
from footfall.plans.requests import answer_requests
from footfall.sources.tables import read_table, read_tables
from footfall.storage.commits import save_table
from footfall.storage.scratch import new_scratch_folder

# Default bounds for the range queries, in epoch seconds.
START, END = 1_499_320_800, 1_499_644_799


def files_to_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Write the upload manifest for the next run."""
    manifest = bucket.build_upload_manifest(
        *read_tables(spark, folder, "bucket_objects", "log_lines", "ingest_ledger")
    )
    return save_table(manifest, new_scratch_folder(spark, "manifest"))


def file_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find log files that would overwrite each other in a flat folder."""
    return bucket.find_name_collisions(
        *read_tables(spark, folder, "bucket_objects", "log_lines")
    )


def reports_open_range(spark: SparkSession, folder: str) -> DataFrame:
    """Run all seven reports over every record."""
    return reports.run_open_range_reports(read_table(spark, folder, "record_lines"))


def report_request_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Process the pending report requests and write the answers."""
    answers = answer_requests(
        *read_tables(spark, folder, "report_requests", "record_lines")
    )
    return save_table(answers, new_scratch_folder(spark, "answers"))


def prune_by_name(
    spark: SparkSession, folder: str, start: int = START, end: int = END
) -> DataFrame:
    """Report which files a range selects by name and how many records are lost to pruning."""
    return reports.compute_pruning_losses(
        read_table(spark, folder, "record_lines"), start, end
    )


def store_range_reports(
    spark: SparkSession, folder: str, start: int = START, end: int = END
) -> DataFrame:
    """Run all seven reports for a range directly on the typed store."""
    return reports.run_reports_on_views(
        read_table(spark, folder, "page_views"), start, end
    )


def compacted_range_reports(
    spark: SparkSession, folder: str, start: int = START, end: int = END
) -> DataFrame:
    """Compact the record lines by day and run all seven reports for a range, including late-arriving records."""
    table = exchange.CompactedRecordTable(spark, new_scratch_folder(spark, "compact"))
    table.rebuild(read_table(spark, folder, "record_lines"))
    return build_all_reports(table.read_range(start, end))


def record_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the page views as gzip JSON lines and read them back."""
    target = new_scratch_folder(spark, "export")
    exchange.export_json(read_table(spark, folder, "page_views"), target)
    return exchange.read_export(spark, target)


def record_folder_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the record lines into a table partitioned by event day, and summarize each day."""
    table = exchange.CompactedRecordTable(spark, new_scratch_folder(spark, "compact"))
    table.rebuild(read_table(spark, folder, "record_lines"))
    return exchange.summarize_by_day(table.read())


def geo_block_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and merge the IP address ranges, and write them as the lookup table."""
    return save_table(
        merge_blocks(read_table(spark, folder, "geo_blocks")),
        new_scratch_folder(spark, "geo"),
    )


def store_replace_files(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the new valid files into a page view store, and summarize each source file."""
    record_store = store.RecordStore.create(
        read_table(spark, folder, "page_views"), new_scratch_folder(spark, "store")
    )
    files = filter_new_files(
        read_table(spark, folder, "bucket_objects"),
        get_watermark(read_table(spark, folder, "ingest_ledger")),
    )
    new_records = store.build_store_records(
        files, *read_tables(spark, folder, "log_lines", "geo_blocks", "agent_rules")
    )
    actions = record_store.replace_files(new_records)
    return store.summarize_by_source(record_store.read(), actions)


def store_reclassify_agents(spark: SparkSession, folder: str) -> DataFrame:
    """Reclassify user agents with the current rules, write the page views to a store, and summarize the changes."""
    views, rules = read_tables(spark, folder, "page_views", "agent_rules")
    store.RecordStore.create(
        store.reclassify_views(views, rules), new_scratch_folder(spark, "store")
    )
    return store.summarize_class_changes(views, rules)
