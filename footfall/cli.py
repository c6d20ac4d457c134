"""Command-line interface. Locations can be local paths or any URI that Spark can read, such as ``s3a://...``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from hashlib import sha256
from inspect import getmembers, isfunction
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.analytics import queries as analytics_queries
from footfall.functions.starter_agents import starter_classes
from footfall.models import queries as model_queries
from footfall.operators import queries as operator_queries
from footfall.operators.agents import AgentRules
from footfall.operators.geo import networks_to_blocks, merge_blocks
from footfall.operators.reports import REPORTS, build_all_reports
from footfall.plans import erasure, reports
from footfall.plans import queries as plan_queries
from footfall.plans.exchange import CompactedRecordTable, summarize_by_day, export_json
from footfall.plans.ingest import Ingest
from footfall.plans.ledger import Ledger, read_document, run_history, write_document
from footfall.plans.requests import answer_requests
from footfall.plans.store import RecordStore
from footfall.plans.user_summary import UserSummary
from footfall.session import build_session
from footfall.sketches import queries as sketch_queries
from footfall.sources.tables import SCHEMAS
from footfall.sources.text_files import list_objects, read_tree
from footfall.storage import folders
from footfall.streaming.counters import LineQuality, ReportCounts
from footfall.streaming.feeds import read_feed
from footfall.streaming.ingest import watch_bucket
from footfall.streaming.jobs import WindowedJob
from footfall.streaming.windows import (
    DistinctViews,
    HourlyShares,
    Sessions,
    TrendingDomains,
)

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

QUERIES = {
    name: function
    for module in (
        operator_queries,
        plan_queries,
        analytics_queries,
        sketch_queries,
        model_queries,
    )
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
STREAM_JOBS = {
    "line_quality": LineQuality,
    "report_counts": ReportCounts,
    "hourly_shares": HourlyShares,
    "trending_domains": TrendingDomains,
    "sessions": Sessions,
    "distinct_views": DistinctViews,
}
LOCATION_HELP = {
    "source": "bucket with the logs under data/",
    "target": "folder that the ingest publishes to",
    "ledger": "folder of the ledger",
    "document": "the ledger as a JSON file",
    "networks": "CSV file with the columns network, latitude, longitude, city and country",
    "geo-blocks": "Parquet table of address ranges",
    "records": "folder of JSON-lines files",
    "requests": "Parquet table of report calls",
    "table": "folder of the compacted table",
    "store": "folder of the record store",
    "users": "Parquet table with the column user_id",
    "receipts": "folder that the receipts are added to",
    "summary": "folder of the summary by day and user",
    "feed": "folder that the rows arrive in",
    "state": "folder for the job's progress and output",
    "tables": "folder with one <table>.parquet per table",
}
TRIGGER_INTERVAL_HELP = "keep running with a batch at this interval, such as '1 minute'; without it, stop when caught up"


def _read_optional_table(
    spark: SparkSession, path: str | None, table_name: str
) -> DataFrame | None:
    return spark.read.schema(SCHEMAS[table_name]).parquet(path) if path else None


def _resolve_agent_rules(
    spark: SparkSession, options: argparse.Namespace
) -> AgentRules:
    return (
        options.agent_parser
        or _read_optional_table(spark, options.agent_rules, "agent_rules")
        or starter_classes
    )


def prepare_geo(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Convert a CSV file of networks and their locations into a validated, merged table of IP ranges."""
    networks = spark.read.csv(
        options.networks, header=True, escape='"', mode="FAILFAST"
    )
    coordinates = {
        name: F.col(name).cast("double") for name in ("latitude", "longitude")
    }
    return merge_blocks(networks_to_blocks(networks.withColumns(coordinates)))


def ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Validate, enrich and publish new log files, and record their status in the ledger."""
    job = Ingest(
        spark,
        options.source,
        options.target,
        Ledger(spark, options.ledger),
        _read_optional_table(spark, options.geo_blocks, "geo_blocks"),
        _resolve_agent_rules(spark, options),
        _read_optional_table(spark, options.inventory, "bucket_objects"),
        options.quarantine,
        options.zone,
        mend=options.mend,
    )
    if options.watch:
        watch_bucket(job, options.watch, options.every)
        return run_history(job.ledger.read())
    if options.answers:
        return reports.ingest_and_report(job, options.answers)
    return job.catch_up() if options.catch_up else job.run()


def report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one of the seven reports on a folder of JSON-lines files."""
    flags = {
        name: getattr(options, name) for name in ("published", "by_host", "open_bounds")
    }
    return reports.run_report(
        spark,
        options.records,
        options.name,
        options.start,
        options.end,
        skip_by_name=not options.all_files,
        **flags,
    )


def answer_queue(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Process a table of report requests, each with its own route and time range, in one scan of the records."""
    lines = reports.read_record_files(spark, options.records, options.published)
    return answer_requests(
        _read_optional_table(spark, options.requests, "report_requests"), lines
    )


def overview(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run all seven reports on all records in a folder of JSON-lines files."""
    return reports.run_open_range_reports(read_tree(spark, options.records))


def compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compact a folder of JSON-lines files into a Parquet table partitioned by event day."""
    table = CompactedRecordTable(spark, options.table)
    table.rebuild(read_tree(spark, options.records))
    return summarize_by_day(table.read())


def range_overview(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run all seven reports on a time range of a compacted table."""
    return build_all_reports(
        CompactedRecordTable(spark, options.table).read_range(
            options.start, options.end
        )
    )


def export_ledger(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Export the ledger as one JSON document with processed files, failed files and the high-water mark."""
    ledger = Ledger(spark, options.ledger)
    write_document(ledger.read(), options.document, ledger.head().mark)
    return run_history(ledger.read())


def list_published(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List each file's last successfully ingested upload (the version in the target) and flag later failures."""
    return Ledger(spark, options.ledger).published()


def list_expired(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the ledger folders that are superseded by a snapshot and safe to delete."""
    return spark.createDataFrame(
        zip(Ledger(spark, options.ledger).expired()), "folder string"
    )


def import_ledger(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Import a JSON ledger document to resume from, matching its file names to the files in the bucket."""
    ledger = Ledger(spark, options.ledger)
    ledger.adopt_document(
        read_document(spark, options.document), list_objects(spark, options.source)
    )
    return run_history(ledger.read())


def load_store(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Incrementally load newly published records into the typed record store."""
    return RecordStore(spark, options.store).load_published(
        Ledger(spark, options.ledger).read(), options.target
    )


def reclassify_store(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Apply the current user agent rules to the record store, and report what changed."""
    return RecordStore(spark, options.store).reclassify(
        _resolve_agent_rules(spark, options)
    )


def expire_store(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Aggregate old page views in the record store into daily counts, and list the folders now safe to delete."""
    store = RecordStore(spark, options.store)
    store.expire(options.before)
    return spark.createDataFrame(zip(store.table.superseded()), "folder string")


def erase_users(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Permanently erase the listed users from the record store and a JSON-lines folder, and return a receipt."""
    store = RecordStore(spark, options.store)
    return erasure.erase_users(
        spark.read.parquet(options.users), store, options.records, options.receipts
    )


def daily_shares(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Report daily browser, operating system and device shares, including expired days."""
    return RecordStore(spark, options.store).daily_shares()


def export_store(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Export the record store as gzipped JSON lines, partitioned by year, month and day."""
    views = RecordStore(spark, options.store).read()
    export_json(views, options.records)
    return views.agg(F.count("*").alias("n_records"))


def count_users(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count distinct and single-view users for a date range from a summary, optionally merging a batch first."""
    summary = UserSummary(spark, options.summary)
    if options.merge:
        batch_id = sha256(
            folders.qualify_path(spark, options.merge).encode()
        ).hexdigest()
        summary.merge(
            _read_optional_table(spark, options.merge, "page_views"), batch_id
        )
    return summary.user_counts(options.first_day, options.last_day)


def stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a streaming job over a folder of incoming Parquet files."""
    job = STREAM_JOBS[options.name](spark, options.state)
    job.run(read_feed(spark, options.feed, job.table), options.every)
    if options.flush and isinstance(job, WindowedJob):
        job.flush()
    return job.read()


def query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run an analysis, estimate or model over a folder of Parquet tables."""
    return QUERIES[options.name](spark, options.tables)


class _Commands:
    """Registers subcommands, using each function's name and docstring as the command name and help text."""

    def __init__(self, parser: argparse.ArgumentParser):
        self.subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(self, command: Command, *locations: str) -> argparse.ArgumentParser:
        """Add a subcommand with a required option for each of the given ``LOCATION_HELP`` keys."""
        name = command.__name__.replace("_", "-")
        parser = self.subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        parser.set_defaults(command=command)
        for location in locations:
            parser.add_argument(
                f"--{location}", required=True, help=LOCATION_HELP[location]
            )
        parser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of printing it",
        )
        return parser


def _add_agent_options(parser: argparse.ArgumentParser) -> None:
    agent_group = parser.add_mutually_exclusive_group()
    agent_group.add_argument(
        "--agent-rules",
        help="Parquet table of agent rules; by default the starter rules apply",
    )
    agent_group.add_argument(
        "--agent-parser",
        type=resolve_name,
        metavar="MODULE:FUNCTION",
        help="function from an agent text to (browser family, OS family, mobile flag)",
    )


def _add_ingest_commands(commands: _Commands) -> None:
    commands.add(prepare_geo, "networks")
    parser = commands.add(ingest, "source", "target", "ledger", "geo-blocks")
    _add_agent_options(parser)
    parser.add_argument(
        "--inventory", help="Parquet listing of the bucket, which saves listing it"
    )
    parser.add_argument(
        "--quarantine",
        help="publish the valid lines of damaged files too, and keep bad lines here",
    )
    parser.add_argument(
        "--mend",
        action="store_true",
        help="also publish bad lines that can be mended without loss",
    )
    parser.add_argument(
        "--zone", default="UTC", help="time zone of the dates and times in the logs"
    )
    mode = parser.add_mutually_exclusive_group()
    mode.add_argument(
        "--catch-up",
        action="store_true",
        help="also take missed, failed and changed files",
    )
    mode.add_argument(
        "--answers", help="catch up, then write all seven reports to this folder"
    )
    mode.add_argument(
        "--watch",
        metavar="PROGRESS",
        help="run as a stream that keeps its progress in this folder",
    )
    parser.add_argument("--every", help=f"with --watch: {TRIGGER_INTERVAL_HELP}")
    commands.add(export_ledger, "ledger", "document")
    commands.add(import_ledger, "ledger", "document", "source")
    commands.add(list_published, "ledger")
    commands.add(list_expired, "ledger")


def _add_report_commands(commands: _Commands) -> None:
    report_cmd = commands.add(report, "records")
    queue_cmd = commands.add(answer_queue, "records", "requests")
    report_cmd.add_argument("name", choices=REPORTS)
    report_cmd.add_argument(
        "--start",
        type=int,
        help="first epoch second; by default 1000000000, or 0 for OS and device",
    )
    report_cmd.add_argument(
        "--end", type=int, help="last epoch second; by default 1500000000"
    )
    report_cmd.add_argument(
        "--open-bounds",
        action="store_true",
        help="a bound that is not given limits nothing",
    )
    report_cmd.add_argument(
        "--all-files",
        action="store_true",
        help="read files whatever the epoch in their name",
    )
    report_cmd.add_argument(
        "--by-host", action="store_true", help="take the host of a url as its domain"
    )
    for parser in (report_cmd, queue_cmd):
        parser.add_argument(
            "--published",
            action="store_true",
            help="the folder is the target of an ingest",
        )
    commands.add(overview, "records")
    commands.add(compact, "records", "table")
    parser = commands.add(range_overview, "table")
    parser.add_argument("--start", type=int, required=True, help="first epoch second")
    parser.add_argument("--end", type=int, required=True, help="last epoch second")


def _add_store_commands(commands: _Commands) -> None:
    commands.add(load_store, "store", "target", "ledger")
    _add_agent_options(commands.add(reclassify_store, "store"))
    commands.add(export_store, "store", "records")
    commands.add(erase_users, "users", "store", "records", "receipts")
    commands.add(daily_shares, "store")
    parser = commands.add(expire_store, "store")
    parser.add_argument(
        "--before",
        type=date.fromisoformat,
        required=True,
        help="first UTC day to keep, as YYYY-MM-DD",
    )
    parser = commands.add(count_users, "summary")
    parser.add_argument(
        "--merge",
        help="Parquet batch of page views; the same location is merged only once",
    )
    parser.add_argument(
        "--first-day",
        type=date.fromisoformat,
        required=True,
        help="first UTC day, as YYYY-MM-DD",
    )
    parser.add_argument(
        "--last-day",
        type=date.fromisoformat,
        required=True,
        help="last UTC day, as YYYY-MM-DD",
    )


def _add_analysis_commands(commands: _Commands) -> None:
    parser = commands.add(stream, "feed", "state")
    parser.add_argument("name", choices=STREAM_JOBS)
    parser.add_argument("--every", help=TRIGGER_INTERVAL_HELP)
    parser.add_argument(
        "--flush", action="store_true", help="also give the windows that are still open"
    )
    parser = commands.add(query, "tables")
    parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="footfall", description=__doc__)
    commands = _Commands(parser)
    _add_ingest_commands(commands)
    _add_report_commands(commands)
    _add_store_commands(commands)
    _add_analysis_commands(commands)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, and print its result as JSON lines or write it to ``--output``."""
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    try:
        result = options.command(build_session(), options)
    except reports.ReversedRange as error:
        parser.error(str(error))
    if options.output:
        result.write.parquet(options.output)
    else:
        for (line,) in result.select(
            F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        ).toLocalIterator():
            print(line)
