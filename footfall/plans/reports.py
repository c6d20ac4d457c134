"""Run the seven reports over a folder of JSON-lines files.

Files in the flat report folder are named ``<anything>-<epoch>``. By default a report reads only the files whose name
epoch is within its range, with a one-second tolerance. This pruning is fast but misses records in files named with
an earlier epoch; :func:`compute_pruning_losses` counts them, and ``skip_by_name=False`` forces a full scan.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.paths import parse_file_epoch, strip_gz_suffix
from footfall.functions.times import MAX_EPOCH, event_epoch
from footfall.functions.urls import host_only
from footfall.operators.record_json import decode_lines, decode_records
from footfall.operators.reports import (
    DEFAULT_END,
    REPORTS,
    SHARE_FIELDS,
    build_all_reports,
    build_report,
)
from footfall.plans.ingest import Ingest
from footfall.sources.text_files import read_tree, gzip_partition_sizing
from footfall.storage.commits import save_table

NAME_TOLERANCE_SECONDS = 1

Bounds = tuple[int | None, int | None]


class ReversedRange(ValueError):
    """Raised when a report range starts after its end."""


def validate_range(start: int, end: int) -> None:
    """Raise :class:`ReversedRange` if the range starts after its end."""
    if start > end:
        raise ReversedRange(f"start_date {start} lies after end_date {end}")


def is_selected_by_name(start: Column | int, end: Column | int) -> Column:
    """Return whether ``name_epoch`` is in the range, within tolerance; null if the file name has no epoch."""
    return F.col("name_epoch").between(
        start - NAME_TOLERANCE_SECONDS, end + NAME_TOLERANCE_SECONDS
    )


def with_name_epoch(df: DataFrame) -> DataFrame:
    return df.withColumn("name_epoch", parse_file_epoch(F.col("file_name")))


def read_record_files(
    spark: SparkSession,
    folder: str,
    published: bool = False,
    name_epoch_bounds: Bounds = (None, None),
) -> DataFrame:
    """Read ``file_name`` and ``line`` from the files under ``folder`` whose name epoch is within ``name_epoch_bounds``.

    Set ``published`` if the folder is the target of an ingest, where ``.gz`` follows the epoch in each name.
    """
    name = strip_gz_suffix(F.col("file_name")) if published else F.col("file_name")
    file_filter = _is_within_bounds(
        parse_file_epoch(name), name_epoch_bounds, NAME_TOLERANCE_SECONDS
    )
    return read_tree(spark, folder, file_filter).withColumn("file_name", name)


def _is_within_bounds(epoch: Column, bounds: Bounds, tolerance: int = 0) -> Column:
    start, end = bounds
    return F.lit(start is None or epoch >= start - tolerance) & F.lit(
        end is None or epoch <= end + tolerance
    )


def _resolve_bounds(
    name: str, start: int | None, end: int | None, open_bounds: bool
) -> Bounds:
    defaults = (
        (None, None) if open_bounds else (REPORTS[name].default_start, DEFAULT_END)
    )
    start, end = (
        default if bound is None else int(bound)
        for bound, default in zip((start, end), defaults)
    )
    if None not in (start, end):
        validate_range(start, end)
    return start, end


def run_report_on_lines(
    lines: DataFrame,
    name: str,
    start: int | None = None,
    end: int | None = None,
    *,
    skip_by_name: bool = True,
    by_host: bool = False,
    open_bounds: bool = False,
) -> DataFrame:
    """Run one report over ``file_name`` and ``line`` rows. Both bounds are inclusive and are returned in the result.

    With ``by_host``, the domain is the URL's host instead of its second-to-last segment. With ``open_bounds``, an
    omitted bound is treated as unbounded instead of using its default, and is returned as null.
    """
    report = REPORTS[name]
    bounds = _resolve_bounds(name, start, end, open_bounds)
    if skip_by_name:
        lines = lines.where(
            _is_within_bounds(
                parse_file_epoch(F.col("file_name")), bounds, NAME_TOLERANCE_SECONDS
            )
        )
    records = decode_records(
        lines, [SHARE_FIELDS[report.facet]] if report.measure == "share" else []
    )
    if by_host:
        records = records.withColumn("url", host_only())
    result = build_report(
        records.where(_is_within_bounds(F.col("event_epoch"), bounds)), report
    )
    return result.withColumns(
        dict(
            zip(
                ("start_date", "end_date"),
                (F.lit(bound).cast("long") for bound in bounds),
            )
        )
    )


def run_report(
    spark: SparkSession,
    folder: str,
    name: str,
    start: int | None = None,
    end: int | None = None,
    *,
    published: bool = False,
    skip_by_name: bool = True,
    by_host: bool = False,
    open_bounds: bool = False,
) -> DataFrame:
    """Apply :func:`run_report_on_lines` to the files under ``folder``. Files pruned by name are not opened."""
    bounds = _resolve_bounds(name, start, end, open_bounds)
    lines = read_record_files(
        spark, folder, published, bounds if skip_by_name else (None, None)
    )
    return run_report_on_lines(
        lines, name, *bounds, skip_by_name=False, by_host=by_host, open_bounds=True
    )


def run_reports_on_views(views: DataFrame, start: int, end: int) -> DataFrame:
    """Run all seven reports over the stored page views in a range. The range filter is pushed down to the scan."""
    validate_range(start, end)
    start_ts, end_ts = (
        F.timestamp_seconds(F.lit(min(max(bound, -MAX_EPOCH), MAX_EPOCH)))
        for bound in (start, end)
    )
    return build_all_reports(
        views.where(F.col("event_time").between(start_ts, end_ts)).withColumn(
            "event_epoch", event_epoch()
        )
    )


def run_open_range_reports(lines: DataFrame) -> DataFrame:
    """Run all seven reports over every record, using the earliest and latest event times as the bounds."""
    return build_all_reports(decode_records(lines, list(SHARE_FIELDS.values())))


def ingest_and_report(ingest: Ingest, output_path: str) -> DataFrame:
    """Ingest all pending files, run the reports over all published records, and save the results."""
    ingest.catch_up()
    with gzip_partition_sizing(ingest.spark):
        reports = run_open_range_reports(read_tree(ingest.spark, ingest.target))
    return save_table(reports.select("report", "label", "answer"), output_path)


def compute_pruning_losses(lines: DataFrame, start: int, end: int) -> DataFrame:
    """Return, per file, whether it is selected by name, its in-range record count, and the number lost to pruning."""
    validate_range(start, end)
    in_range_count = F.count_if(F.col("event_epoch").between(start, end)).alias(
        "n_in_range"
    )
    is_selected = F.coalesce(is_selected_by_name(start, end), F.lit(False))
    return with_name_epoch(
        decode_lines(lines, []).groupBy("file_name").agg(in_range_count)
    ).select(
        "file_name",
        "name_epoch",
        is_selected.alias("selected"),
        "n_in_range",
        F.when(is_selected, 0).otherwise(F.col("n_in_range")).alias("n_lost"),
    )
