"""Answer a queue of report requests, each with its own route and bounds, in a single scan of the records.

Records are pre-aggregated by value and by cell (the time interval between two adjacent bounds). Only those counts are
matched to ranges, and only to the ranges that cover their cell, so a range adds no cost for records outside it.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from footfall.functions.ranges import Ranges
from footfall.operators.facets import unpivot_facets
from footfall.operators.record_json import decode_records
from footfall.operators.reports import (
    DEFAULT_END,
    SHARE_FIELDS,
    answer_report_requests,
    aggregate_label_metrics,
    report_catalog,
    report_facets,
)
from footfall.plans.reports import (
    NAME_TOLERANCE_SECONDS,
    is_selected_by_name,
    with_name_epoch,
)
from footfall.storage.commits import create_empty_df
from footfall.storage.scratch import checkpoint

# Ranges are serialized with the tasks, so distinct ranges are processed in batches of this size, one scan per batch.
RANGES_PER_SCAN = 100_000
MAX_NAME_RANGES = 16


def _parse_bound(column_name: str, default: Column) -> Column:
    """Parse a user-supplied bound, returning the default if it is missing and null if it is not an integer."""
    trimmed = F.trim(column_name)
    return F.when(trimmed.isNull(), default).when(
        trimmed.rlike(r"^-?[0-9]{1,18}\z"), trimmed.try_cast("long")
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Resolve each request's route, ``start`` and ``end``, and set ``fault`` to its first validation error, if any."""
    validation_error = (
        F.when(F.col("facet").isNull(), "unknown_route")
        .when(F.col("start").isNull() | F.col("end").isNull(), "bad_bounds")
        .when(F.col("start") > F.col("end"), "wrong_dates")
    )
    routed = requests.join(
        report_catalog(requests.sparkSession), "route", "left"
    ).select(
        "request_id",
        "facet",
        "measure",
        _parse_bound("start_date", F.col("default_start")).alias("start"),
        _parse_bound("end_date", F.lit(DEFAULT_END)).alias("end"),
    )
    return routed.withColumn("fault", validation_error)


def answer_requests(
    requests: DataFrame, lines: DataFrame, ranges_per_scan: int = RANGES_PER_SCAN
) -> DataFrame:
    """Return ``request_id``, ``label`` and ``answer``. Invalid requests get ``fault`` as label and a null answer."""
    validated = checkpoint(validate_requests(requests))
    valid_requests = validated.where(F.col("fault").isNull())
    batches = batched(
        valid_requests.select("start", "end", "facet").distinct().toLocalIterator(),
        ranges_per_scan,
    )
    empty_counts = create_empty_df(
        lines.sparkSession,
        "start bigint, end bigint, facet string, value string, n bigint",
    )
    counts = reduce(
        DataFrame.unionByName,
        (_count_per_range(lines, batch) for batch in batches),
        empty_counts,
    )
    answers = answer_report_requests(
        valid_requests,
        aggregate_label_metrics(counts, ["start", "end"]),
        ["start", "end"],
    )
    invalid_requests = validated.where(F.col("fault").isNotNull()).select(
        "request_id", F.col("fault").alias("label")
    )
    return answers.select("request_id", "label", "answer").unionByName(
        invalid_requests, allowMissingColumns=True
    )


def _count_per_range(lines: DataFrame, requested_ranges: Sequence[Row]) -> DataFrame:
    """Return the record count ``n`` per facet value for each requested ``start``, ``end`` and ``facet``."""
    facets = report_facets()
    ranges = Ranges(
        [
            (start, end, list(facets).index(facet))
            for start, end, facet in requested_ranges
        ]
    )
    file_filter = reduce(
        or_,
        (
            is_selected_by_name(*interval)
            for interval in ranges.stretches(MAX_NAME_RANGES)
        ),
    )
    # A record matches a range that contains its event time and selects its file, which reduces to two comparisons.
    cell_lookup = ranges.place(
        F.least(F.floor("event_epoch"), F.col("name_epoch") + NAME_TOLERANCE_SECONDS),
        F.greatest(F.ceil("event_epoch"), F.col("name_epoch") - NAME_TOLERANCE_SECONDS),
    )
    records = decode_records(
        with_name_epoch(lines).where(file_filter), list(SHARE_FIELDS.values())
    )
    facet_index = F.array_position(F.lit(list(facets)), F.col("facet")).cast("int") - 1
    return (
        unpivot_facets(records.withColumn("place", cell_lookup), facets)
        .where(F.getbit("place.groups", facet_index) == 1)
        .groupBy("facet", "value", F.col("place.cell").alias("cell"))
        .agg(F.count("*").alias("n"))
        .select(
            F.inline(ranges.covering(F.col("cell"), facet_index)), "facet", "value", "n"
        )
        .groupBy("start", "end", "facet", "value")
        .agg(F.sum("n").alias("n"))
    )
