"""The seven traffic reports, computed from records with ``user_id``, ``url``, ``user_agent`` and ``event_epoch``.

Note the naming: *total* is the distinct count of users or domains, while *unique* counts those seen exactly once.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.labels import NOT_AVAILABLE, agent_labels, percent
from footfall.functions.urls import url_domain
from footfall.operators.facets import count_facet_values
from footfall.storage.scratch import checkpoint


@dataclass(frozen=True)
class Report:
    """A report definition: one ``measure`` (``different``, ``once`` or ``share``) over one ``facet`` of the records."""

    name: str
    route: str
    facet: str
    measure: str
    default_start: int


# Report definitions with their routes and default time bounds, in epoch seconds.
REPORTS = {
    report.name: report
    for report in (
        Report("users_total", "/users/total/", "users", "different", 1_000_000_000),
        Report("users_unique", "/users/unique/", "users", "once", 1_000_000_000),
        Report(
            "domains_total", "/domains/total/", "domains", "different", 1_000_000_000
        ),
        Report("domains_unique", "/domains/unique/", "domains", "once", 1_000_000_000),
        Report("stats_browser", "/stats/browser/", "browser", "share", 1_000_000_000),
        Report("stats_os", "/stats/os/", "os", "share", 0),
        Report("stats_device", "/stats/device/", "device", "share", 0),
    )
}
DEFAULT_END = 1_500_000_000
SHARE_FIELDS = {
    "browser": "user_agent.browser_family",
    "os": "user_agent.os_family",
    "device": "user_agent.mobile",
}


def count_report_facets() -> dict[str, Column]:
    """Return the facet expressions used by the four count reports."""
    return {"users": F.col("user_id"), "domains": url_domain()}


def report_facets() -> dict[str, Column]:
    """Return the facet expressions that the seven reports group by."""
    return count_report_facets() | agent_labels()


def build_report(records: DataFrame, report: Report) -> DataFrame:
    """Compute one report over all the given records. The output schema depends on the report."""
    if report.facet == "device":
        return _compute_device_shares(records)
    if report.measure == "share":
        return _compute_family_shares(
            records, agent_labels()[report.facet].alias(f"{report.facet}_family")
        )
    keys = records.select(count_report_facets()[report.facet].alias("key")).dropna()
    if report.measure == "different":
        return keys.agg(F.count_distinct("key").alias(f"n_{report.facet}"))
    return (
        keys.groupBy("key").count().agg(F.count_if(F.col("count") == 1).alias("n_once"))
    )


def _compute_family_shares(records: DataFrame, family: Column) -> DataFrame:
    counts = records.groupBy(family).agg(F.count("*").alias("n_records"))
    return counts.withColumn(
        "share_pct", percent("n_records", counts.agg(F.sum("n_records")).scalar())
    )


def _compute_device_shares(records: DataFrame) -> DataFrame:
    """Compute mobile and non-mobile percentages. Records with a null flag count only towards the denominator."""
    is_mobile = F.col("mobile")
    return records.select("user_agent.mobile").agg(
        percent(F.count_if(is_mobile), F.count("*")).alias("mobile"),
        percent(F.count_if(~is_mobile), F.count("*")).alias("not_mobile"),
    )


def report_catalog(spark: SparkSession) -> DataFrame:
    """Return one row per report, with ``report``, ``route``, ``facet``, ``measure`` and ``default_start``."""
    rows = ", ".join(
        f"('{report.name}', '{report.route}', '{report.facet}', '{report.measure}', {report.default_start}L)"
        for report in REPORTS.values()
    )
    return spark.sql(
        f"VALUES {rows} AS reports(report, route, facet, measure, default_start)"
    )


def aggregate_label_metrics(
    counts: DataFrame, group_keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate the row count ``n`` of each ``facet`` and ``value`` into metrics per report label.

    Users and domains roll up to the single label ``count``; families and devices use their value as the label.
    """
    label = F.when(F.col("facet").isin(*count_report_facets()), "count").otherwise(
        F.col("value")
    )
    return counts.groupBy(*group_keys, "facet", label.alias("label")).agg(
        F.count("*").alias("different"),
        F.count_if(F.col("n") == 1).alias("once"),
        F.sum("n").alias("n"),
        *extra_aggs,
    )


def answer_report_requests(
    requests: DataFrame, metrics: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Return one row per request and ``label``, with the ``answer`` for the request's ``facet`` and ``measure``.

    The count and device labels are returned even when there are no records.
    """
    keys = [*group_keys, "facet"]
    facet = F.col("facet")
    fixed_labels = F.when(facet == "device", F.lit(["mobile", "not_mobile"])).when(
        facet.isin(*count_report_facets()), F.lit(["count"])
    )
    label_metrics = (
        requests.select(*keys, F.explode(fixed_labels).alias("label"))
        .unionByName(metrics, allowMissingColumns=True)
        .groupBy(*keys, "label")
        .agg(
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("different", "once", "n")
            ]
        )
        .withColumn("share", percent("n", F.sum("n").over(Window.partitionBy(*keys))))
        .where((facet != "device") | (F.col("label") != NOT_AVAILABLE))
    )
    answer = F.coalesce(
        *[
            F.when(F.col("measure") == name, F.col(name))
            for name in ("different", "once", "share")
        ]
    )
    return requests.join(label_metrics, keys).select(
        *requests.columns, "label", answer.alias("answer")
    )


def build_all_reports(records: DataFrame) -> DataFrame:
    """Compute all seven reports in one scan, returning ``report``, ``label``, ``answer`` and the event time range."""
    counts = count_facet_values(
        records,
        [],
        report_facets(),
        F.min("event_epoch").alias("first"),
        F.max("event_epoch").alias("last"),
    )
    metrics = checkpoint(
        aggregate_label_metrics(
            counts, [], F.min("first").alias("first"), F.max("last").alias("last")
        )
    )
    return answer_report_requests(
        report_catalog(records.sparkSession), metrics, []
    ).select(
        "report",
        "label",
        "answer",
        metrics.agg(F.min("first")).scalar().cast("double").alias("start_date"),
        metrics.agg(F.max("last")).scalar().cast("double").alias("end_date"),
    )
