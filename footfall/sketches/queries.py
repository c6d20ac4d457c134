"""Approximate queries over the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from footfall.sketches import cardinality, frequencies, similarity
from footfall.sources.tables import read_table
from footfall.storage.commits import save_table
from footfall.storage.scratch import new_scratch_folder


def approx_domain_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct users per domain."""
    return cardinality.estimate_domain_users(read_table(spark, folder, "page_views"))


def approx_range_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily sketches and use them to estimate totals for every date range."""
    sketches = cardinality.build_daily_sketches(read_table(spark, folder, "page_views"))
    return cardinality.estimate_range_totals(
        save_table(sketches, new_scratch_folder(spark, "sketches"))
    )


def approx_once_only(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct and singleton counts of users and domains."""
    return cardinality.estimate_singletons(read_table(spark, folder, "page_views"))


def approx_browser_share(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate browser shares from a sample of record lines."""
    return frequencies.estimate_browser_share(read_table(spark, folder, "record_lines"))


def approx_heavy_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Find the URLs that account for at least 0.1% of all views."""
    return frequencies.find_heavy_hitter_urls(read_table(spark, folder, "page_views"))


def approx_gap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily quantiles of the time between a user's consecutive views."""
    return frequencies.gap_quantiles(read_table(spark, folder, "page_views"))


def approx_similar_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of domains with similar user sets."""
    return similarity.find_similar_domains(read_table(spark, folder, "page_views"))
