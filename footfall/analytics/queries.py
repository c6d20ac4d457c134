"""Query entry points that run this package's analyses on the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import (
    collectors,
    domains,
    funnels,
    journeys,
    networks,
    quality,
    traffic,
    users,
)
from footfall.operators.sequences import sessions
from footfall.operators.validation import filter_valid_lines
from footfall.sources.tables import read_table, read_tables


def daily_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four user and domain counts for each day."""
    return traffic.daily_traffic(read_table(spark, folder, "page_views"))


def hourly_device_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly traffic and device shares."""
    return traffic.compute_hourly_device_traffic(
        read_table(spark, folder, "page_views")
    )


def location_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up traffic by city and country, with a grand total."""
    return traffic.build_location_rollup(read_table(spark, folder, "page_views"))


def location_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate traffic into one-degree grid cells."""
    return traffic.build_location_grid(read_table(spark, folder, "page_views"))


def agent_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate traffic by browser, operating system and device, with all subtotals."""
    return traffic.build_agent_cube(read_table(spark, folder, "page_views"))


def browser_share_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the weekly trend in browser share."""
    return traffic.compute_browser_share_trend(read_table(spark, folder, "page_views"))


def domain_traffic_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect days when a domain's traffic spiked relative to the preceding week."""
    return traffic.detect_domain_traffic_spikes(read_table(spark, folder, "page_views"))


def domain_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Compute audience metrics for each domain."""
    return domains.domain_audience(read_table(spark, folder, "page_views"))


def top_domains_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten domains with the most users in each country."""
    return domains.top_domains_by_country(read_table(spark, folder, "page_views"))


def top_pages_by_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three most viewed pages for each domain."""
    return domains.top_pages_by_domain(read_table(spark, folder, "page_views"))


def domain_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise audience overlap for the top 100 domains by user count."""
    return domains.compute_audience_overlap(read_table(spark, folder, "page_views"))


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return one summary row per user."""
    return users.user_profiles(read_table(spark, folder, "page_views"))


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Count active users over rolling 1-, 7- and 28-day windows."""
    return users.rolling_active_users(read_table(spark, folder, "page_views"))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention for weekly cohorts of new users."""
    return users.compute_cohort_retention(read_table(spark, folder, "page_views"))


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's page views, splitting on inactivity gaps longer than 30 minutes."""
    return sessions(read_table(spark, folder, "page_views")).drop("single_page")


def landing_domain_bounce(spark: SparkSession, folder: str) -> DataFrame:
    """Compute session count, bounce rate and mean session duration by landing domain."""
    return journeys.compute_landing_domain_bounce(
        read_table(spark, folder, "page_views")
    )


def concurrent_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute peak concurrent sessions per hour for capacity planning."""
    return journeys.count_concurrent_sessions(read_table(spark, folder, "page_views"))


def domain_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count user transitions between domains."""
    return journeys.compute_domain_transitions(read_table(spark, folder, "page_views"))


def domain_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each domain's PageRank."""
    return journeys.domain_rank(read_table(spark, folder, "page_views"))


def domain_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities in the domain transition graph."""
    return journeys.detect_domain_communities(read_table(spark, folder, "page_views"))


def impossible_travel(spark: SparkSession, folder: str) -> DataFrame:
    """Find users whose consecutive locations imply an impossible travel speed."""
    return journeys.impossible_travel(read_table(spark, folder, "page_views"))


def burst_users(spark: SparkSession, folder: str) -> DataFrame:
    """Find users with at least 20 views within one minute."""
    return journeys.burst_users(read_table(spark, folder, "page_views"))


def url_domain_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find hosts whose URLs inflate the domain counts."""
    return quality.audit_url_domains(read_table(spark, folder, "page_views"))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile late-arriving page views by event day and load delay."""
    return quality.profile_late_arrivals(read_table(spark, folder, "page_views"))


def store_ledger_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the store with the ingest ledger, flagging files with missing, stale or untracked records."""
    return quality.reconcile_store(
        *read_tables(spark, folder, "page_views", "ingest_ledger")
    )


def collector_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each collector's uploads."""
    return collectors.find_upload_gaps(
        *read_tables(spark, folder, "bucket_objects", "ingest_ledger")
    )


def page_funnels(spark: SparkSession, folder: str) -> DataFrame:
    """Compute funnel conversion across each domain's three most viewed pages."""
    return funnels.compute_page_funnels(read_table(spark, folder, "page_views"))


def collector_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report failing files, invalid lines and clock skew indicators for each collector."""
    return collectors.compute_collector_health(
        *read_tables(spark, folder, "bucket_objects", "log_lines")
    )


def reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count invalid raw lines by day folder and first failed validation rule."""
    return quality.count_rejects(read_table(spark, folder, "log_lines"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicates among each file's valid lines."""
    return quality.count_duplicate_lines(
        filter_valid_lines(read_table(spark, folder, "log_lines"))
    )


def unlocated_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Find networks with traffic that cannot be geolocated."""
    lines = filter_valid_lines(read_table(spark, folder, "log_lines"))
    return networks.find_unlocated_networks(
        lines, read_table(spark, folder, "geo_blocks")
    )


def shared_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Find IP addresses shared by at least five users."""
    lines = filter_valid_lines(read_table(spark, folder, "log_lines"))
    return networks.find_shared_addresses(
        lines, read_table(spark, folder, "geo_blocks")
    )


def visitor_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of users linked by shared client IP addresses."""
    return networks.visitor_components(
        filter_valid_lines(read_table(spark, folder, "log_lines"))
    )
