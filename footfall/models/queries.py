"""Entry points that run this package's models on the tables in a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.times import day_start_epoch
from footfall.models import classifiers, clusters, forecast, robots
from footfall.models.agent_families import propose_rules
from footfall.models.recommendations import recommend_domains
from footfall.operators.agents import count_lines_by_agent
from footfall.operators.validation import filter_valid_lines
from footfall.sources.tables import read_table

AGENTS_HELD_OUT_FROM = date(2017, 7, 3)
WEEK_HELD_OUT_FROM = date(2017, 7, 10)


def location_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster visitor locations into twelve regions, weighted by traffic."""
    return clusters.cluster_locations(read_table(spark, folder, "page_views"))


def mobile_classifier(
    spark: SparkSession, folder: str, cutoff: date = AGENTS_HELD_OUT_FROM
) -> DataFrame:
    """Predict the probability that each user agent is mobile, training on agents seen before ``cutoff``."""
    return classifiers.predict_mobile_agents(
        read_table(spark, folder, "page_views"), day_start_epoch(cutoff)
    )


def return_prediction(
    spark: SparkSession, folder: str, cutoff: date = WEEK_HELD_OUT_FROM
) -> DataFrame:
    """Predict the probability that each known user returns in the week starting at ``cutoff``."""
    return classifiers.return_prediction(
        read_table(spark, folder, "page_views"), day_start_epoch(cutoff)
    )


def domain_recommendations(
    spark: SparkSession, folder: str, cutoff: date = WEEK_HELD_OUT_FROM
) -> DataFrame:
    """Recommend ten unvisited domains per user, based on views before ``cutoff``."""
    return recommend_domains(
        read_table(spark, folder, "page_views"), day_start_epoch(cutoff)
    )


def traffic_forecast(
    spark: SparkSession, folder: str, cutoff: date = WEEK_HELD_OUT_FROM
) -> DataFrame:
    """Forecast hourly traffic per country for the week starting at ``cutoff``."""
    return forecast.traffic_forecast(
        read_table(spark, folder, "page_views"), day_start_epoch(cutoff)
    )


def robot_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each user for robot-like timing, domain breadth and user agents."""
    return robots.compute_robot_scores(read_table(spark, folder, "page_views"))


def cleaned_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the seven reports before and after removing robots, the opt-out id and duplicate views."""
    views = read_table(spark, folder, "page_views")
    return robots.build_cleaned_reports(views, robots.compute_robot_scores(views))


def agent_template_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Propose a rule for each family of user agents that match no existing rule."""
    agents = count_lines_by_agent(
        filter_valid_lines(read_table(spark, folder, "log_lines"))
    )
    return propose_rules(agents, read_table(spark, folder, "agent_rules"))
