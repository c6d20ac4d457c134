"""Network and user analytics based on client IP addresses. All functions take valid log lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.addresses import ipv4_to_number, first_address, network_prefix
from footfall.operators.geo import geolocate, with_last_address
from footfall.operators.graphs import connected_components
from footfall.operators.joins import join_skewed
from footfall.storage.scratch import materialize


def _with_valid_address(lines: DataFrame) -> DataFrame:
    return with_last_address(lines).where(F.col("address_number").isNotNull())


def find_unlocated_networks(lines: DataFrame, geo_blocks: DataFrame) -> DataFrame:
    """Find /16 networks with traffic that matches no GeoIP range, and count the affected addresses and users."""
    is_unlocated = F.col("lo").isNull()
    return (
        geolocate(
            _with_valid_address(lines).select("address_number", "user_id"), geo_blocks
        )
        .groupBy(network_prefix(F.col("address_number")).alias("network"))
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(is_unlocated).alias("n_unlocated"),
            F.count_distinct(F.when(is_unlocated, F.col("address_number"))).alias(
                "n_addresses"
            ),
            F.count_distinct(F.when(is_unlocated, F.col("user_id"))).alias("n_users"),
        )
        .where(F.col("n_unlocated") > 0)
    )


def find_shared_addresses(
    lines: DataFrame, geo_blocks: DataFrame, min_users: int = 5
) -> DataFrame:
    """Find last-hop IP addresses shared by at least ``min_users`` users.

    These are likely proxies or gateways, so their geolocation may not reflect where the users are.
    """
    shared = (
        _with_valid_address(lines)
        .groupBy("address_number")
        .agg(
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("agent").alias("n_agents"),
            F.count("*").alias("n_lines"),
            F.count_if(F.col("addresses").contains(",")).alias("n_forwarded"),
        )
        .where(F.col("n_users") >= min_users)
    )
    return geolocate(shared, geo_blocks).select(*shared.columns, "country")


def visitor_components(lines: DataFrame) -> DataFrame:
    """Find connected components of users linked by shared first-hop IP addresses, labeled by minimum user ID.

    Linking each user to the address's minimum user ID yields the same components without generating all user pairs.
    """
    address = ipv4_to_number(first_address(F.col("addresses")))
    user_addresses = materialize(
        lines.select("user_id", address.alias("address")).distinct()
    )
    valid_addresses = user_addresses.where(F.col("address").isNotNull())
    min_user_ids = valid_addresses.groupBy("address").agg(F.min("user_id").alias("b"))
    edges = join_skewed(valid_addresses, min_user_ids, ["address"]).select(
        F.col("user_id").alias("a"), "b"
    )

    roots = connected_components(edges).toDF("user_id", "root")
    users = user_addresses.select("user_id").distinct().join(roots, "user_id", "left")
    members = materialize(users.withColumn("root", F.coalesce("root", "user_id")))
    components = members.groupBy("root").agg(
        F.min("user_id").alias("component"), F.count("*").alias("component_size")
    )
    return join_skewed(members, components, ["root"]).drop("root")
