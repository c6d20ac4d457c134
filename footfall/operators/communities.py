"""Detect communities in a weighted graph using parallel multilevel modularity optimisation (Louvain).

Nodes move to the neighbouring community with the highest modularity gain, and communities are then contracted into
the nodes of a coarser graph (Blondel et al., 2008). Each level is refined again during uncoarsening (Rotta and Noack,
2011). A sweep is one join and two aggregations over the edges. No adjacency lists are built, so hub nodes are safe.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.graphs import connected_components
from footfall.operators.joins import join_skewed
from footfall.storage.scratch import materialize, release

MERGING_SWEEPS = 2
REFINEMENT_SWEEPS = 4


def detect_communities(edges: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Map each ``node`` to the ``root`` of its community, omitting singletons. Every community is connected.

    ``edges`` has distinct endpoints ``a`` and ``b``, in either order, and a positive ``weight``. A level stops early
    once the total modularity gain of all candidate moves is below ``tolerance``. The result may not be optimal.
    """
    directed_edges = edges.select(
        F.xxhash64("a").alias("node"), F.xxhash64("b").alias("other"), "weight"
    )
    directed_edges = directed_edges.union(
        directed_edges.select("other", "node", "weight")
    )
    total_weight = directed_edges.agg(F.sum("weight")).first()[0]
    if not total_weight:
        return connected_components(edges.select("a", "b"))

    memberships = _partition_graph(
        directed_edges.union(directed_edges.select("node", "node", F.lit(0))),
        float(total_weight),
        tolerance,
        level=0,
    )
    for endpoint in ("a", "b"):
        endpoint_communities = memberships.select(
            "node", F.col("community").alias(f"{endpoint}_community")
        )
        edges = join_skewed(
            edges.withColumn("node", F.xxhash64(endpoint)),
            endpoint_communities,
            ["node"],
        )
    # Splitting a community into connected components never lowers modularity, and also separates hash collisions.
    roots = connected_components(
        edges.where(F.col("a_community") == F.col("b_community")).select("a", "b")
    )
    release(memberships)
    return roots


def _partition_graph(
    edges: DataFrame, total_weight: float, tolerance: float, level: int
) -> DataFrame:
    """Return ``degree`` and ``community`` per ``node``. Edges are symmetric; self-loops hold internal weights."""
    edge_weights = edges.groupBy("node", "other").agg(F.sum("weight").alias("weight"))
    edges = materialize(
        join_skewed(
            edge_weights,
            edge_weights.groupBy("node").agg(F.sum("weight").alias("degree")),
            ["node"],
        )
    )
    singletons = edges.where(F.col("node") == F.col("other")).select(
        "node", "degree", F.col("node").alias("community")
    )
    merged = _optimize_modularity(
        edges, singletons, total_weight, tolerance, MERGING_SWEEPS, seed=2 * level
    )
    if merged.agg(F.count_distinct("community") == F.count("*")).first()[0]:
        release(edges)
        return merged

    coarse_edges = edges
    for endpoint in ("node", "other"):
        labelled_edges = join_skewed(
            coarse_edges,
            merged.select(F.col("node").alias(endpoint), "community"),
            [endpoint],
        )
        coarse_edges = labelled_edges.drop(endpoint).withColumnRenamed(
            "community", endpoint
        )
    coarse_memberships = _partition_graph(
        coarse_edges, total_weight, tolerance, level + 1
    )
    parents = coarse_memberships.select(
        F.col("node").alias("community"), F.col("community").alias("parent")
    )
    projected = (
        join_skewed(merged, parents, ["community"])
        .select("node", "degree", "parent")
        .toDF(*singletons.columns)
    )
    refined = _optimize_modularity(
        edges, projected, total_weight, tolerance, REFINEMENT_SWEEPS, seed=2 * level + 1
    )
    release(edges, merged, coarse_memberships)
    return refined


def _optimize_modularity(
    edges: DataFrame,
    memberships: DataFrame,
    total_weight: float,
    tolerance: float,
    max_sweeps: int,
    seed: int,
) -> DataFrame:
    """Run sweeps. To prevent oscillation, nodes only move up a random community order, reversed on alternate sweeps."""
    for sweep in range(max_sweeps):
        order_key = F.xxhash64(F.lit(seed), F.lit(sweep // 2), "community")
        previous = memberships
        memberships = materialize(
            _run_sweep(
                edges,
                memberships,
                total_weight,
                F.bitwise_not(order_key) if sweep % 2 else order_key,
            )
        )
        if sweep:
            release(previous)
        if memberships.agg(F.sum("on_offer")).first()[0] < tolerance:
            break
    return memberships


def _run_sweep(
    edges: DataFrame, memberships: DataFrame, total_weight: float, order_key: Column
) -> DataFrame:
    """Move each node to its best community if its ``order_key`` is higher. ``on_offer`` is the potential modularity gain."""
    volumes = memberships.groupBy("community").agg(F.sum("degree").alias("volume"))
    neighbours = join_skewed(
        memberships.select(F.col("node").alias("other"), "community"),
        volumes,
        ["community"],
    )
    is_self_loop = F.col("node") == F.col("other")
    degree = F.col("degree")
    expected_weight = (
        degree
        / total_weight
        * (F.col("volume") - F.when(F.col("is_own"), degree).otherwise(0))
    )
    candidate = F.struct(
        (F.col("weight") - expected_weight).alias("gain"),
        "is_own",
        order_key.alias("lot"),
        "community",
    )
    best, current = F.col("best"), F.col("own")
    return (
        join_skewed(edges, neighbours, ["other"])
        .groupBy("node", "degree", "community", "volume")
        .agg(
            F.sum(F.when(is_self_loop, 0).otherwise(F.col("weight"))).alias("weight"),
            F.bool_or(is_self_loop).alias("is_own"),
        )
        .groupBy("node", "degree")
        .agg(
            F.max(candidate).alias("best"),
            F.max(F.when(F.col("is_own"), candidate)).alias("own"),
        )
        .select(
            "node",
            "degree",
            F.when(best.lot > current.lot, best.community)
            .otherwise(current.community)
            .alias("community"),
            (2 * (best.gain - current.gain) / total_weight).alias("on_offer"),
        )
    )
