"""Iterative graph algorithms. Intermediate results are stored reliably to limit recomputation after executor loss."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import join_skewed
from footfall.storage.scratch import materialize

DANGLING_POOL_NODE = -1
ITERATIONS_PER_CHECKPOINT = 5
CONTRACTIONS_PER_ORDER = 3


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` over a fixed number of iterations. Scores sum to 1.

    ``edges`` has ``node``, ``target`` and ``weight``. A node distributes its score in proportion to its outgoing edge
    weights, or uniformly to all nodes if it has no outgoing edges. Iterations use numeric IDs instead of node names.
    """
    node_ids = materialize(
        nodes.select("node", F.monotonically_increasing_id().alias("number"))
    )
    links = materialize(
        _build_transition_edges(
            materialize(_relabel_nodes(edges, node_ids, "node", "target")), node_ids
        )
    )

    is_pool_node = F.col("node") == DANGLING_POOL_NODE
    out_score = damping * F.col("score") + F.when(is_pool_node, 1 - damping).otherwise(
        0
    )
    scores = (
        links.where(is_pool_node).select("target", "fraction").toDF("node", "score")
    )
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
        new_scores = (
            join_skewed(links, scores, ["node"])
            .groupBy("target")
            .agg(F.sum(F.col("fraction") * out_score))
        )
        scores = new_scores.toDF("node", "score")
    return node_ids.join(scores.toDF("number", "score"), "number").select(
        "node", "score"
    )


def _build_transition_edges(edges: DataFrame, node_ids: DataFrame) -> DataFrame:
    """Compute the transition probability (``fraction``) from each ``node`` to each ``target``.

    A virtual pool node that links uniformly to all nodes represents the dangling nodes. It receives the same
    contributions they do, so it always holds the sum of their scores and no iteration has to wait for a separate sum.
    """
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("leaving"))
    links = (
        join_skewed(edges, out_weights, ["node"])
        .select(
            "node", "target", (F.col("weight") / F.col("leaving")).alias("fraction")
        )
        .union(
            node_ids.select(
                F.lit(DANGLING_POOL_NODE), "number", F.lit(1 / max(node_ids.count(), 1))
            )
        )
    )
    dangling_links = join_skewed(
        links, out_weights.toDF("target", "leaving"), ["target"], "left_anti"
    )
    return links.union(
        dangling_links.groupBy("node").agg(F.lit(DANGLING_POOL_NODE), F.sum("fraction"))
    )


def _relabel_nodes(edges: DataFrame, mapping: DataFrame, *node_cols: str) -> DataFrame:
    """Relabel the nodes in ``node_cols``. ``mapping`` has two columns: the old label and the new label."""
    for node_col in node_cols:
        edges = (
            join_skewed(edges, mapping.toDF(node_col, "_new"), [node_col])
            .drop(node_col)
            .withColumnRenamed("_new", node_col)
        )
    return edges


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the component ``root`` of each ``node`` connected to another node by ``edges`` (``a``, ``b``).

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each node is mapped to its minimum neighbour,
    including itself, and the edges are relabelled. Reusing one node ordering for a few contractions collapses stars
    quickly. Switching to a new random ordering then shrinks any graph by a constant factor, so even a long chain
    needs only a logarithmic number of contractions. Adjacency lists are never collected.
    """
    mappings = []
    edges = _simplify_edges(edges)
    for contraction in count():
        if edges.isEmpty():
            break
        mappings.append(
            materialize(
                _find_min_neighbours(edges, seed=contraction // CONTRACTIONS_PER_ORDER)
            )
        )
        edges = _simplify_edges(_relabel_nodes(edges, mappings[-1], "a", "b"))

    roots = edges.toDF("node", "root")
    for mapping in reversed(mappings):
        joined = join_skewed(
            mapping, roots.toDF("root", "final_root"), ["root"], "left"
        )
        roots = joined.select("node", F.coalesce("final_root", "root").alias("root"))
    return roots


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    normalized = edges.where(F.col("a") != F.col("b")).select(
        F.least("a", "b"), F.greatest("a", "b")
    )
    return materialize(normalized.toDF("a", "b").distinct())


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its minimum neighbour, including itself. Seed 0 orders by name, other seeds by hash."""

    def sort_key(node_col: str) -> Column:
        priority = F.xxhash64(F.lit(seed), node_col) if seed else F.lit(0)
        return F.struct(priority.alias("lot"), F.col(node_col).alias("name"))

    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(sort_key("a"), sort_key("b")).alias("lesser"),
        )
        .groupBy("node")
        .agg(F.min("lesser")["name"].alias("root"))
    )
