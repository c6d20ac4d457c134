"""Cluster near-duplicate documents using SetSketch: LSH banding, likelihood screening, then exact verification.

No step materializes all pairs in a bucket, however many duplicates it contains:

1. Documents with identical shingle sets are collapsed into one *node*.
2. Nodes that match on a band of registers share a *bucket*. Each is compared only with its bucket's *pivot*, which
   already connects almost every cluster of near-duplicates.
3. If a bucket still contains several components, the nodes outside the largest one are compared with all others, so
   no edge is missed. A node with too many unique shingles, such as a page that shares only boilerplate, provably
   has no edge and is pruned first.

Both comparisons run in tiles of bounded size. Registers are shuffled first, and texts only for candidates that pass
screening. Each node is sent to a bounded number of tasks regardless of bucket size, and each task pairs its blocks
into tiles locally.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from footfall.llm.arrays import as_binaries, as_lists, as_structs, mix64, segment_sums
from footfall.llm.set_sketch import REGISTER_DTYPE, build_shingle_sets, sketch
from footfall.llm.similarity_tiles import SimilarityConfig, TileBatch, roots_of_links
from footfall.llm.tables import row_key, filter_by_row_key
from footfall.llm.words import iter_text_chunks
from footfall.operators.graphs import connected_components
from footfall.operators.joins import join_skewed, repartition_by_keys
from footfall.session import temporary_settings
from footfall.storage.scratch import materialize, release

# Target shingle count for each block of a tile. Each member adds a fixed overhead, limiting a block to 250 members.
BLOCK_LOAD = 500_000
MEMBER_LOAD = 2_000
LINKS_PER_TASK = 500_000
LAST_LABEL = (1 << 63) - 1
CELLS_PER_CORE = 2
# A block can be several megabytes, and by default a join buffers all rows for a key on the heap.
SPILLING_BLOCKS = {"spark.sql.sortMergeJoinExec.buffer.in.memory.threshold": "8"}


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and that document is the one kept. Null or empty
    text has no shingles and matches nothing. Duplicate rows get the same result, different texts with the same id are
    separate documents, and null ids sort last. Other columns are ignored.
    """
    return _assign_components(docs, config).select(
        "row_key.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("leader.doc_id").alias("component_id"),
        (F.col("row_key") == F.col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicates` component, with all columns, even if it is duplicated."""
    leaders = _assign_components(docs, config).where(
        F.col("row_key") == F.col("leader")
    )
    key_counts = materialize(leaders.groupBy("row_key").count())
    unique_keys, duplicate_keys = (
        key_counts.where(cond).select("row_key")
        for cond in (F.col("count") == 1, F.col("count") > 1)
    )
    unique_docs = filter_by_row_key(docs, unique_keys, "semi")
    if duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_row_key(docs, duplicate_keys, "semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``row_key`` and ``size``, with the smallest key in its component as ``leader``."""
    docs = docs.select(row_key(), "text")
    sketched = docs.select("row_key", _sketch_text("text", config).alias("set"))
    sketches = materialize(sketched.select("row_key", "set.*"))
    nodes = materialize(
        sketches.where(F.col("size") > 0)
        .groupBy("digest", "size", "registers")
        .agg(F.min("row_key").alias("row_key"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = _bucket_members(nodes, config)
    candidate_nodes = nodes.join(
        members.select("node").distinct(), "node", "semi"
    ).hint("shuffle_hash")
    candidates = materialize(
        docs.join(candidate_nodes, "row_key")
        .select("node", "registers", "text")
        .dropDuplicates(["node"])
    )

    pivot_edges = _find_pivot_edges(members, candidates, config)
    remaining_edges = _find_remaining_edges(
        members, _find_roots(pivot_edges.drop("group")), candidates, config
    )
    roots = _find_roots(pivot_edges.drop("group").union(remaining_edges))
    release(members, candidates, pivot_edges, remaining_edges)

    node_roots = nodes.join(roots, "node", "left").select(
        "digest", "row_key", F.coalesce("root", "node").alias("root")
    )
    leaders = join_skewed(
        node_roots,
        node_roots.groupBy("root").agg(F.min("row_key").alias("leader")),
        ["root"],
    )
    with_leaders = sketches.join(leaders.select("digest", "leader"), "digest", "left")
    result = materialize(
        with_leaders.select(
            "row_key", "size", F.coalesce("leader", "row_key").alias("leader")
        )
    )
    release(sketches, nodes, roots)
    return result


def _sketch_text(text: str, config: SimilarityConfig) -> Column:
    """Compute the ``size``, 128-bit ``digest`` and sketch ``registers`` of a text's shingle set."""

    def to_binary_rows(matrix: np.ndarray) -> pa.BinaryArray:
        return as_binaries(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())

    @F.arrow_udf("struct<size: bigint, digest: binary, registers: binary>")
    def compute_sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            shingles, offsets = build_shingle_sets(texts, config.shingle_words)
            yield as_structs(
                size=np.diff(offsets),
                digest=to_binary_rows(
                    np.column_stack(
                        [
                            segment_sums(shingles, offsets),
                            segment_sums(mix64(shingles), offsets),
                        ]
                    )
                ),
                registers=to_binary_rows(sketch(shingles, offsets, config.n_registers)),
            )

    return compute_sketches(text)


def _bucket_members(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the members of each LSH bucket with at least two nodes, using its smallest node as ``pivot``."""
    band_bytes = config.band_size * REGISTER_DTYPE.itemsize
    banded = nodes.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(config.n_bands - 1)))
    ).select(
        F.xxhash64(
            "band",
            F.substring("registers", F.col("band") * band_bytes + 1, F.lit(band_bytes)),
        ).alias("bucket"),
        "band",
        "node",
        "size",
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("n_nodes")
    )
    shared_buckets = materialize(buckets.where(F.col("n_nodes") > 1).drop("n_nodes"))
    members = materialize(banded.join(shared_buckets.hint("shuffle_hash"), "bucket"))
    release(shared_buckets)
    return members


def _find_pivot_edges(
    members: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare each pivot with the other nodes in all of its buckets."""
    pivot_pairs = members.select(
        F.col("pivot").alias("group"),
        F.lit(0).alias("band"),
        "node",
        F.col("node").alias("label"),
        "size",
        F.col("size").alias("n_shared"),
    )
    pivot_groups = materialize(_with_registers(pivot_pairs.distinct(), candidates))
    is_pivot = F.col("node") == F.col("group")
    edges = _find_verified_edges(pivot_groups, is_pivot, ~is_pivot, candidates, config)
    release(pivot_groups)
    return edges


def _find_remaining_edges(
    members: DataFrame,
    roots: DataFrame,
    candidates: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Compare nodes in a bucket that are not yet connected. Skip the pivot, which was already compared with them all."""
    labelled = materialize(
        members.where(F.col("node") != F.col("pivot"))
        .join(roots, "node", "left")
        .select(
            F.col("bucket").alias("group"),
            "band",
            "node",
            F.coalesce("root", "node").alias("label"),
            "size",
        )
    )
    unresolved_buckets = materialize(
        labelled.groupBy("group", "label")
        .count()
        .groupBy("group")
        .agg(
            F.max(F.struct("count", "label"))["label"].alias("largest"),
            F.count("*").alias("n_labels"),
        )
        .where(F.col("n_labels") > 1)
        .drop("n_labels")
    )
    unresolved_members = materialize(labelled.join(unresolved_buckets, "group"))
    overlap_bounds = _count_shared_shingles(
        unresolved_members.select("node", "size").distinct().join(candidates, "node"),
        config,
    )
    label = F.when(F.col("label") == F.col("largest"), LAST_LABEL).otherwise(
        F.col("label")
    )
    eligible = materialize(
        unresolved_members.join(
            _with_registers(overlap_bounds, candidates), "node"
        ).withColumn("label", label)
    )

    verified_edges = _find_verified_edges(
        eligible, F.col("label") != LAST_LABEL, F.lit(True), candidates, config
    )
    dst_label = F.when(F.col("b") == LAST_LABEL, F.col("largest")).otherwise(F.col("b"))
    edges = materialize(
        verified_edges.join(unresolved_buckets, "group").select(
            "a", dst_label.alias("b")
        )
    )
    release(
        labelled,
        unresolved_buckets,
        unresolved_members,
        eligible,
        verified_edges,
        roots,
    )
    return edges


def _with_registers(nodes: DataFrame, candidates: DataFrame) -> DataFrame:
    return nodes.join(candidates.drop("text").hint("merge"), "node")


def _count_shared_shingles(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Count the shingles each node shares with any other in ``nodes``, dropping nodes with too few to form an edge."""

    @F.arrow_udf("array<bigint>")
    def extract_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            shingles, offsets = build_shingle_sets(texts, config.shingle_words)
            yield as_lists(offsets, shingles.view(np.int64))

    unique_shingles = (
        nodes.select("node", F.explode_outer(extract_shingles("text")).alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("n_nodes"))
        .where(F.col("n_nodes") == 1)
        .select("node", F.lit(0).alias("size"), F.lit(1).alias("n_own"))
    )
    totals = (
        unique_shingles.union(nodes.select("node", "size", F.lit(0)))
        .groupBy("node")
        .agg(
            F.sum("size").alias("size"),
            F.sum(F.col("size") - F.col("n_own")).alias("n_shared"),
        )
    )
    n_shared = F.col("n_shared")
    return totals.where(config.is_reached(n_shared, n_shared, F.col("size"))).drop(
        "size"
    )


def _find_verified_edges(
    members: DataFrame,
    left_filter: Column,
    right_filter: Column,
    candidates: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return the verified edges (``a``, ``b``) between the left and right labels of each ``group``."""
    fields = ["node", "label", "left", "size", "n_shared", "registers"]
    grid_fields = ["block", "n_rows", "n_columns"]
    block_members = _assign_blocks(members, left_filter, right_filter)

    @F.arrow_udf(
        ArrayType(block_members.select(*fields, *grid_fields).schema.toNullable())
    )
    def screen_tiles(bands: pa.Array, tiles: pa.Array) -> pa.Array:
        return TileBatch(bands, tiles, config).screened()

    @F.arrow_udf("array<struct<a: bigint, b: bigint>>")
    def verify_tiles(bands: pa.Array, tiles: pa.Array) -> pa.Array:
        return TileBatch(bands, tiles, config).links()

    screened_members = F.inline(screen_tiles.asNondeterministic()("band", "members"))
    screening_df = (
        _build_tiles(block_members, *fields, *grid_fields)
        .select("group", "band", screened_members)
        .drop("registers")
        .distinct()
    )
    with temporary_settings(members.sparkSession, SPILLING_BLOCKS):
        # Tiles are built with a self-join, so a single plan for both comparisons would contain the screening twice.
        screened = materialize(screening_df)
        tiles = _build_tiles(
            screened.join(candidates.hint("merge"), "node"), *fields, "text"
        )
        edges = materialize(
            tiles.select(
                "group", F.inline(verify_tiles.asNondeterministic()("band", "members"))
            )
        )
    release(screened)
    return edges


def _assign_blocks(
    members: DataFrame, left_filter: Column, right_filter: Column
) -> DataFrame:
    """Assign a ``block`` to the members on each side of a group, and an ``n_rows`` by ``n_columns`` grid to the group.

    The grid grows until it uses all cores. After that, cells take more blocks, which bounds member replication.
    """
    max_cells = CELLS_PER_CORE * members.sparkSession.sparkContext.defaultParallelism
    load = F.least(F.col("size") + MEMBER_LOAD, F.lit(BLOCK_LOAD)) / BLOCK_LOAD
    grid = (
        members.groupBy("group")
        .agg(
            F.ceil(F.round(F.sum(F.when(left_filter, load)), 6)).alias("n_left"),
            F.ceil(F.round(F.sum(F.when(right_filter, load)), 6)).alias("n_right"),
        )
        .dropna()
        .withColumn("n_rows", F.least("n_left", F.lit(math.isqrt(max_cells))))
        .withColumn(
            "n_columns", F.least("n_right", F.floor(max_cells / F.col("n_rows")))
        )
    )
    n_blocks = F.when(F.col("left"), F.col("n_left")).otherwise(F.col("n_right"))
    return (
        join_skewed(members, grid, ["group"])
        .withColumn(
            "left",
            F.explode(
                F.array_compact(
                    F.array(F.when(left_filter, True), F.when(right_filter, False))
                )
            ),
        )
        .withColumn("block", F.pmod(F.xxhash64("node"), n_blocks))
        .drop("n_left", "n_right")
    )


def _build_tiles(block_members: DataFrame, *fields: str) -> DataFrame:
    """Pair each left block with each right block in its group and concatenate their ``members``.

    A left block is replicated across one grid ``row`` and a right block across one ``column``, so each pair shares
    exactly one cell.
    """
    cell_keys = ["group", "band", "row", "column"]
    left = F.col("left")
    block = F.col("block")
    n_replicas = F.when(left, F.col("n_columns")).otherwise(F.col("n_rows"))
    replicated = (
        block_members.withColumn(
            "facing", F.explode(F.sequence(F.lit(0), n_replicas - 1))
        )
        .withColumn(
            "row", F.when(left, block % F.col("n_rows")).otherwise(F.col("facing"))
        )
        .withColumn(
            "column",
            F.when(left, F.col("facing")).otherwise(block % F.col("n_columns")),
        )
    )
    blocks = (
        repartition_by_keys(replicated, *cell_keys)
        .groupBy(*cell_keys, left, block)
        .agg(F.collect_list(F.struct(*fields)).alias("members"))
    )
    # Split the two sides only after aggregating, so they share one shuffle.
    is_left = F.col("members")[0]["left"]
    left_blocks = blocks.where(is_left).select(
        *cell_keys, F.col("members").alias("lefts")
    )
    paired = blocks.where(~is_left).join(left_blocks.hint("merge"), cell_keys)
    return paired.select("group", "band", F.concat("lefts", "members").alias("members"))


def _find_roots(edges: DataFrame) -> DataFrame:
    """Return the component ``root`` of each ``node`` in ``edges``. Small edge counts use one pass, not contraction."""
    if edges.count() > LINKS_PER_TASK:
        return materialize(connected_components(edges))
    return materialize(
        edges.coalesce(1).mapInArrow(roots_of_links, "node bigint, root bigint")
    )
