import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm import near_dedup, queries
from footfall.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from footfall.llm.set_sketch import JointEstimate, merge, sketch
from footfall.llm.similarity_tiles import DOUBT, SimilarityConfig
from tests.llm.support import (
    make_documents_df,
    lowercase_words,
    make_edge_case_rows,
    generate_text,
    replace_words,
    read_stored_documents,
)
from tests.support.compare import assert_rows
from tests.support.plans import get_plan_text, record_shuffles, measure_shuffle_sizes


def shingles(text, shingle_size):
    words = lowercase_words(text)
    return set(
        zip(*(words[offset:] for offset in range(min(shingle_size, len(words)))))
    )


def brute_force_near_dedup(rows, shingle_size):
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        passes_size_filter = (
            5 * min(len(left), len(right)) >= 4 * max(len(left), len(right)) > 0
        )
        if (
            passes_size_filter
            and right_id not in clusters[left_id]
            and 100 * len(left & right) >= 80 * len(left | right)
        ):
            merged_cluster = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged_cluster, merged_cluster))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(cluster), doc_id == min(cluster))
        for doc_id, cluster in clusters.items()
    ]


def random_elements(seed, *shape):
    return np.random.default_rng(seed).integers(0, 2**64, shape, np.uint64)


def test_query_matches_brute_force(spark, sample_tables):
    assert_rows(
        queries.near_dedup(spark, sample_tables),
        brute_force_near_dedup(read_stored_documents(sample_tables), 2),
    )


@pytest.mark.parametrize("small_tasks", [False, True])
def test_finds_all_duplicates_in_skewed_buckets_and_transitive_chains(
    spark, monkeypatch, small_tasks
):
    if small_tasks:
        monkeypatch.setattr(near_dedup, "BLOCK_LOAD", 40_000)
        monkeypatch.setattr(near_dedup, "LINKS_PER_TASK", 0)
    rng = random.Random(0)
    base_text = generate_text(1, 100)
    chain_words = generate_text(2, 600).split()
    texts = [
        replace_words(base_text, rng.sample(range(1, 99, 3), 7)) for _ in range(300)
    ]
    texts += [
        replace_words(base_text, rng.sample(range(100), 7), f"y{n}-") for n in range(50)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 500, 10)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    expected = brute_force_near_dedup(rows, 2)
    assert 100 < sum(row[3] for row in expected) < 330
    assert_rows(
        find_near_duplicates(
            make_documents_df(spark, rows), SimilarityConfig(shingle_words=2)
        ),
        expected,
    )


def test_shuffle_size_scales_linearly_with_skewed_bucket_size(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_LOAD", 40_000)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    shuffle_sizes = record_shuffles(monkeypatch, near_dedup)

    def measure_shuffle_bytes(n_nodes):
        texts_df = make_documents_df(
            spark, [(n, generate_text(n // 2, 20)) for n in range(n_nodes)]
        ).toDF("node", "text")
        nodes_df = texts_df.withColumn(
            "set", near_dedup._sketch_text("text", SimilarityConfig())
        ).select("node", "text", "set.*")
        bucket_columns = {
            "group": F.col("node") % 1,
            "band": F.lit(0),
            "label": F.col("node"),
            "n_shared": F.col("size"),
        }
        members_df = nodes_df.drop("text").withColumns(bucket_columns)
        candidates_df = nodes_df.select("node", "registers", "text")
        shuffle_sizes.clear()
        edges_df = near_dedup._find_verified_edges(
            members_df, F.lit(True), F.lit(True), candidates_df, SimilarityConfig()
        ).select("a", "b")
        assert_rows(edges_df, [(n, n + 1) for n in range(0, n_nodes, 2)])
        return sum(shuffle_sizes) + sum(
            map(sum, measure_shuffle_sizes(edges_df.distinct()))
        )

    assert measure_shuffle_bytes(800) < 5 * measure_shuffle_bytes(200)


def test_tile_screening_udf_appears_at_most_once_per_plan(spark, monkeypatch):
    plans = []
    original_materialize = near_dedup.materialize

    def record_plan_and_materialize(df):
        plans.append(get_plan_text(df, "simple"))
        return original_materialize(df)

    monkeypatch.setattr(near_dedup, "materialize", record_plan_and_materialize)
    rows = [
        (1, generate_text(1, 100)),
        (2, generate_text(1, 99)),
        (3, generate_text(2, 100)),
    ]
    assert_rows(
        find_near_duplicates(make_documents_df(spark, rows)),
        brute_force_near_dedup(rows, 5),
    )
    assert max(plan.count("ArrowEvalPython [screened(") for plan in plans) == 1


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    rows = [
        (1, "a b c d"),
        (2, "A b c d e"),
        (3, "p q r"),
        (4, "p q r s"),
        (5, "é"),
        (6, "É"),
        (7, "d c b a a"),
    ]
    assert_rows(
        find_near_duplicates(
            make_documents_df(spark, rows), SimilarityConfig(shingle_words=1)
        ),
        brute_force_near_dedup(rows, 1),
    )


def test_edge_case_rows(spark):
    long_near_duplicate = replace_words(
        generate_text(904, 60_000), range(0, 60_000, 100)
    )
    rows = [
        *make_edge_case_rows(),
        (9500, generate_text(901, 69)),
        (9501, long_near_duplicate),
        (9502, "ONE"),
    ]
    docs_df = make_documents_df(spark, rows, extras=True)
    canonical_ids = {
        (None, generate_text(901, 70)): 9500,
        rows[-2]: 9006,
        rows[-1]: 9004,
    }
    expected = [
        (
            row[0],
            len(shingles(row[1], 5)),
            canonical_ids.get(row, row[0]),
            row not in canonical_ids,
        )
        for row in rows
    ]
    assert_rows(find_near_duplicates(docs_df), expected)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"), set(rows) - canonical_ids.keys()
    )


def test_prunes_documents_sharing_only_boilerplate_before_pairing(spark):
    rows = [
        (n, f"{generate_text(0, 200)} {generate_text(n, 80)}") for n in range(1, 100)
    ] + [(0, generate_text(0, 200))]
    nodes_df = (
        make_documents_df(spark, rows)
        .toDF("node", "text")
        .withColumn("size", F.size(F.split("text", " ")) - 4)
    )
    assert_rows(
        near_dedup._count_shared_shingles(nodes_df, SimilarityConfig()), [(0, 196)]
    )


def test_merged_sketches_equal_sketch_of_union():
    elements = random_elements(0, 150_000)
    left_sketch, empty_sketch, right_sketch = sketch(
        elements, np.array([0, 100_000, 100_000, 150_000]), 64
    )
    assert (
        merge(left_sketch, right_sketch)
        == sketch(elements, np.array([0, 150_000]), 64)[0]
    ).all() and not empty_sketch.any()


@pytest.mark.parametrize(
    ("n_own", "n_common", "n_other"), [(1, 8, 1), (0, 400, 100), (150, 200, 150)]
)
def test_jaccard_estimate_and_band_collision_rate_match_theory(
    n_own, n_common, n_other
):
    unions = random_elements(1, 1_000, n_own + n_common + n_other)
    sides = [unions[:, : n_own + n_common], unions[:, n_own:]]
    left_sketches, right_sketches = (
        sketch(side.ravel(), np.arange(1_001) * side.shape[1], 160) for side in sides
    )
    estimate = JointEstimate(
        left_sketches,
        right_sketches,
        *(np.full(1_000, side.shape[1]) for side in sides),
    )
    true_jaccard = n_common / unions.shape[1]
    assert (
        abs(estimate.similarity.mean() - true_jaccard) < 0.01
        and estimate.similarity.std() < 0.05
    )
    assert (estimate.shortfall(0.8) < DOUBT).mean() == pytest.approx(
        float(true_jaccard >= 0.8), abs=0.002
    )
    assert (left_sketches == right_sketches).reshape(-1, 5).all(
        axis=1
    ).mean() == pytest.approx(true_jaccard**5, abs=0.015)


def test_rejects_lsh_config_with_low_recall():
    with pytest.raises(ValueError, match="miss"):
        SimilarityConfig(percent=50)


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
