import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from footfall.llm.quality_classifier import (
    CoTrainingConfig,
    co_train,
    build_document_views,
    drop_low_quality,
    score_quality,
)
from footfall.llm.quality_views import Examples, ViewClassifier
from footfall.llm.tables import read_table, read_texts
from footfall.storage.scratch import materialize
from tests.llm.support import make_documents_df, make_edge_case_rows, generate_text
from tests.support.compare import assert_rows


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def test_scores_are_accurate_and_calibrated_on_held_out_labels(spark, large_tables):
    labels_df = read_table(spark, large_tables, "labels")
    scored_df = score_quality(
        read_texts(spark, large_tables, "documents"), labels_df.where("doc_id % 4 = 0")
    )
    held_out_df = scored_df.join(labels_df.where("doc_id % 4 > 0"), "doc_id")
    positive_rates = dict(
        held_out_df.groupBy("quality")
        .agg(F.avg((F.col("score") >= 0.5).cast("int")))
        .collect()
    )
    assert positive_rates[1] > 0.99 and positive_rates[0] < 0.05
    retention_rates = dict(
        held_out_df.where("quality = 1")
        .groupBy("toxic")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert retention_rates[0] > 0.99 and retention_rates[1] < 0.45
    assert (
        abs(held_out_df.agg(F.avg(F.col("toxic_score") - F.col("toxic"))).first()[0])
        < 0.03
    )
    for score_column in ("text_score", "metadata_score", "score"):
        assert (
            abs(
                held_out_df.agg(F.avg(F.col(score_column) - F.col("quality"))).first()[
                    0
                ]
            )
            < 0.03
        )
    assert scored_df.count() == 10_000


def test_text_view_learns_unlabelled_low_quality_pattern_from_metadata(spark):
    rng = random.Random(0)

    def generate_numeric_text():
        return " ".join(str(rng.randrange(10**6)) for _ in range(60))

    rows = [(n, generate_text(n, 60), "library") for n in range(400)]
    rows += [
        (
            n,
            generate_text(n, 60).upper() if n < 500 else generate_numeric_text(),
            "farm",
        )
        for n in range(400, 800)
    ]
    views_df = materialize(
        build_document_views(
            spark.createDataFrame(rows, "doc_id bigint, text string, source string")
        )
    )
    labels_df = create_labels_df(spark, [(n, int(n < 400)) for n in range(300, 500)])
    unseen_df = build_document_views(
        spark.createDataFrame(
            [(0, generate_numeric_text(), "new")],
            "doc_id bigint, text string, source string",
        )
    )

    baseline_model, co_trained_model = (
        co_train(
            views_df, labels_df, settings=CoTrainingConfig(exchanges=n, confidence=0.9)
        )
        for n in (0, 2)
    )
    baseline_score, co_trained_score = (
        unseen_df.select(model.scores()["text_score"]).first()[0]
        for model in (baseline_model, co_trained_model)
    )
    assert baseline_score > 0.5 > co_trained_score
    assert (
        min(co_trained_model.n_taught.values())
        > 0
        == max(baseline_model.n_taught.values())
    )


def test_drops_toxic_documents_regardless_of_length(spark):
    # The insults are synthetic test data.
    toxic_text = "Snarfwit! (blorgface), dungleworm."
    rows = [
        (
            n,
            f"{generate_text(n, 5_000 if n >= 296 else 60 + n)} {'' if n % 4 else toxic_text}",
        )
        for n in range(304)
    ]
    label_rows = [(n, 1, int(n % 4 == 0)) for n in range(200)] + [(201, 1, None)]
    labels_df = spark.createDataFrame(
        label_rows, "doc_id bigint, quality int, toxic int"
    )
    filtered_df = drop_low_quality(
        make_documents_df(spark, rows),
        labels_df,
        settings=CoTrainingConfig(exchanges=1),
    )
    assert_rows(filtered_df.select("doc_id"), [(n,) for n in range(304) if n % 4])


def test_scoring_and_filtering_agree_on_edge_case_rows(spark):
    rows = [
        (
            n,
            (
                generate_text(n, 40 + n)
                if n % 2
                else generate_text(n, 40 + n).replace(" ", "### ")
            ),
        )
        for n in range(60)
    ] + make_edge_case_rows()
    docs_df = make_documents_df(spark, rows, extras=True).withColumn(
        "source", F.when(F.col("doc_id") % 3 == 0, "a")
    )
    labels_df = create_labels_df(
        spark,
        [(n, n % 2) for n in (*range(40), 1, 9005)] + [(None, 1), (41, None), (777, 0)],
    )
    scored_rows = score_quality(
        docs_df, labels_df, settings=CoTrainingConfig(exchanges=1)
    ).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert all(
        row.kept == row.doc_id % 2 for row in scored_rows if row.doc_id in range(60)
    )

    filtered_df = drop_low_quality(
        docs_df, labels_df, settings=CoTrainingConfig(exchanges=1)
    )
    assert filtered_df.columns == docs_df.columns
    assert_rows(
        filtered_df.select("doc_id"), [(row.doc_id,) for row in scored_rows if row.kept]
    )


def test_keeps_all_documents_with_single_class_labels(spark):
    scored_df = score_quality(
        make_documents_df(spark, [(1, "a"), (2, None)]),
        create_labels_df(spark, [(1, 0)]),
    )
    assert_rows(
        scored_df, [(1, 0.5, 0.5, 0.5, 0.0, True), (2, 0.5, 0.5, 0.5, 0.0, True)]
    )


def test_empty_tables(spark):
    assert (
        score_quality(
            make_documents_df(spark, []), create_labels_df(spark, [])
        ).collect()
        == []
    )


def test_fit_peak_memory_is_a_small_multiple_of_term_array_size():
    rng = np.random.default_rng(0)
    examples = Examples(
        rng.random((5_000, 3)),
        rng.integers(0, 20_000, 2_000_000, np.int32),
        np.full(5_000, 400),
    )
    tracemalloc.start()
    try:
        ViewClassifier.fit(examples, rng.random(5_000) < 0.7)
        current_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes - current_bytes < 4.5 * examples.terms.nbytes
