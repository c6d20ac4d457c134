import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from footfall.llm import queries
from footfall.llm.decision_list import DecisionList, Threshold, learn_decision_list
from footfall.llm.quality_rules import apply_rules, learn_rules
from footfall.llm.tables import read_table, read_texts
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_documents,
    split_words,
)
from tests.support.compare import assert_rows
from tests.support.plans import get_plan_text

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_query_matches_brute_force(spark, sample_tables):
    result_df = queries.quality_rules(spark, sample_tables)
    assert_rows(
        result_df.select(BASE_COLUMNS),
        [
            brute_force_quality_metrics(*row)
            for row in read_stored_documents(sample_tables)
        ],
    )
    assert result_df.where("base_failed AND kept").isEmpty()


def test_edge_case_rows_and_labels(spark):
    half_repeated_text = (
        f"{generate_text(1, 15)} a {generate_text(1, 15)} {generate_text(2, 29)}"
    )
    rows = [
        *make_edge_case_rows(),
        (1, "a b\n \n \na b\na b \n<#>"),
        (2, half_repeated_text),
        (3, generate_text(3, 49)),
        (4, generate_text(4, 50)),
    ]
    docs_df = make_documents_df(spark, rows, extras=True)
    labels_df = spark.createDataFrame(
        [(None, 0), (4, None), (2, 0), (2, 1), (9005, 1)], "doc_id bigint, quality int"
    )
    rules = learn_rules(docs_df, labels_df)
    assert rules == DecisionList(())
    expected = [
        (*metrics, not metrics[-1])
        for metrics in (brute_force_quality_metrics(*row) for row in rows)
    ]
    assert_rows(apply_rules(docs_df, rules).select(*BASE_COLUMNS, "kept"), expected)


def test_rules_generalize_to_held_out_documents(spark, large_tables):
    docs_df = read_texts(spark, large_tables, "documents")
    labels_df = read_table(spark, large_tables, "labels")
    rules = learn_rules(docs_df, labels_df.where("doc_id % 2 = 0"), max_labelled=1_000)
    held_out_df = (
        apply_rules(docs_df, rules)
        .where("NOT base_failed")
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
    )
    retention_rates = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.05
    assert 1 <= len(rules.rules) <= 6


def test_learner_finds_conjunctions_in_noisy_labels():
    rng = np.random.default_rng(1)
    features = dict(zip("abcd", rng.random((4, 6_000))))
    true_labels = (features["a"] > 0.7) & (features["b"] <= 0.4) | (features["c"] > 0.9)
    rules = learn_decision_list(
        features, true_labels ^ (rng.random(6_000) < 0.02)
    ).rules
    predictions = np.any(
        [
            np.all(
                [condition.holds(features[condition.statistic]) for condition in rule],
                axis=0,
            )
            for rule in rules
        ],
        axis=0,
    )
    assert (predictions == true_labels).mean() > 0.985 and len(rules) <= 8


def test_reports_first_matching_rule(spark):
    rules = DecisionList(
        [
            [Threshold("id", True, 2), Threshold("id", False, 3)],
            [Threshold("id", True, 1)],
        ]
    )
    matched_rules = [
        row[0] for row in spark.range(1, 5).select(rules.first_match()).collect()
    ]
    assert matched_rules == [None, "id > 1", "id > 2 AND id <= 3", "id > 1"]


def test_filtering_uses_single_scan_and_computes_each_statistic_once(
    spark, sample_tables
):
    rules = DecisionList([[Threshold("repeat_word_share", True, 0.3)]])
    plan = get_plan_text(
        apply_rules(read_table(spark, sample_tables, "documents"), rules).where("kept")
    )
    assert (
        not re.search("Python|Arrow|Exchange", plan) and plan.count("arrays_zip(") == 1
    )


def test_empty_tables(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        apply_rules(
            docs_df,
            learn_rules(
                docs_df, spark.createDataFrame([], "doc_id bigint, quality int")
            ),
        ).collect()
        == []
    )
