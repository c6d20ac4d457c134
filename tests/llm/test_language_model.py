import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm import backoff_automaton, queries
from footfall.llm.language_model import score_documents
from tests.llm.support import (
    make_documents_df,
    lowercase_words,
    make_edge_case_rows,
    read_stored_documents,
)
from tests.support.compare import assert_rows

END_TOKEN = " "


def reference_language_model(rows, is_training_doc, order, discount=0.75):
    """Score documents using the textbook recursive definition of the interpolated n-gram model, without an automaton."""

    def extract_longest_ngrams(text):
        tokens = [END_TOKEN, *lowercase_words(text), END_TOKEN]
        return [
            tuple(tokens[max(end - order, 0) : end])
            for end in range(2, len(tokens) + 1)
        ]

    training_ngrams = [
        ngram
        for doc_id, text in rows
        if is_training_doc(doc_id)
        for ngram in extract_longest_ngrams(text)
    ]
    ngram_counts = Counter(
        ngram[start:] for ngram in training_ngrams for start in range(len(ngram))
    )
    context_counts = Counter()
    distinct_successors = Counter(ngram[:-1] for ngram in ngram_counts)
    for ngram, count in ngram_counts.items():
        context_counts[ngram[:-1]] += count

    def compute_probability(ngram):
        context = ngram[:-1]
        if not context:
            return (ngram_counts[ngram] + 0.5) / (
                len(training_ngrams) + 0.5 * (distinct_successors[()] + 1)
            )
        if not context_counts[context]:
            return compute_probability(ngram[1:])
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * distinct_successors[context] * compute_probability(ngram[1:])
        ) / context_counts[context]

    for doc_id, text in rows:
        ngrams = extract_longest_ngrams(text)
        n_in_vocab = sum(ngram_counts[ngram[-1:]] > 0 for ngram in ngrams)
        unigram_score, score = (
            math.fsum(
                math.log10(compute_probability(ngram[start:])) for ngram in ngrams
            )
            for start in (-1, 0)
        )
        yield doc_id, not is_training_doc(doc_id), len(ngrams), n_in_vocab, len(
            training_ngrams
        ), unigram_score, score


def test_query_matches_reference_model(spark, sample_tables):
    expected = reference_language_model(
        read_stored_documents(sample_tables),
        lambda doc_id: zlib.crc32(b"%d" % doc_id) % 5 != 1,
        3,
    )
    assert_rows(queries.lm_scoring(spark, sample_tables), expected)


@pytest.mark.parametrize("order", [1, 2, 5])
def test_matches_reference_with_multiple_blocks_and_edge_case_rows(spark, order):
    rng = random.Random(order)
    rows = [
        (n, " ".join(rng.choices("aAbcÉé", k=rng.randrange(12)))) for n in range(300)
    ] + make_edge_case_rows(20_000)
    scored_df = score_documents(
        make_documents_df(spark, rows, extras=True),
        F.col("doc_id") % 3 != 0,
        order,
        block_bytes=300,
    )
    assert_rows(
        scored_df,
        reference_language_model(
            rows, lambda doc_id: doc_id is not None and doc_id % 3 != 0, order
        ),
    )


def test_probabilities_sum_to_one_and_favour_training_word_order(spark):
    texts = [""]
    for _ in range(8):
        texts = [
            "",
            *(f"{word} {text}" for word in ("a", "b", "unknown") for text in texts),
        ]
    rows = [*enumerate(texts), *[(-1, "a b")] * 20, (-2, "b"), *[(-3, "")] * 40]
    scores = dict(
        score_documents(make_documents_df(spark, rows), F.col("doc_id") < 0)
        .select("doc_id", "score")
        .collect()
    )
    assert 0.999 < sum(10 ** scores[n] for n in range(len(texts))) <= 1
    assert scores[texts.index("a b ")] > scores[texts.index("b a ")] + 2


def test_empty_training_set_and_empty_table(spark):
    assert_rows(
        score_documents(make_documents_df(spark, [(1, "a b")]), F.lit(False)),
        [(1, True, 3, 0, 0, 0.0, 0.0)],
    )
    assert score_documents(make_documents_df(spark, []), F.lit(True)).collect() == []


def test_ngram_ids_follow_sort_order_and_reconstruct_tokens():
    tokens = np.array([0, 3, 2, 3, 2, 1, 0, 0, 3, 2, 0], np.int32)
    _, bigrams, trigrams = backoff_automaton.extract_ngrams(
        tokens, np.arange(1, 5, dtype=np.uint64), 3
    )
    bigram_tokens = list(zip(bigrams.history, bigrams.word))
    assert bigram_tokens == sorted(set(zip(tokens, tokens[1:])))
    assert np.flatnonzero(trigrams.at < 0).tolist() == [0, 1, 7, 8]
    for end in np.flatnonzero(trigrams.at >= 0):
        trigram_id = trigrams.at[end]
        assert (
            *bigram_tokens[trigrams.history[trigram_id]],
            trigrams.word[trigram_id],
        ) == tuple(tokens[end - 2 : end + 1])
        assert bigram_tokens[trigrams.shorter[trigram_id]] == tuple(
            tokens[end - 1 : end + 1]
        )


@pytest.mark.parametrize("largest", [9, 2**60 - 1, 2**60])
def test_sort_tracks_positions_with_and_without_bit_packing(largest):
    values, positions = backoff_automaton._sort_with_positions(
        np.array([largest, 0, 5]), np.array([1, 4, 7])
    )
    assert (values.tolist(), positions.tolist()) == ([0, 5, largest], [4, 7, 1])
