import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footfall.llm import queries
from footfall.llm.arrays import lengths_to_offsets
from footfall.llm.fm_index import FmIndex
from footfall.llm.substring_dedup import (
    _find_candidate_passages,
    remove_duplicate_substrings,
)
from footfall.llm.tables import row_key
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    sha256,
    read_stored_documents,
    split_words,
)
from tests.support.compare import assert_rows

SEQUENCES = st.lists(st.lists(st.integers(1, 4), max_size=25), min_size=1, max_size=6)


def brute_force_substring_dedup(rows, width):
    tokenized_docs = [split_words(text) for _, text in rows]
    ngrams_by_doc = [
        [tuple(words[start : start + width]) for start in range(len(words) - width + 1)]
        for words in tokenized_docs
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, tokenized_docs, ngrams_by_doc):
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(width)
        }
        yield doc_id, len(words), len(removed), " ".join(
            word for index, word in enumerate(words) if index not in removed
        )


def flat(sequences):
    return np.array(sum(sequences, []), np.int64), lengths_to_offsets(
        np.array(list(map(len, sequences)))
    )


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES, st.integers(1, 3))
def test_matching_statistics_match_brute_force(
    indexed_seqs, query_seqs, min_occurrences
):
    substring_counts = Counter(
        tuple(seq[i:j])
        for seq in indexed_seqs
        for i in range(len(seq))
        for j in range(i + 1, len(seq) + 1)
    )
    expected = [
        sum(
            substring_counts[tuple(seq[i:j])] >= min_occurrences
            for j in range(i + 1, len(seq) + 1)
        )
        for seq in query_seqs
        for i in range(len(seq))
    ]
    assert (
        FmIndex(*flat(indexed_seqs))
        .matching_statistics(*flat(query_seqs), min_occurrences)
        .tolist()
        == expected
    )


def test_query_matches_brute_force(spark, sample_tables):
    expected = [
        (*row[:3], sha256(row[3]))
        for row in brute_force_substring_dedup(read_stored_documents(sample_tables), 35)
    ]
    assert_rows(queries.substring_dedup(spark, sample_tables), expected)


@pytest.mark.parametrize(
    ("width", "frequent_anchor"), [(1, 5_000), (9, 5_000), (9, 20)]
)
def test_dedup_of_edge_case_and_repetitive_rows_is_independent_of_sharding(
    spark, width, frequent_anchor
):
    rng = random.Random(width)
    rows = [
        (n, " ".join(rng.choices("abA", k=rng.randrange(120)))) for n in range(80)
    ] + make_edge_case_rows()
    deduped_df = remove_duplicate_substrings(
        make_documents_df(spark, rows, extras=True),
        width,
        shard_words=5_000,
        frequent_anchor=frequent_anchor,
    )
    assert_rows(deduped_df.drop("removed"), brute_force_substring_dedup(rows, width))


def test_merges_spans_and_keeps_duplicates_below_min_length(spark):
    long_text = generate_text(1, 80)
    short_text = generate_text(2, 49)
    rows = [
        (1, f"a {long_text} b {short_text} c"),
        (2, f"{short_text} d e {long_text.replace(' ', '\n\t')}"),
    ]
    deduped_df = remove_duplicate_substrings(make_documents_df(spark, rows), 50)
    assert_rows(
        deduped_df.select("doc_id", "removed"), [(1, [(1, 81)]), (2, [(51, 131)])]
    )


def test_phrase_in_every_document_does_not_skew_shards(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 20)} {generate_text(-1_000, 30)} {generate_text(n + 5_000, 20)}",
        )
        for n in range(300)
    ]
    passages = _find_candidate_passages(
        make_documents_df(spark, rows).select(row_key(), "text"), 35, frequent_anchor=20
    )
    assert (
        passages.groupBy("route")
        .agg(F.count_distinct("passage").alias("n"))
        .agg(F.max("n"))
        .first()[0]
        < 20
    )


def test_candidate_passages_scale_linearly_with_duplicate_rows(spark):
    def count_passages(n_copies):
        docs = make_documents_df(
            spark, [(None, generate_text(1, 200))] * n_copies
        ).select(row_key(), "text")
        return _find_candidate_passages(docs, 35, frequent_anchor=5_000).count()

    assert count_passages(200) == 100 * count_passages(2)


def test_empty_table(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []
