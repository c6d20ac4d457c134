import random
import re
from itertools import combinations

import numpy as np
import pytest

from footfall.llm import queries
from footfall.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    replace_words,
    read_stored_documents,
    read_stored_rows,
)
from tests.support.compare import assert_rows


def tokens(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def make_benchmark_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id bigint, text string")


def brute_force_overlaps(text, item):
    """Return whether any alignment of the two texts has at least 11 matches in a 13-token window."""
    match_matrix = np.equal.outer(
        np.array(tokens(text), object), np.array(tokens(item), object)
    )
    diagonals = (
        np.diagonal(match_matrix, offset)
        for offset in range(1 - len(match_matrix), match_matrix.shape[1])
    )
    return any(np.convolve(diagonal, np.ones(13)).max() >= 11 for diagonal in diagonals)


def test_query_flags_exactly_the_documents_with_benchmark_overlap(spark, sample_tables):
    def extract_ngrams(text):
        return set(zip(*(tokens(text)[offset:] for offset in range(8))))

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(text)
            for (text,) in read_stored_rows(sample_tables, "benchmark", "text")
        )
    )
    expected = [
        (doc_id, not benchmark_ngrams.isdisjoint(extract_ngrams(text)))
        for doc_id, text in read_stored_documents(sample_tables)
    ]
    assert_rows(
        queries.decontamination(spark, sample_tables).select("doc_id", "contaminated"),
        expected,
    )


def test_detects_overlap_with_two_substitutions_but_not_three(spark):
    item = generate_text(1, 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (n, f"{generate_text(n + 10, n % 3)} {replace_words(item, positions)}")
        for n, positions in enumerate(substitutions)
    ]
    flagged_df = flag_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark, [item])
    )
    assert_rows(
        flagged_df.select("doc_id", "contaminated"),
        [(n, len(positions) == 2) for n, positions in enumerate(substitutions)],
    )


def test_multi_block_benchmark_matches_brute_force_on_small_vocabulary(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(13, 50))) for _ in range(156)]
    rows = list(enumerate(texts[6:]))
    items = texts[:6]
    matches_by_doc = [
        [n for n, item in enumerate(items) if brute_force_overlaps(text, item)]
        for _, text in rows
    ]
    assert 20 < sum(map(bool, matches_by_doc)) < 130
    flagged_df = flag_contaminated(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        block_tokens=120,
    )
    expected = [
        (doc_id, len(item_ids), min(item_ids, default=None))
        for doc_id, item_ids in enumerate(matches_by_doc)
    ]
    assert_rows(flagged_df.select("doc_id", "n_items", "item_id"), expected)


def test_spans_short_items_and_edge_case_rows(spark):
    item = generate_text(1, 30)
    short_item = generate_text(2, 7)
    long_text = generate_text(3, 200_000)
    benchmark_df = make_benchmark_df(spark, [item, item, short_item, "one", "", None])
    contaminated_cases = {
        (1, f"a b {item.upper().replace(' ', ',\n')} c {item}"): (
            1,
            0,
            60,
            [(2, 32), (33, 63)],
        ),
        (2, f"{long_text} {short_item}"): (1, 2, 7, [(200_000, 200_007)]),
        (9005, item): (1, 0, 30, [(0, 30)]),
        (None, f"{short_item} {item}"): (2, 0, 37, [(0, 37)]),
    }
    clean_rows = [*make_edge_case_rows(), (3, replace_words(short_item, [6]))]
    docs_df = make_documents_df(spark, [*contaminated_cases, *clean_rows], extras=True)
    expected = [
        (doc_id, True, *overlap) for (doc_id, _), overlap in contaminated_cases.items()
    ]
    assert_rows(
        flag_contaminated(docs_df, benchmark_df),
        expected + [(doc_id, False, 0, None, 0, []) for doc_id, _ in clean_rows],
    )

    decontaminated_df = drop_contaminated(docs_df, benchmark_df)
    assert decontaminated_df.columns == docs_df.columns
    assert_rows(decontaminated_df.select("doc_id", "text"), clean_rows)


def test_rejects_masks_that_could_miss_a_window():
    with pytest.raises(ValueError, match="miss"):
        OverlapConfig(masks=("111111",))


def test_empty_tables(spark):
    assert (
        flag_contaminated(
            make_documents_df(spark, []),
            make_benchmark_df(spark, [generate_text(1, 20)]),
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, generate_text(1, 20))]),
            make_benchmark_df(spark, []),
        ).count()
        == 1
    )
