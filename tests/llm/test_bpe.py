import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from footfall.llm import queries
from footfall.llm.bpe import decode_ids, encode_documents, encode_text, load_tokenizer
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    sha256,
    read_stored_documents,
)
from tests.support.compare import assert_rows


@pytest.fixture(scope="module")
def ours(spark):
    return queries.load_default_tokenizer(
        spark, f"file://{os.environ['TOKENIZER_DIR']}"
    )


@pytest.fixture(scope="module")
def by_library():
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )

    def round_trip(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return ids, tokenizer.decode(ids, skip_special_tokens=False)

    return round_trip


def assert_matches_reference(tokenizer, reference_round_trip, texts):
    ids = tokenizer.encode(pa.array(texts))
    for text, *actual in zip(
        texts, ids.to_pylist(), tokenizer.decode(ids).to_pylist(), strict=True
    ):
        assert tuple(actual) == reference_round_trip(text), repr(text)


def test_query_matches_reference_tokenizer(spark, sample_tables, by_library):
    rows = [
        (doc_id, *by_library(text))
        for doc_id, text in read_stored_documents(sample_tables)
    ]
    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in rows
    ]
    assert_rows(queries.bpe_round_trip(spark, sample_tables), expected)


def test_matches_reference_across_unicode_planes(ours, by_library):
    code_points = [
        *range(0x2100),
        *range(0x2100, 0xD800, 37),
        *range(0xE000, 0x110000, 997),
    ]
    assert_matches_reference(
        ours, by_library, [f"{c} a{c}b 1{c}!{c}'s{c}{c}" for c in map(chr, code_points)]
    )


def test_matches_reference_on_fuzzed_text(ours, by_library):
    rng = random.Random(0)
    fragments = [
        *"aaeEnt'' \n!.<>|/09İΣß́ ̸\x1c😀한",
        "'LL",
        "</w>",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "the",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4_000)]
    repeated_texts = [unit * n for unit in ("a", "!", "ha", "😀") for n in range(70)]
    assert_matches_reference(
        ours,
        by_library,
        [*texts, *repeated_texts, "".join(rng.choices("etaoinshr", k=20_000))],
    )


def test_no_token_spans_a_forced_boundary(ours, by_library):
    word = "qéx漢字zßq"
    _, boundaries = ours.merges.fragments(pa.array([word]))
    token_ends = np.cumsum(
        [len(token.removesuffix("</w>")) for token in by_library(word)[1].split(" ")]
    )
    assert boundaries.sum() > 2 and set(np.flatnonzero(boundaries) + 1) <= set(
        token_ends
    )


def test_edge_case_rows(spark, ours, by_library):
    expected = [
        (doc_id, len(by_library(text)[0]), *by_library(text))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows(
        encode_documents(
            make_documents_df(spark, make_edge_case_rows(), extras=True), ours
        ),
        expected,
    )


def test_readable_round_trip_and_unknown_ids(spark, ours):
    docs_df = make_documents_df(
        spark, [(1, "Überraschung,  😀<|endoftext|>it's"), (2, None)]
    )
    decoded_df = docs_df.select(
        "doc_id", decode_ids(encode_text("text", ours), ours, readable=True)
    )
    assert_rows(decoded_df, [(1, "überraschung , 😀 <|endoftext|> it 's"), (2, "")])
    assert ours.decode(
        pa.array([[0, -1, 10**6, None, 1], None], pa.list_(pa.int32()))
    ).to_pylist() == ['! "', ""]


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        load_tokenizer(spark, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


def test_empty_input(spark, ours):
    assert encode_documents(make_documents_df(spark, []), ours).collect() == []
    assert ours.encode(pa.array(["", " "])).to_pylist() == [[], []]
