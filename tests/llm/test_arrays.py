import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.arrays import (
    lengths_to_offsets,
    encode_varints,
    segment_sums,
    decode_varints,
)
from footfall.llm.words import TokenizedTexts, iter_text_chunks, hash_words
from tests.llm.support import split_words

TEXTS = st.lists(
    st.none() | st.text("ab\x00é😀 \t\n\x0b\x0c\r\x1c\x85\xa0", max_size=40)
)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2**56), max_size=20)))
def test_varints_round_trip_and_segment_sums_match(sequences):
    offsets = lengths_to_offsets(
        np.array([len(sequence) for sequence in sequences], int)
    )
    values = np.array([value for sequence in sequences for value in sequence], np.int64)
    encoded = encode_varints(offsets, values)
    assert [
        decode_varints(encoded[row : row + 1]).tolist() for row in range(len(encoded))
    ] == sequences
    assert segment_sums(values, offsets).tolist() == list(map(sum, sequences))


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokenizes_on_ascii_whitespace_only_and_hashes_words_consistently(texts):
    tokenized = TokenizedTexts(pa.array(["skipped text", *texts], pa.string())[1:])
    words = tokenized.flat.to_pylist()
    assert words == [word for text in texts for word in split_words(text)]
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = hash_words(tokenized.flat).tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(words, hashes)))


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 200))
def test_chunks_contain_each_text_exactly_once(texts, chunk_size):
    chunks = iter_text_chunks([pa.array(texts, pa.string())], chunk_size)
    assert [text for chunk in chunks for text in chunk.to_pylist()] == [
        text or "" for text in texts
    ]
