"""Word tokenization and hashing. Words are delimited by ASCII whitespace, and a null text has no words."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    GOLDEN,
    get_byte_buffers,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 2 << 20
BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def split_words(text: Column | str) -> Column:
    """Split a text into an array of words."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def iter_chunk_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slice a batch into evenly sized chunks of whole texts, up to about ``limit`` bytes each, to bound task memory."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    n_chunks = offsets[-1] // limit + 1
    starts = np.flatnonzero(
        run_start_mask(offsets[:-1] * n_chunks // max(offsets[-1], 1))
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def iter_text_chunks(
    batches: Iterable[pa.Array], limit: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield a task's texts in chunks defined by :func:`iter_chunk_slices`, replacing nulls with empty strings."""
    for texts in batches:
        for chunk_slice in iter_chunk_slices(texts, limit):
            yield texts[chunk_slice].fill_null("")


class TokenizedTexts:
    """A batch of texts tokenized into one ``flat`` word array, with per-text ``offsets`` and word ``counts``."""

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        """Tokenize ``texts``. ``fold_case`` lowercases ASCII letters only."""
        texts = texts.fill_null("")
        tokens = pc.ascii_split_whitespace(
            pc.ascii_lower(texts) if fold_case else texts
        )
        non_empty = pc.binary_length(tokens.values).to_numpy() > 0
        self.flat = (
            tokens.values if non_empty.all() else tokens.values.filter(non_empty)
        )
        self.offsets = lengths_to_offsets(non_empty)[tokens.offsets.to_numpy()]
        self.counts = np.diff(self.offsets)


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word, deterministic across tasks. Words are read in 8-byte blocks."""
    data, offsets = get_byte_buffers(words)
    block_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    starts, lengths = offsets[:-1], np.diff(offsets)
    hashes = (
        mix64(block_view[starts] & BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN
    )

    long_word_indices = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_word_indices] - 1) // 8
    block_offsets = 8 * concat_ranges(1, n_extra_blocks)
    word_indices = np.repeat(long_word_indices, n_extra_blocks)
    extra_blocks = (
        block_view[starts[word_indices] + block_offsets]
        & BYTE_MASKS[np.minimum(lengths[word_indices] - block_offsets, 8)]
    )
    np.add.at(
        hashes, word_indices, mix64(mix64(extra_blocks) + block_offsets.view(np.uint64))
    )
    return hashes


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every complete window of ``ngram_size`` consecutive words."""
    ngram_count = max(len(word_hashes) - ngram_size + 1, 0)
    ngram_hashes = word_hashes[:ngram_count].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= GOLDEN
        ngram_hashes += word_hashes[offset : offset + ngram_count]
    return mix64(ngram_hashes)
