"""SetSketch (Ertl, 2021): registers that hold truncated logarithms of exponentially distributed minima.

Register ``i`` of a set is the maximum of ``floor(1 - log_b h_i(x))`` over its elements ``x``. The sketch of a union is
the element-wise maximum of the input sketches. The probability that two sets collide in a register is at least their
Jaccard similarity, so registers support LSH banding. Counting the registers in which each sketch is greater gives a
likelihood function for the similarity.
"""

import numpy as np
import pyarrow as pa

from footfall.llm.arrays import (
    GOLDEN,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from footfall.llm.words import TokenizedTexts, hash_ngrams, hash_words

BASE = 1.001
RATE = 20
REGISTER_DTYPE = np.dtype("<u2")
CACHED_ELEMENTS = 1 << 16
# Search grid for the maximum likelihood estimate, as fractions of the highest possible similarity.
TRIAL_FRACTIONS = np.linspace(0, 1, 41)


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``shingle_size``-word shingles, and their offsets.

    ASCII letters are lowercased. A shorter text produces one shingle, and a text without words produces none.
    """
    words = TokenizedTexts(texts, fold_case=True)
    padding = np.where(words.counts > 0, np.maximum(shingle_size - words.counts, 0), 0)
    hashes = np.insert(hash_words(words.flat), np.repeat(words.offsets[1:], padding), 0)
    n_shingles = np.maximum(words.counts + padding - shingle_size + 1, 0)
    shingles = hash_ngrams(hashes, shingle_size)[
        concat_ranges(lengths_to_offsets(words.counts + padding)[:-1], n_shingles)
    ]

    offsets = lengths_to_offsets(n_shingles)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = run_start_mask(shingles)
    is_first[offsets[:-1][n_shingles > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def sketch(elements: np.ndarray, offsets: np.ndarray, n_registers: int) -> np.ndarray:
    """Compute one row of registers per set of hashes. An empty set gets all zeros.

    The transform from uniform to exponential values is monotonic, so it is applied only to the minima.
    """
    multipliers = (
        mix64(np.arange(1, n_registers + 1, dtype=np.uint64) * GOLDEN).astype(np.uint32)
        | 1
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    min_hashes = np.full(
        (n_registers, len(non_empty)), np.iinfo(np.uint32).max, np.uint32
    )
    for chunk_start in range(0, len(elements), CACHED_ELEMENTS):
        chunk = (
            elements[chunk_start : chunk_start + CACHED_ELEMENTS].astype(np.uint32) | 1
        )
        set_slice = slice(
            np.searchsorted(starts, chunk_start, "right") - 1,
            np.searchsorted(starts, chunk_start + len(chunk)),
        )
        local_starts, uniform = np.maximum(
            starts[set_slice] - chunk_start, 0
        ), np.empty_like(chunk)
        minima = [
            np.minimum.reduceat(np.multiply(chunk, factor, out=uniform), local_starts)
            for factor in multipliers
        ]
        np.minimum(min_hashes[:, set_slice], minima, out=min_hashes[:, set_slice])

    exponential = -np.log1p(-(min_hashes.T / 2**32)) / RATE
    registers = np.zeros((len(offsets) - 1, n_registers), REGISTER_DTYPE)
    registers[non_empty] = np.clip(
        np.floor(1 - np.log(exponential) / np.log(BASE)),
        0,
        np.iinfo(REGISTER_DTYPE).max,
    )
    return registers


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of their union."""
    return np.maximum(left, right)


class JointEstimate:
    """Maximum likelihood estimate of Jaccard similarity for pairs of non-empty sets, from their registers and sizes."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ):
        self.n_greater = (left > right).sum(axis=1)[:, None]
        self.n_less = (left < right).sum(axis=1)[:, None]
        self.n_equal = left.shape[1] - self.n_greater - self.n_less
        self.share = (left_size / (left_size + right_size))[:, None]

        grid = (np.minimum(left_size, right_size) / np.maximum(left_size, right_size))[
            :, None
        ] * TRIAL_FRACTIONS
        log_likelihoods = self._log_likelihood(grid)
        self.best_likelihood = log_likelihoods.max(axis=1)
        self.similarity = grid[np.arange(len(grid)), log_likelihoods.argmax(axis=1)]

    def shortfall(self, threshold: float) -> np.ndarray:
        """Return how many standard deviations the similarity is below ``threshold``, based on the likelihood ratio.

        The result is 0 for estimates at or above the threshold.
        """
        log_ratio = self.best_likelihood - self._log_likelihood(threshold)[:, 0]
        return np.where(
            self.similarity >= threshold, 0, np.sqrt(2 * np.maximum(log_ratio, 0))
        )

    def _log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        p_greater = _greater_register_probability(
            self.share - (1 - self.share) * similarity
        )
        p_less = _greater_register_probability(1 - self.share - self.share * similarity)
        p_equal = np.maximum(1 - p_greater - p_less, 1e-12)
        return (
            self.n_greater * np.log(p_greater)
            + self.n_less * np.log(p_less)
            + self.n_equal * np.log(p_equal)
        )


def _greater_register_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set has the greater register, given the fraction of the union exclusive to it."""
    return -np.log1p(
        -np.maximum(exclusive_fraction, 1e-12) * (BASE - 1) / BASE
    ) / np.log(BASE)
