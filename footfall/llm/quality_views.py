"""Feature extraction for the quality classifier's two document views, and the per-view classifier.

A view consists of ``measures``, a fixed-length vector of dense features, and ``terms``, a set of 22-bit hashed features.
The text view is built from the content. The metadata view uses the page's source and layout, but none of its words.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    as_lists,
    as_structs,
    get_byte_buffers,
    run_start_mask,
    list_lengths,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from footfall.llm.words import TokenizedTexts, iter_text_chunks, hash_ngrams, hash_words

VIEW_TYPE = "struct<measures: array<float>, terms: array<int>>"
TERM_BITS = 22
N_TERMS = 1 << TERM_BITS
PUNCTUATION = b".,;:?'\"()-"
# Uppercase letters, digits, punctuation and other symbols. All remaining bytes are treated as letters.
BYTE_CLASSES = (
    bytes(range(65, 91)),
    b"0123456789",
    PUNCTUATION,
    b"!#$%&*+/<=>@[\\]^_`{|}~",
)
# Additive smoothing: ratios include this many extra typical words, so very short texts do not get extreme values.
PLAIN_WORDS = 4
NEWTON_STEPS = 30
EVIDENCE_FOLDS = 5
# Terms that lower the log odds by more than this are not normalised by length, so a few matter even in a long text.
ALARMING = 1.5


def text_view(text: Column | str) -> Column:
    """Extract the hashed distinct words of the full text, plus character class, word length and repetition features."""

    @F.arrow_udf(VIEW_TYPE)
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _text_view(TokenizedTexts(texts)) for texts in iter_text_chunks(batches)
        )

    return extract_features(text)


def _text_view(words: TokenizedTexts) -> pa.StructArray:
    data, word_offsets = get_byte_buffers(words.flat)
    byte_offsets = word_offsets[words.offsets]
    word_lengths = np.diff(word_offsets)
    n_words = words.counts + PLAIN_WORDS
    n_bytes = np.diff(byte_offsets) + 5 * PLAIN_WORDS
    hashes = hash_words(pc.ascii_trim(pc.ascii_lower(words.flat), PUNCTUATION + b"!"))
    doc_prefix = parent_indices(words.counts).view(np.uint64) << 40

    def compute_repeat_ratio(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return segment_sums(~run_start_mask(keys), offsets) / n_words

    n_trigrams = np.maximum(words.counts - 2, 0)
    starts = concat_ranges(words.offsets[:-1], n_trigrams)
    word_keys = doc_prefix | hashes >> 24
    sorted_keys = np.sort(word_keys)
    ratios = [
        *(_class_counts(data, byte_offsets) / n_bytes),
        segment_sums(word_lengths == 1, words.offsets) / n_words,
        (
            segment_sums((word_lengths > 1) & (word_lengths < 4), words.offsets)
            + PLAIN_WORDS / 3
        )
        / n_words,
        segment_sums(word_lengths > 20, words.offsets) / n_words,
        compute_repeat_ratio(word_keys, words.offsets),
        compute_repeat_ratio(sorted_keys, words.offsets),
        compute_repeat_ratio(
            np.sort(doc_prefix[starts] | hash_ngrams(hashes, 3)[starts] >> 24),
            lengths_to_offsets(n_trigrams),
        ),
    ]
    features = np.column_stack(
        [*ratios, np.log(n_words), np.log(n_bytes / n_words)]
    ).astype(np.float32)

    term_keys = sorted_keys >> (40 - TERM_BITS)
    is_first = run_start_mask(term_keys)
    return as_structs(
        measures=as_lists(
            np.arange(len(features) + 1) * features.shape[1], features.ravel()
        ),
        terms=as_lists(
            lengths_to_offsets(is_first)[words.offsets],
            (term_keys[is_first] % N_TERMS).astype(np.int32),
        ),
    )


def _class_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    lookup_table = bytearray(256)
    for class_id, class_bytes in enumerate(BYTE_CLASSES, 1):
        for byte in class_bytes:
            lookup_table[byte] = class_id
    class_ids = np.frombuffer(data.tobytes().translate(lookup_table), np.uint8)
    class_positions = (
        np.flatnonzero(class_ids == i + 1) for i in range(len(BYTE_CLASSES))
    )
    return np.array(
        [np.diff(np.searchsorted(positions, offsets)) for positions in class_positions]
    )


def metadata_view(text: Column | str, fields: Sequence[str]) -> Column:
    """Hash the metadata ``fields``, individually and as a feature cross, and add page size and line count features."""
    log_size = F.log1p(F.zeroifnull(F.octet_length(text)))
    log_lines = F.log1p(
        F.zeroifnull(
            F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
        )
    )
    field_hashes = [F.xxhash64(F.lit(field), field) for field in fields]
    terms = [
        *field_hashes,
        F.xxhash64(F.lit("all"), *field_hashes),
        F.xxhash64(F.round(2 * log_size), F.round(2 * log_lines)),
    ]
    codes = [F.pmod(term, F.lit(N_TERMS)) for term in terms]
    return F.struct(F.array(log_size, log_lines), F.array(*codes)).cast(VIEW_TYPE)


@dataclass(frozen=True)
class Examples:
    """The features of one view for a batch of documents, stored as NumPy arrays."""

    measures: np.ndarray
    terms: np.ndarray
    n_terms: np.ndarray

    @classmethod
    def of(cls, views: pa.StructArray) -> "Examples":
        measures, terms = views.flatten()
        return cls(
            measures.flatten().to_numpy().reshape(len(views), -1),
            terms.flatten().to_numpy(),
            list_lengths(terms),
        )

    def where(self, mask: np.ndarray) -> "Examples":
        return Examples(
            self.measures[mask],
            self.terms[np.repeat(mask, self.n_terms)],
            self.n_terms[mask],
        )

    def look_up(self, codes: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Map each term to the value for its code, defaulting to 0."""
        lookup_table = np.zeros(N_TERMS, values.dtype)
        lookup_table[codes] = values
        return lookup_table[self.terms]

    def with_evidence(self, weights: np.ndarray) -> np.ndarray:
        """Append two features derived from the term ``weights`` to the dense features.

        The first is the smoothed mean weight, with weights below ``-ALARMING`` set to 0. The second is ``log1p`` of
        the total amount by which those weights fall below that threshold.
        """
        offsets = lengths_to_offsets(self.n_terms)
        excess = np.maximum(-weights - ALARMING, 0)
        mean_weight = segment_sums(weights * (excess == 0), offsets) / (
            self.n_terms + PLAIN_WORDS
        )
        return np.column_stack(
            [self.measures, mean_weight, np.log1p(segment_sums(excess, offsets))]
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class Logistic:
    """Logistic regression that clips features to their training range, so no outlier dominates a prediction."""

    low: np.ndarray
    high: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, l2_penalty: float = 1.0
    ) -> "Logistic":
        """Fit the model on standardised features using the damped Newton method."""
        mean = features.mean(axis=0)
        scale = np.maximum(features.std(axis=0), 0.01)
        design = np.column_stack([(features - mean) / scale, np.ones(len(features))])
        penalty = np.diag([l2_penalty] * len(mean) + [0.01])
        beta = np.zeros(design.shape[1])
        for _ in range(NEWTON_STEPS):
            p = sigmoid(design @ beta)
            hessian = (design.T * (p * (1 - p))) @ design + penalty
            step = np.linalg.solve(hessian, design.T @ (labels - p) - penalty @ beta)
            beta += step / max(1, np.abs(step).max())
            if np.abs(step).max() < 1e-6:
                break
        weights = beta[:-1] / scale
        return cls(
            features.min(axis=0),
            features.max(axis=0),
            weights,
            beta[-1] - weights @ mean,
        )

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return (np.clip(features, self.low, self.high) * self.weights).sum(
            axis=1
        ) + self.intercept


@dataclass(frozen=True)
class ViewClassifier:
    """Logistic regression on a view's dense features and the naive Bayes scores of its terms."""

    codes: np.ndarray
    term_weights: np.ndarray
    logistic: Logistic

    @classmethod
    def fit(cls, examples: Examples, labels: np.ndarray) -> "ViewClassifier":
        """Fit the classifier, training the regression on out-of-fold term weights to avoid target leakage."""
        encoded = pc.dictionary_encode(examples.terms)
        codes = encoded.dictionary.to_numpy()
        term_indices = encoded.indices.to_numpy()
        group_ids = 2 * (np.arange(len(labels)) % EVIDENCE_FOLDS) + labels
        n_groups = 2 * EVIDENCE_FOLDS
        n_examples = np.bincount(group_ids, minlength=n_groups).reshape(
            EVIDENCE_FOLDS, 2, 1
        )
        # There are millions of terms, so upcast to the index dtype only one (fold, label) group or fold at a time.
        term_groups = np.repeat(group_ids.astype(np.int8), examples.n_terms)
        counts = np.array(
            [
                np.bincount(term_indices[term_groups == i], minlength=len(codes))
                for i in range(n_groups)
            ]
        )
        counts = counts.reshape(EVIDENCE_FOLDS, 2, len(codes))

        total_counts = counts.sum(axis=0)
        total_examples = n_examples.sum(axis=0)
        oof_weights = np.empty(len(term_indices), np.float32)
        for fold, (fold_counts, fold_examples) in enumerate(zip(counts, n_examples)):
            in_fold = term_groups // 2 == fold
            oof_weights[in_fold] = _term_weights(
                total_counts - fold_counts, total_examples - fold_examples
            )[term_indices[in_fold]]
        logistic = Logistic.fit(examples.with_evidence(oof_weights), labels)
        return cls(codes, _term_weights(total_counts, total_examples), logistic)

    def log_odds(self, examples: Examples) -> np.ndarray:
        return self.logistic.log_odds(
            examples.with_evidence(examples.look_up(self.codes, self.term_weights))
        )


def _term_weights(counts: np.ndarray, n_examples: np.ndarray) -> np.ndarray:
    """Compute each term's smoothed log-likelihood ratio from its counts in the negative and positive examples."""
    class_priors = (n_examples + 1) / (n_examples.sum() + 2)
    negative_counts, positive_counts = counts / class_priors + 10
    return np.log(positive_counts / negative_counts).astype(np.float32)
