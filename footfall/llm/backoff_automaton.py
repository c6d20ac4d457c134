"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003), for one token stream.

Each state is an n-gram history. It has an arc for every word that followed it in training, and a failure arc that backs
off to the history one word shorter. Probabilities are smoothed by interpolated absolute discounting, down to an
additively smoothed unigram model. Only the states and arcs that the stream can reach are built, but their weights come
from corpus-wide counts.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from footfall.llm.arrays import GOLDEN, run_start_mask, mix64

# The end-of-text token. It also serves as the initial history of the next text.
END_TOKEN = 0
ROOT_STATE = 0
LANE_TOKENS = 128


class NGrams(NamedTuple):
    """The distinct n-grams of one order in a stream.

    Each has a corpus-wide hash in ``keys``, its last ``word``, and the indices of its prefix (``history``) and suffix
    (``shorter``) among the (n-1)-grams. ``at`` holds the index of the n-gram that ends at each position of the
    stream, or -1 if there is none.
    """

    keys: np.ndarray
    word: np.ndarray
    history: np.ndarray
    shorter: np.ndarray
    at: np.ndarray


class NGramCounts(NamedTuple):
    """Training statistics for each n-gram: its count and the number of distinct words that follow it."""

    counts: np.ndarray
    followers: np.ndarray


def extract_ngrams(
    tokens: np.ndarray, word_keys: np.ndarray, order: int
) -> list[NGrams]:
    """Extract n-grams of each order up to ``order``. The stream must start with an end token; no n-gram crosses one."""
    n_words = len(word_keys)
    zeros = np.zeros(n_words, np.int32)
    levels = [
        NGrams(word_keys, np.arange(n_words, dtype=np.int32), zeros, zeros, tokens)
    ]
    word_bits = (n_words - 1).bit_length()
    for n in range(2, order + 1):
        lower_order = levels[-1]
        can_extend = (lower_order.at[:-1] >= 0) & (
            (tokens[:-1] != END_TOKEN) | (n == 2)
        )
        pairs = (
            lower_order.at[:-1][can_extend].astype(np.int64) << word_bits
            | tokens[1:][can_extend]
        )
        pairs, positions = _sort_with_positions(pairs, np.flatnonzero(can_extend) + 1)
        is_run_start = run_start_mask(pairs)
        ngram_ids = np.full(len(tokens), -1, np.int32)
        ngram_ids[positions] = np.cumsum(is_run_start, dtype=np.int32) - 1
        run_starts = np.flatnonzero(is_run_start)
        pairs = pairs[run_starts]
        suffix = lower_order.at[positions[run_starts]]
        history = pairs >> word_bits
        word = pairs & (1 << word_bits) - 1
        keys = mix64(lower_order.keys[history] * GOLDEN + word_keys[word])
        levels.append(
            NGrams(
                keys, word.astype(np.int32), history.astype(np.int32), suffix, ngram_ids
            )
        )
    return levels


def _sort_with_positions(
    values: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by value. When each pair fits in one int64, a plain sort is many times faster than hashing."""
    position_bits = int(positions.max(initial=0)).bit_length()
    if int(values.max(initial=0)).bit_length() + position_bits > 63:
        order = np.argsort(values)
        return values[order], positions[order]
    packed = values << position_bits | positions
    packed.sort()
    return packed >> position_bits, packed & (1 << position_bits) - 1


def unigram_probabilities(
    counts: np.ndarray, n_tokens: int, n_words: int
) -> np.ndarray:
    """Return unigram probabilities with add-0.5 smoothing over ``n_words`` known words and one unknown word."""
    return (counts + 0.5) / (n_tokens + 0.5 * (n_words + 1))


class BackoffAutomaton:
    """An n-gram backoff automaton. State 0 is the empty history, followed by the lower-order n-grams by order."""

    def __init__(
        self,
        levels: Sequence[NGrams],
        stats: Sequence[NGramCounts],
        unigram: np.ndarray,
        discount: float,
    ):
        self.order = len(levels)
        self.n_words = len(unigram)
        state_offsets = np.cumsum(
            [ROOT_STATE, 1, *(len(ngrams.keys) for ngrams in levels)]
        )
        start_state = state_offsets[1] + END_TOKEN if self.order > 1 else ROOT_STATE
        arc_keys = []
        weights = []
        targets = []
        backoff_states = [[ROOT_STATE]]
        log_backoff_weights = [[0.0]]

        probs = unigram
        history_counts = None
        backoff_weights = None
        for n, (ngrams, (counts, followers)) in enumerate(zip(levels, stats), 1):
            if n > 1:
                discounted_probs = (
                    np.maximum(counts - discount, 0) / history_counts[ngrams.history]
                )
                probs = (
                    discounted_probs
                    + backoff_weights[ngrams.history] * probs[ngrams.shorter]
                )
            history_counts = np.maximum(counts, 1)
            backoff_weights = np.where(
                followers > 0, discount * followers / history_counts, 1
            )

            # The empty history also has arcs for unknown words, so backoff always terminates there.
            arcs = np.flatnonzero((counts > 0) | (n == 1))
            suffix_states = state_offsets[n - 1] + ngrams.shorter
            next_states = (
                state_offsets[n] + arcs if n < self.order else suffix_states[arcs]
            )
            arc_keys.append(
                (state_offsets[n - 1] + ngrams.history[arcs]) * self.n_words
                + ngrams.word[arcs]
            )
            weights.append(np.log10(probs[arcs]))
            targets.append(
                np.where(
                    ngrams.word[arcs] == END_TOKEN, start_state, next_states
                ).astype(np.int32)
            )
            if n < self.order:
                backoff_states.append(suffix_states)
                log_backoff_weights.append(np.log10(backoff_weights))

        self.arcs = pd.Index(np.concatenate(arc_keys))
        self.weights = np.concatenate(weights)
        self.targets = np.concatenate(targets)
        self.fallbacks = np.concatenate(backoff_states)
        self.penalties = np.concatenate(log_backoff_weights)

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given the preceding tokens.

        A state depends only on the last ``order - 1`` tokens, so the stream is split into lanes that overlap by that
        many tokens, and scoring is vectorized across lanes.
        """
        overlap = self.order - 1
        padded = np.pad(
            tokens, (overlap, -len(tokens) % LANE_TOKENS), constant_values=END_TOKEN
        )
        lanes = np.lib.stride_tricks.sliding_window_view(padded, overlap + LANE_TOKENS)[
            ::LANE_TOKENS
        ]
        states = np.full(len(lanes), ROOT_STATE)
        log_probs = np.column_stack([self._read(states, words) for words in lanes.T])
        return log_probs[:, overlap:].ravel()[: len(tokens)]

    def _read(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state by one word in place, and return the log10 probabilities including backoff weights."""
        log_probs = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self.arcs.get_indexer(
                states[pending] * self.n_words + words[pending]
            )
            matched, arcs, pending = (
                pending[arcs >= 0],
                arcs[arcs >= 0],
                pending[arcs < 0],
            )
            log_probs[matched] += self.weights[arcs]
            log_probs[pending] += self.penalties[states[pending]]
            states[matched], states[pending] = (
                self.targets[arcs],
                self.fallbacks[states[pending]],
            )
        return log_probs
