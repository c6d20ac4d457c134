"""An FM-index over one shard of word sequences, with search vectorized across query sequences.

The index stores the Burrows-Wheeler transform in a wavelet tree, at about log2(alphabet) bits per word, plus the
suffix tree topology. It stores neither the text nor its suffix array. Matching statistics follow Ohlebusch, Gog and
Kuegel (2010).
"""

import numpy as np

from footfall.llm.arrays import run_start_mask, lengths_to_offsets

LOW_BIT_MASKS = np.array([(1 << n_bits) - 1 for n_bits in range(64)], np.uint64)


class WaveletTree:
    """A wavelet tree in the level-wise layout of Claude and Navarro (2012), which suits large alphabets."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in range(int(symbols.max(initial=0)).bit_length()):
            is_set = (symbols >> bit & 1).astype(bool)
            bits = np.packbits(
                np.append(is_set, np.zeros(64 - len(is_set) % 64, bool)),
                bitorder="little",
            ).view("<u8")
            word_ranks = lengths_to_offsets(np.bitwise_count(bits))
            self.levels.append((bits, word_ranks, len(is_set) - word_ranks[-1]))
            symbols = np.concatenate([symbols[~is_set], symbols[is_set]])

    def descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map each position to its symbol's leaf: the leaf's start offset plus the symbol's rank at that position."""
        for bit, (bits, word_ranks, n_zeros) in enumerate(self.levels):
            word_idx = positions >> 6
            rank1 = word_ranks[word_idx] + np.bitwise_count(
                bits[word_idx] & LOW_BIT_MASKS[positions & 63]
            )
            positions = np.where(symbols >> bit & 1, n_zeros + rank1, positions - rank1)
        return positions


class FmIndex:
    """An index over sequences of positive integer symbols. Matches never cross sequence boundaries."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        text = np.insert(symbols, offsets[1:], 0)
        suffixes, lcp = _build_suffix_array(text)
        self.size = len(text)
        self.tree = WaveletTree(text[suffixes - 1])

        counts = np.bincount(text, minlength=1)
        leaf_starts = self.tree.descend(
            np.arange(len(counts)), np.zeros(len(counts), np.int64)
        )
        self.leaf_to_row = lengths_to_offsets(counts)[:-1] - leaf_starts

        self.shared = np.concatenate([[-1], lcp, [-1]]).astype(
            np.min_scalar_type(-int(lcp.max(initial=0)) - 1)
        )
        self.smaller_before = _nearest_smaller_before(self.shared)
        self.smaller_after = (
            self.size - _nearest_smaller_before(self.shared[::-1])[::-1]
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, occurrences: int = 1
    ) -> np.ndarray:
        """Return the length of the longest match from each query position that occurs at least ``occurrences`` times.

        Each sequence is scanned once by backward search. A step extends the match one symbol to the left or, if the
        result would be too infrequent, shortens the match from the right.
        """
        in_alphabet = symbols < len(self.leaf_to_row)
        symbols = np.where(in_alphabet, symbols, 0)
        lengths = np.zeros(len(symbols), np.int32)
        starts, pos = offsets[:-1], offsets[1:] - 1
        intervals = np.repeat([[0], [self.size]], len(pos), axis=1)
        match_len = np.zeros(len(pos), np.int32)
        while (active := pos >= starts).any():
            if not active.all():
                starts = starts[active]
                pos = pos[active]
                intervals = intervals[:, active]
                match_len = match_len[active]
            extended = (
                self.tree.descend(symbols[pos], intervals)
                + self.leaf_to_row[symbols[pos]]
            )
            found = (extended[1] - extended[0] >= occurrences) & in_alphabet[pos]
            advance = found | (match_len == 0)
            parents, parent_len = self._parent(intervals)
            intervals = np.where(found, extended, parents)
            match_len = np.where(found, match_len + 1, parent_len)
            lengths[pos] = match_len
            pos = pos - advance
        return lengths

    def _parent(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array interval and length of each match's longest prefix that has more occurrences."""
        bound = np.where(
            self.shared[intervals[0]] >= self.shared[intervals[1]],
            intervals[0],
            intervals[1],
        )
        return np.stack(
            [self.smaller_before[bound], self.smaller_after[bound]]
        ), np.maximum(self.shared[bound], 0)


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and longest common prefix (LCP) array by prefix doubling. LCPs stop at a 0 separator."""
    is_sep = text == 0
    suffixes = np.arange(len(text))
    keys = np.where(is_sep, np.cumsum(is_sep), text.astype(np.int64) + is_sep.sum())
    rank_tables = []
    while True:
        # After the first pass the keys are nearly sorted, which the stable sort exploits.
        order = np.argsort(keys, kind="stable")
        suffixes = suffixes[order]
        sorted_ranks = np.cumsum(run_start_mask(keys[order]))
        if sorted_ranks.max(initial=0) == len(text):
            break
        ranks = np.empty(len(text), np.int32)
        ranks[suffixes] = sorted_ranks
        keys = sorted_ranks << 32 | ranks.take(
            suffixes + (1 << len(rank_tables)), mode="clip"
        )
        rank_tables.append(ranks)

    lcp = np.zeros(max(len(text) - 1, 0), np.int64)
    for level, ranks in reversed(list(enumerate(rank_tables))):
        lcp += (ranks[suffixes[:-1] + lcp] == ranks[suffixes[1:] + lcp]) * (1 << level)
    return suffixes, lcp


def _nearest_smaller_before(values: np.ndarray) -> np.ndarray:
    """Find the index of each previous smaller value by pointer jumping. The minimum sentinels at both ends map to 0."""
    nearest = np.arange(-1, len(values) - 1, dtype=np.int32)
    nearest[[0, -1]] = 0
    pending = np.arange(1, len(values) - 1)
    while len(pending := pending[values[nearest[pending]] >= values[pending]]):
        nearest[pending] = nearest[nearest[pending]]
    return nearest
