"""The work on one tile of near-duplicate candidates: a bounded block of sets against another.

A tile's members have a ``node``, a ``label``, their ``size`` and ``registers``, and ``n_shared``, an upper bound on the
shingles they can share. Sets with the same label are known to be connected, so only a ``left`` member and a right
member with a greater label need comparing. Pairs never leave the task: only the links of a spanning forest do.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.arrays import (
    as_lists,
    as_structs,
    get_byte_buffers,
    list_lengths,
    lengths_to_offsets,
)
from footfall.llm.set_sketch import REGISTER_DTYPE, JointEstimate, build_shingle_sets
from footfall.llm.words import CHUNK_BYTES

# A pair is spared the exact comparison only if its sketches put it this many standard deviations below the threshold.
DOUBT = 5
PAIR_BATCH_SIZE = 8192


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of ``percent``.

    Registers are cut into ``n_bands`` bands of ``band_size``. With the defaults, a pair exactly at the threshold shares
    no band once in 300,000 times, and a pair at 85 percent once in 100 million.
    """

    shingle_words: int = 5
    percent: int = 80
    n_bands: int = 32
    band_size: int = 5

    def __post_init__(self):
        if (1 - (self.percent / 100) ** self.band_size) ** self.n_bands > 1e-3:
            raise ValueError(
                "these bands would miss links at the threshold: take more bands or smaller ones"
            )

    @property
    def n_registers(self) -> int:
        return self.n_bands * self.band_size

    def is_reached(self, n_common, one_size, other_size):
        """Whether sets of these sizes with so many common elements are linked; for numbers, arrays and columns."""
        return 100 * n_common >= self.percent * (one_size + other_size - n_common)


class UnionFind:
    """Disjoint sets, each named by its least member."""

    def __init__(self):
        self.parents = {}

    def root(self, member: int) -> int:
        while (parent := self.parents.setdefault(member, member)) != member:
            self.parents[member] = member = self.parents[parent]
        return member

    def unite(self, one: int, other: int) -> None:
        lesser, greater = sorted((self.root(one), self.root(other)))
        self.parents[greater] = lesser


class TileBatch:
    """A batch of tiles: for each, the band that it comes from and the list of its members."""

    def __init__(
        self, bands: pa.Array, members: pa.ListArray, similarity: SimilarityConfig
    ):
        self.similarity = similarity
        self.bands = bands.to_pylist()
        self.members = members.flatten()
        self.offsets = lengths_to_offsets(list_lengths(members))
        self.node, self.label, self.left, self.size, self.n_shared = (
            self.members.field(name).to_numpy(False)
            for name in ("node", "label", "left", "size", "n_shared")
        )
        self.registers = (
            get_byte_buffers(self.members.field("registers"))[0]
            .view(REGISTER_DTYPE)
            .reshape(-1, similarity.n_registers)
        )

    def screened(self) -> pa.ListArray:
        """The members of each tile that have a plausible partner in it."""
        wanted = np.zeros(len(self.members), bool)
        for tile in range(len(self.bands)):
            wanted[self._plausible_pairs(tile)] = True
        return as_lists(
            lengths_to_offsets(wanted)[self.offsets], self.members.filter(wanted)
        )

    def links(self) -> pa.ListArray:
        """For each tile, pairs of labels that are linked on the full sets; just enough to connect what is connected."""
        pairs, counts = [], []
        for tile, (candidates, sets) in enumerate(self._pairs_and_sets()):
            forest = UnionFind()
            before = len(pairs)
            first = self.offsets[tile]
            for (one, other), labels in zip(
                (candidates - first).tolist(), self.label[candidates].tolist()
            ):
                if forest.root(labels[0]) != forest.root(labels[1]) and self._is_link(
                    sets[one], sets[other]
                ):
                    forest.unite(*labels)
                    pairs.append(labels)
            counts.append(len(pairs) - before)
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        return as_lists(lengths_to_offsets(counts), as_structs(a=a, b=b))

    def _is_link(self, one: np.ndarray, other: np.ndarray) -> bool:
        n_common = np.count_nonzero(
            one.take(one.searchsorted(other), mode="clip") == other
        )
        return self.similarity.is_reached(n_common, len(one), len(other))

    def _pairs_and_sets(self) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Each tile's plausible pairs, and the shingles of their members. Small tiles are shingled many at a time."""
        texts = self.members.field("text")
        portion = get_byte_buffers(texts)[1][self.offsets[:-1]] // CHUNK_BYTES
        for first, last in pairwise(
            [0, *np.flatnonzero(np.diff(portion)) + 1, len(portion)]
        ):
            bounds = self.offsets[first : last + 1]
            pairs = [self._plausible_pairs(tile) for tile in range(first, last)]
            wanted = np.zeros(bounds[-1] - bounds[0], bool)
            wanted[np.concatenate(pairs) - bounds[0]] = True
            paired = pc.if_else(
                wanted, texts.take(np.arange(bounds[0], bounds[-1])), ""
            )
            shingles, offsets = build_shingle_sets(
                paired, self.similarity.shingle_words
            )
            sets = np.split(shingles, offsets[1:-1])
            yield from zip(
                pairs, (sets[start:end] for start, end in pairwise(bounds - bounds[0]))
            )

    def _plausible_pairs(self, tile: int) -> np.ndarray:
        """Rows of two members that neither their sizes nor their sketches rule out, the most alike first."""
        members = np.arange(self.offsets[tile], self.offsets[tile + 1])
        members = members[np.argsort(self.node[members])]
        left = members[self.left[members], None]
        right = members[~self.left[members]]
        most_common = np.minimum(self.n_shared[left], self.n_shared[right])
        possible = self.similarity.is_reached(
            most_common, self.size[left], self.size[right]
        )
        rows, columns = np.nonzero(possible & (self.label[left] < self.label[right]))
        pairs = np.column_stack([left[rows, 0], right[columns]])
        if not len(pairs):
            return pairs
        parts = np.split(pairs, range(PAIR_BATCH_SIZE, len(pairs), PAIR_BATCH_SIZE))
        pairs, estimates = map(
            np.concatenate,
            zip(*(self._estimated(part, self.bands[tile]) for part in parts)),
        )
        return pairs[np.argsort(-estimates, kind="stable")]

    def _estimated(self, pairs: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
        """A pair that shares an earlier band too is left to that band's tile."""
        if band:
            one, other = self.registers[pairs.T, : band * self.similarity.band_size]
            pairs = pairs[
                ~(one == other).reshape(len(pairs), band, -1).all(axis=2).any(axis=1)
            ]
        estimate = JointEstimate(*self.registers[pairs.T], *self.size[pairs.T])
        plausible = estimate.shortfall(self.similarity.percent / 100) < DOUBT
        return pairs[plausible], estimate.similarity[plausible]


def roots_of_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each ``node`` of the links ``a``, ``b`` of one task, with the ``root`` of its component."""
    forest = UnionFind()
    for batch in batches:
        for link in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            forest.unite(*link)
    nodes = list(forest.parents)
    yield pa.record_batch(
        {
            "node": pa.array(nodes, pa.int64()),
            "root": pa.array(map(forest.root, nodes), pa.int64()),
        }
    )
