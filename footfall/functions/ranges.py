"""Match records against many time ranges at once, without a cross join.

A record matches a range that starts at or before its ``latest_start`` and ends at or after its ``earliest_end``.
The sorted range boundaries divide time into *cells*, and all records in a cell match the same ranges.

The module has no package imports and is pickled by value with each task, so executors need only PyArrow.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Ranges:
    """An index of inclusive integer ranges. Each range belongs to a group, numbered from 0 to 62."""

    def __init__(self, ranges: Sequence[tuple[int, int, int]]):
        """Build the index from ``(start, end, group)`` tuples."""
        self.starts, self.ends, self.groups = np.array(sorted(ranges), np.int64).T
        self.sorted_ends = np.unique(self.ends)

    def stretches(self, limit: int) -> list[tuple[int, int]]:
        """Merge the ranges into at most ``limit`` covering intervals, closing the smallest gaps as needed."""
        max_ends = np.maximum.accumulate(self.ends)
        gaps = self.starts[1:] - max_ends[:-1]
        splits = sorted(
            i for i in np.argsort(-gaps)[: limit - 1].tolist() if gaps[i] > 0
        )
        return list(
            zip(
                self.starts[[0, *(i + 1 for i in splits)]].tolist(),
                max_ends[[*splits, -1]].tolist(),
            )
        )

    def place(self, latest_start: Column, earliest_end: Column) -> Column:
        """Return a struct of the record's ``cell`` and a bitmask of the ``groups`` that have a matching range."""

        @F.arrow_udf("struct<cell: bigint, groups: bigint>")
        def assign_cell_udf(
            latest_starts: pa.Array, earliest_ends: pa.Array
        ) -> pa.Array:
            n_started = np.searchsorted(
                self.starts, latest_starts.to_numpy(), side="right"
            )
            min_end_rank = np.searchsorted(self.sorted_ends, earliest_ends.to_numpy())
            group_masks = np.zeros(len(n_started), np.int64)
            for group in np.unique(self.groups):
                end_ranks = np.where(
                    self.groups == group,
                    np.searchsorted(self.sorted_ends, self.ends),
                    -1,
                )
                group_masks |= (
                    np.maximum.accumulate(np.append(-1, end_ranks))[n_started]
                    >= min_end_rank
                ) << group
            return pa.StructArray.from_arrays(
                [n_started << 32 | min_end_rank, group_masks], ["cell", "groups"]
            )

        return assign_cell_udf.asNondeterministic()(latest_start, earliest_end)

    def covering(self, cell: Column, group: Column) -> Column:
        """Return an array with the ``start`` and ``end`` of each range in the group that covers the cell."""

        def find_range_indices(cell: int, group: int) -> np.ndarray:
            n_started, min_end_rank = divmod(cell, 1 << 32)
            is_match = (self.ends[:n_started] >= self.sorted_ends[min_end_rank]) & (
                self.groups[:n_started] == group
            )
            return np.flatnonzero(is_match)

        @F.arrow_udf("array<struct<start: bigint, end: bigint>>")
        def covering_ranges_udf(cells: pa.Array, groups: pa.Array) -> pa.Array:
            keys, key_indices = np.unique(
                cells.to_numpy() << 6 | groups.to_numpy(), return_inverse=True
            )
            matches = [find_range_indices(*divmod(key, 64)) for key in keys.tolist()]
            flat_indices = np.concatenate(matches)
            bounds = pa.StructArray.from_arrays(
                [self.starts[flat_indices], self.ends[flat_indices]], ["start", "end"]
            )
            return pa.ListArray.from_arrays(
                np.cumsum([0, *map(len, matches)]), bounds
            ).take(key_indices)

        return covering_ranges_udf.asNondeterministic()(cell, group)
