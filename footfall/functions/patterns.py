"""Match a text column against many regular expressions at once, or parse it with a Python function.

Traffic repeats the same few user agent strings, so each Arrow batch is dictionary-encoded and patterns run only on its
distinct values. That is about ten times faster than one ``rlike`` per pattern and row, and needs no shuffle. Patterns
use RE2 syntax and run in linear time, even on untrusted input.

The module has no package imports and is pickled by value with each task, so executors need only PyArrow.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARSE_CACHE_SIZE = 50_000


def _match_regex(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)


def first_match(
    text: Column | str, patterns: Sequence[str], labels: Sequence[str], default: str
) -> Column:
    """Return the label of the first pattern that matches anywhere in the text, or ``default``; null for null text."""

    @F.arrow_udf("string")
    def first_match_udf(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        label_indices = np.full(len(encoded.dictionary), len(patterns))
        unmatched = np.arange(len(encoded.dictionary))
        for pattern_index, pattern in enumerate(patterns):
            is_match = _match_regex(encoded.dictionary.take(unmatched), pattern)
            label_indices[unmatched[is_match]] = pattern_index
            unmatched = unmatched[~is_match]
        return (
            pa.array([*labels, default], pa.string())
            .take(label_indices)
            .take(encoded.indices)
        )

    return first_match_udf(text)


def all_matches(
    text: Column | str, patterns: Sequence[str], labels: pa.Array
) -> Column:
    """Return an array of the labels of all patterns that match anywhere in the text; null for null text."""

    @F.arrow_udf(from_arrow_type(pa.list_(labels.type)))
    def all_matches_udf(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        is_match = np.zeros((len(encoded.dictionary), len(patterns)), dtype=bool)
        for pattern_index, pattern in enumerate(patterns):
            is_match[:, pattern_index] = _match_regex(encoded.dictionary, pattern)
        offsets = np.append(0, is_match.sum(axis=1).cumsum())
        return pa.ListArray.from_arrays(
            offsets, labels.take(is_match.nonzero()[1])
        ).take(encoded.indices)

    return all_matches_udf(text)


def parse_with_cache(
    text: Column | str, parse: Callable[[str], tuple | None], schema: pa.StructType
) -> Column:
    """Parse the text into a struct with a Python function, using a per-task LRU cache."""

    @F.arrow_udf(from_arrow_type(schema))
    def parse_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_parse = lru_cache(PARSE_CACHE_SIZE)(parse)
        for texts in batches:
            encoded = texts.dictionary_encode()
            yield pa.array(
                list(map(cached_parse, encoded.dictionary.to_pylist())), schema
            ).take(encoded.indices)

    return parse_udf(text)
