"""Deterministic hash-based sampling, stable across repartitioning and retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SAMPLE_HASH_BITS = 62


def in_sample(rate: float, *keys: Column | str) -> Column:
    """Return true for roughly a fraction ``rate`` of the distinct ``keys``; a rate of 1 or more selects all."""
    if rate >= 1:
        return F.lit(True)
    return F.shiftrightunsigned(F.xxhash64(*keys), 64 - SAMPLE_HASH_BITS) < int(
        rate * 2**SAMPLE_HASH_BITS
    )
