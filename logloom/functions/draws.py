"""Deterministic pseudo-random values derived by hashing key columns.

Unlike ``rand``, they are independent of partitioning, row order and task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, pmod, shiftrightunsigned, xxhash64

_MANTISSA_BITS = 53


def hash_to_fraction(*keys: Column) -> Column:
    """Hash the keys to a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )


def hash_to_index(size: int | Column, *keys: Column) -> Column:
    """Hash the keys to a uniformly distributed integer in [0, ``size``)."""
    # Coalesce marks the result as non-nullable. Otherwise Spark adds a null filter to one side of a
    # join on this key, which prevents shuffle reuse when both sides come from the same rows.
    return coalesce(pmod(xxhash64(*keys), lit(size)).cast("int"), lit(0))
