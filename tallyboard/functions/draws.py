"""Deterministic pseudorandom values derived from a seed and a row key.

``rand(seed)`` depends on partitioning, so its output can vary across clusters and task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyboard.functions.columns import ColumnLike

_MANTISSA_BITS = 53


def random_bits(seed: int, salt: str, *key: ColumnLike) -> Column:
    """Generate 64 pseudorandom bits per key. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{seed}/{salt}"), *key)


def uniform(seed: int, salt: str, *key: ColumnLike) -> Column:
    """Generate a uniformly distributed value in [0, 1) per key."""
    bits = F.shiftrightunsigned(random_bits(seed, salt, *key), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)
