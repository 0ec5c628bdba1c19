"""Deterministic random draws derived only from a seed and the row's values.

``rand`` depends on row order and partitioning, so its results can change on a task retry or on another cluster.
Hashing makes the draws reproducible.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

_FRACTION_BITS = 53


class KeyedRandom:
    """Random value generator for rows identified by ``key``. Draws with different salts are independent."""

    def __init__(self, seed: int, *key: Column | str):
        self._identity = xxhash64(lit(seed).cast("long"), *key)

    def bits(self, salt: str) -> Column:
        """Return a uniform 64-bit integer."""
        return xxhash64(self._identity, lit(salt))

    def uniform(self, salt: str) -> Column:
        """Return a uniform double in [0, 1)."""
        return shiftrightunsigned(self.bits(salt), 64 - _FRACTION_BITS) / float(
            2**_FRACTION_BITS
        )

    def chance(self, salt: str, probability: float) -> Column:
        """Return true with the given probability."""
        return self.uniform(salt) < probability

    def integer(self, salt: str, low: int, high: Column | int) -> Column:
        """Return a uniform integer from ``low`` to ``high``, inclusive."""
        return pmod(self.bits(salt), lit(high - low + 1)) + low

    def days(self, salt: str, low: int, high: Column | int) -> Column:
        """Return the result of ``integer`` cast to int for date arithmetic."""
        return self.integer(salt, low, high).cast("int")

    def choice(self, salt: str, values: Sequence) -> Column:
        """Sample one of the values uniformly."""
        return get(
            lit(list(values)), self.integer(salt, 0, len(values) - 1).cast("int")
        )

    def weighted_choice(self, salt: str, weights: Mapping) -> Column:
        """Sample one of the mapping's keys with probability proportional to its weight."""
        draw = self.uniform(salt) * sum(weights.values())
        *values, last = weights
        bounds = accumulate(weights.values())
        return coalesce(
            *[when(draw < bound, value) for value, bound in zip(values, bounds)],
            lit(last)
        )
