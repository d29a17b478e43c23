"""Deterministic pseudorandom values derived from a row's key.

Spark's `rand` depends on row order and partitioning, so a retried task may produce different
values. These values are hash-based, so they are reproducible across runs and clusters.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from aislewatch.functions.columns import ColumnOrName

DEFAULT_SEED = 42
_FRACTION_BITS = 52


class SeededRandom:
    """A random generator seeded per value of `keys`. Different labels give independent samples."""

    def __init__(self, seed: int, *keys: ColumnOrName):
        self._row_hash = xxhash64(lit(seed), *keys)

    def bits(self, label: str) -> Column:
        return xxhash64(lit(label), self._row_hash)

    def index(self, label: str, size: ColumnOrName) -> Column:
        """Return a random integer in the range [0, `size`)."""
        return pmod(self.bits(label), size)

    def uniform(self, label: str, low: float = 0.0, high: float = 1.0) -> Column:
        random_bits = shiftrightunsigned(self.bits(label), 64 - _FRACTION_BITS)
        return low + (high - low) * ((random_bits + 0.5) * 2.0**-_FRACTION_BITS)

    def normal(
        self, label: str, mean: float = 0.0, stddev: Column | float = 1.0
    ) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = sqrt(-2.0 * log(self.uniform(f"{label}/radius")))
        angle = self.uniform(f"{label}/angle", 0.0, math.tau)
        return radius * cos(angle) * stddev + mean
