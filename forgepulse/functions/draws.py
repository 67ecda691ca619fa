"""Deterministic random values that depend only on a seed and the row key.

``rand(seed)`` can change with partitioning or after executor loss. These values are hash-based, so
they are reproducible across clusters and task retries.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 53


@dataclass(frozen=True)
class RandomColumns:
    """Generator of per-row random values. Samples with different names are independent."""

    key: Column
    seed: int = 0

    def uniform(self, name: str) -> Column:
        """Sample a double uniformly from [0, 1)."""
        bits = F.xxhash64(self.key, F.xxhash64(F.lit(f"{self.seed}:{name}")))
        return F.shiftrightunsigned(bits, 64 - _FRACTION_BITS) * 2.0**-_FRACTION_BITS

    def integer(self, name: str, low: Column | int, high: Column | int) -> Column:
        """Sample a bigint uniformly between ``low`` and ``high``, inclusive."""
        return F.floor(self.uniform(name) * (high - low + 1)) + low

    def chance(self, name: str, probability: float) -> Column:
        """Sample a boolean that is true with the given probability."""
        return self.uniform(name) < probability

    def normal(self, name: str) -> Column:
        """Sample a standard normal value using the Box-Muller transform."""
        radius = F.sqrt(-2 * F.log1p(-self.uniform(f"{name}.radius")))
        return radius * F.cos(math.tau * self.uniform(f"{name}.angle"))

    def item(self, name: str, items: Column) -> Column:
        """Sample one element uniformly from a non-empty array."""
        return F.get(items, (self.uniform(name) * F.array_size(items)).cast("int"))

    def weighted(self, name: str, options: Sequence[tuple[float, Column]]) -> Column:
        """Sample from a short list of ``(weight, value)`` options in proportion to weight."""
        cumulative_weights = list(accumulate(weight for weight, _ in options))
        sample = self.uniform(name) * cumulative_weights[-1]
        choice = options[-1][1]
        for upper_bound, (_, value) in reversed(
            list(zip(cumulative_weights, options[:-1]))
        ):
            choice = F.when(sample < upper_bound, value).otherwise(choice)
        return choice

    def tiered(self, name: str, tiers: Sequence[tuple[float, int, int]]) -> Column:
        """Choose a ``(weight, low, high)`` tier by weight and sample a bigint uniformly from it."""
        options = [
            (weight, self.integer(name, low, high)) for weight, low, high in tiers
        ]
        return self.weighted(f"{name}.tier", options)
