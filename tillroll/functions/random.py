"""Repeatable randomness from hashes of a seed and row keys.

``rand()`` depends on partitioning; these draws depend only on the seed and
the key, so a row gets the same draw on any cluster layout and rerun, and
adding rows never changes the draws of others.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def uniform(seed: int, *keys: Column) -> Column:
    """A draw in (0, 1) from the seed and key columns."""
    h = F.xxhash64(F.lit(int(seed)), *keys)
    return (F.pmod(h, F.lit(2 ** 53)).cast("double") + 0.5) / F.lit(_TWO_53)


def normal(seed: int, *keys: Column) -> Column:
    """A standard normal draw by Box-Muller from two hashed uniforms."""
    u1 = uniform(seed, *keys, F.lit(1))
    u2 = uniform(seed, *keys, F.lit(2))
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
