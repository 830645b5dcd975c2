"""Seeded random draws computed from a hash of the row's coordinates.

``rand(seed)`` depends on how rows are partitioned; these draws depend only
on the seed, a stream label and the row's key columns, so a table built from
them is the same on any cluster layout.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = float(2**53)


def uniform(seed: int, stream: str, *coords: Column) -> Column:
    """Uniform draw in [0, 1) for the given seed, stream and coordinates."""
    h = F.xxhash64(F.lit(seed), F.lit(stream), *coords)
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_MANTISSA)


def normal(seed: int, stream: str, *coords: Column, sd: float = 1.0) -> Column:
    """Normal draw with mean 0 and standard deviation ``sd`` (Box-Muller)."""
    u1 = F.lit(1.0) - uniform(seed, f"{stream}/u1", *coords)  # in (0, 1]
    u2 = uniform(seed, f"{stream}/u2", *coords)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    return z * F.lit(sd)


def integers(seed: int, stream: str, low: int, high: int, *coords: Column) -> Column:
    """Integer draw in [low, high)."""
    return (F.floor(uniform(seed, stream, *coords) * F.lit(high - low)) + F.lit(low)).cast("long")
