"""Repeatable random draws as column expressions.

Every draw is a function of (seed, column name, row id) only: a 64-bit
xxHash of the three, whose top 53 bits scaled by 2**-53 give a uniform value
in [0, 1). The same parameters therefore give the same rows however the rows
are split over partitions or executors, and no state is carried between rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_MINUS_53 = 2.0**-53


def uniform(seed: int, name: str, row_id: str = "row_id") -> Column:
    """Uniform double in [0, 1) for column ``name`` of row ``row_id``."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(name), F.col(row_id))
    return F.shiftrightunsigned(h, 11).cast("double") * F.lit(_TWO_POW_MINUS_53)


def uniform_int(u: Column, low: int, high: int) -> Column:
    """Integer uniform in [low, high) (upper bound exclusive)."""
    return (F.lit(low) + F.floor(u * F.lit(high - low))).cast("bigint")


def uniform_real(u: Column, low: float, high: float) -> Column:
    """Real uniform in [low, high)."""
    return F.lit(float(low)) + u * F.lit(float(high - low))


def exponential(u: Column, mean: float) -> Column:
    """Exponential with the given mean, by inversion: ``-mean * ln(1 - u)``."""
    return F.lit(-float(mean)) * F.log1p(-u)


def choice(u: Column, values: Sequence, weights: Sequence[float] | None = None) -> Column:
    """One of ``values``, evenly or with the given weights (which must sum to 1)."""
    if weights is None:
        weights = [1.0 / len(values)] * len(values)
    if len(weights) != len(values):
        raise ValueError("values and weights differ in length")
    if abs(sum(weights) - 1.0) > 1e-9:
        raise ValueError("weights must sum to 1")
    out = None
    cumulative = 0.0
    for v, w in zip(values[:-1], weights[:-1]):
        cumulative += w
        out = F.when(u < F.lit(cumulative), F.lit(v)) if out is None else out.when(u < F.lit(cumulative), F.lit(v))
    last = F.lit(values[-1])
    return last if out is None else out.otherwise(last)
