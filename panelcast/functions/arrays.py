"""Expressions over small per-series arrays (at most one element per period)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_mean(arr: Column) -> Column:
    """Mean of a numeric array; null when empty."""
    n = F.size(arr)
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(n > 0, total / n)


def array_rms(arr: Column) -> Column:
    """Root mean square of a numeric array; null when empty."""
    n = F.size(arr)
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x * x)
    return F.when(n > 0, F.sqrt(total / n))


def array_stddev(arr: Column) -> Column:
    """Sample standard deviation of a numeric array; null with fewer than two elements."""
    n = F.size(arr)
    mean = array_mean(arr)
    ss = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    return F.when(n > 1, F.sqrt(ss / (n - 1)))


def array_quantile(arr: Column, p: float) -> Column:
    """Quantile of a numeric array, interpolated linearly between order statistics.

    Nulls and NaN are ignored; an empty array gives null.
    """
    clean = F.array_sort(F.filter(arr, lambda x: x.isNotNull() & ~F.isnan(x)))
    n = F.size(clean)
    pos = F.lit(p) * (n - 1)
    lo = F.floor(pos).cast("int")
    frac = pos - lo
    lo_v = F.element_at(clean, lo + 1)
    hi_v = F.element_at(clean, F.least(lo + 2, n))
    return F.when(n > 0, lo_v + frac * (hi_v - lo_v))
