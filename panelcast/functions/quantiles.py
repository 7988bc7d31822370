"""Exact quantiles of a large column without gathering it in one task.

Spark's exact ``percentile`` merges every distinct value of a group into one
buffer, which for a continuous column over a whole table means one task
holding all rows.  Here each target order statistic is first bracketed with
``percentile_approx`` (rank error at most n / accuracy), then one aggregation
counts the rows below the bracket and collects only the distinct values
inside it with their counts (a bounded slice: about 4n / accuracy values,
fewer with ties).  The exact order statistics are read from that slice and
interpolated linearly between neighbours, as type-7 quantiles are.  If a
bracket ever misses its rank, the values on the rank's side of it are
bracketed again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 1_000_000


def _order_statistics(values: DataFrame, col: str, brackets: dict[int, tuple[float, float]]):
    """Values at 0-based ranks from their brackets: one counting pass, one bounded collect.

    A rank whose bracket does not contain it maps to None.
    """
    ranks = sorted(brackets)
    below = values.agg(
        *[F.count_if(F.col(col) < F.lit(brackets[r][0])).alias(f"b{i}") for i, r in enumerate(ranks)]
    ).first()
    inside = None
    for lo, hi in brackets.values():
        cond = (F.col(col) >= F.lit(lo)) & (F.col(col) <= F.lit(hi))
        inside = cond if inside is None else inside | cond
    slice_ = values.filter(inside).groupBy(col).agg(F.count(F.lit(1)).alias("c")).orderBy(col).collect()
    out: dict[int, float | None] = {}
    for i, r in enumerate(ranks):
        lo, hi = brackets[r]
        seen = below[f"b{i}"]
        out[r] = None
        if r < seen:
            continue
        for row in slice_:
            if row[col] < lo or row[col] > hi:
                continue
            seen += row["c"]
            if r < seen:
                out[r] = row[col]
                break
    return out


def exact_quantiles(df: DataFrame, value: Column, probs: list[float], accuracy: int = ACCURACY) -> list[float | None]:
    """Type-7 quantiles of ``value`` over ``df`` (nulls and NaN ignored), exact and distributed."""
    values = df.select(value.alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    n = values.count()
    if n == 0:
        return [None for _ in probs]
    ranks = set()
    for p in probs:
        pos = p * (n - 1)
        ranks.update({math.floor(pos), math.ceil(pos)})
    found = _values_at(values, n, sorted(ranks), accuracy)
    out = []
    for p in probs:
        pos = p * (n - 1)
        a, b = found[math.floor(pos)], found[math.ceil(pos)]
        out.append(a + (pos - math.floor(pos)) * (b - a))
    return out


def _values_at(values: DataFrame, n: int, ranks: list[int], accuracy: int) -> dict[int, float]:
    """Values of column ``v`` at 0-based ranks among its ``n`` rows."""
    margin = 2.0 / accuracy + 2.0 / max(n, 1)
    edges = sorted({min(max(r / max(n - 1, 1) + d, 0.0), 1.0) for r in ranks for d in (-margin, margin)})
    approx = values.agg(F.percentile_approx("v", edges, accuracy).alias("q")).first()["q"]
    bounds = dict(zip(edges, approx))
    brackets = {}
    for r in ranks:
        p = r / max(n - 1, 1)
        brackets[r] = (bounds[min(max(p - margin, 0.0), 1.0)], bounds[min(max(p + margin, 0.0), 1.0)])
    found = _order_statistics(values, "v", brackets)
    for r in [r for r in ranks if found[r] is None]:
        lo, hi = brackets[r]
        below, upto = values.agg(F.count_if(F.col("v") < lo), F.count_if(F.col("v") <= hi)).first()
        if r < below:
            found[r] = _values_at(values.filter(F.col("v") < lo), below, [r], accuracy)[r]
        else:
            found[r] = _values_at(values.filter(F.col("v") > hi), n - upto, [r - upto], accuracy)[r - upto]
    return found


def counted_medians(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Exact median of ``value`` per key, as ``median``, from distinct values and their ``count``.

    Values are sorted and counted off within each key, which spills to disk, so
    a key with very many distinct values needs no buffer of its own.
    """
    by_key = Window.partitionBy(*keys)
    ranked = counts.withColumn("upto", F.sum("count").over(by_key.orderBy("value"))).withColumn("total", F.sum("count").over(by_key))
    lower, upper = F.floor((F.col("total") + 1) / 2), F.floor((F.col("total") + 2) / 2)
    middle = [F.min(F.when(F.col("upto") >= rank, F.col("value"))) for rank in (lower, upper)]
    return ranked.groupBy(*keys).agg(((middle[0] + middle[1]) / 2).alias("median"))
