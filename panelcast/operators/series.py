"""Per-series framing: totals, eligibility, holdout split and forecast periods.

A series is one key combination (by default region and profession) with one
summed value per year.  Series are short (one point per period), so every
per-series window and collected array is bounded by the number of periods,
however large the panel grows.  Totals are pre-aggregated with a map-side
partial step before the shuffle, so a hot key never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES_KEYS = ("region", "profession")
MIN_POINTS = 4
HORIZON = 5
MAX_HOLDOUT = 4


def holdout_size(n: Column) -> Column:
    """Points held out for backtesting: 4, 3, 2, 1, 0 for n >= 12, >= 8, >= 6, = 5, otherwise."""
    return (
        F.when(n >= 12, 4).when(n >= 8, 3).when(n >= 6, 2).when(n >= 5, 1).otherwise(0)
    ).cast("int")


def series_window(keys=SERIES_KEYS, time: str = "year"):
    return Window.partitionBy(*keys).orderBy(time)


def whole_series(keys=SERIES_KEYS, time: str = "year"):
    return series_window(keys, time).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def series_values(
    panel: DataFrame,
    keys=SERIES_KEYS,
    time: str = "year",
    value: str = "workforce_supply",
) -> DataFrame:
    """One summed ``value`` per series and period; rows with a null key, period or value drop out.

    Series are dealt out over a fixed number of partitions: fitting a model
    takes long for its few bytes, so partitions merged by size would leave
    most cores idle.
    """
    partitions = int(panel.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cond = F.col(time).isNotNull() & F.col(value).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return (
        panel.filter(cond)
        .groupBy(*keys, time)
        .agg(F.sum(value).cast("double").alias("value"))
        .repartition(partitions, *keys)
    )


def series_points(
    panel: DataFrame,
    keys=SERIES_KEYS,
    time: str = "year",
    value: str = "workforce_supply",
    min_points: int = MIN_POINTS,
) -> DataFrame:
    """Points of every series with at least ``min_points`` periods.

    Adds ``position`` (rank by period from 1), ``n_points``,
    ``holdout_points`` and ``is_holdout`` (the last ``holdout_points``
    periods).  All windows share one partitioning by the series keys.
    """
    totals = series_values(panel, keys, time, value)
    n = F.count(F.lit(1)).over(whole_series(keys, time))
    pts = totals.select(
        *keys,
        time,
        "value",
        F.row_number().over(series_window(keys, time)).alias("position"),
        n.cast("int").alias("n_points"),
    ).filter(F.col("n_points") >= min_points)
    k = holdout_size(F.col("n_points"))
    return pts.withColumn("holdout_points", k).withColumn(
        "is_holdout", F.col("position") > F.col("n_points") - F.col("holdout_points")
    )


def eligible_series(points: DataFrame, keys=SERIES_KEYS, time: str = "year") -> DataFrame:
    """One row per eligible series: n_points, first and last period."""
    return points.groupBy(*keys).agg(
        F.first("n_points").alias("n_points"),
        F.min(time).alias(f"first_{time}"),
        F.max(time).alias(f"last_{time}"),
    )


def future_periods(series: DataFrame, horizon: int = HORIZON, last: str = "last_year", time: str = "year") -> DataFrame:
    """Each series' own next ``horizon`` periods: ``step`` 1..horizon and ``time`` = last + step."""
    if horizon < 1:
        raise ValueError("forecast horizon must be at least 1")
    return series.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn(
        time, (F.col(last) + F.col("step")).cast("int")
    )
