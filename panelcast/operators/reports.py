"""Reporting views over the analytical panel (dashboard and chart data).

Every view is a small aggregate of the panel: yearly or per-key sums, counts
and distinct values.  All sums use partial aggregation, and sums over
all-null values are reported as 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.panel import PANEL_COLUMNS


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0)).cast("double")


def supply_by_region_year(panel: DataFrame) -> DataFrame:
    """Supply summed over professions per (year, region); 0 when all values are null."""
    return panel.groupBy("year", "region").agg(_sum0("workforce_supply").alias("workforce_supply"))


def _yearly_with_covariate(rows: DataFrame, covariate: str, name: str, per_region: bool) -> DataFrame:
    if not per_region:
        return rows.groupBy("year").agg(_sum0("workforce_supply").alias("supply"), _sum0(covariate).alias(name))
    per_key = rows.groupBy("year", "region").agg(
        F.sum("workforce_supply").alias("workforce_supply"), F.max(covariate).alias(covariate)
    )
    return per_key.groupBy("year").agg(_sum0("workforce_supply").alias("supply"), _sum0(covariate).alias(name))


def supply_vs_population(panel: DataFrame, per_region: bool = False) -> DataFrame:
    """Yearly supply beside summed population; empty when population is null throughout.

    Population repeats on every profession row of a region and is summed per
    row; ``per_region=True`` counts it once per (year, region) instead.
    """
    rows = panel.filter(
        F.col("year").isNotNull() & F.col("region").isNotNull() & F.col("workforce_supply").isNotNull()
    )
    if rows.filter(F.col("population").isNotNull()).isEmpty():
        return rows.sparkSession.createDataFrame([], "year int, supply double, demand_proxy double")
    return _yearly_with_covariate(rows, "population", "demand_proxy", per_region)


def long_series(wide: DataFrame, ids, cols, name: str = "series", value: str = "value") -> DataFrame:
    """Wide to long: one row per id and value column."""
    return wide.unpivot(list(ids), list(cols), name, value)


def supply_vs_demand(panel: DataFrame, per_region: bool = False) -> DataFrame:
    """Yearly supply beside summed demand indicator (0 when all null).

    ``per_region=True`` counts the demand of each (year, region) once rather
    than once per profession row.
    """
    return _yearly_with_covariate(panel, "demand_indicator", "demand", per_region)


def panel_kpis(panel: DataFrame) -> DataFrame:
    """Rows, distinct regions and professions, first and last year, in one aggregate."""
    return panel.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("region").alias("regions"),
        F.count_distinct("profession").alias("professions"),
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
    )


def facet_values(panel: DataFrame, cols=("region", "profession")) -> DataFrame:
    """Distinct non-null values per facet with their code-point rank from 1."""
    values = (
        panel.select(*cols)
        .unpivot([], list(cols), "facet", "value")
        .filter(F.col("value").isNotNull())
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy("facet").orderBy("value"))
    return values.withColumn("position", rank.cast("int"))


def slice_panel(
    panel: DataFrame,
    regions=None,
    professions=None,
    years: tuple[int, int] | None = None,
) -> DataFrame:
    """Dashboard filter: IN lists (empty or None means all) and an inclusive year range."""
    cond = F.lit(True)
    if regions:
        cond = cond & F.col("region").isin(list(regions))
    if professions:
        cond = cond & F.col("profession").isin(list(professions))
    if years is not None:
        cond = cond & F.col("year").between(years[0], years[1])
    return panel.filter(cond)


def filtered_kpis(sliced: DataFrame) -> DataFrame:
    """Yearly supply and demand of a slice, with the slice's headline counts on every row."""
    head = panel_kpis(sliced).first()
    return supply_vs_demand(sliced).select(
        "year",
        "supply",
        "demand",
        F.lit(head["rows"]).cast("bigint").alias("rows"),
        F.lit(head["regions"]).cast("bigint").alias("regions"),
        F.lit(head["professions"]).cast("bigint").alias("professions"),
    )


def ordered_preview(panel: DataFrame, n: int = 5, keys=PANEL_COLUMNS) -> DataFrame:
    """First ``n`` rows in ascending key order, nulls last, with their rank.

    Planned as a top-k (each partition keeps its best ``n`` before the
    merge); the ``n`` kept rows are ranked by sorting them as one small
    array, so no window gathers the table.
    """
    order = [F.col(k).asc_nulls_last() for k in keys]
    top = panel.select(*keys).orderBy(*order).limit(n)
    # Sort key per column: (is null, value), so nulls sort last like the top-k.
    sort_key = F.struct(*[F.struct(F.col(k).isNull().alias("n"), F.col(k).alias("v")).alias(k) for k in keys])
    ranked = top.agg(F.sort_array(F.collect_list(F.struct(sort_key.alias("k"), F.struct(*keys).alias("r")))).alias("a"))
    return ranked.select(F.posexplode("a").alias("pos", "e")).select(
        (F.col("pos") + 1).cast("int").alias("rank"), *[F.col(f"e.r.{k}").alias(k) for k in keys]
    )


def rows_per_year(panel: DataFrame) -> DataFrame:
    return panel.groupBy("year").agg(F.count(F.lit(1)).alias("records"))


def join_coverage(panel: DataFrame) -> DataFrame:
    """Rows left without population or demand after the joins."""
    return panel.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("population").isNull()).alias("missing_population"),
        F.count_if(F.col("demand_indicator").isNull()).alias("missing_demand"),
    )


def supply_pivot(panel: DataFrame, regions=None) -> DataFrame:
    """Year by region matrix of summed supply; absent cells are null.

    Pass ``regions`` to fix the columns; otherwise the distinct regions are
    read first and become the columns in code-point order, however many.
    """
    known = panel.filter(F.col("region").isNotNull())
    if regions is None:
        regions = [row["region"] for row in known.select("region").distinct().orderBy("region").collect()]
    return known.groupBy("year").pivot("region", list(regions)).agg(F.sum("workforce_supply"))


def series_drilldown(panel: DataFrame, forecast: DataFrame, region: str, profession: str) -> DataFrame:
    """One series' yearly history with its forecast and band, stacked by name."""
    history = (
        panel.filter((F.col("region") == region) & (F.col("profession") == profession))
        .filter(F.col("workforce_supply").isNotNull())
        .groupBy("region", "profession", "year")
        .agg(F.sum("workforce_supply").alias("value"))
        .withColumn("kind", F.lit("history"))
    )
    future = forecast.filter((F.col("region") == region) & (F.col("profession") == profession)).select(
        "region",
        "profession",
        "year",
        F.col("predicted_supply").alias("value"),
        "lower",
        "upper",
        F.lit("forecast").alias("kind"),
    )
    return history.unionByName(future, allowMissingColumns=True).select(
        "region", "profession", "year", "kind", "value", "lower", "upper"
    )
