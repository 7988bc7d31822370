"""The analytical panel: supply joined with population and demand covariates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numbers import finite_or_null
from panelcast.functions.text import strip_ws

PANEL_COLUMNS = ("year", "region", "profession", "workforce_supply", "population", "demand_indicator")
# Profession given to every row of a supply table that has no profession column.
DEFAULT_PROFESSION = "Allied Health"


def integrate_panel(workforce: DataFrame, population: DataFrame, demand: DataFrame) -> DataFrame:
    """Left-join supply to population, then demand, on (year, region).

    Keys are trimmed first; null keys never match.  Rows without a year,
    region or profession are dropped.  Duplicate covariate keys multiply
    rows, as an equi-join does.  Both covariate tables are aggregated per
    (year, region), so AQE can broadcast them from their runtime size and
    otherwise plans a shuffle join with skew splitting.
    """
    w = workforce.select(
        F.col("year").cast("int").alias("year"),
        strip_ws("region").alias("region"),
        strip_ws("profession").alias("profession"),
        F.col("workforce_supply").cast("double").alias("workforce_supply"),
    ).filter(F.col("year").isNotNull() & F.col("region").isNotNull() & F.col("profession").isNotNull())
    p = population.select(
        F.col("year").cast("int").alias("year"),
        strip_ws("region").alias("region"),
        F.col("population").cast("double").alias("population"),
    ).filter(F.col("year").isNotNull() & F.col("region").isNotNull())
    d = demand.select(
        F.col("year").cast("int").alias("year"),
        strip_ws("region").alias("region"),
        F.col("demand_indicator").cast("double").alias("demand_indicator"),
    ).filter(F.col("year").isNotNull() & F.col("region").isNotNull())
    return (
        w.join(p, ["year", "region"], "left")
        .join(d, ["year", "region"], "left")
        .select(*PANEL_COLUMNS)
    )


def model_input(panel: DataFrame) -> DataFrame:
    """Panel rows ready for modelling.

    Fails when year, region or workforce_supply is absent.  Absent covariates
    are added as null and an absent profession as ``Allied Health``; NaN and
    infinities become null; rows without year, region or supply are dropped.
    """
    missing = [c for c in ("year", "region", "workforce_supply") if c not in panel.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    cols = {
        "year": F.col("year").cast("int"),
        "region": F.col("region").cast("string"),
        "profession": (
            F.col("profession").cast("string")
            if "profession" in panel.columns
            else F.lit(DEFAULT_PROFESSION)
        ),
        "workforce_supply": finite_or_null(F.col("workforce_supply").cast("double")),
        "population": (
            finite_or_null(F.col("population").cast("double"))
            if "population" in panel.columns
            else F.lit(None).cast("double")
        ),
        "demand_indicator": (
            finite_or_null(F.col("demand_indicator").cast("double"))
            if "demand_indicator" in panel.columns
            else F.lit(None).cast("double")
        ),
    }
    return panel.select(*[e.alias(c) for c, e in cols.items()]).filter(
        F.col("year").isNotNull() & F.col("region").isNotNull() & F.col("workforce_supply").isNotNull()
    )


def series_totals(panel: DataFrame) -> DataFrame:
    """One summed supply value per (region, profession, year); a null profession is its own group."""
    return (
        panel.filter(
            F.col("year").isNotNull() & F.col("region").isNotNull() & F.col("workforce_supply").isNotNull()
        )
        .groupBy("region", "profession", "year")
        .agg(F.sum("workforce_supply").alias("workforce_supply"))
    )
