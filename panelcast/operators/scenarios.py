"""Forecast staff against the staff that a changing population will need."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numbers import parse_number
from panelcast.functions.text import normalize_label, title_case
from panelcast.operators.prepare import AREA_REGION_TYPE, TOTAL_GENDER
from panelcast.operators.series import series_points

# Yearly growth of the forecast supply under each scenario.
SCENARIO_RATES = {"baseline": 0.0, "expansion": 0.02, "attrition": -0.02}
_THOUSANDS = r"(?<=[0-9]),(?=[0-9]{3}(?:[^0-9]|$))"


def residents(census: DataFrame) -> DataFrame:
    """``population`` per year and title-cased local area; repeated rows count once.

    Thousands separators are read.  An area with a count that is no number has
    no known population that year, rather than one that is too small.
    """
    value = parse_number(F.regexp_replace("total_indigenous", _THOUSANDS, ""))
    return (
        census.filter((F.col("region_type") == AREA_REGION_TYPE) & (F.col("gender") == TOTAL_GENDER)).distinct()
        .groupBy(F.col("year").cast("int").alias("year"), title_case(normalize_label("region_name")).alias("region"))
        .agg(F.when(F.count_if(value.isNull()) == 0, F.sum(value)).alias("population"))
    )


def gap_scenarios(supply: DataFrame, forecast: DataFrame, population: DataFrame, rates=None) -> DataFrame:
    """One row per scenario, series and forecast year: supply, staff required and the gap between them.

    Required is what keeps the staff per resident of the series' last year.
    A negative gap means too few staff.  Where either year's population is
    unknown, or the last year's is zero, required staff and gap are null.
    """
    rates = SCENARIO_RATES if rates is None else rates
    last = series_points(supply).groupBy("region", "profession").agg(
        F.max("year").alias("last_year"), F.max_by("value", "year").alias("last_supply"))
    before = population.select(F.col("year").alias("last_year"), "region", F.col("population").alias("last_population"))
    scenario = F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.lit(float(r)).alias("rate")) for n, r in rates.items()]))
    return (
        forecast.select("region", "profession", "year", "predicted_supply")
        .join(last, ["region", "profession"])
        .join(before, ["last_year", "region"], "left").join(population, ["year", "region"], "left")
        .withColumn("required_supply", F.try_divide("last_supply", "last_population") * F.col("population"))
        .withColumn("scenario", scenario)
        .withColumn("supply", F.col("predicted_supply") * F.pow(1 + F.col("scenario.rate"), F.col("year") - F.col("last_year")))
        .select(F.col("scenario.name").alias("scenario"), "region", "profession", "year", "supply", "population",
                "required_supply", (F.col("supply") - F.col("required_supply")).alias("gap"))
    )
