"""The analytical panel at the level of health authorities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.text import normalize_label, title_case
from panelcast.operators.prepare import keep_in_scope

UNASSIGNED = "Unassigned"


def area_authorities(counts: DataFrame, authorities: DataFrame) -> DataFrame:
    """``region`` and the in-scope ``authority`` that the headcount file names most often for it.

    Ties go to the first name in code-point order.
    """
    named = keep_in_scope(counts.select("LHA", "HA"), F.col("HA"), authorities)
    named = named.groupBy(title_case(normalize_label("LHA")).alias("region"), F.col("__authority").alias("authority")).count()
    return named.where("region IS NOT NULL").groupBy("region").agg(
        F.min(F.struct(-F.col("count"), "authority"))["authority"].alias("authority"))


def authority_panel(supply: DataFrame, population: DataFrame, demand: DataFrame, areas: DataFrame) -> DataFrame:
    """One row per year, authority and profession with supply.

    ``supply`` and ``population`` are per area, ``demand`` per authority, and
    ``areas`` comes from :func:`area_authorities`; areas that it lacks belong
    to ``Unassigned``.  Residents of areas without supply count as well.
    Population and demand repeat on each profession's row.
    """

    def by_authority(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
        placed = rows.join(areas, "region", "left").withColumn("authority", F.coalesce("authority", F.lit(UNASSIGNED)))
        return placed.groupBy("year", "authority", *keys).agg(F.sum(value).alias(value))

    staff = supply.where("region IS NOT NULL AND profession IS NOT NULL")
    residents = population.select("year", title_case("region").alias("region"), F.col("population_total").alias("population"))
    cases = demand.select("year", F.col("region").alias("authority"), F.col("demand_index").cast("double").alias("demand_indicator"))
    return (
        by_authority(staff, ["profession"], "workforce_supply")
        .join(by_authority(residents, [], "population"), ["year", "authority"], "left")
        .join(cases, ["year", "authority"], "left")
        .select("year", "authority", "profession", "workforce_supply", "population", "demand_indicator",
                F.try_divide(1000 * F.col("workforce_supply"), "population").alias("supply_per_1000"))
    )
