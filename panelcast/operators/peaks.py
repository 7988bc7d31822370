"""The busiest days of every area and year beside its staff."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPAN_DAYS = 7


def peak_spans(cases: DataFrame, days: int = SPAN_DAYS) -> DataFrame:
    """``cases``, and first day and cases of the busiest span of ``days`` days, per year and area.

    ``cases`` has one row per case with ``reported_on`` and ``area``; those without an area are left out.  A span
    starts on a day with a case and ends with the year at the latest; of equal
    spans the earliest counts.  Days are counted before the window, so an area
    has at most 366 rows a year there.
    """
    daily = cases.groupBy("area", "reported_on").agg(F.count("area").alias("n")).where("n > 0").withColumn("year", F.year("reported_on"))
    ahead = Window.partitionBy("year", "area").orderBy(F.unix_date("reported_on")).rangeBetween(0, days - 1)
    best = F.max(F.struct(F.col("span"), (-F.unix_date("reported_on")).alias("early"), F.col("reported_on").alias("day")))
    return (
        daily.withColumn("span", F.sum("n").over(ahead)).groupBy("year", "area").agg(F.sum("n").alias("cases"), best.alias("best"))
        .select("year", "area", "cases", F.col("best.day").alias("peak_start"), F.col("best.span").alias("peak_cases"))
    )


def peaks_beside_staff(peaks: DataFrame, supply: DataFrame) -> DataFrame:
    """Peaks with the staff of their area and year, all professions together, and the peak's cases per staff member."""
    staff = supply.where("region IS NOT NULL").groupBy("year", F.col("region").alias("area")).agg(
        F.sum("workforce_supply").alias("workforce_supply"))
    per_staff = F.when(F.col("workforce_supply") > 0, F.col("peak_cases") / F.col("workforce_supply"))
    return peaks.join(staff, ["year", "area"], "left").select(
        "year", "area", "cases", "peak_start", "peak_cases", "workforce_supply", per_staff.alias("peak_cases_per_staff"))
