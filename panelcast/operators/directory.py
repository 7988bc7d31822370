"""One row per local area, with every spelling that the landed files have for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.text import normalize_label, strip_ws, title_case
from panelcast.operators.authority_panel import UNASSIGNED, area_authorities

NO_AREA = ("", "Unknown", "None", "Nan")
_CODE = r"^([0-9]+)\s*-"


def _most_frequent(value: str, count: str) -> Column:
    """The value with the greatest count, the first in code-point order among equals; nulls don't count."""
    return F.min(F.when(F.col(value).isNotNull(), F.struct(-F.col(count), F.col(value).alias("value"))))["value"]


def delivery_areas(counts: DataFrame) -> DataFrame:
    """The delivery area that the headcount file names most often for each local area."""
    named = counts.groupBy("LHA", "HDSA").count().select(
        title_case(normalize_label("LHA")).alias("area"), normalize_label("HDSA").alias("delivery"), "count")
    named = named.where(~F.col("delivery").isin("", "Unknown")).groupBy("area", "delivery").agg(F.sum("count").alias("n"))
    return named.groupBy("area").agg(_most_frequent("delivery", "n").alias("delivery_area"))


def area_directory(labels: dict[str, DataFrame], counts: DataFrame, authorities: DataFrame) -> DataFrame:
    """Code, delivery area, authority, spellings and rows per table of every local area.

    ``labels`` maps the name of a row count to a table's column of area
    labels.  Labels are counted as they stand first, so the text rules run
    once for each spelling, not for each row.
    """
    spelt = None
    for name, column in labels.items():
        counted = column.toDF("label").groupBy("label").count().select("label", F.lit(name).alias("source"), "count")
        spelt = counted if spelt is None else spelt.unionByName(counted)
    code = F.regexp_extract(strip_ws("label"), _CODE, 1)
    spelt = spelt.select("*", title_case(normalize_label("label")).alias("area"), F.when(code != "", code).alias("code"))
    by_code = spelt.where(~F.col("area").isin(*NO_AREA)).groupBy("area", "code").agg(
        F.sum("count").alias("n"), F.collect_set("label").alias("labels"),
        *[F.sum(F.when(F.col("source") == name, F.col("count")).otherwise(0)).alias(name) for name in labels])
    areas = by_code.groupBy("area").agg(
        _most_frequent("code", "n").alias("code"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("labels")))).alias("labels"),
        *[F.sum(name).alias(name) for name in labels])
    return (
        areas.join(delivery_areas(counts), "area", "left")
        .join(area_authorities(counts, authorities).withColumnRenamed("region", "area"), "area", "left")
        .select("area", "code", "delivery_area", F.coalesce("authority", F.lit(UNASSIGNED)).alias("authority"), "labels", *labels)
    )
