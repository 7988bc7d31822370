"""Years that a staffing series lacks, with the unreadable return that would fill each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.cleaning import parse_columns, title_case_keys
from panelcast.operators.headers import standardize_columns
from panelcast.operators.series import SERIES_KEYS

# A year at the end of text such as "2018/2019" or "FY2019".
_LAST_NUMBER = r"(?:^|[^0-9])([1-9][0-9]*)[^0-9]*$"


def missing_years(returns: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """One row for each year between a series' start and ``last_year`` in which it has no return.

    ``kind`` is ``gap`` where the series goes on later, else ``stopped``.  The
    remaining columns come from the earliest return of the series whose fiscal
    year cannot be read, but ends with the missing year; they are null if there is none.
    ``workforce_supply`` is that return's own number.
    """
    parsed = standardize_columns(returns)
    parsed = title_case_keys(parse_columns(parsed.withColumn("year_text", F.col("year").cast("string"))))
    parsed = parsed.where("region IS NOT NULL AND profession IS NOT NULL")
    series = parsed.where("year IS NOT NULL").groupBy(*SERIES_KEYS).agg(
        F.collect_set("year").alias("years"), F.min("year").alias("first"), F.max("year").alias("last"))
    start = F.greatest(F.col("first"), F.lit(first_year))
    expected = F.when(start <= last_year, F.sequence(start, F.lit(last_year)))
    missing = series.select(*SERIES_KEYS, "last", F.explode(F.array_except(expected, "years")).alias("year"))
    fillers = (
        parsed.where("year IS NULL").withColumn("year", F.regexp_extract("year_text", _LAST_NUMBER, 1).try_cast("int"))
        .where("year IS NOT NULL").groupBy(*SERIES_KEYS, "year")
        .agg(F.min(F.struct("record_no", "source_file", "line_no", "workforce_supply")).alias("filler"))
    )
    return missing.join(fillers, [*SERIES_KEYS, "year"], "left").select(
        *SERIES_KEYS, "year", F.when(F.col("year") < F.col("last"), "gap").otherwise("stopped").alias("kind"),
        "filler.record_no", "filler.source_file", "filler.line_no", "filler.workforce_supply")
