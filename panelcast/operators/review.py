"""Workforce returns that someone should check: negative, later revised, or far off their series' own trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.numbers import parse_number
from panelcast.operators import cleaning
from panelcast.operators.forecast import replayed_forecasts
from panelcast.operators.headers import standardize_columns
from panelcast.operators.series import SERIES_KEYS
from panelcast.session import materialize

FINDINGS = ("negative", "revised", "outlier")


def latest_numbers(returns: DataFrame) -> DataFrame:
    """The last readable number sent for each key, ``latest``, and its record, ``latest_no``; letter case is ignored."""
    sent = cleaning.title_case_keys(cleaning.parse_columns(standardize_columns(returns))).where("workforce_supply IS NOT NULL")
    return sent.groupBy(*cleaning.KEY_COLUMNS).agg(
        F.max_by("workforce_supply", "record_no").alias("latest"), F.max("record_no").alias("latest_no"))


def review_list(returns: DataFrame) -> DataFrame:
    """One row for each finding about a return that cleaning keeps, with the file and line it came from.

    ``value`` is the number as sent, never an imputed one, and ``expected``
    what would have been less surprising:

    * ``negative``: the value is below zero;
    * ``revised``: a later return of the same key has another number, or this
      one has none; expected is the last number sent;
    * ``outlier``: the value lies outside the interval forecast for its year
      from the earlier years of its series; expected is the prediction.  Years
      without a forecast (under four earlier ones, or a gap longer than the
      horizon) are not judged.
    """
    kept = cleaning.clean_dataset(returns.withColumn("value", parse_number("fte")), order="record_no", fold_case=True)
    before = F.lag("year").over(Window.partitionBy(*SERIES_KEYS).orderBy("year"))
    kept = materialize(
        kept.where("region IS NOT NULL AND profession IS NOT NULL").select(
            "record_no", "source_file", "line_no", *cleaning.KEY_COLUMNS, "value", "workforce_supply", before.alias("origin")))
    value = F.col("value")
    revised = (F.col("latest_no") > F.col("record_no")) & ~F.col("latest").eqNullSafe(value)
    judged = (
        kept.join(latest_numbers(returns), list(cleaning.KEY_COLUMNS), "left")
        .join(replayed_forecasts(kept).select(*SERIES_KEYS, "origin", "year", "predicted_supply", "lower", "upper"),
              [*SERIES_KEYS, "origin", "year"], "left")
    )
    found = {
        "negative": (value < 0, F.lit(None).cast("double")),
        "revised": (revised, F.col("latest")),
        "outlier": ((value < F.col("lower")) | (value > F.col("upper")), F.col("predicted_supply")),
    }
    findings = F.array(*(F.when(found[f][0], F.struct(F.lit(f).alias("finding"), found[f][1].alias("expected"))) for f in FINDINGS))
    return judged.select("*", F.explode(F.filter(findings, lambda f: f.isNotNull())).alias("f")).select(
        "record_no", "f.finding", "source_file", "line_no", *cleaning.KEY_COLUMNS, "value", "f.expected")
