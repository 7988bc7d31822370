"""What arrives in the feeds: one current record per case, and data quality by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.dates import report_date
from panelcast.functions.text import normalize_label, strip_ws, title_case

# Calendar months before a month that its failure rate is compared with.
USUAL_MONTHS = 12


def case_register(cases: DataFrame) -> DataFrame:
    """One row per ``case_id``: its latest version, with dates and labels in one form.

    The latest version has the greatest ``received_at``; of different rows
    that share it, the one that sorts last by the other columns stays.  Exact
    re-sends are removed first, combined map-side, so a case sent very often
    costs no more than its distinct rows, and sending any row again changes
    nothing.  ``cases`` may leave out its last columns, which then are missing
    here too: the others keep their values and less data is moved.
    """
    others = [c for c in cases.columns if c not in ("case_id", "received_at")]
    cases = cases.distinct().groupBy("case_id").agg(
        F.max(F.struct("received_at", *others)).alias("last"),
        F.min("received_at").alias("first_received_at"),
        F.count(F.lit(1)).alias("versions"),
    )
    kind = strip_ws("last.classification")
    forms = {
        "reported_date": report_date("last.reported_date").alias("reported_on"),
        "ha": normalize_label("last.ha").alias("authority"),
        "lha": title_case(normalize_label("last.lha")).alias("area"),
        "sex": F.col("last.sex"),
        "age_group": F.col("last.age_group"),
        "classification": F.concat(F.upper(F.substring(kind, 1, 1)), F.lower(F.substring(kind, 2, 1 << 30))).alias("classification"),
    }
    return cases.select(
        "case_id",
        *[form for name, form in forms.items() if name in others],
        "first_received_at",
        F.col("last.received_at").alias("last_received_at"),
        "versions",
    )


def monthly_failures(rows: DataFrame, feed: str, arrived: str, checks: dict) -> DataFrame:
    """Rows and failures of one feed per calendar month of ``arrived`` and check.

    ``checks`` maps a check's name to the condition under which a row fails
    it.  Every month with rows has a row for every check.
    """
    counted = rows.groupBy(F.trunc(arrived, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(failed).alias(name) for name, failed in checks.items()])
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(name).alias("failed")) for name in checks]))
    return counted.select(F.lit(feed).alias("feed"), "month", "rows", each.alias("check")).select(
        "feed", "month", "check.check_name", "rows", "check.failed")


def failure_trend(monthly: DataFrame) -> DataFrame:
    """Monthly failure rates beside the usual rate, that of all rows of the preceding year together."""
    month_no = F.year("month") * 12 + F.month("month")
    before = Window.partitionBy("feed", "check_name").orderBy(month_no).rangeBetween(-USUAL_MONTHS, -1)
    return (
        monthly.withColumn("rate", F.col("failed") / F.col("rows"))
        .withColumn("usual_rate", F.sum("failed").over(before) / F.sum("rows").over(before))
        .select("feed", "month", "check_name", "rows", "failed", "rate", "usual_rate",
                (F.col("rate") - F.col("usual_rate")).alias("change"))
    )
