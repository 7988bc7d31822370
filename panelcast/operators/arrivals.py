"""Cases known so far, scaled up by how late reports have come in until now."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import materialize


def _month_number(c: Column | str) -> Column:
    return F.year(c) * 12 + F.month(c)


def growth_factors(known: DataFrame) -> DataFrame:
    """``growth``: how much a month's known cases still grow once its reports are up to ``d`` months late.

    ``known`` counts ``cases`` per ``age``, the months from the reported month
    to today, and ``delay``, the months that the report took.  One more month
    of waiting multiplies the cases by ``factor(d)``: those at most ``d + 1``
    months late over those at most ``d``, of the months old enough to have
    both.  ``growth`` is the product of all factors from ``d`` on.

    A count belongs to the denominators from its delay to its age less 2, so
    it is added at the one end and taken away after the other; the running sum
    covers one row for each month of delay or age, however many cases there are.
    """
    none, cases = F.lit(0).cast("long"), F.col("cases")
    changes = ((F.col("delay"), cases, none), (F.col("age") - 1, -cases, none), (F.col("delay") - 1, none, cases))
    steps = F.explode(F.array(*[F.struct(d.alias("d"), enters.alias("enters"), late.alias("late")) for d, enters, late in changes]))
    steps = known.select(steps.alias("s")).groupBy("s.d").agg(F.sum("s.enters").alias("enters"), F.sum("s.late").alias("late"))
    steps = steps.where("d >= 0").withColumn("base", F.sum("enters").over(Window.orderBy("d")))
    factor = F.when(F.col("base") > 0, (F.col("base") + F.col("late")) / F.col("base")).otherwise(1.0)
    return steps.withColumn("factor", factor).select("d", F.product("factor").over(Window.orderBy(F.desc("d"))).alias("growth"))


def nowcast(cases: DataFrame, as_of: date) -> DataFrame:
    """Known, estimated and final cases per month and authority before ``as_of``, the start of a month.

    ``cases`` has one row per case with ``reported_on``, ``authority`` and
    ``first_received_at``.  Cases received from ``as_of`` on count towards
    ``final_cases`` only, which serves to judge the estimate afterwards.  The
    cases are counted once; factors and monthly figures come from the counts.
    """
    today = F.lit(as_of)
    month = F.trunc("reported_on", "month")
    age = _month_number(today) - _month_number("month")
    delay = F.greatest(F.lit(0), _month_number("first_received_at") - _month_number("reported_on"))
    is_known = F.col("first_received_at") < today.cast("timestamp_ntz")
    counts = materialize(
        cases.groupBy(month.alias("month"), "authority", delay.alias("delay"), is_known.alias("known"))
        .agg(F.count(F.lit(1)).alias("cases")).where(F.col("month") < today).withColumn("age", age)
    )
    growth = growth_factors(counts.where("known").groupBy("age", "delay").agg(F.sum("cases").alias("cases")))
    monthly = counts.groupBy("month", "authority", (F.col("age") - 1).alias("d")).agg(
        F.sum(F.when(F.col("known"), F.col("cases")).otherwise(0)).alias("known_cases"), F.sum("cases").alias("final_cases"))
    return monthly.join(growth, "d", "left").select(
        "month", "authority", "known_cases",
        (F.col("known_cases") * F.coalesce("growth", F.lit(1.0))).alias("estimated_cases"), "final_cases")
