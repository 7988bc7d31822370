"""What each yearly edition of the clean supply table changed.

An edition is what cleaning makes of the returns submitted up to the end of a
calendar year.  The editions are not built one by one: every record has a span
of editions in which it holds its key, and only records without a number of
their own, whose imputed value can move, are followed from edition to edition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.quantiles import counted_medians
from panelcast.operators.cleaning import KEY_COLUMNS, TEXT_KEYS, dedupe_keep_first, parse_columns, title_case_keys
from panelcast.operators.headers import standardize_columns
from panelcast.session import materialize

# Relative difference from which on an imputed value counts as revised.
TOLERANCE = 1e-9


def key_holders(returns: DataFrame) -> DataFrame:
    """Records that hold their key in some edition: from edition ``since`` until before ``until`` (null: to the last).

    The lowest record number submitted so far holds a key.  Each year's lowest
    is found first, combined map-side, so a key has one row a year in the window.
    """
    parsed = parse_columns(standardize_columns(returns)).where("year IS NOT NULL")
    yearly = parsed.select(*KEY_COLUMNS, F.year("submitted_at").alias("since"), "record_no", F.col("workforce_supply").alias("value"))
    yearly = dedupe_keep_first(yearly, [*KEY_COLUMNS, "since"], "record_no")
    by_key = Window.partitionBy(*KEY_COLUMNS).orderBy("since")
    lowest = F.min("record_no").over(by_key.rowsBetween(Window.unboundedPreceding, -1))
    holders = yearly.withColumn("lowest", lowest).where("lowest IS NULL OR record_no < lowest").drop("lowest")
    return holders.withColumn("until", F.lead("since").over(by_key))


def _imputed(holders: DataFrame, in_edition: Column) -> DataFrame:
    """Each edition's value of the records without a number: the median of their series, else of the whole edition."""
    counts = holders.where("value IS NOT NULL").groupBy(*TEXT_KEYS, "value", "since", "until").count()
    counts = counts.select(*TEXT_KEYS, "value", "count", in_edition.alias("edition"))
    counts = counts.groupBy(*TEXT_KEYS, "edition", "value").agg(F.sum("count").alias("count"))
    series = counted_medians(counts.where("region IS NOT NULL AND profession IS NOT NULL"), [*TEXT_KEYS, "edition"])
    empty = holders.where("value IS NULL").drop("value").withColumn("edition", in_edition)
    empty = materialize(empty.join(series, [*TEXT_KEYS, "edition"], "left"))
    filled = empty.where("median IS NOT NULL").select("edition", F.col("median").alias("value"), F.lit(1).cast("long").alias("count"))
    whole = counts.select("edition", "value", "count").unionByName(filled).groupBy("edition", "value").agg(F.sum("count").alias("count"))
    whole = counted_medians(whole, ["edition"]).withColumnRenamed("median", "column_median")
    return empty.join(whole, "edition", "left").withColumn("value", F.coalesce("median", "column_median"))


def supply_revisions(returns: DataFrame) -> DataFrame:
    """One row per edition and record that differs from the edition before; the first is compared with an empty table.

    ``added`` records were absent before, ``removed`` ones lost their key to a
    lower record number submitted later, and ``revised`` ones have another
    imputed value.  Applied in order, the changes give the clean table.
    """
    holders = materialize(key_holders(returns))
    # One number for each calendar year of submissions.
    editions = sorted(r[0] for r in returns.select(F.year("submitted_at")).distinct().collect() if r[0] is not None)
    in_edition = F.explode(F.filter(
        F.lit(editions).cast("array<int>"), lambda e: (e >= F.col("since")) & (F.col("until").isNull() | (e < F.col("until")))))
    nothing = F.lit(None).cast("double")

    def change(kind: str, edition: str, old: Column, new: Column) -> Column:
        return F.struct(F.col(edition).alias("edition"), F.lit(kind).alias("change"), old.alias("old_supply"), new.alias("new_supply"))

    value, before = F.col("value"), F.col("before")
    removed = change("removed", "until", value, nothing)
    sent = holders.where("value IS NOT NULL").select("record_no", *KEY_COLUMNS, F.array(
        change("added", "since", nothing, value), F.when(F.col("until").isNotNull(), removed)).alias("changes"))

    by_record = Window.partitionBy("record_no").orderBy("edition")
    same = before.eqNullSafe(value) | F.coalesce(
        F.abs(value - before) < TOLERANCE * F.greatest(F.abs(value), F.abs(before)), F.lit(False))
    followed = _imputed(holders, in_edition).withColumn("before", F.lag("value").over(by_record)).withColumn(
        "is_last", F.lead("edition").over(by_record).isNull())
    imputed = followed.select("record_no", *KEY_COLUMNS, F.array(
        F.when(F.col("edition") == F.col("since"), change("added", "edition", nothing, value)).when(
            ~same, change("revised", "edition", before, value)),
        F.when(F.col("is_last") & F.col("until").isNotNull(), removed)).alias("changes"))
    return title_case_keys(
        sent.unionByName(imputed).select("*", F.explode(F.filter("changes", lambda c: c.isNotNull())).alias("c"))
        .select("c.edition", "record_no", "c.change", *KEY_COLUMNS, "c.old_supply", "c.new_supply"))
