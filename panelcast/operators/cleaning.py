"""Cleaning: typed keys, keep-first deduplication, median imputation, title case.

The fixed order of :func:`clean_dataset` is: standardise headers, cast the
year, clean text keys, cast measures, keep the first row per key, drop rows
without a year, fill measures with the group median, then with the column
median taken after the group fill, and title-case the text keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.numbers import integral_year, parse_number
from panelcast.functions.quantiles import counted_medians, exact_quantiles
from panelcast.functions.text import clean_text_key, title_case
from panelcast.operators.headers import standardize_columns
from panelcast.session import materialize

KEY_COLUMNS = ("year", "region", "profession")
TEXT_KEYS = ("region", "profession")
MEASURES = ("workforce_supply", "population", "demand_indicator")

# Relative accuracy knob of percentile_approx for the approximate medians:
# the rank error is at most n / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000


def clean_text_keys(df: DataFrame, cols=TEXT_KEYS) -> DataFrame:
    """Strip text keys and turn ``''``, ``nan`` and ``None`` into null."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: clean_text_key(c) for c in present}) if present else df


def title_case_keys(df: DataFrame, cols=TEXT_KEYS) -> DataFrame:
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: title_case(c) for c in present}) if present else df


def dedupe_keep_first(df: DataFrame, keys, order: str | None = None) -> DataFrame:
    """Keep the row with the lowest ``order`` per key; null keys compare equal.

    Runs as one aggregation with a map-side partial step, so a hot key is
    reduced before the shuffle instead of landing whole in one task.  Without
    an order column the smallest row wins, which is deterministic.
    """
    keys = [k for k in keys if k in df.columns]
    if not keys:
        return df
    cols = df.columns
    others = [c for c in cols if c not in keys]
    if not others:
        return df.groupBy(*keys).agg().select(*cols)
    if order is not None:
        first = F.min_by(F.struct(*others), F.col(order))
    else:
        first = F.min(F.struct(*others))
    return (
        df.groupBy(*keys)
        .agg(first.alias("__first"))
        .select(*[F.col(k) for k in keys], *[F.col(f"__first.{c}").alias(c) for c in others])
        .select(*cols)
    )


def _approx_median(c: str) -> Column:
    return F.percentile_approx(c, 0.5, APPROX_ACCURACY)


def group_medians(df: DataFrame, cols, groups, approx: bool = False) -> DataFrame:
    """Median of each measure per group; groups with a null key are left out.

    Exact medians are found from counted values in sorted order, so a group
    with very many distinct values spills to disk instead of filling a buffer.
    """
    cond = F.lit(True)
    for g in groups:
        cond = cond & F.col(g).isNotNull()
    named = df.filter(cond)
    if approx:
        return named.groupBy(*groups).agg(*[_approx_median(c).alias(f"__gmed_{c}") for c in cols])
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in cols]))
    counts = named.select(*groups, values.alias("v")).where("v.value IS NOT NULL").groupBy(*groups, "v.measure", "v.value").count()
    medians = counted_medians(counts, [*groups, "measure"])
    return medians.groupBy(*groups).agg(*[F.max(F.when(F.col("measure") == c, F.col("median"))).alias(f"__gmed_{c}") for c in cols])


def impute_group_median(
    df: DataFrame, cols=MEASURES, groups=TEXT_KEYS, approx: bool = False, keep_median: bool = False
) -> DataFrame:
    """Fill null measures with the median of their group.

    Rows whose group has a null key are not filled here.  The medians are
    joined back on the group keys; AQE broadcasts them when their runtime
    size is small and splits a skewed key otherwise.
    """
    cols = [c for c in cols if c in df.columns]
    groups = [g for g in groups if g in df.columns]
    if not cols or not groups:
        return df
    med = group_medians(df, cols, groups, approx)
    out = df.join(med, on=groups, how="left")
    filled = out.withColumns({c: F.coalesce(F.col(c), F.col(f"__gmed_{c}")) for c in cols})
    if keep_median:
        filled = filled.withColumnsRenamed({f"__gmed_{c}": f"group_median_{c}" for c in cols})
        drop = []
    else:
        drop = [f"__gmed_{c}" for c in cols]
    return filled.drop(*drop).select(
        *df.columns, *[c for c in filled.columns if c.startswith("group_median_")]
    )


def impute_global_median(
    df: DataFrame, cols=MEASURES, approx: bool = False, keep_median: bool = False
) -> DataFrame:
    """Fill remaining nulls with the column median; an all-null column stays null.

    The exact median is narrowed down in a few passes over the checkpointed
    table, so no task holds a column's distinct values; columns without nulls
    are spared them.  The approximate one is a scalar subquery of the same plan.
    """
    cols = [c for c in cols if c in df.columns]
    if not cols:
        return df
    if approx:
        meds = {c: df.select(_approx_median(c)).scalar().cast("double") for c in cols}
    else:
        df = materialize(df)
        if not keep_median:
            nulls = df.agg(*[F.count_if(F.col(c).isNull()) for c in cols]).first()
            cols = [c for c, n in zip(cols, nulls) if n]
        meds = {c: F.lit(exact_quantiles(df, F.col(c).cast("double"), [0.5])[0]).cast("double") for c in cols}
    out = df.withColumns({c: F.coalesce(F.col(c), meds[c]) for c in cols}) if cols else df
    if keep_median:
        out = out.withColumns({f"global_median_{c}": meds[c] for c in cols})
    return out


def _is_numeric(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, T.NumericType)


def parse_columns(df: DataFrame) -> DataFrame:
    """Cast year to an integer, clean text keys and parse measures (canonical names only).

    Text columns go through the plain-number parser; numeric columns are
    cast directly, with NaN taken as missing.
    """
    exprs = {}
    if "year" in df.columns:
        exprs["year"] = integral_year("year")
    for c in TEXT_KEYS:
        if c in df.columns:
            exprs[c] = clean_text_key(c)
    for c in MEASURES:
        if c in df.columns:
            if _is_numeric(df, c):
                v = F.col(c).cast("double")
                exprs[c] = F.when(~F.isnan(v), v)
            else:
                exprs[c] = parse_number(c)
    return df.withColumns(exprs) if exprs else df


def clean_dataset(
    df: DataFrame,
    order: str | None = None,
    column_map: dict[str, str] | None = None,
    approx: bool = False,
    fold_case: bool = False,
) -> DataFrame:
    """Standardise, deduplicate, impute and title-case one dataset.

    ``order`` names the column giving file order for keep-first
    deduplication.  ``fold_case=True`` title-cases the keys before
    deduplication, so ``NORTH`` and ``north`` no longer survive as two rows
    that collide later in joins.
    """
    df = standardize_columns(df, column_map)
    df = parse_columns(df)
    if fold_case:
        df = title_case_keys(df)
    df = dedupe_keep_first(df, KEY_COLUMNS, order)
    if "year" in df.columns:
        df = df.filter(F.col("year").isNotNull())
    df = impute_group_median(df, approx=approx)
    df = impute_global_median(df, approx=approx)
    return title_case_keys(df)


def quality_profile(raw: DataFrame, clean: DataFrame, name: str) -> DataFrame:
    """Rows and null counts before and after cleaning, as one row.

    Each side is profiled with one aggregation that counts rows and the nulls
    of every column at once; the two one-row results are paired by a group
    on the dataset name.
    """

    def side(df: DataFrame, label: str) -> DataFrame:
        nulls = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
        agg = df.agg(F.count(F.lit(1)).alias("rows"), *nulls)
        pairs = []
        for i, c in enumerate(df.columns):
            pairs.extend([F.lit(c), F.col(f"n{i}")])
        return agg.select(
            F.lit(label).alias("side"),
            F.col("rows").cast("bigint").alias("rows"),
            F.create_map(*pairs).cast("map<string,bigint>").alias("missing"),
        )

    sides = side(raw, "before").unionByName(side(clean, "after"))

    def pick(c: str, label: str) -> Column:
        return F.first(F.when(F.col("side") == label, F.col(c)), ignorenulls=True)

    return (
        sides.groupBy(F.lit(name).alias("dataset"))
        .agg(
            pick("rows", "before").alias("rows_before"),
            pick("rows", "after").alias("rows_after"),
            pick("missing", "before").alias("missing_values_before"),
            pick("missing", "after").alias("missing_values_after"),
        )
        .select(
            "dataset",
            "rows_before",
            "rows_after",
            (F.col("rows_before") - F.col("rows_after")).alias("dropped_rows"),
            F.array(*[F.lit(c) for c in clean.columns]).alias("columns_after"),
            "missing_values_before",
            "missing_values_after",
        )
    )
