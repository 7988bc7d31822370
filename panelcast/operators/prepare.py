"""Preparation of the landed files into supply, population and demand tables.

* population: census rows of local areas, gender ``Total``, summed per year and area
  after the labels are normalised and the counts parsed;
* base headcount: practitioner counts of the base fiscal year per area, for
  in-scope authorities;
* ratios and projection: practitioners per resident in the base year, scaled
  by every year's population;
* demand: case reports from in-scope authorities counted per year and area
  (or per authority).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.dates import event_year, iso_report_year
from panelcast.functions.numbers import parse_number
from panelcast.functions.text import normalize_label, strip_ws
from panelcast.session import join_small

# Census rows that carry local-area totals.
AREA_REGION_TYPE = "Local Health Area"
TOTAL_GENDER = "Total"
# Snapshot and base year of the practitioner ratios.
BASE_FISCAL_YEAR = "2009/2010"
BASE_YEAR = 2011
# Practitioner headcount columns and the professions they project to.
PRACTITIONER_COLUMNS = {
    "gp": ("GP_DOCTORS", "General Practitioners"),
    "spec": ("SPEC_DOCTORS", "Medical Specialists"),
    "supp": ("SUPP_DOCTORS", "Other Practitioners"),
}


def in_scope_names(authorities: DataFrame, distinct: bool = False) -> DataFrame:
    """Names of the in-scope authorities, one column ``authority_name``.

    ``distinct=True`` removes repeated names, for joins that must not
    multiply rows; semi-joins need no such step.
    """
    names = authorities.filter(F.col("in_scope")).select("authority_name")
    return names.distinct() if distinct else names


def keep_in_scope(df: DataFrame, label: Column, authorities: DataFrame) -> DataFrame:
    """Rows whose normalised authority label equals an in-scope name (case-sensitive).

    The authority list is a small dimension table applied as a left-semi
    join, which Spark broadcasts from its size statistics.
    """
    keyed = df.withColumn("__authority", normalize_label(label))
    names = in_scope_names(authorities).withColumnRenamed("authority_name", "__authority")
    return join_small(keyed, names, "__authority", "left_semi")


def population_totals(census: DataFrame) -> DataFrame:
    """One population total per (year, region) of local areas.

    Labels are normalised and counts parsed before summing, so labels that
    differ only by code prefix or padding fall into one area.  Exact
    duplicate rows each count.
    """
    rows = (
        census.filter(
            (F.col("region_type") == AREA_REGION_TYPE) & (F.col("gender") == TOTAL_GENDER)
        )
        .select(
            F.col("year").cast("int").alias("year"),
            normalize_label("region_name").alias("region"),
            parse_number("total_indigenous").alias("value"),
        )
        .filter(
            F.col("year").isNotNull()
            & F.col("region").isNotNull()
            & (F.col("region") != "")
            & F.col("value").isNotNull()
        )
    )
    return rows.groupBy("year", "region").agg(F.sum("value").alias("population_total"))


def practitioner_numbers(counts: DataFrame) -> DataFrame:
    """Typed view of the practitioner headcount file; headcount blanks become 0."""
    return counts.select(
        F.col("LHA").alias("lha"),
        F.col("FISCAL_YEAR").alias("fiscal_year"),
        parse_number("POPULATION").alias("population"),
        parse_number("SERVICES").alias("services"),
        parse_number("PAYMENTS").alias("payments"),
        *[
            F.coalesce(parse_number(src), F.lit(0.0)).alias(name)
            for name, (src, _) in PRACTITIONER_COLUMNS.items()
        ],
    )


def base_headcount(counts: DataFrame, authorities: DataFrame, fiscal_year: str = BASE_FISCAL_YEAR) -> DataFrame:
    """Summed gp, spec and supp headcounts per local area in the base fiscal year."""
    rows = counts.filter(strip_ws("FISCAL_YEAR") == fiscal_year)
    rows = keep_in_scope(rows, F.col("HA"), authorities)
    rows = rows.select(
        normalize_label("LHA").alias("region"),
        *[
            F.coalesce(parse_number(src), F.lit(0.0)).alias(name)
            for name, (src, _) in PRACTITIONER_COLUMNS.items()
        ],
    ).filter(F.col("region").isNotNull() & (F.col("region") != ""))
    return rows.groupBy("region").agg(*[F.sum(n).alias(n) for n in PRACTITIONER_COLUMNS])


def base_year_ratios(headcount: DataFrame, population: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Practitioners per resident: base headcount over the base-year population.

    Areas without a usable (non-null, non-zero) base population are skipped;
    if none is left the job fails instead of returning an empty table.
    """
    base_pop = population.filter(
        (F.col("year") == base_year)
        & F.col("population_total").isNotNull()
        & (F.col("population_total") != 0)
    ).select("region", "population_total")
    ratios = headcount.join(base_pop, "region", "inner").select(
        "region",
        *[
            F.try_divide(F.col(n), F.col("population_total")).alias(f"{n}_ratio")
            for n in PRACTITIONER_COLUMNS
        ],
    )
    if ratios.isEmpty():
        raise ValueError(f"no region has a usable {base_year} population for the practitioner ratios")
    return ratios


def project_supply(population: DataFrame, ratios: DataFrame) -> DataFrame:
    """Projected practitioner supply for every census year and area with ratios.

    Each (year, area) yields one row per profession, ``count`` being the
    population times the ratio, rounded to two decimals.
    """
    if ratios.isEmpty():
        raise ValueError("no region has a practitioner ratio to project")
    joined = population.join(ratios, "region", "inner")
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(label).alias("profession_name"),
                    F.col(f"{n}_ratio").alias("ratio"),
                )
                for n, (_, label) in PRACTITIONER_COLUMNS.items()
            ]
        )
    ).alias("p")
    return joined.select("region", "year", "population_total", stacked).select(
        "region",
        F.col("p.profession_name").alias("profession_name"),
        "year",
        F.round(F.col("population_total") * F.col("p.ratio"), 2).alias("count"),
    )


def in_scope_case_reports(cases: DataFrame, authorities: DataFrame) -> DataFrame:
    """Case reports of in-scope authorities with normalised authority and area."""
    rows = keep_in_scope(cases, F.col("ha"), authorities)
    return rows.select(
        "case_id",
        F.col("__authority").alias("authority"),
        normalize_label("lha").alias("area"),
        "received_at",
    )


def _report_year(formats) -> Column:
    return event_year("reported_date", formats) if formats else iso_report_year("reported_date")


def yearly_label_counts(cases: DataFrame, labels, formats=None) -> DataFrame:
    """Case reports ``n`` per year and landed spelling of ``labels``; reports without a date or label are left out.

    Labels repeat, so normalising them after this count costs little beside
    normalising them report by report.  Undated reports go by their count of
    zero and labels are typed as never null: a null check on either would be
    moved below the count and parse every report once more.
    """
    rows = cases.dropna(subset=labels).select(
        _report_year(formats).alias("year"), *[F.coalesce(label, F.lit("")).alias(label) for label in labels])
    return rows.groupBy("year", *labels).agg(F.count("year").alias("n")).filter(F.col("n") > 0)


def demand_by_area(cases: DataFrame, authorities: DataFrame, formats=None) -> DataFrame:
    """Case reports per (year, local area) from in-scope authorities.

    Every row counts, repeats included.  The count is a partial aggregate, so
    a hot area is combined map-side before the shuffle.  ``formats`` lists the
    datetime patterns to try on report dates; without it they are ISO dates.
    """
    rows = keep_in_scope(yearly_label_counts(cases, ["ha", "lha"], formats), F.col("ha"), authorities)
    return rows.groupBy("year", normalize_label("lha").alias("region")).agg(F.sum("n").alias("demand_index"))


def demand_by_authority(cases: DataFrame, authorities: DataFrame, formats=None) -> DataFrame:
    """Case reports per (year, in-scope authority); the area column is ignored.

    ``formats`` as in :func:`demand_by_area`.
    """
    rows = keep_in_scope(yearly_label_counts(cases, ["ha"], formats), F.col("ha"), authorities)
    return rows.groupBy("year", F.col("__authority").alias("region")).agg(F.sum("n").alias("demand_index"))


def judged_case_reports(cases: DataFrame, authorities: DataFrame) -> DataFrame:
    """All case reports with ``reason``, the first one that keeps a report out of the area demand count.

    Reasons in order: ``authority_not_in_scope``, ``bad_date``, ``no_area``;
    null for reports that count.  The in-scope flag comes from a left join to
    the distinct in-scope names, so every input row is kept exactly once.
    """
    names = in_scope_names(authorities, distinct=True).select(
        F.col("authority_name").alias("__authority"), F.lit(True).alias("__in_scope")
    )
    flagged = join_small(cases.withColumn("__authority", normalize_label("ha")), names, "__authority", "left")
    reason = (
        F.when(F.col("__in_scope").isNull(), "authority_not_in_scope")
        .when(iso_report_year("reported_date").isNull(), "bad_date")
        .when(normalize_label("lha").isNull(), "no_area")
    )
    return flagged.select(*cases.columns, reason.alias("reason"))


def case_report_rejects(cases: DataFrame, authorities: DataFrame) -> DataFrame:
    """Case reports the area demand count drops, with the first failing reason."""
    judged = judged_case_reports(cases.select("case_id", "reported_date", "ha", "lha"), authorities)
    return judged.filter(F.col("reason").isNotNull())
