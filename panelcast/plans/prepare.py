"""Jobs over the landed files: headers, labels, parsing, preparation, cleaning."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.dates import iso_report_year
from panelcast.functions.numbers import integral_year, parse_number
from panelcast.functions.text import clean_text_key, normalize_label, title_case
from panelcast.operators import cleaning, headers, prepare
from panelcast.plans.sql_fragments import in_scope, int_year, iso_year, key_text, norm, num, strip, title
from panelcast.session import remember_table, reuse_table, new_table_path, write_table
from panelcast.sources.tables import LANDED_TABLES, read_table


def landed_frames(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in LANDED_TABLES}


def snake_case_headers(spark: SparkSession, folder: str) -> DataFrame:
    """snake_case name of every column header of the landed tables."""
    return headers.header_table(spark, landed_frames(spark, folder))


def canonical_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical panel name of every landed column (canonical names win over aliases)."""
    return headers.canonical_table(spark, landed_frames(spark, folder))


# Label columns of the landed files that carry region or authority names.
LABEL_SOURCES = (
    ("practitioner_counts", "LHA"),
    ("practitioner_counts", "HDSA"),
    ("practitioner_counts", "HA"),
    ("census_population", "region_name"),
    ("case_reports", "ha"),
    ("case_reports", "lha"),
)


def normalize_region_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw region label with its normalised name and row count.

    Each source column is counted with a partial aggregation before the
    union, so only distinct labels travel through the shuffle.
    """
    parts = []
    for table, col in LABEL_SOURCES:
        df = read_table(spark, folder, table, [col])
        parts.append(
            df.filter(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("raw_label"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(f"{table}.{col}").alias("source"),
                "raw_label",
                normalize_label("raw_label").alias("label"),
                "rows",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def clean_text_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Region and role of workforce returns, cleaned and title-cased."""
    df = read_table(spark, folder, "workforce_returns", ["record_no", "region", "role"])
    region = clean_text_key("region")
    profession = clean_text_key("role")
    return df.select(
        "record_no",
        region.alias("region"),
        profession.alias("profession"),
        title_case(region).alias("region_title"),
        title_case(profession).alias("profession_title"),
    )


def coerce_practitioner_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Typed practitioner headcount rows; junk numbers become null, headcount blanks 0."""
    return prepare.practitioner_numbers(read_table(spark, folder, "practitioner_counts"))


def parse_report_year(spark: SparkSession, folder: str) -> DataFrame:
    """Year of each case report from its ISO reported date, else null."""
    df = read_table(spark, folder, "case_reports", ["case_id", "reported_date"])
    return df.select("case_id", "reported_date", iso_report_year("reported_date").alias("year"))


def in_scope_case_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Case reports of in-scope authorities with normalised authority and area."""
    cases = read_table(spark, folder, "case_reports", ["case_id", "ha", "lha", "received_at"])
    return prepare.in_scope_case_reports(cases, read_table(spark, folder, "authorities"))


def parsed_returns(returns: DataFrame, keep=()) -> DataFrame:
    """Workforce returns with parsed year, cleaned region and profession and numeric supply."""
    return returns.select(
        "record_no",
        *keep,
        integral_year("fiscal_year").alias("year"),
        clean_text_key("region").alias("region"),
        clean_text_key("role").alias("profession"),
        parse_number("fte").alias("workforce_supply"),
    )


def dedupe_returns_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """First submitted return (lowest record_no) per (year, region, profession)."""
    returns = read_table(spark, folder, "workforce_returns", ["record_no", "fiscal_year", "region", "role", "fte"])
    return cleaning.dedupe_keep_first(
        parsed_returns(returns), cleaning.KEY_COLUMNS, order="record_no"
    ).select("record_no", "year", "region", "profession", "workforce_supply")


def _deduped_with_year(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_returns_keep_first(spark, folder).filter(F.col("year").isNotNull())


def impute_group_median(spark: SparkSession, folder: str) -> DataFrame:
    """Missing supply filled with the median of its (region, profession) group."""
    df = cleaning.impute_group_median(
        _deduped_with_year(spark, folder), cols=["workforce_supply"], keep_median=True
    )
    return df.select(
        "record_no",
        F.col("group_median_workforce_supply").alias("group_median"),
        "workforce_supply",
    )


def impute_global_median(spark: SparkSession, folder: str) -> DataFrame:
    """Supply still missing after the group fill, filled with the column median."""
    df = cleaning.impute_group_median(_deduped_with_year(spark, folder), cols=["workforce_supply"])
    df = cleaning.impute_global_median(df, cols=["workforce_supply"], keep_median=True)
    return df.select(
        "record_no",
        F.col("global_median_workforce_supply").alias("global_median"),
        "workforce_supply",
    )


def approx_median_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Group-then-column median fill with approximate (bounded-memory) medians."""
    df = cleaning.impute_group_median(
        _deduped_with_year(spark, folder), cols=["workforce_supply"], approx=True
    )
    df = cleaning.impute_global_median(df, cols=["workforce_supply"], approx=True)
    return df.select("record_no", "workforce_supply")


def population_indicators(spark: SparkSession, folder: str) -> DataFrame:
    census = read_table(
        spark, folder, "census_population", ["year", "region_type", "region_name", "gender", "total_indigenous"]
    )
    return prepare.population_totals(census)


def prepare_population_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Population total per (year, local area), written as the population indicators table."""
    path = new_table_path(spark, "population_indicators")
    df = write_table(population_indicators(spark, folder), path)
    return remember_table(spark, folder, "population_indicators", df, path)


def population_table(spark: SparkSession, folder: str) -> DataFrame:
    """The written population indicators, built once per session."""
    return reuse_table(
        spark, folder, "population_indicators", new_table_path(spark, "population_indicators"), population_indicators
    )


def practitioner_base_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Base fiscal year practitioner headcounts per local area of in-scope authorities."""
    counts = read_table(
        spark, folder, "practitioner_counts",
        ["LHA", "HA", "FISCAL_YEAR", "GP_DOCTORS", "SPEC_DOCTORS", "SUPP_DOCTORS"],
    )
    return prepare.base_headcount(counts, read_table(spark, folder, "authorities"))


def base_year_practitioner_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Practitioners per resident in the base year, per local area."""
    return prepare.base_year_ratios(practitioner_base_headcount(spark, folder), population_table(spark, folder))


def projected_supply(spark: SparkSession, folder: str) -> DataFrame:
    population = population_table(spark, folder)
    ratios = prepare.base_year_ratios(practitioner_base_headcount(spark, folder), population)
    return prepare.project_supply(population, ratios)


def project_practitioner_supply(spark: SparkSession, folder: str) -> DataFrame:
    """Projected practitioner supply per census year, written as the supply table."""
    return write_table(projected_supply(spark, folder), new_table_path(spark, "projected_supply"))


def area_demand(spark: SparkSession, folder: str) -> DataFrame:
    cases = read_table(spark, folder, "case_reports", ["reported_date", "ha", "lha"])
    return prepare.demand_by_area(cases, read_table(spark, folder, "authorities"))


def demand_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly case counts per local area, written as the demand indicators table."""
    path = new_table_path(spark, "demand_indicators")
    df = write_table(area_demand(spark, folder), path)
    return remember_table(spark, folder, "demand_indicators", df, path)


def demand_table(spark: SparkSession, folder: str) -> DataFrame:
    """The written demand indicators, built once per session."""
    return reuse_table(spark, folder, "demand_indicators", new_table_path(spark, "demand_indicators"), area_demand)


def demand_by_authority(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly case counts per in-scope authority."""
    cases = read_table(spark, folder, "case_reports", ["reported_date", "ha"])
    return prepare.demand_by_authority(cases, read_table(spark, folder, "authorities"))


def case_report_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Case reports the demand count drops, with the first reason; written as a quarantine table."""
    cases = read_table(spark, folder, "case_reports", ["case_id", "reported_date", "ha", "lha"])
    rejects = prepare.case_report_rejects(cases, read_table(spark, folder, "authorities"))
    return write_table(rejects, new_table_path(spark, "quarantine", "case_reports"))


def rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows per source table and reason: what the demand count and cleaning drop."""
    cases = case_report_rejects(spark, folder).groupBy(F.lit("case_reports").alias("table_name"), "reason")
    returns = returns_rejects(spark, folder).groupBy(F.lit("workforce_returns").alias("table_name"), "reason")
    return cases.agg(F.count(F.lit(1)).alias("rows")).unionByName(returns.agg(F.count(F.lit(1)).alias("rows")))


def cleaned_returns(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_dataset(read_table(spark, folder, "workforce_returns"), order="record_no")


def clean_workforce_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised, deduplicated, imputed and title-cased workforce returns, written."""
    return write_table(cleaned_returns(spark, folder), new_table_path(spark, "workforce_clean"))


def judged_returns(returns: DataFrame, keep=()) -> DataFrame:
    """All workforce returns, parsed, with the ``reason`` why cleaning drops one, else null.

    The kept record per key comes from the keep-first aggregation; every other
    row of the key is a duplicate, and kept rows without a year are bad years.
    """
    parsed = parsed_returns(returns, keep)
    kept = cleaning.dedupe_keep_first(
        parsed.select("record_no", *cleaning.KEY_COLUMNS), cleaning.KEY_COLUMNS, order="record_no"
    ).select(F.col("record_no").alias("__kept"))
    # record_no is unique, so this join is evenly spread whatever the key skew.
    flagged = parsed.join(kept, parsed["record_no"] == kept["__kept"], "left")
    reason = (
        F.when(F.col("__kept").isNull(), "duplicate_key")
        .when(F.col("year").isNull(), "bad_year")
    )
    return flagged.select(*parsed.columns, reason.alias("reason"))


def returns_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Workforce returns that cleaning drops: later duplicates of a key, or no parsed year."""
    returns = read_table(spark, folder, "workforce_returns", ["record_no", "fiscal_year", "region", "role", "fte"])
    rejects = (
        judged_returns(returns, keep=("fiscal_year",))
        .filter(F.col("reason").isNotNull())
        .select("record_no", "fiscal_year", "reason")
    )
    return write_table(rejects, new_table_path(spark, "quarantine", "workforce_returns"))


# ---- reference SQL (DuckDB, landed tables registered as views by name) ----

SNAKE_CASE_HEADERS_SQL = f"""
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name AS raw_name,
       trim(regexp_replace(lower({strip('column_name')}), '[^\\p{{L}}\\p{{Nd}}]+', '_', 'g'), '_') AS snake_name
FROM information_schema.columns
WHERE table_name IN ('authorities', 'practitioner_counts', 'census_population', 'case_reports', 'workforce_returns')
"""

_ALIAS_ROWS = ", ".join(
    f"('{canonical}', '{alias}', {prio})"
    for canonical, aliases in headers.CANONICAL_ALIASES.items()
    for prio, alias in enumerate(aliases, start=1)
)

CANONICAL_COLUMN_NAMES_SQL = f"""
WITH cols AS (
  SELECT table_name, CAST(ordinal_position AS INTEGER) AS position,
         trim(regexp_replace(lower({strip('column_name')}), '[^\\p{{L}}\\p{{Nd}}]+', '_', 'g'), '_') AS snake_name
  FROM information_schema.columns
  WHERE table_name IN ('authorities', 'practitioner_counts', 'census_population', 'case_reports', 'workforce_returns')
),
aliases(canonical, alias, prio) AS (VALUES {_ALIAS_ROWS}),
cand AS (
  SELECT c.table_name, c.position, a.canonical, a.prio FROM cols c JOIN aliases a ON c.snake_name = a.alias
  WHERE NOT EXISTS (SELECT 1 FROM cols k WHERE k.table_name = c.table_name AND k.snake_name = a.canonical)
),
best AS (SELECT table_name, canonical, arg_min(position, prio) AS position FROM cand GROUP BY table_name, canonical)
SELECT c.table_name, c.position, c.snake_name, coalesce(b.canonical, c.snake_name) AS final_name
FROM cols c LEFT JOIN best b ON c.table_name = b.table_name AND c.position = b.position
"""

NORMALIZE_REGION_LABELS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}.{c}' AS source, {c} AS raw_label, {norm(c)} AS label, count(*) AS rows
        FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}"""
    for t, c in LABEL_SOURCES
)

CLEAN_TEXT_KEYS_SQL = f"""
SELECT record_no, {key_text('region')} AS region, {key_text('role')} AS profession,
       {title(key_text('region'))} AS region_title, {title(key_text('role'))} AS profession_title
FROM workforce_returns
"""

COERCE_PRACTITIONER_NUMBERS_SQL = f"""
SELECT LHA AS lha, FISCAL_YEAR AS fiscal_year,
       {num('POPULATION')} AS population, {num('SERVICES')} AS services, {num('PAYMENTS')} AS payments,
       coalesce({num('GP_DOCTORS')}, 0) AS gp, coalesce({num('SPEC_DOCTORS')}, 0) AS spec,
       coalesce({num('SUPP_DOCTORS')}, 0) AS supp
FROM practitioner_counts
"""

PARSE_REPORT_YEAR_SQL = f"""
SELECT case_id, reported_date, {iso_year('reported_date')} AS year FROM case_reports
"""

IN_SCOPE_CASE_REPORTS_SQL = f"""
SELECT case_id, {norm('ha')} AS authority, {norm('lha')} AS area, received_at
FROM case_reports WHERE {in_scope(norm('ha'))}
"""

PARSED_RETURNS_SQL = f"""
SELECT record_no, fiscal_year, {int_year('fiscal_year')} AS year, {key_text('region')} AS region,
       {key_text('role')} AS profession, {num('fte')} AS workforce_supply,
       source_file, line_no, submitted_at, notes
FROM workforce_returns
"""

DEDUPE_RETURNS_KEEP_FIRST_SQL = f"""
SELECT record_no, year, region, profession, workforce_supply FROM (
  SELECT *, row_number() OVER (PARTITION BY year, region, profession ORDER BY record_no) AS rn
  FROM ({PARSED_RETURNS_SQL})
) WHERE rn = 1
"""

_GROUP_FILLED_SQL = f"""
WITH d AS (SELECT * FROM ({DEDUPE_RETURNS_KEEP_FIRST_SQL}) WHERE year IS NOT NULL),
m AS (SELECT region, profession, median(workforce_supply) AS group_median FROM d
      WHERE region IS NOT NULL AND profession IS NOT NULL GROUP BY region, profession)
SELECT d.record_no, m.group_median, coalesce(d.workforce_supply, m.group_median) AS workforce_supply
FROM d LEFT JOIN m ON d.region = m.region AND d.profession = m.profession
"""

IMPUTE_GROUP_MEDIAN_SQL = _GROUP_FILLED_SQL

IMPUTE_GLOBAL_MEDIAN_SQL = f"""
WITH g AS ({_GROUP_FILLED_SQL})
SELECT record_no, (SELECT median(workforce_supply) FROM g) AS global_median,
       coalesce(workforce_supply, (SELECT median(workforce_supply) FROM g)) AS workforce_supply
FROM g
"""

PREPARE_POPULATION_INDICATORS_SQL = f"""
SELECT CAST(year AS INTEGER) AS year, {norm('region_name')} AS region,
       sum({num('total_indigenous')}) AS population_total
FROM census_population
WHERE region_type = 'Local Health Area' AND gender = 'Total' AND year IS NOT NULL
  AND {norm('region_name')} IS NOT NULL AND {norm('region_name')} <> '' AND {num('total_indigenous')} IS NOT NULL
GROUP BY 1, 2
"""

PRACTITIONER_BASE_HEADCOUNT_SQL = f"""
SELECT {norm('LHA')} AS region,
       sum(coalesce({num('GP_DOCTORS')}, 0)) AS gp, sum(coalesce({num('SPEC_DOCTORS')}, 0)) AS spec,
       sum(coalesce({num('SUPP_DOCTORS')}, 0)) AS supp
FROM practitioner_counts
WHERE {strip('FISCAL_YEAR')} = '2009/2010' AND {in_scope(norm('HA'))}
  AND {norm('LHA')} IS NOT NULL AND {norm('LHA')} <> ''
GROUP BY 1
"""

BASE_YEAR_PRACTITIONER_RATIOS_SQL = f"""
SELECT h.region, h.gp / p.population_total AS gp_ratio, h.spec / p.population_total AS spec_ratio,
       h.supp / p.population_total AS supp_ratio
FROM ({PRACTITIONER_BASE_HEADCOUNT_SQL}) h
JOIN ({PREPARE_POPULATION_INDICATORS_SQL}) p ON h.region = p.region
WHERE p.year = 2011 AND p.population_total IS NOT NULL AND p.population_total <> 0
"""

PROJECT_PRACTITIONER_SUPPLY_SQL = f"""
WITH p AS ({PREPARE_POPULATION_INDICATORS_SQL}), r AS ({BASE_YEAR_PRACTITIONER_RATIOS_SQL})
SELECT p.region, 'General Practitioners' AS profession_name, p.year, round(p.population_total * r.gp_ratio, 2) AS count
FROM p JOIN r ON p.region = r.region
UNION ALL
SELECT p.region, 'Medical Specialists', p.year, round(p.population_total * r.spec_ratio, 2) FROM p JOIN r ON p.region = r.region
UNION ALL
SELECT p.region, 'Other Practitioners', p.year, round(p.population_total * r.supp_ratio, 2) FROM p JOIN r ON p.region = r.region
"""

DEMAND_BY_AREA_SQL = f"""
SELECT {iso_year('reported_date')} AS year, {norm('lha')} AS region, count(*) AS demand_index
FROM case_reports
WHERE {in_scope(norm('ha'))} AND {iso_year('reported_date')} IS NOT NULL AND {norm('lha')} IS NOT NULL
GROUP BY 1, 2
"""

DEMAND_BY_AUTHORITY_SQL = f"""
SELECT {iso_year('reported_date')} AS year, {norm('ha')} AS region, count(*) AS demand_index
FROM case_reports
WHERE {in_scope(norm('ha'))} AND {iso_year('reported_date')} IS NOT NULL
GROUP BY 1, 2
"""

CASE_REPORT_REJECTS_SQL = f"""
SELECT case_id, reported_date, ha, lha,
       CASE WHEN {norm('ha')} IS NULL OR NOT {in_scope(norm('ha'))} THEN 'authority_not_in_scope'
            WHEN {iso_year('reported_date')} IS NULL THEN 'bad_date'
            ELSE 'no_area' END AS reason
FROM case_reports
WHERE {norm('ha')} IS NULL OR NOT {in_scope(norm('ha'))} OR {iso_year('reported_date')} IS NULL OR {norm('lha')} IS NULL
"""

_DEDUPED_FULL_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY year, region, profession ORDER BY record_no) AS rn
  FROM ({PARSED_RETURNS_SQL})
) WHERE rn = 1
"""

RETURNS_REJECTS_SQL = f"""
WITH ranked AS (
  SELECT record_no, fiscal_year, year,
         row_number() OVER (PARTITION BY year, region, profession ORDER BY record_no) AS rn
  FROM ({PARSED_RETURNS_SQL})
)
SELECT record_no, fiscal_year, CASE WHEN rn > 1 THEN 'duplicate_key' ELSE 'bad_year' END AS reason
FROM ranked WHERE rn > 1 OR year IS NULL
"""

CLEAN_WORKFORCE_RETURNS_SQL = f"""
WITH d AS (SELECT * FROM ({_DEDUPED_FULL_SQL}) WHERE year IS NOT NULL),
m AS (SELECT region, profession, median(workforce_supply) AS med FROM d
      WHERE region IS NOT NULL AND profession IS NOT NULL GROUP BY region, profession),
g AS (SELECT d.*, coalesce(d.workforce_supply, m.med) AS filled
      FROM d LEFT JOIN m ON d.region = m.region AND d.profession = m.profession)
SELECT record_no, source_file, line_no, year, {title('region')} AS region, {title('profession')} AS profession,
       coalesce(filled, (SELECT median(filled) FROM g)) AS workforce_supply, submitted_at, notes
FROM g
"""

REJECTS_BY_REASON_SQL = f"""
SELECT 'case_reports' AS table_name, reason, count(*) AS rows FROM ({CASE_REPORT_REJECTS_SQL}) GROUP BY reason
UNION ALL
SELECT 'workforce_returns', reason, count(*) FROM ({RETURNS_REJECTS_SQL}) GROUP BY reason
"""

MERGED_RETURNS_SQL = f"""
SELECT * FROM ({DEDUPE_RETURNS_KEEP_FIRST_SQL}) WHERE year IS NOT NULL
"""
