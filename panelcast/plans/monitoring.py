"""Jobs over the landed files for planners and data stewards.

Case register, feed quality, authority panel, staff gaps, forecast accuracy,
returns to check, late cases, missing and revised returns, areas and peak weeks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import authority_panel as authority
from panelcast.operators import arrivals, cleaning, directory, editions, feeds, forecast, gaps, peaks, prepare, review, scenarios
from panelcast.plans.analysis import forecast_tables
from panelcast.plans.prepare import judged_returns, population_table
from panelcast.plans.sql_fragments import in_scope, int_year, key_text, norm, num, strip, title
from panelcast.session import join_small, materialize
from panelcast.sources.tables import read_table

# Layouts of report dates that count towards an authority's demand.
REPORT_DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy")


def case_register(spark: SparkSession, folder: str) -> DataFrame:
    """One current record per case, re-sent rows removed and the latest correction kept."""
    return feeds.case_register(read_table(spark, folder, "case_reports"))


def feed_quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly failure rate of each feed and check beside its usual rate over the preceding year."""
    cases = read_table(spark, folder, "case_reports", ["reported_date", "ha", "lha", "received_at"])
    cases = prepare.judged_case_reports(cases, read_table(spark, folder, "authorities"))
    returns = read_table(
        spark, folder, "workforce_returns", ["record_no", "fiscal_year", "region", "role", "fte", "submitted_at"])
    returns = judged_returns(returns, keep=("submitted_at",))
    reason = F.col("reason")
    monthly = feeds.monthly_failures(
        cases, "case_reports", "received_at",
        {name: reason == name for name in ("authority_not_in_scope", "bad_date", "no_area")},
    ).unionByName(feeds.monthly_failures(
        returns, "workforce_returns", "submitted_at",
        {name: reason == name for name in ("duplicate_key", "bad_year")} | {"bad_supply": F.col("workforce_supply").isNull()},
    ))
    return feeds.failure_trend(monthly)


def authority_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly staff per authority and profession beside residents, cases and staff per 1,000 residents."""
    authorities = read_table(spark, folder, "authorities")
    supply = cleaning.clean_dataset(read_table(spark, folder, "workforce_returns"), order="record_no", fold_case=True)
    demand = prepare.demand_by_authority(
        read_table(spark, folder, "case_reports", ["reported_date", "ha"]), authorities, REPORT_DATE_FORMATS)
    areas = authority.area_authorities(read_table(spark, folder, "practitioner_counts", ["LHA", "HA"]), authorities)
    return authority.authority_panel(supply, population_table(spark, folder), demand, areas)


def staffing_series(spark: SparkSession, folder: str) -> DataFrame:
    """Clean workforce returns of named regions and professions, written once; letter case does not tell names apart."""
    supply = cleaning.clean_dataset(read_table(spark, folder, "workforce_returns"), order="record_no", fold_case=True)
    return materialize(supply.where("region IS NOT NULL AND profession IS NOT NULL"))


def workforce_gap_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast staff of every series beside the staff its population will need, under three scenarios."""
    supply = staffing_series(spark, folder)
    census = read_table(spark, folder, "census_population")
    return scenarios.gap_scenarios(supply, forecast_tables(supply)[0], scenarios.residents(census))


def forecast_interval_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How far off the forecasts of past years were, and how often the true value fell inside their interval."""
    return forecast.interval_backtest(staffing_series(spark, folder))


def returns_review_list(spark: SparkSession, folder: str) -> DataFrame:
    """Workforce returns to check, with file and line: negative, later revised or far off their series' trend."""
    return review.review_list(read_table(spark, folder, "workforce_returns"))


def in_scope_cases(spark: SparkSession, folder: str, labels=("ha",)) -> DataFrame:
    """Current record of every case with a readable date and an in-scope authority, with the first label columns only.

    Reports are dealt out by case before versions are compared: few are sent
    twice, so sorting them once more beforehand would only fill disks.
    """
    cases = read_table(spark, folder, "case_reports", ["case_id", "reported_date", *labels, "received_at"]).repartition("case_id")
    names = prepare.in_scope_names(read_table(spark, folder, "authorities")).withColumnRenamed("authority_name", "authority")
    return join_small(feeds.case_register(cases).where("reported_on IS NOT NULL"), names, "authority", "left_semi")


def late_case_nowcast(spark: SparkSession, folder: str, as_of: date = date(2026, 1, 1)) -> DataFrame:
    """Cases per month and authority as known at ``as_of``, and as expected once late reports are in."""
    return arrivals.nowcast(in_scope_cases(spark, folder), as_of)


def peak_week_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Busiest seven days of every area and year beside the area's staff."""
    supply = cleaning.clean_dataset(
        read_table(spark, folder, "workforce_returns", ["record_no", "fiscal_year", "region", "role", "fte"]),
        order="record_no", fold_case=True)
    return peaks.peaks_beside_staff(peaks.peak_spans(in_scope_cases(spark, folder, ("ha", "lha"))), supply)


def missing_returns(spark: SparkSession, folder: str, first_year: int = 2006, last_year: int = 2025) -> DataFrame:
    """Years missing from each staffing series, with the unreadable return that would fill them."""
    return gaps.missing_years(read_table(spark, folder, "workforce_returns"), first_year, last_year)


def supply_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Returns added to, removed from and revised in each yearly edition of the clean supply table."""
    return editions.supply_revisions(
        read_table(spark, folder, "workforce_returns", ["record_no", "fiscal_year", "region", "role", "fte", "submitted_at"]))


def area_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Code, delivery area, authority and all landed spellings of every local area."""
    counts = read_table(spark, folder, "practitioner_counts", ["LHA", "HDSA", "HA"])
    census = read_table(spark, folder, "census_population", ["region_type", "region_name"])
    labels = {
        "practitioner_rows": counts.select("LHA"),
        "census_rows": census.where(F.col("region_type") == prepare.AREA_REGION_TYPE).select("region_name"),
        "case_rows": read_table(spark, folder, "case_reports", ["lha"]),
        "return_rows": read_table(spark, folder, "workforce_returns", ["region"]),
    }
    return directory.area_directory(labels, counts, read_table(spark, folder, "authorities"))


def _report_date_sql(x: str) -> str:
    s = strip(x)
    layouts = (("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"), ("[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M:%S"),
               ("[0-9]{2}/[0-9]{2}/[0-9]{4}", "%d/%m/%Y"))
    cases = " ".join(f"WHEN regexp_full_match({s}, '{layout}') THEN try_strptime({s}, '{form}')" for layout, form in layouts)
    return f"CAST(CASE {cases} END AS DATE)"


_LATEST_CASES_SQL = """
SELECT case_id, reported_date, ha, lha, min(received_at) OVER (PARTITION BY case_id) AS first_received_at
FROM case_reports
QUALIFY row_number() OVER (
  PARTITION BY case_id ORDER BY received_at DESC, reported_date DESC NULLS LAST, ha DESC NULLS LAST, lha DESC NULLS LAST,
  sex DESC NULLS LAST, age_group DESC NULLS LAST, classification DESC NULLS LAST) = 1
"""
_IN_SCOPE_CASES_SQL = f"""
SELECT case_id, {_report_date_sql('reported_date')} AS reported_on, {norm('ha')} AS authority, {title(norm('lha'))} AS area,
       first_received_at
FROM ({_LATEST_CASES_SQL}) WHERE {_report_date_sql('reported_date')} IS NOT NULL AND {in_scope(norm('ha'))}
"""

LATE_CASE_NOWCAST_SQL = f"""
WITH c AS (
  SELECT CAST(date_trunc('month', reported_on) AS DATE) AS month, authority, first_received_at < TIMESTAMP '2026-01-01' AS known,
         greatest(0, date_diff('month', reported_on, CAST(first_received_at AS DATE))) AS delay,
         date_diff('month', reported_on, DATE '2026-01-01') AS age
  FROM ({_IN_SCOPE_CASES_SQL}) WHERE reported_on < DATE '2026-01-01'),
n AS (SELECT age, delay, count(*) AS n FROM c WHERE known GROUP BY ALL),
f AS (SELECT d, coalesce(sum(n) FILTER (delay <= d + 1) / nullif(sum(n) FILTER (delay <= d), 0), 1) AS factor
      FROM n JOIN (SELECT unnest(range((SELECT max(age) FROM c))) AS d) ON age >= d + 2 GROUP BY d)
SELECT month, authority, count(*) FILTER (known) AS known_cases,
       count(*) FILTER (known) * coalesce((SELECT product(factor) FROM f WHERE d >= c.age - 1), 1) AS estimated_cases,
       count(*) AS final_cases
FROM c GROUP BY month, authority, age
"""

_STAFFING_SQL = f"""
SELECT record_no, source_file, line_no, fiscal_year, {int_year('fiscal_year')} AS year, {title(key_text('region'))} AS region,
       {title(key_text('role'))} AS profession, {num('fte')} AS fte
FROM workforce_returns
"""

MISSING_RETURNS_SQL = f"""
WITH r AS (SELECT * FROM ({_STAFFING_SQL}) WHERE region IS NOT NULL AND profession IS NOT NULL),
s AS (SELECT region, profession, min(year) AS first, max(year) AS last FROM r WHERE year IS NOT NULL GROUP BY ALL),
y AS (SELECT region, profession, last, unnest(range(greatest(first, 2006), 2026)) AS year FROM s),
m AS (SELECT * FROM y ANTI JOIN r USING (region, profession, year)),
f AS (SELECT region, profession, regexp_extract(fiscal_year, '([0-9]+)[^0-9]*$', 1) AS ending, min(record_no) AS record_no
      FROM r WHERE year IS NULL GROUP BY ALL)
SELECT m.region, m.profession, CAST(m.year AS INTEGER) AS year, CASE WHEN m.year < last THEN 'gap' ELSE 'stopped' END AS kind,
       f.record_no, r.source_file, r.line_no, r.fte AS workforce_supply
FROM m LEFT JOIN f ON f.region = m.region AND f.profession = m.profession AND f.ending = CAST(m.year AS VARCHAR)
LEFT JOIN r ON r.record_no = f.record_no
"""

PEAK_WEEK_DEMAND_SQL = f"""
WITH c AS (SELECT CAST(year(reported_on) AS INTEGER) AS year, area, reported_on FROM ({_IN_SCOPE_CASES_SQL}) WHERE area IS NOT NULL),
d AS (SELECT year, area, reported_on, count(*) AS n FROM c GROUP BY ALL),
p AS (SELECT a.year, a.area, a.reported_on, sum(b.n) AS n FROM d a
      JOIN d b ON a.year = b.year AND a.area = b.area AND b.reported_on BETWEEN a.reported_on AND a.reported_on + 6 GROUP BY ALL),
k AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY year, area ORDER BY n DESC, reported_on) = 1),
r AS (SELECT * FROM ({_STAFFING_SQL}) QUALIFY row_number() OVER (PARTITION BY year, region, profession ORDER BY record_no) = 1),
v AS (SELECT * FROM r WHERE year IS NOT NULL),
g AS (SELECT v.*, coalesce(fte, CASE WHEN region IS NOT NULL AND profession IS NOT NULL
                                     THEN median(fte) OVER (PARTITION BY region, profession) END) AS filled FROM v),
s AS (SELECT year, region, sum(coalesce(filled, (SELECT median(filled) FROM g))) AS staff FROM g GROUP BY ALL)
SELECT k.year, k.area, (SELECT count(*) FROM c WHERE c.year = k.year AND c.area = k.area) AS cases, k.reported_on AS peak_start,
       CAST(k.n AS BIGINT) AS peak_cases, staff AS workforce_supply, CASE WHEN staff > 0 THEN k.n / staff END AS peak_cases_per_staff
FROM k LEFT JOIN s ON s.year = k.year AND s.region = k.area
"""

_AREA_LABEL = title(norm('label'))
AREA_DIRECTORY_SQL = f"""
WITH l AS (
  SELECT 1 AS source, LHA AS label FROM practitioner_counts
  UNION ALL SELECT 2, region_name FROM census_population WHERE region_type = 'Local Health Area'
  UNION ALL SELECT 3, lha FROM case_reports UNION ALL SELECT 4, region FROM workforce_returns),
a AS (SELECT source, label, {_AREA_LABEL} AS area, nullif(regexp_extract({strip('label')}, '^([0-9]+)\\s*-', 1), '') AS code
      FROM l WHERE {_AREA_LABEL} NOT IN ('', 'Unknown', 'None', 'Nan')),
c AS (SELECT area, code FROM a WHERE code IS NOT NULL GROUP BY area, code
      QUALIFY row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, code) = 1),
p AS (SELECT {title(norm('LHA'))} AS area, {norm('HDSA')} AS delivery, {norm('HA')} AS authority FROM practitioner_counts),
d AS (SELECT area, delivery FROM p WHERE delivery NOT IN ('', 'Unknown') GROUP BY area, delivery
      QUALIFY row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, delivery) = 1),
h AS (SELECT area, authority FROM p WHERE {in_scope('authority')} GROUP BY area, authority
      QUALIFY row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, authority) = 1)
SELECT area, code, delivery AS delivery_area, coalesce(authority, 'Unassigned') AS authority,
       labels, practitioner_rows, census_rows, case_rows, return_rows
FROM (SELECT area, list_sort(list(DISTINCT label)) AS labels, count(*) FILTER (source = 1) AS practitioner_rows,
             count(*) FILTER (source = 2) AS census_rows, count(*) FILTER (source = 3) AS case_rows,
             count(*) FILTER (source = 4) AS return_rows FROM a GROUP BY area)
LEFT JOIN c USING (area) LEFT JOIN d USING (area) LEFT JOIN h USING (area)
"""
