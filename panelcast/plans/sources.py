"""Round-trip jobs for the file sinks: header CSV and the JSON quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.plans.panel import DEMAND_CLEAN_SQL, POPULATION_CLEAN_SQL, manifest_clean_and_profile
from panelcast.plans.prepare import (
    CLEAN_WORKFORCE_RETURNS_SQL,
    DEMAND_BY_AREA_SQL,
    PREPARE_POPULATION_INDICATORS_SQL,
)
from panelcast.session import new_table_path
from panelcast.sources.csv import NULL_TOKENS, write_csv
from panelcast.sources.quality_json import read_quality_json, write_quality_json
from panelcast.sources.tables import read_table


def returns_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Workforce returns written as header CSV and read back with missing-value tokens as null."""
    returns = read_table(spark, folder, "workforce_returns")
    return write_csv(returns, new_table_path(spark, "exports", "workforce_returns_csv"))


def quality_report_json_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest quality report written as one JSON document and read back flattened."""
    quality = manifest_clean_and_profile(spark, folder)
    path = new_table_path(spark, "exports", "quality_report_json")
    write_quality_json(quality, path)
    return read_quality_json(spark, path)


# ---- reference SQL (DuckDB, landed tables registered as views by name) ----

_TOKENS = "', '".join(NULL_TOKENS)


def _text(c: str) -> str:
    return f"CASE WHEN {c} IN ('{_TOKENS}') THEN NULL ELSE {c} END AS {c}"


RETURNS_CSV_ROUND_TRIP_SQL = f"""
SELECT record_no, {_text('source_file')}, line_no, {_text('fiscal_year')}, {_text('region')}, {_text('role')},
       {_text('fte')}, submitted_at, {_text('notes')}
FROM workforce_returns
"""

QUALITY_REPORT_JSON_ROUND_TRIP_SQL = f"""
WITH w AS (SELECT count(*) AS b FROM workforce_returns),
wc AS (SELECT count(*) AS a FROM ({CLEAN_WORKFORCE_RETURNS_SQL})),
p AS (SELECT count(*) AS b FROM ({PREPARE_POPULATION_INDICATORS_SQL})),
pc AS (SELECT count(*) AS a FROM ({POPULATION_CLEAN_SQL})),
d AS (SELECT count(*) AS b FROM ({DEMAND_BY_AREA_SQL})),
dc AS (SELECT count(*) AS a FROM ({DEMAND_CLEAN_SQL}))
SELECT 'workforce' AS dataset, w.b AS rows_before, wc.a AS rows_after, w.b - wc.a AS dropped_rows FROM w, wc
UNION ALL SELECT 'population', p.b, pc.a, p.b - pc.a FROM p, pc
UNION ALL SELECT 'demand', d.b, dc.a, d.b - dc.a FROM d, dc
"""
