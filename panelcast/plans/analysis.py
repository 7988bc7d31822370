"""Jobs over the analytical panel: forecasts, regression, reports and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import forecast as fc
from panelcast.operators import regression as reg
from panelcast.operators import reports, validation
from panelcast.operators.panel import model_input
from panelcast.operators.series import eligible_series as eligible
from panelcast.operators.series import future_periods as future
from panelcast.operators.series import series_points
from panelcast.plans.panel import INTEGRATE_SUPPLY_PANEL_SQL, panel_table, projected_panel_table
from panelcast.session import input_fingerprint, materialize, new_table_path, remember_table, reuse_table, write_table
from panelcast.sources.csv import write_csv

# Dashboard selection used by the slice and its headline figures.
DASHBOARD_PROFESSIONS = ("Registered Nurse", "Care Aide")
DASHBOARD_YEARS = (2016, 2025)


# ---- forecasts -----------------------------------------------------------

def forecast_tables(panel: DataFrame, models=fc.MODELS) -> tuple[DataFrame, DataFrame]:
    """Forecast and diagnostics from one materialised per-series model table."""
    models_df = materialize(fc.series_models(panel, models=models))
    return fc.forecast_rows(models_df), fc.diagnostic_rows(models_df)


def forecast_supply_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Five-year calibrated forecasts of every supply series, written as the forecast table."""
    forecast, diagnostics = forecast_tables(panel_table(spark, folder))
    write_table(diagnostics, new_table_path(spark, "forecast_diagnostics"))
    path = new_table_path(spark, "forecast")
    return remember_table(spark, folder, "forecast", write_table(forecast, path), path)


def forecast_table(spark: SparkSession, folder: str) -> DataFrame:
    """The written forecast table, built once per session."""
    return reuse_table(
        spark, folder, "forecast", new_table_path(spark, "forecast"),
        lambda s, f: forecast_tables(panel_table(s, f))[0],
    )


def forecast_model_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """One row per series and candidate model with errors, score and selection."""
    _, diagnostics = forecast_tables(panel_table(spark, folder))
    return write_table(diagnostics, new_table_path(spark, "forecast_diagnostics"))


def linear_only_forecast_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The calibrated forecast with the line as the only candidate, written."""
    forecast, _ = forecast_tables(panel_table(spark, folder), models=("linear",))
    return write_table(forecast, new_table_path(spark, "forecast_linear_only"))


def holdout_backtest_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout backtest scores of the linear and quadratic candidates of every series."""
    models_df = fc.series_models(panel_table(spark, folder), models=("linear", "quadratic"))
    return fc.diagnostic_rows(models_df).select(
        "region", "profession", "model", "holdout_points", "holdout_rmse", "insample_rmse", "selection_score"
    )


def linear_trend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Unclamped straight-line trend over all points with 95% prediction intervals."""
    return fc.trend_forecast(panel_table(spark, folder), "linear")


def quadratic_trend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Unclamped quadratic trend over all points with 95% prediction intervals."""
    return fc.trend_forecast(panel_table(spark, folder), "quadratic")


def holt_fixed_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Holt smoothing with alpha = beta = 0.5, five steps ahead with a normal band."""
    return fc.holt_series_forecast(panel_table(spark, folder), alpha=0.5, beta=0.5)


def holt_fitted_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Holt smoothing with per-series fitted parameters, five steps ahead."""
    return fc.holt_series_forecast(panel_table(spark, folder))


def forecast_projected_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts and diagnostics on the panel built from projected practitioner supply.

    Returns the forecast rows; the diagnostics are written beside them.
    """
    forecast, diagnostics = forecast_tables(projected_panel_table(spark, folder))
    write_table(diagnostics, new_table_path(spark, "projected_forecast_diagnostics"))
    return write_table(forecast, new_table_path(spark, "projected_forecast"))


def eligible_series(spark: SparkSession, folder: str) -> DataFrame:
    """Supply series with four or more yearly points."""
    return eligible(series_points(panel_table(spark, folder)))


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Points of every eligible series, marked held out or not."""
    return series_points(panel_table(spark, folder)).select(
        "region", "profession", "year", "value", "position", "n_points", "holdout_points", "is_holdout"
    )


def future_periods(spark: SparkSession, folder: str, horizon: int = 5) -> DataFrame:
    """Forecast years of each eligible series: last year + 1 ... + horizon."""
    series = eligible(series_points(panel_table(spark, folder)))
    return future(series, horizon).select("region", "profession", F.col("step").cast("int"), "year")


# ---- regression ----------------------------------------------------------

_FITS: dict[tuple[str, str, str], reg.PooledFit] = {}


def _fit(spark: SparkSession, folder: str) -> reg.PooledFit:
    """The pooled regression, fitted once per session and state of the input folder."""
    key = (spark.sparkContext.applicationId, folder, input_fingerprint(spark, folder))
    if key not in _FITS:
        _FITS[key] = reg.pooled_fit(panel_table(spark, folder))
    return _FITS[key]


def pooled_supply_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted values and 95% confidence bands of the pooled regression, written with its status."""
    fit = _fit(spark, folder)
    write_table(reg.fit_status(panel_table(spark, folder)), new_table_path(spark, "regression_status"))
    return write_table(reg.predictions(fit), new_table_path(spark, "regression_predictions"))


def regression_fit_status(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the pooled regression was fitted or skipped (under 10 complete rows), with rows used."""
    return reg.fit_status(panel_table(spark, folder))


def pooled_regression_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficient table of the pooled regression."""
    return reg.coefficient_table(_fit(spark, folder))


def pooled_regression_fit_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Model-level summary of the pooled regression."""
    return reg.fit_statistics(_fit(spark, folder))


def model_input_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Panel rows prepared for modelling."""
    return model_input(panel_table(spark, folder))


# ---- reports -------------------------------------------------------------

def series_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Summed supply per region, profession and year."""
    from panelcast.operators.panel import series_totals as totals

    return totals(panel_table(spark, folder))


def supply_by_region_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.supply_by_region_year(panel_table(spark, folder))


def supply_vs_population(spark: SparkSession, folder: str) -> DataFrame:
    return reports.supply_vs_population(panel_table(spark, folder))


def supply_vs_population_long(spark: SparkSession, folder: str) -> DataFrame:
    wide = reports.supply_vs_population(panel_table(spark, folder))
    return reports.long_series(wide, ["year"], ["supply", "demand_proxy"])


def supply_vs_demand(spark: SparkSession, folder: str) -> DataFrame:
    return reports.supply_vs_demand(panel_table(spark, folder))


def panel_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.panel_kpis(panel_table(spark, folder))


def facet_values(spark: SparkSession, folder: str) -> DataFrame:
    return reports.facet_values(panel_table(spark, folder))


def _dashboard_slice(spark: SparkSession, folder: str) -> DataFrame:
    return reports.slice_panel(
        panel_table(spark, folder), regions=None, professions=DASHBOARD_PROFESSIONS, years=DASHBOARD_YEARS
    )


def filtered_panel_slice(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard slice, also exported as a header CSV."""
    rows = _dashboard_slice(spark, folder)
    write_csv(rows, new_table_path(spark, "exports", "filtered_panel"))
    return rows


def filtered_panel_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.filtered_kpis(_dashboard_slice(spark, folder))


def ordered_panel_preview(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ordered_preview(panel_table(spark, folder))


def rows_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rows_per_year(panel_table(spark, folder))


def join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.join_coverage(panel_table(spark, folder))


def supply_pivot_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return reports.supply_pivot(panel_table(spark, folder))


def series_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """History and forecast of the first forecast series in (region, profession) order."""
    panel = panel_table(spark, folder)
    forecast = forecast_table(spark, folder)
    first = forecast.agg(F.min(F.struct("region", "profession")).alias("k")).first()["k"]
    if first is None:
        return reports.series_drilldown(panel, forecast, "", "").limit(0)
    return reports.series_drilldown(panel, forecast, first["region"], first["profession"])


# ---- validation ----------------------------------------------------------

def validate_panel_rules(spark: SparkSession, folder: str) -> DataFrame:
    return validation.panel_rules(panel_table(spark, folder))


def validate_forecast_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts over the written forecast table."""
    return validation.forecast_rules(forecast_table(spark, folder))


# ---- reference SQL (DuckDB, landed tables registered as views by name) ----


def t975_sql(df: str, max_df: int = 60) -> str:
    """97.5% Student t quantile as a DuckDB expression.

    Exact values up to ``max_df`` degrees of freedom; beyond, the
    Cornish-Fisher expansion in 1/df, accurate to about 1e-12 past 300.
    """
    from panelcast.functions.stats import Z_975, t_quantile_975_exact

    import numpy as np

    values = t_quantile_975_exact(np.arange(1, max_df + 1))
    arms = " ".join(f"WHEN {df} = {i} THEN {float(v)!r}" for i, v in enumerate(values, start=1))
    z = Z_975
    g = [
        (z**3 + z) / 4.0,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96.0,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384.0,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160.0,
    ]
    v = f"CAST({df} AS DOUBLE)"
    tail = f"{z!r} + {g[0]!r} / {v} + {g[1]!r} / power({v}, 2) + {g[2]!r} / power({v}, 3) + {g[3]!r} / power({v}, 4)"
    return f"(CASE {arms} WHEN {df} > {max_df} THEN {tail} END)"


_PANEL = f"WITH panel AS ({INTEGRATE_SUPPLY_PANEL_SQL})"

_SERIES = f"""{_PANEL},
series AS (
  SELECT region, profession, year, sum(workforce_supply) AS value FROM panel
  WHERE year IS NOT NULL AND region IS NOT NULL AND profession IS NOT NULL AND workforce_supply IS NOT NULL
  GROUP BY region, profession, year
),
counted AS (
  SELECT *, row_number() OVER (PARTITION BY region, profession ORDER BY year) AS position,
         count(*) OVER (PARTITION BY region, profession) AS n_points FROM series
),
eligible AS (
  SELECT *, CASE WHEN n_points >= 12 THEN 4 WHEN n_points >= 8 THEN 3 WHEN n_points >= 6 THEN 2
                 WHEN n_points = 5 THEN 1 ELSE 0 END AS holdout_points
  FROM counted WHERE n_points >= 4
)"""

SERIES_TOTALS_SQL = f"""{_PANEL}
SELECT region, profession, year, sum(workforce_supply) AS workforce_supply FROM panel
WHERE year IS NOT NULL AND region IS NOT NULL AND workforce_supply IS NOT NULL
GROUP BY region, profession, year
"""

SUPPLY_BY_REGION_YEAR_SQL = f"""{_PANEL}
SELECT year, region, coalesce(sum(workforce_supply), 0) AS workforce_supply FROM panel GROUP BY year, region
"""

SUPPLY_VS_POPULATION_SQL = f"""{_PANEL},
r AS (SELECT * FROM panel WHERE year IS NOT NULL AND region IS NOT NULL AND workforce_supply IS NOT NULL)
SELECT year, sum(workforce_supply) AS supply, coalesce(sum(population), 0) AS demand_proxy FROM r
WHERE (SELECT count(population) FROM r) > 0
GROUP BY year
"""

SUPPLY_VS_POPULATION_LONG_SQL = f"""
WITH w AS ({SUPPLY_VS_POPULATION_SQL})
SELECT year, 'supply' AS series, supply AS value FROM w
UNION ALL SELECT year, 'demand_proxy', demand_proxy FROM w
"""

SUPPLY_VS_DEMAND_SQL = f"""{_PANEL}
SELECT year, coalesce(sum(workforce_supply), 0) AS supply, coalesce(sum(demand_indicator), 0) AS demand
FROM panel GROUP BY year
"""

PANEL_KPIS_SQL = f"""{_PANEL}
SELECT count(*) AS rows, count(DISTINCT region) AS regions, count(DISTINCT profession) AS professions,
       CAST(min(year) AS INTEGER) AS first_year, CAST(max(year) AS INTEGER) AS last_year
FROM panel
"""

FACET_VALUES_SQL = f"""{_PANEL},
v AS (SELECT DISTINCT 'region' AS facet, region AS value FROM panel WHERE region IS NOT NULL
      UNION SELECT DISTINCT 'profession', profession FROM panel WHERE profession IS NOT NULL)
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY value COLLATE C) AS INTEGER) AS position
FROM v
"""

_DASHBOARD = (
    "profession IN ('Registered Nurse', 'Care Aide') AND year BETWEEN 2016 AND 2025"
)

FILTERED_PANEL_SLICE_SQL = f"""{_PANEL}
SELECT * FROM panel WHERE {_DASHBOARD}
"""

FILTERED_PANEL_KPIS_SQL = f"""{_PANEL},
s AS (SELECT * FROM panel WHERE {_DASHBOARD})
SELECT year, coalesce(sum(workforce_supply), 0) AS supply, coalesce(sum(demand_indicator), 0) AS demand,
       (SELECT count(*) FROM s) AS rows, (SELECT count(DISTINCT region) FROM s) AS regions,
       (SELECT count(DISTINCT profession) FROM s) AS professions
FROM s GROUP BY year
"""

ORDERED_PANEL_PREVIEW_SQL = f"""{_PANEL}
SELECT CAST(row_number() OVER (ORDER BY year NULLS LAST, region COLLATE C NULLS LAST, profession COLLATE C NULLS LAST,
                               workforce_supply NULLS LAST, population NULLS LAST, demand_indicator NULLS LAST) AS INTEGER) AS rank,
       year, region, profession, workforce_supply, population, demand_indicator
FROM panel
ORDER BY rank LIMIT 5
"""

ROWS_PER_YEAR_SQL = f"""{_PANEL}
SELECT year, count(*) AS records FROM panel GROUP BY year
"""

JOIN_COVERAGE_SQL = f"""{_PANEL}
SELECT count(*) AS total_rows, count(*) FILTER (WHERE population IS NULL) AS missing_population,
       count(*) FILTER (WHERE demand_indicator IS NULL) AS missing_demand
FROM panel
"""

MODEL_INPUT_ROWS_SQL = f"""{_PANEL}
SELECT year, region, profession,
       CASE WHEN isfinite(workforce_supply) THEN workforce_supply END AS workforce_supply,
       CASE WHEN isfinite(population) THEN population END AS population,
       CASE WHEN isfinite(demand_indicator) THEN demand_indicator END AS demand_indicator
FROM panel
WHERE year IS NOT NULL AND region IS NOT NULL AND isfinite(workforce_supply)
"""

ELIGIBLE_SERIES_SQL = f"""{_SERIES}
SELECT region, profession, CAST(count(*) AS INTEGER) AS n_points, CAST(min(year) AS INTEGER) AS first_year,
       CAST(max(year) AS INTEGER) AS last_year
FROM eligible GROUP BY region, profession
"""

HOLDOUT_SPLIT_SQL = f"""{_SERIES}
SELECT region, profession, year, value, CAST(position AS INTEGER) AS position, CAST(n_points AS INTEGER) AS n_points,
       CAST(holdout_points AS INTEGER) AS holdout_points, position > n_points - holdout_points AS is_holdout
FROM eligible
"""

FUTURE_PERIODS_SQL = f"""{_SERIES},
last AS (SELECT region, profession, max(year) AS last_year FROM eligible GROUP BY region, profession)
SELECT region, profession, CAST(step AS INTEGER) AS step, CAST(last_year + step AS INTEGER) AS year
FROM last, range(1, 6) AS t(step)
"""

LINEAR_TREND_FORECAST_SQL = f"""{_SERIES},
fit AS (
  SELECT region, profession, count(*) AS n, avg(year) AS xbar, regr_sxx(value, year) AS sxx,
         regr_slope(value, year) AS b, regr_intercept(value, year) AS a, max(year) AS last_year
  FROM eligible GROUP BY region, profession
),
sse AS (
  SELECT e.region, e.profession, sum(power(e.value - (f.a + f.b * e.year), 2)) AS sse
  FROM eligible e JOIN fit f ON e.region = f.region AND e.profession = f.profession
  GROUP BY e.region, e.profession
),
steps AS (
  SELECT f.*, s.sse, CAST(f.last_year + t.step AS INTEGER) AS year
  FROM fit f JOIN sse s ON f.region = s.region AND f.profession = s.profession, range(1, 6) AS t(step)
)
SELECT region, profession, year, a + b * year AS predicted_supply,
       a + b * year - tq * sqrt(sse / (n - 2)) * sqrt(1 + 1.0 / n + power(year - xbar, 2) / sxx) AS lower,
       a + b * year + tq * sqrt(sse / (n - 2)) * sqrt(1 + 1.0 / n + power(year - xbar, 2) / sxx) AS upper
FROM (SELECT *, {t975_sql('n - 2')} AS tq FROM steps)
"""

VALIDATE_PANEL_RULES_SQL = f"""{_PANEL},
c AS (SELECT CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS not_empty,
             count(*) FILTER (WHERE year IS NULL) AS null_year,
             count(*) FILTER (WHERE workforce_supply < 0) AS negative_supply FROM panel)
SELECT 'not_empty' AS rule, CAST(not_empty AS BIGINT) AS violations, not_empty = 0 AS passed FROM c
UNION ALL SELECT 'null_year', null_year, null_year = 0 FROM c
UNION ALL SELECT 'negative_supply', negative_supply, negative_supply = 0 FROM c
"""

HOLT_FIXED_FORECAST_SQL = _SERIES.replace("WITH panel", "WITH RECURSIVE panel", 1) + """,
h AS (
  SELECT e2.region, e2.profession, 2 AS pos, e2.n_points AS n, e2.value AS l, e2.value - e1.value AS b,
         e2.value AS prev, CAST([] AS DOUBLE[]) AS res
  FROM eligible e1 JOIN eligible e2
    ON e1.region = e2.region AND e1.profession = e2.profession AND e1.position = 1 AND e2.position = 2
  UNION ALL
  SELECT h.region, h.profession, h.pos + 1, h.n,
         0.5 * e.value + 0.5 * (h.l + h.b),
         0.5 * ((0.5 * e.value + 0.5 * (h.l + h.b)) - h.l) + 0.5 * h.b,
         e.value, list_append(h.res, h.prev - (h.l + h.b))
  FROM h JOIN eligible e ON e.region = h.region AND e.profession = h.profession AND e.position = h.pos + 1
),
fin AS (SELECT * FROM h WHERE pos = n),
ys AS (SELECT region, profession, stddev_samp(value) AS sy, max(year) AS last FROM eligible GROUP BY region, profession),
sig AS (
  SELECT fin.region, fin.profession, fin.l, fin.b, ys.last,
         CASE WHEN list_aggregate(fin.res, 'stddev_samp') > 0 AND isfinite(list_aggregate(fin.res, 'stddev_samp'))
              THEN list_aggregate(fin.res, 'stddev_samp') ELSE greatest(coalesce(ys.sy, 1e-6), 1e-6) END AS sigma
  FROM fin JOIN ys ON fin.region = ys.region AND fin.profession = ys.profession
)
SELECT region, profession, CAST(last + step AS INTEGER) AS year, l + step * b AS predicted_supply,
       l + step * b - 1.959963984540054 * sigma * sqrt(step) AS lower,
       l + step * b + 1.959963984540054 * sigma * sqrt(step) AS upper
FROM sig, range(1, 6) AS t(step)
"""

LINEAR_ONLY_FORECAST_PANEL_SQL = f"""{_SERIES},
tr AS (
  SELECT region, profession, regr_slope(value, year) AS b, regr_intercept(value, year) AS a
  FROM eligible WHERE position <= n_points - holdout_points GROUP BY region, profession
),
err AS (
  SELECT e.region, e.profession, e.position <= e.n_points - e.holdout_points AS train,
         e.value - (tr.a + tr.b * e.year) AS err
  FROM eligible e JOIN tr ON e.region = tr.region AND e.profession = tr.profession
),
cal AS (
  SELECT region, profession,
         sqrt(avg(err * err) FILTER (WHERE NOT train)) AS holdout_rmse,
         quantile_cont(abs(err), 0.9) FILTER (WHERE NOT train) AS hq,
         quantile_cont(abs(err), 0.9) FILTER (WHERE train) AS rq
  FROM err GROUP BY region, profession
),
fit AS (
  SELECT region, profession, count(*) AS n, avg(year) AS xbar, regr_sxx(value, year) AS sxx,
         regr_slope(value, year) AS b, regr_intercept(value, year) AS a, max(year) AS last_year,
         max(holdout_points) AS k
  FROM eligible GROUP BY region, profession
),
sse AS (
  SELECT e.region, e.profession, sum(power(e.value - (f.a + f.b * e.year), 2)) AS sse
  FROM eligible e JOIN fit f ON e.region = f.region AND e.profession = f.profession
  GROUP BY e.region, e.profession
),
steps AS (
  SELECT f.*, s.sse, c.holdout_rmse, c.hq, c.rq, CAST(f.last_year + t.step AS INTEGER) AS year
  FROM fit f JOIN sse s ON f.region = s.region AND f.profession = s.profession
             JOIN cal c ON f.region = c.region AND f.profession = c.profession, range(1, 6) AS t(step)
),
widened AS (
  SELECT *, a + b * year AS pred,
         greatest({t975_sql('n - 2')} * sqrt(sse / (n - 2)) * sqrt(1 + 1.0 / n + power(year - xbar, 2) / sxx), 0)
           + CASE WHEN hq IS NOT NULL THEN greatest(hq, 1e-6) WHEN rq IS NOT NULL THEN greatest(rq, 1e-6) ELSE 1e-6 END AS m,
         CASE WHEN hq IS NOT NULL THEN greatest(hq, 1e-6) WHEN rq IS NOT NULL THEN greatest(rq, 1e-6) ELSE 1e-6 END AS addon,
         CASE WHEN hq IS NOT NULL THEN 'holdout_abs_error_q90' WHEN rq IS NOT NULL THEN 'residual_abs_error_q90'
              ELSE 'epsilon_fallback' END AS source
  FROM steps
)
SELECT region, profession, year, greatest(pred, 0) AS predicted_supply, greatest(pred - m, 0) AS lower,
       greatest(pred + m, greatest(pred, 0)) AS upper, 'linear' AS selected_model, holdout_rmse,
       CAST(k AS INTEGER) AS holdout_points, 0 AS model_warning_count, addon AS calibration_addon,
       source AS calibration_source, CAST(0.95 AS DOUBLE) AS interval_target,
       greatest(greatest(pred + m, greatest(pred, 0)) - greatest(pred - m, 0), 0) AS uncertainty_width
FROM widened
"""

HOLDOUT_BACKTEST_TRENDS_SQL = f"""{_SERIES},
tr AS (SELECT * FROM eligible WHERE position <= n_points - holdout_points),
m1 AS (SELECT region, profession, avg(year) AS xbar, avg(value) AS ybar, count(*) AS nt FROM tr GROUP BY region, profession),
c AS (SELECT tr.region, tr.profession, tr.year - m1.xbar AS x, tr.value
      FROM tr JOIN m1 ON tr.region = m1.region AND tr.profession = m1.profession),
m2 AS (SELECT region, profession, avg(x * x) AS mx2 FROM c GROUP BY region, profession),
sums AS (
  SELECT c.region, c.profession, sum(x * x) AS sxx, sum(x * (x * x - mx2)) AS sxz, sum(power(x * x - mx2, 2)) AS szz,
         sum(x * value) AS sxy, sum((x * x - mx2) * value) AS szy
  FROM c JOIN m2 ON c.region = m2.region AND c.profession = m2.profession GROUP BY c.region, c.profession
),
coef AS (
  SELECT s.*, m1.xbar, m1.ybar, m1.nt, m2.mx2, s.sxy / s.sxx AS bl,
         (s.sxy * s.szz - s.szy * s.sxz) / (s.sxx * s.szz - s.sxz * s.sxz) AS b1,
         (s.szy * s.sxx - s.sxy * s.sxz) / (s.sxx * s.szz - s.sxz * s.sxz) AS b2
  FROM sums s JOIN m1 ON s.region = m1.region AND s.profession = m1.profession
              JOIN m2 ON s.region = m2.region AND s.profession = m2.profession
),
pred AS (
  SELECT e.region, e.profession, e.holdout_points, co.nt, e.position > e.n_points - e.holdout_points AS held,
         e.value - (co.ybar + co.bl * (e.year - co.xbar)) AS e_lin,
         e.value - (co.ybar + co.b1 * (e.year - co.xbar) + co.b2 * (power(e.year - co.xbar, 2) - co.mx2)) AS e_quad
  FROM eligible e JOIN coef co ON e.region = co.region AND e.profession = co.profession
),
scores AS (
  SELECT region, profession, max(holdout_points) AS k, max(nt) AS nt,
         sqrt(avg(e_lin * e_lin) FILTER (WHERE held)) AS lin_ho, sqrt(avg(e_lin * e_lin) FILTER (WHERE NOT held)) AS lin_in,
         sqrt(avg(e_quad * e_quad) FILTER (WHERE held)) AS quad_ho, sqrt(avg(e_quad * e_quad) FILTER (WHERE NOT held)) AS quad_in
  FROM pred GROUP BY region, profession
)
SELECT region, profession, 'linear' AS model, CAST(k AS INTEGER) AS holdout_points, lin_ho AS holdout_rmse,
       lin_in AS insample_rmse, coalesce(lin_ho, lin_in) AS selection_score FROM scores
UNION ALL
SELECT region, profession, 'quadratic', CAST(k AS INTEGER), quad_ho, quad_in, coalesce(quad_ho, quad_in)
FROM scores WHERE nt >= 5
"""

QUADRATIC_TREND_FORECAST_SQL = f"""{_SERIES},
q AS (SELECT * FROM eligible WHERE n_points >= 5),
m1 AS (SELECT region, profession, avg(year) AS xbar, avg(value) AS ybar, count(*) AS n, max(year) AS last_year
       FROM q GROUP BY region, profession),
c AS (SELECT q.region, q.profession, q.year - m1.xbar AS x, q.value
      FROM q JOIN m1 ON q.region = m1.region AND q.profession = m1.profession),
m2 AS (SELECT region, profession, avg(x * x) AS mx2 FROM c GROUP BY region, profession),
sums AS (
  SELECT c.region, c.profession, sum(x * x) AS sxx, sum(x * (x * x - mx2)) AS sxz, sum(power(x * x - mx2, 2)) AS szz,
         sum(x * value) AS sxy, sum((x * x - mx2) * value) AS szy
  FROM c JOIN m2 ON c.region = m2.region AND c.profession = m2.profession GROUP BY c.region, c.profession
),
coef AS (
  SELECT s.*, m1.xbar, m1.ybar, m1.n, m1.last_year, m2.mx2, s.sxx * s.szz - s.sxz * s.sxz AS det,
         (s.sxy * s.szz - s.szy * s.sxz) / (s.sxx * s.szz - s.sxz * s.sxz) AS b1,
         (s.szy * s.sxx - s.sxy * s.sxz) / (s.sxx * s.szz - s.sxz * s.sxz) AS b2
  FROM sums s JOIN m1 ON s.region = m1.region AND s.profession = m1.profession
              JOIN m2 ON s.region = m2.region AND s.profession = m2.profession
),
sse AS (
  SELECT c.region, c.profession,
         sum(power(c.value - (co.ybar + co.b1 * c.x + co.b2 * (c.x * c.x - co.mx2)), 2)) AS sse
  FROM c JOIN coef co ON c.region = co.region AND c.profession = co.profession GROUP BY c.region, c.profession
),
steps AS (
  SELECT co.*, s.sse, CAST(co.last_year + t.step AS INTEGER) AS year,
         co.last_year + t.step - co.xbar AS x0, power(co.last_year + t.step - co.xbar, 2) - co.mx2 AS z0
  FROM coef co JOIN sse s ON co.region = s.region AND co.profession = s.profession, range(1, 6) AS t(step)
),
pi AS (
  SELECT *, ybar + b1 * x0 + b2 * z0 AS pred,
         {t975_sql('n - 3')} * sqrt(sse / (n - 3))
           * sqrt(1 + 1.0 / n + (szz * x0 * x0 - 2 * sxz * x0 * z0 + sxx * z0 * z0) / det) AS half
  FROM steps
)
SELECT region, profession, year, pred AS predicted_supply, pred - half AS lower, pred + half AS upper FROM pi
"""


# The pooled regression when all three covariates are used and none is
# collinear with the region levels (as on the landed tables): the within
# solve with an explicit 3 x 3 inverse.
POOLED_SUPPLY_REGRESSION_SQL = f"""{_PANEL},
r AS (
  SELECT workforce_supply, year, region, population, demand_indicator FROM panel
  WHERE isfinite(workforce_supply) AND year IS NOT NULL AND region IS NOT NULL
    AND isfinite(population) AND isfinite(demand_indicator)
),
g AS (
  SELECT region, count(*) AS ng, avg(workforce_supply) AS yg, avg(year) AS x1g, avg(population) AS x2g,
         avg(demand_indicator) AS x3g
  FROM r GROUP BY region
),
c AS (
  SELECT r.*, g.ng, g.yg, r.workforce_supply - g.yg AS yc, r.year - g.x1g AS x1, r.population - g.x2g AS x2,
         r.demand_indicator - g.x3g AS x3
  FROM r JOIN g ON r.region = g.region
),
w AS (
  SELECT sum(x1 * x1) AS s11, sum(x1 * x2) AS s12, sum(x1 * x3) AS s13, sum(x2 * x2) AS s22, sum(x2 * x3) AS s23,
         sum(x3 * x3) AS s33, sum(x1 * yc) AS v1, sum(x2 * yc) AS v2, sum(x3 * yc) AS v3, count(*) AS n,
         (SELECT count(*) FROM g) AS ngroups
  FROM c
),
inv AS (
  SELECT *, s11 * (s22 * s33 - s23 * s23) - s12 * (s12 * s33 - s23 * s13) + s13 * (s12 * s23 - s22 * s13) AS det FROM w
),
i AS (
  SELECT *, (s22 * s33 - s23 * s23) / det AS i11, -(s12 * s33 - s13 * s23) / det AS i12, (s12 * s23 - s13 * s22) / det AS i13,
         (s11 * s33 - s13 * s13) / det AS i22, -(s11 * s23 - s12 * s13) / det AS i23, (s11 * s22 - s12 * s12) / det AS i33
  FROM inv
),
beta AS (
  SELECT *, i11 * v1 + i12 * v2 + i13 * v3 AS b1, i12 * v1 + i22 * v2 + i23 * v3 AS b2, i13 * v1 + i23 * v2 + i33 * v3 AS b3
  FROM i
),
fitted AS (
  SELECT c.*, c.yg + b.b1 * c.x1 + b.b2 * c.x2 + b.b3 * c.x3 AS fit,
         1.0 / c.ng + b.i11 * c.x1 * c.x1 + b.i22 * c.x2 * c.x2 + b.i33 * c.x3 * c.x3
           + 2 * (b.i12 * c.x1 * c.x2 + b.i13 * c.x1 * c.x3 + b.i23 * c.x2 * c.x3) AS lev,
         b.n - b.ngroups - 3 AS df
  FROM c, beta b
),
sig AS (SELECT sqrt(sum(power(workforce_supply - fit, 2)) / max(df)) AS s, max(df) AS df FROM fitted)
SELECT f.workforce_supply, f.year, f.region, f.population, f.demand_indicator, f.fit AS predicted_supply,
       f.fit - {t975_sql('sig.df', 300)} * sig.s * sqrt(f.lev) AS lwr,
       f.fit + {t975_sql('sig.df', 300)} * sig.s * sqrt(f.lev) AS upr
FROM fitted f, sig
WHERE (SELECT count(*) FROM r) >= 10
"""

SUPPLY_PIVOT_BY_REGION_SQL = f"""{_PANEL},
cells AS (SELECT year, region, workforce_supply FROM panel WHERE region IS NOT NULL)
PIVOT cells ON region USING sum(workforce_supply) GROUP BY year
"""
