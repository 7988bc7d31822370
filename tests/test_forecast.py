import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.functions.stats import t_quantile_975_exact
from panelcast.operators import forecast as fc
from panelcast.operators.holt import fit_holt_parameters
from panelcast.operators.series import future_periods, series_points
from panelcast.operators.validation import forecast_rules

PANEL = "year int, region string, profession string, workforce_supply double, population double, demand_indicator double"


def panel(spark, series):
    rows = []
    for (region, profession), points in series.items():
        for year, value in points:
            rows.append((int(year), region, profession, float(value), None, None))
    return spark.createDataFrame(rows, PANEL)


def by_key(df, keys=("region", "profession", "year")):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def four_points(spark):
    return panel(spark, {("North", "Nurse"): list(zip(range(2020, 2024), [10.0, 12.0, 15.0, 15.0]))})


def test_four_point_linear_trend(spark):
    got = by_key(fc.trend_forecast(four_points(spark), "linear"))
    r = got[("North", "Nurse", 2024)]
    assert (r["predicted_supply"], r["lower"], r["upper"]) == pytest.approx((17.5, 11.04602, 23.95398), abs=1e-5)


def test_four_point_calibrated_forecast(spark):
    models = fc.series_models(four_points(spark))
    got = by_key(fc.forecast_rows(models))
    r = got[("North", "Nurse", 2024)]
    assert (r["predicted_supply"], r["lower"], r["upper"]) == pytest.approx((17.5, 10.066021, 24.933979), abs=1e-6)
    assert r["selected_model"] == "linear" and r["holdout_points"] == 0 and r["holdout_rmse"] is None
    assert r["calibration_addon"] == pytest.approx(0.98)
    assert r["calibration_source"] == "residual_abs_error_q90"
    diag = fc.diagnostic_rows(models).first()
    assert diag["insample_rmse"] == pytest.approx(0.670820, abs=1e-6)


@pytest.mark.parametrize(
    "n,holdout,candidates",
    [(3, None, 0), (4, 0, 1), (5, 1, 1), (6, 2, 1), (7, 2, 3), (8, 3, 3), (11, 3, 3), (12, 4, 3), (36, 4, 3)],
)
def test_holdout_ladder(spark, n, holdout, candidates):
    rng = np.random.default_rng(n)
    values = list(np.cumsum(rng.uniform(1, 5, n)))
    p = panel(spark, {("A", "B"): list(zip(range(2000, 2000 + n), values))})
    pts = series_points(p)
    if holdout is None:
        assert pts.count() == 0
        return
    assert {r["holdout_points"] for r in pts.collect()} == {holdout}
    assert pts.filter("is_holdout").count() == holdout
    assert fc.diagnostic_rows(fc.series_models(p)).count() == candidates


def _numpy_quadratic(years, values, new_years):
    x = np.asarray(years, float)
    X = np.column_stack([np.ones_like(x), x, x * x])
    beta, *_ = np.linalg.lstsq(X, values, rcond=None)
    resid = values - X @ beta
    n, p = X.shape
    s2 = resid @ resid / (n - p)
    xtx_inv = np.linalg.inv(X.T @ X)
    out = []
    for t in new_years:
        v = np.array([1.0, t, t * t])
        pred = v @ beta
        half = t_quantile_975_exact(np.array([n - p]))[0] * np.sqrt(s2 * (1 + v @ xtx_inv @ v))
        out.append((pred, pred - half, pred + half))
    return out


def test_quadratic_matches_numpy_and_is_shift_invariant(spark):
    years = [2001, 2002, 2004, 2005, 2007, 2008, 2009]
    values = np.array([3.0, 4.5, 9.0, 11.0, 18.0, 20.5, 26.0])
    got = by_key(fc.trend_forecast(panel(spark, {("A", "B"): list(zip(years, values))}), "quadratic"))
    # Centre the NumPy design too: the raw-year design is too ill-conditioned to serve as a check.
    expected = _numpy_quadratic([y - 2005 for y in years], values, [y - 2005 for y in range(2010, 2015)])
    shifted = by_key(fc.trend_forecast(panel(spark, {("A", "B"): list(zip([y + 1000 for y in years], values))}), "quadratic"))
    for i, year in enumerate(range(2010, 2015)):
        r = got[("A", "B", year)]
        assert (r["predicted_supply"], r["lower"], r["upper"]) == pytest.approx(expected[i], rel=1e-9)
        s = shifted[("A", "B", year + 1000)]
        assert (s["predicted_supply"], s["lower"], s["upper"]) == pytest.approx(expected[i], rel=1e-7)


def _holt_loop(y, alpha, beta):
    level, trend = y[1], y[1] - y[0]
    fitted, resid = [], []
    for t in range(2, len(y)):
        f = level + trend
        fitted.append(f)
        resid.append(y[t - 1] - f)
        new_level = alpha * y[t] + (1 - alpha) * f
        trend = beta * (new_level - level) + (1 - beta) * trend
        level = new_level
    return level, trend, fitted, resid


def test_holt_fixed_matches_loop(spark):
    values = [1.0, 2.0, 4.0, 7.0]
    got = by_key(fc.holt_series_forecast(panel(spark, {("A", "B"): list(zip(range(2000, 2004), values))}), 0.5, 0.5))
    level, trend, fitted, resid = _holt_loop(values, 0.5, 0.5)
    assert fitted == [3.0, 4.75] and resid == [-1.0, -0.75]
    sigma = np.std(resid, ddof=1)
    for h in range(1, 6):
        r = got[("A", "B", 2003 + h)]
        assert r["predicted_supply"] == pytest.approx(level + h * trend)
        assert r["upper"] - r["predicted_supply"] == pytest.approx(1.959964 * sigma * np.sqrt(h), rel=1e-6)
    assert got[("A", "B", 2004)]["predicted_supply"] == 7.6875


def test_holt_fit_beats_a_fine_grid():
    rng = np.random.default_rng(7)
    y = np.cumsum(rng.normal(2.0, 1.0, 15)) + 50
    a, b, sse, settled = fit_holt_parameters(y[None, :])
    grid = np.linspace(0, 1, 201)
    best = min(
        sum(e * e for e in (np.array(y[2:]) - np.array(_holt_loop(list(y), ga, gb)[2])))
        for ga in grid
        for gb in grid
    )
    assert settled[0] and sse[0] <= best
    level, trend, fitted, _ = _holt_loop(list(y), a[0], b[0])
    assert sse[0] == pytest.approx(sum((y[2:] - np.array(fitted)) ** 2))


def test_holt_search_never_ends_above_its_starting_grid():
    rng = np.random.default_rng(8)
    for length in (3, 5, 12, 30):
        y = 30 + np.cumsum(rng.normal(1, 3, (60, length)), axis=1)
        y[0], y[1] = 7.0, np.arange(length)
        start = fit_holt_parameters(y, max_steps=0)
        found = fit_holt_parameters(y)
        assert (found[2] <= start[2]).all() and found[3].all()
        assert ((0 <= found[0]) & (found[0] <= 1) & (0 <= found[1]) & (found[1] <= 1)).all()
        assert start[3].tolist() == (start[2] == 0).tolist()


def test_unsettled_holt_search_is_a_warning_and_costs_the_selection(spark, monkeypatch):
    # Growth that turns suits Holt better than a line or a parabola.
    values = [10.0, 12, 15, 18, 22, 27, 31, 28, 24, 21, 17, 14, 10, 7]
    p = panel(spark, {("A", "B"): list(zip(range(2000, 2014), values))})

    def holt_row():
        models = fc.series_models(p)
        return fc.diagnostic_rows(models).where("model = 'holt_winters'").first(), fc.forecast_rows(models).first()

    good, forecast = holt_row()
    assert good["selected"] and good["warning_count"] == 0 and good["warning_text"] == "" and forecast["model_warning_count"] == 0
    settled = fc.holt.fit_holt
    monkeypatch.setattr(fc.holt, "fit_holt", lambda v: F.when(v.isNotNull(), settled(v).withField("converged", F.lit(False))))
    bad, forecast = holt_row()
    assert (bad["warning_count"], bad["warning_penalty"]) == (1, 1e6) and bad["warning_text"] and not bad["selected"]
    assert bad["selection_score"] == pytest.approx(good["selection_score"] + 1e6)
    assert forecast["selected_model"] != "holt_winters" and forecast["model_warning_count"] == 0


def test_replayed_forecasts_equal_forecasts_from_the_years_known_then(spark):
    rng = np.random.default_rng(5)
    series = {
        ("North", "Nurse"): [(y, 50 + 2 * y % 7 + float(rng.normal(0, 3))) for y in (2001, 2002, 2004, 2005, 2006, 2009, *range(2010, 2019))],
        ("North", "Aide"): [(2010 + k, 20.0 + 3 * k * k + float(rng.normal(0, 1))) for k in range(9)],
        ("South", "Nurse"): [(2010 + k, -3.0) for k in range(6)],
        ("South", "Aide"): [(2010 + k, float(k)) for k in range(3)],
    }
    replayed = by_key(fc.replayed_forecasts(panel(spark, series)), ("region", "profession", "origin", "year"))
    assert len(replayed) == 5 * sum(max(0, len(points) - 3) for points in series.values())
    known = {(f"{region} {origin}", profession): [(y, v) for y, v in points if y <= origin]
             for (region, profession), points in series.items() for origin, _ in points}
    for key, row in by_key(fc.forecast_rows(fc.series_models(panel(spark, known)))).items():
        region, origin = key[0].split()
        again = replayed.pop((region, key[1], int(origin), key[2]))
        for column in ("selected_model", "calibration_source", "holdout_points"):
            assert again[column] == row[column]
        for column in ("predicted_supply", "lower", "upper", "calibration_addon", "uncertainty_width", "holdout_rmse"):
            assert (again[column] is None) == (row[column] is None)
            assert again[column] is None or again[column] == pytest.approx(row[column], rel=1e-6, abs=1e-6), (key, column)
    assert not replayed


def test_interval_backtest_by_hand(spark):
    # From 2020-2023 the line gives 17.5 in 2024 and 19.3 in 2025, give or take 7.43 and more.
    points = list(zip(range(2020, 2026), [10.0, 12.0, 15.0, 15.0, 18.5, 100.0]))
    found = {r["horizon"]: r for r in fc.interval_backtest(panel(spark, {("North", "Nurse"): points})).where("selected_model = 'linear'").collect()}
    one, two = found[1], found[2]
    # One step ahead: 17.5 for 18.5 from 2023, and 20.1 for 100 from 2024.
    assert (one["points"], one["coverage"], two["points"], two["coverage"]) == (2, 0.5, 1, 0.0)
    later = np.polyval(np.polyfit(range(5), [10.0, 12.0, 15.0, 15.0, 18.5], 1), 5)
    assert one["bias"] == pytest.approx((-1.0 + later - 100) / 2)
    assert one["rmse"] == pytest.approx(np.sqrt((1 + (later - 100) ** 2) / 2))
    assert two["bias"] == pytest.approx(19.3 - 100) and two["rmse"] == pytest.approx(100 - 19.3)


def test_flagship_properties(spark):
    rng = np.random.default_rng(3)
    series = {}
    for i in range(12):
        n = int(rng.integers(3, 20))
        start = int(rng.integers(2000, 2010))
        years = sorted(rng.choice(np.arange(start, start + 30), n, replace=False))
        trend = rng.normal(0, 3)
        series[(f"R{i % 4}", f"P{i}")] = [(int(y), float(100 + trend * k + rng.normal(0, 2))) for k, y in enumerate(years)]
    # An exact line, a constant series and one that falls below zero.
    series[("Line", "X")] = [(2000 + k, 5.0 + 2.0 * k) for k in range(10)]
    series[("Flat", "X")] = [(2000 + k, 7.0) for k in range(9)]
    series[("Falling", "X")] = [(2000 + k, 40.0 - 9.0 * k) for k in range(6)]
    p = panel(spark, series)
    models = fc.series_models(p)
    forecast = fc.forecast_rows(models)
    diagnostics = fc.diagnostic_rows(models)
    eligible = {k for k, v in series.items() if len(v) >= 4}
    assert forecast.count() == 5 * len(eligible)
    winners = diagnostics.filter("selected").groupBy("region", "profession").count().collect()
    assert len(winners) == len(eligible) and all(r["count"] == 1 for r in winners)
    assert all(r["passed"] for r in forecast_rules(forecast).collect())
    line = by_key(forecast)[("Line", "X", 2010)]
    assert line["selected_model"] == "linear" and line["predicted_supply"] == pytest.approx(25.0)
    falling = [r for k, r in by_key(forecast).items() if k[0] == "Falling"]
    assert all(r["predicted_supply"] >= 0 and r["lower"] >= 0 and r["upper"] >= r["predicted_supply"] for r in falling)
    # Years follow each series' own end.
    for (region, profession), points in series.items():
        if len(points) < 4:
            continue
        last = max(y for y, _ in points)
        years = sorted(r["year"] for k, r in by_key(forecast).items() if k[:2] == (region, profession))
        assert years == list(range(last + 1, last + 6))
    # Results do not depend on partitioning.
    again = fc.forecast_rows(fc.series_models(p.repartition(3)))
    a = sorted((r["region"], r["profession"], r["year"], round(r["predicted_supply"], 9)) for r in forecast.collect())
    b = sorted((r["region"], r["profession"], r["year"], round(r["predicted_supply"], 9)) for r in again.collect())
    assert a == b


def test_linear_only_uses_only_the_line(spark):
    p = panel(spark, {("A", "B"): [(2000 + k, float(k * k)) for k in range(12)]})
    rows = fc.forecast_rows(fc.series_models(p, models=("linear",))).collect()
    assert {r["selected_model"] for r in rows} == {"linear"}
    assert {r["calibration_source"] for r in rows} == {"holdout_abs_error_q90"}


def test_horizon_below_one_is_rejected(spark):
    with pytest.raises(ValueError):
        future_periods(spark.createDataFrame([("a", 2020)], "region string, last_year int"), horizon=0)


def test_holt_true_one_step_residuals(spark):
    from panelcast.operators.holt import holt_fold

    df = spark.createDataFrame([([1.0, 2.0, 4.0, 7.0],)], "v array<double>")
    lag1 = df.select(holt_fold(F.col("v"), F.lit(0.5), F.lit(0.5)).alias("r")).first()["r"]
    lag0 = df.select(holt_fold(F.col("v"), F.lit(0.5), F.lit(0.5), residual_lag=0).alias("r")).first()["r"]
    assert lag1["residuals"] == [-1.0, -0.75] and lag0["residuals"] == [1.0, 2.25]
    assert (lag0["level"], lag0["trend"]) == (5.875, 1.8125)


def test_few_series_still_use_every_partition(spark):
    rows = [(f"r{i}", "Nurse", 2000 + y, float(y)) for i in range(40) for y in range(5)]
    points = series_points(spark.createDataFrame(rows, "region string, profession string, year int, workforce_supply double"))
    assert points.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions")) > 1
    assert points.count() == len(rows)
