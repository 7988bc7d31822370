import numpy as np
import pytest

from panelcast.functions.stats import t_quantile_975_exact, t_two_sided_p
from panelcast.operators import regression as reg

PANEL = "year int, region string, profession string, workforce_supply double, population double, demand_indicator double"


def make_panel(spark, n_regions=3, years=range(2010, 2020), demand_all_null=False, seed=1, collinear=False):
    rng = np.random.default_rng(seed)
    rows = []
    for g in range(n_regions):
        for y in years:
            pop = float(1000 + 50 * g + 7 * (y - 2010) + rng.normal(0, 5))
            dem = None if demand_all_null else float(rng.normal(20, 4))
            if collinear:
                dem = float(3 * g)  # constant within a region
            sup = float(5 + 0.8 * (y - 2010) + 0.02 * pop + (0 if dem is None else 0.3 * dem) + 4 * g + rng.normal(0, 1))
            rows.append((y, f"R{g}", "P", sup, pop, dem))
    return spark.createDataFrame(rows, PANEL), rows


def numpy_fit(rows, covs):
    regions = sorted({r[1] for r in rows})
    X, y = [], []
    idx = {"year": 0, "population": 4, "demand_indicator": 5}
    for r in rows:
        X.append([1.0] + [float(r[idx[c]]) for c in covs] + [1.0 if r[1] == g else 0.0 for g in regions[1:]])
        y.append(r[3])
    X, y = np.array(X), np.array(y)
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    df = len(y) - X.shape[1]
    s2 = resid @ resid / df
    cov = s2 * np.linalg.inv(X.T @ X)
    names = ["(Intercept)"] + covs + [f"factor(region){g}" for g in regions[1:]]
    lev = np.einsum("ij,jk,ik->i", X, np.linalg.inv(X.T @ X), X)
    return names, beta, np.sqrt(np.diag(cov)), X @ beta, lev, df, s2, resid, y


def test_pooled_fit_matches_numpy(spark):
    panel, rows = make_panel(spark)
    fit = reg.pooled_fit(panel)
    names, beta, se, fitted, lev, df, s2, resid, y = numpy_fit(rows, ["year", "population", "demand_indicator"])
    terms = {r["term"]: r for r in reg.coefficient_table(fit).collect()}
    assert set(terms) == set(names)
    for name, b, s in zip(names, beta, se):
        assert terms[name]["estimate"] == pytest.approx(b, rel=1e-6, abs=1e-6)
        assert terms[name]["std_error"] == pytest.approx(s, rel=1e-6)
        p = t_two_sided_p(np.array([b / s]), np.array([df]))[0]
        assert terms[name]["p_value"] == pytest.approx(p, rel=1e-6, abs=1e-12)
    preds = sorted(reg.predictions(fit).collect(), key=lambda r: (r["region"], r["year"]))
    order = sorted(range(len(rows)), key=lambda i: (rows[i][1], rows[i][0]))
    t = t_quantile_975_exact(np.array([df]))[0]
    for p, i in zip(preds, order):
        assert p["predicted_supply"] == pytest.approx(fitted[i], rel=1e-9)
        assert p["upr"] - p["predicted_supply"] == pytest.approx(t * np.sqrt(s2 * lev[i]), rel=1e-6)
    stats = reg.fit_statistics(fit).first()
    sst = ((y - y.mean()) ** 2).sum()
    r2 = 1 - (resid @ resid) / sst
    assert stats["n_rows"] == len(rows) and stats["residual_df"] == df
    assert stats["r_squared"] == pytest.approx(r2, rel=1e-9)
    assert stats["sigma"] == pytest.approx(np.sqrt(s2), rel=1e-9)
    assert stats["residual_median"] == pytest.approx(np.quantile(resid, 0.5), abs=1e-9)
    assert stats["residual_q1"] == pytest.approx(np.quantile(resid, 0.25), abs=1e-9)


def test_all_null_covariate_leaves_the_model(spark):
    panel, rows = make_panel(spark, demand_all_null=True)
    fit = reg.pooled_fit(panel)
    assert fit.used == ["year", "population"]
    names, beta, *_ = numpy_fit(rows, ["year", "population"])
    terms = {r["term"]: r["estimate"] for r in reg.coefficient_table(fit).collect()}
    assert set(terms) == set(names)
    assert terms["population"] == pytest.approx(beta[2], rel=1e-6)


def test_collinear_covariate_is_dropped(spark):
    panel, _ = make_panel(spark, collinear=True)
    fit = reg.pooled_fit(panel)
    assert fit.kept == ["year", "population"]
    terms = {r["term"]: r for r in reg.coefficient_table(fit).collect()}
    assert terms["demand_indicator"]["estimate"] is None and terms["demand_indicator"]["p_value"] is None


def test_one_region_is_allowed(spark):
    panel, rows = make_panel(spark, n_regions=1)
    fit = reg.pooled_fit(panel)
    names, beta, *_ = numpy_fit(rows, ["year", "population", "demand_indicator"])
    terms = {r["term"]: r["estimate"] for r in reg.coefficient_table(fit).collect()}
    assert terms["(Intercept)"] == pytest.approx(beta[0], rel=1e-6)


def test_under_ten_rows_skips(spark):
    panel, _ = make_panel(spark, n_regions=1, years=range(2010, 2019))
    fit = reg.pooled_fit(panel)
    assert fit.skipped and fit.n_rows == 9
    assert reg.predictions(fit).count() == 0
    assert reg.fit_status(panel).first()["status"] == "skipped"
    panel10, _ = make_panel(spark, n_regions=1, years=range(2010, 2020))
    assert not reg.pooled_fit(panel10).skipped


def test_model_input_requires_columns_and_fills_defaults(spark):
    from panelcast.operators.panel import model_input

    with pytest.raises(ValueError):
        model_input(spark.createDataFrame([(2020, "a")], "year int, region string"))
    df = spark.createDataFrame(
        [(2020, "a", 1.0), (2021, "a", float("nan")), (None, "a", 2.0), (2022, "a", float("inf"))],
        "year int, region string, workforce_supply double",
    )
    rows = model_input(df).collect()
    assert [(r["year"], r["profession"], r["population"], r["demand_indicator"]) for r in rows] == [
        (2020, "Allied Health", None, None)
    ]
