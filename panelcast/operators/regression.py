"""Pooled least-squares regression of supply on covariates with region effects.

The model is ``supply ~ year + population + demand_indicator + factor(region)``.
Region effects are absorbed by centring every variable on its region mean
(the within transformation), so the only dense system is the covariate
cross-product matrix ``W`` (at most 3 x 3), whatever the number of regions
or rows:

* region means come from one partially aggregated ``groupBy(region)`` and are
  joined back (broadcast by AQE when small, shuffle-joined with skew
  splitting otherwise);
* ``W`` and ``X'y`` come from one global aggregate; the solve runs on the
  driver over those few numbers;
* fitted values, leverages, residuals and the coefficient table are column
  expressions over the rows and the region table.

A covariate that is null in every row leaves the model.  A covariate
collinear with the region levels and the covariates before it is dropped
(reported with null estimates).  Fewer than ``min_rows`` complete rows skip
the fit.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.quantiles import exact_quantiles
from panelcast.functions.stats import f_upper_p, t_quantile_975_exact, t_two_sided_p_udf
from panelcast.operators.panel import model_input
from panelcast.session import materialize

COVARIATES = ("year", "population", "demand_indicator")
MIN_ROWS = 10
# Relative tolerance below which a centred covariate counts as collinear.
COLLINEARITY_TOL = 1e-7

PREDICTION_COLUMNS = (
    "workforce_supply",
    "year",
    "region",
    "population",
    "demand_indicator",
    "predicted_supply",
    "lwr",
    "upr",
)


@dataclass
class PooledFit:
    """A fitted (or skipped) pooled regression."""

    spark: SparkSession
    skipped: bool
    n_rows: int = 0
    n_regions: int = 0
    used: list[str] = field(default_factory=list)
    kept: list[str] = field(default_factory=list)
    beta: dict[str, float] = field(default_factory=dict)
    w_inv: np.ndarray | None = None
    sse: float | None = None
    sst: float | None = None
    rows: DataFrame | None = None
    regions: DataFrame | None = None

    @property
    def residual_df(self) -> int:
        return self.n_rows - self.n_regions - len(self.kept)

    @property
    def sigma(self) -> float | None:
        if self.skipped or self.residual_df <= 0:
            return None
        return float(np.sqrt(self.sse / self.residual_df))


def _select_covariates(w: np.ndarray, raw_ss: np.ndarray, names: list[str]) -> list[int]:
    """Indices kept in order; a column whose centred residual norm is tiny is dropped."""
    kept: list[int] = []
    for j in range(len(names)):
        scale = np.sqrt(max(raw_ss[j], 0.0))
        if kept:
            wkk = w[np.ix_(kept, kept)]
            wkj = w[kept, j]
            resid = w[j, j] - wkj @ np.linalg.solve(wkk, wkj)
        else:
            resid = w[j, j]
        if scale > 0 and np.sqrt(max(resid, 0.0)) > COLLINEARITY_TOL * scale:
            kept.append(j)
    return kept


def complete_rows(
    panel: DataFrame, y: str = "workforce_supply", covariates=COVARIATES, factor: str = "region"
) -> tuple[DataFrame, list[str]]:
    """Rows of ``panel`` that the regression can use, and its covariates: those with any value."""
    data = model_input(panel)
    counts = data.agg(*[F.count(c).alias(c) for c in covariates]).first()
    used = [c for c in covariates if c == "year" or counts[c] > 0]
    return data.dropna(subset=used).select(y, *COVARIATES, factor), used


def pooled_fit(
    panel: DataFrame,
    y: str = "workforce_supply",
    covariates=COVARIATES,
    factor: str = "region",
    min_rows: int = MIN_ROWS,
) -> PooledFit:
    """Fit the pooled regression on the complete rows of ``panel``."""
    spark = panel.sparkSession
    rows, used = complete_rows(panel, y, covariates, factor)
    xs = [F.col(c).cast("double") for c in used]

    regions = rows.groupBy(factor).agg(
        F.count(F.lit(1)).alias("n_g"),
        F.avg(y).alias("ybar_g"),
        *[F.avg(x).alias(f"xbar_{c}") for x, c in zip(xs, used)],
    )
    regions = materialize(regions)
    totals = regions.agg(
        F.sum("n_g").alias("n"),
        F.count(F.lit(1)).alias("g"),
        F.sum(F.col("n_g") * F.col("ybar_g")).alias("ysum"),
    ).first()
    n = int(totals["n"] or 0)
    if n < min_rows:
        return PooledFit(spark, skipped=True, n_rows=n, used=used)
    g = int(totals["g"])
    ybar = float(totals["ysum"]) / n

    centred = rows.join(regions, factor, "inner").withColumns(
        {
            "__yc": F.col(y) - F.col("ybar_g"),
            **{f"__xc_{c}": F.col(c).cast("double") - F.col(f"xbar_{c}") for c in used},
        }
    )
    centred = materialize(centred)
    p = len(used)
    aggs = []
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.sum(F.col(f"__xc_{used[i]}") * F.col(f"__xc_{used[j]}")).alias(f"w_{i}_{j}"))
        aggs.append(F.sum(F.col(f"__xc_{used[i]}") * F.col("__yc")).alias(f"v_{i}"))
        aggs.append(F.sum(F.col(used[i]).cast("double") ** 2).alias(f"raw_{i}"))
    cp = centred.agg(*aggs).first()
    w = np.zeros((p, p))
    v = np.zeros(p)
    raw = np.zeros(p)
    for i in range(p):
        for j in range(i, p):
            w[i, j] = w[j, i] = float(cp[f"w_{i}_{j}"] or 0.0)
        v[i] = float(cp[f"v_{i}"] or 0.0)
        raw[i] = float(cp[f"raw_{i}"] or 0.0)
    keep_idx = _select_covariates(w, raw, used)
    kept = [used[i] for i in keep_idx]
    if keep_idx:
        wk = w[np.ix_(keep_idx, keep_idx)]
        beta_k = np.linalg.solve(wk, v[keep_idx])
        w_inv = np.linalg.inv(wk)
    else:
        beta_k = np.zeros(0)
        w_inv = np.zeros((0, 0))
    beta = {c: float(b) for c, b in zip(kept, beta_k)}

    fitted_c = F.lit(0.0)
    for c in kept:
        fitted_c = fitted_c + F.lit(beta[c]) * F.col(f"__xc_{c}")
    resid = F.col("__yc") - fitted_c
    ss = centred.agg(
        F.sum(resid * resid).alias("sse"),
        F.sum((F.col(y) - F.lit(ybar)) ** 2).alias("sst"),
    ).first()
    return PooledFit(
        spark,
        skipped=False,
        n_rows=n,
        n_regions=g,
        used=used,
        kept=kept,
        beta=beta,
        w_inv=w_inv,
        sse=float(ss["sse"]),
        sst=float(ss["sst"]),
        rows=centred,
        regions=regions,
    )


def _quad_form(w_inv: np.ndarray, kept: list[str], vec: dict[str, Column]) -> Column:
    expr = F.lit(0.0)
    for i, a in enumerate(kept):
        for j, b in enumerate(kept):
            expr = expr + F.lit(float(w_inv[i, j])) * vec[a] * vec[b]
    return expr


def _t_crit(df: int) -> float | None:
    if df <= 0:
        return None
    return float(t_quantile_975_exact(np.array([df]))[0])


def predictions(fit: PooledFit, y: str = "workforce_supply", factor: str = "region") -> DataFrame:
    """Fitted values of the used rows with 95% confidence bands for the mean."""
    if fit.skipped:
        return fit.spark.createDataFrame(
            [],
            "workforce_supply double, year int, region string, population double, "
            "demand_indicator double, predicted_supply double, lwr double, upr double",
        )
    fitted = F.col("ybar_g")
    for c in fit.kept:
        fitted = fitted + F.lit(fit.beta[c]) * F.col(f"__xc_{c}")
    lev = F.lit(1.0) / F.col("n_g") + _quad_form(
        fit.w_inv, fit.kept, {c: F.col(f"__xc_{c}") for c in fit.kept}
    )
    t = _t_crit(fit.residual_df)
    half = (
        F.lit(t) * F.lit(fit.sigma) * F.sqrt(lev)
        if t is not None and fit.sigma is not None
        else F.lit(None).cast("double")
    )
    return fit.rows.select(
        F.col(y).cast("double").alias("workforce_supply"),
        F.col("year").cast("int").alias("year"),
        F.col(factor).alias("region"),
        F.col("population").cast("double").alias("population"),
        F.col("demand_indicator").cast("double").alias("demand_indicator"),
        fitted.alias("predicted_supply"),
        (fitted - half).alias("lwr"),
        (fitted + half).alias("upr"),
    )


TERMS_SCHEMA = "term string, estimate double, std_error double, t_value double, p_value double"


def coefficient_table(fit: PooledFit, factor: str = "region") -> DataFrame:
    """Estimate, standard error, t and two-sided p per term.

    ``(Intercept)`` is the level of the first region in code-point order;
    ``factor(region)<name>`` is every other region's difference from it.
    """
    spark = fit.spark
    if fit.skipped:
        return spark.createDataFrame([], TERMS_SCHEMA)
    s = fit.sigma
    df_res = fit.residual_df
    idx = {c: i for i, c in enumerate(fit.kept)}
    cov_rows = []
    for c in fit.used:
        if c in idx:
            est = fit.beta[c]
            se = None if s is None else s * float(np.sqrt(fit.w_inv[idx[c], idx[c]]))
            cov_rows.append((c, est, se))
        else:
            cov_rows.append((c, None, None))
    covs = spark.createDataFrame(cov_rows, "term string, estimate double, std_error double")

    first = fit.regions.orderBy(factor).limit(1).first()
    level = F.col("ybar_g")
    for c in fit.kept:
        level = level - F.lit(fit.beta[c]) * F.col(f"xbar_{c}")
    level1 = float(first["ybar_g"]) - sum(fit.beta[c] * float(first[f"xbar_{c}"]) for c in fit.kept)
    diff = {c: F.col(f"xbar_{c}") - F.lit(float(first[f"xbar_{c}"])) for c in fit.kept}
    var_diff = (
        F.lit(1.0) / F.col("n_g") + F.lit(1.0 / float(first["n_g"])) + _quad_form(fit.w_inv, fit.kept, diff)
    )
    x1 = {c: F.lit(float(first[f"xbar_{c}"])) for c in fit.kept}
    var_1 = F.lit(1.0 / float(first["n_g"])) + _quad_form(fit.w_inv, fit.kept, x1)
    sig = F.lit(s).cast("double")
    region_terms = fit.regions.select(
        F.when(F.col(factor) == F.lit(first[factor]), F.lit("(Intercept)"))
        .otherwise(F.concat(F.lit(f"factor({factor})"), F.col(factor)))
        .alias("term"),
        F.when(F.col(factor) == F.lit(first[factor]), F.lit(level1))
        .otherwise(level - F.lit(level1))
        .alias("estimate"),
        F.when(F.col(factor) == F.lit(first[factor]), sig * F.sqrt(var_1))
        .otherwise(sig * F.sqrt(var_diff))
        .alias("std_error"),
    )
    terms = region_terms.unionByName(covs)
    t_val = F.try_divide("estimate", "std_error")
    return terms.select(
        "term",
        "estimate",
        "std_error",
        t_val.alias("t_value"),
        F.when(t_val.isNotNull(), t_two_sided_p_udf(t_val, F.lit(float(df_res)))).alias("p_value"),
    )


FIT_STATS_SCHEMA = (
    "n_rows bigint, residual_df bigint, sigma double, r_squared double, adj_r_squared double, "
    "f_statistic double, f_p_value double, residual_min double, residual_q1 double, "
    "residual_median double, residual_q3 double, residual_max double"
)


def fit_statistics(fit: PooledFit, y: str = "workforce_supply") -> DataFrame:
    """Residual spread, R squared, adjusted R squared, overall F test and residual quantiles."""
    spark = fit.spark
    if fit.skipped:
        return spark.createDataFrame([], FIT_STATS_SCHEMA)
    df_res = fit.residual_df
    k = fit.n_regions + len(fit.kept)
    r2 = 1.0 - fit.sse / fit.sst if fit.sst else None
    adj = 1.0 - (1.0 - r2) * (fit.n_rows - 1) / df_res if (r2 is not None and df_res > 0) else None
    f_stat = f_p = None
    if k > 1 and df_res > 0 and fit.sse > 0:
        f_stat = ((fit.sst - fit.sse) / (k - 1)) / (fit.sse / df_res)
        f_p = float(f_upper_p(np.array([f_stat]), np.array([k - 1]), np.array([df_res]))[0])
    resid = F.col("__yc")
    for c in fit.kept:
        resid = resid - F.lit(fit.beta[c]) * F.col(f"__xc_{c}")
    q = exact_quantiles(fit.rows, resid, [0.0, 0.25, 0.5, 0.75, 1.0])
    return spark.range(1).select(
        F.lit(fit.n_rows).cast("bigint").alias("n_rows"),
        F.lit(df_res).cast("bigint").alias("residual_df"),
        F.lit(fit.sigma).cast("double").alias("sigma"),
        F.lit(r2).cast("double").alias("r_squared"),
        F.lit(adj).cast("double").alias("adj_r_squared"),
        F.lit(f_stat).cast("double").alias("f_statistic"),
        F.lit(f_p).cast("double").alias("f_p_value"),
        *[F.lit(v).cast("double").alias(n) for v, n in zip(
            q, ("residual_min", "residual_q1", "residual_median", "residual_q3", "residual_max")
        )],
    )


def fit_status(panel: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """One-row status of the regression: ``fitted`` or ``skipped``, with its complete rows; nothing is fitted."""
    rows, _ = complete_rows(panel)
    n = F.count(F.lit(1))
    return rows.agg(F.when(n < min_rows, "skipped").otherwise("fitted").alias("status"), n.alias("n_rows"))
