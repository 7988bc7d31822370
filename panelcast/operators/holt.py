"""Non-seasonal Holt (level and trend) exponential smoothing per series.

The recurrence starts at ``l = y2``, ``b = y2 - y1``; for t >= 3 the one-step
forecast is ``f = l + b``, then ``l' = a*y + (1 - a)*f`` and
``b' = b_*(l' - l) + (1 - b_)*b``.  The h-step forecast is ``l + h*b``.

With known smoothing parameters the recurrence is a JVM-side
``aggregate`` fold over the series' sorted value array.  Fitting the
parameters (minimising the one-step squared error over [0, 1]^2) is the one
step Spark SQL cannot express; it runs in an Arrow-batched pandas UDF that
searches for a whole batch of series at once with NumPy: bounded
and damped Newton steps from the best point of a coarse grid, where ties go
to the smallest (alpha, beta).  A search that has not settled after
``MAX_STEPS`` steps is reported as not converged.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.arrays import array_rms, array_stddev
from panelcast.functions.stats import Z_975

# Smallest band scale used when the residual spread is zero or undefined.
MIN_SIGMA = 1e-6

# Starting points of the search.
_COARSE = np.linspace(0.0, 1.0, 21)
MAX_STEPS = 100
# The search has settled when a step changes both parameters, or lowers the error, by less than this part.
STEP_TOLERANCE = 1e-7
ERROR_TOLERANCE = 1e-9


def holt_fold(values: Column, alpha: Column, beta: Column, residual_lag: int = 1) -> Column:
    """Run the Holt recurrence over a year-ordered value array.

    Returns a struct with the final ``level`` and ``trend`` and the
    ``residuals`` array for t = 3..n: ``y[t-1] - f[t]`` with the default
    ``residual_lag=1`` (the residuals whose spread sets the forecast band), or
    the true one-step errors ``y[t] - f[t]`` with ``residual_lag=0``.
    """
    if residual_lag not in (0, 1):
        raise ValueError("residual_lag must be 0 or 1")
    y1 = F.element_at(values, 1)
    y2 = F.element_at(values, 2)
    init = F.struct(
        y2.alias("level"),
        (y2 - y1).alias("trend"),
        y2.alias("prev"),
        F.array().cast("array<double>").alias("residuals"),
    )

    def step(acc: Column, y: Column) -> Column:
        f = acc["level"] + acc["trend"]
        level = alpha * y + (1 - alpha) * f
        trend = beta * (level - acc["level"]) + (1 - beta) * acc["trend"]
        return F.struct(
            level.alias("level"),
            trend.alias("trend"),
            y.alias("prev"),
            F.concat(acc["residuals"], F.array((acc["prev"] if residual_lag else y) - f)).alias("residuals"),
        )

    rest = F.slice(values, 3, F.greatest(F.size(values) - 2, F.lit(0)))
    return F.aggregate(rest, init, step)


def holt_sigma(residuals: Column, values: Column) -> Column:
    """Band scale: sample SD of the residuals, else max(sample SD of the values, 1e-6)."""
    sd = array_stddev(residuals)
    fallback = F.greatest(F.coalesce(array_stddev(values), F.lit(MIN_SIGMA)), F.lit(MIN_SIGMA))
    good = sd.isNotNull() & ~F.isnan(sd) & (sd > 0) & (sd != F.lit(float("inf")))
    return F.when(good, sd).otherwise(fallback)


def holt_forecast(level: Column, trend: Column, sigma: Column, step: Column) -> tuple[Column, Column]:
    """h-step forecast and normal band margin ``z(0.975) * sigma * sqrt(h)``."""
    return level + step * trend, F.lit(Z_975) * sigma * F.sqrt(step.cast("double"))


def insample_rmse(residuals: Column) -> Column:
    return array_rms(residuals)


def _sse_grid(y: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One-step squared error for series ``y`` (S, L) under parameters ``a``, ``b`` (S, G)."""
    level = np.repeat(y[:, 1:2], a.shape[1], axis=1)
    trend = np.repeat(y[:, 1:2] - y[:, 0:1], a.shape[1], axis=1)
    sse = np.zeros_like(a)
    with np.errstate(over="ignore", invalid="ignore"):
        for t in range(2, y.shape[1]):
            obs = y[:, t : t + 1]
            f = level + trend
            err = obs - f
            sse += err * err
            new_level = a * obs + (1.0 - a) * f
            trend = b * (new_level - level) + (1.0 - b) * trend
            level = new_level
    return np.where(np.isfinite(sse), sse, np.inf)


def _best(sse: np.ndarray, a: np.ndarray, b: np.ndarray):
    idx = np.argmin(sse, axis=1)
    rows = np.arange(sse.shape[0])
    return a[rows, idx], b[rows, idx], sse[rows, idx]


def _slopes(y: np.ndarray, p: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Half the gradient of the squared error at parameters ``p`` (S, 2), and its Gauss-Newton curvature (S, 2, 2)."""
    a, b = p[:, 0], p[:, 1]
    level, trend = y[:, 1], y[:, 1] - y[:, 0]
    d_level, d_trend = np.zeros_like(p), np.zeros_like(p)
    gradient, curvature = np.zeros_like(p), np.zeros((len(p), 2, 2))
    for t in range(2, y.shape[1]):
        f, d_f = level + trend, d_level + d_trend
        error = y[:, t] - f
        gradient -= error[:, None] * d_f
        curvature += d_f[:, :, None] * d_f[:, None, :]
        new_level = a * y[:, t] + (1 - a) * f
        d_new = (1 - a)[:, None] * d_f
        d_new[:, 0] += error
        d_trend = b[:, None] * (d_new - d_level) + (1 - b)[:, None] * d_trend
        d_trend[:, 1] += new_level - level - trend
        trend = b * (new_level - level) + (1 - b) * trend
        level, d_level = new_level, d_new
    return gradient, curvature


def _curvature(y: np.ndarray, p: np.ndarray, usual: np.ndarray, h: float = 1e-5) -> np.ndarray:
    """Half the second derivatives of the squared error, or the ``usual`` curvature where they have no minimum."""
    full = np.stack([(_slopes(y, p + d)[0] - _slopes(y, p - d)[0]) / (2 * h) for d in h * np.eye(2)], axis=1)
    full = (full + full.transpose(0, 2, 1)) / 2
    convex = (full[:, 0, 0] > 0) & (np.linalg.det(full) > 0)
    return np.where(convex[:, None, None], full, usual)


def fit_holt_parameters(y: np.ndarray, max_steps: int = MAX_STEPS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fitted alpha, beta and squared error for equal-length series stacked in ``y`` (S, L), and which searches settled."""
    ga, gb = np.meshgrid(_COARSE, _COARSE, indexing="ij")
    a = np.broadcast_to(ga.ravel(), (len(y), ga.size))
    b = np.broadcast_to(gb.ravel(), (len(y), gb.size))
    alpha, beta, best = _best(_sse_grid(y, a, b), a, b)
    p = np.column_stack([alpha, beta])
    settled = (best == 0) | ~np.isfinite(best)
    damping = np.full(len(y), 1e-3)
    for _ in range(max_steps):
        todo = np.flatnonzero(~settled)
        if not len(todo):
            break
        gradient, normal = _slopes(y[todo], p[todo])
        normal = _curvature(y[todo], p[todo], normal)
        # A parameter that the step would push over its bound stays where it is.
        fixed = ((p[todo] <= 0) & (gradient > 0)) | ((p[todo] >= 1) & (gradient < 0))
        gradient[fixed] = 0
        normal[fixed[:, :, None] | fixed[:, None, :]] = 0
        curvature = np.maximum(np.einsum("sii->si", normal), np.finfo(float).tiny)
        normal[:, [0, 1], [0, 1]] = np.where(fixed, 1.0, curvature * (1 + damping[todo, None]))
        tried = np.clip(p[todo] - np.linalg.solve(normal, gradient[:, :, None])[:, :, 0], 0.0, 1.0)
        sse = _sse_grid(y[todo], tried[:, :1], tried[:, 1:])[:, 0]
        better = sse < best[todo]
        settled[todo] = (np.abs(tried - p[todo]).max(axis=1) < STEP_TOLERANCE) | (better & (sse > (1 - ERROR_TOLERANCE) * best[todo]))
        p[todo[better]], best[todo[better]] = tried[better], sse[better]
        damping[todo] = np.clip(damping[todo] * np.where(better, 0.1, 10.0), 1e-12, 1e12)
    return p[:, 0], p[:, 1], best, settled


def _fit_batch(arrays: pd.Series) -> pd.DataFrame:
    n = len(arrays)
    alpha = np.full(n, np.nan)
    beta = np.full(n, np.nan)
    sse = np.full(n, np.nan)
    converged = np.zeros(n, dtype=bool)
    lengths = np.array([0 if v is None else len(v) for v in arrays], dtype=int)
    for length in np.unique(lengths):
        if length < 3:
            continue
        idx = np.flatnonzero(lengths == length)
        y = np.vstack([np.asarray(arrays.iloc[i], dtype=float) for i in idx])
        alpha[idx], beta[idx], sse[idx], converged[idx] = fit_holt_parameters(y)
    ok = np.isfinite(sse)
    return pd.DataFrame(
        {
            "alpha": np.where(ok, alpha, np.nan),
            "beta": np.where(ok, beta, np.nan),
            "sse": np.where(ok, sse, np.nan),
            "converged": converged,
        }
    )


HOLT_FIT_TYPE = T.StructType(
    [
        T.StructField("alpha", T.DoubleType()),
        T.StructField("beta", T.DoubleType()),
        T.StructField("sse", T.DoubleType()),
        T.StructField("converged", T.BooleanType()),
    ]
)


@F.pandas_udf(HOLT_FIT_TYPE)
def fit_holt_udf(values: pd.Series) -> pd.DataFrame:
    """Fitted smoothing parameters for each year-ordered value array of a batch.

    Series shorter than three points, or whose error is not finite, give null
    parameters (a failed fit).
    """
    return _fit_batch(values)


def fit_holt(values: Column) -> Column:
    """Struct (alpha, beta, sse, converged) of the fitted parameters; a failed fit is null."""
    fit = fit_holt_udf(values)
    ok = fit["alpha"].isNotNull() & ~F.isnan(fit["alpha"])
    return F.when(ok, fit)


# The UDF runs on executors that may not have this package installed, so its
# module is shipped by value with the pickled function.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
