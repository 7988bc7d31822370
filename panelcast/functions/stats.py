"""Student t and F distribution helpers.

Spark SQL has no t or F distribution functions, so interval widths use a
JVM-side expression: an exact table of t quantiles for small degrees of
freedom plus the Cornish-Fisher expansion beyond it.  P-values come from the
regularised incomplete beta function, evaluated with NumPy inside an
Arrow-batched pandas UDF.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# 97.5% point of the standard normal distribution.
Z_975 = 1.959963984540054

# Degrees of freedom covered by the exact quantile table; beyond it the
# Cornish-Fisher expansion is accurate to about 1e-12.
_TABLE_DF = 300



def _lgamma(v: np.ndarray) -> np.ndarray:
    return np.array([math.lgamma(float(x)) for x in np.ravel(v)]).reshape(np.shape(v))


def _betacf(a, b, x, iterations: int = 300):
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < tiny, tiny, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, iterations + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        h = h * d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        delta = d * c
        h = h * delta
        if np.all(np.abs(delta - 1.0) < 1e-15):
            break
    return h


def betainc(a, b, x):
    """Regularised incomplete beta ``I_x(a, b)`` for array arguments."""
    a, b, x = np.broadcast_arrays(
        np.asarray(a, dtype=float), np.asarray(b, dtype=float), np.asarray(x, dtype=float)
    )
    out = np.full(x.shape, np.nan)
    ok = np.isfinite(a) & np.isfinite(b) & np.isfinite(x) & (a > 0) & (b > 0)
    out[ok & (x <= 0)] = 0.0
    out[ok & (x >= 1)] = 1.0
    inner = ok & (x > 0) & (x < 1)
    if not inner.any():
        return out
    ai, bi, xi = a[inner], b[inner], x[inner]
    log_front = (
        _lgamma(ai + bi).astype(float)
        - _lgamma(ai).astype(float)
        - _lgamma(bi).astype(float)
        + ai * np.log(xi)
        + bi * np.log1p(-xi)
    )
    front = np.exp(log_front)
    direct = xi < (ai + 1.0) / (ai + bi + 2.0)
    res = np.empty_like(xi)
    if direct.any():
        res[direct] = front[direct] * _betacf(ai[direct], bi[direct], xi[direct]) / ai[direct]
    flip = ~direct
    if flip.any():
        res[flip] = 1.0 - front[flip] * _betacf(bi[flip], ai[flip], 1.0 - xi[flip]) / bi[flip]
    out[inner] = res
    return out


def t_two_sided_p(t, df):
    """Two-sided p-value ``P(|T| > |t|)`` of Student's t with ``df`` degrees of freedom."""
    t = np.asarray(t, dtype=float)
    df = np.asarray(df, dtype=float)
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def f_upper_p(f, d1, d2):
    """Upper-tail probability ``P(F > f)`` of the F distribution."""
    f = np.asarray(f, dtype=float)
    d1 = np.asarray(d1, dtype=float)
    d2 = np.asarray(d2, dtype=float)
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def t_quantile_975_exact(df: np.ndarray) -> np.ndarray:
    """97.5% quantile of Student's t by bisection on the incomplete beta function."""
    df = np.asarray(df, dtype=float)
    lo = np.zeros_like(df)
    hi = np.full_like(df, 200.0)
    for _ in range(80):
        mid = (lo + hi) / 2.0
        upper_tail = 0.5 * t_two_sided_p(mid, df)
        too_small = upper_tail > 0.025
        lo = np.where(too_small, mid, lo)
        hi = np.where(too_small, hi, mid)
    return (lo + hi) / 2.0


def _cornish_fisher_975(nu: Column) -> Column:
    z = Z_975
    g1 = (z**3 + z) / 4.0
    g2 = (5 * z**5 + 16 * z**3 + 3 * z) / 96.0
    g3 = (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384.0
    g4 = (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160.0
    v = nu.cast("double")
    return F.lit(z) + g1 / v + g2 / (v * v) + g3 / (v * v * v) + g4 / (v * v * v * v)


_T_TABLE: list[float] | None = None


def _t_table() -> list[float]:
    global _T_TABLE
    if _T_TABLE is None:
        _T_TABLE = [float(v) for v in t_quantile_975_exact(np.arange(1, _TABLE_DF + 1))]
    return _T_TABLE


def t_quantile_975(df: Column) -> Column:
    """JVM-side 97.5% quantile of Student's t for an integer degrees-of-freedom column.

    Null for ``df < 1``.  Exact up to 300 degrees of freedom via a literal
    lookup array, the Cornish-Fisher expansion above.
    """
    table = F.array(*[F.lit(v) for v in _t_table()])
    return (
        F.when(df < 1, F.lit(None).cast("double"))
        .when(df <= _TABLE_DF, F.element_at(table, df.cast("int")))
        .otherwise(_cornish_fisher_975(df))
    )


@F.pandas_udf(T.DoubleType())
def t_two_sided_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    """Arrow-batched two-sided t p-value, for coefficient tables."""
    return pd.Series(t_two_sided_p(t.to_numpy(dtype=float), df.to_numpy(dtype=float)))


@F.pandas_udf(T.DoubleType())
def f_upper_p_udf(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    """Arrow-batched upper-tail F probability, for overall model tests."""
    return pd.Series(
        f_upper_p(f.to_numpy(dtype=float), d1.to_numpy(dtype=float), d2.to_numpy(dtype=float))
    )


# The UDFs run on executors that may not have this package installed, so the
# module is shipped by value with the pickled functions.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
