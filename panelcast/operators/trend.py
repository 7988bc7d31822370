"""Least-squares linear and quadratic trends per series, from window moments.

Periods are centred on each series' mean and the quadratic term is made
orthogonal to the line, so the fit is well conditioned and unchanged when
every period is shifted by a constant:

* ``x = t - mean(t)``, ``b1 = sum(x*y) / sum(x^2)``;
* ``q = x^2 - sum(x^2)/n - (sum(x^3)/sum(x^2))*x``, ``b2 = sum(q*y) / sum(q^2)``;
* the leverage of a period is ``1/n + x^2/sum(x^2)`` (+ ``q^2/sum(q^2)``).

Moments run as windows over the whole series; every window shares one
partitioning by the series keys, so the fits add no shuffle.  Residual sums
are taken from residuals, not from differences of raw sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.stats import t_quantile_975
from panelcast.operators.series import SERIES_KEYS, whole_series


def fit_trends(
    points: DataFrame,
    prefix: str,
    subset: Column | None = None,
    keys=SERIES_KEYS,
    time: str = "year",
) -> DataFrame:
    """Add linear and quadratic fits on the ``subset`` rows of each series.

    Every row (inside the subset or not) gets ``{prefix}lin`` and
    ``{prefix}quad`` fitted values, so held-out rows carry their predictions.
    Per-series statistics are added as columns: ``n``, ``xbar``, ``ybar``,
    ``s2``, ``c1``, ``b1``, ``qq``, ``b2``, ``sse_lin`` and ``sse_quad``.
    """
    w = whole_series(keys, time)
    inside = F.lit(True) if subset is None else subset
    p = prefix

    def sub(c: Column) -> Column:
        return F.when(inside, c)

    df = points.select(
        "*",
        F.count(sub(F.col(time))).over(w).alias(f"{p}n"),
        F.avg(sub(F.col(time).cast("double"))).over(w).alias(f"{p}xbar"),
        F.avg(sub(F.col("value"))).over(w).alias(f"{p}ybar"),
    )
    x = F.col(time) - F.col(f"{p}xbar")
    dy = F.col("value") - F.col(f"{p}ybar")
    df = df.select(
        "*",
        F.sum(sub(x * x)).over(w).alias(f"{p}s2"),
        F.sum(sub(x * x * x)).over(w).alias(f"{p}s3"),
        F.sum(sub(x * dy)).over(w).alias(f"{p}sxy"),
    )
    df = df.withColumns(
        {
            f"{p}b1": F.col(f"{p}sxy") / F.col(f"{p}s2"),
            f"{p}c1": F.col(f"{p}s3") / F.col(f"{p}s2"),
        }
    )
    q = quadratic_term(x, F.col(f"{p}n"), F.col(f"{p}s2"), F.col(f"{p}c1"))
    df = df.select(
        "*",
        F.sum(sub(q * q)).over(w).alias(f"{p}qq"),
        F.sum(sub(q * dy)).over(w).alias(f"{p}sqy"),
    )
    df = df.withColumn(f"{p}b2", F.col(f"{p}sqy") / F.col(f"{p}qq"))
    lin = F.col(f"{p}ybar") + F.col(f"{p}b1") * x
    df = df.withColumns({f"{p}lin": lin, f"{p}quad": lin + F.col(f"{p}b2") * q})
    r_lin = F.col("value") - F.col(f"{p}lin")
    r_quad = F.col("value") - F.col(f"{p}quad")
    return df.select(
        "*",
        F.sum(sub(r_lin * r_lin)).over(w).alias(f"{p}sse_lin"),
        F.sum(sub(r_quad * r_quad)).over(w).alias(f"{p}sse_quad"),
    ).drop(f"{p}s3", f"{p}sxy", f"{p}sqy")


def running_trends(points: DataFrame, prefix: str, keys=SERIES_KEYS, time: str = "year") -> DataFrame:
    """Add the statistics of :func:`fit_trends` for the points up to and including each row.

    One set of running sums serves all rows.  Periods count from the series'
    first one, so their powers are small whole numbers that add up exactly,
    and values are taken relative to the first, which keeps the sums small.
    """
    series = Window.partitionBy(*keys).orderBy(time)
    so_far = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    u = (F.col(time) - F.first(time).over(so_far)).cast("double")
    v = F.col("value") - F.first("value").over(so_far)
    df = points.withColumns({"__u": u, "__v": v})
    u, v = F.col("__u"), F.col("__v")
    terms = {"su": u, "su2": u * u, "su3": u * u * u, "su4": u * u * u * u, "sv": v, "suv": u * v, "su2v": u * u * v, "sv2": v * v}
    df = df.withColumns({"__n": F.count(F.lit(1)).over(so_far), **{f"__{name}": F.sum(term).over(so_far) for name, term in terms.items()}})

    n, su, su2, su3, su4, sv, suv, su2v, sv2 = (F.col(f"__{name}") for name in ("n", "su", "su2", "su3", "su4", "sv", "suv", "su2v", "sv2"))
    m, w = su / n, sv / n
    # Moments about the means; a single period has no slope and two have no curve.
    df = df.withColumns({
        "__s2": su2 - n * m * m, "__s3": su3 - 3 * m * su2 + 2 * n * m * m * m,
        "__s4": su4 - 4 * m * su3 + 6 * m * m * su2 - 3 * n * m * m * m * m,
        "__sxy": suv - m * sv, "__sx2y": su2v - 2 * m * suv + m * m * sv - w * (su2 - n * m * m), "__syy": sv2 - n * w * w,
    })
    s2, s3, s4, sxy, sx2y, syy = (F.col(f"__{name}") for name in ("s2", "s3", "s4", "sxy", "sx2y", "syy"))
    df = df.withColumns({"__b1": F.try_divide(sxy, s2), "__c1": F.try_divide(s3, s2)})
    b1, c1 = F.col("__b1"), F.col("__c1")
    df = df.withColumns({"__qq": F.when(n > 2, s4 - s2 * s2 / n - c1 * s3), "__sqy": sx2y - c1 * sxy})
    df = df.withColumn("__b2", F.try_divide("__sqy", "__qq"))
    stats = {
        "n": n, "xbar": F.col(time) - F.col("__u") + m, "ybar": F.col("value") - F.col("__v") + w, "s2": s2, "c1": c1, "b1": b1,
        "qq": F.col("__qq"), "b2": F.col("__b2"), "sse_lin": F.greatest(syy - b1 * sxy, F.lit(0.0)),
        "sse_quad": F.greatest(syy - b1 * sxy - F.col("__b2") * F.col("__sqy"), F.lit(0.0)),
    }
    return df.select(*points.columns, *(stats[name].alias(f"{prefix}{name}") for name in TREND_STATS))


def quadratic_term(x: Column, n: Column, s2: Column, c1: Column) -> Column:
    """Quadratic basis value orthogonal to the constant and the centred line."""
    return x * x - s2 / n - c1 * x


TREND_STATS = ("n", "xbar", "ybar", "s2", "c1", "b1", "qq", "b2", "sse_lin", "sse_quad")


def trend_prediction(stats_prefix: str, model: str, time_col: Column) -> tuple[Column, Column]:
    """Point prediction and 95% prediction-interval margin at ``time_col``.

    ``model`` is ``linear`` or ``quadratic``; the per-series statistics are
    read from columns named ``{stats_prefix}<stat>``.
    """
    p = stats_prefix
    n = F.col(f"{p}n")
    x = time_col - F.col(f"{p}xbar")
    lin = F.col(f"{p}ybar") + F.col(f"{p}b1") * x
    h = F.lit(1.0) / n + x * x / F.col(f"{p}s2")
    if model == "linear":
        df = n - 2
        sse = F.col(f"{p}sse_lin")
        pred = lin
    elif model == "quadratic":
        q = quadratic_term(x, n, F.col(f"{p}s2"), F.col(f"{p}c1"))
        df = n - 3
        sse = F.col(f"{p}sse_quad")
        pred = lin + F.col(f"{p}b2") * q
        h = h + q * q / F.col(f"{p}qq")
    else:
        raise ValueError(f"unknown trend model: {model}")
    s = F.sqrt(sse / df)
    margin = t_quantile_975(df.cast("int")) * s * F.sqrt(1 + h)
    return pred, margin
