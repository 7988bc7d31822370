"""Backtested model selection and calibrated forecasts for every series.

For each series with at least four periods:

1. hold out its last 4, 3, 2, 1 or 0 points (by length) and fit the
   candidates on the rest: the line always, the quadratic and Holt when
   training has five or more points;
2. score each candidate by holdout RMSE (in-sample RMSE when nothing is held
   out); the lowest score wins, ties going to linear, then quadratic, then Holt;
3. take the 0.9 quantile of the winner's absolute holdout errors (else of its
   training residuals, else 1e-6) as the interval add-on;
4. refit the winner on all points, forecast the next periods, widen both
   margins by the add-on and clamp: prediction >= 0, lower >= 0,
   upper >= prediction.

The plan has a single shuffle by series key after the period totals: trend
moments are windows over that partitioning, the per-series summary is an
aggregate on the same keys, and Holt runs once per batch of series in an
Arrow UDF.  Nothing per series passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.arrays import array_quantile, array_rms
from panelcast.operators import holt
from panelcast.operators.series import (
    HORIZON,
    MAX_HOLDOUT,
    MIN_POINTS,
    SERIES_KEYS,
    future_periods,
    holdout_size,
    series_points,
    series_values,
)
from panelcast.operators.trend import TREND_STATS, fit_trends, running_trends, trend_prediction
from panelcast.session import materialize

MODELS = ("linear", "quadratic", "holt_winters")
CALIBRATION_QUANTILE = 0.9
MIN_CALIBRATION_ADDON = 1e-6
INTERVAL_TARGET = 0.95
# Added to the score of a candidate whose fit gave a warning, so that any other one wins.
WARNING_PENALTY = 1e6
NOT_CONVERGED = "the search for smoothing parameters did not converge"
# Training points a series needs before the quadratic and Holt candidates are fitted.
MIN_TRAIN_FOR_CURVES = 5
# Scores are compared after rounding relative to the series' largest value, so
# rounding noise on an exact fit cannot beat the simpler model.
SCORE_DECIMALS = 9


def _values_array(time: str) -> Column:
    ordered = F.array_sort(F.collect_list(F.struct(F.col(time), F.col("value"))))
    return F.transform(ordered, lambda s: s["value"])


def series_models(
    panel: DataFrame,
    keys=SERIES_KEYS,
    time: str = "year",
    value: str = "workforce_supply",
    models=MODELS,
    min_points: int = MIN_POINTS,
) -> DataFrame:
    """One row per eligible series with every candidate's backtest and refit state."""
    unknown = set(models) - set(MODELS)
    if unknown or "linear" not in models:
        raise ValueError(f"models must include 'linear' and be drawn from {MODELS}")
    pts = series_points(panel, keys, time, value, min_points)
    held = F.col("is_holdout")
    fits = fit_trends(pts, "tr_", subset=~held, keys=keys, time=time)
    fits = fit_trends(fits, "fu_", subset=None, keys=keys, time=time)

    metrics = []
    for model, col in (("lin", "tr_lin"), ("quad", "tr_quad")):
        err = F.col("value") - F.col(col)
        metrics += [
            F.sqrt(F.avg(F.when(held, err * err))).alias(f"{model}_holdout_rmse"),
            F.sqrt(F.avg(F.when(~held, err * err))).alias(f"{model}_insample_rmse"),
            F.percentile(F.when(held, F.abs(err)), CALIBRATION_QUANTILE).alias(f"{model}_holdout_q90"),
            F.percentile(F.when(~held, F.abs(err)), CALIBRATION_QUANTILE).alias(f"{model}_residual_q90"),
        ]
    summary = fits.groupBy(*keys).agg(
        F.first("n_points").alias("n_points"),
        F.first("holdout_points").alias("holdout_points"),
        F.max(time).alias("last_period"),
        *[F.first(f"{p}{s}").alias(f"{p}{s}") for p in ("tr_", "fu_") for s in TREND_STATS],
        *metrics,
        _values_array(time).alias("values"),
    )

    summary = _with_attempts(summary, models)
    if "holt_winters" in models:
        train_values = F.slice("values", 1, F.col("n_train"))
        summary = summary.withColumns(
            {
                "tr_holt": holt.fit_holt(F.when(F.col("holt_try"), train_values)),
                "fu_holt": holt.fit_holt(F.when(F.col("holt_try"), F.col("values"))),
            }
        )
        tr_run = holt.holt_fold(train_values, F.col("tr_holt.alpha"), F.col("tr_holt.beta"))
        fu_run = holt.holt_fold(F.col("values"), F.col("fu_holt.alpha"), F.col("fu_holt.beta"))
        summary = summary.withColumns(
            {
                "tr_holt_run": F.when(F.col("tr_holt").isNotNull(), tr_run),
                "fu_holt_run": F.when(F.col("fu_holt").isNotNull(), fu_run),
            }
        )
    return _choose_model(summary, models)


def _with_attempts(summary: DataFrame, models) -> DataFrame:
    """Add the size of the training part and which curves it is long enough for."""
    n_train = F.col("n_points") - F.col("holdout_points")
    return summary.withColumns(
        {
            "n_train": n_train,
            "quad_avail": F.lit("quadratic" in models) & (n_train >= MIN_TRAIN_FOR_CURVES),
            "holt_try": F.lit("holt_winters" in models) & (n_train >= MIN_TRAIN_FOR_CURVES),
        }
    )


def _choose_model(summary: DataFrame, models) -> DataFrame:
    """Score the fitted candidates of every row and add the winner with its calibration.

    The fits are checkpointed first, so that no search runs twice and the
    optimizer does not copy their expressions into every use.
    """
    summary = materialize(summary)
    if "holt_winters" in models:
        k = F.col("holdout_points")
        errors = F.when(
            k > 0,
            F.transform(
                F.sequence(F.lit(1), F.greatest(k, F.lit(1))),
                lambda h: F.element_at(F.col("values"), F.col("n_train") + h)
                - (F.col("tr_holt_run.level") + h * F.col("tr_holt_run.trend")),
            ),
        ).otherwise(F.array().cast("array<double>"))
        resid = F.col("tr_holt_run.residuals")
        summary = summary.withColumns(
            {
                "holt_avail": F.col("holt_try") & F.col("tr_holt").isNotNull(),
                "holt_holdout_rmse": array_rms(errors),
                "holt_insample_rmse": array_rms(resid),
                "holt_holdout_q90": array_quantile(F.transform(errors, F.abs), CALIBRATION_QUANTILE),
                "holt_residual_q90": array_quantile(F.transform(resid, F.abs), CALIBRATION_QUANTILE),
                "holt_sigma": holt.holt_sigma(F.col("fu_holt_run.residuals"), F.col("values")),
            }
        )
    else:
        summary = summary.withColumns(
            {
                "holt_avail": F.lit(False),
                **{
                    c: F.lit(None).cast("double")
                    for c in (
                        "holt_holdout_rmse",
                        "holt_insample_rmse",
                        "holt_holdout_q90",
                        "holt_residual_q90",
                        "holt_sigma",
                    )
                },
            }
        )

    # A failed Holt fit is not a candidate.
    candidates = {
        "linear": ("lin", F.lit(True), 0),
        "quadratic": ("quad", F.col("quad_avail"), 1),
        "holt_winters": ("holt", F.col("holt_avail"), 2),
    }
    # Only the Holt fit is a search, which may end early; the trends are closed forms.
    warnings = F.when(F.col("tr_holt.converged"), 0).otherwise(1) if "holt_winters" in models else F.lit(0)
    warning_penalty = F.when(warnings > 0, WARNING_PENALTY).otherwise(0.0)
    scored = {}
    for name, (short, avail, _) in candidates.items():
        score = F.coalesce(F.col(f"{short}_holdout_rmse"), F.col(f"{short}_insample_rmse"))
        scored[name] = F.when(avail, score + warning_penalty if name == "holt_winters" else score)
    summary = summary.withColumns({f"{candidates[m][0]}_score": scored[m] for m in MODELS})
    scale = F.greatest(F.lit(1.0), F.array_max(F.transform("values", F.abs)))
    best = F.least(
        *[
            F.when(
                F.col(f"{short}_score").isNotNull(),
                F.struct(
                    F.round(F.col(f"{short}_score") / scale, SCORE_DECIMALS).alias("score"),
                    F.lit(order).alias("order"),
                    F.lit(name).alias("model"),
                ),
            )
            for name, (short, _, order) in candidates.items()
        ]
    )
    summary = summary.withColumn("selected_model", best["model"])

    def by_winner(suffix: str) -> Column:
        expr = F.lit(None).cast("double")
        for name, (short, _, _) in candidates.items():
            expr = F.when(F.col("selected_model") == name, F.col(f"{short}_{suffix}")).otherwise(expr)
        return expr

    ho_q, res_q = by_winner("holdout_q90"), by_winner("residual_q90")
    summary = summary.withColumns(
        {
            "calibration_addon": F.when(ho_q.isNotNull(), F.greatest(ho_q, F.lit(MIN_CALIBRATION_ADDON)))
            .when(res_q.isNotNull(), F.greatest(res_q, F.lit(MIN_CALIBRATION_ADDON)))
            .otherwise(F.lit(MIN_CALIBRATION_ADDON)),
            "calibration_source": F.when(ho_q.isNotNull(), F.lit("holdout_abs_error_q90"))
            .when(res_q.isNotNull(), F.lit("residual_abs_error_q90"))
            .otherwise(F.lit("epsilon_fallback")),
            "selected_holdout_rmse": by_winner("holdout_rmse"),
            "model_warning_count": F.when(F.col("selected_model") == "holt_winters", warnings).otherwise(0),
            "refit_ok": (
                F.when(F.col("selected_model") == "holt_winters", F.col("fu_holt_run").isNotNull())
                .otherwise(F.lit(True))
                if "holt_winters" in models
                else F.lit(True)
            ),
        }
    )
    diag = []
    for name, (short, avail, _) in candidates.items():
        if name not in models:
            continue
        diag.append(
            F.when(
                avail,
                F.struct(
                    F.lit(name).alias("model"),
                    F.col(f"{short}_holdout_rmse").alias("holdout_rmse"),
                    F.col(f"{short}_insample_rmse").alias("insample_rmse"),
                    (warnings if name == "holt_winters" else F.lit(0)).alias("warning_count"),
                    (warning_penalty if name == "holt_winters" else F.lit(0.0)).alias("warning_penalty"),
                    (F.when(warnings > 0, NOT_CONVERGED).otherwise("") if name == "holt_winters" else F.lit("")).alias("warning_text"),
                    scored[name].cast("double").alias("selection_score"),
                ),
            )
        )
    return summary.withColumn("candidates", F.filter(F.array(*diag), lambda c: c.isNotNull()))


def replayed_models(
    panel: DataFrame, keys=SERIES_KEYS, time: str = "year", value: str = "workforce_supply", models=MODELS
) -> DataFrame:
    """:func:`series_models` for every start of every series: one row per series and ``origin``, the start's last period.

    Sums that run along the series give the trends of all its starts at once,
    and each start is fitted once: it is the full fit of its own origin and
    the training fit of a later one.
    """
    points = series_values(panel, keys, time, value).select(*keys, F.col(time).alias("origin"), "value")
    running = Window.partitionBy(*keys).orderBy("origin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = running_trends(points, "fu_", keys, "origin").withColumns({
        "n_points": F.count(F.lit(1)).over(running).cast("int"),
        "points": F.collect_list(F.struct(F.col("origin").alias("time"), "value")).over(running),
    })
    starts = starts.withColumns({"values": F.transform("points", lambda p: p["value"]), "holdout_points": holdout_size(F.col("n_points"))})
    carried = [f"fu_{s}" for s in TREND_STATS]
    if "holt_winters" in models:
        fit = holt.fit_holt(F.when(F.col("n_points") >= MIN_TRAIN_FOR_CURVES, F.col("values")))
        # Checkpointed, so that the search runs once for each start.
        starts = materialize(starts.withColumn("fu_holt", fit))
        run = holt.holt_fold(F.col("values"), F.col("fu_holt.alpha"), F.col("fu_holt.beta"))
        starts = starts.withColumn("fu_holt_run", F.when(F.col("fu_holt").isNotNull(), run))
        carried += ["fu_holt", "fu_holt_run"]

    # The training part of a start is the start that ends before its held-out points.
    along = Window.partitionBy(*keys).orderBy("origin")
    fitted = F.struct(*carried)
    training = fitted
    for k in range(1, MAX_HOLDOUT + 1):
        training = F.when(F.col("holdout_points") == k, F.lag(fitted, k).over(along)).otherwise(training)
    starts = starts.withColumn("training", training).where(F.col("n_points") >= MIN_POINTS)
    starts = starts.withColumns({"tr_" + c.removeprefix("fu_"): F.col(f"training.{c}") for c in carried})

    starts = _with_attempts(starts.withColumn("last_period", F.col("origin")), models)
    metrics = {}
    for short, model in (("lin", "linear"), ("quad", "quadratic")):
        errors = F.transform("points", lambda p: F.abs(p["value"] - trend_prediction("tr_", model, p["time"])[0]))
        held, trained = F.slice(errors, F.col("n_train") + 1, F.col("holdout_points")), F.slice(errors, 1, F.col("n_train"))
        metrics |= {
            f"{short}_holdout_rmse": array_rms(held), f"{short}_holdout_q90": array_quantile(held, CALIBRATION_QUANTILE),
            f"{short}_insample_rmse": array_rms(trained), f"{short}_residual_q90": array_quantile(trained, CALIBRATION_QUANTILE),
        }
    return _choose_model(starts.withColumns(metrics), models)


def replayed_forecasts(panel: DataFrame, keys=SERIES_KEYS, horizon: int = HORIZON, time: str = "year", models=MODELS) -> DataFrame:
    """Forecast rows as they would have been made at every ``origin``, from the points up to it alone."""
    return forecast_rows(materialize(replayed_models(panel, keys, time, models=models)), (*keys, "origin"), horizon, time)


def interval_backtest(panel: DataFrame, keys=SERIES_KEYS, horizon: int = HORIZON, time: str = "year") -> DataFrame:
    """Error and coverage of all replayed forecasts whose true value is known, per winning model and steps ahead."""
    panel = materialize(series_values(panel, keys, time).withColumnRenamed("value", "workforce_supply"))
    known = panel.withColumnRenamed("workforce_supply", "value")
    error = F.col("predicted_supply") - F.col("value")
    return (
        replayed_forecasts(panel, keys, horizon, time).join(known, [*keys, time])
        .groupBy("selected_model", (F.col(time) - F.col("origin")).cast("int").alias("horizon"))
        .agg(
            F.count("*").alias("points"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(error).alias("bias"),
            F.avg(F.col("value").between(F.col("lower"), F.col("upper")).cast("double")).alias("coverage"),
            F.avg("uncertainty_width").alias("mean_width"),
        )
    )


def _widen_and_clamp(pred: Column, margin: Column, addon: Column) -> dict[str, Column]:
    m = F.greatest(margin, F.lit(0.0)) + addon
    lower = pred - m
    upper = pred + m
    p2 = F.greatest(pred, F.lit(0.0))
    l2 = F.greatest(lower, F.lit(0.0))
    u2 = F.greatest(upper, p2)
    ok = pred.isNotNull() & margin.isNotNull()
    return {
        "predicted_supply": F.when(ok, p2),
        "lower": F.when(ok, l2),
        "upper": F.when(ok, u2),
        "uncertainty_width": F.when(ok, F.greatest(u2 - l2, F.lit(0.0))),
    }


def forecast_rows(models_df: DataFrame, keys=SERIES_KEYS, horizon: int = HORIZON, time: str = "year") -> DataFrame:
    """Calibrated forecast rows of the selected model for the next ``horizon`` periods."""
    steps = future_periods(models_df.filter(F.col("refit_ok")), horizon, last="last_period", time=time)
    t = F.col(time).cast("double")
    step = F.col("step")
    lin_p, lin_m = trend_prediction("fu_", "linear", t)
    quad_p, quad_m = trend_prediction("fu_", "quadratic", t)
    if "fu_holt_run" in models_df.columns:
        holt_p, holt_m = holt.holt_forecast(
            F.col("fu_holt_run.level"), F.col("fu_holt_run.trend"), F.col("holt_sigma"), step
        )
    else:
        holt_p = holt_m = F.lit(None).cast("double")
    sel = F.col("selected_model")
    pred = F.when(sel == "linear", lin_p).when(sel == "quadratic", quad_p).when(sel == "holt_winters", holt_p)
    margin = F.when(sel == "linear", lin_m).when(sel == "quadratic", quad_m).when(sel == "holt_winters", holt_m)
    out = steps.withColumns(_widen_and_clamp(pred, margin, F.col("calibration_addon")))
    return out.select(
        *keys,
        F.col(time).cast("int").alias(time),
        "predicted_supply",
        "lower",
        "upper",
        "selected_model",
        F.col("selected_holdout_rmse").alias("holdout_rmse"),
        F.col("holdout_points").cast("int").alias("holdout_points"),
        F.col("model_warning_count").cast("int").alias("model_warning_count"),
        "calibration_addon",
        "calibration_source",
        F.lit(INTERVAL_TARGET).alias("interval_target"),
        "uncertainty_width",
    )


def diagnostic_rows(models_df: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """One row per series and candidate: errors, warnings, score and selection."""
    rows = models_df.filter(F.col("refit_ok")).select(
        *keys,
        "holdout_points",
        "selected_model",
        "calibration_addon",
        "calibration_source",
        F.explode("candidates").alias("c"),
    )
    chosen = F.col("c.model") == F.col("selected_model")
    return rows.select(
        *keys,
        F.col("c.model").alias("model"),
        F.col("holdout_points").cast("int").alias("holdout_points"),
        F.col("c.holdout_rmse").alias("holdout_rmse"),
        F.col("c.insample_rmse").alias("insample_rmse"),
        F.col("c.warning_count").alias("warning_count"),
        F.col("c.warning_penalty").alias("warning_penalty"),
        F.col("c.warning_text").alias("warning_text"),
        F.col("c.selection_score").alias("selection_score"),
        chosen.alias("selected"),
        F.when(chosen, F.col("calibration_addon")).alias("calibration_addon"),
        F.when(chosen, F.col("calibration_source")).alias("calibration_source"),
    )


def trend_forecast(
    panel: DataFrame,
    model: str,
    keys=SERIES_KEYS,
    horizon: int = HORIZON,
    time: str = "year",
    value: str = "workforce_supply",
) -> DataFrame:
    """Unclamped linear or quadratic trend over all points with a 95% prediction interval."""
    min_points = 4 if model == "linear" else 5
    pts = series_points(panel, keys, time, value, min_points)
    fits = fit_trends(pts, "fu_", keys=keys, time=time)
    summary = fits.groupBy(*keys).agg(
        F.max(time).alias("last_period"),
        *[F.first(f"fu_{s}").alias(f"fu_{s}") for s in TREND_STATS],
    )
    steps = future_periods(summary, horizon, last="last_period", time=time)
    pred, margin = trend_prediction("fu_", model, F.col(time).cast("double"))
    return steps.select(
        *keys,
        F.col(time).cast("int").alias(time),
        pred.alias("predicted_supply"),
        (pred - margin).alias("lower"),
        (pred + margin).alias("upper"),
    )


def holt_series_forecast(
    panel: DataFrame,
    alpha: float | None = None,
    beta: float | None = None,
    keys=SERIES_KEYS,
    horizon: int = HORIZON,
    time: str = "year",
    value: str = "workforce_supply",
    min_points: int = MIN_POINTS,
) -> DataFrame:
    """Holt forecast over all points with a normal band.

    With ``alpha`` and ``beta`` given the recurrence is a pure SQL fold;
    without them the parameters are fitted per series (and reported).
    """
    pts = series_points(panel, keys, time, value, min_points)
    summary = pts.groupBy(*keys).agg(F.max(time).alias("last_period"), _values_array(time).alias("values"))
    if alpha is None or beta is None:
        # Checkpointed before the filter, which would otherwise run the fit a second time.
        summary = materialize(summary.withColumn("fit", holt.fit_holt(F.col("values")))).filter(F.col("fit").isNotNull())
        a, b = F.col("fit.alpha"), F.col("fit.beta")
    else:
        a, b = F.lit(float(alpha)), F.lit(float(beta))
    summary = summary.withColumns({"alpha": a, "beta": b})
    summary = summary.withColumn("run", holt.holt_fold(F.col("values"), F.col("alpha"), F.col("beta")))
    summary = summary.withColumn("sigma", holt.holt_sigma(F.col("run.residuals"), F.col("values")))
    steps = future_periods(summary, horizon, last="last_period", time=time)
    pred, margin = holt.holt_forecast(F.col("run.level"), F.col("run.trend"), F.col("sigma"), F.col("step"))
    cols = [
        *keys,
        F.col(time).cast("int").alias(time),
        pred.alias("predicted_supply"),
        (pred - margin).alias("lower"),
        (pred + margin).alias("upper"),
    ]
    if alpha is None or beta is None:
        cols += [F.col("alpha"), F.col("beta")]
    return steps.select(*cols)
