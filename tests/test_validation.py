from panelcast.operators.validation import contract_problems, forecast_rules, panel_rules, validation_summary

FORECAST = (
    "region string, profession string, year int, predicted_supply double, lower double, upper double, "
    "selected_model string, holdout_rmse double, holdout_points int, model_warning_count int, "
    "calibration_addon double, calibration_source string, interval_target double, uncertainty_width double"
)
GOOD = ("A", "B", 2030, 10.0, 8.0, 12.0, "linear", 1.0, 2, 0, 0.5, "holdout_abs_error_q90", 0.95, 4.0)


def rules(df):
    return {r["rule"]: r["violations"] for r in df.collect()}


def test_panel_rules(spark):
    df = spark.createDataFrame(
        [(2020, "a", "b", 1.0), (None, "a", "b", 1.0), (2021, "a", "b", -2.0), (2021, "a", "b", None)],
        "year int, region string, profession string, workforce_supply double",
    )
    assert rules(panel_rules(df)) == {"not_empty": 0, "null_year": 1, "negative_supply": 1}
    assert rules(panel_rules(df.limit(0))) == {"not_empty": 1, "null_year": 0, "negative_supply": 0}


def test_each_forecast_rule_fires_on_one_bad_row(spark):
    bad_rows = {
        "null_predicted_supply": GOOD[:3] + (None,) + GOOD[4:],
        "upper_below_lower": GOOD[:4] + (12.0, 8.0) + GOOD[6:],
        "prediction_outside_bounds": GOOD[:3] + (20.0,) + GOOD[4:],
        "negative_uncertainty_width": GOOD[:13] + (-1.0,),
        "negative_model_warning_count": GOOD[:9] + (-1,) + GOOD[10:],
        "negative_calibration_addon": GOOD[:10] + (-0.1,) + GOOD[11:],
        "interval_target_out_of_range": GOOD[:12] + (1.0,) + GOOD[13:],
        "null_selected_model": GOOD[:6] + (None,) + GOOD[7:],
        "null_calibration_source": GOOD[:11] + (None,) + GOOD[12:],
    }
    clean = rules(forecast_rules(spark.createDataFrame([GOOD], FORECAST)))
    assert set(clean.values()) == {0} and len(clean) == 16
    for rule, row in bad_rows.items():
        got = rules(forecast_rules(spark.createDataFrame([GOOD, row], FORECAST)))
        assert got[rule] == 1, rule
        others = {k: v for k, v in got.items() if k != rule and v}
        if rule == "upper_below_lower":
            assert others == {"prediction_outside_bounds": 1}
        else:
            assert others == {}, (rule, others)
    assert rules(forecast_rules(spark.createDataFrame([], FORECAST)))["not_empty"] == 1


def test_contract_and_summary(spark):
    panel = spark.createDataFrame([(2020, "a", "b", 1.0)], "year int, region string, profession string, workforce_supply double")
    forecast = spark.createDataFrame([GOOD], FORECAST)
    quality = spark.createDataFrame([("w", 1)], "dataset string, rows_before long")
    outputs = {"analytical": panel, "quality": quality, "regression": panel, "forecast": forecast}
    assert contract_problems(spark, outputs).count() == 0
    broken = dict(outputs, analytical=panel.drop("profession"), quality=None, forecast=forecast.limit(0))
    got = {(r["output"], r["problem"]) for r in contract_problems(spark, broken, regression_skipped=True).collect()}
    assert got == {
        ("analytical", "missing columns: profession"),
        ("quality", "missing"),
        ("regression", "skipped"),
        ("forecast", "empty"),
    }
    ok = validation_summary(spark, outputs).first()
    assert ok["passed"] and ok["errors"] == [] and ok["forecast_rows"] == 1 and ok["first_forecast_year"] == 2030
    bad = validation_summary(spark, broken, regression_skipped=True).first()
    assert not bad["passed"] and bad["analytical_rows"] is None and len(bad["errors"]) == 4


def test_covariates_once_per_region(spark):
    from panelcast.operators.reports import supply_vs_demand, supply_vs_population

    panel = spark.createDataFrame(
        [(2020, "a", "p1", 1.0, 100.0, 5.0), (2020, "a", "p2", 2.0, 100.0, 5.0), (2020, "b", "p1", 3.0, 50.0, None)],
        "year int, region string, profession string, workforce_supply double, population double, demand_indicator double",
    )
    assert supply_vs_population(panel).first()["demand_proxy"] == 250.0
    assert supply_vs_population(panel, per_region=True).first()["demand_proxy"] == 150.0
    assert supply_vs_demand(panel).first()["demand"] == 10.0
    row = supply_vs_demand(panel, per_region=True).first()
    assert (row["supply"], row["demand"]) == (6.0, 5.0)
