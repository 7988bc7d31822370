"""Output rules: contract checks and row-level rules for the panel and forecast.

Each rule set runs as one aggregation that counts the offending rows of
every rule at once, then unpivots to one row per rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PANEL_REQUIRED = ("year", "region", "profession", "workforce_supply")
FORECAST_REQUIRED = (
    "region",
    "profession",
    "year",
    "predicted_supply",
    "lower",
    "upper",
    "selected_model",
    "model_warning_count",
    "calibration_addon",
    "calibration_source",
    "interval_target",
    "uncertainty_width",
)
FORECAST_NUMERIC = (
    "predicted_supply",
    "lower",
    "upper",
    "uncertainty_width",
    "model_warning_count",
    "calibration_addon",
    "interval_target",
)
FORECAST_TEXT = ("selected_model", "calibration_source")
OUTPUTS = ("analytical", "quality", "regression", "forecast")
REQUIRED_COLUMNS = {"analytical": PANEL_REQUIRED, "forecast": FORECAST_REQUIRED}

RULES_SCHEMA = "rule string, violations bigint, passed boolean"


def _rule_table(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    counts = df.agg(*[c.cast("bigint").alias(f"r{i}") for i, (_, c) in enumerate(rules)])
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").alias("violations"))
                for i, (name, _) in enumerate(rules)
            ]
        )
    )
    return counts.select(stacked.alias("r")).select(
        "r.rule", "r.violations", (F.col("r.violations") == 0).alias("passed")
    )


def panel_rules(panel: DataFrame) -> DataFrame:
    """``not_empty``, ``null_year`` and ``negative_supply`` (null supply passes)."""
    return _rule_table(
        panel,
        [
            ("not_empty", F.when(F.count(F.lit(1)) == 0, 1).otherwise(0)),
            ("null_year", F.count_if(F.col("year").isNull())),
            ("negative_supply", F.count_if(F.col("workforce_supply") < 0)),
        ],
    )


def forecast_rules(forecast: DataFrame) -> DataFrame:
    """Completeness, ordering and range rules of the forecast table."""
    num = {c: F.col(c).try_cast("double") for c in FORECAST_NUMERIC}
    rules: list[tuple[str, Column]] = [("not_empty", F.when(F.count(F.lit(1)) == 0, 1).otherwise(0))]
    for c in FORECAST_NUMERIC:
        rules.append((f"null_{c}", F.count_if(num[c].isNull() | F.isnan(num[c]))))
    for c in FORECAST_TEXT:
        rules.append((f"null_{c}", F.count_if(F.col(c).isNull())))
    rules += [
        ("upper_below_lower", F.count_if(num["upper"] < num["lower"])),
        (
            "prediction_outside_bounds",
            F.count_if((num["predicted_supply"] < num["lower"]) | (num["predicted_supply"] > num["upper"])),
        ),
        ("negative_uncertainty_width", F.count_if(num["uncertainty_width"] < 0)),
        ("negative_model_warning_count", F.count_if(num["model_warning_count"] < 0)),
        ("negative_calibration_addon", F.count_if(num["calibration_addon"] < 0)),
        (
            "interval_target_out_of_range",
            F.count_if((num["interval_target"] <= 0) | (num["interval_target"] >= 1)),
        ),
    ]
    return _rule_table(forecast, rules)


def contract_problems(
    spark: SparkSession,
    outputs: dict[str, DataFrame | None],
    regression_skipped: bool = False,
) -> DataFrame:
    """One row per problem of this run's outputs: missing, empty, skipped or missing columns."""
    problems: list[tuple[str, str]] = []
    for name in OUTPUTS:
        df = outputs.get(name)
        if df is None:
            problems.append((name, "missing"))
            continue
        if name == "regression" and regression_skipped:
            problems.append((name, "skipped"))
            continue
        if df.isEmpty():
            problems.append((name, "empty"))
        need = REQUIRED_COLUMNS.get(name, ())
        absent = [c for c in need if c not in df.columns]
        if absent:
            problems.append((name, "missing columns: " + ", ".join(absent)))
    return spark.createDataFrame(problems, "output string, problem string")


def validation_summary(
    spark: SparkSession,
    outputs: dict[str, DataFrame | None],
    regression_skipped: bool = False,
) -> DataFrame:
    """Gate a run: the contract first, then panel and forecast rules.

    On success reports panel and forecast row counts and the forecast year
    range; otherwise those are null and ``errors`` lists every failure of
    the failing gate.
    """
    problems = contract_problems(spark, outputs, regression_skipped).collect()
    errors = [f"{p['output']}: {p['problem']}" for p in problems]
    if not errors:
        failed = panel_rules(outputs["analytical"]).unionByName(forecast_rules(outputs["forecast"]))
        errors = [r["rule"] for r in failed.filter(~F.col("passed")).collect()]
    if errors:
        return spark.createDataFrame(
            [(False, errors, None, None, None, None)],
            "passed boolean, errors array<string>, analytical_rows bigint, forecast_rows bigint, "
            "first_forecast_year int, last_forecast_year int",
        )
    panel_rows = outputs["analytical"].count()
    stats = outputs["forecast"].agg(
        F.count(F.lit(1)).alias("n"), F.min("year").alias("lo"), F.max("year").alias("hi")
    ).first()
    return spark.createDataFrame(
        [(True, [], panel_rows, stats["n"], stats["lo"], stats["hi"])],
        "passed boolean, errors array<string>, analytical_rows bigint, forecast_rows bigint, "
        "first_forecast_year int, last_forecast_year int",
    )


def require_valid(summary: DataFrame) -> DataFrame:
    """Raise with the error list when the validation summary did not pass."""
    row = summary.first()
    if not row["passed"]:
        raise ValueError("validation failed: " + "; ".join(row["errors"]))
    return summary
