"""The full refresh: landed files to validated panel, regression and forecasts.

Stages run in order and communicate only through the tables they write, so
a stage can be skipped on restart by reading its predecessors' tables:

1. ``prepare``: population indicators, area demand, projected supply;
2. ``clean``: the manifest datasets and the quality report (table and JSON);
3. ``integrate``: the analytical panel;
4. ``regression``: pooled regression predictions and the fit status;
5. ``forecast``: forecasts and per-candidate diagnostics;
6. ``validate``: the validation summary of this run's outputs.

Every run writes its tables to a folder of its own, and an append-only log
records each finished stage with the run's id and a fingerprint of its input
files.  The entry of the ``validate`` stage commits the run: from then on its
tables replace those of the run before, all at once, so readers in any
session find whole runs only.  A run without that entry is unfinished, and
``resume=True`` continues it from its first unfinished stage, unless an input
file has changed since it began.  A stage failure raises and no later stage runs.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import regression as reg
from panelcast.operators import validation
from panelcast.operators.forecast import diagnostic_rows, forecast_rows, series_models
from panelcast.operators.panel import integrate_panel
from panelcast.plans import prepare as prep
from panelcast.session import input_fingerprint, materialize, table_path, write_table
from panelcast.sources.manifest import DatasetSpec, run_manifest
from panelcast.sources.quality_json import write_quality_json
from panelcast.sources.tables import read_table

STAGES = ("prepare", "clean", "integrate", "regression", "forecast", "validate")


LOG_SCHEMA = "run_id string, stage string, seq long, inputs string"


class Refresh:
    """One refresh run of the landed files in ``folder``, kept with all others under ``out_dir``."""

    def __init__(self, spark: SparkSession, folder: str, out_dir: str, resume: bool = True):
        self.spark = spark
        self.folder = folder
        self.base = out_dir.rstrip("/")
        self.log_path = f"{self.base}/_stage_log"
        self.inputs = input_fingerprint(spark, folder)
        self.run_id, self.done = self._open_run(resume)
        self.out = f"{self.base}/run-{self.run_id}"

    @classmethod
    def latest(cls, spark: SparkSession, folder: str, out_dir: str) -> Refresh:
        """The latest finished run of the files as they are now; without one, a new run made to the end."""
        run = cls(spark, folder, out_dir, resume=True)
        finished = run._finished()
        if finished is None:
            run.run()
        else:
            run.run_id, run.done, run.out = finished, set(STAGES), f"{run.base}/run-{finished}"
        return run

    # -- stage log ---------------------------------------------------------
    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).json(self.log_path)
        except AnalysisException:
            return None

    def _finished(self) -> str | None:
        """Id of the last run that finished on the present input files."""
        log = self._log()
        if log is None:
            return None
        done = log.where((F.col("stage") == STAGES[-1]) & (F.col("inputs") == self.inputs))
        return done.agg(F.max_by("run_id", "seq")).first()[0]

    def _open_run(self, resume: bool) -> tuple[str, set[str]]:
        log = self._log()
        if resume and log is not None:
            last = log.orderBy(F.col("seq").desc()).limit(1).collect()
            if last and last[0]["inputs"] == self.inputs:
                run_id = last[0]["run_id"]
                stages = {r["stage"] for r in log.filter(F.col("run_id") == run_id).select("stage").collect()}
                if "validate" not in stages:
                    return run_id, stages
        return uuid.uuid4().hex, set()

    def _record(self, stage: str) -> None:
        seq = self.spark.sql("select unix_micros(current_timestamp()) as s").first()["s"]
        self.spark.createDataFrame(
            [(self.run_id, stage, int(seq), self.inputs)], LOG_SCHEMA
        ).write.mode("append").json(self.log_path)
        self.done.add(stage)

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    # -- stages ------------------------------------------------------------
    def prepare(self) -> None:
        write_table(prep.population_indicators(self.spark, self.folder), self.path("population_indicators"))
        write_table(prep.area_demand(self.spark, self.folder), self.path("demand_indicators"))
        population = self.read("population_indicators")
        counts = read_table(
            self.spark, self.folder, "practitioner_counts",
            ["LHA", "HA", "FISCAL_YEAR", "GP_DOCTORS", "SPEC_DOCTORS", "SUPP_DOCTORS"],
        )
        authorities = read_table(self.spark, self.folder, "authorities")
        from panelcast.operators import prepare as ops

        ratios = ops.base_year_ratios(ops.base_headcount(counts, authorities), population)
        write_table(ops.project_supply(population, ratios), self.path("projected_supply"))

    def clean(self) -> None:
        specs = [
            DatasetSpec(
                "workforce", "frame", frame=read_table(self.spark, self.folder, "workforce_returns"), order="record_no"
            ),
            DatasetSpec(
                "population", "frame",
                frame=self.read("population_indicators").withColumnRenamed("population_total", "population"),
            ),
            DatasetSpec(
                "demand", "frame",
                frame=self.read("demand_indicators").withColumnRenamed("demand_index", "demand_indicator"),
            ),
        ]
        _, quality = run_manifest(self.spark, specs, out_dir=self.path("clean"))
        quality = write_table(quality, self.path("quality"))
        write_quality_json(quality, self.path("quality_report_json"))

    def integrate(self) -> None:
        panel = integrate_panel(
            self.read("clean/workforce_clean"), self.read("clean/population_clean"), self.read("clean/demand_clean")
        )
        write_table(panel, self.path("analytical_panel"))

    def regression(self) -> None:
        panel = self.read("analytical_panel")
        fit = reg.pooled_fit(panel)
        write_table(reg.fit_status(panel), self.path("regression_status"))
        write_table(reg.predictions(fit), self.path("regression_predictions"))

    def forecast(self) -> None:
        models = materialize(series_models(self.read("analytical_panel")))
        write_table(forecast_rows(models), self.path("forecast"))
        write_table(diagnostic_rows(models), self.path("forecast_diagnostics"))

    def outputs(self) -> tuple[dict[str, DataFrame | None], bool]:
        found: dict[str, DataFrame | None] = {}
        for name, table in (
            ("analytical", "analytical_panel"),
            ("quality", "quality"),
            ("regression", "regression_predictions"),
            ("forecast", "forecast"),
        ):
            try:
                found[name] = self.read(table)
            except AnalysisException:
                found[name] = None
        try:
            skipped = self.read("regression_status").first()["status"] == "skipped"
        except AnalysisException:
            skipped = False
        return found, skipped

    def validate(self) -> None:
        outputs, skipped = self.outputs()
        summary = validation.validation_summary(self.spark, outputs, skipped)
        write_table(summary, self.path("validation_summary"))

    def run(self, stop_after: str | None = None) -> DataFrame:
        for stage in STAGES:
            if stage in self.done:
                continue
            getattr(self, stage)()
            self._record(stage)
            if stage == stop_after:
                break
        return self.read("validation_summary") if "validate" in self.done else None


def refresh_folder(spark: SparkSession, folder: str) -> str:
    """Run folder of the refreshes of one input folder (tagged by a hash of its path)."""
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return table_path(spark, "refresh", tag)


def full_refresh(spark: SparkSession, folder: str, fail_on_invalid: bool = False) -> DataFrame:
    """Run (or resume) the staged refresh and return its validation summary.

    With ``fail_on_invalid`` a failed gate raises with the error list, for
    schedulers that act on a failed job; by default the summary row is
    returned either way, so the failures can be read.
    """
    summary = Refresh(spark, folder, refresh_folder(spark, folder), resume=True).run()
    return validation.require_valid(summary) if fail_on_invalid else summary


def latest_outputs(spark: SparkSession, folder: str) -> tuple[dict[str, DataFrame | None], bool]:
    """Outputs of the latest finished refresh of the files as they are now, and whether its regression was skipped."""
    return Refresh.latest(spark, folder, refresh_folder(spark, folder)).outputs()


def output_contract_check(spark: SparkSession, folder: str) -> DataFrame:
    """Problems of the run's four outputs; no rows when all exist, are non-empty and complete.

    Checks the latest finished refresh of the files in ``folder`` as they are
    now, whichever session ran it; if there is none, one is run first.
    """
    outputs, skipped = latest_outputs(spark, folder)
    return validation.contract_problems(spark, outputs, skipped)


def validate_refresh_run(spark: SparkSession, folder: str, fail_on_invalid: bool = False) -> DataFrame:
    """Validation summary of the outputs that :func:`output_contract_check` judges (contract gate, then rules).

    ``fail_on_invalid`` raises with the error list when a gate fails.
    """
    outputs, skipped = latest_outputs(spark, folder)
    summary = validation.validation_summary(spark, outputs, skipped)
    return validation.require_valid(summary) if fail_on_invalid else summary
