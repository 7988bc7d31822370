from pyspark.sql import functions as F

from panelcast.plans.refresh import STAGES, Refresh


def test_refresh_resumes_from_first_unfinished_stage(spark, scratch, data_dir):
    folder = f"{data_dir}/sf0.001"
    first = Refresh(spark, folder, f"{scratch}/refresh", resume=True)
    assert first.run(stop_after="integrate") is None
    assert first.done == {"prepare", "clean", "integrate"}
    resumed = Refresh(spark, folder, f"{scratch}/refresh", resume=True)
    assert resumed.run_id == first.run_id and resumed.done == {"prepare", "clean", "integrate"}
    summary = resumed.run().first()
    log = spark.read.json(f"{scratch}/refresh/_stage_log")
    assert log.filter(F.col("run_id") == first.run_id).count() == len(STAGES)
    assert summary["forecast_rows"] is None or summary["forecast_rows"] > 0
    # A finished run is not resumed: the next refresh starts a new run.
    assert Refresh(spark, folder, f"{scratch}/refresh", resume=True).run_id != first.run_id


def test_a_changed_table_gets_a_new_verdict(spark, scratch, data_dir):
    from panelcast.plans.refresh import full_refresh, refresh_folder, validate_refresh_run

    source, folder = f"{data_dir}/sf0.001", f"{scratch}/landed"
    for name in ("authorities", "practitioner_counts", "census_population", "case_reports"):
        spark.read.parquet(f"{source}/{name}.parquet").coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    returns = spark.read.parquet(f"{source}/workforce_returns.parquet").withColumn(
        "fte", F.abs(F.expr("try_cast(fte AS DOUBLE)")).cast("string"))
    negative = returns.limit(1).withColumns(
        {"record_no": F.lit(-1).cast("long"), "fiscal_year": F.lit("2019"), "region": F.lit("Oak"), "role": F.lit("Nurse"), "fte": F.lit("-3")})
    path = f"{folder}/workforce_returns.parquet"
    returns.union(negative).write.parquet(path)
    assert full_refresh(spark, folder).first()["errors"] == ["negative_supply"]
    before = Refresh.latest(spark, folder, refresh_folder(spark, folder))
    assert validate_refresh_run(spark, folder).first()["errors"] == ["negative_supply"]
    # The finished run is found again, not repeated.
    assert Refresh.latest(spark, folder, refresh_folder(spark, folder)).run_id == before.run_id

    returns.write.mode("overwrite").parquet(path)
    assert validate_refresh_run(spark, folder).first()["passed"]
    # The tables of the run before stay whole.
    assert before.read("analytical_panel").where("workforce_supply < 0").count() == 1


def test_refresh_summary_reports_only_panel_rule_failures(spark, data_dir):
    from panelcast.plans.refresh import output_contract_check, validate_refresh_run

    folder = f"{data_dir}/sf0.001"
    assert output_contract_check(spark, folder).count() == 0
    row = validate_refresh_run(spark, folder).first()
    # Cleaning keeps negative supply values, so only that panel rule may fail; the forecast passes.
    assert set(row["errors"]) <= {"negative_supply"}
    assert row["passed"] == (row["errors"] == [])
