"""Written tables follow their inputs, and edge cases of fits and files.  All rows are made up for these tests."""

import pytest

from panelcast.functions.quantiles import exact_quantiles
from panelcast.operators import regression as reg
from panelcast.operators.forecast import forecast_rows, series_models
from panelcast.operators.prepare import demand_by_area
from panelcast.operators.reports import supply_pivot
from panelcast.session import new_table_path, reuse_table, write_table
from panelcast.sources.csv import write_csv
from panelcast.sources.manifest import DatasetSpec, run_manifest
from pyspark.sql import functions as F

PANEL = "year int, region string, profession string, workforce_supply double, population double, demand_indicator double"


def test_replaced_input_is_read_again(spark, scratch):
    def build(session, folder):
        return session.read.parquet(f"{folder}/t.parquet")

    results = []
    for n in (3, 5):
        spark.range(n).write.mode("overwrite").parquet(f"{scratch}/t.parquet")
        for _ in range(2):
            results.append(reuse_table(spark, scratch, "t", new_table_path(spark, "t"), build))
    assert [r.count() for r in results] == [3, 3, 5, 5]
    assert results[2].inputFiles() == results[3].inputFiles()


@pytest.mark.parametrize("size", [1.0, 1e6, 1e9])
def test_exact_line_selects_the_line(spark, size):
    rows = [(y, "A", "Nurse", size * (1 + 0.01 * (y - 2000)), None, None) for y in range(2000, 2014)]
    found = forecast_rows(series_models(spark.createDataFrame(rows, PANEL))).select("selected_model").distinct().collect()
    assert [r[0] for r in found] == ["linear"]


def test_constant_supply_has_a_term_table(spark):
    rows = [(2000 + i, "AB"[i % 2], "Nurse", 5.0, 100.0 + i * i, 10.0 + i ** 3) for i in range(12)]
    terms = {r.term: r.estimate for r in reg.coefficient_table(reg.pooled_fit(spark.createDataFrame(rows, PANEL))).collect()}
    assert terms["(Intercept)"] == pytest.approx(5.0) and terms["year"] == pytest.approx(0.0, abs=1e-9)


def test_pivot_takes_any_number_of_regions(spark):
    panel = spark.range(10_050).select(F.lit(2020).alias("year"), F.col("id").cast("string").alias("region"), F.lit(1.0).alias("workforce_supply"))
    assert len(supply_pivot(panel).columns) == 10_051


def test_first_file_by_name_wins(spark, scratch):
    for name, fte, n in (("a", 1, 1), ("b", 2, 400)):
        with open(f"{scratch}/{name}.csv", "w") as file:
            file.write("year,region,profession,workforce_supply\n" + f"2020,North,Nurse,{fte}\n" * n)
    cleaned, _ = run_manifest(spark, [DatasetSpec("w", "csv", path=scratch)])
    assert [r.workforce_supply for r in cleaned["w"].collect()] == [1]


def test_csv_keeps_a_time_that_summer_time_skips(spark, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Vancouver")
    try:
        times = spark.sql("SELECT TIMESTAMP_NTZ'2021-03-14 02:30:00' AS t")
        assert write_csv(times, f"{scratch}/times").first().t.hour == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_quantiles_with_coarse_brackets(spark):
    values = spark.range(1000).select((F.col("id") * F.col("id")).cast("double").alias("x"))
    assert exact_quantiles(values, F.col("x"), [0.0, 0.5, 1.0], accuracy=10) == [0.0, (499 ** 2 + 500 ** 2) / 2, 999.0 ** 2]


def test_tables_are_not_overwritten(spark):
    first = write_table(spark.range(2), new_table_path(spark, "same"))
    write_table(spark.range(9), new_table_path(spark, "same"))
    assert first.count() == 2


def test_demand_counts_dates_in_other_formats(spark):
    cases = spark.createDataFrame([("31/01/2020", "North", "Bay"), ("2020-02-01", "North", "Bay")], "reported_date string, ha string, lha string")
    authorities = spark.createDataFrame([(1, "North", True)], "authority_id long, authority_name string, in_scope boolean")
    assert [r.demand_index for r in demand_by_area(cases, authorities).collect()] == [1]
    assert [r.demand_index for r in demand_by_area(cases, authorities, ("yyyy-MM-dd", "dd/MM/yyyy")).collect()] == [2]
