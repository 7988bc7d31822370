"""Case register, feed quality and authority panel against rows worked out by hand; all rows are made up."""

from datetime import date, datetime

import pytest

from panelcast.operators import authority_panel, feeds, scenarios
from panelcast.plans import monitoring

CASES = ("case_id long, reported_date string, ha string, lha string, sex string, age_group string, "
         "classification string, received_at timestamp_ntz")


def test_case_register_keeps_the_latest_version(spark):
    first, later = datetime(2020, 1, 5, 10), datetime(2020, 3, 1, 9, 30)
    rows = [
        (1, "2020-01-04", "1 - North", "12 - OAK BAY", "F", "20-29", "clinical ", first),
        (1, "04/01/2020", "North Health Authority", "oak bay", "F", "30-39", " EPI-linked", later),
        (2, "2020-02-30", None, None, "M", None, None, first),
        (2, "2020-02-29 23:59:59", None, None, "M", None, None, first),
        (3, None, "x", "", "U", "90+", "", first),
        (3, "not reported", "x", "", "U", "90+", "", first),
    ]
    expected = {
        (1, date(2020, 1, 4), "North", "Oak Bay", "F", "30-39", "Epi-linked", first, later, 2),
        # Of rows received together the one that sorts last stays, and nulls sort first.
        (2, None, None, None, "M", None, None, first, first, 2),
        (3, None, "x", "", "U", "90+", "", first, first, 2),
    }
    for sent in (rows, rows + rows[:4] + rows[:1]):
        assert {tuple(r) for r in feeds.case_register(spark.createDataFrame(sent, CASES)).collect()} == expected


def test_failure_trend_compares_with_the_preceding_year(spark):
    counts = [(date(2019, 1, 1), 10, 5), (date(2019, 2, 1), 10, 0), (date(2020, 1, 1), 20, 2), (date(2020, 2, 1), 4, 4), (date(2022, 1, 1), 1, 0)]
    rows = [(datetime(m.year, m.month, 1 + i), i < failed) for m, n, failed in counts for i in range(n)]
    df = spark.createDataFrame(rows, "received_at timestamp_ntz, bad boolean")
    monthly = feeds.monthly_failures(df, "cases", "received_at", {"bad": df["bad"], "good": ~df["bad"]})
    trend = {(r.month, r.check_name): r for r in feeds.failure_trend(monthly).collect()}
    assert len(trend) == 10
    assert [(r.rows, r.failed) for (_, name), r in sorted(trend.items()) if name == "bad"] == [(n, f) for _, n, f in counts]
    usual = [trend[m, "bad"].usual_rate for m, _, _ in counts]
    # The year before February 2020 starts with February 2019.
    assert usual == [None, 0.5, 0.25, pytest.approx(2 / 30), None]
    assert trend[date(2020, 1, 1), "bad"].change == pytest.approx(0.1 - 0.25)
    assert trend[date(2022, 1, 1), "bad"].change is None


def test_authority_panel(spark):
    authorities = spark.createDataFrame([("North", True), ("South", True), ("Body", False)], "authority_name string, in_scope boolean")
    heads = [("1 - oak", "South"), ("OAK", "2 - North"), ("Oak", "South Health Authority"), ("Elm", "South"), ("Elm", "North"),
             ("Ash", "Body"), ("Ash", None), ("Fir", "North")]
    areas = authority_panel.area_authorities(spark.createDataFrame(heads, "LHA string, HA string"), authorities)
    assert {tuple(r) for r in areas.collect()} == {("Oak", "South"), ("Elm", "North"), ("Fir", "North")}

    supply = [(2020, "Elm", "Nurse", 4.0), (2020, "Fir", "Nurse", 2.0), (2020, "Elm", "Aide", 1.0), (2020, "Oak", "Nurse", 3.0),
              (2020, "Ash", "Nurse", 5.0), (2021, "Elm", "Nurse", 7.0), (2020, None, "Nurse", 9.0), (2020, "Elm", None, 9.0)]
    people = [(2020, "ELM", 1000.0), (2020, "Elm", 500.0), (2020, "Fir", 500.0), (2020, "Oak", 0.0)]
    panel = authority_panel.authority_panel(
        spark.createDataFrame(supply, "year int, region string, profession string, workforce_supply double"),
        spark.createDataFrame(people, "year int, region string, population_total double"),
        spark.createDataFrame([(2020, "North", 8)], "year int, region string, demand_index long"), areas)
    assert {tuple(r) for r in panel.collect()} == {
        (2020, "North", "Nurse", 6.0, 2000.0, 8.0, 3.0),
        (2020, "North", "Aide", 1.0, 2000.0, 8.0, 0.5),
        (2020, "South", "Nurse", 3.0, 0.0, None, None),
        (2020, "Unassigned", "Nurse", 5.0, None, None, None),
        (2021, "North", "Nurse", 7.0, None, None, None),
    }


def test_gap_scenarios(spark):
    area = ("Local Health Area", "Total")
    census = [
        (2020, *area, "1 - oak", "0-19", "1,000"), (2020, *area, "1 - oak", "0-19", "1,000"), (2020, *area, "OAK", "65+", " 1000.0"),
        (2021, *area, "Oak", "0-19", "3000"), (2022, *area, "Oak", "0-19", "3000"), (2022, *area, "Oak", "65+", "x"),
        (2021, "Local Health Area", "Female", "Oak", "0-19", "5"), (2020, *area, "Elm", "0-19", "0"), (2021, *area, "Elm", "0-19", "7"),
    ]
    people = scenarios.residents(spark.createDataFrame(
        census, "year int, region_type string, gender string, region_name string, age_group string, total_indigenous string"))
    assert {tuple(r) for r in people.collect()} == {
        (2020, "Oak", 2000.0), (2021, "Oak", 3000.0), (2022, "Oak", None), (2020, "Elm", 0.0), (2021, "Elm", 7.0)}

    supply = [(year, region, "Nurse", 10.0 + year - 2020) for region in ("Oak", "Elm") for year in range(2017, 2021)]
    forecast = [("Oak", "Nurse", 2021, 11.0), ("Oak", "Nurse", 2022, 12.0), ("Elm", "Nurse", 2021, 11.0)]
    found = scenarios.gap_scenarios(
        spark.createDataFrame(supply, "year int, region string, profession string, workforce_supply double"),
        spark.createDataFrame(forecast, "region string, profession string, year int, predicted_supply double"),
        people, {"baseline": 0, "expansion": 0.5})
    assert {tuple(r) for r in found.collect()} == {
        ("baseline", "Oak", "Nurse", 2021, 11.0, 3000.0, 15.0, -4.0), ("expansion", "Oak", "Nurse", 2021, 16.5, 3000.0, 15.0, 1.5),
        ("baseline", "Oak", "Nurse", 2022, 12.0, None, None, None), ("expansion", "Oak", "Nurse", 2022, 27.0, None, None, None),
        ("baseline", "Elm", "Nurse", 2021, 11.0, 7.0, None, None), ("expansion", "Elm", "Nurse", 2021, 16.5, 7.0, None, None),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_gap_scenarios_over_landed_tables(spark, data_dir, scale):
    found = monitoring.workforce_gap_scenarios(spark, f"{data_dir}/{scale}").toPandas()
    assert len(found) and not found.duplicated(["scenario", "region", "profession", "year"]).any()
    assert found.groupby("scenario").size().nunique() == 1


@pytest.mark.parametrize("labels", [("ha",), ("ha", "lha")])
def test_cases_in_scope_move_only_the_columns_they_need(spark, scratch, labels):
    early, late = datetime(2020, 1, 5), datetime(2020, 3, 1)
    rows = [(1, "2020-01-04", "North", "Bay", "F", "20-29", "x", early), (1, "2020-01-03", "North", "Cove", "F", "20-29", "x", late),
            (1, "2020-01-03", "North", "Bay", "M", "20-29", "x", late), (2, "2020-01-03", "South", "Bay", "M", "20-29", "x", late)]
    spark.createDataFrame(rows, CASES).write.parquet(f"{scratch}/case_reports.parquet")
    spark.createDataFrame([("North", True), ("South", False)], "authority_name string, in_scope boolean").write.parquet(
        f"{scratch}/authorities.parquet")
    cases = monitoring.in_scope_cases(spark, scratch, labels)
    (row,) = cases.collect()
    assert (row.case_id, row.reported_on, row.authority, row.first_received_at) == (1, date(2020, 1, 3), "North", early)
    assert row.asDict().get("area", "Cove") == "Cove"
    plan = cases._jdf.queryExecution().optimizedPlan().toString()
    moved = plan[:plan.index("Relation [case_id")]
    assert "age_group" not in moved and ("lha" in moved) == ("lha" in labels)
