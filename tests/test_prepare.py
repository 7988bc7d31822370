import pytest

from panelcast.operators.prepare import (
    base_headcount,
    base_year_ratios,
    case_report_rejects,
    demand_by_area,
    demand_by_authority,
    population_totals,
    project_supply,
)

AUTH = [(1, "Cedar Coast", True), (2, "Riverlands", True), (3, "Provincial Services", False)]


def authorities(spark):
    return spark.createDataFrame(AUTH, "authority_id long, authority_name string, in_scope boolean")


def test_ratio_projection_worked_case(spark):
    # A base headcount of 1306 over a base population of 104556, projected onto later years.
    population = spark.createDataFrame(
        [(2011, "Fraser", 104556.0), (2012, "Fraser", 109828.0), (2046, "Fraser", 274168.0), (2011, "Empty", 0.0)],
        "year int, region string, population_total double",
    )
    headcount = spark.createDataFrame([("Fraser", 1306.0, 0.0, 0.0), ("Empty", 5.0, 1.0, 1.0)], "region string, gp double, spec double, supp double")
    ratios = base_year_ratios(headcount, population)
    assert [r["region"] for r in ratios.collect()] == ["Fraser"]
    supply = {(r["year"], r["profession_name"]): r["count"] for r in project_supply(population, ratios).collect()}
    assert supply[(2012, "General Practitioners")] == pytest.approx(1371.85)
    assert supply[(2046, "General Practitioners")] == pytest.approx(3424.61)
    assert supply[(2012, "Medical Specialists")] == 0.0


def test_ratios_fail_without_base_population(spark):
    population = spark.createDataFrame([(2012, "Fraser", 1.0)], "year int, region string, population_total double")
    headcount = spark.createDataFrame([("Fraser", 1.0, 1.0, 1.0)], "region string, gp double, spec double, supp double")
    with pytest.raises(ValueError):
        base_year_ratios(headcount, population)


def test_population_normalises_before_summing(spark):
    rows = [
        (2011, "Local Health Area", "12 - Bay", "Total", "0-19", "1,000"),
        (2011, "Local Health Area", " Bay ", "Total", "20-44", "200"),
        (2011, "Local Health Area", "12-Bay", "Total", "20-44", "200"),
        (2011, "Local Health Area", "BAY", "Total", "0-19", "7"),
        (2011, "Local Health Area", "Bay", "Female", "0-19", "50"),
        (2011, "Health Service Delivery Area", "Bay", "Total", "0-19", "9"),
        (None, "Local Health Area", "Bay", "Total", "0-19", "9"),
        (2011, "Local Health Area", "Bay", "Total", "65+", "x"),
    ]
    census = spark.createDataFrame(rows, "year int, region_type string, region_name string, gender string, age_group string, total_indigenous string")
    got = {(r["year"], r["region"]): r["population_total"] for r in population_totals(census).collect()}
    assert got == {(2011, "Bay"): 400.0, (2011, "BAY"): 7.0}


def test_base_headcount_filters_year_and_scope(spark):
    rows = [
        ("1 - Bay", "x", "1 - Cedar Coast", "2009/2010", "10", " ", "n/a"),
        ("Bay", "x", "Cedar Coast Health Authority", " 2009/2010 ", "5", "1", "2"),
        ("Bay", "x", "Provincial Services", "2009/2010", "100", "1", "1"),
        ("Bay", "x", None, "2009/2010", "100", "1", "1"),
        ("Bay", "x", "Cedar Coast", "2010/2011", "100", "1", "1"),
        ("Unknown", "x", "Riverlands", "2009/2010", "1", "1", "1"),
    ]
    counts = spark.createDataFrame(rows, "LHA string, HDSA string, HA string, FISCAL_YEAR string, GP_DOCTORS string, SPEC_DOCTORS string, SUPP_DOCTORS string")
    got = {r["region"]: (r["gp"], r["spec"], r["supp"]) for r in base_headcount(counts, authorities(spark)).collect()}
    assert got == {"Bay": (15.0, 1.0, 2.0), "Unknown": (1.0, 1.0, 1.0)}


def test_demand_counts_and_rejects_partition_the_input(spark):
    rows = [
        (1, "2020-01-05", "Cedar Coast", "Bay"),
        (1, "2020-01-05", "Cedar Coast", "Bay"),
        (2, "2020-02-01 10:00:00", "1 - Cedar Coast", "12 - Bay"),
        (3, "05/01/2020", "Cedar Coast", "Bay"),
        (4, "2021-01-01", "Provincial Services", "Bay"),
        (5, "2021-01-01", None, "Bay"),
        (6, "2021-01-01", "Riverlands", None),
        (7, None, "Riverlands", "Unknown"),
        (8, "2021-06-01", "Riverlands Health Authority", "Unknown"),
    ]
    cases = spark.createDataFrame(rows, "case_id long, reported_date string, ha string, lha string")
    demand = {(r["year"], r["region"]): r["demand_index"] for r in demand_by_area(cases, authorities(spark)).collect()}
    assert demand == {(2020, "Bay"): 3, (2021, "Unknown"): 1}
    rejects = {r["case_id"]: r["reason"] for r in case_report_rejects(cases, authorities(spark)).collect()}
    assert rejects == {3: "bad_date", 4: "authority_not_in_scope", 5: "authority_not_in_scope", 6: "no_area", 7: "bad_date"}
    assert sum(demand.values()) + len(rejects) == len(rows)


def test_labels_are_normalised_after_counting(spark):
    cases = spark.createDataFrame(
        [("2020-01-01", "1 - Cedar Coast", "Bay"), ("2020-02-30", "Cedar Coast", "Bay"), ("2020-03-01", "Cedar Coast", "7 - Bay"),
         ("2020-03-01", None, "Bay"), ("2020-03-01", "Riverlands", None), (None, "Riverlands", "Cove"), ("2021-03-01", "Riverlands", "")],
        "reported_date string, ha string, lha string")
    demand = demand_by_area(cases, authorities(spark))
    assert sorted(map(tuple, demand.collect())) == [(2020, "Bay", 2), (2021, "", 1)]
    assert sorted(map(tuple, demand_by_authority(cases, authorities(spark)).collect())) == [
        (2020, "Cedar Coast", 2), (2020, "Riverlands", 1), (2021, "Riverlands", 1)]
    plan = demand._jdf.queryExecution().optimizedPlan().toString()
    per_report = plan[plan.rindex("Aggregate ["):plan.rindex("LogicalRDD")]
    assert "Health Authority" in plan and "Health Authority" not in per_report
