"""The panel and its views against rows worked out by hand; all rows are made up for these tests."""

import pytest

from panelcast.operators import reports
from panelcast.operators.panel import PANEL_COLUMNS, integrate_panel, series_totals

PANEL = "year int, region string, profession string, workforce_supply double, population double, demand_indicator double"
# A null region, a null profession, a missing value and a repeated row.
ROWS = [
    (2020, "North", "Nurse", 10.0, 100.0, 7.0),
    (2020, "North", "Doctor", 4.0, 100.0, 7.0),
    (2021, "North", "Nurse", None, 110.0, None),
    (2020, "South", "Nurse", 2.0, None, None),
    (2020, "South", "Nurse", 2.0, None, None),
    (2021, None, "Nurse", 5.0, None, None),
    (2022, "South", None, 3.0, 50.0, 1.0),
]


@pytest.fixture(scope="module")
def panel(spark):
    return spark.createDataFrame(ROWS, PANEL)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_panel_joins_trimmed_and_typed_tables(spark):
    workforce = spark.createDataFrame(
        [("2020", " North ", "Nurse", "10.5"), ("2021", "North", "Nurse", None), ("2020", "South", "Nurse\t", "2"),
         ("2020", "South", "Nurse", "2"), (None, "North", "Nurse", "1"), ("2020", None, "Nurse", "1"), ("2020", "South", None, "1")],
        "year string, region string, profession string, workforce_supply string")
    # South has two population rows for one year, so each of its supply rows appears twice.
    population = spark.createDataFrame(
        [("2020", "North ", "100"), ("2020", "South", "50"), ("2020", "South", "60"), (None, "North", "1"), ("2020", None, "9")],
        "year string, region string, population string")
    demand = spark.createDataFrame([(2020, "North", 7)], "year int, region string, demand_indicator long")
    joined = integrate_panel(workforce, population, demand)
    assert joined.columns == list(PANEL_COLUMNS)
    assert [t for _, t in joined.dtypes] == ["int", "string", "string", "double", "double", "double"]
    south = [(2020, "South", "Nurse", 2.0, 50.0, None), (2020, "South", "Nurse", 2.0, 60.0, None)]
    assert _rows(joined) == sorted(
        [(2020, "North", "Nurse", 10.5, 100.0, 7.0), (2021, "North", "Nurse", None, None, None), *south, *south], key=repr)


def test_totals(panel):
    assert _rows(series_totals(panel)) == sorted(
        [("North", "Nurse", 2020, 10.0), ("North", "Doctor", 2020, 4.0), ("South", "Nurse", 2020, 4.0), ("South", None, 2022, 3.0)], key=repr)
    assert _rows(reports.supply_by_region_year(panel)) == sorted(
        [(2020, "North", 14.0), (2021, "North", 0.0), (2020, "South", 4.0), (2021, None, 5.0), (2022, "South", 3.0)], key=repr)


def test_headline_counts(panel):
    assert _rows(reports.panel_kpis(panel)) == [(7, 2, 2, 2020, 2022)]
    assert _rows(reports.rows_per_year(panel)) == [(2020, 4), (2021, 2), (2022, 1)]
    assert _rows(reports.join_coverage(panel)) == [(7, 3, 4)]
    assert _rows(reports.panel_kpis(panel.limit(0))) == [(0, 0, 0, None, None)]


def test_facets_are_distinct_and_ranked(panel):
    assert _rows(reports.facet_values(panel)) == [
        ("profession", "Doctor", 1), ("profession", "Nurse", 2), ("region", "North", 1), ("region", "South", 2)]


def test_slice(panel):
    assert _rows(reports.slice_panel(panel)) == sorted(ROWS, key=repr)
    assert _rows(reports.slice_panel(panel, ["North"], [], (2021, 2022))) == [ROWS[2]]
    assert reports.slice_panel(panel, professions=["Nurse"]).count() == 5
    assert reports.slice_panel(panel, years=(2020, 2021)).count() == 6


def test_pivot_leaves_absent_cells_null(panel):
    matrix = reports.supply_pivot(panel)
    assert matrix.columns == ["year", "North", "South"]
    assert _rows(matrix) == [(2020, 14.0, 4.0), (2021, None, None), (2022, None, 3.0)]


def test_preview_is_sorted_with_nulls_last(panel):
    ranked = [tuple(r) for r in reports.ordered_preview(panel, 6).orderBy("rank").collect()]
    assert ranked == [(i + 1, *ROWS[at]) for i, at in enumerate((1, 0, 3, 4, 2, 5))]


def test_wide_to_long(spark):
    wide = spark.createDataFrame([(2020, 1.0, None)], "year int, supply double, demand double")
    assert _rows(reports.long_series(wide, ["year"], ["supply", "demand"])) == [(2020, "demand", None), (2020, "supply", 1.0)]


def test_drilldown_stacks_history_and_forecast(spark, panel):
    forecast = spark.createDataFrame(
        [("South", "Nurse", 2023, 5.0, 4.0, 6.0), ("North", "Nurse", 2023, 9.0, 8.0, 10.0)],
        "region string, profession string, year int, predicted_supply double, lower double, upper double")
    assert _rows(reports.series_drilldown(panel, forecast, "South", "Nurse")) == [
        ("South", "Nurse", 2020, "history", 4.0, None, None), ("South", "Nurse", 2023, "forecast", 5.0, 4.0, 6.0)]
