"""Late cases, peaks, missing years and the area directory against made-up rows worked out by hand."""

from datetime import date, datetime

import pytest

from panelcast.operators import arrivals, directory, gaps, peaks


def test_nowcast_grows_recent_months_only(spark):
    def sent(n, day, received):
        return [(day, "North", received)] * n

    rows = (
        sent(6, date(2025, 9, 3), datetime(2025, 9, 20)) + sent(2, date(2025, 9, 3), datetime(2025, 10, 1))
        + sent(4, date(2025, 11, 3), datetime(2025, 11, 4)) + sent(1, date(2025, 11, 3), datetime(2025, 12, 31, 23))
        + sent(3, date(2025, 12, 3), datetime(2025, 11, 30)) + sent(5, date(2025, 12, 31), datetime(2026, 1, 1))
        + sent(9, date(2026, 1, 1), datetime(2025, 12, 1)) + [(date(2025, 12, 9), "South", datetime(2026, 2, 1))]
    )
    cases = spark.createDataFrame(rows, "reported_on date, authority string, first_received_at timestamp_ntz")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in arrivals.nowcast(cases, date(2026, 1, 1)).collect()}
    # One month late: 8 + 5 over 6 + 4; later ones add nothing.
    assert found == {
        (date(2025, 9, 1), "North"): (8, 8.0, 8), (date(2025, 11, 1), "North"): (5, 5.0, 5),
        (date(2025, 12, 1), "North"): (3, pytest.approx(3.9), 8), (date(2025, 12, 1), "South"): (0, 0.0, 1),
    }
    assert arrivals.nowcast(cases.limit(0), date(2026, 1, 1)).count() == 0


def test_peak_ends_with_the_year_and_ties_go_to_the_earliest(spark):
    days = [date(2020, 12, 30)] * 2 + [date(2021, 1, 1)] * 3 + [date(2021, 1, 8)] * 2 + [date(2021, 1, 14)]
    cases = spark.createDataFrame([("Oak", d) for d in days], "area string, reported_on date")
    supply = spark.createDataFrame([(2021, "Oak", 1.0), (2021, "Oak", 0.5), (2020, "Oak", 0.0)], "year int, region string, workforce_supply double")
    found = peaks.peaks_beside_staff(peaks.peak_spans(cases), supply)
    assert {tuple(r) for r in found.collect()} == {
        (2020, "Oak", 2, date(2020, 12, 30), 2, 0.0, None), (2021, "Oak", 6, date(2021, 1, 1), 3, 1.5, 2.0)}


def test_missing_years_and_their_fillers(spark):
    rows = [("2018", "oak", "Nurse", "1"), ("2021", "Oak ", "NURSE", "2"), ("2018/2019", "OAK", "nurse", "x"), ("FY2019", "Oak", "Nurse", "3"),
            ("FY2022", "Oak", "Nurse", "4"), ("FY2020", "Oak", None, "5"), ("2030", "Elm", "Nurse", "6"), (None, "Oak", "Nurse", "7")]
    table = spark.createDataFrame(
        [(i, "a.csv", 10 * i, *r) for i, r in enumerate(rows)],
        "record_no long, source_file string, line_no long, fiscal_year string, region string, role string, fte string")
    found = {tuple(r) for r in gaps.missing_years(table, 2006, 2022).collect()}
    assert found == {("Oak", "Nurse", 2019, "gap", 2, "a.csv", 20, None), ("Oak", "Nurse", 2020, "gap", None, None, None, None),
                     ("Oak", "Nurse", 2022, "stopped", 4, "a.csv", 40, 4.0)}


def test_directory_joins_spellings(spark):
    counts = spark.createDataFrame(
        [("12 - Oak", "2 - East", "North"), ("12-OAK", "1 - West", "North"), ("Unknown", "Unknown", "North"), (None, None, None)],
        "LHA string, HDSA string, HA string")
    names = spark.createDataFrame([("North", True)], "authority_name string, in_scope boolean")
    other = spark.createDataFrame([("oak ",), ("oak ",), ("7 - Oak",), ("Elm",), ("",), ("nan",)], "name string")
    found = directory.area_directory({"heads": counts.select("LHA"), "others": other}, counts, names)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("Elm", None, None, "Unassigned", ["Elm"], 0, 1),
        ("Oak", "12", "East", "North", ["12 - Oak", "12-OAK", "7 - Oak", "oak "], 2, 3)]
