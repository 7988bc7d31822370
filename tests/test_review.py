"""Returns to check, one row for each finding and each exclusion; all rows are made up."""

import pytest

from panelcast.operators.review import review_list
from panelcast.plans import monitoring

RETURNS = "record_no long, source_file string, line_no long, fiscal_year string, region string, role string, fte string"


def test_findings_and_exclusions(spark):
    rows = [(str(2010 + k), "Oak", "Nurse", str(10 + k + k % 2)) for k in range(6)]
    rows += [
        ("2016", "oak ", "NURSE", "400"),      # 7: far above the line, and revised by the next row
        ("2016", "Oak", "Nurse", "17"),        # 8: replaced by 7, so not judged itself
        ("2022", "Oak", "Nurse", "900"),       # 9: six years after the last one before it
        ("2010", "Elm", "Aide", "-2"),         # 10: negative
        ("2011", "Elm", "Aide", "n/a"),        # 11: no number, sent again
        ("2011", "ELM", "aide", "5"),          # 12
        ("2011", "Elm", "Aide", "x"),          # 13: later, but no number either
        ("2012", "Elm", "Aide", "800"),        # 14: only two years before it
        ("2013", "Elm", "Aide", "3"),          # 15: sent again unchanged
        ("2013", "Elm", "Aide", "3.0"),        # 16
        (None, "Elm", "Aide", "-5"),           # 17 to 19: cleaning drops them, or they belong to no series
        ("2014", None, "Aide", "-5"),
        ("2014", "Elm", "None", "-5"),
    ]
    table = spark.createDataFrame([(i + 1, "a.csv", 100 + i, *row) for i, row in enumerate(rows)], RETURNS)
    found = {(r["record_no"], r["finding"]): r for r in review_list(table).collect()}
    assert set(found) == {(7, "revised"), (7, "outlier"), (10, "negative"), (11, "revised")}
    assert (found[7, "revised"]["value"], found[7, "revised"]["expected"]) == (400.0, 17.0)
    assert found[7, "outlier"]["expected"] == pytest.approx(16.5, abs=1)
    assert (found[10, "negative"]["value"], found[10, "negative"]["expected"]) == (-2.0, None)
    row = found[11, "revised"]
    assert (row["value"], row["expected"], row["source_file"], row["line_no"]) == (None, 5.0, "a.csv", 110)
    assert (row["year"], row["region"], row["profession"]) == (2011, "Elm", "Aide")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landed_tables(spark, data_dir, scale):
    found = monitoring.returns_review_list(spark, f"{data_dir}/{scale}").toPandas()
    assert len(found) and not found.duplicated(["record_no", "finding"]).any()
    tested = monitoring.forecast_interval_backtest(spark, f"{data_dir}/{scale}").toPandas()
    assert set(tested["horizon"]) == set(range(1, 6)) and tested["coverage"].between(0, 1).all()
