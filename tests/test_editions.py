"""Yearly editions of the clean supply table against cleaning each edition by itself."""

import math

import pytest

from panelcast.operators.editions import supply_revisions
from panelcast.plans import monitoring, prepare
from tests.compare import duck_connection

KEYS = ["record_no", "year", "region", "profession"]


def edition_tables(con):
    """Clean table of every edition, by record, from the reference SQL over the rows submitted until then."""
    con.execute("CREATE TABLE landed AS SELECT * FROM workforce_returns")
    years = [y for (y,) in con.sql("SELECT DISTINCT year(submitted_at) FROM landed ORDER BY 1").fetchall()]
    for year in years:
        con.execute(f"CREATE OR REPLACE VIEW workforce_returns AS SELECT * FROM landed WHERE year(submitted_at) <= {year}")
        rows = con.sql(f"SELECT {', '.join(KEYS)}, workforce_supply FROM ({prepare.CLEAN_WORKFORCE_RETURNS_SQL})").fetchall()
        yield year, {r[0]: (r[1:4], r[4]) for r in rows}


def expected_changes(con):
    before = {}
    for year, table in edition_tables(con):
        for n, (key, value) in table.items():
            if n not in before:
                yield (year, n, "added", *key), None, value
            elif before[n][1] != value and (None in (before[n][1], value) or not math.isclose(before[n][1], value, rel_tol=1e-9)):
                yield (year, n, "revised", *key), before[n][1], value
        for n in before.keys() - table.keys():
            yield (year, n, "removed", *before[n][0]), before[n][1], None
        before = table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_changes_equal_the_differences_of_editions(spark, data_dir, scale):
    found = {tuple(r)[:6]: tuple(r)[6:] for r in monitoring.supply_revisions(spark, f"{data_dir}/{scale}").collect()}
    expected = {key: (old, new) for key, old, new in expected_changes(duck_connection(f"{data_dir}/{scale}"))}
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx(values), key


def test_each_kind_of_change(spark):
    """Made-up returns: a key taken over by a lower number, and an imputed value that moves."""
    rows = [(5, "2010", "Oak", "Nurse", "10", 2011), (6, "2011", "Oak", "Nurse", "x", 2011), (7, "2012", "Oak", "Nurse", "20", 2012),
            (2, "2010", "Oak", "Nurse", "30", 2013), (8, "n/a", "Oak", "Nurse", "99", 2014)]
    table = spark.createDataFrame(rows, "record_no long, fiscal_year string, region string, role string, fte string, y int").selectExpr(
        "* EXCEPT (y)", "make_timestamp_ntz(y, 12, 31, 23, 59, 59) AS submitted_at")
    found = {(r["edition"], r["record_no"], r["change"], r["old_supply"], r["new_supply"]) for r in supply_revisions(table).collect()}
    assert found == {
        (2011, 5, "added", None, 10.0), (2011, 6, "added", None, 10.0), (2012, 7, "added", None, 20.0), (2012, 6, "revised", 10.0, 15.0),
        (2013, 2, "added", None, 30.0), (2013, 5, "removed", 10.0, None), (2013, 6, "revised", 15.0, 25.0),
    }
    assert supply_revisions(table.limit(0)).count() == 0
