import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.functions.arrays import array_quantile
from panelcast.functions.dates import iso_report_year
from panelcast.functions.numbers import finite_or_null, integral_year, parse_number
from panelcast.functions.stats import f_upper_p, t_quantile_975, t_quantile_975_exact, t_two_sided_p
from panelcast.functions.text import clean_text_key, normalize_label, snake_case, snake_case_name, strip_ws, title_case


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_matches_python(spark):
    values = ["  a ", "\tb\t", " c ", "d", "", None, "\x1ce\x1f"]
    got = one_col(spark, values, strip_ws)
    assert got == [None if v is None else v.strip() for v in values]


def test_clean_text_key_tokens_are_case_sensitive(spark):
    got = one_col(spark, [" nan ", "NaN", "None", "none", "", " x "], clean_text_key)
    assert got == [None, "NaN", None, "none", None, "x"]


def test_normalize_label(spark):
    values = ["12 - Name", "12-Name", "  1 - Cedar Coast Health Authority ", "Name Health Authority",
              "Unknown", None, "12 - 13 - Twice", "Ironcliff By-The-Lake", "O'Brien Bay"]
    got = one_col(spark, values, normalize_label)
    assert got == ["Name", "Name", "Cedar Coast", "Name", "Unknown", None, "13 - Twice",
                   "Ironcliff By-The-Lake", "O'Brien Bay"]


def test_title_case_runs_of_letters(spark):
    values = ["x-ray tech", "hunter's", "NORTH", "  mixed CASE  ", None, "", "é-lan"]
    got = one_col(spark, values, title_case)
    assert got == ["X-Ray Tech", "Hunter'S", "North", "  Mixed Case  ", None, "", "É-Lan"]


def test_parse_number(spark):
    values = ["12", " 1.5 ", "-3", "+4e2", ".5", "5.", "1,234", "n/a", "NaN", "", " ", "x", None, "1d", "inf"]
    got = one_col(spark, values, parse_number)
    assert got == [12.0, 1.5, -3.0, 400.0, 0.5, 5.0, None, None, None, None, None, None, None, None, None]


def test_integral_year(spark):
    values = ["2019", "2019.0", " 2019 ", "2018/2019", "FY2019", "", None, "2020.5", "99999999999"]
    assert one_col(spark, values, integral_year) == [2019, 2019, 2019, None, None, None, None, None, None]


def test_iso_report_year(spark):
    values = ["2020-03-04", " 2021-12-31 ", "2022-01-02 10:11:12", "2021-02-30", "04/03/2020",
              "", "not reported", None, "2020-3-4", "2020-01-01T00:00:00"]
    assert one_col(spark, values, iso_report_year) == [2020, 2021, 2022, None, None, None, None, None, None, None]


def test_finite_or_null(spark):
    got = one_col(spark, [1.0, float("nan"), float("inf"), float("-inf"), None], finite_or_null, "double")
    assert got == [1.0, None, None, None, None]


def test_snake_case(spark):
    names = ["FISCAL_YEAR", "SPEC_DOCTORS", "  Head Count ", "Total - Indigenous", "Region.Name", "camelCase", "__x__"]
    expected = ["fiscal_year", "spec_doctors", "head_count", "total_indigenous", "region_name", "camelcase", "x"]
    assert [snake_case_name(n) for n in names] == expected
    assert one_col(spark, names, snake_case) == expected


def test_t_quantiles_match_published_table():
    # Published 97.5% points of Student's t.
    published = {1: 12.706205, 2: 4.302653, 3: 3.182446, 5: 2.570582, 10: 2.228139, 30: 2.042272, 120: 1.979930}
    got = t_quantile_975_exact(np.array(list(published)))
    for (df, value), g in zip(published.items(), got):
        assert g == pytest.approx(value, abs=1e-6)


def test_t_quantile_expression_table_and_expansion(spark):
    dfs = [1, 2, 10, 300, 301, 1000, 0]
    got = one_col(spark, dfs, t_quantile_975, "int")
    exact = t_quantile_975_exact(np.array([1, 2, 10, 300, 301, 1000]))
    for g, e in zip(got[:-1], exact):
        assert g == pytest.approx(e, abs=1e-9)
    assert got[-1] is None


def test_p_values():
    assert t_two_sided_p(np.array([4.302653]), np.array([2]))[0] == pytest.approx(0.05, abs=1e-6)
    assert t_two_sided_p(np.array([0.0]), np.array([7]))[0] == pytest.approx(1.0)
    # Upper tail of F(2, 10) at 3.0, and of F(1, d) equal to the two-sided t tail.
    assert f_upper_p(np.array([3.0]), np.array([2]), np.array([10]))[0] == pytest.approx(0.095367, abs=1e-6)
    assert f_upper_p(np.array([4.0]), np.array([1]), np.array([12]))[0] == pytest.approx(
        t_two_sided_p(np.array([2.0]), np.array([12]))[0], rel=1e-9
    )


def test_array_quantile_type7(spark):
    df = spark.createDataFrame([([0.3, 0.1, 1.1, 0.7],), ([],), ([5.0],)], "a array<double>")
    got = [r[0] for r in df.select(array_quantile(F.col("a"), 0.9)).collect()]
    assert got[0] == pytest.approx(float(np.quantile([0.3, 0.1, 1.1, 0.7], 0.9)))
    assert got[1] is None
    assert got[2] == 5.0
    assert math.isclose(got[0], 0.98)


def test_event_year_with_format_list(spark):
    from panelcast.functions.dates import event_year

    df = spark.createDataFrame([("2020-01-05",), ("05/01/2021",), ("junk",)], "v string")
    got = [r[0] for r in df.select(event_year(F.col("v"), ("yyyy-MM-dd", "dd/MM/yyyy"))).collect()]
    assert got == [2020, 2021, None]


def test_exact_quantiles_match_numpy_with_ties_and_nulls(spark):
    from panelcast.functions.quantiles import exact_quantiles

    rng = np.random.default_rng(11)
    values = list(rng.normal(0, 1, 3000)) + [0.5] * 700 + [float("nan"), None]
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    clean = np.array([v for v in values if v is not None and not math.isnan(v)])
    got = exact_quantiles(df, F.col("v"), probs, accuracy=100)
    assert got == pytest.approx(list(np.quantile(clean, probs)), abs=1e-12)
    assert exact_quantiles(df.limit(0), F.col("v"), [0.5]) == [None]


def test_plain_words_are_title_cased_without_splitting(spark):
    words = ["aB cD", "  x  y ", "NORTH end", "", "a-b c", "O'neil's", "\u00e9COLE du lac", "two\tTABS", None]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    assert [r[0] for r in df.select(title_case("w")).collect()] == [
        "Ab Cd", "  X  Y ", "North End", "", "A-B C", "O'Neil'S", "\u00c9cole Du Lac", "Two\tTabs", None]
    plan = df.select(title_case("w"))._jdf.queryExecution().optimizedPlan().toString()
    assert "initcap" in plan
