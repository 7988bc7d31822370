from pyspark.sql import functions as F

from panelcast.operators.cleaning import clean_dataset, dedupe_keep_first, group_medians, quality_profile
from panelcast.operators.headers import apply_column_map, canonical_renames, standardize_columns

# Made-up submissions with the kinds of dirt the cleaner must handle.
CLEANING_ROWS = [
    (1, "2020", " north ", "nurse", "10"),
    (2, "2020", "north", "nurse", "99"),
    (3, "2021", "north", "nurse", "oops"),
    (4, "2022", "north", "nurse", "30"),
    (5, "2020", "south", "x-ray tech", ""),
    (6, "2009/2010", "north", "nurse", "5"),
    (7, "2020", "NORTH", "nurse", "100"),
    (8, "2021", "None", "nurse", "40"),
]
SCHEMA = "rec long, `Fiscal Year` string, HA string, Role string, FTE string"


def cleaned(spark, fold_case=False):
    raw = spark.createDataFrame(CLEANING_ROWS, SCHEMA)
    out = clean_dataset(raw, order="rec", fold_case=fold_case)
    return raw, {r["rec"]: r for r in out.collect()}


def test_cleaning_worked_case(spark):
    _, rows = cleaned(spark)
    assert sorted(rows) == [1, 3, 4, 5, 7, 8]
    assert (rows[1]["year"], rows[1]["region"], rows[1]["profession"], rows[1]["workforce_supply"]) == (2020, "North", "Nurse", 10.0)
    # Group median of north/nurse (10, 30, 100 is 'NORTH', a separate group) is 20.
    assert rows[3]["workforce_supply"] == 20.0
    assert rows[4]["workforce_supply"] == 30.0
    # Global median after the group fill: 10, 20, 30, 100, 40 -> 30 (35 would mean the wrong order).
    assert (rows[5]["region"], rows[5]["profession"], rows[5]["workforce_supply"]) == ("South", "X-Ray Tech", 30.0)
    assert (rows[7]["region"], rows[7]["workforce_supply"]) == ("North", 100.0)
    assert rows[8]["region"] is None and rows[8]["workforce_supply"] == 40.0


def test_cleaning_fold_case_merges_case_variants(spark):
    _, rows = cleaned(spark, fold_case=True)
    assert 7 not in rows
    assert rows[5]["workforce_supply"] == 25.0


def test_quality_profile_counts(spark):
    raw, _ = cleaned(spark)
    clean = clean_dataset(raw, order="rec")
    q = quality_profile(raw, clean, "workforce").first()
    assert (q["rows_before"], q["rows_after"], q["dropped_rows"]) == (8, 6, 2)
    assert q["columns_after"] == ["rec", "year", "region", "profession", "workforce_supply"]
    assert q["missing_values_before"]["FTE"] == 0
    assert q["missing_values_after"] == {"rec": 0, "year": 0, "region": 1, "profession": 0, "workforce_supply": 0}


def test_keep_first_treats_null_keys_as_equal(spark):
    df = spark.createDataFrame(
        [(3, None, "a", 1.0), (1, None, "a", 2.0), (2, 2020, None, 3.0), (5, 2020, None, 4.0), (4, 2020, "a", 5.0)],
        "rec long, year int, region string, v double",
    )
    kept = sorted(r["rec"] for r in dedupe_keep_first(df, ["year", "region"], order="rec").collect())
    assert kept == [1, 2, 4]


def test_canonical_name_wins_over_alias():
    assert canonical_renames(["year", "fiscal_year", "ha", "authority"]) == {"ha": "region"}
    assert canonical_renames(["reporting_year", "count", "fte"]) == {"reporting_year": "year", "count": "workforce_supply"}


def test_column_map_matches_snake_cased_headers(spark):
    df = spark.createDataFrame([(1, 2)], "`Head Count` int, Other int")
    mapped = apply_column_map(df, {"head_count": "workforce_supply"})
    assert mapped.columns == ["workforce_supply", "Other"]
    assert standardize_columns(df).columns == ["head_count", "other"]


def test_year_forms(spark):
    rows = [(i, y, "r", "p", "1") for i, y in enumerate(["2019", "2019.0", " 2019 ", "2018/2019", "FY2019", "2020.5", None])]
    out = clean_dataset(spark.createDataFrame(rows, SCHEMA), order="rec")
    assert sorted(r["rec"] for r in out.collect()) == [0]
    assert out.filter(F.col("year") == 2019).count() == 1


def test_approximate_medians_are_near_the_middle_rank(spark):
    import numpy as np

    from panelcast.operators.cleaning import impute_global_median, impute_group_median

    rng = np.random.default_rng(5)
    rows = []
    for i in range(4000):
        group = "hot" if i < 3000 else f"g{i % 7}"
        value = None if i % 9 == 0 else float(np.round(rng.lognormal(3, 1), 2))
        rows.append((i, group, "p", value))
    rows.append((9999, None, "p", None))
    df = spark.createDataFrame(rows, "rec long, region string, profession string, workforce_supply double")
    filled = impute_global_median(impute_group_median(df, cols=["workforce_supply"], approx=True), cols=["workforce_supply"], approx=True)
    got = {r["rec"]: r["workforce_supply"] for r in filled.collect()}
    by_group = {}
    for rec, group, _, value in rows:
        if value is not None and group is not None:
            by_group.setdefault(group, []).append(value)
    for rec, group, _, value in rows:
        if value is not None:
            assert got[rec] == value
            continue
        pool = sorted(by_group[group]) if group is not None else None
        if pool is None:
            continue
        n = len(pool)
        ranks = [i for i, v in enumerate(pool, start=1) if v == got[rec]]
        assert ranks and min(abs(r - n / 2) for r in ranks) <= 0.01 * n + 1
    assert got[9999] is not None


def test_group_medians_equal_the_built_in_ones(spark):
    """Ties, even and odd counts, nulls, negative values and groups without any value."""
    rows = spark.range(3000).selectExpr(
        "concat('r', id % 7) AS region", "IF(id % 5 = 0, NULL, concat('p', id % 3)) AS profession",
        "IF(id % 7 = 6 OR id % 11 = 0, NULL, (hash(id) % 40) / 4) AS workforce_supply", "CAST(hash(id, 1) AS double) AS population")
    measures = ["workforce_supply", "population"]
    expected = rows.where("profession IS NOT NULL").groupBy("region", "profession").agg(*[F.median(c) for c in measures])
    found = group_medians(rows, measures, ["region", "profession"])
    assert {tuple(r) for r in found.collect()} == {tuple(r) for r in expected.collect()}
    assert group_medians(rows.limit(0), measures, ["region"]).count() == 0
