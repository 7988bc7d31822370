import datetime as dt

import pytest

from panelcast.sources.csv import read_csv, write_csv
from panelcast.sources.jdbc import read_query
from panelcast.sources.manifest import DatasetSpec, run_manifest
from panelcast.sources.quality_json import read_quality_json, write_quality_json


def test_csv_round_trip_keeps_text_and_nulls_tokens(spark, scratch):
    # Made-up notes with separators, quotes, tabs and a long text.
    long_note = "word, " * 2000
    rows = [
        (1, ' lead space', 'a "quoted", value', "tab\there", dt.datetime(2020, 1, 2, 3, 4, 5, 678901), long_note),
        (2, "NA", "n/a", "None", dt.datetime(2021, 5, 6, 7, 8, 9, 1), ""),
        (3, "O'Brien", "multi\nline", "<NA>", None, None),
    ]
    df = spark.createDataFrame(rows, "id long, a string, b string, c string, ts timestamp_ntz, notes string")
    back = sorted(write_csv(df, f"{scratch}/out").collect(), key=lambda r: r["id"])
    assert back[0]["a"] == " lead space" and back[0]["b"] == 'a "quoted", value' and back[0]["c"] == "tab\there"
    assert back[0]["ts"] == dt.datetime(2020, 1, 2, 3, 4, 5, 678901) and back[0]["notes"] == long_note
    assert (back[1]["a"], back[1]["b"], back[1]["c"], back[1]["notes"]) == (None, None, None, None)
    assert back[2]["a"] == "O'Brien" and back[2]["b"] == "multi\nline" and back[2]["c"] is None and back[2]["ts"] is None
    text = read_csv(spark, f"{scratch}/out")
    assert set(text.columns) == {"id", "a", "b", "c", "ts", "notes"}


def test_quality_json_round_trip(spark, scratch):
    raw = spark.createDataFrame([("2020", "a", "1"), ("bad", "b", None)], "year string, region string, fte string")
    _, quality = run_manifest(spark, [DatasetSpec("w", "frame", frame=raw)])
    write_quality_json(quality, f"{scratch}/q")
    back = read_quality_json(spark, f"{scratch}/q").first()
    assert (back["dataset"], back["rows_before"], back["rows_after"], back["dropped_rows"]) == ("w", 2, 1, 1)


def test_manifest_rejects_empty_and_unknown(spark):
    with pytest.raises(ValueError):
        run_manifest(spark, [])
    with pytest.raises(ValueError):
        run_manifest(spark, [DatasetSpec("x", "sqlite", path="/nowhere")])


def test_jdbc_query_is_mandatory(spark):
    with pytest.raises(ValueError):
        read_query(spark, "jdbc:derby:memory:none", None)
    with pytest.raises(ValueError):
        read_query(spark, "jdbc:derby:memory:none", "  ")


def test_jdbc_reads_a_query_in_parallel(spark):
    url = "jdbc:derby:memory:panelcast_test;create=true"
    df = spark.createDataFrame([(i, f"r{i % 3}", float(i)) for i in range(50)], "k long, region string, v double")
    df.write.format("jdbc").options(url=url, dbtable="T", driver="org.apache.derby.jdbc.EmbeddedDriver").mode("overwrite").save()
    got = read_query(
        spark, url, 'SELECT "k" AS K, "v" AS V FROM T WHERE "v" >= 10', driver="org.apache.derby.jdbc.EmbeddedDriver",
        partition_column="K", num_partitions=4,
    )
    assert got.rdd.getNumPartitions() == 4
    assert sorted(r["K"] for r in got.collect()) == list(range(10, 50))


def test_json_manifest_resolves_paths_and_cleans(spark, scratch):
    import json
    import os

    os.makedirs(f"{scratch}/config")
    os.makedirs(f"{scratch}/data")
    with open(f"{scratch}/data/supply.csv", "w") as fh:
        fh.write("Fiscal Year,Health Authority,Occupation,Head Count\n2020, north ,nurse,99\n2020,north,nurse,10\n2021,north,nurse,\n")
    manifest = {
        "datasets": [
            {"name": "workforce", "path": "data/supply.csv", "column_map": {"Head Count": "workforce_supply"}}
        ]
    }
    with open(f"{scratch}/config/manifest.json", "w") as fh:
        json.dump(manifest, fh)
    from panelcast.sources.manifest import read_manifest

    specs = read_manifest(f"{scratch}/config/manifest.json")
    assert specs[0].path == f"{scratch}/data/supply.csv"
    cleaned, quality = run_manifest(spark, specs)
    rows = sorted((r["year"], r["region"], r["profession"], r["workforce_supply"]) for r in cleaned["workforce"].collect())
    assert rows == [(2020, "North", "Nurse", 99.0), (2021, "North", "Nurse", 99.0)]
    assert quality.first()["rows_before"] == 3
    with open(f"{scratch}/config/empty.json", "w") as fh:
        json.dump({"datasets": []}, fh)
    with pytest.raises(ValueError):
        read_manifest(f"{scratch}/config/empty.json")
