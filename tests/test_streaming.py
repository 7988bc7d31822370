import datetime as dt
import os

from pyspark.sql import functions as F

from panelcast.operators.cleaning import KEY_COLUMNS, dedupe_keep_first
from panelcast.operators.prepare import demand_by_area
from panelcast.plans.prepare import parsed_returns
from panelcast.streaming.demand import latest_demand, start_demand_stream
from panelcast.streaming.merge import merge_batch, part_name, read_merged, start_merge_stream

CASES = "case_id long, reported_date string, ha string, lha string, received_at timestamp_ntz"
AUTH = [(1, "Cedar Coast", True), (2, "Elsewhere", False)]


def case_batches():
    t0 = dt.datetime(2021, 1, 1)
    first = [(1, "2020-01-01", "Cedar Coast", "Bay", t0), (2, "2020-01-02", "1 - Cedar Coast", "Bay", t0)]
    # A report arriving a year late still counts, and a re-sent row counts again.
    second = [(3, "2019-06-01", "Cedar Coast", "Cove", t0.replace(year=2022)), (3, "2019-06-01", "Cedar Coast", "Cove", t0.replace(year=2022))]
    third = [(4, "bad", "Cedar Coast", "Bay", t0.replace(year=2023)), (5, "2021-01-01", "Elsewhere", "Bay", t0.replace(year=2023)),
             (6, "2021-03-01", "Cedar Coast Health Authority", "BAY", t0.replace(year=2023))]
    return [first, second, third]


def run_demand(spark, landing, run_dir):
    stream = spark.readStream.schema(CASES).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(landing)
    auth = spark.createDataFrame(AUTH, "authority_id long, authority_name string, in_scope boolean")
    start_demand_stream(stream, auth, f"{run_dir}/table", f"{run_dir}/checkpoint").awaitTermination()
    return {(r["year"], r["region"]): r["demand_index"] for r in latest_demand(spark, f"{run_dir}/table").collect()}


def test_streaming_demand_survives_a_restart(spark, scratch):
    batches = case_batches()
    landing = f"{scratch}/landing"
    for i, rows in enumerate(batches[:2]):
        spark.createDataFrame(rows, CASES).coalesce(1).write.parquet(f"{landing}/b={i}")
    partial = run_demand(spark, landing, scratch)
    assert partial == {(2020, "Bay"): 2, (2019, "Cove"): 2}
    spark.createDataFrame(batches[2], CASES).coalesce(1).write.parquet(f"{landing}/b=2")
    final = run_demand(spark, landing, scratch)
    everything = spark.createDataFrame([r for b in batches for r in b], CASES)
    auth = spark.createDataFrame(AUTH, "authority_id long, authority_name string, in_scope boolean")
    expected = {(r["year"], r["region"]): r["demand_index"] for r in demand_by_area(everything, auth).collect()}
    assert final == expected == {(2020, "Bay"): 2, (2019, "Cove"): 2, (2021, "BAY"): 1}


RETURNS = "record_no long, source_file string, line_no long, fiscal_year string, region string, role string, fte string"


def return_batches():
    # Made-up submissions; later files may carry lower record numbers for a key.
    return [
        [(10, "f1", 1, "2020", "Bay", "Nurse", "5"), (11, "f1", 2, "2021", "Bay", "Nurse", "6"), (12, "f1", 3, "bad", "Bay", "Nurse", "1")],
        [(3, "f2", 1, "2020", "Bay", "Nurse", "9"), (4, "f2", 2, "2020", None, "Nurse", "2"), (13, "f2", 3, "2021", "Bay", "Nurse", "7")],
        [(20, "f3", 1, "2020", None, "Nurse", "8"), (21, "f3", 2, "2022", "Cove", "Aide", "")],
    ]


def expected_merge(spark):
    everything = spark.createDataFrame([r for b in return_batches() for r in b], RETURNS)
    parsed = parsed_returns(everything).filter(F.col("year").isNotNull())
    return sorted(r["record_no"] for r in dedupe_keep_first(parsed, KEY_COLUMNS, order="record_no").collect())


def test_merge_batches_is_idempotent(spark, scratch):
    table = f"{scratch}/table"
    for i, rows in enumerate(return_batches()):
        merge_batch(spark, parsed_returns(spark.createDataFrame(rows, RETURNS)), table, i)
    first = sorted(r["record_no"] for r in read_merged(spark, table).collect())
    # Replaying a batch, or merging it again later, changes nothing.
    merge_batch(spark, parsed_returns(spark.createDataFrame(return_batches()[1], RETURNS)), table, 1)
    merge_batch(spark, parsed_returns(spark.createDataFrame(return_batches()[1], RETURNS)), table, 7)
    again = sorted(r["record_no"] for r in read_merged(spark, table).collect())
    assert first == again == expected_merge(spark) == [3, 4, 11, 21]


def test_merge_stream_resumes_from_the_last_committed_batch(spark, scratch):
    landing = f"{scratch}/landing"
    batches = return_batches()

    def run():
        stream = spark.readStream.schema(RETURNS).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(landing)
        start_merge_stream(stream, parsed_returns, f"{scratch}/table", f"{scratch}/checkpoint").awaitTermination()
        return sorted(r["record_no"] for r in read_merged(spark, f"{scratch}/table").collect())

    spark.createDataFrame(batches[0], RETURNS).coalesce(1).write.parquet(f"{landing}/b=0")
    assert run() == [10, 11]
    for i in (1, 2):
        spark.createDataFrame(batches[i], RETURNS).coalesce(1).write.parquet(f"{landing}/b={i}")
    assert run() == expected_merge(spark)


def test_later_run_with_its_own_checkpoint_adds_to_the_table(spark, scratch):
    table = f"{scratch}/table"
    for run, rows in enumerate(return_batches()):
        merge_batch(spark, parsed_returns(spark.createDataFrame(rows, RETURNS)), table, 0, source=f"checkpoint-{run}")
    both = sorted(r["record_no"] for r in read_merged(spark, table).collect())
    at_once = f"{scratch}/at-once"
    every = [row for rows in return_batches() for row in rows]
    merge_batch(spark, parsed_returns(spark.createDataFrame(every, RETURNS)), at_once, 0)
    assert both == sorted(r["record_no"] for r in read_merged(spark, at_once).collect())


def test_a_batch_is_merged_without_reading_the_earlier_ones(spark, scratch):
    table = f"{scratch}/table"
    # An earlier part that cannot be read, made up for this test.
    os.makedirs(f"{table}/batch=earlier")
    with open(f"{table}/batch=earlier/part-0.parquet", "w") as part:
        part.write("not a Parquet file")
    merge_batch(spark, parsed_returns(spark.createDataFrame(return_batches()[0], RETURNS)), table, 0)
    merged = spark.read.parquet(f"{table}/batch={part_name(0)}")
    assert sorted(r["record_no"] for r in merged.collect()) == [10, 11]
