"""Yearly case counts per local area, kept current from a stream of case reports.

The stream is aggregated with Structured Streaming's stateful ``groupBy``
and no watermark, so a report that arrives years after its date still
counts and nothing is dropped for lateness.  State holds one counter per
(year, area): it grows with the number of periods and areas, not with the
number of reports.  Each micro-batch publishes the complete count table
through ``foreachBatch``, overwriting a table versioned by batch id; a
replayed batch rewrites the same version, so the published table is exact
after a restart.  Progress and state live in the checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast.functions.dates import iso_report_year
from panelcast.functions.text import normalize_label
from panelcast.operators.prepare import in_scope_names


def demand_counts_stream(cases: DataFrame, authorities: DataFrame) -> DataFrame:
    """Streaming aggregate of in-scope case reports per (year, area).

    ``cases`` is a streaming DataFrame of case reports; ``authorities`` a
    static table of any size (stream-static left-semi join).
    """
    names = in_scope_names(authorities).withColumnRenamed("authority_name", "__authority")
    rows = cases.select(
        normalize_label("ha").alias("__authority"),
        iso_report_year("reported_date").alias("year"),
        normalize_label("lha").alias("region"),
    ).join(names, "__authority", "left_semi")
    rows = rows.filter(F.col("year").isNotNull() & F.col("region").isNotNull())
    return rows.groupBy("year", "region").agg(F.count(F.lit(1)).alias("demand_index"))


def start_demand_stream(
    cases: DataFrame,
    authorities: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream; every batch writes the full count table to ``table_dir/batch=<id>``."""
    counts = demand_counts_stream(cases, authorities)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select("year", "region", F.col("demand_index").cast("bigint")).write.mode("overwrite").parquet(
            f"{table_dir.rstrip('/')}/batch={batch_id:012d}"
        )

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option(
        "checkpointLocation", checkpoint_dir
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def latest_demand(spark: SparkSession, table_dir: str) -> DataFrame:
    """The most recently published count table."""
    versions = spark.read.parquet(table_dir)
    last = versions.agg(F.max("batch").alias("b")).first()["b"]
    return versions.filter(F.col("batch") == last).drop("batch")
