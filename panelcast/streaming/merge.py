"""Keyed merge of workforce return batches: the first submission per key wins.

Each batch is parsed like the cleaning step (year, region, profession,
supply) and rows without a year are left out.  The supply table is an
append-only set of parts, one per committed batch: a batch adds the winner
of each of its keys, and the table is read as the lowest ``record_no`` per key
over all parts.  So

* a batch takes as long as its own rows, however large the table has grown;
* merging a batch twice, or again in a later run, changes nothing in the table;
* a replayed batch overwrites its own part;
* streams with checkpoints of their own add to one table, since a part is
  named by checkpoint and batch;
* the per-key winner is found with a partially aggregated ``groupBy`` on
  the key (null keys compare equal), never by gathering a key's rows.

Batches arrive through Structured Streaming (``foreachBatch``), whose
checkpoint records committed batches and resumes after the last one.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast.operators.cleaning import KEY_COLUMNS, dedupe_keep_first

MERGED_COLUMNS = ("record_no", "year", "region", "profession", "workforce_supply")


def part_name(batch_id: int, source: str = "") -> str:
    """Name of a batch's part; ``source`` tells apart streams that number their batches alike."""
    return f"{hashlib.sha256(source.encode()).hexdigest()[:16]}-{batch_id:012d}"


def read_merged(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Current supply table: lowest record_no per key over the committed parts."""
    try:
        parts = spark.read.parquet(table_dir)
    except AnalysisException:
        return None
    return dedupe_keep_first(parts.select(*MERGED_COLUMNS), KEY_COLUMNS, order="record_no")


def merge_batch(spark: SparkSession, parsed_batch: DataFrame, table_dir: str, batch_id: int, source: str = "") -> None:
    """Add the first row per key of one parsed batch, as the part of this source and batch.

    Earlier parts are not read: reading the table settles which part wins a key.
    """
    part = part_name(batch_id, source)
    rows = parsed_batch.filter(F.col("year").isNotNull()).select(*MERGED_COLUMNS)
    best = dedupe_keep_first(rows, KEY_COLUMNS, order="record_no")
    best.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/batch={part}")


def start_merge_stream(
    batches: DataFrame,
    parse,
    table_dir: str,
    checkpoint_dir: str,
) -> StreamingQuery:
    """Merge every micro-batch of ``batches`` (parsed by ``parse``) into the table at ``table_dir``."""
    spark = batches.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, parse(batch), table_dir, batch_id, source=checkpoint_dir)

    return (
        batches.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
