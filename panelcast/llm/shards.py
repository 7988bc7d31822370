"""Shuffled shards by a two-pass external shuffle.

The first pass scatters documents over buckets small enough for a worker's
memory, by seeded hashes.  The second loads one bucket at a time, permutes it
with a seeded Fisher-Yates shuffle and writes it.  A shard is a run of
buckets, and the document's id and the number of shards alone decide which
shard it is in: it goes to the shard for which it draws the highest hash, so
one more shard takes documents only into itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.store import new_folder

#: Text bytes that a bucket holds on average.
BUCKET_BYTES = 32 << 20
#: What a document costs besides its text.
ROW_BYTES = 8


def shard_of(id_col: Column, n_shards: int, seed: int) -> Column:
    """Shard that an id belongs to among ``n_shards``."""
    return F.greatest(
        *[F.struct(F.xxhash64(F.lit(seed), id_col, F.lit(i)).alias("draw"), F.lit(i).alias("shard")) for i in range(n_shards)]
    )["shard"] if n_shards > 1 else F.lit(0)


def _shuffled(bucket: pa.Table) -> pa.Table:
    """The bucket's rows in random order, numbered on from its first slot."""
    # The order in which a shuffle delivers rows can change between attempts.
    bucket = bucket.take(pc.sort_indices(bucket, sort_keys=[("tie", "ascending"), ("size", "ascending")]))
    keys = [bucket.column(c)[0].as_py() for c in ("seed", "shard", "bucket")]
    order = np.random.default_rng(keys).permutation(len(bucket))
    slots = pa.array(bucket.column("slot")[0].as_py() + np.arange(len(bucket)), pa.int64())
    shuffled = bucket.take(pa.array(order))
    return shuffled.set_column(shuffled.schema.get_field_index("slot"), "slot", slots)


def write_shards(
    docs: DataFrame, path: str, n_shards: int = 24, id_col: str = "doc_id", text_col: str = "text",
    seed: int = 11, bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write id and text of all ``docs`` as shuffled Parquet shards and return them as read back.

    Files lie in ``path/shard=N``; ``slot`` numbers a shard's documents from 0
    without gaps, in shuffled order.  Columns: the id column, the text column,
    ``size`` (UTF-8 bytes plus ``ROW_BYTES``), ``slot``, ``shard``.  A null
    text stays null and has no bytes.  Rows that repeat an id share its shard
    but not its bucket, unless they repeat the text as well.  An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    ids = F.col(id_col)
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + ROW_BYTES
    total = docs.agg(F.sum(size)).first()[0] or 0
    buckets = max(1, -(-total // (n_shards * bucket_bytes)))
    tie = F.xxhash64(F.lit(seed + 1), ids, F.col(text_col))
    scattered = docs.select(
        ids.alias("id"), F.col(text_col).alias("text"), size.alias("size"), tie.alias("tie"), F.lit(seed).alias("seed"),
        shard_of(ids, n_shards, seed).alias("shard"), F.pmod(tie, F.lit(buckets)).alias("bucket"),
    )
    counts = scattered.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("slot"))
    placed = scattered.join(first, ["shard", "bucket"])
    (
        placed.groupBy("shard", "bucket").applyInArrow(_shuffled, placed.schema)
        .select(F.col("id").alias(id_col), F.col("text").alias(text_col), "size", "slot", "shard")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard").parquet(path)
    )
    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in (id_col, text_col))
    return spark.read.schema(f"{fields}, size long, slot long, shard int").parquet(path)


def sharded(docs: DataFrame, n_shards: int = 24, seed: int = 11, **options) -> DataFrame:
    """:func:`write_shards` into a new folder under the session's shared folder."""
    return write_shards(docs, new_folder(docs.sparkSession, "shards"), n_shards, seed=seed, **options)
