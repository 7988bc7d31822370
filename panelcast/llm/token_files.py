"""Token ids of a corpus in ORC files that can be read in parallel and by document.

Documents are encoded in id order, and every file holds one range of ids.  ORC
stores the ids of the tokens as run-length encoded integers in stripes that
tasks read independently.  Its row indexes give the range of document ids in
each row group, and Bloom filters tell which row groups cannot hold a given
id, so a lookup of a few documents reads little more than them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.store import written
from panelcast.llm.tokens import encoder

#: Rows between index entries, and bytes of a stripe.
INDEX_STRIDE = 1000
STRIPE_BYTES = 64 << 20
#: Text characters that are encoded before their ids are handed on.
BATCH_CHARS = 4_000_000


def token_lists(ids: list[bytes]) -> pa.Array:
    """Byte strings of 32-bit ids as an Arrow list column."""
    ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.Array.from_buffers(
        pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))]))


def text_batches(batches: Iterable[pa.RecordBatch], column: str, most: int = BATCH_CHARS) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Slices of the batches and their texts, of about ``most`` characters or a single text."""
    for batch in batches:
        texts, start, held = batch.column(column), 0, 0
        for i, n in enumerate(pc.binary_length(texts).to_pylist()):
            if i > start and held + (n or 0) > most:
                yield batch.slice(start, i - start), texts.slice(start, i - start).to_pylist()
                start, held = i, 0
            held += n or 0
        if len(batch) > start:
            yield batch.slice(start), texts.slice(start).to_pylist()


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode all texts and write them in ascending order of document id.

    Each row has the document's id, ``tokens`` (its ids, then ``end_id``),
    ``part`` (the number of its range of ids) and ``first`` (ids before it in
    that range).  A null text is empty and has the end id alone; a null
    document id comes first.  Rows that repeat an id follow each other.
    """
    end = int(end_id).to_bytes(4, "little")

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, first = encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch, texts in text_batches(batches, "text"):
            ids = [own.tobytes() + end for own in encode(texts)]
            ends = first + np.cumsum([len(x) // 4 for x in ids])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.full(len(ids), part), pa.int32()),
                 pa.array(np.concatenate([[first], ends[:-1]]), pa.int64()), token_lists(ids)],
                names=["id", "part", "first", "tokens"])
            first = int(ends[-1])

    id_type = docs.schema[id_col].dataType.simpleString()
    tie = F.xxhash64("text")
    (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange("id", tie).sortWithinPartitions("id", tie)
        .mapInArrow(encoded, f"id {id_type}, part int, first long, tokens array<int>")
        .withColumnRenamed("id", id_col)
        .write.option("orc.create.index", "true").option("orc.row.index.stride", INDEX_STRIDE)
        .option("orc.stripe.size", STRIPE_BYTES).option("orc.bloom.filter.columns", id_col)
        .option("orc.compress", "ZSTD").orc(path)
    )


def read_token_files(spark: SparkSession, path: str, only: Column | None = None) -> DataFrame:
    """The written documents; a condition on the document id in ``only`` prunes stripes and row groups."""
    files = spark.read.orc(path)
    return files if only is None else files.where(only)


def token_index(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Where each document's ids lie in the whole corpus, from the files' contents.

    Returns the id column, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32``, the CRC-32 of the ids as little-endian
    unsigned 32-bit integers.
    """

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            ends = tokens.offsets.to_numpy()
            data = memoryview(tokens.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)).cast("B")
            crcs = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("part"), batch.column("first"),
                 pa.array(np.diff(ends), pa.int64()), pa.array(crcs, pa.int64())],
                names=["id", "part", "first", "n_tokens", "ids_crc32"])

    id_type = files.schema[id_col].dataType.simpleString()
    documents = written(files.select(F.col(id_col).alias("id"), "part", "first", "tokens").mapInArrow(
        sums, f"id {id_type}, part int, first long, n_tokens long, ids_crc32 long"), "token-index")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = documents.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return documents.join(offsets, "part").select(
        F.col("id").alias(id_col), (F.col("offset") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")
