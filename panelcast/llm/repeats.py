"""Removing long passages that occur more than once, by difference-cover sampling of suffixes.

A suffix array finds repeated strings as neighbours in the sorted order of all
suffixes.  Here only a sample of the suffixes is sorted first: positions whose
remainder lies in a difference cover.  However two copies of a passage are
placed in their documents, some position near the start of both is sampled.

1.  Name the strings at sampled positions.  Three names of length n make one
    of length 3n, up to the length that a passage surely has left there.
2.  Sort the names and compare neighbours: a passage can start only shortly
    before a name that occurs twice.
3.  Merge in the remaining suffixes at those places: name the strings of the
    full length there, sort, and compare neighbours again.

Names are 64-bit hashes, so two of them are ordered and compared in one step.
Texts stay in blocks on shared storage.  A block sends each name once,
whatever the number of its copies, and gets back one mark for it, so a very
common passage does not gather in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.store import written
from panelcast.llm.token_files import text_batches

#: Text bytes in a block; names sorted by one task.
BLOCK_BYTES = 1 << 20
BUCKET_NAMES = 4_000_000
#: Marks that are sent to all workers at most; more are joined by a shuffle.
BROADCAST_BYTES = 48 << 20
ALONE, FIRST, LATER = 0, 1, 2
_PIECE = 1 << 14


def difference_cover(most: int) -> tuple[int, np.ndarray]:
    """Period v of ``most`` at most, and remainders so that every distance modulo v lies between two of them.

    Colbourn and Ling's rule: 6r + 4 remainders for v = 24r² + 36r + 13.
    """
    r = -1
    while 24 * (r + 1) ** 2 + 36 * (r + 1) + 13 <= most:
        r += 1
    if r < 0:
        return 1, np.array([0])
    steps = [1] * r + [r + 1] + [2 * r + 1] * r + [4 * r + 3] * (2 * r + 1) + [2 * r + 2] * (r + 1) + [1] * r
    return 24 * r * r + 36 * r + 13, np.concatenate([[0], np.cumsum(steps)])


def _named(data: np.ndarray, length: int) -> np.ndarray:
    named, n = data.astype(np.uint64) + np.uint64(1), 1
    factor = np.uint64(0x9E3779B97F4A7C15)
    while n < length:
        # The last triple overlaps so as to end at the wanted length.
        longer = min(3 * n, length)
        count = len(data) - longer + 1
        middle, last = (longer - n) // 2, longer - n
        triples = named[:count] * factor
        triples += named[middle:middle + count]
        triples *= factor
        triples += named[last:last + count]
        triples ^= triples >> np.uint64(31)
        named, n = triples, longer
    return named * factor


def names(data: np.ndarray, length: int) -> np.ndarray:
    """Name of the string of ``length`` bytes at every position where one starts.

    Works on pieces that fit a processor's cache.
    """
    count = max(0, len(data) - length + 1)
    found = np.empty(count, np.uint64)
    for a in range(0, count, _PIECE):
        b = min(a + _PIECE, count)
        found[a:b] = _named(data[a:b + length - 1], length)
    return found


class _Block:
    """Documents of one block, read for passages of ``length`` bytes."""

    def __init__(self, text: bytes, ends: np.ndarray, length: int):
        self.text, self.length = np.frombuffer(text, np.uint8), length
        self.ends = ends
        self.starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        self.period, self.cover = difference_cover(length // 2)

    def digests(self) -> np.ndarray:
        """A name for each whole document."""
        data = self.text.tobytes()
        return np.array([int.from_bytes(hashlib.blake2b(data[a:b], digest_size=8).digest(), "little")
                         for a, b in zip(self.starts.tolist(), self.ends.tolist())], np.uint64)

    def sample(self) -> tuple[np.ndarray, np.ndarray]:
        """Sampled positions and the names there."""
        rest = self.length - self.period + 1
        named = names(self.text, rest)
        positions = []
        for a, b in zip(self.starts.tolist(), self.ends.tolist()):
            if b - a >= self.length:
                at = (np.arange(a, b - rest + 1, self.period)[:, None] + self.cover).ravel()
                positions.append(at[at <= b - rest])
        at = np.concatenate(positions) if positions else np.zeros(0, np.int64)
        return at, named[at]

    def candidates(self, copies: np.ndarray, shared: np.ndarray) -> np.ndarray:
        """Positions where a repeated passage may start, by the marks of the documents and of the sampled names."""
        at, _ = self.sample()
        edges = np.zeros(len(self.text) + 1, np.int32)
        hits = at[shared != ALONE]
        np.add.at(edges, np.maximum(hits - self.period + 1, 0), 1)
        np.add.at(edges, hits + 1, -1)
        near = np.cumsum(edges[:-1]) > 0
        for a, b, copy in zip(self.starts.tolist(), self.ends.tolist(), copies.tolist()):
            # Passages start early enough to end in the document.  Of equal documents one speaks for all.
            near[max(a, b - self.length + 1) if copy != LATER else a:b] = False
        return np.flatnonzero(near)

    def passages(self, at: np.ndarray) -> np.ndarray:
        """Names of the full-length strings at the positions."""
        found = np.zeros(len(at), np.uint64)
        which = np.searchsorted(self.ends, at, side="right")
        for doc in np.unique(which):
            own, start = which == doc, self.starts[doc]
            first = int(at[own][0])
            found[own] = names(self.text[first:self.ends[doc]], self.length)[at[own] - first]
        return found


def _short(keys: np.ndarray, bits: int) -> np.ndarray:
    """Keys cut to their first 32 bits after those of the bucket, which is enough for a filter."""
    return keys >> np.uint64(32 - bits)


def _bucket_bits(n_keys: int) -> int:
    return max(3, (n_keys // BUCKET_NAMES).bit_length())


def _marks_of(keys: np.ndarray, sent_marks: bytes | None) -> np.ndarray:
    """Marks for all keys of a block, from those of its distinct keys in order."""
    distinct, first, which, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    if not len(keys):
        return np.zeros(0, np.uint8)
    # One byte holds the marks of four keys.
    packed = np.frombuffer(sent_marks, np.uint8)
    marks = ((packed[:, None] >> np.array([0, 2, 4, 6], np.uint8)) & 3).ravel()
    marks = marks[marks != 3]
    marks = np.where((marks == ALONE) & (counts > 1), FIRST, marks)[which]
    later = np.ones(len(keys), bool)
    later[first] = False
    return np.where(later, LATER, marks)


def _packed(marks: np.ndarray) -> bytes:
    """Four marks to a byte; the last byte is filled up with 3."""
    marks = np.concatenate([marks, np.full(-len(marks) % 4, 3, np.uint8)]).reshape(-1, 4)
    return (marks << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8).tobytes()


def _marked(blocks: DataFrame, keys: Callable[[dict], np.ndarray], bits: int, name: str, short: bool = False) -> DataFrame:
    """Marks of every block's distinct keys: whether a key is in one block alone, here first, or here later.

    The first ``bits`` bits of a key name the task that sorts it; ``short``
    keys have 32 bits more, others fill 64.  Returns ``block`` and a binary
    column ``name`` with the marks in the order of the keys.
    """
    rest, kind = np.uint64(32 if short else 64 - bits), np.uint32 if short else np.uint64

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                values = {c: batch.column(c)[row].as_py() for c in batch.schema.names}
                distinct = np.unique(keys(values))
                used, cuts = np.unique(distinct >> rest, return_index=True)
                parts = [distinct[a:b].astype(kind).tobytes() for a, b in zip(cuts, [*cuts[1:], len(distinct)])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(used), values["block"])), pa.array(used.astype(np.int32)), pa.array(parts, pa.binary())],
                    names=["block", "bucket", "keys"])

    def mark(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("block")
        parts = [np.frombuffer(x, kind) for x in bucket.column("keys").to_pylist()]
        every = np.concatenate(parts)
        order = np.argsort(every, kind="stable")
        same = every[order[1:]] == every[order[:-1]]
        marks = np.zeros(len(every), np.uint8)
        marks[order[:-1][same]] = FIRST
        marks[order[1:][same]] = LATER
        cuts = np.cumsum([0, *map(len, parts)])
        return pa.table({"block": bucket.column("block"), "bucket": bucket.column("bucket"),
                         "marks": pa.array([_packed(marks[a:b]) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())})

    marked = (
        blocks.mapInArrow(send, "block long, bucket int, keys binary")
        .groupBy("bucket").applyInArrow(mark, "block long, bucket int, marks binary")
    )
    in_order = F.array_sort(F.collect_list(F.struct("bucket", "marks")))
    joined = F.aggregate(in_order, F.lit(b""), lambda all_, part: F.concat(all_, part["marks"]))
    return written(marked.groupBy("block").agg(joined.alias(name)), f"marks-{name}")


def _with_marks(blocks: DataFrame, marks: DataFrame, name: str) -> DataFrame:
    size = marks.agg(F.sum(F.octet_length(name))).first()[0] or 0
    return blocks.join(F.broadcast(marks) if size <= BROADCAST_BYTES else marks, "block", "left")


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte of ``docs`` covered by a string of ``length`` bytes that also starts elsewhere.

    Texts are their UTF-8 bytes; a null text is empty.  The other occurrence
    may be in the same document and may overlap; strings are judged in the
    texts as they came, and never reach over the end of a document.

    Returns one row per row of ``docs``: the id column, ``n_bytes``,
    ``spans`` (start and end of each removed run of bytes, in order) and
    ``kept`` (the remaining bytes).
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 36
        for batch, texts in text_batches(batches, "text", BLOCK_BYTES):
            data = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
            ids = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.column("id"))
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), ids, pa.array([np.cumsum([len(x) for x in data])], pa.list_(pa.int64())),
                 pa.array([b"".join(data)], pa.binary())], names=["block", "ids", "ends", "text"])
            number += 1

    blocks = written(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(gather, f"block long, ids array<{id_type}>, ends array<long>, text binary"), "text-blocks")
    n_docs, n_bytes = blocks.agg(F.sum(F.size("ids")), F.sum(F.octet_length("text"))).first()
    period, cover = difference_cover(length // 2)
    sample_bits = _bucket_bits((n_bytes or 0) * len(cover) // period)

    def block_of(row: dict) -> _Block:
        return _Block(row["text"], np.array(row["ends"], np.int64), length)

    def places(row: dict) -> tuple[_Block, np.ndarray, np.ndarray]:
        block = block_of(row)
        copies = _marks_of(block.digests(), row["copies"])
        return block, copies, block.candidates(copies, _marks_of(_short(block.sample()[1], sample_bits), row["sampled"]))

    def passage_names(row: dict) -> np.ndarray:
        block, _, at = places(row)
        return block.passages(at)

    texts = blocks.drop("ids")
    copies = _marked(texts, lambda row: block_of(row).digests(), _bucket_bits(n_docs or 0), "copies")
    sampled = _marked(texts, lambda row: _short(block_of(row).sample()[1], sample_bits), sample_bits, "sampled", short=True)
    blocks = _with_marks(_with_marks(blocks, copies, "copies"), sampled, "sampled")
    passages = _marked(blocks.drop("ids"), passage_names, _bucket_bits((n_bytes or 0) // 4), "passages")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                values = {c: batch.column(c)[row].as_py() for c in batch.schema.names if c != "ids"}
                block, copies, at = places(values)
                repeated = at[_marks_of(block.passages(at), values["passages"]) != ALONE]
                edges = np.zeros(len(block.text) + 1, np.int32)
                edges[repeated] += 1
                np.add.at(edges, repeated + length, -1)
                gone = np.cumsum(edges[:-1]) > 0
                spans, kept = [], []
                for a, b, copy in zip(block.starts.tolist(), block.ends.tolist(), copies.tolist()):
                    own = gone[a:b]
                    if copy != ALONE and b - a >= length:
                        own = np.ones(b - a, bool)
                    turns = np.flatnonzero(np.diff(np.concatenate([[0], own.view(np.int8), [0]])))
                    spans.append([{"start": s, "end": e} for s, e in turns.reshape(-1, 2).tolist()])
                    kept.append(block.text[a:b][~own].tobytes())
                kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[row].values, pa.array(block.ends - block.starts), pa.array(spans, kind), pa.array(kept, pa.binary())],
                    names=["id", "n_bytes", "spans", "kept"])

    return _with_marks(blocks, passages, "passages").mapInArrow(
        cut, f"id {id_type}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary").withColumnRenamed("id", id_col)
