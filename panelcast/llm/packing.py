"""Packing documents into fixed-length sequences by harmonic classes.

A document fills whole sequences first.  Its rest is put in the class of
lengths that fit k times into a sequence, and a bin of class k takes exactly
k pieces, so each class is filled without looking at any other and every task
packs its own documents alone.  Long rests are cut to the class's full length
(a half, a third, ... of a sequence) and what is left goes to a smaller class,
so bins have next to no padding.  Pieces in bins that a task could not fill
are laid end to end at its end, which leaves one partly filled sequence per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from panelcast.llm.token_files import text_batches
from panelcast.llm.tokens import encoder

#: From this class on a rest stays whole: it wastes less than one part in so many.
WHOLE_CLASS = 24
_COLUMNS = ("id", "start", "tokens", "doc_tokens", "sequence_id", "offset")


class HarmonicPacker:
    """Bins of one task: ``add`` and ``finish`` return the pieces whose place is settled.

    A piece is (document id, start in the document, ids, ids of the whole
    document, sequence number, offset in the sequence).
    """

    def __init__(self, capacity: int, first_sequence: int = 0):
        self.capacity, self.next = capacity, first_sequence
        self.open: dict[int, list] = {}

    def _sequence(self, pieces: list) -> list:
        placed, offset = [], 0
        for doc, start, ids, total in pieces:
            placed.append((doc, start, ids, total, self.next, offset))
            offset += len(ids) // 4
        self.next += 1
        return placed

    def add(self, doc, ids: bytes) -> list:
        """Place one document, given its ids as 32-bit integers."""
        settled, start, total = [], 0, len(ids) // 4
        while start < total:
            rest = total - start
            fits = max(1, self.capacity // rest)
            length = rest
            if fits < WHOLE_CLASS:
                fits = -(-self.capacity // rest) if rest < self.capacity else 1
                length = self.capacity // fits
            bin_ = self.open.setdefault(fits, [])
            bin_.append((doc, start, ids[4 * start:4 * (start + length)], total))
            if len(bin_) == fits:
                settled += self._sequence(self.open.pop(fits))
            start += length
        return settled

    def finish(self) -> list:
        """Lay the pieces of all unfilled bins end to end, cut where a sequence ends."""
        settled, room, sequence = [], self.capacity, []
        for doc, start, ids, total in (piece for fits in sorted(self.open) for piece in self.open[fits]):
            while ids:
                sequence.append((doc, start, ids[:4 * room], total))
                taken = len(sequence[-1][2]) // 4
                start, ids, room = start + taken, ids[4 * taken:], room - taken
                if not room:
                    settled, room, sequence = settled + self._sequence(sequence), self.capacity, []
        self.open = {}
        return settled + (self._sequence(sequence) if sequence else [])


def packed_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Encode all texts, each followed by ``end_id``, and pack them into sequences of ``capacity`` ids.

    Returns one row per piece of a document: the id column, ``start`` (ids of
    the document before the piece), ``tokens`` (its ids as little-endian
    unsigned 32-bit integers), ``doc_tokens`` (ids of the whole document),
    ``sequence_id`` and ``offset``, the piece's place in its sequence.  The
    pieces of a sequence leave no gap.  A null text is empty and consists of
    the end id.  Rows that repeat an id are packed each.  No rows are shuffled.
    """
    end = int(end_id).to_bytes(4, "little")
    id_type = docs.schema[id_col].dataType

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        packer = HarmonicPacker(capacity, TaskContext.get().partitionId() << 36)
        types = None

        def rows(pieces: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*pieces), types)], names=list(_COLUMNS))

        for batch, texts in text_batches(batches, "text"):
            types = [batch.schema.field("id").type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            pieces = [p for doc, ids in zip(batch.column("id").to_pylist(), encode(texts)) for p in packer.add(doc, ids.tobytes() + end)]
            if pieces:
                yield rows(pieces)
        if rest := packer.finish():
            yield rows(rest)

    schema = f"id {id_type.simpleString()}, start long, tokens binary, doc_tokens long, sequence_id long, offset long"
    return (
        docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text").mapInArrow(pack, schema).withColumnRenamed("id", id_col)
    )
