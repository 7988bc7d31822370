"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two fingerprints within a given number of bits meet halfway: every distinct
fingerprint is entered under all variants within half that distance of it, so
fingerprints that are close share a variant.  The variants are the shuffle
key.  A variant holds few distinct fingerprints however many documents share
each, because all of them lie in the ball around it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.llm.store import written

HASH_SEED = 42
#: Shingles whose bits are counted at a time.
_BLOCK = 200_000


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text as a signed integer.

    A-Z become lower case; shingles of words, joined by single spaces, are
    hashed with XXH64, repeats included.  A bit is set if it is in over half of
    the hashes.  A shorter text is one shingle; a text without words gives 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    count = len(words) - n + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", count)
    ones = np.zeros(64, np.int64)
    for i in range(0, count, _BLOCK):
        bits = np.unpackbits(hashes[i:i + _BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` of every row of ``docs``."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.int64())], names=["id", "fingerprint"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        scan, f"id {id_type}, fingerprint long")


def close_pairs(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``max_bits`` of each other.

    Not every close pair is listed, but the pairs have the same connected
    components as all of them.  For an even distance all fingerprints under a
    variant are close to each other, so each is paired with the smallest one.
    For an odd distance half of it is rounded up, and pairs are checked.
    """
    half = (max_bits + 1) // 2
    masks = [0, *(sum(1 << b for b in bits) for k in range(1, half + 1) for bits in combinations(range(64), k))]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    variants = distinct.select("fingerprint", F.explode(F.transform(
        F.array(*[F.lit(m).cast("long") for m in masks]), lambda m: m.bitwiseXOR(F.col("fingerprint")))).alias("variant"))
    if max_bits % 2 == 0:
        smallest = F.min("fingerprint").over(Window.partitionBy("variant"))
        pairs = variants.select(smallest.alias("a"), F.col("fingerprint").alias("b"))
    else:
        other = variants.select("variant", F.col("fingerprint").alias("a"))
        pairs = variants.join(other, "variant").select("a", F.col("fingerprint").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return pairs.where((F.col("a") < F.col("b")) & near).distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: the id column, ``fingerprint`` and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest id that links reach, the
    document's own included.  Null and empty texts have fingerprint 0 and link
    like any other.  An empty table gives an empty result.
    """
    marked = written(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    first = written(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    pairs = written(close_pairs(first, max_bits), "close-fingerprints")
    roots = connected_components(pairs)
    placed = first.join(roots, F.col("node") == F.col("fingerprint"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = written(placed.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint-groups")
    return marked.join(groups, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the smallest id of each group of near duplicates; rows that share that id all stay."""
    kept = near_duplicates(docs, shingle_words, max_bits, id_col, text_col).where(
        F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("__id")).distinct()
    return docs.join(kept, F.col(id_col).eqNullSafe(F.col("__id")), "left_semi")
