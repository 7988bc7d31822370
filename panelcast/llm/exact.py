"""Exact duplicate texts through an extendible-hash index on shared files.

Every text is normalised and hashed to a 64-bit key and entered into an index
written to the shared folder.  A directory maps the leading bits of a key to
a bucket: a bucket holding more keys than its capacity is split by one more
bit, doubling the directory, until none is overfull.  One task owns each
bucket and writes its entries in the order of their keys.  Keys entered more
than once may be copies or hash collisions, so only their texts are read again
and compared byte for byte; different texts under one key follow each other in
the key's chain.  Each document then looks up its chain.

A filter of bounded size tells every task which keys may be repeated, so a text
without copies never leaves the task that reads it.

The whole operator is DataFrame expressions.  Copies are added up before they
are sent to the owner of their bucket, so no task's work grows with the number
of copies of one text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.store import written
from panelcast.llm.words import without_white_space

#: Keys in a bucket before it splits, and leading key bits that the directory may use.
BUCKET_CAPACITY = 1 << 16
DIRECTORY_BITS = 16
#: Bits of the filter for repeated keys, and those in one of its rows (4 KB).
FILTER_BITS = 1 << 26
_ROW_BITS = 1 << 15


def _slot(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - DIRECTORY_BITS)


def directory(keys: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """Directory of an extendible hash over distinct ``key`` values: ``slot``, ``bucket``.

    A slot is the first ``DIRECTORY_BITS`` bits of a key, so the directory has
    at most ``2**DIRECTORY_BITS`` rows.  A bucket of depth d covers the slots
    that share d leading bits and is numbered ``2**d + those bits``.  Its depth
    is the smallest at which it holds at most ``capacity`` keys; at the last
    bit a bucket may exceed it.
    """
    slots = keys.groupBy(_slot(F.col("key")).alias("slot")).agg(F.count("*").alias("n"))
    depths = F.explode(F.sequence(F.lit(0), F.lit(DIRECTORY_BITS))).alias("depth")
    bucket = F.expr(f"shiftleft(1L, depth) + shiftright(slot, {DIRECTORY_BITS} - depth)")
    splits = slots.select("slot", "n", depths).withColumn("bucket", bucket)
    fits = (
        splits.groupBy("bucket").agg(F.sum("n").alias("held"))
        .where((F.col("held") <= capacity) | (F.col("bucket") >= 1 << DIRECTORY_BITS))
        .select("bucket")
    )
    # Numbers grow with depth, so the smallest fitting bucket is the least split one.
    return splits.join(fits, "bucket").groupBy("slot").agg(F.min("bucket").alias("bucket"))


def _filter_place(key: Column) -> tuple[Column, Column]:
    """Row of the filter that a key belongs to, and its bit there."""
    bit = key.bitwiseAND(F.lit(FILTER_BITS - 1))
    return F.floor(bit / _ROW_BITS), bit.bitwiseAND(F.lit(_ROW_BITS - 1))


def key_filter(keys: DataFrame) -> DataFrame:
    """Filter over the ``key`` column, of ``FILTER_BITS`` bits at most: ``part``, ``bits``."""
    part, bit = _filter_place(F.col("key"))
    return keys.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("bits"))


def with_presence(rows: DataFrame, key: Column, held: DataFrame) -> DataFrame:
    """``rows`` with ``maybe_held``: true for every key of the filter and for few others."""
    part, bit = _filter_place(key)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    held_bit = F.getbit(byte, bit.bitwiseAND(F.lit(7)).cast("int")) == 1
    return (
        rows.withColumn("part", part).join(F.broadcast(held), "part", "left")
        .withColumn("maybe_held", F.coalesce(held_bit, F.lit(False))).drop("part", "bits")
    )


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = BUCKET_CAPACITY
) -> DataFrame:
    """One row per row of ``docs``: which row of its equal texts stays.

    Texts are equal when identical without ASCII white space; a null text is
    empty, and all empty texts are equal.  Of equal texts the one with the
    most code points as it came stays, then the smallest id.  Rows repeating
    an id and text are counted each, and all of those that hold the kept id
    and text are marked kept.  Other columns are ignored; an empty table gives
    an empty result.

    Returns the id column, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text.
    """
    text = F.col(text_col)
    keyed = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.char_length(text), F.lit(0)).alias("n_chars"),
        without_white_space(text).alias("body"),
    ).withColumn("key", F.xxhash64("body"))
    digest = F.unhex(F.sha2("body", 256)).alias("digest")
    first = F.min(F.struct((-F.col("n_chars")).alias("shorter"), "id"))  # the longest, then the smallest id
    entries = written(keyed.select("id", "n_chars", "key", digest), "text-keys")
    per_key = written(entries.groupBy("key").agg(F.count("*").alias("n")), "keys")
    buckets = written(directory(per_key, capacity), "directory")  # at most 2**DIRECTORY_BITS rows

    # A text that passes the filter without a copy gets a chain of its own, which changes nothing.
    compared = (
        with_presence(keyed, F.col("key"), key_filter(per_key.where("n > 1"))).where("maybe_held")
        .groupBy("key", "body").agg(F.count("*").alias("group_size"), first.alias("first"))
        .select("key", digest, "group_size", "first")
    )
    index = written(
        compared.withColumn("slot", _slot(F.col("key"))).join(F.broadcast(buckets), "slot").drop("slot")
        .repartition("bucket").sortWithinPartitions("bucket", "key", "digest"),
        "text-index",
    )
    chains = index.select("bucket", "key", "digest", "group_size", F.col("first.id").alias("keep_id"), (-F.col("first.shorter")).alias("longest"))
    found = entries.withColumn("slot", _slot(F.col("key"))).join(F.broadcast(buckets), "slot").join(chains, ["bucket", "key", "digest"], "left")
    alone = F.col("group_size").isNull()
    return found.select(
        F.col("id").alias(id_col),
        F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("n_chars") == F.col("longest")))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, its columns unchanged.

    The row that stays is the one :func:`exact_duplicates` names; where rows
    repeat both its id and its length, one of them stays.
    """
    found = written(exact_duplicates(docs, id_col, text_col), "duplicates").withColumn("__digest", F.unhex("text_sha256"))
    key, text = F.xxhash64("__digest"), F.col(text_col)
    repeated = written(key_filter(found.where("group_size > 1").select(key.alias("key"))), "repeated-texts")

    def split(rows: DataFrame) -> DataFrame:
        return with_presence(rows.select(F.struct("*").alias("row"), key.alias("key")), F.col("key"), repeated)

    digests = docs.withColumn("__digest", F.unhex(F.sha2(without_white_space(text), 256)))
    alone = split(digests).where("NOT maybe_held").select("row.*")
    keep = split(found.where("kept")).where("maybe_held").select(
        F.col(f"row.{id_col}").alias("__id"), F.col("row.__digest").alias("__kept")).distinct()
    longest_first = F.row_number().over(
        Window.partitionBy("__id", "__kept").orderBy(F.desc(F.coalesce(F.char_length(text), F.lit(0))), text))
    chosen = (
        split(digests).where("maybe_held").select("row.*")
        .join(keep, F.col(id_col).eqNullSafe(F.col("__id")) & (F.col("__digest") == F.col("__kept")))
        .withColumn("__row", longest_first).where("__row = 1")
    )
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return alone.select(*columns).unionAll(chosen.select(*columns))
