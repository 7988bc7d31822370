"""Mixing sources to target weights by pivotal dependent rounding.

A source whose target is r times its size wants r copies of each of its
documents: floor(r) whole ones, and one more for a random part of them.  The
fractions are rounded in pairs.  Two documents trade fraction so that the
words they promise together stay the same, until one of them has a whole
copy or none; a random choice between the two possible trades keeps every
document's expected copies.  Each source's words thus stay at the target
throughout, whichever documents win.

Pairs are formed inside groups of bounded size on all workers.  Every group
leaves one undecided document at most, and these are paired again in groups,
level by level, until one is left per source.  It goes to the nearer side, so
a source misses its target by half of one document at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.store import written
from panelcast.llm.words import word_count

#: Documents that one task pairs at a time, and undecided documents of how many groups meet at the next level.
GROUP_ROWS = 20_000
FAN_IN = 64
#: Random pairings that a group tries.
PAIRINGS = 8


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeat: float = 3) -> DataFrame:
    """Words to take from each source: ``source``, ``source_no``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``size``.  Sources in code-point order, null
    last, get the weights in turn and share the words of the whole corpus by
    them.  A target stops at ``max_repeat`` times its source's size, and the
    excess is shared again by weight.  With every target the smaller of its
    limit and a common level times its weight, that level is the largest of
    those reached by filling the sources in order of limit per weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    filled = Window.orderBy("per_weight", "source_no")
    total = F.sum("source_size").over(Window.partitionBy())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    since = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(order))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                           (F.col("source_no") - 1) % len(weights) + 1))
        .withColumn("limit", F.col("source_size") * float(max_repeat))
        .withColumn("per_weight", F.col("limit") / F.col("weight"))
        .withColumn("level", (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(since))
        .withColumn("level", F.max("level").over(Window.partitionBy()))
        .select("source", "source_no", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))
    )


def _traded(sizes: np.ndarray, parts: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Fractions after pairing all rows in turn; one at most is left between 0 and 1."""
    parts, coins = parts.tolist(), random.random(len(parts)).tolist()
    weights = sizes.tolist()
    held = -1
    for i, part in enumerate(parts):
        if not 0.0 < part < 1.0:
            continue
        if held < 0:
            held = i
            continue
        mine, ratio = parts[held], weights[i] / weights[held]
        up, down = min(1.0 - mine, part * ratio), min(mine, (1.0 - part) * ratio)
        if coins[i] * (up + down) < down:
            held_is_whole = 1.0 - mine <= part * ratio
            parts[held], parts[i] = (1.0, part - up / ratio) if held_is_whole else (mine + up, 0.0)
        else:
            held_is_whole = mine <= (1.0 - part) * ratio
            parts[held], parts[i] = (0.0, part + down / ratio) if held_is_whole else (mine - down, 1.0)
        if held_is_whole:
            held = i if 1e-9 < parts[i] < 1.0 - 1e-9 else -1
            if held < 0:
                parts[i] = round(parts[i])
        elif not 1e-9 < parts[held] < 1.0 - 1e-9:
            parts[held] = round(parts[held])
            held = -1
    return np.array(parts)


def _round_group(rows: pa.Table) -> pa.Table:
    """Pair one group's documents, large ones first, and keep the pairing that leaves the fewest words undecided."""
    rows = rows.sort_by([("size", "descending"), ("id_hash", "ascending")])
    seed = [rows.column(c)[0].as_py() for c in ("seed", "source_no", "node", "level")]
    sizes, parts = (rows.column(c).to_numpy() for c in ("size", "part"))
    tries = [_traded(sizes, parts, np.random.default_rng([*seed, i])) for i in range(PAIRINGS)]
    parts = min(tries, key=lambda x: float((sizes * np.minimum(x % 1, -x % 1)).sum()))
    return rows.set_column(rows.schema.get_field_index("part"), "part", pa.array(parts, pa.float64()))


def mixture(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple[float, ...] = (1, 2, 3), max_repeat: float = 3, seed: int = 7,
) -> DataFrame:
    """Copies of each document in a mix that follows the sources' weights.

    Returns one row per row of ``docs``: the id column, ``size`` (words; a
    null text has none), ``source_size``, ``target`` of its source, ``copies``
    and ``taken``, the words of all its copies.  Targets are those of
    :func:`source_targets`.  Groups and random choices depend on ids, sizes and
    ``seed`` alone, so runs agree.  A document without words gets the whole
    part of its copies.  Rows that repeat an id are documents of their own.
    An empty table gives an empty result.
    """
    sizes = written(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                    F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("id_hash")), "document-sizes")
    targets = written(source_targets(sizes, weights, max_repeat), "source-targets")
    groups = max(1, -(-sizes.count() // GROUP_ROWS))
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    wanted = (
        sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop("source")
        .withColumn("whole", F.floor(copies + 1e-12).cast("int"))
        .withColumn("part", F.when(F.col("size") > 0, F.greatest(copies - F.col("whole"), F.lit(0.0))).otherwise(0.0))
        .withColumns({"seed": F.lit(seed), "node": F.pmod("id_hash", F.lit(groups)), "level": F.lit(0)})
    )
    undecided = (F.col("part") > 0) & (F.col("part") < 1)
    decided = []
    while True:
        rounded = written(wanted.groupBy("source_no", "node").applyInArrow(_round_group, wanted.schema), "rounded")
        if groups == 1:
            decided.append(rounded.withColumn("part", F.round("part")))
            break
        decided.append(rounded.where(~undecided))
        groups = -(-groups // FAN_IN)
        wanted = rounded.where(undecided).withColumns(
            {"node": F.floor(F.col("node") / FAN_IN), "level": F.col("level") + 1}).select(wanted.columns)
    result = decided[0]
    for part in decided[1:]:
        result = result.unionByName(part)
    return result.withColumn("copies", F.col("whole") + F.col("part").cast("int")).select(
        F.col("id").alias(id_col), "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as many times as :func:`mixture` gives it copies.

    Rows that repeat an id get the copies of one of them.
    """
    copies = mixture(docs, id_col, text_col, **options).where("copies > 0").groupBy(F.col(id_col).alias("__id")).agg(
        F.max("copies").alias("__copies"))
    return (
        docs.join(copies, F.col(id_col).eqNullSafe(F.col("__id")))
        .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )
