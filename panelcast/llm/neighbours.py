"""Nearest neighbours by inner product with forests of sorted hash prefixes.

The rows are dealt into blocks at random, and every block gets a forest: in
each tree a row's hash is a long string of bits, and the strings lie in a
sorted array, so the rows that share a prefix with a query are one span of it.
A query descends to its longest match in every tree and then ascends in all
trees together, one bit at a time, until the spans hold enough rows; these are
compared with it.  How many rows are enough depends on the vectors, not on a
setting: every block measures it on rows of its own whose true neighbours it
looks up.  Queries visit all blocks, and the best of all blocks are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREES = 64
#: Bits of a hash string.
LENGTH = 32
#: Part of a block's true neighbours that its forest has to find among its own rows.
RECALL = 0.95
#: Rows of a block that serve as queries with known neighbours.
PROBES = 64
#: Most rows of a block, and queries compared at once.
BLOCK_ROWS = 1 << 18
QUERIES_AT_ONCE = 1024
_SEED = 20


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of a matrix; shorter ones end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return matrix


class PrefixForest:
    """Hash strings of one block's rows, sorted in each of ``TREES`` trees.

    Inner products are turned into angles: every row gets one more component
    that gives all rows the same length, and queries get a zero there.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        order = np.lexsort((*vectors.T[::-1], ids))
        ids, vectors = ids[order], vectors[order]
        # One row for each id; of equal vectors only the first can be among the nearest.
        first = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1))
        ids, vectors = ids[first], vectors[first]
        same = np.unique(np.ascontiguousarray(vectors + 0.0).view(f"V{8 * vectors.shape[1]}").ravel(), return_inverse=True)[1]
        by_vector = np.argsort(same, kind="stable")
        starts = np.searchsorted(same[by_vector], same[by_vector])
        few = np.sort(by_vector[np.arange(len(same)) - starts <= k])
        self.ids, self.vectors, self.k = ids[few], vectors[few], k

        lengths = np.linalg.norm(self.vectors, axis=1)
        self.reach = lengths.max()
        self.planes = np.random.default_rng(_SEED).normal(size=(vectors.shape[1] + 1, TREES * LENGTH)).astype(np.float32)
        self.rows, self.strings = [], []
        for strings in self._hash(self.vectors, np.sqrt(np.maximum(0, 1 - (lengths / self.reach) ** 2))):
            order = np.argsort(strings, kind="stable")
            self.rows.append(order.astype(np.int32))
            self.strings.append(strings[order])
        self.enough = self._measure()

    def _hash(self, vectors: np.ndarray, last: np.ndarray | float = 0.0) -> np.ndarray:
        """Hash strings as integers, one row for each tree."""
        points = np.column_stack([vectors / self.reach, np.broadcast_to(last, len(vectors))]).astype(np.float32)
        strings = [np.packbits(points[i:i + 8192] @ self.planes > 0, axis=1).view(">u4") for i in range(0, len(points), 8192)]
        return np.concatenate(strings).T.astype(np.int64)

    def _span(self, tree: int, strings: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the rows that share the first ``depth`` bits start and end in a tree's array."""
        low = strings >> (LENGTH - depth) << (LENGTH - depth)
        return np.searchsorted(self.strings[tree], low), np.searchsorted(self.strings[tree], low + (1 << (LENGTH - depth)))

    def _held(self, strings: np.ndarray) -> np.ndarray:
        """Rows in the spans of all trees together, for each query and depth."""
        held = np.zeros((strings.shape[1], LENGTH + 1), np.int64)
        for depth in range(LENGTH + 1):
            for tree in range(TREES):
                start, end = self._span(tree, strings[tree], depth)
                held[:, depth] += end - start
        return held

    def _measure(self) -> int:
        """Rows that the spans must hold to find ``RECALL`` of the neighbours of the block's own rows."""
        n, k = len(self.ids), min(self.k, len(self.ids) - 1)
        if not k:
            return 1
        probes = np.unique(np.linspace(0, n - 1, PROBES).astype(int))
        scores = self.vectors[probes] @ self.vectors.T
        scores[np.arange(len(probes)), probes] = -np.inf
        nearest = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        strings, own = self._hash(self.vectors[probes]), np.empty(n, np.int64)
        shared = np.zeros(nearest.shape, np.int64)
        for tree in range(TREES):
            own[self.rows[tree]] = self.strings[tree]
            differ = strings[tree][:, None] ^ own[nearest]
            shared = np.maximum(shared, LENGTH - np.frexp(differ.astype(float))[1])
        # A neighbour is found unless one bit deeper the spans already hold enough.
        deeper = np.pad(self._held(strings), ((0, 0), (0, 1)))
        needed = np.sort(np.take_along_axis(deeper, shared + 1, axis=1), axis=None)
        return int(needed[math.ceil(RECALL * len(needed)) - 1]) + 1

    def search(self, ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query numbers, row ids and inner products of the ``k`` best rows found for each query."""
        strings = self._hash(queries)
        depths = np.maximum((self._held(strings) >= self.enough).sum(axis=1) - 1, 0)
        best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        bar = np.full(len(ids), -np.inf)
        for tree in range(TREES):
            found = [best]
            for depth in np.unique(depths):
                if depth == 0 and tree:
                    continue  # the first tree has shown all rows
                asking = np.flatnonzero(depths == depth)
                start, end = self._span(tree, strings[tree][asking], int(depth))
                for at in np.unique(start[end > start]):
                    here = start == at
                    rows = self.rows[tree][at:end[here][0]]
                    found.append(self._better(asking[here], rows, queries, bar[asking[here]]))
            if len(found) > 1:
                best = self._merge(ids, *map(np.concatenate, zip(*found)))
                last = np.flatnonzero(np.arange(len(best[0])) - np.searchsorted(best[0], best[0]) == self.k - 1)
                bar[best[0][last]] = best[2][last] - 1e-12 * np.abs(best[2][last])
        query, row, score = best
        return query, self.ids[row], score

    def _better(self, asking: np.ndarray, rows: np.ndarray, queries: np.ndarray, bar: np.ndarray) -> tuple[np.ndarray, ...]:
        """Queries, rows and scores of the pairs that can be among the best ``k``, ties and the query's own row included."""
        scores = queries[asking] @ self.vectors[rows].T
        if len(rows) > self.k + 1 and np.isinf(bar).any():
            bar = np.maximum(bar, np.partition(scores, len(rows) - self.k - 1, axis=1)[:, len(rows) - self.k - 1])
        query, row = np.nonzero(scores >= bar[:, None])
        query, row = asking[query], rows[row].astype(np.int64)
        # Computed alike for every pair, so that equal vectors have equal scores.
        return query, row, np.einsum("ij,ij->i", queries[query], self.vectors[row])

    def _merge(self, ids: np.ndarray, query: np.ndarray, row: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, ...]:
        """The ``k`` best different rows of each query, without its own."""
        order = np.lexsort((row, -score, query))
        order = order[self.ids[row[order]] != ids[query[order]]]
        query, row, score = query[order], row[order], score[order]
        new = (np.diff(query, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0)
        query, row, score = query[new], row[new], score[new]
        first = np.arange(len(query)) - np.searchsorted(query, query) < self.k
        return query[first], row[first], score[first]


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Returns ``query_id``, ``rank`` (from 1), the id column and ``score``, the
    inner product in double precision; equal scores go by the smaller id.  A
    query does not find the row with its own id.  Ids are integers.  Vectors that are null, zero
    or hold null or non-finite components take no part, nor do null ids; of
    rows that repeat an id, the one with the smallest vector counts.  Shorter
    vectors count as if they ended in zeros.
    """
    def usable(table: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return table.where(F.col(id_col).isNotNull() & finite & F.exists(vector, lambda x: x != 0)).select(
            F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))

    rows = usable(vectors)
    n, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 1, usable(queries).agg(F.max(F.size("vector"))).first()[0] or 1)
    # The more rows, the more blocks and the larger each: queries are sent to every block.
    blocks = max(1, math.ceil(n / min(BLOCK_ROWS, 32 * math.sqrt(n + 1))))
    asked = usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    dealt = rows.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.lit(False).alias("asks"), "id", "vector").union(
        asked.select(F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")), F.lit(True), "id", "vector"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest, ids, held = None, [], []
        for batch in batches:
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            id_, vector = batch.column("id").to_numpy(), _matrix(batch.column("vector"), width)
            ids.append(id_[~asks])
            held.append(vector[~asks])
            if not asks.any():
                continue
            if forest is None:
                ids, held = [np.concatenate(ids)], [np.concatenate(held)]
                if not len(ids[0]):
                    return
                forest = PrefixForest(ids[0], held[0], k)
            id_, vector, ids, held = id_[asks], vector[asks], [], []
            for i in range(0, len(id_), QUERIES_AT_ONCE):
                query, row, score = forest.search(id_[i:i + QUERIES_AT_ONCE], vector[i:i + QUERIES_AT_ONCE])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(id_[i + query]), pa.array(row), pa.array(score)], names=["query_id", "id", "score"])

    found = (
        dealt.repartition(blocks, "block").sortWithinPartitions("block", "asks")
        .groupBy("block").applyInArrow(search, "query_id long, id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
