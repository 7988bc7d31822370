"""Nearest neighbours against all inner products; all vectors are made up."""

import math

import numpy as np
import pytest

from panelcast.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score string, block int"


def _nearest(table, k):
    """The true neighbours of the rows of {id: vector}."""
    found = {}
    for one, vector in table.items():
        scores = [(-float(np.dot(vector, other)), i) for i, other in table.items() if i != one]
        found[one] = [(i, -s) for s, i in sorted(scores)[:k]]
    return found


def test_search_over_all_rows(spark, monkeypatch):
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(30, 16))
    table = {int(i) - 50: (middles[i % 30] + rng.normal(size=16) * 0.4).astype(np.float32) * rng.uniform(0.5, 2) for i in range(3000)}
    rows = [(i, v.tolist(), None, 0) for i, v in table.items()]
    vectors = spark.createDataFrame(rows, SCHEMA)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 800)
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=10).toPandas()
    true = _nearest(table, 10)
    hits = 0
    for query, rows in found.sort_values("rank").groupby("query_id"):
        assert query % 20 == 0 and list(rows["rank"]) == list(range(1, 11)) and query not in set(rows.vec_id)
        assert list(rows.score) == pytest.approx([float(np.dot(table[query].astype(float), table[i].astype(float))) for i in rows.vec_id])
        hits += len(set(rows.vec_id) & {i for i, _ in true[query]})
    assert found.query_id.nunique() == 150 and hits >= 0.9 * 1500


def test_forest_looks_at_few_rows_of_close_groups():
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(200, 24))
    vectors = np.repeat(middles, 25, axis=0) + rng.normal(size=(5000, 24)) * 0.05
    forest = neighbours.PrefixForest(np.arange(5000), vectors, 10)
    # All trees together hold this many rows for a query, repeats included.
    assert forest.enough < neighbours.TREES * 100
    query, row, _ = forest.search(np.arange(0, 5000, 50), vectors[::50])
    assert (row // 25 == query * 50 // 25).mean() > 0.9


def test_odd_vectors_ties_and_copies(spark):
    one, two = [1.0, 0.0, 0.0], [0.0, 2.0, 0.0]
    rows = [(i, one, "x", 1) for i in range(100)]
    rows += [(100, two, "x", 1), (100, two, "x", 1), (101, [1.0], "x", 1), (101, [5.0], "x", 1), (102, [-1.0, 0.0, 0.0], None, None)]
    rows += [(200, None, "", 0), (201, [0.0] * 3, "", 0), (202, [1.0, None, 1.0], "", 0), (203, [math.nan, 1.0, 1.0], "", 0),
             (204, [math.inf, 1.0, 1.0], "", 0), (205, [], "", 0), (None, one, "", 0)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = {}
    for r in neighbours.nearest_neighbours(vectors, vectors, k=3).orderBy("rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == {*range(103)}
    # Of many equal vectors the smallest ids are nearest, and a query is not its own neighbour.
    assert found[50] == [(0, 1.0), (1, 1.0), (2, 1.0)] and found[1] == [(0, 1.0), (2, 1.0), (3, 1.0)]
    assert found[101] == [(0, 1.0), (1, 1.0), (2, 1.0)]  # the smallest vector of a repeated id counts
    assert found[100] == [(0, 0.0), (1, 0.0), (2, 0.0)] and found[102][0] == (100, 0.0)


def test_few_or_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert neighbours.nearest_neighbours(none, none).count() == 0
    two = spark.createDataFrame([(1, [1.0], "", 0), (2, [3.0], "", 0)], SCHEMA)
    assert {tuple(r) for r in neighbours.nearest_neighbours(two, two).collect()} == {(1, 1, 2, 3.0), (2, 1, 1, 3.0)}
    assert neighbours.nearest_neighbours(two, none).count() == neighbours.nearest_neighbours(none, two).count() == 0
