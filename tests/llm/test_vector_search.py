"""Top-k search against scoring every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import vector_search as vs


def best(rows, k):
    found = set()
    for q, x in rows.items():
        if q % 3 == 0:
            scores = sorted((-int(np.dot(x, y)), i) for i, y in rows.items() if i != q)[:k]
            found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    return found


@pytest.mark.parametrize(("spread", "block", "chunk"), [(2, 16384, 2048), (250, 40, 17), (2**29, 50, 2048)])
def test_same_as_scoring_all_pairs(spark, monkeypatch, spread, block, chunk):
    monkeypatch.setattr(vs, "BLOCK", block)
    monkeypatch.setattr(vs, "CHUNK", chunk)
    rng = np.random.default_rng(2)
    rows = {i: rng.integers(-spread, spread, 6).tolist() for i in range(150)}
    rows |= {i: rows[0] for i in range(200, 240)} | {300: [0] * 6}
    frame = spark.createDataFrame(list(rows.items()), "id long, vector array<long>")
    found = {tuple(r) for r in vs.top_k(frame, F.col("id") % 3 == 0).collect()}
    assert found == best(rows, 5)


def test_stops_before_reading_every_row():
    """One row far ahead of the rest is found without scoring them."""
    rng = np.random.default_rng(3)
    rows = rng.integers(-5, 5, (5000, 4)).astype(float)
    rows[77] = 100
    scored = []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            scored.append(len(self))
            return np.asarray(self) @ other

    places, scores = vs.threshold_search(np.arange(5000), rows.view(Counted), np.ones(4), 1, 1, np.argsort(rows, axis=0).T)
    assert places.tolist() == [77] and scores.tolist() == [400] and sum(scored) < 100


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.5]), (0, [1.0, 0.5]), (3, None), (6, [1.0, None]), (9, [nan, 1.0]), (12, [inf, 1.0]), (15, [0.0, -0.001]), (18, [1.0]), (None, [1.0, 1.0]), (21, [])]
    frame = spark.createDataFrame(rows, "id long, x array<double>").select("id", vs.whole_numbers("x").alias("vector"))
    found = {tuple(r) for r in vs.top_k(frame, F.col("id") % 3 == 0).collect()}
    assert found == {(0, 1, 15, -128), (15, 1, 0, -128)}
    assert vs.top_k(frame.limit(0), F.col("id") % 3 == 0).collect() == []


def test_the_bound_ends_every_search():
    """In tables large enough for it, no query needs to be scored against all rows."""
    rng = np.random.default_rng(5)
    rows = rng.normal(0, 60, (4000, 8)).round()
    lists, scored = np.argsort(rows, axis=0).T, []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            scored.append(len(self))
            return np.asarray(self) @ other

    for own in range(0, 4000, 200):
        scored.clear()
        places, scores = vs.threshold_search(np.arange(4000), rows.view(Counted), rows[own], own, 5, lists)
        every = rows @ rows[own]
        every[own] = -np.inf
        assert scores.tolist() == np.sort(every)[:-6:-1].tolist() and sum(scored) < 3999
