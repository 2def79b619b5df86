"""Exact top-k inner-product search with the threshold algorithm.

Candidates are dealt into blocks. In a block every dimension has a list of the
candidates sorted by that component. A query reads each list from its better
end, a few more entries each round, and scores every candidate it meets. What
no list has shown yet can score at most the sum of the query's components times
the values last read, so a query stops as soon as that bound is below its kth
best score, or at the latest when the lists have shown every row. Each block returns
its own k best and the best of those win.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.staging import stage

BLOCK = 16384
CHUNK = 2048
FIRST_DEPTH = 8
_EXACT = 2**53


def whole_numbers(vector: str, scale: int = 256) -> F.Column:
    """``floor(scale * x)`` of each component; NULL for a vector that is NULL or holds a NULL or non-finite one."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))


def threshold_search(ids: np.ndarray, rows: np.ndarray, query: np.ndarray, own: int, k: int, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of a query's k best rows, best first.

    ``lists[d]`` holds the places of all rows by rising component ``d``.
    """
    used = np.flatnonzero(query)
    weights = query[used]
    lists = lists[used]
    # Each list is read from the end that scores higher for the query's sign.
    falling = weights > 0
    open_rows = ids != own
    places, scores = np.empty(0, np.int64), np.empty(0, rows.dtype)
    read, depth = 0, FIRST_DEPTH
    while True:
        depth = min(depth, len(rows))
        shown = np.zeros(len(rows), bool)
        shown[lists[falling, len(rows) - depth : len(rows) - read]] = True
        shown[lists[~falling, read:depth]] = True
        if depth == len(rows):
            shown[:] = True
        new = np.flatnonzero(shown & open_rows)
        open_rows[new] = False
        places, scores = np.concatenate([places, new]), np.concatenate([scores, rows[new] @ query])
        best = _best(ids[places], scores, k)
        places, scores = places[best], scores[best]
        last = rows[np.where(falling, lists[:, len(rows) - depth], lists[:, depth - 1]), used]
        if depth == len(rows) or len(places) == k and last @ weights < scores[-1]:
            return places, scores
        read, depth = depth, depth * 2


def _search_cell(cell: pa.Table, k: int) -> pa.Table:
    ids = cell.column("id").to_numpy()
    rows = np.stack([np.asarray(v, np.int64) for v in cell.column("vector").to_numpy()])
    asks = cell.column("asks").to_numpy()
    # Sums below 2**53 are exact as doubles, whose products are much faster.
    if rows.shape[1] * float(np.abs(rows.astype(np.float64)).max(initial=0)) ** 2 < _EXACT:
        rows = rows.astype(np.float64)
    held, held_ids = rows[~asks], ids[~asks]
    lists = np.argsort(held, axis=0, kind="stable").T.copy()
    found = []
    for own, query in zip(ids[asks], rows[asks], strict=True) if len(held) else ():
        places, scores = threshold_search(held_ids, held, query, own, k, lists)
        found.append((np.full(len(places), own), held_ids[places], scores.astype(np.int64)))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.empty(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "id", "score"), map(pa.array, columns), strict=True)))


def _each(count: int) -> F.Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))


def top_k(vectors: DataFrame, queries: F.Column, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query: ``query_id, rank, id, score``.

    ``vectors`` has ``id`` and ``vector`` (whole numbers); rows for which
    ``queries`` is true are searched against every row but their own. Every cell
    compares one chunk of queries with one block of candidates, so no task holds
    all of either. Defined results: rows with a NULL id or vector take no part; of
    rows that repeat an id the smallest vector counts; vectors are compared only
    with those of their own length; equal scores go to the smaller id. Scores must
    fit a 64-bit number.
    """
    rows = stage(
        vectors.where("id IS NOT NULL AND vector IS NOT NULL").groupBy("id").agg(F.min("vector").alias("vector")).withColumn("asks", F.coalesce(queries, F.lit(False)))
    )
    counts = rows.agg(F.count("*").alias("rows"), F.count_if("asks").alias("asking")).first()
    blocks, chunks = -(-counts.rows // BLOCK) or 1, -(-counts.asking // CHUNK) or 1
    place = F.xxhash64("id")
    block, chunk = F.pmod(place, F.lit(blocks)).alias("block"), F.pmod(place, F.lit(chunks)).alias("chunk")
    held = rows.select("id", "vector", F.lit(False).alias("asks"), block, _each(chunks).alias("chunk"))
    asking = rows.where("asks").select("id", "vector", "asks", _each(blocks).alias("block"), chunk)
    found = held.unionAll(asking).groupBy("block", "chunk", F.size("vector").alias("length")).applyInArrow(lambda cell: _search_cell(cell, k), "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
