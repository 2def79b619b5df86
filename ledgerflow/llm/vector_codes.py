"""Short codes for vectors: each vector is cut into parts, and every part stored as the number of a codebook entry.

Every part position has a codebook of its own. It starts as that part of the
vectors with the smallest ids. A round assigns each part to its nearest entry and
moves every entry to the rounded-down mean of its parts.

The nearest entry is found by an equal-average search. Entries are sorted by the
sum of their components, and a part is compared with entries ever further from
its own sum, on both sides. By the Cauchy-Schwarz inequality, the squared gap
between two sums, divided by the number of components, is at most the squared
distance. So a part is done once that figure exceeds its best distance.

All numbers are whole, so results don't depend on how rows are spread over tasks.

Defined results: vectors that are NULL or not of the commonest length (of equally
common ones the longest) take no part, and none do if the parts can't be equally
long. Repeated rows count each time. Rows with a NULL id are coded too, but start
no codebook while others can. Where there are fewer rows than entries, the codebooks
have fewer entries. Distances times the length of a part must fit a 64-bit number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

_FAR = np.iinfo(np.int64).max


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` the place of its nearest entry, ties to the lower place, and the squared distance."""
    sums = entries.sum(1)
    order = np.argsort(sums, kind="stable")
    sums, width = sums[order], entries.shape[1]
    best, distance = np.full(len(parts), len(entries)), np.full(len(parts), _FAR)
    open_parts, own = np.arange(len(parts)), parts.sum(1)
    above = np.searchsorted(sums, own)
    below = above - 1
    while len(open_parts):
        gap_below = np.where(below >= 0, own - sums[below], _FAR)
        gap_above = np.where(above < len(sums), sums[np.minimum(above, len(sums) - 1)] - own, _FAR)
        gap = np.minimum(gap_below, gap_above)
        # Compared in floating point first, so that the squares can't overflow.
        left = (gap < _FAR) & (gap.astype(float) ** 2 <= width * distance[open_parts].astype(float) * (1 + 1e-9))
        open_parts, own, above, below = open_parts[left], own[left], above[left], below[left]
        down = (gap_below <= gap_above)[left]
        entry = order[np.where(down, below, above)]
        found = ((parts[open_parts] - entries[entry]) ** 2).sum(1)
        better = (found < distance[open_parts]) | (found == distance[open_parts]) & (entry < best[open_parts])
        best[open_parts[better]], distance[open_parts[better]] = entry[better], found[better]
        below, above = below - down, above + ~down
    return best, distance


def _usable(vectors: DataFrame, length: int) -> DataFrame:
    return vectors.where(F.coalesce(F.size("vector") == length, F.lit(False)))


def _cut(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    """The batch's vectors as an array of (part position, row, component)."""
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return values.reshape(batch.num_rows, parts, -1).transpose(1, 0, 2)


def _entry_means(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry moved to the mean of the parts nearest to it."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for position, parts in enumerate(_cut(batch, len(codebooks))):
                nearest, _ = nearest_entries(parts, codebooks[position])
                np.add.at(total[position], nearest, parts)
                count[position] += np.bincount(nearest, minlength=codebooks.shape[1])
        part, entry = np.nonzero(count)
        names = ["part", "entry", "n", *(f"c{i}" for i in range(codebooks.shape[2]))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (part, entry, count[part, entry], *total[part, entry].T)], names)

    columns = ["n", *(f"c{i}" for i in range(codebooks.shape[2]))]
    found = vectors.select("vector").mapInArrow(sums, ", ".join(f"{c} long" for c in ["part", "entry", *columns]))
    moved = codebooks.copy()
    for row in found.groupBy("part", "entry").agg(*(F.sum(c).alias(c) for c in columns)).collect():
        moved[row.part, row.entry] = np.array(row[3:]) // row.n
    return moved


def fit_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks for ``id, vector`` (whole numbers): an array of (part position, entry, component).

    Tasks send one sum per entry, so what reaches the Spark driver depends only on the codebooks' size.
    """
    lengths = vectors.where("vector IS NOT NULL").groupBy(F.size("vector").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if common is None or not common.length or common.length % parts:
        return np.empty((parts, 0, 0), np.int64)
    vectors = _usable(vectors, common.length)
    first = vectors.orderBy(F.asc_nulls_last("id"), "vector").select("vector").limit(entries).collect()
    codebooks = np.array([r.vector for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        codebooks = _entry_means(vectors, codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Replace ``vector`` by its ``code``, an entry number per part, and the squared ``error`` of that.

    Rows whose vector doesn't fit the codebooks are left out. Other columns stay, but for those with the new names.
    """
    parts, entries, width = codebooks.shape
    vectors = _usable(vectors.drop("code", "error"), parts * width if entries else -2)
    schema = vectors.drop("vector").schema.add("code", ArrayType(IntegerType())).add("error", "long")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest_entries(cut, book) for cut, book in zip(_cut(batch, parts), codebooks, strict=True)]
            code = np.stack([nearest for nearest, _ in found], 1).astype(np.int32)
            starts = np.arange(0, code.size + 1, parts, dtype=np.int32)
            columns = [batch.column(c) for c in batch.schema.names if c != "vector"]
            columns += [pa.ListArray.from_arrays(starts, code.ravel()), pa.array(sum(d for _, d in found))]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return vectors.mapInArrow(encode, schema)


def decode_vectors(coded: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Add the ``vector`` that each ``code`` stands for: its entries, end to end."""
    books = F.array(*(F.array(*(F.lit([int(x) for x in entry]) for entry in book)) for book in codebooks))
    return coded.withColumn("vector", F.flatten(F.transform("code", lambda entry, part: books[part][entry])))
