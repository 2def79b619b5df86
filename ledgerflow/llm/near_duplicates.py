"""Near-duplicate documents by SimHash, compared around the anchors of a covering code.

A 64-bit fingerprint is cut into three strings of 21, 21 and 22 bits. Two
fingerprints that differ in at most ``distance`` bits differ in at most a third
of that, rounded down, in one of the strings. The anchors of a string are the
words of the binary Golay code, which lie within three bits of every 23-bit
string. A fingerprint's home is the anchor that covers it, and it is replicated
to every anchor within three bits plus that third. So any two linked
fingerprints meet at the home of either, and comparing homes with visitors at
each anchor finds every link.

Equal fingerprints are one node, whatever their number. At an anchor only links
that join two groups are emitted, never all pairs of a group, and an anchor with
more than ``CELL`` fingerprints is split into cells for each pair of its parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.staging import stage

SHINGLE = 4
DISTANCE = 4
CELL = 8192
_RADIUS = 3
_STRINGS = ((0, 21), (21, 21), (42, 22))
# Generator polynomial of the binary Golay code of length 23.
_GENERATOR = 0b101011100011


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of the XXH64 hashes of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], 42) for s, e in spans], ">u8")
    bits = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(bits * 2 > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, fingerprint`` of each row, the fingerprint as a signed 64-bit number."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return documents.mapInArrow(rows, "doc_id long, fingerprint long")


def _syndrome(words: np.ndarray) -> np.ndarray:
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (_GENERATOR << (bit - 11))
    return rest


@cache
def _errors(weight: int) -> np.ndarray:
    """By syndrome: the error patterns of up to ``weight`` bits, lightest first, padded with -1."""
    patterns = np.array([sum(1 << b for b in bits) for w in range(weight + 1) for bits in combinations(range(23), w)], np.int64)
    syndromes = _syndrome(patterns)
    order = np.argsort(syndromes, kind="stable")
    counts = np.bincount(syndromes, minlength=2048)
    table = np.full((2048, counts.max()), -1, np.int64)
    table[syndromes[order], np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)] = patterns[order]
    return table


def anchors(values: np.ndarray, distance: int = DISTANCE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of unsigned fingerprints: (place in ``values``, anchor, whether it is the home)."""
    table = _errors(_RADIUS + distance // len(_STRINGS))
    places, found, homes = [], [], []
    for string, (shift, bits) in enumerate(_STRINGS):
        words = ((values >> np.uint64(shift)) & np.uint64((1 << bits) - 1)).astype(np.int64)
        errors = table[_syndrome(words)]
        place, column = np.nonzero(errors >= 0)
        places.append(place)
        found.append((words[place] ^ errors[place, column]) | (string << 23))
        homes.append(column == 0)
    return np.concatenate(places), np.concatenate(found), np.concatenate(homes)


def _groups(values: np.ndarray, home: np.ndarray, distance: int, tile: int = 128) -> np.ndarray:
    """For each value, the place of the one that stands for all it is linked with through homes."""
    group = np.arange(len(values))
    homes = np.flatnonzero(home)
    for start in range(0, len(homes), tile):
        rows = homes[start : start + tile]
        near = np.bitwise_count(values[rows, None] ^ values) <= distance
        for row in near[near.sum(1) > 1]:
            joined = np.unique(group[row])
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
    return group


def linked_groups(nodes: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``a, b`` between the ``id`` of ``nodes`` (id, fingerprint) that join all near fingerprints."""

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy()
            place, anchor, home = anchors(values.view(np.uint64), distance)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(home), pa.array(values[place]), batch.column("id").take(pa.array(place))],
                ["anchor", "home", "fingerprint", "id"],
            )

    def compare(cell: pa.Table) -> pa.Table:
        values = cell.column("fingerprint").to_numpy().view(np.uint64)
        group = _groups(values, cell.column("home").to_numpy(), distance)
        moved = np.flatnonzero(group != np.arange(len(group)))
        ids = cell.column("id")
        return pa.table({"a": ids.take(pa.array(moved)), "b": ids.take(pa.array(group[moved]))})

    placed = stage(nodes.select("id", "fingerprint").mapInArrow(replicate, "anchor long, home boolean, fingerprint long, id long"))
    crowded = placed.groupBy("anchor").count().where(F.col("count") > CELL).select("anchor", F.ceil(F.col("count") / CELL).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    cells = (
        placed.join(crowded, "anchor", "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("anchor", "home", "fingerprint", "id", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )
    return cells.groupBy("anchor", "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """Each row's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Fingerprints that differ in at most ``distance`` bits are linked; a component
    is all that links reach, named by its smallest ``doc_id``. Defined results: a
    NULL, empty or wordless text has fingerprint 0 and is linked like any other;
    repeated rows stay repeated; a fingerprint that only rows without a ``doc_id``
    have links nothing, and their ``component_id`` is NULL.
    """
    marked = stage(fingerprints(documents, shingle))
    nodes = stage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).where("id IS NOT NULL"))
    reached = connected_components(linked_groups(nodes, distance))
    named = nodes.join(reached, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return marked.join(named, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
