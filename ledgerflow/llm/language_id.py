"""Language identification with hyperdimensional letter n-gram profiles.

Every character gets a random vector of +1 and -1. A trigram's vector binds its
three characters: their vectors, rotated by two, one and no places, are
multiplied. A text's profile bundles (adds) the vectors of its trigrams, and a
language's prototype bundles the profiles of its training texts. A text gets
the language whose prototype has the highest cosine with its profile.

Defined results: a text that is NULL or has no letter is ``und`` with score 0,
as is every text when no training text has a letter. Equal cosines go to the
language that sorts first. Case is ignored and each run of other characters
counts as one space. A text longer than ``PIECE`` characters is bundled piece
by piece. Repeated rows are predicted separately.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.staging import text_groups

DIMENSIONS = 1024
SEED = 17
PIECE = 1_000_000
CELLS = 1 << 24
UNKNOWN = "und"
_SPACE = 32


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@cache
def _character_vector(code: int, dimensions: int) -> np.ndarray:
    return np.random.default_rng([SEED, code]).integers(0, 2, dimensions, np.int8) * np.int8(2) - np.int8(1)


def _distinct(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes and each code's place among them, without sorting where codes are small."""
    if codes.max(initial=0) >= 1 << 24:
        return np.unique(codes, return_inverse=True)
    found = np.flatnonzero(np.bincount(codes))
    place = np.zeros(found.max(initial=0) + 1, np.int32)
    place[found] = np.arange(len(found))
    return found, place[codes]


def bundle(texts: list[str], owners: np.ndarray, count: int, dimensions: int) -> np.ndarray:
    """Sum the trigram vectors of the texts of each owner: a (count, dimensions) array."""
    padded = [f" {t.lower()} " for t in texts]
    lengths = np.fromiter(map(len, padded), np.int64, len(padded))
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _is_letter()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[np.cumsum(lengths) - lengths] = True
    text = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)[keep]
    characters, code = _distinct(np.where(letter[keep], codes[keep], _SPACE))
    n = len(characters)
    whole = text[:-2] == text[2:]
    grams, gram = _distinct(((code[:-2].astype(np.int64) * n + code[1:-1]) * n + code[2:])[whole])
    if not len(grams):
        return np.zeros((count, dimensions), np.float32)
    if count * len(grams) > CELLS and len(texts) > 1:
        # Short texts with many different letters share few trigrams: a table of all of them would be nearly empty.
        total, half = np.zeros((count, dimensions), np.float32), len(texts) // 2
        for part in (slice(half), slice(half, None)):
            own, place = np.unique(owners[part], return_inverse=True)
            total[own] += bundle(texts[part], place, len(own), dimensions)
        return total
    counts = np.bincount(np.asarray(owners)[text[:-2][whole]] * len(grams) + gram, minlength=count * len(grams)).reshape(count, -1)
    vectors = np.stack([_character_vector(int(c), dimensions) for c in characters])
    total = np.zeros((count, dimensions), np.float32)
    for start in range(0, len(grams), CELLS // dimensions):
        part = slice(start, start + CELLS // dimensions)
        bound = np.roll(vectors, 2, 1)[grams[part] // (n * n)]
        bound *= np.roll(vectors, 1, 1)[grams[part] // n % n]
        bound *= vectors[grams[part] % n]
        total += counts[:, part].astype(np.float32) @ bound.astype(np.float32)
    return total


def _profiles(texts: list[str | None], owners: np.ndarray, count: int, dimensions: int) -> np.ndarray:
    total = np.zeros((count, dimensions))
    for start in range(0, max((len(t or "") for t in texts), default=0) or 1, PIECE):
        rows = [i for i, t in enumerate(texts) if t is not None and len(t) > start]
        if rows:
            total += bundle([texts[i][start : start + PIECE] for i in rows], owners[rows], count, dimensions)
    return total


def fit_prototypes(labelled: DataFrame, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """One prototype per ``lang`` from ``text, lang``; rows with a NULL in either are skipped.

    Tasks send one sum per language, so what reaches the Spark driver is the
    number of languages times ``dimensions``.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for part, texts in text_groups(batch, "text"):
                names, owners = np.unique(np.array(part.column("lang").to_pylist(), object), return_inverse=True)
                for name, total in zip(names, _profiles(texts, owners, len(names), dimensions), strict=True):
                    found[name] = found.get(name, 0) + total
        if found:
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array(found, pa.string()), "sums": pa.array([v.astype(np.int64) for v in found.values()], pa.list_(pa.int64()))}
            )

    rows = (
        labelled.select("text", "lang")
        .where("text IS NOT NULL AND lang IS NOT NULL")
        .mapInArrow(sums, "lang string, sums array<bigint>")
        .select("lang", F.posexplode("sums").alias("place", "value"))
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("place", "value"))).getField("value").alias("sums"))
        .collect()
    )
    return {r.lang: np.array(r.sums, np.float64) for r in sorted(rows, key=lambda r: r.lang) if any(r.sums)}


def predict_language(documents: DataFrame, prototypes: dict[str, np.ndarray], dimensions: int = DIMENSIONS) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (cosine, 0 to 1) to documents by their ``text`` alone.

    Columns of those names are replaced; ``text`` is dropped and all others kept.
    """
    names = [*prototypes, UNKNOWN]
    unit = np.array([v / np.linalg.norm(v) for v in prototypes.values()]).reshape(-1, dimensions)
    kept = documents.drop("lang_pred", "score")
    schema = kept.drop("text").schema.add("lang_pred", "string").add("score", "double")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_groups(batch, "text"):
                profile = _profiles(texts, np.arange(len(texts)), len(texts), dimensions)
                length = np.linalg.norm(profile, axis=1)
                known = (length > 0) & (len(unit) > 0)
                cosine = profile @ unit.T / np.where(known, length, 1)[:, None]
                best = cosine.argmax(1) if len(unit) else np.zeros(len(texts), int)
                score = np.where(known, cosine.max(1, initial=0), 0).clip(0, 1)
                chosen = [names[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
                columns = [part.column(c) for c in part.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(chosen, pa.string()), pa.array(score)], schema.names)

    return kept.mapInArrow(predict, schema)
