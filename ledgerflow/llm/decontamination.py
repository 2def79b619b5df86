"""Benchmark items that leaked into documents, found under edit distance.

The CGK embedding reads a string with a random walk: each step emits the current
character, and a random bit for that step and character says whether to move on.
Walks over strings a few edits apart soon fall into step again, so edit distance
becomes Hamming distance between what they emit. Bit-sampling LSH hashes several
random choices of emitted places; a shared hash makes a candidate.

A copy with edits all over still has stretches with few or none. ``search_plan``
finds the longest walks, how far apart they may start in documents and how many
hashes they need, so that ``RECALL`` of the copies with a given share of edits at
random places are met. Items are read from each of their characters on. Around
each shared hash, the edits of up to 64 characters of the item are counted for
many candidates at once. What has no more of them than a copy would is decided by
the exact edit distance of the whole item to the text.

Defined results: case is ignored; items shorter than ``LEAST`` characters match
only unedited, as whole words; NULL and blank texts match nothing; repeated rows
and items are reported separately.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.llm.staging import text_groups

LEAST = 40
SHARE = 0.2
RECALL = 0.95
SAMPLED = 0.8
ITEMS = 2_000
_MOST_STEPS = 48
_MOST_TABLES = 3
_LONGEST = 4 * LEAST
_TRIALS = 300
_FILTER_BITS = 22
_WINDOWS = 1 << 12
_PIECE = 64
_SLACK = 8
_WORD = re.compile(r"\w+")


class Plan(NamedTuple):
    """Steps of a walk, characters from one walk to the next in documents, and hashes of each walk."""

    steps: int
    stride: int
    tables: int


def _walks(codes: np.ndarray, starts: np.ndarray, steps: int, tables: int) -> np.ndarray:
    """The hash of each table for the walk from each start: (tables, starts)."""
    rng = np.random.default_rng(23)
    moves = rng.integers(0, 2, (steps, 256))
    factors = rng.integers(1, 2**63, (steps, 256), np.uint64)
    chosen = np.array([np.isin(np.arange(steps), rng.choice(steps, math.ceil(SAMPLED * steps), replace=False)) for _ in range(tables)])
    reading = [np.flatnonzero(column).tolist() for column in chosen.T]
    hashes = np.tile(np.arange(tables, dtype=np.uint64)[:, None], (1, len(starts)))
    for begin in range(0, len(starts), _WINDOWS):
        place = starts[begin : begin + _WINDOWS].copy()
        parts = list(hashes[:, begin : begin + _WINDOWS])
        emitted, move, mark = np.empty_like(place), np.empty_like(place), np.empty(len(place), np.uint64)
        for step, tables_of_step in enumerate(reading):
            # With "clip", results go straight to the array given.
            codes.take(place, out=emitted, mode="clip")
            factors[step].take(emitted, out=mark, mode="clip")
            for table in tables_of_step:
                parts[table] += mark
            moves[step].take(emitted, out=move, mode="clip")
            place += move
    return hashes


class _Texts:
    """The characters of several texts in one array, with room around each."""

    def __init__(self, texts: list[str]):
        room = "\0" * (2 * _PIECE)
        self.codes = np.frombuffer(room.join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint8).astype(np.int64)
        self.lengths = np.array([len(t) for t in texts], np.int64)
        self.firsts = np.cumsum(self.lengths + len(room)) - self.lengths

    def windows(self, steps: int, stride: int, tables: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, place in it, hashes) of the walks over each text."""
        counts = np.maximum(0, self.lengths - steps // 2 + stride) // stride
        text = np.repeat(np.arange(len(counts)), counts)
        place = (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * stride
        return text, place, _walks(self.codes, self.firsts[text] + place, steps, tables)


def _edited(text: str, share: float, rng: np.random.Generator) -> str:
    """``text`` with letters dropped, replaced and added at random places."""
    letters = list(text)
    for place in rng.choice(len(text), int(share * len(text)), replace=False):
        new = chr(rng.integers(97, 123))
        letters[place] = ("", new, letters[place] + new)[rng.integers(3)]
    return "".join(letters)


@cache
def search_plan(length: int, share: float) -> Plan:
    """The longest walks that meet ``RECALL`` of random texts of ``length`` after edits on ``share`` of their characters."""
    rng = np.random.default_rng(29)
    originals = ["".join(map(chr, row)) for row in rng.integers(97, 123, (_TRIALS, length))]
    items, copies = _Texts(originals), _Texts([_edited(t, share, rng) for t in originals])
    for steps in range(_MOST_STEPS, 4, -2):
        stride = max(1, steps // 8)
        item, _, known = items.windows(steps, 1, _MOST_TABLES)
        copy, _, hashes = copies.windows(steps, stride, _MOST_TABLES)
        met = np.zeros(_TRIALS, bool)
        for table in range(_MOST_TABLES):
            # Only the hashes of a copy's own item count.
            met[copy[np.isin(hashes[table] ^ copy.astype(np.uint64), known[table] ^ item.astype(np.uint64))]] = True
            if met.mean() >= RECALL:
                return Plan(steps, stride, table + 1)
    return Plan(4, 1, _MOST_TABLES)


def search_plans(items: list[str], share: float) -> dict[int, Plan]:
    """The plan of each band of lengths, by its shortest length."""
    return {least: search_plan(least, share) for least in {_band(len(t)) for t in items if len(t) >= LEAST}}


def _band(length: int) -> int:
    return min(_LONGEST, LEAST << (length // LEAST).bit_length() - 1) if length >= LEAST else 0


def edit_distance_within(item: str, text: str, most: int) -> int | None:
    """The least edit distance of ``item`` to any part of ``text``, or None if over ``most``.

    The columns of the dynamic programme are kept as the bits of whole numbers.
    """
    masks: dict[str, int] = defaultdict(int)
    for i, letter in enumerate(item):
        masks[letter] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    rises, falls, score = full, 0, len(item)
    least = score
    for letter in text:
        equal = masks.get(letter, 0)
        diagonal = (((equal & rises) + rises) ^ rises) | equal | falls
        up, down = falls | (full & ~(diagonal | rises)), rises & diagonal
        score += bool(up & top) - bool(down & top)
        least = min(least, score)
        up, down = (up << 1) & full, (down << 1) & full
        rises, falls = down | (full & ~(diagonal | up)), up & diagonal
    return least if least <= most else None


class _Walked:
    """The hashes of items that are searched for with the same walks."""

    def __init__(self, texts: _Texts, items: np.ndarray, plan: Plan):
        self.plan = plan
        item, place, hashes = texts.windows(plan.steps, 1, plan.tables)
        own = np.isin(item, items)
        item, place, hashes = item[own], place[own], hashes[:, own].ravel()
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.item, self.place = hashes[order], np.tile(item, plan.tables)[order], np.tile(place, plan.tables)[order]
        self.present = np.zeros(1 << _FILTER_BITS, bool)
        self.present[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def candidates(self, texts: _Texts) -> tuple[np.ndarray, ...]:
        """(text, place in it, item, place in it) of each shared hash."""
        text, place, hashes = texts.windows(*self.plan)
        window = np.concatenate([np.flatnonzero(self.present.take((h >> np.uint64(64 - _FILTER_BITS)).view(np.int64))) + i * len(text) for i, h in enumerate(hashes)])
        found = hashes.ravel()[window]
        first = np.searchsorted(self.hashes, found, "left")
        real = self.hashes[np.minimum(first, len(self.hashes) - 1)] == found
        window, found, first = window[real] % max(1, len(text)), found[real], first[real]
        counts = np.searchsorted(self.hashes, found, "right") - first
        match = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
        window = np.repeat(window, counts)
        return text[window], place[window], self.item[match], self.place[match]


class ItemIndex:
    """The hashes of a bounded number of items, looked up by the windows of texts."""

    def __init__(self, items: list[str], share: float, plans: dict[int, Plan]):
        self.items, self.share = [t.lower() for t in items], share
        texts = _Texts(self.items)
        bands = np.array([_band(len(t)) for t in self.items])
        self.walked = [_Walked(texts, np.flatnonzero(bands == least), plan) for least, plan in plans.items()]
        # Short items by their longest word; those without one by "".
        self.short = defaultdict(list)
        for i, item in enumerate(self.items):
            if len(item) < LEAST and (own := item.strip()):
                self.short[max(_WORD.findall(own), key=len, default="")].append((i, re.compile(rf"(?<!\w){re.escape(own)}(?!\w)")))
        # Pieces start every half piece; ``masks`` has the bits of the places that hold each character.
        counts = np.maximum(1, -(-texts.lengths // (_PIECE // 2)) - 1)
        self.first_piece = np.cumsum(counts) - counts
        self.last_piece = counts - 1
        item = np.repeat(np.arange(len(counts)), counts)
        start = (np.arange(len(item)) - self.first_piece[item]) * (_PIECE // 2)
        self.sizes = np.minimum(_PIECE, texts.lengths[item] - start)
        self.masks = np.zeros((len(item), 256), np.uint64)
        for i in range(_PIECE):
            held = np.flatnonzero(i < self.sizes)
            self.masks[held, texts.codes[texts.firsts[item[held]] + start[held] + i]] |= np.uint64(1 << i)
        self.masks = self.masks.ravel()

    def _likely(self, texts: _Texts, text: np.ndarray, place: np.ndarray, item: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Which candidates have, in the piece of the item around them, no more edits than a copy would.

        That is three standard deviations over ``share``. The columns of the
        dynamic programme are kept as bits, as in ``edit_distance_within``, and
        every fourth is looked at.
        """
        near = np.clip((own - _PIECE // 4) // (_PIECE // 2), 0, self.last_piece[item])
        piece = self.first_piece[item] + near
        sizes = self.sizes[piece]
        most = self.share * sizes + 3 * np.sqrt(self.share * (1 - self.share) * sizes)
        begin = np.clip(texts.firsts[text] + place - own + near * (_PIECE // 2) - _SLACK, 0, len(texts.codes) - _PIECE - 2 * _SLACK)
        likely = np.empty(len(text), bool)
        one, full = np.uint64(1), np.uint64(2**64 - 1)
        for i in range(0, len(text), _WINDOWS):
            part = slice(i, i + _WINDOWS)
            at, row, held = begin[part].copy(), piece[part] * 256, full >> (_PIECE - sizes[part]).astype(np.uint64)
            rises, falls = np.full(len(at), full), np.zeros(len(at), np.uint64)
            least = sizes[part].copy()
            letter, equal, diagonal, up, down = (np.empty(len(at), t) for t in (np.int64, *[np.uint64] * 4))
            for column in range(_PIECE + 2 * _SLACK):
                texts.codes.take(at, out=letter, mode="clip")
                letter += row
                self.masks.take(letter, out=equal, mode="clip")
                np.bitwise_and(equal, rises, out=diagonal)
                diagonal += rises
                diagonal ^= rises
                diagonal |= equal
                diagonal |= falls
                np.bitwise_or(diagonal, rises, out=up)
                np.invert(up, out=up)
                up |= falls
                np.bitwise_and(rises, diagonal, out=down)
                up <<= one
                down <<= one
                np.bitwise_and(up, diagonal, out=falls)
                np.bitwise_or(diagonal, up, out=rises)
                np.invert(rises, out=rises)
                rises |= down
                at += 1
                if column % 4 == 3:
                    score = np.bitwise_count(rises & held).astype(np.int64) - np.bitwise_count(falls & held)
                    np.minimum(least, score, out=least)
            likely[part] = least <= most[part]
        return likely

    def leaks(self, texts: list[str | None]) -> Iterator[tuple[int, int, int]]:
        """(text, item, edits) of each item found in each text."""
        texts = [(t or "").lower() for t in texts]
        if self.short:
            for t, text in enumerate(texts):
                for word in self.short.keys() & {"", *_WORD.findall(text)}:
                    yield from ((t, i, 0) for i, whole in self.short[word] if whole.search(text))
        read = _Texts(texts)
        candidates = defaultdict(set)
        for walked in self.walked:
            found = walked.candidates(read)
            likely = self._likely(read, *found)
            for t, place, i, own in zip(*(column[likely].tolist() for column in found), strict=True):
                candidates[t, i].add(place - own)
        for (t, i), starts in candidates.items():
            item, most = self.items[i], int(self.share * len(self.items[i]))
            if item in texts[t]:
                yield t, i, 0
                continue
            edits, covered = [], -len(texts[t])
            for start in sorted(starts):
                if start > covered:
                    covered = start + most
                    part = texts[t][max(0, start - most) : covered + len(item) + most]
                    edits.append(edit_distance_within(item, part, most))
            if least := [e for e in edits if e is not None]:
                yield t, i, min(least)


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list[int], list[str]]]:
    """Ids and texts of the items, about ``ITEMS`` at a time."""
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    blocks = -(-items.count() // ITEMS)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield [r.item_id for r in rows], [r.text for r in rows]


def find_leaks(documents: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """``doc_id, item_id, edits`` for each item within ``share`` of its length in edits of a part of a document.

    ``benchmark`` has ``item_id, text``. Its items go to the tasks in blocks of
    bounded size, and the documents are read once for each block.
    """
    documents = documents.select("doc_id", "text")
    schema = StructType([documents.schema["doc_id"], benchmark.schema["item_id"]]).add("edits", "integer")
    found = documents.sparkSession.createDataFrame([], schema)
    for ids, texts in _blocks(benchmark):
        plans = search_plans([t.lower() for t in texts], share)

        def search(batches: Iterator[pa.RecordBatch], ids=ids, texts=texts, plans=plans) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(texts, share, plans)
            for batch in batches:
                for part, group in text_groups(batch, "text"):
                    leaks = list(index.leaks(group))
                    own = part.column("doc_id").take(pa.array([t for t, _, _ in leaks], pa.int64()))
                    columns = [own, pa.array([ids[i] for _, i, _ in leaks], pa.int64()), pa.array([e for _, _, e in leaks], pa.int32())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "edits"])

        found = found.unionAll(documents.mapInArrow(search, schema))
    return found


def without_leaks(documents: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """The rows of ``documents`` in which ``find_leaks`` finds no item."""
    for _, texts in _blocks(benchmark):
        plans = search_plans([t.lower() for t in texts], share)

        def clean(batches: Iterator[pa.RecordBatch], texts=texts, plans=plans) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(texts, share, plans)
            for batch in batches:
                for part, group in text_groups(batch, "text"):
                    kept = np.ones(len(group), bool)
                    kept[[t for t, _, _ in index.leaks(group)]] = False
                    yield part.filter(pa.array(kept))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents
