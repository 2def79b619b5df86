"""Groups of words that are spelling variants of each other: one letter added, missing or different.

Words are first spelled in a reduced alphabet of a few symbols, one per letter.
Words one edit apart stay at most one edit apart when reduced. So every reduced
word generates its full neighbourhood, itself and all that is one edit away in the
small alphabet, and a join with the reduced vocabulary finds all candidates. They
are then verified on their original spelling.

Reduced words are joined by a 64-bit hash that is updated for each edit, so even a
word of a million letters has a small neighbourhood. Letters that a pair doesn't
share rule most false candidates out within the join.

Defined results: NULL texts and words don't count, nor do repeated rows change
anything but the counts. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.staging import stage, text_groups

SYMBOLS = 4
LETTERS = "A-Za-zÀ-ÿ"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def letter_runs(documents: DataFrame, least: int = 6) -> DataFrame:
    """Every run of ``least`` or more letters in the texts, with A to Z in lower case: ``doc_id, word``."""
    runs = F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0)))
    return documents.select("doc_id", runs.alias("word")).withColumn("word", F.translate("word", _UPPER, _LOWER))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def reduced_neighbours(words: list[str], symbols: int = SYMBOLS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each reduced word's hash, and the owner and hash of every word in its neighbourhood, each once.

    The hash of symbols s0, s1, ... is the sum of (si + 1) * base**i, modulo 2**64.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    symbol = (codes % symbols).astype(np.uint64) + np.uint64(1)
    starts = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(codes)) - starts[owner]
    size = int(lengths.max(initial=0)) + 2
    power, inverse = _powers(_BASE, size), _powers(_INVERSE, size)
    ahead = np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbol * power[place], dtype=np.uint64)])
    whole = ahead[starts + lengths] - ahead[starts]

    before = ahead[:-1] - ahead[starts][owner]
    here = symbol * power[place]
    after = whole[owner] - before - here
    base = np.uint64(_BASE)
    # Leaving out either of two equal neighbours gives the same word.
    first = np.ones(len(codes), bool)
    first[1:] = (symbol[1:] != symbol[:-1]) | (place[1:] == 0)
    owners = [np.arange(len(words)), owner[first]]
    hashes = [whole, (before + after * inverse[1:2])[first]]
    for new in np.arange(1, symbols + 1, dtype=np.uint64):
        other = symbol != new
        added = new * power[place]
        # A symbol added before an equal one gives the same word as after it.
        owners += [owner[other], owner[other], np.arange(len(words))]
        hashes += [(before + added + after)[other], (before + added + (here + after) * base)[other], whole + new * power[lengths]]
    return whole, np.concatenate(owners), np.concatenate(hashes)


def _letter_sets(words: list[str]) -> np.ndarray:
    """A 64-bit set per word of the letters in it."""
    return np.fromiter((sum(1 << c for c in {ord(letter) % 64 for letter in word}) for word in words), np.uint64, len(words))


def _hashed(words: DataFrame, neighbours: bool) -> DataFrame:
    """``id, letters, hash`` of each word, or of all its neighbourhood."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_groups(batch, "word", 200_000):
                own, owners, found = reduced_neighbours(texts)
                if not neighbours:
                    owners, found = np.arange(len(texts)), own
                columns = (part.column("id").to_numpy()[owners], _letter_sets(texts)[owners].view(np.int64), found.view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "letters", "hash"])

    return words.select("id", "word").mapInArrow(hashes, "id long, letters long, hash long")


def near_words(words: DataFrame) -> DataFrame:
    """Every ordered pair of words exactly one edit apart, by ``id, word``: ``id, near_id``."""
    around = _hashed(words, True)
    held = _hashed(words, False).select(F.col("id").alias("near_id"), F.col("letters").alias("near_letters"), "hash")
    # An edit takes at most one letter from the set and adds at most one.
    pairs = around.join(held, "hash").where("id <> near_id AND bit_count(letters ^ near_letters) <= 2").select("id", "near_id")
    spelled = words.select("id", "word")
    near = words.select(F.col("id").alias("near_id"), F.col("word").alias("near_word"))
    return pairs.join(spelled, "id").join(near, "near_id").where(F.levenshtein("word", "near_word", 1) == 1).select("id", "near_id")


def _follow(forms: DataFrame) -> DataFrame:
    """The last form of each word's chain of forms: ``word, root``. Each round doubles the steps taken."""
    roots = stage(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stage(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return roots


def spelling_forms(words: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every word that is long and common enough, with the word it is a variant of.

    ``words`` has a row per occurrence, in ``word``. A word's ``form`` is the commonest
    word one edit away (ties: the first in code-point order) if that occurs at least ``ratio``
    times as often, else NULL. ``root`` is where following the forms ends, ``n`` and ``form_n``
    count occurrences, and ``n_near`` the words one edit away. ``ratio`` must exceed 1.
    """
    counted = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    counted = stage(counted.withColumn("id", F.monotonically_increasing_id()))
    near = counted.select(F.col("id").alias("near_id"), F.struct((-F.col("n")).alias("less"), "word").alias("near"))
    best = near_words(counted).join(near, "near_id").groupBy("id").agg(F.count("*").alias("n_near"), F.min("near").alias("best"))
    form_n = -F.col("best.less")
    is_form = form_n >= ratio * F.col("n")
    found = stage(
        counted.join(best, "id", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, form_n).alias("form_n")
        )
    )
    roots = _follow(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
