"""Quality selection by importance resampling.

Two generative models give the probability of each hashed word and word pair:
one of target text, from documents known to be good, and one of raw text, from
all documents. A document's log importance weight is the sum of the log ratios
of the two over its n-grams. Adding Gumbel noise to the weights and keeping the
k highest draws k documents without replacement in proportion to their weights.

Defined results: a text that is NULL or has no word has weight 0 (ratio 1).
Noise depends on the id and the seed alone, so a rerun draws the same rows;
repeated rows share it, and at the last place any of them may be taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.staging import stage

BUCKETS = 1 << 14
TARGET_ROWS = 20_000
KEPT_WORDS = 400_000


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > KEPT_WORDS:
            self.clear()
        self[word] = found = crc32(word.encode("utf-8", "surrogatepass"))
        return found


def ngram_buckets(text: str | None, hashes: dict[str, int]) -> np.ndarray:
    """The bucket of each word and each pair of neighbouring words."""
    words = (text or "").lower().split()
    one = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    two = one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    return np.concatenate([one % np.uint64(BUCKETS), (two >> np.uint64(32)) % np.uint64(BUCKETS)]).astype(np.int64)


def fit_log_ratios(documents: DataFrame, good: DataFrame, target_rows: int = TARGET_ROWS) -> np.ndarray:
    """Log ratio of target to raw probability per bucket.

    The raw model counts every row of ``documents`` (doc_id, text). The target
    model counts those whose id is in ``good``, or in a hash sample of
    ``target_rows`` of its ids if it has more, which bounds what is broadcast.
    """
    sample = good.select("doc_id").where("doc_id IS NOT NULL").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(target_rows)
    marked = documents.select("doc_id", "text").join(F.broadcast(sample.withColumn("target", F.lit(True))), "doc_id", "left")

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, found = _WordHashes(), np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, target in zip(batch.column("text"), batch.column("target"), strict=True):
                own = np.bincount(ngram_buckets(text.as_py(), hashes), minlength=BUCKETS)
                found[0] += own
                if target.as_py():
                    found[1] += own
        place = np.flatnonzero(found[0])
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(found[0][place]), pa.array(found[1][place])], ["bucket", "raw", "target"])

    rows = marked.select("text", "target").mapInArrow(counts, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).collect()
    raw, target = np.ones(BUCKETS), np.ones(BUCKETS)
    for row in rows:
        raw[row.bucket] += row.raw
        target[row.bucket] += row.target
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def log_weights(documents: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``doc_id, n_ngrams, log_weight`` of each row."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            found = [ratios[ngram_buckets(t.as_py(), hashes)] for t in batch.column("text")]
            columns = [np.array([len(f) for f in found], np.int64), np.array([f.sum() for f in found], np.float64)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_ngrams", "log_weight"])

    documents = documents.select("doc_id", "text")
    return documents.mapInArrow(weigh, documents.select("doc_id").schema.add("n_ngrams", "long").add("log_weight", "double"))


def gumbel_top_k(weights: DataFrame, share: float, seed: int = 1) -> DataFrame:
    """Add ``priority`` (log weight plus noise) and ``selected``, true for the ``share`` of rows with the highest.

    Rows are sorted across tasks; the Spark driver gets one count per task and
    sends back how many rows of each to take.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / 2.0**53
    ranked = (
        weights.withColumn("priority", F.col("log_weight") - F.log(-F.log(uniform)))
        .repartitionByRange(F.desc("priority"), "doc_id")
        .sortWithinPartitions(F.desc("priority"), "doc_id")
        .withColumn("task", F.spark_partition_id())
        .withColumn("place", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
    )
    ranked = stage(ranked)
    counts = {r.task: r["count"] for r in ranked.groupBy("task").count().collect()}
    left, quota = round(share * sum(counts.values())), []
    for task in range(max(counts, default=0) + 1):
        quota.append(min(left, counts.get(task, 0)))
        left -= quota[-1]
    return ranked.withColumn("selected", F.col("place") < F.get(F.array(*map(F.lit, quota)), F.col("task"))).drop("task", "place")
