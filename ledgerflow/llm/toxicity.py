"""Toxicity severity by cumulative-link ordinal regression over the words of a text.

One set of word weights gives a text its score s. Ordered thresholds t turn it
into grades: P(grade <= k) = logistic(t_k - s). The expected severity is the mean
of the grades under these probabilities. The features are a text's distinct words
and their first letters, which inflected forms share, hashed into buckets. A bucket
gets a weight only if the training texts give evidence worth more than
``LEAST_EVIDENCE`` texts and four standard deviations, so long texts don't gather
noise.

The model is fitted on a bounded sample of labelled texts. Defined results: a
NULL or wordless text has score 0; with no labelled text every severity is 0,
with one grade it is that grade.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.llm.staging import text_groups

BUCKETS = 1 << 20
SAMPLE_ROWS = 12_000
LEAST_EVIDENCE = 2.5
STEPS = 200
STEM = 5
KEPT_WORDS = 400_000
_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def _buckets(word: str) -> list[int]:
    parts = [word] if len(word) <= STEM else [word, word[:STEM] + "*"]
    return [crc32(p.encode("utf-8", "surrogatepass")) % BUCKETS for p in parts]


@dataclass
class OrdinalModel:
    """Grades in rising order, the thresholds between them and the weight of each bucket that has one."""

    grades: list[float]
    thresholds: np.ndarray
    weights: dict[int, float]

    def above(self, scores: np.ndarray) -> np.ndarray:
        """For each score, the probability of lying above each threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - np.asarray(scores)[:, None], -50, 50)))

    def severity(self, scores: np.ndarray) -> np.ndarray:
        return self.grades[0] + self.above(scores) @ np.diff(self.grades)


def fit_ordinal(features: list[np.ndarray], severities: np.ndarray, steps: int = STEPS, rate: float = 0.1) -> OrdinalModel:
    """Maximum likelihood with an L1 penalty, by adaptive gradient steps over all rows."""
    if not len(severities):
        return OrdinalModel([0.0], np.empty(0), {})
    grades, grade = np.unique(np.asarray(severities, float), return_inverse=True)
    lengths = np.fromiter(map(len, features), np.int64, len(features))
    buckets, place = np.unique(np.concatenate(features), return_inverse=True) if lengths.sum() else (np.empty(0, int), np.empty(0, int))
    row, count, penalty = np.repeat(np.arange(len(features)), lengths), len(features), LEAST_EVIDENCE / len(features)
    shares = np.cumsum(np.bincount(grade))[:-1] / count
    # At weight 0 the slope of a bucket's weight is its evidence; the penalty holds those with less at 0.
    below = np.concatenate([[0], shares, [1]])
    pull = 1 - below[grade] - below[grade + 1]
    evidence, texts = np.abs(np.bincount(place, pull[row], len(buckets))), np.bincount(place, minlength=len(buckets))
    kept = evidence > np.maximum(LEAST_EVIDENCE, 4 * pull.std() * np.sqrt(texts))
    row, column = row[kept[place]], (np.cumsum(kept) - 1)[place[kept[place]]]
    buckets = buckets[kept]
    values = np.concatenate([np.zeros(len(buckets)), np.log(shares / (1 - shares))])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, thresholds = values[: len(buckets)], values[len(buckets) :]
        score = np.bincount(row, weights[column], count)
        below = np.column_stack([np.zeros(count), 1 / (1 + np.exp(np.clip(score[:, None] - thresholds, -50, 50))), np.ones(count)])
        lower, upper = below[np.arange(count), grade], below[np.arange(count), grade + 1]
        chance = np.maximum(upper - lower, 1e-12)
        slopes = np.zeros((count, len(grades) + 1))
        slopes[np.arange(count), grade + 1] = -upper * (1 - upper) / chance
        slopes[np.arange(count), grade] = lower * (1 - lower) / chance
        by_score = 1 - upper - lower
        slope = np.concatenate([np.bincount(column, by_score[row], len(buckets)), slopes[:, 1:-1].sum(0)]) / count
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        speed = rate / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        values = values - speed * mean / (1 - 0.9**step)
        shrink = speed[: len(buckets)] * penalty
        values[: len(buckets)] = np.sign(values[: len(buckets)]) * np.maximum(np.abs(values[: len(buckets)]) - shrink, 0)
        values[len(buckets) :] = np.maximum.accumulate(values[len(buckets) :])
    weights = values[: len(buckets)]
    return OrdinalModel(grades.tolist(), values[len(buckets) :], {int(b): float(w) for b, w in zip(buckets, weights, strict=True) if w})


def fit_severity(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> OrdinalModel:
    """Fit on ``text`` of ``documents`` and ``severity`` of ``labels``, joined by ``doc_id``.

    ``sample_rows`` bounds the labels used: those first in the order of their ids'
    hashes. They are broadcast, and their texts' hashed words come to the Spark driver.
    """
    known = labels.where("doc_id IS NOT NULL AND severity IS NOT NULL").groupBy("doc_id").agg(F.max("severity").cast("double").alias("severity"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[b for w in words_of(t.as_py()) for b in _buckets(w)] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("severity"), pa.array(found, pa.list_(pa.int32()))], ["severity", "buckets"])

    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "severity").mapInArrow(features, "severity double, buckets array<int>").toArrow()
    return fit_ordinal([np.asarray(b.values) for b in rows.column("buckets")], rows.column("severity").to_numpy())


class _WordWeights(dict):
    def __init__(self, weights: dict[int, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) > KEPT_WORDS:
            self.clear()
        self[word] = found = sum(self.weights.get(b, 0.0) for b in _buckets(word))
        return found


def grade_severity(documents: DataFrame, model: OrdinalModel) -> DataFrame:
    """All columns of ``documents`` with ``severity``, the expected grade, and ``toxic``.

    A text is toxic if any grade above the lowest is likelier than not. Columns of
    those names are replaced.
    """
    documents = documents.drop("severity", "toxic")
    schema = StructType([*documents.schema]).add("severity", "double").add("toxic", "boolean")

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _WordWeights(model.weights)
        for batch in batches:
            for part, texts in text_groups(batch, "text"):
                scores = np.array([sum(map(weights.__getitem__, words_of(t))) for t in texts], float)
                toxic = model.above(scores)[:, 0] > 0.5 if len(model.thresholds) else np.zeros(len(texts), bool)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model.severity(scores)), pa.array(toxic)], schema.names)

    return documents.mapInArrow(grade, schema)
