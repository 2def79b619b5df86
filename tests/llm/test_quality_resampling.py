"""Importance resampling: weights against counted ratios, separation of held-out text, exact sample size."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from ledgerflow.llm import quality_resampling as qr


def test_ratios_follow_counts(spark):
    rows = [(1, "a b a"), (2, "c c"), (3, None), (2, "c c")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    ratios = qr.fit_log_ratios(frame, spark.createDataFrame([(1,), (1,), (None,)], "doc_id long"))
    hashes = qr._WordHashes()
    raw = Counter(b for _, t in rows for b in qr.ngram_buckets(t, hashes).tolist())
    good = Counter(qr.ngram_buckets("a b a", hashes).tolist())
    totals = sum(raw.values()) + qr.BUCKETS, sum(good.values()) + qr.BUCKETS
    for bucket in raw:
        assert ratios[bucket] == pytest.approx(math.log((good[bucket] + 1) / totals[1] / ((raw[bucket] + 1) / totals[0])))


def test_good_text_is_drawn_more_often(spark):
    rnd = random.Random(1)
    good, poor = [f"word{i}" for i in range(50)], [f"junk{i}" for i in range(50)]
    rows = [(i, " ".join(rnd.choices(good if i % 2 else poor, k=40))) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    ratios = qr.fit_log_ratios(frame, frame.where("doc_id % 2 = 1 AND doc_id < 200"))
    found = qr.gumbel_top_k(qr.log_weights(frame.where("doc_id >= 200"), ratios), 0.5).where("selected").collect()
    assert len(found) == 100 and np.mean([r.doc_id % 2 for r in found]) > 0.95


def test_odd_rows(spark):
    frame = spark.createDataFrame([(None, None), (1, ""), (2, "x " * 50_000), (2, "x " * 50_000), (3, "a")], "doc_id long, text string")
    weights = qr.log_weights(frame, np.full(qr.BUCKETS, 0.5))
    assert sorted((r.doc_id or 0, r.log_weight) for r in weights.collect()) == [(0, 0), (1, 0), (2, 49999.5), (2, 49999.5), (3, 0.5)]
    assert qr.gumbel_top_k(weights, 0.6).where("selected").count() == 3
    assert qr.gumbel_top_k(weights.limit(0), 0.6).collect() == []
