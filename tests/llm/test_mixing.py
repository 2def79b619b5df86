"""Mixing: posteriors of held-out texts, and rates that meet their targets."""

import random

import numpy as np
import pytest

from ledgerflow.llm import mixing


def corpus(count, seed):
    rnd = random.Random(seed)
    return [(i, " ".join(rnd.choices([f"{d}{n}" for n in range(20)] + ["the", "of"], k=rnd.randint(5, 60))), d) for i in range(count) for d in [rnd.choice("aabc")]]


@pytest.fixture(scope="module")
def model(spark):
    frame = spark.createDataFrame(corpus(400, 1), "doc_id long, text string, domain string")
    return mixing.fit_domains(frame.drop("domain"), frame.drop("text"))


def test_posteriors_and_targets(spark, model):
    frame = spark.createDataFrame(corpus(300, 2), "doc_id long, text string, tokens string")
    classified = mixing.classify_domains(frame.withColumnRenamed("tokens", "truth"), model).cache()
    rows = classified.collect()
    assert np.mean([model.domains[int(np.argmax(r.posteriors))] == r.truth for r in rows]) > 0.98
    assert all(abs(sum(r.posteriors) - 1) < 1e-9 and r.tokens == len(r.text.split()) for r in rows)
    for targets in ({"a": 0.2, "b": 0.3, "c": 0.5}, {"a": 1, "b": 1}, {"c": 1}):
        mixed = mixing.with_rates(classified, mixing.fit_rates(classified, model, targets)).collect()
        assert min(r.rate for r in mixed) >= 0
        got = sum(np.array(r.posteriors) * r.tokens * r.rate for r in mixed) / sum(r.tokens for r in mixed)
        want = np.array([targets.get(d, 0) for d in model.domains]) / sum(targets.values())
        assert np.abs(got - want).max() < 0.01


def test_odd_rows(spark, model):
    rows = [(1, None, 3), (2, "", 3), (3, "a1 a2 " * 30_000, 3), (3, "a1 a2 " * 30_000, 3), (None, "c3 !", 3)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, rate int")
    classified = mixing.classify_domains(frame, model)
    steps = mixing.fit_rates(classified, model, {"a": 0.5, "c": 0.5})
    found = mixing.with_rates(classified, steps)
    assert found.columns == ["doc_id", "text", "rate", "tokens", "posteriors"]
    assert sorted(r.tokens for r in found.collect()) == [0, 0, 1, 60_000, 60_000]
    empty = classified.limit(0)
    assert mixing.fit_rates(empty, model, {"a": 1}) == [] and mixing.with_rates(empty, []).collect() == []
    none = mixing.fit_domains(frame, spark.createDataFrame([], "doc_id long, domain string"))
    assert [r.posteriors for r in mixing.classify_domains(frame, none).collect()] == [[]] * 5
    with pytest.raises(ValueError, match="no labelled"):
        mixing.fit_rates(classified, model, {"zz": 1})
