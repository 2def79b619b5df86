"""Ordinal severity: held-out grades of invented texts, gradient-free checks of the probabilities, odd rows."""

import random

import numpy as np

from ledgerflow.llm import toxicity as tx


def corpus(rnd, count):
    """Made-up words stand in for insults: 'vim' is mild, 'zarp' is severe."""
    rows = []
    for i in range(count):
        words = [f"w{rnd.randrange(300):03}".translate(str.maketrans("0123456789", "abcdefghij")) for _ in range(40)]
        grade = rnd.choice([0, 0, 1, 2])
        words += {0: [], 1: ["Vim,"], 2: ["zarp!", "vim"]}[grade]
        rnd.shuffle(words)
        rows.append((i, " ".join(words), grade))
    return rows


def test_held_out_grades(spark):
    rnd = random.Random(4)
    train, test = corpus(rnd, 900), corpus(rnd, 300)
    frame = spark.createDataFrame(train, "doc_id long, text string, severity int")
    model = tx.fit_severity(frame.select("doc_id", "text"), frame.select("doc_id", "severity"))
    found = {r.doc_id: r for r in tx.grade_severity(spark.createDataFrame(test, "doc_id long, text string, toxic int"), model).collect()}
    assert np.mean([abs(found[i].severity - g) < 0.5 for i, _, g in test]) > 0.97
    assert np.mean([found[i].toxic == (g > 0) for i, _, g in test]) > 0.97
    assert model.grades == [0, 1, 2] and (np.diff(model.thresholds) >= 0).all()


def test_odd_rows(spark):
    frame = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 100_000), (3, "x" * 100_000), (None, "12")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 2), (1, 2), (3, None), (None, 1), (9, 1)], "doc_id long, severity int")
    none = tx.fit_severity(frame, labels.limit(0))
    assert {(r.severity, r.toxic) for r in tx.grade_severity(frame, none).collect()} == {(0.0, False)}
    one = tx.fit_severity(frame, labels)
    assert [r.severity for r in tx.grade_severity(frame, one).collect()] == [2.0] * 5
    assert tx.grade_severity(frame.limit(0), one).collect() == []
