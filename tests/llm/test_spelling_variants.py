"""Spelling variants against comparing every pair of words."""

import random
from collections import Counter

import numpy as np

from ledgerflow.llm import spelling_variants as sv


def one_edit(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}) - {word}


def reduced_hash(symbols):
    return sum((s + 1) * pow(sv._BASE, i, 1 << 64) for i, s in enumerate(symbols)) % (1 << 64)


def test_a_neighbourhood_holds_each_reduced_word_once():
    words = ["abcabd", "aaaaaa", "a", "zebraß", "é" * 40]
    own, owners, hashes = sv.reduced_neighbours(words, 4)
    for i, word in enumerate(words):
        reduced = "".join(str(ord(c) % 4) for c in word)
        expected = {reduced_hash(map(int, w)) for w in one_edit(reduced, "0123") | {reduced}}
        found = hashes[owners == i].tolist()
        assert int(own[i]) == reduced_hash(map(int, reduced)) and len(found) == len(set(found)) and set(found) == expected


def forms(counts, ratio):
    near = {w: [v for v in one_edit(w, "abcdé") if v in counts] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    best = {w: v for w, v in best.items() if counts[v] >= ratio * counts[w]}

    def root(word):
        return root(best[word]) if word in best else word

    return {(w, best.get(w), root(w), n, len(near[w]), counts.get(best.get(w))) for w, n in counts.items()}


def test_same_as_comparing_all_pairs(spark):
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdé", k=draw.randint(5, 8))) for _ in range(900)]
    # A chain of ever commoner words, each one edit from the next.
    words += [w for i in range(6) for w in ["aaaaaa" + "b" * i] * 2**i]
    counts = Counter(w for w in words if len(w) >= 6)
    frame = spark.createDataFrame([(w,) for w in [*words, None]], "word string").repartition(4)
    found = sv.spelling_forms(frame, least_length=6, least_count=1, ratio=2)
    assert {tuple(r) for r in found.collect()} == forms(counts, 2)


def test_very_long_words(spark):
    word = "".join(np.random.default_rng(4).choice(list("abcdefgh"), 50_000))
    rows = [(word,)] * 5 + [(word[:777] + word[778:],)]
    found = {(len(r.word), r.n, r.n_near, len(r.root)) for r in sv.spelling_forms(spark.createDataFrame(rows, "word string"), least_count=1).collect()}
    assert found == {(50_000, 5, 1, 50_000), (49_999, 1, 1, 50_000)}


def test_letter_runs(spark):
    texts = [(1, "Garden-GARDEN gärden ÀÉÎÕÜÑ short longer1longest"), (1, None), (2, "")]
    found = sv.letter_runs(spark.createDataFrame(texts, "doc_id long, text string"))
    assert [r.word for r in found.collect()] == ["garden", "garden", "gärden", "ÀÉÎÕÜÑ", "longer", "longest"]
    assert sv.spelling_forms(found.limit(0)).collect() == []
