"""Token counts against every possible split of a pre-token."""

import os
from itertools import combinations

import pytest

from ledgerflow.llm import token_counts as tc

PIECES = ["▁", "a", "▁the", "b", "ab", "the", "aba", "é", "\n", "h", "e", "t", "▁t"]


def slow_count(counter, word):
    text, best = word.replace(" ", tc.SPACE), []
    for n in range(len(text)):
        for cuts in combinations(range(1, len(text)), n):
            parts = [text[a:b] for a, b in zip((0, *cuts), (*cuts, len(text)), strict=True)]
            if all(p in counter.costs or len(p) == 1 for p in parts):
                known = [p in counter.costs for p in parts]
                sizes = [1 if k else len(p.encode()) for p, k in zip(parts, known, strict=True)]
                best.append((sum((counter.costs[p] if k else s * counter.unknown) >> 32 for p, k, s in zip(parts, known, sizes, strict=True)), sum(sizes)))
    return min(best)[1]


def test_counts_follow_the_best_split():
    words = ["a", "ab", "aba", "abab", "ababa", " the", " thé", "the", " tab", "xyz", "€a", "\n", " ", "bbaab", " thethe"]
    counter = tc.UnigramCounter(PIECES)
    counter.learn(set(words))
    assert counter.counts == {w: slow_count(counter, w) for w in words}


@pytest.mark.parametrize("kept", [400_000, 0])
def test_odd_rows(spark, monkeypatch, kept):
    monkeypatch.setattr(tc, "KEPT_COUNTS", kept)
    rows = [(1, None, 5), (2, "", 5), (3, "the ab", 5), (3, "the ab", 5), (None, "x" * 30_000, 5), (4, "aba aba\n\n", 5)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    found = sorted(((r.doc_id or 0), r.n_tokens) for r in tc.count_tokens(frame, PIECES).collect())
    assert found == [(0, 30_000), (1, 0), (2, 0), (3, 3), (3, 3), (4, 5)]
    assert tc.count_tokens(frame.limit(0), PIECES).collect() == []


def test_close_to_the_tokenizer_that_owns_the_vocabulary():
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    text = "The committee will publish its yearly report on population and housing next spring. " * 3
    own = len(SentencePieceProcessor(model_file=path).encode(text))
    assert abs(tc.UnigramCounter(tc.read_pieces(path)).count([" " + text])[0] - own) <= 0.1 * own
