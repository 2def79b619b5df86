"""Byte-pair encoding against the library whose vocabulary file it reads."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerflow.llm.byte_pairs import BytePairs, decode_ids, encode_texts

ALPHABETS = ["ab", "aeiou", "abcdefghijklmnopqrstuvwxyz", "lo", "-=.!'", "éèñüß", "😂❤️☺ ", "0123 ", "中文字 \x1c\x85　a", "\n\t "]
ODD_TEXTS = ["", " ", "<|endoftext|>", "<|ENDOFTEXT|><|startoftext|>x", "a" * 5000, "-" * 5001, "i'm we'LL 's''s ΑΣ Σ İ ǅ ﬁ Å ½ é", " a  b ", "ha" * 30]


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def random_texts(count):
    draw = random.Random(5)
    return ["".join(draw.choices(draw.choice(ALPHABETS), k=draw.randint(1, 40))) for _ in range(count)]


def test_same_ids_and_text_as_the_library(spark, vocabulary):
    texts = [*ODD_TEXTS, *random_texts(3000), None]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    found = {r.doc_id: r for r in decode_ids(encode_texts(frame, vocabulary), vocabulary).collect()}
    library = Tokenizer.from_str(vocabulary)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (np.frombuffer(found[i].ids, "<u4").tolist(), found[i].text) == (ids, library.decode(ids, skip_special_tokens=False))
    assert encode_texts(frame.limit(0), vocabulary).collect() == []


def test_the_check_fails_exactly_where_the_guess_differs_from_merging(vocabulary):
    pairs = BytePairs(vocabulary)
    words = {w for t in random_texts(4000) for w, _ in pairs.pre_tokenizer.pre_tokenize_str(pairs.normalizer.normalize_str(t))}
    differ = 0
    for word in words:
        guess = np.array(pairs.guess(word))
        same = guess.tolist() == pairs.merge(word)
        assert pairs.apart(guess[:-1], guess[1:]).all() == same
        differ += not same
    assert 100 < differ < len(words) - 100


def test_forgets_older_words_without_changing_results(vocabulary, monkeypatch):
    monkeypatch.setattr("ledgerflow.llm.byte_pairs.KEPT_LETTERS", 50)
    pairs, texts = BytePairs(vocabulary), random_texts(60)
    alone = [BytePairs.encode(pairs, [t])[0] for t in texts]
    assert pairs.encode(texts) == alone and len(pairs.kept) < 300


def test_words_merged_together_get_the_same_tokens(vocabulary):
    pairs = BytePairs(vocabulary)
    words = ["a", "ha" * 30, *{w for t in random_texts(2000) for w, _ in pairs.pre_tokenizer.pre_tokenize_str(pairs.normalizer.normalize_str(t))}]
    assert pairs.merge_together(words) == [pairs.merge(w) for w in words]
    assert pairs.merge_together(["a", "b"]) == [pairs.merge("a"), pairs.merge("b")] and pairs.merge_together([]) == []


def test_new_chunks_are_cut_in_one_call(vocabulary):
    class Counted:
        calls = 0

        def pre_tokenize_str(self, text):
            self.calls += 1
            return rules.pre_tokenize_str(text)

    pairs = BytePairs(vocabulary)
    rules, pairs.pre_tokenizer = pairs.pre_tokenizer, Counted()
    text = " ".join(f"word{i},\nx{i}" for i in range(500))
    assert np.frombuffer(pairs.encode([text])[0], "<u4").tolist() == Tokenizer.from_str(vocabulary).encode(text, add_special_tokens=False).ids
    assert pairs.pre_tokenizer.calls < 5


def test_other_white_space_keeps_words_with_their_texts(vocabulary):
    texts = ["a", "\r", "x\ry", "\xa0b", "x\u3000y z", "\x1c"]
    library = Tokenizer.from_str(vocabulary)
    for ids, text in zip(BytePairs(vocabulary).encode(texts), texts, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
