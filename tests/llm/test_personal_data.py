"""Personal data: plain patterns against their direct regular expressions, and disguises mapped back.

All addresses and numbers are made up for the test.
"""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.llm import personal_data as pd

CARD = "4111 1111 1111 1111"


def direct(text):
    """The plain patterns as stated, tried at every place."""

    def digits(match):
        return re.sub("[^0-9]", "", match[0])

    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    return {
        "email": [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)],
        "ip": [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))],
        "card": [m.span() for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))],
        "phone": [m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15],
    }


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["a", "b.c", "@", ".", "-", " ", "+", "1", "25", "256", "007", "(", ")", "é", "\n", "_%", CARD, "41111111", "1.2.3", "@x.y"]), max_size=25))
def test_plain_spans_follow_the_patterns(parts):
    text = "".join(parts)
    assert pd.plain_spans(text) == direct(text)


@pytest.mark.parametrize(
    ("text", "kind", "hidden"),
    [
        ("ask ana [at] city (dot) example now", "email", "ana [at] city (dot) example"),
        ("ask ana at city dot example now", "email", "ana at city dot example"),
        ("ask аna@city.example", "email", "аna@city.example"),
        ("ask ana＠city．example now", "email", "ana＠city．example"),
        ("host １0.0.0.7!", "ip", "１0.0.0.7"),
        ("call plus three four nine one five five five zero one, please", "phone", "plus three four nine one five five five zero one"),
        ("pay four one one one one one one one one one one one one one one one.", "card", "four one one one one one one one one one one one one one one one"),
        ("host one nine two dot one six eight dot one dot one is up", "ip", "one nine two dot one six eight dot one dot one"),
        ("host 10.Zero.zero [dot] seven is up", "ip", "10.Zero.zero [dot] seven"),
        ("call +34 six one two 555 010, please", "phone", "+34 six one two 555 010"),
        ("call plus 34 612 555 010, please", "phone", "plus 34 612 555 010"),
        ("pay 4111 one one one one 1111 one-one-one-one.", "card", "4111 one one one one 1111 one-one-one-one"),
        ("pay ４111 1111 1111 1111 one day", "card", "４111 1111 1111 1111"),
    ],
)
def test_disguises_map_back_to_the_source(text, kind, hidden):
    plain, found = pd.find_spans(text)
    assert hidden in [text[a:b] for a, b in found[kind]]
    assert set(plain[kind]) <= set(found[kind])


@pytest.mark.parametrize("text", ["we met at noon. Dot com firms fell", "one two three four five", "one of 12 or two dot three", "sales plus 10 000 000 in all", "ten plus 2000-3000", "someone 1.2.3 phone 4", "look at this. dot", "at [at] dot", "привет at дом"])
def test_ordinary_words_are_left_alone(text):
    assert not any(pd.find_spans(text)[1].values())
    assert pd.mask_text(text) == text


def test_masking_and_odd_rows(spark):
    rows = [(1, None, 7), (2, "", 7), (3, f"é ana@city.example, {CARD}", 7), (3, f"é ana@city.example, {CARD}", 7), (4, "1" * 200_000 + "@" * 3, 7)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    found = sorted((r.doc_id, r.n_email, r.n_card, r.spans) for r in pd.find_personal_data(frame).collect())
    both = (3, 1, 1, "email:2:18,card:20:39")
    assert found == [(1, 0, 0, ""), (2, 0, 0, ""), both, both, (4, 0, 0, "")]
    masked = pd.mask_personal_data(frame)
    assert masked.columns == frame.columns
    assert sorted(r.text or "" for r in masked.collect())[-2:] == ["é [EMAIL], [CARD]"] * 2
    assert pd.find_personal_data(frame.limit(0)).collect() == []


@pytest.mark.parametrize("text", ["plus{} plus 7", " dot{}", "a [{}at", "one{}two", "+1{}+1"])
@pytest.mark.parametrize("filler", ["-", " "])
def test_long_runs_of_signs_take_no_longer_than_other_text(text, filler):
    start = time.perf_counter()
    pd.find_spans(text.format(filler * 200_000))
    assert time.perf_counter() - start < 1
