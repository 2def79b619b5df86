"""Personal data in texts: e-mail and IP addresses, card and phone numbers, plain or disguised.

Plain identifiers are found with one pattern per kind. Then transducers rewrite
the disguises in a text: look-alike letters and full-width forms become ASCII,
runs of spelled digits become digits, and "(at)", "[dot]" or "name at site dot
org" become the signs they stand for. Each rewritten piece remembers where it
came from, so what the same patterns find in the rewritten text is mapped back
to the characters of the source. A disguised span is added unless another of
its kind covers it; plain spans always stay.

IP addresses, cards and phones are also searched for with every single digit word
as a digit, so they may mix words and numerals. A digit word right after a phone
number counts as part of it.

Spans are (start, end) in code points, end exclusive. A NULL or empty text has
none. A pattern's match that fails its check is passed over whole.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerflow.llm.staging import text_groups

KINDS = ("email", "ip", "card", "phone")
Spans = dict[str, list[tuple[int, int]]]

_LOCAL = "".join(chr(c) for c in range(128) if chr(c).isalnum()) + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"([0-9]++)(?:\.([0-9]+)\.([0-9]+)\.([0-9]+))?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")

# Cyrillic and Greek letters that look like the Latin letter below them.
_ALIKE = "АВЕКМНОРСТУХІЈЅаеорсухіјѕΑΒΕΖΗΙΚΜΝΟΡΤΥΧο"
_LATIN = "ABEKMHOPCTYXIJSaeopcyxijsABEZHIKMNOPTYXo"
_FULL_WIDTH = range(0xFF01, 0xFF5F)
_LETTERS = dict(zip(_ALIKE, _LATIN, strict=True)) | {chr(c): chr(c - 0xFEE0) for c in _FULL_WIDTH}
_LETTER = re.compile(f"[{_ALIKE}！-～]")
_DIGIT_WORDS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())}
_SPELLED = "|".join(_DIGIT_WORDS)
_SPELLED_RUN = re.compile(rf"(?:plus[\s-]+)?(?:{_SPELLED})(?:[\s-]+(?:{_SPELLED})){{6,}}(?![A-Za-z])", re.IGNORECASE)
_SPELLED_LOWER = re.compile(rf"(?:{_SPELLED})(?:[\s-]+(?:{_SPELLED})){{6}}")
_SPELLED_PART = re.compile(rf"({_SPELLED}|plus)[\s-]*", re.IGNORECASE)
_WORD = rf"(?:{_SPELLED})(?![^\W\d_])"
_NUMBER_WORD = re.compile(
    rf"(?<![^\W\d_])(?:({_SPELLED})(?![^\W\d_])(?:[\s-]++(?={_WORD}))?"
    # Sums like "plus 10 000 000" have fewer numerals than phone numbers.
    rf"|(plus)[\s-]++(?=[ ().0-9-]*+{_WORD}|(?:[ ().-]*+[0-9]){{10}}))",
    re.IGNORECASE,
)
_NUMBER_WORD_NEAR = re.compile(rf"(?:{_SPELLED})\W{{1,4}}(?:{_SPELLED}|dot|[0-9])|(?:[0-9]|dot|plus)\W{{0,4}}(?:{_SPELLED})|plus\W{{1,4}}[0-9]")
# White space is taken from its start and never given back, so long runs of it cost no more than other text.
_SIGN = re.compile(
    r"(?:(?<!\s)\s++)?[\[({<]\s*+(at|@|dot|\.)\s*+[\])}>]\s*+"
    r"|(?<=[A-Za-z0-9])\s++(at)\s++(?=[A-Za-z0-9-]++(?:\s++dot\s++|\s*+[\[({<]\s*+dot\s*+[\])}>]\s*+)[A-Za-z0-9])"
    r"|(?<=[A-Za-z0-9])\s++(dot)\s++(?=[A-Za-z0-9])",
    re.IGNORECASE,
)
_BRACKETED = re.compile(r"[\[({<]\s*(?:[Aa][Tt]|@|[Dd][Oo][Tt]|\.)\s*[\])}>]")
_SIGNS = {"at": "@", "@": "@", "dot": ".", ".": "."}


def _emails(text: str) -> list[tuple[int, int]]:
    found, free = [], 0
    for match in _DOMAIN.finditer(text):
        sign = match.start()
        before = text[max(free, text.rfind("@", 0, sign) + 1) : sign]
        if local := len(before) - len(before.rstrip(_LOCAL)):
            free = match.end()
            found.append((sign - local, free))
    return found


def _in_byte(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 3 or len(part) == 3 and part <= "255"


def _luhn(digits: str) -> bool:
    double = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(double)) % 10 == 0


def plain_spans(text: str) -> Spans:
    """The undisguised identifiers of each kind, leftmost first and without overlap."""
    cards = ((m, _NOT_DIGIT.sub("", m[0])) for m in _CARD.finditer(text))
    phones = (m for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15)
    return {
        "email": _emails(text),
        "ip": [m.span() for m in _IP.finditer(text) if m[2] and all(map(_in_byte, m.groups()))],
        "card": [m.span() for m, digits in cards if 16 <= len(digits) <= 19 and _luhn(digits)],
        "phone": [m.span() for m in phones],
    }


class Rewritten:
    """A text with pieces replaced, which maps its places back to the source."""

    def __init__(self, source: str, pieces: list[tuple[int, int, str]]):
        self.parts, self.starts, self.pieces = [], [], []
        done = size = 0
        for start, end, new in [*pieces, (len(source), len(source), "")]:
            for a, b, text, copied in ((done, start, source[done:start], True), (start, end, new, False)):
                if text:
                    self.parts.append(text)
                    self.starts.append(size)
                    self.pieces.append((a, b, copied))
                    size += len(text)
            done = end
        self.text = "".join(self.parts)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        first, last = bisect_right(self.starts, start) - 1, bisect_right(self.starts, end - 1) - 1
        (a, _, copied), (c, b, copied_last) = self.pieces[first], self.pieces[last]
        return (a + start - self.starts[first] if copied else a), (c + end - self.starts[last] if copied_last else b)


def _plain_letters(text: str) -> Iterator[tuple[int, int, str]]:
    return ((m.start(), m.end(), _LETTERS[m[0]]) for m in _LETTER.finditer(text))


def _spelled_digits(text: str) -> Iterator[tuple[int, int, str]]:
    # Ignoring case is slow, so only texts with a run in lower case are searched that way.
    if not _SPELLED_LOWER.search(text.lower()):
        return
    for run in _SPELLED_RUN.finditer(text):
        if not text[run.start() - 1 : run.start()].isalnum():
            for part in _SPELLED_PART.finditer(text, *run.span()):
                end = part.end() if part.end() < run.end() else part.end(1)
                yield part.start(), end, _DIGIT_WORDS.get(part[1].lower(), "+")


def _number_words(text: str) -> Iterator[tuple[int, int, str]]:
    if _NUMBER_WORD_NEAR.search(text.lower()):
        yield from ((m.start(), m.end(), _DIGIT_WORDS[m[1].lower()] if m[1] else "+") for m in _NUMBER_WORD.finditer(text))


def _signs(text: str) -> Iterator[tuple[int, int, str]]:
    if " dot" in text.lower() or _BRACKETED.search(text):
        yield from ((m.start(), m.end(), _SIGNS[m[m.lastindex].lower()]) for m in _SIGN.finditer(text))


Transducer = Callable[[str], Iterator[tuple[int, int, str]]]
TRANSDUCERS: tuple[Transducer, ...] = (_plain_letters, _spelled_digits, _signs)


def _rewrite(text: str, transducers: tuple[Transducer, ...]) -> list[Rewritten]:
    """The text after each transducer that changes it."""
    layers = []
    for transducer in transducers:
        if transducer is _plain_letters and text.isascii():
            continue
        if pieces := list(transducer(text)):
            layers.append(Rewritten(text, pieces))
            text = layers[-1].text
    return layers


def find_spans(text: str | None) -> tuple[Spans, Spans]:
    """The plain spans, and all spans with the disguised ones, of a text."""
    text = text or ""
    plain = plain_spans(text)
    searches = [(_rewrite(text, TRANSDUCERS), KINDS)]
    letters = _rewrite(text, (_plain_letters,))
    # Joined digit words could lengthen an e-mail address, so only numbers are searched for here.
    if numbers := _rewrite(letters[-1].text if letters else text, (_number_words,)):
        searches.append((letters + numbers + _rewrite(numbers[-1].text, (_signs,)), ("ip", "card", "phone")))
    extra = {kind: set() for kind in KINDS}
    for layers, kinds in searches:
        if layers:
            spans = plain_spans(layers[-1].text)
            for kind in kinds:
                for span in spans[kind]:
                    for layer in reversed(layers):
                        span = layer.source_span(*span)
                    extra[kind].add(span)
    if not any(extra.values()):
        return plain, plain
    return plain, {kind: sorted({*plain[kind], *_uncovered(extra[kind], plain[kind])}) for kind in KINDS}


def _uncovered(spans: set[tuple[int, int]], plain: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The spans that lie in no other and in no plain one."""
    end = -1
    for span in sorted(spans.union(plain), key=lambda s: (s[0], -s[1])):
        if span[1] > end:
            end = span[1]
            yield span


def span_list(spans: Spans) -> str:
    """``kind:start:end`` of every span by kind, then start, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind in KINDS for start, end in spans[kind])


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id``, the count of plain spans by kind, and ``plain_spans`` and ``spans`` as texts, for each row."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_groups(batch, "text"):
                found = [find_spans(t) for t in texts]
                counts = [pa.array([len(plain[kind]) for plain, _ in found], pa.int64()) for kind in KINDS]
                lists = [pa.array([span_list(f[i]) for f in found], pa.string()) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *counts, *lists], schema.names)

    documents = documents.select("doc_id", "text")
    schema = documents.select("doc_id").schema
    for kind in KINDS:
        schema = schema.add(f"n_{kind}", "long")
    schema = schema.add("plain_spans", "string").add("spans", "string")
    return documents.mapInArrow(find, schema)


def mask_text(text: str | None) -> str | None:
    """The text with every span replaced by its kind in square brackets; overlapping spans become one."""
    if not text:
        return text
    spans = sorted((start, -end, kind) for kind, found in find_spans(text)[1].items() for start, end in found)
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, -end)
    return "".join([*parts, text[done:]])


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """All columns of ``documents``, with the personal data in ``text`` masked."""
    schema = documents.schema

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            for part, texts in text_groups(batch, "text"):
                yield part.set_column(place, batch.schema.field(place), pa.array(map(mask_text, texts), batch.schema.field(place).type))

    return documents.mapInArrow(mask, schema)
