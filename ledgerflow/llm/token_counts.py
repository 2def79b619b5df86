"""Token counts of texts under a unigram model over a vocabulary's pieces.

A text is cut into pre-tokens: words with the space before them, and runs of
other white space. A pre-token's tokens are its most probable split into pieces,
found by the forward recursion over its prefixes. The distinct pre-tokens of a
batch form a trie that is walked depth first, in sorted order, so the scores of
a prefix are computed once for all pre-tokens that share it. The count at the
end of each pre-token is kept for later texts of the task.

A vocabulary file says how common its pieces are only by their order, so a
piece's probability follows Zipf's law over that order. Characters outside the
vocabulary become one token per UTF-8 byte. A NULL or empty text has 0 tokens.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerflow.llm.staging import text_groups

SPACE = "▁"
KEPT_COUNTS = 400_000
_PRE_TOKEN = re.compile(r" ?\S+|\s+")
_UNKNOWN_BYTE = 10.0
_NONE: dict = {}
_TOKEN_BITS = 32
_TOKEN_MASK = (1 << _TOKEN_BITS) - 1


def read_pieces(path: str) -> list[str]:
    """The text pieces of a SentencePiece model file, most common first."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return [model.id_to_piece(i) for i in sorted(ids, key=lambda i: (-model.get_score(i), i))]


class UnigramCounter:
    """Counts the tokens of pre-tokens.

    A split's cost, in whole micronats, and its number of tokens are the high and
    low bits of one number: sums add both, and of equal costs the fewer tokens win.
    """

    def __init__(self, pieces: list[str]):
        total = math.log(sum(1 / r for r in range(1, len(pieces) + 1)) or 1)
        self.costs = {p: self._packed(math.log(r) + total) for r, p in enumerate(pieces, 1)}
        self.unknown = self._packed(math.log(len(pieces) + 1) + total + _UNKNOWN_BYTE)
        # Pieces spelled backwards, letter by letter; "" holds a piece's cost.
        self.backwards: dict = {}
        for piece, cost in self.costs.items():
            node = self.backwards
            for letter in reversed(piece):
                node = node.setdefault(letter, {})
            node[""] = cost
        self.counts: dict[str, int] = {}

    @staticmethod
    def _packed(cost: float) -> int:
        return (round(1e6 * cost) << _TOKEN_BITS) + 1

    def learn(self, pre_tokens: set[str]) -> None:
        """Store the token count of each pre-token that has none yet."""
        backwards, unknown = self.backwards, self.unknown
        path, best = "", [0]
        for word in sorted(pre_tokens.difference(self.counts)):
            text = word.replace(" ", SPACE)
            shared = 0
            for a, b in zip(path, text, strict=False):
                if a != b:
                    break
                shared += 1
            del best[shared + 1 :]
            for end in range(shared, len(text)):
                least, node = 0, backwards
                for start in range(end, -1, -1):
                    node = node.get(text[start])
                    if node is None:
                        break
                    if "" in node:
                        cost = best[start] + node[""]
                        if cost < least or not least:
                            least = cost
                if backwards.get(text[end], _NONE).get("") is None:
                    other = best[end] + unknown * len(text[end].encode("utf-8", "surrogatepass"))
                    least = min(least, other) if least else other
                best.append(least)
            self.counts[word] = best[-1] & _TOKEN_MASK
            path = text

    def count(self, texts: list[str | None]) -> list[int]:
        words = [_PRE_TOKEN.findall(t or "") for t in texts]
        if len(self.counts) > KEPT_COUNTS:
            self.counts.clear()
        self.learn(set().union(*words))
        return [sum(map(self.counts.__getitem__, ws)) for ws in words]


def count_tokens(documents: DataFrame, pieces: list[str]) -> DataFrame:
    """``doc_id, n_tokens`` of each row of ``documents`` (doc_id, text)."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = UnigramCounter(pieces)
        for batch in batches:
            for part, texts in text_groups(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.array(counter.count(texts), np.int64))], ["doc_id", "n_tokens"])

    documents = documents.select("doc_id", "text")
    return documents.mapInArrow(counts, documents.select("doc_id").schema.add("n_tokens", "long"))
