"""Byte-pair encoding of texts with a vocabulary file of the ``tokenizers`` library, and back.

A word's tokens are what remains after merging neighbours by rank, lowest first.
Merging every word is slow, so its tokens are guessed and the guess is verified:

1. Greedy longest match cuts each new word into tokens.
2. A row of tokens is what merging gives if no two neighbours would have merged
   across their border. That is checked for all neighbours of a batch at once.
3. Only words with a pair that fails are merged step by step, all words of a batch together.

The file's own rules clean the text and cut it into words. Its special tokens are
found in the raw text first. Vocabularies must mark the ends of words, keep white
space out of words, and build each token by one merge of earlier ones; others raise
a ``ValueError``.

Defined results: a NULL or empty text has no tokens and decodes to an empty text.
Repeated rows are encoded separately.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerflow.llm.staging import text_groups

KEPT_LETTERS = 2_000_000
# Longer words are merged one by one: together, each merge of the longest word is a pass over it.
TOGETHER = 50
ID = "<u4"
_NEVER = np.iinfo(np.int64).max


def _slices(packed: bytes, sizes: Sequence[int] | np.ndarray) -> list[bytes]:
    """Cut ``packed`` into pieces of the given sizes."""
    ends = np.cumsum(sizes, dtype=np.int64).tolist()
    return [packed[start:end] for start, end in zip([0, *ends], ends, strict=False)]


class BytePairs:
    """The merges of a vocabulary, given as the text of its file."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        model = json.loads(vocabulary)["model"]
        self.end = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not self.end:
            raise ValueError("the vocabulary must be of byte pairs and mark the ends of words")
        tokenizer = Tokenizer.from_str(vocabulary)
        self.normalizer, self.pre_tokenizer = tokenizer.normalizer, tokenizer.pre_tokenizer
        ids = model["vocab"]
        added = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.special = {text: np.array(i, ID).tobytes() for text, i in added.items()}
        self.special_pattern = re.compile("(" + ("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or "(?!)") + ")")
        self.names = {i: text for text, i in (ids | added).items()}

        size = max(self.names) + 1
        self.size = size
        # The rank at which a token is formed, -1 for single letters, and what it is formed from.
        self.formed = np.full(size, -1)
        self.first, self.second = np.arange(size), np.arange(size)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            token, a, b = ids[a + b], ids[a], ids[b]
            if self.formed[token] >= 0:
                raise ValueError(f"two merges form the token {self.names[token]!r}")
            self.formed[token], self.first[token], self.second[token] = rank, a, b
            self.merges[a, b] = rank, token
        self.formed_from = {token: pair for pair, (_, token) in self.merges.items()}
        made = self.formed >= 0
        if (np.maximum(self.formed[self.first], self.formed[self.second])[made] >= self.formed[made]).any():
            raise ValueError("a merge uses a token that is formed later")
        pairs = np.array([a * size + b for a, b in self.merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], np.array([r for r, _ in self.merges.values()], np.int64)[order]
        self.token_of_rank = np.array([t for _, t in self.merges.values()], np.int64)

        self.inner = {t: i for t, i in ids.items() if not t.endswith(self.end)}
        self.final = {t.removesuffix(self.end): i for t, i in ids.items() if t.endswith(self.end)}
        self.longest = max(map(len, [*self.inner, *self.final]))
        # The length of the longest token that starts with three given letters.
        self.reach: dict[str, int] = {}
        for token in self.inner:
            self.reach[token[:3]] = max(len(token), self.reach.get(token[:3], 2))
        self.kept: dict[str, bytes] = {"": b""}
        self.kept_words: dict[str, bytes] = {}
        self.kept_letters = 0

    def guess(self, word: str) -> list[int]:
        """The word's tokens by greedy longest match."""
        tokens, at = [], 0
        while at < len(word):
            token = None
            if len(word) - at <= self.longest:
                token = self.final.get(word[at:])
                end = len(word)
            if token is None:
                for end in range(min(len(word) - 1, at + self.reach.get(word[at : at + 3], 2)), at, -1):
                    if (token := self.inner.get(word[at:end])) is not None:
                        break
            tokens.append(token)
            at = end
        return tokens

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which each ``left`` token merges with the ``right`` one after it."""
        pair = left * self.size + right
        place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[place] == pair, self.ranks[place], _NEVER)

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging keeps a border between each ``left`` token and the ``right`` one after it.

        Goes back in time from the finished tokens: whichever of the two was formed last is undone
        first. The tokens at the border would have merged if their merge came before the next one
        of either. Of merges of equal rank the one further left comes first.
        """
        apart = np.ones(len(left), bool)
        which = np.arange(len(left))
        left_until, right_until = np.full(len(left), _NEVER), np.full(len(left), _NEVER)
        while len(which):
            rank = self.rank(left, right)
            merged = (rank < left_until) & (rank <= right_until)
            apart[which[merged]] = False
            more = ~merged & ((self.formed[left] >= 0) | (self.formed[right] >= 0))
            which, left, right, left_until, right_until = (a[more] for a in (which, left, right, left_until, right_until))
            undo_left = self.formed[left] > self.formed[right]
            left_until = np.where(undo_left, self.formed[left], left_until)
            right_until = np.where(undo_left, right_until, self.formed[right])
            left, right = np.where(undo_left, self.second[left], left), np.where(undo_left, right, self.first[right])
        return apart

    def merge(self, word: str) -> list[int]:
        """The word's tokens by merging neighbours, lowest rank first and from left to right."""
        merges, formed_from = self.merges, self.formed_from
        tokens = [self.inner[c] for c in word[:-1]] + [self.final[word[-1]]]
        size = len(tokens)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        waiting = [(merges[pair], i, i + 1) for i, pair in enumerate(zip(tokens, tokens[1:], strict=False)) if pair in merges]
        heapq.heapify(waiting)
        while waiting:
            (_, token), i, j = heapq.heappop(waiting)
            # Either side may have merged with another neighbour since.
            if after[i] != j or (tokens[i], tokens[j]) != formed_from[token]:
                continue
            tokens[i], tokens[j], after[i] = token, -1, after[j]
            if after[i] < size:
                before[after[i]] = i
                if merge := merges.get((token, tokens[after[i]])):
                    heapq.heappush(waiting, (merge, i, after[i]))
            if i and (merge := merges.get((tokens[before[i]], token))):
                heapq.heappush(waiting, (merge, before[i], i))
        return [t for t in tokens if t >= 0]

    def merge_together(self, words: list[str]) -> list[list[int]]:
        """The same tokens as ``merge`` gives, with one merge in every word at a time."""
        found: list[list[int]] = [[] for _ in words]
        width = max(2, *map(len, words)) if words else 2
        tokens = np.full((len(words), width), -1, np.int64)
        for i, word in enumerate(words):
            tokens[i, : len(word)] = [*[self.inner[c] for c in word[:-1]], self.final[word[-1]]]
        which, columns = np.arange(len(words)), np.arange(width - 1)
        ranks = np.where(tokens[:, 1:] >= 0, self.rank(tokens[:, :-1], tokens[:, 1:]), _NEVER)
        while len(which):
            at = ranks.argmin(1)
            more = ranks.min(1) < _NEVER
            for i, row in zip(which[~more].tolist(), tokens[~more].tolist(), strict=True):
                found[i] = [t for t in row if t >= 0]
            which, tokens, ranks, at = which[more], tokens[more], ranks[more], at[more]
            rows = np.arange(len(which))
            merged = self.token_of_rank[ranks[rows, at]]
            # Close the gap that the right one of each merged pair leaves.
            later = columns > at[:, None]
            tokens[:, 1:-1] = np.where(later[:, :-1] | (columns[:-1] == at[:, None]), tokens[:, 2:], tokens[:, 1:-1])
            tokens[:, -1] = -1
            tokens[rows, at] = merged
            ranks[:, :-1] = np.where(later[:, :-1], ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = _NEVER
            for left in (at - 1, at):
                held = np.flatnonzero((left >= 0) & (left < width - 1))
                a, b = tokens[held, left[held]], tokens[held, left[held] + 1]
                ranks[held, left[held]] = np.where(b >= 0, self.rank(a, b), _NEVER)
        return found

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The tokens of each word, guessed and verified together.

        Words share many borders, so each different one is checked once.
        """
        guesses = [self.guess(w) for w in words]
        counts = np.fromiter(map(len, guesses), np.int64, len(guesses))
        tokens = np.fromiter(chain.from_iterable(guesses), np.int64, counts.sum())
        owner = np.repeat(np.arange(len(words)), counts)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        borders, which = np.unique(tokens[inside] * self.size + tokens[inside + 1], return_inverse=True)
        wrong = ~self.apart(borders // self.size, borders % self.size)[which]
        # By length, so that words merged together are about as long.
        failed = sorted(np.unique(owner[inside[wrong]]).tolist(), key=lambda i: len(words[i]))
        short = [i for i in failed if len(words[i]) <= TOGETHER]
        for start in range(0, len(short), 5000):
            part = short[start : start + 5000]
            for i, tokens in zip(part, self.merge_together([words[i] for i in part]), strict=True):
                guesses[i] = tokens
        for i in failed[len(short) :]:
            guesses[i] = self.merge(words[i])
        return guesses

    def cut(self, chunks: list[str], spaced: bool) -> tuple[list[str], np.ndarray]:
        """The words of all chunks in a row, and how many each chunk has.

        Chunks without white space are cleaned and cut as one text, as a call for each costs more than its work.
        """
        text = self.normalizer.normalize_str(" ".join(chunks)) if not spaced else ""
        cleaned = text.split(" ")
        if spaced or len(cleaned) != len(chunks):
            found = [[w for w, _ in self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(c))] for c in chunks]
            return list(chain.from_iterable(found)), np.array([len(words) for words in found], np.int64)
        words = self.pre_tokenizer.pre_tokenize_str(text)
        starts = np.fromiter((start for _, (start, _) in words), np.int64, len(words))
        ends = np.cumsum(np.fromiter(map(len, cleaned), np.int64, len(cleaned)) + 1)
        return [w for w, _ in words], np.diff(np.searchsorted(starts, ends), prepend=0)

    def _learn(self, chunks: set[str]) -> None:
        """Keep the tokens of each chunk of text between spaces; forget older ones if that is too much."""
        if self.kept_letters > KEPT_LETTERS:
            self.kept, self.kept_words, self.kept_letters = {"": b""}, {}, 0
        new = [c for c in chunks if c not in self.kept]
        odd = {c for c in new if c.split() != [c]}
        for part in ([c for c in new if c not in odd], list(odd)):
            if not part:
                continue
            found, counts = self.cut(part, spaced=part[0] in odd)
            words = list(set(found).difference(self.kept_words))
            tokens = self.encode_words(words)
            packed = np.fromiter(chain.from_iterable(tokens), ID).tobytes()
            self.kept_words.update(zip(words, _slices(packed, [4 * len(t) for t in tokens]), strict=True))
            ids = list(map(self.kept_words.__getitem__, found))
            ends = np.cumsum([0, *map(len, ids)])[np.cumsum(counts)]
            self.kept.update(zip(part, _slices(b"".join(ids), np.diff(ends, prepend=0)), strict=True))
        self.kept_letters += sum(map(len, new))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The token ids of each text, as little-endian 32-bit numbers."""
        cut = []
        for text in texts:
            # Every second piece is a special token. White space is in no word, so any of it may part chunks.
            pieces = self.special_pattern.split(text or "")
            cut.append([p if i % 2 else p.replace("\n", " ").replace("\t", " ").split(" ") for i, p in enumerate(pieces)])
        self._learn(set().union(*[chunks for pieces in cut for chunks in pieces[::2]]) - {""})
        kept = self.kept.__getitem__
        return [b"".join([self.special[p] if i % 2 else b"".join(map(kept, p)) for i, p in enumerate(pieces)]) for pieces in cut]


@lru_cache(2)
def _vocabulary(text: str) -> BytePairs:
    return BytePairs(text)


def encode_texts(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Replace ``text`` by its token ``ids``, packed as little-endian 32-bit numbers.

    ``vocabulary`` is the text of a vocabulary file. Other columns stay, but for one named ``ids``.
    """
    kept = documents.drop("ids")
    schema = kept.drop("text").schema.add("ids", "binary")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _vocabulary(vocabulary)
        for batch in batches:
            for part, texts in text_groups(batch, "text"):
                columns = [part.column(c) for c in part.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(pairs.encode(texts), pa.binary())], schema.names)

    return kept.mapInArrow(encode, schema)


@lru_cache(2)
def _decoder(vocabulary: str) -> Callable[[bytes | None], str]:
    """Turns packed ids into text by the file's decoder, or else joins the tokens by spaces."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    names = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
    join = tokenizer.decoder.decode if tokenizer.decoder else " ".join
    return lambda ids: join([names[i] for i in np.frombuffer(ids or b"", ID).tolist()])


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add the ``text`` that packed token ``ids`` stand for, special tokens included.

    A column of that name is replaced. NULL ids give an empty text.
    """
    kept = encoded.drop("text")
    schema = encoded.drop("text").schema.add("text", "string")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = _decoder(vocabulary)
        for batch in batches:
            # Cut into pieces, as texts take more room than their ids.
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = pa.array([text(ids.as_py()) for ids in part.column("ids")], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], schema.names)

    return kept.mapInArrow(decode, schema)
