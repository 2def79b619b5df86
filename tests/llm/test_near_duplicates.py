"""Near duplicates against a pairwise comparison of all fingerprints."""

import random

import numpy as np
import pytest
import xxhash

from ledgerflow.llm import near_duplicates as nd


def slow_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").replace("\x0c", " ").split(" ")]
    words = [w for part in words for w in part.replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(fingerprints, distance):
    """Smallest id reachable from each id, by comparing all pairs."""
    ids = sorted(fingerprints)
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if root[b] < root[a] and (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance:
                    root[a], changed = root[b], True
    return root


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "a b c", "A b C d", "É a b c\x0bd e f g", "x y " * 500])
def test_fingerprint_follows_its_definition(text):
    assert nd.fingerprint(text) == slow_fingerprint(text)


def test_home_anchor_of_one_is_visited_by_the_other():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 2**63, 300, np.uint64)
    moved = values.copy()
    for i in range(len(values)):
        for bit in rng.choice(64, 4, replace=False):
            moved[i] ^= np.uint64(1) << np.uint64(bit)
    place, anchor, home = nd.anchors(values)
    homes = [set(anchor[(place == i) & home]) for i in range(len(values))]
    assert all(len(h) == 3 for h in homes)
    place, anchor, _ = nd.anchors(moved)
    assert all(homes[i] & set(anchor[place == i]) for i in range(len(values)))


@pytest.mark.parametrize("cell", [8192, 7])
def test_links_reach_what_all_pairs_reach(spark, monkeypatch, cell):
    monkeypatch.setattr(nd, "CELL", cell)
    rnd = random.Random(5)
    values = [rnd.getrandbits(64) for _ in range(40)]
    for _ in range(160):
        near = rnd.choice(values[-60:])
        for _ in range(rnd.randint(1, 5)):
            near ^= 1 << rnd.randrange(64)
        values.append(near)
    by_id = {i * 3: v for i, v in enumerate(dict.fromkeys(values))}
    nodes = spark.createDataFrame([(i, v - (v >> 63 << 64)) for i, v in by_id.items()], "id long, fingerprint long")
    found = {r.id: r.component for r in nd.connected_components(nd.linked_groups(nodes)).collect()}
    assert {i: found.get(i, i) for i in by_id} == components(by_id, 4)


def test_odd_rows(spark):
    text = "one two three four five six seven eight nine ten " * 20
    rows = [(4, text, 1), (2, text, 1), (2, text, 1), (7, None, 1), (9, "", 1), (8, "other words entirely here", 1), (None, "no id at all here", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    found = sorted((r.doc_id or 0, r.component_id, r.fingerprint) for r in nd.near_duplicates(frame).collect())
    assert [f[:2] for f in found if f[0]] == [(2, 2), (2, 2), (4, 2), (7, 7), (8, 8), (9, 7)]
    assert found[0][1] is None and found[-1][2] == "0" * 16
    assert nd.near_duplicates(frame.limit(0)).collect() == []
