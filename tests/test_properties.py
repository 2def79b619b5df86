"""Randomised checks of the join and merge operators against brute-force versions."""

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import bag
from ledgerflow.operators.joins import full_outer_join, merge_by_key
from ledgerflow.operators.keys import dedup_by_key
from ledgerflow.plans.reports import normalized_changes

KEY = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
VAL = st.one_of(st.none(), st.sampled_from(["1", "2", "3"]))
ROWS = st.lists(st.tuples(KEY, st.one_of(st.none(), st.integers(0, 2)), VAL), max_size=12)


def _brute_outer(left, right):
    out, hit_l, hit_r = [], set(), set()
    for i, (a1, a2, lv) in enumerate(left):
        for j, (b1, b2, rv) in enumerate(right):
            if None not in (a1, a2, b1, b2) and (a1, a2) == (b1, b2):
                out.append((a1, a2, lv, rv))
                hit_l.add(i)
                hit_r.add(j)
    out += [(a1, a2, lv, None) for i, (a1, a2, lv) in enumerate(left) if i not in hit_l]
    out += [(b1, b2, None, rv) for j, (b1, b2, rv) in enumerate(right) if j not in hit_r]
    return out


@settings(max_examples=15, deadline=None)
@given(ROWS, ROWS)
def test_full_outer_join_random(spark, left, right):
    l = spark.createDataFrame(left, "k1 string, k2 int, lv string")
    r = spark.createDataFrame(right, "k1 string, k2 int, rv string")
    assert bag(full_outer_join(l, r, ["k1", "k2"]).collect()) == bag(_brute_outer(left, right))


def _brute_merge(target, source):
    src = {}
    for k1, k2, v in source:
        src.setdefault((k1, k2), []).append(v)
    picked = {k: max(vs, key=lambda x: (x is not None, x)) for k, vs in src.items()}
    out = []
    for k1, k2, v in target:
        hit = None not in (k1, k2) and (k1, k2) in picked
        out.append((k1, k2, picked[(k1, k2)] if hit else v))
    target_keys = {(k1, k2) for k1, k2, _ in target if None not in (k1, k2)}
    for (k1, k2), v in picked.items():
        if None in (k1, k2) or (k1, k2) not in target_keys:
            out.append((k1, k2, v))
    return out


@settings(max_examples=15, deadline=None)
@given(ROWS, ROWS)
def test_merge_random(spark, target, source):
    t = spark.createDataFrame(target, "k1 string, k2 int, v string")
    s = spark.createDataFrame(source, "k1 string, k2 int, v string")
    merged = merge_by_key(t, dedup_by_key(s, ["k1", "k2"]), ["k1", "k2"])
    assert bag(merged.collect()) == bag(_brute_merge(target, source))


def test_normalized_diff_ignores_cosmetic_key_differences(spark):
    cols = "yr int, provincia string, municipio string, sexo string, total string, fichero string"
    base = [
        (2024, "Ávila", "0500001 Peñalba", "Hombres", "10", "poblacion2024.csv"),
        (2025, "Ávila", "0500001 Peñalba", "Hombres", "11", "poblacion2025.csv"),
        (2024, "Soria", "4200002 Ágreda", "Mujeres", "7", "poblacion2024.csv"),
        (2025, "Soria", "4200002 Ágreda", "Mujeres", "7.0", "poblacion2025.csv"),
        (2025, "Soria", "4200003 Nueva", "Mujeres", "..", "poblacion2025.csv"),
    ]
    cosmetic = [
        (y, f" {unicodedata.normalize('NFD', p)} ", unicodedata.normalize("NFD", m) + "  ", f"  {s.upper()} ", t, f)
        for y, p, m, s, t, f in base
    ]
    a = normalized_changes(spark.createDataFrame(base, cols), 2024, 2025)
    b = normalized_changes(spark.createDataFrame(cosmetic, cols), 2024, 2025)
    assert bag(a.collect()) == bag(b.collect())
    assert bag(a.select("municipio", "change").collect()) == bag([("0500001 Peñalba", "changed"), ("4200003 Nueva", "added")])
    assert a.filter(F.col("municipio") == "4200003 Nueva").first().total_y2 is None
