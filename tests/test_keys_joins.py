import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, bag
from ledgerflow.operators.joins import full_outer_join, merge_by_key, merge_in_one_pass
from ledgerflow.operators.keys import dedup_by_key, duplicate_keys, group_first

TARGET = [(1, "a", 0), (2, "b", 0), (2, "c", 0), (4, "d", 0), (None, "n", 0)]
SOURCE = [(2, "x", 1), (2, "y", 2), (3, "z", 1), (4, None, 1), (None, "p", 1), (None, "q", 2)]
SCHEMA = "k int, v string, seq int"


def test_dedup_latest_by_order(spark):
    src = spark.createDataFrame(SOURCE, SCHEMA)
    out = dedup_by_key(src, ["k"], order=["seq"])
    assert_same_rows(out, [(2, "y", 2), (3, "z", 1), (4, None, 1), (None, "q", 2)])


def test_merge_keeps_copies_nulls_and_null_keys(spark):
    target = spark.createDataFrame(TARGET, SCHEMA)
    source = dedup_by_key(spark.createDataFrame(SOURCE, SCHEMA), ["k"], order=["seq"])
    merged = merge_by_key(target, source, ["k"])
    assert_same_rows(merged, [(1, "a", 0), (2, "y", 2), (2, "y", 2), (3, "z", 1), (4, None, 1), (None, "n", 0), (None, "q", 2)])


def test_merge_is_idempotent_for_non_null_keys(spark):
    target = spark.createDataFrame(TARGET, SCHEMA)
    source = dedup_by_key(spark.createDataFrame(SOURCE, SCHEMA), ["k"], order=["seq"])
    once = merge_by_key(target, source, ["k"])
    twice = merge_by_key(once, source, ["k"])
    keyed = lambda df: bag(df.filter(F.col("k").isNotNull()).collect())
    assert keyed(once) == keyed(twice)


def test_merge_newer_only(spark):
    target = spark.createDataFrame([(1, "new", 5), (2, "old", 1)], SCHEMA)
    source = spark.createDataFrame([(1, "stale", 3), (2, "fresh", 2)], SCHEMA)
    assert_same_rows(merge_by_key(target, source, ["k"], newer="seq"), [(1, "new", 5), (2, "fresh", 2)])


def test_full_outer_join_matches_brute_force(spark):
    left = [("a", 1, "l1"), ("a", 1, "l2"), ("b", 2, "l3"), (None, 1, "l4"), ("c", None, "l5")]
    right = [("a", 1, "r1"), ("a", 1, "r2"), ("d", 4, "r3"), (None, 1, "r4"), ("c", None, "r5")]
    l = spark.createDataFrame(left, "k1 string, k2 int, lv string")
    r = spark.createDataFrame(right, "k1 string, k2 int, rv string")
    expected = []
    matched_l, matched_r = set(), set()
    for i, (a1, a2, lv) in enumerate(left):
        for j, (b1, b2, rv) in enumerate(right):
            if None not in (a1, a2, b1, b2) and (a1, a2) == (b1, b2):
                expected.append((a1, a2, lv, rv))
                matched_l.add(i)
                matched_r.add(j)
    expected += [(a1, a2, lv, None) for i, (a1, a2, lv) in enumerate(left) if i not in matched_l]
    expected += [(b1, b2, None, rv) for j, (b1, b2, rv) in enumerate(right) if j not in matched_r]
    assert_same_rows(full_outer_join(l, r, ["k1", "k2"]), expected, ["k1", "k2", "lv", "rv"])


def test_group_first_keeps_null_pick(spark):
    df = spark.createDataFrame([("k", None, 2), ("k", "5", 1), ("j", "1", 1)], "g string, total string, ts int")
    out = group_first(df, ["g"], "total", ["ts"], count_as="n")
    assert_same_rows(out, [("k", None, 2), ("j", "1", 1)])


def test_duplicate_keys_counts_null_as_value(spark):
    df = spark.createDataFrame([("k", None), ("k", None), ("k", "1"), ("j", "1")], "g string, total string")
    assert_same_rows(duplicate_keys(df, ["g"], "total"), [("k", 3, 2)])


@pytest.mark.parametrize("newer", [None, "at"])
def test_merge_in_one_pass_gives_the_rows_of_a_merge(spark, newer):
    schema = "a string, b int, v string, at int"
    target = spark.createDataFrame(
        [("x", 1, "old", 5), ("x", 1, "copy", 1), ("y", 1, "old", 2), (None, 1, "old", 1), ("z", None, None, None), ("w", 2, "old", None)], schema
    )
    source = spark.createDataFrame([("x", 1, None, 3), ("n", 1, "new", 1), (None, 1, "new", 9), ("w", 2, "new", 3), ("z", None, "new", 1)], schema)
    keys = ["a", "b"]
    expected = merge_by_key(target, source, keys, newer).collect()
    assert_same_rows(merge_in_one_pass(target, source, keys, newer), [tuple(r) for r in expected])
