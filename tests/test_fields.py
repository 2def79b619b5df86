import pytest

from helpers import assert_same_rows
from ledgerflow.operators.fields import add_fields, filter_rows, rename_column
from ledgerflow.operators.ranking import rank_desc


def test_fields_apply_in_order(spark):
    df = spark.createDataFrame([(1,)], "a int")
    out = add_fields(df, [("a", "a + 1"), ("b", "a * 10")])
    assert out.columns == ["a", "b"]
    assert tuple(out.first()) == (2, 20)


def test_no_fields_is_identity(spark):
    df = spark.createDataFrame([(1, "x")], "a int, b string")
    assert add_fields(df, []) is df
    assert add_fields(df, None) is df


def test_filter_keeps_true_only(spark):
    df = spark.createDataFrame([(30,), (20,), (None,)], "edad int")
    assert [r.edad for r in filter_rows(df, "edad > 25").collect()] == [30]
    assert filter_rows(df, None).count() == 3


def test_transformer_sample(spark):
    # Ages kept above 25, tagged with a country literal holding a non-ASCII letter.
    df = spark.createDataFrame([(30,), (20,)], "edad int")
    out = add_fields(filter_rows(df, "edad > 25"), [("pais", "'España'")])
    assert [tuple(r) for r in out.collect()] == [(30, "España")]


def test_rename_ignores_case_and_missing(spark):
    df = spark.createDataFrame([("a", "1")], "provincia string, total string")
    out = rename_column(rename_column(df, "TOTAL", "total_2024"), "absent", "x")
    assert out.columns == ["provincia", "total_2024"]


def test_window_expression_in_fields_equals_distributed_rank(spark):
    rows = [("p", "a", 5), ("p", "b", 5), ("p", "c", 9), ("p", "d", None), ("q", "e", 1), (None, "f", 3), (None, "g", None)]
    df = spark.createDataFrame(rows, "provincia string, municipio string, v int")
    by_sql = add_fields(df, [("r", "CAST(rank() OVER (PARTITION BY provincia ORDER BY v DESC NULLS LAST) AS INT)")])
    by_counts = rank_desc(df, ["provincia"], "v", "r")
    assert_same_rows(by_counts, by_sql.collect())


def test_generator_in_fields(spark):
    df = spark.createDataFrame([(1, [1, 2, 2]), (2, []), (3, None)], "id int, xs array<int>")
    out = add_fields(df, [("x", "explode(xs)")]).select("id", "x")
    assert sorted(tuple(r) for r in out.collect()) == [(1, 1), (1, 2), (1, 2)]


def test_bad_expression_fails_when_added(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(Exception):
        add_fields(df, [("b", "no_such_column + 1")])
