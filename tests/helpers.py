"""Comparison helpers for tests: Spark results against DuckDB statements or brute force."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("padron", "padron_tabla", "provincias", "series", "series_envios")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def assert_same_rows(df, expected_rows, columns=None):
    if columns is not None:
        assert df.columns == list(columns)
    got, want = bag(df.collect()), bag(expected_rows)
    assert got == want, f"spark-only {list((got - want).items())[:5]}; expected-only {list((want - got).items())[:5]}"


def assert_matches_sql(df, con, sql):
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert_same_rows(df, rel.fetchall())


def forget(spark, *names):
    """Drop the names of tables or views; their rows stay stored."""
    for name in names:
        is_view = spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "VIEW"
        spark.sql(f"DROP {'VIEW' if is_view else 'TABLE'} IF EXISTS {name}")
