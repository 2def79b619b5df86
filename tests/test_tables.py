import threading

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, forget
from ledgerflow.operators.joins import merge_by_key
from ledgerflow.sinks import tables
from ledgerflow.sinks.files import parse_save_mode, write_file
from ledgerflow.sinks.tables import (
    append_table,
    inspect_table,
    overwrite_table,
    read_keyed_table,
    register_table,
    restore_table,
    upsert_table,
)

SCHEMA = "k int, v string, seq int"


def test_upsert_versions_and_restart(spark, tmp):
    forget(spark, "kv_table")
    path = f"{tmp}/kv"
    first = spark.createDataFrame([(1, "a", 0), (2, "b", 0), (None, "n", 0)], SCHEMA)
    upsert_table(spark, first, "kv_table", path, ["k"])
    assert_same_rows(spark.table("kv_table"), [(1, "a", 0), (2, "b", 0), (None, "n", 0)])

    # Leftover of a write stopped before its commit: files, no _SUCCESS marker.
    first.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/_v00000002")
    assert [v.number for v in inspect_table(spark, path).interrupted] == [2]

    second = spark.createDataFrame([(2, None, 1), (3, "c", 1), (None, "m", 1)], SCHEMA)
    out = upsert_table(spark, second, "kv_table", path, ["k"], run_id="run-7")
    expected = [(1, "a", 0), (2, None, 1), (3, "c", 1), (None, "n", 0), (None, "m", 1)]
    assert_same_rows(out, expected)
    assert_same_rows(spark.table("kv_table"), expected)
    again = upsert_table(spark, second, "kv_table", path, ["k"], run_id="run-7")
    assert_same_rows(again, expected)
    assert_same_rows(read_keyed_table(spark, path), expected)


def test_upsert_rejects_bad_requests(spark, tmp):
    df = spark.createDataFrame([(1, "a", 0)], SCHEMA)
    for kwargs in ({"keys": []}, {"keys": ["missing"]}, {"keys": "k"}):
        with pytest.raises(ValueError):
            upsert_table(spark, df, "t_bad", f"{tmp}/bad", **kwargs)
    with pytest.raises(ValueError):
        upsert_table(spark, df, "", f"{tmp}/bad", ["k"])
    upsert_table(spark, df, "t_bad2", f"{tmp}/bad2", ["k"])
    with pytest.raises(ValueError):
        upsert_table(spark, df.drop("seq"), "t_bad2", f"{tmp}/bad2", ["k"])


def test_upsert_casts_to_table_types(spark, tmp):
    forget(spark, "t_cast")
    upsert_table(spark, spark.createDataFrame([(1, "a", 0)], SCHEMA), "t_cast", f"{tmp}/c", ["k"])
    src = spark.createDataFrame([(1, "b", "5", "extra")], "k long, v string, seq string, other string")
    out = upsert_table(spark, src, "t_cast", f"{tmp}/c", ["k"])
    assert out.schema.simpleString() == "struct<k:int,v:string,seq:int>"
    assert_same_rows(out, [(1, "b", 5)])


def test_append_checks_schema(spark, tmp):
    forget(spark, "t_append")
    path = f"{tmp}/app"
    df = spark.createDataFrame([(1, "a", 0)], SCHEMA)
    append_table(spark, df, "t_append", path)
    append_table(spark, df.drop("seq"), "t_append", path)
    assert_same_rows(spark.table("t_append"), [(1, "a", 0), (1, "a", None)])
    with pytest.raises(ValueError):
        append_table(spark, df.withColumn("extra", F.lit(1)), "t_append", path)
    with pytest.raises(ValueError):
        append_table(spark, df.withColumn("seq", F.col("seq").cast("string")), "t_append", path)
    assert spark.table("t_append").count() == 2


def test_register_keeps_existing_name_and_reads_partitions(spark, tmp):
    forget(spark, "t_reg")
    df = spark.createDataFrame([(1, "a", 0), (2, "b", 1)], SCHEMA)
    df.write.partitionBy("seq").parquet(f"{tmp}/a")
    df.limit(1).write.parquet(f"{tmp}/b")
    assert register_table(spark, "t_reg", f"{tmp}/a")
    assert not register_table(spark, "t_reg", f"{tmp}/b")
    assert spark.table("t_reg").count() == 2


def test_overwrite_table_refreshes_name(spark, tmp):
    forget(spark, "t_over")
    overwrite_table(spark, spark.createDataFrame([(1, "a", 0)], SCHEMA), f"{tmp}/o", "t_over")
    assert spark.table("t_over").count() == 1
    overwrite_table(spark, spark.createDataFrame([(2, "b", 0), (3, "c", 0)], SCHEMA), f"{tmp}/o", "t_over")
    assert_same_rows(spark.table("t_over"), [(2, "b", 0), (3, "c", 0)])


def test_save_modes(spark, tmp):
    a = spark.createDataFrame([(1, "a", 0)], SCHEMA)
    b = spark.createDataFrame([(2, "b", 0)], SCHEMA)
    with pytest.raises(ValueError):
        parse_save_mode("merge")
    write_file(a, f"{tmp}/ig", "parquet", "Ignore")
    write_file(b, f"{tmp}/ig", "parquet", "ignore")
    assert_same_rows(spark.read.parquet(f"{tmp}/ig"), [(1, "a", 0)])
    write_file(a, f"{tmp}/e", "parquet", "ERRORIFEXISTS")
    with pytest.raises(Exception):
        write_file(b, f"{tmp}/e", "parquet", "errorifexists")
    write_file(a, f"{tmp}/p", "parquet", "append", partition="seq")
    write_file(b, f"{tmp}/p", "parquet", "overwrite", partition="seq")
    assert_same_rows(spark.read.parquet(f"{tmp}/p").select("k", "v", "seq"), [(2, "b", 0)])


def test_tables_never_nest(spark, tmp):
    forget(spark, "t_outer")
    forget(spark, "t_inner")
    df = spark.createDataFrame([(1, "a", 0)], SCHEMA)
    upsert_table(spark, df, "t_outer", f"{tmp}/outer", ["k"])
    with pytest.raises(ValueError):
        append_table(spark, df, "t_inner", f"{tmp}/outer/inner")
    with pytest.raises(ValueError):
        overwrite_table(spark, df, tmp, "t_inner")
    upsert_table(spark, df, "t_outer", f"{tmp}/outer", ["k"])


def test_read_older_versions(spark, tmp):
    forget(spark, "t_hist")
    path = f"{tmp}/hist"
    spark.createDataFrame([(1, "a", 0)], SCHEMA).write.parquet(path)
    upsert_table(spark, spark.createDataFrame([(1, "b", 1)], SCHEMA), "t_hist", path, ["k"])
    upsert_table(spark, spark.createDataFrame([(2, "c", 1)], SCHEMA), "t_hist", path, ["k"])
    assert_same_rows(read_keyed_table(spark, path, 0), [(1, "a", 0)])
    assert_same_rows(read_keyed_table(spark, path, 1), [(1, "b", 1)])
    assert_same_rows(read_keyed_table(spark, path), [(1, "b", 1), (2, "c", 1)])
    with pytest.raises(FileNotFoundError):
        read_keyed_table(spark, path, 9)


def test_staged_source_gives_same_result_and_is_removed(spark, tmp):
    import os

    forget(spark, "t_stage")
    path = f"{tmp}/stage"
    first = spark.createDataFrame([(1, "a", 0), (1, "a", 0), (2, "b", 0), (None, "n", 0)], SCHEMA)
    second = spark.createDataFrame([(1, "x", 1), (3, "c", 1), (None, "m", 1)], SCHEMA)
    upsert_table(spark, first, "t_stage", path, ["k"])
    out = upsert_table(spark, second, "t_stage", path, ["k"])
    assert_same_rows(out, [(1, "x", 1), (2, "b", 0), (3, "c", 1), (None, "n", 0), (None, "m", 1)])
    assert not [d for d in os.listdir(path) if d.startswith("_source_")]


def test_table_versions_listing(spark, tmp):
    from ledgerflow.sinks.tables import table_versions

    forget(spark, "t_list")
    path = f"{tmp}/list"
    spark.createDataFrame([(1, "a", 0)], SCHEMA).write.parquet(path)
    upsert_table(spark, spark.createDataFrame([(1, "b", 1)], SCHEMA), "t_list", path, ["k"], run_id="one")
    spark.createDataFrame([(9, "z", 9)], SCHEMA).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/_v00000002")
    assert_same_rows(table_versions(spark, path), [(0, None, True, 1), (1, "one", True, 1), (2, None, False, None)])


def test_a_write_that_is_not_committed_is_an_error_and_keeps_the_old_rows(spark, tmp):
    path, key = f"{tmp}/uncommitted", "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    forget(spark, "t_uncommitted")
    upsert_table(spark, spark.createDataFrame([(1, "a", 0)], SCHEMA), "t_uncommitted", path, ["k"])
    newer = spark.createDataFrame([(1, "b", 1)], SCHEMA)
    spark.conf.set(key, "false")
    try:
        with pytest.raises(RuntimeError, match="_SUCCESS"):
            upsert_table(spark, newer, "t_uncommitted", path, ["k"], run_id="again")
    finally:
        spark.conf.unset(key)
    assert_same_rows(spark.table("t_uncommitted"), [(1, "a", 0)])
    upsert_table(spark, newer, "t_uncommitted", path, ["k"], run_id="again")
    assert_same_rows(spark.table("t_uncommitted"), [(1, "b", 1)])


def test_a_managed_table_is_never_replaced(spark, tmp):
    forget(spark, "t_managed")
    spark.range(3).write.saveAsTable("t_managed")
    with pytest.raises(ValueError):
        overwrite_table(spark, spark.range(1), f"{tmp}/m", "t_managed")
    assert spark.table("t_managed").count() == 3
    spark.sql("DROP TABLE t_managed")


def test_an_append_that_is_repeated_replaces_its_own_rows(spark, tmp):
    forget(spark, "t_runs")
    path = f"{tmp}/runs"

    def rows(*keys):
        return spark.createDataFrame([(k, "a", 0) for k in keys], SCHEMA)

    append_table(spark, rows(1), "t_runs", path)
    for run, keys in (("007", (2, 2)), ("8", (3,)), ("007", (2, 2)), ("8", (4,))):
        append_table(spark, rows(*keys), "t_runs", path, run_id=run)
    expected = [(k, "a", 0) for k in (1, 2, 2, 4)]
    assert_same_rows(spark.table("t_runs"), expected, ["k", "v", "seq"])
    append_table(spark, rows(5), "t_runs", path)
    upsert_table(spark, spark.createDataFrame([(2, "z", 1)], SCHEMA), "t_runs", path, ["k"])
    expected = [(1, "a", 0), (2, "z", 1), (2, "z", 1), (4, "a", 0), (5, "a", 0)]
    assert_same_rows(spark.table("t_runs"), expected, ["k", "v", "seq"])
    assert_same_rows(read_keyed_table(spark, path), expected)


def test_a_merge_shuffles_only_the_source_of_a_bucketed_table(spark, tmp):
    forget(spark, "t_buckets")
    path = f"{tmp}/buckets"
    source = [spark.range(500).select(F.col("id").alias("k"), F.lit(i).alias("v")) for i in range(3)]
    for i, rows in enumerate(source):
        upsert_table(spark, rows.where(F.col("k") % (i + 1) == 0), "t_buckets", path, ["k"], buckets=8)
    assert_same_rows(spark.table("t_buckets"), [(k, 2 if k % 3 == 0 else 1 if k % 2 == 0 else 0) for k in range(500)])

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stored = tables._bucketed_rows(spark, "t_buckets", inspect_table(spark, path))
        merged = merge_by_key(stored, spark.read.parquet(inspect_table(spark, path).versions[0].path), ["k"])
        plan = merged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Bucketed: true") == 2 and plan.count("Exchange hashpartitioning") == 2
    assert len([t for t in spark.catalog.listTables() if t.name.startswith("t_buckets__")]) == 1


def test_upserts_by_bucket_shuffle_their_source_once(spark, tmp, monkeypatch):
    forget(spark, "t_one_pass")
    plans = []
    write = tables._write_buckets

    def kept(spark, rows, *args):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write(spark, rows, *args)

    monkeypatch.setattr(tables, "_write_buckets", kept)
    for i in range(3):
        if i == 2:  # an upsert that stops before it commits
            spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
            with pytest.raises(RuntimeError, match="_SUCCESS"):
                upsert_table(spark, rows, "t_one_pass", f"{tmp}/t", ["a", "b"], buckets=8, bucket_by=["a"])
            spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
        rows = spark.range(0, 300, i + 1).selectExpr("cast(id div 3 as string) AS a", "cast(id % 3 as string) AS b", f"{i} AS v")
        upsert_table(spark, rows.union(rows), "t_one_pass", f"{tmp}/t", ["a", "b"], buckets=8, bucket_by=["a"])
    expected = [(str(k // 3), str(k % 3), 2 if k % 3 == 0 else 1 if k % 2 == 0 else 0) for k in range(300)]
    assert_same_rows(spark.table("t_one_pass"), expected)
    assert [p.count("Exchange") for p in plans] == [1, 1, 1, 1]
    assert len([t for t in spark.catalog.listTables() if t.name.startswith("t_one_pass__")]) == 1
    with pytest.raises(ValueError, match="buckets of t_one_pass"):
        upsert_table(spark, rows, "t_one_pass", f"{tmp}/t", ["a"], buckets=8, bucket_by=["b"])


def test_restore_after_a_wrong_load(spark, tmp):
    forget(spark, "t_undo")
    path = f"{tmp}/undo"
    first = spark.createDataFrame([(1, "a", 0), (1, "a", 0), (2, "b", 0)], SCHEMA)
    overwrite_table(spark, first, path, "t_undo")
    upsert_table(spark, spark.createDataFrame([(1, "wrong", 9), (3, "wrong", 9)], SCHEMA), "t_undo", path, ["k"])
    with pytest.raises(FileNotFoundError):
        restore_table(spark, path, 7, "t_undo")
    restore_table(spark, path, 1, "t_undo")
    for found in (spark.table("t_undo"), read_keyed_table(spark, path)):
        assert_same_rows(found, first.collect())


def test_partitioned_tables_keep_types_and_text(spark, tmp):
    path = f"{tmp}/parts"
    rows = spark.createDataFrame([(1, "007", 0), (2, None, 1), (3, " a/b", 2)], SCHEMA)
    for found in (overwrite_table(spark, rows, path, partition="v"), append_table(spark, rows, None, path, partition="v")):
        assert found.schema == rows.schema
    assert_same_rows(read_keyed_table(spark, path), rows.collect() * 2)
    with pytest.raises(ValueError, match="partitioned by v"):
        append_table(spark, rows, None, path)
    with pytest.raises(ValueError, match="can't be partitioned"):
        overwrite_table(spark, rows, path, "t_parts", partition="v")


def test_a_name_is_replaced_in_one_command(spark, tmp):
    """Reads by name while the table is overwritten with other columns."""
    forget(spark, "t_always")
    overwrite_table(spark, spark.range(5), f"{tmp}/always", "t_always")
    stop, faults = threading.Event(), []

    def read():
        while not stop.is_set():
            try:
                assert spark.catalog.tableExists("t_always")
                spark.table("t_always").schema
            except Exception as err:
                faults.append(err)

    reader = threading.Thread(target=read)
    reader.start()
    for i in range(8):
        overwrite_table(spark, spark.range(5).withColumn(f"c{i}", F.lit(i)), f"{tmp}/always", "t_always")
    stop.set()
    reader.join()
    assert faults == [] and spark.table("t_always").columns == ["id", "c7"]
