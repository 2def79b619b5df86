"""A hot key holding a third of the rows: results stay whole and adaptive execution splits it."""

import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerflow.operators.joins import full_outer_join, merge_by_key
from ledgerflow.operators.keys import dedup_by_key
from ledgerflow.operators.ranking import _band, rank_desc

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def _session(spark):
    s = spark.newSession()
    for k, v in SETTINGS.items():
        s.conf.set(k, v)
    return s


def _final_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_merge_with_hot_target_key(spark):
    s = _session(spark)
    n = 6000
    # Made-up rows: key 0 takes a third of the target as repeated copies.
    target = s.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).cast("int").alias("k"),
        F.lit("old").alias("v"),
    )
    source = s.range(0, n, 7).select(F.col("id").cast("int").alias("k"), F.lit("new").alias("v"))
    merged = merge_by_key(target, dedup_by_key(source, ["k"]), ["k"])
    counts = {r.v: r.c for r in merged.groupBy("v").agg(F.count(F.lit(1)).alias("c")).collect()}
    hot = n // 3
    updated_cold = len([i for i in range(n) if i % 3 != 0 and i % 7 == 0])
    inserted = len([i for i in range(0, n, 7) if i != 0 and i % 3 == 0])
    assert counts["new"] == hot + updated_cold + inserted
    assert counts["old"] == n - hot - updated_cold


def test_merge_with_staged_source_splits_hot_target_key(spark, tmp):
    # As the upserts do: the deduplicated source is written out and read back, so both
    # join inputs are plain shuffles and adaptive execution can split the hot key.
    s = _session(spark)
    n = 60000
    target = s.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).cast("int").alias("k"),
        F.concat(F.lit("old"), F.col("id").cast("string")).alias("v"),
    )
    dedup_by_key(s.range(0, n, 7).select(F.col("id").cast("int").alias("k"), F.lit("new").alias("v")), ["k"]) \
        .write.parquet(f"{tmp}/src")
    merged = merge_by_key(target, s.read.parquet(f"{tmp}/src"), ["k"])
    rows = merged.collect()
    assert len(rows) == n + len([i for i in range(0, n, 7) if i != 0 and i % 3 == 0])
    plan = _final_plan(merged)
    assert "isFinalPlan=true" in plan and "SortMergeJoin(skew=true)" in plan


def test_merge_with_a_source_deduplicated_for_it_splits_hot_target_key(spark):
    s = _session(spark)
    n = 60000
    target = s.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).cast("int").alias("k"),
        F.concat(F.lit("old"), F.col("id").cast("string")).alias("v"),
    )
    source = s.range(0, n, 7).select(F.col("id").cast("int").alias("k"), F.lit("new").alias("v"))
    merged = merge_by_key(target, dedup_by_key(source.union(source), ["k"], before_join=True), ["k"])
    rows = merged.collect()
    assert len(rows) == n + len([i for i in range(0, n, 7) if i != 0 and i % 3 == 0])
    assert "SortMergeJoin(skew=true)" in _final_plan(merged)


def test_full_outer_join_with_hot_key_on_both_sides(spark):
    s = _session(spark)
    left = s.range(30000).select((F.col("id") % 2 * F.col("id")).cast("int").alias("k"), F.col("id").alias("lv"))
    right = s.range(60).select(
        F.when(F.col("id") < 30, F.lit(0)).otherwise(-F.col("id")).cast("int").alias("k"), F.col("id").alias("rv")
    )
    joined = full_outer_join(left, right, ["k"])
    rows = joined.collect()
    # 15000 left rows with key 0, each paired with all 30 right rows; the other 15000 are alone.
    # Negative right keys never match: 30 more lone right rows.
    assert len(rows) == 15000 * 30 + 15000 + 30
    assert sum(r.rv is None for r in rows) == 15000
    plan = _final_plan(joined)
    assert "isFinalPlan=true" in plan and "SortMergeJoin(skew=true)" in plan
    assert re.search(r"SortMergeJoin\(skew=true\).*LeftAnti", plan), "the unmatched side must be splittable too"


def test_joins_read_each_input_few_times(spark):
    left = spark.range(10).select(F.col("id").alias("k"), F.lit(1).alias("lv"))
    right = spark.range(5, 15).select(F.col("id").alias("k"), F.lit(2).alias("rv"))
    assert _final_plan(full_outer_join(left, right, ["k"])).count("Range (") <= 6
    assert _final_plan(merge_by_key(left, right.withColumnRenamed("rv", "lv"), ["k"])).count("Range (") <= 4


def test_a_large_partition_is_ranked_in_many_bands(spark):
    # One province with 20,000 different counts: no task may have to order more than a few percent of them.
    df = spark.range(20000).select(F.lit("p").alias("p"), F.pow("id", F.lit(1.5)).cast("long").alias("v"))
    sizes = [r["count"] for r in df.groupBy(_band("v")).count().collect()]
    assert max(sizes) < 0.05 * 20000
    ranked = rank_desc(df, ["p"], "v", "r")
    by_window = df.select("p", "v", F.rank().over(Window.partitionBy("p").orderBy(F.desc("v"))).alias("r"))
    assert ranked.exceptAll(by_window).isEmpty() and ranked.count() == 20000
