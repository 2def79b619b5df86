"""Clustered file writes: a filter reads few rows, and a value that many rows share is spread."""

import pytest
from pyspark.sql import functions as F

from ledgerflow.sinks.files import write_file


def _rows_scanned(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().apply(0).metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("year", ["int", "string"])
def test_a_filter_skips_row_groups_of_clustered_files(spark, tmp, year):
    # Made-up lines: 2 years, 500 municipalities in no order.
    lines = spark.range(0, 60000, 1, 4).select(
        (2020 + F.col("id") % 2).cast(year).alias("yr"),
        F.concat(F.lit("M"), F.pmod(F.xxhash64("id"), F.lit(500))).alias("municipio"),
        F.sha1(F.col("id").cast("string")).alias("total"),
    )
    small_groups = {"parquet.block.size": "65536", "parquet.page.size": "8192"}
    scanned = {}
    for name, cluster in (("plain", []), ("clustered", ["municipio"])):
        write_file(lines, f"{tmp}/{name}", "parquet", partition="yr", options=small_groups, cluster=cluster)
        found = spark.read.parquet(f"{tmp}/{name}")
        assert found.count() == 60000 and found.select("yr", *lines.columns[1:]).exceptAll(lines.withColumn("yr", F.col("yr").cast("int"))).isEmpty()
        scanned[name] = _rows_scanned(found.where("municipio = 'M77'"))
    assert scanned["clustered"] < scanned["plain"] / 10


def test_a_common_value_is_written_by_several_tasks(spark, tmp):
    lines = spark.range(0, 30000, 1, 4).select(F.lit("M1").alias("municipio"), F.sha1(F.col("id").cast("string")).alias("total"))
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines.write.parquet(f"{tmp}/in")
    write_file(session.read.parquet(f"{tmp}/in"), f"{tmp}/out", "parquet", cluster=["municipio"])
    per_file = [r["count"] for r in spark.read.parquet(f"{tmp}/out").groupBy(F.input_file_name()).count().collect()]
    assert len(per_file) > 4 and max(per_file) < 15000
    with pytest.raises(ValueError, match="cluster columns"):
        write_file(lines, f"{tmp}/none", "parquet", cluster=["provincia"])
