"""Approximate counts and quantiles hold their stated error bounds against exact answers."""

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.parsing import lenient_int
from ledgerflow.plans import jobs
from ledgerflow.plans.reports import approx_distinct_municipios, approx_total_quantiles
from ledgerflow.plans import reports
from ledgerflow.sources.tables import read_table, yearly_files


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates(spark, data_root, folder):
    yearly = yearly_files(read_table(spark, f"{data_root}/{folder}", "padron"))
    exact = yearly.groupBy("yr", "provincia").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("municipio").alias("exact")
    )
    est = approx_distinct_municipios(yearly)
    rows = est.join(exact, est.yr.eqNullSafe(exact.yr) & est.provincia.eqNullSafe(exact.provincia)).collect()
    assert len(rows) == est.count() == exact.count()
    for r in rows:
        assert r.lines == r.n
        if r.exact <= 100:
            assert r.municipios_est == r.exact
        else:
            assert abs(r.municipios_est - r.exact) <= 0.08 * r.exact


def test_distinct_estimate_of_a_large_made_up_set(spark):
    df = spark.range(0, 200_000).select(F.lit(2024).alias("yr"), F.lit("P").alias("provincia"),
                                        F.concat(F.lit("m"), F.col("id").cast("string")).alias("municipio"))
    (r,) = approx_distinct_municipios(df).collect()
    assert abs(r.municipios_est - 200_000) <= 0.04 * 200_000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_bracket_targets(spark, data_root, folder):
    yearly = yearly_files(read_table(spark, f"{data_root}/{folder}", "padron"))
    values = (yearly.filter(F.col("sexo").isin("Ambos sexos", "Hombres", "Mujeres"))
              .select("yr", "sexo", lenient_int("total").alias("v")).filter(F.col("v").isNotNull()))
    groups = {}
    for r in values.collect():
        groups.setdefault((r.yr, r.sexo), []).append(r.v)
    out = approx_total_quantiles(yearly).collect()
    assert len(out) == len(groups)
    for r in out:
        vs = groups[(r.yr, r.sexo)]
        assert r.n == len(vs)
        for q, got in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            assert got in vs
            below = sum(v < got for v in vs) / len(vs)
            not_above = sum(v <= got for v in vs) / len(vs)
            assert below - 0.01 <= q <= not_above + 0.01


def test_jobs_registered_columns(spark, data_root):
    df = jobs.approx_total_quantiles_job(spark, f"{data_root}/sf0.001")
    assert df.schema.simpleString() == "struct<yr:int,sexo:string,n:bigint,q50:int,q90:int,q99:int>"


def test_empty_names_are_counted(spark):
    rows = spark.createDataFrame([(2024, "P", ""), (2024, "P", "a"), (2024, "P", None)], "yr int, provincia string, municipio string")
    assert reports.approx_distinct_municipios(rows).first().municipios_est == 2
