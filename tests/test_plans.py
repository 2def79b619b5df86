"""The physical plans the jobs are meant to have: pushdown, pruning, shuffles, no Python."""

import pytest

from ledgerflow.operators.keys import dedup_by_key
from ledgerflow.plans import jobs, reports
from ledgerflow.streaming.jobs import latest_lines

LINES = "yr int, provincia string, municipio string, sexo string, total string, fichero string, recibido timestamp_ntz"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_yearly_filter_reaches_the_scan(spark, small):
    plan = _plan(jobs.pivot_values_job(spark, small))
    assert "PushedFilters: [IsNotNull(fichero), EqualTo(fichero,poblacion2024.csv)]" in plan
    assert "ReadSchema: struct<provincia:string,municipio:string,sexo:string,total:string,fichero:string>" in plan


def test_check_is_one_shuffle(spark, small):
    plan = _plan(jobs.pivot_values_job(spark, small))
    assert plan.count("Exchange hashpartitioning") == 1


def test_no_python_in_report_plans(spark, small):
    for job in ("province_totals_job", "snapshot_diff_all_years_job", "quality_summary_by_year_job",
                "normalized_snapshot_diff_job", "key_history_intervals_job", "series_reconcile_job"):
        plan = _plan(getattr(jobs, job)(spark, small))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job


def test_full_outer_join_is_decomposed(spark, small):
    plan = _plan(jobs.join_full_outer_job(spark, small))
    assert "FullOuter" not in plan
    assert "Inner" in plan and "LeftAnti" in plan


def test_picks_do_not_use_windows(spark, small):
    plan = _plan(jobs.latest_revision_per_key_job(spark, small))
    assert "Window" not in plan
    assert "partial_max" in plan


def test_top_k_limits_before_the_shuffle(spark, small):
    plan = _plan(jobs.top_municipios_job(spark, small))
    assert "WindowGroupLimit" in plan


def test_pruned_columns(spark, small):
    plan = _plan(jobs.province_totals_job(spark, small))
    assert "recibido" not in plan.split("ReadSchema:")[1].split("\n")[0]


def _shuffles(df) -> int:
    return _plan(df).count("Exchange hashpartitioning")


def _before_shuffle(df) -> str:
    return _plan(df).rpartition("Exchange hashpartitioning")[2]


def test_picks_gather_rows_before_they_sort_them(spark):
    # Sorted where they are read, rows fill the memory of a few large tasks.
    picked = dedup_by_key(spark.createDataFrame([], LINES), ["yr", "provincia", "municipio", "sexo"], order=["recibido"])
    assert _shuffles(picked) == 1
    assert "Sort" not in _before_shuffle(picked) and "Aggregate" not in _before_shuffle(picked)


def test_latest_revisions_gather_rows_before_they_sort_them(spark):
    latest = reports.latest_per_key(spark.createDataFrame([], LINES))
    assert _shuffles(latest) == 1
    assert "Sort" not in _before_shuffle(latest) and "Aggregate" not in _before_shuffle(latest)


def test_latest_lines_of_files_are_shuffled_once(spark):
    # One shuffle for lines with a whole key and one for the others.
    assert _shuffles(latest_lines(spark.createDataFrame([], LINES), ["yr", "provincia", "municipio", "sexo"])) == 2


def test_duplicate_keys_are_found_in_one_shuffle(spark):
    assert _shuffles(reports.duplicate_keys_report(spark.createDataFrame([], LINES))) == 1


def test_revisions_meet_their_yearly_file_in_one_shuffle(spark):
    # The second one takes a row per task and revision file.
    assert _shuffles(reports.revision_impact(spark.createDataFrame([], LINES))) == 2


def test_row_origins_read_the_lines_once(spark):
    lines = spark.range(3).selectExpr(
        "2020 + CAST(id AS INT) AS yr", "'P' AS provincia", "'M' AS municipio", "'Hombres' AS sexo", "CAST(id AS STRING) AS total",
        "'f' AS fichero", "TIMESTAMP_NTZ '2025-01-01 00:00:00' AS recibido",
    )
    table = spark.createDataFrame([("P", "M", "Hombres", "1")] * 2, "provincia string, municipio string, sexo string, total string")
    found = reports.row_origins(table.selectExpr("*", "DATE '2025-02-01' AS load_date"), lines)
    assert [(r.origin_yr, r.newest_yr, r.status) for r in found.collect()] == [(2021, 2022, "superseded")] * 2
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1
