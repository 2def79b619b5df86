"""Every report job against its SQL statement, on the smallest tables and on the odd copy."""

import pytest

from helpers import assert_matches_sql, duck
from ledgerflow.plans import jobs, reports_sql

CASES = {
    "add_fields_job": "ADD_FIELDS_SQL",
    "filter_rows_job": "FILTER_ROWS_SQL",
    "rename_column_job": "RENAME_COLUMN_SQL",
    "cast_lenient_job": "CAST_LENIENT_SQL",
    "expr_literal_job": "EXPR_LITERAL_SQL",
    "expr_load_date_job": "EXPR_LOAD_DATE_SQL",
    "expr_compare_job": "EXPR_COMPARE_SQL",
    "expr_null_logic_job": "EXPR_NULL_LOGIC_SQL",
    "expr_scalars_job": "EXPR_SCALARS_SQL",
    "expr_window_job": "EXPR_WINDOW_SQL",
    "expr_explode_job": "EXPR_EXPLODE_SQL",
    "expr_subquery_job": "EXPR_SUBQUERY_SQL",
    "expr_add_job": "EXPR_ADD_SQL",
    "pivot_values_job": "PIVOT_VALUES_SQL",
    "dedup_by_key_job": "DEDUP_BY_KEY_SQL",
    "group_first_job": "GROUP_FIRST_SQL",
    "join_full_outer_job": "JOIN_FULL_OUTER_SQL",
    "merge_by_key_job": "MERGE_BY_KEY_SQL",
    "snapshot_diff_job": "SNAPSHOT_DIFF_SQL",
    "check_totals_job": "CHECK_TOTALS_SQL",
    "check_totals_all_years_job": "CHECK_TOTALS_ALL_YEARS_SQL",
    "violation_count_job": "VIOLATION_COUNT_SQL",
    "snapshot_diff_all_years_job": "SNAPSHOT_DIFF_ALL_YEARS_SQL",
    "diff_change_counts_job": "DIFF_CHANGE_COUNTS_SQL",
    "findings_sample_job": "FINDINGS_SAMPLE_SQL",
    "province_totals_job": "PROVINCE_TOTALS_SQL",
    "region_totals_job": "REGION_TOTALS_SQL",
    "top_municipios_job": "TOP_MUNICIPIOS_SQL",
    "rank_changes_job": "RANK_CHANGES_SQL",
    "population_change_job": "POPULATION_CHANGE_SQL",
    "yoy_outliers_job": "YOY_OUTLIERS_SQL",
    "latest_revision_per_key_job": "LATEST_REVISION_PER_KEY_SQL",
    "value_as_of_job": "VALUE_AS_OF_SQL",
    "key_history_intervals_job": "KEY_HISTORY_INTERVALS_SQL",
    "missing_categories_job": "MISSING_CATEGORIES_SQL",
    "quality_summary_by_year_job": "QUALITY_SUMMARY_BY_YEAR_SQL",
    "duplicate_keys_report_job": "DUPLICATE_KEYS_REPORT_SQL",
    "unparsable_totals_quarantine_job": "UNPARSABLE_TOTALS_QUARANTINE_SQL",
    "normalized_snapshot_diff_job": "NORMALIZED_SNAPSHOT_DIFF_SQL",
    "series_flatten_job": "SERIES_FLATTEN_SQL",
    "series_reconcile_job": "SERIES_RECONCILE_SQL",
    "flow_chain_job": "FLOW_CHAIN_SQL",
    "revision_impact_job": "REVISION_IMPACT_SQL",
    "provisional_changes_job": "PROVISIONAL_CHANGES_SQL",
    "population_panel_job": "POPULATION_PANEL_SQL",
    "row_origins_job": "ROW_ORIGINS_SQL",
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, duck(folder)


@pytest.mark.parametrize("job", sorted(CASES))
def test_job_matches_sql(spark, tables, job):
    folder, con = tables
    assert_matches_sql(getattr(jobs, job)(spark, folder), con, getattr(reports_sql, CASES[job]))


def test_revised_violations_match_sql(spark, tables):
    from ledgerflow.plans.reports import revised_violations

    folder, con = tables
    assert_matches_sql(revised_violations(spark.read.parquet(f"{folder}/padron.parquet")), con, reports_sql.REVISED_VIOLATIONS_SQL)


def test_revision_impact_small(spark):
    from helpers import assert_same_rows
    from ledgerflow.plans.reports import revision_impact

    cols = "yr int, provincia string, municipio string, sexo string, total string, fichero string"
    rows = [
        (2024, "P", "A", "Hombres", "10", "poblacion2024.csv"),
        (2024, None, "B", "Hombres", "5", "poblacion2024.csv"),
        (2024, "P", "A", "Hombres", "12", "poblacion2024_r1.csv"),
        (2024, None, "B", "Hombres", "5", "poblacion2024_r1.csv"),
        (2024, "P", "C", "Mujeres", "..", "poblacion2024_r1.csv"),
        (2024, "P", "A", "Hombres", "..", "poblacion2024_r2.csv"),
    ]
    out = revision_impact(spark.createDataFrame(rows, cols))
    assert_same_rows(out, [("poblacion2024_r1.csv", 2024, 3, 2, 1, 2), ("poblacion2024_r2.csv", 2024, 1, 1, 1, None)])
