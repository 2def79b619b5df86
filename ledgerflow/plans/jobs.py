"""Jobs over a folder of population tables.

Each job takes a session and the folder holding ``padron.parquet``,
``padron_tabla.parquet``, ``provincias.parquet`` and ``series.parquet``, plus
its own parameters with defaults, and returns the job's result as a lazy
DataFrame. Jobs that store results write under the session's shared work folder
(see ``ledgerflow.session``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.parsing import lenient_int
from ledgerflow.operators.fields import add_fields, filter_rows, rename_column
from ledgerflow.operators.joins import full_outer_join, merge_by_key
from ledgerflow.operators.keys import dedup_by_key, group_first
from ledgerflow.operators.pivot import pivot_values
from ledgerflow.plans import audit, reports
from ledgerflow.session import result_path
from ledgerflow.sources.tables import (
    PADRON_KEY,
    padron_years,
    read_table,
    yearly_file,
    yearly_files,
)

FILE_COLUMNS = ("provincia", "municipio", "sexo", "total")
SEXES = {"Ambos sexos": "Ambos_sexos", "Hombres": "Hombres", "Mujeres": "Mujeres"}


def _padron(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "padron")


def _file_lines(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    """A yearly file's lines with the columns a delivered file has."""
    return yearly_file(_padron(spark, data_dir), year).select(*FILE_COLUMNS)


# --- dataflow steps over the yearly file ---------------------------------------------


def add_fields_job(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Trim the total, add the upper-cased label and the trimmed total's length, in order."""
    fields = [("total", "trim(total)"), ("sexo_up", "upper(sexo)"), ("len", "length(total)")]
    return add_fields(_file_lines(spark, data_dir, year), fields)


def filter_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lines except the both-sexes ones (exact label; NULL labels are dropped)."""
    return filter_rows(_padron(spark, data_dir), "sexo != 'Ambos sexos'")


def rename_column_job(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Rename the total after its year (matching the name without case); a missing name changes nothing."""
    df = rename_column(_file_lines(spark, data_dir, year), "TOTAL", f"total_{year}")
    return rename_column(df, "absent", "x")


def cast_lenient_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with ``total_int``, its head count read leniently."""
    return reports.with_total_int(_padron(spark, data_dir))


def expr_literal_job(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Tag a yearly file's lines with constant text columns."""
    return add_fields(_file_lines(spark, data_dir, year), [("domain", "'demography'"), ("pais", "'España'")])


def expr_load_date_job(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Stamp a yearly file's lines with the run date in the session time zone."""
    return add_fields(
        _file_lines(spark, data_dir, year),
        [("load_date", "current_date()"), ("is_today", "load_date = current_date()")],
    )


def expr_compare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-valued comparisons: label not both-sexes, parsed total above 25."""
    lines = reports.with_total_int(_padron(spark, data_dir))
    out = add_fields(lines, [("not_both", "sexo != 'Ambos sexos'"), ("big", "total_int > 25")])
    return out.select("yr", "provincia", "municipio", "sexo", "total", "not_both", "big")


def expr_null_logic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null tests joined by OR: incomplete lines and blank-or-missing totals."""
    out = add_fields(
        _padron(spark, data_dir),
        [
            ("incomplete", "provincia IS NULL OR total IS NULL"),
            ("blank_or_null", "total IS NULL OR trim(total) = ''"),
        ],
    )
    return out.select("yr", "provincia", "municipio", "sexo", "total", "incomplete", "blank_or_null")


def expr_scalars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the municipality code from its name and normalise labels with built-in functions."""
    fields = [
        ("codigo", "substring_index(municipio, ' ', 1)"),
        ("nombre", "CASE WHEN instr(municipio, ' ') > 0 THEN substr(municipio, instr(municipio, ' ') + 1) END"),
        ("prov_code", "CASE WHEN substr(codigo, 1, 2) RLIKE '^[0-9]+$' THEN CAST(substr(codigo, 1, 2) AS INT) END"),
        ("sexo_norm", "lower(trim(sexo))"),
        ("year_start", "make_date(yr, 1, 1)"),
    ]
    out = add_fields(_padron(spark, data_dir), fields)
    return out.select("yr", "municipio", "sexo", "codigo", "nombre", "prov_code", "sexo_norm", "year_start")


def expr_window_job(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Rank each both-sexes line within its province by parsed total (competition rank)."""
    return reports.rank_in_province(yearly_file(_padron(spark, data_dir), year))


def expr_explode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per data point of the nested feed, through a generator in an added field."""
    series = read_table(spark, data_dir, "series")
    points = add_fields(series, [("p", "explode(datos)")])
    return points.select("serie_id", "municipio", "sexo", "p.anyo", "p.valor", "p.estado")


def expr_subquery_job(spark: SparkSession, data_dir: str, year: int = 2024, prov_id: int = 1) -> DataFrame:
    """Lines of the provinces in the region of province ``prov_id``, by an IN subquery over a catalog view."""
    read_table(spark, data_dir, "provincias").createOrReplaceTempView("provincias")
    predicate = (
        "provincia IN (SELECT provincia FROM provincias WHERE comunidad = "
        f"(SELECT comunidad FROM provincias WHERE prov_id = {int(prov_id)}))"
    )
    return filter_rows(yearly_file(_padron(spark, data_dir), year), predicate)


# --- keys, joins, pivots ------------------------------------------------------------------


def dedup_by_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per (yr, provincia, municipio, sexo): the latest received."""
    padron = _padron(spark, data_dir)
    return dedup_by_key(padron, ["yr", *PADRON_KEY], order=["recibido"]).select(*padron.columns)


def group_first_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line key: the total of the latest received line (even NULL) and the line count."""
    return group_first(_padron(spark, data_dir), ["yr", *PADRON_KEY], "total", ["recibido"], count_as="n_lines")


def join_full_outer_job(spark: SparkSession, data_dir: str, y1: int = 2024, y2: int = 2025) -> DataFrame:
    """Full outer join of two yearly files on province, municipality and sex."""
    left = _file_lines(spark, data_dir, y1).withColumnRenamed("total", "total_l")
    right = _file_lines(spark, data_dir, y2).withColumnRenamed("total", "total_r")
    return full_outer_join(left, right, list(PADRON_KEY))


def pivot_values_job(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Per municipality, the largest parsed total of each sex label as a column."""
    lines = yearly_file(_padron(spark, data_dir), year)
    return pivot_values(lines, ["provincia", "municipio"], "sexo", lenient_int("total"), SEXES)


def expr_add_job(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Men plus women per municipality as a 64-bit sum; NULL when either is missing."""
    lines = yearly_file(_padron(spark, data_dir), year)
    parts = pivot_values(
        lines, ["provincia", "municipio"], "sexo", lenient_int("total"), {"Hombres": "hombres", "Mujeres": "mujeres"}
    )
    return parts.withColumn("suma", F.col("hombres").cast("bigint") + F.col("mujeres").cast("bigint"))


def merge_by_key_job(spark: SparkSession, data_dir: str, year: int = 2025, load_date: str = "2026-02-01") -> DataFrame:
    """Merge a tagged, deduplicated yearly file into the stored keyed table's rows."""
    target = read_table(spark, data_dir, "padron_tabla")
    source = add_fields(
        _file_lines(spark, data_dir, year),
        [("domain", "'demography'"), ("load_date", f"DATE '{dt.date.fromisoformat(load_date)}'")],
    )
    return merge_by_key(target, dedup_by_key(source, list(PADRON_KEY), before_join=True), list(PADRON_KEY))


# --- audit jobs ---------------------------------------------------------------------------


def snapshot_diff_job(spark: SparkSession, data_dir: str, y1: int = 2024, y2: int = 2025) -> DataFrame:
    """Lines added, removed or changed between two yearly files; stored as ``comparador_cambios``."""
    padron = _padron(spark, data_dir)
    diff = audit.snapshot_diff(
        yearly_file(padron, y1), yearly_file(padron, y2), PADRON_KEY, "total", f"total_{y1}", f"total_{y2}"
    )
    stored, _ = audit.store_findings(spark, diff, result_path(spark, "comparador_cambios"), "comparador_cambios")
    return stored


def check_totals_job(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Municipalities whose both-sexes total differs from men plus women; stored as ``errores_calidad_<year>``."""
    violations = audit.total_violations(yearly_file(_padron(spark, data_dir), year))
    name = f"errores_calidad_{year}"
    stored, _ = audit.store_findings(spark, violations, result_path(spark, name), name)
    return stored


def check_totals_all_years_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total-versus-parts violations of every yearly file, stored as one table per year."""
    padron = _padron(spark, data_dir)
    violations = audit.yearly_violations(padron)
    stored = audit.store_by_year(spark, violations, padron_years(padron), result_path(spark, "errores_calidad_por_anyo"), "errores_calidad_")
    return stored.select("yr", "provincia", "municipio", "Ambos_sexos", "Hombres", "Mujeres")


def violation_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of total-versus-parts violations per year of the lines table (0 when none)."""
    padron = _padron(spark, data_dir)
    counts = audit.yearly_violations(padron).groupBy("yr").agg(F.count(F.lit(1)).alias("violations"))
    years = padron.select("yr").distinct()
    return years.join(counts, "yr", "left").select("yr", F.coalesce("violations", F.lit(0)).alias("violations"))


def snapshot_diff_all_years_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot diffs of every pair of consecutive years, stacked."""
    padron = _padron(spark, data_dir)
    return audit.consecutive_diffs(yearly_files(padron), padron_years(padron))


def diff_change_counts_job(spark: SparkSession, data_dir: str, y1: int = 2024, y2: int = 2025) -> DataFrame:
    """Per province, how many keys a year-over-year diff finds added, removed or changed."""
    padron = _padron(spark, data_dir)
    changes = audit.snapshot_changes(yearly_file(padron, y1), yearly_file(padron, y2))
    return changes.groupBy("provincia", "change").agg(F.count(F.lit(1)).alias("n"))


def findings_sample_job(spark: SparkSession, data_dir: str, y1: int = 2024, y2: int = 2025, n: int = 20) -> DataFrame:
    """A bounded sample (at most ``n`` rows) of a snapshot diff."""
    padron = _padron(spark, data_dir)
    diff = audit.snapshot_diff(
        yearly_file(padron, y1), yearly_file(padron, y2), PADRON_KEY, "total", f"total_{y1}", f"total_{y2}"
    )
    return audit.findings_sample(diff, n)


# --- reports --------------------------------------------------------------------------------


def province_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.province_totals(yearly_files(_padron(spark, data_dir)))


def region_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.region_totals(yearly_files(_padron(spark, data_dir)), read_table(spark, data_dir, "provincias"))


def top_municipios_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return reports.top_municipios(yearly_files(_padron(spark, data_dir)), k)


def rank_changes_job(spark: SparkSession, data_dir: str, y1: int = 2024, y2: int = 2025) -> DataFrame:
    return reports.rank_changes(_padron(spark, data_dir), y1, y2)


def population_change_job(spark: SparkSession, data_dir: str, y1: int = 2024, y2: int = 2025) -> DataFrame:
    return reports.population_change(_padron(spark, data_dir), y1, y2)


def yoy_outliers_job(spark: SparkSession, data_dir: str, r: float = 0.5) -> DataFrame:
    return reports.yoy_outliers(yearly_files(_padron(spark, data_dir)), r)


def latest_revision_per_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_per_key(_padron(spark, data_dir))


def value_as_of_job(spark: SparkSession, data_dir: str, as_of: str = "2015-01-01 00:00:00") -> DataFrame:
    return reports.latest_per_key(_padron(spark, data_dir), dt.datetime.fromisoformat(as_of))


def key_history_intervals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.key_history(yearly_files(_padron(spark, data_dir)))


def missing_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.missing_categories(yearly_files(_padron(spark, data_dir)))


def quality_summary_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.quality_summary(_padron(spark, data_dir))


def duplicate_keys_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_keys_report(_padron(spark, data_dir))


def unparsable_totals_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split lines into parsed ones (stored as table ``padron_limpio``) and a quarantine folder."""
    clean, held = reports.quarantine(_padron(spark, data_dir))
    audit.store_findings(spark, clean, result_path(spark, "padron_limpio"), "padron_limpio")
    stored, _ = audit.store_findings(spark, held, result_path(spark, "cuarentena"), None)
    return stored


def approx_distinct_municipios_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_municipios(yearly_files(_padron(spark, data_dir)))


def approx_total_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_total_quantiles(yearly_files(_padron(spark, data_dir)))


def normalized_snapshot_diff_job(spark: SparkSession, data_dir: str, y1: int = 2024, y2: int = 2025) -> DataFrame:
    return reports.normalized_changes(_padron(spark, data_dir), y1, y2)


def series_flatten_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.series_flatten(read_table(spark, data_dir, "series"))


def series_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.series_reconcile(read_table(spark, data_dir, "series"), yearly_files(_padron(spark, data_dir)))



def flow_chain_job(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Named steps in list order: branch a tagged dataset by sex, then rebind a name.

    Returns the datasets ``men``, ``women`` and the final ``t`` stacked with a
    ``step`` column.
    """
    from ledgerflow.plans.dataflow import StepSpec, apply_transformations

    steps = [
        StepSpec("t", "add_fields", "d", fields=(("domain", "'demography'"),)),
        StepSpec("men", "filter", "t", filter="sexo = 'Hombres'"),
        StepSpec("women", "filter", "t", filter="sexo = 'Mujeres'"),
        StepSpec("t", "filter", "d", filter="provincia IS NULL"),
    ]
    bound = apply_transformations(steps, {"d": _file_lines(spark, data_dir, year)})
    cols = [*FILE_COLUMNS, "domain"]

    def named(step: str) -> DataFrame:
        df = bound[step]
        if "domain" not in df.columns:
            df = df.withColumn("domain", F.lit(None).cast("string"))
        return df.select(F.lit(step).alias("step"), *cols)

    return named("men").unionByName(named("women")).unionByName(named("t"))


def learned_total_anomalies_job(spark: SparkSession, data_dir: str, threshold: float = 3.5) -> DataFrame:
    """Anomaly score of each municipality-year from a robust per-municipality model of its history."""
    return reports.total_anomalies(yearly_files(_padron(spark, data_dir)), threshold)


def revision_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per revision file: lines revised, matched in the yearly file, changed, and total absolute change."""
    return reports.revision_impact(_padron(spark, data_dir))


def provisional_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per point of the statistics feed, whether its provisional value was confirmed, changed or is pending."""
    return reports.provisional_changes(read_table(spark, data_dir, "series_envios"))


def population_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per municipality and year with its region and three counts."""
    return reports.population_panel(_padron(spark, data_dir), read_table(spark, data_dir, "provincias"))


def row_origins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the stored keyed table with the year it came from and whether newer lines supersede it."""
    return reports.row_origins(read_table(spark, data_dir, "padron_tabla"), _padron(spark, data_dir))
