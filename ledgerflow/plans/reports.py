"""Reports over the population lines: totals, rankings, revisions, quality, series.

Every report is a single declarative plan. Where a report compares years or
sources it pivots them inside one aggregation (one shuffle) instead of joining
per-year results; picks use map-side-combinable aggregates; rankings use the
distributed rank of ``ledgerflow.operators.ranking``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.parsing import lenient_int, unparsable_reason
from ledgerflow.functions.text import normalized_label, normalized_name
from ledgerflow.operators.history import validity_intervals
from ledgerflow.operators.keys import pick_per_key
from ledgerflow.operators.ranking import rank_desc, top_k
from ledgerflow.plans.audit import TOTAL_COLUMNS, differs_from_parts
from ledgerflow.sources.tables import CATEGORIES, PADRON_KEY, is_yearly_file, yearly_file_name

LINE_KEY = ("yr", "provincia", "municipio", "sexo")
BOTH = "Ambos sexos"


def _both_sexes_value() -> Column:
    return F.when(F.col("sexo") == BOTH, lenient_int("total"))


def with_total_int(lines: DataFrame) -> DataFrame:
    """Lines with ``total_int``, the lenient integer reading of ``total``."""
    return lines.withColumn("total_int", lenient_int("total"))


def province_totals(yearly: DataFrame) -> DataFrame:
    """Per (yr, provincia, sexo): lines, unparsed lines and the 64-bit sum of parsed totals."""
    v = lenient_int("total")
    return yearly.groupBy("yr", "provincia", "sexo").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(v.isNull()).alias("unparsed"),
        F.sum(v.cast("bigint")).alias("total"),
    )


def region_totals(yearly: DataFrame, provinces: DataFrame) -> DataFrame:
    """Both-sexes totals rolled up from municipalities to regions per year.

    Lines are first reduced to one row per (yr, provincia), so the join with the
    province list touches a few rows per province; names that match no province
    (NULL, padded, unknown) fall into region NULL.
    """
    v = lenient_int("total")
    per_province = (
        yearly.filter(F.col("sexo") == BOTH)
        .groupBy("yr", "provincia")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(v.cast("bigint")).alias("total"))
    )
    regions = provinces.select("provincia", "comunidad").dropDuplicates(["provincia"])
    return (
        per_province.join(regions, "provincia", "left")
        .groupBy("yr", "comunidad")
        .agg(F.sum("lines").alias("lines"), F.sum("total").alias("total"))
    )


def municipality_values(yearly: DataFrame, keep_null_municipio: bool = False) -> DataFrame:
    """Per (yr, provincia, municipio): the largest lenient both-sexes value.

    Lines with NULL provincia or no parsable value are left out, and so are
    lines with NULL municipio unless ``keep_null_municipio``.
    """
    keep = F.col("provincia").isNotNull() & F.col("v").isNotNull()
    if not keep_null_municipio:
        keep = keep & F.col("municipio").isNotNull()
    return (
        yearly.filter(F.col("sexo") == BOTH)
        .select("yr", "provincia", "municipio", lenient_int("total").alias("v"))
        .filter(keep)
        .groupBy("yr", "provincia", "municipio")
        .agg(F.max("v").alias("total"))
    )


def top_municipios(yearly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most populous municipalities per (yr, provincia); ties by name."""
    values = municipality_values(yearly, keep_null_municipio=True)
    ranked = top_k(values, ["yr", "provincia"], [F.col("total").desc(), F.col("municipio").asc()], k)
    return ranked.select("yr", "provincia", F.col("rank").cast("int"), "municipio", "total")


def rank_changes(lines: DataFrame, y1: int, y2: int) -> DataFrame:
    """How each municipality's rank within its province moved between two years."""
    files = [yearly_file_name(y1), yearly_file_name(y2)]
    values = municipality_values(lines.filter(F.col("fichero").isin(files)), keep_null_municipio=True)
    ranked = rank_desc(values, ["yr", "provincia"], "total", "rank")
    both = ranked.groupBy("provincia", "municipio").agg(
        F.max(F.when(F.col("yr") == y1, F.col("rank"))).alias("rank_y1"),
        F.max(F.when(F.col("yr") == y2, F.col("rank"))).alias("rank_y2"),
    )
    return both.filter(F.col("rank_y1").isNotNull() & F.col("rank_y2").isNotNull()).withColumn(
        "moved", (F.col("rank_y1") - F.col("rank_y2")).cast("int")
    )


def rank_in_province(yearly_one: DataFrame) -> DataFrame:
    """Rank every both-sexes line of a year within its province by lenient total."""
    lines = yearly_one.filter(F.col("sexo") == BOTH).select(
        "provincia", "municipio", lenient_int("total").alias("total_int")
    )
    return rank_desc(lines, ["provincia"], "total_int", "rank_in_prov")


def population_change(lines: DataFrame, y1: int, y2: int) -> DataFrame:
    """Change in both-sexes population per municipality between two yearly files.

    Both years are pivoted in one aggregation, so there is one shuffle and no join.
    """
    v = _both_sexes_value()
    f1, f2 = yearly_file_name(y1), yearly_file_name(y2)
    values = (
        lines.filter(F.col("fichero").isin(f1, f2) & F.col("provincia").isNotNull() & F.col("municipio").isNotNull())
        .groupBy("provincia", "municipio")
        .agg(
            F.max(F.when(F.col("fichero") == f1, v)).alias("total_y1"),
            F.max(F.when(F.col("fichero") == f2, v)).alias("total_y2"),
        )
        .filter(F.col("total_y1").isNotNull() & F.col("total_y2").isNotNull())
    )
    change = F.col("total_y2").cast("bigint") - F.col("total_y1").cast("bigint")
    return values.select(
        "provincia",
        "municipio",
        "total_y1",
        "total_y2",
        change.alias("change"),
        F.when(F.col("total_y1") != 0, change.cast("double") / F.col("total_y1")).alias("change_pct"),
    )


def yoy_outliers(yearly: DataFrame, r: float = 0.5) -> DataFrame:
    """Municipalities whose both-sexes population moves by more than ``r`` between consecutive years.

    The window is per municipality, so it holds at most one row per year.
    """
    values = municipality_values(yearly)
    w = Window.partitionBy("provincia", "municipio").orderBy("yr")
    prev_yr, prev_total = F.lag("yr").over(w), F.lag("total").over(w)
    pairs = values.select(
        "provincia",
        "municipio",
        prev_yr.alias("year_from"),
        F.col("yr").alias("year_to"),
        prev_total.alias("total_from"),
        F.col("total").alias("total_to"),
    ).filter((F.col("year_to") == F.col("year_from") + 1) & (F.col("total_from") != 0))
    pct = (F.col("total_to").cast("bigint") - F.col("total_from").cast("bigint")).cast("double") / F.col("total_from")
    return pairs.withColumn("change_pct", pct).filter(F.abs(F.col("change_pct")) > r).select(
        "year_from", "provincia", "municipio", "total_from", "total_to", "change_pct"
    )


def latest_per_key(lines: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Each key's line that arrived last (optionally not after ``as_of``)."""
    if as_of is not None:
        lines = lines.filter(F.col("recibido") <= F.lit(as_of).cast("timestamp_ntz"))
    picked = pick_per_key(lines.select(*LINE_KEY, "recibido", "total", "fichero"), LINE_KEY, ["recibido"])
    return picked.select(*LINE_KEY, "total", "fichero", "recibido")


def key_history(yearly: DataFrame) -> DataFrame:
    """Validity intervals of each key's total text across the yearly files.

    Per key and year the value is the smallest text among the key's lines (NULL
    only when all are NULL); runs of consecutive years with equal values merge.
    """
    per_year = (
        yearly.filter(F.col("provincia").isNotNull() & F.col("municipio").isNotNull() & F.col("sexo").isNotNull())
        .groupBy(*PADRON_KEY, "yr")
        .agg(F.min("total").alias("total"))
    )
    runs = validity_intervals(per_year, PADRON_KEY, "yr", "total")
    return runs.select(*PADRON_KEY, "valid_from", "valid_to", "total")


def missing_categories(yearly: DataFrame) -> DataFrame:
    """Municipality-years whose file lacks one of the three exact labels, and which."""
    has = [F.max(F.col("sexo") == lab).alias(f"_has{i}") for i, lab in enumerate(CATEGORIES)]
    grouped = yearly.groupBy("yr", "provincia", "municipio").agg(*has)
    missing = F.array_compact(
        F.array(*[F.when(~F.coalesce(F.col(f"_has{i}"), F.lit(False)), F.lit(lab)) for i, lab in enumerate(CATEGORIES)])
    )
    return grouped.select("yr", "provincia", "municipio", missing.alias("missing")).filter(F.size("missing") > 0)


def quality_summary(padron: DataFrame) -> DataFrame:
    """One quality line per yearly file, from a single scan and three small aggregations.

    lines, distinct keys, NULL provinces, unparsable totals, total-versus-parts
    violations and municipality-years missing a category.
    """
    v = lenient_int("total")
    per_key = (
        padron.filter(is_yearly_file())
        .groupBy("yr", "provincia", "municipio", "sexo")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("provincia").isNull()).alias("null_prov"),
            F.count_if(v.isNull()).alias("unparsed"),
            F.max(v).alias("v"),
        )
    )
    cells = {lab: F.max(F.when(F.col("sexo") == lab, F.col("v"))).alias(TOTAL_COLUMNS[lab]) for lab in CATEGORIES}
    has = [F.max(F.col("sexo") == lab).alias(f"_has{i}") for i, lab in enumerate(CATEGORIES)]
    per_group = per_key.groupBy("yr", "provincia", "municipio").agg(
        F.count(F.lit(1)).alias("keys"),
        F.sum("n").alias("lines"),
        F.sum("null_prov").alias("null_provincia"),
        F.sum("unparsed").alias("unparsed"),
        *cells.values(),
        *has,
    )
    violation = F.col("Ambos_sexos").cast("bigint") != (
        F.col("Hombres").cast("bigint") + F.col("Mujeres").cast("bigint")
    )
    has = [F.coalesce(F.col(f"_has{i}"), F.lit(False)) for i in range(len(CATEGORIES))]
    missing = ~(has[0] & has[1] & has[2])
    return per_group.groupBy("yr").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("keys").cast("bigint").alias("keys"),
        F.sum("null_provincia").cast("bigint").alias("null_provincia"),
        F.sum("unparsed").cast("bigint").alias("unparsed"),
        F.count_if(F.coalesce(violation, F.lit(False))).alias("violations"),
        F.count_if(missing).alias("missing_groups"),
    )


def quarantine(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into (clean with ``total_int``, quarantined with ``reason``)."""
    clean = with_total_int(lines).filter(F.col("total_int").isNotNull())
    held = lines.withColumn("reason", unparsable_reason("total")).filter(F.col("reason").isNotNull())
    return clean, held


def approx_distinct_municipios(yearly: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct municipalities per (yr, provincia), with the exact line count.

    A mergeable HyperLogLog sketch with 2^lg_k buckets (relative standard error
    about 1.04 / sqrt(2^lg_k), 1.6% at the default); sketches are built per task
    and merged, so the cost is one small state per group and task. Small
    cardinalities are counted exactly by the sketch's list mode. Names get a prefix,
    since the sketch leaves out empty text.
    """
    return yearly.groupBy("yr", "provincia").agg(
        F.count(F.lit(1)).alias("lines"),
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("m"), "municipio"), lg_k))).cast("bigint").alias("municipios_est"),
    )


def approx_total_quantiles(yearly: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 90th and 99th percentiles of head counts per (yr, sexo).

    ``percentile_approx`` keeps a mergeable summary per group with rank error
    about 1 / accuracy and returns values that occur in the input.
    """
    return (
        yearly.filter(F.col("sexo").isin(*CATEGORIES))
        .select("yr", "sexo", lenient_int("total").alias("v"))
        .filter(F.col("v").isNotNull())
        .groupBy("yr", "sexo")
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy).alias("_q"))
        .select("yr", "sexo", "n", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("q50", "q90", "q99"))])
    )


def normalized_changes(lines: DataFrame, y1: int, y2: int) -> DataFrame:
    """Year-over-year diff on normalised keys, comparing lenient values.

    Keys: names trimmed and in Unicode NFC, the label trimmed and lower-cased;
    lines with a NULL key part are left out. Both years are pivoted in one
    aggregation, so there is no join.
    """
    f1, f2 = yearly_file_name(y1), yearly_file_name(y2)
    present = F.col("provincia").isNotNull() & F.col("municipio").isNotNull() & F.col("sexo").isNotNull()
    keyed = lines.filter(F.col("fichero").isin(f1, f2) & present).select(
        normalized_name("provincia").alias("provincia"),
        normalized_name("municipio").alias("municipio"),
        normalized_label("sexo").alias("sexo"),
        "fichero",
        lenient_int("total").alias("v"),
    )
    per_key = keyed.groupBy("provincia", "municipio", "sexo").agg(
        F.max(F.col("fichero") == f1).alias("_in1"),
        F.max(F.col("fichero") == f2).alias("_in2"),
        F.max(F.when(F.col("fichero") == f1, F.col("v"))).alias("total_y1"),
        F.max(F.when(F.col("fichero") == f2, F.col("v"))).alias("total_y2"),
    )
    change = (
        F.when(~F.col("_in1"), F.lit("added"))
        .when(~F.col("_in2"), F.lit("removed"))
        .when(~F.col("total_y1").eqNullSafe(F.col("total_y2")), F.lit("changed"))
    )
    return per_key.select("provincia", "municipio", "sexo", "total_y1", "total_y2", change.alias("change")).filter(
        F.col("change").isNotNull()
    )


SERIES_LABELS = {"Total": BOTH}


def series_points(series: DataFrame) -> DataFrame:
    """One row per data point of the nested statistics feed (generator in a projection)."""
    return series.select("serie_id", "municipio", "sexo", F.explode("datos").alias("p")).select(
        "serie_id", "municipio", "sexo", "p.anyo", "p.valor", "p.estado"
    )


def _is_provisional(estado: str) -> Column:
    return F.coalesce(F.col(estado) == "Provisional", F.lit(False))


def series_flatten(series: DataFrame) -> DataFrame:
    """The feed as yearly rows per (municipio, sexo, yr), labels mapped to the files' labels."""
    sexo = F.when(F.col("sexo") == "Total", F.lit(BOTH)).otherwise(F.col("sexo"))
    return (
        series_points(series)
        .withColumn("sexo", sexo)
        .groupBy("municipio", "sexo", F.col("anyo").alias("yr"))
        .agg(F.max("valor").alias("valor"), F.max(_is_provisional("estado")).alias("provisional"))
    )


def series_reconcile(series: DataFrame, yearly: DataFrame) -> DataFrame:
    """Feed against files per (municipio, sexo, yr): disagreements and one-sided keys.

    Both sides are stacked and compared in one aggregation; the file side is
    first limited to the feed's municipalities with a semi join.
    """
    feed = series_flatten(series).select(
        "municipio", "sexo", "yr", F.lit(None).cast("int").alias("f"), "valor", F.lit(True).alias("_feed"),
        F.lit(None).cast("boolean").alias("_file"),
    )
    feed_munis = series.select("municipio").dropDuplicates()
    files = (
        yearly.join(feed_munis, "municipio", "left_semi")
        .select("municipio", "sexo", "yr", lenient_int("total").alias("f"))
        .select(
            "municipio", "sexo", "yr", "f", F.lit(None).cast("double").alias("valor"),
            F.lit(None).cast("boolean").alias("_feed"), F.lit(True).alias("_file"),
        )
    )
    both = feed.unionByName(files).groupBy("municipio", "sexo", "yr").agg(
        F.max("f").alias("file_total"),
        F.max("valor").alias("feed_valor"),
        F.max("_feed").alias("_feed"),
        F.max("_file").alias("_file"),
    )
    status = (
        F.when(F.col("_file").isNull(), F.lit("feed_only"))
        .when(F.col("_feed").isNull(), F.lit("file_only"))
        .when(F.col("file_total").isNull() | F.col("feed_valor").isNull(), F.lit("null"))
        .when(F.col("file_total").cast("double") != F.col("feed_valor"), F.lit("mismatch"))
    )
    return both.select("municipio", "sexo", "yr", "file_total", "feed_valor", status.alias("status")).filter(
        F.col("status").isNotNull()
    )


def duplicate_keys_report(padron: DataFrame, keys: Sequence[str] = PADRON_KEY) -> DataFrame:
    """Keys repeated within one file, with their line count and distinct total texts.

    Few keys repeat, so lines are gathered by key once, before both aggregations.
    """
    per_value = padron.select("fichero", "yr", *keys, "total").repartition("fichero", *keys).groupBy("fichero", *keys, "total").agg(
        F.count(F.lit(1)).alias("_n"), F.max("yr").alias("_yr")
    )
    return (
        per_value.groupBy("fichero", *keys)
        .agg(F.max("_yr").alias("yr"), F.sum("_n").alias("lines"), F.count(F.lit(1)).alias("distinct_totals"))
        .filter(F.col("lines") > 1)
        .select("fichero", "yr", *keys, "lines", "distinct_totals")
    )


def total_anomalies(yearly: DataFrame, threshold: float = 3.5, accuracy: int = 10000) -> DataFrame:
    """Score each municipality-year's head counts against a model fitted on its history.

    The model is robust and per municipality. It takes the median and the median
    absolute deviation (MAD) of the yearly log growth of the both-sexes count,
    and of the men's share of men plus women. A province-wide MAD puts a floor
    under the scale for municipalities with short or flat histories. A year
    scores as the larger of its two modified z-scores, 0.6745 * |x - median| / MAD.
    Scores above ``threshold`` (3.5 by convention) are flagged. This catches
    implausible jumps and sex splits that the rule-based total check cannot
    see, because such counts may still add up.

    Every window and group holds one municipality's years, so their size is
    bounded by the number of years, not by the data volume.
    """
    cells = (
        yearly.filter(F.col("provincia").isNotNull() & F.col("municipio").isNotNull())
        .groupBy("provincia", "municipio", "yr")
        .agg(
            F.max(F.when(F.col("sexo") == BOTH, lenient_int("total"))).alias("total"),
            F.max(F.when(F.col("sexo") == "Hombres", lenient_int("total"))).alias("hombres"),
            F.max(F.when(F.col("sexo") == "Mujeres", lenient_int("total"))).alias("mujeres"),
        )
    )
    w = Window.partitionBy("provincia", "municipio").orderBy("yr")
    prev_yr, prev_total = F.lag("yr").over(w), F.lag("total").over(w)
    parts = F.col("hombres").cast("double") + F.col("mujeres").cast("double")
    features = cells.select(
        "provincia",
        "municipio",
        "yr",
        "total",
        F.when(prev_yr == F.col("yr") - 1, prev_total).alias("prev_total"),
        F.when(parts > 0, F.col("hombres") / parts).alias("share_men"),
    ).withColumn(
        "growth",
        F.when(
            (F.col("prev_total") > 0) & (F.col("total") > 0), F.log(F.col("total") / F.col("prev_total"))
        ),
    )
    key = ["provincia", "municipio"]
    med = features.groupBy(*key).agg(
        F.percentile_approx("growth", 0.5, accuracy).alias("g_med"),
        F.percentile_approx("share_men", 0.5, accuracy).alias("s_med"),
    )
    centred = features.join(med, key, "left")
    spread = centred.groupBy(*key).agg(
        F.percentile_approx(F.abs(F.col("growth") - F.col("g_med")), 0.5, accuracy).alias("g_mad"),
        F.percentile_approx(F.abs(F.col("share_men") - F.col("s_med")), 0.5, accuracy).alias("s_mad"),
    )
    floor = spread.groupBy("provincia").agg(
        F.percentile_approx("g_mad", 0.5, accuracy).alias("g_floor"),
        F.percentile_approx("s_mad", 0.5, accuracy).alias("s_floor"),
    )
    eps = F.lit(1e-9)
    model = spread.join(floor, "provincia", "left").select(
        *key,
        F.greatest(F.col("g_mad"), F.col("g_floor"), eps).alias("g_scale"),
        F.greatest(F.col("s_mad"), F.col("s_floor"), eps).alias("s_scale"),
    )
    scored = centred.join(model, key, "left")
    z_growth = F.lit(0.6745) * F.abs(F.col("growth") - F.col("g_med")) / F.col("g_scale")
    z_share = F.lit(0.6745) * F.abs(F.col("share_men") - F.col("s_med")) / F.col("s_scale")
    score = F.greatest(F.coalesce(z_growth, F.lit(0.0)), F.coalesce(z_share, F.lit(0.0)))
    return scored.select(
        "yr",
        "provincia",
        "municipio",
        "total",
        "prev_total",
        (F.col("prev_total") * F.exp(F.col("g_med"))).alias("expected_total"),
        score.alias("score"),
        (score > threshold).alias("is_anomaly"),
    )


def revision_impact(padron: DataFrame) -> DataFrame:
    """How much each revision file changes the yearly file it revises.

    Lines of a revision file (any file of a year other than its main
    ``poblacion<yr>.csv``) are matched to the main file's lines of the same year
    by province, municipality and label, as exact text with NULL equal to NULL.
    Values on both sides are the largest lenient reading per key. One row per
    revision file: ``lines`` revised, ``matched`` (present in the main file),
    ``changed`` (matched, with values that are distinct, NULL differing from a
    number), and ``abs_change``, the 64-bit sum of absolute differences where
    both values parse. Lines are gathered by key once; there each file is reduced to one
    row per key, next to the main file's.
    """
    key = ["yr", *PADRON_KEY]
    revision = F.when(~is_yearly_file(), F.col("fichero"))
    per_file = (
        padron.filter(is_yearly_file().isNotNull())
        .select(*key, revision.alias("fichero"), lenient_int("total").alias("_v"))
        .repartition(*key)
        .groupBy(*key, "fichero")
        .agg(F.count(F.lit(1)).alias("_n"), F.max("_v").alias("_v"))
    )
    of_key, is_main = Window.partitionBy(*key), F.col("fichero").isNull()
    paired = per_file.select(
        "fichero", "yr", "_n", F.col("_v").alias("_rev_v"),
        F.max(F.when(is_main, F.col("_v"))).over(of_key).alias("_main_v"), F.max(is_main).over(of_key).alias("_in_main"),
    ).filter(~is_main)
    matched = F.col("_in_main")
    changed = matched & ~F.col("_rev_v").eqNullSafe(F.col("_main_v"))
    diff = F.abs(F.col("_rev_v").cast("bigint") - F.col("_main_v").cast("bigint"))
    return paired.groupBy("fichero", "yr").agg(
        F.sum("_n").cast("bigint").alias("lines"),
        F.sum(F.when(matched, F.col("_n")).otherwise(0)).cast("bigint").alias("matched"),
        F.sum(F.when(changed, F.col("_n")).otherwise(0)).cast("bigint").alias("changed"),
        F.sum(F.when(matched, diff)).cast("bigint").alias("abs_change"),
    )


def provisional_changes(deliveries: DataFrame) -> DataFrame:
    """What became of each provisional point of the statistics feed.

    One row per (cod, anyo) with a provisional point in a dated delivery: the latest
    provisional value, the first definitive value delivered after it, and whether that
    is still ``pending``, ``confirmed`` the value or ``changed`` it. Of several values
    delivered at the same moment the largest counts. Repeated deliveries are reduced
    before they shuffle, so a series delivered very often costs no task more than others.
    """
    points = (
        deliveries.filter(F.col("actualizado").isNotNull())
        .select("cod", "actualizado", F.explode("datos").alias("p"))
        .select("cod", "actualizado", "p.anyo", "p.valor", "p.estado")
        .filter(F.col("anyo").isNotNull())
    )
    provisional = (
        points.filter(F.col("estado") == "Provisional")
        .groupBy("cod", "anyo")
        .agg(F.max(F.struct("actualizado", "valor")).alias("_last"))
    )
    definitive = (
        points.filter(F.col("estado") == "Definitivo")
        .groupBy(F.col("cod").alias("_cod"), F.col("anyo").alias("_anyo"), "actualizado")
        .agg(F.max("valor").alias("valor"))
    )
    later = (
        F.col("cod").eqNullSafe(F.col("_cod"))
        & (F.col("anyo") == F.col("_anyo"))
        & (F.col("actualizado") > F.col("_last.actualizado"))
    )
    settled = (
        provisional.join(definitive, later, "left")
        .groupBy("cod", "anyo", "_last")
        .agg(F.min(F.when(F.col("actualizado").isNotNull(), F.struct("actualizado", "valor"))).alias("_first"))
    )
    same = F.col("_last.valor").eqNullSafe(F.col("_first.valor"))
    status = F.when(F.col("_first").isNull(), "pending").when(same, "confirmed").otherwise("changed")
    return settled.select(
        "cod",
        "anyo",
        F.col("_last.actualizado").alias("provisional_at"),
        F.col("_last.valor").alias("provisional"),
        F.col("_first.actualizado").alias("definitive_at"),
        F.col("_first.valor").alias("definitive"),
        status.alias("status"),
    )


def _grouped_count(c: str) -> Column:
    """A head count of plain digits or of digits grouped by thousands ('1.234'), else NULL."""
    text = F.trim(F.col(c))
    return F.when(text.rlike(r"^([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)\z"), F.replace(text, F.lit("."), F.lit("")).try_cast("int"))


def population_panel(lines: DataFrame, provinces: DataFrame) -> DataFrame:
    """One clean row per municipality and year, from all files and their revisions.

    Municipalities are told apart by the code in front of their name, so spelling does
    not matter, and their province follows from its first two digits. Each count is the
    readable one that arrived last (the largest, if several did together). Lines
    without a code or with another label are left out. One aggregation over the lines;
    only its result meets the province list.
    """
    codigo, label = F.regexp_extract("municipio", "^([0-9]+) ", 1), F.lower(F.trim("sexo"))
    counts = (
        lines.select("yr", codigo.alias("codigo"), label.alias("label"), "recibido", _grouped_count("total").alias("n"))
        .filter((F.col("codigo") != "") & F.col("n").isNotNull() & F.col("label").isin([c.lower() for c in CATEGORIES]))
        .groupBy("yr", "codigo")
        .agg(*[
            F.max(F.when(F.col("label") == c.lower(), F.struct("recibido", "n"))).alias(c.lower().replace(" ", "_"))
            for c in CATEGORIES
        ])
    )
    names = [c.lower().replace(" ", "_") for c in CATEGORIES]
    return counts.join(
        provinces, F.substring("codigo", 1, 2).cast("int") == F.col("prov_id"), "left"
    ).select("yr", "codigo", "provincia", "comunidad", *[F.col(f"{n}.n").alias(n) for n in names])


def revised_violations(lines: DataFrame) -> DataFrame:
    """Total-versus-parts violations that a year's revision closed, raised or left open.

    The first counts are those of the yearly file. A revised count is the revision's,
    even if unreadable, where that has a line for it, else the first one. Rows carry the
    revised counts. One aggregation, so the order in which lines arrive does not matter.
    """
    return judge_revisions(lines.groupBy("yr", "provincia", "municipio").agg(*revision_cells()))


def revision_cells() -> list[Column]:
    """A group's first and new counts and whether it has new ones. All are maxima, so they only grow with more lines."""
    revision = F.col("fichero") == F.concat(F.lit("poblacion"), F.col("yr").cast("string"), F.lit("_r1.csv"))
    value, cells = lenient_int("total"), []
    for c, name in TOTAL_COLUMNS.items():
        cells += [
            F.max(F.when(is_yearly_file() & (F.col("sexo") == c), value)).alias(f"_first_{name}"),
            F.max(F.when(revision & (F.col("sexo") == c), value)).alias(f"_new_{name}"),
            F.max(F.coalesce(revision & (F.col("sexo") == c), F.lit(False))).alias(f"_given_{name}"),
        ]
    return cells


def _revised_counts() -> dict[str, Column]:
    return {n: F.when(F.col(f"_given_{n}"), F.col(f"_new_{n}")).otherwise(F.col(f"_first_{n}")) for n in TOTAL_COLUMNS.values()}


def revision_status() -> Column:
    """What the revision did to a group with ``revision_cells``; NULL if neither its first nor its revised counts are in violation."""
    before = F.coalesce(differs_from_parts(*[F.col(f"_first_{n}") for n in TOTAL_COLUMNS.values()]), F.lit(False))
    after = F.coalesce(differs_from_parts(*_revised_counts().values()), F.lit(False))
    return F.when(before & after, "open").when(before, "closed").when(after, "raised")


def judge_revisions(groups: DataFrame) -> DataFrame:
    """The groups with ``revision_cells`` that have a ``revision_status``, with their revised counts."""
    counts = [count.alias(name) for name, count in _revised_counts().items()]
    return groups.select("yr", "provincia", "municipio", *counts, revision_status().alias("status")).filter("status IS NOT NULL")


def current_points(deliveries: DataFrame) -> DataFrame:
    """The latest value of every point of a series: ``cod, anyo, valor, provisional, actualizado``.

    Takes deliveries of ``cod, datos, actualizado`` in any order. Of points that a series
    delivers for one year at the same latest time the largest value counts, and
    ``provisional`` if any of them is.
    """
    points = deliveries.select("cod", "actualizado", F.explode("datos").alias("p")).select(
        "cod", "p.anyo", "p.valor", _is_provisional("p.estado").alias("provisional"), "actualizado"
    )
    return merge_points(points.where("anyo IS NOT NULL AND actualizado IS NOT NULL"))


def merge_points(points: DataFrame) -> DataFrame:
    """One row per ``cod, anyo`` from points or from earlier results of this function."""
    latest = F.max(F.struct("actualizado", "valor")).alias("latest")
    provisional = F.max(F.struct("actualizado", "provisional")).getField("provisional").alias("provisional")
    found = points.groupBy("cod", "anyo").agg(latest, provisional)
    return found.select("cod", "anyo", "latest.valor", "provisional", "latest.actualizado")


def row_origins(table: DataFrame, lines: DataFrame) -> DataFrame:
    """Every row of a keyed table with the year its total came from and that of the newest lines of its key.

    Lines of a later ``yr`` are newer, and within a year those received later. ``status``
    is ``unknown`` if the key has no lines, ``untraced`` if none has the row's total,
    ``current`` if one of the newest has it, else ``superseded``. Repeated rows all stay.
    """
    keys = list(PADRON_KEY)
    wanted = table.select(*keys, F.col("total").alias("_total")).dropDuplicates().withColumn("_hash", F.xxhash64(*keys))
    age = F.struct("yr", "recibido")
    # Grouped by a hash too, so that the result is shuffled once more, though it is small. Only
    # then can adaptive execution split a key that many lines share.
    found = (
        lines.select(*keys, "total", "yr", "recibido").join(wanted, keys)
        .groupBy(*keys, "_total", "_hash")
        .agg(F.max(age).alias("_newest"), F.max(F.when(F.col("total").eqNullSafe(F.col("_total")), age)).alias("_with_total"))
        .select(*[F.col(k).alias(f"_{k}") for k in keys], "_total", "_newest", "_with_total")
    )
    same = [F.col(k) == F.col(f"_{k}") for k in keys] + [F.col("total").eqNullSafe(F.col("_total"))]
    status = (
        F.when(F.col("_newest").isNull(), "unknown")
        .when(F.col("_with_total").isNull(), "untraced")
        .when(F.col("_with_total") == F.col("_newest"), "current")
        .otherwise("superseded")
    )
    return table.join(found, same, "left").select(
        *keys, "total", "load_date", F.col("_with_total.yr").alias("origin_yr"), F.col("_newest.yr").alias("newest_yr"), status.alias("status")
    )
