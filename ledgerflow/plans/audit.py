"""Audit jobs: compare two snapshots, and check totals against the sum of their parts.

Both jobs store their findings as a table, replacing the previous run's, and
publish it by name. The number of findings is counted while the table is
written (``DataFrame.observe``), so the plan runs once instead of once for a
preview, once for a count and once for the write.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.parsing import lenient_int
from ledgerflow.operators.fields import add_fields
from ledgerflow.operators.joins import any_null, full_outer_join
from ledgerflow.operators.pivot import pivot_columns
from ledgerflow.session import work_path
from ledgerflow.sinks.tables import child_folders, inspect_table, overwrite_table, publish, remove_own, upsert_table
from ledgerflow.sources.files import read_delimited
from ledgerflow.sources.tables import PADRON_KEY, is_yearly_file

log = logging.getLogger(__name__)

TOTAL_COLUMNS = {"Ambos sexos": "Ambos_sexos", "Hombres": "Hombres", "Mujeres": "Mujeres"}
CHANGE_ADDED, CHANGE_REMOVED, CHANGE_CHANGED = "added", "removed", "changed"


def snapshot_changes(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str] = PADRON_KEY,
    value: str = "total",
    old_name: str = "total_old",
    new_name: str = "total_new",
) -> DataFrame:
    """Added, removed and changed lines between two snapshots, with a ``change`` column.

    Lines pair when every key part is non-NULL and equal as exact text; repeated
    keys multiply. A pair is kept when either value is NULL or the two texts
    differ (so NULL on both sides is reported); a line without partner is
    ``added`` or ``removed``.
    """
    keys = list(keys)
    left = old.select(*keys, F.col(value).alias(old_name), F.lit(True).alias("_in_old"))
    right = new.select(*keys, F.col(value).alias(new_name), F.lit(True).alias("_in_new"))
    joined = full_outer_join(left, right, keys)
    kept = joined.filter(
        F.col(old_name).isNull() | F.col(new_name).isNull() | (F.col(old_name) != F.col(new_name))
    )
    change = (
        F.when(F.col("_in_old").isNull(), F.lit(CHANGE_ADDED))
        .when(F.col("_in_new").isNull(), F.lit(CHANGE_REMOVED))
        .otherwise(F.lit(CHANGE_CHANGED))
    )
    return kept.select(*keys, old_name, new_name, change.alias("change"))


def snapshot_diff(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str] = PADRON_KEY,
    value: str = "total",
    old_name: str = "total_old",
    new_name: str = "total_new",
) -> DataFrame:
    """The change set of two snapshots: keys, old value, new value (see ``snapshot_changes``)."""
    return snapshot_changes(old, new, keys, value, old_name, new_name).drop("change")


def consecutive_diffs(lines: DataFrame, years: Sequence[int], keys: Sequence[str] = PADRON_KEY) -> DataFrame:
    """Snapshot diffs of every pair of consecutive years, stacked, in one plan.

    ``years`` lists the periods present; each year except the last is compared
    with the following calendar year, as ``snapshot_changes`` does. Columns: year_from,
    year_to, keys, total_from, total_to.

    Nearly every year is on both sides of a comparison. So lines are shuffled once, by key,
    and a key's years are compared where they meet. Equal lines are only counted there.
    """
    years = sorted(set(years))
    if not years:
        return lines.sparkSession.createDataFrame(
            [], "year_from int, year_to int, provincia string, municipio string, sexo string, total_from string, total_to string"
        )
    keys = list(keys)
    starts = years[:-1]
    is_old, is_new = F.col("yr").isin(starts), F.col("yr").isin([y + 1 for y in starts])
    lines = lines.filter(is_old | is_new).select("yr", *keys, "total")
    nothing = F.lit(None).cast("string")

    # Lines with a NULL key part have no partner.
    lone = lines.filter(any_null(keys))
    removed = lone.filter(is_old).select(F.col("yr").alias("year_from"), *keys, F.col("total").alias("total_from"), nothing.alias("total_to"))
    added = lone.filter(is_new).select((F.col("yr") - 1).alias("year_from"), *keys, nothing.alias("total_from"), F.col("total").alias("total_to"))

    by_year = (
        lines.filter(~any_null(keys)).repartition(*keys)
        .groupBy(*keys, "yr", "total").agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*keys, "yr").agg(F.collect_list(F.struct("total", "n")).alias("held"))
    )
    of_key = Window.partitionBy(*keys).orderBy("yr")
    none = F.array(F.struct(nothing.alias("total"), F.lit(1).cast("bigint").alias("n")))
    following = F.when(F.col("next_yr") == F.col("yr") + 1, F.col("next_held"))
    after = F.struct(F.col("yr").alias("year_from"), F.col("held").alias("old"), F.coalesce(following, none).alias("new"))
    before = F.struct((F.col("yr") - 1).alias("year_from"), none.alias("old"), F.col("held").alias("new"))
    has_previous = F.coalesce(F.col("previous_yr") == F.col("yr") - 1, F.lit(False))
    pairs = (
        by_year.select(
            "*", F.lag("yr").over(of_key).alias("previous_yr"), F.lead("yr").over(of_key).alias("next_yr"), F.lead("held").over(of_key).alias("next_held")
        )
        .select(*keys, F.explode(F.array_compact(F.array(F.when(is_old, after), F.when(is_new & ~has_previous, before)))).alias("p"))
        .select(*keys, "p.year_from", F.explode("p.old").alias("a"), F.col("p.new").alias("new"))
        .select(*keys, "year_from", "a", F.explode("new").alias("b"))
        .filter(F.col("a.total").isNull() | F.col("b.total").isNull() | (F.col("a.total") != F.col("b.total")))
        .select("year_from", *keys, F.col("a.total").alias("total_from"), F.col("b.total").alias("total_to"), (F.col("a.n") * F.col("b.n")).alias("n"))
    )
    # Repeated lines multiply; in two steps, so that no list gets long.
    thousands = F.sequence(F.lit(0).cast("bigint"), F.expr("(n - 1) div 1000"))
    rest = F.sequence(F.lit(1).cast("bigint"), F.least(F.lit(1000), F.col("n") - F.col("k") * 1000))
    repeated = pairs.withColumn("k", F.explode(thousands)).withColumn("k", F.explode(rest)).drop("n", "k")
    changes = repeated.unionByName(removed).unionByName(added)
    return changes.select("year_from", (F.col("year_from") + 1).alias("year_to"), *keys, "total_from", "total_to")


def total_violations(
    lines: DataFrame,
    keys: Sequence[str] = ("provincia", "municipio"),
    category: str = "sexo",
    value: str = "total",
    total_label: str = "Ambos sexos",
    part_labels: Sequence[str] = ("Hombres", "Mujeres"),
) -> DataFrame:
    """Groups whose total differs from the sum of their parts.

    Values are read leniently (see ``lenient_int``). Each cell takes a value of
    the group's lines with exactly that label (the largest when they differ).
    A group is kept when all cells are non-NULL and the total differs from the
    parts summed as 64-bit integers. One conditional aggregation: one shuffle.
    """
    labels = [total_label, *part_labels]
    names = {lab: TOTAL_COLUMNS.get(lab, lab.replace(" ", "_")) for lab in labels}
    cells = lines.groupBy(*keys).agg(*pivot_columns(category, lenient_int(value), names))
    return cells.filter(differs_from_parts(*map(F.col, names.values())))


def differs_from_parts(total: Column, *parts: Column) -> Column:
    """Whether a total differs from its parts, summed as 64-bit integers; NULL if any of them is."""
    return total.cast("bigint") != reduce(Column.__add__, [part.cast("bigint") for part in parts])


def yearly_violations(padron: DataFrame) -> DataFrame:
    """Total-versus-parts violations of every yearly file at once, with ``yr``."""
    return total_violations(padron.filter(is_yearly_file()), keys=("yr", "provincia", "municipio"))


def store_findings(spark: SparkSession, findings: DataFrame, path: str, name: str | None) -> tuple[DataFrame, int]:
    """Replace the stored findings at ``path``, publish them as ``name`` and count them.

    Returns the stored table and the number of rows written.
    """
    seen = Observation("findings")
    stored = overwrite_table(spark, findings.observe(seen, F.count(F.lit(1)).alias("rows")), path, name)
    n = int(seen.get["rows"])
    log.info("%s: %d rows stored at %s", name or path, n, path)
    return stored, n


def store_by_year(spark: SparkSession, findings: DataFrame, years: Iterable[int], root: str, prefix: str) -> DataFrame:
    """Store findings with a ``yr`` column and publish those of each year as ``<prefix><yr>``.

    ``years`` are the years that were checked. One without findings is published empty, so
    a corrected year doesn't keep its old ones. One write of a new version, partitioned by
    year, with each year's rows gathered before it.
    """
    stored = overwrite_table(spark, findings.hint("rebalance", "yr"), root, partition="yr")
    location = inspect_table(spark, root).current_path
    found = child_folders(spark, location)
    per_year = T.StructType([f for f in findings.schema.fields if f.name != "yr"])
    for year in years:
        folder = f"yr={year}" if f"yr={year}" in found else "_schema"
        publish(spark, f"{prefix}{year}", f"{location}/{folder}", per_year)
    return stored


def findings_sample(findings: DataFrame, n: int = 20) -> DataFrame:
    """A bounded sample of findings, to show instead of all of them.

    A distributed top-n: each task keeps its first ``n`` rows by every column,
    and only those meet for the final pick.
    """
    return findings.orderBy(*[F.col(c).asc_nulls_first() for c in findings.columns]).limit(n)


def load_checked(
    spark: SparkSession,
    lines: DataFrame,
    name: str,
    path: str,
    quarantine: str,
    keys: Sequence[str] = PADRON_KEY,
    groups: Sequence[str] = ("provincia", "municipio"),
    fields: Sequence[tuple[str, str]] = (),
) -> int:
    """Upsert the groups whose totals add up into table ``name`` and hold back the others.

    All lines of a group in violation (see ``total_violations``) replace the table stored
    at ``quarantine``, unchanged, and leave the keyed table as it was. The other lines get
    ``fields`` and are upserted. A group that lacks a count can't be judged and passes.
    Returns the number of groups held back.
    """
    wrong = total_violations(lines, keys=groups).select(*[F.col(c).alias(f"_bad_{c}") for c in groups])
    wrong, held = store_findings(spark, wrong, f"{quarantine.rstrip('/')}_groups", None)
    same = [F.col(c).eqNullSafe(F.col(f"_bad_{c}")) for c in groups]
    overwrite_table(spark, lines.join(wrong, same, "left_semi"), quarantine)
    upsert_table(spark, add_fields(lines.join(wrong, same, "left_anti"), fields), name, path, keys)
    log.info("%s: %d groups held back at %s", name, held, quarantine)
    return held


def load_reviewed(
    spark: SparkSession,
    file: str,
    delimiter: str,
    name: str,
    path: str,
    review: str,
    keys: Sequence[str] = PADRON_KEY,
) -> DataFrame:
    """Upsert a delivered file's sound lines into table ``name`` and keep the broken ones for review.

    A line is broken if it has fewer or more fields than the header. Broken lines replace
    the table stored at ``review``, with their whole text as ``linea`` and their number of
    fields as ``campos``. Returns them.
    """
    lines = read_delimited(spark, file, delimiter=delimiter, broken_lines="linea")
    # Parsed once for both outputs.
    copy = work_path(spark, "parsed")
    lines.write.parquet(copy)
    lines = spark.read.schema(lines.schema).parquet(copy)
    upsert_table(spark, lines.where("linea IS NULL").drop("linea"), name, path, keys)
    # A delimiter within quotes separates nothing.
    fields = F.size(F.split(F.regexp_replace("linea", '"[^"]*"', ""), re.escape(delimiter), -1))
    broken = overwrite_table(spark, lines.where("linea IS NOT NULL").select("linea", fields.alias("campos")), review)
    remove_own(spark, copy)
    return broken


def compare_line_counts(stored: Mapping[str, DataFrame], expected: Mapping[str, DataFrame], by: str) -> DataFrame:
    """The lines that each named output holds and should hold, per value of the column ``by``.

    ``ok`` tells whether the two agree. Values found on one side only are listed too, and
    NULL is a value. All outputs are counted in one aggregation.
    """
    sides = [
        df.select(F.lit(name).alias("output"), by, F.lit(is_stored).alias("_stored"))
        for is_stored, outputs in ((True, stored), (False, expected))
        for name, df in outputs.items()
    ]
    counts = reduce(DataFrame.unionByName, sides).groupBy("output", by).agg(
        F.count_if("_stored").alias("lines"), F.count_if(~F.col("_stored")).alias("expected")
    )
    return counts.withColumn("ok", F.col("lines") == F.col("expected"))
