"""One row per key: deduplication, latest-by-order picks and duplicate reports.

All picks are aggregations of ``max(struct(...))``. Nearly every key of a delivered
table is its own, so aggregating before the shuffle would only sort all rows in the
large tasks that read them, and spill. Rows are therefore gathered by key first, in
tasks of an even size. Exact copies of a row are dropped as they arrive there, so a row
repeated very often takes no more memory than others. Putting every remaining
column into the struct after the order columns also makes the pick
deterministic: among rows that tie on the order, the largest row wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _orderable(dt: T.DataType) -> bool:
    if isinstance(dt, (T.MapType, T.VariantType)):
        return False
    if isinstance(dt, T.ArrayType):
        return _orderable(dt.elementType)
    if isinstance(dt, T.StructType):
        return all(_orderable(f.dataType) for f in dt.fields)
    return True


def _check_columns(df: DataFrame, names: Sequence[str], what: str) -> None:
    missing = [k for k in names if k not in df.columns]
    if missing:
        raise ValueError(f"{what} not in the dataset: {missing}; columns are {df.columns}")


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    extra_aggs: Sequence = (),
    gathered: bool = False,
) -> DataFrame:
    """One row per key value (NULL equal to NULL), optionally the latest by ``order``.

    The row kept is the one whose ``order`` columns are largest; ties are broken by
    the remaining columns. ``extra_aggs`` are further aggregate columns computed
    over each key's rows (for example a line count). ``gathered`` tells that ``df`` is
    already partitioned by some of the keys.
    """
    keys = list(keys)
    order = list(order)
    _check_columns(df, keys, "key columns")
    _check_columns(df, order, "order columns")
    if not keys:
        raise ValueError("at least one key column is needed")
    rest = [c for c in df.columns if c not in keys and c not in order]
    payload = order + rest
    if not gathered:
        df = df.repartition(*keys)
    if not payload:
        return df.groupBy(*keys).agg(*extra_aggs) if extra_aggs else df.select(*keys).distinct()
    fields = [F.col(c).alias(f"_{i}") for i, c in enumerate(payload)]
    if all(_orderable(df.schema[c].dataType) for c in payload):
        if not extra_aggs:
            df = df.dropDuplicates()
        chosen = F.max(F.struct(*fields)).alias("_row")
    elif order:
        chosen = F.max_by(F.struct(*fields), F.struct(*[F.col(c) for c in order])).alias("_row")
    else:
        chosen = F.first(F.struct(*fields)).alias("_row")
    picked = df.groupBy(*keys).agg(chosen, *extra_aggs)
    extra_names = [c for c in picked.columns if c not in keys and c != "_row"]
    cols = []
    for c in df.columns:
        if c in keys:
            cols.append(F.col(c))
        else:
            cols.append(F.col(f"_row._{payload.index(c)}").alias(c))
    return picked.select(*cols, *extra_names)


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = (), before_join: bool = False, gathered: bool = False) -> DataFrame:
    """Keep one row per key, as an upsert does to its source.

    Without ``order`` any row of the key may be kept (here: the largest, so runs
    repeat); with ``order`` a row that is latest by it. ``before_join`` groups by the
    keys' hash too. A join on the keys then shuffles both sides, and only so can
    adaptive execution split a key that many rows of the other side share. ``gathered`` is
    as in ``pick_per_key``.
    """
    if before_join:
        hashed = df.withColumn("_key_hash", F.xxhash64(*keys))
        return pick_per_key(hashed, [*keys, "_key_hash"], order).drop("_key_hash")
    return pick_per_key(df, keys, order, gathered=gathered)


def group_first(
    df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str] = (), count_as: str | None = None
) -> DataFrame:
    """One value per group: that of the first row by ``order`` descending (latest first).

    The picked value is kept even when it is NULL. ``count_as`` adds the group's
    line count.
    """
    extra = [F.count(F.lit(1)).alias(count_as)] if count_as else []
    base = df.select(*keys, *order, value)
    picked = pick_per_key(base, keys, order, extra)
    return picked.select(*keys, value, *([count_as] if count_as else []))


def duplicate_keys(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Keys that occur more than once, with their line count and distinct values.

    ``distinct_values`` counts NULL as one value. Two aggregations with map-side
    combining: (key, value) first, then key.
    """
    keys = list(keys)
    per_value = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_value.groupBy(*keys)
        .agg(F.sum("_n").alias("lines"), F.count(F.lit(1)).alias("distinct_values"))
        .filter(F.col("lines") > 1)
    )
