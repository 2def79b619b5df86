"""Key joins that survive skewed and NULL keys.

A plain ``full_outer`` sort-merge join sends every row of one key to one task,
and Spark's adaptive skew handling cannot split a full outer join. Both joins
here are therefore decomposed into joins that it can split:

* matched pairs come from an inner (or left outer) join;
* unmatched rows, those with a NULL key part among them, come from anti joins
  against the other side's distinct keys, which are aggregated map-side before
  they shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def any_null(keys: Sequence[str]) -> Column:
    """True when any of the key columns is NULL."""
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def _distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The distinct keys, grouped together with their hash.

    Rows grouped by the keys alone would enter a join on them without another
    shuffle, and adaptive execution splits a hot key only where both inputs come
    straight from one.
    """
    return df.select(*keys, F.xxhash64(*keys).alias("_hash")).dropDuplicates().select(*keys)


def full_outer_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer equi-join on ``keys``, emitting each key column once.

    A pair is formed when every key part is non-NULL and equal; each left row
    pairs with every matching right row (repeated keys multiply). Rows without a
    partner appear once with the other side's columns NULL; key columns come from
    whichever side is present. Non-key column names must differ between sides.
    """
    keys = list(keys)
    l_rest = [c for c in left.columns if c not in keys]
    r_rest = [c for c in right.columns if c not in keys]
    clash = set(l_rest) & set(r_rest)
    if clash:
        raise ValueError(f"non-key columns appear on both sides: {sorted(clash)}")
    out_cols = keys + l_rest + r_rest

    def padded(df: DataFrame, missing: Sequence[str], source: DataFrame) -> DataFrame:
        nulls = [F.lit(None).cast(source.schema[c].dataType).alias(c) for c in missing]
        return df.select(*df.columns, *nulls).select(*out_cols)

    pairs = left.join(right, keys, "inner").select(*out_cols)
    l_lone = left.join(_distinct_keys(right, keys), keys, "left_anti")
    r_lone = right.join(_distinct_keys(left, keys), keys, "left_anti")
    return pairs.unionByName(padded(l_lone, r_rest, right)).unionByName(padded(r_lone, l_rest, left))


def conform(source: DataFrame, target_schema, what: str = "source") -> DataFrame:
    """Select the target's columns from ``source``, cast to the target's types.

    Every target column must be present in the source; extra source columns are
    ignored.
    """
    missing = [f.name for f in target_schema.fields if f.name not in source.columns]
    if missing:
        raise ValueError(f"{what} lacks target columns {missing}")
    return source.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target_schema.fields])


def merge_by_key(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    newer: str | None = None,
) -> DataFrame:
    """Upsert ``source`` into ``target`` by key and return the merged rows.

    ``source`` must hold at most one row per non-NULL key (deduplicate it first).
    A target row matches when every key part is non-NULL and equal to a source
    row's; a matched row takes the source row whole, NULL values included, and
    every copy of a repeated target row does. Unmatched target rows and unmatched
    source rows (NULL key parts included) stay. Nothing is deleted. With
    ``newer``, a match is only applied when the source's ``newer`` column is not
    older than the target's, so applying sources out of order converges to the
    same table.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("merge needs at least one key column")
    cols = target.columns
    src = conform(source, target.schema)
    rest = [c for c in cols if c not in keys]

    incoming = src.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in rest], F.lit(True).alias("_hit"))
    take = F.col("_hit").isNotNull()
    if newer is not None:
        take = take & (F.col(f"_new_{newer}") >= F.col(newer))
    updated = target.join(incoming, keys, "left").select(
        *[F.col(c) if c in keys else F.when(take, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in cols]
    )
    inserted = src.join(_distinct_keys(target, keys), keys, "left_anti").select(*cols)
    return updated.unionByName(inserted)


def merge_in_one_pass(target: DataFrame, source: DataFrame, keys: Sequence[str], newer: str | None = None) -> DataFrame:
    """The rows of ``merge_by_key``, for sides that are already partitioned alike by some of the keys.

    Both sides are read once and neither is shuffled. All rows of a key meet in one task;
    sides that are partitioned differently are shuffled whole.
    """
    # Spark sees that a union of the two is still partitioned only where columns of a stored table are renamed.
    names = {c: f"_{i}" for i, c in enumerate(target.columns)}
    parts, rest = [names[k] for k in keys], [name for c, name in names.items() if c not in keys]
    stored, added = (
        df.select(*[F.col(c).alias(name) for c, name in names.items()], F.lit(is_new).alias("_new"))
        for df, is_new in ((target, False), (conform(source, target.schema), True))
    )
    same_key = Window.partitionBy(*parts)
    found = F.first(F.when(F.col("_new"), F.struct("_new", *rest)), ignorenulls=True).over(same_key)
    both = stored.union(added).select("*", found.alias("_found"), F.min("_new").over(same_key).alias("_unknown"))
    take = F.col("_found").isNotNull() & ~any_null(parts)
    if newer is not None:
        take = take & (F.col(f"_found.{names[newer]}") >= F.col(names[newer]))
    return both.where(~F.col("_new") | F.col("_unknown") | any_null(parts)).select(
        *[
            (F.when(take & ~F.col("_new"), F.col(f"_found.{name}")).otherwise(F.col(name)) if name in rest else F.col(name)).alias(c)
            for c, name in names.items()
        ]
    )
