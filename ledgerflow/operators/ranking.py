"""Ranks within partitions and top-k per group.

``rank() OVER (PARTITION BY p ORDER BY v DESC)`` sorts a whole partition inside
one task; when one province holds a large share of the lines that task becomes
the job. ``rank_desc`` computes the same competition rank (1 + number of rows
with a strictly larger value) from counts instead. The values of a partition fall
into bands of similar size, at most a few thousand. A value's rank is the number of rows
in higher bands plus that of rows with larger values in its own band, so a large
partition is ranked by many tasks. The ranks travel back to the rows through a join
that adaptive execution can split.

``top_k`` keeps a window with ``row_number() <= k``; Spark inserts a
partial per-task limit before the shuffle for this pattern, so each task ships at
most ``k`` rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


BANDS_PER_DOUBLING = 64


def _band(value: str) -> Column:
    """A whole number that never falls as the value grows; NULL for NULL."""
    number = F.col(value).cast("double")
    size = F.floor(F.log2(F.abs(number) + 1) * BANDS_PER_DOUBLING)
    return F.when(number < 0, -size).otherwise(size)


def _rows_above(count: str, order: str, partition: Sequence[str]) -> Column:
    """Rows counted in ``count`` that come before this one, largest ``order`` first and NULL last."""
    before = Window.partitionBy(*partition).orderBy(F.col(order).desc_nulls_last())
    return F.coalesce(F.sum(count).over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def _null_safe(left: Sequence[str], right: Sequence[str]) -> list[Column]:
    return [F.col(a).eqNullSafe(F.col(b)) for a, b in zip(left, right, strict=True)]


def rank_desc(df: DataFrame, partition: Sequence[str], value: str, rank_col: str = "rank") -> DataFrame:
    """Add the competition rank of the numeric column ``value`` (largest first) within ``partition``.

    Equal values share a rank and leave gaps; repeated rows count separately.
    Rows whose value is NULL rank after all others, at 1 + the number of non-NULL
    rows. NULL partition values form one partition.
    """
    if not isinstance(df.schema[value].dataType, T.NumericType):
        raise ValueError(f"ranks need a numeric column, and {value!r} is {df.schema[value].dataType.simpleString()}")
    partition = list(partition)
    counts = df.groupBy(*partition, value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_band", _band(value))
    band = [*partition, "_band"]
    band_names = [f"_b{i}" for i in range(len(band))]
    bands = (
        counts.groupBy(*band)
        .agg(F.sum("_n").alias("_n"))
        .select(*[F.col(c).alias(n) for c, n in zip(band, band_names, strict=True)], "_n")
    )
    bands = bands.select(*band_names, _rows_above("_n", band_names[-1], band_names[:-1]).alias("_higher_bands"))
    within = counts.withColumn("_same_band", _rows_above("_n", value, band))
    on = [*partition, value]
    rank_names = [f"_r{i}" for i in range(len(on))]
    ranks = within.join(bands, _null_safe(band, band_names), "inner").select(
        *[F.col(c).alias(n) for c, n in zip(on, rank_names, strict=True)],
        (F.col("_higher_bands") + F.col("_same_band") + 1).cast("int").alias(rank_col),
    )
    return df.join(ranks, _null_safe(on, rank_names), "inner").select(*df.columns, rank_col)


def top_k(
    df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each partition by ``order``, numbered 1..k."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
