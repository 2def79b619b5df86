"""Validity intervals from periodic snapshots (gaps and islands).

Each key has at most one value per period, so a key's window holds at most one
row per period: the per-key sort is bounded by the number of periods, not by the
data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(
    df: DataFrame, keys: Sequence[str], period: str, value: str, start: str = "valid_from", end: str = "valid_to"
) -> DataFrame:
    """Runs of consecutive periods in which a key keeps the same value.

    ``df`` holds one row per (key, period). A run ends at a missing period or a
    different value (NULL equals NULL here). One row per run: keys, ``start``,
    ``end`` and the value.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(period)
    prev_period = F.lag(period).over(w)
    prev_value = F.lag(value).over(w)
    breaks = (
        prev_period.isNull()
        | (F.col(period) != prev_period + 1)
        | ~F.col(value).eqNullSafe(prev_value)
    )
    runs = df.withColumn("_new", breaks.cast("int")).withColumn(
        "_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return runs.groupBy(*keys, "_run").agg(
        F.min(period).alias(start), F.max(period).alias(end), F.first(value).alias(value)
    ).drop("_run")
