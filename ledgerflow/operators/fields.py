"""Row-wise dataflow steps: add fields, filter rows, rename a column.

Each step only extends the logical plan. Catalyst collapses consecutive
projections into one, pushes filters through added fields into the scan and runs
everything in one generated stage; nothing here touches Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FieldList = Sequence[tuple[str, str]] | Sequence[Mapping[str, str]]


def _pairs(fields: FieldList | None) -> Iterable[tuple[str, str]]:
    for f in fields or ():
        if isinstance(f, Mapping):
            yield f["name"], f["expression"]
        else:
            name, expression = f
            yield name, expression


def add_fields(df: DataFrame, fields: FieldList | None) -> DataFrame:
    """Add or replace columns from SQL expressions, in the listed order.

    Later fields see earlier ones (``a = a + 1`` then ``b = a * 10`` uses the new
    ``a``); a field named like an existing column replaces it in place. No fields
    returns the input unchanged.
    """
    for name, expression in _pairs(fields):
        df = df.withColumn(name, F.expr(expression))
    return df


def filter_rows(df: DataFrame, predicate: str | None = None) -> DataFrame:
    """Keep the rows for which a SQL predicate is TRUE (NULL drops the row).

    No predicate keeps every row.
    """
    if predicate is None:
        return df
    return df.filter(F.expr(predicate))


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename a column matched without regard to case; a missing name is a no-op."""
    for c in df.columns:
        if c.lower() == old.lower():
            return df.withColumnRenamed(c, new)
    return df
