"""File outputs: any Spark data source, a save mode and at most one partition column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAVE_MODES = {
    "append": "append",
    "overwrite": "overwrite",
    "ignore": "ignore",
    "errorifexists": "errorifexists",
    "error": "errorifexists",
}


def parse_save_mode(mode: str) -> str:
    """A file save mode, matched without regard to case; unknown names raise."""
    key = (mode or "").strip().lower()
    if key not in SAVE_MODES:
        raise ValueError(f"unsupported save mode {mode!r}; use one of append, overwrite, ignore, errorifexists")
    return SAVE_MODES[key]


def cluster_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Gather rows with near values of ``columns``, in their order, so files and row groups hold narrow ranges.

    A value that many rows share is spread over several tasks by the rows' other columns.
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"cluster columns {missing} not in {df.columns}")
    # Maps can't be hashed.
    rest = [c for c, kind in df.dtypes if "map<" not in kind]
    return df.repartitionByRange(*columns, F.xxhash64(*rest)).sortWithinPartitions(*columns)


def write_file(
    df: DataFrame,
    path: str,
    fmt: str | None = None,
    mode: str = "errorifexists",
    partition: str | None = None,
    options: Mapping[str, str] | None = None,
    cluster: Sequence[str] = (),
) -> None:
    """Write ``df`` to ``path`` in ``fmt`` (JSON when not named).

    ``overwrite`` replaces everything the folder holds, partitions included;
    ``append`` adds files, so a rerun duplicates rows; ``ignore`` does nothing
    when the folder exists; ``errorifexists`` fails when it does. The folder is
    never created beforehand, so ``ignore`` writes on the first run. No other
    options are implied: CSV is written with commas and no header unless options
    say otherwise. With ``cluster``, rows are ordered by these columns inside each
    partition, so a filter on them skips most row groups of Parquet or ORC files.
    """
    if partition and partition not in df.columns:
        raise ValueError(f"partition column {partition!r} not in {df.columns}")
    if cluster:
        df = cluster_rows(df, [*([partition] if partition else []), *cluster])
    writer = df.write.format(fmt or "json").mode(parse_save_mode(mode)).options(**dict(options or {}))
    if partition:
        writer = writer.partitionBy(partition)
    writer.save(path)
