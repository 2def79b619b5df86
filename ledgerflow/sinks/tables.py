"""Tables: Parquet folders published under SQL names.

A table can be written in three ways.

* ``overwrite_table`` replaces all rows, as the audit jobs store their findings.
* ``append_table`` adds rows. They are checked against the stored schema first: an
  extra column or a different type is rejected before anything is written, a
  missing column is filled with NULL. With a run id they get a partition of their
  own, so an append that is repeated after a stop replaces its rows.
* ``upsert_table`` merges rows by key.

All three work on one layout, so they can follow each other on the same table.
Without a transactional table format, a merge or a replacement cannot rewrite the
files it may be reading. It writes a complete new *version* folder
``<path>/_vNNNNNNNN[_<run id>]`` and then points the SQL name at it; an append adds
files to the newest version. The SQL name is a view, so one catalog command replaces
it and it resolves at every moment. A version is complete once Spark's job commit has
written its ``_SUCCESS`` marker; readers by name see the old or the new version,
never a mix. A stopped write leaves at most an incomplete version, which later runs
skip. Nothing is ever deleted: older versions stay until an operator removes them.
Folders starting with ``_`` are invisible to Spark's file listing, so plain Parquet
data already at ``<path>`` serves as the first version of a table.

The design assumes one writer per table at a time. Two writers that start from
the same version both try to create the same next version folder; the second
fails instead of overwriting the first, so a conflicting upsert is never lost
silently.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.joins import conform, merge_by_key, merge_in_one_pass
from ledgerflow.operators.keys import dedup_by_key

log = logging.getLogger(__name__)

_VERSION = re.compile(r"^_v(\d{8})(?:_([A-Za-z0-9_-]+))?$")
_RUN_ID = re.compile(r"^[A-Za-z0-9_-]+$")
_RUN = "_run"
_SCHEMA = "_schema"
_STORED_AT = "Rows stored at "
_BUCKETED = "__bucketed_"
# Tables are written anew by every upsert, so their size counts more than the time to pack them.
_COMPRESSION = "zstd"


def quote_name(name: str) -> str:
    """A table name quoted for SQL, part by part."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything exists at ``path`` (on any Hadoop-compatible file system)."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _children(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [(s.getPath().getName(), bool(s.isDirectory())) for s in fs.listStatus(p)]


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``, sorted; none if it does not exist."""
    return sorted(name for name, is_folder in _children(spark, path) if is_folder)


def folder_id(spark: SparkSession, folder: str) -> str:
    """An id made on the first call for ``folder`` and kept in it.

    Names the runs that keep their progress in the folder apart from all others.
    """
    fs, p = _fs(spark, folder)
    prefix = "_id-"
    found = [name for name, _ in _children(spark, folder) if name.startswith(prefix)]
    if not found:
        found = [prefix + uuid.uuid4().hex[:12]]
        fs.mkdirs(p)
        _, marker = _fs(spark, f"{folder.rstrip('/')}/{found[0]}")
        fs.create(marker, True).close()
    return min(found).removeprefix(prefix)


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds visible data files or partition folders."""
    return any("=" in name or not name.startswith(("_", ".")) for name, _ in _children(spark, path))


def _rows(spark: SparkSession, location: str) -> DataFrame:
    """The rows stored in a version's folder, without the partitions of their runs."""
    kept = f"{location.rstrip('/')}/{_SCHEMA}"
    if path_exists(spark, kept):
        schema = spark.read.parquet(kept).schema
        return spark.read.schema(schema).parquet(location).select([F.col(f"`{c}`") for c in schema.names if c != _RUN])
    rows = spark.read.parquet(location)
    return rows.drop(_RUN) if _has_runs(spark, location) else rows


def _partition(spark: SparkSession, location: str) -> str | None:
    """The column whose values have a folder each at ``location``."""
    return next((name.partition("=")[0] for name in child_folders(spark, location) if "=" in name), None)


def _has_runs(spark: SparkSession, location: str) -> bool:
    return _partition(spark, location) == _RUN


def _write_partitioned(spark: SparkSession, df: DataFrame, location: str, partition: str) -> None:
    """Write one folder per value of a column, and beside them the schema, which folder names can't tell."""
    if not path_exists(spark, f"{location}/{_SCHEMA}"):
        df.limit(0).write.mode("errorifexists").parquet(f"{location}/{_SCHEMA}")
    df.write.mode("append").option("compression", _COMPRESSION).partitionBy(partition).parquet(location)


@dataclass
class Version:
    number: int
    run_id: str | None
    path: str
    complete: bool


@dataclass
class TableState:
    """What a keyed table's folder holds."""

    path: str
    plain_data: bool
    versions: list[Version] = field(default_factory=list)

    @property
    def latest(self) -> Version | None:
        done = [v for v in self.versions if v.complete]
        return max(done, key=lambda v: v.number) if done else None

    @property
    def current_path(self) -> str | None:
        """Folder of the newest complete copy, or None when there is no table."""
        if self.latest is not None:
            return self.latest.path
        return self.path if self.plain_data else None

    @property
    def interrupted(self) -> list[Version]:
        """Versions that were started after the newest complete copy and never committed."""
        floor = self.latest.number if self.latest else 0
        return [v for v in self.versions if not v.complete and v.number > floor]

    @property
    def next_number(self) -> int:
        return max((v.number for v in self.versions), default=0) + 1


def inspect_table(spark: SparkSession, path: str) -> TableState:
    """List a keyed table's versions; a missing path is a table that does not exist."""
    versions = []
    plain = False
    for name, is_dir in _children(spark, path):
        m = _VERSION.match(name)
        if m and is_dir:
            vpath = f"{path.rstrip('/')}/{name}"
            versions.append(Version(int(m.group(1)), m.group(2), vpath, path_exists(spark, f"{vpath}/_SUCCESS")))
        elif not name.startswith(("_", ".")):
            plain = True
    return TableState(path, plain, sorted(versions, key=lambda v: v.number))


def _described(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}").where("col_name IN ('Type', 'Location', 'Comment')")
    return {r.col_name: r.data_type for r in rows.collect()}


def _location(described: dict[str, str]) -> str | None:
    if described.get("Comment", "").startswith(_STORED_AT):
        return described["Comment"].removeprefix(_STORED_AT)
    return described.get("Location")


def table_location(spark: SparkSession, name: str) -> str | None:
    """The storage location that a registered table, or a name published here, reads."""
    return _location(_described(spark, name))


def _is_partitioned(spark: SparkSession, name: str) -> bool:
    return any(c.isPartition for c in spark.catalog.listColumns(name))


def refresh_table(spark: SparkSession, name: str) -> None:
    """Make reads by name see what the folder holds now (new files and partitions)."""
    if _is_partitioned(spark, name):
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def _columns_ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema.fields)


def register_table(
    spark: SparkSession, name: str, path: str, fmt: str = "parquet", schema: T.StructType | None = None
) -> bool:
    """Publish ``path`` as table ``name`` unless the name exists; True when registered.

    The table is external: dropping the name never deletes the data. Partition
    folders are discovered so a partitioned path reads whole. Passing the schema
    of unpartitioned data spares a pass over the files' footers.
    """
    if spark.catalog.tableExists(name):
        return False
    columns = f"({_columns_ddl(schema)}) " if schema is not None else ""
    spark.sql(f"CREATE TABLE {quote_name(name)} {columns}USING {fmt} LOCATION {_sql_string(path)}")
    refresh_table(spark, name)
    return True


def _local_form(path: str) -> str:
    return re.sub(r"^file:(//)?", "", path).rstrip("/")


def _point_name_at(spark: SparkSession, name: str, location: str, root: str, schema: T.StructType, grown: bool = False) -> None:
    """Publish a version under the table's name, unless that reads something outside the table's folder.

    ``grown`` tells that rows were added to a version that had some. A view on it finds them by itself.
    """
    if spark.catalog.tableExists(name):
        found = _described(spark, name)
        if grown and found.get("Comment") == _STORED_AT + location:
            return
        current, base = _local_form(_location(found) or ""), _local_form(root)
        if current != base and not current.startswith(base + "/"):
            log.warning("table %s points at %s, outside %s; name left unchanged", name, current, root)
            return
    publish(spark, name, location, schema)


def _table_root(location: str) -> tuple[str, bool]:
    """The folder of the table that a name's location belongs to, and whether the name reads only a part of it."""
    location = _local_form(location)
    found = re.fullmatch(r"(.*?)/_v\d{8}[^/]*(/.+)?", location)
    return (found[1], found[2] is not None) if found else (location, False)


def check_not_nested(spark: SparkSession, name: str | None, path: str) -> None:
    """Refuse a table path inside another registered table's folder, or around one.

    Overwriting the outer folder would delete the inner table.
    """
    target = _local_form(path)
    *database, own = (name or "").replace("`", "").lower().split(".")
    if database and database[-1] != spark.catalog.currentDatabase().lower():
        own = ""
    for table, location in table_locations(spark).items():
        if own and (table.lower() == own or table.lower().startswith(f"{own}{_BUCKETED}")):
            continue
        other, is_part = _table_root(location)
        if target == other and is_part:
            continue
        if target == other or target.startswith(other + "/") or other.startswith(target + "/"):
            raise ValueError(f"table path {path} would nest with table {table} at {other}")


def table_locations(spark: SparkSession) -> dict[str, str]:
    """Storage locations of the current database's tables, from one catalog command."""
    found = {}
    for row in spark.sql("SHOW TABLE EXTENDED LIKE '*'").collect():
        if row["isTemporary"]:
            continue
        m = re.search(rf"^(?:Location: |Comment: {_STORED_AT})(.+)$", row["information"] or "", re.M)
        if m:
            found[row["tableName"]] = m.group(1).strip()
    return found


def publish(spark: SparkSession, name: str, location: str, schema: T.StructType) -> None:
    """Make ``name`` read the columns of ``schema`` from the data at ``location``, whatever it read before.

    The name is a view, replaced in one catalog command. A name registered as an external
    table stays one if its columns do. If they change, it is dropped to become a view, and
    only then is the name briefly absent. Managed tables and other views are never replaced.
    """
    if spark.catalog.tableExists(name):
        found = _described(spark, name)
        if found["Type"] == "EXTERNAL":
            if spark.table(name).schema.simpleString() == schema.simpleString():
                spark.sql(f"ALTER TABLE {quote_name(name)} SET LOCATION {_sql_string(location)}")
                refresh_table(spark, name)
                return
            spark.sql(f"DROP TABLE {quote_name(name)}")
        elif not found.get("Comment", "").startswith(_STORED_AT):
            raise ValueError(f"{name} is neither an external table nor published here, so it can't be pointed elsewhere")
    columns = ", ".join(quote_name(f.name) if "." not in f.name else f"`{f.name}`" for f in schema.fields)
    # Where no partition has rows yet, the stored schema serves as an empty table.
    files = "parquet.`" + (location if has_data(spark, location) else f"{location}/{_SCHEMA}").replace("`", "``") + "`"
    spark.sql(f"CREATE OR REPLACE VIEW {quote_name(name)} COMMENT {_sql_string(_STORED_AT + location)} AS SELECT {columns} FROM {files}")


def new_version_path(spark: SparkSession, path: str, run_id: str | None = None) -> str:
    """The folder for the next version of the table at ``path``, named after its run if that has an id."""
    if run_id is not None and not _RUN_ID.match(run_id):
        raise ValueError(f"run id {run_id!r} may only hold letters, digits, '_' and '-'")
    return f"{path.rstrip('/')}/_v{inspect_table(spark, path).next_number:08d}" + (f"_{run_id}" if run_id else "")


def _check_committed(spark: SparkSession, location: str) -> None:
    """Fail unless Spark has marked a version's files as complete.

    Readers skip a version without the marker, so its rows would be lost silently, for
    instance where ``mapreduce.fileoutputcommitter.marksuccessfuljobs`` is off.
    """
    if not path_exists(spark, f"{location}/_SUCCESS"):
        raise RuntimeError(f"the write of {location} ended without its _SUCCESS marker; the table keeps its earlier version")


def overwrite_table(
    spark: SparkSession, df: DataFrame, path: str, name: str | None = None, run_id: str | None = None, partition: str | None = None
) -> DataFrame:
    """Replace the table stored at ``path``, also with rows read from it, and publish it as ``name``.

    With ``partition``, a column, each of its values gets a folder. Tables with a name can't have one.
    """
    if name and partition:
        raise ValueError(f"table {name} can't be partitioned by {partition}")
    check_not_nested(spark, name, path)
    location = new_version_path(spark, path, run_id)
    if partition:
        _write_partitioned(spark, df, location, partition)
    else:
        df.write.mode("errorifexists").parquet(location)
    _check_committed(spark, location)
    if name:
        publish(spark, name, location, df.schema)
    return _rows(spark, location)


def restore_table(spark: SparkSession, path: str, version: int, name: str | None = None, run_id: str | None = None) -> DataFrame:
    """Undo all that was written after ``version``: its rows become the table's newest version.

    Later versions stay listed. A restore that is stopped leaves the table as it was.
    """
    return overwrite_table(spark, read_keyed_table(spark, path, version), path, name, run_id)


def _types_differ(a: T.DataType, b: T.DataType) -> bool:
    return a.simpleString() != b.simpleString()


def conform_append(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Shape ``df`` like a stored table for an append, or raise.

    Extra columns and differing types are rejected; missing columns are filled
    with NULL; columns are put in the table's order.
    """
    stored = {f.name: f.dataType for f in schema.fields}
    extra = [c for c in df.columns if c not in stored]
    if extra:
        raise ValueError(f"append to {name}: columns {extra} are not in the table")
    wrong = [c for c in df.columns if _types_differ(df.schema[c].dataType, stored[c])]
    if wrong:
        raise ValueError(
            f"append to {name}: types differ for {[(c, df.schema[c].dataType.simpleString(), stored[c].simpleString()) for c in wrong]}"
        )
    return df.select(
        *[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def stored_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """Schema of the table's current data at ``path``, or None when nothing is stored there."""
    current = inspect_table(spark, path).current_path
    return None if current is None else _rows(spark, current).schema


def append_table(
    spark: SparkSession, df: DataFrame, name: str | None, path: str, run_id: str | None = None, partition: str | None = None
) -> DataFrame:
    """Append rows to the table at ``path``, creating it if absent; register ``name``.

    The schema is checked before anything is written. A rerun appends the rows again, unless
    it has a ``run_id``: the rows of a run are one partition, which a rerun replaces. For
    that, rows stored before the first run with an id are copied once. ``partition`` is as in
    ``overwrite_table`` and excludes a run id.
    """
    if run_id is not None and not _RUN_ID.match(run_id):
        raise ValueError(f"run id {run_id!r} may only hold letters, digits, '_' and '-'")
    if partition and (name or run_id):
        raise ValueError(f"an append partitioned by {partition} can have neither a table name nor a run id")
    check_not_nested(spark, name, path)
    location, schema = inspect_table(spark, path).current_path, stored_schema(spark, path)
    rows = df if schema is None else conform_append(df, schema, name or path)
    grown = location is not None and has_data(spark, location)
    held = _partition(spark, location) if location else partition
    if held != partition and (partition or held != _RUN):
        raise ValueError(f"the table at {path} is partitioned by {held}, so rows can't be appended by {partition}")
    if partition:
        location = location or new_version_path(spark, path)
        _write_partitioned(spark, rows, location, partition)
        _check_committed(spark, location)
    elif run_id is None and (location is None or not _has_runs(spark, location)):
        location = location or path
        rows.write.mode("append").option("compression", _COMPRESSION).parquet(location)
    else:
        if _RUN in rows.columns:
            raise ValueError(f"append to {name or path}: the column name {_RUN} is reserved")
        # "run-" keeps ids from being read as numbers.
        rows = rows.withColumn(_RUN, F.lit(f"run-{run_id or uuid.uuid4().hex}"))
        if location is not None and _has_runs(spark, location):
            writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", _COMPRESSION)
            writer.partitionBy(_RUN).parquet(location)
        else:
            if location is not None:
                rows = _rows(spark, location).withColumn(_RUN, F.lit("earlier")).unionByName(rows)
            location, grown = new_version_path(spark, path), False
            _write_partitioned(spark, rows, location, _RUN)
            _check_committed(spark, location)
    if name:
        _point_name_at(spark, name, location, path, rows.drop(_RUN).schema, grown)
    return _rows(spark, location)


def table_versions(spark: SparkSession, path: str) -> DataFrame:
    """The stored versions of a table: number, run id, whether complete, and rows if so.

    Version 0 stands for plain Parquet data stored at ``path`` before the first
    version. Rows are counted from the files' footers. For audits and for choosing
    which versions to retain.
    """
    state = inspect_table(spark, path)
    plain = [Version(0, None, state.path, True)] if state.plain_data else []
    listed = spark.createDataFrame([], "version int, run_id string, complete boolean, row_count bigint")
    for v in plain + state.versions:
        rows = F.count(F.lit(1)) if v.complete else F.lit(None).cast("bigint")
        files = spark.read.parquet(v.path) if v.complete else spark.range(1)
        listed = listed.unionByName(
            files.select(F.lit(1)).agg(rows.alias("row_count")).select(
                F.lit(v.number).alias("version"), F.lit(v.run_id).cast("string").alias("run_id"),
                F.lit(v.complete).alias("complete"), "row_count",
            )
        )
    return listed


def read_keyed_table(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The newest complete version of a keyed table, or the complete version numbered ``version``.

    Version 0 is plain Parquet data stored at ``path`` before the first upsert.
    """
    state = inspect_table(spark, path)
    if version is None:
        current = state.current_path
    elif version == 0:
        current = path if state.plain_data else None
    else:
        found = [v.path for v in state.versions if v.number == version and v.complete]
        current = found[0] if found else None
    if current is None:
        raise FileNotFoundError(f"no complete table data at {path}" + (f" for version {version}" if version else ""))
    return _rows(spark, current)


def check_keys(columns: Sequence[str], keys: Sequence[str] | None, what: str) -> list[str]:
    """Validate a key list against a dataset's columns."""
    if not keys or isinstance(keys, str):
        raise ValueError(f"{what}: primary_key must be a non-empty list of column names")
    missing = [k for k in keys if k not in columns]
    if missing:
        raise ValueError(f"{what}: key columns {missing} are not in the dataset {list(columns)}")
    return list(keys)


def _stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a staging folder made for this call and read it back.

    The merge's source comes out of a deduplicating aggregate; read back from
    files it reaches the join through a plain shuffle, which lets adaptive
    execution split a hot target key. It also cuts the source's lineage.
    """
    df.write.mode("errorifexists").option("compression", _COMPRESSION).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that the caller itself has made in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def upsert_table(
    spark: SparkSession,
    source: DataFrame,
    name: str,
    path: str,
    keys: Sequence[str],
    run_id: str | None = None,
    newer: str | None = None,
    deduplicate: bool = True,
    buckets: int | None = None,
    bucket_by: Sequence[str] | None = None,
) -> DataFrame:
    """Merge ``source`` into the keyed table at ``path`` and publish it as ``name``.

    The source keeps one row per key (NULL counting as a value). The first upsert
    stores it as the table. Later upserts replace every stored row whose key
    parts are all non-NULL and equal to a source key, NULL values included, keep
    the other stored rows and add the unmatched source rows; nothing is deleted.
    Source columns are cast to the table's types; every table column must be in
    the source. ``run_id`` makes a rerun of the same upsert (after a stop) a
    no-op once it has committed. ``newer`` makes matches conditional on the
    source row not being older than the stored one. The
    deduplicated source is staged as files first, so that a hot key in the table can
    be split (see ``_stage``). ``run_id`` must be unique to the run: see ``folder_id``.

    ``buckets`` stores the table in that many buckets by key. Later upserts with the same number
    then shuffle their source once and the table not at all; nothing is staged. ``bucket_by``
    names the key columns that choose a row's bucket, all by default. Rows that share them stay
    together and so take less space, but one bucket must be able to hold them.
    """
    if not name:
        raise ValueError("upsert needs a table name")
    if not path:
        raise ValueError(f"upsert into {name} needs a path")
    keys = check_keys(source.columns, keys, f"upsert into {name}")
    by = check_keys(keys, bucket_by or keys, f"buckets of {name}")
    new_path = new_version_path(spark, path, run_id)
    check_not_nested(spark, name, path)
    state = inspect_table(spark, path)
    for v in state.interrupted:
        log.warning("table %s: skipping version %s left by an interrupted write", name, v.path)
    if run_id is not None and state.latest is not None and state.latest.run_id == run_id:
        log.info("table %s: run %s already committed as %s", name, run_id, state.latest.path)
        found = _rows(spark, state.latest.path)
        _point_name_at(spark, name, state.latest.path, path, found.schema)
        return found

    if buckets:
        source = source.repartition(buckets, *by)
    incoming = dedup_by_key(source, keys, gathered=bool(buckets)) if deduplicate else source
    current = state.current_path
    staged = None
    if current is None:
        merged = incoming
    else:
        target = _bucketed_rows(spark, name, state) if buckets else _rows(spark, current)
        check_keys(target.columns, keys, f"table {name}")
        incoming = conform(incoming, target.schema, f"source for {name}")
        if buckets:
            merged = merge_in_one_pass(target, incoming, keys, newer)
        else:
            staged = f"{path.rstrip('/')}/_source_{state.next_number:08d}_{uuid.uuid4().hex[:8]}"
            merged = merge_by_key(target, _stage(spark, incoming, staged), keys, newer)

    if buckets:
        _write_buckets(spark, merged, name, state, new_path, buckets, by, keys)
    else:
        merged.write.mode("errorifexists").option("compression", _COMPRESSION).parquet(new_path)
    _check_committed(spark, new_path)
    if buckets:
        # Only now, so that after a stop the table is still read by bucket.
        for v in state.interrupted + ([state.latest] if state.latest else []):
            spark.sql(f"DROP TABLE IF EXISTS {quote_name(_bucketed_name(name, v.number))}")
    _point_name_at(spark, name, new_path, path, merged.schema)
    if staged is not None:
        remove_own(spark, staged)
    return spark.read.schema(merged.schema).parquet(new_path)


def _bucketed_name(name: str, number: int) -> str:
    return f"{name}{_BUCKETED}{number}"


def _bucketed_rows(spark: SparkSession, name: str, state: TableState) -> DataFrame:
    """The table's current rows, read by bucket if the catalog knows their buckets."""
    held = _bucketed_name(name, state.latest.number) if state.latest else None
    if held and spark.catalog.tableExists(held) and _local_form(table_location(spark, held) or "") == _local_form(state.latest.path):
        return spark.table(held)
    return _rows(spark, state.current_path)


def _write_buckets(
    spark: SparkSession,
    rows: DataFrame,
    name: str,
    state: TableState,
    location: str,
    buckets: int,
    by: Sequence[str],
    keys: Sequence[str],
) -> None:
    """Write a version in buckets. Only a catalog table knows of them, so each version has one, named after its number."""
    held = _bucketed_name(name, state.next_number)
    # Left by a table of the same name elsewhere, or by an upsert that stopped; its files stay.
    spark.sql(f"DROP TABLE IF EXISTS {quote_name(held)}")
    writer = rows.write.bucketBy(buckets, *by).sortBy(*keys).option("path", location).option("compression", _COMPRESSION)
    writer.format("parquet").saveAsTable(quote_name(held))
