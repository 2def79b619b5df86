"""Continuous dataflows over a landing folder of population files.

Files land in a folder as Parquet (one or more files per delivered file); each
job reads the folder with Structured Streaming and records its progress in a
checkpoint folder, so a restart neither loses nor repeats files:

* ``start_tag_filter`` keeps the tagged per-sex lines.
* ``start_upsert`` keeps every line; ``read_current`` gives the latest one of each key,
  whatever the order in which files were picked up.
* ``start_total_check`` compares each file's totals with the sum of their parts, also when its
  lines come in several batches, and ``start_revised_check`` does so before and after a year's
  revision. Counts stay in Spark's state store and only what is wrong is written, so
  ``read_violations`` and ``read_revised_violations`` read little.
* ``start_current_points`` keeps the latest value of every series point in Spark's state
  store and appends what each batch changes; ``read_current_points`` reads the values.

The state store is on the executors' disks (``STATE_ON_DISK``), since it grows with all files
that ever landed and not with a batch.

The first two append through Spark's file sink, which commits each micro-batch exactly
once. The sink recognises its batches by number, so every checkpoint writes to a
folder of its own under the job's output folder, and ``read_appended`` reads them all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.parsing import lenient_int
from ledgerflow.operators.fields import add_fields
from ledgerflow.operators.joins import any_null
from ledgerflow.operators.keys import dedup_by_key
from ledgerflow.operators.pivot import pivot_columns
from ledgerflow.plans.audit import TOTAL_COLUMNS, differs_from_parts
from ledgerflow.plans.reports import current_points, judge_revisions, merge_points, revision_cells, revision_status
from ledgerflow.sinks.tables import append_table, child_folders, folder_id, inspect_table, read_keyed_table

_COUNTS = {"fichero": "string", "yr": "int", "provincia": "string", "municipio": "string", "sexo": "string", "total": "string"}
LINE_KEY = ("yr", "provincia", "municipio", "sexo")
_STATE = "spark.sql.streaming.stateStore"
#: Session settings that new streams start with. Spark's default store holds all groups, twice, in the
#: executors' memory and copies them in every batch. A checkpoint made with another store keeps that one.
STATE_ON_DISK = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.trackTotalNumberOfRows": "false",
}
YEAR_GROUP = ("yr", "provincia", "municipio")
FILE_GROUP = ("fichero", *YEAR_GROUP)


def read_landing(
    spark: SparkSession, landing: str, schema: T.StructType | str, max_files: int | None = None
) -> DataFrame:
    """The landing folder as a stream of lines, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(landing)


def tag_and_filter(lines: DataFrame) -> DataFrame:
    """Tag lines with their domain and keep the per-sex ones (exact label, NULL dropped)."""
    tagged = add_fields(lines, [("domain", "'demography'")])
    return tagged.filter(F.col("sexo") != "Ambos sexos").select(
        "yr", "provincia", "municipio", "sexo", "total", "fichero", "domain"
    )


def _start(spark: SparkSession, writer, trigger: str, name: str | None = None) -> StreamingQuery:
    """Start a stream with its state on disk; the session's own settings stay as they were."""
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if trigger == "available_now" else writer.trigger(processingTime=trigger)
    own = spark.conf.getAll
    try:
        for key, value in STATE_ON_DISK.items():
            spark.conf.set(key, value)
        return writer.start()  # the stream takes a copy of the settings
    finally:
        for key in STATE_ON_DISK:
            spark.conf.set(key, own[key]) if key in own else spark.conf.unset(key)


def _append(rows: DataFrame, out_dir: str, checkpoint: str, trigger: str, name: str | None = None) -> StreamingQuery:
    """Start appending a stream's rows to the folder of its checkpoint under ``out_dir``."""
    folder = f"{out_dir.rstrip('/')}/stream-{folder_id(rows.sparkSession, checkpoint)}"
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", folder)
    return _start(rows.sparkSession, writer.outputMode("append"), trigger, name)


def read_appended(spark: SparkSession, out_dir: str, schema: T.StructType | str) -> DataFrame:
    """What all streams have appended under ``out_dir`` so far; no rows before the first batch."""
    rows = spark.createDataFrame([], schema)
    for name in child_folders(spark, out_dir):
        if name.startswith("stream-"):
            rows = rows.unionByName(spark.read.schema(schema).parquet(f"{out_dir.rstrip('/')}/{name}"))
    return rows


def start_tag_filter(
    spark: SparkSession,
    landing: str,
    schema: T.StructType | str,
    out_dir: str,
    checkpoint: str,
    trigger: str = "available_now",
    max_files: int | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append the tagged per-sex lines of every landed file under ``out_dir``."""
    return _append(tag_and_filter(read_landing(spark, landing, schema, max_files)), out_dir, checkpoint, trigger, name)


def latest_lines(lines: DataFrame, keys: Sequence[str], order: str = "recibido") -> DataFrame:
    """One line per key per file, then the latest file per key.

    Lines with a NULL key part never match a stored row, so they are kept once
    per file and key; the other keys keep the line of their latest file.
    """
    keys = list(keys)
    # Gathered by key once for both steps.
    per_file = dedup_by_key(lines.repartition(*keys), [*keys, "fichero"], gathered=True)
    keyed = dedup_by_key(per_file.filter(~any_null(keys)), keys, order=[order], gathered=True)
    return keyed.unionByName(per_file.filter(any_null(keys)))


def start_upsert(
    spark: SparkSession,
    landing: str,
    schema: T.StructType | str,
    out_dir: str,
    checkpoint: str,
    trigger: str = "available_now",
    max_files: int | None = None,
) -> StreamingQuery:
    """Append every landed line under ``out_dir``, from where ``read_current`` takes the latest."""
    return _append(read_landing(spark, landing, schema, max_files), out_dir, checkpoint, trigger)


def read_current(
    spark: SparkSession, out_dir: str, schema: T.StructType | str, keys: Sequence[str] = LINE_KEY, order: str = "recibido"
) -> DataFrame:
    """The keyed table as of now: the latest line of each key over all streams into ``out_dir``."""
    return latest_lines(read_appended(spark, out_dir, schema), keys, order)


def _start_check(
    lines: DataFrame, keys: Sequence[str], cells: Sequence[Column], wrong: Column, out_dir: str, checkpoint: str, trigger: str
) -> StreamingQuery:
    """Keep the ``cells`` of every group in the state store, and append those of ``wrong`` groups under ``out_dir``.

    Cells are maxima, so the largest ones stored of a group are its latest. A group that gets
    lines in a later batch too is appended even if nothing is wrong, since it may have been before.
    """
    owner = folder_id(lines.sparkSession, checkpoint)
    lines = lines.withColumn("_batch_time", F.current_timestamp())  # the same throughout a batch
    groups = lines.groupBy(*keys).agg(*cells, (F.min("_batch_time") < F.max("_batch_time")).alias("_again"))

    def keep(changed: DataFrame, batch: int) -> None:
        found = changed.where(F.col("_again") | F.coalesce(wrong, F.lit(False))).drop("_again")
        append_table(changed.sparkSession, found, None, out_dir, run_id=f"{owner}-{batch}")

    writer = groups.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(keep)
    return _start(lines.sparkSession, writer, trigger)


def _read_check(spark: SparkSession, out_dir: str, keys: Sequence[str], cells: Sequence[Column]) -> DataFrame:
    """The latest cells of every group stored by ``_start_check``; no rows before the first batch."""
    if inspect_table(spark, out_dir).current_path is None:
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in _COUNTS.items())).groupBy(*keys).agg(*cells)
    stored = read_keyed_table(spark, out_dir)
    return stored.groupBy(*keys).agg(*[F.max(c).alias(c) for c in stored.columns if c not in keys])


def _file_cells() -> list[Column]:
    return pivot_columns("sexo", lenient_int("total"), TOTAL_COLUMNS)


def _file_is_wrong() -> Column:
    return differs_from_parts(*map(F.col, TOTAL_COLUMNS.values()))


def start_total_check(
    spark: SparkSession,
    landing: str,
    schema: T.StructType | str,
    out_dir: str,
    checkpoint: str,
    trigger: str = "available_now",
    max_files: int | None = None,
) -> StreamingQuery:
    """Check the totals of every landed file against their parts; ``read_violations`` reads what is found.

    All lines of a file must land in the same stream, in any number of parts.
    """
    lines = read_landing(spark, landing, schema, max_files).select(*_COUNTS)
    return _start_check(lines, FILE_GROUP, _file_cells(), _file_is_wrong(), out_dir, checkpoint, trigger)


def read_violations(spark: SparkSession, out_dir: str) -> DataFrame:
    """The total-versus-parts violations of all files landed so far, each file checked on its own lines."""
    return _read_check(spark, out_dir, FILE_GROUP, _file_cells()).filter(_file_is_wrong())


def start_revised_check(
    spark: SparkSession,
    landing: str,
    schema: T.StructType | str,
    out_dir: str,
    checkpoint: str,
    trigger: str = "available_now",
    max_files: int | None = None,
) -> StreamingQuery:
    """Check every year's totals before and after its revision; ``read_revised_violations`` reads what is found.

    A year's file and its revision must land in the same stream, in any order.
    """
    lines = read_landing(spark, landing, schema, max_files).select(*_COUNTS)
    return _start_check(lines, YEAR_GROUP, revision_cells(), revision_status().isNotNull(), out_dir, checkpoint, trigger)


def read_revised_violations(spark: SparkSession, out_dir: str) -> DataFrame:
    """Which violations the revisions landed so far have closed, raised or left open."""
    return judge_revisions(_read_check(spark, out_dir, YEAR_GROUP, revision_cells()))


def start_current_points(
    spark: SparkSession,
    landing: str,
    schema: T.StructType | str,
    out_dir: str,
    checkpoint: str,
    trigger: str = "available_now",
    max_files: int | None = None,
) -> StreamingQuery:
    """Keep the latest value of every series point current under ``out_dir`` as deliveries land.

    The state store holds one row per point, so a batch costs what it brings, and a
    delivery that adds nothing new changes nothing. A batch is appended as a run of its
    own, which replaces itself when a restart repeats it.
    """
    owner = folder_id(spark, checkpoint)

    def keep(changed: DataFrame, batch: int) -> None:
        append_table(changed.sparkSession, changed, None, out_dir, run_id=f"{owner}-{batch}")

    points = current_points(read_landing(spark, landing, schema, max_files))
    writer = points.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(keep)
    return _start(spark, writer, trigger)


def read_current_points(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest value of every series point, as of the last finished batch."""
    return merge_points(read_keyed_table(spark, out_dir))
