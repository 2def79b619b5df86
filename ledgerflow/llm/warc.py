"""WARC archives as a Spark data source: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

Reading plans partitions from the file sizes, parses a record's headers first,
and decodes its payload only if the pushed-down predicates on the header columns
accept it. Writing gives each record its own gzip member, whose header holds the
member's length ("sl", skip lengths), so a reader can jump over a record
without decompressing it. Plain and other gzip archives are read too.

Files are reached through Arrow's file systems, by the path's scheme. A write
lists its files in a manifest when all tasks are done, so what a lost or repeated
task leaves behind is never read. A folder without a manifest is read whole.
"""

from __future__ import annotations

import base64
import binascii
import gzip
import io
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    StringStartsWith,
    WriterCommitMessage,
)

SCHEMA = "record_id string, record_type string, date string, target_uri string, payload_digest string, refers_to string, payload_bytes long, payload binary"
PARTITION_BYTES = 128 << 20
FILE_BYTES = 256 << 20
BATCH_BYTES = 8 << 20
_NAMES = [c.split()[0] for c in SCHEMA.split(", ")]
_ARROW = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string()) for n in _NAMES])
_MANIFEST = "_manifest-"
_HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEAD = 4096


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def _clean(value: str) -> str:
    """A header value without control characters, which would end the header early."""
    return "".join(c if c.isprintable() else "".join(f"%{b:02X}" for b in c.encode("utf-8", "replace")) for c in value)


def encode_record(row: dict) -> bytes:
    """One record as a gzip member with skip lengths. A NULL payload counts as empty, a NULL id gets a random one."""
    payload = row.get("payload") or b""
    revisit = row["record_type"] == "revisit"
    size = row.get("payload_bytes") if revisit else None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload) if size is None else size}\r\n\r\n".encode()
    block = http + (b"" if revisit else payload)
    values = dict(row, record_id=row.get("record_id") or uuid.uuid4().urn)
    if digest := row.get("payload_digest"):
        values["payload_digest"] = "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()
    for name in ("record_id", "refers_to"):
        values[name] = values.get(name) and f"<{values[name]}>"
    head = ["WARC/1.1", *(f"{h}: {_clean(values[n])}" for n, h in _HEADERS.items() if values.get(n) is not None)]
    head += [f"WARC-Profile: {_PROFILE}"] * revisit + ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    record = "\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    extra = b"sl" + struct.pack("<HII", 8, 12 + 12 + len(body) + 8, len(record))
    return struct.pack("<4sIBBH", b"\x1f\x8b\x08\x04", 0, 0, 255, len(extra)) + extra + body + struct.pack("<II", zlib.crc32(record), len(record))


def _parse_head(lines: Iterable[bytes]) -> dict[str, str]:
    found = {}
    for line in lines:
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if colon:
            found[name.strip().lower()] = value.strip()
    return found


def _row(head: dict[str, str]) -> dict:
    row = {name: head.get(header.lower()) for name, header in _HEADERS.items()}
    for name in ("record_id", "refers_to"):
        row[name] = row[name] and row[name].removeprefix("<").removesuffix(">")
    digest = row["payload_digest"] or ""
    if digest.startswith("sha1:") and len(digest) == 37:
        try:
            row["payload_digest"] = base64.b32decode(digest[5:]).hex()
        except binascii.Error:
            pass
    return row


def _with_payload(row: dict, block: bytes, content_type: str) -> dict:
    """Take the HTTP headers off the block; a revisit's payload is known by its length only."""
    if content_type.startswith("application/http"):
        head, _, block = block.partition(b"\r\n\r\n")
        length = _parse_head(head.split(b"\r\n")).get("content-length", "")
        if row["record_type"] == "revisit":
            return row | {"payload": None, "payload_bytes": int(length) if length.isdecimal() else None}
    return row | {"payload": block, "payload_bytes": len(block)}


def _read_plain(file: io.BufferedIOBase, accept: Callable[[dict], bool]) -> Iterator[dict]:
    while line := file.readline():
        if not line.strip():
            continue
        head = _parse_head(iter(lambda: file.readline().rstrip(b"\r\n"), b""))
        row, length = _row(head), int(head.get("content-length", 0))
        if accept(row):
            yield _with_payload(row, file.read(length), head.get("content-type", ""))
        else:
            file.seek(length, io.SEEK_CUR)


def _read_members(file: io.BufferedIOBase, accept: Callable[[dict], bool]) -> Iterator[dict]:
    """Members with skip lengths: only the first bytes of a record that isn't wanted are decompressed."""
    while start := file.read(24):
        size = struct.unpack_from("<I", start, 16)[0] - 24
        body, packed = zlib.decompressobj(-15), file.read(min(_HEAD, size))
        read = len(packed)
        text = body.decompress(packed)
        while b"\r\n\r\n" not in text and read < size:
            more = file.read(min(_HEAD, size - read))
            read += len(more)
            text += body.decompress(more)
        top, _, block = text.partition(b"\r\n\r\n")
        head = _parse_head(top.split(b"\r\n"))
        row = _row(head)
        if accept(row):
            block += body.decompress(file.read(size - read))
            yield _with_payload(row, block[: int(head["content-length"])], head.get("content-type", ""))
        else:
            file.seek(size - read, io.SEEK_CUR)


def read_records(file: io.BufferedIOBase, accept: Callable[[dict], bool] = lambda row: True) -> Iterator[dict]:
    """The records of an open archive whose header columns ``accept`` takes."""
    start = file.read(16)
    file.seek(0)
    if start[:4] == b"\x1f\x8b\x08\x04" and start[12:14] == b"sl":
        return _read_members(file, accept)
    return _read_plain(gzip.GzipFile(fileobj=file) if start[:2] == b"\x1f\x8b" else file, accept)


@dataclass
class _Files(InputPartition):
    paths: list[str]


@dataclass
class _Written(WriterCommitMessage):
    names: list[str] = field(default_factory=list)


def _keeps(row: dict, test: Filter) -> bool:
    value = row[test.attribute[0]]
    if isinstance(test, IsNotNull):
        return value is not None
    if isinstance(test, In):
        return value in test.value
    if isinstance(test, StringStartsWith):
        return value is not None and value.startswith(test.value)
    return value is not None and value == test.value


class WarcReader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path
        self.tests: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for test in filters:
            if isinstance(test, EqualTo | In | IsNotNull | StringStartsWith) and test.attribute[0] in _HEADERS:
                self.tests.append(test)
            else:
                yield test

    def partitions(self) -> list[InputPartition]:
        system, root = _open(self.path)
        info = system.get_file_info(root)
        files = [info] if info.is_file else [f for f in system.get_file_info(fs.FileSelector(root, recursive=True)) if f.is_file]
        manifests = [f for f in files if f.base_name.startswith(_MANIFEST)]
        if manifests:
            listed = {name for f in manifests for name in system.open_input_stream(f.path).read().decode().split()}
            files = [f for f in files if f.base_name in listed]
        groups, held = [_Files([])], 0
        for f in sorted((f for f in files if f.base_name.endswith((".warc", ".warc.gz"))), key=lambda f: f.path):
            if held and held + f.size > PARTITION_BYTES:
                groups.append(_Files([]))
                held = 0
            groups[-1].paths.append(f.path)
            held += f.size
        return groups

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        system, _ = _open(self.path)
        rows, held = [], 0
        for path in partition.paths:
            with io.BufferedReader(system.open_input_file(path), 1 << 20) as file:
                for row in read_records(file, lambda row: all(_keeps(row, t) for t in self.tests)):
                    rows.append(row)
                    held += 500 + len(row["payload"] or b"")
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _ARROW)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _ARROW)


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        system, root = _open(self.path)
        system.create_dir(root, recursive=True)
        done, file = _Written(), None
        for batch in iterator:
            for row in batch.to_pylist():
                if file is None:
                    done.names.append(f"{uuid.uuid4().hex}.warc.gz")
                    file = system.open_output_stream(f"{root}/{done.names[-1]}", compression=None)
                file.write(encode_record(row))
                if file.tell() > FILE_BYTES:
                    file.close()
                    file = None
        if file:
            file.close()
        return done

    def commit(self, messages: list[_Written | None]) -> None:
        system, root = _open(self.path)
        system.create_dir(root, recursive=True)
        with system.open_output_stream(f"{root}/{_MANIFEST}{uuid.uuid4().hex}") as file:
            file.write("\n".join(name for m in messages if m for name in m.names).encode())

    def abort(self, messages: list[_Written | None]) -> None:
        system, root = _open(self.path)
        for name in (name for m in messages if m for name in m.names):
            system.delete_file(f"{root}/{name}")


class WarcDataSource(DataSource):
    """``warc``: reads and appends WARC archives under ``path``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("WARC archives are only appended to; choose a new folder to replace one")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known to the session and let filters reach Python sources."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def with_revisits(payloads: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Records for ``id, target_uri, payload``, each repeated payload stored once.

    Of the rows with equal payloads of ``least_bytes`` or more, those with the
    largest id are responses and the others revisit it. Smaller payloads, and
    payloads of which no row has an id, are all responses. NULL payloads are empty.
    """
    payloads = payloads.select("id", "target_uri", F.coalesce("payload", F.lit(b"")).alias("payload"))
    payloads = payloads.withColumns({"payload_digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")})
    small, large = payloads.where(F.col("payload_bytes") < least_bytes), payloads.where(F.col("payload_bytes") >= least_bytes)
    # Grouping by the digest's hash too makes the join shuffle both inputs, and only then can
    # adaptive execution split a payload that many rows share over several tasks.
    kept = large.groupBy("payload_digest", F.xxhash64("payload_digest").alias("_hash")).agg(F.max("id").alias("kept"), F.count("*").alias("rows"))
    # Only payloads that repeat need a partner; the rest go through the join unmatched.
    joined = large.join(kept.where("rows > 1").select("payload_digest", "kept"), "payload_digest", "left").unionByName(small, allowMissingColumns=True)
    revisit = F.col("kept").isNotNull() & ~F.col("id").eqNullSafe(F.col("kept"))
    return joined.select(
        F.concat(F.lit("urn:record:"), "id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        "target_uri",
        "payload_digest",
        F.when(revisit, F.concat(F.lit("urn:record:"), "kept")).alias("refers_to"),
        "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )
