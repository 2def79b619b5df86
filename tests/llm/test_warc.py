"""WARC archives: exact round trips, pushed-down predicates and payloads that are never decoded."""

import gzip
import io
import random
import zlib

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import warc


def rows(records):
    return sorted((r.record_id or "", r.record_type, r.refers_to, r.payload_bytes, r.payload and bytes(r.payload)) for r in records)


def test_round_trip_with_revisits_and_odd_rows(spark, tmp):
    warc.register(spark)
    big = b"\r\n\r\nWARC/1.1\r\n" * 200
    pages = [(1, "http://a.example/\r\nX: y", big), (5, None, big), (3, "u", big), (7, "u", None), (8, "u", b""), (9, "u", b"x"), (10, "u", b"x"), (5, None, big)]
    frame = spark.createDataFrame(pages, "id long, target_uri string, payload binary")
    warc.with_revisits(frame).repartition(3).write.format("warc").mode("append").save(f"{tmp}/w")
    found = spark.read.format("warc").load(f"{tmp}/w")
    one = [(f"urn:record:{i}", "response", None, len(p or b""), p or b"") for i, _, p in pages if i not in (1, 3)]
    assert rows(found.collect()) == sorted(one + [(f"urn:record:{i}", "revisit", "urn:record:5", len(big), None) for i in (1, 3)])
    assert found.where("payload_digest <> sha1(payload)").count() == 0
    assert found.where("record_id = 'urn:record:1'").first().target_uri == "http://a.example/%0D%0AX: y"
    assert rows(found.where("record_type = 'revisit' AND payload_bytes > 5").collect()) == rows(r for r in found.collect() if r.record_type == "revisit")
    warc.with_revisits(frame.limit(0)).write.format("warc").mode("append").save(f"{tmp}/none")
    assert spark.read.format("warc").load(f"{tmp}/none").collect() == []


def test_a_payload_of_many_pages_is_split(spark):
    session = spark.newSession()
    for key, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.autoBroadcastJoinThreshold": "-1",
        "adaptive.skewJoin.skewedPartitionFactor": "2",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "adaptive.advisoryPartitionSizeInBytes": "1k",
        "adaptive.coalescePartitions.enabled": "false",
        "shuffle.partitions": "16",
    }.items():
        session.conf.set(f"spark.sql.{key}", value)
    shared = F.when(F.col("id") % 3 == 0, "same").when(F.col("id") % 3 == 1, F.col("id").cast("string"))
    pages = session.range(0, 9000, 1, 8).select("id", F.lit("u").alias("target_uri"), F.repeat(shared, 300).cast("binary").alias("payload"))
    records = warc.with_revisits(pages)
    found = records.collect()
    assert len(found) == 9000
    assert {r.refers_to for r in found if r.record_type == "revisit"} == {"urn:record:8997"}
    assert sum(r.record_type == "revisit" for r in found) == 2999
    assert "SortMergeJoin(skew=true)" in records._jdf.queryExecution().executedPlan().toString()


def record(kind, payload, number=1):
    return warc.encode_record({"record_id": f"urn:x:{number}", "record_type": kind, "payload": payload, "target_uri": "u"})


def test_unwanted_payloads_are_skipped():
    first = bytearray(record("request", random.Random(1).randbytes(100_000)))
    # Deliberately damage the first payload: decompressing it would fail.
    first[50_000:50_010] = b"\xff" * 10
    archive = bytes(first) + record("response", b"b" * 10)
    found = list(warc.read_records(io.BytesIO(archive), lambda row: row["record_type"] == "response"))
    assert [r["payload"] for r in found] == [b"b" * 10]
    with pytest.raises((zlib.error, AssertionError)):
        assert [len(r["payload"]) for r in warc.read_records(io.BytesIO(archive))] == [100_000, 10] and next(warc.read_records(io.BytesIO(archive)))["payload"] == random.Random(1).randbytes(100_000)


@pytest.mark.parametrize("packed", [False, True])
def test_other_archives_are_read(packed):
    plain = b"".join(gzip.decompress(record("response", p, i)) for i, p in enumerate([b"", b"one\r\n", b"two" * 9000]))
    found = list(warc.read_records(io.BufferedReader(io.BytesIO(gzip.compress(plain) if packed else plain)), lambda r: r["record_id"] != "urn:x:1"))
    assert [r["payload"] for r in found] == [b"", b"two" * 9000]


def test_filters_reach_the_reader(spark, tmp):
    warc.register(spark)
    frame = spark.createDataFrame([(i, f"http://{i % 2}.example/", b"p") for i in range(10)], "id long, target_uri string, payload binary")
    warc.with_revisits(frame).write.format("warc").mode("append").save(f"{tmp}/f")
    reader = warc.WarcReader(f"{tmp}/f")
    test = warc.StringStartsWith(("target_uri",), "http://1")
    other = warc.EqualTo(("payload_bytes",), 1)
    assert list(reader.pushFilters([test, other])) == [other]
    assert sum(len(b) for p in reader.partitions() for b in reader.read(p)) == 5
    assert spark.read.format("warc").load(f"{tmp}/f").where(F.col("target_uri").startswith("http://1")).count() == 5
