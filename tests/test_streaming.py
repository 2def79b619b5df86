import os

from pyspark.sql import functions as F

from helpers import assert_same_rows
from ledgerflow.sinks.tables import read_keyed_table
from ledgerflow.streaming import jobs

TAGGED = "yr int, provincia string, municipio string, sexo string, total string, fichero string, domain string"
SCHEMA = "yr int, provincia string, municipio string, sexo string, total string, fichero string, recibido timestamp_ntz"


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(folder, name))


def _rows(fichero, ts, items):
    import datetime as dt

    stamp = dt.datetime.fromisoformat(ts)
    return [(yr, p, m, s, t, fichero, stamp) for yr, p, m, s, t in items]


FILE_A = _rows("poblacion2024.csv", "2025-01-10 00:00:00", [
    (2024, "P", "M", "Ambos sexos", "30"), (2024, "P", "M", "Hombres", "10"), (2024, "P", "M", "Mujeres", "19"),
    (2024, None, "N", "Hombres", "1"), (2024, "P", "M", "Hombres", "10"),
])
FILE_B = _rows("poblacion2024_r1.csv", "2025-06-01 00:00:00", [(2024, "P", "M", "Mujeres", "20"), (2024, None, "N", "Hombres", "2")])


def test_tag_filter_stream_restarts_exactly_once(spark, tmp_path):
    base = str(tmp_path)
    landing = f"{base}/landing"
    _land(spark, landing, "a", FILE_A)
    schema = spark.createDataFrame([], SCHEMA).schema
    q = jobs.start_tag_filter(spark, f"{landing}/*", schema, f"{base}/out", f"{base}/ck", max_files=1)
    q.awaitTermination()
    _land(spark, landing, "b", FILE_B)
    q = jobs.start_tag_filter(spark, f"{landing}/*", schema, f"{base}/out", f"{base}/ck", max_files=1)
    q.awaitTermination()
    out = jobs.read_appended(spark, f"{base}/out", TAGGED)
    assert out.count() == 4 + 2
    assert out.filter(F.col("sexo") == "Ambos sexos").count() == 0


def test_upsert_stream_is_order_independent(spark, tmp_path):
    base = str(tmp_path)
    landing = f"{base}/landing"
    schema = spark.createDataFrame([], SCHEMA).schema
    # The revision lands first; the older yearly file arrives later and must not win.
    _land(spark, landing, "b", FILE_B)
    q = jobs.start_upsert(spark, f"{landing}/*", schema, f"{base}/t", f"{base}/ck", max_files=1)
    q.awaitTermination()
    _land(spark, landing, "a", FILE_A)
    q = jobs.start_upsert(spark, f"{landing}/*", schema, f"{base}/t", f"{base}/ck", max_files=1)
    q.awaitTermination()
    table = jobs.read_current(spark, f"{base}/t", SCHEMA).select("provincia", "municipio", "sexo", "total", "fichero")
    assert_same_rows(table, [
        ("P", "M", "Ambos sexos", "30", "poblacion2024.csv"), ("P", "M", "Hombres", "10", "poblacion2024.csv"),
        ("P", "M", "Mujeres", "20", "poblacion2024_r1.csv"),
        (None, "N", "Hombres", "2", "poblacion2024_r1.csv"), (None, "N", "Hombres", "1", "poblacion2024.csv"),
    ])


def test_total_check_stream_per_file(spark, tmp_path):
    base = str(tmp_path)
    landing = f"{base}/landing"
    _land(spark, landing, "a", FILE_A)
    _land(spark, landing, "b", FILE_B)
    schema = spark.createDataFrame([], SCHEMA).schema
    q = jobs.start_total_check(spark, f"{landing}/*", schema, f"{base}/out", f"{base}/ck", max_files=1)
    q.awaitTermination()
    found = jobs.read_violations(spark, f"{base}/out").select("fichero", "municipio", "Ambos_sexos", "Hombres", "Mujeres")
    assert_same_rows(found, [("poblacion2024.csv", "M", 30, 10, 19)])


def test_second_checkpoint_adds_its_files(spark, tmp_path):
    base = str(tmp_path)
    schema = spark.createDataFrame([], SCHEMA).schema
    for name, rows in (("a", FILE_A), ("b", FILE_B)):
        _land(spark, f"{base}/{name}", "x", rows)
        jobs.start_upsert(spark, f"{base}/{name}/*", schema, f"{base}/t", f"{base}/ck-{name}").awaitTermination()
        jobs.start_tag_filter(spark, f"{base}/{name}/*", schema, f"{base}/out", f"{base}/ck2-{name}").awaitTermination()
    current = jobs.read_current(spark, f"{base}/t", SCHEMA)
    assert current.where("sexo = 'Mujeres'").first().total == "20" and current.count() == 5
    assert jobs.read_appended(spark, f"{base}/out", TAGGED).count() == 4 + 2


def test_total_check_of_a_file_in_two_batches(spark, tmp_path):
    base = str(tmp_path)
    schema = spark.createDataFrame([], SCHEMA).schema
    assert jobs.read_violations(spark, f"{base}/out").collect() == []
    _land(spark, f"{base}/landing", "part1", FILE_A[:1])
    _land(spark, f"{base}/landing", "part2", FILE_A[1:])
    jobs.start_total_check(spark, f"{base}/landing/*", schema, f"{base}/out", f"{base}/ck", max_files=1).awaitTermination()
    assert [(r.municipio, r.Ambos_sexos) for r in jobs.read_violations(spark, f"{base}/out").collect()] == [("M", 30)]


def test_checks_store_only_what_is_or_was_wrong(spark, tmp_path):
    base = str(tmp_path)
    schema = spark.createDataFrame([], SCHEMA).schema
    # Made-up counts: 500 municipalities add up, and M does not until its revision lands.
    sound = [(2024, "P", f"M{i}", sex, total) for i in range(500) for sex, total in (("Ambos sexos", "3"), ("Hombres", "1"), ("Mujeres", "2"))]
    _land(spark, f"{base}/landing", "a", FILE_A + _rows("poblacion2024.csv", "2025-01-10 00:00:00", sound))
    found = []
    for name, rows in (("b", FILE_B), ("c", []), ("d", _rows("poblacion2024_r1.csv", "2025-06-01 00:00:00", [(2024, "P", "M7", "Hombres", "5")]))):
        for start, out in ((jobs.start_total_check, "files"), (jobs.start_revised_check, "years")):
            start(spark, f"{base}/landing/*", schema, f"{base}/{out}", f"{base}/ck-{out}").awaitTermination()
        found.append({(r.municipio, r.Mujeres, r.status) for r in jobs.read_revised_violations(spark, f"{base}/years").collect()})
        _land(spark, f"{base}/landing", name, rows)
    jobs.start_revised_check(spark, f"{base}/landing/*", schema, f"{base}/years", f"{base}/ck-years").awaitTermination()
    found.append({(r.municipio, r.Mujeres, r.status) for r in jobs.read_revised_violations(spark, f"{base}/years").collect()})
    assert found == [{("M", 19, "open")}, {("M", 20, "closed")}, {("M", 20, "closed")}, {("M", 20, "closed"), ("M7", 2, "raised")}]
    assert [r.municipio for r in jobs.read_violations(spark, f"{base}/files").collect()] == ["M"]
    assert read_keyed_table(spark, f"{base}/files").count() == 1 and read_keyed_table(spark, f"{base}/years").count() <= 5


def test_checks_keep_their_state_on_disk(spark, tmp_path, monkeypatch):
    base = str(tmp_path)
    schema = spark.createDataFrame([], SCHEMA).schema
    own = dict(spark.conf.getAll)
    _land(spark, f"{base}/landing", "a", FILE_A[:1])
    # The checkpoint "old" begins with its state in memory, and must go on from there.
    with monkeypatch.context() as m:
        m.setattr(jobs, "STATE_ON_DISK", {})
        jobs.start_total_check(spark, f"{base}/landing/*", schema, f"{base}/old", f"{base}/ck-old").awaitTermination()
    _land(spark, f"{base}/landing", "b", FILE_A[1:])
    for start, out in ((jobs.start_total_check, "old"), (jobs.start_total_check, "files"), (jobs.start_revised_check, "years")):
        q = start(spark, f"{base}/landing/*", schema, f"{base}/{out}", f"{base}/ck-{out}")
        q.awaitTermination()
        state = q.recentProgress[0]["stateOperators"][0]["customMetrics"]
        assert any(name.startswith("rocksdb") for name in state) == (out != "old")
    assert [[r.Mujeres for r in jobs.read_violations(spark, f"{base}/{out}").collect()] for out in ("old", "files")] == [[19], [19]]
    assert dict(spark.conf.getAll) == own
