"""Stages of the corpus pipeline on rows that repeat an id, and on documents with columns of their own."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from ledgerflow.llm.staging import stage


def test_different_texts_under_one_id_both_stay(spark):
    first, second = "the quick brown fox jumps over the lazy dog", "rain is expected in the north until late on friday"
    rows = [(2, first), (2, second), (2, second), (3, second), (1, first), (None, first)]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, first), (1, first), (2, second)]


OWN = {"place": "here", "text_hash": "none", "toxic": "mine", "severity": 7, "tokens": "few", "rate": "daily", "posteriors": 1}


def _corpus(spark, folder):
    """A made-up corpus: sound texts, toxic ones, exact copies, one leak, one address, and odd rows."""
    draw = random.Random(6)
    sound, bad = [[a + b for a in letters for b in ("ra", "lo", "mi", "te", "su")] for letters in ("bcdfg", "kzxqw")]
    rows = [(i, " ".join(draw.choices(sound if i % 4 else bad, k=40))) for i in range(200)]
    item = " ".join(draw.choices(sound, k=30))
    rows += [(300 + i, rows[1][1]) for i in range(5)]
    rows += [(400, f"{' '.join(draw.choices(sound, k=20))} {item}"), (401, f"{' '.join(draw.choices(sound, k=40))} jo@site.org"), (402, None), (403, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    docs.withColumns({name: F.lit(value) for name, value in OWN.items()}).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 4 > 0), int(i % 4 == 0)) for i in range(150)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_every_stage_keeps_the_documents_own_columns(spark, tmp):
    docs = _corpus(spark, tmp)
    left, dropped = docs, []
    for name, step in corpus_pipeline.STAGES[:-1]:
        kept = stage(step(spark, left, tmp))
        assert kept.schema.simpleString() == docs.schema.simpleString()
        assert [tuple(r) for r in kept.select(*OWN).distinct().collect()] == [tuple(OWN.values())]
        dropped.append({r.doc_id for r in left.select("doc_id").exceptAll(kept.select("doc_id")).collect()})
        assert step(spark, docs.limit(0), tmp).collect() == []
        left = kept
    toxic, copies, leaks, masked = dropped
    assert toxic == set(range(0, 200, 4)) and {300, 301, 302, 303, 304} <= copies and leaks == {400} and masked == set()
    assert left.where("doc_id = 401").first().text.endswith("[EMAIL]")

    mix = corpus_pipeline.run(spark, tmp)
    own = {("given_rate" if name == "rate" else name): value for name, value in OWN.items()}
    assert [tuple(r) for r in mix.select(*own).distinct().collect()] == [tuple(own.values())]
    assert mix.where("rate > 0").count() == mix.count() > 0
