"""Turn a folder of raw documents into a training mix, stage by stage.

Each stage takes (session, documents, folder of the companion tables) and returns
the documents that stay. ``run`` writes every stage's result to shared storage
and reads it again, so a lost executor never costs more than one stage.

Further columns of the documents stay as they are, whatever their names. Only one
named ``rate`` is called ``given_rate`` in the mix. NULL and empty texts stay, and an
empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import decontamination, mixing, near_duplicates, personal_data, queries, toxicity
from ledgerflow.llm.staging import stage

TARGETS = {"sound": 0.95, "poor": 0.05}


def _beside(docs: DataFrame, names: Sequence[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A step's result, with the documents' own columns of these names set aside while it uses them."""
    aside = {name: f"_own_{name}" for name in names if name in docs.columns}
    found = step(docs.withColumnsRenamed(aside)).drop(*aside)
    return found.withColumnsRenamed({own: name for name, own in aside.items()})


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are likelier harmless than toxic."""
    model = queries.severity_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _beside(docs, ["severity", "toxic"], lambda d: toxicity.grade_severity(d, model).where("NOT toxic")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies. Rows without an id all stay.

    Rows are told apart by their place in the staged table, so different texts that share an
    id both stay. Only places, ids and hashes are grouped; the texts move once, to the last join.
    """

    def one_of_each(plain: DataFrame) -> DataFrame:
        placed = stage(plain.withColumns({"place": F.monotonically_increasing_id(), "text_hash": F.xxhash64("text")}))
        groups = near_duplicates.near_duplicates(placed.select(F.col("place").alias("doc_id"), "text"))
        ranked = placed.select("place", F.struct("doc_id", "text_hash", "place").alias("rank"))
        members = groups.select(F.col("doc_id").alias("place"), "component_id").join(ranked, "place")
        first = members.groupBy("component_id").agg(F.min("rank").alias("rank")).select("rank.place")
        return placed.join(first, "place", "left_semi")

    known = docs.where("doc_id IS NOT NULL")
    return _beside(known, ["place", "text_hash"], one_of_each).select(docs.columns).unionByName(docs.where("doc_id IS NULL"))


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data masked and their length brought up to date."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the ``rate`` to read them at, so that 95% of tokens are sound text; those at rate 0 go."""
    domain = F.when(F.col("quality") == 1, "sound").when(F.col("quality") == 0, "poor")
    model = mixing.fit_domains(docs, spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", domain.alias("domain")))

    def mixed(plain: DataFrame) -> DataFrame:
        classified = stage(mixing.classify_domains(plain, model))
        steps = mixing.fit_rates(classified, model, {d: w for d, w in TARGETS.items() if d in model.domains})
        return mixing.with_rates(classified, steps).where("rate > 0").drop("posteriors")

    return _beside(docs.withColumnRenamed("rate", "given_rate"), ["posteriors", "tokens"], mixed)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_leaked_benchmarks),
    ("personal_data", mask_personal_data),
    ("mixing", mix_to_targets),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents.parquet`` of the folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, step in STAGES:
        docs = stage(step(spark, docs, folder))
    return docs
