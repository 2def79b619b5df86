"""The corpus operators applied to a folder of corpus tables, whole table by whole table.

Each function takes the session and the folder holding ``documents.parquet``
and its companion tables, and returns one DataFrame.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (
    byte_pairs,
    decontamination,
    language_id,
    mixing,
    near_duplicates,
    personal_data,
    quality_resampling,
    token_counts,
    toxicity,
    vector_codes,
    vector_search,
    warc,
)
from ledgerflow.llm.staging import stage
from ledgerflow.session import work_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, with a fifth of the documents held out of training.

    A document is held out if the CRC-32 of its id is divisible by five, so
    accuracy can be measured on rows the profiles never saw.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    documents = _table(spark, folder, "documents").select("doc_id", held_out.alias("held_out"), "text", "lang")
    prototypes = language_id.fit_prototypes(documents.where("NOT held_out"))
    return language_id.predict_language(documents.drop("lang"), prototypes)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others, in whole 256ths."""
    vectors = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), vector_search.whole_numbers("embedding").alias("vector"))
    found = vector_search.top_k(vectors, F.col("id") % 50 == 0, k=5)
    return found.withColumnRenamed("id", "vec_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint over four-word shingles and its group of near copies (4 bits or fewer apart)."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """How many tokens every document has; ``vocabulary`` is a SentencePiece model file, by default that of TOKENIZER_DIR."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(_table(spark, folder, "documents"), token_counts.read_pieces(vocabulary))


def document_quality_draw(spark: SparkSession, folder: str, share: float = 0.5) -> DataFrame:
    """Every document's importance weight for text labelled as good, and whether it is in a draw of half of them."""
    documents = _table(spark, folder, "documents")
    ratios = quality_resampling.fit_log_ratios(documents, _table(spark, folder, "labels").where("quality = 1"))
    return quality_resampling.gumbel_top_k(quality_resampling.log_weights(documents, ratios), share)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document: plain spans counted and hashed, and all spans listed."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    return found.withColumn("plain_spans", F.sha2("plain_spans", 256)).withColumnRenamed("plain_spans", "base_sha256")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from a WARC archive of all pages, repeated payloads stored once."""
    warc.register(spark)
    pages = _table(spark, folder, "pages")
    path = work_path(spark, "pages")
    records = warc.with_revisits(pages.select(F.col("page_id").alias("id"), F.col("url").alias("target_uri"), F.encode("html", "UTF-8").alias("payload")))
    records.write.format("warc").mode("append").save(path)

    def archived(kind: str) -> DataFrame:
        # Each read has its own source, which keeps the predicates pushed to it.
        return spark.read.format("warc").load(path).where(F.col("record_type") == kind)

    page = {c: F.regexp_extract(c, "^urn:record:(-?[0-9]+)$", 1).try_cast("long") for c in ("record_id", "refers_to")}
    responses = archived("response").withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha1("payload")})
    return responses.unionByName(archived("revisit")).select(page["record_id"].alias("page_id"), "payload_bytes", "payload_digest", "record_type", page["refers_to"].alias("refers_to"))


def severity_model(documents: DataFrame, labels: DataFrame) -> toxicity.OrdinalModel:
    """Grades from the labels: 0 is harmless, 1 toxic, 2 toxic in a text that is also of poor quality."""
    severity = F.when(F.col("toxic") == 1, F.when(F.col("quality") == 0, 2).otherwise(1)).when(F.col("toxic") == 0, 0)
    return toxicity.fit_severity(documents, labels.select("doc_id", severity.alias("severity")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected toxicity, from 0 to 2, and whether it counts as toxic."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = severity_model(documents, _table(spark, folder, "labels"))
    return toxicity.grade_severity(documents, model).drop("text")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a benchmark item, give or take a fifth of its characters."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to read each document so that 90% of tokens are sound text, 8% poor and 2% toxic."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "sound")
    labelled = _table(spark, folder, "labels").select("doc_id", domain.alias("domain"))
    documents = _table(spark, folder, "documents").select("doc_id", "source", "text")
    model = mixing.fit_domains(documents, labelled)
    classified = stage(mixing.classify_domains(documents, model).drop("text"))
    return mixing.with_rates(classified, mixing.fit_rates(classified, model, {"sound": 0.9, "poor": 0.08, "toxic": 0.02}))


def document_byte_pairs(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """How many byte-pair tokens every document has, with digests of their ids and of the text decoded from them.

    ``vocabulary`` is a file of the ``tokenizers`` library, by default ``word_bpe_49k.json`` of TOKENIZER_DIR.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        pairs = file.read()
    encoded = byte_pairs.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), pairs)
    return byte_pairs.decode_ids(encoded, pairs).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as sixteen one-byte codes, with its error, that of its label and a digest of the codebooks."""
    vectors = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), "label", vector_search.whole_numbers("embedding").alias("vector"))
    codebooks = vector_codes.fit_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = stage(vector_codes.encode_vectors(vectors, codebooks))
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    code = F.lower(F.array_join(F.transform("code", lambda entry: F.lpad(F.hex(entry), 2, "0")), ""))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        F.col("id").alias("vec_id"), code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
