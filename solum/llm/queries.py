"""The text operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns one row per input row of
its table, with ids and digests in place of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solum.llm import (
    decontaminate,
    exact_dedup,
    language_id,
    license_scan,
    license_texts,
    packing,
    piece_encoder,
    quality,
    repeated_passages,
    seed_urls,
    similar_texts,
    token_alignment,
    url_filter,
    warc,
)

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL, by rule or by the trained classifier."""
    labelled = spark.createDataFrame(seed_urls.seed_rows(), "url string, label int")
    return url_filter.filter_urls(table(spark, data_dir, "pages"), labelled, URL_RULES)


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays among documents with equal texts."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them."""
    records = warc.archive_round_trip(table(spark, data_dir, "pages"), shard_bytes=32 << 20)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def id_checksum(id_col: str = "doc_id") -> Column:
    """CRC-32 of the id as text, which splits labelled documents into folds."""
    return F.crc32(F.col(id_col).cast("string").cast("binary"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, learned from the labelled ones outside the held-out fifth."""
    docs = table(spark, data_dir, "documents")
    held_out = id_checksum() % 5 == 0
    model = quality.train(docs, table(spark, data_dir, "labels").where(~held_out))
    scores = quality.score_quality(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def detected_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, learned from the documents outside the held-out third."""
    docs = table(spark, data_dir, "documents")
    held_out = id_checksum() % 3 == 1
    model = language_id.train(docs.where(~held_out))
    found = language_id.with_language(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.col("language.rejected").alias("rejected"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that hold text of a benchmark item, with the item."""
    return decontaminate.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise all documents and pack them into training sequences of 2048 ids."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_file)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles are at least 80 percent equal."""
    return similar_texts.similar_groups(table(spark, data_dir, "documents"))


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    found = repeated_passages.remove_repeated(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licence notices in all documents."""
    return license_scan.scan_licenses(table(spark, data_dir, "documents"), license_texts.license_rows())


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents with a sentence-piece vocabulary and decode them again."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = piece_encoder.encode_texts(table(spark, data_dir, "documents"), model_file)
    return piece_encoder.decode_ids(encoded, model_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the tokens of two tokenizers in all documents and count what the links are worth."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align_texts(
        table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model"
    )
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    scored = token_alignment.link_scores(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
