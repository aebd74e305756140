"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents its predecessor kept. All but the last return
the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solum.llm import decontaminate, exact_dedup, language_id, packing, similar_texts
from solum.llm.staging import staged


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the given ids; the ids are staged, so that the join is planned by their true size."""
    return docs.join(staged(dropped.select("doc_id").distinct(), "pipeline-dropped"), "doc_id", "left_anti").select(
        *docs.columns
    )


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without an id, without letters, or unlike every language that ``lang`` names.

    No later stage could name a document without an id, so none gets beyond this one.
    """
    docs = docs.where("doc_id is not null")
    marked = language_id.with_language(docs, language_id.train(docs), name="_language")
    return marked.where("not _language.rejected").drop("_language")


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, and one row of it if id and text are repeated.

    Most ids stand on one row, which is dropped by its id alone, so that a join
    moves the texts once at most. Rows that share an id are told apart by text.
    """
    copies = exact_dedup.exact_duplicates(docs).where("not kept").select("doc_id", F.col("text_sha256").alias("_sha256"))
    copies = staged(copies.distinct(), "pipeline-copies")
    repeated = staged(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "pipeline-repeated")
    once = without(docs, copies.select("doc_id").unionByName(repeated))
    key = ["doc_id", "_sha256"]
    again = docs.join(repeated, "doc_id", "left_semi").withColumn(
        "_sha256", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    )
    return once.unionByName(again.join(copies, key, "left_anti").dropDuplicates(key).select(*docs.columns))


def dissimilar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return without(docs, similar_texts.similar_groups(docs).where("doc_id <> component_id"))


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold text of a benchmark item."""
    return without(docs, decontaminate.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack what is left into sequences of 2048 ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", known_language),
    ("exact_duplicates", distinct_texts),
    ("near_duplicates", dissimilar_texts),
    ("benchmark_leaks", free_of_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
