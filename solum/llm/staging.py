"""Shared input handling of the text operators, and tables staged between their steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solum.session import run_folder


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns an operator works on, as ``doc_id`` and ``text``.

    A null text counts as empty. A row without an id cannot be named in a
    result and is left out. Every other column is ignored, whatever its name.
    """
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    ).where("doc_id is not null")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared run area and read it back.

    This cuts lineage: a lost executor re-runs tasks of one step only, and
    later steps plan with the true size of the table.
    """
    spark = df.sparkSession
    path = run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def empty_like(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)
