"""Readers for the survey tables, always with their fixed schema."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from solum.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of one table inside a data folder (``<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one survey table with its declared schema.

    A declared schema keeps every raw cell as text and lets the scan prune
    columns and push filters without inferring anything from the files. Sample
    files may hold further columns: lab properties beyond the usual ones, as text
    or as numbers, which become text.
    """
    path, schema = table_path(data_dir, name), TABLE_SCHEMAS[name]
    if name != "soil_samples":
        return spark.read.schema(schema).parquet(path)
    measured = (StringType, NumericType)
    others = [f for f in spark.read.parquet(path).schema if f.name not in schema.fieldNames() and isinstance(f.dataType, measured)]
    table = spark.read.schema(StructType([*schema, *others])).parquet(path)
    return table.withColumns({f.name: F.col(f"`{f.name}`").cast("string") for f in others}) if others else table


@dataclass
class SurveyTables:
    """Lazy handles on every input table of one data folder."""

    samples: DataFrame
    uploads: DataFrame
    mapping: DataFrame
    catalog: DataFrame
    observations: DataFrame
    vocabulary: DataFrame
    plot_descriptions: DataFrame
    horizon_descriptions: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "SurveyTables":
        def r(name: str) -> DataFrame:
            return read_table(spark, data_dir, name)

        return cls(
            samples=r("soil_samples"),
            uploads=r("survey_uploads"),
            mapping=r("property_mapping"),
            catalog=r("procedure_catalog"),
            observations=r("observation_phys_chem"),
            vocabulary=r("descriptor_vocabulary"),
            plot_descriptions=r("plot_descriptions"),
            horizon_descriptions=r("horizon_descriptions"),
        )
