"""Loading sample lines that arrive as a stream.

A late line can move every later layer of its profile and take over what
another line stored, so rows of the warehouse cannot be final while lines
still arrive. The stream therefore only lands lines in a table that grows by
appending. Whenever it has caught up, all landed lines are loaded into a new
warehouse. Lines landed twice, by repeated delivery or a replayed batch, count
once, and neither order nor grouping of the arrivals matters.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame

from solum.operators.warehouse import LoadPlan, Warehouse
from solum.schemas import SOIL_SAMPLES
from solum.sources.tables import SurveyTables

LOADED = ["plot", "profile", "element", "specimen", "result_phys_chem"]


def land_lines(stream: DataFrame, folder: str) -> DataFrame:
    """Append all lines that have arrived to the table of landed lines, and return that table.

    A later call with the same folder goes on where the last one ended.
    """
    lines = stream.select([c for c in SOIL_SAMPLES.fieldNames() if c != "field_notes"])
    landed = os.path.join(folder, "lines")

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(landed)

    query = (
        lines.writeStream.foreachBatch(append)
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .queryName("sample_landing")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    spark = stream.sparkSession
    # nothing is written before the first line arrives
    spark.createDataFrame([], lines.schema).write.mode("append").parquet(landed)
    return spark.read.schema(lines.schema).parquet(landed)


def load_stream(stream: DataFrame, tables: SurveyTables, folder: str) -> Warehouse:
    """Take in what has arrived and load all landed lines, with a log of what is refused."""
    landed = land_lines(stream, folder)
    warehouse = Warehouse(stream.sparkSession, os.path.join(folder, f"warehouse-{uuid.uuid4().hex[:12]}"))
    plan = LoadPlan(replace(tables, samples=landed), warehouse)
    plan.store(LOADED)
    warehouse.log_rejects(plan.line_rejects)
    return warehouse
