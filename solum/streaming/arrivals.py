"""Streaming jobs over arriving sample lines.

Sample files land in a folder and are read as a stream with the fixed sample
schema. State lives in Spark's state store under the query's checkpoint, so a
stopped job restarts where it left off. Each micro-batch appends its updated
rows, tagged with the batch id, to the sink. The final table folds all rows
with ``min``/``max``, which are idempotent, so a batch replayed after a
failure changes nothing and no earlier output is ever deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solum.functions import non_blank, num, trim_ws, valid_coordinates
from solum.operators.lines import LINE_KEY, first_by, upload_order
from solum.schemas import SOIL_SAMPLES

LATE_AFTER = "INTERVAL 24 HOURS"


def read_sample_stream(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Sample lines arriving as Parquet files in ``folder``, with the fixed schema.

    ``folder`` may be a pattern of files and folders.
    """
    reader = spark.readStream.schema(SOIL_SAMPLES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _batch_writer(sink: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(sink)

    return write


def _run(updates: DataFrame, sink: str, checkpoint: str, query_name: str) -> None:
    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(sink))
        .option("checkpointLocation", checkpoint)
        .queryName(query_name)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def plot_registry_updates(stream: DataFrame, uploads: DataFrame) -> DataFrame:
    """Running first line per trimmed plot code among eligible lines.

    "First" is upload order (upload arrival, upload id, line number); arrival
    of the line itself never matters, so a late line of an earlier upload
    replaces a later upload's entry. ``min`` over a struct makes repeated
    deliveries harmless.
    """
    plot, site, project = trim_ws("plot_code"), trim_ws("site_code"), trim_ws("project_name")
    eligible = stream.filter(
        valid_coordinates("lon", "lat") & non_blank(plot) & non_blank(site) & non_blank(project)
    ).select(
        *LINE_KEY,
        plot.alias("plot_code"),
        site.alias("site_code"),
        project.alias("project_name"),
        num("lon").alias("longitude"),
        num("lat").alias("latitude"),
    )
    keyed = eligible.join(upload_order(uploads), "upload_id", "left")
    return keyed.groupBy("plot_code").agg(
        first_by(
            ["upload_received_at", "upload_id", "line_no"],
            ["site_code", "project_name", "longitude", "latitude", "upload_id", "line_no"],
        )
    )


REGISTRY_COLUMNS = [
    "plot_code",
    "site_code",
    "project_name",
    "longitude",
    "latitude",
    "upload_id",
    "line_no",
]


def plot_registry_table(spark: SparkSession, sink: str) -> DataFrame:
    """The registry: per plot code the earliest entry over all written batches."""
    rows = spark.read.parquet(sink)
    return (
        rows.groupBy("plot_code")
        .agg(F.min("first").alias("first"))
        .select("plot_code", *[F.col(f"first.{c}").alias(c) for c in REGISTRY_COLUMNS[1:]])
    )


def run_plot_registry(
    spark: SparkSession,
    stream: DataFrame,
    uploads: DataFrame,
    sink: str,
    checkpoint: str,
) -> DataFrame:
    """Process every available file, then return the registry table."""
    _run(plot_registry_updates(stream, uploads), sink, checkpoint, "plot_registry")
    return plot_registry_table(spark, sink)


def upload_arrival_updates(stream: DataFrame, uploads: DataFrame) -> DataFrame:
    """Running per-upload counts of distinct lines, arrival span and late lines.

    Repeated deliveries are dropped by a keyed de-duplication held in the
    state store: one small entry per line, spread over partitions by key, kept
    for good so the counts are exact, however late a line is.
    """
    lines = stream.select(*LINE_KEY, "received_at").dropDuplicates(LINE_KEY)
    keyed = lines.join(upload_order(uploads), "upload_id", "left")
    late = F.col("received_at") > F.col("upload_received_at") + F.expr(LATE_AFTER)
    return keyed.groupBy("upload_id").agg(
        F.count("*").alias("n_lines"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_lines"),
    )


def upload_arrivals_table(spark: SparkSession, sink: str) -> DataFrame:
    """Latest totals per upload over all written batches (counts only grow)."""
    rows = spark.read.parquet(sink)
    return rows.groupBy("upload_id").agg(
        F.max("n_lines").alias("n_lines"),
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
        F.max("late_lines").alias("late_lines"),
    )


def run_upload_arrivals(
    spark: SparkSession,
    stream: DataFrame,
    uploads: DataFrame,
    sink: str,
    checkpoint: str,
) -> DataFrame:
    """Process every available file, then return the arrivals table."""
    updates = upload_arrival_updates(stream, uploads)
    _run(updates, sink, checkpoint, "upload_arrivals")
    return upload_arrivals_table(spark, sink)
