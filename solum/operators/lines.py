"""Line-level building blocks: de-duplication, upload order and dense numbering.

A sample line is identified by ``(upload_id, line_no)``; copies of a line are
identical in every column, so one of them stands for all. "Upload order" is
the order in which uploads were received (``survey_uploads.received_at``, then
``upload_id``), then the line number inside the file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solum.functions import as_col
from solum.session import checkpoint_dir, shuffle_partitions, staged

LINE_KEY = ["upload_id", "line_no"]



def distinct_lines(samples: DataFrame) -> DataFrame:
    """One row per ``(upload_id, line_no)``; repeated deliveries count once.

    Copies of a line are identical in every column, so a plain ``distinct`` of
    the projected columns keeps exactly one row per line. It plans as a hash
    aggregation with no buffers (``dropDuplicates`` would keep ``first()``
    buffers of text and fall back to sorting every line).
    """
    return samples.distinct()


def upload_order(uploads: DataFrame, *extra: str) -> DataFrame:
    """Per upload its arrival time (``upload_received_at``) and extra columns."""
    return uploads.select(
        "upload_id", F.col("received_at").alias("upload_received_at"), *extra
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` where null equals null; keeps the left key columns."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*[f"_r_{k}" for k in keys])


def dense_index(
    df: DataFrame, order: Sequence[str], name: str, distinct: bool = False
) -> DataFrame:
    """Add a dense 1-based position in ``order`` without a single-task window.

    The rows are range-partitioned on the order key and sorted inside each
    range; each row's position is its range's offset plus its place in the
    range. Only one count per range (bounded by the partition count) is
    gathered, so the work spreads over every executor however large the input
    is. The ranged rows are checkpointed to the shared folder so that the
    positions stay fixed if a task is re-run. ``order`` must be unique per row,
    or ``distinct`` must be set to drop rows repeating an order key; the range
    partitioning already clusters those rows, so this adds no shuffle.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    cols = [as_col(c) for c in order]
    ranged = df.repartitionByRange(shuffle_partitions(spark), *cols)
    if distinct:
        ranged = ranged.dropDuplicates(list(order))
    ranged = (
        ranged.sortWithinPartitions(*cols)
        .withColumn("_dense_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_dense_mid"), 33)
    local = F.col("_dense_mid").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = ranged.groupBy(part.alias("_dense_part")).agg(F.count("*").alias("_dense_n"))
    before = Window.orderBy("_dense_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_dense_part", F.coalesce(F.sum("_dense_n").over(before), F.lit(0)).alias("_dense_offset")
    )
    return (
        ranged.withColumn("_dense_part", part)
        .join(F.broadcast(offsets), "_dense_part")
        .withColumn(name, F.col("_dense_offset") + local + F.lit(1))
        .drop("_dense_mid", "_dense_part", "_dense_offset")
    )


def dense_index_within(
    df: DataFrame, group: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Dense 1-based position inside each group, safe for very large groups.

    Numbers all rows by ``(group, order)`` with :func:`dense_index`, then
    subtracts each group's first number. A group holding a third of all rows
    is still numbered by many tasks, not one window partition.
    """
    indexed = dense_index(df, [*group, *order], "_dense_global")
    starts = indexed.groupBy(*group).agg(F.min("_dense_global").alias("_dense_start"))
    return (
        join_null_safe(indexed, starts, group)
        .withColumn(name, F.col("_dense_global") - F.col("_dense_start") + F.lit(1))
        .drop("_dense_global", "_dense_start")
    )


def lines_in_file_order(
    lines: DataFrame, group: Sequence[str], name: str, block_bits: int = 20
) -> DataFrame:
    """Distinct lines with their dense 1-based position among the lines of their upload and ``group``.

    Lines are numbered by ``line_no`` in blocks of ``2 ** block_bits`` line
    numbers, so no task sorts more of a group than one block. Copies are removed
    and lines numbered in one shuffle. Only groups that go on in a later block
    need the number of lines before it; these are few and stored apart, so that
    Spark knows their size and can broadcast them.
    """
    key = ["upload_id", *group]
    block = [*key, "_block"]
    distinct = lines.withColumn("_block", F.shiftright("line_no", block_bits)).repartition(*block).distinct()
    place = F.row_number().over(Window.partitionBy(*block).orderBy("line_no"))
    placed = staged(distinct.withColumn("_place", place.cast("long")), "placed-lines")
    sizes = placed.groupBy(*block).agg(F.max("_place").alias("_size"))
    earlier = Window.partitionBy(*key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.withColumn("_before", F.sum("_size").over(earlier)).where("_before > 0").drop("_size")
    return (
        join_null_safe(placed, staged(before, "lines-before-blocks"), block, "left")
        .withColumn(name, F.col("_place") + F.coalesce("_before", F.lit(0)))
        .drop("_block", "_place", "_before")
    )


def first_by(order: Sequence[str | Column], payload: Sequence[str | Column]) -> Column:
    """Aggregate that keeps the payload of the least ``order`` in a group.

    ``min`` of a struct is partially aggregated before the shuffle, so a hot
    group costs one small row per task instead of all its rows in one task.
    Payload fields keep their names under the ``first`` struct.
    """
    fields = [as_col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    return F.min(F.struct(*fields, *[as_col(p) for p in payload])).alias("first")
