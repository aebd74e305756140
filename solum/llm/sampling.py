"""Bounded samples of labelled texts for training a classifier on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solum.llm.staging import staged

#: Longer texts are not used for training. With the number of documents, this bounds what the driver holds.
MAX_TEXT_BYTES = 200_000
BUCKET_BITS = 16


def least_hashed(ids: DataFrame, per_label: int) -> DataFrame:
    """The ``per_label`` ids of every ``label`` with the least hashes; ``ids`` are distinct pairs of ``id, label``.

    Hashes are counted by their leading bits first. Only those up to the last
    range that is needed are ranked, so a common label is never sorted whole.
    """
    ids = staged(ids.withColumn("hash", F.xxhash64("id")), "sample-ids")
    ranges = ids.withColumn("range", F.shiftright("hash", 64 - BUCKET_BITS))
    counts = ranges.groupBy("label", "range").agg(F.count("*").alias("n"))
    before = Window.partitionBy("label").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    needed = counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).where(F.col("before") < per_label)
    near = ranges.join(staged(needed.select("label", "range"), "sample-ranges"), ["label", "range"])
    place = F.row_number().over(Window.partitionBy("label").orderBy("hash", "id"))
    return near.withColumn("place", place).where(F.col("place") <= per_label).select("id", "label")


def labelled_sample(rows: DataFrame, per_label: int, max_text_bytes: int = MAX_TEXT_BYTES) -> DataFrame:
    """``id, text, label`` of at most ``per_label`` ids of each label, in order of their ids.

    Rows with a null in any of the three, or a text of more than
    ``max_text_bytes`` bytes, are ignored. An id with several texts under one label
    gives its least text.
    """
    fit = rows.select("id", "text", "label").dropna().where(F.octet_length("text") <= max_text_bytes)
    chosen = staged(least_hashed(fit.select("id", "label").distinct(), per_label), "sample")
    return fit.join(chosen, ["id", "label"]).groupBy("id", "label").agg(F.min("text").alias("text")).orderBy("id", "label")
