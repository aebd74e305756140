"""Exact duplicates through an extendible-hash index stored on shared files.

Every text has a 64-bit slot number. A directory maps leading slot bits to
buckets: it starts with one bucket and doubles while a bucket holds more slots
than its capacity, splitting only the overfull ones. Slots that more than one
row landed in are resolved by the SHA-256 of the whole texts, so two different
texts in one slot form a chain of separate entries. Index files are
range-partitioned by bucket and slot, so each task owns a key range.

Everything runs as DataFrame operations on the JVM side. Texts are read once and
stay where they are; only their digests are shuffled. Copies are combined
before each shuffle, so a text that a third of all rows share costs one entry
per task, not a task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solum.llm.staging import staged, texts

DIRECTORY_BITS = 16


def directory(slots: DataFrame, bucket_slots: int) -> DataFrame:
    """Bucket of every ``DIRECTORY_BITS``-bit slot prefix in use.

    ``depth`` is the number of leading bits a bucket is addressed by. A bucket
    over ``bucket_slots`` slots splits in two at the next depth, down to the
    full prefix. At most ``2**DIRECTORY_BITS`` rows.
    """
    bits = DIRECTORY_BITS
    prefixes = slots.groupBy("prefix").agg(F.count("*").alias("n"))
    levels = prefixes.select("prefix", "n", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
    levels = levels.withColumn("bucket", F.expr(f"shiftleft(shiftright(prefix, {bits} - depth), {bits} - depth)"))
    fitting = (
        levels.groupBy("depth", "bucket")
        .agg(F.sum("n").alias("held"))
        .where((F.col("held") <= bucket_slots) | (F.col("depth") == bits))
    )
    return (
        levels.join(fitting, ["depth", "bucket"])
        .groupBy("prefix")
        .agg(F.min(F.struct("depth", "bucket")).alias("least"))
        .select("prefix", "least.depth", "least.bucket")
    )


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_slots: int = 1_000_000
) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when the SHA-256 of their bytes is; a null text equals an empty one. The
    largest id of each group of equal texts stays. Rows that repeat an id get a
    row each and are counted each; when such rows hold equal texts, all of them
    carry ``kept``. Rows without an id are left out, and an empty table gives
    an empty result.
    """
    digest = F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest")
    rows = staged(texts(docs, id_col, text_col).select("doc_id", F.xxhash64("text").alias("slot"), digest), "dedup-digests")
    slots = staged(
        rows.groupBy("slot")
        .agg(F.count("*").alias("rows"))
        .withColumn("prefix", F.expr(f"int(shiftrightunsigned(slot, {64 - DIRECTORY_BITS}))")),
        "dedup-slots",
    )
    buckets = staged(directory(slots, bucket_slots), "dedup-directory")
    contested = staged(
        slots.where("rows > 1").join(F.broadcast(buckets), "prefix").select("slot", "bucket"),
        "dedup-contested",
    )
    entries = rows.join(contested, "slot").groupBy("bucket", "slot", "digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    index = staged(
        entries.repartitionByRange("bucket", "slot").sortWithinPartitions("bucket", "slot"), "dedup-index"
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return rows.join(index, ["slot", "digest"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.col("doc_id") == keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
