"""Join of documents whose sets of word n-grams are similar, by a prefix tree.

Documents with equal sets form a class and continue as one. A class can only
link if most of its n-grams also occur in other classes, which removes nearly
all others early, from a sample of n-grams. For the rest, n-grams are ordered
from rare to frequent; two similar sets share one of the first few, so classes
connected by those form a block. Inside a block, ordered sets are held in a
prefix tree that is walked once per set.

A block that is too large for a task is cut into parts in two different ways, and
each part is joined on its own. That unites a large group of near copies without
comparing all of its members. Only sets outside the block's largest group are
then compared with every part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solum.llm.set_trie import similar_links
from solum.llm.staging import staged, texts
from solum.llm.texthash import mix, shingle_sets, text_blocks
from solum.operators.components import connected_components

#: Sets up to this size are sampled whole; an n-gram of a larger set is sampled by its hash.
WHOLE_SAMPLE = 100
SAMPLE_BOUND = int(0.25 * (1 << 64)) - (1 << 63)
PART_TOKENS = 500_000


def allowed_misses(size: Column, percent: int) -> Column:
    """How many members of a set may be missing from a set similar to it."""
    return F.floor(size * (100 - percent) / 100).cast("int")


def signed(hashes: np.ndarray) -> np.ndarray:
    """Hashes as signed numbers in the same order."""
    return (hashes ^ np.uint64(1 << 63)).view(np.int64)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per document the size of its set, a 128-bit key of the set, and its sampled n-grams."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                size, one, two, sample = [], [], [], []
                for own in shingle_sets(data, offsets, words):
                    tokens = signed(own)
                    size.append(len(own))
                    one.append(int(mix(own).sum(dtype=np.uint64).view(np.int64)))
                    two.append(int(mix(own ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64).view(np.int64)))
                    sample.append(tokens if len(own) <= WHOLE_SAMPLE else tokens[tokens < SAMPLE_BOUND])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(size)),
                        pa.array(size, pa.int32()),
                        pa.array(one, pa.int64()),
                        pa.array(two, pa.int64()),
                        lists(sample),
                    ],
                    ["doc_id", "size", "key_one", "key_two", "sample"],
                )

    return docs.mapInArrow(sign, "doc_id long, size int, key_one long, key_two long, sample array<long>")


def lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *rows])))


def full_sets(docs: DataFrame, words: int) -> DataFrame:
    """``class_id, size, tokens`` with all n-grams of each document."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                sets = [signed(own) for own in shingle_sets(data, offsets, words)]
                ids = batch.column("doc_id").slice(first, len(sets))
                sizes = pa.array([len(s) for s in sets], pa.int32())
                yield pa.RecordBatch.from_arrays([ids, sizes, lists(sets)], ["class_id", "size", "tokens"])

    return docs.mapInArrow(fill, "class_id long, size int, tokens array<long>")


def common_tokens(tokens: DataFrame) -> DataFrame:
    """``token, classes`` for tokens in at least two rows."""
    return tokens.groupBy("token").agg(F.count("*").alias("classes")).where("classes > 1")


def plausible_documents(signatures: DataFrame, percent: int) -> DataFrame:
    """Documents whose sampled n-grams occur elsewhere often enough for a similar set to exist.

    A set up to 100/``percent`` times as large may be similar, so only sets well
    below ``WHOLE_SAMPLE`` are judged by all their n-grams.
    """
    judged_whole = F.col("size") * 100 <= WHOLE_SAMPLE * percent
    held = F.when(judged_whole, F.size("sample")).otherwise(F.size(F.filter("sample", lambda t: t < SAMPLE_BOUND)))
    needed = signatures.select("doc_id", (held - allowed_misses(F.col("size"), percent)).alias("needed"))
    tokens = signatures.select("doc_id", "size", F.explode("sample").alias("token"))
    judged = tokens.where(judged_whole | (F.col("token") < SAMPLE_BOUND)).drop("size")
    found = judged.join(common_tokens(tokens), "token").groupBy("doc_id").agg(F.count("*").alias("common"))
    enough = F.coalesce("common", F.lit(0)) >= F.col("needed")
    return needed.join(found, "doc_id", "left").where(enough).select("doc_id").distinct()


def shared_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Sets reduced to n-grams that other sets hold too, from rare to frequent.

    Sets with too few of them are left out. ``prefix`` holds the first n-grams,
    of which two similar sets have one in common.
    """
    tokens = sets.select("class_id", "size", F.explode("tokens").alias("token"))
    shared = tokens.join(common_tokens(tokens), "token").groupBy("class_id", "size")
    ordered = shared.agg(F.array_sort(F.collect_list(F.struct("classes", "token"))).alias("ordered"))
    spare = allowed_misses(F.col("size"), percent) - (F.col("size") - F.size("tokens"))
    return (
        ordered.select("class_id", "size", F.col("ordered.token").alias("tokens"))
        .where(spare >= 0)
        .withColumn("prefix", F.slice("tokens", F.lit(1), spare + 1))
    )


def blocks(sets: DataFrame) -> DataFrame:
    """``class_id, block``: classes connected by n-grams of their prefixes."""
    tokens = sets.select("class_id", F.explode("prefix").alias("token"))
    hubs = tokens.groupBy("token").agg(F.min("class_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    edges = tokens.join(hubs, "token").select(F.col("class_id").alias("a"), "b")
    return connected_components(edges).select(F.col("node").alias("class_id"), F.col("component").alias("block"))


def links(tiles: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between similar sets that meet in a task, enough to connect them."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sizes, sets = None, [], [], []

        def flush() -> pa.RecordBatch:
            found = similar_links(sizes, sets, percent)
            ends = [[ids[pair[side]] for pair in found] for side in (0, 1)]
            return pa.RecordBatch.from_arrays([pa.array(e, pa.int64()) for e in ends], ["a", "b"])

        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in ("block", "low", "high")), strict=True)
            for row, own in enumerate(keys):
                if own != key:
                    yield flush()
                    key, ids, sizes, sets = own, [], [], []
                ids.append(batch.column("class_id")[row].as_py())
                sizes.append(batch.column("size")[row].as_py())
                sets.append(batch.column("tokens")[row].values.to_numpy())
        yield flush()

    tasks = tiles.select("block", "low", "high", "class_id", "size", "tokens").repartition("block", "low", "high").sortWithinPartitions("block", "low", "high", "class_id")
    return tasks.mapInArrow(join, "a long, b long")


def in_parts(sets: DataFrame, limit: int) -> DataFrame:
    """Add the parts ``low, high`` in which a set is joined: one for a block of up to ``limit`` n-grams, else two.

    The two parts of a set come from separate hashes, so members of any part
    are spread over all parts of the other kind.
    """
    volume = sets.groupBy("block").agg(F.ceil(F.sum(F.size("tokens")) / limit).cast("int").alias("parts"))
    ways = F.when(F.col("parts") > 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    return (
        sets.join(volume, "block")
        .withColumn("low", F.explode(ways))
        .withColumn("high", F.pmod(F.xxhash64("class_id", "low"), "parts").cast("int"))
    )


def across_groups(sets: DataFrame, groups: DataFrame, limit: int) -> DataFrame:
    """Tasks ``low, high`` of large blocks in which sets of different groups meet.

    The heaviest group of a block is one already and is only laid out against
    the other sets. These are cut into parts, of which every two meet, and each
    meets every part of the heaviest group.
    """
    weight = F.size("tokens")
    volume = sets.groupBy("block").agg(F.sum(weight).alias("held")).where(F.col("held") > limit).select("block")
    grouped = sets.join(volume, "block").join(groups, F.col("class_id") == F.col("node"), "left")
    grouped = grouped.withColumn("group", F.coalesce("component", "class_id"))
    heaviest = (
        grouped.groupBy("block", "group")
        .agg(F.sum(weight).alias("held"))
        .groupBy("block")
        .agg(F.max_by("group", F.struct("held", "group")).alias("heaviest"), F.sum("held").alias("all"), F.max("held").alias("main"))
        .withColumn("main_parts", F.ceil(F.col("main") / limit).cast("int"))
        .withColumn("other_parts", F.ceil((F.col("all") - F.col("main")) / limit).cast("int"))
        .where("other_parts > 0")
        .select("block", "heaviest", "main_parts", "other_parts")
    )
    others = F.sequence(F.lit(0), F.col("other_parts") - 1)
    mains = F.sequence(F.lit(1), F.col("main_parts"))
    main = F.col("group") == F.col("heaviest")
    part = F.pmod(F.xxhash64("class_id"), F.when(main, F.col("main_parts")).otherwise(F.col("other_parts"))).cast("int")

    def task(low: Column, high: Column) -> Column:
        return F.struct(low.alias("low"), high.alias("high"))

    of_main = F.transform(others, lambda other: task(-1 - F.col("part"), other))
    of_other = F.concat(
        F.transform(others, lambda other: task(F.least("part", other), F.greatest("part", other))),
        F.transform(mains, lambda own: task(-own, F.col("part"))),
    )
    return (
        grouped.join(heaviest, "block")
        .withColumn("part", part)
        .withColumn("task", F.explode(F.when(main, of_main).otherwise(of_other)))
        .select("block", "task.low", "task.high", "class_id", "size", "tokens")
    )


def linked_groups(sets: DataFrame, percent: int, limit: int) -> DataFrame:
    """``node, component`` of the sets that are linked inside their blocks."""
    within = connected_components(links(in_parts(sets, limit), percent))
    across = staged(links(across_groups(sets, within, limit), percent), "similar-across")
    if across.isEmpty():
        return within
    return connected_components(within.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(across))


def similar_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    percent: int = 80,
    part_tokens: int = PART_TOKENS,
) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    A document's set holds its distinct ``words``-word shingles, A-Z equal a-z;
    a shorter text is one shingle. Two documents link when their intersection is
    at least ``percent`` percent of their union, and ``component_id`` is the
    smallest id that links lead to. A text that is null, empty or without words
    links with nothing. Rows that repeat an id get a row each and share the
    component of their set; rows without an id are left out. A task holds about
    ``part_tokens`` n-grams of a large block at a time.
    """
    rows = texts(docs, id_col, text_col)
    signed_docs = staged(signatures(rows, words), "similar-signatures")
    key = ["size", "key_one", "key_two"]
    by_set = signed_docs.where("size > 0").groupBy(*key).agg(F.min("doc_id").alias("class_id"))
    members = staged(signed_docs.select("doc_id", *key).join(by_set, key, "left"), "similar-classes")
    classes = members.where("doc_id = class_id").select("class_id").distinct()
    plausible = plausible_documents(signed_docs, percent).withColumnRenamed("doc_id", "class_id")
    plausible = staged(plausible.join(classes, "class_id"), "similar-plausible")
    chosen = rows.join(plausible, F.col("doc_id") == F.col("class_id"), "left_semi")
    sets = staged(shared_sets(full_sets(chosen, words), percent), "similar-sets")
    blocked = staged(sets.drop("prefix").join(blocks(sets), "class_id"), "similar-blocks")
    groups = linked_groups(blocked, percent, part_tokens)
    return members.join(groups, F.col("class_id") == F.col("node"), "left").select(
        "doc_id",
        F.col("size").cast("long").alias("n_shingles"),
        F.coalesce("component", "class_id", "doc_id").alias("component_id"),
    )
