"""Removal of passages that repeat, within a document or across documents.

A byte goes if it lies in a string of ``length`` bytes that also starts
elsewhere. Every such string has an anchor: the least hash among its short
substrings, at the same place wherever the string occurs. Only strings with the
same anchor need comparing. Consecutive strings with one anchor form a context;
contexts that occur twice repeat as a whole, and the other contexts of an anchor
are compared by sorting what follows and what precedes it as suffixes.

An anchor with more contexts than a task should hold, such as the border of a
passage that many documents share, is cut into parts. Each part is sorted on its
own and hands on one string of each kind, which are matched between parts by
128-bit hashes, so the work grows in step with the contexts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solum.llm.staging import staged, texts
from solum.llm.suffix_sort import sorted_suffixes
from solum.llm.texthash import INVERSE, byte_values, mix, powers, prefix_hashes, substring_hashes, text_blocks

ANCHOR_BYTES = 64
TASK_CONTEXTS = 5_000
CONTEXTS = "anchor long, context long, doc_id long, text_key long, at int, first int, last int"


def block_contexts(data: np.ndarray, offsets: np.ndarray, length: int) -> list[np.ndarray]:
    """Contexts of a block of texts: text, anchor hash, context hash, anchor, first and last start.

    ``first`` and ``last`` bound the starts of the strings that share the anchor.
    """
    n, span = len(data) - ANCHOR_BYTES + 1, length - ANCHOR_BYTES + 1
    if len(data) < length:
        return [np.zeros(0, dtype=np.int64)] * 6
    prefix = prefix_hashes(data, byte_values(4))
    hashes = mix((prefix[ANCHOR_BYTES:] - prefix[:-ANCHOR_BYTES]) * powers(INVERSE, n))
    mask = np.uint64(0xFFFFFFFF)
    least = (hashes & ~mask) | (mask - np.arange(n, dtype=np.uint64))
    width = 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[: -(span - width)], least[span - width :])
    anchor = (mask - (least & mask)).astype(np.int64)
    sizes = np.diff(offsets)
    text = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.flatnonzero(np.arange(len(anchor)) + length <= offsets[1:][text[: len(anchor)]])
    if not len(starts):
        return [np.zeros(0, dtype=np.int64)] * 6
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (np.diff(anchor[starts]) != 0) | (np.diff(starts) != 1)
    first = starts[new]
    last = starts[np.append(np.flatnonzero(new)[1:], len(starts)) - 1]
    at = anchor[first]
    inner = ((at - first) << 32 | (last - first)).astype(np.uint64)
    context = mix(mix(substring_hashes(prefix, first, last + length)) + inner)
    base = offsets[:-1][text[first]]
    return [text[first], hashes[at].view(np.int64), context.view(np.int64), at - base, first - base, last - base]


def all_contexts(docs: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch.column("doc_id").to_numpy(), batch.column("text_key").to_numpy()
            for row, data, offsets in text_blocks(batch.column("text")):
                text, anchor, context, *places = block_contexts(data, offsets, length)
                columns = [anchor, context, ids[row + text], keys[row + text], *(p.astype(np.int32) for p in places)]
                names = ["anchor", "context", "doc_id", "text_key", "at", "first", "last"]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return docs.mapInArrow(cut, CONTEXTS)


def repeated_starts(
    content: list[bytes], anchor: np.ndarray, last: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Which strings of each context also occur in another one: a row per context, a column per start.

    The second result has the same shape and marks one string of each kind.
    ``anchor[i]`` is the place of the anchor in ``content[i]`` and ``last[i]``
    the last start. Strings are equal when the contexts agree far enough after
    and before their anchors; both are read off sorted suffixes.
    """
    sizes = np.fromiter(map(len, content), dtype=np.int64, count=len(content))
    data = np.frombuffer(b"".join(content), dtype=np.uint8)
    end = np.cumsum(sizes)
    begin = end - sizes
    after, after_shared = sorted_suffixes(data, begin + anchor, end)
    total = len(data)
    before, before_shared = sorted_suffixes(data[::-1], total - begin - anchor, total - begin)
    found = np.zeros((len(content), length - ANCHOR_BYTES + 1), dtype=bool)
    kinds = np.zeros_like(found)
    left, right = np.empty(len(content), dtype=np.int64), np.empty(len(content), dtype=np.int64)
    for back in range(found.shape[1]):
        held = np.flatnonzero((anchor >= back) & (anchor - back <= last))
        if not len(held):
            continue
        right[after] = np.cumsum(after_shared < length - back)
        left[before] = np.cumsum(before_shared < back)
        _, one, place, count = np.unique(
            right[held] * (len(content) + 1) + left[held], return_index=True, return_inverse=True, return_counts=True
        )
        again = held[count[place] > 1]
        found[again, anchor[again] - back] = True
        kinds[held[one], anchor[held[one]] - back] = True
    return found, kinds


def string_keys(content: list[bytes], row: np.ndarray, start: np.ndarray, length: int) -> list[np.ndarray]:
    """Two independent hashes of the string at ``start[i]`` of ``content[row[i]]``."""
    data = np.frombuffer(b"".join(content), dtype=np.uint8)
    sizes = np.fromiter(map(len, content), dtype=np.int64, count=len(content))
    at = (np.cumsum(sizes) - sizes)[row] + start
    prefixes = (prefix_hashes(data, byte_values(seed)) for seed in (2, 3))
    return [mix(substring_hashes(prefix, at, at + length)).view(np.int64) for prefix in prefixes]


def in_parts(contexts: DataFrame, limit: int) -> DataFrame:
    """Add ``part``, and ``split`` for anchors of over ``limit`` contexts, which get several parts."""
    volume = contexts.groupBy("anchor").agg(F.ceil(F.count("*") / limit).cast("int").alias("parts"))
    return contexts.join(volume, "anchor").select(
        *contexts.columns,
        F.pmod(F.xxhash64("context"), "parts").cast("int").alias("part"),
        (F.col("parts") > 1).alias("split"),
    )


def compared(contexts: DataFrame, length: int) -> DataFrame:
    """``anchor, context, start, stop``: runs of repeated strings, by their first and last start.

    Rows with ``key_one`` and ``key_two`` are not known to repeat: they name one
    string of each kind in a part of a split anchor.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_tasks(batches):
            content = rows["content"].to_pylist()
            found, kinds = repeated_starts(
                content, rows["at"].to_numpy().astype(np.int64), rows["last"].to_numpy(), length
            )
            edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            row, start = np.nonzero(edges == 1)
            _, stop = np.nonzero(edges == -1)
            yield spans_batch(rows, row, start, stop - 1, [pa.nulls(len(row), pa.int64())] * 2)
            row, start = np.nonzero(kinds & rows["split"].to_numpy()[:, None])
            if len(row):
                yield spans_batch(rows, row, start, start, map(pa.array, string_keys(content, row, start, length)))

    tasks = contexts.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
    return tasks.mapInArrow(
        compare, "anchor long, context long, start int, stop int, key_one long, key_two long"
    )


def spans_batch(
    rows: pa.Table, row: np.ndarray, start: np.ndarray, stop: np.ndarray, keys: Iterable[pa.Array]
) -> pa.RecordBatch:
    owners = [pa.array(rows[c].to_numpy()[row]) for c in ("anchor", "context")]
    places = [pa.array(c.astype(np.int32)) for c in (start, stop)]
    names = ["anchor", "context", "start", "stop", "key_one", "key_two"]
    return pa.RecordBatch.from_arrays([*owners, *places, *keys], names)


def repeated_runs(contexts: DataFrame, length: int, limit: int) -> DataFrame:
    """``anchor, context, start, stop``: runs of strings that occur in another context of the anchor."""
    runs = staged(compared(in_parts(contexts, limit), length), "passage-runs")
    kinds, key = runs.where("key_one is not null"), ["anchor", "key_one", "key_two"]
    in_several = kinds.groupBy(*key).agg(F.count("*").alias("parts")).where("parts > 1").select(*key)
    names = ["anchor", "context", "start", "stop"]
    return runs.where("key_one is null").select(*names).unionByName(kinds.join(in_several, key).select(*names))


def whole_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of about ``TASK_CONTEXTS`` rows that never split ``anchor, part``."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= TASK_CONTEXTS:
            table = pa.Table.from_batches(held).combine_chunks()
            keys = [table[c].to_numpy() for c in ("anchor", "part")]
            cuts = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
            if len(cuts):
                yield table.slice(0, int(cuts[-1]))
                held = table.slice(int(cuts[-1])).to_batches()
                rows = len(table) - int(cuts[-1])
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()


def without_spans(docs: DataFrame) -> DataFrame:
    """Cut the byte ranges ``spans`` out of every text and describe what is left."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(*(batch.column(c) for c in ("doc_id", "text", "spans")), strict=True):
                data, kept, done, runs, removed = text.as_py().encode(), [], 0, 0, 0
                for first, end in sorted((s["first"], s["end"]) for s in spans.as_py() or []):
                    if first > done or not runs:
                        kept.append(data[done:first])
                        runs, done = runs + 1, first
                    removed += max(0, end - done)
                    done = max(done, end)
                kept.append(data[done:])
                rows.append((doc_id.as_py(), len(data), removed, runs, b"".join(kept)))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = [pa.int64()] * 4 + [pa.large_binary()]
            digest = pa.array([hashlib.sha256(k).hexdigest() for k in columns[4]], pa.string())
            arrays = [pa.array(c, k) for c, k in zip(columns[:4], kinds, strict=False)]
            text = pa.array([k.decode(errors="replace") for k in columns[4]], pa.string())
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]
            yield pa.RecordBatch.from_arrays([*arrays, digest, text], names)

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"
    return docs.mapInArrow(cut, schema)


def remove_repeated(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 200,
    task_contexts: int = TASK_CONTEXTS,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts anywhere else.

    One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256,
    kept_text``, where spans are maximal removed runs and the digest is that of
    the remaining bytes. All strings are judged on the input. A null text is
    empty, and texts shorter than ``length`` stay whole. ``kept_text`` replaces
    a character that was cut in two. A task compares about ``task_contexts``
    surroundings of one anchor, whatever their number. Rows that repeat an id are documents of
    their own; rows without an id are left out.
    """
    rows = texts(docs, id_col, text_col).withColumn("text_key", F.xxhash64("text"))
    found = staged(all_contexts(rows, length), "passage-contexts")
    again = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    repeated = staged(found.join(again, "anchor"), "passage-repeated")
    distinct = repeated.groupBy("anchor", "context").agg(
        F.count("*").alias("times"), F.min(F.struct("doc_id", "text_key", "at", "first", "last")).alias("one")
    )
    distinct = staged(distinct, "passage-distinct")
    anchors = distinct.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    wanted = distinct.join(anchors, "anchor").select("anchor", "context", "one.*")
    per_text = wanted.groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("anchor", "context", "at", "first", "last")).alias("wanted")
    )
    key = ["doc_id", "text_key"]
    content = rows.join(per_text, key).select(F.col("text").cast("binary").alias("bytes"), F.explode("wanted").alias("w"))
    content = content.select(
        "w.anchor",
        "w.context",
        (F.col("w.at") - F.col("w.first")).alias("at"),
        (F.col("w.last") - F.col("w.first")).alias("last"),
        F.expr(f"substring(bytes, w.first + 1, w.last - w.first + {length})").alias("content"),
    )
    content = staged(content, "passage-contents")
    partial = repeated_runs(content, length, task_contexts)
    whole = distinct.where("times > 1").select(
        "anchor", "context", F.lit(0).alias("start"), (F.col("one.last") - F.col("one.first")).alias("stop")
    )
    spans = repeated.join(partial.unionByName(whole), ["anchor", "context"]).groupBy(key).agg(
        F.collect_list(
            F.struct(
                (F.col("first") + F.col("start")).alias("first"), (F.col("first") + F.col("stop") + length).alias("end")
            )
        ).alias("spans")
    )
    return without_spans(rows.join(spans, key, "left"))
