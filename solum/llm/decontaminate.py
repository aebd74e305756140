"""Benchmark decontamination with spaced seeds.

A spaced seed hashes the words at fixed positions of a short window and ignores
the others, so a hit survives words that were replaced at ignored positions.
Documents are scanned for the seeds of the benchmark items. Around every hit the
item is laid over the document word by word, and the overlap counts if enough
words agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solum.llm.staging import empty_like, texts
from solum.llm.texthash import mix, text_blocks, word_hashes

EXACT_BELOW = 7
#: ``(least, most, positions)``: the word positions that a seed compares, for overlaps of ``least`` to ``most`` words.
#: At every length, some seed survives wherever a fifth of the words is replaced; below seven words none may be.
MASKS = [
    *((n, n, tuple(range(n))) for n in range(1, EXACT_BELOW)),
    (EXACT_BELOW, 9, (0, 1, 3, 4)),
    (10, 12, (0, 1, 2, 3)),
    (10, 12, (0, 1, 2, 4)),
    (13, np.inf, (0, 1, 2, 3, 5, 6)),
    (13, np.inf, (0, 1, 2, 4, 7, 8)),
]
LEAKS = "doc_id long, item_id long, matched_words int, item_words int, start_word long"
FILTER_BITS = 22


def seeds(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """Hash of the masked words at every window start."""
    n = max(0, len(words) - mask[-1])
    total = np.zeros(n, dtype=np.uint64)
    for k, at in enumerate(mask):
        total += words[at : at + n] * np.uint64(2 * k + 3)
    return mix(total)


class ItemIndex:
    """Seeds of a block of benchmark items, with the words needed to verify hits."""

    def __init__(self, items: pa.Table, least_words: int, least_share: float):
        self.ids = items["item_id"].to_numpy()
        parts, sizes = [np.zeros(0, dtype=np.uint64)], []
        for _, data, offsets in text_blocks(items["text"].combine_chunks()):
            hashes, per_text = word_hashes(data, offsets)
            parts.append(hashes)
            sizes.append(np.diff(per_text))
        self.words = np.concatenate(parts)
        self.sizes = np.concatenate([np.zeros(0, dtype=np.int64), *sizes])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.least_words, self.least_share = least_words, least_share
        need = np.minimum(self.sizes, least_words)
        members = [(mask, np.flatnonzero((need >= least) & (need <= most))) for least, most, mask in MASKS]
        self.tables = [(mask, *self._table(mask, own)) for mask, own in members if len(own)]

    def _table(self, mask: tuple[int, ...], items: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        found, item, place = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=int)], [np.zeros(0, dtype=int)]
        for i in items:
            own = seeds(self.words[self.starts[i] : self.starts[i] + self.sizes[i]], mask)
            found.append(own)
            item.append(np.full(len(own), i))
            place.append(np.arange(len(own)))
        keys = np.concatenate(found)
        order = np.argsort(keys, kind="stable")
        seen = np.zeros(1 << FILTER_BITS, dtype=bool)
        seen[keys >> np.uint64(64 - FILTER_BITS)] = True
        return seen, keys[order], np.concatenate(item)[order], np.concatenate(place)[order]

    def diagonals(self, words: np.ndarray, per_text: np.ndarray) -> np.ndarray:
        """Distinct ``(text, item, word where the item would begin)`` of all seed hits.

        Of an item that only matches exactly, the first place in each text is enough.
        """
        hits = [np.zeros((0, 3), dtype=np.int64)]
        for mask, seen, keys, item, place in self.tables:
            own = seeds(words, mask)
            at = np.flatnonzero(seen[own >> np.uint64(64 - FILTER_BITS)])
            low, high = np.searchsorted(keys, own[at], "left"), np.searchsorted(keys, own[at], "right")
            count = high - low
            at = np.repeat(at, count)
            entry = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))
            text = np.searchsorted(per_text, at, "right") - 1
            within = at + mask[-1] < per_text[text + 1]
            hits.append(np.stack([text, item[entry], at - place[entry]], axis=1)[within])
        found = np.unique(np.concatenate(hits), axis=0)
        again = np.zeros(len(found), dtype=bool)
        again[1:] = (found[1:, :2] == found[:-1, :2]).all(axis=1)
        return found[~again | (self.sizes[found[:, 1]] >= EXACT_BELOW)]

    def verify(self, words: np.ndarray, low: int, high: int, item: int, begin: int) -> int:
        """Words that agree in the best overlap of an item laid at ``begin``; 0 if too few.

        An overlap is long enough with ``least_words`` words, or the whole item
        if that is shorter, and close enough with ``least_share`` of them equal.
        """
        size, start = int(self.sizes[item]), int(self.starts[item])
        a, b = max(0, low - begin), min(size, high - begin)
        need = min(self.least_words, size)
        if b - a < need:
            return 0
        equal = self.words[start + a : start + b] == words[begin + a : begin + b]
        sums = np.concatenate(([0], np.cumsum(equal)))
        best = (sums[need:] - sums[:-need]).max()
        return int(sums[-1]) if best >= self.least_share * need else 0


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    least_words: int = 13,
    least_share: float = 0.8,
    block_items: int = 20_000,
) -> DataFrame:
    """Documents that hold benchmark text, one row per document and item.

    An item leaks if ``least_words`` words in a row (the whole item if it is
    shorter) stand in the document with at least ``least_share`` of them equal;
    A-Z equal a-z. ``matched_words`` counts the equal words of the item at its
    best place ``start_word``. The benchmark is matched in blocks of about
    ``block_items`` items, each against all documents, so its size is not
    limited. Items of fewer than seven words only match exactly. Null and empty
    texts never match; repeated rows and items give one row per pair of ids.
    """
    spark = docs.sparkSession
    items = texts(benchmark, item_col, text_col).select(F.col("doc_id").alias("item_id"), "text").distinct()
    blocks = -(-items.count() // block_items)
    found = empty_like(spark, LEAKS)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        found = found.unionByName(scan(texts(docs, id_col, text_col), rows.toArrow(), least_words, least_share))
    best = F.max(F.struct("matched_words", "item_words", (-F.col("start_word")).alias("before"))).alias("best")
    return (
        found.groupBy("doc_id", "item_id")
        .agg(best)
        .select("doc_id", "item_id", "best.matched_words", "best.item_words", (-F.col("best.before")).alias("start_word"))
    )


def scan(docs: DataFrame, items: pa.Table, least_words: int, least_share: float) -> DataFrame:
    """All verified overlaps of a bounded block of items with all documents."""
    index = docs.sparkSession.sparkContext.broadcast(ItemIndex(items, least_words, least_share))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = index.value
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                words, per_text = word_hashes(data, offsets)
                rows = []
                for text, item, begin in own.diagonals(words, per_text).tolist():
                    low, high = int(per_text[text]), int(per_text[text + 1])
                    if matched := own.verify(words, low, high, item, begin):
                        doc_id = batch.column("doc_id")[first + text].as_py()
                        rows.append((doc_id, int(own.ids[item]), matched, int(own.sizes[item]), max(0, begin - low)))
                if rows:
                    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64()]
                    columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                    names = ["doc_id", "item_id", "matched_words", "item_words", "start_word"]
                    yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(match, LEAKS)
