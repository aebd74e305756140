"""Which tokens of two tokenizers stand for the same stretches of text.

Both tokenizers cut a text at their token ends. Where both cut, the text falls
into groups. Two tokens are linked if they share a group, and a link is worth
the number of documents that hold it.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding

from solum.llm.chunks import ChunkCache, chunk_starts, distinct_chunks, ragged
from solum.llm.packing import SPLIT
from solum.llm.piece_encoder import SPACE, PieceEncoder, spaced
from solum.llm.staging import staged, texts
from solum.llm.texthash import text_blocks

BLOCK_BYTES = 4 << 20
LETTERS, MARKS = (np.isin(np.arange(256), list(chars)) for chars in (ascii_letters.encode(), b".,;:!?"))

ALIGNED = (
    "doc_id long, block long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "links array<int>, times array<int>, block_pairs array<long>, block_docs array<int>"
)
SCORES = "n_best long, count_sum long"


def middle_cuts(a: np.ndarray, b: np.ndarray, a0: np.ndarray, a1: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each interval ``a[a0:a1]`` the shared end nearest to its middle, as the next token's place in both; or -1.

    The end that closes an interval does not count.
    """
    middle, step = (a0 + a1 - 1) // 2, 0
    cuts = np.full((2, len(a0)), -1)
    left = np.flatnonzero(a1 - a0 > 1)
    while len(left):
        for side in {-step, step}:
            i = middle[left] + side
            inside = (i >= a0[left]) & (i < a1[left] - 1)
            i, interval = i[inside], left[inside]
            j = np.searchsorted(b, a[i])
            shared = b[j] == a[i]
            cuts[:, interval[shared]] = i[shared] + 1, j[shared] + 1
        step += 1
        reach = (middle[left] - step >= a0[left]) | (middle[left] + step < a1[left] - 1)
        left = left[(cuts[0, left] < 0) & reach]
    return cuts[0], cuts[1]


def token_groups(a: np.ndarray, b: np.ndarray, a_bounds: np.ndarray, b_bounds: np.ndarray) -> np.ndarray:
    """Token ranges between neighbouring shared ends, in order, as rows ``a0, a1, b0, b1``.

    ``a`` and ``b`` are the ascending token ends of two tokenizers over the same
    bytes; the bounds are token places at which both begin anew. Each interval
    is split at a shared end near its middle, and both halves again, until an
    interval has none left. All intervals of one depth are split at once.
    """
    intervals = np.stack([a_bounds[:-1], a_bounds[1:], b_bounds[:-1], b_bounds[1:]])
    intervals, groups = intervals[:, intervals[0] < intervals[1]], []
    while intervals.size:
        a0, a1, b0, b1 = intervals
        cut_a, cut_b = middle_cuts(a, b, a0, a1)
        groups.append(intervals[:, cut_a < 0])
        more = cut_a >= 0
        halves = [a0[more], cut_a[more], b0[more], cut_b[more]], [cut_a[more], a1[more], cut_b[more], b1[more]]
        intervals = np.concatenate(halves, axis=1)
    joined = np.concatenate(groups, axis=1) if groups else np.zeros((4, 0), dtype=np.int64)
    return joined[:, np.argsort(joined[0])].T


class Tokens:
    """A vocabulary's tokens as bytes, and the ids of chunks in it."""

    def __init__(self, encode: Callable[[str], list[int]], tokens: list[bytes]):
        self.cache = ChunkCache(encode)
        self.lengths = np.array(list(map(len, tokens)))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def ids(self, chunks: list[bytes], data: np.ndarray, sizes: np.ndarray) -> tuple[list, np.ndarray]:
        """The ids of each chunk, and whether they give back its bytes; ``data`` holds all chunks, of ``sizes`` bytes."""
        ids = self.cache.get(chunks)
        flat, counts = flattened(ids)
        ends = np.concatenate(([0], np.cumsum(self.lengths[flat])))[np.concatenate(([0], np.cumsum(counts)))]
        same = np.diff(ends) == sizes
        if same.all():
            given = ragged(self.bytes, self.starts[flat], self.lengths[flat])
            same = np.add.reduceat(given != data, np.cumsum(sizes) - sizes) == 0 if len(sizes) else same
        else:  # rare: compare chunk by chunk
            given = ragged(self.bytes, self.starts[flat], self.lengths[flat]).tobytes()
            same = np.array([given[s:e] == chunk for s, e, chunk in zip(ends, ends[1:], chunks, strict=False)])
        return ids, same


def flattened(lists: list) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of ``lists`` in one array, and the length of each list."""
    sizes = np.fromiter(map(len, lists), dtype=np.int64, count=len(lists))
    return np.fromiter(chain.from_iterable(lists), dtype=np.int64, count=int(sizes.sum())), sizes


def group_links(groups: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every group's distinct linked pairs ``a << 32 | b``, how often each is linked, and the group of each.

    Equal ids of a group are counted before pairing, so a long group of few ids stays small.
    """
    own = []
    for ids, first, last in ((a, groups[:, 0], groups[:, 1]), (b, groups[:, 2], groups[:, 3])):
        of_group = np.repeat(np.arange(len(groups)), last - first)
        keys, times = np.unique(of_group << 32 | ids, return_counts=True)
        own.append((keys >> 32, keys & 0xFFFFFFFF, times, np.searchsorted(keys >> 32, np.arange(len(groups) + 1))))
    (group, ids_a, times_a, _), (_, ids_b, times_b, at_b) = own
    partners = np.diff(at_b)[group]
    right = ragged(np.arange(len(ids_b)), at_b[group], partners)
    left = np.repeat(np.arange(len(group)), partners)
    return ids_a[left] << 32 | ids_b[right], times_a[left] * times_b[right], group[left]


class ChunkAligner:
    """Aligns a byte-level vocabulary (given as ranks) with a sentence-piece vocabulary, by distinct chunks."""

    def __init__(self, ranks: bytes, model: bytes):
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        encoding = Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
        self.a = Tokens(encoding.encode_ordinary, sorted(merges, key=merges.__getitem__))
        self.pieces = encoder = PieceEncoder(model)
        tokens = [piece.replace(SPACE, " ").encode() for piece in encoder.pieces]
        for value, piece in enumerate(encoder.bytes):
            tokens[piece] = bytes([value])
        self.b = Tokens(encoder.encode, tokens)
        size = max(len(merges), len(tokens))
        self.names = {mark: np.array([f"{i}{mark}" for i in range(size)], dtype=object) for mark in ",|;"}

    def starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where both tokenizers cut: before words, and between a letter and a punctuation mark that no piece joins."""
        marks = self.pieces.apart_before(data)
        marks[1:] &= LETTERS[data[:-1]] & MARKS[data[1:]]
        marks[chunk_starts(data, offsets)] = True
        return np.flatnonzero(marks)

    def texts_of_groups(self, groups: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """One string per token, in the order of groups, with the mark that follows it in ``a,a|b;``."""
        a0, a1, b0, b1 = groups.T
        names = np.empty(len(a) + len(b), dtype=object)
        place_a = np.arange(len(a)) + np.repeat(b0, a1 - a0)
        place_b = np.arange(len(b)) + np.repeat(a1, b1 - b0)
        for places, ids, last, mark in ((place_a, a, a1 - 1, "|"), (place_b, b, b1 - 1, ";")):
            names[places] = self.names[","][ids]
            names[places[last]] = self.names[mark][ids[last]]
        return names

    def block(self, data: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
        """The columns of ``ALIGNED`` after the first two, for a block of texts."""
        starts = self.starts(data, offsets)
        chunks, place = distinct_chunks(data, starts)
        joined, sizes = np.frombuffer(b"".join(chunks), dtype=np.uint8), np.array(list(map(len, chunks)), dtype=np.int64)
        (ids_a, same_a), (ids_b, same_b) = (side.ids(chunks, joined, sizes) for side in (self.a, self.b))
        given_back = same_a & same_b
        if not given_back.all():
            ids_a, ids_b = ([own if ok else [] for own, ok in zip(ids, given_back, strict=True)] for ids in (ids_a, ids_b))
        (a, n_a), (b, n_b) = flattened(ids_a), flattened(ids_b)
        a_bounds, b_bounds = (np.concatenate(([0], np.cumsum(counts))) for counts in (n_a, n_b))
        groups = token_groups(np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b]), a_bounds, b_bounds)
        group_bounds = np.searchsorted(groups[:, 0], a_bounds)
        names = self.texts_of_groups(groups, a, b).tolist()
        name_bounds = (a_bounds + b_bounds).tolist()
        strings = ["".join(names[s:e]) for s, e in zip(name_bounds, name_bounds[1:], strict=False)]
        pairs, times, of_group = group_links(groups, a, b)
        pair_bounds = np.searchsorted(of_group, group_bounds)

        n, bounds = len(offsets) - 1, np.searchsorted(starts, offsets)
        text_of = np.repeat(np.arange(n), np.diff(bounds))

        def total(values: np.ndarray) -> np.ndarray:
            sums = np.concatenate(([0], np.cumsum(values[place])))
            return sums[bounds[1:]] - sums[bounds[:-1]]

        same = total((~given_back).astype(np.int64)) == 0
        keep = same[text_of]
        keys, local = np.unique(pairs, return_inverse=True)
        at, taken = pair_bounds[:-1][place[keep]], np.diff(pair_bounds)[place[keep]]
        # one entry per text and pair, with the number of its links
        linked, times = np.repeat(text_of[keep], taken) * max(len(keys), 1) + ragged(local, at, taken), ragged(times, at, taken)
        order = np.argsort(linked, kind="stable")
        linked, times = linked[order], times[order]
        first = np.flatnonzero(np.diff(linked, prepend=-1))
        times = np.add.reduceat(times, first) if len(first) else times
        texts_linked, links = np.divmod(linked[first], max(len(keys), 1))
        per_text = np.searchsorted(texts_linked, np.arange(n + 1))
        sums, places = np.concatenate(([0], np.cumsum(times))), place.tolist()
        spans = zip(bounds.tolist(), bounds[1:].tolist(), same.tolist(), strict=False)
        on_first = pa.array([0, *[len(keys)] * n], pa.int32())
        return {
            "n_a": pa.array(np.where(same, total(n_a), 0)),
            "n_b": pa.array(np.where(same, total(n_b), 0)),
            "n_groups": pa.array(np.where(same, total(np.diff(group_bounds)), 0)),
            "n_links": pa.array(sums[per_text[1:]] - sums[per_text[:-1]]),
            "groups": pa.array(["".join([strings[p] for p in places[s:e]])[:-1] if ok else "" for s, e, ok in spans]),
            "links": pa.ListArray.from_arrays(pa.array(per_text, pa.int32()), pa.array(links.astype(np.int32))),
            "times": pa.ListArray.from_arrays(pa.array(per_text, pa.int32()), pa.array(times.astype(np.int32))),
            "block_pairs": pa.ListArray.from_arrays(on_first, pa.array(keys)),
            "block_docs": pa.ListArray.from_arrays(on_first, pa.array(np.bincount(links, minlength=len(keys)).astype(np.int32))),
        }


@lru_cache(maxsize=1)
def worker_aligner(ranks: bytes, model: bytes) -> ChunkAligner:
    """One aligner per worker process, built once."""
    return ChunkAligner(ranks, model)


def align_texts(
    docs: DataFrame, ranks_file: str, model_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Align both tokenizers over every whole text, with a space before it.

    One row per document with an id: the number of tokens of both, of groups and
    of links, and ``groups`` as text, each as ``a,a|b`` with the ids of both
    tokenizers, joined by ``;``. A null or empty text, and one that either
    tokenizer would not give back byte by byte, has no tokens. ``block`` numbers
    the texts aligned together; the other columns hold the id pairs of a block
    (in its first row) and of each document, for ``link_scores``. Other columns
    of ``docs`` are ignored, and an empty table gives no rows. A very long text
    is aligned at once by one task.
    """
    context, files = docs.sparkSession.sparkContext, []
    for path in (ranks_file, model_file):
        with open(path, "rb") as file:
            files.append(context.broadcast(file.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = worker_aligner(*(file.value for file in files)), TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text"), BLOCK_BYTES, batch.num_rows):
                n = len(offsets) - 1
                own = {"doc_id": batch.column("doc_id").slice(first, n), "block": pa.array([block] * n, pa.int64())}
                yield pa.RecordBatch.from_pydict(own | aligner.block(data, offsets))
                block += 1

    return texts(docs, id_col, text_col).select("doc_id", spaced().alias("text")).mapInArrow(align, ALIGNED)


def link_scores(aligned: DataFrame) -> DataFrame:
    """Add what the links of each document are worth to rows of ``align_texts``.

    An id pair counts the documents of the whole table that hold it linked.
    ``count_sum`` adds this over a document's links; ``n_best`` is the number of
    links whose pair counts most among the pairs of its first id, ties included.
    Pairs are counted once per block of texts before they are shuffled, so that
    a pair found in every document moves one row per block. All other columns
    are kept, without those that only serve this step.
    """
    aligned = staged(aligned, "aligned-texts")
    counted = F.posexplode(F.arrays_zip("block_pairs", "block_docs")).alias("place", "pair")
    pairs = aligned.where(F.size("block_pairs") > 0).select("block", counted)
    pairs = pairs.select("block", "place", F.col("pair.block_pairs").alias("pair"), F.col("pair.block_docs").alias("docs"))
    counts = staged(pairs.groupBy("pair").agg(F.sum("docs").alias("count")), "linked-pairs")
    counts = counts.withColumn("a", F.shiftright("pair", 32))
    best = staged(counts.groupBy("a").agg(F.max("count").alias("most")), "best-pairs")
    worth = counts.join(best, "a").select("pair", "count", (F.col("count") == F.col("most")).cast("int").alias("best"))
    scores = pairs.join(worth, "pair").select(F.col("block").alias("of_block"), "place", "count", "best")
    docs = aligned.drop("block_pairs", "block_docs")
    kept = [field for field in docs.schema if field.name not in ("block", "links", "times")]
    names = [field.name for field in kept]

    def score(rows: pa.Table, found: pa.Table) -> pa.Table:
        place = found["place"].to_numpy()
        worths = np.zeros((2, len(place)), dtype=np.int64)
        worths[:, place] = found["best"].to_numpy(), found["count"].to_numpy()
        links, times = (rows[name].combine_chunks() for name in ("links", "times"))
        bounds = links.offsets.to_numpy()
        sums = np.zeros((2, len(links.flatten()) + 1), dtype=np.int64)
        np.cumsum(worths[:, links.flatten().to_numpy()] * times.flatten().to_numpy(), axis=1, out=sums[:, 1:])
        n_best, count_sum = sums[:, bounds[1:] - bounds[0]] - sums[:, bounds[:-1] - bounds[0]]
        return rows.select(names).append_column("n_best", pa.array(n_best)).append_column("count_sum", pa.array(count_sum))

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in kept)
    return docs.groupBy("block").cogroup(scores.groupBy("of_block")).applyInArrow(score, f"{schema}, {SCORES}")
