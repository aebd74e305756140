"""Packing tokenised documents into fixed-length training sequences.

Documents are tokenised and cut into pieces of at most the sequence length. The
histogram of piece lengths, which has one entry per possible length, is packed
longest first: each length goes to the shortest packs it fits into, and only
counts of packing patterns are kept. Pieces then find their place by their rank
among the pieces of equal length.
"""

from __future__ import annotations

import base64
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding

from solum.llm.chunks import ChunkCache, token_ids
from solum.llm.staging import staged, texts
from solum.llm.texthash import text_blocks
from solum.operators.lines import dense_index_within

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
SLOTS = "length long, first_rank long, end_rank long, first_sequence long, per_sequence long, first_offset long"

#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


END_OF_TEXT = "<|endoftext|>"


def chunk_encoder(ranks: bytes) -> ChunkCache:
    """Ids of text chunks in a byte-level vocabulary, given as lines of a base64 token and its id.

    The string that names the vocabulary's special token gets that token's id,
    the one after all others.
    """
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    special = {END_OF_TEXT: len(merges)}
    encoding = Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=special)
    return ChunkCache(lambda chunk: encoding.encode(chunk, allowed_special="all"))


def tokenized_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenise every document, append ``end_id``, and cut it every ``capacity`` ids.

    One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens``. A null
    or empty text has ``end_id`` as its only id. The string of the vocabulary's
    special token becomes that token.
    """
    with open(tokenizer_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, end = chunk_encoder(ranks.value), np.array([end_id], dtype=np.uint32)
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                ids, per_text = token_ids(chunks, data, offsets)
                rows = []
                for i in range(len(offsets) - 1):
                    own = np.concatenate((ids[per_text[i] : per_text[i + 1]], end)).astype("<u4")
                    doc_id = batch.column("doc_id")[first + i].as_py()
                    for at in range(0, len(own), capacity):
                        piece = own[at : at + capacity]
                        rows.append((doc_id, at, len(piece), zlib.crc32(piece), len(own)))
                columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return texts(docs, id_col, text_col).mapInArrow(cut, PIECES)


def pack_histogram(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Packing patterns ``(number of packs, lengths in a pack)`` for counts of lengths.

    Lengths are placed longest first, each into the packs with the most space
    left, in bulk; a new pattern is opened where none fits.
    """
    by_space: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            space = max((s for s, packs in by_space.items() if packs), default=0)
            if space < length:
                by_space[capacity - length].append((left, [length]))
                break
            count, pattern = by_space[space].pop()
            used = min(count, left)
            if count > used:
                by_space[space].append((count - used, pattern))
            by_space[space - length].append((used, [*pattern, length]))
            left -= used
    return [pack for space in sorted(by_space) for pack in by_space[space]]


def pattern_slots(patterns: list[tuple[int, list[int]]]) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, by rank: rows of ``SLOTS``.

    Ranks ``first_rank`` to ``end_rank`` of a length fill the sequences from
    ``first_sequence`` on, ``per_sequence`` pieces in each.
    """
    slots, ranks, sequence = [], defaultdict(int), 0
    for count, pattern in patterns:
        offset = 0
        for length in sorted(set(pattern), reverse=True):
            times = pattern.count(length)
            first, ranks[length] = ranks[length], ranks[length] + count * times
            slots.append((length, first, ranks[length], sequence, times, offset))
            offset += length * times
        sequence += count
    return slots


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id, start, length``.

    Sequences are numbered from 0 and filled without gaps. Only the histogram of
    lengths, at most ``capacity`` rows, is gathered. Pieces of equal length are
    ranked by id and start.
    """
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    slots = pattern_slots(pack_histogram(histogram, capacity))
    table = F.broadcast(pieces.sparkSession.createDataFrame(slots, SLOTS).withColumnRenamed("length", "slot_length"))
    ranked = dense_index_within(pieces, ["length"], ["doc_id", "start"], "rank").withColumn("rank", F.col("rank") - 1)
    inside = (
        (F.col("length") == F.col("slot_length"))
        & (F.col("rank") >= F.col("first_rank"))
        & (F.col("rank") < F.col("end_rank"))
    )
    place = F.col("rank") - F.col("first_rank")
    return ranked.join(table, inside).select(
        *pieces.columns,
        (F.col("first_sequence") + F.floor(place / F.col("per_sequence"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + place % F.col("per_sequence") * F.col("length")).cast("long").alias("offset"),
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise ``docs`` and pack them into sequences of ``capacity`` ids.

    One row per piece with its place: ``doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset``. Rows that repeat an id are packed each;
    rows without an id are left out. An empty table gives no sequences.
    """
    pieces = staged(tokenized_pieces(docs, tokenizer_file, end_id, capacity, id_col, text_col), "packing-pieces")
    return pack_pieces(pieces, capacity)
