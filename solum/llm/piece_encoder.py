"""Exact encoding with a merge-type sentence-piece vocabulary, by backtracking.

Merging the best-ranked neighbours of a text again and again gives one sequence
of pieces. It is the only sequence in which every two neighbours stay apart when
their characters are merged anew. So the longest pieces are tried first, each is
checked against its neighbour only, and a position from which no piece fits is
marked and never tried again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from solum.llm.chunks import ChunkCache, token_ids
from solum.llm.staging import texts
from solum.llm.texthash import text_blocks

SPACE = "▁"
KEPT_PAIRS = 500_000
NEVER = float("-inf")  # the rank of two neighbours that do not merge


class PieceEncoder:
    """Ids of single chunks of text, for the vocabulary in ``model``.

    The model must keep text as it is but for marking white space, fall back to
    bytes for unknown characters, and hold the white space mark only at the
    start of its pieces.
    """

    def __init__(self, model: bytes):
        vocabulary = SentencePieceProcessor(model_proto=model)
        size = vocabulary.get_piece_size()
        self.pieces = [vocabulary.id_to_piece(i) for i in range(size)]
        special = (vocabulary.is_control, vocabulary.is_unknown, vocabulary.is_byte)
        normal = [i for i in range(size) if not any(test(i) for test in special)]
        if any(SPACE in self.pieces[i].lstrip(SPACE) for i in normal) or vocabulary.normalize("ﬁ  x ") != f"{SPACE}ﬁ{SPACE}{SPACE}x{SPACE}":
            raise ValueError("the model changes text or joins words, so texts cannot be encoded word by word")
        self.bytes = [vocabulary.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.end_id = vocabulary.eos_id()
        self.ranks = {self.pieces[i]: vocabulary.get_score(i) for i in normal}
        self.ids = {self.pieces[i]: i for i in normal if self.merged(self.pieces[i]) == [self.pieces[i]]}
        self.automaton = Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.lengths = [len(piece) for piece in self.pieces]
        self.shorter = {i: self.next_shorter(piece) for piece, i in self.ids.items()}
        self.joined = self.joined_bytes()
        self.widest = max(map(len, self.ids))
        self.apart: dict[int, bool] = {}
        self.cache = ChunkCache(self.encode)

    def joined_bytes(self) -> np.ndarray:
        """Which bytes follow which within a piece, with its white space written either way."""
        joined = np.zeros((256, 256), dtype=bool)
        for piece in self.ids:
            for form in (piece.encode(), piece.replace(SPACE, " ").encode()):
                joined[list(form[:-1]), list(form[1:])] = True
        mark = SPACE.encode()
        joined[0x20, mark[0]] = joined[mark[-1], 0x20] = True
        return joined

    def apart_before(self, data: np.ndarray) -> np.ndarray:
        """Marks each character that no piece joins with the one before it, so that a text may be cut there."""
        apart = np.zeros(len(data), dtype=bool)
        apart[1:] = ~self.joined[data[:-1], data[1:]] & (data[1:] & 0xC0 != 0x80)
        return apart

    def starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where texts may be cut so that the parts have the same ids."""
        cut = self.apart_before(data)
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        return np.flatnonzero(cut)

    def next_shorter(self, piece: str) -> int:
        """The longest piece that begins ``piece`` without being all of it, or -1."""
        return next((self.ids[piece[:k]] for k in range(len(piece) - 1, 0, -1) if piece[:k] in self.ids), -1)

    def merged(self, text: str) -> list[str]:
        """``text`` after merging: always the best-ranked two neighbours, the first of equals."""
        parts, rank = list(text), self.ranks.get
        ranks = [rank(a + b, NEVER) for a, b in zip(parts, parts[1:], strict=False)]
        while ranks and (best := max(ranks)) > NEVER:
            at = ranks.index(best)
            parts[at] += parts.pop(at + 1)
            del ranks[at]
            if at < len(ranks):
                ranks[at] = rank(parts[at] + parts[at + 1], NEVER)
            if at:
                ranks[at - 1] = rank(parts[at - 1] + parts[at], NEVER)
        return parts

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the characters of both pieces anew gives the same two pieces."""
        if len(self.apart) >= KEPT_PAIRS:
            self.apart.clear()
        pair = [self.pieces[left], self.pieces[right]]
        known = self.apart[left * len(self.pieces) + right] = self.merged("".join(pair)) == pair
        return known

    def encode(self, chunk: str) -> list[int]:
        """The ids of ``chunk``, in which spaces may stand for the white space mark."""
        text = chunk.replace(" ", SPACE)
        lengths, shorter, known, size = self.lengths, self.shorter, self.apart.get, len(self.pieces)
        found: list[int] = []  # pieces, and ``~at`` for an unknown character, which never merges
        failed, before, at = b"", -1, 0
        in_step, longest = True, self.automaton.iter_long(text)
        while at < len(text):
            if in_step:  # every piece so far was the longest at its place
                end, piece = next(longest, (at, -1))
            else:
                end, piece = next(self.automaton.iter_long(text[at : at + self.widest]), (0, -1))
                end += at
            if piece < 0 or end + 1 - lengths[piece] != at:
                found.append(~at)
                before, at, in_step = -1, at + 1, False
                continue
            first = piece
            while True:
                while piece >= 0:
                    apart = before < 0 or known(before * size + piece)
                    if apart is None:
                        apart = self.stay_apart(before, piece)
                    stop = at + lengths[piece]
                    if apart and not (failed and failed[stop >> 3] >> (stop & 7) & 1):
                        break
                    piece = shorter[piece]
                if piece >= 0:
                    break
                failed = failed or bytearray(len(text) // 8 + 1)
                failed[at >> 3] |= 1 << (at & 7)
                piece = found.pop()
                at -= lengths[piece]
                before = found[-1] if found else -1
                piece = shorter[piece]
                first = -1
            found.append(piece)
            before, at = piece, stop
            in_step = in_step and piece == first
        if min(found, default=0) >= 0:
            return found
        ids: list[int] = []
        for piece in found:
            ids.extend([piece] if piece >= 0 else (self.bytes[b] for b in text[~piece].encode()))
        return ids


@lru_cache(maxsize=1)
def worker_encoder(model: bytes) -> PieceEncoder:
    """One encoder per worker process, built once."""
    return PieceEncoder(model)


def spaced(text: str = "text") -> Column:
    """The text with a space before it, as the encoder expects; an empty text stays empty."""
    return F.when(F.col(text) == "", "").otherwise(F.concat(F.lit(" "), F.col(text)))


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids`` for every document: the ids of its whole text, then the vocabulary's end id.

    A null or empty text has the end id only. Rows without an id are left out,
    rows that repeat an id give a row each, and an empty table gives none.
    Other columns are ignored, whatever their names. A very long text is
    encoded at once by one task, in memory of about ten times its length.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(model.value)
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                ids, per_text = token_ids(encoder.cache, data, offsets, encoder.starts(data, offsets))
                ids = np.insert(ids, per_text[1:], encoder.end_id).astype(np.int32)
                per_text = (per_text + np.arange(len(per_text))).astype(np.int32)
                doc_ids = batch.column("doc_id").slice(first, len(per_text) - 1)
                lists = pa.ListArray.from_arrays(pa.array(per_text), pa.array(ids))
                yield pa.RecordBatch.from_arrays([doc_ids, lists], ["doc_id", "ids"])

    spaced_texts = texts(docs, id_col, text_col).select("doc_id", spaced().alias("text"))
    return spaced_texts.mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text that the vocabulary gives for ``ids``, to rows of ``doc_id, ids``."""
    with open(model_file, "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            decoded = [vocabulary.decode(ids.values.to_numpy().tolist()) for ids in batch.column("ids")]
            yield batch.append_column("decoded", pa.array(decoded, pa.string()))

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded string")
