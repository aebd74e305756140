"""Token ids of many texts, encoding each distinct chunk of text only once.

A chunk is a stretch of text that a tokenizer treats on its own, mostly a word
with the space before it. Texts are long, but their chunks repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

CACHE_BYTES = 96 << 20
ENTRY_BYTES = 250  # what a cached chunk takes besides its own bytes and ids


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts may be cut so that a tokenizer gives the same ids for the parts.

    A cut lies before a space that follows a visible character, as no token
    joins the two. Characters that may be white space in Unicode or in a
    vocabulary (such as U+2581), and control characters, do not count as visible.
    """
    if not len(data):
        return np.zeros(0, dtype=np.int64)
    spaces = np.flatnonzero(data == 0x20)
    before, second, third = (np.where(spaces >= k, data[spaces - k], 0) for k in (1, 2, 3))
    visible = (before > 0x20) & (before != 0x7F) & ~((second == 0xC2) & (before <= 0xA0) & (before >= 0x80))
    visible &= ~((third >= 0xE1) & (third <= 0xE3) & (before >= 0x80))
    cut = np.zeros(len(data), dtype=bool)
    cut[spaces[visible]] = True
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cut)


def distinct_chunks(data: np.ndarray, starts: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The distinct chunks that begin at ``starts``, compared by their bytes, and each chunk's place among them."""
    ends = np.append(starts, len(data)).astype(np.int64)
    buffers = [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))]
    encoded = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), buffers).dictionary_encode()
    return encoded.dictionary.to_pylist(), encoded.indices.to_numpy()


def ragged(flat: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices ``flat[at[i]:at[i] + sizes[i]]`` joined."""
    ends = np.cumsum(sizes)
    return flat[np.repeat(at - (ends - sizes), sizes) + np.arange(int(sizes.sum()))]


class ChunkCache:
    """Results of ``compute`` by chunk, for the chunks used last, in about ``limit`` bytes."""

    def __init__(self, compute: Callable[[str], Sequence], limit: int = CACHE_BYTES):
        self.compute, self.limit = compute, limit
        self.recent: dict[bytes, Sequence] = {}
        self.older: dict[bytes, Sequence] = {}
        self.size = 0

    def get(self, chunks: list[bytes]) -> list[Sequence]:
        results = list(map(self.recent.get, chunks))
        for i, found in enumerate(results):
            if found is None:
                chunk = chunks[i]
                found = self.older.get(chunk)
                if found is None:
                    found = self.compute(chunk.decode())
                results[i] = found
                self.size += ENTRY_BYTES + len(chunk) + 8 * len(found)
                if self.size > self.limit // 2:
                    self.older, self.recent, self.size = self.recent, {}, 0
                self.recent[chunk] = found
        return results


def token_ids(
    cache: ChunkCache, data: np.ndarray, offsets: np.ndarray, starts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a block of texts, cut at ``starts`` or else before words, and the id offsets of every text."""
    starts = chunk_starts(data, offsets) if starts is None else starts
    chunks, place = distinct_chunks(data, starts)
    encoded = cache.get(chunks)
    sizes = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
    flat = np.fromiter(chain.from_iterable(encoded), dtype=np.uint32, count=int(sizes.sum()))
    lengths = sizes[place]
    per_text = np.concatenate(([0], np.cumsum(lengths)))[np.searchsorted(starts, offsets)]
    return ragged(flat, (np.cumsum(sizes) - sizes)[place], lengths), per_text
