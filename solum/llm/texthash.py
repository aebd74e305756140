"""Vectorised hashing of texts held as one UTF-8 byte buffer.

A batch of texts becomes one ``uint8`` array with document offsets. Prefix
polynomial hashes over that array (arithmetic modulo 2**64 with an odd base,
so that powers can be inverted) give the hash of any substring in constant
time, which makes word, shingle and window hashes a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BLOCK_BYTES = 1 << 20
LONG_WORD = 64  # bytes from which two words can share their polynomial hash by construction
BLOCK_TEXTS = 2048

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def byte_values(seed: int, fold_case: bool = False) -> np.ndarray:
    """A random 64-bit value per byte; with ``fold_case`` A-Z share those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(2 * seed + 1))
    if fold_case:
        values[0x41:0x5B] = values[0x61:0x7B]
    return values


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64; those for a usual block are kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if len(have) <= BLOCK_BYTES + 1:
            _powers[base] = have
    return have[:n]


def prefix_hashes(data: np.ndarray, values: np.ndarray) -> np.ndarray:
    """``P`` with ``P[e] - P[s]`` the hash of ``data[s:e]``, shifted by ``BASE**s``."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * powers(BASE, len(data)), out=out[1:])
    return out


def substring_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Position-independent hashes of the substrings ``[start, end)``."""
    return (prefix[end] - prefix[start]) * powers(INVERSE, len(prefix))[start]


def text_blocks(
    column: pa.Array, block_bytes: int = BLOCK_BYTES, block_texts: int = BLOCK_TEXTS
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into blocks of whole texts.

    Yields ``(first row, bytes, offsets)``; text ``i`` of the block is
    ``bytes[offsets[i]:offsets[i + 1]]``. Nulls count as empty texts. A text
    longer than ``block_bytes`` gets a block of its own.
    """
    column = pc.fill_null(column, "").cast(pa.large_binary())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), first + block_texts, len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def words(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of every text: their start and end bytes, and word offsets per text.

    Words are runs of bytes that ``separators`` does not mark; by default it
    marks space, tab and the line break characters 0x0A-0x0D. Words never cross
    two texts.
    """
    inside = ~separators[data]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    return start, end, np.searchsorted(start, offsets)


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES, fold_case: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of every text and word offsets; A-Z equal a-z."""
    start, end, per_text = words(data, offsets, separators)
    prefix = prefix_hashes(data, byte_values(1, fold_case))
    hashes = mix(substring_hashes(prefix, start, end))
    for i in np.flatnonzero(end - start >= LONG_WORD):
        word = data[start[i] : end[i]].tobytes()
        hashes[i] = xxh3_64_intdigest(word.lower() if fold_case else word)
    return hashes, per_text


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's ``size``-word shingles.

    A text with fewer words has its whole word sequence as its only shingle;
    a text without words has none.
    """
    hashes, per_text = word_hashes(data, offsets)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    n = len(hashes) - size + 1
    full = np.zeros(max(n, 0), dtype=np.uint64)
    for i in range(size if n > 0 else 0):
        full += hashes[i : i + n] * factors[i]
    full = mix(full)
    for a, b in zip(per_text[:-1].tolist(), per_text[1:].tolist(), strict=True):
        if b - a >= size:
            own = np.sort(full[a : b - size + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif b > a:
            short = (hashes[a:b] * factors[: b - a]).sum(dtype=np.uint64)
            yield mix(np.array([short + np.uint64(b - a)], dtype=np.uint64))
        else:
            yield np.zeros(0, dtype=np.uint64)


def ngram_buckets(data: np.ndarray, size: int, bits: int, fold_case: bool = False) -> np.ndarray:
    """Bucket number, below ``2**bits``, of the ``size``-byte string at every position."""
    n = len(data) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int32)
    values, total = byte_values(size, fold_case), np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total += (values * np.uint64((2 * i + 3) * BASE % (1 << 64)))[data[i : i + n]]
    return (total >> np.uint64(64 - bits)).astype(np.int32)
