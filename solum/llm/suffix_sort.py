"""Sorting short suffixes of byte strings.

The suffixes are compared as they are, byte by byte, by Python's own sort. What
neighbours share is then read off one block of their bytes after the other, so
the time grows with the bytes of the suffixes and no comparison can be wrong.
"""

from __future__ import annotations

import numpy as np

BLOCK_BYTES = 1 << 22


def sorted_suffixes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted order of suffixes ``data[start[i]:end[i]]`` and what each shares with the one before it."""
    held = data.tobytes()
    suffixes = [held[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)]
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    return np.array(order, dtype=np.int64), shared_beginnings([suffixes[i] for i in order])


def shared_beginnings(strings: list[bytes]) -> np.ndarray:
    """How many bytes each string has in common with the beginning of the one before it."""
    sizes = np.fromiter(map(len, strings), dtype=np.int64, count=len(strings))
    shared, width = np.zeros(len(strings), dtype=np.int64), int(sizes.max(initial=0)) + 1
    rows = max(BLOCK_BYTES // width, 1)
    for first in range(1, len(strings), rows):
        block = strings[first - 1 : first + rows]
        padded = np.array(block, dtype=f"S{width}").view(np.uint8).reshape(len(block), width)
        differ = padded[1:] != padded[:-1]
        differ[:, -1] = True  # padding; longer agreement than the shorter string is cut off below
        shorter = np.minimum(sizes[first : first + rows], sizes[first - 1 : first + rows - 1][: len(block) - 1])
        shared[first : first + rows] = np.minimum(differ.argmax(axis=1), shorter)
    return shared
