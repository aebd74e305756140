"""Licence scan by patience alignment of documents with licence wordings.

Words that occur once in both text and wording anchor the alignment; the longest
increasing run of anchors is kept, and the gaps between them are aligned in the
same way. The share of the wording that is matched is its coverage.

A notice may be a quarter longer than the wording, by inserted words. Alignment
runs on windows that begin at every multiple of the wording's length and are long
enough to hold any notice that begins before the next one, and only where enough
of the wording's longer words stand close together for the coverage asked for.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from solum.llm.staging import texts
from solum.llm.texthash import text_blocks, word_hashes

#: Words are runs of ASCII letters and digits and of all bytes beyond ASCII.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
NOTICES = "doc_id long, license string, coverage double, start_word long, end_word long"
SHORT_WORD = 3


def longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs that increases in both places; pairs come ordered by the first."""
    tails, heads, before = [], [], []
    for i, (_, b) in enumerate(pairs):
        at = bisect_left(tails, b)
        before.append(heads[at - 1] if at else -1)
        tails[at : at + 1], heads[at : at + 1] = [b], [i]
    run, i = [], heads[-1] if heads else -1
    while i >= 0:
        run.append(pairs[i])
        i = before[i]
    return run[::-1]


def align(text: Sequence[int], wording: Sequence[int]) -> list[tuple[int, int]]:
    """Places of equal words in ``text`` and ``wording``, increasing in both."""
    found, gaps = [], [(0, len(text), 0, len(wording))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and text[a] == wording[b]:
            found.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == wording[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            found.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        in_text, in_wording = Counter(text[a:a_end]), Counter(wording[b:b_end])
        once = {wording[j]: j for j in range(b, b_end) if in_wording[wording[j]] == 1 == in_text[wording[j]]}
        anchors = longest_increasing([(i, once[text[i]]) for i in range(a, a_end) if text[i] in once])
        if anchors:
            found += anchors
            edges = [(a - 1, b - 1), *anchors, (a_end, b_end)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:], strict=False)]
        else:  # every shared word repeats: all equal places take part, the last ones first
            places = defaultdict(list)
            for j in range(b_end - 1, b - 1, -1):
                places[wording[j]].append(j)
            found += longest_increasing([(i, j) for i in range(a, a_end) for j in places.get(text[i], ())])
    return sorted(found)


def notice_width(size: int) -> int:
    """Words of text that a notice of a wording of ``size`` words may span."""
    return size + size // 4 + 1


def closest_run(pairs: list[tuple[int, int]], width: int) -> list[tuple[int, int]]:
    """The most matched words that lie within ``width`` words of text."""
    best, first = (0, 0), 0
    for last in range(len(pairs)):
        while pairs[last][0] - pairs[first][0] >= width:
            first += 1
        best = max(best, (last + 1 - first, -first))
    return pairs[-best[1] : best[0] - best[1]]


class Wordings:
    """Licence wordings as word numbers, with what is needed to find candidate windows."""

    def __init__(self, rows: list[tuple[str, str]], least_coverage: float):
        self.names, self.least_coverage = [name for name, _ in rows], least_coverage
        hashes, self.words = [np.zeros(0, dtype=np.uint64)], []
        for _, data, offsets in text_blocks(pa.array([text for _, text in rows], pa.string())):
            own, per_text = word_hashes(data, offsets, SEPARATORS)
            hashes += np.split(own, per_text[1:-1])
        self.vocabulary = np.unique(np.concatenate(hashes))
        self.words = [np.searchsorted(self.vocabulary, own) for own in hashes[1:]]
        short = {w for name, text in rows for w in text_words(text) if len(w) <= SHORT_WORD}
        marks = word_hashes(*one_text(" ".join(sorted(short))), SEPARATORS)[0]
        self.long = ~np.isin(self.vocabulary, marks)
        names = [word_hashes(*one_text(name), SEPARATORS)[0] for name in self.names]
        #: words that a wording shares with its licence's name, such as ``mit`` or the version: a notice must hold them
        self.telling = [set(self.numbers(name).tolist()) & set(own.tolist()) for name, own in zip(names, self.words, strict=True)]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Vocabulary number of every word, -1 for unknown ones."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, -1)

    def windows(self, numbers: np.ndarray, text: np.ndarray, start: np.ndarray, k: int) -> np.ndarray:
        """``(text, window)`` pairs that hold enough longer words of wording ``k``."""
        size = len(self.words[k])
        wanted = np.zeros(len(self.vocabulary) + 1, dtype=bool)
        wanted[self.words[k]] = True
        wanted[:-1] &= self.long
        need = max(1, int(np.ceil(self.least_coverage * size - 1e-9)) - int((~self.long[self.words[k]]).sum()))
        at = np.flatnonzero(wanted[numbers])
        window, within = np.divmod(at - start[text[at]], size)
        pairs = [
            np.stack([text[at], window - back], 1)[within + back * size < size + notice_width(size)] for back in range(3)
        ]
        pairs = np.concatenate(pairs)
        pairs, count = np.unique(pairs[pairs[:, 1] >= 0], axis=0, return_counts=True)
        return pairs[count >= need]


def text_words(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text).split()


def one_text(text: str) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return data, np.array([0, len(data)])


def notices(wordings: Wordings, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, float, int, int]]:
    """``(text, wording, coverage, first word, end word)`` of the notices in a block of texts.

    Where notices overlap, the one with the most matched words stays.
    """
    hashes, per_text = word_hashes(data, offsets, SEPARATORS)
    numbers, text = wordings.numbers(hashes), np.repeat(np.arange(len(offsets) - 1), np.diff(per_text))
    found = defaultdict(list)
    for k, words in enumerate(wordings.words):
        size, wording = len(words), words.tolist()
        for i, window in wordings.windows(numbers, text, per_text, k).tolist():
            begin = int(per_text[i]) + window * size
            own = numbers[begin : min(begin + size + notice_width(size), int(per_text[i + 1]))].tolist()
            run = closest_run(align(own, wording), notice_width(size))
            matched = {wording[place] for _, place in run}
            if len(run) >= wordings.least_coverage * size and wordings.telling[k] <= matched:
                first, end = (begin + run[0][0] - int(per_text[i]), begin + run[-1][0] + 1 - int(per_text[i]))
                found[i].append((-len(run), -len(run) / size, k, first, end))
    rows = []
    for i, matches in sorted(found.items()):
        taken: list[tuple[int, int]] = []
        for _, coverage, k, first, end in sorted(matches):
            if all(end <= a or first >= b for a, b in taken):
                taken.append((first, end))
                rows.append((i, k, -coverage, first, end))
    return rows


def scan_licenses(
    docs: DataFrame,
    wordings: list[tuple[str, str]],
    id_col: str = "doc_id",
    text_col: str = "text",
    least_coverage: float = 0.8,
) -> DataFrame:
    """Licence notices in documents: ``doc_id, license, coverage, start_word, end_word``.

    ``wordings`` are ``(license, text)`` pairs, a short list that is sent to all
    tasks. A notice counts when at least ``least_coverage`` of a wording's words
    match in order and close together, and among them all that also stand in the
    licence's name; A-Z equal a-z and punctuation is ignored.
    A document gets a row for each notice, and none if it has no notice or its
    text is null or empty. Repeated rows are scanned each.
    """
    known = Wordings(wordings, least_coverage)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                rows = notices(known, data, offsets)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array([batch.column("doc_id")[first + r[0]].as_py() for r in rows], pa.int64()),
                        "license": pa.array([known.names[r[1]] for r in rows], pa.string()),
                        "coverage": pa.array([r[2] for r in rows], pa.float64()),
                        "start_word": pa.array([r[3] for r in rows], pa.int64()),
                        "end_word": pa.array([r[4] for r in rows], pa.int64()),
                    }
                )

    return texts(docs, id_col, text_col).mapInArrow(scan, NOTICES)
