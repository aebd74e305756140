"""Exact, similar and repeated texts against brute force on small made-up rows."""

import hashlib
import os
import random
import re
import time

import numpy as np

import corpus_pipeline
from solum.llm import exact_dedup
from solum.llm.exact_dedup import directory, exact_duplicates
from solum.llm.repeated_passages import remove_repeated
from solum.llm.set_trie import similar_links
from solum.llm.similar_texts import similar_groups
from solum.llm.staging import staged
from solum.llm.suffix_sort import sorted_suffixes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


def odd_corpus():
    """Copies, near copies, shared passages and odd rows."""
    rng = random.Random(3)
    base, passage = [prose(rng, n) for n in (3, 30, 90, 200, 400)], prose(rng, 60)
    rows = [None, "", " \n\t ", "one", "ONE", "a b c d e", "é" * 150, "x" * 450, "ab" * 300, *base, *base[2:]]
    for text in base[1:]:
        words = text.split()
        for changes in (1, 3, 8):
            copy = list(words)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "Changed"
            rows.append(" ".join(copy))
    rows += [f"{prose(rng, 40)} {passage} {prose(rng, 20)}" for _ in range(6)]
    return [(i * 7 % 1000, text) for i, text in enumerate(rows, 1)]


def shingles(text):
    words = WORD.findall((text or "").translate(LOWER))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_exact_duplicates_match_grouping_by_text(documents):
    rows = odd_corpus()
    got = {r.doc_id: r for r in exact_duplicates(documents(rows), bucket_slots=4).collect()}
    assert len(got) == len(rows)
    for doc_id, text in rows:
        same = [i for i, t in rows if (t or "") == (text or "")]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        assert tuple(got[doc_id]) == (doc_id, max(same), len(same), doc_id == max(same), digest)


def test_exact_duplicates_of_empty_and_odd_tables(documents):
    assert exact_duplicates(documents([])).count() == 0
    rows = [(1, "a", "x"), (1, "a", "y"), (None, "a", "z"), (2, "b", None)]
    got = exact_duplicates(documents(rows, [("slot", "string")])).collect()
    assert sorted((r.doc_id, r.group_size, r.kept) for r in got) == [(1, 2, True), (1, 2, True), (2, 1, True)]


def test_exact_duplicates_read_texts_once(documents, monkeypatch):
    plans = []

    def recorded(df, purpose):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return staged(df, purpose)

    monkeypatch.setattr(exact_dedup, "staged", recorded)
    found = exact_duplicates(documents([(1, "a"), (2, "a"), (3, "b")]))
    plans.append(found._jdf.queryExecution().optimizedPlan().toString())
    assert sum("text#" in plan for plan in plans) == 1


def test_pipeline_keeps_one_row_of_repeated_documents(spark, documents):
    rows = [(1, "same text"), (2, "same text"), (2, "same text"), (1, "other text"), (3, None), (3, ""), (4, "single")]
    got = corpus_pipeline.distinct_texts(spark, documents(rows), "").collect()
    assert sorted((r.doc_id, r.text or "") for r in got) == [(1, "other text"), (2, "same text"), (3, ""), (4, "single")]


def test_pipeline_drops_documents_without_id_first(spark, documents):
    rows = [(i, "we walked along the river until it was dark", "en") for i in (1, 2, None)]
    got = corpus_pipeline.known_language(spark, documents(rows, [("lang", "string")]), "").collect()
    assert sorted(r.doc_id for r in got) == [1, 2]


def test_directory_splits_only_overfull_buckets(spark):
    slots = spark.createDataFrame([(p,) for p in [0] * 3 + [1] * 3 + [1 << 15]], "prefix int")
    depth = {r.prefix: r.depth for r in directory(slots, 3).collect()}
    assert depth == {0: 16, 1: 16, 1 << 15: 1}


def test_similar_groups_match_all_pairs(documents):
    rows = odd_corpus()
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for _ in sets:  # spread the smallest id along links until nothing changes
        for i, a in sets.items():
            for j, b in sets.items():
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(documents(rows)).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    in_small_parts = similar_groups(documents(rows), part_tokens=40).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in in_small_parts} == got
    assert similar_groups(documents([])).count() == 0


def test_prefix_tree_finds_the_groups_of_all_pairs():
    rng = np.random.default_rng(5)
    for _ in range(30):
        base = rng.choice(60, (4, 20))
        sets = [np.unique(np.where(rng.random(20) < 0.08, rng.integers(0, 60, 20), base[i % 4])) for i in range(30)]
        links = similar_links([len(s) for s in sets], sets, 80)
        near = np.array([[len(np.intersect1d(a, b)) * 100 >= 80 * len(np.union1d(a, b)) for a in sets] for b in sets])
        assert all(near[a, b] for a, b in links)
        joined = np.eye(30, dtype=bool)
        for a, b in links:
            joined[a, b] = joined[b, a] = True
        reach = [np.linalg.matrix_power(m.astype(float), 30) > 0 for m in (near, joined)]
        assert (reach[0] == reach[1]).all()


def test_repeated_passages_match_brute_force(documents):
    rows = odd_corpus()
    texts = {i: (t or "").encode() for i, t in rows}
    seen = {}
    for data in texts.values():
        for k in range(len(data) - 199):
            seen[data[k : k + 200]] = seen.get(data[k : k + 200], 0) + 1
    expected = set()
    for i, data in texts.items():
        gone = np.zeros(len(data) + 2, dtype=int)
        for k in range(len(data) - 199):
            if seen[data[k : k + 200]] > 1:
                gone[k + 1 : k + 201] = 1
        kept = bytes(b for b, g in zip(data, gone[1:-1], strict=True) if not g)
        expected.add((i, len(data), gone.sum(), (np.diff(gone) == 1).sum(), hashlib.sha256(kept).hexdigest()))
    got = remove_repeated(documents(rows)).drop("kept_text")
    assert {tuple(r) for r in got.collect()} == expected
    in_small_parts = remove_repeated(documents(rows), task_contexts=2).drop("kept_text")
    assert {tuple(r) for r in in_small_parts.collect()} == expected
    assert remove_repeated(documents([])).count() == 0


def test_suffixes_sort_as_bytes_do():
    rng = np.random.default_rng(2)
    data = rng.integers(97, 99, 600).astype(np.uint8)
    start = rng.integers(0, 500, 80)
    end = start + rng.integers(0, 100, 80)
    order, shared = sorted_suffixes(data, start, end)
    texts = [bytes(data[start[i] : end[i]]) for i in order]
    assert texts == sorted(texts)
    for k in range(1, 80):
        a, b = texts[k - 1], texts[k]
        assert a[: shared[k]] == b[: shared[k]] and a[: shared[k] + 1] != b[: shared[k] + 1] or a == b


def test_suffixes_of_many_near_copies_sort_fast():
    rng = np.random.default_rng(4)
    data = np.tile(rng.integers(97, 123, 330).astype(np.uint8), 4000)
    data[rng.integers(0, len(data), 3000)] = 0
    start = np.arange(4000) * 330
    before = time.process_time()
    order, shared = sorted_suffixes(data, start, start + 330)
    assert time.process_time() - before < 3
    texts = [data[start[i] : start[i] + 330].tobytes() for i in order]
    assert texts == sorted(texts)
    assert [len(os.path.commonprefix(pair)) for pair in zip(texts, texts[1:])] == shared[1:].tolist()
