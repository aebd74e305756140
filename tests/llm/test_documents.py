"""Language, quality, licences, benchmark leaks, packing, archives and URLs."""

import gzip
import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from solum.llm import decontaminate, language_id, license_scan, license_texts, packing, quality, sampling, seed_urls, url_filter, warc
from solum.llm.texthash import word_hashes

ENGLISH = "the weather was fine and we walked along the river with our friends until it was dark "
GERMAN = "das Wetter war schön und wir gingen mit unseren Freunden am Fluss entlang bis es dunkel war "


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_language_of_held_out_texts(documents):
    rng = random.Random(1)
    texts = [(" ".join(rng.sample(base.split(), 9)), lang) for base, lang in ((ENGLISH, "en"), (GERMAN, "de")) * 40]
    rows = [(i, text, lang) for i, (text, lang) in enumerate(texts)]
    model = language_id.train(documents(rows[:60], [("lang", "string")]))
    odd = [(100, None, "en"), (101, "", "en"), (102, "12 ?!", None), (103, "カタカナ", None)]
    got = {r.doc_id: r for r in language_id.with_language(documents(rows[60:] + odd, [("lang", "string")]), model).collect()}
    assert all(got[i].language.lang == lang and not got[i].language.rejected for i, _, lang in rows[60:])
    assert [got[i].language.lang for i in (100, 101, 102)] == ["und"] * 3
    assert all(got[i].language.rejected for i in (100, 101, 102, 103))


def test_unknown_languages_and_random_letters_are_rejected(spark, data_root, documents):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language_id.train(docs.where("doc_id % 3 <> 1"))
    known = language_id.with_language(docs.where("doc_id % 3 = 1"), model).where(language_id.has_letter(F.col("text")))
    assert known.where("language.rejected").count() == 0 < known.count()
    rng = random.Random(4)
    noise = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz" + " " * spaces, k=n)) for spaces in (0, 5) for n in (150, 900, 9000)]
    foreign = [
        "Погода была прекрасная, и мы гуляли вдоль реки с друзьями до самой ночи. ",
        "Ο καιρός ήταν καλός και περπατήσαμε κατά μήκος του ποταμού με τους φίλους μας. ",
        "كان الطقس جميلا ومشينا على طول النهر مع أصدقائنا حتى حل الظلام وعدنا إلى البيت. ",
        "天气很好,我们和朋友们沿着河边散步,直到天黑才回家。昨天我在图书馆看了一本有趣的书。",
        "Sää oli kaunis ja kävelimme joen vartta ystäviemme kanssa, kunnes tuli pimeä ja palasimme kotiin. ",
    ]
    texts = [*noise, *foreign, *(text * 40 for text in foreign)]
    short = ["The end.", "Yes", "Le chat", "und", "la casa"]
    got = language_id.with_language(documents(list(enumerate(texts + short))), model).collect()
    assert [r.doc_id for r in got if not r.language.rejected] == list(range(len(texts), len(texts) + len(short)))


def test_training_sample_takes_the_least_hashes_of_each_label(spark):
    rows = [(i, f"text {i}", "ab"[i % 3 == 0]) for i in range(300)] + [(7, "a text", "a")] * 50
    rows += [(1000, "x" * 300_000, "a"), (None, "no id", "a"), (1001, None, "b"), (1002, "no label", None)]
    table = spark.createDataFrame(rows, "id long, text string, label string")
    hashes = {r.id: r.h for r in table.dropna().selectExpr("id", "xxhash64(id) h").collect()}
    for size in (1, 40, 1000):
        got = [(r.label, r.id, r.text) for r in sampling.labelled_sample(table, size).collect()]
        expected = []
        for label in "ab":
            ids = {i for i, text, own in rows[:-4] if own == label}
            expected += [(label, i, "a text" if i == 7 else f"text {i}") for i in sorted(ids, key=hashes.get)[:size]]
        assert sorted(got) == sorted(expected)


def test_language_model_without_training_rows_rejects_all(documents):
    empty = language_id.train(documents([], [("lang", "string")]))
    assert language_id.with_language(documents([(1, "text")]), empty).first().language.lang == "und"


def test_quality_of_held_out_texts(documents, spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(ENGLISH.split() if i % 2 else ["!!!", "$$$", "BUY", "###"], k=30))) for i in range(120)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(90)], "doc_id long, quality int")
    model = quality.train(documents(rows[:90]), labels)
    got = quality.score_quality(documents([*rows[90:], (500, None), (501, "")]), model).collect()
    assert all(r.predicted == r.doc_id % 2 for r in got if r.doc_id < 500)
    assert len({r.score for r in got if r.doc_id >= 500}) == 1 and all(0 <= r.score <= 1 for r in got)


def test_license_notices_are_found_whole_broken_and_repeated(documents):
    mit = license_texts.LICENSES["MIT"][2]
    broken = mit.replace("charge", "cost").replace("merge, ", "")
    apache = license_texts.LICENSES["Apache-2.0"][0]
    rows = [(1, ENGLISH * 40 + broken), (2, f"{apache}\n{apache}"), (3, ENGLISH * 50), (4, None), (5, ""), (6, "License")]
    got = license_scan.scan_licenses(documents(rows), license_texts.license_rows()).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(1, "MIT"), (2, "Apache-2.0"), (2, "Apache-2.0")]
    assert min(r.coverage for r in got) > 0.9


def test_stretched_license_notice_is_found_wherever_it_begins(documents):
    wording = [f"wording{i}" for i in range(40)]
    notice = [word for i, word in enumerate(wording) if i % 6 != 5]
    for i in range(16):
        notice.insert(3 * i + 1, "inserted")
    rows = [(begin, " ".join(["before"] * begin + notice + ["after"] * 60)) for begin in range(90)]
    got = license_scan.scan_licenses(documents(rows), [("made-up", " ".join(wording))]).collect()
    assert sorted((r.doc_id, r.start_word, r.end_word) for r in got) == [(i, i, i + len(notice)) for i in range(90)]
    assert len(notice) == 50 and {r.coverage for r in got} == {34 / 40}


def test_alignment_is_a_common_subsequence():
    assert license_scan.align([9, 1, 2, 3, 9, 4], [1, 2, 3, 4]) == [(1, 0), (2, 1), (3, 2), (5, 3)]
    assert license_scan.align([1, 1, 2, 1], [2, 1, 1]) in ([(2, 0), (3, 1)], [(2, 0), (3, 2)], [(0, 1), (1, 2)], [(0, 1), (3, 2)], [(1, 1), (3, 2)])
    assert license_scan.align([], [1]) == []


def test_benchmark_leaks_survive_replaced_words(documents, spark):
    item = "a quick brown fox jumps over one lazy dog while nine grey geese look down from above"
    words = item.split()
    for k in (2, 9, 14):
        words[k] = "changed"
    rows = [(1, f"{ENGLISH} {item.upper()} {ENGLISH}"), (2, f"{ENGLISH} {' '.join(words)}"), (3, ENGLISH * 9)]
    rows += [(4, None), (5, ""), (6, " ".join(item.split()[:8])), (1, item)]
    items = spark.createDataFrame([(7, item), (8, None), (9, "the river"), (7, item)], "item_id long, text string")
    for block_items in (1, 100):
        got = decontaminate.find_leaks(documents(rows), items, block_items=block_items).collect()
        assert sorted((r.doc_id, r.item_id, r.matched_words) for r in got) == [(1, 7, 17), (1, 9, 2), (2, 7, 14), (2, 9, 2), (3, 9, 2)]
    assert decontaminate.find_leaks(documents(rows), items.limit(0)).count() == 0


def test_short_benchmark_items_are_found(documents, spark):
    words = "which small grey bird sings before dawn in our old garden every spring".split()
    items = spark.createDataFrame([(n, " ".join(words[:n])) for n in range(1, 13)], "item_id long, text string")
    rows, expected = [], set()
    for n in range(1, 13):
        allowed = n // 5 if n >= 7 else 0
        for places in (c for k in range(allowed + 2) for c in itertools.combinations(range(n), k)):
            text = ["changed" if i in places else word for i, word in enumerate(words[:n])]
            rows.append((100 * len(rows) + n, " ".join(["so", *text, "then"])))
            if len(places) <= allowed:
                expected.add((rows[-1][0], n, n - len(places)))
    got = decontaminate.find_leaks(documents(rows), items).collect()
    assert {(r.doc_id, r.item_id, r.matched_words) for r in got if r.item_id == r.doc_id % 100} == expected


def thue_morse_words():
    """Two words of 1,024 letters, one with a and b swapped, that share many simple polynomial hashes."""
    word = "a"
    for _ in range(10):
        word += word.translate(str.maketrans("ab", "ba"))
    return [word, word.translate(str.maketrans("ab", "ba"))]


def test_long_words_with_equal_polynomials_have_different_hashes():
    data = np.frombuffer(" ".join(thue_morse_words()).encode(), dtype=np.uint8)
    assert len(set(word_hashes(data, np.array([0, len(data)]))[0].tolist())) == 2


def test_licences_are_told_apart_by_name(documents):
    affero = "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published"
    texts = {
        "Licensed under the MIT License.": ["MIT"],
        "Licensed under the Foo License.": [],
        "Released under the Open Government License.": [],
        "Licensed under the Apache License, Version 1.1.": [],
        "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
        f"This program is free software: {affero} by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version.": ["AGPL-3.0"],
        "This work is licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
    }
    found = license_scan.scan_licenses(documents(list(enumerate(texts))), license_texts.license_rows()).collect()
    assert {i: [r.license for r in found if r.doc_id == i] for i in range(len(texts))} == dict(enumerate(texts.values()))


def test_packing_keeps_every_id_once(documents, ranks):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(ranks.replace("tiktoken", "json"))
    twins = thue_morse_words()
    texts = [None, "", " ", "a\x01 b", "  two  spaces ", "née\u00a0 été\n\n\tà", "<|endoftext|> z", "a<|endoftext|>b <|endoftext|>", "x" * 900, *twins, ENGLISH * 30]
    texts += [ENGLISH[: 7 * i] for i in range(1, 12)]
    rows = list(enumerate(texts))
    got = packing.pack_documents(documents(rows), ranks, capacity=64).collect()
    ends = {}
    for r in sorted(got, key=lambda r: (r.doc_id, r.start)):
        ids = np.array([*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1], dtype="<u4")
        assert (r.start, r.doc_tokens) == (ends.get(r.doc_id, 0), len(ids))
        assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
        ends[r.doc_id] = r.start + r.length
    assert len(ends) == len(rows)
    sequences = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64 and sorted(sequences) == list(range(len(sequences)))
    assert packing.pack_documents(documents([]), ranks).count() == 0


def test_archives_round_trip_and_are_deterministic(spark, tmp_path):
    long = "<p>" + "é" * 200
    rows = [(5, "http://a/", long), (2, None, long), (9, "x\ny", ""), (4, "u", None), (7, "u", "short"), (8, "u", "short")]
    pages = spark.createDataFrame([*rows, (None, "u", "no id")], "page_id long, url string, html string")
    files = []
    for name in ("one", "two"):
        folder = f"file://{tmp_path}/{name}"
        manifest = warc.write_archives(pages.repartition(3), folder, roll_bytes=900, shard_bytes=900)
        files.append({r.file: (r.sha256, r.records) for r in manifest.collect()})
    assert files[0] == files[1] and len(files[0]) > 1
    assert all(gzip.open(tmp_path / "one" / name).read(8) == b"WARC/1.1" for name in files[0])
    got = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items() if i in (2, 5, 7)} == {
        2: ("response", None),
        5: ("revisit", 2),
        7: ("response", None),
    }
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
    assert warc.archive_round_trip(pages.limit(0)).count() == 0


def test_url_rules_and_classifier(spark):
    rules = [("org", "/", "allow"), ("site.org", "/ads/", "block"), ("net", "/x", "block")]
    urls = ["http://A.site.org/ads/1?q", "http://site.org/", "http://mysite.org/ads/", "http://site.org", "x://b.net/xy#z"]
    urls += ["https://casino-spins.test/en/4", "https://history.test/en/4", None, "no scheme", "a://b.net/c://d.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "1 as host")
    seeds = spark.createDataFrame(seed_urls.seed_rows(), "url string, label int")
    got = {r.page_id: r for r in url_filter.filter_urls(pages, seeds, rules).collect()}
    assert [got[i].rule for i in range(10)] == ["site.org/ads/", "org/", "org/", None, "net/x", *[None] * 5]
    assert [got[i].verdict for i in (0, 1, 2, 4, 5, 6)] == ["block", "allow", "allow", "block", "block", "allow"]
    assert [(got[i].host, got[i].path) for i in (0, 3, 7, 8, 9)] == [
        ("a.site.org", "/ads/1"),
        ("site.org", ""),
        ("", ""),
        ("", ""),
        ("b.net", "/c://d.org/"),
    ]
