"""Sentence-piece encoding, token alignment and the conversation trie against libraries and brute force."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from solum.llm import piece_encoder, token_alignment
from solum.llm.conversation_trie import prefix_trie, turn_sequences

FOLDER = os.environ["TOKENIZER_DIR"]
MODEL, RANKS = f"{FOLDER}/piece_bpe_32k.model", f"{FOLDER}/byte_bpe_50k.tiktoken"
PARTS = ["a", "b", "the", "ing", "é", "日", "本", " ", " ", "  ", "▁", "\t", "\n", "\r", " ", "　", "😀", "\x00", ".", "10", "="]


def odd_texts():
    rng = random.Random(5)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(1, 50))) for _ in range(300)]
    runs = [c * n for c in (" ", "a", "=", "日") for n in (1, 15, 16, 17, 33, 5000)]
    return [None, "", " ", "<s> </s> <0x41>", "<|endoftext|>", *texts, *texts[:5], *runs, "we walked along the river. " * 40]


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(model_file=MODEL)


def test_pieces_equal_those_of_the_library(documents, pieces):
    texts = odd_texts()
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(None, "no id", "x")]
    got = piece_encoder.decode_ids(piece_encoder.encode_texts(documents(rows, [("ids", "string")]), MODEL), MODEL).collect()
    expected = {i: pieces.encode(text or "", add_eos=True) for i, text in enumerate(texts)}
    assert len(got) == len(texts) and {r.doc_id: r.ids for r in got} == expected
    assert {r.doc_id: r.decoded for r in got} == {i: pieces.decode(ids) for i, ids in expected.items()}
    assert piece_encoder.encode_texts(documents([]), MODEL).count() == 0


def token_bytes(piece):
    return bytes([int(piece[3:5], 16)]) if piece.startswith("<0x") and len(piece) == 6 else piece.replace("▁", " ").encode()


def linked_groups(text, tokenizer, pieces):
    """Groups of both tokenizers' ids between shared ends, or None for a text that is not given back."""
    whole = tokenizer.encode(" " + text, add_special_tokens=False)
    ends_a, known = [], 0
    for i in range(len(whole.ids)):  # a token may end inside a character, so take bytes from the text itself
        known += len(RANKED[whole.ids[i]])
        ends_a.append(known)
    ids_b = pieces.encode(text)
    tokens_b = [token_bytes(pieces.id_to_piece(i)) for i in ids_b]
    if not text or b"".join(tokens_b) != (" " + text).encode():
        return None
    ends_b = [sum(map(len, tokens_b[: i + 1])) for i in range(len(tokens_b))]
    groups, a, b = [], 0, 0
    for cut in sorted(set(ends_a) & set(ends_b)):
        last_a, last_b = ends_a.index(cut) + 1, ends_b.index(cut) + 1
        groups.append((whole.ids[a:last_a], ids_b[b:last_b]))
        a, b = last_a, last_b
    return groups


def ranked_tokens():
    import base64

    with open(RANKS, "rb") as file:
        return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}


RANKED = ranked_tokens()


def test_links_of_two_tokenizers_match_brute_force(documents, pieces):
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    texts = [text for text in odd_texts() if len(text or "") < 2000]
    groups = {i: linked_groups(text or "", tokenizer, pieces) for i, text in enumerate(texts)}
    links = {i: Counter((a, b) for own in g or [] for a in own[0] for b in own[1]) for i, g in groups.items()}
    counts, best = Counter(pair for own in links.values() for pair in own), defaultdict(int)
    for (a, _), count in counts.items():
        best[a] = max(best[a], count)
    aligned = token_alignment.align_texts(documents([*enumerate(texts), (None, "no id")]).repartition(3), RANKS, MODEL)
    got = {r.doc_id: r for r in token_alignment.link_scores(aligned).collect()}
    assert sorted(got) == sorted(groups)
    for i, own in groups.items():
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own or [])
        sizes = (sum(len(g[0]) for g in own or []), sum(len(g[1]) for g in own or []), len(own or []), links[i].total())
        worth = (sum(n for (a, b), n in links[i].items() if counts[a, b] == best[a]), sum(n * counts[pair] for pair, n in links[i].items()))
        assert (got[i].groups, got[i].n_a, got[i].n_b, got[i].n_groups, got[i].n_links) == (text, *sizes)
        assert (got[i].n_best, got[i].count_sum) == worth
    assert token_alignment.link_scores(token_alignment.align_texts(documents([]), RANKS, MODEL)).count() == 0


def trie_nodes(conversations):
    """All nodes of made-up conversations, counted one by one."""
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for i in sorted(conversations):
        for depth in range(len(conversations[i]) + 1):
            members[conversations[i][:depth]].append(i)
    children.update(node[:-1] for node in members if node)
    for node, own in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1]) if node else 0
            leaves[node[:depth]] += not children[node]
    rows = []
    for node, own in members.items():
        ends = ",".join(str(i) for i in own if conversations[i] == node)
        parent = members[node[:-1]][0] if node else None
        counts = (len(own), children[node], leaves[node], saved[node])
        rows.append((own[0], len(node), parent, *counts, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


def test_prefix_trie_matches_brute_force(spark):
    rng = random.Random(6)
    conversations = {i: tuple((rng.choice("ua"), rng.choice(["", "é", "yes", "no"])) for _ in range(rng.choice([1, 2, 3, 7]))) for i in range(60)}
    conversations |= {i: (("u", "hello"), ("a", "hi")) for i in range(100, 160)}  # a third are copies
    conversations[7] = conversations[8] + (("u", "more"),) * 40  # longer than one turn matrix
    rows = [(i, None if n == 0 else n, role or None, text or None) for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "u", "no id")], "conv_id long, turn long, role string, text string")
    sequences = turn_sequences(turns.withColumn("id", F.lit("clash")))
    empty = sequences.limit(1).select(F.lit(500).cast("long").alias("conv_id"), F.slice("turns", 1, 0).alias("turns"))
    got = sorted((tuple(r) for r in prefix_trie(sequences.unionByName(empty)).collect()), key=lambda r: r[:2])
    assert got == trie_nodes(conversations | {500: ()})
    assert prefix_trie(sequences.limit(0)).count() == 0
