"""Aligned tokens against a plain version with the tokenizers' own libraries.  The texts
are made up, some with broken or odd characters on purpose."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loomkit.llm import token_alignment
from loomkit.llm.tables import stored
from loomkit.llm.token_alignment import aligned_tokens, byte_tokenizer, link_strength, piece_tokenizer

TEXTS = [
    "The quick brown fox isn't here.", "The quick brown fox isn't here.", "", None, " ", "  two  spaces\n\nand\tlines ",
    "Ünïcode слово 日本語のテキスト 🙂 é", "<|endoftext|> and <s> </s> <unk> <0x41>", "under▁score", "a\x00b﻿‍",
    "antidisestablishmentarianism 1234567.89 foo_bar(baz) == {x: 1}", "z" * 3000, "word " * 500, "日本" * 1000, "\r\n  x",
]


def plain_alignment(text, a_model, b_model, byte_of):
    """``(n_a, n_b, groups)`` by comparing every token end."""
    if not text:
        return 0, 0, []
    a = a_model.encode(" " + text, add_special_tokens=False)
    b = b_model.encode(text)
    a_bytes = [bytes(byte_of[c] for c in t) for t in a.tokens]
    pieces = [b_model.id_to_piece(i) for i in b]
    b_bytes = [bytes([int(p[3:-1], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
    if b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
        return 0, 0, []
    ends = lambda tokens: [sum(map(len, tokens[: i + 1])) for i in range(len(tokens))]
    a_ends, b_ends = ends(a_bytes), ends(b_bytes)
    groups, start = [], 0
    for end in sorted(set(a_ends) & set(b_ends)):
        groups.append(([i for i, e in zip(a.ids, a_ends) if start < e <= end], [i for i, e in zip(b, b_ends) if start < e <= end]))
        start = end
    return len(a.ids), len(b), groups


@pytest.fixture(scope="module")
def expected():
    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_TOKENIZER))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_TOKENIZER))
    byte_of = token_alignment._byte_of_character()
    return [plain_alignment(t, a_model, b_model, byte_of) for t in TEXTS]


@pytest.mark.parametrize("pairs_to_send", [0, token_alignment.PAIRS_TO_SEND])
def test_alignment_and_corpus_counts_equal_plain_version(spark, expected, monkeypatch, pairs_to_send):
    monkeypatch.setattr(token_alignment, "PAIRS_TO_SEND", pairs_to_send)
    docs = spark.createDataFrame([(str(i), t, i) for i, t in enumerate(TEXTS)], "doc_id string, text string, n_a int")
    b_size = len(piece_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], token_alignment.PIECE_TOKENIZER))[1])
    got = {int(r["id"]): r for r in link_strength(stored(aligned_tokens(docs.repartition(3)), "test"), b_size).collect()}
    links = [[(a[-1], b[-1]) for a, b in groups] for _, _, groups in expected]
    counts = Counter(pair for pairs in links for pair in pairs)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    assert len(got) == len(TEXTS)
    for i, (n_a, n_b, groups) in enumerate(expected):
        r = got[i]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (n_a, n_b, len(groups), len(groups)), TEXTS[i]
        assert r["groups"] == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert r["count_sum"] == sum(counts[p] for p in links[i])
        assert r["n_best"] == sum(counts[p] == best[p[1]] for p in links[i])
    assert sum(r["n_a"] > 0 for r in got.values()) >= 11


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert link_strength(stored(aligned_tokens(docs), "test"), 10).collect() == []


def test_forgotten_windows_change_nothing(spark, monkeypatch):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string").coalesce(1)
    whole = aligned_tokens(docs).select("id", F.sha2("groups", 256)).collect()
    run = token_alignment._align(*(os.path.join(os.environ["TOKENIZER_DIR"], n) for n in
                                   (token_alignment.BYTE_TOKENIZER, token_alignment.PIECE_TOKENIZER)))
    monkeypatch.setattr(token_alignment, "REMEMBERED_WINDOWS", 2)
    monkeypatch.setattr(token_alignment, "CHUNK_CHARACTERS", 10)
    batches = docs.toArrow().to_batches()
    again = [(r["doc_id"], hashlib.sha256(r["groups"].encode()).hexdigest()) for b in run(iter(batches)) for r in b.to_pylist()]
    assert sorted(map(tuple, whole)) == sorted(again)


@pytest.mark.parametrize("windows_at_once", [1, 2, 100])
def test_groups_close_where_both_tokens_end(monkeypatch, windows_at_once):
    monkeypatch.setattr(token_alignment, "REMEMBERED_WINDOWS", windows_at_once)
    sizes = np.array([1, 2, 3])
    written = token_alignment._written_ids(3, 3)
    groups, links = token_alignment.align_tokens(np.array([2, 0, 1, 1]), np.array([0, 1, 0, 0, 2]), sizes, sizes, written)
    assert groups == "2|0,1;0|0;1,1|0,2"
    assert links.tolist() == [2 * 3 + 1, 0, 1 * 3 + 2]


def test_byte_tokenizer_knows_all_bytes():
    _, table = byte_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], token_alignment.BYTE_TOKENIZER))
    assert {bytes([b]) for b in range(256)} <= set(table)
