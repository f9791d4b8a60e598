"""Near-duplicates by sketches against comparing all pairs, on made-up texts."""

from __future__ import annotations

import os
import random
import re

import pyarrow.parquet as pq
import pytest

from loomkit.llm.sketched_copies import near_copies, sketched_groups

WORD = re.compile("[^\x20\x09-\x0d]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def plain_groups(docs):
    """``id -> (shingles, component)`` by comparing all pairs of different sets."""
    sets = {i: frozenset(shingles(t)) for i, t in docs}
    members = {}
    for i, s in sets.items():
        members.setdefault(s, []).append(i)
    distinct = sorted((s for s in members if s), key=len)
    root = {s: s for s in distinct}

    def find(s):
        while root[s] is not s:
            s = root[s]
        return s

    for i, a in enumerate(distinct):
        for b in distinct[i + 1 :]:
            if len(a) * 100 < 85 * len(b):
                break
            common = len(a & b)
            if 100 * common >= 85 * (len(a) + len(b) - common):
                root[find(a)] = find(b)
    low = {}
    for s in distinct:
        low[find(s)] = min([low.get(find(s), min(members[s])), *members[s]])
    return {i: (len(s), low[find(s)] if s else i) for i, s in sets.items()}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_comparing_all_pairs(spark):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(3000)]
    common = rng.choices(vocabulary, k=60)
    texts = [None, "", " \n", "one", "ONE", "one two", "one two three", "one two three "]
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([4, 12, 60, 150, 900]))
        texts += [edited(rng, base, rng.randint(0, max(1, len(base) // 25))) for _ in range(rng.randint(1, 6))]
    # A family of close variants, many of them just below the similarity, and a shared passage.
    base = rng.choices(vocabulary, k=200)
    texts += [edited(rng, base, rng.randint(0, 9)) for _ in range(150)]
    texts += [" ".join(common + rng.choices(vocabulary, k=rng.choice([5, 40, 90]))) for _ in range(120)]
    docs = list(enumerate(texts))
    rng.shuffle(docs)
    df = spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id long, text string, value int, set_id string")
    rows = sketched_groups(df).collect()
    want = plain_groups(docs)
    assert len(rows) == len(docs)
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in rows} == want
    assert all(r["kept"] == (r["id"] == r["component_id"]) for r in rows)


def test_repeated_rows_null_ids_and_no_rows(spark):
    schema = "doc_id string, text string"
    rows = [("b", "a b c d"), ("b", "a b c d"), ("a", "A B C D"), (None, "a b c d"), (None, "q"), (None, None)]
    got = sorted(((r["id"], r["component_id"], r["kept"]) for r in sketched_groups(spark.createDataFrame(rows, schema)).collect()), key=repr)
    assert got == sorted([("b", "a", False), ("b", "a", False), ("a", "a", True), (None, "a", False), (None, None, True), (None, None, True)], key=repr)
    assert sketched_groups(spark.createDataFrame([], schema)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_documents(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    table = pq.read_table(os.path.join(tables, "documents.parquet"), columns=["doc_id", "text"])
    want = plain_groups(list(zip(*(c.to_pylist() for c in table.columns))))
    got = near_copies(spark, tables).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == want
