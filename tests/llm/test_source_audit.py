"""Word differences of sources against plain Python, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from loomkit.llm import source_audit
from loomkit.llm.source_audit import source_differences

SCHEMA = "text string, lang string, source string, term int, n int"
WORD = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def plain_differences(docs, min_documents, top):
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source, *_ in docs:
        lang, source = lang or "", source or ""
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        groups.add((lang, source))
        counts[lang, source].update(words)
        documents[lang].update(set(words))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in documents[lang].items() if n >= min_documents]
        sources = [s for g, s in groups if g == lang]
        total = {s: sum(counts[lang, s][t] for t in kept) for s in sources}
        share = {(s, t): 1 + 10**9 * (counts[lang, s][t] + 2) // (total[s] + 2 * len(kept)) for s in sources for t in kept}
        of_lang = {t: 1 + 10**9 * (sum(counts[lang, s][t] for s in sources) + 2) // (sum(total.values()) + 2 * len(kept))
                   for t in kept}
        f = lambda p, q: (p - q) ** 2 // (p + q)
        for s in sources:
            pairs = [(-sum(f(share[s, t], share[o, t]) for t in kept), o) for o in sources if o != s]
            terms = [(-f(share[s, t], of_lang[t]), t) for t in kept if counts[lang, s][t] and share[s, t] > of_lang[t]]
            for part, rows in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda r: (r[0], r[1].encode()))[:top])):
                out |= {(lang, s, part, item, -v, i) for i, (v, item) in enumerate(rows, 1)}
    return out


def made_up_texts(seed):
    rng = random.Random(seed)
    vocabulary = ["a", "Ab", "abcdefgh", "abcdefghi", "abcdefghij", "été", "Ünder", "слово", "слововой", "日本語" * 30,
                  "日本語" * 29 + "日本", "z" * 200, "z" * 201, "🙂"] + [f"w{chr(97 + i)}{chr(97 + i % 7)}" for i in range(20)]
    docs = []
    for i in range(150):
        source = rng.choice(["web", "web", "web", "wiki", "book", None])
        weights = [1 + (k * len(source or "") % 5) for k in range(len(vocabulary))]
        words = rng.choices(vocabulary, weights, k=rng.randint(0, 60))
        docs.append((rng.choice([" ", "1", "\n", "_-"]).join(words), rng.choice(["de", "de", None]), source, i, i))
    return docs + docs[:5] + [(None, "de", "empty", 1, 1), ("", "xx", "a", 1, 1), ("q", "xx", "b", 1, 1)]


@pytest.mark.parametrize("slice_bytes", [1, 3000, source_audit.SLICE_BYTES])
def test_differences_equal_plain_version(spark, slice_bytes):
    docs = made_up_texts(slice_bytes)
    got = source_differences(spark.createDataFrame(docs, SCHEMA).repartition(3), 10, 6, slice_bytes).collect()
    want = plain_differences(docs, 10, 6)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_runs_are_equal_words():
    words = [b"a", b"abcdefgh", b"abcdefghi", b"a", b"x" * 90, b"x" * 91, b"x" * 90, b"abcdefgh", b"b" * 16, b"b" * 17]
    data = np.frombuffer(b" ".join(words) + bytes(8), np.uint8)
    starts, lengths = source_audit.word_pointers(data[:-8], np.array([0, len(data) - 8]))
    runs = source_audit.equal_runs(data, starts, lengths).tolist()
    assert len(runs) == len(words)
    assert all((runs[i] == runs[j]) == (a == b) for i, a in enumerate(words) for j, b in enumerate(words))


def test_no_documents(spark):
    assert source_differences(spark.createDataFrame([], SCHEMA)).collect() == []
