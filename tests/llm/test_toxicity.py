"""Evidence of the two letter models against a plain Python version."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from loomkit.llm import toxicity

N = toxicity.ORDER
#: Made up: "grobble" stands for an insult.
TEXTS = [
    ("the cat sat on the mat", 0, 1), ("you grobble cat", 1, 1), ("a mat for the grobble", 1, 2),
    ("the hat is on the cat", 0, 3), ("sat sat sat", 0, 4), ("grobble grobble you", 1, 4), ("", 0, 2), (None, 1, 3),
]


def grams(text: str) -> list[str]:
    padded = " " * (2 * N - 1) + text + " " * N
    return [padded[k : k + N] for k in range(N, len(padded) - N + 1)]


def plain_evidence(texts: list[tuple[str, int, int]], left_out: int):
    """How much likelier a letter is after others when toxic, from all parts but one."""
    seen = {g for text, _, _ in texts for g in grams(text or "")}
    shorter, before = Counter(g[1:] for g in seen), Counter(g[1:-1] for g in seen)
    off = lambda n: 0 if n == 0 else toxicity.DISCOUNTS[min(n, 3) - 1]
    models = []
    for kind in (1, 0):
        counts = Counter(g for text, toxic, part in texts if toxic == kind and part != left_out for g in grams(text or ""))
        total, taken = Counter(), Counter()
        for g, n in counts.items():
            total[g[:-1]] += n
            taken[g[:-1]] += off(n)
        models.append((counts, total, taken))

    def chance(model, g: str) -> float:
        counts, total, taken = model
        weight = taken[g[:-1]] / total[g[:-1]] if total[g[:-1]] else 1.0
        own = (counts[g] - off(counts[g])) / total[g[:-1]] if total[g[:-1]] else 0.0
        return weight if g.endswith("\0") else own + weight * shorter[g[1:]] / before[g[1:-1]]

    return {g: math.log(chance(models[0], g) / chance(models[1], g)) for g in seen | {g[:-1] + "\0" for g in seen}}


def test_evidence_equals_a_plain_version(spark):
    texts = [t for t in TEXTS if t[0]]
    rows = toxicity.letter_evidence(spark.createDataFrame(texts, "text string, toxic int, part int")).collect()
    name = lambda number: number.to_bytes(N, "big").decode()
    assert len(rows) == len({r["letters"] for r in rows})
    for left_out in range(toxicity.PARTS + 1):
        plain = plain_evidence(texts, left_out)
        assert {name(r["letters"]): r["evidence"][left_out] for r in rows} == pytest.approx(plain, abs=1e-9)


def test_one_kind_of_label_teaches_nothing(spark):
    docs = spark.createDataFrame([(k, text) for k, (text, _, _) in enumerate(TEXTS)] + [(None, "x")], "id long, text string")
    for labels in ([], [(k, 0) for k in range(8)]):
        scores = toxicity.scored_texts(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
        assert len(scores) == 9 and {r["score"] for r in scores} == {0.0}
