"""Cross-validation of the title text model, and the AUC behind it."""

from __future__ import annotations

import os
import random

import pytest
from loomkit.plans.title_tuning import choose_title_model, cross_validate, tune_title_model
from loomkit.sources.tables import SCHEMAS
from tests.tables import element, page


def all_pairs_auc(rows):
    wins = pairs = 0
    for score, positives, _ in rows:
        for other, _, negatives in rows:
            pairs += positives * negatives
            wins += positives * negatives * (1.0 if score > other else 0.5 if score == other else 0.0)
    return wins / pairs if pairs else None


def pages_and_elements(spark, page_ids):
    """Made-up pages with one heading and three paragraphs each."""
    rows = []
    for p in page_ids:
        rows.append(element(p, 0, "H1", 121, 1, 1, 10, 20, 5, 5, 9, "title"))
        rows += [element(p, i, "P", 80, 1, 1, 10, 50 * i, 5, 5, 9, "unknown") for i in (1, 2, 3)]
    return (spark.createDataFrame(rows + rows[:4], SCHEMAS["page_elements"]),
            spark.createDataFrame([page(p, "a.example", "training") for p in page_ids], SCHEMAS["crawled_pages"]))


def test_too_few_pages_or_none(spark, scratch):
    elements, pages = pages_and_elements(spark, [5, 10])
    one_fold = choose_title_model(elements, pages, f"{scratch}/one").orderBy("l2").collect()
    assert [(r["elements"], r["mean_auc"], r["is_best"]) for r in one_fold] == [
        (8, None, True), (8, None, False), (8, None, False)
    ]
    none = choose_title_model(elements.limit(0), pages, f"{scratch}/none").orderBy("l2").collect()
    assert [(r["elements"], r["titles"], r["is_best"]) for r in none] == [(0, 0, True), (0, 0, False), (0, 0, False)]


def test_folds_with_one_kind_of_element_have_no_auc(spark, scratch):
    rows = [(f, f"{c} 1 {f}", 1.0 if c == "121" and f != 2 else 0.0, 2) for f in (0, 1, 2) for c in ("121", "80")]
    documents = spark.createDataFrame(rows, "fold int, document string, label double, rows bigint")
    got = {r["fold"]: r["auc"] for r in cross_validate(documents, scratch, [0.01]).collect()}
    assert got == {0: 1.0, 1: 1.0, 2: None}


def test_title_model_is_better_than_chance(spark, data_root):
    rows = tune_title_model(spark, os.path.join(data_root, "sf0.01")).collect()
    assert sum(r["is_best"] for r in rows) == 1
    best = max(rows, key=lambda r: (r["mean_auc"], -r["l2"]))
    assert best["is_best"] and all(0.5 < r["mean_auc"] <= 1 for r in rows)
