"""Titles scored by models of other pages: doubtful labels and thresholds."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from loomkit.plans.title_labels import doubtful_labels, scored_by_other_pages, suspect_title_labels, threshold_table
from loomkit.operators import elements
from loomkit.sources.tables import SCHEMAS
from tests.tables import element, page

SCORED = "page_id long, position int, label double, score double"


def test_thresholds_equal_counting_at_each_score(spark, scratch):
    rng = random.Random(3)
    rows = [(1, k, float(rng.random() < 0.2), round(rng.gauss(0, 1), 1)) for k in range(500)]
    got = threshold_table(spark.createDataFrame(rows, SCORED), f"{scratch}/many").collect()
    titles = sum(r[2] for r in rows)
    assert {r["score"] for r in got} == {r[3] for r in rows} and len(got) == len({r[3] for r in rows})
    for r in got:
        above = [label for _, _, label, score in rows if score >= r["score"]]
        want = (len(above), sum(above), sum(above) / len(above), sum(above) / titles, 2 * sum(above) / (len(above) + titles))
        assert (r["predicted"], r["found"], r["precision"], r["recall"], r["f1"]) == pytest.approx(want)
    assert [r["score"] for r in got if r["is_best"]] == [max(got, key=lambda r: (r["f1"], r["score"]))["score"]]


def test_thresholds_without_titles_or_rows(spark, scratch):
    rows = spark.createDataFrame([(1, 0, 0.0, 0.5), (1, 1, 0.0, 0.2)], SCORED)
    got = threshold_table(rows, f"{scratch}/untitled").orderBy("score").collect()
    assert [(r["predicted"], r["recall"], r["f1"], r["is_best"]) for r in got] == [(2, None, 0, False), (1, None, 0, True)]
    assert threshold_table(rows.limit(0), f"{scratch}/none").collect() == []


def test_doubtful_pages(spark):
    rows = [(1, 0, 1.0, 2.0), (1, 1, 0.0, 2.0), (2, 0, 0.0, 2.0), (2, 1, 1.0, 2.0), (2, 2, 1.0, 1.0), (3, 5, 0.0, -1.0)]
    got = doubtful_labels(spark.createDataFrame(rows, SCORED)).orderBy("page_id").collect()
    assert [tuple(r) for r in got] == [(2, 0, 2.0, 2, 2.0), (3, 5, -1.0, 0, None)]


def test_own_labels_do_not_change_a_score(spark, scratch):
    # Made-up pages with one heading and two paragraphs each.
    def scores(folder, swapped):
        rows = []
        for p in range(-3, 7):
            kinds = ("unknown", "title") if p == swapped else ("title", "unknown")
            rows += [element(p, 0, "H1", 121, 1, 1, 10, 20, 5, 5, 9, kinds[0]), element(p, 1, "P", 80, 1, 1, 10, 50, 5, 5, 9, kinds[1]),
                     element(p, 2, "P", 80, 1, 1, 10, 90, 5, 5, 9, "unknown")]
        training = elements.elements_in(
            spark.createDataFrame(rows + rows[:5], SCHEMAS["page_elements"]),
            spark.createDataFrame([page(p, "a.example", "training") for p in range(-3, 7)], SCHEMAS["crawled_pages"]),
            elements.TRAINING)
        return scored_by_other_pages(training, f"{scratch}/{folder}")

    plain, swapped = scores("plain", None), scores("swapped", 4)
    of_page = lambda df: [r["score"] for r in df.filter(F.col("page_id") == 4).orderBy("position").collect()]
    assert of_page(plain) == of_page(swapped) and of_page(plain)[0] > of_page(plain)[1]
    assert plain.count() == 30 and doubtful_labels(plain).count() == 0
    assert [r["page_id"] for r in doubtful_labels(swapped).collect()] == [4]


def test_suspect_labels_of_a_crawl(spark, data_root):
    rows = suspect_title_labels(spark, os.path.join(data_root, "sf0.001")).collect()
    assert rows and len({r["page_id"] for r in rows}) == len(rows)
    assert all(r["title_score"] is None if r["titles"] == 0 else r["title_score"] <= r["score"] for r in rows)
