"""One title for each page, against a plain Python version on the given tables."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from functools import cache

import pandas as pd
import pytest
from pyspark.ml.feature import HashingTF

from loomkit.plans.page_title_table import best_page_titles, title_table
from loomkit.sources.tables import SCHEMAS
from tests.tables import element, page

FIELDS = ["tag", "tag_code", "x", "y", "offset_x", "offset_y", "width", "height", "text_length"]


def number(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def plain_titles(tables_dir, bucket):
    """``page_id -> (position, score, label, title)`` by naive Bayes in plain Python."""
    read = lambda name: pd.read_parquet(os.path.join(tables_dir, f"{name}.parquet"), dtype_backend="pyarrow")
    dataset = dict(read("crawled_pages")[["page_id", "dataset"]].itertuples(index=False))
    rows = read("page_elements").drop_duplicates(["page_id", "position"]).to_dict("records")
    buckets = lambda r: [bucket(str(r[f])) for f in FIELDS if not pd.isna(r[f])]
    label = lambda r: float(not pd.isna(r["kind"]) and r["kind"] == "title")
    counts, sizes = {0.0: Counter(), 1.0: Counter()}, Counter()
    for r in rows:
        if dataset.get(r["page_id"]) == "training":
            counts[label(r)].update(buckets(r))
            sizes[label(r)] += 1
    odds = [math.log((counts[1.0][b] + 1) / (counts[1.0].total() + 100))
            - math.log((counts[0.0][b] + 1) / (counts[0.0].total() + 100)) for b in range(100)]
    prior = math.log((sizes[1.0] + 1) / (sizes[0.0] + 1))
    texts = defaultdict(list)
    for t in read("element_texts").to_dict("records"):
        if not pd.isna(t["text"]):
            texts[t["page_id"], t["tag"], number(t["offset_x"]), number(t["offset_y"])].append(t["text"])
    best = {p: (None, None, None, None) for p, d in dataset.items() if d == "testing"}
    for r in rows:
        placed = r["offset_x"] > 0 or r["offset_y"] > 0
        if r["page_id"] in best and placed and not pd.isna(r["text_length"]) and r["text_length"] > 0:
            score = round(prior + sum(odds[b] for b in buckets(r)), 6)
            old = best[r["page_id"]]
            if old[0] is None or (-score, r["position"]) < (-old[1], old[0]):
                found = texts[r["page_id"], r["tag"], float(r["offset_x"]), float(r["offset_y"])]
                best[r["page_id"]] = (r["position"], score, label(r), min(found, key=str.encode, default=None))
    return best


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_titles_equal_plain_version(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    bucket = cache(HashingTF(numFeatures=100).indexOf)
    want = plain_titles(tables, bucket)
    rows = best_page_titles(spark, tables).collect()
    assert len(rows) == len(want)
    for r in rows:
        position, score, label, title = want[r["page_id"]]
        assert (r["position"], r["label"], r["title"]) == (position, label, title)
        assert r["score"] == (None if score is None else pytest.approx(score, abs=2e-6))


def test_ties_missing_texts_and_one_kind_of_training_element(spark):
    rows = [element(1, 0, "P", 80, 1, 1, 5, 5, 1, 1, 1, "unknown"),
            element(2, 4, "P", 80, 1, 1, 5, 5, 1, 1, 1, "unknown"),
            element(2, 3, "P", 80, 1, 1, 5, 5, 1, 1, 1, "title"),
            element(3, 0, "P", 80, 1, 1, 0, 0, 1, 1, 1, "title")]
    pages = [page(1, "a.example", "training"), page(2, "a.example", "testing"),
             page(3, "a.example", "testing"), page(4, "a.example", "testing")]
    texts = spark.createDataFrame([(2, "P", 5.0, 5.0, None), (2, "P", 5.0, 5.0, "b"), (2, "P", 5.0, 5.0, "B")],
                                  "page_id bigint, tag string, offset_x double, offset_y double, text string")
    pages = spark.createDataFrame(pages, SCHEMAS["crawled_pages"])
    for training in (rows, rows[1:]):
        df = title_table(spark.createDataFrame(training, SCHEMAS["page_elements"]), pages, texts)
        got = {r["page_id"]: (r["position"], r["score"], r["label"], r["title"]) for r in df.collect()}
        assert got == {2: (3, 0.0, 1.0, "B"), 3: (None,) * 4, 4: (None,) * 4}
