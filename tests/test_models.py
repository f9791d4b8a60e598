"""Models against brute-force versions, exact round trips and laws."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomkit.models import clustering
from loomkit.models.gradient_descent import HINGE, LOGISTIC, fit_linear
from loomkit.models.naive_bayes import fit_naive_bayes
from loomkit.models.trees import TreeSpec, fit_tree_pipeline, node_table, save_model, score_tree
from loomkit.operators import categories
from loomkit.plans import titles
from tests.tables import element, page, write_tables


def brute_force_descent(x, y, loss, steps=100, reg=0.01, tol=0.001):
    w = np.zeros(x.shape[1])
    for t in range(1, steps + 1):
        margin = x @ w
        if loss == LOGISTIC:
            g = ((1 / (1 + np.exp(-margin)) - y)[:, None] * x).mean(axis=0)
        else:
            s = 2 * y - 1
            g = (np.where(s * margin < 1, -s, 0.0)[:, None] * x).mean(axis=0)
        new = w * (1 - reg / math.sqrt(t)) - g / math.sqrt(t)
        change = np.linalg.norm(new - w)
        w = new
        if change < tol * max(np.linalg.norm(w), 1.0):
            break
    return w


@pytest.mark.parametrize("loss", [LOGISTIC, HINGE])
def test_gradient_descent_matches_brute_force(spark, loss):
    rng = random.Random(3)
    rows = []
    for i in range(60):
        f = [round(rng.gauss(0, 1), 3) if rng.random() > 0.3 else 0.0 for _ in range(4)]
        label = 1.0 if f[0] - 0.5 * f[1] + rng.gauss(0, 0.7) > 0 else 0.0
        rows.append((i, label, f))
    df = spark.createDataFrame(rows, "point_id bigint, label double, features array<double>")
    got = fit_linear(df, loss, 4, steps=25)
    x = np.array([r[2] for r in rows])
    y = np.array([r[1] for r in rows])
    want = brute_force_descent(x, y, loss, steps=25)
    assert np.allclose(got.weights, want, rtol=1e-9, atol=1e-12)


def test_naive_bayes_closed_form_and_ties(spark):
    rows = [(1.0, [0, 3], [2.0, 1.0]), (0.0, [1], [4.0]), (0.0, [3], [1.0]), (0.0, [], [])]
    df = spark.createDataFrame(rows, "label double, buckets array<int>, counts array<double>")
    model = fit_naive_bayes(df, num_buckets=4)
    assert model.classes == [0.0, 1.0]
    assert math.isclose(model.log_prior[0], math.log((3 + 1) / (4 + 2)))
    assert math.isclose(model.log_likelihood[0][1], math.log((4 + 1) / (5 + 4)))
    assert math.isclose(model.log_likelihood[1][0], math.log((2 + 1) / (3 + 4)))
    for i in range(2):
        assert math.isclose(sum(math.exp(v) for v in model.log_likelihood[i]), 1.0)
    scored = df.select(model.predict(F.col("buckets"), F.col("counts")).alias("p")).collect()
    assert [r["p"] for r in scored] == [1.0, 0.0, 0.0, 0.0]
    one_class = fit_naive_bayes(df.filter("label = 1.0"), num_buckets=4)
    assert df.select(one_class.predict(F.col("buckets"), F.col("counts"))).distinct().collect()[0][0] == 1.0


def test_tree_recovers_planted_rule_and_node_laws(spark, scratch):
    rows = [(c, float(v), 1.0 if v > 5 else 0.0) for v in range(12) for c in ("a", "b", "c")]
    df = spark.createDataFrame(rows, "c string, v double, label double")
    spec = TreeSpec(categorical=["c"], numeric=["v"], max_depth=3, min_bins=32)
    vocab = categories.vocabulary(df, ["c"])
    model = fit_tree_pipeline(df, categories.encoder_from_vocabulary(vocab, ["c"]), spec)
    unseen = spark.createDataFrame([("z", 9.0, 1.0), (None, 1.0, 0.0)], "c string, v double, label double")
    scored = score_tree(model, df.unionByName(unseen), ["c"])
    assert scored.filter(F.col("label") != F.col("prediction")).count() == 0
    path = save_model(model, f"{scratch}/model")
    nodes = {r["node_id"]: r for r in node_table(spark, model, path).collect()}
    assert nodes[0]["depth"] == 0
    for r in nodes.values():
        assert r["depth"] <= 3
        if r["is_leaf"]:
            assert r["feature"] is None and r["left_child"] is None
        else:
            assert nodes[r["left_child"]]["depth"] == r["depth"] + 1
            assert nodes[r["right_child"]]["depth"] == r["depth"] + 1
    with pytest.raises(Exception):
        save_model(model, path)


def _title_tables(spark, folder):
    pages = [page(1, "a.example", "training"), page(2, "b.example", "training"),
             page(3, "a.example", "testing"), page(4, "c.example", "testing")]
    els = []
    for pid in (1, 2, 3, 4):
        els.append(element(pid, 0, "H1", 121, 15, 15, 15, 25, 300, 40, 20, "title", pid))
        els.append(element(pid, 1, "DIV", 227, 40, 190, 15, 400, 600, 80, 300, "unknown", pid))
        els.append(element(pid, 2, "A", 65, 80, -10, 80, 10, 60, 20, 8, "unknown", pid))
    els.append(els[0])  # a repeated delivery
    els.append(element(3, 3, "SPAN", 311, 77, 15, 0, 0, 10, 10, 0, "unknown"))  # unseen tag
    els.append(element(4, 3, "P", 80, None, 15, 15, 500, 10, 10, 5, None))  # NULL feature
    els.append(element(9, 0, "H1", 121, 15, 15, 15, 25, 300, 40, 20, "title"))  # unknown page
    return write_tables(spark, folder, {"page_elements": els, "crawled_pages": pages})


def test_title_tree_round_trip(spark, scratch):
    folder = _title_tables(spark, f"{scratch}/tables")
    from loomkit.sources.tables import read_table

    pe = read_table(spark, folder, "page_elements")
    pages = read_table(spark, folder, "crawled_pages")
    both = titles.round_trip_title_tree(pe, pages, f"{scratch}/model").collect()
    assert len(both) == 7
    assert all(r["prediction"] == r["reloaded_prediction"] for r in both)
    with pytest.raises(Exception):
        titles.round_trip_title_tree(pe, pages, f"{scratch}/model")
    run = titles.classify_titles_by_tree(pe, pages, f"{scratch}/run")
    assert run.predictions.count() == 7
    assert run.evaluation.first()["rows"] == 7
    check = run.reload_check.first()
    assert check["rows"] == run.predictions.count() and check["differences"] == 0


def test_kmeans_keeps_cheapest_run_and_names_clusters(spark, scratch):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(3)]) for i in range(0, 40)]
    rows += [(i, [10 + rng.gauss(0, 0.3) for _ in range(3)]) for i in range(40, 90)]
    rows.append((90, [40.0, 40.0, 40.0]))
    df = spark.createDataFrame(rows, "point_id bigint, features array<double>")
    run = clustering.best_of_restarts(df, k=2, max_iter=10, runs=4, seed=1)
    once = clustering.best_of_restarts(df, k=2, max_iter=1, runs=3, seed=1)
    centres = once.model.clusterCenters()
    cost = sum(min(sum((a - b) ** 2 for a, b in zip(p, c)) for c in centres) for _, p in rows)
    assert min(once.costs) == pytest.approx(cost)
    from loomkit.plans.points import cluster

    assigned, clusters = cluster(df, f"{scratch}/k", runs=4, seed=1)
    got = {r["cluster"]: r["points"] for r in clusters.collect()}
    assert got == {0: 40, 40: 51}
    assert assigned.filter(F.col("cluster") == 40).filter("point_id < 40").count() == 0


def test_vector_naive_bayes_matches_closed_form(spark):
    from pyspark.ml.functions import array_to_vector

    from loomkit.models.naive_bayes import fit_vector_naive_bayes

    dense = [(1.0, [2.0, 0.0, 0.0, 1.0]), (0.0, [0.0, 4.0, 0.0, 0.0]),
             (0.0, [0.0, 0.0, 0.0, 1.0]), (0.0, [0.0, 0.0, 0.0, 0.0]), (1.0, [1.0, 1.0, 1.0, 1.0])]
    rows = [(y, [i for i, v in enumerate(x) if v], [v for v in x if v], x) for y, x in dense]
    df = spark.createDataFrame(
        rows, "label double, buckets array<int>, counts array<double>, x array<double>"
    ).withColumn("features", array_to_vector("x"))
    closed = fit_naive_bayes(df, num_buckets=4)
    vec = fit_vector_naive_bayes(df, num_buckets=4)
    a = {(r["class"], r["bucket"]): r for r in closed.parameters(spark).collect()}
    b = {(r["class"], r["bucket"]): r for r in vec.parameters(spark).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert math.isclose(a[k]["log_prior"], b[k]["log_prior"], abs_tol=1e-12)
        assert math.isclose(a[k]["log_likelihood"], b[k]["log_likelihood"], abs_tol=1e-12)
    want = [r["p"] for r in df.select(closed.predict(F.col("buckets"), F.col("counts")).alias("p")).collect()]
    got = [r["prediction"] for r in vec.predict(df).collect()]
    assert got == want
    only_titles = fit_vector_naive_bayes(df.filter("label = 1.0"), num_buckets=4)
    assert {r["prediction"] for r in only_titles.predict(df).collect()} == {1.0}
