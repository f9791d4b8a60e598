"""Stored clusterings and linear models, attack kinds, and tree rules that can be applied."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from loomkit.models.clustering import NamedClusters
from loomkit.models.gradient_descent import LinearWeights
from loomkit.models.trees import (
    TreeSpec,
    fit_tree_pipeline,
    leaf_rules,
    node_table,
    score_tree,
    stored_vocabularies,
)
from loomkit.operators import categories
from loomkit.plans import connections, points


@pytest.fixture(scope="module")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def test_stored_clusters_assign_alike_and_are_not_replaced(spark, small, scratch):
    rows = points.clustering_round_trip(spark, small).collect()
    assert len(rows) == points.read_points(spark, small).count()
    assert len({r["cluster"] for r in rows}) == 2
    assert all(r["cluster"] == r["reloaded_cluster"] and r["distance"] == r["reloaded_distance"] for r in rows)
    assert {r["cluster"] for r in rows} == {
        min(r["point_id"] for r in rows if r["cluster"] == c) for c in {r["cluster"] for r in rows}
    }
    clusters = NamedClusters([3, 8], [1, 1], [[0.1, 0.0], [2.0, 0.0]])
    clusters.save(spark, scratch)
    with pytest.raises(AnalysisException):
        NamedClusters([5], [1], [[0.0, 0.0]]).save(spark, scratch)
    assert NamedClusters.load(spark, scratch) == clusters
    alone = spark.createDataFrame([([1.05, 7.0],)], "features array<double>")
    assert alone.select(clusters.nearest(F.col("features"))["cluster"]).first()[0] == 3
    NamedClusters([5], [1], [[0.0, 0.0]]).save(spark, scratch, overwrite=True)
    assert NamedClusters.load(spark, scratch).names == [5]


def test_stored_weights_predict_alike_and_are_not_replaced(spark, small, scratch):
    rows = points.linear_model_round_trip(spark, small).collect()
    assert all(r["prediction"] == r["reloaded_prediction"] for r in rows)
    svm = {r["point_id"]: r["prediction"] for r in points.svm_predictions(spark, small).collect()}
    assert {r["point_id"]: r["prediction"] for r in rows if r["model"] == "linear_svm"} == svm
    assert sum(r["model"] == "logistic_regression" for r in rows) == len(svm)
    weights = LinearWeights([0.1 + 0.2, -1e-300, 7.0], 12, 99)
    weights.save(spark, scratch)
    with pytest.raises(AnalysisException):
        LinearWeights([1.0], 1, 1).save(spark, scratch)
    assert LinearWeights.load(spark, scratch) == weights
    zero = spark.createDataFrame([([0.0, 0.0, 0.0],)], "features array<double>")
    assert zero.select(weights.predict(F.col("features"))).first()[0] == 0.0


def test_points_are_parsed_once_to_train_both_linear_models(spark, small, monkeypatch):
    parsed = spark.sparkContext.accumulator(0)

    @F.udf("array<double>")
    def counted(features):
        parsed.add(1)
        return features

    read = points.read_labeled_points(spark, small)
    total = read.count()
    monkeypatch.setattr(points, "read_labeled_points", lambda *_: read.withColumn("features", counted("features")))
    rows = points.linear_model_round_trip(spark, small).collect()
    assert len(rows) == 2 * total
    assert parsed.value == 2 * total, "once to train, once to predict"


def test_attack_kinds_beat_the_commonest_kind(spark, data_root, scratch):
    lines = connections._lines(spark, os.path.join(data_root, "sf0.01"))
    rows = connections.tell_attack_kinds(lines, scratch).collect()
    training = connections._records(lines).filter("part = 'train' AND outcome IS NOT NULL")
    kinds = {r["outcome"]: r["count"] for r in training.groupBy("outcome").count().collect()}
    assert {r["predicted_outcome"] for r in rows} <= set(kinds)
    assert len(rows) == connections._records(lines).filter("part IN ('test', 'new')").count()
    right = sum(r["outcome"] == r["predicted_outcome"] for r in rows)
    assert right > sum(r["outcome"] == max(kinds, key=kinds.get) for r in rows)
    report = {r["outcome"]: r for r in spark.read.parquet(f"{scratch}/kinds").collect()}
    assert sum(r["told_right"] for r in report.values()) == right
    for kind, r in report.items():
        assert r["connections"] == sum(x["outcome"] == kind for x in rows)
    # The stored model knows the kinds.
    again = score_tree(PipelineModel.load(f"{scratch}/model"),
                       connections._records(lines).filter("part = 'new'"), ["protocol", "service", "flag"])
    told = {(r["file_name"], r["line_no"]): r["predicted_outcome"] for r in rows}
    assert all(told[r["file_name"], r["line_no"]] == r["predicted_outcome"] for r in again.collect())


def test_one_kind_and_no_kind(spark):
    line = "0,tcp,http,SF," + ",".join(["1"] * 37)
    rows = [("connections/train/a.csv", i, line + ",normal.") for i in range(4)]
    rows.append(("connections/new/a.csv", 1, line.replace("tcp", "x")))
    schema = "file_name string, line_no bigint, line string"
    records = connections._records(spark.createDataFrame(rows, schema))
    model = connections.fit_attack_kind_tree(records)
    scored = score_tree(model, records, ["protocol", "service", "flag"])
    assert {r["predicted_outcome"] for r in scored.collect()} == {"normal."}
    unlabelled = connections._records(spark.createDataFrame([("connections/train/a.csv", 1, line)], schema))
    with pytest.raises(ValueError):
        connections.fit_attack_kind_tree(unlabelled)


def test_rules_applied_to_raw_rows_give_the_predictions(spark, scratch):
    rng = random.Random(1)
    words = ["a", "it's", "back\\slash", "d", "e"]
    rows = [(rng.choice(words), rng.randint(0, 9), rng.random()) for _ in range(600)]
    rows = [(w, n, x, float((w in ("a", "it's")) ^ (n in (2, 3, 7)) or x > 0.8)) for w, n, x in rows]
    schema = "word string, number int, x double, label double"
    training = spark.createDataFrame(rows, schema)
    spec = TreeSpec(categorical=["word", "number"], numeric=["x"], max_depth=5, min_bins=32)
    model = fit_tree_pipeline(training, categories.fit_encoder(training, spec.categorical), spec)
    rules = leaf_rules(node_table(spark, model, scratch_dir=scratch), spec,
                       stored_vocabularies(model, spec.categorical)).collect()
    assert len(rules) > 4 and any("'back\\\\slash'" in r["rule"] for r in rules)
    unseen = [("new", 3, 0.1, 0.0), (None, 2, 0.9, 0.0), ("a", None, 0.2, 0.0), ("d", 77, 0.5, 0.0)]
    scored = score_tree(model, spark.createDataFrame(rows + unseen, schema), spec.categorical)
    matches = F.filter(F.array(*[F.when(F.expr(r["rule"]), F.lit(r["prediction"])) for r in rules]),
                       lambda p: p.isNotNull())
    assert scored.select((matches == F.array("prediction")).alias("same")).filter("NOT same").count() == 0
