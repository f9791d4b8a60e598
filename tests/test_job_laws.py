"""Jobs without reference SQL, checked on the small tables by their laws:
brute-force recomputation, exact round trips, and bounds on approximations."""

from __future__ import annotations

import math
import os
import re

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from loomkit.plans import connections, elements, hvac, points, titles
from loomkit.streaming import jobs as streams
from tests.compare import duckdb_rows


@pytest.fixture(scope="module")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def test_probe_scores(spark, small):
    rows = hvac.prediction_columns(spark, small).collect()
    assert rows
    for r in rows:
        p0, p1 = r["probability"]
        assert 0 <= p1 <= 1 and abs(p0 + p1 - 1) < 1e-9
        assert (r["prediction"] == 1.0) == (p1 > 0.5)
    hot = hvac.hot_systems(spark, small).collect()
    assert {r["probe_id"] for r in hot} == {r["probe_id"] for r in rows}
    assert all((r["prediction"] == 1.0) == (r["probability"] > 0.5) for r in hot)
    reload = hvac.model_reload(spark, small).collect()
    assert len(reload) == len(rows)
    assert all(r["probability"] == r["reloaded_probability"] for r in reload)


def java_split(text: str) -> list[str]:
    """Lower-cased tokens split at each white-space character, trailing empties dropped."""
    if text == "":
        return [""]
    parts = re.split(r"[ \t\n\x0b\f\r]", text.lower())
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_tokens_and_hashed_term_counts(spark, small):
    probes = {r["probe_id"]: r["system_info"] for r in hvac.probe_rows(spark, small).collect()}
    tokens = {r["probe_id"]: r["tokens"] for r in hvac.tokenize(spark, small).collect()}
    assert tokens.keys() == probes.keys()
    for pid, text in probes.items():
        assert tokens[pid] == (None if text is None else java_split(text))
    rows = hvac.hashed_term_counts(spark, small).collect()
    assert {r["probe_id"] for r in rows} == {p for p, t in probes.items() if t is not None}
    tf = HashingTF(numFeatures=1 << 18)
    for r in rows:
        want: dict[int, float] = {}
        for t in java_split(probes[r["probe_id"]]):
            want[tf.indexOf(t)] = want.get(tf.indexOf(t), 0.0) + 1.0
        assert r["buckets"] == sorted(want)
        assert r["counts"] == [want[b] for b in sorted(want)]


def test_hashed_fields_and_naive_bayes(spark, small):
    hashed = elements.hashed_fields(spark, small)
    tf = HashingTF(numFeatures=100)
    sample = hashed.join(
        elements.element_set(spark, small), ["page_id", "position", "label"]
    ).limit(200).collect()
    for r in sample:
        want = {}
        for f in ["tag", "tag_code", "x", "y", "offset_x", "offset_y", "width", "height",
                  "text_length"]:
            if r[f] is not None:
                b = tf.indexOf(str(r[f]))
                want[b] = want.get(b, 0) + 1.0
        assert r["buckets"] == sorted(want) and r["counts"] == [want[b] for b in sorted(want)]
    params = titles.naive_bayes(spark, small).collect()
    per_class = {}
    for r in params:
        per_class.setdefault(r["class"], []).append(math.exp(r["log_likelihood"]))
    assert all(abs(sum(v) - 1) < 1e-9 and len(v) == 100 for v in per_class.values())
    predictions = titles.titles_by_naive_bayes(spark, small)
    confusion = titles.confusion_counts(spark, small)
    assert confusion.agg(F.sum("rows")).first()[0] == predictions.count()


def test_title_workflows(spark, small):
    found = titles.titles_by_logistic(spark, small).collect()
    assert found and all(r["probability"] > 0.5 for r in found)
    tree = titles.titles_by_tree(spark, small)
    trip = titles.title_model_round_trip(spark, small).collect()
    assert tree.count() == len(trip)
    assert all(r["prediction"] == r["reloaded_prediction"] for r in trip)
    nodes = {r["node_id"]: r for r in titles.describe_tree(spark, small).collect()}
    for r in nodes.values():
        assert r["depth"] <= 5
        if not r["is_leaf"]:
            assert nodes[r["left_child"]]["depth"] == r["depth"] + 1
    docs = titles.text_model(spark, small).collect()
    assert all(0 <= r["probability"] <= 1 and r["titles"] <= r["rows"] for r in docs)
    small_tree = titles.titles_by_small_tree(spark, small).collect()
    assert {r["prediction"] for r in small_tree} <= {0.0, 1.0}


def test_connection_models(spark, small):
    scored = connections.score(spark, small)
    keys = ["protocol", "service"]
    assert scored.groupBy("file_name", "line_no").count().filter("count > 1").count() == 0
    assert all(r["prediction"] in (0.0, 1.0) for r in scored.select("prediction").distinct().collect())
    rows = connections.intrusions_by_tree(spark, small)
    assert rows.count() == connections.read_connections(spark, small).filter(
        F.col("file_name").rlike("connections/(test|new)/")
    ).count()
    assert scored.select(*keys).count() > 0


def test_point_models(spark, small):
    lr = points.logistic_regression(spark, small).collect()
    assert all((r["prediction"] == 1.0) == (r["probability"] > 0.5) for r in lr)
    svm = points.linear_svm(spark, small).collect()
    assert all((r["prediction"] == 1.0) == (r["margin"] > 0) for r in svm)
    weights = points.linear_svm_gd(spark, small).collect()
    assert [r["feature_index"] for r in weights] == list(range(16))
    err = points.logistic_training_error(spark, small).first()
    assert err["rows"] == points.read_labeled_points(spark, small).count()
    clusters = points.kmeans(spark, small).collect()
    assert len(clusters) == 2 and sum(r["points"] for r in clusters) == points.read_points(spark, small).count()
    assigned = points.cluster_points(spark, small)
    assert {r["cluster"] for r in assigned.select("cluster").distinct().collect()} == {
        r["cluster"] for r in clusters
    }


def test_hvac_tree_and_streams(spark, small):
    tree = hvac.decision_tree(spark, small)
    assert tree.agg(F.sum("readings")).first()[0] == hvac.read_readings(spark, small).count()
    streamed = {r["building_id"]: (r["readings"], r["hot"]) for r in
                streams.stream_hvac_labels(spark, small).collect()}
    batch = {r["building_id"]: (r["readings"], r["hot"]) for r in
             hvac.hot_share_by_building(spark, small).collect()}
    assert streamed == batch
    scored = streams.stream_score_elements(spark, small)
    assert scored.count() == scored.select("page_id", "position").distinct().count()


def test_approximations_within_bounds(spark, small, data_root):
    tables = os.path.join(data_root, "sf0.01")
    approx = {r["column_name"]: r["distinct_values"] for r in
              elements.approx_distinct_values(spark, tables).collect()}
    for column, value in approx.items():
        _, exact = duckdb_rows(tables, f"SELECT count(DISTINCT {column}) FROM page_elements")
        assert abs(value - exact[0][0]) <= 0.05 * exact[0][0]
    hosts = {r["host"]: r["rows"] for r in elements.approx_top_hosts(spark, tables).collect()}
    _, exact_hosts = duckdb_rows(tables, """
        SELECT p.host, count(*) FROM page_elements e JOIN crawled_pages p USING (page_id)
        GROUP BY p.host""")
    n = sum(c for _, c in exact_hosts)
    for host, count in exact_hosts:
        if count >= 0.012 * n:
            assert host in hosts
        if count < 0.008 * n:
            assert host not in hosts
        if host in hosts:
            assert abs(hosts[host] - count) <= 0.001 * n
    quantiles = elements.approx_geometry_quantiles(spark, tables).collect()
    for r in quantiles:
        _, ranks = duckdb_rows(tables, f"""
            WITH el AS (SELECT DISTINCT * FROM page_elements)
            SELECT count(*) FILTER (WHERE {r['column_name']} < {r['value']}),
                   count(*) FILTER (WHERE {r['column_name']} <= {r['value']}),
                   count({r['column_name']}) FROM el""")
        below, upto, n_col = ranks[0]
        target = r["q"] * n_col
        assert below - 0.01 * n_col <= target <= upto + 0.01 * n_col


def test_tree_rules_cover_every_leaf(spark, small):
    rules = titles.tree_rules(spark, small).collect()
    assert rules
    assert all(r["conditions"] <= 5 for r in rules)
    assert all(r["conditions"] == 0 or r["rule"].count(" AND ") == r["conditions"] - 1 for r in rules)
    err = points.svm_training_error(spark, small).first()
    assert 0 <= err["training_error"] <= 1 and err["rows"] > 0


def test_kmeans_run_costs_and_intrusion_metrics(spark, small):
    costs = points.kmeans_run_costs(spark, small).collect()
    assert len(costs) == 10 and sum(r["kept"] for r in costs) == 1
    kept = next(r for r in costs if r["kept"])
    assert all(kept["cost"] <= r["cost"] for r in costs)
    parts = {r["part"]: r for r in connections.intrusion_metrics(spark, small).collect()}
    assert set(parts) <= {"test", "new"}
    for r in parts.values():
        assert r["labelled"] <= r["rows"]
        for k in ("accuracy", "attack_recall", "false_alarm_rate"):
            assert r[k] is None or 0 <= r[k] <= 1


def test_kmeans_finds_the_two_dense_groups(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    assigned = points.cluster_points(spark, tables)
    reference = points.nearest_center(spark, tables)
    pairs = assigned.join(reference.withColumnRenamed("cluster", "group"), "point_id")
    counts = {(r["cluster"], r["group"]): r["n"] for r in
              pairs.groupBy("cluster", "group").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    by_cluster: dict = {}
    for (cluster, group), n in counts.items():
        by_cluster.setdefault(cluster, {})[group] = n
    agreeing = sum(max(groups.values()) for groups in by_cluster.values())
    assert len(by_cluster) == 2 and agreeing >= 0.99 * total


def test_intrusion_tree_beats_the_majority_class_on_test_files(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    test = connections.intrusion_metrics(spark, tables).filter("part = 'test'").first()
    labelled = connections.read_connections(spark, tables).filter(
        F.col("file_name").contains("connections/test/") & F.col("outcome").isNotNull()
    )
    attacks = labelled.filter(F.col("outcome") != "normal.").count() / labelled.count()
    assert test["labelled"] == labelled.count()
    assert test["accuracy"] > max(attacks, 1 - attacks)


def test_hvac_tree_beats_the_majority_class(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    rows = hvac.decision_tree(spark, tables).collect()
    readings = sum(r["readings"] for r in rows)
    hot = sum(r["hot"] for r in rows)
    correct = sum(r["hot"] if r["prediction"] == 1.0 else r["readings"] - r["hot"] for r in rows)
    assert correct / readings > max(hot, readings - hot) / readings
