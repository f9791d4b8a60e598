"""Edge behaviours of hashing, tokens, categories, labels, metrics and
parsers, one test each."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loomkit.functions import numbers
from loomkit.models.trees import class_label
from loomkit.operators import categories, elements, features
from loomkit.sources import connections as cn


def test_fields_are_hashed_per_row(spark):
    rows = [("H1", 121, 1), ("DIV", 227, 2)]
    df = spark.createDataFrame(rows, "tag string, tag_code int, x int")
    out = features.hashed_fields(df, ["tag", "tag_code", "x"], num_buckets=100).collect()
    assert out[0]["buckets"] != out[1]["buckets"]
    assert all(sum(r["counts"]) == 3 for r in out)


def test_tokens_do_not_record_their_field(spark):
    df = spark.createDataFrame([(65, 15, 65)], "tag_code int, offset_x int, offset_y int")
    doc = df.select(features.element_document(F.col("tag_code"), F.col("offset_x"), F.col("offset_y")).alias("d"))
    tokens = features.tokenize(doc, "d").first()["tokens"]
    assert tokens == ["65", "15", "65"]


def test_unseen_category_gets_vocabulary_size(spark):
    train = spark.createDataFrame([("a",), ("b",)], "c string")
    test = spark.createDataFrame([("a",), ("z",), (None,)], "c string")
    encoder = categories.fit_encoder(train, ["c"])
    got = [r["c_index"] for r in categories.encode_categories(test, encoder, ["c"]).collect()]
    assert got == [0.0, 2.0, 2.0]
    meta = categories.encode_categories(test, encoder, ["c"]).schema["c_index"].metadata
    assert len(meta["ml_attr"]["vals"]) == 3


def test_vocabulary_orders_numbers_as_text(spark):
    df = spark.createDataFrame([(9,), (10,), (-1,), (10,), (None,)], "x int")
    vocab = categories.vocabulary(df, ["x"]).orderBy("category_index").collect()
    assert [r["value"] for r in vocab] == ["-1", "10", "9"]


def test_two_classes_declared(spark):
    df = spark.createDataFrame([(0.0,)], "label double")
    metadata = df.select(class_label(F.col("label"))).schema["label"].metadata
    assert metadata == {"ml_attr": {"type": "nominal", "num_vals": 2, "name": "label"}}


def test_absent_and_undotted_outcomes_are_attacks(spark):
    df = spark.createDataFrame([("normal.",), ("normal",), (None,)], "o string")
    got = [r[0] for r in df.select(cn.attack_label(F.col("o"))).collect()]
    assert got == [0.0, 1.0, 1.0]
    kept = [r[0] for r in df.select(cn.attack_label(F.col("o"), missing=None)).collect()]
    assert kept == [0.0, 1.0, None]


def test_candidate_filters_only_positions_and_text(spark):
    rows = [(1, 0, 0, 5), (1, 1, -1, 0), (1, 2, 0, 5), (1, 3, 5, -1), (1, 4, 5, 5)]
    df = spark.createDataFrame(rows, "page_id bigint, position int, offset_x int, offset_y int")
    df = df.withColumn("text_length", F.when(F.col("position") == 4, 0).otherwise(3)).withColumn(
        "dataset", F.lit("testing")
    )
    kept = [r["position"] for r in elements.title_candidates(df).orderBy("position").collect()]
    assert kept == [0, 2, 3]


def test_vocabulary_has_no_size_limit(spark):
    df = spark.range(70_000).selectExpr("CAST(id AS STRING) AS c")
    values = df.selectExpr("'c' AS column_name", "c AS value", "CAST(c AS INT) AS category_index")
    asked = spark.createDataFrame([("69999",), ("none",), (None,)], "c string")
    got = {r["c"]: r["c_index"] for r in categories.index_by_vocabulary(asked, values, ["c"]).collect()}
    assert got == {"69999": 69999.0, "none": 70000.0, None: 70000.0}
    assert len(categories.fit_encoder(df, ["c"]).stages[0].labels) == 70_000


def test_line_breaks_are_not_part_of_numbers(spark):
    df = spark.createDataFrame([("3",), ("3\r",), ("3\n",)], "s string")
    got = df.select(numbers.parse_int(df.s), numbers.parse_number(df.s)).collect()
    assert [tuple(r) for r in got] == [(3, 3.0), (None, None), (None, None)]
