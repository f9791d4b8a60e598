"""All stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F

from loomkit.llm.mixing import training_order
from loomkit.llm.sharding import SHARD_BYTES
from loomkit.llm.tables import stored, word_count

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, folder, documents, benchmark):
    tables = {
        "documents": (documents, DOCUMENTS),
        "labels": ([(d[0], 1, 0) for d in documents], "doc_id long, quality int, toxic int"),
        "benchmark": (benchmark, "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def made_up_documents():
    rng = random.Random(2)
    words = [f"{a}{b}" for a in ("mo", "ta", "ri", "lun", "gre") for b in ("ka", "lo", "ven", "dis", "pur", "mat")]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    docs = [(i, prose(rng.randint(30, 90)), rng.choice(["en", None]), rng.choice(["web", "web", "wiki", None]), 1) for i in range(80)]
    item = prose(40)
    docs += [(100, docs[3][1], "en", "web", 1), (101, f"{prose(30)} {item} {prose(30)}", "en", "web", 1),
             (102, None, None, None, None), (103, "", "en", "wiki", 0), (104, "too short", "en", "wiki", 9), docs[5]]
    return docs, [(1, item), (2, None)]


def test_stages_keep_good_documents_in_training_order(spark, scratch):
    documents, benchmark = made_up_documents()
    write_tables(spark, scratch, documents, benchmark)
    docs = corpus_pipeline.read_corpus_table(spark, scratch, "documents")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        if name == "source mix":
            sized = docs.withColumn("size", word_count(F.col("text")))
            order = [r["doc_id"] for r in training_order(sized).collect()]
        docs = stored(stage(spark, docs, scratch), "test-stage")
        kept[name] = sorted(r["doc_id"] for r in docs.collect())
        assert docs.columns[: len(columns)] == columns and (name == "sharding" or len(docs.columns) == len(columns))
    assert kept["quality rules"] == sorted([*range(80), 5, 100, 101])
    assert len(kept["near-duplicates"]) == 81 and len({3, 100} & set(kept["near-duplicates"])) == 1
    assert kept["decontamination"] == [i for i in kept["near-duplicates"] if i != 101]
    assert [r["doc_id"] for r in docs.orderBy("training_position").collect()] == order
    assert sorted(order) == kept["source mix"] == kept["sharding"]
    sizes = {r["shard"]: (r["bytes"], r["shard_bytes"]) for r in docs.groupBy("shard").agg(
        F.sum(F.octet_length("text")).alias("bytes"), F.first("shard_bytes").alias("shard_bytes")).collect()}
    assert all(size == told <= SHARD_BYTES for size, told in sizes.values())


def test_no_documents(spark, scratch):
    write_tables(spark, scratch, [], [])
    result = corpus_pipeline.run(spark, scratch)
    assert result.collect() == [] and {"doc_id", "text", "shard", "training_position"} <= set(result.columns)
