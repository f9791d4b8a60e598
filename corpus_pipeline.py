"""From raw documents to training shards.

Each stage takes what its predecessor kept and is written to the shared folder
before the next one starts, so a lost executor never costs more than the stage
at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm.contamination import without_test_items
from loomkit.llm.mixing import training_order
from loomkit.llm.quality_rules import good_documents
from loomkit.llm.sharding import with_shards
from loomkit.llm.similar_texts import one_of_each_group
from loomkit.llm.tables import read_corpus_table, stored, word_count


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return good_documents(docs, read_corpus_table(spark, tables_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return without_test_items(docs, read_corpus_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source by its weight, in training order: a document appears as
    often as the mix reads it."""
    sized = docs.select(F.struct("*").alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    return training_order(sized).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Name the shard that each document goes to, and its ``training_position``.

    ``docs`` must be a stored table, whose files and rows are in training order: sorting
    a shard by position, or all of them, restores it."""
    part = F.regexp_extract("_metadata.file_name", "^part-([0-9]+)", 1).cast("long")
    position = F.shiftleft(part, 40) + F.col("_metadata.row_index")
    return with_shards(docs.select("*", position.alias("training_position")))


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus-" + name.replace(" ", "-"))
    return docs
