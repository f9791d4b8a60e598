"""Helpers shared by the corpus operators: intermediate tables and readers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.session import new_run_dir
from loomkit.sources.tables import table_path

#: Words are runs of characters other than these.
WHITE_SPACE = r" \x09-\x0D"


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: a lost executor costs no recomputation of what came
    before, and later joins are planned from the table's true size.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words, 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(rf"[^{WHITE_SPACE}]+")), F.lit(0)).cast("long")
