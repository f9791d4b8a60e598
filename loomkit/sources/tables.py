"""Declared schemas of the input tables and readers for them.

Every table is read with its schema declared, never inferred, so a batch read
and a streaming read of the same table agree and the Parquet scan only reads
the columns a plan uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loomkit.session import is_single_file, local_path

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PAGE_ELEMENTS = _schema(
    ("page_id", _L), ("position", _I), ("tag", _S), ("tag_code", _I), ("x", _I), ("y", _I),
    ("offset_x", _I), ("offset_y", _I), ("width", _I), ("height", _I),
    ("text_length", _I), ("kind", _S), ("captured_at", T.TimestampType()),
)
CRAWLED_PAGES = _schema(
    ("page_id", _L), ("host", _S), ("url", _S), ("dataset", _S), ("fetched_at", T.TimestampType()),
)
ELEMENT_TEXTS = _schema(
    ("page_id", _L), ("tag", _S), ("offset_x", _S), ("offset_y", _S), ("text", _S),
)
_LINES = _schema(("file_name", _S), ("line_no", _L), ("line", _S))
SYSTEM_PROBES = _schema(("probe_id", _L), ("system_info", _S))
_POINT_LINES = _schema(("point_id", _L), ("line", _S))

SCHEMAS: dict[str, T.StructType] = {
    "page_elements": PAGE_ELEMENTS,
    "crawled_pages": CRAWLED_PAGES,
    "element_texts": ELEMENT_TEXTS,
    "element_lines": _LINES,
    "hvac_lines": _LINES,
    "connection_lines": _LINES,
    "system_probes": SYSTEM_PROBES,
    "labeled_lines": _POINT_LINES,
    "vector_lines": _POINT_LINES,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of a raw line table for parsing, spread over the cores when it is read
    as fewer partitions than the cluster has cores.

    A large file written as one row group is read as one partition, which
    would parse every line in one task; such input is round-robin spread
    once before the per-line parsing.  Input already split finer is returned
    as it is.  Jobs that do not parse use :func:`read_table`.
    """
    df = read_table(spark, tables_dir, name)
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table_stream(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of one input table, file by file, in stored order.

    A table is either a folder of Parquet part files or, in small copies, one
    Parquet file; the file source needs a folder, so a single file is read
    through its folder with a file-name filter.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_single_file(path):
        local = local_path(path)
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(
            os.path.dirname(local)
        )
    return reader.parquet(path)
