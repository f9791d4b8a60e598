"""Table sinks.

``write_split`` stores the accepted rows and the quarantined lines of one
parse in a single pass: both go to one Parquet folder, partitioned by
``ingest_status``, so the raw input is scanned once.  Readers select a partition
and Spark prunes the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATUS_COLUMN = "ingest_status"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def write_table(df: DataFrame, path: str, overwrite: bool = False,
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet.  An existing location is an error unless ``overwrite``."""
    writer = df.write.mode("overwrite" if overwrite else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_split(parsed: DataFrame, path: str, accepted_columns: list[str],
                quarantine_columns: list[str], overwrite: bool = False,
                skipped=None) -> T.StructType:
    """Write accepted rows and quarantined rows of ``parsed`` in one pass.

    ``parsed`` carries ``reason``, NULL for accepted rows.  Rows matching the
    optional ``skipped`` condition (such as header lines) are written nowhere.
    Accepted rows keep ``accepted_columns``; quarantined rows keep
    ``quarantine_columns`` and ``reason``.  Returns the written schema, which
    reads the table back even when no rows (so no data files) were written.
    """
    rows = parsed if skipped is None else parsed.filter(~skipped)
    is_ok = F.col("reason").isNull()
    columns = list(dict.fromkeys([*accepted_columns, *quarantine_columns]))

    def keep(c: str):
        if c in accepted_columns and c in quarantine_columns:
            return F.col(c)
        return F.when(is_ok if c in accepted_columns else ~is_ok, F.col(c)).alias(c)

    out = rows.select(
        *[keep(c) for c in columns],
        "reason",
        F.when(is_ok, F.lit(ACCEPTED)).otherwise(F.lit(QUARANTINED)).alias(STATUS_COLUMN),
    )
    write_table(out, path, overwrite=overwrite, partition_by=[STATUS_COLUMN])
    return out.schema


def _read(spark: SparkSession, path: str, schema: T.StructType | None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_accepted(spark: SparkSession, path: str, columns: list[str],
                  schema: T.StructType | None = None) -> DataFrame:
    """Accepted rows of a split table (``schema`` as returned by :func:`write_split`)."""
    table = _read(spark, path, schema)
    return table.filter(F.col(STATUS_COLUMN) == ACCEPTED).select(*columns)


def read_quarantined(spark: SparkSession, path: str, columns: list[str],
                     schema: T.StructType | None = None) -> DataFrame:
    """Quarantined rows of a split table, with their ``reason``."""
    table = _read(spark, path, schema)
    return table.filter(F.col(STATUS_COLUMN) == QUARANTINED).select(*columns, "reason")
