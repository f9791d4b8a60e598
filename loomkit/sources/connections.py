"""Readers for network-connection log files (KDD Cup 1999 layout).

Each line holds 41 comma-separated fields (duration, protocol, service, flag
and 37 counts and rates) and, in labelled files, a 42nd outcome such as
``normal.`` or ``smurf.``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.functions.numbers import parse_number
from loomkit.functions.text import folder_after, split_fields

NORMAL_OUTCOME = "normal."
NUMERIC_FIELD_COUNT = 37
CONNECTION_COLUMNS = [
    "file_name", "line_no", "duration", "protocol", "service", "flag", "numbers", "outcome",
]
TRAILING_WHITESPACE = r"\s+$"


def attack_label(outcome: Column, missing: float | None = 1.0) -> Column:
    """0.0 only for the exact outcome ``normal.``; 1.0 for any other outcome.

    An absent outcome counts as an attack by default; ``missing=None`` leaves
    it NULL instead.
    """
    labelled = F.when(outcome == NORMAL_OUTCOME, 0.0).otherwise(1.0)
    if missing is None:
        return F.when(outcome.isNotNull(), labelled)
    return F.when(outcome.isNull(), F.lit(float(missing))).otherwise(labelled)


def parse_connection_lines(lines: DataFrame) -> DataFrame:
    """Every line with its typed fields and ``reason`` (NULL when valid).

    Trailing white space and carriage returns are removed, then the line is
    split at every comma.  A valid line has 41 or 42 fields, numbers in
    fields 1 and 5 to 41 and non-empty fields 2 to 4.
    """
    cleaned = F.regexp_replace(F.col("line"), TRAILING_WHITESPACE, "")
    fields = split_fields(cleaned)
    parsed = lines.select("file_name", "line_no", "line", fields.alias("_f")).withColumn(
        "_n", F.size("_f")
    )
    f = F.col("_f")
    # Fields 1 and 5 to 41 parsed once; a field that is not a number is NULL.
    numeric = F.concat(F.slice(f, 1, 1), F.slice(f, 5, NUMERIC_FIELD_COUNT))
    parsed = parsed.withColumn("_x", F.transform(numeric, parse_number))
    x = F.col("_x")
    reason = (
        F.when(~F.col("_n").isin(41, 42),
               F.format_string("expected 41 or 42 fields, found %d", F.col("_n")))
        .when(F.exists(F.slice(f, 2, 3), lambda v: v == ""),
              F.lit("empty protocol, service or flag"))
        .when(F.exists(x, lambda v: v.isNull()),
              F.lit("field 1 or 5 to 41 is not a number"))
    )
    return parsed.select(
        "file_name",
        "line_no",
        folder_after(F.col("file_name"), "connections/").alias("part"),
        F.get(x, 0).alias("duration"),
        F.get(f, 1).alias("protocol"),
        F.get(f, 2).alias("service"),
        F.get(f, 3).alias("flag"),
        F.slice(x, 2, NUMERIC_FIELD_COUNT).alias("numbers"),
        F.when(F.col("_n") == 42, F.get(f, 41)).alias("outcome"),
        "line",
        reason.alias("reason"),
    )


def read_connections(lines: DataFrame) -> DataFrame:
    """Typed connection records of the valid lines; repeats kept."""
    return parse_connection_lines(lines).filter(F.col("reason").isNull()).select(
        *CONNECTION_COLUMNS
    )


def labelled_connections(lines: DataFrame) -> DataFrame:
    """Connection records with ``part`` (train, test, new) and the attack label."""
    parsed = parse_connection_lines(lines).filter(F.col("reason").isNull())
    return parsed.select(
        "file_name", "line_no", "part", "duration", "protocol", "service", "flag",
        "numbers", "outcome", attack_label(F.col("outcome")).alias("label"),
    )
