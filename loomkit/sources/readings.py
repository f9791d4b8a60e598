"""Readers for HVAC reading files.

Each line is ``M/D/YYYY,H:MM:SS,TargetTemp,ActualTemp,System,SystemAge,BuildingID``.
Header lines (containing ``Date``) may appear anywhere in a file and are
dropped.  Temperatures are compared as numbers, so 100 is above 66.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.functions.numbers import parse_int
from loomkit.functions.text import split_fields

HEADER_MARKER = "Date"
READING_COLUMNS = [
    "file_name", "line_no", "reading_date", "reading_time",
    "target_temp", "actual_temp", "system", "system_age", "building_id",
]


def is_header(line: Column, marker: str = HEADER_MARKER) -> Column:
    """True for header lines: those containing ``marker`` (case matters)."""
    return line.contains(marker)


def drop_header_lines(lines: DataFrame, marker: str = HEADER_MARKER) -> DataFrame:
    """Lines without the header marker; empty and malformed lines stay."""
    return lines.filter(~is_header(F.col("line"), marker))


def hot_label(actual: Column, target: Column) -> Column:
    """1.0 when the actual temperature is above the target, else 0.0."""
    return F.when(actual > target, 1.0).otherwise(0.0)


def parse_hvac_lines(lines: DataFrame) -> DataFrame:
    """Every line with its typed fields, ``is_header`` and ``reason``.

    A non-header line is valid when it has exactly seven comma-separated
    fields (spaces trimmed), non-empty date and time, and 32-bit integers in
    fields 3 to 7; ``reason`` is NULL for valid lines and headers.
    """
    fields = F.transform(split_fields(F.col("line")), lambda f: F.trim(f))
    parsed = lines.select("file_name", "line_no", "line", fields.alias("_f")).withColumn(
        "_n", F.size("_f")
    )
    header = is_header(F.col("line"))
    # Fields 3 to 7 parsed once; a field that is not a 32-bit integer is NULL.
    parsed = parsed.withColumn("_i", F.transform(F.slice(F.col("_f"), 3, 5), parse_int))
    bad_int = F.exists(F.col("_i"), lambda v: v.isNull())
    reason = (
        F.when(header, F.lit(None).cast("string"))
        .when(F.col("_n") != 7, F.format_string("expected 7 fields, found %d", F.col("_n")))
        .when((F.get(F.col("_f"), 0) == "") | (F.get(F.col("_f"), 1) == ""),
              F.lit("empty date or time"))
        .when(bad_int, F.lit("field 3 to 7 is not a 32-bit integer"))
    )
    def g(i: int) -> Column:
        return F.get(F.col("_f"), i)

    return parsed.select(
        "file_name",
        "line_no",
        g(0).alias("reading_date"),
        g(1).alias("reading_time"),
        F.get(F.col("_i"), 0).alias("target_temp"),
        F.get(F.col("_i"), 1).alias("actual_temp"),
        F.get(F.col("_i"), 2).alias("system"),
        F.get(F.col("_i"), 3).alias("system_age"),
        g(6).alias("building_id"),
        "line",
        header.alias("is_header"),
        reason.alias("reason"),
    )


def read_readings(lines: DataFrame) -> DataFrame:
    """Typed readings of the valid, non-header lines; repeated lines all kept."""
    parsed = parse_hvac_lines(lines)
    return parsed.filter(~F.col("is_header") & F.col("reason").isNull()).select(*READING_COLUMNS)


def labelled_readings(lines: DataFrame) -> DataFrame:
    """Readings with the hot label."""
    r = read_readings(lines)
    return r.withColumn("label", hot_label(F.col("actual_temp"), F.col("target_temp")))


def reading_time(date: Column, time: Column) -> Column:
    """The UTC timestamp named by ``M/D/YYYY`` and ``H:MM:SS`` (24 hours); NULL when there
    is no such time, as on 2/30 or at 25:00:00."""
    d = [F.regexp_extract(date, r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", i) for i in (3, 1, 2)]
    t = [F.regexp_extract(time, r"^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])\z", i) for i in (1, 2, 3)]
    parts = [F.nullif(p, F.lit("")).cast("int") for p in d + t]
    return F.try_make_timestamp_ltz(*parts, F.lit("UTC"))
