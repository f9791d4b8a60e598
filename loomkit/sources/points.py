"""Readers for numeric point files: space-separated numbers, one point per line.

Labelled points carry the label first, then the features.  Lines are trimmed
and split at runs of spaces; every token must be a plain number (``nan``,
``inf`` and ``?`` are rejected, unlike a bare cast).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.functions.numbers import parse_number, strip_whitespace


def parse_point_lines(lines: DataFrame, tokens_per_line: int) -> DataFrame:
    """``point_id``, ``line``, the parsed numbers and ``reason`` (NULL when valid)."""
    tokens = F.split(strip_whitespace(F.col("line")), " +", -1)
    # Each token parsed once; a token that is not a number is NULL.
    parsed = lines.select(
        "point_id", "line", F.transform(tokens, parse_number).alias("_v")
    )
    n = F.size(F.col("_v"))
    reason = F.when(
        n != tokens_per_line,
        F.format_string(f"expected {tokens_per_line} numbers, found %d tokens", n),
    ).when(
        F.exists(F.col("_v"), lambda v: v.isNull()),
        F.lit("a token is not a number"),
    )
    return parsed.select(
        "point_id",
        "line",
        F.col("_v").alias("values"),
        reason.alias("reason"),
    )


def parse_labeled_point_lines(lines: DataFrame, num_features: int = 16) -> DataFrame:
    parsed = parse_point_lines(lines, num_features + 1)
    return parsed.select(
        "point_id",
        "line",
        F.get(F.col("values"), 0).alias("label"),
        F.slice(F.col("values"), 2, num_features).alias("features"),
        "reason",
    )


def read_labeled_points(lines: DataFrame, num_features: int = 16) -> DataFrame:
    """``point_id, label, features`` for every valid labelled point line."""
    parsed = parse_labeled_point_lines(lines, num_features)
    return parsed.filter(F.col("reason").isNull()).select("point_id", "label", "features")


def read_points(lines: DataFrame, dimensions: int = 3) -> DataFrame:
    """``point_id, features`` for every valid point line."""
    parsed = parse_point_lines(lines, dimensions)
    return parsed.filter(F.col("reason").isNull()).select(
        "point_id", F.col("values").alias("features")
    )
