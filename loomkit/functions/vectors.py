"""Array-of-double arithmetic as JVM column expressions (no Python per row)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_vector(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def dot(a: Column, b: Column) -> Column:
    """Inner product of two arrays of equal length."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, v: s + v)


def squared_distance(a: Column, b: Column) -> Column:
    diffs = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0), lambda s, v: s + v)


def euclidean_distance(a: Column, b: Column) -> Column:
    return F.sqrt(squared_distance(a, b))


def scale(a: Column, factor: Column) -> Column:
    return F.transform(a, lambda x: x * factor)


def nonzero_entries(values: Column) -> Column:
    """Struct ``(indices, values)`` of the non-zero entries of an array, in order.

    Zero and negative zero are left out.
    """
    entries = F.filter(
        F.transform(values, lambda v, i: F.struct(i.alias("i"), v.alias("v"))),
        lambda e: e["v"] != 0,
    )
    return F.struct(
        F.transform(entries, lambda e: e["i"]).alias("indices"),
        F.transform(entries, lambda e: e["v"]).alias("values"),
    )
