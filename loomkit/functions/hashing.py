"""Hashed term counts as plain lists.

``HashingTF`` counts terms in buckets and returns a sparse vector.  Its bucket
and count lists are read through the vector's JSON form, which stays in the JVM
and never builds the full-length array of a large bucket count.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_VECTOR_JSON = "v struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"


def hashed_vector(df: DataFrame, terms: Column, num_buckets: int, output_col: str) -> DataFrame:
    """``df`` plus the hashed count vector of ``terms``; NULL terms do not count,
    and a NULL array counts as an empty one."""
    known = F.coalesce(F.filter(terms, lambda t: t.isNotNull()), F.array().cast("array<string>"))
    hashing = HashingTF(inputCol="_terms", outputCol=output_col, numFeatures=num_buckets)
    return hashing.transform(df.withColumn("_terms", known)).drop("_terms")


def sparse_entries(vector: Column) -> Column:
    """Struct with ``indices`` (ascending) and ``values`` of a sparse vector."""
    return F.from_json(F.to_json(F.struct(vector.alias("v"))), _VECTOR_JSON)["v"]
