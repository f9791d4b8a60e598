"""Feature construction: documents, tokens, hashed counts, dense and sparse arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Tokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.functions.hashing import hashed_vector, sparse_entries
from loomkit.functions.text import join_integers
from loomkit.functions.vectors import nonzero_entries

TERM_BUCKETS = 1 << 18
FIELD_BUCKETS = 100


def element_document(tag_code: Column, offset_x: Column, offset_y: Column) -> Column:
    """Tag code and offsets as base-10 integers joined by spaces: ``'121 15 175'``."""
    return join_integers(tag_code, offset_x, offset_y)


def system_document(system: Column, system_age: Column) -> Column:
    """System id and age joined by a space: ``'13 20'``."""
    return join_integers(system, system_age)


def tokenize(df: DataFrame, input_col: str, output_col: str = "tokens") -> DataFrame:
    """Lower-case ``input_col`` and split it at every white-space character.

    Empty tokens at the start and between adjacent blanks are kept, trailing
    ones dropped, and the empty string gives one empty token (Java's
    ``String.split`` rule).  NULL gives NULL.
    """
    filled = df.withColumn("_text", F.coalesce(F.col(input_col), F.lit("")))
    split = Tokenizer(inputCol="_text", outputCol=output_col).transform(filled)
    return split.withColumn(
        output_col, F.when(F.col(input_col).isNotNull(), F.col(output_col))
    ).drop("_text")


def hashed_term_counts(
    df: DataFrame, tokens_col: str, num_buckets: int = TERM_BUCKETS
) -> DataFrame:
    """``df`` plus ``buckets`` and ``counts``: the hashed term counts of the tokens."""
    hashed = hashed_vector(df, F.col(tokens_col), num_buckets, "_vector")
    return _with_entries(hashed, "_vector").drop("_vector")


def _with_entries(df: DataFrame, vector_col: str) -> DataFrame:
    entries = df.withColumn("_entries", sparse_entries(F.col(vector_col)))
    return entries.select(
        "*", F.col("_entries.indices").alias("buckets"), F.col("_entries.values").alias("counts")
    ).drop("_entries")


def field_terms(fields: Sequence[str]) -> Column:
    """The non-NULL values of ``fields`` as text terms (a repeated text counts twice)."""
    return F.filter(
        F.array(*[F.col(f).cast("string") for f in fields]), lambda t: t.isNotNull()
    )


def hashed_fields(
    df: DataFrame, fields: Sequence[str], num_buckets: int = FIELD_BUCKETS
) -> DataFrame:
    """``df`` plus ``features`` (a hashed count vector of the field values) and the
    same counts as ``buckets`` / ``counts`` arrays; hashing runs in the JVM."""
    return _with_entries(hashed_vector(df, field_terms(fields), num_buckets, "features"), "features")


def dense_vector(fields: Sequence[str]) -> Column:
    """Array of doubles of ``fields`` in order."""
    return F.array(*[F.col(f).cast("double") for f in fields])


def sparse_form(values: Column) -> Column:
    """Struct ``(indices, values)`` of the non-zero entries of an array."""
    return nonzero_entries(values)
