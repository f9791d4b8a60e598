"""Category vocabularies and category indexes.

A column's vocabulary is its distinct non-NULL training values written as
text (integers in base 10), numbered from 0 in ascending code-point order of
that text, so ``'-1' < '10' < '9'``.  A value outside the vocabulary, or
NULL, gets the vocabulary size as its index, so a column's arity is its
vocabulary size plus one.

The vocabulary is computed on the cluster (unpivot, distinct, skew-safe
numbering), and tables are indexed by joining it.  Tree models use one
single-column ``StringIndexerModel`` per column instead: there the vocabulary is
part of the fitted model, held by the driver like any fitted indexer.  (A multi-column indexer gives NULL and unseen values of every
column the last column's vocabulary size, so it is not used.)  The same
models are stored inside saved tree pipelines, so reloaded models index
alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.operators.sequence import number_within_groups

CATEGORY_COLUMNS = ["tag", "tag_code", "x", "y"]
INDEX_SUFFIX = "_index"


def category_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value)`` for every non-NULL value of ``columns``, as text."""
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in columns
        ]
    )
    return (
        df.select(F.explode(pairs).alias("_p"))
        .select("_p.column_name", "_p.value")
        .filter(F.col("value").isNotNull())
    )


def vocabulary(training: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """``column_name, value, category_index`` for the training values of ``columns``."""
    values = category_values(training, columns).distinct()
    return number_within_groups(values, "column_name", "value", "category_index")


def encoder_from_vocabulary(
    vocab: DataFrame, columns: Sequence[str], suffix: str = INDEX_SUFFIX
) -> PipelineModel:
    """Indexers for ``columns`` built from a ``column_name, value,
    category_index`` table, one per column.

    Unseen values and NULL get the vocabulary size (``handleInvalid='keep'``),
    and each output column carries nominal metadata with that extra value, so
    a tree treats it as a category of arity size + 1.
    """
    rows = vocab.select("column_name", "value", "category_index").collect()
    labels: dict[str, list[tuple[int, str]]] = {c: [] for c in columns}
    for r in rows:
        if r["column_name"] in labels:
            labels[r["column_name"]].append((r["category_index"], r["value"]))
    return _indexers({c: [v for _, v in sorted(labels[c])] for c in columns}, suffix)


def fit_encoder(
    training: DataFrame, columns: Sequence[str], suffix: str = INDEX_SUFFIX
) -> PipelineModel:
    """Indexers for ``columns`` fitted on ``training`` with one distinct scan.

    The distinct values are part of the fitted model, as in any
    ``StringIndexerModel``, so they are collected once and sorted by code point
    on the driver, the same order as :func:`vocabulary`.
    """
    labels: dict[str, list[str]] = {c: [] for c in columns}
    for r in category_values(training, columns).distinct().collect():
        labels[r["column_name"]].append(r["value"])
    return _indexers({c: sorted(v) for c, v in labels.items()}, suffix)


def index_by_vocabulary(
    df: DataFrame, vocab: DataFrame, columns: Sequence[str], suffix: str = INDEX_SUFFIX
) -> DataFrame:
    """``df`` plus ``<column>_index`` (double) for each of ``columns``, looked up in a
    stored vocabulary table by a join, so a vocabulary may have any size.

    Values outside the vocabulary and NULL get the vocabulary size.
    """
    sizes = vocabulary_table_sizes(vocab)
    for c in columns:
        index, text = c + suffix, f"_{c}_text"
        values = vocab.filter(F.col("column_name") == c).select(
            F.col("value").alias(text), F.col("category_index").cast("double").alias(index)
        )
        df = (
            df.withColumn(text, F.col(c).cast("string")).join(values, text, "left")
            .withColumn(index, F.coalesce(index, F.lit(float(sizes.get(c, 0))))).drop(text)
        )
    return df


def vocabulary_table_sizes(vocab: DataFrame) -> dict[str, int]:
    """Number of values of each column in a vocabulary table."""
    return {r["column_name"]: r["count"] for r in vocab.groupBy("column_name").count().collect()}


def _indexers(labels: dict[str, list[str]], suffix: str) -> PipelineModel:
    stages = []
    for c, ordered in labels.items():
        if not ordered:
            raise ValueError(f"column {c!r} has no training values to index")
        stages.append(
            StringIndexerModel.from_labels(
                ordered, inputCol=f"_{c}_text", outputCol=c + suffix, handleInvalid="keep"
            )
        )
    return PipelineModel(stages=stages)


def with_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``_<column>_text`` copies written as text, the encoder's inputs."""
    return df.select("*", *[F.col(c).cast("string").alias(f"_{c}_text") for c in columns])


def encode_categories(
    df: DataFrame, encoder: PipelineModel, columns: Sequence[str]
) -> DataFrame:
    """``df`` plus ``<column>_index`` (double) for each of ``columns``."""
    out = encoder.transform(with_text_columns(df, columns))
    return out.drop(*[f"_{c}_text" for c in columns])


def vocabulary_sizes(encoder: PipelineModel, columns: Sequence[str]) -> dict[str, int]:
    return {c: len(stage.labels) for c, stage in zip(columns, encoder.stages)}
