"""Full-batch gradient descent with a fixed step schedule, for linear models.

Reproduces the classic stochastic-gradient trainers run with the whole data
set as the batch: start at w = 0 and, at step t = 1, 2, ...,

    w <- w * (1 - step * reg / sqrt(t)) - (step / sqrt(t)) * g

where g is the mean gradient over all points.  It stops early after a step
whose change in w has Euclidean norm below ``tol * max(|w|, 1)``.  There is no
intercept and no feature scaling.

Each step is one distributed aggregate: a per-row gradient multiplier, then a
partially aggregated sum of multiplier x feature for every coordinate.  The
features are unpacked once into one column each and persisted, so every step
is flat arithmetic that whole-stage code generation compiles (array lambdas
would run interpreted).  The persisted input is read through partitions
sized to its row count, so a small set of points is one partition and each
step one stage.  The weights, one number per feature, are the only state on
the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.functions.vectors import dot, literal_vector
from loomkit.operators.partitioning import persisted_for_fit
from loomkit.sources.sinks import write_table

LOGISTIC = "logistic"
HINGE = "hinge"


@dataclass
class LinearWeights:
    weights: list[float]
    steps: int
    rows: int

    def margin(self, features: Column) -> Column:
        """``w . x`` for an array-of-double column."""
        return dot(features, literal_vector(self.weights))

    def predict(self, features: Column) -> Column:
        """1.0 when the margin is above 0, else 0.0."""
        return F.when(self.margin(features) > 0, 1.0).otherwise(0.0)

    def save(self, spark: SparkSession, path: str, overwrite: bool = False) -> None:
        """Store as a table with one row per feature.  An existing location is an error
        unless ``overwrite``."""
        table = weights_table(spark, self).select(
            "*", F.lit(self.steps).alias("steps"), F.lit(self.rows).cast("bigint").alias("rows")
        )
        write_table(table.coalesce(1), path, overwrite=overwrite)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearWeights:
        rows = spark.read.parquet(path).orderBy("feature_index").collect()
        return cls([r["weight"] for r in rows], rows[0]["steps"], rows[0]["rows"])


def _double(v: float) -> str:
    """A SQL double literal that parses back to exactly ``v``."""
    return f"({float(v)!r}D)"


def _multiplier_sql(loss: str, columns: list[str], weights: list[float]) -> str:
    """SQL for the per-row factor m such that the row's gradient is m * x.

    Each step's expressions go to the JVM as one SQL string: building them
    as column objects costs a round trip per node, more than the step's work
    on small inputs.
    """
    margin = " + ".join(f"{c} * {_double(w)}" for c, w in zip(columns, weights))
    if loss == LOGISTIC:
        return f"1.0D / (1.0D + exp(-({margin}))) - label"
    if loss == HINGE:
        return f"CASE WHEN (label * 2.0D - 1.0D) * ({margin}) < 1.0D THEN 1.0D - label * 2.0D ELSE 0.0D END"
    raise ValueError(f"unknown loss {loss!r}")


def fit_linear(points: DataFrame, loss: str, num_features: int, **settings) -> LinearWeights:
    """Train weights for ``loss`` ('logistic' or 'hinge') on ``label``/``features``; the
    settings are those of :func:`fit_linear_models`."""
    return fit_linear_models(points, [loss], num_features, **settings)[0]


def fit_linear_models(
    points: DataFrame,
    losses: list[str],
    num_features: int,
    steps: int = 100,
    reg_param: float = 0.01,
    step_size: float = 1.0,
    tol: float = 0.001,
    label_col: str = "label",
    features_col: str = "features",
) -> list[LinearWeights]:
    """Train weights for each of ``losses`` on the same points.

    The points are parsed and persisted once, and each step is one pass over them for all
    models that are still in training.  Fits of the same points that run side by side would
    share one cache, which the first to finish releases for all.
    """
    columns = [f"_x{i}" for i in range(num_features)]
    unpacked = points.select(
        F.col(label_col).cast("double").alias("label"),
        *[F.get(F.col(features_col), i).alias(c) for i, c in enumerate(columns)],
    )
    models = [LinearWeights([0.0] * num_features, 0, 0) for _ in losses]
    training = list(range(len(losses)))
    with persisted_for_fit(unpacked) as data:
        for t in range(1, steps + 1):
            scaled = data.selectExpr(
                *[f"{_multiplier_sql(losses[k], columns, models[k].weights)} AS _m{k}" for k in training], *columns
            )
            sums = scaled.selectExpr(
                "count(1) AS _n", *[f"sum(_m{k} * {c}) AS _g{k}{c}" for k in training for c in columns]
            ).first()
            rows = sums["_n"]
            if rows == 0:
                raise ValueError("cannot train on an empty set of points")
            shrink = 1.0 - step_size * reg_param / math.sqrt(t)
            rate = step_size / math.sqrt(t)
            for k in list(training):
                w = models[k].weights
                g = [sums[f"_g{k}{c}"] / rows for c in columns]
                new = [wi * shrink - rate * gi for wi, gi in zip(w, g)]
                models[k] = LinearWeights(weights=new, steps=t, rows=rows)
                change = math.sqrt(sum((a - b) ** 2 for a, b in zip(new, w)))
                if change < tol * max(math.sqrt(sum(v * v for v in new)), 1.0):
                    training.remove(k)
            if not training:
                break
    return models


def weights_table(spark: SparkSession, weights: LinearWeights) -> DataFrame:
    """One row per feature: ``feature_index``, ``weight``."""
    return spark.createDataFrame(
        [(i, float(v)) for i, v in enumerate(weights.weights)],
        "feature_index int, weight double",
    )
