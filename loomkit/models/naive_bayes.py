"""Multinomial naive Bayes on hashed counts.

Two implementations of one model: ``fit_vector_naive_bayes`` trains Spark's
``NaiveBayes`` on count vectors (JVM fit and scoring, used by the jobs), and
``fit_naive_bayes`` is the same model in closed form over sparse
``buckets`` / ``counts`` arrays, the readable statement of the rule.

With smoothing s, for each class c present in the training rows and each
bucket b:

    log_prior(c)         = ln((rows of c + s) / (rows + s * classes))
    log_likelihood(c, b) = ln((count of b in c + s) / (total count in c + s * buckets))

Fitting is two small grouped aggregates (rows per class, counts per
class and bucket), both partially aggregated before the shuffle.  The
parameters, classes x buckets numbers, are the model.  Scoring adds each row's
counts times the log-likelihoods per class inside one JVM expression, with no
join and no shuffle.  The larger log posterior wins; a tie goes to the smaller
class, and one-class training predicts that class.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.classification import NaiveBayesModel as SparkNaiveBayesModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.operators.partitioning import persisted_for_fit


@dataclass
class NaiveBayesModel:
    classes: list[float]
    log_prior: list[float]
    log_likelihood: list[list[float]]
    num_buckets: int

    def parameters(self, spark: SparkSession) -> DataFrame:
        """One row per (class, bucket): ``class, bucket, log_prior, log_likelihood``."""
        rows = [
            (c, b, self.log_prior[i], self.log_likelihood[i][b])
            for i, c in enumerate(self.classes)
            for b in range(self.num_buckets)
        ]
        return spark.createDataFrame(
            rows, "class double, bucket int, log_prior double, log_likelihood double"
        )

    def log_posterior(self, i: int, buckets: Column, counts: Column) -> Column:
        theta = F.array(*[F.lit(v) for v in self.log_likelihood[i]])
        pairs = F.arrays_zip(buckets.alias("b"), counts.alias("c"))
        return F.aggregate(
            pairs,
            F.lit(self.log_prior[i]),
            lambda acc, e: acc + e["c"] * F.element_at(theta, e["b"] + 1),
        )

    def predict(self, buckets: Column, counts: Column) -> Column:
        """The class with the larger log posterior (tie: the smaller class)."""
        candidates = F.array(
            *[
                F.struct(
                    self.log_posterior(i, buckets, counts).alias("score"),
                    F.lit(-c).alias("neg_class"),
                )
                for i, c in enumerate(self.classes)
            ]
        )
        return -F.array_max(candidates)["neg_class"]


def fit_naive_bayes(
    rows: DataFrame,
    num_buckets: int,
    smoothing: float = 1.0,
    label_col: str = "label",
    buckets_col: str = "buckets",
    counts_col: str = "counts",
) -> NaiveBayesModel:
    """Fit on rows of ``label`` and sparse ``buckets`` / ``counts`` arrays."""
    with persisted_for_fit(rows.select(label_col, buckets_col, counts_col)) as sized:
        return _fit(sized, num_buckets, smoothing, label_col, buckets_col, counts_col)


def _fit(rows, num_buckets, smoothing, label_col, buckets_col, counts_col) -> NaiveBayesModel:
    per_class = rows.groupBy(label_col).agg(F.count(F.lit(1)).alias("n")).collect()
    if not per_class:
        raise ValueError("cannot fit naive Bayes on no rows")
    entries = rows.select(
        F.col(label_col).alias("label"),
        F.explode(F.arrays_zip(F.col(buckets_col).alias("b"), F.col(counts_col).alias("c"))).alias("e"),
    )
    sums = (
        entries.groupBy("label", F.col("e.b").alias("bucket"))
        .agg(F.sum("e.c").alias("count"))
        .collect()
    )
    classes = sorted(float(r[label_col]) for r in per_class)
    n_rows = {float(r[label_col]): r["n"] for r in per_class}
    total = sum(n_rows.values())
    counts = {c: [0.0] * num_buckets for c in classes}
    for r in sums:
        counts[float(r["label"])][r["bucket"]] += float(r["count"])
    log_prior = [
        math.log((n_rows[c] + smoothing) / (total + smoothing * len(classes))) for c in classes
    ]
    log_likelihood = []
    for c in classes:
        class_total = sum(counts[c])
        denom = class_total + smoothing * num_buckets
        log_likelihood.append([math.log((v + smoothing) / denom) for v in counts[c]])
    return NaiveBayesModel(classes, log_prior, log_likelihood, num_buckets)


@dataclass
class VectorNaiveBayes:
    """Spark's fitted model plus the label value of each class index.

    Spark numbers the classes present in training from 0 in label order and
    predicts that index; ``classes`` maps it back, so one-class training
    predicts its own label.
    """

    model: SparkNaiveBayesModel
    classes: list[float]
    num_buckets: int

    def parameters(self, spark: SparkSession) -> DataFrame:
        """One row per (class, bucket): ``class, bucket, log_prior, log_likelihood``."""
        pi = self.model.pi.toArray()
        theta = self.model.theta.toArray()
        rows = [
            (c, b, float(pi[i]), float(theta[i][b]))
            for i, c in enumerate(self.classes)
            for b in range(self.num_buckets)
        ]
        return spark.createDataFrame(
            rows, "class double, bucket int, log_prior double, log_likelihood double"
        )

    def log_odds(self, rows: DataFrame, out_col: str) -> DataFrame:
        """``rows`` (with ``features``) plus the log of the second class's posterior over
        the first's; 0 for a model of one class."""
        if len(self.classes) < 2:
            return rows.withColumn(out_col, F.lit(0.0))
        posteriors = vector_to_array("rawPrediction")
        scored = self.model.transform(rows)
        return scored.withColumn(out_col, F.get(posteriors, 1) - F.get(posteriors, 0)).drop(
            "rawPrediction", "probability", "prediction"
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` (with ``features``) plus ``prediction`` as a label value."""
        labels = F.array(*[F.lit(c) for c in self.classes])
        scored = self.model.transform(rows)
        return scored.withColumn(
            "prediction", F.element_at(labels, F.col("prediction").cast("int") + 1)
        ).drop("rawPrediction", "probability")


def fit_vector_naive_bayes(
    rows: DataFrame, num_buckets: int, smoothing: float = 1.0,
    label_col: str = "label", features_col: str = "features",
) -> VectorNaiveBayes:
    """Fit multinomial naive Bayes on count vectors; one pass plus the class list."""
    with persisted_for_fit(rows.select(label_col, features_col)) as sized:
        classes = sorted(
            float(r[0]) for r in sized.select(label_col).distinct().collect()
        )
        if not classes:
            raise ValueError("cannot fit naive Bayes on no rows")
        model = NaiveBayes(
            modelType="multinomial", smoothing=smoothing,
            labelCol=label_col, featuresCol=features_col,
        ).fit(sized)
    return VectorNaiveBayes(model=model, classes=classes, num_buckets=num_buckets)
