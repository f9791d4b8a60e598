"""Jobs over numeric point files: parsing, summaries, linear models, clustering."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.models import clustering
from loomkit.models.gradient_descent import HINGE, LOGISTIC, LinearWeights, fit_linear, fit_linear_models, weights_table
from loomkit.operators import metrics
from loomkit.operators.features import sparse_form
from loomkit.session import new_run_dir, run_concurrently
from loomkit.sources import points as pt
from loomkit.sources.sinks import read_accepted, write_split, write_table
from loomkit.sources.tables import read_lines

NUM_FEATURES = 16
DIMENSIONS = 3
# Fixed reference centres for assignment reports: cluster 0 at the origin,
# cluster 1 at (10, 10, 10).
REFERENCE_CENTRES = [[0.0, 0.0, 0.0], [10.0, 10.0, 10.0]]


def read_labeled_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and 16 features of every valid labelled point line."""
    return pt.read_labeled_points(read_lines(spark, tables_dir, "labeled_lines"), NUM_FEATURES)


def read_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three features of every valid point line."""
    return pt.read_points(read_lines(spark, tables_dir, "vector_lines"), DIMENSIONS)


def sparse_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled points in sparse form: size, positions and values of the non-zero features."""
    p = read_labeled_points(spark, tables_dir)
    s = sparse_form(F.col("features"))
    return p.select(
        "point_id", "label", F.size("features").alias("size"),
        s["indices"].alias("indices"), s["values"].alias("values"),
    )


def load_labeled_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled point table and quarantined lines, written in one pass."""
    parsed = pt.parse_labeled_point_lines(read_lines(spark, tables_dir, "labeled_lines"))
    columns = ["point_id", "label", "features"]
    path = f"{new_run_dir(spark, 'labeled_points')}/points"
    schema = write_split(parsed, path, columns, ["point_id", "line"])
    return read_accepted(spark, path, columns, schema)


def load_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point table and quarantined lines, written in one pass."""
    parsed = pt.parse_point_lines(read_lines(spark, tables_dir, "vector_lines"), DIMENSIONS)
    parsed = parsed.withColumnRenamed("values", "features")
    columns = ["point_id", "features"]
    path = f"{new_run_dir(spark, 'points')}/points"
    schema = write_split(parsed, path, columns, ["point_id", "line"])
    return read_accepted(spark, path, columns, schema)


def training_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error rate of the sign-of-first-feature rule on the labelled points."""
    p = read_labeled_points(spark, tables_dir)
    scored = p.withColumn(
        "prediction", F.when(F.get(F.col("features"), 0) > 0, 1.0).otherwise(0.0)
    )
    return metrics.error_rate(scored)


def feature_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature: points, mean, sample standard deviation, range and non-zero count."""
    p = read_labeled_points(spark, tables_dir)
    values = p.select(F.posexplode("features").alias("feature_index", "v"))
    return values.groupBy("feature_index").agg(
        F.count(F.lit(1)).alias("points"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
        F.count_if(F.col("v") != 0).alias("nonzero"),
    )


def _vectors(points: DataFrame) -> DataFrame:
    return points.select("point_id", "label", array_to_vector("features").alias("features"))


def logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression (10 iterations, L2 0.01, intercept, standardised) fitted on the
    labelled points; each point's probability and prediction."""
    points = _vectors(read_labeled_points(spark, tables_dir))
    model = LogisticRegression(maxIter=10, regParam=0.01).fit(points)
    out = model.transform(points)
    return out.select(
        "point_id", "label",
        F.get(vector_to_array("probability"), 1).alias("probability"), "prediction",
    )


def linear_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear SVM (hinge loss, L2 0.01, no intercept, no scaling, 100 iterations); each
    point's margin and prediction."""
    points = _vectors(read_labeled_points(spark, tables_dir))
    model = LinearSVC(
        maxIter=100, regParam=0.01, fitIntercept=False, standardization=False
    ).fit(points)
    out = model.transform(points)
    return out.select(
        "point_id", "label",
        F.get(vector_to_array("rawPrediction"), 1).alias("margin"), "prediction",
    )


def logistic_regression_gd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of logistic regression trained by 100 fixed full-batch gradient steps."""
    w = fit_linear(read_labeled_points(spark, tables_dir), LOGISTIC, NUM_FEATURES)
    return weights_table(spark, w)


def linear_svm_gd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of a linear SVM trained by 100 fixed full-batch subgradient steps."""
    w = fit_linear(read_labeled_points(spark, tables_dir), HINGE, NUM_FEATURES)
    return weights_table(spark, w)


def logistic_training_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training error of the step-exact logistic regression; NULL without points."""
    points = read_labeled_points(spark, tables_dir)
    if points.isEmpty():
        return metrics.error_rate(points.withColumn("prediction", F.lit(0.0)))
    w = fit_linear(points, LOGISTIC, NUM_FEATURES)
    scored = points.withColumn("prediction", w.predict(F.col("features")))
    return metrics.error_rate(scored)


def svm_training_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training error of the step-exact linear SVM: share of points whose
    prediction (w.x > 0) differs from the label."""
    points = read_labeled_points(spark, tables_dir)
    if points.isEmpty():
        return metrics.error_rate(points.withColumn("prediction", F.lit(0.0)))
    w = fit_linear(points, HINGE, NUM_FEATURES)
    scored = points.withColumn("prediction", w.predict(F.col("features")))
    return metrics.error_rate(scored)


def svm_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of the step-exact linear SVM for every training point."""
    points = read_labeled_points(spark, tables_dir)
    w = fit_linear(points, HINGE, NUM_FEATURES)
    return points.select("point_id", "label", w.predict(F.col("features")).alias("prediction"))


# ---------------------------------------------------------------- clustering


def nearest_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each point's nearer reference centre and its distance to it."""
    p = read_points(spark, tables_dir)
    near = clustering.nearest_centre(F.col("features"), REFERENCE_CENTRES)
    return p.select("point_id", near["cluster"].alias("cluster"), near["distance"].alias("distance"))


def cluster_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed and summed squared distance of the points to their nearer reference centre."""
    assigned = nearest_center(spark, tables_dir)
    return assigned.agg(
        F.count(F.lit(1)).alias("points"),
        F.sum("distance").alias("sum_distance"),
        F.sum(F.col("distance") * F.col("distance")).alias("sum_squared_distance"),
    )


def fit_clusters(points: DataFrame, output_dir: str, k: int = 2, runs: int = 10,
                 max_iter: int = 10, seed: int = 0) -> clustering.NamedClusters:
    """K-means with restarts.  Writes each run's cost (``run_costs``), the clusters
    (``clusters``), every point's cluster and distance (``distances``) and the kept
    clustering's cost (``cost``) under ``output_dir``."""
    spark = points.sparkSession
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        run = clustering.best_of_restarts(points, k=k, max_iter=max_iter, runs=runs, seed=seed)
        clusters = clustering.named_clusters(run, points)
        near = clusters.nearest(F.col("features"))
        costs = spark.createDataFrame(
            [(seed + i, c) for i, c in enumerate(run.costs)], "seed int, cost double"
        )
        run_concurrently(
            lambda: write_table(costs, f"{output_dir}/run_costs"),
            lambda: clusters.save(spark, f"{output_dir}/clusters"),
            lambda: write_table(points.select("point_id", near.alias("_n")).select(
                "point_id", "_n.cluster", "_n.distance"), f"{output_dir}/distances"),
        )
    finally:
        points.unpersist()
    write_table(
        spark.read.parquet(f"{output_dir}/distances").agg(
            F.count(F.lit(1)).alias("points"),
            F.sum("distance").alias("sum_distance"),
            F.sum(F.col("distance") * F.col("distance")).alias("sum_squared_distance"),
        ),
        f"{output_dir}/cost",
    )
    return clusters


def cluster(points: DataFrame, output_dir: str, **settings) -> tuple[DataFrame, DataFrame]:
    """The written ``(distances, clusters)`` of :func:`fit_clusters`."""
    fit_clusters(points, output_dir, **settings)
    read = points.sparkSession.read
    return read.parquet(f"{output_dir}/distances"), read.parquet(f"{output_dir}/clusters")


def kmeans_run_costs(spark: SparkSession, tables_dir: str, runs: int = 10) -> DataFrame:
    """Cost (sum of squared distances) of each seeded k-means restart, and
    which run is kept: the cheapest, the earlier run on a tie."""
    run = clustering.best_of_restarts(read_points(spark, tables_dir), k=2, max_iter=10, runs=runs)
    kept = run.seed
    return spark.createDataFrame(
        [(i, i, cost, i == kept) for i, cost in enumerate(run.costs)],
        "run int, seed bigint, cost double, kept boolean",
    )


def kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two k-means clusters (best of ten seeded restarts): name, size and centre."""
    _, clusters = cluster(read_points(spark, tables_dir), new_run_dir(spark, "kmeans"))
    return clusters.select("cluster", "points", "centre")


def cluster_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each point's k-means cluster and distance to its centre; costs are written alongside."""
    assigned, _ = cluster(read_points(spark, tables_dir), new_run_dir(spark, "cluster_points"))
    return assigned


# ---------------------------------------------------------------- stored models


def clustering_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each point's cluster and distance by a fitted clustering and by its stored copy."""
    out = new_run_dir(spark, "clustering_round_trip")
    points = read_points(spark, tables_dir)
    fitted = fit_clusters(points, out)
    reloaded = clustering.NamedClusters.load(spark, f"{out}/clusters")
    features = F.col("features")
    return points.select(
        "point_id", fitted.nearest(features).alias("_a"), reloaded.nearest(features).alias("_b")
    ).select(
        "point_id", "_a.cluster", "_a.distance",
        F.col("_b.cluster").alias("reloaded_cluster"), F.col("_b.distance").alias("reloaded_distance"),
    )


def linear_model_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of the step-exact linear SVM and logistic regression, and of their
    stored copies, for every labelled point."""
    out = new_run_dir(spark, "linear_models")
    points = read_labeled_points(spark, tables_dir)
    svm, logistic = fit_linear_models(points, [HINGE, LOGISTIC], NUM_FEATURES)

    def store_and_predict(name: str, fitted: LinearWeights) -> Column:
        path = f"{out}/{name}"
        fitted.save(spark, path)
        reloaded = LinearWeights.load(spark, path)
        features = F.col("features")
        return F.struct(
            F.lit(name).alias("model"),
            fitted.predict(features).alias("prediction"),
            reloaded.predict(features).alias("reloaded_prediction"),
        )

    models = run_concurrently(
        lambda: store_and_predict("linear_svm", svm),
        lambda: store_and_predict("logistic_regression", logistic),
    )
    return points.select("point_id", F.explode(F.array(*models)).alias("_m")).select(
        "_m.model", "point_id", "_m.prediction", "_m.reloaded_prediction"
    )
