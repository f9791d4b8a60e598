"""K-means with seeded restarts, and nearest-centre assignment.

``KMeans`` no longer runs several initialisations in one fit, so restarts are
separate fits with seeds ``seed, seed + 1, ...``; the run with the lowest sum
of squared distances is kept (a tie goes to the earlier run).  The points are
persisted across the restarts, and the restarts, which are independent, are
submitted from a few driver threads so their jobs run side by side.

Assignment to given centres is a per-row JVM expression (distances to each
centre as literals, then the smallest), so it needs no join.

A fitted clustering is kept as ``NamedClusters``: cluster numbers of a k-means
fit mean nothing outside it, so clusters are named by their smallest member,
and the names are stored with the centres.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.functions.vectors import euclidean_distance, literal_vector
from loomkit.sources.sinks import write_table


def nearest_centre(
    features: Column, centres: Sequence[Sequence[float]], names: Sequence[int] | None = None
) -> Column:
    """Struct ``(distance, cluster)``: the nearest centre's name and distance (tie: the
    smaller name).  Centres without ``names`` are named by their index."""
    options = F.array(
        *[
            F.struct(
                euclidean_distance(features, literal_vector(c)).alias("distance"),
                (F.lit(i) if names is None else F.lit(names[i]).cast("bigint")).alias("cluster"),
            )
            for i, c in enumerate(centres)
        ]
    )
    return F.array_min(options)


@dataclass
class KMeansRun:
    model: KMeansModel
    seed: int
    costs: list[float]


def best_of_restarts(
    points: DataFrame,
    k: int = 2,
    max_iter: int = 10,
    runs: int = 10,
    seed: int = 0,
    features_col: str = "features",
    parallel_runs: int = 4,
) -> KMeansRun:
    """Fit ``runs`` seeded random-initialised k-means models and keep the cheapest."""
    if runs < 1:
        raise ValueError("at least one run is needed")
    vectors = points.select(array_to_vector(F.col(features_col)).alias("features")).persist(
        StorageLevel.MEMORY_AND_DISK
    )

    def fit_run(i: int) -> KMeansModel:
        return KMeans(
            k=k, maxIter=max_iter, initMode="random", seed=seed + i, featuresCol="features"
        ).fit(vectors)

    try:
        with ThreadPoolExecutor(max_workers=max(1, min(runs, parallel_runs))) as pool:
            models = list(pool.map(fit_run, range(runs)))
        costs = clustering_costs(vectors, [m.clusterCenters() for m in models])
    finally:
        vectors.unpersist()
    best = min(range(runs), key=lambda i: (costs[i], i))
    return KMeansRun(model=models[best], seed=seed + best, costs=costs)


def clustering_costs(vectors: DataFrame, centre_sets: Sequence) -> list[float]:
    """Sum of squared distances of the points to the nearest centre of each set,
    in one pass.  (A fit's own cost is that before its last centre update.)"""
    points = vectors.select(vector_to_array("features").alias("features"))
    near = [nearest_centre(F.col("features"), [list(map(float, c)) for c in s]) for s in centre_sets]
    row = points.agg(*[F.sum(F.pow(n["distance"], 2)) for n in near]).first()
    return [cost or 0.0 for cost in row]


@dataclass
class NamedClusters:
    """The clusters of a fit: the smallest member, size and centre of each."""

    names: list[int]
    sizes: list[int]
    centres: list[list[float]]

    def nearest(self, features: Column) -> Column:
        """Struct ``(distance, cluster)`` of the nearest centre (tie: the smaller name)."""
        return nearest_centre(features, self.centres, self.names)

    def save(self, spark: SparkSession, path: str, overwrite: bool = False) -> None:
        """Store as a table ``cluster, points, centre``.  An existing location is an error
        unless ``overwrite``."""
        rows = list(zip(self.names, self.sizes, self.centres))
        table = spark.createDataFrame(rows, "cluster bigint, points bigint, centre array<double>")
        write_table(table.coalesce(1), path, overwrite=overwrite)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NamedClusters:
        return cls._of(spark.read.parquet(path))

    @classmethod
    def _of(cls, table: DataFrame) -> NamedClusters:
        # one row per cluster of the model
        rows = sorted(table.select("cluster", "points", "centre").collect())
        return cls([r[0] for r in rows], [r[1] for r in rows], [list(r[2]) for r in rows])


def named_clusters(run: KMeansRun, points: DataFrame, id_col: str = "point_id") -> NamedClusters:
    """The clusters that the kept model makes of ``points``; a centre is its members' mean."""
    vectors = points.select(id_col, array_to_vector(F.col("features")).alias("features"))
    return NamedClusters._of(
        run.model.transform(vectors).groupBy("prediction").agg(
            F.min(id_col).alias("cluster"),
            F.count(F.lit(1)).alias("points"),
            vector_to_array(Summarizer.mean(F.col("features"))).alias("centre"),
        )
    )
