"""Element operators, skew-safe numbering and metrics."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from loomkit.models.clustering import nearest_centre
from loomkit.operators.sequence import number_within_groups


def test_numbering_matches_row_number_under_skew(spark):
    hot = [(1, p * 7) for p in range(3000)]
    cold = [(g, p) for g in range(2, 200) for p in range(g % 5)]
    df = spark.createDataFrame(hot + cold, "g bigint, pos int")
    got = number_within_groups(df, "g", "pos", "n", num_partitions=8)
    want = df.withColumn("n", (F.row_number().over(Window.partitionBy("g").orderBy("pos")) - 1).cast("int"))
    assert sorted(got.collect()) == sorted(want.collect())
    per_group = got.groupBy("g").agg(F.min("n").alias("lo"), F.max("n").alias("hi"), F.count("*").alias("c"))
    assert per_group.filter((F.col("lo") != 0) | (F.col("hi") != F.col("c") - 1)).count() == 0


def test_cluster_cost_of_planted_points(spark):
    df = spark.createDataFrame([([0.0],), ([4.0],), ([100.0],), ([104.0],)], "features array<double>")
    near = df.select(nearest_centre(F.col("features"), [[2.0], [102.0]]).alias("n"))
    row = near.agg(F.sum("n.distance").alias("s"), F.sum(F.col("n.distance") ** 2).alias("q")).first()
    assert (row["s"], row["q"]) == (8.0, 16.0)
    ties = spark.createDataFrame([([1.0],)], "features array<double>")
    assert ties.select(nearest_centre(F.col("features"), [[0.0], [2.0]])["cluster"]).first()[0] == 0
