"""Title scores of training elements by models that never saw their page.

They show which labels look wrong, and from which score an element should count
as a title.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.operators import elements
from loomkit.operators.sequence import total_before
from loomkit.plans.page_title_table import score_title_candidates
from loomkit.session import new_run_dir
from loomkit.sources.sinks import write_table
from loomkit.sources.tables import read_table

FOLDS = 5


def scored_by_other_pages(training: DataFrame, output_dir: str, folds: int = FOLDS) -> DataFrame:
    """``page_id, position, label, score`` of training elements, written to ``output_dir``.

    A page's fold is its id modulo ``folds``.  Each fold is scored by naive Bayes fitted on
    the other folds; the score is 0 where those lack titles or other elements.
    """
    kept = training.withColumn("fold", F.pmod("page_id", F.lit(folds))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scored = [
            score_title_candidates(kept.filter(F.col("fold") != k), kept.filter(F.col("fold") == k))
            for k in range(folds)
        ]
        columns = ["page_id", "position", "label", "score"]
        write_table(reduce(DataFrame.unionByName, [s.select(*columns) for s in scored]), output_dir)
    finally:
        kept.unpersist()
    return training.sparkSession.read.parquet(output_dir)


def doubtful_labels(scored: DataFrame) -> DataFrame:
    """Pages whose highest-scoring element (tie: lowest position) isn't labelled a title.

    One row per page: that element's ``position`` and ``score``, the number of labelled
    ``titles`` and the highest ``title_score`` among them, NULL without any.
    """
    is_title = F.col("label") == 1.0
    order = F.struct("score", (-F.col("position").cast("bigint")).alias("_before"))
    return (
        scored.groupBy("page_id")
        .agg(
            F.max_by(F.struct("position", "score", "label"), order).alias("best"),
            F.count_if(is_title).alias("titles"),
            F.max(F.when(is_title, F.col("score"))).alias("title_score"),
        )
        .filter(F.col("best.label") == 0.0)
        .select("page_id", "best.position", "best.score", "titles", "title_score")
    )


def threshold_table(scored: DataFrame, output_dir: str) -> DataFrame:
    """Precision and recall with each distinct ``score`` taken as the threshold.

    ``is_best`` marks the highest f1; a tie goes to the highest score.  Rows are counted
    over ranges of scores, so no task holds all of them.
    """
    per_score = scored.groupBy("score").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1.0).alias("n_titles")
    ).withColumns({"all": F.lit(0), "falling": -F.col("score")})
    for own, total in (("n", "predicted"), ("n_titles", "found")):
        per_score = total_before(per_score, ["all"], "falling", F.col(own), total)
        per_score = per_score.withColumn(total, F.col(total) + F.col(own))
    titles = scored.filter(F.col("label") == 1.0).count()
    table = per_score.select(
        "score", "predicted", "found", (F.col("found") / F.col("predicted")).alias("precision"),
        F.try_divide("found", F.lit(titles)).alias("recall"),
        (2 * F.col("found") / (F.col("predicted") + titles)).alias("f1"),
    )
    write_table(table, output_dir)
    stored = scored.sparkSession.read.parquet(output_dir)
    best = stored.agg(F.max(F.struct("f1", "score"))["score"]).first()[0]
    return stored.withColumn("is_best", F.col("score") == F.lit(best).cast("double"))


def _scored_training(spark: SparkSession, tables_dir: str, run_dir: str) -> DataFrame:
    training = elements.elements_in(
        read_table(spark, tables_dir, "page_elements"),
        read_table(spark, tables_dir, "crawled_pages"),
        elements.TRAINING,
    )
    return scored_by_other_pages(training, f"{run_dir}/scored")


def suspect_title_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training pages whose title label looks wrong or missing."""
    return doubtful_labels(_scored_training(spark, tables_dir, new_run_dir(spark, "suspect_labels")))


def title_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of title predictions at every score."""
    run_dir = new_run_dir(spark, "title_threshold")
    return threshold_table(_scored_training(spark, tables_dir, run_dir), f"{run_dir}/thresholds")
