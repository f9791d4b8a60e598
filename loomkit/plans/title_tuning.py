"""Choosing the regularization of the title text model by cross-validation.

Elements of one page resemble each other, so whole pages are held out: a page's
fold is its id modulo the number of folds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.models.text import fit_text_model, score_text
from loomkit.models.trees import save_model
from loomkit.operators import elements, features, metrics
from loomkit.plans.titles import DOCUMENT_FIELDS
from loomkit.session import new_run_dir, run_concurrently
from loomkit.sources.sinks import write_table
from loomkit.sources.tables import read_table

L2_VALUES = (0.001, 0.01, 0.1)
FOLDS = 5


def fold_documents(training: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Distinct documents of each fold and label, with the ``rows`` they stand for."""
    document = features.element_document(F.col("tag_code"), F.col("offset_x"), F.col("offset_y"))
    fold = F.pmod(F.col("page_id"), F.lit(folds)).cast("int")
    return training.groupBy(fold.alias("fold"), document.alias("document"), "label").agg(
        F.count(F.lit(1)).alias("rows")
    )


def cross_validate(
    documents: DataFrame, output_dir: str, l2_values: Sequence[float] = L2_VALUES
) -> DataFrame:
    """``l2, fold, auc`` of text models fitted on the other folds' documents.

    A fold without a title or without other elements has no AUC; one without any
    other fold to learn from isn't scored.
    """
    spark = documents.sparkSession
    folds = sorted(r["fold"] for r in documents.select("fold").distinct().collect())

    def score_fold(l2: float, fold: int) -> None:
        held_out = F.col("fold") == fold
        model = fit_text_model(documents.filter(~held_out), "document", reg_param=l2, rows_col="rows")
        is_title = F.col("label") == 1.0
        scored = score_text(model, documents.filter(held_out)).select(
            "probability",
            F.when(is_title, F.col("rows")).otherwise(0).alias("titles"),
            F.when(is_title, 0).otherwise(F.col("rows")).alias("others"),
        )
        write_table(scored, f"{output_dir}/scored/l2={l2}/fold={fold}")

    if len(folds) < 2:
        return spark.createDataFrame([], "l2 double, fold int, auc double")
    run_concurrently(
        *[lambda l2=l2, fold=fold: score_fold(l2, fold) for l2 in l2_values for fold in folds]
    )
    schema = "probability double, titles bigint, others bigint, l2 double, fold int"
    scored = spark.read.schema(schema).parquet(f"{output_dir}/scored")
    return metrics.auc(scored, ["l2", "fold"], "probability", "titles", "others")


def choose_title_model(
    page_elements: DataFrame, pages: DataFrame, output_dir: str,
    l2_values: Sequence[float] = L2_VALUES, folds: int = FOLDS,
) -> DataFrame:
    """Compare regularization strengths and store the model fitted with the best.

    One row per value: training ``elements`` and ``titles``, the ``mean_auc`` over
    the folds that have one, and ``is_best`` for the highest (a tie goes to the
    smallest value).  Writes the AUC of each fold (``folds``), this table
    (``choice``) and the best model fitted on all training elements (``model``)
    under ``output_dir``.  Without training elements no model is stored.
    """
    spark = page_elements.sparkSession
    training = elements.elements_in(
        page_elements, pages, elements.TRAINING, columns=(*DOCUMENT_FIELDS, "kind")
    )
    documents = fold_documents(training, folds).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = documents.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("elements"),
            F.coalesce(F.sum(F.when(F.col("label") == 1.0, F.col("rows"))), F.lit(0)).alias("titles"),
        ).first()
        write_table(cross_validate(documents, output_dir, l2_values), f"{output_dir}/folds")
        per_fold = spark.read.parquet(f"{output_dir}/folds")
        means = {r["l2"]: r["mean"] for r in per_fold.groupBy("l2").agg(F.avg("auc").alias("mean")).collect()}
        known = [l2 for l2 in sorted(l2_values) if means.get(l2) is not None]
        best = max(known, key=means.get, default=min(l2_values))
        if sizes["elements"]:
            model = fit_text_model(documents, "document", reg_param=best, rows_col="rows")
            save_model(model, f"{output_dir}/model")
    finally:
        documents.unpersist()
    choice = spark.createDataFrame(
        [(l2, sizes["elements"], sizes["titles"], means.get(l2), l2 == best) for l2 in l2_values],
        "l2 double, elements bigint, titles bigint, mean_auc double, is_best boolean",
    )
    write_table(choice, f"{output_dir}/choice")
    return spark.read.parquet(f"{output_dir}/choice")


def tune_title_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title model regularization chosen by cross-validation over whole pages; the model
    fitted with the best value is stored."""
    return choose_title_model(
        read_table(spark, tables_dir, "page_elements"),
        read_table(spark, tables_dir, "crawled_pages"),
        new_run_dir(spark, "title_tuning"),
    )
