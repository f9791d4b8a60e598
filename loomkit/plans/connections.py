"""Jobs over network-connection logs: parsing, labels, rates and the intrusion tree.

Files under ``connections/train/`` train the tree; ``connections/test/`` and
``connections/new/`` (unlabelled) are scored.  An absent outcome counts as an
attack in the label; ``attack_label(..., missing=None)`` leaves it NULL.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.models.trees import (
    TreeSpec,
    fit_named_class_tree,
    fit_tree_pipeline,
    node_table,
    save_model,
    score_tree,
)
from loomkit.operators import categories, metrics
from loomkit.session import new_run_dir, run_concurrently
from loomkit.sources import connections as cn
from loomkit.sources.sinks import read_accepted, write_split, write_table
from loomkit.sources.tables import read_lines, read_table
from loomkit.sources.text_files import read_text_lines, write_text_lines

LOADED_COLUMNS = [
    "file_name", "line_no", "part", "duration", "protocol", "service", "flag",
    "numbers", "outcome", "label",
]
INTRUSION_TREE = TreeSpec(
    categorical=["protocol", "service", "flag"],
    numeric=["duration", "numbers_vector"],
    max_depth=4,
    min_bins=100,
)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines(spark, tables_dir, "connection_lines")


def read_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed connection records of the valid lines, outcome NULL when absent."""
    return cn.read_connections(_lines(spark, tables_dir))


def read_text_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The connection files written as text files of their own and read back line by line."""
    folder = new_run_dir(spark, "connection_files")
    write_text_lines(read_table(spark, tables_dir, "connection_lines"), folder)
    return read_text_lines(spark, folder)


def label_attack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome and attack label (0.0 only for exactly 'normal.') of every valid connection line."""
    return cn.labelled_connections(_lines(spark, tables_dir)).select(
        "file_name", "line_no", "outcome", "label"
    )


def load_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connection table and quarantined lines, written in one pass."""
    parsed = cn.parse_connection_lines(_lines(spark, tables_dir)).withColumn(
        "label", cn.attack_label(F.col("outcome"))
    )
    path = f"{new_run_dir(spark, 'connections')}/connections"
    schema = write_split(parsed, path, LOADED_COLUMNS, ["file_name", "line_no", "line"])
    return read_accepted(spark, path, LOADED_COLUMNS, schema)


def attack_rate_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service: labelled connections, attacks and attack rate."""
    labelled = read_connections(spark, tables_dir).filter(F.col("outcome").isNotNull())
    attack = F.col("outcome") != cn.NORMAL_OUTCOME
    return labelled.groupBy("service").agg(
        F.count(F.lit(1)).alias("connections"),
        F.count_if(attack).alias("attacks"),
        (F.count_if(attack) / F.count(F.lit(1))).alias("attack_rate"),
    )


def _records(lines: DataFrame) -> DataFrame:
    return cn.labelled_connections(lines).withColumn(
        "numbers_vector", array_to_vector(F.col("numbers"))
    )


def fit_intrusion_tree(records: DataFrame, spec: TreeSpec = INTRUSION_TREE):
    """Intrusion tree fitted on the records of training files; categories are
    indexed by the training vocabulary."""
    training = records.filter(F.col("part") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        encoder = categories.fit_encoder(training, list(spec.categorical))
        return fit_tree_pipeline(training, encoder, spec)
    finally:
        training.unpersist()


def classify_connections(lines: DataFrame, output_dir: str, spec: TreeSpec = INTRUSION_TREE):
    """Fit on training files, score test and unlabelled files; writes the
    scored rows, accuracy (4 places) and one row per tree node."""
    spark = lines.sparkSession
    records = _records(lines)
    model = fit_intrusion_tree(records, spec)
    scored = score_tree(model, records.filter(F.col("part").isin("test", "new")),
                        spec.categorical)
    write_table(scored.select("file_name", "line_no", "part", "label", "prediction"),
                f"{output_dir}/scored")
    scored = spark.read.parquet(f"{output_dir}/scored")
    run_concurrently(
        lambda: write_table(metrics.accuracy(scored), f"{output_dir}/accuracy"),
        lambda: write_table(node_table(spark, model, scratch_dir=output_dir), f"{output_dir}/nodes"),
    )
    return scored.select("file_name", "line_no", "label", "prediction")


def intrusions_by_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intrusion tree predictions for test and unlabelled connections; accuracy and nodes
    are written alongside."""
    return classify_connections(_lines(spark, tables_dir), new_run_dir(spark, "intrusions"))


def score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score unlabelled connection records with the intrusion tree."""
    records = _records(_lines(spark, tables_dir))
    model = fit_intrusion_tree(records)
    unlabelled = records.filter(F.col("part") == "new")
    return score_tree(model, unlabelled, INTRUSION_TREE.categorical).select(
        "file_name", "line_no", "protocol", "service", "prediction"
    )


def intrusion_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of the intrusion tree per scored file part (test, new): rows,
    labelled rows (with an outcome), accuracy over labelled rows, attack
    recall (attacks caught) and false-alarm rate (normal lines flagged)."""
    records = _records(_lines(spark, tables_dir))
    model = fit_intrusion_tree(records)
    scored = score_tree(model, records.filter(F.col("part").isin("test", "new")),
                        INTRUSION_TREE.categorical)
    labelled = F.col("outcome").isNotNull()
    attack = labelled & (F.col("label") == 1.0)
    normal = labelled & (F.col("label") == 0.0)
    flagged = F.col("prediction") == 1.0
    counts = scored.groupBy("part").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(labelled).alias("labelled"),
        F.count_if(labelled & (F.col("label") == F.col("prediction"))).alias("_correct"),
        F.count_if(attack).alias("_attacks"),
        F.count_if(attack & flagged).alias("_caught"),
        F.count_if(normal).alias("_normals"),
        F.count_if(normal & flagged).alias("_false_alarms"),
    )

    def ratio(num: str, den: str):
        return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))

    return counts.select(
        "part", "rows", "labelled",
        F.round(ratio("_correct", "labelled"), 4).alias("accuracy"),
        ratio("_caught", "_attacks").alias("attack_recall"),
        ratio("_false_alarms", "_normals").alias("false_alarm_rate"),
    )


def fit_attack_kind_tree(records: DataFrame, spec: TreeSpec = INTRUSION_TREE) -> PipelineModel:
    """Tree with one class for each outcome of the training files; predicts
    ``predicted_outcome``."""
    training = records.filter(F.col("part") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        encoder = categories.fit_encoder(training, list(spec.categorical))
        return fit_named_class_tree(training, encoder, spec, "outcome", "predicted_outcome")
    finally:
        training.unpersist()


def tell_attack_kinds(lines: DataFrame, output_dir: str, spec: TreeSpec = INTRUSION_TREE) -> DataFrame:
    """Fit on training files and tell the kind of every scored connection.

    Writes the scored rows (``scored``), how many connections of each kind were scored
    and how many of them were told right (``kinds``), and the model with its kinds
    (``model``) under ``output_dir``.
    """
    spark = lines.sparkSession
    records = _records(lines)
    model = fit_attack_kind_tree(records, spec)
    scored = score_tree(model, records.filter(F.col("part").isin("test", "new")), spec.categorical)
    run_concurrently(
        lambda: save_model(model, f"{output_dir}/model"),
        lambda: write_table(
            scored.select("file_name", "line_no", "outcome", "predicted_outcome"), f"{output_dir}/scored"
        ),
    )
    scored = spark.read.parquet(f"{output_dir}/scored")
    write_table(
        scored.filter(F.col("outcome").isNotNull()).groupBy("outcome").agg(
            F.count(F.lit(1)).alias("connections"),
            F.count_if(F.col("outcome") == F.col("predicted_outcome")).alias("told_right"),
        ),
        f"{output_dir}/kinds",
    )
    return scored


def attack_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kind of attack of each test and unlabelled connection, or that it is normal; how
    well each kind is recognized is written alongside."""
    return tell_attack_kinds(_lines(spark, tables_dir), new_run_dir(spark, "attack_kinds"))
