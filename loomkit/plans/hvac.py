"""Jobs over HVAC reading files and the probe systems to score.

A reading is hot when its actual temperature is above the target, compared
as numbers.  The "hot systems" model is a text model over a tiny document of
system id and system age, fitted on readings and applied to probe rows.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.models.text import fit_text_model, score_text
from loomkit.models.trees import TreeSpec, fit_tree_pipeline, save_model, score_tree
from loomkit.operators import features
from loomkit.operators.episodes import hot_episodes
from loomkit.session import new_run_dir
from loomkit.sources import readings as rd
from loomkit.sources.sinks import read_accepted, write_split, write_table
from loomkit.sources.tables import read_lines, read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines(spark, tables_dir, "hvac_lines")


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rd.labelled_readings(_lines(spark, tables_dir))


def drop_header_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HVAC lines without header lines; empty and malformed lines stay."""
    return rd.drop_header_lines(read_table(spark, tables_dir, "hvac_lines")).select("file_name", "line_no", "line")


def scan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line inventory per file: lines, empty lines, header lines, last line number."""
    return read_table(spark, tables_dir, "hvac_lines").groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("line") == "").alias("empty_lines"),
        F.count_if(rd.is_header(F.col("line"))).alias("header_lines"),
        F.max("line_no").alias("max_line_no"),
    )


def read_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings of the valid, non-header HVAC lines."""
    return rd.read_readings(_lines(spark, tables_dir))


def label_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target and actual temperature and hot label of every valid reading."""
    return _readings(spark, tables_dir).select(
        "file_name", "line_no", "target_temp", "actual_temp", "label"
    )


def system_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings as short documents of system id and age, keyed by building, with the hot label."""
    r = _readings(spark, tables_dir)
    return r.select(
        "file_name",
        "line_no",
        "building_id",
        features.system_document(F.col("system"), F.col("system_age")).alias("document"),
        "label",
    )


def load_hvac_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings table and quarantined lines in one pass; headers are dropped."""
    parsed = rd.parse_hvac_lines(_lines(spark, tables_dir)).withColumn(
        "label", rd.hot_label(F.col("actual_temp"), F.col("target_temp"))
    )
    columns = [*rd.READING_COLUMNS, "label"]
    path = f"{new_run_dir(spark, 'hvac_readings')}/readings"
    schema = write_split(parsed, path, columns, ["file_name", "line_no", "line"],
                skipped=F.col("is_header"))
    return read_accepted(spark, path, columns, schema)


def hot_share_by_building(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per building: readings, hot readings, hot share and mean system age."""
    r = _readings(spark, tables_dir)
    return r.groupBy("building_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("label") == 1.0).alias("hot"),
        (F.count_if(F.col("label") == 1.0) / F.count(F.lit(1))).alias("hot_share"),
        F.avg("system_age").alias("mean_age"),
    )


def overheating_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When and for how long each building's systems ran hot without a break, and by how much."""
    return hot_episodes(read_readings(spark, tables_dir))


HOT_TREE = TreeSpec(categorical=[], numeric=["target_temp", "system", "system_age"],
                    max_depth=4, min_bins=100)


def decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tree predicting hot readings; one row per distinct feature combination."""
    r = _readings(spark, tables_dir)
    model = fit_tree_pipeline(r, None, HOT_TREE)
    combos = r.groupBy("target_temp", "system", "system_age").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(F.col("label") == 1.0).alias("hot")
    )
    return score_tree(model, combos, []).select(
        "target_temp", "system", "system_age", "readings", "hot", "prediction"
    )


# ---------------------------------------------------------------- hot systems


def fit_hot_systems(readings: DataFrame) -> PipelineModel:
    """Text model of 'system age' documents fitted on labelled readings."""
    docs = readings.select(
        features.system_document(F.col("system"), F.col("system_age")).alias("document"), "label"
    )
    return fit_text_model(docs, "document")


def probe_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probe systems to score, unchanged."""
    return read_table(spark, tables_dir, "system_probes").select("probe_id", "system_info")


def score_probes(model: PipelineModel, probes: DataFrame) -> DataFrame:
    """Probes with non-NULL ``system_info`` scored: ``prediction``,
    ``probability`` (hot) and ``probabilities``."""
    usable = probes.filter(F.col("system_info").isNotNull()).withColumn(
        "document", F.col("system_info")
    )
    return score_text(model, usable).drop("document")


def hot_systems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored probes, written to a table and read back."""
    model = fit_hot_systems(_readings(spark, tables_dir))
    scored = score_probes(model, probe_rows(spark, tables_dir)).select(
        "probe_id", "system_info", "prediction", "probability"
    )
    path = f"{new_run_dir(spark, 'hot_systems')}/scored"
    write_table(scored, path)
    return spark.read.parquet(path)


def prediction_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored probes: prediction and both class probabilities as plain numbers."""
    model = fit_hot_systems(_readings(spark, tables_dir))
    return score_probes(model, probe_rows(spark, tables_dir)).select(
        "probe_id", "system_info", "prediction", F.col("probabilities").alias("probability")
    )


def model_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, save once, reload; both models' probabilities side by side."""
    model = fit_hot_systems(_readings(spark, tables_dir))
    path = save_model(model, f"{new_run_dir(spark, 'hot_systems_model')}/model")
    reloaded = PipelineModel.load(path)
    first = score_probes(model, probe_rows(spark, tables_dir)).select(
        "probe_id", "system_info", F.col("probability").alias("_first")
    )
    second = score_probes(reloaded, first)
    return second.select(
        "probe_id", F.col("_first").alias("probability"),
        F.col("probability").alias("reloaded_probability"),
    )


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased white-space tokens of every probe description."""
    probes = probe_rows(spark, tables_dir)
    return features.tokenize(probes, "system_info").select("probe_id", "tokens")


def hashed_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed term counts (2^18 buckets) of the probe tokens, as bucket and count lists."""
    probes = probe_rows(spark, tables_dir).filter(F.col("system_info").isNotNull())
    tokens = features.tokenize(probes, "system_info")
    return features.hashed_term_counts(tokens, "tokens").select("probe_id", "buckets", "counts")
