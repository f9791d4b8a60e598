"""How well the age and kind of HVAC systems explain hot readings: which buildings run
hotter than that, and whether past weeks would have told the next one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.models.text import fit_text_model, score_text
from loomkit.operators import features
from loomkit.session import new_run_dir, run_concurrently
from loomkit.sources.readings import labelled_readings, reading_time
from loomkit.sources.sinks import write_table
from loomkit.sources.tables import read_lines


def hotter_than_expected(readings: DataFrame) -> DataFrame:
    """``building_id, readings, hot, expected_hot, z_score`` of labelled readings.

    A reading's chance of being hot is the hot share of all readings with its system and
    age.  ``z_score`` tells by how many standard deviations a building is above the sum of
    its chances; it is NULL where every chance is 0 or 1.
    """
    systems = ["system", "system_age"]
    counts = readings.groupBy("building_id", *systems).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1.0).alias("n_hot")
    )
    chances = counts.groupBy(*systems).agg((F.sum("n_hot") / F.sum("n")).alias("chance"))
    spread = F.sum(F.col("n") * F.col("chance") * (1 - F.col("chance")))
    return (
        counts.join(chances, systems)
        .groupBy("building_id")
        .agg(
            F.sum("n").alias("readings"),
            F.sum("n_hot").alias("hot"),
            F.sum(F.col("n") * F.col("chance")).alias("expected_hot"),
            F.sqrt(spread).alias("_deviation"),
        )
        .withColumn("z_score", F.round(F.try_divide(F.col("hot") - F.col("expected_hot"), "_deviation"), 4))
        .drop("_deviation")
    )


def weekly_systems(readings: DataFrame) -> DataFrame:
    """``week_start, document, label, rows``: labelled readings with a real time, counted by
    week (from Monday, UTC) and system."""
    seconds = F.unix_timestamp(reading_time(F.col("reading_date"), F.col("reading_time")))
    day = F.date_add(F.lit(dt.date(1970, 1, 1)), F.floor(seconds / 86400).cast("int"))
    return (
        readings.select(
            F.trunc(day, "week").alias("week_start"),
            features.system_document(F.col("system"), F.col("system_age")).alias("document"), "label",
        )
        .filter(F.col("week_start").isNotNull())
        .groupBy("week_start", "document", "label")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def backtest(weekly: DataFrame, output_dir: str) -> DataFrame:
    """Error of the hot-system model on each week, fitted on the weeks before.

    One row per week but the first, also as a table under ``output_dir``, with the mean
    squared error of the model and that of the past weeks' hot share.  If all past readings
    have one label, there is nothing to fit, and both are equal.
    """
    spark = weekly.sparkSession
    write_table(weekly, f"{output_dir}/weekly")
    weekly = spark.read.parquet(f"{output_dir}/weekly")
    is_hot = F.when(F.col("label") == 1.0, F.col("rows")).otherwise(0)
    weeks = weekly.groupBy("week_start").agg(F.sum("rows"), F.sum(is_hot)).orderBy("week_start").collect()
    rows = []

    def score_week(week: dt.date, past: int, past_hot: int, n: int, hot: int) -> None:
        share = past_hot / past
        baseline = (hot * (1 - share) ** 2 + (n - hot) * share**2) / n
        error = baseline
        if 0 < past_hot < past:
            model = fit_text_model(weekly.filter(F.col("week_start") < week), "document", rows_col="rows")
            scored = score_text(model, weekly.filter(F.col("week_start") == week))
            error = scored.agg(F.sum(F.col("rows") * F.pow(F.col("probability") - F.col("label"), 2)) / n).first()[0]
        rows.append((week, past, n, hot, error, baseline))

    jobs, past, past_hot = [], 0, 0
    for week, n, hot in weeks:
        if past:
            jobs.append(lambda args=(week, past, past_hot, n, hot): score_week(*args))
        past, past_hot = past + n, past_hot + hot
    run_concurrently(*jobs)
    schema = (
        "week_start date, past_readings bigint, readings bigint, hot bigint, model_mse double, baseline_mse double"
    )
    write_table(spark.createDataFrame(sorted(rows), schema), f"{output_dir}/errors")
    return spark.read.parquet(f"{output_dir}/errors")


def buildings_hotter_than_expected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buildings with their hot readings, and how many their systems explain."""
    return hotter_than_expected(labelled_readings(read_lines(spark, tables_dir, "hvac_lines")))


def hot_model_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week by week, the error of the hot-system model fitted on the past."""
    readings = labelled_readings(read_lines(spark, tables_dir, "hvac_lines"))
    return backtest(weekly_systems(readings), new_run_dir(spark, "hot_backtest"))
