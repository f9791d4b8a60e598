"""Episodes: runs of readings that share a state, with no other reading between."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.operators.sequence import total_before
from loomkit.sources.readings import reading_time


def hot_episodes(readings: DataFrame) -> DataFrame:
    """Longest runs of hot moments of each building's systems.

    All readings of one building and system in the same second are one moment,
    which is hot if any of them is.  An episode is a run of hot moments with no
    other moment between; its hot moments all have the same number of cold ones
    before them, so that number names it.  The count is carried over ranges of
    time, so one building with most readings is spread over many tasks.
    Readings without a real time are left out; repeated readings change nothing.
    """
    excess = F.col("actual_temp").cast("bigint") - F.col("target_temp")
    moments = (
        readings.select(
            "building_id", "system",
            reading_time(F.col("reading_date"), F.col("reading_time")).alias("moment"),
            excess.alias("excess"),
        )
        .filter(F.col("moment").isNotNull())
        .groupBy("building_id", "system", "moment")
        .agg(F.max("excess").alias("excess"))
    )
    cold = F.when(F.col("excess") > 0, 0).otherwise(1)
    counted = total_before(moments, ["building_id", "system"], "moment", cold, "colds_before")
    return (
        counted.filter(F.col("excess") > 0)
        .groupBy("building_id", "system", "colds_before")
        .agg(
            F.min("moment").alias("started_at"),
            F.max("moment").alias("last_hot_at"),
            F.count(F.lit(1)).alias("moments"),
            F.max("excess").alias("max_excess"),
        )
        .drop("colds_before")
    )
