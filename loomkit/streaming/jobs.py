"""Streaming jobs over arriving lines and page elements.

* ``stream_hvac_labels`` / ``stream_connection_labels``: parse arriving lines,
  quarantine malformed ones and keep labelled counts per key.  Each
  micro-batch writes its quarantined lines and its partial counts to its
  own ``batch_id`` folder; the result sums the partials.
* ``stream_load_page_elements``: one row per element however often it is
  delivered (stateful de-duplication without a watermark, so late rows are
  never dropped), with its page's dataset and label.
* ``stream_hourly_element_counts``: de-duplicated elements counted per UTC
  hour of capture, as per-batch partials.
* ``stream_score_elements``: de-duplicated title candidates scored by a
  stored text model.

Only the de-duplication is stateful and runs in the streaming plan.  The page
lookup, labels, scoring and counts run inside ``foreachBatch`` on each
micro-batch as an ordinary batch plan, where adaptive execution picks the
join by measured size and splits a skewed page.  Each micro-batch's output goes to its own ``batch_id`` folder with
overwrite, so a replayed batch replaces itself.  Micro-batches read at most
``max_files`` files (None: all that have arrived); set it by the cluster's size.

Every job takes the checkpoint and output folders as arguments; the
``(spark, tables_dir)`` wrappers put them under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomkit.models.trees import save_model
from loomkit.operators import elements
from loomkit.plans.titles import DOCUMENT_FIELDS, fit_title_text_model, score_candidates
from loomkit.session import new_run_dir
from loomkit.sources import connections as cn
from loomkit.sources import readings as rd
from loomkit.sources.tables import PAGE_ELEMENTS, read_table, read_table_stream
from loomkit.streaming.runner import run_available, write_batch_partition


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Rows of all micro-batches written so far (none before the first batch)."""
    try:
        written = spark.read.parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return written.select(*schema.fieldNames())


# ---------------------------------------------------------------- labelled line counts

_BUILDING_PARTIAL = T.StructType(
    [
        T.StructField("building_id", T.StringType()),
        T.StructField("readings", T.LongType()),
        T.StructField("hot", T.LongType()),
    ]
)


def hvac_label_counts(
    lines_stream: DataFrame, output_dir: str, checkpoint: str
) -> DataFrame:
    """Run the HVAC label stream over what has arrived; returns per-building counts."""
    spark = lines_stream.sparkSession
    parsed = rd.parse_hvac_lines(lines_stream).filter(~F.col("is_header"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch_partition(
                batch.filter(F.col("reason").isNotNull()).select(
                    "file_name", "line_no", "line", "reason"
                ),
                f"{output_dir}/quarantine",
                batch_id,
            )
            ok = batch.filter(F.col("reason").isNull())
            hot = rd.hot_label(F.col("actual_temp"), F.col("target_temp")) == 1.0
            write_batch_partition(
                ok.groupBy("building_id").agg(
                    F.count(F.lit(1)).alias("readings"), F.count_if(hot).alias("hot")
                ),
                f"{output_dir}/partials",
                batch_id,
            )
        finally:
            batch.unpersist()

    run_available(parsed, checkpoint, batch_writer=write_batch)
    partials = read_batches(spark, f"{output_dir}/partials", _BUILDING_PARTIAL)
    totals = partials.groupBy("building_id").agg(
        F.sum("readings").cast("bigint").alias("readings"),
        F.sum("hot").cast("bigint").alias("hot"),
    )
    return totals.withColumn("hot_share", F.col("hot") / F.col("readings"))


def stream_hvac_labels(
    spark: SparkSession, tables_dir: str, max_files: int | None = None
) -> DataFrame:
    run = new_run_dir(spark, "stream_hvac")
    for _ in range(2):  # the second start resumes from the checkpoint and adds nothing
        result = hvac_label_counts(
            read_table_stream(spark, tables_dir, "hvac_lines", max_files),
            f"{run}/out",
            f"{run}/checkpoint",
        )
    return result


_SERVICE_PARTIAL = T.StructType(
    [
        T.StructField("protocol", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("connections", T.LongType()),
        T.StructField("attacks", T.LongType()),
        T.StructField("labelled", T.LongType()),
    ]
)


def connection_label_counts(
    lines_stream: DataFrame, output_dir: str, checkpoint: str
) -> DataFrame:
    """Run the connection label stream; returns counts per (protocol, service)."""
    spark = lines_stream.sparkSession
    parsed = cn.parse_connection_lines(lines_stream)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch_partition(
                batch.filter(F.col("reason").isNotNull()).select(
                    "file_name", "line_no", "line", "reason"
                ),
                f"{output_dir}/quarantine",
                batch_id,
            )
            ok = batch.filter(F.col("reason").isNull())
            write_batch_partition(
                ok.groupBy("protocol", "service").agg(
                    F.count(F.lit(1)).alias("connections"),
                    F.count_if(cn.attack_label(F.col("outcome")) == 1.0).alias("attacks"),
                    F.count_if(F.col("outcome").isNotNull()).alias("labelled"),
                ),
                f"{output_dir}/partials",
                batch_id,
            )
        finally:
            batch.unpersist()

    run_available(parsed, checkpoint, batch_writer=write_batch)
    partials = read_batches(spark, f"{output_dir}/partials", _SERVICE_PARTIAL)
    return partials.groupBy("protocol", "service").agg(
        F.sum("connections").cast("bigint").alias("connections"),
        F.sum("attacks").cast("bigint").alias("attacks"),
        F.sum("labelled").cast("bigint").alias("labelled"),
    )


def stream_connection_labels(
    spark: SparkSession, tables_dir: str, max_files: int | None = None
) -> DataFrame:
    run = new_run_dir(spark, "stream_connections")
    for _ in range(2):  # the second start resumes from the checkpoint and adds nothing
        result = connection_label_counts(
            read_table_stream(spark, tables_dir, "connection_lines", max_files),
            f"{run}/out",
            f"{run}/checkpoint",
        )
    return result


# ---------------------------------------------------------------- page elements

ELEMENT_TABLE_COLUMNS = [*elements.ELEMENT_COLUMNS, "dataset", "label"]
_ELEMENT_TABLE = T.StructType(
    [PAGE_ELEMENTS[c] for c in elements.ELEMENT_COLUMNS]
    + [T.StructField("dataset", T.StringType()), T.StructField("label", T.DoubleType())]
)


def unique_elements(element_stream: DataFrame) -> DataFrame:
    """Each element once however often delivered.  Repeated deliveries are equal,
    so callers first drop the rows and columns that they do not need.

    No watermark: late rows are kept, and the de-duplication state holds one
    key per element (spread over the state store's partitions by key hash).
    """
    return element_stream.dropDuplicates(["page_id", "position"])


def enrich(batch: DataFrame, pages: DataFrame) -> DataFrame:
    """A micro-batch of elements with its pages' dataset and the title label."""
    return elements.with_dataset(batch, pages).withColumn(
        "label", elements.title_label(F.col("kind"))
    )


def load_elements_stream(
    element_stream: DataFrame, pages: DataFrame, table_path: str, checkpoint: str
) -> DataFrame:
    """Append unique elements to the element table; returns the table."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(
            enrich(batch, pages).select(*ELEMENT_TABLE_COLUMNS), table_path, batch_id
        )

    run_available(unique_elements(element_stream), checkpoint, batch_writer=write_batch)
    return read_batches(element_stream.sparkSession, table_path, _ELEMENT_TABLE)


def stream_load_page_elements(
    spark: SparkSession, tables_dir: str, max_files: int | None = None
) -> DataFrame:
    run = new_run_dir(spark, "stream_elements")
    pages = read_table(spark, tables_dir, "crawled_pages")
    for _ in range(2):  # the second start resumes from the checkpoint and adds nothing
        table = load_elements_stream(
            read_table_stream(spark, tables_dir, "page_elements", max_files),
            pages,
            f"{run}/elements",
            f"{run}/checkpoint",
        )
    return table


def utc_hour(ts) -> F.Column:
    """Start of the UTC hour holding ``ts``, whatever the session time zone."""
    seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


_HOUR_PARTIAL = T.StructType(
    [
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("elements", T.LongType()),
        T.StructField("candidates", T.LongType()),
    ]
)


def hourly_element_counts(
    element_stream: DataFrame, pages: DataFrame, output_dir: str, checkpoint: str
) -> DataFrame:
    """Run the hourly count stream; returns elements and candidates per hour."""
    spark = element_stream.sparkSession
    unique = unique_elements(
        element_stream.select("page_id", "position", "captured_at", elements.is_candidate().alias("is_candidate"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = elements.with_dataset(batch, pages).withColumn("hour_start", utc_hour(F.col("captured_at")))
        partial = rows.groupBy("hour_start").agg(
            F.count(F.lit(1)).alias("elements"),
            F.count_if(
                F.col("is_candidate") & (F.col("dataset") == elements.TESTING)
            ).alias("candidates"),
        )
        write_batch_partition(partial, f"{output_dir}/partials", batch_id)

    run_available(unique, checkpoint, batch_writer=write_batch)
    partials = read_batches(spark, f"{output_dir}/partials", _HOUR_PARTIAL)
    return partials.groupBy("hour_start").agg(
        F.sum("elements").cast("bigint").alias("elements"),
        F.sum("candidates").cast("bigint").alias("candidates"),
    )


def stream_hourly_element_counts(
    spark: SparkSession, tables_dir: str, max_files: int | None = None
) -> DataFrame:
    run = new_run_dir(spark, "stream_hours")
    pages = read_table(spark, tables_dir, "crawled_pages")
    for _ in range(2):  # the second start resumes from the checkpoint and adds nothing
        result = hourly_element_counts(
            read_table_stream(spark, tables_dir, "page_elements", max_files),
            pages,
            f"{run}/out",
            f"{run}/checkpoint",
        )
    return result


SCORED_COLUMNS = ["page_id", "position", "prediction", "probability"]
_SCORED = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("probability", T.DoubleType()),
    ]
)


def score_elements_stream(
    element_stream: DataFrame, pages: DataFrame, model_path: str, table_path: str,
    checkpoint: str,
) -> DataFrame:
    """Score arriving title candidates with the stored model at ``model_path``
    and append them to ``table_path``; returns the scored table."""
    model = PipelineModel.load(model_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        scored = score_candidates(model, elements.with_dataset(batch, pages)).select(*SCORED_COLUMNS)
        write_batch_partition(scored, table_path, batch_id)

    candidates = element_stream.filter(elements.is_candidate()).select(
        "page_id", "position", "tag", "tag_code", "offset_x", "offset_y", "text_length"
    )
    run_available(unique_elements(candidates), checkpoint, batch_writer=write_batch)
    return read_batches(element_stream.sparkSession, table_path, _SCORED)


def stream_score_elements(
    spark: SparkSession, tables_dir: str, max_files: int | None = None
) -> DataFrame:
    run = new_run_dir(spark, "stream_scores")
    pages = read_table(spark, tables_dir, "crawled_pages")
    training = elements.elements_in(
        read_table(spark, tables_dir, "page_elements"), pages, elements.TRAINING,
        columns=(*DOCUMENT_FIELDS, "kind"),
    )
    model_path = save_model(fit_title_text_model(training), f"{run}/model")
    for _ in range(2):  # the second start resumes from the checkpoint and adds nothing
        table = score_elements_stream(
            read_table_stream(spark, tables_dir, "page_elements", max_files),
            pages,
            model_path,
            f"{run}/scored",
            f"{run}/checkpoint",
        )
    return table
