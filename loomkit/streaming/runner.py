"""Running streaming queries that survive stops and restarts.

``foreachBatch`` writes each micro-batch's output to its own ``batch_id=N``
folder with overwrite.  A batch replayed after a failure has the same id and the
same input, so it replaces its earlier attempt and no row counts twice.

State is kept in RocksDB, on the executors' disks: it may outgrow their memory.

Every run uses ``trigger(availableNow=True)``: it processes what has arrived,
in as many micro-batches as ``maxFilesPerTrigger`` allows, and stops.  Starting
again with the same checkpoint resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

BATCH_COLUMN = "batch_id"
#: Off in the session of a stream with state, as its own plan cannot adapt.
#: What a batch writer plans can, and needs it to split the join of a hot page.
ADAPTIVE = "spark.sql.adaptive.enabled"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_available(
    stream: DataFrame, checkpoint: str, batch_writer: Callable[[DataFrame, int], None]
) -> None:
    """Hand everything available now to ``batch_writer``, then stop."""

    def write(batch: DataFrame, batch_id: int) -> None:
        with setting(batch.sparkSession, ADAPTIVE, "true"):
            batch_writer(batch, batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    with setting(stream.sparkSession, STATE_STORE, ROCKSDB):
        query = writer.foreachBatch(write).start()
    query.awaitTermination()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """A session setting for the length of a block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def write_batch_partition(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``folder/batch_id=N``, replacing an
    earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(f"{folder}/{BATCH_COLUMN}={batch_id}")
