"""Sizing the partitions of inputs that iterative model fits read many times.

A fit reads its training rows once per optimiser pass, and each task builds
per-partition state (a dense gradient of 2^18 entries for the text model, a
bin histogram for a tree).  When a small input, such as rows grouped into
distinct documents, keeps the partition count of the shuffle that made it,
that per-partition state dominates.  Adaptive execution does not coalesce the
partitions of a cached plan, so the fit input is persisted, counted, and read
through a coalesced view sized to its row count; large inputs keep their
parallelism.
"""

from __future__ import annotations

import math
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

ROWS_PER_PARTITION = 250_000


@contextmanager
def persisted_for_fit(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION):
    """Yield ``df`` persisted and coalesced to about ``rows_per_partition`` rows
    per partition; release the cache on exit."""
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = cached.count()
        wanted = max(1, math.ceil(rows / rows_per_partition))
        if cached.rdd.getNumPartitions() > wanted:
            yield cached.coalesce(wanted)
        else:
            yield cached
    finally:
        cached.unpersist()
