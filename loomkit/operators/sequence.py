"""Gapless numbering and running totals within groups that stay balanced under skew.

A window over ``Window.partitionBy(group)`` sends every row of a group to one
task; a single hot group (one endless page, one huge file) then sorts on one
core.  These operators instead:

1. range-partition the rows on ``(group, order)``, so a hot group is cut into
   several balanced partitions, and checkpoint them with their partition
   number to the shared checkpoint folder;
2. number or sum rows within each ``(group, partition)`` piece;
3. add the sizes or sums of the same group's earlier pieces, a window over a
   table with one row per piece.

The range bounds come from a sample, so two evaluations of the partitioned
rows could cut them differently; the checkpoint fixes one cut for both the
rows and the pieces, also when executors are lost and stages rerun.
The input is persisted while the sample and the checkpoint are taken, so it
is computed once.
Rows must be unique on ``(group, order)`` for the results to be stable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomkit.session import shared_dir


def _in_pieces(df: DataFrame, order: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """``df`` cut into ranges of ``order`` and checkpointed, with its range as ``_piece``."""
    shared_dir(df.sparkSession)
    staged = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if num_partitions:
            ranged = staged.repartitionByRange(num_partitions, *order)
        else:
            ranged = staged.repartitionByRange(*order)
        return ranged.withColumn("_piece", F.spark_partition_id()).checkpoint(eager=True)
    finally:
        staged.unpersist()


def number_within_groups(
    df: DataFrame,
    group_col: str,
    order_col: str,
    out_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """``df`` plus ``out_col``: 0, 1, 2, ... within each group in ``order_col`` order.

    Without ``num_partitions`` the range cut uses the session's shuffle
    partition count, and adaptive execution may merge adjacent small ranges
    (merged ranges stay contiguous, so the numbering is unchanged).
    """
    ranged = _in_pieces(df, [group_col, order_col], num_partitions)
    local = ranged.withColumn(
        "_local",
        F.row_number().over(Window.partitionBy(group_col, "_piece").orderBy(order_col)) - 1,
    )
    sizes = ranged.groupBy(group_col, "_piece").agg(F.count(F.lit(1)).alias("_size"))
    earlier = (
        Window.partitionBy(group_col)
        .orderBy("_piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sizes.select(
        group_col, "_piece", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset")
    )
    return (
        local.join(offsets, [group_col, "_piece"])
        .withColumn(out_col, (F.col("_local") + F.col("_offset")).cast("int"))
        .drop("_piece", "_local", "_offset")
    )


def total_before(
    df: DataFrame,
    groups: Sequence[str],
    order_col: str,
    value: Column,
    out_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """``df`` plus ``out_col``: the sum of ``value`` over the earlier rows of the same
    group, 0 for the first.

    ``value`` must not be NULL, and neither may the columns in ``groups``.
    """
    ranged = _in_pieces(df.withColumn("_value", value), [*groups, order_col], num_partitions)
    piece = [*groups, "_piece"]
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy(*piece).agg(F.sum("_value").alias("_sum"))
    earlier = sums.select(
        *piece,
        F.coalesce(
            F.sum("_sum").over(before.partitionBy(*groups).orderBy("_piece")), F.lit(0)
        ).alias("_earlier"),
    )
    inside = F.coalesce(F.sum("_value").over(before.partitionBy(*piece).orderBy(order_col)), F.lit(0))
    return (
        ranged.withColumn("_inside", inside)
        .join(earlier, piece)
        .withColumn(out_col, F.col("_inside") + F.col("_earlier"))
        .drop("_piece", "_value", "_inside", "_earlier")
    )
