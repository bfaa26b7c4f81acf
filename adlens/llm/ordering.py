"""A gapless global order over all rows, without bringing them to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.workspace import cut_lineage

_ROW_BITS = 33  # monotonically_increasing_id() keeps the partition above these bits


def with_position(rows: DataFrame, order: list[Column], folder: str, name: str = "position") -> DataFrame:
    """Adds ``name``: each row's place from 0 in the given order.

    Rows are sorted in range partitions and stored under ``folder``; only the row
    counts of the partitions are summed up and joined back. Order by enough columns
    to tell rows apart, so that no partition gets a large group of ties.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = cut_lineage(ranged.withColumn("_row", F.monotonically_increasing_id()), folder)
    part = F.shiftright("_row", _ROW_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition.
    starts = stored.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    placed = stored.withColumn("_part", part).join(F.broadcast(starts), "_part")
    within = F.col("_row").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return placed.withColumn(name, F.col("_start") + within).drop("_part", "_row", "_start")


def with_total_before(rows: DataFrame, order: list[Column], weight: str, folder: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``weight`` over the rows before this one in the given order, from 0.

    As in ``with_position``, no task sees more than one range of the rows.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = cut_lineage(ranged.withColumn("_row", F.monotonically_increasing_id()), folder)
    parted = stored.withColumn("_part", F.shiftright("_row", _ROW_BITS))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parted.groupBy("_part").agg(F.sum(weight).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    inside = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_start") + F.coalesce(F.sum(weight).over(inside), F.lit(0))
    return parted.join(F.broadcast(starts), "_part").withColumn(name, total).drop("_part", "_row", "_start")
