"""Top-k selections without a global sort of the whole input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a gapless 1-based ``rank``.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a merge
    of at most ``k`` rows per partition; the rank is numbered over those ``k``.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], k: int, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """Per group, the first ``k`` rows by ``order`` with a gapless 1-based ``rank``.

    The ``rank <= k`` filter over ``row_number`` lets the optimizer insert a
    partial per-group limit before the shuffle, so a group with millions of rows
    ships at most ``k`` rows per input partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= k)
