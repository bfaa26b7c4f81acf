"""Hashes that stand for whole rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hashes(columns: list[str]) -> tuple[Column, Column]:
    """Two 64-bit hashes that together tell rows apart by ``columns``.

    A NULL leaves a hash as it is; which columns are NULL is therefore hashed too.
    NaN equals NaN, and -0.0 equals 0.0.
    """
    nulls = [F.col(c).isNull() for c in columns]
    return F.xxhash64(*columns, *nulls), F.xxhash64(F.lit(1), *nulls, *columns)
