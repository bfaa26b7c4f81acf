"""Lookup tables for joins with the log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adlens.workspace import cut_lineage, run_dir


def stored_lookup(table: DataFrame) -> DataFrame:
    """``table`` written to the shared folder and read back.

    Spark then knows its size in bytes and broadcasts it only when it is small. If it
    is not, no aggregation stands between the join and its shuffles, so adaptive
    execution can split the rows of a hot key.
    """
    return cut_lineage(table, run_dir(table.sparkSession, "lookup"))
