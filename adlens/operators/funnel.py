"""Funnel reports: the nine live metrics per any grouping, rollups and cubes.

All of them are one hash aggregation: partial sums are combined on the map side,
so the only shuffle carries one row per group per input partition, whatever the
skew of the grouping keys. Metric conditions never become filters, so groups
whose metrics are all zero are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.funnel import (
    FUNNEL_METRICS,
    SQL_FUNNEL_COUNTS,
    live_flag_columns,
    live_metric_aggregates,
    sql_flag_columns,
    sql_metric_aggregates,
)
from adlens.functions.time import wall_clock


def funnel_report(log: DataFrame, keys: list[str]) -> DataFrame:
    """The nine live metrics per distinct value of ``keys`` (NULL is a group of its own)."""
    return log.groupBy(*keys).agg(*live_metric_aggregates()).select(*keys, *FUNNEL_METRICS)


def funnel_totals(log: DataFrame) -> DataFrame:
    """The nine live metrics over the whole log, as exactly one row."""
    return log.agg(*live_metric_aggregates()).select(*FUNNEL_METRICS)


def event_flags(log: DataFrame, keep: list[str]) -> DataFrame:
    """Each row with its live 0/1 indicators, spend and cost."""
    return log.select(*keep, *live_flag_columns())


def sql_event_flags(log: DataFrame, keep: list[str]) -> DataFrame:
    """Each row with the alternative 0/1 indicators."""
    return log.select(*keep, *sql_flag_columns())


def funnel_rollup(log: DataFrame) -> DataFrame:
    """Alternative counts by (province, city), by province and overall, with two ratios.

    ``level`` is the grouping id: 0 city rows, 1 province subtotals, 3 the total.
    Ratios are NULL when their divisor is 0. Ordered by province then city, NULLs first.
    """
    keys = ["provincename", "cityname"]
    agg = log.rollup(*keys).agg(F.grouping_id().cast("int").alias("level"), *sql_metric_aggregates())
    return agg.select(
        *keys,
        "level",
        *SQL_FUNNEL_COUNTS,
        F.try_divide(F.col("bids").cast("double"), F.col("wins")).alias("bids_per_win"),
        F.try_divide(F.col("clicks").cast("double"), F.col("impressions")).alias("ctr"),
    ).orderBy(F.col("provincename").asc_nulls_first(), F.col("cityname").asc_nulls_first(), "level")


def funnel_cube(log: DataFrame, dims: list[str]) -> DataFrame:
    """The nine live metrics for every subset of ``dims``.

    ``level`` is a bitmask of the rolled-up dimensions, the first dimension
    being the highest bit, so data NULLs and subtotal NULLs stay apart.
    """
    agg = log.cube(*dims).agg(F.grouping_id().cast("int").alias("level"), *live_metric_aggregates())
    return agg.select(*dims, "level", *FUNNEL_METRICS)


def with_event_time(log: DataFrame, name: str = "event_time") -> DataFrame:
    """Adds the parsed ``requestdate`` (exact wall-clock text, else NULL)."""
    return log.withColumn(name, wall_clock("requestdate"))
