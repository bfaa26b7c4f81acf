"""Feed job: add raw lines of a second feed to the stored ad log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.schema import AD_LOG_COLUMNS
from adlens.operators.appending import append_new
from adlens.operators.erasure import log_day
from adlens.plans.audits import INGEST_LOG_LINES_SQL
from adlens.plans.erasure import LOG_SCHEMA
from adlens.plans.sql import wall_clock_sql
from adlens.sources.log_lines import ingest_lines
from adlens.workspace import read_table, run_dir, write_by_day


def append_feed_to_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add the typed rows of ``log_lines`` that the ad log lacks to a copy of it that is partitioned by day.

    Returns ``day, stored, added, skipped`` for each day of the log or the feed.
    """
    folder = run_dir(spark, "append_feed_to_log")
    log = read_table(spark, base_dir, "ad_events").select(*AD_LOG_COLUMNS).withColumn("day", log_day())
    write_by_day(log, f"{folder}/ad_log")
    feed = ingest_lines(read_table(spark, base_dir, "log_lines")).withColumn("day", log_day())
    counts = append_new(spark, f"{folder}/ad_log", LOG_SCHEMA, feed, f"{folder}/steps")
    return counts.withColumn("day", F.col("day").cast("date"))


_COLUMNS = ", ".join(f'"{c}"' for c in AD_LOG_COLUMNS)
APPEND_FEED_SQL = f"""
WITH feed AS MATERIALIZED (SELECT {_COLUMNS} FROM ({INGEST_LOG_LINES_SQL})),
     new AS (SELECT * FROM feed EXCEPT SELECT {_COLUMNS} FROM ad_events),
     parts AS (SELECT requestdate, 1 AS s, 0 AS f, 0 AS a FROM ad_events
               UNION ALL SELECT requestdate, 0, 1, 0 FROM feed UNION ALL SELECT requestdate, 0, 0, 1 FROM new)
SELECT CAST({wall_clock_sql('requestdate')} AS DATE) AS day, CAST(sum(s) AS BIGINT) AS stored, CAST(sum(a) AS BIGINT) AS added,
       CAST(sum(f) - sum(a) AS BIGINT) AS skipped
FROM parts GROUP BY ALL
"""
