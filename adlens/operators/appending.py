"""Adding rows to a stored table without adding any of them twice.

The table is a Parquet folder partitioned by day. Only days that the new rows fall on are
compared, by hashes of whole rows, and only new files are written. A run that broke off
has added some of its rows; running it again adds the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adlens.functions.hashes import row_hashes
from adlens.operators.erasure import on_days, read_store, rows_per_day
from adlens.workspace import cut_lineage, write_by_day


def append_new(spark: SparkSession, store: str, schema: StructType, rows: DataFrame, folder: str) -> DataFrame:
    """Add each different row of ``rows`` that ``store`` lacks, once; both have the columns of ``schema``.

    Stored rows stay, repeats included. Intermediate tables go to ``folder``. Returns
    ``day, stored, added, skipped``: the rows stored before, those added, and those of
    ``rows`` that were not.
    """
    names = schema.fieldNames()
    first, second = row_hashes([c for c in names if c != "day"])
    before = cut_lineage(rows_per_day(read_store(spark, store, schema)), folder)
    # Counting copies here combines a row that fills much of the feed before anything is shuffled.
    feed = cut_lineage(rows.groupBy(*names).agg(F.count(F.lit(1)).alias("_copies")), folder)
    days = [r["day"] for r in feed.select("day").distinct().collect()]
    held = read_store(spark, store, schema).where(on_days(days)).select(first.alias("_first"), second.alias("_second")).distinct()
    hashed = feed.select("*", first.alias("_first"), second.alias("_second"))
    judged = cut_lineage(hashed.join(held.withColumn("_held", F.lit(True)), ["_first", "_second"], "left"), folder)
    # Ranges of days keep the number of new files near the number of days, and still split a large day.
    new = judged.where("_held IS NULL").repartitionByRange("day", "_first")
    write_by_day(new.select(*names), store, "append")
    added = F.when(F.col("_held").isNull(), 1).otherwise(0).cast("long")
    none = F.lit(0).cast("long")
    counts = before.select("day", F.col("rows").alias("stored"), none.alias("added"), none.alias("skipped")).unionByName(
        judged.select("day", none.alias("stored"), added.alias("added"), (F.col("_copies") - added).alias("skipped")))
    return counts.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("stored", "added", "skipped")])
