"""Crediting ad clicks to the impressions before them: an as-of join per person and ad order.

Clicks and impressions are reduced to one row for each person, order and second before
they meet, and a window holds one day of them. So it has at most as many rows as there are
seconds, however often a placeholder id that merges many people occurs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.ids import all_user_ids
from adlens.functions.time import wall_clock
from adlens.workspace import cut_lineage


def credited_clicks(log: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """``sessionid, adorderid, clicked_at, shown_sessionid, shown_at`` for every click row.

    A click is credited to the latest impression of its order that the person saw no later than the click and
    within 24 hours, on any device; in the same second the smallest session id counts. The last two columns are
    null if there is none, and for clicks without an order, device id or readable time.
    """
    rows = log.where((F.col("iseffective") == 1) & F.col("requestmode").isin(2, 3)).select(
        "sessionid", "adorderid", (F.col("requestmode") == 3).alias("is_click"), wall_clock("requestdate").alias("at"),
        F.get(all_user_ids(), 0).alias("id"))
    # Stored, so that the rows of a very frequent id can be split in the joins.
    events = cut_lineage(rows.join(labels.withColumnRenamed("component", "person"), "id", "left").drop("id"), folder)
    usable = events.where("adorderid != 0 AND person IS NOT NULL AND at IS NOT NULL")
    key, day = ["person", "adorderid"], F.datediff("at", F.lit("1970-01-01"))
    shown = usable.where("NOT is_click").groupBy(*key, "at").agg(F.min("sessionid").alias("shown_sessionid"))
    clicks = usable.where("is_click").select(*key, "at").distinct()
    # An impression also counts on the day after; there it may be more than 24 hours old.
    both = shown.select(*key, "at", F.explode(F.array(day, day + 1)).alias("day"), F.struct(F.col("at").alias("shown_at"), "shown_sessionid").alias("seen"))
    both = both.unionByName(clicks.withColumn("day", day), allowMissingColumns=True)
    before = Window.partitionBy(*key, "day").orderBy("at", F.col("seen").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = both.withColumn("last", F.last("seen", ignorenulls=True).over(before)).where("seen IS NULL")
    fits = last.where(F.col("last.shown_at") >= F.col("at") - F.expr("INTERVAL 24 HOURS"))
    found = cut_lineage(fits.select(*key, "at", "last.shown_sessionid", "last.shown_at"), folder)
    return events.where("is_click").join(found, [*key, "at"], "left").select(
        "sessionid", "adorderid", F.col("at").alias("clicked_at"), "shown_sessionid", "shown_at")
