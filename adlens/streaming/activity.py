"""User activity over the streaming feed: clicks on the ads that were shown, and visits.

A line is on time if it arrives within an allowance after its request time. Lines that are
not go to a table of their own. As lines come in the order of their arrival, the watermark
lags behind the newest request time by little more than the allowance and never drops a
line that is on time; state older than that is forgotten.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlens.functions.ids import ID_COLUMNS, NO_ID_KEY, primary_user_key
from adlens.functions.schema import AD_LOG_COLUMNS, LOG_LINE_SCHEMA
from adlens.functions.time import hour_start, utc_wall_clock, wall_clock, wall_clock_instant
from adlens.sources.log_lines import ingest_lines, read_log_lines_stream
from adlens.streaming.jobs import JOIN_STATE, batch_writer, finish, read_batches, start_available
from adlens.workspace import finished_parts

ALLOWANCE_HOURS = 48


def _typed(lines: DataFrame, names: list[str]) -> DataFrame:
    """The typed columns ``requestdate`` and ``names`` with ``line_no``, ``received_at``, a ``digest`` of the line's text, and
    ``time``, the request time read as UTC."""
    marked = lines.select("line_no", "received_at", "line", F.unhex(F.sha2("line", 256)).alias("digest"))
    rows = ingest_lines(marked, keep=["line_no", "received_at", "digest"], names=["requestdate", *names])
    return rows.withColumn("time", wall_clock_instant("requestdate"))


def _is_on_time(hours: int) -> Column:
    sent = wall_clock("requestdate")
    return F.coalesce(F.col("received_at").between(sent, sent + F.make_dt_interval(hours=F.lit(hours))), F.lit(False))


def _watermark(hours: int) -> str:
    return f"{hours + 1} hours"


def _published(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return read_batches(spark, path, schema, list(finished_parts(spark, path, "batch_id").values())).drop("batch_id")


def start_late_lines(spark: SparkSession, source: str, out_dir: str, hours: int = ALLOWANCE_HOURS,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start publishing ``line_no, received_at, requestdate`` of new lines that are not on time, or have no readable time."""
    late = _typed(read_log_lines_stream(spark, source, max_files_per_trigger), []).where(~_is_on_time(hours))
    late = late.select("line_no", "received_at", "requestdate")
    return start_available(late, "append", batch_writer(f"{out_dir}/late"), f"{out_dir}/late_checkpoint")


def published_late_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return _published(spark, f"{out_dir}/late", "line_no long, received_at timestamp_ntz, requestdate string")


# --- clicks on the ads that were shown ---------------------------------------------

_SHOWN_SCHEMA = "digest binary, hour timestamp_ntz, adorderid int, clicked boolean"


def run_click_through(spark: SparkSession, source: str, out_dir: str, hours: int = ALLOWANCE_HOURS,
                      max_files_per_trigger: int | None = None) -> None:
    """Match new impressions with clicks of their session and order at most an hour before or after.

    An impression is published when it arrives, and again when its first click is known.
    """

    def events(mode: int) -> DataFrame:
        names = ["requestmode", "iseffective", "adorderid", "sessionid"]
        rows = _typed(read_log_lines_stream(spark, source, max_files_per_trigger), names).where(_is_on_time(hours))
        return rows.where((F.col("requestmode") == mode) & (F.col("iseffective") == 1))

    def impressions() -> DataFrame:
        return events(2).select("digest", hour_start(wall_clock("requestdate")).alias("hour"), "adorderid", "sessionid", "time")

    clicks = events(3).select(F.col("sessionid").alias("_session"), F.col("adorderid").alias("_order"), F.col("time").alias("_time"))
    hour = F.expr("INTERVAL 1 HOUR")
    near = (F.col("sessionid") == F.col("_session")) & (F.col("adorderid") == F.col("_order")) & F.col("_time").between(
        F.col("time") - hour, F.col("time") + hour)
    clicked = impressions().withWatermark("time", _watermark(hours)).join(clicks.withWatermark("_time", _watermark(hours)), near, "left_semi")
    columns = ["digest", "hour", "adorderid"]
    out = impressions().select(*columns, F.lit(False).alias("clicked")).unionByName(clicked.select(*columns, F.lit(True).alias("clicked")))
    late = start_late_lines(spark, source, out_dir, hours, max_files_per_trigger)
    finish(start_available(out, "append", batch_writer(f"{out_dir}/shown"), f"{out_dir}/checkpoint", JOIN_STATE), late)


def published_click_through(spark: SparkSession, out_dir: str) -> DataFrame:
    """``hour, adorderid, shown, clicked, ctr``; lines with the same text count once."""
    each = _published(spark, f"{out_dir}/shown", _SHOWN_SCHEMA).groupBy("digest", "hour", "adorderid").agg(F.max("clicked").alias("clicked"))
    counts = each.groupBy("hour", "adorderid").agg(F.count(F.lit(1)).alias("shown"), F.count_if("clicked").alias("clicked"))
    return counts.withColumn("ctr", F.col("clicked") / F.col("shown"))


# --- visits ---------------------------------------------------------------------------

_VISIT_SCHEMA = "user_key string, started_at timestamp_ntz, ended_at timestamp_ntz, rows long, clicks long"


def run_user_visits(spark: SparkSession, source: str, out_dir: str, hours: int = ALLOWANCE_HOURS, pause_minutes: int = 30,
                    max_files_per_trigger: int | None = None) -> None:
    """Publish each visit once no line on time can change it any more. A pause of ``pause_minutes`` starts a new visit."""
    names = ["requestmode", "iseffective", *[c for c, _ in ID_COLUMNS]]
    rows = _typed(read_log_lines_stream(spark, source, max_files_per_trigger), names).where(_is_on_time(hours)).select(
        "digest", "time", primary_user_key().alias("user_key"), ((F.col("requestmode") == 3) & (F.col("iseffective") == 1)).alias("is_click"))
    once = rows.withWatermark("time", _watermark(hours)).dropDuplicates(["digest", "time"])
    # Naming the time keeps this filter behind the watermark, which rows without a user move on too.
    users = once.where((F.col("user_key") != NO_ID_KEY) | F.col("time").isNull())
    # Times are whole seconds, so half a second less than the pause separates rows at exactly the pause.
    gap = f"{pause_minutes * 60_000 - 500} milliseconds"
    visits = users.groupBy("user_key", F.session_window("time", gap)).agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.count(F.lit(1)).alias("rows"), F.count_if("is_click").alias("clicks"))
    out = visits.select("user_key", utc_wall_clock("first").alias("started_at"), utc_wall_clock("last").alias("ended_at"), "rows", "clicks")
    late = start_late_lines(spark, source, out_dir, hours, max_files_per_trigger)
    finish(start_available(out, "append", batch_writer(f"{out_dir}/visits"), f"{out_dir}/checkpoint"), late)


def published_user_visits(spark: SparkSession, out_dir: str) -> DataFrame:
    """``user_key, started_at, ended_at, rows, clicks`` of every closed visit."""
    return _published(spark, f"{out_dir}/visits", _VISIT_SCHEMA)


def write_heartbeat(spark: SparkSession, source: str, at: datetime) -> None:
    """Add a line to the feed that carries only a time, so that visits end when no more lines come.

    It belongs to no user and shows no ad. Lines that arrive later must not be older than ``at`` less the allowance.
    """
    fields = {"requestdate": at.strftime("%Y-%m-%d %H:%M:%S"), AD_LOG_COLUMNS[-1]: "0"}
    row = (-1, "heartbeat", at, ",".join(fields.get(c, "") for c in AD_LOG_COLUMNS))
    spark.createDataFrame([row], LOG_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
