"""Structured Streaming jobs over the raw log feed.

Each job reads Parquet files of raw lines (``line_no, file_name, received_at,
line``) as a stream, keeps its running state in Spark's state store under a
checkpoint folder on shared storage, and publishes what each micro-batch
produced into a folder named by the batch id. Writing a batch's folder with
overwrite makes a replayed batch idempotent, and the checkpoint's offset log
makes a restart resume exactly after the last committed batch, so no line is
lost or counted twice. Readers see a batch only once it is written completely.

Results that merge all batches can be stored as a snapshot (``compact_...``);
later reads then start from the newest snapshot. Old batches are left for the
owner of the folder to delete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlens.functions.funnel import FUNNEL_INPUTS, FUNNEL_METRICS, live_metric_aggregates
from adlens.functions.time import hour_start, utc_wall_clock, wall_clock, wall_clock_instant
from adlens.operators.funnel import funnel_report
from adlens.operators.tags import row_tags
from adlens.sources.app_dictionary import load_catalogue
from adlens.sources.log_lines import ingest_lines, read_log_lines_stream
from adlens.workspace import finished_parts, read_table


# A join keeps four stores in each partition by default, and each of them writes its own files with every batch. In
# RocksDB it keeps one, on the executors' disks and within a fixed share of their memory. Totals are faster in the default
# store. A checkpoint written with other settings keeps its own store and join format.
_ROCKSDB = "spark.sql.streaming.stateStore.rocksdb"
JOIN_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_ROCKSDB}.changelogCheckpointing.enabled": "true",
    f"{_ROCKSDB}.boundedMemoryUsage": "true",
    f"{_ROCKSDB}.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def start_available(query_df: DataFrame, mode: str, sink, checkpoint: str, settings: dict[str, str] | None = None) -> StreamingQuery:
    """Start processing what is available; ``checkpoint`` holds the progress, ``settings`` are for this query alone."""
    conf, settings = query_df.sparkSession.conf, settings or {}
    before = {name: conf.get(name, None) for name in settings}
    try:  # a query keeps the settings that it started with
        for name, value in settings.items():
            conf.set(name, value)
        writer = query_df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
        return writer.trigger(availableNow=True).start()
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)


def finish(*queries: StreamingQuery) -> None:
    """Wait until all ``queries`` have ended. If one fails, the others are stopped."""
    try:
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            q.stop()


def run_available(query_df: DataFrame, mode: str, sink, checkpoint: str) -> None:
    """Process what is available and stop; ``checkpoint`` holds the progress."""
    finish(start_available(query_df, mode, sink, checkpoint))


def batch_writer(path: str):
    """A foreachBatch sink writing each batch to ``<path>/batch_id=<n>`` (overwrite: replay-safe)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_batches(spark: SparkSession, path: str, schema: str, folders: list[str]) -> DataFrame:
    schema += ", batch_id long"
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders)


def _read_updates(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """The newest snapshot and every batch after it."""
    snapshots = finished_parts(spark, f"{out_dir}/snapshots", "batch_id")
    newest = max(snapshots, default=-1)
    later = [f for n, f in finished_parts(spark, f"{out_dir}/updates", "batch_id").items() if n > newest]
    start = read_batches(spark, f"{out_dir}/snapshots", schema, [snapshots[newest]] if snapshots else [])
    return start.unionByName(read_batches(spark, f"{out_dir}/updates", schema, later))


def _store_snapshot(spark: SparkSession, out_dir: str, published) -> None:
    """Store what ``published`` reads now, under the number of the last batch it surely holds."""
    newest = max(finished_parts(spark, f"{out_dir}/updates", "batch_id"), default=-1)
    if newest > max(finished_parts(spark, f"{out_dir}/snapshots", "batch_id"), default=-1):
        published(spark, out_dir).write.mode("overwrite").parquet(f"{out_dir}/snapshots/batch_id={newest}")


# --- running funnel per region -------------------------------------------------

REGION_FUNNEL_SCHEMA = (
    "provincename string, cityname string, raw_requests long, valid_requests long, ad_requests long, "
    "impressions long, clicks long, bids long, wins long, spend double, cost double"
)


def region_funnel_stream(lines: DataFrame) -> DataFrame:
    """Running nine-metric funnel per (province, city) over a stream of raw lines."""
    rows = ingest_lines(lines, names=["provincename", "cityname", *FUNNEL_INPUTS])
    return rows.groupBy("provincename", "cityname").agg(*live_metric_aggregates()).select(
        "provincename", "cityname", *FUNNEL_METRICS
    )


def run_region_funnel(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Process every available line; the complete report is republished after each batch."""
    stream = region_funnel_stream(read_log_lines_stream(spark, source, max_files_per_trigger))
    run_available(stream, "complete", batch_writer(f"{out_dir}/reports"), f"{out_dir}/checkpoint")


def published_region_funnel(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest complete report."""
    reports = finished_parts(spark, f"{out_dir}/reports", "batch_id")
    latest = [reports[max(reports)]] if reports else []
    return read_batches(spark, f"{out_dir}/reports", REGION_FUNNEL_SCHEMA, latest).drop("batch_id")


# --- first arrival of each distinct line ----------------------------------------

FIRST_LINES_SCHEMA = "line string, first_line_no long"


def first_lines_stream(lines: DataFrame) -> DataFrame:
    """Each distinct line text, once, with its smallest line number (the seen texts are the state).

    All rows of a micro-batch have the same current time, also when the batch is replayed. A text
    passes if its smallest line number came with this batch: when it is new, or when a line that
    was sent earlier arrives late and corrects the number.
    """
    first = lines.withColumn("batch_time", F.current_timestamp()).groupBy("line").agg(
        F.min("line_no").alias("first_line_no"), F.min_by("batch_time", "line_no").alias("came")
    )
    return first.where(F.col("came") == F.current_timestamp()).select("line", "first_line_no")


def run_dedup_lines(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Process every available line; each batch publishes the texts it saw first."""
    stream = first_lines_stream(read_log_lines_stream(spark, source, max_files_per_trigger))
    run_available(stream, "update", batch_writer(f"{out_dir}/updates"), f"{out_dir}/checkpoint")


def published_first_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """``first_line_no, line`` per distinct text, merged over all published batches."""
    merged = _read_updates(spark, out_dir, FIRST_LINES_SCHEMA).groupBy("line").agg(F.min("first_line_no").alias("first_line_no"))
    return merged.select("first_line_no", "line")


def compact_first_lines(spark: SparkSession, out_dir: str) -> None:
    """Store the merged lines, so that reading them does not start from the first batch."""
    _store_snapshot(spark, out_dir, published_first_lines)


# --- running user tag profiles ----------------------------------------------------

PROFILE_SCHEMA = "user_key string, tag string, weight long"


def user_profiles_stream(lines: DataFrame, catalogue: DataFrame, cache: DataFrame) -> DataFrame:
    """Running tag weights per (user key, tag); the catalogue and cache are static lookups."""
    return row_tags(ingest_lines(lines), catalogue, cache).groupBy("user_key", "tag").agg(
        F.sum("weight").alias("weight")
    )


def run_user_profiles(spark: SparkSession, source: str, catalogue: DataFrame, cache: DataFrame, out_dir: str,
                      max_files_per_trigger: int | None = None) -> None:
    stream = user_profiles_stream(read_log_lines_stream(spark, source, max_files_per_trigger), catalogue, cache)
    run_available(stream, "update", batch_writer(f"{out_dir}/updates"), f"{out_dir}/checkpoint")


def published_user_profiles(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current weight per (user key, tag): the value of the latest batch that updated it."""
    updates = _read_updates(spark, out_dir, PROFILE_SCHEMA)
    return updates.groupBy("user_key", "tag").agg(F.max_by("weight", "batch_id").alias("weight"))


def compact_user_profiles(spark: SparkSession, out_dir: str) -> None:
    """Store the current weights, so that reading them does not start from the first batch."""
    _store_snapshot(spark, out_dir, published_user_profiles)


def profile_lookups(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The app catalogue and business-area cache the profile stream joins against."""
    return load_catalogue(read_table(spark, base_dir, "app_dictionary")), read_table(spark, base_dir, "geo_cells")


# --- hourly windows by event time with a lateness allowance ------------------------

HOURLY_WINDOW_SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, raw_requests long, valid_requests long, "
    "ad_requests long, impressions long, clicks long, bids long, wins long, spend double, cost double"
)


def hourly_funnel_windows(lines: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Hourly funnel windows by request time, each emitted once the watermark passes its end.

    Lines whose request time cannot be parsed have no event time and are left
    out; lines arriving after their window closed (more than ``lateness``
    behind the latest request time seen) are dropped by the watermark.
    """
    rows = ingest_lines(lines, names=["requestdate", *FUNNEL_INPUTS]).withColumn("event_time", wall_clock_instant("requestdate"))
    rows = rows.where(F.col("event_time").isNotNull()).withWatermark("event_time", lateness)
    agg = rows.groupBy(F.window("event_time", "1 hour")).agg(*live_metric_aggregates())
    return agg.select(
        utc_wall_clock("window.start").alias("window_start"),
        utc_wall_clock("window.end").alias("window_end"),
        *FUNNEL_METRICS,
    )


def run_hourly_windows(spark: SparkSession, source: str, out_dir: str, lateness: str = "2 hours",
                       max_files_per_trigger: int | None = None) -> None:
    stream = hourly_funnel_windows(read_log_lines_stream(spark, source, max_files_per_trigger), lateness)
    run_available(stream, "append", batch_writer(f"{out_dir}/windows"), f"{out_dir}/checkpoint")


def published_hourly_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    windows = finished_parts(spark, f"{out_dir}/windows", "batch_id")
    return read_batches(spark, f"{out_dir}/windows", HOURLY_WINDOW_SCHEMA, list(windows.values())).drop("batch_id")


def hourly_corrections(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Per closed hour, the metrics of lines that came after its window was published.

    The watermark drops such lines from the stream. Added to the published windows,
    these rows give the exact funnel of every hour up to the last published one;
    hours that need no correction are left out.
    """
    windows = published_hourly_windows(spark, out_dir)
    closed = windows.agg(F.max("window_start")).first()[0]
    rows = ingest_lines(spark.read.parquet(source), names=["requestdate", *FUNNEL_INPUTS]).withColumn("hour", hour_start(wall_clock("requestdate")))
    exact = funnel_report(rows.where(F.col("hour") <= F.lit(closed).cast("timestamp_ntz")), ["hour"])
    counted = windows.select(F.col("window_start").alias("hour"), *[(-F.col(m)).alias(m) for m in FUNNEL_METRICS])
    # Money is in thousandths; rounding removes what is left of sums in another order.
    missed = exact.unionByName(counted).groupBy("hour").agg(*[F.round(F.sum(m), 6).alias(m) for m in FUNNEL_METRICS])
    return missed.where(F.greatest(*[F.abs(m) for m in FUNNEL_METRICS]) > 0)
