"""Raw exchange-log text: splitting, typing, rejects and duplicate deliveries.

A raw line is 85 comma-separated fields with no header, quoting or escaping.
Splitting follows Java's ``String.split``: trailing empty fields are dropped, so
a line whose last field is empty has 84 fields and is rejected. Numbers follow
Java's parsers, and a field that is not a number becomes 0; text fields are kept
verbatim (an empty field stays ``""``, never NULL).
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.schema import AD_LOG_FIELDS, LOG_LINE_SCHEMA
from adlens.functions.text import java_double, java_int, split_dropping_trailing

MIN_FIELDS = len(AD_LOG_FIELDS)


def split_fields(line: Column | str) -> Column:
    """The line's fields, trailing empty ones removed (an empty line has none)."""
    return split_dropping_trailing(line, ",", ",")


def typed_columns(fields: Column, names: Collection[str] | None = None) -> list[Column]:
    """The 85 named, typed columns read from a field array, position by position, or only those in ``names``."""
    out = []
    for i, (name, typ) in enumerate(AD_LOG_FIELDS):
        if names is not None and name not in names:
            continue
        raw = F.get(fields, i)
        if typ == "int":
            c = java_int(raw)
        elif typ == "double":
            c = java_double(raw)
        else:
            c = raw
        out.append(c.alias(name))
    return out


def ingest_lines(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None,
                 names: Collection[str] | None = None) -> DataFrame:
    """Typed ad-log rows from raw lines with at least 85 fields; extra fields are ignored.

    ``keep`` names columns of ``lines`` to carry along (for example ``line_no``). ``names`` limits the
    typed columns to those that a job reads: a stream plans its query anew in every batch, and
    planning all 85 takes longer than reading a small batch.
    """
    keep = keep or []
    # Filters on typed columns stay above a generator. Below it, each use of a column would split the line again.
    fields = lines.select(*keep, F.explode_outer(F.array(split_fields(line_col))).alias("_fields"))
    return fields.where(F.size("_fields") >= MIN_FIELDS).select(*keep, *typed_columns(F.col("_fields"), names))


def line_rejects(lines: DataFrame) -> DataFrame:
    """Lines ingestion drops, with their field count and a reason (``empty`` or ``short``)."""
    n = F.size(split_fields("line"))
    return (
        lines.select("line_no", "file_name", n.alias("fields"))
        .where(F.col("fields") < MIN_FIELDS)
        .withColumn("reason", F.when(F.col("fields") == 0, F.lit("empty")).otherwise(F.lit("short")))
    )


def first_deliveries(lines: DataFrame) -> DataFrame:
    """One row per distinct line text: its first line number and file, copies and first arrival.

    Partial aggregation combines copies before the shuffle, so repeated lines
    cost little; ``min_by`` takes the file of the smallest line number.
    """
    return lines.groupBy("line").agg(
        F.min("line_no").alias("first_line_no"),
        F.min_by("file_name", "line_no").alias("file_name"),
        F.count(F.lit(1)).alias("copies"),
        F.min("received_at").alias("first_received_at"),
    ).select("first_line_no", "file_name", "line", "copies", "first_received_at")


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Plain text log files as ``line_no, file_name, line``.

    ``line_no`` orders lines by file and position within it, as read.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_no"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line"),
    )


def log_text_to_parquet(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Convert text logs at ``src`` to Snappy Parquet at ``dst``; fails if ``dst`` exists.

    Returns the written table read back.
    """
    rows = ingest_lines(spark.read.text(src), line_col="value")
    rows.write.mode("errorifexists").option("compression", "snappy").parquet(dst)
    return spark.read.parquet(dst)


def read_log_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming source over Parquet files of raw lines (``line_no, file_name, received_at, line``)."""
    reader = spark.readStream.schema(LOG_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
