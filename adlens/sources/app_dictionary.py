"""The app catalogue: text lines of ``seq name category version appid``.

A line splits on every single white-space character, so a name holding a space
shifts the tokens; trailing empty tokens are dropped. Lines with at least five
tokens map token 5 (the app id) to token 2 (the name). When an app id is listed
again, the later line wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.text import split_dropping_trailing

# Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
_WS = r"[ \t\n\x0B\f\r]"


def catalogue_entries(lines: DataFrame) -> DataFrame:
    """Every usable line as ``appid, appname, line_no`` (one row per line, repeats kept)."""
    tokens = split_dropping_trailing("line", _WS, _WS)
    return (
        lines.select("line_no", tokens.alias("_t"))
        .where(F.size("_t") >= 5)
        .select(F.get("_t", 4).alias("appid"), F.get("_t", 1).alias("appname"), "line_no")
    )


def load_catalogue(lines: DataFrame) -> DataFrame:
    """One name per app id, from the line with the largest ``line_no``."""
    return catalogue_entries(lines).groupBy("appid").agg(
        F.max_by("appname", "line_no").alias("appname"),
        F.max("line_no").alias("line_no"),
    )


def catalogue_conflicts(lines: DataFrame) -> DataFrame:
    """App ids listed with two or more distinct names, the names in order of first appearance.

    Names are first reduced per (appid, name), so the per-app list holds one
    entry per distinct name rather than one per line.
    """
    per_name = catalogue_entries(lines).groupBy("appid", "appname").agg(
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.count(F.lit(1)).alias("n"),
    )
    return (
        per_name.groupBy("appid")
        .agg(
            F.sort_array(F.collect_list(F.struct("first_line", "appname"))).alias("_names"),
            F.max_by("appname", "last_line").alias("winner"),
            F.sum("n").alias("lines"),
        )
        .where((F.size("_names") >= 2) & (F.col("lines") >= 2))
        .select("appid", F.transform("_names", lambda s: s["appname"]).alias("names"), "winner", "lines")
    )


def read_catalogue_text(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue text files as ``line_no, line``.

    ``line_no`` orders lines as the files are laid out: by file path, then the
    byte offset of the split a line was read from, then its position within the
    split. It is a struct rather than a dense number so no global sort is needed;
    "the largest line_no wins" still means "the last line in file order wins".
    """
    position = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    return spark.read.text(path).select(position.alias("line_no"), F.col("value").alias("line"))
