"""Per-row ids and tags, the tag records profiles are built from, and keyword rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import tags as TG
from adlens.functions.ids import all_user_ids as all_user_ids_col
from adlens.functions.ids import primary_user_key as primary_user_key_col
from adlens.operators.ranking import top_k
from adlens.operators.tags import explode_tags, row_tags as row_tag_records, with_catalogue_name
from adlens.plans.sql import (
    ALL_USER_IDS_SQL,
    APP_TAG_SQL,
    AREA_TAGS_SQL,
    CATALOGUE_SQL,
    CHANNEL_TAG_SQL,
    KEYWORD_TAGS_SQL,
    PRIMARY_USER_KEY_SQL,
    SLOT_TAGS_SQL,
    TAGGED_ROWS_SQL,
)
from adlens.sources.app_dictionary import load_catalogue
from adlens.workspace import read_table


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ad_events")


def _catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_catalogue(read_table(spark, base_dir, "app_dictionary"))


def primary_user_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row's user key: first present device id with its prefix, else the shared placeholder."""
    return _log(spark, base_dir).select("sessionid", primary_user_key_col().alias("user_key"))


def all_user_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row's prefixed device ids in priority order."""
    return _log(spark, base_dir).select("sessionid", all_user_ids_col().alias("ids"))


def ad_slot_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return _log(spark, base_dir).select("sessionid", TG.ad_slot_tags().alias("tags"))


def app_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = with_catalogue_name(_log(spark, base_dir), _catalogue(spark, base_dir))
    return rows.select("sessionid", TG.app_tag().alias("tag"))


def area_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return _log(spark, base_dir).select("sessionid", TG.area_tags().alias("tags"))


def channel_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return _log(spark, base_dir).select("sessionid", TG.channel_tag().alias("tag"))


def device_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return _log(spark, base_dir).select("sessionid", TG.device_tags().alias("tags"))


def keyword_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return _log(spark, base_dir).select("sessionid", TG.keyword_tags().alias("tags"))


def row_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """``user_key, tag, weight`` per tag occurrence (ad slot, app, area, channel, keyword tags)."""
    return row_tag_records(_log(spark, base_dir), _catalogue(spark, base_dir))


def keyword_counts(log: DataFrame) -> DataFrame:
    kw = explode_tags(log.select(TG.keyword_tags().alias("tags")), [])
    return kw.groupBy("tag").agg(F.count(F.lit(1)).alias("ct"))


def top_keywords(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent keyword tags with exact counts; ties by tag."""
    ranked = top_k(keyword_counts(_log(spark, base_dir)), k, [F.col("ct").desc(), F.col("tag").asc()])
    return ranked.select("rank", "tag", "ct")


def approx_top_keywords(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent keyword tags.

    Counting is exact: with map-side partial aggregation each partition ships
    one row per distinct keyword, which is already as cheap as a sketch for a
    vocabulary of words, and the error bound is zero.
    """
    return top_keywords(spark, base_dir, k)


# Reference SQL for the jobs above.
PRIMARY_USER_KEY_QUERY_SQL = f"SELECT sessionid, {PRIMARY_USER_KEY_SQL} AS user_key FROM ad_events"
ALL_USER_IDS_QUERY_SQL = f"SELECT sessionid, {ALL_USER_IDS_SQL} AS ids FROM ad_events"
AD_SLOT_TAGS_SQL = f"SELECT sessionid, {SLOT_TAGS_SQL} AS tags FROM ad_events"
AREA_TAGS_QUERY_SQL = f"SELECT sessionid, {AREA_TAGS_SQL} AS tags FROM ad_events"
CHANNEL_TAGS_SQL = f"SELECT sessionid, {CHANNEL_TAG_SQL} AS tag FROM ad_events"
KEYWORD_TAGS_QUERY_SQL = f"SELECT sessionid, {KEYWORD_TAGS_SQL} AS tags FROM ad_events"
APP_TAGS_SQL = f"""
SELECT e.sessionid, {APP_TAG_SQL} AS tag FROM ad_events e LEFT JOIN ({CATALOGUE_SQL}) c ON e.appid = c.appid
"""
DEVICE_TAGS_SQL = """
SELECT sessionid, [CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' WHEN 3 THEN 'D0001003' ELSE 'D0001004' END,
                   CASE upper(networkmannername) WHEN 'WIFI' THEN 'D00020001' WHEN '4G' THEN 'D00020002'
                        WHEN '3G' THEN 'D00020003' WHEN '2G' THEN 'D00020004' ELSE 'D00020005' END,
                   CASE ispname WHEN '移动' THEN 'D00030001' WHEN '联通' THEN 'D00030002' WHEN '电信' THEN 'D00030003'
                        ELSE 'D00030004' END] AS tags
FROM ad_events
"""
ROW_TAGS_SQL = f"SELECT user_key, unnest(tags) AS tag, CAST(1 AS BIGINT) AS weight FROM ({TAGGED_ROWS_SQL})"
TOP_KEYWORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY ct DESC, tag) AS INTEGER) AS rank, tag, ct
FROM (SELECT tag, count(*) AS ct FROM (SELECT unnest({KEYWORD_TAGS_SQL}) AS tag FROM ad_events) GROUP BY tag)
ORDER BY ct DESC, tag LIMIT 100
"""
