"""Funnel reports over the ad log.

Every report is one aggregation over the ad log (column-pruned to the columns
its metrics need), so each reads the scan once and shuffles one partial row per
group and input partition. Reports that are published as text are written once
as Parquet and the text is produced from that table, so the aggregation runs once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.funnel import FUNNEL_METRICS, live_conditions
from adlens.functions.text import not_blank
from adlens.functions.time import hour_start
from adlens.operators.funnel import (
    event_flags,
    funnel_cube,
    funnel_report,
    funnel_rollup,
    funnel_totals as totals_of,
    sql_event_flags,
    with_event_time,
)
from adlens.operators.joins import stored_lookup
from adlens.operators.ranking import top_k
from adlens.plans.sql import CATALOGUE_SQL, LIVE_METRICS_SQL, WIN_SQL, not_blank_sql, wall_clock_sql
from adlens.sources.app_dictionary import load_catalogue
from adlens.sources.sinks import append_jdbc, write_partitioned_json, write_report_text
from adlens.workspace import materialize, read_table, run_dir

# Placeholder name for apps with no logged or catalogue name.
UNKNOWN_APP = "unknow"


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ad_events")


def _published(spark: SparkSession, job: str, report: DataFrame, keys: list[str], style: str,
               out_dir: str | None) -> DataFrame:
    out = out_dir or run_dir(spark, job)
    table = materialize(report, f"{out}/report")
    write_report_text(table, f"{out}/text", keys, FUNNEL_METRICS, style)
    return table


def region_funnel_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nine-metric funnel per (province, city), also written as ``(province,city),m1,...`` lines."""
    keys = ["provincename", "cityname"]
    return _published(spark, "region_funnel_report", funnel_report(_log(spark, base_dir), keys), keys, "pair", out_dir)


def carrier_funnel_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nine-metric funnel per carrier name, also written as ``carrier,m1,...`` lines."""
    keys = ["ispname"]
    return _published(spark, "carrier_funnel_report", funnel_report(_log(spark, base_dir), keys), keys, "plain", out_dir)


def network_funnel_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nine-metric funnel per network name as logged (case-sensitive), also written as text lines."""
    keys = ["networkmannername"]
    return _published(spark, "network_funnel_report", funnel_report(_log(spark, base_dir), keys), keys, "plain", out_dir)


def device_type_funnel_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nine-metric funnel per device type code, also written as ``(code,List(m1, ...))`` lines."""
    keys = ["devicetype"]
    return _published(spark, "device_type_funnel_report", funnel_report(_log(spark, base_dir), keys), keys, "list", out_dir)


def filled_app_names(log: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The log with ``appname`` filled: own name if not blank, else catalogue name, else ``unknow``."""
    names = stored_lookup(catalogue.select("appid", F.col("appname").alias("_catalogue_name")))
    joined = log.join(names, "appid", "left")
    filled = F.when(not_blank("appname"), F.col("appname")).otherwise(
        F.coalesce(F.col("_catalogue_name"), F.lit(UNKNOWN_APP))
    )
    return joined.withColumn("appname", filled).drop("_catalogue_name")


def _catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_catalogue(read_table(spark, base_dir, "app_dictionary"))


def app_funnel_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nine-metric funnel per app name, missing names filled from the catalogue; also written as text."""
    log = filled_app_names(_log(spark, base_dir), _catalogue(spark, base_dir))
    keys = ["appname"]
    return _published(spark, "app_funnel_report", funnel_report(log, keys), keys, "plain", out_dir)


def daily_app_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nine-metric funnel per request day and app name (names filled as in the app report).

    One aggregation after the catalogue lookup; rows whose request time cannot be
    read form the NULL day.
    """
    log = filled_app_names(_log(spark, base_dir), _catalogue(spark, base_dir))
    log = with_event_time(log).withColumn("day", F.to_date("event_time"))
    return funnel_report(log, ["day", "appname"])


def fill_app_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row's app name, filled from the catalogue or the placeholder when blank."""
    log = filled_app_names(_log(spark, base_dir), _catalogue(spark, base_dir))
    return log.select("sessionid", "appid", "appname")


def funnel_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nine metrics over the whole log, one row."""
    return totals_of(_log(spark, base_dir))


def funnel_rollup_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alternative counts rolled up by city, province and overall, with bids per win and CTR."""
    return funnel_rollup(_log(spark, base_dir))


def funnel_cube_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nine metrics for every combination of carrier, network and device type, subtotals included."""
    return funnel_cube(_log(spark, base_dir), ["ispname", "networkmannername", "devicetype"])


def daily_region_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nine metrics per request day, province and city (unparsable dates form the NULL day)."""
    log = with_event_time(_log(spark, base_dir)).withColumn("day", F.to_date("event_time"))
    return funnel_report(log, ["day", "provincename", "cityname"])


def hourly_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nine metrics per wall-clock hour of the request time."""
    log = with_event_time(_log(spark, base_dir)).withColumn("hour", hour_start("event_time"))
    return funnel_report(log, ["hour"])


def provider_win_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bids, wins, win rate and spend per ad platform provider."""
    rep = funnel_report(_log(spark, base_dir), ["adplatformproviderid"])
    return rep.select(
        "adplatformproviderid", "bids", "wins",
        F.try_divide(F.col("wins").cast("double"), F.col("bids")).alias("win_rate"), "spend",
    )


def top_apps_by_spend(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` app names with the highest spend, ranked; ties by name."""
    log = filled_app_names(_log(spark, base_dir), _catalogue(spark, base_dir))
    rep = funnel_report(log, ["appname"])
    ranked = top_k(rep, k, [F.col("spend").desc(), F.col("appname").asc()])
    return ranked.select("rank", "appname", "spend", "wins", "clicks")


def ctr_by_slot_network(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impressions, clicks and CTR per slot type and upper-cased network name."""
    log = _log(spark, base_dir).withColumn("network", F.upper("networkmannername"))
    rep = funnel_report(log, ["adspacetype", "network"])
    return rep.select(
        "adspacetype", "network", "impressions", "clicks",
        F.try_divide(F.col("clicks").cast("double"), F.col("impressions")).alias("ctr"),
    )


def advertiser_daily_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wins, spend and cost per advertiser and request day, for pairs with at least one win."""
    log = with_event_time(_log(spark, base_dir)).withColumn("day", F.to_date("event_time"))
    rep = funnel_report(log, ["advertisersid", "day"])
    return rep.where(F.col("wins") > 0).select("advertisersid", "day", "wins", "spend", "cost")


def session_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per session: rows, whether requested, shown and clicked, and its spend."""
    flags = event_flags(_log(spark, base_dir), ["sessionid"])
    return flags.groupBy("sessionid").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.max("raw_requests") == 1).alias("requested"),
        (F.max("impressions") == 1).alias("shown"),
        (F.max("clicks") == 1).alias("clicked"),
        F.sum("spend").alias("spend"),
    )


def event_funnel_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row with its live funnel indicators and money."""
    return event_flags(_log(spark, base_dir), ["sessionid", "requestmode", "processnode"])


def sql_funnel_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row with the alternative funnel indicators."""
    return sql_event_flags(_log(spark, base_dir), ["sessionid"])


def approx_winprice_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile win price per provider from mergeable quantile sketches."""
    win = live_conditions()["wins"]
    wins = _log(spark, base_dir).where(win).select("adplatformproviderid", (F.col("winprice") / 1000.0).alias("p"))
    q = F.percentile_approx("p", [0.5, 0.9, 0.99], accuracy)
    return wins.groupBy("adplatformproviderid").agg(F.count(F.lit(1)).alias("wins"), q.alias("q")).select(
        "adplatformproviderid", "wins", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def region_counts(log: DataFrame) -> DataFrame:
    return log.groupBy("provincename", "cityname").agg(F.count(F.lit(1)).alias("ct"))


def region_counts_json(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows per (province, city), stored as JSON files in province/city folders.

    Returns the counts table the JSON was written from (folder names cannot tell
    an empty province from a NULL one).
    """
    out = out_dir or run_dir(spark, "region_counts_json")
    table = materialize(region_counts(_log(spark, base_dir)), f"{out}/counts")
    write_partitioned_json(table, f"{out}/json", ["provincename", "cityname"])
    return table


# In-process Derby database: visible only to this driver JVM, no server or port.
DEFAULT_JDBC_URL = "jdbc:derby:memory:adlens;create=true"
DERBY_DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def region_counts_to_jdbc(spark: SparkSession, base_dir: str, url: str = DEFAULT_JDBC_URL,
                          table: str = "REGION_COUNTS", properties: dict[str, str] | None = None) -> DataFrame:
    """Append per (province, city) counts to a JDBC table; returns the rows this run appended.

    The counts are stored first, so the rows returned are those that were appended.
    """
    props = dict(properties) if properties is not None else dict(DERBY_DRIVER)
    counts = materialize(region_counts(_log(spark, base_dir)), f"{run_dir(spark, 'region_counts_to_jdbc')}/counts")
    append_jdbc(counts, url, table, props)
    return counts


# Reference SQL for the reports above.
REGION_FUNNEL_SQL = f"SELECT provincename, cityname, {LIVE_METRICS_SQL} FROM ad_events GROUP BY ALL"
CARRIER_FUNNEL_SQL = f"SELECT ispname, {LIVE_METRICS_SQL} FROM ad_events GROUP BY ALL"
NETWORK_FUNNEL_SQL = f"SELECT networkmannername, {LIVE_METRICS_SQL} FROM ad_events GROUP BY ALL"
DEVICE_TYPE_FUNNEL_SQL = f"SELECT devicetype, {LIVE_METRICS_SQL} FROM ad_events GROUP BY ALL"
FUNNEL_TOTALS_SQL = f"SELECT {LIVE_METRICS_SQL} FROM ad_events"
_FILLED_APPNAME_SQL = (
    f"CASE WHEN {not_blank_sql('e.appname')} THEN e.appname ELSE coalesce(c.appname, 'unknow') END"
)
APP_FUNNEL_SQL = f"""
SELECT appname, {LIVE_METRICS_SQL}
FROM (SELECT e.* EXCLUDE (appname), {_FILLED_APPNAME_SQL} AS appname
      FROM ad_events e LEFT JOIN ({CATALOGUE_SQL}) c ON e.appid = c.appid)
GROUP BY ALL
"""
DAILY_APP_FUNNEL_SQL = f"""
SELECT CAST({wall_clock_sql('requestdate')} AS DATE) AS day, appname, {LIVE_METRICS_SQL}
FROM (SELECT e.* EXCLUDE (appname), {_FILLED_APPNAME_SQL} AS appname
      FROM ad_events e LEFT JOIN ({CATALOGUE_SQL}) c ON e.appid = c.appid)
GROUP BY ALL
"""
FILLED_APP_NAMES_SQL = f"""
SELECT e.sessionid, e.appid, {_FILLED_APPNAME_SQL} AS appname
FROM ad_events e LEFT JOIN ({CATALOGUE_SQL}) c ON e.appid = c.appid
"""
TOP_APPS_BY_SPEND_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY spend DESC, appname) AS INTEGER) AS rank, appname, spend, wins, clicks
FROM ({APP_FUNNEL_SQL}) ORDER BY spend DESC, appname LIMIT 20
"""
DAILY_REGION_FUNNEL_SQL = f"""
SELECT CAST({wall_clock_sql('requestdate')} AS DATE) AS day, provincename, cityname, {LIVE_METRICS_SQL}
FROM ad_events GROUP BY ALL
"""
HOURLY_FUNNEL_SQL = f"""
SELECT date_trunc('hour', {wall_clock_sql('requestdate')}) AS hour, {LIVE_METRICS_SQL}
FROM ad_events GROUP BY ALL
"""
PROVIDER_WIN_RATES_SQL = f"""
SELECT adplatformproviderid, bids, wins, CASE WHEN bids = 0 THEN NULL ELSE wins / bids END AS win_rate, spend
FROM (SELECT adplatformproviderid, {LIVE_METRICS_SQL} FROM ad_events GROUP BY ALL)
"""
CTR_BY_SLOT_NETWORK_SQL = f"""
SELECT adspacetype, network, impressions, clicks,
       CASE WHEN impressions = 0 THEN NULL ELSE clicks / impressions END AS ctr
FROM (SELECT adspacetype, upper(networkmannername) AS network, {LIVE_METRICS_SQL} FROM ad_events GROUP BY ALL)
"""
ADVERTISER_DAILY_SPEND_SQL = f"""
SELECT advertisersid, day, wins, spend, cost
FROM (SELECT advertisersid, CAST({wall_clock_sql('requestdate')} AS DATE) AS day, {LIVE_METRICS_SQL}
      FROM ad_events GROUP BY ALL)
WHERE wins > 0
"""
SESSION_CONVERSION_SQL = f"""
SELECT sessionid, count(*) AS rows,
       bool_or(requestmode = 1 AND processnode IN (1, 2, 3)) AS requested,
       bool_or(requestmode IN (2, 3) AND iseffective = 1) AS shown,
       bool_or(requestmode = 3 AND iseffective = 1) AS clicked,
       sum(CASE WHEN {WIN_SQL} THEN winprice / 1000.0 ELSE 0.0 END) AS spend
FROM ad_events GROUP BY sessionid
"""
EVENT_FUNNEL_FLAGS_SQL = f"""
SELECT sessionid, requestmode, processnode,
  CAST(requestmode = 1 AND processnode IN (1, 2, 3) AS INTEGER) AS raw_requests,
  CAST(requestmode = 1 AND processnode IN (2, 3) AS INTEGER) AS valid_requests,
  CAST(requestmode = 1 AND processnode = 3 AS INTEGER) AS ad_requests,
  CAST(requestmode IN (2, 3) AND iseffective = 1 AS INTEGER) AS impressions,
  CAST(requestmode = 3 AND iseffective = 1 AS INTEGER) AS clicks,
  CAST(iseffective = 1 AND isbilling = 1 AND isbid = 1 AS INTEGER) AS bids,
  CAST({WIN_SQL} AS INTEGER) AS wins,
  CASE WHEN {WIN_SQL} THEN winprice / 1000.0 ELSE 0.0 END AS spend,
  CASE WHEN {WIN_SQL} THEN adpayment / 1000.0 ELSE 0.0 END AS cost
FROM ad_events
"""
_SQL_FLAGS = """
  CAST(requestmode = 1 AND processnode >= 1 AS INTEGER) AS raw_requests,
  CAST(requestmode = 1 AND processnode >= 2 AS INTEGER) AS valid_requests,
  CAST(requestmode = 1 AND processnode = 3 AS INTEGER) AS ad_requests,
  CAST(requestmode = 2 AND iseffective = 1 AS INTEGER) AS impressions,
  CAST(requestmode = 3 AND iseffective = 1 AS INTEGER) AS clicks,
  CAST(iseffective = 1 AND isbilling = 1 AND isbid = 1 AS INTEGER) AS bids,
  CAST(iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0 AS INTEGER) AS wins,
  CAST(iseffective = 1 AND isbilling = 1 AND iswin = 1 AS INTEGER) AS billed_wins
"""
SQL_FUNNEL_FLAGS_SQL = f"SELECT sessionid, {_SQL_FLAGS} FROM ad_events"
FUNNEL_ROLLUP_SQL = f"""
SELECT provincename, cityname, CAST(grouping(provincename, cityname) AS INTEGER) AS level,
  CAST(sum(raw_requests) AS BIGINT) AS raw_requests, CAST(sum(valid_requests) AS BIGINT) AS valid_requests,
  CAST(sum(ad_requests) AS BIGINT) AS ad_requests, CAST(sum(impressions) AS BIGINT) AS impressions,
  CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(bids) AS BIGINT) AS bids, CAST(sum(wins) AS BIGINT) AS wins,
  CAST(sum(billed_wins) AS BIGINT) AS billed_wins,
  CASE WHEN sum(wins) = 0 THEN NULL ELSE sum(bids) / sum(wins) END AS bids_per_win,
  CASE WHEN sum(impressions) = 0 THEN NULL ELSE sum(clicks) / sum(impressions) END AS ctr
FROM (SELECT provincename, cityname, {_SQL_FLAGS} FROM ad_events)
GROUP BY ROLLUP (provincename, cityname)
ORDER BY provincename NULLS FIRST, cityname NULLS FIRST, level
"""
FUNNEL_CUBE_SQL = f"""
SELECT ispname, networkmannername, devicetype,
       CAST(grouping(ispname, networkmannername, devicetype) AS INTEGER) AS level, {LIVE_METRICS_SQL}
FROM ad_events GROUP BY CUBE (ispname, networkmannername, devicetype)
"""
REGION_COUNTS_SQL = "SELECT provincename, cityname, count(*) AS ct FROM ad_events GROUP BY ALL"
