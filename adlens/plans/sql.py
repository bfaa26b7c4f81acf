"""Shared fragments of the reference SQL that states what the report jobs return.

The SQL runs over the same tables registered as views under their names and
serves as an independent statement of each job's result in the tests.
"""

from __future__ import annotations

# Live funnel metrics as SQL aggregates, in output order.
LIVE_METRICS_SQL = """
  CAST(sum(CASE WHEN requestmode = 1 AND processnode IN (1, 2, 3) THEN 1 ELSE 0 END) AS BIGINT) AS raw_requests,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode IN (2, 3) THEN 1 ELSE 0 END) AS BIGINT) AS valid_requests,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END) AS BIGINT) AS ad_requests,
  CAST(sum(CASE WHEN requestmode IN (2, 3) AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS impressions,
  CAST(sum(CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
  CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 ELSE 0 END) AS BIGINT) AS bids,
  CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0
           THEN 1 ELSE 0 END) AS BIGINT) AS wins,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0
           THEN winprice ELSE 0 END) / 1000.0 AS spend,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0
           THEN adpayment ELSE 0 END) / 1000.0 AS cost
"""

WIN_SQL = "(iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0)"

# Wall-clock text of the exact form yyyy-MM-dd HH:mm:ss as a timestamp, else NULL.
WALL_CLOCK_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:[0-5]\\d') "
    "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"
)

# Blank: NULL, empty or only white space (space, tab, line breaks, U+3000 and friends).
NOT_BLANK_SQL = (
    "({c} IS NOT NULL AND NOT regexp_full_match({c}, "
    "'[\\s\\x{{0B}}\\x{{1C}}-\\x{{1F}}\\x{{1680}}\\x{{2000}}-\\x{{2006}}\\x{{2008}}-\\x{{200A}}"
    "\\x{{2028}}\\x{{2029}}\\x{{205F}}\\x{{3000}}]*'))"
)


def not_blank_sql(c: str) -> str:
    return NOT_BLANK_SQL.format(c=c)


def wall_clock_sql(c: str) -> str:
    return WALL_CLOCK_SQL.format(c=c)


# The 15 device-id columns in priority order with their prefixes.
_ID_COLUMNS = [
    ("imei", "IM"), ("mac", "MC"), ("idfa", "ID"), ("openudid", "OD"), ("androidid", "AD"),
    ("imeimd5", "IM"), ("macmd5", "MC"), ("idfamd5", "ID"), ("openudidmd5", "OD"), ("androididmd5", "AD"),
    ("imeisha1", "IM"), ("macsha1", "MC"), ("idfasha1", "ID"), ("openudidsha1", "OD"), ("androididsha1", "AD"),
]

PRIMARY_USER_KEY_SQL = (
    "coalesce("
    + ", ".join(f"CASE WHEN {not_blank_sql(c)} THEN '{p}' || {c} END" for c, p in _ID_COLUMNS)
    + ", '其他')"
)

ALL_USER_IDS_SQL = (
    "list_filter(["
    + ", ".join(f"CASE WHEN {not_blank_sql(c)} THEN '{p}' || {c} END" for c, p in _ID_COLUMNS)
    + "], lambda x: x IS NOT NULL)"
)

# Catalogue lines parsed: split on single white space, trailing empty tokens
# dropped, five tokens or more; the latest line per app id wins.
CATALOGUE_SQL = """
  SELECT appid, arg_max(appname, line_no) AS appname, max(line_no) AS line_no
  FROM (
    SELECT t[5] AS appid, t[2] AS appname, line_no
    FROM (SELECT line_no,
                 CASE WHEN regexp_replace(line, '[ \\t\\n\\x0B\\f\\r]+$', '') = '' THEN []::VARCHAR[]
                      ELSE regexp_split_to_array(regexp_replace(line, '[ \\t\\n\\x0B\\f\\r]+$', ''),
                                                 '[ \\t\\n\\x0B\\f\\r]') END AS t
          FROM app_dictionary)
    WHERE len(t) >= 5)
  GROUP BY appid
"""

# Java's Double.parseDouble over text (0.0 when it is not a number), as SQL.
_JAVA_DOUBLE_RE = r"[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*"


def java_double_sql(c: str) -> str:
    cleaned = rf"regexp_replace(regexp_replace({c}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '')"
    return f"CASE WHEN regexp_full_match({c}, '{_JAVA_DOUBLE_RE}') THEN TRY_CAST({cleaned} AS DOUBLE) ELSE 0.0 END"


def java_int_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN coalesce(TRY_CAST({c} AS INTEGER), 0) ELSE 0 END"


def geohash_sql(lat: str, lon: str) -> str:
    """Geohash-6 of a point as SQL bit arithmetic over 15-bit cell coordinates."""
    x = f"CAST(least(floor(({lon} + 180) / 360 * 32768), 32767) AS BIGINT)"
    y = f"CAST(least(floor(({lat} + 90) / 180 * 32768), 32767) AS BIGINT)"
    chars = []
    for i in range(6):
        terms = []
        for j in range(5):
            k = 5 * i + j
            axis, shift = (x, 14 - k // 2) if k % 2 == 0 else (y, 14 - k // 2)
            terms.append(f"((({axis}) >> {shift}) & 1) * {1 << (4 - j)}")
        chars.append(f"substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST({' + '.join(terms)} AS INTEGER) + 1, 1)")
    return " || ".join(chars)


# Ad-log rows with their point read the feed's way round (latitude from "long").
LOG_POINTS_SQL = f"""
  SELECT *, {java_double_sql('"long"')} AS latitude, {java_double_sql('lat')} AS longitude FROM ad_events
"""
IN_BOX_SQL = "(latitude BETWEEN 3 AND 54 AND longitude BETWEEN 73 AND 135)"

# Rows tagged with the five standard taggers (no business areas), keyed by user.
SLOT_TAGS_SQL = (
    "list_filter([CASE WHEN adspacetype BETWEEN 1 AND 9 THEN 'LC' || lpad(CAST(adspacetype AS VARCHAR), 2, '0') "
    "WHEN adspacetype > 9 THEN 'LC' || CAST(adspacetype AS VARCHAR) END, "
    f"CASE WHEN {not_blank_sql('adspacetypename')} THEN 'LN' || adspacetypename END], lambda x: x IS NOT NULL)"
)
AREA_TAGS_SQL = (
    f"list_filter([CASE WHEN NOT {not_blank_sql('provincename')} THEN 'ZP' || coalesce(provincename, '') END, "
    f"CASE WHEN {not_blank_sql('cityname')} THEN 'ZC' || cityname END], lambda x: x IS NOT NULL)"
)
CHANNEL_TAG_SQL = "'CN' || CAST(adplatformproviderid AS VARCHAR)"
KEYWORD_TAGS_SQL = """
  list_transform(list_filter(string_split(coalesce(keywords, ''), '|'),
                             lambda w: length(w) + length(regexp_replace(w, '[^\\x{10000}-\\x{10FFFF}]', '', 'g'))
                                       BETWEEN 3 AND 8),
                 lambda w: 'K' || w)
"""
APP_TAG_SQL = (
    f"CASE WHEN {not_blank_sql('e.appname')} THEN 'APP' || e.appname ELSE 'App' || coalesce(c.appname, e.appid) END"
)
STANDARD_TAGS_SQL = (
    f"list_concat({SLOT_TAGS_SQL}, [{APP_TAG_SQL}], {AREA_TAGS_SQL}, [{CHANNEL_TAG_SQL}], {KEYWORD_TAGS_SQL})"
)
def tagged_rows_sql(source: str = "ad_events") -> str:
    """Ad-log rows of ``source`` (a table name or a parenthesised query) with user key, ids and tags."""
    return f"""
  SELECT e.*, {PRIMARY_USER_KEY_SQL} AS user_key, {ALL_USER_IDS_SQL} AS ids, {STANDARD_TAGS_SQL} AS tags
  FROM {source} e LEFT JOIN ({CATALOGUE_SQL}) c ON e.appid = c.appid
"""


TAGGED_ROWS_SQL = tagged_rows_sql()
