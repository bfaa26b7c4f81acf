"""Positions, the business-area cache and points of interest from geocoder responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.tags import business_area_tags as area_list
from adlens.operators import geo as GEO
from adlens.operators.joins import stored_lookup
from adlens.operators.tags import with_business_areas
from adlens.sources.geocode import business_areas, poi_rows as poi_items
from adlens.sources.sinks import replace_table
from adlens.plans.sql import IN_BOX_SQL, LOG_POINTS_SQL, geohash_sql
from adlens.workspace import read_table, run_dir


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ad_events")


def _cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "geo_cells")


def valid_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose (swapped) position lies in the service box."""
    return GEO.valid_coordinates(_log(spark, base_dir), ["sessionid"])


def positioned_rows(spark: SparkSession, base_dir: str, keep: list[str] | None = None) -> DataFrame:
    return GEO.assign_geo_cells(GEO.valid_coordinates(_log(spark, base_dir), keep or ["sessionid"]))


def assign_geo_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each positioned row's geohash-6 cell."""
    return positioned_rows(spark, base_dir).select("sessionid", "latitude", "longitude", "geohash")


def lookup_business_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each positioned row's cached business areas (NULL when its cell is not cached)."""
    looked = GEO.lookup_business_areas(positioned_rows(spark, base_dir), _cells(spark, base_dir))
    return looked.select("sessionid", "geohash", "areas")


def missing_geo_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells the log touches that the cache lacks, one point each to geocode."""
    return GEO.missing_geo_cells(positioned_rows(spark, base_dir), _cells(spark, base_dir))


def business_area_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row's business-area tags (empty when its position is invalid or its cell uncached)."""
    rows = with_business_areas(_log(spark, base_dir), _cells(spark, base_dir))
    return rows.select("sessionid", area_list("areas").alias("tags"))


def geo_cache_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per province: positioned rows, those the cache can tag, and the share."""
    pts = positioned_rows(spark, base_dir, ["provincename"])
    cached = stored_lookup(_cells(spark, base_dir).select("geohash", F.lit(1).alias("hit")))
    looked = pts.join(cached, "geohash", "left")
    agg = looked.groupBy("provincename").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.coalesce(F.col("hit"), F.lit(0))).cast("long").alias("cached_rows"),
    )
    return agg.withColumn("coverage", F.col("cached_rows") / F.col("rows"))


def refresh_geo_cells(spark: SparkSession, base_dir: str, cache_dir: str | None = None) -> DataFrame:
    """Fold new geocoder answers into a working copy of the cache, replacing it after staging.

    The working cache starts as a copy of the given cache table. The refreshed
    cache is returned with ``is_new`` marking the cells this run added.
    """
    path = cache_dir or f"{run_dir(spark, 'refresh_geo_cells')}/cache"
    if cache_dir is None:
        _cells(spark, base_dir).select("geohash", "areas", "cached_at").write.parquet(path)
    cache = spark.read.parquet(path)
    responses = read_table(spark, base_dir, "geocode_responses")
    refreshed = GEO.refresh_geo_cells(cache, responses)
    stored = replace_table(spark, refreshed.select("geohash", "areas", "cached_at", "is_new"), path)
    return stored.select("geohash", "areas", "is_new")


def geocode_business_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each response's business-area names with its point."""
    resp = read_table(spark, base_dir, "geocode_responses")
    return business_areas(resp).select("response_id", "longitude", "latitude", "areas")


def poi_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per point of interest of each successful response."""
    return poi_items(read_table(spark, base_dir, "geocode_responses"))


def poi_area_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points of interest per business area (no deduplication)."""
    return poi_rows(spark, base_dir).groupBy("businessarea").agg(F.count(F.lit(1)).alias("ct"))


def poi_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each ``;``-separated type word (empty words kept), sorted by word."""
    words = poi_rows(spark, base_dir).where(F.col("type").isNotNull()).select(
        F.explode(F.split("type", ";")).alias("type")
    )
    return words.groupBy("type").agg(F.count(F.lit(1)).alias("ct")).orderBy("type")


def poi_type_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points of interest per business area and top-level category (text before the first ``;``)."""
    p = poi_rows(spark, base_dir).withColumn("category", F.split_part("type", F.lit(";"), F.lit(1)))
    p = p.withColumn("category", F.when(F.col("type").isNotNull(), F.col("category")))
    return p.groupBy("businessarea", "category").agg(F.count(F.lit(1)).alias("ct"))


# Reference SQL for the jobs above.
_POSITIONED_SQL = f"""
  SELECT *, {geohash_sql('latitude', 'longitude')} AS geohash FROM ({LOG_POINTS_SQL}) WHERE {IN_BOX_SQL}
"""
VALID_COORDINATES_SQL = f"SELECT sessionid, latitude, longitude FROM ({LOG_POINTS_SQL}) WHERE {IN_BOX_SQL}"
ASSIGN_GEO_CELLS_SQL = f"SELECT sessionid, latitude, longitude, geohash FROM ({_POSITIONED_SQL})"
LOOKUP_BUSINESS_AREAS_SQL = f"""
SELECT p.sessionid, p.geohash, c.areas FROM ({_POSITIONED_SQL}) p LEFT JOIN geo_cells c ON p.geohash = c.geohash
"""
MISSING_GEO_CELLS_SQL = f"""
WITH p AS ({_POSITIONED_SQL}),
     m AS (SELECT geohash, min(latitude) AS latitude, count(*) AS rows FROM p GROUP BY geohash)
SELECT m.geohash, m.latitude,
       (SELECT min(p.longitude) FROM p WHERE p.geohash = m.geohash AND p.latitude = m.latitude) AS longitude, m.rows
FROM m WHERE m.geohash NOT IN (SELECT geohash FROM geo_cells)
"""
BUSINESS_AREA_TAGS_SQL = f"""
SELECT p.sessionid, coalesce(c.areas, []::VARCHAR[]) AS tags
FROM (SELECT *, CASE WHEN {IN_BOX_SQL} THEN {geohash_sql('latitude', 'longitude')} END AS cell FROM ({LOG_POINTS_SQL})) p
LEFT JOIN geo_cells c ON p.cell = c.geohash
"""
GEO_CACHE_COVERAGE_SQL = f"""
SELECT provincename, count(*) AS rows, count(c.geohash) AS cached_rows, count(c.geohash) / count(*) AS coverage
FROM ({_POSITIONED_SQL}) p LEFT JOIN geo_cells c ON p.geohash = c.geohash
GROUP BY provincename
"""

# Geocoder bodies: parsed JSON (NULL when invalid), integer status and whether status is exactly 1.
PARSED_RESPONSES_SQL = """
  SELECT *,
    CASE WHEN json_type(jb, '$.status') IN ('UBIGINT', 'BIGINT')
           THEN TRY_CAST(json_extract_string(jb, '$.status') AS INTEGER)
         WHEN json_type(jb, '$.status') = 'VARCHAR' AND regexp_full_match(json_extract_string(jb, '$.status'), '[0-9]+')
           THEN TRY_CAST(json_extract_string(jb, '$.status') AS INTEGER) END AS status,
    coalesce(json_type(jb, '$.status') IN ('UBIGINT', 'BIGINT', 'VARCHAR')
             AND json_extract_string(jb, '$.status') = '1', false) AS status_one
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM geocode_responses)
"""
RESPONSE_AREAS_SQL = f"""
  SELECT *,
    CASE WHEN status IS NOT NULL AND status <> 0 THEN
      coalesce(list_filter(list_transform(json_extract(jb, '$.regeocode.addressComponent.businessAreas[*]'),
                                          lambda x: CASE WHEN json_type(x, '$.name') = 'VARCHAR'
                                                         THEN json_extract_string(x, '$.name') END),
                           lambda n: n IS NOT NULL), []::VARCHAR[])
    ELSE []::VARCHAR[] END AS areas
  FROM ({PARSED_RESPONSES_SQL})
"""
GEOCODE_BUSINESS_AREAS_SQL = f"SELECT response_id, longitude, latitude, areas FROM ({RESPONSE_AREAS_SQL})"
POI_ROWS_SQL = f"""
SELECT response_id, CAST(pos AS INTEGER) AS pos,
       CASE WHEN json_type(item, '$.businessarea') = 'VARCHAR' THEN json_extract_string(item, '$.businessarea')
            ELSE CAST(json_extract(item, '$.businessarea') AS VARCHAR) END AS businessarea,
       CASE WHEN json_type(item, '$.type') = 'VARCHAR' THEN json_extract_string(item, '$.type') END AS type
FROM (SELECT response_id, unnest(range(len(items))) AS pos, unnest(items) AS item
      FROM (SELECT response_id, json_extract(jb, '$.regeocode.pois[*]') AS items
            FROM ({PARSED_RESPONSES_SQL}) WHERE status_one))
WHERE json_type(item) = 'OBJECT'
"""
POI_AREA_COUNTS_SQL = f"SELECT businessarea, count(*) AS ct FROM ({POI_ROWS_SQL}) GROUP BY businessarea"
POI_TYPE_COUNTS_SQL = f"""
SELECT type, count(*) AS ct
FROM (SELECT unnest(string_split(type, ';')) AS type FROM ({POI_ROWS_SQL}) WHERE type IS NOT NULL)
GROUP BY type ORDER BY type
"""
POI_TYPE_BY_AREA_SQL = f"""
SELECT businessarea, CASE WHEN type IS NOT NULL THEN split_part(type, ';', 1) END AS category, count(*) AS ct
FROM ({POI_ROWS_SQL}) GROUP BY ALL
"""
REFRESH_GEO_CELLS_SQL = f"""
WITH cand AS (SELECT {geohash_sql('latitude', 'longitude')} AS geohash, latitude, longitude, response_id, areas
              FROM ({RESPONSE_AREAS_SQL}) WHERE len(areas) > 0),
     best AS (SELECT geohash, areas FROM
                (SELECT *, row_number() OVER (PARTITION BY geohash ORDER BY latitude, longitude, response_id) AS rn
                 FROM cand) WHERE rn = 1)
SELECT geohash, areas, false AS is_new FROM geo_cells
UNION ALL
SELECT geohash, areas, true AS is_new FROM best WHERE geohash NOT IN (SELECT geohash FROM geo_cells)
"""
