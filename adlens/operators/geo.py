"""Positions, geohash cells and the business-area cache.

The cache maps a geohash-6 cell to the business areas a reverse geocoder gave
for a point in it. Lookups are a join against the cache table; cells the cache
lacks are listed so a caller can geocode one point each, and the answers are
folded back in without ever replacing a cached cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.geo import SERVICE_BOX, geohash, in_box, log_point
from adlens.operators.joins import stored_lookup
from adlens.sources.geocode import business_areas


def valid_coordinates(
    log: DataFrame, keep: list[str], swapped: bool = True, box: tuple[float, float, float, float] = SERVICE_BOX
) -> DataFrame:
    """Rows whose point lies inside ``box`` (inclusive), with ``latitude, longitude``."""
    lat, lon = log_point(swapped)
    pts = log.select(*keep, lat.alias("latitude"), lon.alias("longitude"))
    return pts.where(in_box(F.col("latitude"), F.col("longitude"), box))


def assign_geo_cells(points: DataFrame, precision: int = 6) -> DataFrame:
    """Adds ``geohash`` for each point."""
    return points.withColumn("geohash", geohash("latitude", "longitude", precision))


def lookup_business_areas(cells_of_rows: DataFrame, cache: DataFrame) -> DataFrame:
    """Adds ``areas`` from the cache, NULL for uncached cells."""
    table = cache.select("geohash", "areas")
    return cells_of_rows.join(stored_lookup(table), "geohash", "left")


def missing_geo_cells(cells_of_rows: DataFrame, cache: DataFrame) -> DataFrame:
    """Cells touched by the rows but absent from the cache, with one point each and a row count.

    The point is the smallest (latitude, longitude) in the cell. Points are
    reduced per cell before the anti-join, so a hot cell costs one row.
    """
    per_cell = cells_of_rows.groupBy("geohash").agg(
        F.min(F.struct("latitude", "longitude")).alias("_p"), F.count(F.lit(1)).alias("rows")
    )
    missing = per_cell.join(cache.select("geohash"), "geohash", "left_anti")
    return missing.select("geohash", F.col("_p.latitude").alias("latitude"), F.col("_p.longitude").alias("longitude"), "rows")


def cache_candidates(responses: DataFrame, precision: int = 6) -> DataFrame:
    """Per cell, the non-empty answer of the smallest (latitude, longitude), then response id."""
    answered = business_areas(responses).where(F.size("areas") > 0)
    answered = answered.withColumn("geohash", geohash("latitude", "longitude", precision))
    best = F.min(F.struct("latitude", "longitude", "response_id", "areas", "requested_at"))
    return answered.groupBy("geohash").agg(best.alias("_b")).select(
        "geohash", F.col("_b.areas").alias("areas"), F.col("_b.requested_at").alias("cached_at")
    )


def refresh_geo_cells(cache: DataFrame, responses: DataFrame, precision: int = 6) -> DataFrame:
    """The whole cache after folding in new answers: ``geohash, areas, cached_at, is_new``.

    Cached cells are kept as they are (``is_new`` false); each uncached cell with
    a non-empty answer is added. Empty answers are never cached, so running it
    again with the same responses adds nothing.
    """
    old = cache.select("geohash", "areas", "cached_at").withColumn("is_new", F.lit(False))
    new = cache_candidates(responses, precision).join(cache.select("geohash"), "geohash", "left_anti")
    return old.unionByName(new.withColumn("is_new", F.lit(True)))
