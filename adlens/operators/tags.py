"""Tagging log rows and turning tags into weighted records.

A tagger is any ``array<string>`` column (every tag weighing 1); lookups it
needs are joined onto the rows first. ``tag_rows`` concatenates the taggers'
arrays in one pass over the log and explodes them into ``tag`` records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions import tags as TG
from adlens.functions.geo import SERVICE_BOX, geohash, in_box, log_point
from adlens.functions.ids import primary_user_key
from adlens.operators.joins import stored_lookup


def with_catalogue_name(log: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Adds ``catalogue_appname``: the catalogue's name for the row's app id, NULL if unlisted."""
    names = catalogue.select("appid", F.col("appname").alias("catalogue_appname"))
    return log.join(stored_lookup(names), "appid", "left")


def with_business_areas(log: DataFrame, cache: DataFrame) -> DataFrame:
    """Adds ``areas``: the cached business areas of the row's valid cell, else NULL.

    The cell is computed on the row itself (no separate point table), then the
    cache is joined on it; rows outside the box get a NULL cell and no areas.
    """
    lat, lon = F.col("_lat"), F.col("_lon")
    plat, plon = log_point(True)
    with_pt = log.withColumn("_lat", plat).withColumn("_lon", plon)
    # The cell is computed for every row, outside any conditional, so Spark can
    # share its subexpressions; rows outside the box get a NULL key instead.
    cell = F.concat(geohash(lat, lon, 6), F.when(in_box(lat, lon, SERVICE_BOX), F.lit("")))
    with_cell = with_pt.withColumn("geohash", cell).drop("_lat", "_lon")
    table = cache.select("geohash", "areas")
    return with_cell.join(stored_lookup(table), "geohash", "left").drop("geohash")


def standard_tags(include_device: bool = False, include_areas: bool = False, uniform_app_prefix: bool = False,
                  fix_province: bool = False) -> Column:
    """Concatenated tags in the order ad slot, app, area, channel, keywords (, device, areas).

    Expects ``catalogue_appname`` (and ``areas`` when ``include_areas``) to be joined on.
    """
    parts = [
        TG.ad_slot_tags(),
        F.array(TG.app_tag(uniform_prefix=uniform_app_prefix)),
        TG.area_tags(fix_province=fix_province),
        F.array(TG.channel_tag()),
        TG.keyword_tags(),
    ]
    if include_device:
        parts.append(TG.device_tags())
    if include_areas:
        parts.append(TG.business_area_tags("areas"))
    # A NULL array would make concat drop the row's other tags.
    return F.concat(*[F.coalesce(p, TG.empty_tags()) for p in parts])


def explode_tags(rows: DataFrame, key_cols: list[str], tags_col: str = "tags") -> DataFrame:
    """One record per tag occurrence: ``*key_cols, tag, weight`` with weight 1.

    ``explode_outer`` plus a NULL filter avoids the ``size(tags) > 0`` filter a
    plain ``explode`` gets, which would evaluate every tagger twice per row.
    """
    exploded = rows.select(*key_cols, F.explode_outer(tags_col).alias("tag")).where(F.col("tag").isNotNull())
    return exploded.withColumn("weight", F.lit(1).cast("long"))


def row_tags(log: DataFrame, catalogue: DataFrame, cache: DataFrame | None = None, include_device: bool = False,
             extra_taggers: list[Column] | None = None, uniform_app_prefix: bool = False,
             fix_province: bool = False, weighted_tagger: Column | None = None) -> DataFrame:
    """``user_key, tag, weight`` per tag occurrence of each row, in one scan of the log.

    With ``cache`` given, rows also get their business-area tags. ``include_device``
    adds the three device codes; ``uniform_app_prefix`` tags catalogue and id
    fallbacks with ``APP`` like logged names; ``fix_province`` tags non-blank
    provinces instead of blank ones. ``extra_taggers`` are further
    ``array<string>`` columns over the log's columns. ``weighted_tagger`` is one of
    ``array<struct<tag: string, weight: bigint>>``; its NULL or empty list adds nothing.
    """
    rows = with_catalogue_name(log, catalogue)
    if cache is not None:
        rows = with_business_areas(rows, cache)
    tags = standard_tags(include_device=include_device, include_areas=cache is not None,
                         uniform_app_prefix=uniform_app_prefix, fix_province=fix_province)
    if extra_taggers:
        tags = F.concat(tags, *[F.coalesce(t, TG.empty_tags()) for t in extra_taggers])
    if weighted_tagger is None:
        return explode_tags(rows.select(primary_user_key().alias("user_key"), tags.alias("tags")), ["user_key"])
    ones = F.transform(tags, lambda t: F.struct(t.alias("tag"), F.lit(1).cast("long").alias("weight")))
    pairs = F.concat(ones, F.coalesce(weighted_tagger, F.array().cast("array<struct<tag:string,weight:bigint>>")))
    found = rows.select(primary_user_key().alias("user_key"), F.explode_outer(pairs).alias("p")).where("p.tag IS NOT NULL")
    return found.select("user_key", "p.tag", "p.weight")


def sum_tags(records: DataFrame, key_cols: list[str]) -> DataFrame:
    """Total weight per key and tag (partial sums are combined before the shuffle)."""
    return records.groupBy(*key_cols, "tag").agg(F.sum("weight").alias("weight"))

