"""User profiles: tag weights per user key, reach, segments and stored daily profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.ids import NO_ID_KEY
from adlens.operators.ranking import top_k_per_group
from adlens.operators.tags import row_tags, sum_tags


# Sketches of 2**13 registers start sparse and are off by about 1%.
SKETCH_BITS = 13


def user_tag_profiles(log: DataFrame, catalogue: DataFrame, cache: DataFrame | None) -> DataFrame:
    """``user_key, tag, weight``: tag occurrences summed per user key (rows without ids pool under one key).

    Grouping by (user_key, tag) rather than user alone keeps the shared
    no-id key from landing in one task, and partial sums shrink it before the shuffle.
    """
    return sum_tags(row_tags(log, catalogue, cache), ["user_key"])


def tag_reach(profiles: DataFrame) -> DataFrame:
    """Per tag: distinct real users carrying it and its total weight (the no-id key adds weight only)."""
    real = F.col("user_key") != NO_ID_KEY
    return profiles.groupBy("tag").agg(
        F.sum(F.when(real, 1).otherwise(0)).cast("long").alias("users"),
        F.sum("weight").cast("long").alias("total_weight"),
    )


def approx_tag_reach(records: DataFrame) -> DataFrame:
    """Like ``tag_reach`` but straight from tag records, with a HyperLogLog++ user estimate.

    Skips the (user, tag) shuffle: each tag keeps a fixed-size sketch instead.
    """
    real_user = F.when(F.col("user_key") != NO_ID_KEY, F.col("user_key"))
    return records.groupBy("tag").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(real_user, SKETCH_BITS)), F.lit(0)).alias("users"),
        F.sum("weight").cast("long").alias("total_weight"),
    )


def top_tags_per_user(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Each user's ``k`` heaviest tags, ties by tag in binary order."""
    ranked = top_k_per_group(profiles, ["user_key"], k, [F.col("weight").desc(), F.col("tag").asc()])
    return ranked.select("user_key", "rank", "tag", "weight")


def audience_segment(profiles: DataFrame, required_tags: list[str]) -> DataFrame:
    """Users (not the no-id key) holding every tag of ``required_tags`` with weight >= 1; weight sums them."""
    wanted = sorted(set(required_tags))
    if not wanted:
        raise ValueError("an audience needs at least one tag")
    hits = profiles.where(F.col("tag").isin(*wanted) & (F.col("weight") >= 1) & (F.col("user_key") != NO_ID_KEY))
    per_user = hits.groupBy("user_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("weight").cast("long").alias("weight")
    )
    return per_user.where(F.col("n") == len(wanted)).select("user_key", "weight")


# A stored pair is "(tag,weight)": the weight is the digits after the pair's last
# comma, the tag everything between "(" and that comma; pairs are joined by commas.
_PAIR = r"(?s)\((.*?),([0-9]+)\)(?=,\(|\z)"


def profile_pairs() -> Column:
    """The pairs of a stored ``tags`` text as an array of ``tag, weight``."""
    tags = F.regexp_extract_all(F.col("tags"), F.lit(_PAIR), 1)
    weights = F.regexp_extract_all(F.col("tags"), F.lit(_PAIR), 2)
    return F.zip_with(tags, weights, lambda t, w: F.struct(t.alias("tag"), w.cast("long").alias("weight")))


def parse_profile_text(store: DataFrame) -> DataFrame:
    """Stored ``tags`` text as rows ``user_key, day, tag, weight``."""
    pairs = store.select("user_key", "day", F.explode(profile_pairs()).alias("p"))
    return pairs.select("user_key", "day", "p.tag", "p.weight")


def profiles_over_days(store: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Per (user_key, tag): summed weight and the number of days carrying the tag, days inclusive."""
    in_range = store.where((F.col("day") >= first_day) & (F.col("day") <= last_day))
    per_day = parse_profile_text(in_range).groupBy("user_key", "tag", "day").agg(F.sum("weight").alias("weight"))
    return per_day.groupBy("user_key", "tag").agg(
        F.sum("weight").cast("long").alias("weight"), F.count(F.lit(1)).cast("int").alias("days")
    )
