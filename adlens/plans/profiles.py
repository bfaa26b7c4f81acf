"""User profile jobs: per-key tag sums, reach, segments, lookalikes and the daily profile store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.funnel import sql_conditions
from adlens.functions.ids import NO_ID_KEY
from adlens.operators import profiles as P
from adlens.operators.identity import unified_profiles
from adlens.operators.tags import row_tags, sum_tags
from adlens.plans.audits import INGEST_LOG_LINES_SQL
from adlens.plans.sql import IN_BOX_SQL, geohash_sql, java_double_sql, tagged_rows_sql
from adlens.sources.app_dictionary import load_catalogue
from adlens.sources.sinks import PROFILE_STORE_SCHEMA, profile_text, upsert_day_partition
from adlens.workspace import cut_lineage, read_table, remove_own_dir, run_dir

# Tags a campaign targets by default: users seen on ad platform 100001 in a
# banner slot (slot name 横幅, "banner").
DEFAULT_SEGMENT_TAGS = ["CN100001", "LN横幅"]


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ad_events")


def _catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_catalogue(read_table(spark, base_dir, "app_dictionary"))


def _cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "geo_cells")


def user_tag_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """``user_key, tag, weight`` over all rows, business-area tags included."""
    return P.user_tag_profiles(_log(spark, base_dir), _catalogue(spark, base_dir), _cells(spark, base_dir))


def tag_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tag: distinct real users and total weight."""
    return P.tag_reach(user_tag_profiles(spark, base_dir))


def approx_tag_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tag: estimated distinct real users and exact total weight, without the (user, tag) shuffle."""
    records = row_tags(_log(spark, base_dir), _catalogue(spark, base_dir), _cells(spark, base_dir))
    return P.approx_tag_reach(records)


def top_tags_per_user(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Each user key's ``k`` heaviest tags."""
    return P.top_tags_per_user(user_tag_profiles(spark, base_dir), k)


def audience_segment(spark: SparkSession, base_dir: str, tags: list[str] | None = None) -> DataFrame:
    """Users whose profile carries every requested tag, with the summed weight of those tags."""
    return P.audience_segment(user_tag_profiles(spark, base_dir), tags or DEFAULT_SEGMENT_TAGS)


def lookalike_scores(profiles: DataFrame, seed_users: DataFrame, min_score: float = 0.0,
                     work_dir: str | None = None) -> DataFrame:
    """``user_key, score``: cosine similarity to the seed centroid of every other user that shares a tag with it.

    Profiles are L2-normalised per user; the centroid is the mean normalised
    seed profile, one row per tag. Users scoring less than ``min_score`` are left out. Scoring is
    a join on tag and a sum per user, so no pair of users is ever formed. The
    normalised profiles and the centroid are each written once under
    ``work_dir`` (a fresh folder in the shared checkpoint folder by default),
    so the later steps read them instead of recomputing the profiles.
    """
    spark = profiles.sparkSession
    folder = work_dir or run_dir(spark, "lookalike")
    real = profiles.where(F.col("user_key") != NO_ID_KEY).select("user_key", "tag", F.col("weight").cast("double").alias("w"))
    norms = real.groupBy("user_key").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    unit = cut_lineage(
        real.join(norms, "user_key").select("user_key", "tag", (F.col("w") / F.col("norm")).alias("u")), folder
    )
    seeds = cut_lineage(seed_users.select("user_key").distinct(), folder)
    n_seeds = seeds.count()
    if n_seeds == 0:
        return spark.createDataFrame([], "user_key string, score double")
    centroid = cut_lineage(
        unit.join(seeds, "user_key", "left_semi").groupBy("tag").agg((F.sum("u") / n_seeds).alias("c")), folder
    )
    c_norm = centroid.agg(F.sqrt(F.sum(F.col("c") * F.col("c")))).first()[0] or 1.0
    scored = (
        unit.join(seeds, "user_key", "left_anti")
        .join(centroid, "tag")
        .groupBy("user_key")
        .agg((F.sum(F.col("u") * F.col("c")) / F.lit(c_norm)).alias("score"))
    )
    return scored.where(F.col("score") >= min_score)


def lookalike_audience(spark: SparkSession, base_dir: str, seed_tags: list[str] | None = None,
                       min_score: float = 0.0) -> DataFrame:
    """How much each user resembles the seed audience (holders of ``seed_tags``), by cosine similarity.

    The profiles are built once and stored in the run's folder; seeds, centroid
    and scores all read that copy.
    """
    folder = run_dir(spark, "lookalike_audience")
    profiles = cut_lineage(user_tag_profiles(spark, base_dir), folder)
    seeds = P.audience_segment(profiles, seed_tags or DEFAULT_SEGMENT_TAGS)
    return lookalike_scores(profiles, seeds, min_score, work_dir=folder)


def unified_user_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles merged across each person's linked device ids (tags summed, member ids at weight 0)."""
    return unified_profiles(_log(spark, base_dir), _catalogue(spark, base_dir))


def weekly_profiles_from_store(spark: SparkSession, base_dir: str, first_day: str = "2026-03-01",
                               last_day: str = "2026-03-07") -> DataFrame:
    """Stored daily profiles summed per (user, tag) over an inclusive day range."""
    return P.profiles_over_days(read_table(spark, base_dir, "profile_store"), first_day, last_day)


def daily_profile_upsert(spark: SparkSession, base_dir: str, day: str = "2026-03-03",
                         store_dir: str | None = None) -> DataFrame:
    """Merge one day's unified profiles into a day-partitioned profile store and return the store.

    With no ``store_dir``, a working store is first written from the given
    profile table, partitioned by day. The day's new profiles replace those
    users' stored values for the day; other users and days are untouched.
    """
    store = store_dir or f"{run_dir(spark, 'daily_profile_upsert')}/store"
    if store_dir is None:
        read_table(spark, base_dir, "profile_store").select("user_key", "tags", "day").write.partitionBy(
            "day"
        ).parquet(store)
    log = _log(spark, base_dir).where(F.col("requestdate").startswith(day))
    pairs = unified_profiles(log, _catalogue(spark, base_dir))
    upsert_day_partition(spark, store, day, profile_text(pairs, ["user_key"]))
    return spark.read.schema(PROFILE_STORE_SCHEMA).parquet(store).select("user_key", "day", "tags")


# Reference SQL for the jobs above.
def user_tag_profiles_sql(source: str = "ad_events") -> str:
    """Reference SQL for the tag profiles of the ad-log rows in ``source``, business areas included."""
    all_tags = f"""
  SELECT user_key, list_concat(tags, coalesce(g.areas, []::VARCHAR[])) AS tags
  FROM (SELECT *, CASE WHEN {IN_BOX_SQL} THEN {geohash_sql('latitude', 'longitude')} END AS cell
        FROM (SELECT *, {java_double_sql('"long"')} AS latitude, {java_double_sql('lat')} AS longitude
              FROM ({tagged_rows_sql(source)}))) t
  LEFT JOIN geo_cells g ON t.cell = g.geohash
"""
    return f"""
SELECT user_key, tag, count(*) AS weight FROM (SELECT user_key, unnest(tags) AS tag FROM ({all_tags}))
GROUP BY user_key, tag
"""


USER_TAG_PROFILES_SQL = user_tag_profiles_sql()
# What the streaming profile job converges to: the same profiles over the ingested raw lines.
STREAM_USER_PROFILES_SQL = user_tag_profiles_sql(f"({INGEST_LOG_LINES_SQL})")
TAG_REACH_SQL = f"""
SELECT tag, count(CASE WHEN user_key <> '其他' THEN 1 END) AS users, CAST(sum(weight) AS BIGINT) AS total_weight
FROM ({USER_TAG_PROFILES_SQL}) GROUP BY tag
"""
TOP_TAGS_PER_USER_SQL = f"""
SELECT user_key, CAST(rank AS INTEGER) AS rank, tag, weight
FROM (SELECT *, row_number() OVER (PARTITION BY user_key ORDER BY weight DESC, tag) AS rank
      FROM ({USER_TAG_PROFILES_SQL}))
WHERE rank <= 5
"""
_SEGMENT_TAGS_SQL = ", ".join("'" + t + "'" for t in DEFAULT_SEGMENT_TAGS)
AUDIENCE_SEGMENT_SQL = f"""
SELECT user_key, CAST(sum(weight) AS BIGINT) AS weight FROM ({USER_TAG_PROFILES_SQL})
WHERE tag IN ({_SEGMENT_TAGS_SQL}) AND weight >= 1 AND user_key <> '其他'
GROUP BY user_key HAVING count(*) = {len(DEFAULT_SEGMENT_TAGS)}
"""
WEEKLY_PROFILES_FROM_STORE_SQL = """
SELECT user_key, tag, CAST(sum(w) AS BIGINT) AS weight, CAST(count(DISTINCT day) AS INTEGER) AS days
FROM (SELECT user_key, day, regexp_extract(p, '^(.*),[0-9]+$', 1) AS tag,
             CAST(regexp_extract(p, ',([0-9]+)$', 1) AS BIGINT) AS w
      FROM (SELECT user_key, day, unnest(string_split(substr(tags, 2, length(tags) - 2), '),(')) AS p
            FROM profile_store WHERE day BETWEEN '2026-03-01' AND '2026-03-07'))
GROUP BY user_key, tag
"""


def advertiser_interest() -> Column:
    """The row's advertiser as a weighted tag: 3 for a click, 1 for an impression."""
    flags = sql_conditions()
    weight = F.when(flags["clicks"], 3).when(flags["impressions"], 1).cast("long")
    pair = F.struct(F.concat(F.lit("AV"), F.col("advertisersid").cast("string")).alias("tag"), weight.alias("weight"))
    return F.when(weight.isNotNull(), F.array(pair))


def custom_tagger_profiles(spark: SparkSession, base_dir: str, tagger: Column | None = None) -> DataFrame:
    """User profiles with the weighted tags of the caller's tagger added, by default advertiser interest."""
    records = row_tags(_log(spark, base_dir), _catalogue(spark, base_dir), _cells(spark, base_dir),
                       weighted_tagger=advertiser_interest() if tagger is None else tagger)
    return sum_tags(records, ["user_key"])


def profile_store_retention(spark: SparkSession, base_dir: str, cutoff: str = "2026-03-01") -> DataFrame:
    """The profile store without days before ``cutoff``.

    A working copy is written with a folder for each day, and the folders of old
    days are removed; those of kept days are not touched.
    """
    store = f"{run_dir(spark, 'profile_store_retention')}/store"
    read_table(spark, base_dir, "profile_store").select("user_key", "tags", "day").write.partitionBy("day").parquet(store)
    copy = spark.read.schema(PROFILE_STORE_SCHEMA).parquet(store)
    for row in copy.where(F.col("day") < cutoff).select("day").distinct().collect():
        remove_own_dir(spark, f"{store}/day={row['day']}")
    return spark.read.schema(PROFILE_STORE_SCHEMA).parquet(store).select("user_key", "day", "tags")
