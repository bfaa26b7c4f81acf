"""Audience jobs: users grouped by similar profiles, and tags that go together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.ids import NO_ID_KEY
from adlens.operators import audiences as A
from adlens.plans.profiles import USER_TAG_PROFILES_SQL, user_tag_profiles
from adlens.workspace import run_dir


def _known_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_tag_profiles(spark, base_dir).where(F.col("user_key") != NO_ID_KEY)


def audience_clusters(spark: SparkSession, base_dir: str, k: int = 8) -> DataFrame:
    """Users in ``k`` groups with similar tag profiles, for campaigns that don't choose tags by hand."""
    return A.clusters(_known_users(spark, base_dir), k, run_dir(spark, "audience_clusters"))


def tag_affinity(spark: SparkSession, base_dir: str, percent: float = 1) -> DataFrame:
    """Tags that the same users carry, and how far above chance, for pairs that ``percent`` percent of users have."""
    return A.tag_pairs(_known_users(spark, base_dir), percent, run_dir(spark, "tag_affinity"))


TAG_AFFINITY_SQL = f"""
WITH p AS MATERIALIZED (SELECT user_key, tag FROM ({USER_TAG_PROFILES_SQL}) WHERE user_key <> '其他'),
     n AS (SELECT count(DISTINCT user_key) AS n FROM p),
     t AS (SELECT tag, count(*) AS users FROM p GROUP BY tag)
SELECT a.tag AS tag_a, b.tag AS tag_b, any_value(ta.users) AS users_a, any_value(tb.users) AS users_b, count(*) AS users,
       count(*)::DOUBLE * any_value(n.n) / (any_value(ta.users)::DOUBLE * any_value(tb.users)) AS lift
FROM p a JOIN p b ON a.user_key = b.user_key AND a.tag < b.tag JOIN t ta ON ta.tag = a.tag JOIN t tb ON tb.tag = b.tag, n
GROUP BY a.tag, b.tag HAVING count(*) * 100 >= any_value(n.n)
"""
