"""Sinks: text report layouts, partitioned JSON, the day-partitioned profile store and table replacement."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from adlens.functions.funnel import FUNNEL_METRICS
from adlens.plans import profiles, reports
from adlens.workspace import read_table


def _report(spark):
    """A made-up two-row report, one row with a NULL and an empty key."""
    vals = [1, 0, 0, 2, 1, 3, 1, 2.5, 10000000.0]
    return spark.createDataFrame([("P", "C", *vals), (None, "", *vals)],
                                 "p string, c string, " + ", ".join(
                                     f"{m} {'double' if m in ('spend', 'cost') else 'bigint'}" for m in FUNNEL_METRICS))


def test_published_reports_write_text(spark, data_root, scratch):
    out = os.path.join(scratch, "region")
    rep = reports.region_funnel_report(spark, f"{data_root}/sf0.001", out_dir=out)
    lines = spark.read.text(os.path.join(out, "text")).collect()
    assert len(lines) == rep.count()
    assert all(r.value.startswith("(") and r.value.count(",") >= 10 for r in lines)


def test_daily_profile_upsert_is_repeatable(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    store = os.path.join(scratch, "store")
    read_table(spark, base, "profile_store").select("user_key", "tags", "day").write.partitionBy("day").parquet(store)
    first = sorted(map(tuple, profiles.daily_profile_upsert(spark, base, "2026-03-03", store_dir=store).collect()))
    second = sorted(map(tuple, profiles.daily_profile_upsert(spark, base, "2026-03-03", store_dir=store).collect()))
    assert first == second
    original = read_table(spark, base, "profile_store")
    other_days = sorted(map(tuple, original.where(F.col("day") != "2026-03-03").select("user_key", "day", "tags").collect()))
    assert [r for r in first if r[1] != "2026-03-03"] == other_days
