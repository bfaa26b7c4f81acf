"""The click model in a session that has observed a metric before. The log rows are made up for the test."""

from __future__ import annotations

from pyspark.sql import Observation
from pyspark.sql import functions as F

from adlens.plans.models import click_propensity_model


def test_scores_after_an_observed_metric(spark, scratch):
    text = {c: F.lit("x") for c in ("networkmannername", "ispname", "appid", "provincename")}
    numbers = {c: F.lit(1) for c in ("adspacetype", "devicetype", "client")}
    log = spark.range(64).select(
        F.concat(F.col("id").cast("string"), F.lower(F.hex(F.col("id") % 16))).alias("sessionid"),
        F.lit("2026-03-01 10:00:00").alias("requestdate"), *[v.alias(k) for k, v in (text | numbers).items()])
    shown, clicked = log.withColumn("requestmode", F.lit(2)), log.where("sessionid LIKE '1%'").withColumn("requestmode", F.lit(3))
    shown.unionByName(clicked).write.parquet(f"{scratch}/ad_events.parquet")
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    rows = click_propensity_model(spark, scratch).collect()
    assert len(rows) == 8 and all(0 < r.p_click < 1 for r in rows)
