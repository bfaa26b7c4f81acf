"""Streaming jobs over a landing folder: several batches, a restart, and agreement with the batch jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from adlens.functions.funnel import FUNNEL_METRICS
from adlens.functions.time import wall_clock
from adlens.operators.funnel import funnel_report
from adlens.operators.profiles import user_tag_profiles
from adlens.sources.app_dictionary import load_catalogue
from adlens.sources.log_lines import first_deliveries, ingest_lines
from adlens.streaming import jobs
from adlens.workspace import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def feed(spark, data_root, scratch):
    """The sf0.001 raw lines split into three files that arrive one after another."""
    lines = read_table(spark, f"{data_root}/sf0.001", "log_lines")
    landing = os.path.join(scratch, "landing")
    parts = lines.withColumn("_part", F.col("line_no") % 3)
    for p in range(3):
        parts.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(landing)
    return lines, landing


def test_region_funnel_stream_equals_batch(spark, feed, scratch):
    lines, landing = feed
    out = os.path.join(scratch, "region")
    jobs.run_region_funnel(spark, landing, out, max_files_per_trigger=1)
    got = jobs.published_region_funnel(spark, out)
    want = funnel_report(ingest_lines(lines), ["provincename", "cityname"])
    assert _rows(got) == _rows(want)
    assert spark.read.parquet(f"{out}/reports").select("batch_id").distinct().count() == 3


def test_restart_neither_loses_nor_repeats_lines(spark, data_root, scratch):
    lines = read_table(spark, f"{data_root}/sf0.001", "log_lines")
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    first, second = lines.where(F.col("line_no") % 2 == 0), lines.where(F.col("line_no") % 2 == 1)
    first.coalesce(1).write.parquet(landing)
    jobs.run_region_funnel(spark, landing, out)
    jobs.run_dedup_lines(spark, landing, os.path.join(out, "dedup"))
    second.coalesce(1).write.mode("append").parquet(landing)
    jobs.run_region_funnel(spark, landing, out)
    jobs.run_region_funnel(spark, landing, out)  # nothing new: no change
    jobs.run_dedup_lines(spark, landing, os.path.join(out, "dedup"))
    want = funnel_report(ingest_lines(lines), ["provincename", "cityname"])
    assert _rows(jobs.published_region_funnel(spark, out)) == _rows(want)
    firsts = first_deliveries(lines).select("first_line_no", "line")
    assert _rows(jobs.published_first_lines(spark, os.path.join(out, "dedup"))) == _rows(firsts)


def test_dedup_stream_keeps_first_arrival(spark, feed, scratch):
    lines, landing = feed
    out = os.path.join(scratch, "dedup")
    jobs.run_dedup_lines(spark, landing, out, max_files_per_trigger=1)
    want = first_deliveries(lines).select("first_line_no", "line")
    assert _rows(jobs.published_first_lines(spark, out)) == _rows(want)
    # A batch without its completion mark is still being written.
    spark.createDataFrame([("half written", 0)], jobs.FIRST_LINES_SCHEMA).write.parquet(f"{out}/updates/batch_id=9")
    os.remove(f"{out}/updates/batch_id=9/_SUCCESS")
    assert _rows(jobs.published_first_lines(spark, out)) == _rows(want)


def test_each_line_text_is_published_once(spark, data_root, scratch):
    """Lines that come in order, then all of them again, with a restart in between."""
    lines = read_table(spark, f"{data_root}/sf0.001", "log_lines")
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "dedup")
    cut = lines.agg(F.expr("percentile(line_no, 0.5)")).first()[0]
    again = lines.withColumn("line_no", F.col("line_no") + 10_000_000)
    for part in (lines.where(F.col("line_no") <= cut), lines.where(F.col("line_no") > cut), again):
        part.coalesce(1).write.mode("append").parquet(landing)
        jobs.run_dedup_lines(spark, landing, out)
    want = first_deliveries(lines).select("first_line_no", "line")
    assert _rows(spark.read.parquet(f"{out}/updates").select("first_line_no", "line")) == _rows(want)


def test_user_profile_stream_equals_batch(spark, data_root, feed, scratch):
    lines, landing = feed
    base = f"{data_root}/sf0.001"
    catalogue = load_catalogue(read_table(spark, base, "app_dictionary"))
    cache = read_table(spark, base, "geo_cells")
    out = os.path.join(scratch, "profiles")
    jobs.run_user_profiles(spark, landing, catalogue, cache, out, max_files_per_trigger=1)
    want = _rows(user_tag_profiles(ingest_lines(lines), catalogue, cache))
    assert _rows(jobs.published_user_profiles(spark, out)) == want
    jobs.compact_user_profiles(spark, out)
    assert _rows(spark.read.parquet(f"{out}/snapshots/batch_id=2")) == want
    assert _rows(jobs.published_user_profiles(spark, out)) == want
    lines.coalesce(1).write.mode("append").parquet(landing)  # every line once more
    jobs.run_user_profiles(spark, landing, catalogue, cache, out)
    assert _rows(jobs.published_user_profiles(spark, out)) == sorted(((u, t, 2 * w) for u, t, w in want), key=repr)


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_closed_hourly_windows_hold_exact_metrics(spark, data_root, scratch, zone):
    lines = read_table(spark, f"{data_root}/sf0.001", "log_lines")
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "hourly")
    lines.coalesce(1).write.parquet(landing)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        jobs.run_hourly_windows(spark, landing, out, lateness="2 hours")
        windows = jobs.published_hourly_windows(spark, out).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    rows = ingest_lines(lines).withColumn("hour", F.date_trunc("hour", wall_clock("requestdate")))
    batch = funnel_report(rows.where(F.col("hour").isNotNull()), ["hour"])
    got = {r.window_start: tuple(r)[2:] for r in windows}
    want = {r.hour: tuple(r)[1:] for r in batch.collect()}
    assert got, "some windows close within one batch"
    for start, metrics in got.items():
        assert metrics == want[start]


def test_windows_and_corrections_add_up(spark, data_root, scratch):
    """Files in the order of arrival: nearly all lines reach their window, and the rest are reported."""
    lines = read_table(spark, f"{data_root}/sf0.01", "log_lines")
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "hourly")
    count = lines.count()
    for i in range(5):
        part = lines.where(F.floor((F.col("line_no") - 1) * 5 / count) == i)
        part.coalesce(1).sortWithinPartitions("line_no").write.mode("append").parquet(landing)
    jobs.run_hourly_windows(spark, landing, out, max_files_per_trigger=1)
    landed = spark.read.parquet(landing)
    rows = ingest_lines(landed).withColumn("hour", F.date_trunc("hour", wall_clock("requestdate")))
    exact = {r.hour: tuple(r)[1:] for r in funnel_report(rows.where("hour IS NOT NULL"), ["hour"]).collect()}
    windows = {r.window_start: tuple(r)[2:] for r in jobs.published_hourly_windows(spark, out).collect()}
    missed = {r.hour: tuple(r)[1:] for r in jobs.hourly_corrections(spark, landing, out).collect()}
    none = (0,) * len(FUNNEL_METRICS)
    closed = [h for h in exact if h <= max(windows)]
    assert len(windows) >= 0.8 * len(exact)
    for hour in closed:
        total = [a + b for a, b in zip(windows.get(hour, none), missed.get(hour, none), strict=True)]
        assert total == pytest.approx(exact[hour]), hour
    assert sum(m[0] for m in missed.values()) <= 0.1 * sum(exact[h][0] for h in closed)
