"""Visits and click-through over a feed that arrives in parts, with a restart. The log lines are made up for these tests."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from adlens.functions.schema import AD_LOG_COLUMNS, LOG_LINE_SCHEMA
from adlens.streaming import activity

START = datetime(2026, 3, 1, 12)


def line(minutes, session="s", mode=2, order=7, imei="1", **more):
    values = {"sessionid": session, "requestmode": mode, "iseffective": 1, "adorderid": order, "imei": imei, "mediatype": 1,
              "requestdate": (START + timedelta(minutes=minutes)).strftime("%Y-%m-%d %H:%M:%S")} | more
    return ",".join(str(values.get(c, "")) for c in AD_LOG_COLUMNS)


def arrive(spark, landing, first_no, rows):
    """``rows``: minutes after the start at which a line arrives, and the line."""
    lines = [(first_no + i, "f", START + timedelta(minutes=m), text) for i, (m, text) in enumerate(rows)]
    spark.createDataFrame(lines, LOG_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_visits_join_and_close(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    arrive(spark, landing, 0, [
        (0, line(0)), (1, line(0)), (29, line(29, mode=3)), (59, line(59)), (89, line(88)),
        (90, line(0, imei="2")), (91, line(40, imei="2")), (92, line(5, imei="")), (93, line(95)), (94, "short,line")])
    activity.run_user_visits(spark, landing, out)
    assert activity.published_user_visits(spark, out).count() == 0
    # Late, but on time: it joins two visits. The other one comes after 48 hours, and one has no time.
    arrive(spark, landing, 20, [(2879, line(20, imei="2")), (2881, line(0, imei="3")), (2882, line(0, imei="4", requestdate="soon"))])
    activity.run_user_visits(spark, landing, out)
    activity.write_heartbeat(spark, landing, START + timedelta(days=9))
    activity.run_user_visits(spark, landing, out)
    at = lambda m: START + timedelta(minutes=m)
    got = {tuple(r) for r in activity.published_user_visits(spark, out).collect()}
    assert got == {("IM1", at(0), at(29), 2, 1), ("IM1", at(59), at(88), 2, 0), ("IM2", at(0), at(40), 3, 0)}
    assert {r.line_no for r in activity.published_late_lines(spark, out).collect()} == {8, 21, 22}


def test_clicks_find_their_impression_across_a_restart(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    arrive(spark, landing, 0, [
        (0, line(0, "a")), (1, line(0, "a")), (2, line(1, "a")), (3, line(0, "b")), (4, line(0, "c", order=0)), (5, line(4, "d", mode=3))])
    activity.run_click_through(spark, landing, out)
    arrive(spark, landing, 20, [
        (70, line(60, "a", mode=3)), (71, line(61, "b", mode=3)), (72, line(5, "c", mode=3, order=0)), (73, line(64, "d")), (74, line(6, "c", mode=3, order=0))])
    activity.run_click_through(spark, landing, out)
    got = {tuple(r) for r in activity.published_click_through(spark, out).collect()}
    assert got == {(START, 7, 3, 2, 2 / 3), (START, 0, 1, 1, 1.0), (START + timedelta(hours=1), 7, 1, 1, 1.0)}


def test_a_join_keeps_one_store_in_each_partition(spark, scratch):
    """Every further store adds files to the checkpoint with each batch."""
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    arrive(spark, landing, 0, [(0, line(0)), (1, line(1, mode=3))])
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    activity.run_click_through(spark, landing, out)
    state = f"{out}/checkpoint/state/0"
    parts = [p for p in os.listdir(state) if p.isdigit()]
    assert parts and all(any(f.endswith((".changelog", ".zip")) for f in os.listdir(f"{state}/{p}")) for p in parts)
    assert not [d for d, _, _ in os.walk(state) if "keyToNumValues" in d]
    assert spark.conf.get(name, None) == before
