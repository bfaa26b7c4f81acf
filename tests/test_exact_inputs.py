"""Small inputs, made up for these tests, with results written out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adlens.functions.funnel import live_metric_aggregates
from adlens.functions.schema import AD_LOG_SCHEMA
from adlens.functions.geocode import parse_body, status_code
from adlens.functions.time import hour_start, wall_clock
from adlens.operators.profiles import profiles_over_days
from adlens.operators.tags import row_tags, sum_tags
from adlens.operators import profiles as profile_operators
from adlens.plans import profiles, reports
from adlens.workspace import read_table


def test_only_whole_documents_parse(spark):
    bodies = ['{"status":"1"}', ' {"status":1} \n', '{"status":"1"} x', '{"status":"1"}{"a":2}', '{"status":"1\\n"}',
              '[1],[2', '1,"end of document"', "", None, '{"status":']
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    got = rows.select("i", parse_body("body").alias("d")).select("i", F.col("d").isNotNull().alias("ok"), status_code("d").alias("s"))
    want = [(True, 1), (True, 1), (False, None), (False, None), (True, None), (False, None), (False, None), (False, None),
            (False, None), (False, None)]
    assert [(r.ok, r.s) for r in got.orderBy("i").collect()] == want


def test_wall_clock_is_exact_and_free_of_zones(spark):
    texts = ["2026-03-08 02:30:00", "2026-03-08 03:30:00", "2026-03-08 02:30:00\n", "2026-02-30 00:00:00", "2026/03/08 02:30:00"]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # clocks there skip 02:00 to 03:00 that day
    try:
        rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
        got = [r.h for r in rows.select("i", hour_start(wall_clock("t")).alias("h")).orderBy("i").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [dt.datetime(2026, 3, 8, 2), dt.datetime(2026, 3, 8, 3), None, None, None]


def test_stored_pairs_may_hold_line_breaks(spark):
    store = spark.createDataFrame([("u", "2026-03-01", "(LNa\nb,2),(c,1)"), ("u", "2026-03-02", "(c,4)")],
                                  "user_key string, day string, tags string")
    got = {(r.tag, r.weight, r.days) for r in profiles_over_days(store, "2026-03-01", "2026-03-02").collect()}
    assert got == {("LNa\nb", 2, 1), ("c", 5, 2)}


def test_totals_of_an_empty_log_are_zero(spark, data_root):
    log = read_table(spark, f"{data_root}/sf0.001", "ad_events").limit(0)
    assert set(log.agg(*live_metric_aggregates()).first()) == {0}


def test_weighted_tagger_adds_to_profiles(spark, data_root):
    base = f"{data_root}/sf0.001"
    log = read_table(spark, base, "ad_events")
    catalogue = spark.createDataFrame([], "appid string, appname string")
    pair = F.array(F.struct(F.lit("mine").alias("tag"), F.lit(3).cast("long").alias("weight")))
    plain = {tuple(r) for r in sum_tags(row_tags(log, catalogue), ["user_key"]).collect()}
    with_own = {tuple(r) for r in sum_tags(row_tags(log, catalogue, weighted_tagger=pair), ["user_key"]).collect()}
    extra = with_own - plain
    assert plain <= with_own and {t for _, t, _ in extra} == {"mine"}
    assert sum(w for _, _, w in extra) == 3 * log.count()


@pytest.mark.parametrize(("cutoff", "kept"), [("2026-03-01", True), ("9999", False)])
def test_retention_removes_whole_days(spark, data_root, cutoff, kept):
    base = f"{data_root}/sf0.001"
    before = {tuple(r) for r in read_table(spark, base, "profile_store").select("user_key", "day", "tags").collect()}
    after = {tuple(r) for r in profiles.profile_store_retention(spark, base, cutoff).collect()}
    assert after == {r for r in before if r[1] >= cutoff} and bool(after) == kept


def test_jdbc_gets_exactly_the_counts(spark, data_root, monkeypatch):
    seen = []
    monkeypatch.setattr(reports, "append_jdbc", lambda rows, *a: seen.append(rows))
    got = reports.region_counts_to_jdbc(spark, f"{data_root}/sf0.001")
    assert seen[0].columns == ["provincename", "cityname", "ct"] and got.count() == seen[0].count()


def ad_log(spark, folder, rows):
    """An ad log of made-up rows in ``folder``; columns not named are empty or 0."""
    empty = {"string": "", "int": 0, "double": 0.0}
    full = [tuple(r.get(f.name, empty[f.dataType.simpleString()]) for f in AD_LOG_SCHEMA.fields) for r in rows]
    spark.createDataFrame(full, AD_LOG_SCHEMA).write.parquet(f"{folder}/ad_events.parquet")


def test_audiences_and_top_tags(spark):
    rows = [("a", "x", 2), ("a", "y", 2), ("a", "z", 5), ("b", "x", 1), ("b", "y", 0), ("其他", "x", 9), ("其他", "y", 9)]
    weights = spark.createDataFrame(rows, "user_key string, tag string, weight long")
    assert [tuple(r) for r in profile_operators.audience_segment(weights, ["x", "y"]).collect()] == [("a", 4)]
    top = profile_operators.top_tags_per_user(weights.where("user_key = 'a'"), 2).orderBy("rank").collect()
    assert [tuple(r) for r in top] == [("a", 1, "z", 5), ("a", 2, "x", 2)]
