"""Rows added to a stored table once, whatever was added before. All rows are made up for these tests."""

from __future__ import annotations

import os
from collections import Counter

from adlens import workspace
from adlens.operators.appending import append_new
from adlens.operators.erasure import read_store
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

SCHEMA = StructType([StructField("name", StringType()), StructField("price", DoubleType()), StructField("day", StringType())])
NAN = float("nan")
STORED = [("a", 0.0, "d1"), ("a", 0.0, "d1"), (None, 1.0, "d1"), ("b", NAN, None), ("c", 1.0, "d2")]
# Equal to stored rows are the first four; of the others one each is new.
FEED = [("a", -0.0, "d1"), ("b", NAN, None), ("c", 1.0, "d2"), (None, 1.0, "d1"),
        ("", 1.0, "d1"), ("b", None, None), ("b", None, None), ("A", 0.0, "d3"), ("a ", 0.0, "d3"), *[("hot", 2.0, "d3")] * 500]
NEW = [("", 1.0, "d1"), ("b", None, None), ("A", 0.0, "d3"), ("a ", 0.0, "d3"), ("hot", 2.0, "d3")]


def rows(spark, store):
    return Counter(map(repr, map(tuple, read_store(spark, store, SCHEMA).collect())))


def files(store):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(store) for f in names
            if f.endswith(".parquet")}


def test_each_missing_row_is_added_once(spark, scratch):
    store, feed = f"{scratch}/store", spark.createDataFrame(FEED, SCHEMA)
    spark.createDataFrame(STORED, SCHEMA).write.partitionBy("day").parquet(store)
    old = files(store)
    counts = {tuple(r) for r in append_new(spark, store, SCHEMA, feed, f"{scratch}/a").collect()}
    assert counts == {("d1", 3, 1, 2), ("d2", 1, 0, 1), ("d3", 0, 3, 499), (None, 1, 1, 2)}
    assert rows(spark, store) == Counter(map(repr, STORED + NEW))
    after = files(store)
    assert old.items() <= after.items() and not any("day=d2" in f for f in after.keys() - old.keys())

    again = {tuple(r) for r in append_new(spark, store, SCHEMA, feed, f"{scratch}/b").collect()}
    assert again == {("d1", 4, 0, 3), ("d2", 1, 0, 1), ("d3", 3, 0, 502), (None, 2, 0, 3)}
    assert files(store) == after

    # A run that broke off had added only some of the files.
    for f in [f for f in after if "day=d3" in f]:
        os.remove(f)
    append_new(spark, store, SCHEMA, feed, f"{scratch}/c")
    assert rows(spark, store) == Counter(map(repr, STORED + NEW))


def test_nothing_to_add_and_nothing_stored(spark, scratch):
    store = f"{scratch}/store"
    none = spark.createDataFrame([], SCHEMA)
    none.write.partitionBy("day").parquet(store)
    assert append_new(spark, store, SCHEMA, none, f"{scratch}/a").count() == 0
    assert [tuple(r) for r in append_new(spark, store, SCHEMA, spark.createDataFrame(FEED[:1], SCHEMA), f"{scratch}/b").collect()] == [("d1", 0, 1, 0)]


def test_rows_are_written_by_day_without_sorting(spark, scratch, monkeypatch):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before, days = spark.conf.get(name), [f"d{i % 5}" for i in range(50)]
    feed = spark.createDataFrame([(str(i), 1.0, d) for i, d in enumerate(days)], SCHEMA).coalesce(1)
    for open_days in (2, 5):  # rows of further days are sorted
        monkeypatch.setattr(workspace, "OPEN_DAYS", open_days)
        workspace.write_by_day(feed, f"{scratch}/{open_days}")
        assert rows(spark, f"{scratch}/{open_days}") == Counter(map(repr, map(tuple, feed.collect())))
    assert spark.conf.get(name) == before
