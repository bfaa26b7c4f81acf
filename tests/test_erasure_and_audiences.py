"""Erasure from stored tables, audience clusters and person labels over several days. All rows are made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from adlens.operators import audiences, erasure, identity
from adlens.plans import audiences as jobs, erasure as plans
from adlens.plans.profiles import user_tag_profiles
from adlens.streaming import erasure as live
from adlens.workspace import cut_lineage

STORE = StructType([StructField(c, StringType()) for c in ("user_key", "tags", "day")])
ROWS = [
    ("IM1", "(K,2)", "d1"), ("IM1", "(K,2)", "d1"), ("IM2", "(IM3,0),(K a,b,7)", "d1"), ("IM2", "(IM3,5)", "d2"),
    ("IM4", "(K,1)", None), ("IM5", "(K,1)", "d3"), ("im1", "(K,1)", "d3"),
]


def files(store):
    return {os.path.join(d, f): hashlib.md5(open(os.path.join(d, f), "rb").read()).hexdigest()
            for d, _, names in os.walk(store) for f in names if f.endswith(".parquet")}


def stored(spark, store):
    return Counter(map(tuple, erasure.read_store(spark, store, STORE).collect()))


@pytest.fixture()
def store(spark, scratch):
    path = f"{scratch}/store"
    spark.createDataFrame(ROWS, STORE).write.partitionBy("day").parquet(path)
    return path


def erase(spark, store, ids, staging):
    requests = spark.createDataFrame([(i,) for i in ids], "id string")
    erasure.erase(spark, store, STORE, erasure.profile_ids(), requests, staging)


def test_only_days_with_requested_ids_are_rewritten(spark, store, scratch):
    before = files(store)
    erase(spark, store, ["IM3", "IM3", "IM4", "nobody", "IM1 ", None], f"{scratch}/a")
    assert stored(spark, store) == Counter(r for r in ROWS if r not in (ROWS[2], ROWS[4]))
    after = files(store)
    assert {f: h for f, h in before.items() if "day=d2/" in f or "day=d3/" in f}.items() <= after.items()
    erase(spark, store, ["IM3", "IM4"], f"{scratch}/b")
    assert files(store) == after
    erase(spark, store, [], f"{scratch}/c")
    assert files(store) == after


def test_erasure_that_broke_off_is_completed(spark, store, scratch):
    """The rewritten day vanished while it was being replaced; the same request brings its other rows back."""
    want = Counter(r for r in ROWS if r[0] != "IM2")
    erase(spark, store, ["IM2"], f"{scratch}/a")
    assert stored(spark, store) == want
    for f in [f for f in files(store) if "d1" in f]:
        os.remove(f)
    assert stored(spark, store) != want
    erase(spark, store, ["IM2"], f"{scratch}/a")
    assert stored(spark, store) == want


def test_moved_days_are_completed_and_leave_no_copy(spark, store, scratch, monkeypatch):
    """The run breaks off after the days were emptied and one of them was filled again; the next one fills the others."""
    want, real, calls = Counter(r for r in ROWS if r[0] not in ("IM2", "IM5", "IM4")), erasure.move_files, []
    requests = spark.createDataFrame([("IM2",), ("IM5",), ("IM4",)], "id string")

    def failing(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("made to fail between two days")
        real(*args)

    monkeypatch.setattr(erasure, "move_files", failing)
    with pytest.raises(RuntimeError, match="made to fail"):
        erasure.erase(spark, store, STORE, erasure.profile_ids(), requests, f"{scratch}/a", True)
    assert stored(spark, store) != want
    for _ in range(2):
        erasure.erase(spark, store, STORE, erasure.profile_ids(), requests, f"{scratch}/a", True)
        assert stored(spark, store) == want
    assert not files(f"{scratch}/a/rows")


def test_erased_rows_are_counted_by_day_when_they_are_found(spark, store, scratch):
    """Rows that arrive between two requests don't hide erased ones, and days are emptied whatever their names are."""
    late = [("IM9", "(K,1)", "d1"), ("IM9", "(K,1)", "a:b%2F c"), ("IM8", "(IM9,0),(IM1,0)", None)]
    before = cut_lineage(erasure.rows_per_day(erasure.read_store(spark, store, STORE)), scratch)
    erase(spark, store, ["IM1", "IM4", "IM2"], f"{scratch}/a")
    spark.createDataFrame(late, STORE).write.mode("append").partitionBy("day").parquet(store)
    erase(spark, store, ["IM1", "IM9"], f"{scratch}/b")
    erase(spark, store, ["IM1", "nobody", None], f"{scratch}/c")
    assert stored(spark, store) == Counter(ROWS[5:])
    lost = erasure.erased_per_day(spark, *[f"{scratch}/{x}/days" for x in "abc"])
    assert sorted(map(str, map(tuple, lost.collect()))) == sorted(map(str, [
        ("d1", 3), ("d2", 1), (None, 1), ("d1", 1), ("a:b%2F c", 1), (None, 1)]))
    got = {tuple(r) for r in erasure.account("store", before, lost).collect()}
    assert got == {("store", "d1", 3, 4), ("store", "d2", 1, 1), ("store", None, 1, 2), ("store", "d3", 2, 0)}


def test_requests_are_found_once_and_rows_that_stay_are_stored_once(spark, data_root, scratch, monkeypatch):
    base, seen = f"{data_root}/sf0.001", spark.sparkContext.accumulator(0)
    monkeypatch.setattr(plans, "run_dir", lambda *_: f"{scratch}/run")

    @F.udf("string")
    def found(i):
        seen.add(1)
        return i

    log = spark.read.parquet(f"{base}/ad_events.parquet").select(plans.all_user_ids().alias("ids")).where("size(ids) > 0")
    wanted = [log.first().ids[0], "nobody", None, "nobody"]
    asked = spark.createDataFrame([(i,) for i in wanted], "id string").select(found.asNondeterministic()("id").alias("id"))
    rows = plans.erase_user_data(spark, base, asked).collect()
    assert seen.value == len(wanted)
    assert sum(r.erased for r in rows if r.source == "ad_events") == log.where(F.array_contains("ids", wanted[0])).count() > 0
    assert not [f for f in files(f"{scratch}/run/staging") if "/rows/" in f]
    left = spark.read.schema(plans.LOG_SCHEMA).parquet(f"{scratch}/run/ad_events")
    assert left.count() == sum(r.rows - r.erased for r in rows if r.source == "ad_events")
    assert not left.where(F.array_contains(plans.all_user_ids(), wanted[0])).count()


def test_stores_that_nobody_asks_about_are_accounted_for(spark, data_root, scratch):
    base, source = f"{data_root}/sf0.001", f"{scratch}/requests"
    os.mkdir(source)
    rows = live.erase_user_data_stream(spark, base, source, f"{scratch}/run").collect()
    assert {r["source"] for r in rows} == {"ad_events", "profile_store"} and not any(r["erased"] for r in rows)
    assert sum(r["rows"] for r in rows if r["source"] == "ad_events") == spark.read.parquet(f"{base}/ad_events.parquet").count()


def test_requests_of_a_failed_batch_are_applied_again(spark, data_root, scratch, monkeypatch):
    base, source = f"{data_root}/sf0.001", f"{scratch}/requests"
    requests = spark.read.parquet(f"{base}/erasure_requests.parquet")
    for half in (0, 1):
        requests.where(F.pmod("request_id", F.lit(2)) == half).coalesce(1).write.mode("append").parquet(source)
    before = live.store_tables(spark, base, f"{scratch}/run")
    calls, real = [], live.erase

    def failing(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("made to fail between the two stores")
        real(*args)

    monkeypatch.setattr(live, "erase", failing)
    with pytest.raises(Exception, match="made to fail"):
        live.run_erasure(spark, source, f"{scratch}/run", 1)
    live.run_erasure(spark, source, f"{scratch}/run", 1)
    got = {tuple(r) for r in live.accounted(spark, f"{scratch}/run", before).collect()}
    monkeypatch.undo()
    whole = live.erase_user_data_stream(spark, base, source, f"{scratch}/whole")
    assert got == {tuple(r) for r in whole.collect()} and sum(r[3] for r in got) > 0


def test_clusters_are_tight_and_complete(spark, data_root):
    """Distances are taken between whole tag vectors, not the folded ones that the job compares."""
    base = f"{data_root}/sf0.01"
    rows = user_tag_profiles(spark, base).where("user_key <> '其他'").toPandas()
    segments = jobs.audience_clusters(spark, base).toPandas().set_index("user_key")["segment"]
    users, user = np.unique(rows["user_key"], return_inverse=True)
    x = np.zeros((len(users), rows["tag"].nunique()))
    x[user, np.unique(rows["tag"], return_inverse=True)[1]] = rows["weight"]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    own = segments[users].to_numpy()
    assert len(segments) == len(users) and set(own) == set(range(8))
    centres = np.stack([x[own == s].mean(axis=0) for s in range(8)])
    distance = ((x[:, None] - centres) ** 2).sum(axis=2)
    mine = distance[np.arange(len(x)), own]
    assert (mine <= distance.min(axis=1) + 1e-12).mean() >= 0.95
    assert mine.sum() <= 0.75 * ((x - x.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("users", [0, 1, 3, 12])
def test_clusters_of_few_users(spark, scratch, users):
    rows = [(f"u{i}", f"t{i % 6}", 1 + i) for i in range(users)]
    got = audiences.clusters(spark.createDataFrame(rows, "user_key string, tag string, weight long"), 6, scratch).collect()
    assert len(got) == users and len({r.segment for r in got}) == min(users, 6)


def test_affinity_of_small_profiles(spark, scratch):
    rng = random.Random(3)
    held = {f"u{i}": set(rng.sample(["a", "A", "b", "b ", "é", "z", *map(str, range(40))], rng.randint(1, 12))) for i in range(60)}
    rows = [(u, t, 1) for u, tags in held.items() for t in tags]
    got = {tuple(r) for r in audiences.tag_pairs(spark.createDataFrame(rows, "user_key string, tag string, weight long"), 10, scratch).collect()}
    n = Counter(t for tags in held.values() for t in tags)
    both = Counter((a, b) for tags in held.values() for a in tags for b in tags if a < b)
    assert got == {(a, b, n[a], n[b], c, c * 60.0 / (n[a] * n[b])) for (a, b), c in both.items() if c * 100 >= 10 * 60}


def test_folding_in_day_by_day_equals_one_run(spark, data_root):
    log = spark.read.parquet(f"{data_root}/sf0.001/ad_events.parquet")
    days = [str(date(2026, 3, 1) + timedelta(days=i)) for i in range(7)]
    used = log.where(F.substring("requestdate", 1, 10) < days[4])
    labels = identity.identity_labels(used)
    for day in [*days[4:], days[6]]:  # the last day twice
        today = log.where(F.substring("requestdate", 1, 10) == day)
        used = used.unionByName(today)
        folded = identity.fold_in(labels, identity.identity_edges(today))
        before = {r.id: r.component for r in labels.collect()}
        rows = folded.collect()
        assert {r.id: r.previous for r in rows if r.previous} == before
        assert {(r.id, r.component) for r in rows} == {tuple(r) for r in identity.identity_labels(used).select("id", "component").collect()}
        labels = folded.select("id", "component")


def test_rows_that_stay_are_not_shuffled(spark, scratch):
    """A stored file stays one file, in its order, wherever the erased rows stand in it."""
    store, n, gone = f"{scratch}/large", 70_000, {0, 1, 7, 32_766, 32_767, 32_768, 65_535, 65_536, 69_999}
    rows = spark.range(0, n, 1, 1).selectExpr("concat('IM', id) AS user_key", "'(K,1)' AS tags", "'d1' AS day")
    rows.write.partitionBy("day").parquet(store)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        erase(spark, store, [f"IM{i}" for i in gone], f"{scratch}/a")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(files(store)) == 1
    assert [r.user_key for r in erasure.read_store(spark, store, STORE).collect()] == [f"IM{i}" for i in range(n) if i not in gone]
