"""Jobs without reference SQL, checked against plain-Python versions of the same computation."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adlens.functions.geo import geohash
from adlens.functions.text import java_double, java_int
from adlens.functions.schema import AD_LOG_SCHEMA
from adlens.operators.identity import placeholder_merges, unified_profiles
from adlens.plans import identity, profiles
from adlens.plans.profiles import lookalike_scores
from adlens.sources.app_dictionary import load_catalogue
from adlens.workspace import read_table

_BASE32 = "0123456789bcdefghjkmnpqrstuvwxyz"


def bisection_geohash(lat: float, lon: float, precision: int = 6) -> str:
    """Geohash by repeated interval halving, longitude first."""
    lat_lo, lat_hi, lon_lo, lon_hi = -90.0, 90.0, -180.0, 180.0
    bits, out, even = [], [], True
    while len(out) < precision:
        if even:
            mid = (lon_lo + lon_hi) / 2
            bits.append(1 if lon >= mid else 0)
            lon_lo, lon_hi = (mid, lon_hi) if lon >= mid else (lon_lo, mid)
        else:
            mid = (lat_lo + lat_hi) / 2
            bits.append(1 if lat >= mid else 0)
            lat_lo, lat_hi = (mid, lat_hi) if lat >= mid else (lat_lo, mid)
        even = not even
        if len(bits) == 5:
            out.append(_BASE32[int("".join(map(str, bits)), 2)])
            bits = []
    return "".join(out)


# Coordinates as the feed writes them, with six decimals. Values within about 1e-14 of a
# cell edge (such as 134.99999999999997, where lon + 180 rounds to 315.0 exactly) can fall
# on either side depending on whether 180 is added first; six-decimal points never do.
_COORDINATE = st.tuples(st.floats(3, 54).map(lambda v: round(v, 6)), st.floats(73, 135).map(lambda v: round(v, 6)))


@settings(max_examples=5, deadline=None)
@given(st.lists(_COORDINATE, min_size=1, max_size=200))
def test_geohash_matches_bisection(spark, points):
    df = spark.createDataFrame(points, "lat double, lon double").select("lat", "lon", geohash("lat", "lon").alias("g"))
    for r in df.collect():
        assert r.g == bisection_geohash(r.lat, r.lon)


def test_lookalike_scores_match_cosine_similarity(spark):
    # Made-up profiles: two seeds and four candidates.
    rows = [("s1", "a", 3), ("s1", "b", 1), ("s2", "a", 1), ("s2", "c", 2),
            ("u1", "a", 2), ("u1", "b", 1), ("u2", "c", 5), ("u3", "d", 4), ("u4", "a", 1), ("u4", "d", 1),
            ("其他", "a", 9)]
    prof = spark.createDataFrame(rows, "user_key string, tag string, weight bigint")
    seeds = spark.createDataFrame([("s1",), ("s2",)], "user_key string")
    got = {r.user_key: r.score for r in lookalike_scores(prof, seeds).collect()}

    vec = defaultdict(dict)
    for u, t, w in rows:
        if u != "其他":
            vec[u][t] = float(w)
    unit = {u: {t: w / math.sqrt(sum(x * x for x in v.values())) for t, w in v.items()} for u, v in vec.items()}
    centroid = defaultdict(float)
    for s in ("s1", "s2"):
        for t, w in unit[s].items():
            centroid[t] += w / 2
    cn = math.sqrt(sum(c * c for c in centroid.values()))
    want = {u: sum(w * centroid.get(t, 0.0) for t, w in unit[u].items()) / cn
            for u in unit if u not in ("s1", "s2") and any(t in centroid for t in unit[u])}
    assert set(got) == set(want)
    for u, score in want.items():
        assert got[u] == pytest.approx(score)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_contact_group_members(spark, data_root, sf):
    base = f"{data_root}/{sf}"
    labels = {r.id: r.component for r in identity.contact_components(spark, base).collect()}
    groups = defaultdict(list)
    for r in read_table(spark, base, "contacts").collect():
        groups[labels[r.id]].append((r.id, r.name, r.age))
    got = {r.component: (r.size, [tuple(m) for m in r.members]) for r in identity.contact_group_members(spark, base).collect()}
    assert got == {c: (len(m), sorted(m)) for c, m in groups.items()}


def test_upserted_day_holds_formatted_unified_profiles(spark, data_root, scratch):
    base, day = f"{data_root}/sf0.001", "2026-03-02"
    store = f"{scratch}/store"
    read_table(spark, base, "profile_store").select("user_key", "tags", "day").write.partitionBy("day").parquet(store)
    result = profiles.daily_profile_upsert(spark, base, day, store_dir=store)
    log = read_table(spark, base, "ad_events").where(F.col("requestdate").startswith(day))
    pairs = unified_profiles(log, load_catalogue(read_table(spark, base, "app_dictionary"))).collect()
    texts = defaultdict(list)
    for r in pairs:
        texts[r.user_key].append(f"({r.tag},{r.weight})")
    want = {u: ",".join(sorted(v, key=lambda s: s.encode("utf-8"))) for u, v in texts.items()}
    got = {r.user_key: r.tags for r in result.where(F.col("day") == day).collect()}
    assert want and all(got[u] == t for u, t in want.items())


def java_parse_int(s: str | None) -> int:
    """Integer.parseInt with ASCII digits, 0 when it would throw."""
    if not s:
        return 0
    body = s[1:] if s[0] in "+-" else s
    if not body or any(ch not in "0123456789" for ch in body):
        return 0
    v = int(s)
    return v if -(2**31) <= v < 2**31 else 0


def java_parse_double(s: str | None) -> float:
    """Double.parseDouble for decimal text, 0.0 when it would throw."""
    if s is None:
        return 0.0
    lo, hi = 0, len(s)
    while lo < hi and s[lo] <= " ":
        lo += 1
    while hi > lo and s[hi - 1] <= " ":
        hi -= 1
    t = s[lo:hi]
    sign, body = ("-", t[1:]) if t[:1] == "-" else ("", t[1:] if t[:1] == "+" else t)
    if body == "NaN":
        return float("nan")
    if body == "Infinity":
        return float(sign + "inf")
    if body[-1:] in ("f", "F", "d", "D"):
        body = body[:-1]
    mantissa, _, exponent = body.partition("e") if "e" in body else body.partition("E")
    whole, dot, frac = mantissa.partition(".")
    digits_ok = all(ch.isdigit() and ch.isascii() for ch in whole + frac) and (whole + frac) != ""
    exp_body = exponent[1:] if exponent[:1] in ("+", "-") else exponent
    exp_ok = ("e" not in body and "E" not in body) or (exp_body != "" and all(c in "0123456789" for c in exp_body))
    if not digits_ok or not exp_ok or mantissa.count(".") > 1:
        return 0.0
    return float(sign + body)


_NUMBER_TEXT = st.text(alphabet="0123456789+-.eEfFdDNaInfity \t", max_size=9)


@settings(max_examples=5, deadline=None)
@given(st.lists(_NUMBER_TEXT, min_size=1, max_size=300))
def test_number_parsing_matches_java_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for r in df.select("s", java_int("s").alias("i"), java_double("s").alias("d")).collect():
        assert r.i == java_parse_int(r.s), r.s
        want = java_parse_double(r.s)
        assert (r.d == want) or (math.isnan(r.d) and math.isnan(want)), r.s



def test_placeholder_merges_split_on_hubs(spark):
    # Made-up device ids: "P" is a shared placeholder linking three otherwise separate people.
    id_rows = [{"imei": "a", "mac": "b"}, {"mac": "b", "idfa": "P"}, {"idfa": "P", "openudid": "c"},
               {"openudid": "c", "androidid": "d"}, {"idfa": "P", "imeimd5": "e"}, {"imei": "x", "mac": "y"}]
    defaults = {"string": "", "int": 0, "double": 0.0}
    full = []
    for r in id_rows:
        row = {f.name: defaults[f.dataType.simpleString()] for f in AD_LOG_SCHEMA.fields}
        row.update(r)
        full.append(tuple(row[f.name] for f in AD_LOG_SCHEMA.fields))
    log = spark.createDataFrame(full, AD_LOG_SCHEMA)
    got = [tuple(r) for r in placeholder_merges(log, k=2).collect()]
    assert got == [("ADd", 6, 3, 1)]
