"""Hand-worked cases for funnel indicators, taggers, ids, geohash cells and geocoder JSON."""

from __future__ import annotations

from pyspark.sql import Row
from pyspark.sql import functions as F

from adlens.functions import tags as TG
from adlens.functions.funnel import live_flag_columns, sql_flag_columns
from adlens.functions.geo import geohash
from adlens.functions.ids import all_user_ids, primary_user_key
from adlens.functions.schema import AD_LOG_SCHEMA
from adlens.operators import geo as GEO
from adlens.operators.identity import unified_profiles
from adlens.operators.profiles import user_tag_profiles
from adlens.operators.tags import row_tags
from adlens.sources.geocode import business_areas, parsed_responses, poi_rows

_DEFAULTS = {"string": "", "int": 0, "double": 0.0}


def log_rows(spark, rows: list[dict]):
    """Ad-log rows with every unlisted column at its blank default (test input, made up)."""
    full = []
    for r in rows:
        base = {f.name: _DEFAULTS[f.dataType.simpleString()] for f in AD_LOG_SCHEMA.fields}
        base.update(r)
        full.append(tuple(base[f.name] for f in AD_LOG_SCHEMA.fields))
    return spark.createDataFrame(full, AD_LOG_SCHEMA)


def test_live_and_alternative_request_flags(spark):
    cases = [(1, 1), (1, 2), (1, 3), (1, 4), (2, 3)]
    df = log_rows(spark, [{"requestmode": m, "processnode": p} for m, p in cases])
    live = [(r.raw_requests, r.valid_requests, r.ad_requests) for r in df.select(*live_flag_columns()).collect()]
    assert live == [(1, 0, 0), (1, 1, 0), (1, 1, 1), (0, 0, 0), (0, 0, 0)]
    alt = [(r.raw_requests, r.valid_requests, r.ad_requests) for r in df.select(*sql_flag_columns()).collect()]
    assert alt == [(1, 0, 0), (1, 1, 0), (1, 1, 1), (1, 1, 0), (0, 0, 0)]


def test_delivery_and_auction_flags(spark):
    df = log_rows(spark, [{"requestmode": 2, "iseffective": 1}, {"requestmode": 3, "iseffective": 1},
                          {"requestmode": 3, "iseffective": 0}])
    live = [(r.impressions, r.clicks) for r in df.select(*live_flag_columns()).collect()]
    assert live == [(1, 0), (1, 1), (0, 0)]
    alt = [(r.impressions, r.clicks) for r in df.select(*sql_flag_columns()).collect()]
    assert alt == [(1, 0), (0, 1), (0, 0)]
    auction = [(1, 1, 1, 7), (1, 1, 1, 0), (1, 1, 0, 7), (1, 0, 1, 7), (0, 1, 1, 7)]
    df = log_rows(spark, [{"iseffective": 1, "isbilling": b, "isbid": bid, "iswin": w, "adorderid": o,
                           "winprice": 2500.0, "adpayment": 1500.0} for b, bid, w, o in auction])
    live = [(r.bids, r.wins, r.spend, r.cost) for r in df.select(*live_flag_columns()).collect()]
    assert live == [(1, 1, 2.5, 1.5), (1, 0, 0.0, 0.0), (1, 0, 0.0, 0.0), (0, 0, 0.0, 0.0), (0, 0, 0.0, 0.0)]
    alt = [(r.bids, r.wins, r.billed_wins) for r in df.select(*sql_flag_columns()).collect()]
    assert alt == [(1, 1, 1), (1, 0, 1), (1, 0, 0), (0, 1, 1), (0, 0, 0)]


def test_slot_area_channel_device_keyword_tags(spark):
    df = log_rows(spark, [
        {"adspacetype": 3, "adspacetypename": "banner ", "provincename": "P1", "cityname": "C1",
         "client": 3, "networkmannername": "wifi", "ispname": "联通", "keywords": "ab|abc|abc|abcdefgh|abcdefghi"},
        {"adspacetype": 12, "adspacetypename": " ", "provincename": "", "cityname": "",
         "adplatformproviderid": -5, "keywords": None, "networkmannername": None},
        {"adspacetype": 123, "adspacetypename": None, "provincename": None, "keywords": "😀a|😀ab|||"},
        {"adspacetype": 0},
    ])
    got = df.select(TG.ad_slot_tags().alias("s"), TG.area_tags().alias("a"), TG.channel_tag().alias("c"),
                    TG.device_tags().alias("d"), TG.keyword_tags().alias("k")).collect()
    assert [r.s for r in got] == [["LC03", "LNbanner "], ["LC12"], ["LC123"], []]
    assert [r.a for r in got] == [["ZCC1"], ["ZP"], ["ZP"], ["ZP"]]
    assert [r.c for r in got] == ["CN0", "CN-5", "CN0", "CN0"]
    assert got[0].d == ["D0001003", "D00020001", "D00030002"]
    assert got[1].d == ["D0001004", "D00020005", "D00030004"]
    assert got[0].k == ["Kabc", "Kabc", "Kabcdefgh"]
    assert got[1].k == [] and got[3].k == []
    assert got[2].k == ["K😀a", "K😀ab"]  # an emoji counts two UTF-16 units


def test_app_tag_prefers_logged_name_then_catalogue_then_id(spark):
    df = spark.createDataFrame(
        [("News", "com.n", None), (" ", "com.d", "Daily"), ("", "com.e", ""), (None, "com.z", None)],
        "appname string, appid string, catalogue_appname string",
    )
    assert [r.t for r in df.select(TG.app_tag().alias("t")).collect()] == ["APPNews", "AppDaily", "App", "Appcom.z"]


def test_ids_priority_prefixes_and_placeholder(spark):
    df = log_rows(spark, [
        {"imei": " ", "mac": "m", "imeimd5": "h"},
        {},
        {"androididsha1": "s", "openudid": "o", "idfamd5": "o"},
        {"imei": "x", "imeimd5": "x"},
    ])
    got = df.select(primary_user_key().alias("k"), all_user_ids().alias("ids")).collect()
    assert [r.k for r in got] == ["MCm", "其他", "ODo", "IMx"]
    assert got[0].ids == ["MCm", "IMh"] and got[1].ids == []
    assert got[2].ids == ["ODo", "IDo", "ADs"] and got[3].ids == ["IMx", "IMx"]


def test_geohash_cells_match_the_standard(spark):
    pts = [(39.9, 116.4, "wx4fbx"), (39.9001, 116.4001, "wx4fbx"), (31.23, 121.47, "wtw3sj"), (3.0, 73.0, "t8ecj4"),
           (54.0, 135.0, "z1850n"), (45.0, 90.0, "y00000"), (57.64911, 10.40744, "u4pruy"), (90.0, 180.0, "zzzzzz")]
    df = spark.createDataFrame(pts, "lat double, lon double, want string")
    assert all(r.got == r.want for r in df.select(geohash("lat", "lon").alias("got"), "want").collect())


def test_valid_coordinates_read_swapped_columns(spark):
    df = log_rows(spark, [{"sessionid": "a", "lat": "116.4", "long": "39.9"},
                          {"sessionid": "b", "lat": "39.9", "long": "116.4"},
                          {"sessionid": "c", "lat": "n/a", "long": "39.9"},
                          {"sessionid": "d", "lat": " 135 ", "long": "54"}])
    got = GEO.valid_coordinates(df, ["sessionid"]).collect()
    assert [(r.sessionid, r.latitude, r.longitude) for r in got] == [("a", 39.9, 116.4), ("d", 54.0, 135.0)]


# Made-up geocoder answers for the tests below, including malformed ones.
GEOCODE_BODIES = [
    '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"North"},{"name":"Dock,Side"}]},'
    '"pois":[{"businessarea":"North","type":"food;cafe"},{"businessarea":"North","type":"food;"}]}}',
    '{"status":1,"regeocode":{"addressComponent":{"businessAreas":[[]]},'
    '"pois":[7,{"businessarea":[],"type":"shop"},{"type":"shop"}]}}',
    '{"status":"0","regeocode":{"pois":[{"businessarea":"Lost","type":"lost"}]}}',
    '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"X"}',
    '{"status":"01","regeocode":{"addressComponent":{"businessAreas":[{"id":1},{"name":5},{"name":"Y"}]}}}',
    '{"status":"0","status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"Z","name":"Twice"}]}}}',
]


def _responses(spark):
    rows = [(i, 40.0 + i, 116.0, b) for i, b in enumerate(GEOCODE_BODIES)]
    return spark.createDataFrame(rows, "response_id long, latitude double, longitude double, body string")


def test_business_areas_and_status(spark):
    resp = _responses(spark)
    areas = {r.response_id: r.areas for r in business_areas(resp).collect()}
    assert areas == {0: ["North", "Dock,Side"], 1: [], 2: [], 3: [], 4: ["Y"], 5: ["Twice"]}
    st = {r.response_id: (r.parsed, r.status) for r in parsed_responses(resp).collect()}
    assert st == {0: (True, 1), 1: (True, 1), 2: (True, 0), 3: (False, None), 4: (True, 1), 5: (True, 1)}


def test_poi_rows_skip_non_objects_and_failed_responses(spark):
    got = sorted((r.response_id, r.pos, r.businessarea, r.type) for r in poi_rows(_responses(spark)).collect())
    assert got == [(0, 0, "North", "food;cafe"), (0, 1, "North", "food;"), (1, 1, "[]", "shop"), (1, 2, None, "shop")]


def test_cache_refresh_never_replaces_and_is_idempotent(spark):
    cache = spark.createDataFrame([("wtw3sj", ["Old"], None)], "geohash string, areas array<string>, cached_at timestamp_ntz")
    area = '{{"status":"1","regeocode":{{"addressComponent":{{"businessAreas":[{names}]}}}}}}'
    resp = spark.createDataFrame(
        [(1, 39.92, 116.40, area.format(names='{"name":"B"}')),
         (2, 39.91, 116.40, area.format(names='{"name":"A"}')),
         (3, 39.90, 116.40, area.format(names="")),
         (4, 31.23, 121.47, area.format(names='{"name":"New"}'))],
        "response_id long, latitude double, longitude double, body string",
    ).withColumn("requested_at", F.lit(None).cast("timestamp_ntz"))
    cells = {r.response_id: r.g for r in resp.select("response_id", geohash("latitude", "longitude").alias("g")).collect()}
    assert cells[4] == "wtw3sj"
    first = GEO.refresh_geo_cells(cache, resp)
    got = {r.geohash: (r.areas, r.is_new) for r in first.collect()}
    assert got["wtw3sj"] == (["Old"], False)
    assert got[cells[2]] == (["A"], True)
    if cells[1] != cells[2]:
        assert got[cells[1]] == (["B"], True)
    assert cells[3] not in got or cells[3] in (cells[1], cells[2])
    again = GEO.refresh_geo_cells(first.drop("is_new"), resp)
    assert {r.geohash: r.areas for r in again.collect()} == {k: v[0] for k, v in got.items()}
    assert not any(r.is_new for r in again.collect())


def test_profiles_and_identity_chain(spark):
    rows = [{"imei": "a", "adplatformproviderid": 1}, {"imei": "a", "mac": "b", "adplatformproviderid": 1},
            {"mac": "b", "idfa": "c", "adplatformproviderid": 1}, {"idfa": "z", "adplatformproviderid": 1},
            {"adplatformproviderid": 1}]
    log = log_rows(spark, rows)
    catalogue = spark.createDataFrame([], "appid string, appname string")
    prof = user_tag_profiles(log, catalogue, None).where(F.col("tag") == "CN1")
    assert {r.user_key: r.weight for r in prof.collect()} == {"IMa": 2, "MCb": 1, "IDz": 1, "其他": 1}
    uni = unified_profiles(log, catalogue)
    got = {(r.user_key, r.kind, r.tag): r.weight for r in uni.where(F.col("tag").rlike("^(CN|IM|MC|ID)")).collect()}
    assert got == {("IDc", "tag", "CN1"): 3, ("IDc", "id", "IMa"): 0, ("IDc", "id", "MCb"): 0, ("IDc", "id", "IDc"): 0,
                   ("IDz", "tag", "CN1"): 1, ("IDz", "id", "IDz"): 0}


def test_ids_with_equal_java_hashes_stay_apart(spark):
    log = log_rows(spark, [{"imei": "Aa"}, {"imei": "BB"}])
    uni = unified_profiles(log, spark.createDataFrame([], "appid string, appname string"))
    assert sorted({r.user_key for r in uni.collect()}) == ["IMAa", "IMBB"]


def test_row_type_is_the_log_schema(spark):
    assert log_rows(spark, [{}]).schema == AD_LOG_SCHEMA
    assert isinstance(log_rows(spark, [{}]).first(), Row)


def test_tag_options_and_extra_taggers(spark):
    log = log_rows(spark, [{"imei": "i", "provincename": "P", "appname": "", "appid": "com.z", "client": 1,
                            "adplatformproviderid": 2}])
    catalogue = spark.createDataFrame([], "appid string, appname string")
    default = {r.tag for r in row_tags(log, catalogue).collect()}
    assert default == {"Appcom.z", "CN2"}  # a non-blank province gets no tag by default
    chosen = {r.tag for r in row_tags(log, catalogue, include_device=True, uniform_app_prefix=True, fix_province=True,
                                      extra_taggers=[F.array(F.lit("X1"))]).collect()}
    assert chosen == {"APPcom.z", "ZPP", "CN2", "D00010001", "D00020005", "D00030004", "X1"}
