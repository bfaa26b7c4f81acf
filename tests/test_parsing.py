"""Hand-worked cases for raw-line ingestion, the app catalogue and wall-clock parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adlens.functions.schema import AD_LOG_COLUMNS, AD_LOG_FIELDS
from adlens.functions.text import is_blank, java_double, java_int
from adlens.functions.time import wall_clock
from adlens.sources.app_dictionary import catalogue_conflicts, load_catalogue
from adlens.sources.log_lines import first_deliveries, ingest_lines, line_rejects


def _line(values: dict[int, str], n: int = 85) -> str:
    """A made-up raw log line: ``n`` fields of ``x`` with the given positions set."""
    fields = ["x"] * n
    for i, v in values.items():
        fields[i] = v
    return ",".join(fields)


def test_schema_has_85_fields_of_three_types():
    assert len(AD_LOG_FIELDS) == 85
    kinds = [t for _, t in AD_LOG_FIELDS]
    assert (kinds.count("string"), kinds.count("int"), kinds.count("double")) == (48, 25, 12)


def test_java_number_rules(spark):
    cases = ["", "x", "1.5", " 1", "2147483648", "+1", "007", "-3", None]
    ints = spark.createDataFrame([(c,) for c in cases], "s string").select(java_int("s").alias("v"))
    assert [r.v for r in ints.collect()] == [0, 0, 0, 0, 0, 1, 7, -3, 0]
    dcases = ["", "x", "nan", "inf", " 1", "1e3", "1d", "NaN", "-Infinity", "2.5f", ".5"]
    doubles = spark.createDataFrame([(c,) for c in dcases], "s string").select(java_double("s").alias("v"))
    got = [r.v for r in doubles.collect()]
    assert got[:7] == [0.0, 0.0, 0.0, 0.0, 1.0, 1000.0, 1.0]
    assert got[7] != got[7]  # NaN
    assert got[8:] == [float("-inf"), 2.5, 0.5]


def test_blank_covers_tabs_ideographic_space_and_null(spark):
    vals = [None, "", " ", "\t", "　", "\n", "a", " a "]
    df = spark.createDataFrame([(v,) for v in vals], "s string").select(is_blank("s").alias("b"))
    assert [r.b for r in df.collect()] == [True, True, True, True, True, True, False, False]


def test_ingestion_keeps_85_field_lines_and_types_them(spark):
    lines = [
        (1, _line({0: "s1", 8: "1", 9: "2.5", 84: "1"})),  # kept
        (2, _line({0: "s2"}, 84)),  # 84 fields: dropped
        (3, ""),  # empty: dropped
        (4, _line({0: "s4", 84: ""})),  # empty last field: dropped (trailing empties removed)
        (5, _line({0: "s5", 8: " 1", 84: "1"}) + ",extra"),  # 86 fields: kept, extra ignored
        (6, _line({0: "s6", 13: "", 84: "7"})),  # empty string stays ""
    ]
    df = spark.createDataFrame(lines, "line_no long, line string")
    rows = {r.sessionid: r for r in ingest_lines(df, keep=["line_no"]).collect()}
    assert set(rows) == {"s1", "s5", "s6"}
    assert rows["s1"].requestmode == 1 and rows["s1"].adprice == 2.5 and rows["s1"].mediatype == 1
    assert rows["s5"].requestmode == 0  # " 1" is not an int
    assert rows["s6"].appid == "" and rows["s6"].mediatype == 7
    assert rows["s1"].advertisersid == 0  # "x" is not a number
    assert list(ingest_lines(df).columns) == AD_LOG_COLUMNS


def test_rejects_and_ingestion_partition_every_line(spark):
    lines = [(1, _line({})), (2, ""), (3, ",,,,"), (4, _line({}, 84)), (5, _line({84: ""}))]
    df = spark.createDataFrame(lines, "line_no long, line string").withColumn("file_name", F.lit("f"))
    rej = {r.line_no: (r.fields, r.reason) for r in line_rejects(df).collect()}
    assert rej == {2: (0, "empty"), 3: (0, "empty"), 4: (84, "short"), 5: (84, "short")}
    kept = {r.line_no for r in ingest_lines(df, keep=["line_no"]).collect()}
    assert kept == {1}


def test_quoted_comma_shifts_fields(spark):
    line = _line({0: "s", 79: '"a,b"', 84: "1"})
    rows = ingest_lines(spark.createDataFrame([(line,)], "line string")).collect()
    assert len(rows) == 1 and rows[0].title == '"a' and rows[0].keywords == 'b"'


def test_first_deliveries_keep_smallest_line_number(spark):
    # Made-up deliveries: the same text arriving twice, and texts differing only in case.
    t = dt.datetime(2026, 3, 1, 1, 0, 0)
    df = spark.createDataFrame(
        [(3, "f3", t, "A"), (1, "f1", t + dt.timedelta(hours=1), "A"), (2, "f2", t, "B"), (4, "f4", t, "a")],
        "line_no long, file_name string, received_at timestamp_ntz, line string",
    )
    got = {r.line: (r.first_line_no, r.file_name, r.copies, r.first_received_at) for r in first_deliveries(df).collect()}
    assert got == {"A": (1, "f1", 2, t), "B": (2, "f2", 1, t), "a": (4, "f4", 1, t)}


def test_catalogue_parsing_and_last_line_wins(spark):
    # Made-up catalogue lines, including short ones and a name holding a space.
    lines = [
        (1, "1\tNews\tx\ty\tcom.a"),
        (2, "2\tMaps\tx\ty"),
        (3, "3\tMaps\tx\ty\t"),
        (4, "4\tMy Game\tx\ty\tcom.b"),
        (5, "5\t\tx\ty\tcom.c"),
        (6, "6\tDaily\tx\ty\tcom.a"),
    ]
    df = spark.createDataFrame(lines, "line_no long, line string")
    got = {r.appid: (r.appname, r.line_no) for r in load_catalogue(df).collect()}
    assert got == {"com.a": ("Daily", 6), "y": ("My", 4), "com.c": ("", 5)}
    conflicts = catalogue_conflicts(df).collect()
    assert [(r.appid, r.names, r.winner, r.lines) for r in conflicts] == [("com.a", ["News", "Daily"], "Daily", 2)]


def test_wall_clock_is_strict(spark):
    vals = ["2026-03-01 10:11:12", "2026/03/01 10:11:12", "", None, "2026-02-30 00:00:00", "2026-03-01 10:11"]
    df = spark.createDataFrame([(v,) for v in vals], "s string").select(wall_clock("s").alias("t"))
    assert [r.t for r in df.collect()] == [dt.datetime(2026, 3, 1, 10, 11, 12), None, None, None, None, None]


def test_filters_on_typed_columns_split_each_line_once(spark):
    rows = ingest_lines(spark.createDataFrame([("a,b",)], "line string"), names=["requestmode", "iseffective"])
    assert rows.columns == [c for c in AD_LOG_COLUMNS if c in ("requestmode", "iseffective")]
    plan = rows.where("requestmode = 2 AND iseffective = 1")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
