"""Raw text inputs: exchange-log files to Parquet, catalogue text and geocoder JSON lines."""

from __future__ import annotations

import os

import pytest
from adlens.__main__ import main
from adlens.functions.schema import AD_LOG_COLUMNS
from adlens.sources.app_dictionary import load_catalogue, read_catalogue_text
from adlens.sources.geocode import business_areas, read_geocode_text
from adlens.sources.log_lines import ingest_lines, log_text_to_parquet, read_log_text
from adlens.workspace import read_table


def test_log_text_round_trips_to_parquet(spark, data_root, scratch):
    lines = read_table(spark, f"{data_root}/sf0.001", "log_lines")
    src = os.path.join(scratch, "text")
    os.makedirs(src)
    with open(os.path.join(src, "part-0.txt"), "w", encoding="utf-8") as fh:
        for r in lines.orderBy("line_no").collect():
            fh.write(r.line + "\n")
    dst = os.path.join(scratch, "parquet")
    written = log_text_to_parquet(spark, src, dst)
    want = ingest_lines(lines)
    assert written.columns == AD_LOG_COLUMNS
    assert sorted(map(repr, written.collect())) == sorted(map(repr, want.collect()))
    with pytest.raises(Exception):
        log_text_to_parquet(spark, src, dst)  # an existing target is never overwritten
    numbered = read_log_text(spark, src)
    assert numbered.count() == lines.count() and numbered.select("line_no").distinct().count() == lines.count()


def test_catalogue_text_keeps_file_order(spark, scratch):
    folder = os.path.join(scratch, "apps")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("1\tNews\tx\ty\tcom.a\n2\tMaps\tx\ty\n6\tDaily\tx\ty\tcom.a\n")
    with open(os.path.join(folder, "b.txt"), "w", encoding="utf-8") as fh:
        # The later file is much smaller, so Spark schedules it apart from the first.
        fh.write("7\tLater\tx\ty\tcom.a\n")
    with open(os.path.join(folder, "a.txt"), "a", encoding="utf-8") as fh:
        fh.write("".join(f"{i}\tFill\tx\ty\tcom.f{i}\n" for i in range(10, 2000)))
    got = {r.appid: r.appname for r in load_catalogue(read_catalogue_text(spark, folder)).collect()}
    assert got["com.a"] == "Later" and len(got) == 1991


def test_geocoder_json_lines(spark, scratch):
    path = os.path.join(scratch, "geo.json")
    with open(path, "w", encoding="utf-8") as fh:
        # Made-up geocoder answers, one of them truncated on purpose.
        fh.write('{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"A"}]}}}\n')
        fh.write('{"status":"1","regeocode":{"addressComp\n')
    got = sorted(r.areas for r in business_areas(read_geocode_text(spark, path)).collect())
    assert got == [[], ["A"]]


def test_command_line_runs_a_job(spark, data_root, scratch):
    out = os.path.join(scratch, "out")
    main(["reports.carrier_funnel_report", f"{data_root}/sf0.001", out])
    assert spark.read.parquet(out).count() > 0
