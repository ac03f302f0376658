"""Headerless text inputs: positional string fields, nothing fails the read."""

from __future__ import annotations

import os

from geoheat.plans import text_jobs
from geoheat.sources.sinks import write_count_report
from geoheat.sources.text import read_points, read_rectangles, read_trips


def _write(folder: str, name: str, lines: list[str]) -> str:
    path = os.path.join(folder, name)
    os.makedirs(path)
    with open(os.path.join(path, "part-0.txt"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_trip_lines_keep_extra_fields_and_pad_short_ones(spark, scratch_dir):
    # Made-up trip lines: a normal one, one with extra fields, a short one,
    # one with an empty point and one with a quote character in a field.
    lines = [
        "a;2009-01-15 17:05:00;x;1;2.5;(-73.985,40.755);more;more;p;2009-01;2009-02-01 00:00:00",
        "a;2009-01-15 17:05:00;x;1;2.5;(-73.985,40.755);m;m;p;2009-01;2009-02-01 00:00:00;extra;extra",
        "b;2009-01-16 08:00:00;x;1;2.5;(-73.9,40.7)",
        "c;2009-01-16 08:00:00;x;1;2.5;;m",
        'd;2009-01-17 09:00:00;"x;1;2.5; ( -73.8 , 40.6 ) ;m',
    ]
    raw = read_trips(spark, _write(scratch_dir, "trips", lines))
    rows = raw.select("pickup_time", "pickup_point").collect()
    assert [r["pickup_point"] for r in rows] == [
        "(-73.985,40.755)", "(-73.985,40.755)", "(-73.9,40.7)", None, " ( -73.8 , 40.6 ) "]
    pickups = text_jobs.ingest_trip_text(spark, os.path.join(scratch_dir, "trips")).collect()
    assert [(r["lon"], r["lat"]) for r in pickups] == [
        (-73.985, 40.755), (-73.985, 40.755), (-73.9, 40.7), (-73.8, 40.6)]


def test_point_and_rectangle_files(spark, scratch_dir):
    # Made-up point and zone lines, including an empty field and padding.
    points = _write(scratch_dir, "points", ["1,2\t10", "\t11", " 3 , 4 \t12", "abc\t13"])
    got = text_jobs.ingest_point_text(spark, points).orderBy("landmark_id").collect()
    assert [(r["landmark_id"], r["lon"], r["lat"]) for r in got] == [(10, 1.0, 2.0), (12, 3.0, 4.0)]
    zones = read_rectangles(spark, _write(scratch_dir, "zones", [" 0,0,1,1\tA", "\tB", "0,0,1\t"]))
    assert [r["rectangle"] for r in zones.collect()] == [" 0,0,1,1", None, "0,0,1"]
    assert read_points(spark, points).count() == 4


def test_count_report_rewrites_in_place(spark, scratch_dir):
    path = os.path.join(scratch_dir, "report")
    write_count_report(spark, "RangeQuery", 7, path)
    write_count_report(spark, "RangeQuery", 7, path)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(parts))
    assert text.splitlines() == ["RangeQuery", "7"]
