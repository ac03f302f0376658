"""Legal but unusual input neither stops a job nor loses rows. All lines are made up for the test."""

from __future__ import annotations

import datetime

from geoheat.operators import decode, grid, spatial
from geoheat.plans import task_runs, text_jobs
from geoheat.sources.tables import TRIP_SCHEMA

_SEEN = datetime.datetime(2009, 2, 1)


def _trips(spark, *lines):
    rows = [(None, time, None, None, None, point, None, None, None, "2009-01", _SEEN) for time, point in lines]
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def test_time_with_many_fraction_digits_is_kept(spark):
    pickups = decode.extract_pickups(_trips(spark, ("2009-01-05 10:00:00.1234567891", "(-73.9,40.7)")))
    assert [r["pickup_ts"].second for r in pickups.collect()] == [0]


def test_far_point_is_clipped_not_fatal(spark):
    pickups = decode.extract_pickups(_trips(spark, ("2009-01-05 10:00:00", "(1e9,40.75)"), ("2009-01-05 10:00:00", "(-73.9,40.7)")))
    assert grid.clip_to_grid(grid.assign_cells(pickups)).count() == 1


def test_far_points_pair_with_equals_only(spark):
    points = spark.createDataFrame([(1e20, 5.0), (1e20, 5.0), (0.0, 0.0), (0.0, 0.001)], "lon double, lat double")
    spots = spatial.weighted_points(points)
    assert spatial.self_pair_weight(spots, 0.01).first()["pair_weight"] == 8


def test_null_arguments_are_bad_arguments(spark):
    requests = spark.createDataFrame(
        [(1, 1, 0, "spatial", "out/", "rangequery", [None, "0,0,1,1"]), (2, 1, 1, "spatial", "out/", "rangequery", None)],
        "request_id long, run_id long, task_seq int, program string, output_prefix string, task_name string, args array<string>")
    found = {r["request_id"]: r["status"] for r in task_runs.task_status(requests, "spatial").collect()}
    assert found == {1: "bad_argument", 2: "bad_arity"}


def test_rectangle_wider_than_a_double(spark):
    rects = spark.createDataFrame([("all", -1e308, -1e308, 1e308, 1e308), ("one", 0.0, 0.0, 1.0, 1.0)],
                                  "name string, xmin double, ymin double, xmax double, ymax double")
    points = spark.createDataFrame([(0.5, 0.5), (-1e307, 5.0), (1.5e308, 0.0)], "lon double, lat double")
    found = sorted((r["name"], r["lon"]) for r in spatial.range_join(rects, points).collect())
    assert found == [("all", -1e307), ("all", 0.5), ("one", 0.5)]


def test_latitudes_beyond_a_pole_lead_round_the_sphere(spark):
    points = spark.createDataFrame([(-88.4, 392.281), (-88.4, 32.281), (-88.4, 50.0)], "lon double, lat double")
    assert spatial.distance_filter_km(points, (-88.4, 32.281), 1.0).count() == 2


def test_long_lines_and_carriage_returns_are_one_trip_each(spark, scratch_dir):
    lines = ["a;2009-01-15 17:05:00;x;1;2.5;(-73.9,40.7);" + ";" * 30_000,
             "a\rb;2009-01-15 17:05:00;\r;1;2.5;(-73.8,40.7);cash"]
    with open(f"{scratch_dir}/trips.txt", "w", newline="") as file:
        file.write("\n".join(lines) + "\n")
    assert sorted(r["lon"] for r in text_jobs.ingest_trip_text(spark, f"{scratch_dir}/trips.txt").collect()) == [-73.9, -73.8]


def test_failed_task_leaves_the_others(spark, sf0001, scratch_dir):
    # A file stands where the run's folder should be, so no report can be written.
    blocked = f"{scratch_dir}/blocked"
    with open(blocked, "w") as file:
        file.write("x")
    rows = task_runs.spatial_query_run(spark, sf0001, blocked).collect()
    assert rows and {r["status"] for r in rows} >= {"failed"} and "ok" not in {r["status"] for r in rows}
