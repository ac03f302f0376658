"""Nearest pickups, density clusters, trip ids, flows and forecasts. All points and lines are made up for the tests."""

from __future__ import annotations

import datetime
import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from geoheat.operators import density
from geoheat.operators.density import density_clusters
from geoheat.operators.nearest import nearest_distance
from geoheat.plans import forecast_jobs, place_jobs, trip_jobs, zone_jobs
from geoheat.sources.tables import TRIP_SCHEMA
from tests.compare import assert_same_rows

POINTS = "lon double, lat double"
JOBS = {
    "nearest": (place_jobs.landmark_nearest_pickups, place_jobs.LANDMARK_NEAREST_PICKUPS_SQL),
    "flows": (trip_jobs.zone_trip_flows, trip_jobs.ZONE_TRIP_FLOWS_SQL),
    "trips": (lambda spark, folder: trip_jobs.unique_trips(spark, folder).drop("trip_id"), trip_jobs.UNIQUE_TRIPS_SQL),
    "area codes": (zone_jobs.area_code_pickup_counts, zone_jobs.AREA_CODE_PICKUP_COUNTS_SQL),
}


@pytest.mark.parametrize("name", JOBS)
def test_jobs_match_sql(spark, odd_dir, name):
    job, sql = JOBS[name]
    assert assert_same_rows(job(spark, odd_dir), sql, odd_dir) > 0


def _distance(a, b):
    return math.sqrt((a[0] - b[0]) * (a[0] - b[0]) + (a[1] - b[1]) * (a[1] - b[1]))


def test_nearest_of_far_and_close_points(spark):
    rng = random.Random(1)
    city = [(round(-74 + rng.gauss(0, 0.02), 4), round(40.7 + rng.gauss(0, 0.02), 4)) for _ in range(400)]
    targets = [*city, (-73.0, 41.0), (0.0, 0.0), (1e200, -5.0)]
    points = [(rng.uniform(-125, -70), rng.uniform(25, 49)) for _ in range(100)] + city[:20] + [(-0.0, 0.0), (180.0, -90.0), (9e199, 3.0)]
    found = nearest_distance(spark.createDataFrame(points + points, POINTS), spark.createDataFrame(targets, POINTS)).collect()
    assert {(r.lon, r.lat): r.distance for r in found} == {p: min(_distance(p, t) for t in targets) for p in points}
    assert len(found) == len(set(points))
    assert nearest_distance(spark.createDataFrame(points, POINTS), spark.createDataFrame([], POINTS)).count() == 0


def _clusters(places, d, m):
    """Density clusters by comparing every place with every other."""
    near = {p: [q for q in places if _distance(p, q) <= d] for p in places}
    core = {p for p in places if sum(places[q] for q in near[p]) >= m}
    name = {}
    for start in sorted(core):
        reached = [] if start in name else [start]
        while reached:
            place = reached.pop()
            if place not in name:
                name[place] = start
                reached += [q for q in near[place] if q in core]
    rows = {}
    for p, count in places.items():
        around = [(_distance(p, q), q) for q in near[p] if q in core]
        kind = "core" if p in core else "border" if around else "noise"
        rows[p] = (count, kind, name[p if p in core else min(around)[1]] if around else (None, None))
    return rows


@pytest.mark.parametrize("m", [1, 4, 10])
def test_clusters_equal_comparing_all_places(spark, m):
    rng = random.Random(m)
    d = 0.125
    places = {(k / 10, 5.0): m for k in range(60)}  # a long chain
    places |= {(rng.gauss(0, 0.3), rng.gauss(0, 0.3)): rng.randint(1, 3) for _ in range(250)}
    places |= {(x / 8 + 2, y / 8): 1 for x in range(6) for y in range(6)}  # ties: neighbours exactly d apart
    places |= {(8.0, 0.0): m, (8.25, 0.0): m, (8.125, 0.0): 1}
    places |= {(1e300, 1.0): 50, (-1e300, 1.0): 1, (9e299, 1.0): 50}
    rows = [(*p, n) for p, n in places.items()]
    found = density_clusters(spark.createDataFrame(rows, f"{POINTS}, pickup_count long"), d, m).collect()
    assert {(r.lon, r.lat): (r.pickup_count, r.kind, (r.cluster_lon, r.cluster_lat)) for r in found} == _clusters(places, d, m)


def test_places_go_only_to_tiles_within_reach(spark):
    rng = random.Random(7)
    rows = [(rng.uniform(-74, -73), rng.uniform(40, 41)) for _ in range(2000)]
    side = density._side(0.001)
    placed = spark.createDataFrame(rows, POINTS).withColumn("tile", F.struct(
        density._place(F.col("lon"), side).alias("x"), density._place(F.col("lat"), side).alias("y")))
    # A circle of radius d touches 12.9 tiles on average, of 25 around.
    assert 12 * len(rows) < density._with_near_tiles(placed, 0.001).count() < 14 * len(rows)


def test_trip_ids_are_stable_and_distinct(spark):
    seen, nan = datetime.datetime(2009, 2, 1), float("nan")
    trip = ("a", "t", None, 1, 0.0, "p", "q", nan, "cash")
    others = [("a", "t", "", 1, 0.0, "p", "q", nan, "cash"), ("at", "", None, 1, 0.0, "p", "q", nan, "cash"),
              ("a", "t", None, 1, 0.0, "p", "q", None, "cash"), (None,) * 9, ("-",) + (None,) * 8]
    lines = [(*trip, "2009-01", seen), (*trip[:4], -0.0, *trip[5:], "2009-02", seen - datetime.timedelta(1))]
    more = [(*other, "2009-03", seen) for other in others]

    def ids(rows, monkey):
        monkey.setattr(trip_jobs.tables, "trip_lines", lambda *_: spark.createDataFrame(rows, TRIP_SCHEMA).repartition(3))
        return {r.trip_id: r for r in trip_jobs.unique_trips(spark, "").collect()}

    with pytest.MonkeyPatch.context() as monkey:
        alone, together = ids(lines, monkey), ids([*more, *reversed(lines), *lines], monkey)
    (trip_id, row), = alone.items()
    assert (row.line_count, row.file_count, row.first_received_at) == (2, 2, seen - datetime.timedelta(1))
    assert len(together) == 1 + len(others) and together[trip_id].line_count == 4


def test_forecast_beats_last_week_and_ignores_later_pickups(spark, sf0001):
    forecast = forecast_jobs.zone_demand_forecast(spark, sf0001).toPandas()
    actual = zone_jobs.hot_zone_daily_counts(spark, sf0001).toPandas()
    for table in (forecast, actual):
        table["pickup_date"] = pd.to_datetime(table["pickup_date"])
    week_ago = actual.assign(pickup_date=actual["pickup_date"] + pd.Timedelta(days=7))
    on = ["pickup_date", "rectangle"]
    truth, guess = (forecast[on].merge(t, how="left", on=on)["point_count"].fillna(0) for t in (actual, week_ago))
    assert not forecast[on].duplicated().any() and forecast["forecast"].min() >= 0
    assert ((forecast["forecast"] - truth) ** 2).sum() <= 0.7 * ((guess - truth) ** 2).sum()

    day = "2012-11-15"
    trips = trip_jobs.tables.trip_lines(spark, sf0001)
    with pytest.MonkeyPatch.context() as monkey:
        monkey.setattr(forecast_jobs.tables, "trip_lines", lambda *_: trips.where(F.substring("pickup_time", 1, 10) <= "2012-11-08"))
        again = forecast_jobs.zone_demand_forecast(spark, sf0001).where(F.col("pickup_date") <= day).toPandas()
    before = forecast[forecast["pickup_date"] <= day]
    merged = before.merge(again.assign(pickup_date=pd.to_datetime(again["pickup_date"])), on=on)
    assert len(merged) == len(before) and (merged["forecast_x"] - merged["forecast_y"]).abs().max() < 1e-9
