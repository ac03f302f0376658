"""Small hand-built inputs with known answers: edges, duplicates, bad text, ties."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from geoheat.operators import decode, grid as g, spatial
from geoheat.operators.hotspots import zone_counts, zone_texts

POINTS = ["0,0", "2,2", "1,1", "1,1", "2,1", "2.000001,1", "3,4", "-1,-1"]
# Rectangle text and how many times it is listed.
ZONES = [("-1,-1,0,0", 1), ("-2,0,0,-2", 1), ("0,0,2,2", 2), ("1,1,1,1", 1),
         ("10,10,11,11", 1), ("2,2,0,0", 1)]


@pytest.fixture()
def points(spark):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(POINTS)], "id INT, point STRING")
    return decode.decode_points(df, "point", valid_col=None, on_error="drop")


@pytest.fixture()
def zones(spark):
    rows = [(text,) for text, times in ZONES for _ in range(times)]
    return spark.createDataFrame(rows, "rectangle STRING")


@pytest.mark.parametrize("tile", [0.5, 1.0, 3.0, None])
def test_range_join_pairs_and_zone_counts(spark, points, zones, tile):
    rects = decode.decode_rectangles(zones, valid_col=None, on_error="drop")
    assert spatial.range_join(rects, points, tile).count() == 21
    counts = zone_counts(zone_texts(zones), points.select("lon", "lat"), tile=tile)
    got = {r["rectangle"]: r["point_count"] for r in counts.collect()}
    assert got == {"-1,-1,0,0": 2, "-2,0,0,-2": 2, "0,0,2,2": 10, "1,1,1,1": 2, "2,2,0,0": 5}
    ordered = [r["rectangle"] for r in counts.orderBy("rectangle").collect()]
    assert ordered[:2] == ["-1,-1,0,0", "-2,0,0,-2"]


@pytest.mark.parametrize("d,expected", [(5.0, 8), (4.999, 7), (0.0, 1), (-1.0, 0)])
def test_distance_filter_from_origin(points, d, expected):
    assert spatial.distance_filter(points, (0.0, 0.0), d).count() == expected


@pytest.mark.parametrize("d,expected", [(0.0, 10), (1.0, 18), (-1.0, 0)])
def test_self_join_counts(points, d, expected):
    right = points.select(F.col("id").alias("id2"), F.col("lon").alias("lon2"), F.col("lat").alias("lat2"))
    pairs = spatial.distance_join(points, right, d)
    assert pairs.count() == expected
    rows = {(r["id"], r["id2"]) for r in pairs.collect()}
    assert rows == {(b, a) for a, b in rows}


def test_bad_text_never_matches(spark):
    # Made-up malformed values of the kinds found in real feeds.
    bad = [None, "1", "a,b", "NaN,1", "Infinity,2", "1e400,2", "", "1;2"]
    good = ["1,2,3", " 1 , 2 ", "(1,2)"]
    df = spark.createDataFrame([(p,) for p in bad + good], "point STRING")
    out = decode.decode_points(df, "point").collect()
    assert [r["is_valid"] for r in out] == [False] * len(bad) + [True] * len(good)
    assert {(r["lon"], r["lat"]) for r in out if r["is_valid"]} == {(1.0, 2.0)}
    with pytest.raises(Exception):
        decode.decode_points(df, "point", on_error="fail").count()


def test_binning_edges(spark):
    rows = [
        ("(-73.985,40.755)", "2009-01-15 17:05:00", (-7399, 4075, 15), True),
        ("(-73.985,40.755)", "2010-02-15 12:00:00", (-7399, 4075, 15), True),
        ("(-74.5,40.5)", "2009-01-01 00:00:00", (-7450, 4050, 1), True),
        ("(-73.695,40.905)", "2009-01-31 23:59:59", (-7370, 4090, 31), True),
        ("(-74.04,40.76)", "2009-01-02 08:00:00", (-7405, 4075, 2), True),
        ("(-74.505,40.755)", "2009-01-02 08:00:00", (-7451, 4075, 2), False),
        ("(-73.685,40.755)", "2009-01-02 08:00:00", (-7369, 4075, 2), False),
    ]
    df = spark.createDataFrame([(p, t) for p, t, _, _ in rows], "pickup_point STRING, pickup_time STRING")
    binned = g.assign_cells(decode.extract_pickups(df, keep=("pickup_point",)))
    cells = [(r["x"], r["y"], r["z"]) for r in binned.collect()]
    assert cells == [c for _, _, c, _ in rows]
    kept = {(r["x"], r["y"], r["z"]) for r in g.clip_to_grid(binned).collect()}
    assert kept == {c for _, _, c, k in rows if k}


def test_impossible_times_are_rejected(spark):
    times = ["2009-02-30 01:05:00", "2009-01-15 24:00:00", "2009-13-01 00:00:00", "15/01/2009",
             "N/A", "", None, "2009-01-15T17:05:00", "2009-01-15", "2012-02-29 23:59:59"]
    df = spark.createDataFrame([(t,) for t in times], "t STRING")
    parsed = [r[0] for r in df.select(decode.parse_time("t")).collect()]
    assert [p is not None for p in parsed] == [False] * 7 + [True] * 3


SMALL = g.Grid(x_lo=0, x_hi=3, y_lo=0, y_hi=3, z_lo=1, z_hi=4)
CUBE = [(0, 0, 1, 4), (1, 0, 1, 2), (1, 1, 1, 1), (3, 3, 4, 5), (1, 1, 2, 3)]
EXPECTED_GI = {(0, 0, 1): (10, 8, 3.397089), (1, 0, 1): (10, 12, 2.546291), (1, 1, 1): (10, 18, 1.777989),
               (3, 3, 4): (5, 8, 1.306573), (1, 1, 2): (10, 27, 1.028082)}


def _cells(spark, rows):
    return spark.createDataFrame(rows, "x INT, y INT, z INT, point_count BIGINT")


def test_gi_star_hand_cube(spark):
    cells = _cells(spark, CUBE)
    m = g.grid_moments(cells, SMALL).first()
    assert m["n"] == 64 and m["total_count"] == 15
    assert math.isclose(m["mean"], 0.234375) and math.isclose(m["sd"], 0.8969077, rel_tol=1e-6)
    got = {(r["x"], r["y"], r["z"]): (r["lag_sum"], r["w"], r["gi"]) for r in g.gi_star(cells, SMALL).collect()}
    assert got.keys() == EXPECTED_GI.keys()
    for key, (lag, w, gi) in EXPECTED_GI.items():
        assert got[key][:2] == (lag, w) and math.isclose(got[key][2], gi, rel_tol=1e-6)
    assert g.neighbor_join(cells).count() == 17
    dense = {(r["x"], r["y"], r["z"]): r["gi"] for r in g.gi_star_all_cells(spark, cells, SMALL).collect()}
    assert len(dense) == 64 and math.isclose(dense[(0, 1, 1)], 2.546291, rel_tol=1e-6)


def test_neighbourhood_sums_equal_grouped_pairs(spark):
    cells = _cells(spark, CUBE)
    pairs = g.neighbor_join(cells).groupBy("x", "y", "z").agg(F.sum("point_count2").alias("s"))
    via_pairs = {(r["x"], r["y"], r["z"]): r["s"] for r in pairs.collect()}
    direct = {(r["x"], r["y"], r["z"]): r["lag_sum"] for r in g.neighborhood_sums(cells).collect()}
    assert via_pairs == direct


def test_degenerate_scores_are_null(spark):
    flat = [(x, y, z, 2) for x in range(4) for y in range(4) for z in range(1, 5)]
    assert all(r["gi"] is None for r in g.gi_star(_cells(spark, flat), SMALL).collect())
    tiny = g.Grid(x_lo=0, x_hi=2, y_lo=0, y_hi=2, z_lo=1, z_hi=3)
    centre = g.gi_star(_cells(spark, [(1, 1, 2, 3), (0, 0, 1, 1)]), tiny)
    assert {(r["x"], r["gi"] is None) for r in centre.collect()} == {(1, True), (0, False)}


def test_empty_cube_gives_empty_ranking(spark):
    df = spark.createDataFrame([("(0,0)", "2009-01-01 00:00:00")], "pickup_point STRING, pickup_time STRING")
    assert g.hot_cells(decode.extract_pickups(df, keep=())).count() == 0
    moments = g.grid_moments(_cells(spark, []).where("false")).first()
    assert (moments["total_count"], moments["mean"], moments["sd"]) == (0, 0.0, 0.0)


def test_ties_break_by_cell(spark):
    scores = spark.createDataFrame([(2, 0, 1, 5.0), (1, 0, 1, 5.0), (0, 0, 1, None), (3, 0, 1, 7.0)],
                                   "x INT, y INT, z INT, gi DOUBLE")
    ranked = [(r["rank"], r["x"]) for r in g.top_cells(scores, 3).orderBy("rank").collect()]
    assert ranked == [(1, 3), (2, 1), (3, 2)]


@pytest.mark.parametrize("seed,d", [(1, 0.1), (2, 0.25), (3, 0.0), (4, 1.0), (5, -0.5)])
def test_self_pair_weight_equals_brute_force(spark, seed, d):
    import random

    rng = random.Random(seed)
    # Made-up points: a grid of tile-edge values, repeats, and random scatter.
    pts = [(round(rng.uniform(-1, 1), 2), round(rng.uniform(-1, 1), 2)) for _ in range(60)]
    pts += [(0.1 * i, 0.1 * j) for i in range(-3, 4) for j in range(-3, 4)] + pts[:10]
    df = spark.createDataFrame(pts, "lon DOUBLE, lat DOUBLE")
    got = spatial.self_pair_weight(spatial.weighted_points(df), d).first()["pair_weight"]
    expected = sum(1 for a in pts for b in pts
                   if math.sqrt((a[0] - b[0]) * (a[0] - b[0]) + (a[1] - b[1]) * (a[1] - b[1])) <= d)
    assert got == expected


def _haversine(lon1, lat1, lon2, lat2, r=6371.0088):
    f1, f2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((f2 - f1) / 2) ** 2
         + math.cos(f1) * math.cos(f2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * r * math.asin(math.sqrt(min(a, 1.0)))


# Made-up points around the antimeridian and the north pole, plus far ones.
SPHERE_POINTS = [(179.95, 0.0), (-179.95, 0.0), (179.99, 0.05), (0.0, 89.95), (180.0, 89.95),
                 (90.0, 89.99), (-90.0, 89.9), (10.0, 45.0), (10.001, 45.0), (-73.98, 40.75)]


@pytest.mark.parametrize("d_km", [0.0, 5.0, 15.0, 30.0, 500.0])
def test_km_join_and_query_at_antimeridian_and_pole(spark, d_km):
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(SPHERE_POINTS)],
                               "id INT, lon DOUBLE, lat DOUBLE")
    right = df.select(F.col("id").alias("id2"), F.col("lon").alias("lon2"), F.col("lat").alias("lat2"))
    got = {(r["id"], r["id2"]) for r in spatial.distance_join_km(df, right, d_km).collect()}
    want = {(i, j) for i, a in enumerate(SPHERE_POINTS) for j, b in enumerate(SPHERE_POINTS)
            if _haversine(*a, *b) <= d_km}
    assert got == want
    near = {r["id"] for r in spatial.distance_filter_km(df, (180.0, 89.95), d_km).collect()}
    assert near == {i for i, p in enumerate(SPHERE_POINTS) if _haversine(180.0, 89.95, *p) <= d_km}


@pytest.mark.parametrize("seed,d", [(7, 0.1), (8, 0.3), (9, 0.0)])
def test_weight_within_equals_brute_force(spark, seed, d):
    import random
    from collections import Counter

    rng = random.Random(seed)
    # Made-up points: tile-edge grid values, repeats and random scatter.
    pts = [(round(rng.uniform(-1, 1), 2), round(rng.uniform(-1, 1), 2)) for _ in range(50)]
    pts += [(0.1 * i, 0.1 * j) for i in range(-2, 3) for j in range(-2, 3)] + pts[:8]
    df = spark.createDataFrame(pts, "lon DOUBLE, lat DOUBLE")
    got = {(r["lon"], r["lat"]): r["within"]
           for r in spatial.weight_within(spatial.weighted_points(df), d).collect()}
    spots = Counter(pts)
    want = {a: sum(w for b, w in spots.items()
                   if math.sqrt((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2) <= d) for a in spots}
    assert got == want
