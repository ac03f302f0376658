"""Jobs over the landmark points and census-area rectangles.

Every job takes ``(spark, tables_dir, ...parameters)`` and returns a lazy
DataFrame. The ``*_SQL`` constants restate each answer as plain DuckDB SQL
over views named after the tables, written with cross joins and predicates.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.operators import decode, spatial
from geoheat.operators.hotspots import weighted_for_join
from geoheat.plans import duckdb_text as q
from geoheat.sources import tables
from geoheat.sources.sinks import write_count_report
from geoheat.sources.storage import job_dir

log = logging.getLogger(__name__)

DEFAULT_RECTANGLE = "-93.71,33.02,-93.38,33.27"
DEFAULT_CENTER = "-88.402,32.281"


def valid_landmarks(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``landmark_id, lon, lat`` (plus ``keep``) of landmarks whose point decodes."""
    lm = tables.landmarks(spark, tables_dir).select("landmark_id", "point", *keep)
    return decode.decode_points(lm, "point", valid_col=None, on_error="drop").select(
        "landmark_id", "lon", "lat", *keep
    )


def valid_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``area_id, rectangle, xmin, ymin, xmax, ymax`` of areas whose rectangle decodes."""
    areas = tables.census_areas(spark, tables_dir).select("area_id", "rectangle")
    return decode.decode_rectangles(areas, valid_col=None, on_error="drop")


# --- decoding -----------------------------------------------------------------

def decode_landmark_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landmark with its decoded point and an ``is_valid`` flag."""
    lm = tables.landmarks(spark, tables_dir).select("landmark_id", "point")
    return decode.decode_points(lm, "point").select("landmark_id", "lon", "lat", "is_valid")


DECODE_LANDMARK_POINTS_SQL = f"""
SELECT landmark_id, {q.point_lon('point')} AS lon, {q.point_lat('point')} AS lat,
       {q.point_lon('point')} IS NOT NULL AS is_valid
FROM landmarks
"""


def decode_area_rectangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every census area with its ordered bounds and an ``is_valid`` flag."""
    areas = tables.census_areas(spark, tables_dir).select("area_id", "rectangle")
    return decode.decode_rectangles(areas).select(
        "area_id", "rectangle", "xmin", "ymin", "xmax", "ymax", "is_valid"
    )


DECODE_AREA_RECTANGLES_SQL = f"""
SELECT area_id, rectangle, {q.rect_select('rectangle')},
       {q.rect_parts('rectangle')['xmin']} IS NOT NULL AS is_valid
FROM census_areas
"""


# --- single-geometry queries ----------------------------------------------------

def landmarks_in_rectangle(spark: SparkSession, tables_dir: str,
                           rectangle: str = DEFAULT_RECTANGLE) -> DataFrame:
    """Landmarks inside one rectangle (closed bounds, corners in any order)."""
    bounds = decode.decode_rectangle_text(rectangle)
    return spatial.range_filter(valid_landmarks(spark, tables_dir), bounds)


LANDMARKS_IN_RECTANGLE_SQL = f"""
WITH {q.landmarks_cte()}
SELECT landmark_id, lon, lat FROM pts
WHERE lon BETWEEN -93.71 AND -93.38 AND lat BETWEEN 33.02 AND 33.27
"""


def landmarks_near_point(spark: SparkSession, tables_dir: str, center: str = DEFAULT_CENTER,
                         d: float = 1.0) -> DataFrame:
    """Landmarks at planar distance <= d (degrees) from a centre, with the distance."""
    c = decode.decode_point_text(center)
    return spatial.distance_filter(valid_landmarks(spark, tables_dir), c, d)


LANDMARKS_NEAR_POINT_SQL = f"""
WITH {q.landmarks_cte()}
SELECT * FROM (
  SELECT landmark_id, lon, lat,
         sqrt((lon - (-88.402)) * (lon - (-88.402)) + (lat - 32.281) * (lat - 32.281)) AS distance
  FROM pts) WHERE distance <= 1.0
"""


def landmarks_near_point_km(spark: SparkSession, tables_dir: str, center: str = DEFAULT_CENTER,
                            d_km: float = 50.0) -> DataFrame:
    """Landmarks within d_km kilometres (haversine) of a centre, with the distance."""
    c = decode.decode_point_text(center)
    return spatial.distance_filter_km(valid_landmarks(spark, tables_dir), c, d_km)


def _haversine_sql(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    return (
        f"2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"
    )


LANDMARKS_NEAR_POINT_KM_SQL = f"""
WITH {q.landmarks_cte()}
SELECT * FROM (
  SELECT landmark_id, lon, lat, {_haversine_sql('-88.402', '32.281', 'lon', 'lat')} AS distance_km
  FROM pts) WHERE distance_km <= 50.0
"""


# --- joins ---------------------------------------------------------------------

def areas_landmarks_pairs(spark: SparkSession, tables_dir: str, tile: float | None = None) -> DataFrame:
    """Every (census area, landmark) pair with the landmark inside the area."""
    pairs = spatial.range_join(valid_areas(spark, tables_dir), valid_landmarks(spark, tables_dir), tile)
    return pairs.select("area_id", "landmark_id")


AREAS_LANDMARKS_PAIRS_SQL = f"""
WITH {q.landmarks_cte()}, {q.areas_cte()}
SELECT area_id, landmark_id FROM areas JOIN pts
  ON lon BETWEEN xmin AND xmax AND lat BETWEEN ymin AND ymax
"""


def count_points_in_rectangles(rects: DataFrame, points: DataFrame, keys: list[str],
                               tile: float | None = None) -> DataFrame:
    """``keys, point_count``: points inside each rectangle, without emitting the pairs one by one.

    Points sharing a coordinate are counted through one weighted row when the
    rectangle side has to shuffle (see ``hotspots.weighted_for_join``).
    """
    rects = rects.where(F.col("xmin").isNotNull()).select(*keys, "xmin", "ymin", "xmax", "ymax")
    plan = spatial.plan_levels(rects, tile)
    pairs = spatial.range_join(rects, weighted_for_join(points.select("lon", "lat"), plan), plan=plan)
    return pairs.groupBy(*keys).agg(F.sum("_w").cast("bigint").alias("point_count"))


def _renamed(points: DataFrame, prefix: str, id_col: str) -> DataFrame:
    return points.select(
        F.col("landmark_id").alias(id_col),
        F.col("lon").alias(f"{prefix}lon"),
        F.col("lat").alias(f"{prefix}lat"),
    )


def category_pairs_within(spark: SparkSession, tables_dir: str, left_category: str = "hospital",
                          right_category: str = "school", d: float = 0.05) -> DataFrame:
    """Pairs of a left-category and a right-category landmark within planar distance d."""
    pts = valid_landmarks(spark, tables_dir, keep=("category",))
    left = _renamed(pts.where(F.col("category") == left_category), "l_", "left_id")
    right = _renamed(pts.where(F.col("category") == right_category), "r_", "right_id")
    pairs = spatial.distance_join(left, right, d, ("l_lon", "l_lat"), ("r_lon", "r_lat"))
    return pairs.select("left_id", "right_id", "distance")


CATEGORY_PAIRS_WITHIN_SQL = f"""
WITH {q.landmarks_cte()}
SELECT * FROM (
  SELECT a.landmark_id AS left_id, b.landmark_id AS right_id,
         sqrt((a.lon - b.lon) * (a.lon - b.lon) + (a.lat - b.lat) * (a.lat - b.lat)) AS distance
  FROM pts a, pts b WHERE a.category = 'hospital' AND b.category = 'school')
WHERE distance <= 0.05
"""


def landmark_pairs_within(spark: SparkSession, tables_dir: str, d: float = 0.01) -> DataFrame:
    """Every ordered pair of landmarks within planar distance d, self pairs included."""
    pts = valid_landmarks(spark, tables_dir)
    pairs = spatial.distance_join(_renamed(pts, "l_", "left_id"), _renamed(pts, "r_", "right_id"),
                                  d, ("l_lon", "l_lat"), ("r_lon", "r_lat"))
    return pairs.select("left_id", "right_id", "distance")


def _self_pairs_sql(d: float) -> str:
    return f"""
WITH {q.landmarks_cte()}
SELECT * FROM (
  SELECT a.landmark_id AS left_id, b.landmark_id AS right_id,
         sqrt((a.lon - b.lon) * (a.lon - b.lon) + (a.lat - b.lat) * (a.lat - b.lat)) AS distance
  FROM pts a, pts b)
WHERE distance <= {d!r}
"""


LANDMARK_PAIRS_WITHIN_SQL = _self_pairs_sql(0.01)


def landmark_pairs_within_km(spark: SparkSession, tables_dir: str, d_km: float = 1.0) -> DataFrame:
    """Every ordered pair of landmarks within d_km kilometres on the sphere."""
    pts = valid_landmarks(spark, tables_dir)
    pairs = spatial.distance_join_km(_renamed(pts, "l_", "left_id"), _renamed(pts, "r_", "right_id"),
                                     d_km, ("l_lon", "l_lat"), ("r_lon", "r_lat"))
    return pairs.select("left_id", "right_id", "distance_km")


LANDMARK_PAIRS_WITHIN_KM_SQL = f"""
WITH {q.landmarks_cte()}
SELECT * FROM (
  SELECT a.landmark_id AS left_id, b.landmark_id AS right_id,
         {_haversine_sql('a.lon', 'a.lat', 'b.lon', 'b.lat')} AS distance_km
  FROM pts a, pts b)
WHERE distance_km <= 1.0
"""


# --- per-geometry counts ---------------------------------------------------------

def landmarks_per_area(spark: SparkSession, tables_dir: str, tile: float | None = None) -> DataFrame:
    """Landmarks inside each valid census area, 0 for areas with none."""
    areas = valid_areas(spark, tables_dir)
    counts = count_points_in_rectangles(areas, valid_landmarks(spark, tables_dir), ["area_id"], tile)
    return (
        areas.select("area_id")
        .join(counts, "area_id", "left")
        .select("area_id", F.coalesce("point_count", F.lit(0)).cast("bigint").alias("point_count"))
    )


LANDMARKS_PER_AREA_SQL = f"""
WITH {q.landmarks_cte()}, {q.areas_cte()}
SELECT area_id, CAST(count(landmark_id) AS BIGINT) AS point_count
FROM areas LEFT JOIN pts ON lon BETWEEN xmin AND xmax AND lat BETWEEN ymin AND ymax
GROUP BY area_id
"""


def landmark_neighbor_counts(spark: SparkSession, tables_dir: str, d: float = 0.05) -> DataFrame:
    """For each valid landmark, the number of other landmarks within planar distance d.

    Landmarks sharing a coordinate are first collapsed into one weighted
    point, so a spot shared by many rows is joined once instead of
    producing a quadratic number of pairs; the neighbour sums then come from
    a half-neighbourhood tile join of the distinct points.
    """
    pts = valid_landmarks(spark, tables_dir)
    near = spatial.weight_within(spatial.weighted_points(pts), d).select(
        F.col("lon").alias("l_lon"), F.col("lat").alias("l_lat"), "within"
    )
    joined = pts.join(near, (pts["lon"] == near["l_lon"]) & (pts["lat"] == near["l_lat"]), "left")
    # Each landmark is within distance 0 of itself; it is not its own neighbour.
    return joined.select(
        "landmark_id",
        (F.coalesce("within", F.lit(1)) - 1).cast("bigint").alias("neighbor_count"),
    )


LANDMARK_NEIGHBOR_COUNTS_SQL = f"""
WITH {q.landmarks_cte()}
SELECT a.landmark_id,
       CAST(count(b.landmark_id) AS BIGINT) AS neighbor_count
FROM pts a LEFT JOIN pts b
  ON a.landmark_id <> b.landmark_id
 AND sqrt((a.lon - b.lon) * (a.lon - b.lon) + (a.lat - b.lat) * (a.lat - b.lat)) <= 0.05
GROUP BY a.landmark_id
"""


# --- count reports -------------------------------------------------------------------

def _report(spark: SparkSession, name: str, count: int, report_path: str | None) -> DataFrame:
    """Write the two-row report of one count and return it as ``query, match_count``."""
    path = report_path or job_dir(spark, "reports", name)
    write_count_report(spark, name, count, path)
    return spark.createDataFrame([(name, count)], "query STRING, match_count BIGINT")


def range_query_count(spark: SparkSession, tables_dir: str, rectangle: str = DEFAULT_RECTANGLE,
                      report_path: str | None = None) -> DataFrame:
    """Count landmarks inside a rectangle and write the two-row count report."""
    xmin, ymin, xmax, ymax = decode.decode_rectangle_text(rectangle)
    lm = tables.landmarks(spark, tables_dir).select("point")
    flagged = decode.decode_points(lm, "point")
    inside = F.col("lon").between(xmin, xmax) & F.col("lat").between(ymin, ymax)
    row = flagged.agg(
        F.count_if(F.col("is_valid") & inside).alias("matched"),
        F.count_if(~F.col("is_valid")).alias("skipped"),
    ).first()
    log.info("rangequery: %d rows skipped as malformed", row["skipped"])
    return _report(spark, "rangequery", row["matched"], report_path)


RANGE_QUERY_COUNT_SQL = f"""
WITH {q.landmarks_cte()}
SELECT 'rangequery' AS query, CAST(count(*) AS BIGINT) AS match_count FROM pts
WHERE lon BETWEEN -93.71 AND -93.38 AND lat BETWEEN 33.02 AND 33.27
"""


def range_join_count(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Count (census area, landmark) containment pairs and write the count report."""
    per_area = count_points_in_rectangles(valid_areas(spark, tables_dir), valid_landmarks(spark, tables_dir),
                                          ["area_id"])
    total = per_area.agg(F.coalesce(F.sum("point_count"), F.lit(0)).alias("n")).first()["n"]
    return _report(spark, "rangejoinquery", int(total), report_path)


RANGE_JOIN_COUNT_SQL = f"""
WITH {q.landmarks_cte()}, {q.areas_cte()}
SELECT 'rangejoinquery' AS query, CAST(count(*) AS BIGINT) AS match_count FROM areas JOIN pts
  ON lon BETWEEN xmin AND xmax AND lat BETWEEN ymin AND ymax
"""


def distance_query_count(spark: SparkSession, tables_dir: str, center: str = DEFAULT_CENTER,
                         d: float = 1.0, report_path: str | None = None) -> DataFrame:
    """Count landmarks within planar distance d of a centre and write the count report."""
    matched = spatial.count_matches(landmarks_near_point(spark, tables_dir, center, d), "distancequery")
    return _report(spark, "distancequery", matched.first()["match_count"], report_path)


DISTANCE_QUERY_COUNT_SQL = f"""
WITH {q.landmarks_cte()}
SELECT 'distancequery' AS query, CAST(count(*) AS BIGINT) AS match_count FROM pts
WHERE sqrt((lon - (-88.402)) * (lon - (-88.402)) + (lat - 32.281) * (lat - 32.281)) <= 1.0
"""


def count_landmark_pairs_within(spark: SparkSession, tables_dir: str, d: float) -> DataFrame:
    """One row, ``pair_count``: ordered landmark pairs within d, without emitting them.

    Identical coordinates are collapsed into weighted points; the count is
    the sum of weight products over a half-neighbourhood tile join of the
    distinct points.
    """
    spots = spatial.weighted_points(valid_landmarks(spark, tables_dir))
    return spatial.self_pair_weight(spots, d).select(F.col("pair_weight").alias("pair_count"))


def distance_join_count(spark: SparkSession, tables_dir: str, d: float = 0.1,
                        report_path: str | None = None) -> DataFrame:
    """Count ordered landmark pairs within planar distance d and write the count report."""
    count = count_landmark_pairs_within(spark, tables_dir, d).first()["pair_count"]
    return _report(spark, "distancejoinquery", count, report_path)


DISTANCE_JOIN_COUNT_SQL = f"""
WITH {q.landmarks_cte()}
SELECT 'distancejoinquery' AS query, CAST(count(*) AS BIGINT) AS match_count FROM pts a, pts b
WHERE sqrt((a.lon - b.lon) * (a.lon - b.lon) + (a.lat - b.lat) * (a.lat - b.lat)) <= 0.1
"""
