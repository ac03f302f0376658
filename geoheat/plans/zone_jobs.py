"""Jobs that count taxi pickups inside zone and census-area rectangles.

A zone is identified by its rectangle **text**: a text listed twice counts
its pickups twice, and two spellings of one box stay apart (see
``geoheat.operators.hotspots``).

Pickups are never shuffled raw when the zone side is small: Spark broadcasts
the tiled zone side when its estimated size is under the broadcast
threshold, and the per-zone counts are partially aggregated before the
only shuffle. For a large rectangle side, the tile join shuffles and AQE
splits a hot tile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.functions.geometry import with_point
from geoheat.operators import decode, spatial
from geoheat.operators.hotspots import hot_zones, order_zones, weighted_for_join, zone_counts, zone_texts
from geoheat.plans import duckdb_text as q
from geoheat.sources import tables
from geoheat.sources.sinks import write_result
from geoheat.sources.storage import job_dir

DEFAULT_PICKUP_RECTANGLE = "-74.0,40.73,-73.95,40.78"


def trip_pickup_points(trips: DataFrame, keep: tuple[Column | str, ...] = ()) -> DataFrame:
    """``lon, lat`` (+ ``keep``) of trip lines with a valid pickup point, time ignored."""
    decoded = with_point(trips, "pickup_point")
    return decoded.select("lon", "lat", *keep).where(F.col("lon").isNotNull())


def hot_zone_counts(spark: SparkSession, tables_dir: str, zones_table: str = tables.ZONE_BOXES,
                    trips: DataFrame | None = None, rects: DataFrame | None = None,
                    ordered: bool = True) -> DataFrame:
    """Pickups per valid zone rectangle text in text order (zones without pickups have no row)."""
    trips = trips if trips is not None else tables.trip_lines(spark, tables_dir)
    rects = rects if rects is not None else tables.read_table(spark, tables_dir, zones_table)
    return hot_zones(trip_pickup_points(trips), rects, ordered=ordered)


def hot_zone_analysis(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                      zones_table: str = tables.ZONE_BOXES, trips: DataFrame | None = None,
                      rects: DataFrame | None = None, more_paths: tuple[str, ...] = ()) -> DataFrame:
    """Hot-zone counts written as one headerless CSV (rectangle quoted, count bare) in text order.

    The counts are checkpointed once, then written (to ``output_path`` and any
    ``more_paths``) and returned.
    """
    job_dir(spark)  # makes sure a checkpoint folder is set
    counts = hot_zone_counts(spark, tables_dir, zones_table, trips, rects, ordered=False).checkpoint()
    for path in (output_path or job_dir(spark, "hotzoneanalysis"), *more_paths):
        # Rectangle texts contain commas, so the CSV writer quotes them; counts stay bare.
        write_result(counts, path, order_by=["rectangle"], columns=["rectangle", "point_count"])
    return order_zones(counts.select("rectangle", "point_count"))


HOT_ZONE_COUNTS_SQL = f"""
WITH {q.pickups_cte('pickups', with_time=False)}, {q.zones_cte()}
SELECT rectangle, CAST(count(*) AS BIGINT) AS point_count
FROM zones JOIN pickups ON lon BETWEEN xmin AND xmax AND lat BETWEEN ymin AND ymax
GROUP BY rectangle
"""


def hot_zones_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per valid zone text, zones without pickups listed as 0."""
    return hot_zones(trip_pickup_points(tables.trip_lines(spark, tables_dir)),
                     tables.zone_boxes(spark, tables_dir), include_empty=True)


HOT_ZONES_ALL_SQL = f"""
WITH {q.pickups_cte('pickups', with_time=False)}, {q.zones_cte()}
SELECT rectangle, CAST(count(lon) AS BIGINT) AS point_count
FROM zones LEFT JOIN pickups ON lon BETWEEN xmin AND xmax AND lat BETWEEN ymin AND ymax
GROUP BY rectangle
"""


def top_hot_zones(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k zone texts with the most pickups, ties by text; with ``rank``."""
    from pyspark.sql import Window

    order = [F.col("point_count").desc(), F.col("rectangle").asc()]
    top = hot_zone_counts(spark, tables_dir, ordered=False).orderBy(*order).limit(k)
    # At most k rows reach this window.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "rectangle", "point_count")


TOP_HOT_ZONES_SQL = f"""
WITH counts AS ({HOT_ZONE_COUNTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY point_count DESC, rectangle) AS INTEGER) AS rank,
       rectangle, point_count
FROM counts ORDER BY point_count DESC, rectangle LIMIT 10
"""


def hot_zones_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per (calendar month of pickup time, zone text)."""
    pickups = decode.extract_pickups(tables.trip_lines(spark, tables_dir), keep=()).select(
        "lon", "lat", F.date_format("pickup_ts", "yyyy-MM").alias("month")
    )
    zones = zone_texts(tables.zone_boxes(spark, tables_dir))
    return zone_counts(zones, pickups, by=("month",)).select("month", "rectangle", "point_count")


HOT_ZONES_BY_MONTH_SQL = f"""
WITH {q.pickups_cte()}, {q.zones_cte()}
SELECT strftime(pickup_ts, '%Y-%m') AS month, rectangle, CAST(count(*) AS BIGINT) AS point_count
FROM zones JOIN pickups ON lon BETWEEN xmin AND xmax AND lat BETWEEN ymin AND ymax
GROUP BY 1, 2
"""


def hot_zone_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per (calendar day of pickup time, zone text)."""
    pickups = decode.extract_pickups(tables.trip_lines(spark, tables_dir), keep=()).select(
        "lon", "lat", F.to_date("pickup_ts").alias("pickup_date")
    )
    zones = zone_texts(tables.zone_boxes(spark, tables_dir))
    return zone_counts(zones, pickups, by=("pickup_date",)).select(
        "pickup_date", "rectangle", "point_count"
    )


HOT_ZONE_DAILY_COUNTS_SQL = f"""
WITH {q.pickups_cte()}, {q.zones_cte()}
SELECT CAST(pickup_ts AS DATE) AS pickup_date, rectangle, CAST(count(*) AS BIGINT) AS point_count
FROM zones JOIN pickups ON lon BETWEEN xmin AND xmax AND lat BETWEEN ymin AND ymax
GROUP BY 1, 2
"""


def hot_zones_distinct_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per distinct zone box (by bounds), each box counted once."""
    lines = decode.decode_rectangles(tables.zone_boxes(spark, tables_dir).select("rectangle"),
                                     valid_col=None, on_error="drop")
    boxes = lines.groupBy("xmin", "ymin", "xmax", "ymax").agg(
        F.count(F.lit(1)).cast("bigint").alias("zone_lines")
    )
    plan = spatial.plan_levels(boxes)
    points = weighted_for_join(trip_pickup_points(tables.trip_lines(spark, tables_dir)), plan)
    pairs = spatial.range_join(boxes, points, plan=plan)
    return pairs.groupBy("xmin", "ymin", "xmax", "ymax", "zone_lines").agg(
        F.sum("_w").cast("bigint").alias("point_count")
    ).select("xmin", "ymin", "xmax", "ymax", "point_count", "zone_lines")


HOT_ZONES_DISTINCT_BOXES_SQL = f"""
WITH {q.pickups_cte('pickups', with_time=False)},
lines AS (SELECT * FROM (SELECT {q.rect_select('rectangle')} FROM zone_boxes) WHERE xmin IS NOT NULL),
boxes AS (SELECT xmin, ymin, xmax, ymax, CAST(count(*) AS BIGINT) AS zone_lines FROM lines GROUP BY ALL)
SELECT xmin, ymin, xmax, ymax, CAST(count(*) AS BIGINT) AS point_count, zone_lines
FROM boxes JOIN pickups ON lon BETWEEN xmin AND xmax AND lat BETWEEN ymin AND ymax
GROUP BY xmin, ymin, xmax, ymax, zone_lines
"""


def zone_box_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct zone text: how often listed, decoded bounds, and whether its box repeats."""
    texts = tables.zone_boxes(spark, tables_dir).groupBy("rectangle").agg(
        F.count(F.lit(1)).alias("lines")
    )
    decoded = decode.decode_rectangles(texts)
    spellings = decoded.where("is_valid").groupBy("xmin", "ymin", "xmax", "ymax").agg(
        F.count(F.lit(1)).alias("spellings")
    )
    return decoded.join(spellings, ["xmin", "ymin", "xmax", "ymax"], "left").select(
        "rectangle", "lines", "is_valid", "xmin", "ymin", "xmax", "ymax",
        F.when(F.col("is_valid"), F.col("spellings") > 1).alias("duplicate_box"),
    )


ZONE_BOX_VALIDATION_SQL = f"""
WITH texts AS (SELECT rectangle, CAST(count(*) AS BIGINT) AS lines FROM zone_boxes GROUP BY rectangle),
decoded AS (SELECT rectangle, lines, {q.rect_select('rectangle')} FROM texts),
spell AS (SELECT xmin, ymin, xmax, ymax, count(*) AS n FROM decoded WHERE xmin IS NOT NULL GROUP BY ALL)
SELECT d.rectangle, d.lines, d.xmin IS NOT NULL AS is_valid, d.xmin, d.ymin, d.xmax, d.ymax,
       CASE WHEN d.xmin IS NOT NULL THEN s.n > 1 END AS duplicate_box
FROM decoded d LEFT JOIN spell s
  ON d.xmin = s.xmin AND d.ymin = s.ymin AND d.xmax = s.xmax AND d.ymax = s.ymax
"""


def census_area_pickup_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups inside each census area with at least one, keyed by area_id."""
    areas = decode.decode_rectangles(
        tables.census_areas(spark, tables_dir).select("area_id", "rectangle"),
        valid_col=None, on_error="drop",
    )
    # Areas sharing a text share the join: count once per text, then hand out by area.
    per_text = zone_counts(zone_texts(areas), trip_pickup_points(tables.trip_lines(spark, tables_dir)),
                                  per_line=False)
    return areas.select("area_id", "rectangle").join(per_text, "rectangle").select("area_id", "point_count")


CENSUS_AREA_PICKUP_COUNTS_SQL = f"""
WITH {q.pickups_cte('pickups', with_time=False)}, {q.areas_cte()}
SELECT area_id, CAST(count(*) AS BIGINT) AS point_count
FROM areas JOIN pickups ON lon BETWEEN xmin AND xmax AND lat BETWEEN ymin AND ymax
GROUP BY area_id
"""


def area_code_pickup_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per census area code: the sum over its areas, so a pickup inside two of them counts twice."""
    codes = tables.census_areas(spark, tables_dir).select("area_id", "area_code")
    return codes.join(census_area_pickup_counts(spark, tables_dir), "area_id").groupBy("area_code").agg(
        F.sum("point_count").cast("bigint").alias("point_count"))


AREA_CODE_PICKUP_COUNTS_SQL = f"""
WITH counts AS ({CENSUS_AREA_PICKUP_COUNTS_SQL})
SELECT area_code, CAST(sum(point_count) AS BIGINT) AS point_count
FROM census_areas JOIN counts USING (area_id) GROUP BY area_code
"""


def pickups_in_rectangle(spark: SparkSession, tables_dir: str,
                         rectangle: str = DEFAULT_PICKUP_RECTANGLE) -> DataFrame:
    """Raw trip lines whose pickup point lies inside one rectangle, time ignored."""
    bounds = decode.decode_rectangle_text(rectangle)
    points = trip_pickup_points(tables.trip_lines(spark, tables_dir),
                                keep=("pickup_point", "file_month", "received_at"))
    return spatial.range_filter(points, bounds).select(
        "pickup_point", "lon", "lat", "file_month", "received_at"
    )


PICKUPS_IN_RECTANGLE_SQL = f"""
SELECT t.pickup_point, t.lon, t.lat, t.file_month, t.received_at FROM (
  SELECT pickup_point, {q.point_lon('pickup_point')} AS lon, {q.point_lat('pickup_point')} AS lat,
         file_month, received_at FROM trip_lines) t
WHERE lon BETWEEN -74.0 AND -73.95 AND lat BETWEEN 40.73 AND 40.78
"""


def pickup_pair_count(spark: SparkSession, tables_dir: str, d: float = 0.001) -> DataFrame:
    """Ordered pairs of pickups within planar distance d, counted without emitting them.

    Pickups at one coordinate (a taxi stand can hold a large share of all
    lines) are collapsed into one weighted point before the self-join, so
    k pickups at one spot cost one row and contribute k * k pairs.
    """
    spots = spatial.weighted_points(trip_pickup_points(tables.trip_lines(spark, tables_dir)))
    return spatial.self_pair_weight(spots, d).select(F.col("pair_weight").alias("pair_count"))


PICKUP_PAIR_COUNT_SQL = f"""
WITH {q.pickups_cte('pickups', with_time=False)},
spots AS (SELECT lon, lat, count(*) AS w FROM pickups GROUP BY lon, lat)
SELECT CAST(coalesce(sum(a.w * b.w), 0) AS BIGINT) AS pair_count FROM spots a, spots b
WHERE sqrt((a.lon - b.lon) * (a.lon - b.lon) + (a.lat - b.lat) * (a.lat - b.lat)) <= 0.001
"""


def landmark_pickup_counts(spark: SparkSession, tables_dir: str, d: float = 0.01) -> DataFrame:
    """For each landmark with a pickup within planar distance d, the number of such pickups.

    Pickups are collapsed to weighted coordinates; pickups keep one tile each
    and the (smaller) landmark side is copied to the tiles its radius touches.
    """
    from geoheat.plans.landmark_jobs import valid_landmarks

    spots = spatial.weighted_points(trip_pickup_points(tables.trip_lines(spark, tables_dir)))
    lm = valid_landmarks(spark, tables_dir).select(
        "landmark_id", F.col("lon").alias("l_lon"), F.col("lat").alias("l_lat")
    )
    pairs = spatial.distance_join(spots, lm, d, ("lon", "lat"), ("l_lon", "l_lat"), out=None)
    return pairs.groupBy("landmark_id").agg(F.sum("weight").cast("bigint").alias("pickup_count"))


LANDMARK_PICKUP_COUNTS_SQL = f"""
WITH {q.pickups_cte('pickups', with_time=False)}, {q.landmarks_cte()},
spots AS (SELECT lon, lat, count(*) AS w FROM pickups GROUP BY lon, lat)
SELECT landmark_id, CAST(sum(w) AS BIGINT) AS pickup_count FROM pts, spots s
WHERE sqrt((pts.lon - s.lon) * (pts.lon - s.lon) + (pts.lat - s.lat) * (pts.lat - s.lat)) <= 0.01
GROUP BY landmark_id
"""
