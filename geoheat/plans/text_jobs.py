"""Jobs that start from the project's native headerless text files.

Trip files are ';'-separated (pickup time in field 2, pickup point in field
6); point files are 'point<TAB>id'; zone files are 'rectangle<TAB>label'.
Every field is read as a string by position and decoded afterwards, so a
malformed value only drops its own line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.operators import decode, spatial
from geoheat.plans import hotcell_jobs, zone_jobs
from geoheat.plans.landmark_jobs import count_points_in_rectangles
from geoheat.sources.sinks import write_count_report
from geoheat.sources.text import read_points, read_rectangles, read_trips


def ingest_trip_text(spark: SparkSession, path: str) -> DataFrame:
    """Typed pickups ``pickup_ts, lon, lat`` of the lines of a trip text file."""
    return decode.extract_pickups(read_trips(spark, path), keep=())


def ingest_point_text(spark: SparkSession, path: str) -> DataFrame:
    """``landmark_id, lon, lat`` of the lines of a point text file whose point decodes."""
    points = read_points(spark, path)
    decoded = decode.decode_points(points, "point", valid_col=None, on_error="drop")
    return decoded.select(F.col("id").cast("bigint").alias("landmark_id"), "lon", "lat")


def hot_zones_from_text(spark: SparkSession, trip_path: str, zone_path: str,
                        output_path: str) -> DataFrame:
    """Hot-zone counts from a trip text file and a zone text file, written as one sorted CSV."""
    trips = read_trips(spark, trip_path)
    rects = read_rectangles(spark, zone_path).select("rectangle")
    return zone_jobs.hot_zone_analysis(spark, "", output_path, trips=trips, rects=rects)


def hot_cells_from_text(spark: SparkSession, trip_path: str, output_path: str) -> DataFrame:
    """The 50 hottest cells of one or more trip text files, written as one CSV in rank order."""
    return hotcell_jobs.hot_cell_analysis(spark, "", output_path, trips=read_trips(spark, trip_path))


def spatial_queries_from_text(spark: SparkSession, point_path: str, rectangle_path: str, output_prefix: str,
                              rectangle: str = "-93.63173,33.0183,-93.359203,33.219456",
                              center: str = "-88.331492,32.324142", d: float = 1.0, pair_d: float = 0.1) -> DataFrame:
    """Count the matches of the four spatial queries over a point and a rectangle text file.

    In order: points inside ``rectangle``; pairs of a rectangle and a point inside
    it; points within ``d`` degrees of ``center``; ordered pairs of points within
    ``pair_d``. Each count is also written as a report, to the prefix followed by
    0 to 3. Malformed lines match nothing. Returns ``query, match_count``.
    """
    points = decode.decode_points(read_points(spark, point_path), "point", valid_col=None, on_error="drop").select("lon", "lat")
    rects = decode.decode_rectangles(read_rectangles(spark, rectangle_path), valid_col=None, on_error="drop")
    per_rectangle = count_points_in_rectangles(rects.select("rectangle", "xmin", "ymin", "xmax", "ymax"), points, ["rectangle"])
    counts = {
        "rangequery": spatial.range_filter(points, decode.decode_rectangle_text(rectangle)).count(),
        "rangejoinquery": per_rectangle.agg(F.sum("point_count")).first()[0] or 0,
        "distancequery": spatial.distance_filter(points, decode.decode_point_text(center), d).count(),
        "distancejoinquery": spatial.self_pair_weight(spatial.weighted_points(points), pair_d).first()["pair_weight"],
    }
    for i, (query, count) in enumerate(counts.items()):
        write_count_report(spark, query, count, f"{output_prefix}{i}")
    return spark.createDataFrame(list(counts.items()), "query string, match_count long")
