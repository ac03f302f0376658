"""Jobs about places of pickups: the nearest one to each landmark, and clusters of any shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.operators.density import density_clusters
from geoheat.operators.nearest import nearest_distance
from geoheat.plans import duckdb_text as q
from geoheat.plans.landmark_jobs import valid_landmarks
from geoheat.plans.zone_jobs import trip_pickup_points
from geoheat.sources import tables


def landmark_nearest_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each landmark with a valid point, the distance in degrees to the nearest pickup, however far.

    Null only if there is no valid pickup at all.
    """
    landmarks = valid_landmarks(spark, tables_dir).select("landmark_id", "lon", "lat")
    nearest = nearest_distance(landmarks, trip_pickup_points(tables.trip_lines(spark, tables_dir)))
    return landmarks.join(nearest, ["lon", "lat"], "left").select("landmark_id", "distance")


LANDMARK_NEAREST_PICKUPS_SQL = f"""
WITH {q.pickups_cte('pickups', with_time=False)}, {q.landmarks_cte()},
spots AS (SELECT DISTINCT lon, lat FROM pickups)
SELECT landmark_id, min(sqrt((pts.lon - s.lon) * (pts.lon - s.lon) + (pts.lat - s.lat) * (pts.lat - s.lat))) AS distance
FROM pts LEFT JOIN spots s ON true GROUP BY landmark_id
"""


def pickup_density_clusters(spark: SparkSession, tables_dir: str, d: float = 0.001, m: int = 10) -> DataFrame:
    """Places of pickups as core, border or noise of density clusters.

    A core place has at least ``m`` pickups within ``d`` degrees; ``cluster_lon,
    cluster_lat`` name a cluster by its smallest core place.
    """
    points = trip_pickup_points(tables.trip_lines(spark, tables_dir))
    return density_clusters(points.groupBy("lon", "lat").agg(F.count(F.lit(1)).alias("pickup_count")), d, m)
