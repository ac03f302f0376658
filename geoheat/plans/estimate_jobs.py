"""Quick estimates of the large joins: pair counts and busy-zone counts.

Sampling happens right after the scan, before decoding or joining, so the
expensive join only sees the sample. Each estimate states its error: the
pair counts are within ``rel_error`` (relative) with high probability and
exact below 10,000 pairs; the busy-zone counts are sized so that every
zone holding at least 1% of all pickups is within 10%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.operators import decode, spatial
from geoheat.operators.estimate import estimate_total, sample_fraction
from geoheat.operators.hotspots import zone_counts, zone_texts
from geoheat.plans import landmark_jobs, zone_jobs
from geoheat.sources import tables

# Sampled rows per round; enough for a few percent error on typical joins.
DEFAULT_SAMPLE_ROWS = 200_000


def _one_value(spark: SparkSession, value: float) -> DataFrame:
    return spark.createDataFrame([(float(value),)], "match_count_estimate DOUBLE")


def range_join_count_estimate(spark: SparkSession, tables_dir: str, rel_error: float = 0.05,
                              sample_rows: int = DEFAULT_SAMPLE_ROWS) -> DataFrame:
    """Estimated number of (census area, landmark) containment pairs."""
    areas = landmark_jobs.valid_areas(spark, tables_dir).select("xmin", "ymin", "xmax", "ymax")
    raw = tables.landmarks(spark, tables_dir).select("landmark_id", "point")

    def matches(f: float) -> DataFrame:
        sampled = decode.decode_points(raw.sample(fraction=f), "point", valid_col=None, on_error="drop")
        return spatial.range_join(areas, sampled).groupBy("landmark_id").agg(F.count(F.lit(1)).alias("m"))

    def exact() -> int:
        return landmark_jobs.areas_landmarks_pairs(spark, tables_dir).count()

    value = estimate_total(matches, exact, sample_fraction(raw.count(), sample_rows), rel_error)
    return _one_value(spark, value)


def distance_join_count_estimate(spark: SparkSession, tables_dir: str, d: float = 0.1,
                                 rel_error: float = 0.05,
                                 sample_rows: int = DEFAULT_SAMPLE_ROWS) -> DataFrame:
    """Estimated number of ordered landmark pairs within planar distance d."""
    if d < 0:
        return _one_value(spark, 0.0)
    raw = tables.landmarks(spark, tables_dir).select("landmark_id", "point")
    spots = spatial.weighted_points(landmark_jobs.valid_landmarks(spark, tables_dir)).select(
        F.col("lon").alias("r_lon"), F.col("lat").alias("r_lat"), "weight"
    )

    def matches(f: float) -> DataFrame:
        sampled = decode.decode_points(raw.sample(fraction=f), "point", valid_col=None, on_error="drop")
        pairs = spatial.distance_join(sampled, spots, d, ("lon", "lat"), ("r_lon", "r_lat"), out=None)
        return pairs.groupBy("landmark_id").agg(F.sum("weight").alias("m"))

    def exact() -> int:
        return landmark_jobs.count_landmark_pairs_within(spark, tables_dir, d).first()["pair_count"]

    value = estimate_total(matches, exact, sample_fraction(raw.count(), sample_rows), rel_error)
    return _one_value(spark, value)


def hot_zone_counts_estimate(spark: SparkSession, tables_dir: str, rel_error: float = 0.10,
                             z: float = 3.5, busy_share: float = 0.01) -> DataFrame:
    """Estimated pickups per zone text; zones with >= ``busy_share`` of pickups are within ``rel_error``.

    A zone with c pickups sampled at rate f has relative standard error
    sqrt((1 - f) / (f c)); requiring z of them within ``rel_error`` for
    c >= busy_share * N gives f >= z^2 / (rel_error^2 * busy_share * N).
    N is taken from the file metadata row count, padded for invalid lines.
    """
    trips = tables.trip_lines(spark, tables_dir)
    n_rows = trips.count()
    needed = z * z / (rel_error * rel_error * busy_share)
    f = sample_fraction(n_rows, int(1.25 * needed))
    points = zone_jobs.trip_pickup_points(trips.select("pickup_point").sample(fraction=f) if f < 1 else trips)
    zones = zone_texts(tables.zone_boxes(spark, tables_dir))
    counts = zone_counts(zones, points)
    return counts.select("rectangle", (F.col("point_count") / F.lit(f)).alias("point_count_estimate"))
