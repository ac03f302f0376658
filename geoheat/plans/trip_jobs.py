"""Jobs about whole trips: each trip once, and trips from zone to zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.functions.geometry import with_point
from geoheat.operators.hotspots import zone_texts
from geoheat.operators.spatial import range_join
from geoheat.plans import duckdb_text as q
from geoheat.sources import tables
from geoheat.sources.storage import stored

#: What a trip line says of the trip itself, and not of its delivery.
TRIP_FIELDS = [c for c in tables.TRIP_COLUMNS if c not in ("file_month", "received_at")]


def row_id(fields: list[tuple[str, str]]) -> Column:
    """A text id of a row, the same in every run: SHA-256 over its fields, given as names and types.

    Each field is written with its length, so that fields can't run into each
    other, and null differs from every text. Doubles are written bit by bit in
    hexadecimal, with one zero and one NaN.
    """
    def written(name: str, kind: str) -> Column:
        value = F.format_string("%a", F.col(name) + F.lit(0.0)) if kind == "double" else F.col(name).cast("string")
        return F.when(F.col(name).isNull(), "-").otherwise(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value))

    return F.sha2(F.concat(*[written(name, kind) for name, kind in fields]), 256)


def unique_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip once, however often and in however many files it was delivered.

    Lines that agree in all fields but their delivery are one trip: null equals
    null, NaN equals NaN and 0.0 equals -0.0. Malformed lines take part. The
    counts are added up where lines are read, so a trip delivered very often is
    one row per task when it is shuffled.
    """
    trips = tables.trip_lines(spark, tables_dir)
    merged = trips.groupBy(*TRIP_FIELDS).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.size(F.collect_set("file_month")).cast("bigint").alias("file_count"),
        F.min("received_at").alias("first_received_at"),
    )
    fields = [(name, kind) for name, kind in trips.dtypes if name in TRIP_FIELDS]
    return merged.select(row_id(fields).alias("trip_id"), *TRIP_FIELDS, "line_count", "file_count", "first_received_at")


UNIQUE_TRIPS_SQL = f"""
SELECT {', '.join(TRIP_FIELDS)}, CAST(count(*) AS BIGINT) AS line_count,
       CAST(count(DISTINCT file_month) AS BIGINT) AS file_count, min(received_at) AS first_received_at
FROM trip_lines GROUP BY {', '.join(TRIP_FIELDS)}
"""


def _zone_sets(points: DataFrame, zones: DataFrame) -> DataFrame:
    """``lon, lat, zones``: the sorted numbers of the zones around each distinct point that has any."""
    inside = range_join(zones, points.distinct())
    return inside.groupBy("lon", "lat").agg(F.sort_array(F.collect_list("zone")).alias("zones"))


def zone_trip_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per pair of pickup and drop-off zone; a zone listed twice counts twice.

    Zones overlap, so a trip can count in many pairs. Trips are merged first by
    their two points, then by the two sets of zones around these; only the
    distinct pairs of sets are spread out into pairs of zones, one end at a time.
    """
    zones = stored(zone_texts(tables.zone_boxes(spark, tables_dir)).withColumn("zone", F.monotonically_increasing_id()), "zones")
    ends = with_point(with_point(tables.trip_lines(spark, tables_dir).select("pickup_point", "dropoff_point"), "pickup_point", "p_lon", "p_lat"),
                      "dropoff_point", "d_lon", "d_lat").where("p_lon is not null and d_lon is not null")
    trips = stored(ends.groupBy("p_lon", "p_lat", "d_lon", "d_lat").agg(F.count(F.lit(1)).alias("trips")), "trip-ends")
    for end in "pd":
        points = trips.select(F.col(f"{end}_lon").alias("lon"), F.col(f"{end}_lat").alias("lat"))
        sets = _zone_sets(points, zones.select("zone", "xmin", "ymin", "xmax", "ymax")).toDF(f"{end}_lon", f"{end}_lat", f"{end}_zones")
        trips = trips.join(sets, [f"{end}_lon", f"{end}_lat"])
    flows = trips.groupBy("p_zones", "d_zones").agg(F.sum("trips").alias("trips"))
    flows = flows.select(F.explode("p_zones").alias("p_zone"), "d_zones", "trips").groupBy("p_zone", "d_zones").agg(F.sum("trips").alias("trips"))
    flows = flows.select("p_zone", F.explode("d_zones").alias("d_zone"), "trips").groupBy("p_zone", "d_zone").agg(F.sum("trips").alias("trips"))
    zone = lambda end, name: zones.select(F.col("zone").alias(f"{end}_zone"), F.col("rectangle").alias(name), F.col("lines").alias(f"{end}_lines"))
    return flows.join(zone("p", "pickup_rectangle"), "p_zone").join(zone("d", "dropoff_rectangle"), "d_zone").select(
        "pickup_rectangle", "dropoff_rectangle", (F.col("trips") * F.col("p_lines") * F.col("d_lines")).cast("bigint").alias("trip_count"))


ZONE_TRIP_FLOWS_SQL = f"""
WITH {q.zones_cte()},
ends AS (SELECT * FROM (SELECT {q.point_lon('pickup_point')} AS plon, {q.point_lat('pickup_point')} AS plat,
         {q.point_lon('dropoff_point')} AS dlon, {q.point_lat('dropoff_point')} AS dlat FROM trip_lines)
         WHERE plon IS NOT NULL AND dlon IS NOT NULL)
SELECT a.rectangle AS pickup_rectangle, b.rectangle AS dropoff_rectangle, CAST(count(*) AS BIGINT) AS trip_count
FROM ends JOIN zones a ON plon BETWEEN a.xmin AND a.xmax AND plat BETWEEN a.ymin AND a.ymax
JOIN zones b ON dlon BETWEEN b.xmin AND b.xmax AND dlat BETWEEN b.ymin AND b.ymax
GROUP BY a.rectangle, b.rectangle
"""
