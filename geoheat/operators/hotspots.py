"""Hot-zone operators: pickups per zone rectangle, keyed by the rectangle's text.

A zone is its exact rectangle text. The zone side is first reduced to one
row per distinct valid text with its number of lines; pickup counts are then
multiplied by that number, which equals joining every line without repeating
the join work for repeated lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoheat.operators import decode, spatial


def zone_texts(rects: DataFrame, text_col: str = "rectangle") -> DataFrame:
    """Distinct valid rectangle texts with their bounds and number of lines."""
    grouped = rects.groupBy(F.col(text_col).alias("rectangle")).agg(F.count(F.lit(1)).alias("lines"))
    return decode.decode_rectangles(grouped, valid_col=None, on_error="drop")


def weighted_for_join(points: DataFrame, plan: spatial.LevelPlan, by: tuple[str, ...] = ()) -> DataFrame:
    """``lon, lat, [by], _w``: points ready for a range join planned by ``plan``.

    Against a broadcast rectangle side every point is its own row (weight 1)
    and nothing is shuffled before the join. Against a shuffled side, points
    are collapsed to one weighted row per (coordinate, ``by``) first, so a
    spot holding a large share of all rows cannot make one tile hot.
    """
    if plan.broadcast or points.isStreaming:
        # (A stream cannot aggregate before this join; its state store counts instead.)
        return points.select("lon", "lat", *by, F.lit(1).alias("_w"))
    return points.groupBy("lon", "lat", *by).agg(F.count(F.lit(1)).alias("_w"))


def zone_counts(zones: DataFrame, points: DataFrame, by: tuple[str, ...] = (),
                tile: float | None = None, per_line: bool = True) -> DataFrame:
    """``[by], rectangle, point_count`` for zone texts with at least one point.

    ``zones`` comes from ``zone_texts``; ``points`` has ``lon, lat`` and the
    ``by`` columns. ``per_line`` counts every line of a text (a text listed
    twice counts double); otherwise each text once.

    When the zone side is small it is broadcast and the points are counted
    where they are read. When it is not, the points are first collapsed to
    one weighted row per (coordinate, ``by``) -- partial aggregation shrinks a
    spot holding a large share of all pickups to one row per task -- so the
    shuffled join never meets a hot tile of identical points.
    """
    zones = zones.select("rectangle", "lines", "xmin", "ymin", "xmax", "ymax")
    plan = spatial.plan_levels(zones, tile)
    pairs = spatial.range_join(zones, weighted_for_join(points, plan, by), plan=plan)
    weight = F.col("_w") * (F.col("lines") if per_line else F.lit(1))
    return pairs.groupBy(*by, "rectangle").agg(F.sum(weight).cast("bigint").alias("point_count"))


def order_zones(counts: DataFrame) -> DataFrame:
    """Zone counts in ascending rectangle-text order (binary collation)."""
    return counts.orderBy("rectangle")


def hot_zones(points: DataFrame, rects: DataFrame, include_empty: bool = False,
              text_col: str = "rectangle", ordered: bool = True) -> DataFrame:
    """Pickups per valid zone text, in text order; ``include_empty`` lists zones with 0.

    ``ordered=False`` skips the global sort when the caller orders later.
    """
    zones = zone_texts(rects, text_col)
    counts = zone_counts(zones, points)
    if include_empty:
        counts = zones.select("rectangle").join(counts, "rectangle", "left").select(
            "rectangle", F.coalesce("point_count", F.lit(0)).cast("bigint").alias("point_count")
        )
    return order_zones(counts) if ordered else counts
