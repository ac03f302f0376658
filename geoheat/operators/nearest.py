"""Nearest points without a search limit.

Both point sets are laid into a pyramid of tiles: leaves of ``LEAF`` degrees,
then tiles of 4 x 4 smaller ones, up to a few that hold everything. The search
walks down both pyramids at once. For a tile of one set it keeps those tiles of
the other that can still hold the nearest point of any of its points: a tile
further away than the farthest corner of another one is out. Far from all
points, few tiles on their near edge are left at every level; amid dense points,
only the tiles around. So the work follows the number of tiles, not of pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoheat.functions.geometry import planar_distance
from geoheat.operators.spatial import _tile
from geoheat.sources.storage import stored

#: Side of the smallest tiles, in degrees: some hundred places at six decimals.
LEAF = 2.0**-15
#: Each tile has 2**SHIFT by 2**SHIFT smaller ones. A pair of tiles makes 16**SHIFT pairs of
#: these to choose from, so flat pyramids move far more rows than steep ones.
SHIFT = 2
#: Tile bounds are compared with this slack, so that rounding never loses the nearest point.
_SLACK = 1 + 1e-9


def _in_leaves(points: DataFrame) -> DataFrame:
    return points.select("lon", "lat", _tile(F.col("lon"), LEAF).alias("x"), _tile(F.col("lat"), LEAF).alias("y"))


def _tiles(leaves: DataFrame, level: int, side: str) -> DataFrame:
    """Occupied tiles of a level, the tile above each, and the bounds of its points."""
    up = lambda c, n: F.shiftright(c, SHIFT * n)
    tiles = leaves.groupBy(up("x", level).alias("x"), up("y", level).alias("y")).agg(
        F.min("xmin").alias("xmin"), F.max("xmax").alias("xmax"), F.min("ymin").alias("ymin"), F.max("ymax").alias("ymax"))
    return tiles.select(
        F.struct(up("x", 1).alias("x"), up("y", 1).alias("y")).alias(f"{side}_above"), F.struct("x", "y").alias(side),
        F.struct("xmin", "xmax", "ymin", "ymax").alias(f"{side}_box"))


def _gap(axis: str, far: bool) -> Column:
    """Least or greatest distance between the boxes ``a`` and ``b`` along an axis."""
    a_low, a_high, b_low, b_high = (F.col(f"{s}_box.{axis}{end}") for s in "ab" for end in ("min", "max"))
    if far:
        return F.greatest(a_high - b_low, b_high - a_low)
    return F.greatest(a_low - b_high, b_low - a_high, F.lit(0.0))


def _box_distance(far: bool) -> Column:
    x, y = _gap("x", far), _gap("y", far)
    return F.sqrt(x * x + y * y)


def nearest_distance(points: DataFrame, targets: DataFrame) -> DataFrame:
    """``lon, lat, distance``: each distinct point with the planar distance to its nearest target.

    Both sides have ``lon, lat`` without nulls. Without targets there are no rows.
    """
    sides = {"a": stored(_in_leaves(points.select("lon", "lat").distinct()), "points"),
             "b": stored(_in_leaves(targets.select("lon", "lat").distinct()), "targets")}
    leaves = {side: stored(placed.groupBy("x", "y").agg(
        F.min("lon").alias("xmin"), F.max("lon").alias("xmax"), F.min("lat").alias("ymin"), F.max("lat").alias("ymax")), "tiles")
        for side, placed in sides.items()}
    furthest = leaves["a"].unionByName(leaves["b"]).agg(F.max(F.greatest(F.abs("x"), F.abs("y")))).first()[0] or 0
    top = -(-furthest.bit_length() // SHIFT)
    # The top level has one tile on each side of both axes, four at most.
    a, b = (_tiles(leaves[side], top, side).withColumn("root", F.lit(1)) for side in "ab")
    pairs = a.join(b, "root").select("a", "b")
    nearest = F.min(_box_distance(far=True)).over(Window.partitionBy("a"))
    for level in range(top - 1, -1, -1):
        below = pairs.select(F.col("a").alias("a_above"), F.col("b").alias("b_above"))
        met = below.join(_tiles(leaves["a"], level, "a"), "a_above").join(_tiles(leaves["b"], level, "b"), "b_above")
        pairs = met.select("a", "b", _box_distance(far=False).alias("least"), nearest.alias("enough"))
        pairs = stored(pairs.where(F.col("least") <= F.col("enough") * _SLACK).select("a", "b"), "near-tiles")
    of = lambda side: sides[side].select(F.struct("x", "y").alias(side), F.col("lon").alias(f"{side}_lon"), F.col("lat").alias(f"{side}_lat"))
    distance = planar_distance(F.col("a_lon"), F.col("a_lat"), F.col("b_lon"), F.col("b_lat"))
    return pairs.join(of("a"), "a").join(of("b"), "b").groupBy(
        F.col("a_lon").alias("lon"), F.col("a_lat").alias("lat")).agg(F.min(distance).alias("distance"))
