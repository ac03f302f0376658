"""Density clusters of places, over any number of tiles.

Tiles are so small that all places in one are near each other. That settles most
of the work without comparing places: a tile with enough points has only core
places, and all core places of a tile are in one cluster. Places are compared
where that doesn't settle it: in tiles with fewer than ``m`` points, and between
neighbouring tiles that no chain of other tiles has joined yet.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoheat.functions.geometry import planar_distance
from geoheat.operators.components import components
from geoheat.sources.storage import stored

#: Tiles of side d / sqrt(2) reach places within d up to two tiles away; half of these offsets meet every pair once.
_AROUND = [(x, y) for x in range(-2, 3) for y in range(-2, 3)]
_HALF = [offset for offset in _AROUND if offset > (0, 0)]


def _place(value: Column, side: float) -> Column:
    """Tile index. Where neighbouring doubles are further apart than a tile, each value has its own."""
    steps = value / side
    return F.when(F.abs(steps) < 2.0**52, F.floor(steps)).otherwise(F.xxhash64(value))


def _side(d: float) -> float:
    """Side of a tile in which all places are within ``d`` of each other."""
    return d / math.sqrt(2) * (1 - 1e-9)


def _added(index: Column, n: Column) -> Column:
    """Added without overflow checks: far-off places have hashes for tiles."""
    return F.coalesce(F.try_add(index, n), index)


def _shifted(tile: str, offsets: list[tuple[int, int]]) -> Column:
    x, y = F.col(f"{tile}.x"), F.col(f"{tile}.y")
    return F.explode(F.array(*[F.struct(_added(x, F.lit(i)).alias("x"), _added(y, F.lit(j)).alias("y")) for i, j in offsets]))


def _with_near_tiles(places: DataFrame, d: float) -> DataFrame:
    """Each place once for every tile that comes within ``d`` of it, as ``near_tile``.

    These are about half of the tiles around. Far off, where rounding could
    matter, all tiles around are kept.
    """
    side = _side(d)
    offsets = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in _AROUND])
    steps = {"x": F.col("lon") / side, "y": F.col("lat") / side}
    # Where a place lies in its tile is worked out once, before it is spread.
    within = {f"__{axis}": n - F.floor(n) for axis, n in steps.items()}
    far_off = F.abs(steps["x"]) + F.abs(steps["y"]) > 2.0**32
    spread = places.withColumns(within | {"__far": far_off}).select("*", F.inline(offsets))

    def gap(axis: str, offset: str) -> Column:
        return F.greatest(F.col(offset) - F.col(axis), F.col(axis) - F.col(offset) - 1, F.lit(0.0))

    gap_x, gap_y = gap("__x", "i"), gap("__y", "j")
    reached = gap_x * gap_x + gap_y * gap_y <= (d / side + 1e-5) ** 2
    near_tile = F.struct(_added(F.col("tile.x"), F.col("i")).alias("x"), _added(F.col("tile.y"), F.col("j")).alias("y"))
    return spread.where(F.col("__far") | reached).withColumn("near_tile", near_tile).drop("__x", "__y", "__far", "i", "j")


def _near(places: DataFrame, others: DataFrame, d: float) -> DataFrame:
    """Pairs within ``d``: the columns of ``places``, ``distance``, and ``o_lon, o_lat, o_count``."""
    others = others.select(F.col("tile").alias("near_tile"), F.col("lon").alias("o_lon"), F.col("lat").alias("o_lat"),
                           F.col("pickup_count").alias("o_count"))
    pairs = _with_near_tiles(places, d).join(others, "near_tile").drop("near_tile")
    distance = planar_distance(F.col("lon"), F.col("lat"), F.col("o_lon"), F.col("o_lat"))
    return pairs.withColumn("distance", distance).where(F.col("distance") <= d)


def _tile_links(core: DataFrame, d: float) -> DataFrame:
    """``tile, label``: tiles with core places, labelled by the smallest tile of their cluster."""
    at = F.struct("lon", "lat")
    tiles = stored(core.groupBy("tile").agg(
        F.min("lon").alias("xmin"), F.max("lon").alias("xmax"), F.min("lat").alias("ymin"), F.max("lat").alias("ymax"),
        F.array(F.min_by(at, "lon"), F.max_by(at, "lon"), F.min_by(at, "lat"), F.max_by(at, "lat")).alias("edges")), "core-tiles")
    side = lambda name: tiles.select(*[F.col(c).alias(f"{name}_{c}") for c in tiles.columns])
    gap = lambda c: F.greatest(F.col(f"a_{c}min") - F.col(f"b_{c}max"), F.col(f"b_{c}min") - F.col(f"a_{c}max"), F.lit(0.0))
    near_edges = F.exists("a_edges", lambda a: F.exists("b_edges", lambda b: planar_distance(a.lon, a.lat, b.lon, b.lat) <= d))
    pairs = side("a").withColumn("b_tile", _shifted("a_tile", _HALF)).join(side("b"), "b_tile")
    # A box is at least as near as its places; the slack covers rounding.
    pairs = stored(pairs.where(F.sqrt(gap("x") * gap("x") + gap("y") * gap("y")) <= d * (1 + 1e-9)).withColumn("linked", near_edges), "tile-pairs")
    # Dense neighbours are joined by their outermost places.
    labels = _labelled(tiles.select("tile"), pairs.where("linked").select(F.col("a_tile").alias("a"), F.col("b_tile").alias("b")))
    label = lambda end: labels.select(F.col("tile").alias(f"{end}_tile"), F.col("label").alias(f"{end}_label"))
    unsettled = pairs.where("not linked").join(label("a"), "a_tile").join(label("b"), "b_tile").where("a_label <> b_label")

    def facing(end: str, other: str) -> DataFrame:
        """Core places of one tile of a pair that lie within ``d`` of the other's box."""
        x, y = (F.greatest(F.col(f"{other}_{c}min") - F.col(v), F.col(v) - F.col(f"{other}_{c}max"), F.lit(0.0)) for c, v in (("x", "lon"), ("y", "lat")))
        places = unsettled.join(core.select(F.col("tile").alias(f"{end}_tile"), "lon", "lat"), f"{end}_tile")
        return places.where(F.sqrt(x * x + y * y) <= d * (1 + 1e-9)).select(
            "a_tile", "b_tile", "a_label", "b_label", F.col("lon").alias(f"{end}_lon"), F.col("lat").alias(f"{end}_lat"))

    met = facing("a", "b").join(facing("b", "a"), ["a_tile", "b_tile", "a_label", "b_label"])
    met = met.where(planar_distance(F.col("a_lon"), F.col("a_lat"), F.col("b_lon"), F.col("b_lat")) <= d)
    joined = _labelled(labels.select(F.col("label").alias("tile")).distinct(),
                       met.select(F.col("a_label").alias("a"), F.col("b_label").alias("b")).distinct())
    return labels.join(joined.select(F.col("tile").alias("label"), F.col("label").alias("lowest")), "label").select(
        "tile", F.col("lowest").alias("label"))


def _labelled(tiles: DataFrame, links: DataFrame) -> DataFrame:
    """Every tile with the smallest one that links lead to."""
    found = components(links).select(F.col("id").alias("tile"), "label")
    return stored(tiles.join(found, "tile", "left").select("tile", F.coalesce("label", "tile").alias("label")), "labels")


def density_clusters(places: DataFrame, d: float, m: int) -> DataFrame:
    """Each place as core, border or noise, with the smallest core place of its cluster.

    ``places`` has distinct ``lon, lat`` and their ``pickup_count``. A core place
    has ``m`` points within ``d``, its own included. Core places near each other
    are in one cluster; a border place goes to its nearest core place's.
    """
    if d <= 0:
        raise ValueError("d must be positive")
    side = _side(d)
    tile = F.struct(_place(F.col("lon"), side).alias("x"), _place(F.col("lat"), side).alias("y"))
    places = stored(places.select("lon", "lat", "pickup_count", tile.alias("tile")), "places")
    full = places.groupBy("tile").agg((F.sum("pickup_count") >= m).alias("full"))
    placed = stored(places.join(full, "tile"), "places")
    # Fewer than m places are in each of these tiles, whatever is around them.
    near = _near(placed.where("not full"), placed, d).groupBy("lon", "lat").agg((F.sum("o_count") >= m).alias("is_core"))
    marked = placed.join(near, ["lon", "lat"], "left").withColumn("is_core", F.col("full") | F.coalesce("is_core", F.lit(False)))
    marked = stored(marked.select("lon", "lat", "pickup_count", "tile", "is_core"), "marked-places")

    core = marked.where("is_core")
    in_cluster = core.join(_tile_links(core, d), "tile")
    names = in_cluster.groupBy("label").agg(F.min(F.struct("lon", "lat")).alias("cluster"))
    named = stored(in_cluster.join(names, "label").select("lon", "lat", "pickup_count", "cluster"), "clusters")
    rest = marked.where("not is_core").select("lon", "lat", "pickup_count", "tile")
    nearest = _near(rest, core, d).groupBy("lon", "lat").agg(F.min(F.struct("distance", "o_lon", "o_lat")).alias("to"))
    cluster_of = named.select(F.col("lon").alias("to_lon"), F.col("lat").alias("to_lat"), "cluster")
    border = nearest.select("lon", "lat", F.col("to.o_lon").alias("to_lon"), F.col("to.o_lat").alias("to_lat")).join(
        cluster_of, ["to_lon", "to_lat"]).select("lon", "lat", "cluster")
    others = rest.join(border, ["lon", "lat"], "left").withColumn("kind", F.when(F.col("cluster").isNull(), "noise").otherwise("border"))
    columns = ["lon", "lat", "pickup_count", "kind", F.col("cluster.lon").alias("cluster_lon"), F.col("cluster.lat").alias("cluster_lat")]
    return named.withColumn("kind", F.lit("core")).select(*columns).unionByName(others.select(*columns))
