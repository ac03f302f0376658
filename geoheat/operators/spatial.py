"""Range and distance queries and joins over typed points and rectangles.

Joins are written as grid equi-joins so that Spark plans a hash or
sort-merge join on tile keys instead of a nested loop:

* **Range join.** Each rectangle is given a *level*: the smallest power-of-two
  multiple of the base tile that is at least as large as its longer side,
  so it covers at most 2 x 2 tiles of its level. Each point gets one tile
  per level in use. The join is on ``(level, tx, ty)``, followed by the
  exact closed-bounds test. ``floor(v / tile)`` is monotonic, so no pair is
  lost, and a point has one tile per level, so no pair repeats.
* **Distance join.** Tiles of side ``max(d, min_tile)``; left points get one
  tile, right points are copied to every tile their radius touches (at most
  3 x 3), then the exact distance test.
* **Kilometre join.** The same on the 3-D unit sphere: the arc radius becomes
  a chord, tiles are cubes of twice the chord (at most 2 x 2 x 2 copies),
  and the exact haversine test follows. Poles and the antimeridian need no
  special case.

The range join broadcasts its rectangle side only when the planning
aggregate has counted it below ``BROADCAST_TILE_ROWS`` tiled rows; other
joins leave broadcasting to Spark's size threshold (re-checked by AQE at run
time). Otherwise the join shuffles on the tile key and AQE's skew-join
handling splits a hot tile across tasks. For counts, ``weighted_points``
collapses identical coordinates first and ``self_pair_weight`` counts
ordered pairs over half of each tile's neighbourhood. Amid many places it
counts whole groups of them at once (see ``crowded``).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoheat.functions.geometry import (
    EARTH_RADIUS_KM,
    chord_for_km,
    haversine_km,
    planar_distance,
    unit_vector,
)
from geoheat.operators.crowded import pair_weight_between
from geoheat.sources.storage import stored

# Relative and absolute slack on copy radii, so rounding never loses a pair.
_REL_SLACK = 1e-9
_ABS_SLACK = 1e-12


def range_filter(points: DataFrame, bounds: tuple[float, float, float, float],
                 lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Points inside a closed axis-aligned rectangle ``(xmin, ymin, xmax, ymax)``."""
    xmin, ymin, xmax, ymax = bounds
    return points.where(F.col(lon).between(xmin, xmax) & F.col(lat).between(ymin, ymax))


def distance_filter(points: DataFrame, center: tuple[float, float], d: float,
                    lon: str = "lon", lat: str = "lat", out: str = "distance") -> DataFrame:
    """Points at planar distance <= d from ``center``, with the distance."""
    px, py = center
    dist = planar_distance(F.col(lon), F.col(lat), F.lit(px), F.lit(py))
    # A padded box first: cheap comparisons that reject most rows early.
    pad = abs(d) * (1 + _REL_SLACK) + _ABS_SLACK
    boxed = points.where(F.col(lon).between(px - pad, px + pad) & F.col(lat).between(py - pad, py + pad))
    return boxed.withColumn(out, dist).where(F.col(out) <= F.lit(float(d)))


def distance_filter_km(points: DataFrame, center: tuple[float, float], d_km: float,
                       lon: str = "lon", lat: str = "lat", out: str = "distance_km") -> DataFrame:
    """Points within ``d_km`` kilometres (haversine) of ``center``, with the distance."""
    px, py = center
    dist = haversine_km(F.lit(px), F.lit(py), F.col(lon), F.col(lat))
    # The arc is at least R * |latitude difference|, so a latitude band keeps
    # every match and spares the trigonometry for most rows. Latitudes beyond
    # the poles lead round the sphere, so the band says nothing about them.
    band = math.degrees(max(d_km, 0.0) / EARTH_RADIUS_KM) * (1 + _REL_SLACK) + _ABS_SLACK
    in_band = F.col(lat).between(py - band, py + band) | (F.abs(lat) > 90)
    banded = points.where(in_band) if abs(py) <= 90 else points
    return banded.withColumn(out, dist).where(F.col(out) <= F.lit(float(d_km)))


_LAST_TILE = float(1 << 60)


def _tile(value: Column, size: Column | float) -> Column:
    """Tile index of a coordinate. Far-off ones share the outermost tile, which leaves room to add offsets."""
    size_col = size if isinstance(size, Column) else F.lit(float(size))
    return F.floor(F.greatest(F.least(value / size_col, F.lit(_LAST_TILE)), F.lit(-_LAST_TILE)))


def _tile_range(lo: Column, hi: Column, size: Column | float) -> Column:
    return F.sequence(_tile(lo, size), _tile(hi, size))


def choose_tile(rects: DataFrame, quantile: float = 0.5) -> float:
    """A tile near a quantile of the rectangle sides (one small aggregate job)."""
    side = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"))
    row = rects.where(F.col("xmin").isNotNull()).agg(
        F.percentile_approx(side, quantile, 1000).alias("median")
    ).first()
    median = row["median"] if row is not None else None
    if median is None or not math.isfinite(median) or median <= 0:
        return 0.01
    return float(median)


def _side() -> Column:
    return F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"))


def _side_exponent() -> Column:
    """ceil(log2(longer side)); very negative for zero-size rectangles, 1,024 for sides beyond a double."""
    return F.coalesce(F.ceil(F.least(F.log2(_side()), F.lit(1024.0))), F.lit(-100_000)).cast("int")


def rectangle_levels(rects: DataFrame, exponent: int) -> DataFrame:
    """Add ``level`` = max(0, ceil(log2(side)) - exponent) for a base tile of 2**exponent."""
    return rects.withColumn("level", F.greatest(F.lit(0), _side_exponent() - F.lit(exponent)))


def _level_size(exponent: int) -> Column:
    return F.pow(F.lit(2.0), F.col("level") + F.lit(exponent))


# Upper bound on (rectangle, tile) rows for which the rectangle side is
# broadcast. A rectangle covers at most 2 x 2 tiles of its level (3 x 3 when
# rounding is unkind, which the bound assumes), and a tiled row is about a
# hundred bytes, so this keeps a broadcast under about 30 MB.
BROADCAST_TILE_ROWS = 300_000


@dataclass(frozen=True)
class LevelPlan:
    """Base tile exponent, levels in use and the size of the rectangle side."""

    exponent: int
    levels: tuple[int, ...]
    rectangles: int

    @property
    def tile_rows_bound(self) -> int:
        return 9 * self.rectangles

    @property
    def broadcast(self) -> bool:
        """Whether the tiled rectangle side is provably small enough to broadcast."""
        return self.tile_rows_bound <= BROADCAST_TILE_ROWS


def plan_levels(rects: DataFrame, tile: float | None = None) -> LevelPlan:
    """Base tile, levels in use and rectangle count, from one aggregate over the rectangles.

    The base tile is the power of two nearest ``tile`` or, if none is given,
    nearest the median longer side. ``rects`` should hold valid rectangles.
    """
    row = rects.agg(
        F.percentile_approx(_side(), 0.5, 1000).alias("median"),
        F.collect_set(_side_exponent()).alias("exponents"),
        F.count(F.lit(1)).alias("rectangles"),
    ).first()
    base = tile if tile is not None else (row["median"] if row is not None else None)
    if base is None or not math.isfinite(base) or base <= 0:
        base = 0.01
    exponent = round(math.log2(base))
    exponents = row["exponents"] if row is not None and row["exponents"] else []
    levels = tuple(sorted({max(0, e - exponent) for e in exponents})) or (0,)
    return LevelPlan(exponent, levels, int(row["rectangles"]) if row is not None else 0)


def range_join(rects: DataFrame, points: DataFrame, tile: float | None = None,
               lon: str = "lon", lat: str = "lat", plan: LevelPlan | None = None) -> DataFrame:
    """Every (rectangle row, point row) pair with the point in the closed rectangle.

    ``rects`` needs ``xmin, ymin, xmax, ymax`` (null when invalid); ``points``
    ``lon, lat``. All columns of both sides are kept (names must not clash).
    Unless a ``plan`` is given, one small aggregate over the rectangles picks
    the base tile (a power of two near ``tile`` or the median side), lists
    the levels in use and counts the rectangles. A rectangle side whose tiled
    size is provably small is broadcast, so the points are never shuffled;
    otherwise both sides shuffle on the tile key.
    """
    rects = rects.where(F.col("xmin").isNotNull())
    points = points.where(F.col(lon).isNotNull() & F.col(lat).isNotNull())
    plan = plan or plan_levels(rects, tile)
    size = _level_size(plan.exponent)
    rect_tiles = (
        rectangle_levels(rects, plan.exponent)
        .withColumn("tx", F.explode(_tile_range(F.col("xmin"), F.col("xmax"), size)))
        .withColumn("ty", F.explode(_tile_range(F.col("ymin"), F.col("ymax"), size)))
    )
    if plan.broadcast:
        rect_tiles = F.broadcast(rect_tiles)
    point_tiles = (
        points.withColumn("level", F.explode(F.array(*[F.lit(v) for v in plan.levels])))
        .withColumn("tx", _tile(F.col(lon), size))
        .withColumn("ty", _tile(F.col(lat), size))
    )
    joined = rect_tiles.join(point_tiles, ["level", "tx", "ty"])
    inside = F.col(lon).between(F.col("xmin"), F.col("xmax")) & F.col(lat).between(
        F.col("ymin"), F.col("ymax")
    )
    return joined.where(inside).drop("level", "tx", "ty")


def _distance_tile(d: float, min_tile: float) -> float:
    return max(float(d), float(min_tile))


def distance_join(left: DataFrame, right: DataFrame, d: float,
                  left_cols: tuple[str, str] = ("lon", "lat"),
                  right_cols: tuple[str, str] = ("lon2", "lat2"),
                  out: str | None = "distance", min_tile: float = 1e-6) -> DataFrame:
    """Every (left, right) pair at planar distance <= d; bag semantics, inclusive.

    The two sides must use different column names. ``d < 0`` returns no rows.
    """
    lx, ly = left_cols
    rx, ry = right_cols
    if d < 0:
        # No pair qualifies; an always-false filter lets the optimizer prune the join.
        left = left.where(F.lit(False))
    t = _distance_tile(d, min_tile)
    r = max(d, 0.0) * (1 + _REL_SLACK) + _ABS_SLACK
    # Left tiles also come from a (one-element) generator: filters inferred from
    # the join keys then stay above it on both sides, so a self-join's two
    # sides have the same plan below and share one scan and aggregation.
    left_t = (
        left.where(F.col(lx).isNotNull() & F.col(ly).isNotNull())
        .withColumn("_tx", F.explode(_tile_range(F.col(lx), F.col(lx), t)))
        .withColumn("_ty", F.explode(_tile_range(F.col(ly), F.col(ly), t)))
    )
    right_t = (
        right.where(F.col(rx).isNotNull() & F.col(ry).isNotNull())
        .withColumn("_tx", F.explode(_tile_range(F.col(rx) - r, F.col(rx) + r, t)))
        .withColumn("_ty", F.explode(_tile_range(F.col(ry) - r, F.col(ry) + r, t)))
    )
    dist = planar_distance(F.col(lx), F.col(ly), F.col(rx), F.col(ry))
    joined = left_t.join(right_t, ["_tx", "_ty"]).drop("_tx", "_ty")
    if out:
        return joined.withColumn(out, dist).where(F.col(out) <= F.lit(float(d)))
    return joined.where(dist <= F.lit(float(d)))


def distance_join_km(left: DataFrame, right: DataFrame, d_km: float,
                     left_cols: tuple[str, str] = ("lon", "lat"),
                     right_cols: tuple[str, str] = ("lon2", "lat2"),
                     out: str = "distance_km") -> DataFrame:
    """Every (left, right) pair within ``d_km`` kilometres on the sphere (haversine)."""
    lx, ly = left_cols
    rx, ry = right_cols
    if d_km < 0:
        left = left.where(F.lit(False))
    chord = chord_for_km(max(d_km, 0.0))
    t = max(2.0 * chord, 1e-9)
    r = chord * (1 + _REL_SLACK) + _ABS_SLACK
    lvx, lvy, lvz = unit_vector(F.col(lx), F.col(ly))
    rvx, rvy, rvz = unit_vector(F.col(rx), F.col(ry))
    left_t = left.where(F.col(lx).isNotNull()).withColumns(
        {"_tx": _tile(lvx, t), "_ty": _tile(lvy, t), "_tz": _tile(lvz, t)}
    )
    right_t = (
        right.where(F.col(rx).isNotNull())
        .withColumns({"_vx": rvx, "_vy": rvy, "_vz": rvz})
        .withColumn("_tx", F.explode(_tile_range(F.col("_vx") - r, F.col("_vx") + r, t)))
        .withColumn("_ty", F.explode(_tile_range(F.col("_vy") - r, F.col("_vy") + r, t)))
        .withColumn("_tz", F.explode(_tile_range(F.col("_vz") - r, F.col("_vz") + r, t)))
        .drop("_vx", "_vy", "_vz")
    )
    dist = haversine_km(F.col(lx), F.col(ly), F.col(rx), F.col(ry))
    joined = left_t.join(right_t, ["_tx", "_ty", "_tz"]).drop("_tx", "_ty", "_tz")
    return joined.withColumn(out, dist).where(F.col(out) <= F.lit(float(d_km)))


# A tile's own offset, then four of its eight neighbours: every other neighbour
# is the negative of one of these, so each cross-tile pair is met exactly once.
_HALF_NEIGHBOURHOOD = [(0, 0), (1, -1), (1, 0), (1, 1), (0, 1)]


def _half_neighbourhoods(spots: DataFrame, d: float, lon: str, lat: str, weight: str,
                         min_tile: float) -> tuple[DataFrame, DataFrame]:
    """Each spot at home in its tile, and as a visitor to that and four neighbouring tiles.

    Columns: ``_tx, _ty``, then ``_lon, _lat, _w`` (home) or ``_vlon, _vlat,
    _vw`` (visitor) and ``_factor`` (1 within a tile, 2 across tiles). Tiles are
    slightly larger than d, so partners lie in the same or a neighbouring tile.
    """
    if d < 0:
        spots = spots.where(F.lit(False))
    t = max(float(d), float(min_tile)) * (1 + 1e-6) + _ABS_SLACK
    located = spots.where(F.col(lon).isNotNull() & F.col(lat).isNotNull()).select(
        F.col(lon).alias("_lon"), F.col(lat).alias("_lat"), F.col(weight).alias("_w"),
        _tile(F.col(lon), t).alias("_tx"), _tile(F.col(lat), t).alias("_ty"),
    )
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx, dy in _HALF_NEIGHBOURHOOD])
    # Both sides come out of a generator, so they share one plan below it.
    home = located.select("*", F.inline(F.array(F.struct(F.lit(0).alias("dx"), F.lit(0).alias("dy")))))
    home = home.select("_lon", "_lat", "_w", (F.col("_tx") + F.col("dx")).alias("_tx"),
                       (F.col("_ty") + F.col("dy")).alias("_ty"))
    visitors = located.select("*", F.inline(offsets)).select(
        F.col("_lon").alias("_vlon"), F.col("_lat").alias("_vlat"), F.col("_w").alias("_vw"),
        (F.col("_tx") + F.col("dx")).alias("_tx"), (F.col("_ty") + F.col("dy")).alias("_ty"),
        F.when((F.col("dx") == 0) & (F.col("dy") == 0), F.lit(1)).otherwise(F.lit(2)).alias("_factor"),
    )
    return home, visitors


def _near_pairs(home: DataFrame, visitors: DataFrame, d: float) -> DataFrame:
    """Spot pairs within d, each same-tile ordered pair once and each cross-tile pair once."""
    dist = planar_distance(F.col("_lon"), F.col("_lat"), F.col("_vlon"), F.col("_vlat"))
    return home.join(visitors, ["_tx", "_ty"]).where(dist <= F.lit(float(d)))


#: Tiles with at least as many spots are crowded: groups of their spots are counted at once.
CROWD = 256
#: Spots of a crowded tile, and visitors to it, that are counted at a time.
CROWD_PART = 100_000


def _crowded_pair_weight(home: DataFrame, visitors: DataFrame, crowded: DataFrame, d: float) -> DataFrame:
    """``pair_weight`` of each crowded tile, or of each part of one that holds very many spots."""

    def dealt(lon: str, lat: str, parts: str) -> Column:
        return F.pmod(F.xxhash64(lon, lat), F.col(parts))

    # Every part of the spots at home meets every part of the visitors.
    home = home.join(crowded, ["_tx", "_ty"]).select(
        "_tx", "_ty", F.explode(F.sequence(F.lit(0).cast("long"), F.col("visitor_parts") - 1)).alias("other"),
        dealt("_lon", "_lat", "home_parts").alias("part"), F.lit(0).alias("factor"),
        F.col("_lon").alias("x"), F.col("_lat").alias("y"), F.col("_w").alias("w"))
    visitors = visitors.join(crowded, ["_tx", "_ty"]).select(
        "_tx", "_ty", dealt("_vlon", "_vlat", "visitor_parts").alias("other"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("home_parts") - 1)).alias("part"), F.col("_factor").alias("factor"),
        F.col("_vlon").alias("x"), F.col("_vlat").alias("y"), F.col("_vw").alias("w"))

    def count(table: pa.Table) -> pa.Table:
        x, y, w, factor = (table.column(c).to_numpy() for c in ("x", "y", "w", "factor"))
        at_home = factor == 0
        found = pair_weight_between((x[at_home], y[at_home], w[at_home]),
                                    (x[~at_home], y[~at_home], (w * factor)[~at_home]), d)
        return pa.table({"pair_weight": np.array([found], np.int64)})

    return home.unionByName(visitors).groupBy("_tx", "_ty", "part", "other").applyInArrow(count, "pair_weight long")


def self_pair_weight(spots: DataFrame, d: float, lon: str = "lon", lat: str = "lat",
                     weight: str = "weight", min_tile: float = 1e-6) -> DataFrame:
    """One row ``pair_weight``: the sum of w_a * w_b over ordered pairs within distance d.

    Pairs include (a, a). Each spot meets the spots of its own tile (every
    ordered pair once) and of four neighbouring tiles (every cross-tile pair
    once, counted twice), which is 5/9 of the comparisons of a full
    3 x 3 neighbourhood. In crowded tiles only spots about d apart are compared,
    since their pairs grow with the square of the number of spots.
    """
    spots = stored(spots.select(lon, lat, F.col(weight).cast("long").alias(weight)), "spots")
    home, visitors = _half_neighbourhoods(spots, d, lon, lat, weight, min_tile)
    at_home = F.count_if(F.col("_factor") == 1)
    parts = lambda n: F.ceil(n / CROWD_PART).cast("long")
    crowded = stored(visitors.groupBy("_tx", "_ty").agg(at_home.alias("n"), F.count(F.lit(1)).alias("all")).where(
        F.col("n") >= CROWD).select("_tx", "_ty", parts(F.col("n")).alias("home_parts"), parts(F.col("all")).alias("visitor_parts")), "crowded-tiles")
    alone = lambda side: side.join(crowded, ["_tx", "_ty"], "left_anti")
    pairs = _near_pairs(alone(home), alone(visitors), d)
    sums = pairs.agg(F.sum(F.col("_w") * F.col("_vw") * F.col("_factor")).alias("pair_weight")).unionByName(
        _crowded_pair_weight(home, visitors, crowded, d))
    return sums.agg(F.coalesce(F.sum("pair_weight"), F.lit(0)).cast("bigint").alias("pair_weight"))


def weight_within(spots: DataFrame, d: float, lon: str = "lon", lat: str = "lat",
                  weight: str = "weight", min_tile: float = 1e-6) -> DataFrame:
    """``lon, lat, within``: for each spot, the total weight of spots within d, itself included.

    Uses the half-neighbourhood pairs; a cross-tile pair credits both ends.
    Spots with nothing within d other than themselves still get a row.
    """
    pairs = _near_pairs(*_half_neighbourhoods(spots, d, lon, lat, weight, min_tile), d)
    to_home = F.struct(F.col("_lon").alias("lon"), F.col("_lat").alias("lat"), F.col("_vw").alias("w"))
    to_visitor = F.struct(F.col("_vlon").alias("lon"), F.col("_vlat").alias("lat"), F.col("_w").alias("w"))
    credits = F.when(F.col("_factor") == 2, F.array(to_home, to_visitor)).otherwise(F.array(to_home))
    return pairs.select(F.inline(credits)).groupBy(
        F.col("lon").alias(lon), F.col("lat").alias(lat)
    ).agg(F.sum("w").cast("bigint").alias("within"))


def weighted_points(points: DataFrame, lon: str = "lon", lat: str = "lat",
                    weight: str = "weight") -> DataFrame:
    """Collapse identical coordinates into one row with their multiplicity.

    The aggregate combines map-side, so a single spot holding a large share of
    all rows shrinks to one row before any shuffle of the join.
    """
    return (
        points.where(F.col(lon).isNotNull() & F.col(lat).isNotNull())
        .groupBy(lon, lat)
        .agg(F.count(F.lit(1)).alias(weight))
    )


def count_matches(df: DataFrame, name: str) -> DataFrame:
    """``query, match_count``: the row count of a query as a lazy one-row DataFrame."""
    return df.agg(F.count(F.lit(1)).alias("match_count")).select(
        F.lit(name).alias("query"), "match_count"
    )
