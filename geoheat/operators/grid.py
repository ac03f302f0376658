"""Space-time cell grid and the Getis-Ord Gi* hot-spot statistic.

A pickup at (lon, lat, t) falls in cell ``x = floor(lon / step)``,
``y = floor(lat / step)`` and ``z`` = its day of month (or day of year). The
study envelope is a box of integer cell bounds; every statistic treats the
envelope as a dense cube in which unoccupied cells count zero, while only
the occupied cells are ever materialised.

Scale notes
-----------
* ``cell_counts`` is one hash aggregate with map-side partial aggregation, so
  a cell holding a third of all pickups collapses before the shuffle.
* After ``cell_counts`` the data is bounded by the envelope's cell count
  (102,951 for the default grid), so everything downstream is small. Even so
  the neighbourhood sums are a linear explode-and-aggregate, not a join.
* Every operator accepts ``group_cols`` (for example a month) and computes
  the statistic independently per group, so one job scores many cubes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoheat.functions.geometry import cell_index

TIME_STEPS = ("day_of_month", "day_of_year")


@dataclass(frozen=True)
class Grid:
    """Cell size in degrees, inclusive integer envelope bounds and time step."""

    step: float = 0.01
    x_lo: int = -7450
    x_hi: int = -7370
    y_lo: int = 4050
    y_hi: int = 4090
    z_lo: int = 1
    z_hi: int = 31
    time_step: str = "day_of_month"

    def __post_init__(self) -> None:
        if self.time_step not in TIME_STEPS:
            raise ValueError(f"time_step must be one of {TIME_STEPS}")
        if not (self.step > 0 and self.x_lo <= self.x_hi and self.y_lo <= self.y_hi
                and self.z_lo <= self.z_hi):
            raise ValueError(f"empty or invalid grid: {self}")

    @property
    def n_cells(self) -> int:
        return (
            (self.x_hi - self.x_lo + 1) * (self.y_hi - self.y_lo + 1) * (self.z_hi - self.z_lo + 1)
        )


DEFAULT_GRID = Grid()
DAY_OF_YEAR_GRID = Grid(z_hi=366, time_step="day_of_year")

# The 27 offsets of a 3 x 3 x 3 block, the cell itself included.
_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def _offsets_array() -> Column:
    return F.array(
        *[
            F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
            for dx, dy, dz in _OFFSETS
        ]
    )


def time_step(ts: Column | str, grid: Grid) -> Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.dayofmonth(col) if grid.time_step == "day_of_month" else F.dayofyear(col)


def assign_cells(pickups: DataFrame, grid: Grid = DEFAULT_GRID, ts_col: str = "pickup_ts") -> DataFrame:
    """Add integer cell coordinates ``x, y, z`` to every pickup."""
    return pickups.withColumns(
        {
            "x": cell_index("lon", grid.step),
            "y": cell_index("lat", grid.step),
            "z": time_step(ts_col, grid).cast("int"),
        }
    )


def in_envelope(grid: Grid, x: str = "x", y: str = "y", z: str = "z") -> Column:
    return (
        F.col(x).between(grid.x_lo, grid.x_hi)
        & F.col(y).between(grid.y_lo, grid.y_hi)
        & F.col(z).between(grid.z_lo, grid.z_hi)
    )


def clip_to_grid(binned: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Keep binned rows whose cell lies inside the envelope, bounds included."""
    return binned.where(in_envelope(grid))


def cell_counts(clipped: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """One row per occupied cell: ``point_count`` and ``point_count_sq``."""
    counted = clipped.groupBy(*group_cols, "x", "y", "z").agg(F.count(F.lit(1)).alias("point_count"))
    return counted.withColumn("point_count_sq", F.col("point_count") * F.col("point_count"))


def grid_moments(cells: DataFrame, grid: Grid = DEFAULT_GRID, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """``n, total_count, mean, sd`` of counts over every envelope cell, empty ones as 0.

    ``sd`` is the population deviation. The sum of squares is taken as a
    38-digit decimal so it cannot overflow, then converted once to double.
    """
    n = F.lit(grid.n_cells).cast("bigint")
    sums = cells.groupBy(*group_cols).agg(
        F.coalesce(F.sum("point_count"), F.lit(0)).cast("bigint").alias("total_count"),
        F.coalesce(
            F.sum(F.col("point_count").cast("decimal(38,0)") * F.col("point_count")),
            F.lit(0),
        ).cast("double").alias("sum_sq"),
    )
    mean = F.col("total_count").cast("double") / n.cast("double")
    var = F.col("sum_sq") / n.cast("double") - F.col("mean") * F.col("mean")
    return (
        sums.withColumn("n", n)
        .withColumn("mean", mean)
        .withColumn("sd", F.sqrt(F.greatest(var, F.lit(0.0))))
        .select(*group_cols, "n", "total_count", "mean", "sd")
    )


def neighborhood_sums(cells: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """``x, y, z, point_count, lag_sum`` for every occupied cell.

    Each occupied cell sends its count to the 27 cells of its block; summing
    by target and keeping targets that received their own count gives the
    block sums of occupied cells in one linear pass, with no join.
    """
    sent = cells.select(
        *group_cols, "x", "y", "z", "point_count", F.inline(_offsets_array())
    ).select(
        *group_cols,
        (F.col("x") + F.col("dx")).alias("x"),
        (F.col("y") + F.col("dy")).alias("y"),
        (F.col("z") + F.col("dz")).alias("z"),
        "point_count",
        ((F.col("dx") == 0) & (F.col("dy") == 0) & (F.col("dz") == 0)).alias("is_self"),
    )
    summed = sent.groupBy(*group_cols, "x", "y", "z").agg(
        F.sum("point_count").cast("bigint").alias("lag_sum"),
        F.sum(F.when(F.col("is_self"), F.col("point_count"))).cast("bigint").alias("point_count"),
    )
    return summed.where(F.col("point_count").isNotNull()).select(
        *group_cols, "x", "y", "z", "point_count", "lag_sum"
    )


def block_weight(grid: Grid, x: str = "x", y: str = "y", z: str = "z") -> Column:
    """Number of envelope cells in the 3 x 3 x 3 block around a cell."""

    def axis(v: str, lo: int, hi: int) -> Column:
        c = F.col(v)
        return F.least(c + 1, F.lit(hi)) - F.greatest(c - 1, F.lit(lo)) + 1

    return (axis(x, grid.x_lo, grid.x_hi) * axis(y, grid.y_lo, grid.y_hi)
            * axis(z, grid.z_lo, grid.z_hi)).cast("int")


def neighborhood_weights(cells: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Add ``w``, the count of envelope cells (occupied or not) in each cell's block."""
    return cells.withColumn("w", block_weight(grid))


def gi_score() -> Column:
    """Gi* from ``lag_sum, w, n, mean, sd`` columns; null when the denominator is 0.

    gi = (lag_sum - mean*w) / (sd * sqrt((n*w - w*w) / (n - 1)))
    """
    w = F.col("w").cast("bigint")
    n = F.col("n")
    numerator = F.col("lag_sum").cast("double") - F.col("mean") * w.cast("double")
    spread = (n * w - w * w).cast("double") / (n - 1).cast("double")
    denominator = F.col("sd") * F.sqrt(spread)
    return F.when(denominator != 0, numerator / denominator)


def _attach_moments(df: DataFrame, moments: DataFrame, group_cols: tuple[str, ...]) -> DataFrame:
    if group_cols:
        # One row per group: as small as the number of groups, joined on the key.
        return df.join(moments, list(group_cols))
    # A single row; broadcasting it is always safe.
    return df.crossJoin(F.broadcast(moments))


def gi_star(cells: DataFrame, grid: Grid = DEFAULT_GRID, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Gi* of every occupied cell: ``x, y, z, point_count, lag_sum, w, gi``."""
    moments = grid_moments(cells, grid, group_cols)
    scored = _attach_moments(neighborhood_weights(neighborhood_sums(cells, group_cols), grid),
                             moments, group_cols)
    return scored.select(*group_cols, "x", "y", "z", "point_count", "lag_sum", "w",
                         gi_score().alias("gi"))


def envelope_cells(spark: SparkSession, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Every cell of the envelope, generated from the grid's bounds."""
    nx = grid.x_hi - grid.x_lo + 1
    ny = grid.y_hi - grid.y_lo + 1
    nz = grid.z_hi - grid.z_lo + 1
    i = F.col("id")
    return spark.range(nx * ny * nz).select(
        (F.lit(grid.x_lo) + (i / (ny * nz)).cast("bigint")).cast("int").alias("x"),
        (F.lit(grid.y_lo) + ((i / nz).cast("bigint") % ny)).cast("int").alias("y"),
        (F.lit(grid.z_lo) + (i % nz)).cast("int").alias("z"),
    )


def gi_star_all_cells(spark: SparkSession, cells: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Gi* for every envelope cell, empty ones included (a full hot-spot map)."""
    moments = grid_moments(cells, grid)
    sent = cells.select("x", "y", "z", "point_count", F.inline(_offsets_array())).select(
        (F.col("x") + F.col("dx")).alias("x"),
        (F.col("y") + F.col("dy")).alias("y"),
        (F.col("z") + F.col("dz")).alias("z"),
        "point_count",
    )
    lag = sent.where(in_envelope(grid)).groupBy("x", "y", "z").agg(
        F.sum("point_count").cast("bigint").alias("lag_sum")
    )
    dense = (
        envelope_cells(spark, grid)
        .join(cells.select("x", "y", "z", "point_count"), ["x", "y", "z"], "left")
        .join(lag, ["x", "y", "z"], "left")
        .select(
            "x", "y", "z",
            F.coalesce("point_count", F.lit(0)).cast("bigint").alias("point_count"),
            F.coalesce("lag_sum", F.lit(0)).cast("bigint").alias("lag_sum"),
        )
    )
    scored = _attach_moments(neighborhood_weights(dense, grid), moments, ())
    return scored.select("x", "y", "z", "point_count", "lag_sum", "w", gi_score().alias("gi"))


def neighbor_join(cells: DataFrame) -> DataFrame:
    """Ordered pairs of occupied cells at most one step apart on every axis.

    Each cell is shifted by the 27 offsets and equi-joined on the shifted
    coordinates, so the join is a hash join on (x, y, z), never a nested loop.
    """
    left = cells.select("x", "y", "z", "point_count", F.inline(_offsets_array())).select(
        "x", "y", "z", "point_count",
        (F.col("x") + F.col("dx")).alias("x2"),
        (F.col("y") + F.col("dy")).alias("y2"),
        (F.col("z") + F.col("dz")).alias("z2"),
    )
    right = cells.select(
        F.col("x").alias("x2"), F.col("y").alias("y2"), F.col("z").alias("z2"),
        F.col("point_count").alias("point_count2"),
    )
    return left.join(right, ["x2", "y2", "z2"]).select(
        "x", "y", "z", "point_count", "x2", "y2", "z2", "point_count2"
    )


def rank_order(score: str = "gi") -> list[Column]:
    """Score descending (nulls last), then x, y, z ascending."""
    return [F.col(score).desc_nulls_last(), F.col("x").asc(), F.col("y").asc(), F.col("z").asc()]


def top_cells(scores: DataFrame, k: int = 50, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """The ``k`` best-ranked cells (per group), with their 1-based ``rank``.

    Without groups this is a single TakeOrderedAndProject (per-partition top-k,
    then a merge of k rows). With groups, the window's partitions are bounded
    by the envelope's cell count.
    """
    if group_cols:
        w = Window.partitionBy(*group_cols).orderBy(*rank_order())
        ranked = scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        return ranked.withColumn("rank", F.col("rank").cast("int"))
    top = scores.orderBy(*rank_order()).limit(k)
    # At most k rows reach this window.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*rank_order())).cast("int"))


def hot_cells(pickups: DataFrame, grid: Grid = DEFAULT_GRID, k: int = 50,
              group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Pickups to the ``k`` highest-Gi* cells: ``[group], rank, x, y, z, gi``."""
    cells = cell_counts(clip_to_grid(assign_cells(pickups, grid), grid), group_cols)
    ranked = top_cells(gi_star(cells, grid, group_cols), k, group_cols)
    return ranked.select(*group_cols, "rank", "x", "y", "z", "gi")
