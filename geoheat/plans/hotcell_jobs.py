"""Jobs that turn raw taxi trip lines into space-time cells and Gi* hot spots.

Each job takes ``(spark, tables_dir, ...parameters)`` and returns a lazy
DataFrame. The pipeline is: decode trip lines -> bin pickups into cells ->
clip to the study envelope -> count per cell -> Gi* -> rank. The ``*_SQL``
constants restate answers as plain DuckDB SQL over views named after the
tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.operators import decode, grid as g
from geoheat.operators.clusters import connected_cells
from geoheat.plans import duckdb_text as q
from geoheat.sources import tables
from geoheat.sources.sinks import write_result
from geoheat.sources.storage import job_dir

# --- decoding ---------------------------------------------------------------------


def pickups(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ("file_month",)) -> DataFrame:
    """Valid pickups ``pickup_ts, lon, lat`` (+ ``keep``) of the trip lines."""
    return decode.extract_pickups(tables.trip_lines(spark, tables_dir), keep=keep)


def extract_trip_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed pickup events of every trip line whose pickup time and point are valid."""
    return pickups(spark, tables_dir)


EXTRACT_TRIP_PICKUPS_SQL = f"""
WITH {q.pickups_cte()}
SELECT pickup_ts, lon, lat, file_month FROM pickups
"""


def quarantined_trip_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split trip lines: unusable ones (with the reason) to a quarantine table, the rest on as pickups.

    Lines are decoded once and checkpointed; the quarantine table and the
    pickup table are then written from that one pass, by default to a folder of
    this run alone. Returns the quarantine table as written.
    """
    base = output_dir or job_dir(spark, "trip_split", uuid.uuid4().hex)
    fields = decode.with_pickup_fields(tables.trip_lines(spark, tables_dir))
    fields = fields.withColumn("reason", decode.quarantine_reason()).select(
        "pickup_time", "pickup_point", "pickup_ts", "lon", "lat", "file_month", "received_at", "reason").checkpoint()
    quarantine = fields.where(F.col("reason").isNotNull()).select(
        "pickup_time", "pickup_point", "file_month", "received_at", "reason"
    )
    quarantine.write.mode("overwrite").parquet(f"{base}/quarantine")
    passed = fields.where(F.col("reason").isNull()).select("pickup_ts", "lon", "lat", "file_month", "received_at")
    passed.write.mode("overwrite").parquet(f"{base}/pickups")
    return spark.read.parquet(f"{base}/quarantine")


QUARANTINED_TRIP_LINES_SQL = f"""
SELECT pickup_time, pickup_point, file_month, received_at,
       CASE WHEN bad_p AND bad_t THEN 'bad_both' WHEN bad_p THEN 'bad_point' ELSE 'bad_time' END AS reason
FROM (SELECT *, {q.point_lon('pickup_point')} IS NULL AS bad_p,
             {q.time_value('pickup_time')} IS NULL AS bad_t FROM trip_lines)
WHERE bad_p OR bad_t
"""


def pickup_time_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pickup's day of month (the hot-cell time step) and day of year."""
    return decode.assign_time_steps(pickups(spark, tables_dir, keep=())).select(
        "pickup_ts", "day_of_month", "day_of_year"
    )


PICKUP_TIME_STEPS_SQL = f"""
WITH {q.pickups_cte()}
SELECT pickup_ts, CAST(dayofmonth(pickup_ts) AS INTEGER) AS day_of_month,
       CAST(dayofyear(pickup_ts) AS INTEGER) AS day_of_year FROM pickups
"""


def binned_pickups(spark: SparkSession, tables_dir: str, grid: g.Grid = g.DEFAULT_GRID) -> DataFrame:
    """Every valid pickup with its cell ``x, y, z``, no envelope filter."""
    return g.assign_cells(pickups(spark, tables_dir, keep=()), grid).select(
        "pickup_ts", "lon", "lat", "x", "y", "z"
    )


BINNED_PICKUPS_SQL = f"""
WITH {q.pickups_cte()}
SELECT pickup_ts, lon, lat, {q.cells_sql()}, CAST(dayofmonth(pickup_ts) AS INTEGER) AS z FROM pickups
"""


def clipped_pickups(spark: SparkSession, tables_dir: str, grid: g.Grid = g.DEFAULT_GRID) -> DataFrame:
    """Binned pickups whose cell lies inside the study envelope."""
    return g.clip_to_grid(binned_pickups(spark, tables_dir, grid), grid)


def gi_ctes_sql(grid: g.Grid = g.DEFAULT_GRID, group: tuple[str, str] | None = None) -> str:
    """DuckDB CTEs ``clipped, cells, stats, lag, weighted, scored`` for a grid.

    ``group`` is ``(name, expression over pickup_ts)``, e.g. a month, and
    makes every statistic per group. The time step follows ``grid.time_step``.
    """
    n = grid.n_cells
    z = "dayofmonth(pickup_ts)" if grid.time_step == "day_of_month" else "dayofyear(pickup_ts)"
    gcol = f"{group[1]} AS {group[0]}, " if group else ""
    gname = group[0] if group else None
    gsel = f"{gname}, " if gname else ""
    gjoin = f"a.{gname} = b.{gname} AND " if gname else ""
    gby = f"GROUP BY {gname}" if gname else ""
    scored_join = f"weighted JOIN stats USING ({gname})" if gname else "weighted, stats"
    return f"""{q.pickups_cte()},
binned AS (SELECT {gcol}pickup_ts, lon, lat, {q.cells_sql(grid.step)}, CAST({z} AS INTEGER) AS z FROM pickups),
clipped AS (SELECT * FROM binned WHERE x BETWEEN {grid.x_lo} AND {grid.x_hi}
            AND y BETWEEN {grid.y_lo} AND {grid.y_hi} AND z BETWEEN {grid.z_lo} AND {grid.z_hi}),
cells AS (SELECT {gsel}x, y, z, CAST(count(*) AS BIGINT) AS point_count FROM clipped GROUP BY ALL),
sums AS (SELECT {gsel}CAST(coalesce(sum(point_count), 0) AS BIGINT) AS total_count,
                CAST(coalesce(sum(CAST(point_count AS HUGEINT) * point_count), 0) AS DOUBLE) AS sum_sq
         FROM cells {gby}),
moments AS (SELECT {gsel}CAST({n} AS BIGINT) AS n, total_count,
                   CAST(total_count AS DOUBLE) / CAST({n} AS DOUBLE) AS mean, sum_sq FROM sums),
stats AS (SELECT {gsel}n, total_count, mean,
                 sqrt(greatest(sum_sq / CAST({n} AS DOUBLE) - mean * mean, 0.0)) AS sd FROM moments),
lag AS (SELECT {"a." + gname + ", " if gname else ""}a.x, a.y, a.z, a.point_count,
               CAST(sum(b.point_count) AS BIGINT) AS lag_sum
        FROM cells a JOIN cells b
          ON {gjoin}abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1 AND abs(a.z - b.z) <= 1
        GROUP BY ALL),
weighted AS (SELECT *, CAST((least(x + 1, {grid.x_hi}) - greatest(x - 1, {grid.x_lo}) + 1)
                          * (least(y + 1, {grid.y_hi}) - greatest(y - 1, {grid.y_lo}) + 1)
                          * (least(z + 1, {grid.z_hi}) - greatest(z - 1, {grid.z_lo}) + 1) AS INTEGER) AS w
             FROM lag),
scored AS (SELECT {gsel}x, y, z, point_count, lag_sum, w, {q.gi_sql(n)} AS gi FROM {scored_join})"""


def top_cells_sql(grid: g.Grid = g.DEFAULT_GRID, k: int = 50, group: tuple[str, str] | None = None,
                  with_score: bool = True) -> str:
    """DuckDB SQL of the top-k Gi* cells (per group), ranked by gi desc then x, y, z."""
    part = f"PARTITION BY {group[0]} " if group else ""
    gsel = f"{group[0]}, " if group else ""
    score = ", gi" if with_score else ""
    return f"""WITH {gi_ctes_sql(grid, group)}
SELECT {gsel}rank, x, y, z{score} FROM (
  SELECT *, CAST(row_number() OVER ({part}ORDER BY gi DESC NULLS LAST, x, y, z) AS INTEGER) AS rank
  FROM scored) WHERE rank <= {k}"""


_GI = gi_ctes_sql()
CLIPPED_PICKUPS_SQL = f"WITH {_GI} SELECT pickup_ts, lon, lat, x, y, z FROM clipped"


# --- the cell cube and its statistics ------------------------------------------------------


def pickup_cells(spark: SparkSession, tables_dir: str, grid: g.Grid = g.DEFAULT_GRID) -> DataFrame:
    """Pickup count of every occupied cell of the envelope."""
    return g.cell_counts(clipped_pickups(spark, tables_dir, grid))


PICKUP_CELLS_SQL = f"""
WITH {_GI}
SELECT x, y, z, point_count, point_count * point_count AS point_count_sq FROM cells
"""


def cube_moments(spark: SparkSession, tables_dir: str, grid: g.Grid = g.DEFAULT_GRID) -> DataFrame:
    """n, total, mean and population sd of counts over every envelope cell."""
    return g.grid_moments(pickup_cells(spark, tables_dir, grid), grid)


CUBE_MOMENTS_SQL = f"WITH {_GI} SELECT n, total_count, mean, sd FROM stats"


def cell_block_sums(spark: SparkSession, tables_dir: str, grid: g.Grid = g.DEFAULT_GRID) -> DataFrame:
    """Sum of counts over each occupied cell's 3 x 3 x 3 block."""
    return g.neighborhood_sums(pickup_cells(spark, tables_dir, grid)).select("x", "y", "z", "lag_sum")


CELL_BLOCK_SUMS_SQL = f"WITH {_GI} SELECT x, y, z, lag_sum FROM lag"


def cell_block_weights(spark: SparkSession, tables_dir: str, grid: g.Grid = g.DEFAULT_GRID) -> DataFrame:
    """Number of envelope cells in each occupied cell's 3 x 3 x 3 block."""
    return g.neighborhood_weights(pickup_cells(spark, tables_dir, grid), grid).select("x", "y", "z", "w")


CELL_BLOCK_WEIGHTS_SQL = f"WITH {_GI} SELECT x, y, z, w FROM weighted"


def cell_gi_scores(spark: SparkSession, tables_dir: str, grid: g.Grid = g.DEFAULT_GRID) -> DataFrame:
    """Getis-Ord Gi* of every occupied cell."""
    return g.gi_star(pickup_cells(spark, tables_dir, grid), grid)


CELL_GI_SCORES_SQL = f"WITH {_GI} SELECT * FROM scored"


def cell_pairs(spark: SparkSession, tables_dir: str, grid: g.Grid = g.DEFAULT_GRID) -> DataFrame:
    """Ordered pairs of occupied cells at most one step apart on every axis."""
    return g.neighbor_join(pickup_cells(spark, tables_dir, grid))


CELL_PAIRS_SQL = f"""
WITH {_GI}
SELECT a.x, a.y, a.z, a.point_count, b.x AS x2, b.y AS y2, b.z AS z2, b.point_count AS point_count2
FROM cells a JOIN cells b ON abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1 AND abs(a.z - b.z) <= 1
"""


def all_cell_gi_scores(spark: SparkSession, tables_dir: str, grid: g.Grid = g.DEFAULT_GRID) -> DataFrame:
    """Gi* of every envelope cell, empty cells included."""
    return g.gi_star_all_cells(spark, pickup_cells(spark, tables_dir, grid), grid)


ALL_CELL_GI_SCORES_SQL = f"""
WITH {_GI},
dense_cells AS (SELECT CAST(x AS INTEGER) AS x, CAST(y AS INTEGER) AS y, CAST(z AS INTEGER) AS z
          FROM range(-7450, -7369) t1(x), range(4050, 4091) t2(y), range(1, 32) t3(z)),
filled AS (SELECT d.x, d.y, d.z, coalesce(c.point_count, 0) AS point_count
           FROM dense_cells d LEFT JOIN cells c USING (x, y, z)),
dense_lag AS (SELECT d.x, d.y, d.z, d.point_count, CAST(coalesce(sum(c.point_count), 0) AS BIGINT) AS lag_sum
        FROM filled d LEFT JOIN cells c
          ON abs(d.x - c.x) <= 1 AND abs(d.y - c.y) <= 1 AND abs(d.z - c.z) <= 1
        GROUP BY d.x, d.y, d.z, d.point_count),
dense_weighted AS (SELECT *, CAST((least(x + 1, -7370) - greatest(x - 1, -7450) + 1)
                          * (least(y + 1, 4090) - greatest(y - 1, 4050) + 1)
                          * (least(z + 1, 31) - greatest(z - 1, 1) + 1) AS INTEGER) AS w FROM dense_lag)
SELECT x, y, z, CAST(point_count AS BIGINT) AS point_count, lag_sum, w,
       {q.gi_sql(g.DEFAULT_GRID.n_cells)} AS gi
FROM dense_weighted, stats
"""


# --- rankings -----------------------------------------------------------------------


def top_scored_cells(spark: SparkSession, tables_dir: str, k: int = 50,
                     grid: g.Grid = g.DEFAULT_GRID) -> DataFrame:
    """The k cells with the highest Gi*, with rank and score."""
    return g.hot_cells(pickups(spark, tables_dir, keep=()), grid, k)


TOP_SCORED_CELLS_SQL = top_cells_sql()
HOT_CELL_RANKS_SQL = top_cells_sql(with_score=False)


def hot_cell_ranks(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The k hottest cells in rank order, without their score."""
    return top_scored_cells(spark, tables_dir, k).select("rank", "x", "y", "z")


def hot_cells_custom_grid(spark: SparkSession, tables_dir: str, step: float = 0.005,
                          x_lo: int = -14900, x_hi: int = -14740, y_lo: int = 8100,
                          y_hi: int = 8180, k: int = 50) -> DataFrame:
    """Top-k Gi* cells on a caller-chosen cell size and envelope."""
    grid = g.Grid(step=step, x_lo=x_lo, x_hi=x_hi, y_lo=y_lo, y_hi=y_hi)
    return top_scored_cells(spark, tables_dir, k, grid)


CUSTOM_GRID = g.Grid(step=0.005, x_lo=-14900, x_hi=-14740, y_lo=8100, y_hi=8180)
HOT_CELLS_CUSTOM_GRID_SQL = top_cells_sql(CUSTOM_GRID)


def significant_cells(spark: SparkSession, tables_dir: str, z_min: float = 1.96,
                      grid: g.Grid = g.DEFAULT_GRID) -> DataFrame:
    """Every occupied cell whose Gi* reaches ``z_min``."""
    scores = cell_gi_scores(spark, tables_dir, grid)
    return scores.where(F.col("gi") >= F.lit(float(z_min))).select("x", "y", "z", "point_count", "gi")


SIGNIFICANT_CELLS_SQL = f"""
WITH {_GI}
SELECT x, y, z, point_count, gi FROM scored WHERE gi >= 1.96
"""


def hot_spot_clusters(spark: SparkSession, tables_dir: str, z_min: float = 1.96,
                      grid: g.Grid = g.DEFAULT_GRID) -> DataFrame:
    """Significant cells grouped into connected hot spots (3 x 3 x 3 adjacency)."""
    return connected_cells(significant_cells(spark, tables_dir, z_min, grid))


def monthly_hot_cells(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """Top-k Gi* cells computed separately for each calendar month of pickup time."""
    monthly = pickups(spark, tables_dir, keep=()).withColumn(
        "month", F.date_format("pickup_ts", "yyyy-MM")
    )
    return g.hot_cells(monthly, g.DEFAULT_GRID, k, group_cols=("month",))


MONTHLY_HOT_CELLS_SQL = top_cells_sql(group=("month", "strftime(pickup_ts, '%Y-%m')"))


def hot_cell_trend(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """Each month's top-k Gi* cells with the same cell's Gi* in the previous calendar month.

    Months are computed as in ``monthly_hot_cells`` (each month its own cube).
    ``prev_gi`` is null when the cell was empty in the previous month or that
    month has no pickups; ``gi_change`` is ``gi - prev_gi``. Shows hot spots
    that emerge (large positive change) and persist (small change).
    """
    monthly = pickups(spark, tables_dir, keep=()).withColumn(
        "month", F.date_format("pickup_ts", "yyyy-MM")
    )
    cells = g.cell_counts(g.clip_to_grid(g.assign_cells(monthly)), ("month",))
    scores = g.gi_star(cells, g.DEFAULT_GRID, ("month",)).withColumn(
        "month_no", F.year(F.to_date("month", "yyyy-MM")) * 12 + F.month(F.to_date("month", "yyyy-MM"))
    )
    top = g.top_cells(scores, k, ("month",))
    previous = scores.select(
        (F.col("month_no") + 1).alias("month_no"), "x", "y", "z", F.col("gi").alias("prev_gi")
    )
    return top.join(previous, ["month_no", "x", "y", "z"], "left").select(
        "month", "rank", "x", "y", "z", "gi", "prev_gi", (F.col("gi") - F.col("prev_gi")).alias("gi_change")
    )


HOT_CELL_TREND_SQL = f"""
WITH {gi_ctes_sql(group=("month", "strftime(pickup_ts, '%Y-%m')"))},
numbered AS (SELECT *, year(strptime(month, '%Y-%m')) * 12 + month(strptime(month, '%Y-%m')) AS month_no
             FROM scored),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY gi DESC NULLS LAST, x, y, z)
                          AS INTEGER) AS rank FROM numbered)
SELECT r.month, r.rank, r.x, r.y, r.z, r.gi, p.gi AS prev_gi, r.gi - p.gi AS gi_change
FROM ranked r LEFT JOIN numbered p ON p.month_no = r.month_no - 1 AND p.x = r.x AND p.y = r.y AND p.z = r.z
WHERE r.rank <= 50
"""


def yearly_day_of_year_hot_cells(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """Top-k Gi* cells per year on a grid whose time step is the day of year."""
    yearly = pickups(spark, tables_dir, keep=()).withColumn("year", F.year("pickup_ts"))
    return g.hot_cells(yearly, g.DAY_OF_YEAR_GRID, k, group_cols=("year",))


YEARLY_DAY_OF_YEAR_HOT_CELLS_SQL = top_cells_sql(
    g.DAY_OF_YEAR_GRID, group=("year", "CAST(year(pickup_ts) AS INTEGER)")
)


def hot_cell_analysis(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                      k: int = 50, trips: DataFrame | None = None,
                      more_paths: tuple[str, ...] = ()) -> DataFrame:
    """The k hottest cells, written in rank order as one headerless CSV of x, y, z.

    The ranking is checkpointed to the shared folder once, so writing the file
    (to ``output_path`` and any ``more_paths``) and returning ``rank, x, y, z``
    do not run the pipeline again.
    """
    job_dir(spark)  # makes sure a checkpoint folder is set
    source = trips if trips is not None else tables.trip_lines(spark, tables_dir)
    ranked = g.hot_cells(decode.extract_pickups(source, keep=()), g.DEFAULT_GRID, k)
    ranked = ranked.select("rank", "x", "y", "z").checkpoint()
    for path in (output_path or job_dir(spark, "hotcellanalysis"), *more_paths):
        write_result(ranked, path, order_by=["rank"], columns=["x", "y", "z"])
    return ranked
