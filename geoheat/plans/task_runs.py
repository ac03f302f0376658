"""Run submitted task lists: batches of spatial queries and hot-spot analyses.

A task request names a task (any letter case), its arguments (table names,
then rectangle, point or distance text) and an output prefix; task ``i`` of a
run writes to ``<prefix><i>`` under an output root. Validation is one
DataFrame pass over the request table. Range and distance queries that
target the same points table are answered together in one job, as a range
join of all requested rectangles (or circles' bounding boxes) with the
points; joins and analyses run once per distinct argument list. A failed
task never stops the others, and reruns overwrite the same folders with the
same content.
"""

from __future__ import annotations

import logging
import posixpath
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.functions.geometry import parse_number, point_fields, rectangle_fields
from geoheat.operators import decode, spatial
from geoheat.plans import hotcell_jobs, landmark_jobs, zone_jobs
from geoheat.plans import duckdb_text as q
from geoheat.sources import tables
from geoheat.sources.sinks import write_count_report
from geoheat.sources.storage import job_dir

_log = logging.getLogger(__name__)

# Task names (lower case) and the number of arguments each needs.
SPATIAL_TASKS = {"rangequery": 2, "rangejoinquery": 2, "distancequery": 3, "distancejoinquery": 3}
HOTSPOT_TASKS = {"hotzoneanalysis": 2, "hotcellanalysis": 1}

_POINTS = list(tables.POINT_TABLES)
_RECTS = list(tables.RECTANGLE_TABLES)
_TRIPS = list(tables.TRIP_TABLES)


def _arg(i: int) -> Column:
    return F.get(F.col("args"), i)


def _spatial_args_ok() -> Column:
    kind = F.col("kind")
    return (
        F.when(kind == "rangequery",
               _arg(0).isin(_POINTS) & rectangle_fields(_arg(1))[0].isNotNull())
        .when(kind == "rangejoinquery", _arg(0).isin(_POINTS) & _arg(1).isin(_RECTS))
        .when(kind == "distancequery",
              _arg(0).isin(_POINTS) & point_fields(_arg(1))[0].isNotNull()
              & parse_number(_arg(2)).isNotNull())
        .when(kind == "distancejoinquery",
              _arg(0).isin(_POINTS) & _arg(1).isin(_POINTS) & parse_number(_arg(2)).isNotNull())
        .otherwise(F.lit(False))
    )


def _hotspot_args_ok() -> Column:
    kind = F.col("kind")
    return (
        F.when(kind == "hotzoneanalysis", _arg(0).isin(_TRIPS) & _arg(1).isin(_RECTS))
        .when(kind == "hotcellanalysis", _arg(0).isin(_TRIPS))
        .otherwise(F.lit(False))
    )


def task_status(requests: DataFrame, program: str) -> DataFrame:
    """Requests of one program with ``kind``, ``output_path`` and ``status``."""
    arity = SPATIAL_TASKS if program == "spatial" else HOTSPOT_TASKS
    args_ok = _spatial_args_ok() if program == "spatial" else _hotspot_args_ok()
    expected = F.create_map(*[F.lit(x) for kv in arity.items() for x in kv])
    out = requests.where(F.col("program") == program).withColumns({
        "kind": F.lower("task_name"),
        "output_path": F.concat(F.col("output_prefix"), F.col("task_seq").cast("string")),
    })
    status = (
        F.when(~F.col("kind").isin(list(arity)), "unknown_task")
        .when(F.coalesce(F.size("args") != F.element_at(expected, F.col("kind")), F.lit(True)), "bad_arity")
        .when(~F.coalesce(args_ok, F.lit(False)), "bad_argument")
        .otherwise("ok")
    )
    return out.withColumn("status", status)


# --- batches of single-geometry queries -------------------------------------------------------


def range_counts(requests: DataFrame, points: DataFrame) -> DataFrame:
    """``request_id, match_count`` for requests with bounds ``xmin, ymin, xmax, ymax``."""
    boxes = requests.select("request_id", "xmin", "ymin", "xmax", "ymax")
    hits = spatial.range_join(boxes, points.select("lon", "lat")).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("hits")
    )
    return requests.select("request_id").join(hits, "request_id", "left").select(
        "request_id", F.coalesce("hits", F.lit(0)).cast("bigint").alias("match_count")
    )


def distance_counts(requests: DataFrame, points: DataFrame) -> DataFrame:
    """``request_id, match_count`` for requests with centre ``cx, cy`` and distance ``d``.

    Each circle becomes its padded bounding box for the tiled range join,
    then the exact distance test applies.
    """
    pad = F.col("d") * (1 + 1e-9) + 1e-12
    boxes = requests.where(F.col("d") >= 0).select(
        "request_id", "cx", "cy", "d",
        (F.col("cx") - pad).alias("xmin"), (F.col("cy") - pad).alias("ymin"),
        (F.col("cx") + pad).alias("xmax"), (F.col("cy") + pad).alias("ymax"),
    )
    pairs = spatial.range_join(boxes, points.select("lon", "lat"))
    dx = F.col("lon") - F.col("cx")
    dy = F.col("lat") - F.col("cy")
    hits = pairs.where(F.sqrt(dx * dx + dy * dy) <= F.col("d")).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("hits")
    )
    return requests.select("request_id").join(hits, "request_id", "left").select(
        "request_id", F.coalesce("hits", F.lit(0)).cast("bigint").alias("match_count")
    )


def _points_of(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    col = tables.POINT_TABLES[table]
    return decode.decode_points(tables.read_table(spark, tables_dir, table).select(col), col,
                                valid_col=None, on_error="drop")


def _range_requests(statuses: DataFrame) -> DataFrame:
    xmin, ymin, xmax, ymax = rectangle_fields(_arg(1))
    return statuses.where((F.col("status") == "ok") & (F.col("kind") == "rangequery")).select(
        "request_id", _arg(0).alias("points_table"),
        xmin.alias("xmin"), ymin.alias("ymin"), xmax.alias("xmax"), ymax.alias("ymax"),
    )


def _distance_requests(statuses: DataFrame) -> DataFrame:
    cx, cy = point_fields(_arg(1))
    return statuses.where((F.col("status") == "ok") & (F.col("kind") == "distancequery")).select(
        "request_id", _arg(0).alias("points_table"), cx.alias("cx"), cy.alias("cy"),
        parse_number(_arg(2)).alias("d"),
    )


def range_query_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landmark counts for every valid submitted range-query request, in one job."""
    statuses = task_status(tables.task_requests(spark, tables_dir), "spatial")
    requests = _range_requests(statuses).where(F.col("points_table") == tables.LANDMARKS)
    return range_counts(requests, _points_of(spark, tables_dir, tables.LANDMARKS))


RANGE_QUERY_BATCH_SQL = f"""
WITH {q.landmarks_cte()},
req AS (SELECT request_id, {q.rect_select('args[2]')} FROM task_requests
        WHERE program = 'spatial' AND lower(task_name) = 'rangequery' AND len(args) = 2
          AND args[1] = 'landmarks')
SELECT request_id, CAST(count(lon) AS BIGINT) AS match_count
FROM req LEFT JOIN pts ON lon BETWEEN xmin AND xmax AND lat BETWEEN ymin AND ymax
WHERE xmin IS NOT NULL GROUP BY request_id
"""


def distance_query_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landmark counts for every valid submitted distance-query request, in one job."""
    statuses = task_status(tables.task_requests(spark, tables_dir), "spatial")
    requests = _distance_requests(statuses).where(F.col("points_table") == tables.LANDMARKS)
    return distance_counts(requests, _points_of(spark, tables_dir, tables.LANDMARKS))


DISTANCE_QUERY_BATCH_SQL = f"""
WITH {q.landmarks_cte()},
req AS (SELECT request_id, {q.point_lon('args[2]')} AS cx, {q.point_lat('args[2]')} AS cy,
               {q.number('args[3]')} AS d FROM task_requests
        WHERE program = 'spatial' AND lower(task_name) = 'distancequery' AND len(args) = 3
          AND args[1] = 'landmarks')
SELECT request_id, CAST(count(lon) AS BIGINT) AS match_count
FROM req LEFT JOIN pts ON sqrt((lon - cx) * (lon - cx) + (lat - cy) * (lat - cy)) <= d
WHERE cx IS NOT NULL AND d IS NOT NULL GROUP BY request_id
"""


# --- whole runs --------------------------------------------------------------------------


@contextmanager
def _on_its_own(what: object) -> Iterator[None]:
    """Log what goes wrong with one task and let the run go on; the task then has no result."""
    try:
        yield
    except Exception:
        _log.exception("task failed: %s", what)


def _with_results(statuses: DataFrame, found: DataFrame, result: str) -> DataFrame:
    """Add each task's result; an ok task without one has failed."""
    ok = F.col("status") == "ok"
    return statuses.join(found, "request_id", "left").select(
        "request_id", "run_id", "task_seq", "task_name", "output_path",
        F.when(ok & F.col(result).isNull(), "failed").otherwise(F.col("status")).alias("status"),
        F.when(ok, F.col(result)).alias(result),
    )


def _range_join_count(spark: SparkSession, tables_dir: str, points_table: str, rects_table: str) -> int:
    col = tables.RECTANGLE_TABLES[rects_table]
    rects = decode.decode_rectangles(
        tables.read_table(spark, tables_dir, rects_table).select(F.col(col).alias("rectangle")),
        valid_col=None, on_error="drop",
    ).select(F.lit(0).alias("all"), "xmin", "ymin", "xmax", "ymax")
    points = _points_of(spark, tables_dir, points_table)
    counts = landmark_jobs.count_points_in_rectangles(rects, points, ["all"])
    return int(counts.agg(F.coalesce(F.sum("point_count"), F.lit(0)).alias("n")).first()["n"])


def _distance_join_count(spark: SparkSession, tables_dir: str, left_table: str, right_table: str,
                         d: float) -> int:
    if left_table == right_table:
        spots_of = spatial.weighted_points(_points_of(spark, tables_dir, left_table))
        return int(spatial.self_pair_weight(spots_of, d).first()["pair_weight"])

    def spots(table: str, prefix: str) -> DataFrame:
        w = spatial.weighted_points(_points_of(spark, tables_dir, table))
        return w.select(F.col("lon").alias(f"{prefix}lon"), F.col("lat").alias(f"{prefix}lat"),
                        F.col("weight").alias(f"{prefix}w"))

    pairs = spatial.distance_join(spots(left_table, "l_"), spots(right_table, "r_"), d,
                                  ("l_lon", "l_lat"), ("r_lon", "r_lat"), out=None)
    row = pairs.agg(F.sum(F.col("l_w") * F.col("r_w")).alias("n")).first()
    return int(row["n"] or 0)


def spatial_query_run(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Run every submitted spatial task and write one two-row count report per ok task.

    Returns ``request_id, run_id, task_seq, task_name, output_path, status, match_count``.
    """
    root = output_root or job_dir(spark, "runs")
    statuses = task_status(tables.task_requests(spark, tables_dir), "spatial").checkpoint()
    counts: dict[int, int] = {}

    # Single-geometry queries: one batched job per points table.
    for kind, build, answer in (("rangequery", _range_requests, range_counts),
                                ("distancequery", _distance_requests, distance_counts)):
        requests = build(statuses)
        for (table,) in requests.select("points_table").distinct().collect():
            with _on_its_own((kind, table)):
                batch = answer(requests.where(F.col("points_table") == table),
                               _points_of(spark, tables_dir, table))
                counts.update({r["request_id"]: r["match_count"] for r in batch.collect()})

    # Joins: once per distinct argument list.
    joins = statuses.where((F.col("status") == "ok")
                           & F.col("kind").isin("rangejoinquery", "distancejoinquery"))
    by_args: dict[tuple, list[int]] = defaultdict(list)
    for r in joins.select("request_id", "kind", "args").collect():
        by_args[(r["kind"], tuple(r["args"]))].append(r["request_id"])
    for (kind, args), ids in by_args.items():
        with _on_its_own((kind, args)):
            if kind == "rangejoinquery":
                n = _range_join_count(spark, tables_dir, args[0], args[1])
            else:
                n = _distance_join_count(spark, tables_dir, args[0], args[1],
                                         decode.decode_distance_text(args[2]))
            counts.update({i: n for i in ids})

    ok = statuses.where(F.col("status") == "ok").select("request_id", "task_name", "output_path")
    reported: dict[int, int] = {}
    for r in ok.collect():
        if r["request_id"] in counts:
            with _on_its_own(r["output_path"]):
                write_count_report(spark, r["task_name"], counts[r["request_id"]],
                                   posixpath.join(root, r["output_path"]))
                reported[r["request_id"]] = counts[r["request_id"]]

    found = spark.createDataFrame(list(reported.items()), "request_id BIGINT, match_count BIGINT")
    return _with_results(statuses, found, "match_count")


def hotspot_run(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Run every submitted hot-zone and hot-cell task and write each task's result file.

    Returns ``request_id, run_id, task_seq, task_name, output_path, status, rows_written``.
    """
    root = output_root or job_dir(spark, "runs")
    statuses = task_status(tables.task_requests(spark, tables_dir), "hotspot").checkpoint()
    written: dict[int, int] = {}
    tasks = statuses.where(F.col("status") == "ok").select("request_id", "kind", "args", "output_path")
    # Tasks asking for the same analysis of the same tables share one computation.
    by_args: dict[tuple, list] = defaultdict(list)
    for r in tasks.collect():
        by_args[(r["kind"], tuple(r["args"]))].append(r)
    for (kind, args), group in by_args.items():
        paths = [posixpath.join(root, r["output_path"]) for r in group]
        with _on_its_own((kind, args)):
            trips = tables.read_table(spark, tables_dir, args[0])
            if kind == "hotzoneanalysis":
                col = tables.RECTANGLE_TABLES[args[1]]
                rects = tables.read_table(spark, tables_dir, args[1]).select(F.col(col).alias("rectangle"))
                result = zone_jobs.hot_zone_analysis(spark, tables_dir, paths[0], trips=trips, rects=rects,
                                                     more_paths=tuple(paths[1:]))
            else:
                result = hotcell_jobs.hot_cell_analysis(spark, tables_dir, paths[0], trips=trips,
                                                        more_paths=tuple(paths[1:]))
            n = result.count()
            written.update({r["request_id"]: n for r in group})
    found = spark.createDataFrame(list(written.items()), "request_id BIGINT, rows_written BIGINT")
    return _with_results(statuses, found, "rows_written")
