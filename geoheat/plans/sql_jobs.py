"""Range and distance joins written in SQL with the registered st_* predicates.

Tables are passed to ``spark.sql`` as DataFrame arguments, so no named view
is created. Each join also equates tile keys, which lets Spark plan a hash
or sort-merge join; the st_* predicate is the exact test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoheat.functions.sql import TILED_CONTAINS_JOIN_SQL, TILED_WITHIN_JOIN_SQL, register_sql
from geoheat.operators import decode, spatial
from geoheat.plans import duckdb_text as q
from geoheat.sources import tables


def sql_contains_join(spark: SparkSession, tables_dir: str, tile: float | None = None) -> DataFrame:
    """``area_id, landmark_id`` of census areas joined to landmarks on st_contains, in SQL."""
    register_sql(spark)
    areas = tables.census_areas(spark, tables_dir).select("area_id", "rectangle")
    plan = spatial.plan_levels(decode.decode_rectangles(areas, valid_col=None).where("xmin IS NOT NULL"), tile)
    query = TILED_CONTAINS_JOIN_SQL.format(exponent=plan.exponent, levels=", ".join(map(str, plan.levels)),
                                           rectangles="{rectangles}", points="{points}")
    return spark.sql(query, rectangles=areas,
                     points=tables.landmarks(spark, tables_dir).select("landmark_id", "point"))


SQL_CONTAINS_JOIN_SQL = f"""
WITH {q.landmarks_cte()}, {q.areas_cte()}
SELECT area_id, landmark_id FROM areas JOIN pts
  ON lon BETWEEN xmin AND xmax AND lat BETWEEN ymin AND ymax
"""


def sql_within_join(spark: SparkSession, tables_dir: str, d: float = 0.01) -> DataFrame:
    """``left_id, right_id`` of the landmark self-join on st_within(a.point, b.point, d), in SQL."""
    register_sql(spark)
    tile = max(float(d), 1e-6)
    query = TILED_WITHIN_JOIN_SQL.format(tile=repr(tile), d=repr(float(d)), points="{points}")
    return spark.sql(query, points=tables.landmarks(spark, tables_dir).select("landmark_id", "point"))


SQL_WITHIN_JOIN_SQL = f"""
WITH {q.landmarks_cte()}
SELECT a.landmark_id AS left_id, b.landmark_id AS right_id FROM pts a, pts b
WHERE sqrt((a.lon - b.lon) * (a.lon - b.lon) + (a.lat - b.lat) * (a.lat - b.lat)) <= 0.01
"""
