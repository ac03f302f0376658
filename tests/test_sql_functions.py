"""st_contains / st_within: true, false, or null for malformed or missing input."""

from __future__ import annotations

import os

import pytest

from geoheat.functions.sql import register_sql
from geoheat.plans import sql_jobs


@pytest.fixture()
def sql(spark):
    register_sql(spark)
    return lambda expr: spark.sql(f"SELECT {expr} AS v").first()["v"]


@pytest.mark.parametrize("expr,expected", [
    ("st_contains('0,0,2,2', '(1,1)')", True),
    ("st_contains('2,2,0,0', ' 2 , 0 ')", True),
    ("st_contains('1,1,1,1', '1,1')", True),
    ("st_contains('0,0,1,1', '1.0000001,1')", False),
    ("st_contains('0,0,1', '1,1')", None),
    ("st_contains(NULL, '1,1')", None),
    ("st_contains('0,0,1,1', 'NaN,1')", None),
    ("st_contains('0,0,1,1,extra', '1,1,extra')", True),
    ("st_within('0,0', '3,4', 5.0)", True),
    ("st_within('0,0', '3,4', 4.999)", False),
    ("st_within('0,0', '0,0', 0.0)", True),
    ("st_within('0,0', '0,0', -1.0)", False),
    ("st_within('0,0', '1e400,0', 1.0)", None),
    ("st_within('0,0', '0,0', CAST('NaN' AS DOUBLE))", None),
    ("st_within('0,0', NULL, 1.0)", None),
])
def test_predicates(sql, expr, expected):
    assert sql(expr) is expected


def test_tiles_cover_rectangle(sql):
    tiles = sql("st_rect_tiles('0.1,0.1,1.9,0.9', 1.0)")
    assert sorted((t["tx"], t["ty"]) for t in tiles) == [(0, 0), (1, 0)]
    assert sql("st_rect_tiles('bad', 1.0)") is None


def test_contains_join_with_rectangles_of_all_sizes(spark, scratch_dir):
    """One rectangle as large as a country among tiny ones doesn't fill millions of tiles."""
    tiny = [(k, f"{k}.5,1.5,{k}.500001,1.500001") for k in range(20)]
    areas = spark.createDataFrame([*tiny, (99, "-100,-80,100,80")], "area_id long, rectangle string")
    points = spark.createDataFrame([(k, f"({k}.5,1.5)") for k in range(20)] + [(50, "bad")], "landmark_id long, point string")
    areas.write.parquet(os.path.join(scratch_dir, "census_areas.parquet"))
    points.write.parquet(os.path.join(scratch_dir, "landmarks.parquet"))
    found = {tuple(r) for r in sql_jobs.sql_contains_join(spark, scratch_dir).collect()}
    assert found == {(k, k) for k in range(20)} | {(99, k) for k in range(20)}
