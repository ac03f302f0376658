"""Physical plans: joins are equi-joins on tiles, and no Python runs row by row."""

from __future__ import annotations

import pytest

from geoheat.plans import hotcell_jobs, landmark_jobs, sql_jobs, zone_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


FORBIDDEN = ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")

JOINS = {
    "range_join": landmark_jobs.areas_landmarks_pairs,
    "distance_self_join": landmark_jobs.landmark_pairs_within,
    "distance_join_km": landmark_jobs.landmark_pairs_within_km,
    "neighbor_join": hotcell_jobs.cell_pairs,
    "hot_zone_counts": zone_jobs.hot_zone_counts,
    "pickup_pair_count": zone_jobs.pickup_pair_count,
    "landmark_pickup_counts": zone_jobs.landmark_pickup_counts,
    "sql_contains_join": sql_jobs.sql_contains_join,
    "sql_within_join": sql_jobs.sql_within_join,
}


@pytest.mark.parametrize("name", sorted(JOINS))
def test_joins_have_no_nested_loop(spark, sf0001, name):
    plan = _plan(JOINS[name](spark, sf0001))
    assert not any(op in plan for op in FORBIDDEN), plan
    assert "NestedLoopJoin" not in plan, plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan, plan


def test_gi_star_only_broadcasts_one_row(spark, sf0001):
    plan = _plan(hotcell_jobs.cell_gi_scores(spark, sf0001))
    assert plan.count("BroadcastNestedLoopJoin") == 1
    assert not any(op in plan for op in FORBIDDEN)


def test_scans_read_only_needed_columns(spark, sf0001):
    df = zone_jobs.hot_zone_counts(spark, sf0001)
    jplan = df._jdf.queryExecution().executedPlan().toString()
    assert "struct<pickup_point:string>" in jplan
    assert "dropoff_point" not in jplan and "fare_amount" not in jplan


@pytest.fixture()
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name", ["distance_self_join", "pickup_pair_count", "landmark_pickup_counts",
                                  "distance_join_km"])
def test_shuffled_joins_match_sql(no_broadcast, sf0001, name):
    from tests.compare import assert_same_rows
    from tests.test_oracles import CASES

    job_names = {"range_join": "areas_landmarks_pairs", "distance_self_join": "landmark_pairs_within",
                 "distance_join_km": "landmark_pairs_within_km"}
    job, sql = CASES[job_names.get(name, name)]
    df = job(no_broadcast, sf0001)
    plan = _plan(df)
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan, plan
    assert_same_rows(df, sql, sf0001)


@pytest.mark.parametrize("name", ["hot_zone_counts", "hot_zones_by_month", "range_join", "census_area_pickup_counts",
                                  "hot_zones_distinct_boxes", "landmarks_per_area"])
def test_large_rectangle_side_path(no_broadcast, sf0001, monkeypatch, name):
    # Pretend the rectangle side is too large to broadcast.
    from geoheat.operators import spatial
    from tests.compare import assert_same_rows
    from tests.test_oracles import CASES

    monkeypatch.setattr(spatial, "BROADCAST_TILE_ROWS", 0)
    job, sql = CASES["areas_landmarks_pairs" if name == "range_join" else name]
    df = job(no_broadcast, sf0001)
    plan = _plan(df)
    assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan, plan
    assert_same_rows(df, sql, sf0001)


def test_small_rectangle_side_is_broadcast(spark, sf0001):
    plan = _plan(zone_jobs.hot_zone_counts(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan


def test_range_join_count_on_shuffled_path(no_broadcast, sf0001, monkeypatch, scratch_dir):
    # Pretend the rectangle side is too large to broadcast.
    from geoheat.operators import spatial
    from geoheat.plans import landmark_jobs as lj
    from tests.compare import assert_same_rows

    monkeypatch.setattr(spatial, "BROADCAST_TILE_ROWS", 0)
    df = lj.range_join_count(no_broadcast, sf0001, report_path=scratch_dir + "/report")
    assert_same_rows(df, lj.RANGE_JOIN_COUNT_SQL, sf0001)
