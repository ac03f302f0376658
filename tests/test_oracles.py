"""Each job equals plain DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from geoheat.plans import hotcell_jobs as hc
from geoheat.plans import landmark_jobs as lj
from geoheat.plans import zone_jobs as zj
from tests.compare import assert_same_rows

CASES = {
    "decode_landmark_points": (lj.decode_landmark_points, lj.DECODE_LANDMARK_POINTS_SQL),
    "decode_area_rectangles": (lj.decode_area_rectangles, lj.DECODE_AREA_RECTANGLES_SQL),
    "landmarks_in_rectangle": (lj.landmarks_in_rectangle, lj.LANDMARKS_IN_RECTANGLE_SQL),
    "landmarks_near_point": (lj.landmarks_near_point, lj.LANDMARKS_NEAR_POINT_SQL),
    "landmarks_near_point_km": (lj.landmarks_near_point_km, lj.LANDMARKS_NEAR_POINT_KM_SQL),
    "areas_landmarks_pairs": (lj.areas_landmarks_pairs, lj.AREAS_LANDMARKS_PAIRS_SQL),
    "category_pairs_within": (lj.category_pairs_within, lj.CATEGORY_PAIRS_WITHIN_SQL),
    "landmark_pairs_within": (lj.landmark_pairs_within, lj.LANDMARK_PAIRS_WITHIN_SQL),
    "landmark_pairs_within_km": (lj.landmark_pairs_within_km, lj.LANDMARK_PAIRS_WITHIN_KM_SQL),
    "landmarks_per_area": (lj.landmarks_per_area, lj.LANDMARKS_PER_AREA_SQL),
    "landmark_neighbor_counts": (lj.landmark_neighbor_counts, lj.LANDMARK_NEIGHBOR_COUNTS_SQL),
    "range_query_count": (lj.range_query_count, lj.RANGE_QUERY_COUNT_SQL),
    "range_join_count": (lj.range_join_count, lj.RANGE_JOIN_COUNT_SQL),
    "distance_query_count": (lj.distance_query_count, lj.DISTANCE_QUERY_COUNT_SQL),
    "distance_join_count": (lj.distance_join_count, lj.DISTANCE_JOIN_COUNT_SQL),
    "extract_trip_pickups": (hc.extract_trip_pickups, hc.EXTRACT_TRIP_PICKUPS_SQL),
    "quarantined_trip_lines": (hc.quarantined_trip_lines, hc.QUARANTINED_TRIP_LINES_SQL),
    "pickup_time_steps": (hc.pickup_time_steps, hc.PICKUP_TIME_STEPS_SQL),
    "binned_pickups": (hc.binned_pickups, hc.BINNED_PICKUPS_SQL),
    "clipped_pickups": (hc.clipped_pickups, hc.CLIPPED_PICKUPS_SQL),
    "pickup_cells": (hc.pickup_cells, hc.PICKUP_CELLS_SQL),
    "cube_moments": (hc.cube_moments, hc.CUBE_MOMENTS_SQL),
    "cell_block_sums": (hc.cell_block_sums, hc.CELL_BLOCK_SUMS_SQL),
    "cell_block_weights": (hc.cell_block_weights, hc.CELL_BLOCK_WEIGHTS_SQL),
    "cell_gi_scores": (hc.cell_gi_scores, hc.CELL_GI_SCORES_SQL),
    "cell_pairs": (hc.cell_pairs, hc.CELL_PAIRS_SQL),
    "all_cell_gi_scores": (hc.all_cell_gi_scores, hc.ALL_CELL_GI_SCORES_SQL),
    "top_scored_cells": (hc.top_scored_cells, hc.TOP_SCORED_CELLS_SQL),
    "significant_cells": (hc.significant_cells, hc.SIGNIFICANT_CELLS_SQL),
    "hot_zone_counts": (zj.hot_zone_counts, zj.HOT_ZONE_COUNTS_SQL),
    "hot_zones_all": (zj.hot_zones_all, zj.HOT_ZONES_ALL_SQL),
    "top_hot_zones": (zj.top_hot_zones, zj.TOP_HOT_ZONES_SQL),
    "hot_zones_by_month": (zj.hot_zones_by_month, zj.HOT_ZONES_BY_MONTH_SQL),
    "hot_zone_daily_counts": (zj.hot_zone_daily_counts, zj.HOT_ZONE_DAILY_COUNTS_SQL),
    "hot_zones_distinct_boxes": (zj.hot_zones_distinct_boxes, zj.HOT_ZONES_DISTINCT_BOXES_SQL),
    "zone_box_validation": (zj.zone_box_validation, zj.ZONE_BOX_VALIDATION_SQL),
    "census_area_pickup_counts": (zj.census_area_pickup_counts, zj.CENSUS_AREA_PICKUP_COUNTS_SQL),
    "pickups_in_rectangle": (zj.pickups_in_rectangle, zj.PICKUPS_IN_RECTANGLE_SQL),
    "pickup_pair_count": (zj.pickup_pair_count, zj.PICKUP_PAIR_COUNT_SQL),
    "landmark_pickup_counts": (zj.landmark_pickup_counts, zj.LANDMARK_PICKUP_COUNTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder, sf0001, odd_dir):
    tables_dir = sf0001 if folder == "sf0.001" else odd_dir
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables_dir), sql, tables_dir)


def _more_cases():
    from geoheat.plans import hotcell_jobs, sql_jobs, task_runs, trip_audit

    return {
        "sql_contains_join": (sql_jobs.sql_contains_join, sql_jobs.SQL_CONTAINS_JOIN_SQL),
        "sql_within_join": (sql_jobs.sql_within_join, sql_jobs.SQL_WITHIN_JOIN_SQL),
        "range_query_batch": (task_runs.range_query_batch, task_runs.RANGE_QUERY_BATCH_SQL),
        "distance_query_batch": (task_runs.distance_query_batch, task_runs.DISTANCE_QUERY_BATCH_SQL),
        "trip_file_audit": (trip_audit.trip_file_audit, trip_audit.TRIP_FILE_AUDIT_SQL),
        "hot_cell_trend": (hotcell_jobs.hot_cell_trend, hotcell_jobs.HOT_CELL_TREND_SQL),
        "monthly_hot_cells": (hotcell_jobs.monthly_hot_cells, hotcell_jobs.MONTHLY_HOT_CELLS_SQL),
        "yearly_day_of_year_hot_cells": (hotcell_jobs.yearly_day_of_year_hot_cells,
                                         hotcell_jobs.YEARLY_DAY_OF_YEAR_HOT_CELLS_SQL),
        "hot_cells_custom_grid": (hotcell_jobs.hot_cells_custom_grid, hotcell_jobs.HOT_CELLS_CUSTOM_GRID_SQL),
        "hot_cell_ranks": (hotcell_jobs.hot_cell_ranks, hotcell_jobs.HOT_CELL_RANKS_SQL),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["sql_contains_join", "sql_within_join", "range_query_batch",
                                  "distance_query_batch", "trip_file_audit", "hot_cell_trend",
                                  "monthly_hot_cells", "yearly_day_of_year_hot_cells",
                                  "hot_cells_custom_grid", "hot_cell_ranks"])
def test_more_jobs_match_sql(spark, name, folder, sf0001, odd_dir):
    tables_dir = sf0001 if folder == "sf0.001" else odd_dir
    job, sql = _more_cases()[name]
    assert_same_rows(job(spark, tables_dir), sql, tables_dir)
