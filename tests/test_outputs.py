"""Written files, task runs, clusters and estimates."""

from __future__ import annotations

import csv
import glob
import os

from geoheat.operators.clusters import connected_cells
from geoheat.plans import estimate_jobs, hotcell_jobs, landmark_jobs, task_runs, zone_jobs
from tests.compare import duckdb_frame


def _csv_rows(folder: str) -> list[list[str]]:
    files = sorted(glob.glob(os.path.join(folder, "part-*.csv")))
    rows = []
    for f in files:
        with open(f, newline="") as fh:
            rows.extend(csv.reader(fh))
    return rows


def _one_file(folder: str) -> str:
    files = [f for f in glob.glob(os.path.join(folder, "part-*")) if os.path.getsize(f) > 0]
    assert len(files) == 1, files
    return files[0]


def test_hot_zone_file_is_sorted_and_quoted(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "hz")
    counts = zone_jobs.hot_zone_analysis(spark, sf0001, out)
    with open(_one_file(out)) as fh:
        lines = fh.read().splitlines()
    assert all(line.startswith('"') for line in lines)
    rows = list(csv.reader(lines))
    texts = [row[0] for row in rows]
    assert all(row[1].isdigit() for row in rows)
    # Texts are written exactly as listed, surrounding spaces included.
    listed = set(duckdb_frame("SELECT rectangle FROM zone_boxes", sf0001)["rectangle"].dropna())
    assert set(texts) <= listed
    assert texts == sorted(texts, key=lambda t: t.encode("utf-16-be"))
    assert len(lines) == counts.count()


def test_hot_cell_file_has_cells_in_rank_order(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "hc")
    ranked = hotcell_jobs.hot_cell_analysis(spark, sf0001, out)
    with open(_one_file(out)) as fh:
        rows = [tuple(int(v) for v in row) for row in csv.reader(fh)]
    expected = [(r["x"], r["y"], r["z"]) for r in ranked.orderBy("rank").collect()]
    assert rows == expected and 0 < len(rows) <= 50


def test_count_report_has_name_then_count(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    result = landmark_jobs.range_query_count(spark, sf0001, report_path=out).first()
    with open(_one_file(out)) as fh:
        assert fh.read().splitlines() == ["rangequery", str(result["match_count"])]


def test_spatial_run_statuses_and_reports(spark, sf0001, scratch_dir):
    result = {r["request_id"]: r for r in task_runs.spatial_query_run(spark, sf0001, scratch_dir).collect()}
    requests = duckdb_frame("SELECT * FROM task_requests WHERE program = 'spatial'", sf0001)
    assert set(result) == set(requests["request_id"])
    by_status = {}
    for r in result.values():
        by_status.setdefault(r["status"], []).append(r)
        path = os.path.join(scratch_dir, r["output_path"])
        if r["status"] == "ok":
            assert _csv_rows(path) == [[r["task_name"]], [str(r["match_count"])]]
        else:
            assert r["match_count"] is None and not os.path.exists(path)
    assert {"ok", "unknown_task", "bad_arity", "bad_argument"} <= set(by_status)
    join = [r for r in result.values() if r["task_name"] == "rangejoinquery" and r["status"] == "ok"]
    expected = landmark_jobs.areas_landmarks_pairs(spark, sf0001).count()
    assert any(r["match_count"] == expected for r in join)
    # A rerun rewrites the same folders with the same content.
    again = {r["request_id"]: r["match_count"] for r in
             task_runs.spatial_query_run(spark, sf0001, scratch_dir).collect()}
    assert again == {k: v["match_count"] for k, v in result.items()}


def test_hotspot_run(spark, sf0001, scratch_dir):
    result = task_runs.hotspot_run(spark, sf0001, scratch_dir).collect()
    statuses = {r["task_name"]: r["status"] for r in result}
    assert statuses["hotspotanalysis"] == "unknown_task"
    for r in result:
        if r["status"] == "ok":
            rows = _csv_rows(os.path.join(scratch_dir, r["output_path"]))
            assert len(rows) == r["rows_written"]
            if r["task_name"].lower() == "hotcellanalysis":
                assert 0 < len(rows) <= 50 and len(rows[0]) == 3


def _union_find(cells):
    parent = {c: c for c in cells}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    for (x, y, z) in cells:
        for dx in (-1, 0, 1):
            for dy in (-1, 0, 1):
                for dz in (-1, 0, 1):
                    other = (x + dx, y + dy, z + dz)
                    if other in parent:
                        a, b = find((x, y, z)), find(other)
                        if a != b:
                            parent[max(a, b)] = min(a, b)
    return {c: find(c) for c in cells}


def test_clusters_match_union_find(spark, sf001):
    significant = hotcell_jobs.significant_cells(spark, sf001, z_min=1.0)
    nodes = {(r["x"], r["y"], r["z"]): r["point_count"] for r in significant.collect()}
    expected = _union_find(nodes)
    got = {(r["x"], r["y"], r["z"]): r for r in connected_cells(significant).collect()}
    assert got.keys() == nodes.keys()
    for cell, root in expected.items():
        row = got[cell]
        members = [c for c, rt in expected.items() if rt == root]
        assert (row["cluster_x"], row["cluster_y"], row["cluster_z"]) == min(members)
        assert row["cluster_cells"] == len(members)
        assert row["cluster_count"] == sum(nodes[m] for m in members)


def test_chain_cluster_needs_many_hops(spark):
    # A long diagonal chain: one component whose name is its smallest cell.
    rows = [(i, i, 1 + (i % 2), 1) for i in range(40)]
    cells = spark.createDataFrame(rows, "x INT, y INT, z INT, point_count BIGINT")
    out = connected_cells(cells).collect()
    assert {(r["cluster_x"], r["cluster_y"], r["cluster_z"]) for r in out} == {(0, 0, 1)}
    assert {r["cluster_cells"] for r in out} == {40}


def test_estimates_are_exact_when_small(spark, sf0001):
    exact = landmark_jobs.areas_landmarks_pairs(spark, sf0001).count()
    est = estimate_jobs.range_join_count_estimate(spark, sf0001).first()[0]
    assert est == exact
    pairs = landmark_jobs.count_landmark_pairs_within(spark, sf0001, 0.1).first()[0]
    assert estimate_jobs.distance_join_count_estimate(spark, sf0001).first()[0] == pairs
    assert estimate_jobs.distance_join_count_estimate(spark, sf0001, d=-1.0).first()[0] == 0


def test_sampled_estimate_within_error(spark, sf001):
    # Force sampling on a small table: 5% error, 2.5 standard errors.
    exact = landmark_jobs.count_landmark_pairs_within(spark, sf001, 0.5).first()[0]
    est = estimate_jobs.distance_join_count_estimate(spark, sf001, d=0.5, sample_rows=200).first()[0]
    assert abs(est - exact) <= 0.05 * exact


def test_busy_zone_estimates(spark, sf001):
    exact = {r["rectangle"]: r["point_count"] for r in zone_jobs.hot_zone_counts(spark, sf001).collect()}
    total = duckdb_frame("SELECT count(*) AS n FROM trip_lines", sf001)["n"][0]
    est = {r["rectangle"]: r["point_count_estimate"]
           for r in estimate_jobs.hot_zone_counts_estimate(spark, sf001).collect()}
    for rect, count in exact.items():
        if count >= 0.01 * total:
            assert abs(est[rect] - count) <= 0.1 * count
