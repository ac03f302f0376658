"""Streaming jobs: final results equal the batch jobs, across a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from geoheat.operators import decode, grid as g
from geoheat.plans import zone_jobs
from geoheat.sources import tables
from geoheat.streaming import trips as streams


def _land(spark, sf_dir, landing, groups):
    """Write one Parquet delivery per group of monthly files, in order."""
    trips = tables.trip_lines(spark, sf_dir)
    for group in groups:
        n = len(os.listdir(landing)) if os.path.exists(landing) else 0
        path = os.path.join(landing, f"delivery-{n:04d}")
        trips.where(F.col("file_month").isin(group)).coalesce(1).write.parquet(path)


def _month_groups(spark, sf_dir, n=4):
    months = sorted(r[0] for r in tables.trip_lines(spark, sf_dir).select("file_month").distinct().collect())
    size = -(-len(months) // n)
    return [months[i:i + size] for i in range(0, len(months), size)]


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def halves(spark, sf0001):
    groups = _month_groups(spark, sf0001)
    return groups[:2], groups[2:]


def test_ingest_resumes_exactly_once(spark, sf0001, scratch_dir, halves):
    landing = os.path.join(scratch_dir, "landing")
    out = {k: os.path.join(scratch_dir, k) for k in ("pickups", "quarantine", "ck")}
    for part in halves:
        _land(spark, sf0001, landing, part)
        streams.run(streams.ingest_pickups(streams.trip_line_stream(spark, landing),
                                           out["pickups"], out["quarantine"], out["ck"]))
    cols = ["pickup_ts", "lon", "lat", "x", "y", "z", "file_month"]
    expected = g.assign_cells(decode.extract_pickups(tables.trip_lines(spark, sf0001)))
    assert _bag(streams.appended(spark, out["pickups"]).select(cols)) == _bag(expected.select(cols))
    quarantined = decode.trip_line_quarantine(tables.trip_lines(spark, sf0001))
    assert streams.appended(spark, out["quarantine"]).count() == quarantined.count()


def test_zone_counts_and_cube_after_restart(spark, sf0001, scratch_dir, halves):
    landing = os.path.join(scratch_dir, "landing")
    rects = tables.zone_boxes(spark, sf0001).select("rectangle")
    for part in halves:
        _land(spark, sf0001, landing, part)
        source = streams.trip_line_stream(spark, landing)
        streams.run(streams.stream_zone_counts(source, rects, os.path.join(scratch_dir, "zones"),
                                               os.path.join(scratch_dir, "ck-zones")))
        streams.run(streams.stream_cell_counts(source, os.path.join(scratch_dir, "cube"),
                                               os.path.join(scratch_dir, "ck-cube")))
        streams.run(streams.stream_hot_cells(source, os.path.join(scratch_dir, "top"),
                                             os.path.join(scratch_dir, "ck-top")))
    zones = streams.latest_snapshot(spark, os.path.join(scratch_dir, "zones"))
    assert _bag(zones.select("rectangle", "point_count")) == _bag(zone_jobs.hot_zone_counts(spark, sf0001))
    cube = streams.latest_snapshot(spark, os.path.join(scratch_dir, "cube"))
    batch_cube = g.cell_counts(g.clip_to_grid(g.assign_cells(decode.extract_pickups(tables.trip_lines(spark, sf0001)))))
    assert _bag(cube.select("x", "y", "z", "point_count", "point_count_sq")) == _bag(batch_cube)
    top = streams.latest_snapshot(spark, os.path.join(scratch_dir, "top"))
    batch_top = g.hot_cells(decode.extract_pickups(tables.trip_lines(spark, sf0001), keep=()))
    assert _bag(top.select("rank", "x", "y", "z")) == _bag(batch_top.select("rank", "x", "y", "z"))


def test_monthly_stream_closes_months(spark, sf0001, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    _land(spark, sf0001, landing, _month_groups(spark, sf0001, n=8))
    result = os.path.join(scratch_dir, "monthly")
    streams.run(streams.stream_monthly_hot_cells(
        streams.trip_line_stream(spark, landing), result, os.path.join(scratch_dir, "ck")))
    published = spark.read.parquet(result)
    months = sorted(r[0] for r in published.select("month").distinct().collect())
    assert months and published.groupBy("month").count().where("count > 50").count() == 0
    # The last months are still open: no later lines have arrived to close them.
    all_months = sorted(r[0] for r in tables.trip_lines(spark, sf0001).select("file_month").distinct().collect())
    assert months[-1] < all_months[-1]


def test_text_stream_equals_parquet_stream(spark, sf0001, scratch_dir):
    trips = tables.trip_lines(spark, sf0001)
    line = F.concat_ws(";", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in trips.columns])
    landing = os.path.join(scratch_dir, "text-landing")
    trips.select(line.alias("value")).write.text(os.path.join(landing, "delivery-0000"))
    rects = tables.zone_boxes(spark, sf0001).select("rectangle")
    result = os.path.join(scratch_dir, "zones")
    streams.run(streams.stream_zone_counts(streams.trip_text_stream(spark, landing), rects, result,
                                           os.path.join(scratch_dir, "ck")))
    got = streams.latest_snapshot(spark, result).select("rectangle", "point_count")
    assert _bag(got) == _bag(zone_jobs.hot_zone_counts(spark, sf0001))


def test_replayed_batch_is_not_written_twice(spark, sf0001, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    _land(spark, sf0001, landing, _month_groups(spark, sf0001, n=3))
    out = {k: os.path.join(scratch_dir, k) for k in ("pickups", "quarantine", "ck")}

    def run_once():
        streams.run(streams.ingest_pickups(streams.trip_line_stream(spark, landing),
                                           out["pickups"], out["quarantine"], out["ck"]))

    run_once()
    before = streams.appended(spark, out["pickups"]).count()
    # As if the job died after writing its last batch but before recording it:
    # the restarted stream runs that batch again under the same id.
    commits = os.path.join(out["ck"], "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    run_once()
    assert streams.appended(spark, out["pickups"]).count() == before
    expected = decode.extract_pickups(tables.trip_lines(spark, sf0001)).count()
    assert before == expected


def _landed_trip(spark, landing):
    """One trip line, made up for the test, in a landing folder."""
    row = {"pickup_time": "2015-01-05 10:00:00", "pickup_point": "(-73.98,40.75)", "file_month": "2015-01"}
    schema = spark.createDataFrame([], tables.TRIP_SCHEMA).schema
    spark.createDataFrame([tuple(row.get(c) for c in schema.names)], schema).write.parquet(os.path.join(landing, "delivery-0000"))
    return streams.trip_line_stream(spark, landing)


def _assert_one_state_partition_a_core(spark, checkpoint):
    """Every batch opens all partitions of the state, so there are no more than cores."""
    partitions = [p for p in os.listdir(os.path.join(checkpoint, "state", "0")) if p.isdigit()]
    assert len(partitions) == spark.sparkContext.defaultParallelism < int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_cell_counts_keep_few_state_partitions(spark, scratch_dir):
    source, checkpoint = _landed_trip(spark, os.path.join(scratch_dir, "landing")), os.path.join(scratch_dir, "ck")
    streams.run(streams.stream_cell_counts(source, os.path.join(scratch_dir, "cube"), checkpoint))
    _assert_one_state_partition_a_core(spark, checkpoint)


def test_monthly_hot_cells_keep_few_state_partitions(spark, scratch_dir):
    source, checkpoint = _landed_trip(spark, os.path.join(scratch_dir, "landing")), os.path.join(scratch_dir, "ck")
    streams.run(streams.stream_monthly_hot_cells(source, os.path.join(scratch_dir, "monthly"), checkpoint))
    _assert_one_state_partition_a_core(spark, checkpoint)


def test_hot_cells_keep_few_state_partitions(spark, scratch_dir):
    source, checkpoint = _landed_trip(spark, os.path.join(scratch_dir, "landing")), os.path.join(scratch_dir, "ck")
    streams.run(streams.stream_hot_cells(source, os.path.join(scratch_dir, "top"), checkpoint))
    _assert_one_state_partition_a_core(spark, checkpoint)


def test_zone_counts_keep_few_state_partitions(spark, scratch_dir):
    source, checkpoint = _landed_trip(spark, os.path.join(scratch_dir, "landing")), os.path.join(scratch_dir, "ck")
    rects = spark.createDataFrame([("-74,40,-73,41",)], "rectangle string")
    streams.run(streams.stream_zone_counts(source, rects, os.path.join(scratch_dir, "zones"), checkpoint))
    _assert_one_state_partition_a_core(spark, checkpoint)


def test_small_files_share_a_batch(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    source = _landed_trip(spark, landing)
    for n in range(1, 5):
        spark.read.parquet(os.path.join(landing, "delivery-0000")).write.parquet(os.path.join(landing, f"delivery-{n:04d}"))
    rects = spark.createDataFrame([("-74,40,-73,41",)], "rectangle string")
    result = os.path.join(scratch_dir, "zones")
    streams.run(streams.stream_zone_counts(source, rects, result, os.path.join(scratch_dir, "ck")))
    assert [p for p in os.listdir(result) if p.startswith("batch=")] == ["batch=0"]
    assert _bag(streams.latest_snapshot(spark, result)) == [("-74,40,-73,41", 5)]


def _assert_scored_from_memory(monkeypatch, run):
    """Each reading of a batch updates the stream's state again, so scoring gets a kept copy."""
    kept, score = [], g.gi_star
    monkeypatch.setattr(g, "gi_star", lambda cells, *args: kept.append(cells.storageLevel.useMemory) or score(cells, *args))
    run()
    assert kept and all(kept)


def test_hot_cells_read_each_batch_once(spark, scratch_dir, monkeypatch):
    source = _landed_trip(spark, os.path.join(scratch_dir, "landing"))
    _assert_scored_from_memory(monkeypatch, lambda: streams.run(streams.stream_hot_cells(
        source, os.path.join(scratch_dir, "top"), os.path.join(scratch_dir, "ck"))))


def test_monthly_hot_cells_read_each_batch_once(spark, scratch_dir, monkeypatch):
    source = _landed_trip(spark, os.path.join(scratch_dir, "landing"))
    _assert_scored_from_memory(monkeypatch, lambda: streams.run(streams.stream_monthly_hot_cells(
        source, os.path.join(scratch_dir, "monthly"), os.path.join(scratch_dir, "ck"))))
