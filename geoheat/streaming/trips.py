"""Structured Streaming jobs over trip-line files as they land.

Trip lines arrive as Parquet files in a landing folder (one or more per
delivery, in arrival order); ``trip_line_stream`` reads them as a stream, in
micro-batches of bounded size however small the files are. Every job keeps its progress (source offsets and,
where it aggregates, its state) in a checkpoint folder, so a stopped job
restarts where it left off, and every write is keyed by the micro-batch id
and overwrites that key, so a batch replayed after a failure rewrites the
same rows instead of adding them twice.

Outputs are folders of Parquet partitions ``batch=<id>`` (or ``month=...``);
``latest_snapshot`` reads the newest complete one.

* ``ingest_pickups``: typed, binned pickups and quarantined lines (append).
* ``stream_zone_counts`` / ``stream_cell_counts``: running totals kept in the
  streaming state store (complete mode; the state is bounded by the number
  of zones or envelope cells), republished after every batch.
* ``stream_hot_cells``: the running cube rescored and its top k republished.
* ``stream_monthly_hot_cells``: a watermark on the pickup month closes each
  month once later months have arrived; lines for a closed month are
  dropped, and each closed month's top k is published once.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geoheat.operators import decode, grid as g
from geoheat.operators.hotspots import zone_counts, zone_texts
from geoheat.plans import zone_jobs
from geoheat.sources.tables import TRIP_COLUMNS, TRIP_SCHEMA

PICKUP_COLUMNS = ("pickup_ts", "lon", "lat", "x", "y", "z", "file_month", "received_at")
QUARANTINE_COLUMNS = ("pickup_time", "pickup_point", "file_month", "received_at", "reason")

#: Bytes of new files that a micro-batch takes up at most, though at least one file.
#: Each batch republishes its result, so their number must not grow with that of small files.
BATCH_BYTES = 512 << 20


def _batch_limit(files_per_batch: int | None) -> dict[str, int]:
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": BATCH_BYTES}


def trip_line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Trip-line Parquet files in ``landing_dir`` as a stream, oldest files first.

    A micro-batch takes ``files_per_batch`` files or, if not given, up to ``BATCH_BYTES``.
    """
    return (
        spark.readStream.schema(TRIP_SCHEMA)
        .options(**_batch_limit(files_per_batch))
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def trip_text_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Headerless ';'-separated trip text files in ``landing_dir`` as a stream.

    Fields are read as strings by position, as ``sources.text.read_trips``
    does; ``pickup_time`` and ``pickup_point`` are fields 2 and 6.
    """
    schema = ", ".join(f"_c{i} STRING" for i in range(len(TRIP_COLUMNS)))
    raw = (
        spark.readStream.schema(schema)
        .option("sep", ";")
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("quote", "\u0000")
        .option("nullValue", "")
        .options(**_batch_limit(files_per_batch))
        .option("recursiveFileLookup", "true")
        .csv(landing_dir)
    )
    return raw.select(*[F.col(f"_c{i}").alias(name) for i, name in enumerate(TRIP_COLUMNS)]).withColumn(
        "received_at", F.col("received_at").try_cast("timestamp_ntz")
    )


def _start(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
           output_mode: str = "append", trigger: dict | None = None) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    # A stream takes its shuffle partitions from the session when it first starts, and keeps them.
    # Every batch opens each of them, however little has arrived, and totals are small and bounded.
    conf, cores = df.sparkSession.conf, df.sparkSession.sparkContext.defaultParallelism
    before = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", min(int(before), cores))
    try:
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", before)


def _write_batch(df: DataFrame, table: str, key: str, value: object) -> None:
    df.write.mode("overwrite").parquet(posixpath.join(table, f"{key}={value}"))


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for a stream started with the default ``availableNow`` trigger to finish."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


# --- ingest ---------------------------------------------------------------------------------


def ingest_pickups(trips: DataFrame, pickups_table: str, quarantine_table: str, checkpoint: str,
                   grid: g.Grid = g.DEFAULT_GRID, trigger: dict | None = None) -> StreamingQuery:
    """Append binned pickups and quarantined lines of every micro-batch, exactly once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        fields = decode.with_pickup_fields(batch)
        fields = fields.withColumn("reason", decode.quarantine_reason()).persist()
        try:
            good = g.assign_cells(fields.where(F.col("reason").isNull()), grid)
            _write_batch(good.select(*PICKUP_COLUMNS), pickups_table, "batch", batch_id)
            bad = fields.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
            _write_batch(bad, quarantine_table, "batch", batch_id)
        finally:
            fields.unpersist()

    return _start(trips, handle, checkpoint, trigger=trigger)


# --- running totals ------------------------------------------------------------------------


def stream_zone_counts(trips: DataFrame, rects: DataFrame, result_table: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Keep pickups per zone text (hot-zone counts) current; republish after each batch.

    The zone side is static; each micro-batch is range-joined to it and the
    per-text totals live in the state store.
    """
    totals = zone_counts(zone_texts(rects), zone_jobs.trip_pickup_points(trips))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, result_table, "batch", batch_id)

    return _start(totals, handle, checkpoint, output_mode="complete", trigger=trigger)


def _clipped_cells(trips: DataFrame, grid: g.Grid) -> DataFrame:
    pickups = decode.extract_pickups(trips, keep=())
    return g.clip_to_grid(g.assign_cells(pickups, grid), grid)


def stream_cell_counts(trips: DataFrame, result_table: str, checkpoint: str,
                       grid: g.Grid = g.DEFAULT_GRID, trigger: dict | None = None) -> StreamingQuery:
    """Keep the cell count cube current, late lines included; republish after each batch."""
    totals = _clipped_cells(trips, grid).groupBy("x", "y", "z").agg(
        F.count(F.lit(1)).alias("point_count")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        cube = batch.withColumn("point_count_sq", F.col("point_count") * F.col("point_count"))
        _write_batch(cube, result_table, "batch", batch_id)

    return _start(totals, handle, checkpoint, output_mode="complete", trigger=trigger)


def stream_hot_cells(trips: DataFrame, result_table: str, checkpoint: str, k: int = 50,
                     grid: g.Grid = g.DEFAULT_GRID, trigger: dict | None = None) -> StreamingQuery:
    """Republish the top-k Gi* cells of all lines read so far after each batch."""
    totals = _clipped_cells(trips, grid).groupBy("x", "y", "z").agg(
        F.count(F.lit(1)).alias("point_count")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Scoring reads the cube more than once; each reading of a batch would update the state again.
        cube = batch.persist()
        try:
            ranked = g.top_cells(g.gi_star(cube, grid), k).select("rank", "x", "y", "z", "gi")
            _write_batch(ranked, result_table, "batch", batch_id)
        finally:
            cube.unpersist()

    return _start(totals, handle, checkpoint, output_mode="complete", trigger=trigger)


def stream_monthly_hot_cells(trips: DataFrame, result_table: str, checkpoint: str, k: int = 50,
                             lateness: str = "32 days", grid: g.Grid = g.DEFAULT_GRID,
                             trigger: dict | None = None) -> StreamingQuery:
    """Publish each pickup month's top-k Gi* cells once the month has closed.

    The watermark trails the latest pickup month seen by ``lateness``; a month
    closes when the watermark passes its first day (with the default, once
    lines two months later have arrived). Lines of a closed month are late
    and dropped; the month's cube is final when it is scored. A pickup dated
    after its line was received is a wrong date: it is left out before it can
    move the watermark.
    """
    received = F.coalesce(F.col("received_at"), F.current_timestamp().cast("timestamp_ntz"))
    pickups = decode.extract_pickups(trips, keep=("received_at",)).where(F.col("pickup_ts") <= received)
    cells = g.clip_to_grid(g.assign_cells(pickups, grid), grid).withColumn(
        "month_start", F.date_trunc("month", F.col("pickup_ts")).cast("timestamp")
    )
    cube = (
        cells.withWatermark("month_start", lateness)
        .groupBy("month_start", "x", "y", "z")
        .agg(F.count(F.lit(1)).alias("point_count"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Scoring reads the cube more than once; each reading of a batch would update the state again.
        closed = batch.withColumn("month", F.date_format("month_start", "yyyy-MM")).drop("month_start").persist()
        try:
            ranked = g.top_cells(g.gi_star(closed, grid, ("month",)), k, ("month",))
            ranked.select("month", "rank", "x", "y", "z", "gi").write.mode("overwrite") \
                .partitionBy("month").option("partitionOverwriteMode", "dynamic").parquet(result_table)
        finally:
            closed.unpersist()

    return _start(cube, handle, checkpoint, output_mode="append", trigger=trigger)


# --- reading results -------------------------------------------------------------------------


def latest_snapshot(spark: SparkSession, table: str) -> DataFrame:
    """The newest ``batch=<id>`` partition of a republished table, without the key."""
    everything = spark.read.parquet(table)
    newest = everything.agg(F.max("batch").alias("batch"))
    return everything.join(newest, "batch").drop("batch")


def appended(spark: SparkSession, table: str) -> DataFrame:
    """Every partition of an appended table, without the batch key."""
    return spark.read.parquet(table).drop("batch")
