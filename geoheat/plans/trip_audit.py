"""Per-file audit of the raw trip lines.

One pass groups identical lines (all eleven columns, nulls equal), which
also yields each line's validity and lateness once per distinct line; a
second, tiny aggregate rolls the groups up per monthly file. Partial
aggregation collapses repeated lines before the first shuffle, so a file
full of copies costs little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.operators import decode
from geoheat.plans import duckdb_text as q
from geoheat.sources import tables


def trip_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file_month: lines, valid pickups, quarantined, late and repeated lines."""
    trips = tables.trip_lines(spark, tables_dir)
    groups = trips.groupBy(*tables.TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    fields = decode.with_pickup_fields(groups)
    valid = F.col("pickup_ts").isNotNull() & F.col("lon").isNotNull()
    late = valid & (F.date_format("pickup_ts", "yyyy-MM") < F.col("file_month"))
    copies = F.col("copies")
    return fields.groupBy("file_month").agg(
        F.sum(copies).cast("bigint").alias("lines"),
        F.sum(F.when(valid, copies).otherwise(0)).cast("bigint").alias("valid_pickups"),
        F.sum(F.when(valid, 0).otherwise(copies)).cast("bigint").alias("quarantined"),
        F.sum(F.when(late, copies).otherwise(0)).cast("bigint").alias("late_lines"),
        F.sum(copies - 1).cast("bigint").alias("repeated_lines"),
    )


TRIP_FILE_AUDIT_SQL = f"""
WITH t AS (SELECT *, {q.time_value('pickup_time')} AS ts, {q.point_lon('pickup_point')} AS lon
           FROM trip_lines),
d AS (SELECT file_month, count(*) AS n FROM (SELECT DISTINCT * EXCLUDE (ts, lon) FROM t) GROUP BY file_month)
SELECT t.file_month,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE ts IS NOT NULL AND lon IS NOT NULL) AS BIGINT) AS valid_pickups,
       CAST(count(*) FILTER (WHERE ts IS NULL OR lon IS NULL) AS BIGINT) AS quarantined,
       CAST(count(*) FILTER (WHERE ts IS NOT NULL AND lon IS NOT NULL
                               AND strftime(ts, '%Y-%m') < t.file_month) AS BIGINT) AS late_lines,
       CAST(count(*) - any_value(d.n) AS BIGINT) AS repeated_lines
FROM t JOIN d USING (file_month)
GROUP BY t.file_month
"""
