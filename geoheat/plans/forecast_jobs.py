"""Forecasts of daily pickups per zone, a week ahead.

Weights of past counts are fitted by linear regression on days before the span,
so a forecast uses nothing younger than a week before its day. After the daily
counts, all tables have one row per zone and day.
"""

from __future__ import annotations

import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoheat.operators import decode
from geoheat.operators.hotspots import zone_counts, zone_texts
from geoheat.sources import tables
from geoheat.sources.storage import stored

AHEAD = 7
#: Counts on the same weekday one to eight weeks back, and means over the last so many weeks known.
LAGS = [AHEAD * k for k in range(1, 9)]
MEANS = [1, 4, 13]
FEATURES = [*(f"lag_{k}" for k in LAGS), *(f"mean_{k}" for k in MEANS)]
#: Days before the span that the weights are fitted on. The features reach back further still.
FIT_DAYS = 365


def with_past_counts(counts: DataFrame) -> DataFrame:
    """Add the features to ``rectangle, day, point_count`` rows, one for each day without gaps."""
    days = Window.partitionBy("rectangle").orderBy("day")
    known = lambda weeks: days.rowsBetween(-AHEAD - 7 * weeks + 1, -AHEAD)
    columns: dict[str, Column] = {f"lag_{k}": F.lag("point_count", k).over(days) for k in LAGS}
    columns |= {f"mean_{k}": F.avg("point_count").over(known(k)) for k in MEANS}
    return counts.withColumns({name: F.coalesce(c, F.lit(0)).cast("double") for name, c in columns.items()})


def zone_demand_forecast(spark: SparkSession, tables_dir: str, first: str = "2012-10-01", last: str = "2012-12-31") -> DataFrame:
    """Expected pickups of each valid zone text on each day from ``first`` to ``last``.

    Zones without pickups get a row too. Where no earlier day has a pickup, there
    is nothing to fit and the mean of the last four known weeks is the forecast.
    """
    first_day, last_day = map(datetime.date.fromisoformat, (first, last))
    fit_from = first_day - datetime.timedelta(FIT_DAYS)
    start = fit_from - datetime.timedelta(AHEAD + 7 * max(MEANS))
    zones = zone_texts(tables.zone_boxes(spark, tables_dir))
    day = F.to_date("pickup_ts").alias("day")
    pickups = decode.extract_pickups(tables.trip_lines(spark, tables_dir), keep=()).select("lon", "lat", day)
    pickups = pickups.where(F.col("day").between(start, last_day - datetime.timedelta(AHEAD)))
    calendar = F.explode(F.sequence(F.lit(start), F.lit(last_day))).alias("day")
    counts = zones.select("rectangle", calendar).join(zone_counts(zones, pickups, by=("day",)), ["rectangle", "day"], "left")
    rows = stored(with_past_counts(counts.select("rectangle", "day", F.coalesce("point_count", F.lit(0)).cast("double").alias("point_count"))), "past-counts")

    known = rows.where(F.col("day").between(fit_from, first_day - datetime.timedelta(AHEAD)))
    span = rows.where(F.col("day") >= first_day)
    if known.where("point_count > 0").isEmpty():
        forecast = F.col("mean_4")
    else:
        fit = LinearRegression(featuresCol="past", labelCol="point_count", regParam=1e-3, solver="normal")
        model = fit.fit(VectorAssembler(inputCols=FEATURES, outputCol="past").transform(known))
        weighted = [F.col(name) * float(w) for name, w in zip(FEATURES, model.coefficients)]
        forecast = sum(weighted, F.lit(float(model.intercept)))
    return span.select(F.col("day").alias("pickup_date"), "rectangle", F.greatest(forecast, F.lit(0.0)).alias("forecast"))
