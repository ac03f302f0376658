"""Readers for the project's Parquet tables.

Each table lives at ``<tables_dir>/<name>.parquet``. Readers return plain
lazy DataFrames; Catalyst prunes unused columns down to the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TRIP_LINES = "trip_lines"
LANDMARKS = "landmarks"
CENSUS_AREAS = "census_areas"
ZONE_BOXES = "zone_boxes"
TASK_REQUESTS = "task_requests"

# Which column holds the geometry text of each table, and what it holds.
POINT_TABLES = {LANDMARKS: "point"}
RECTANGLE_TABLES = {CENSUS_AREAS: "rectangle", ZONE_BOXES: "rectangle"}
TRIP_TABLES = {TRIP_LINES: ("pickup_time", "pickup_point")}

# The eleven columns of a raw trip line, in file order.
TRIP_COLUMNS = (
    "vendor",
    "pickup_time",
    "dropoff_time",
    "passenger_count",
    "trip_distance",
    "pickup_point",
    "dropoff_point",
    "fare_amount",
    "payment_type",
    "file_month",
    "received_at",
)

TRIP_SCHEMA = (
    "vendor STRING, pickup_time STRING, dropoff_time STRING, passenger_count INT, "
    "trip_distance DOUBLE, pickup_point STRING, dropoff_point STRING, fare_amount DOUBLE, "
    "payment_type STRING, file_month STRING, received_at TIMESTAMP_NTZ"
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One project table as a lazy DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def trip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TRIP_LINES)


def landmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LANDMARKS)


def census_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CENSUS_AREAS)


def zone_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ZONE_BOXES)


def task_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TASK_REQUESTS)
