"""Readers for the project's native headerless text inputs.

Every field is read as a string by position. A line ends at a line feed alone,
so any other character may stand in a field. A line with extra fields keeps the
first ones, a short line gets null fields, and no line fails the read. Decoding
(and dropping malformed values) is left to the decode operators.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_delimited_text(spark: SparkSession, path: str, sep: str, n_fields: int) -> DataFrame:
    """Headerless ``sep``-separated text as ``_c0.._c{n-1}`` strings; an empty field is null."""
    lines = spark.read.option("lineSep", "\n").text(path)
    # One part more than is kept takes up all surplus fields.
    fields = lines.select(F.split("value", re.escape(sep), n_fields + 1).alias("fields"))
    return fields.select(*[F.nullif(F.get("fields", F.lit(i)), F.lit("")).alias(f"_c{i}") for i in range(n_fields)])


def read_trips(spark: SparkSession, path: str, n_fields: int = 11) -> DataFrame:
    """Raw ``;``-separated trip lines; pickup time is field 2 and pickup point field 6."""
    raw = read_delimited_text(spark, path, ";", n_fields)
    return raw.withColumnsRenamed({"_c1": "pickup_time", "_c5": "pickup_point"})


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated ``point<TAB>id`` lines as ``point, id`` strings."""
    raw = read_delimited_text(spark, path, "\t", 2)
    return raw.withColumnsRenamed({"_c0": "point", "_c1": "id"})


def read_rectangles(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated ``rectangle<TAB>label`` lines as ``rectangle, label`` strings."""
    raw = read_delimited_text(spark, path, "\t", 2)
    return raw.withColumnsRenamed({"_c0": "rectangle", "_c1": "label"})
