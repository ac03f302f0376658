"""Column expressions that decode text geometry and measure distances.

Every expression here is built from Spark's native functions, so it stays
inside whole-stage code generation and never leaves the JVM.

Text rules
----------
* A *number* is one field, optionally surrounded by white space, that reads
  fully as a decimal (sign, digits, point, exponent) and whose value is
  finite. ``NaN``, ``Infinity`` and values that overflow a double are not
  numbers.
* A *point* is text whose brackets are deleted and which, split on ``,``,
  has a number in fields 1 and 2 (longitude, latitude). Further fields are
  ignored.
* A *rectangle* is text which, split on ``,``, has numbers in fields 1 to 4
  (``x1, y1, x2, y2``: two opposite corners in any order).
* A *time* is ``yyyy-MM-dd HH:mm:ss`` (or with ``T``), optionally with a
  fraction of a second, or a bare date meaning midnight, read as wall-clock
  time. Impossible dates and hours are not times.

Malformed text decodes to null; callers decide whether to drop, flag or fail.
"""

from __future__ import annotations

import math
import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A whole field holding one decimal number, white space around it allowed.
NUMBER_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

# A whole field holding a date, optionally followed by a 24-hour time.
TIME_PATTERN = (
    r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)?)\s*$"
)

# Mean earth radius in kilometres used by every great-circle distance.
EARTH_RADIUS_KM = 6371.0088

_MAX_DOUBLE = sys.float_info.max


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _finite(value: Column) -> Column:
    return F.abs(value) <= F.lit(_MAX_DOUBLE)


def parse_number(field: Column | str) -> Column:
    """The finite double a text field spells, or null."""
    value = _field_number(_col(field))
    return F.when(_finite(value), value)


# Characters a number field may hold: digits, sign, point, exponent and white space.
_NUMBER_CHARS = "0123456789eE.+- \t\n\r\f\u000b"


def _field_number(field: Column) -> Column:
    """The double a field spells, or null; non-finite values are left for the caller.

    A field made only of number characters is cast with Java's decimal
    parser, which trims surrounding white space and rejects every malformed
    arrangement ("1e", ".", "1 2", "+-1"); letters (NaN, Infinity, hex, type
    suffixes) never reach it. This is the field rule of NUMBER_PATTERN
    without running a pattern match.
    """
    return F.when(F.translate(field, _NUMBER_CHARS, "") == "", field.try_cast("double"))


def _point_field_list(text: Column | str) -> Column:
    return F.split(F.translate(_col(text), "()", ""), ",")


def _rectangle_field_list(text: Column | str) -> Column:
    return F.split(_col(text), ",")


def _raw_point(text: Column | str) -> tuple[Column, Column]:
    fields = _point_field_list(text)
    return _field_number(F.get(fields, 0)), _field_number(F.get(fields, 1))


def _raw_rectangle(text: Column | str) -> tuple[Column, Column, Column, Column]:
    fields = _rectangle_field_list(text)
    return tuple(_field_number(F.get(fields, i)) for i in range(4))


def point_fields(text: Column | str) -> tuple[Column, Column]:
    """(lon, lat) decoded from ``x,y`` or ``(x,y)`` text; both null when malformed.

    For whole tables prefer ``with_point``, which evaluates the pattern once.
    """
    lon, lat = _raw_point(text)
    ok = _finite(lon) & _finite(lat)
    return F.when(ok, lon), F.when(ok, lat)


def rectangle_fields(text: Column | str) -> tuple[Column, Column, Column, Column]:
    """(xmin, ymin, xmax, ymax) of ``x1,y1,x2,y2`` text; all null when malformed."""
    x1, y1, x2, y2 = _raw_rectangle(text)
    ok = _finite(x1) & _finite(y1) & _finite(x2) & _finite(y2)
    return (
        F.when(ok, F.least(x1, x2)),
        F.when(ok, F.least(y1, y2)),
        F.when(ok, F.greatest(x1, x2)),
        F.when(ok, F.greatest(y1, y2)),
    )


def _evaluate_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` through a one-row generator so each is computed once per row.

    Filters on columns derived from a plain projection are pushed below it
    with the expression inlined, which would run the pattern match again
    for every condition. A generator's output cannot be pushed through, so
    later filters read the stored values.
    """
    row = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(row)))


def with_point(df: DataFrame, text_col: str, lon_col: str = "lon", lat_col: str = "lat",
               extra: dict[str, Column] | None = None) -> DataFrame:
    """Add decoded ``lon_col, lat_col`` (null when malformed), matching the text once.

    ``extra`` columns (for example a parsed time) are computed in the same pass.
    """
    # The text is split once; the generator then reads the two fields.
    split = df.withColumn("_fields", _point_field_list(text_col))
    lon = _field_number(F.get(F.col("_fields"), 0))
    lat = _field_number(F.get(F.col("_fields"), 1))
    staged = _evaluate_once(split, {"_raw_lon": lon, "_raw_lat": lat, **(extra or {})})
    ok = _finite(F.col("_raw_lon")) & _finite(F.col("_raw_lat"))
    return staged.withColumns(
        {lon_col: F.when(ok, F.col("_raw_lon")), lat_col: F.when(ok, F.col("_raw_lat"))}
    ).drop("_raw_lon", "_raw_lat", "_fields")


def with_rectangle(df: DataFrame, text_col: str) -> DataFrame:
    """Add ordered ``xmin, ymin, xmax, ymax`` (null when malformed), matching the text once."""
    split = df.withColumn("_fields", _rectangle_field_list(text_col))
    numbers = [_field_number(F.get(F.col("_fields"), i)) for i in range(4)]
    raw = dict(zip(("_x1", "_y1", "_x2", "_y2"), numbers))
    staged = _evaluate_once(split, raw).drop("_fields")
    ok = _finite(F.col("_x1")) & _finite(F.col("_y1")) & _finite(F.col("_x2")) & _finite(F.col("_y2"))
    return staged.withColumns({
        "xmin": F.when(ok, F.least("_x1", "_x2")),
        "ymin": F.when(ok, F.least("_y1", "_y2")),
        "xmax": F.when(ok, F.greatest("_x1", "_x2")),
        "ymax": F.when(ok, F.greatest("_y1", "_y2")),
    }).drop(*raw)


def parse_time(text: Column | str) -> Column:
    """Wall-clock ``TIMESTAMP_NTZ`` of a time text, or null."""
    return F.regexp_extract(_col(text), TIME_PATTERN, 1).try_cast("timestamp_ntz")


def planar_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Euclidean distance in coordinate units: sqrt(dx*dx + dy*dy)."""
    dx = x1 - x2
    dy = y1 - y2
    return F.sqrt(dx * dx + dy * dy)


def haversine_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in kilometres on a sphere of radius EARTH_RADIUS_KM."""
    f1 = F.radians(lat1)
    f2 = F.radians(lat2)
    half_df = F.sin((f2 - f1) / 2)
    half_dg = F.sin(F.radians(lon2 - lon1) / 2)
    a = half_df * half_df + F.cos(f1) * F.cos(f2) * (half_dg * half_dg)
    # Rounding can push a a hair above 1 for antipodal points.
    return 2 * F.lit(EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def chord_for_km(d_km: float) -> float:
    """Straight-line distance through the unit sphere matching an arc of d_km."""
    if d_km >= math.pi * EARTH_RADIUS_KM:
        return 2.0
    return 2.0 * math.sin(d_km / (2.0 * EARTH_RADIUS_KM))


def unit_vector(lon: Column, lat: Column) -> tuple[Column, Column, Column]:
    """Cartesian coordinates of a point on the unit sphere."""
    f = F.radians(lat)
    g = F.radians(lon)
    return F.cos(f) * F.cos(g), F.cos(f) * F.sin(g), F.sin(f)


def cell_index(value: Column | str, step: float) -> Column:
    """``floor(value / step)`` in double arithmetic, as an integer cell index; null beyond the integers."""
    return F.floor(_col(value) / F.lit(float(step))).try_cast("int")
