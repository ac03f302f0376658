"""Turn raw geometry and time text into typed columns.

These are narrow, row-local projections: no shuffle, fully code-generated.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoheat.functions.geometry import (
    NUMBER_PATTERN,
    parse_time,
    with_point,
    with_rectangle,
)

ON_ERROR_CHOICES = ("flag", "drop", "fail")


def _apply_on_error(df: DataFrame, valid: Column, on_error: str, what: str) -> DataFrame:
    if on_error == "flag":
        return df
    if on_error == "drop":
        return df.where(valid)
    if on_error == "fail":
        return df.where(
            F.when(valid, F.lit(True)).otherwise(F.raise_error(F.lit(f"malformed {what}")))
        )
    raise ValueError(f"on_error must be one of {ON_ERROR_CHOICES}, not {on_error!r}")


def decode_points(
    df: DataFrame,
    text_col: str = "point",
    lon_col: str = "lon",
    lat_col: str = "lat",
    valid_col: str | None = "is_valid",
    on_error: str = "flag",
) -> DataFrame:
    """Add typed ``lon, lat`` decoded from point text.

    ``on_error``: ``"flag"`` keeps every row (nulls and ``valid_col`` false for
    malformed text), ``"drop"`` removes malformed rows, ``"fail"`` raises.
    """
    out = with_point(df, text_col, lon_col, lat_col)
    valid = F.col(lon_col).isNotNull()
    if valid_col:
        out = out.withColumn(valid_col, valid)
    return _apply_on_error(out, valid, on_error, "point")


def decode_rectangles(
    df: DataFrame,
    text_col: str = "rectangle",
    valid_col: str | None = "is_valid",
    on_error: str = "flag",
) -> DataFrame:
    """Add ordered bounds ``xmin, ymin, xmax, ymax`` decoded from rectangle text.

    The text column is kept unchanged: it is the rectangle's identity.
    """
    out = with_rectangle(df, text_col)
    valid = F.col("xmin").isNotNull()
    if valid_col:
        out = out.withColumn(valid_col, valid)
    return _apply_on_error(out, valid, on_error, "rectangle")


# Python's \s also matches Unicode spaces; keep to the ASCII set Java's \s uses.
_NUMBER_RE = re.compile(NUMBER_PATTERN.replace(r"\s", r"[ \t\n\x0b\f\r]"))


def parse_number_text(field: str | None) -> float | None:
    """The finite float one text field spells, or None (driver-side twin of parse_number)."""
    m = _NUMBER_RE.match(field) if field is not None else None
    if not m:
        return None
    value = float(m.group(1))
    return value if math.isfinite(value) else None


def decode_rectangle_text(text: str | None) -> tuple[float, float, float, float]:
    """Bounds of one rectangle parameter given on the driver; raises if malformed."""
    fields = text.split(",") if text is not None else []
    values = [parse_number_text(f) for f in fields[:4]]
    if len(values) < 4 or None in values:
        raise ValueError(f"malformed rectangle: {text!r}")
    x1, y1, x2, y2 = values
    return min(x1, x2), min(y1, y2), max(x1, x2), max(y1, y2)


def decode_point_text(text: str | None) -> tuple[float, float]:
    """Coordinates of one point parameter given on the driver; raises if malformed."""
    fields = text.replace("(", "").replace(")", "").split(",") if text is not None else []
    values = [parse_number_text(f) for f in fields[:2]]
    if len(values) < 2 or None in values:
        raise ValueError(f"malformed point: {text!r}")
    return values[0], values[1]


def decode_distance_text(text: str | None) -> float:
    """A distance parameter given as text; raises if it is not a finite decimal."""
    value = parse_number_text(text)
    if value is None:
        raise ValueError(f"malformed distance: {text!r}")
    return value


def with_pickup_fields(
    trips: DataFrame, time_col: str = "pickup_time", point_col: str = "pickup_point"
) -> DataFrame:
    """Add ``pickup_ts, lon, lat`` (null where malformed) to raw trip lines."""
    return with_point(trips, point_col, extra={"pickup_ts": parse_time(time_col)})


def extract_pickups(
    trips: DataFrame,
    time_col: str = "pickup_time",
    point_col: str = "pickup_point",
    keep: tuple[str, ...] = ("file_month",),
) -> DataFrame:
    """Valid pickup events ``pickup_ts, lon, lat`` (plus ``keep`` columns).

    Lines whose pickup time or point is malformed are dropped; repeated lines
    stay repeated.
    """
    out = with_pickup_fields(trips, time_col, point_col)
    out = out.where(F.col("pickup_ts").isNotNull() & F.col("lon").isNotNull())
    return out.select("pickup_ts", "lon", "lat", *keep)


def pickup_points(trips: DataFrame, point_col: str = "pickup_point") -> DataFrame:
    """``lon, lat`` of every trip line with a valid pickup point, time ignored."""
    return with_point(trips.select(point_col), point_col).select("lon", "lat").where(
        F.col("lon").isNotNull()
    )


def quarantine_reason(ts_col: str = "pickup_ts", lon_col: str = "lon") -> Column:
    """``bad_point`` / ``bad_time`` / ``bad_both`` from decoded columns, null if usable."""
    bad_point = F.col(lon_col).isNull()
    bad_time = F.col(ts_col).isNull()
    return (
        F.when(bad_point & bad_time, "bad_both")
        .when(bad_point, "bad_point")
        .when(bad_time, "bad_time")
    )


def trip_line_quarantine(
    trips: DataFrame,
    time_col: str = "pickup_time",
    point_col: str = "pickup_point",
    keep: tuple[str, ...] = ("pickup_time", "pickup_point", "file_month", "received_at"),
) -> DataFrame:
    """Trip lines whose pickup time or point cannot be used, with the reason."""
    fields = with_pickup_fields(trips, time_col, point_col)
    return fields.select(*keep, quarantine_reason().alias("reason")).where(F.col("reason").isNotNull())


def assign_time_steps(pickups: DataFrame, ts_col: str = "pickup_ts") -> DataFrame:
    """Add ``day_of_month`` (the hot-cell time step) and ``day_of_year``."""
    return pickups.withColumns(
        {"day_of_month": F.dayofmonth(ts_col), "day_of_year": F.dayofyear(ts_col)}
    )
