"""Building blocks for the plain DuckDB SQL that restates each job's answer.

Each job module keeps, beside its Spark code, a SQL constant that computes
the same result the naive way (cross joins and predicates, no tiling) over
views named after the tables. Tests run that SQL in DuckDB and compare. The
text rules here follow ``geoheat.functions.geometry`` but are written
independently in DuckDB's dialect.
"""

from __future__ import annotations

NUMBER_RE = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"
TIME_RE = (
    r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,9})?)?)\s*$"
)


def number(expr: str) -> str:
    """Finite DOUBLE spelled by a text field, else NULL."""
    v = f"TRY_CAST(NULLIF(regexp_extract({expr}, '{NUMBER_RE}', 1), '') AS DOUBLE)"
    return f"(CASE WHEN isfinite({v}) THEN {v} END)"


def point_lon(expr: str) -> str:
    return _point_part(expr, 1)


def point_lat(expr: str) -> str:
    return _point_part(expr, 2)


def _point_part(expr: str, i: int) -> str:
    fields = f"string_split(replace(replace({expr}, '(', ''), ')', ''), ',')"
    lon = number(f"{fields}[1]")
    lat = number(f"{fields}[2]")
    own = lon if i == 1 else lat
    return f"(CASE WHEN {lon} IS NOT NULL AND {lat} IS NOT NULL THEN {own} END)"


def rect_parts(expr: str) -> dict[str, str]:
    """xmin, ymin, xmax, ymax expressions of rectangle text (NULL when malformed)."""
    fields = f"string_split({expr}, ',')"
    x1, y1, x2, y2 = (number(f"{fields}[{i}]") for i in range(1, 5))
    ok = f"({x1} IS NOT NULL AND {y1} IS NOT NULL AND {x2} IS NOT NULL AND {y2} IS NOT NULL)"
    return {
        "xmin": f"(CASE WHEN {ok} THEN least({x1}, {x2}) END)",
        "ymin": f"(CASE WHEN {ok} THEN least({y1}, {y2}) END)",
        "xmax": f"(CASE WHEN {ok} THEN greatest({x1}, {x2}) END)",
        "ymax": f"(CASE WHEN {ok} THEN greatest({y1}, {y2}) END)",
    }


def time_value(expr: str) -> str:
    """TIMESTAMP of a time text, else NULL."""
    return f"TRY_CAST(NULLIF(regexp_extract({expr}, '{TIME_RE}', 1), '') AS TIMESTAMP)"


def rect_select(expr: str) -> str:
    parts = rect_parts(expr)
    return ", ".join(f"{v} AS {k}" for k, v in parts.items())


def pickups_cte(name: str = "pickups", with_time: bool = True) -> str:
    """CTE of trip lines decoded to pickups (valid time and point when with_time)."""
    cond = "lon IS NOT NULL" + (" AND pickup_ts IS NOT NULL" if with_time else "")
    return (
        f"{name} AS (SELECT * FROM (SELECT {time_value('pickup_time')} AS pickup_ts, "
        f"{point_lon('pickup_point')} AS lon, {point_lat('pickup_point')} AS lat, "
        f"file_month, received_at FROM trip_lines) WHERE {cond})"
    )


def landmarks_cte(name: str = "pts") -> str:
    return (
        f"{name} AS (SELECT * FROM (SELECT landmark_id, category, {point_lon('point')} AS lon, "
        f"{point_lat('point')} AS lat FROM landmarks) WHERE lon IS NOT NULL)"
    )


def areas_cte(name: str = "areas") -> str:
    return (
        f"{name} AS (SELECT * FROM (SELECT area_id, rectangle, {rect_select('rectangle')} "
        f"FROM census_areas) WHERE xmin IS NOT NULL)"
    )


def zones_cte(name: str = "zones") -> str:
    return (
        f"{name} AS (SELECT * FROM (SELECT rectangle, {rect_select('rectangle')} "
        f"FROM zone_boxes) WHERE xmin IS NOT NULL)"
    )


def cells_sql(step: float = 0.01) -> str:
    """x, y expressions of the cell rule in DuckDB (double division, then floor)."""
    return (
        f"CAST(floor(lon / CAST({step!r} AS DOUBLE)) AS INTEGER) AS x, "
        f"CAST(floor(lat / CAST({step!r} AS DOUBLE)) AS INTEGER) AS y"
    )


def gi_sql(n: int) -> str:
    """The Gi* expression over lag_sum, w, mean, sd for an envelope of n cells."""
    num = "(CAST(lag_sum AS DOUBLE) - mean * CAST(w AS DOUBLE))"
    spread = f"(CAST({n} * CAST(w AS BIGINT) - CAST(w AS BIGINT) * CAST(w AS BIGINT) AS DOUBLE) / CAST({n - 1} AS DOUBLE))"
    den = f"(sd * sqrt({spread}))"
    return f"(CASE WHEN {den} <> 0 THEN {num} / {den} END)"
