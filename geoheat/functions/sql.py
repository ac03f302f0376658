"""SQL functions over text geometry, registered per session.

``register_sql(spark)`` defines temporary SQL functions (SQL-bodied, so
Catalyst inlines them into native expressions; no Python runs per row):

* ``st_contains(rectangle_text, point_text)``: the point lies in the closed
  rectangle; null when either text is null or malformed.
* ``st_within(point_text, point_text, d)``: planar distance <= d; null when a
  text is malformed or d is null or not finite. A distance test, not the
  geometric "within".
* ``st_point_tile(point_text, t)``: the tile ``named_struct(tx, ty)`` of a
  point on a grid of side t.
* ``st_rect_tiles(rectangle_text, t)``: every tile a rectangle covers.
* ``st_near_tiles(point_text, d, t)``: every tile within distance d of a point.
* ``st_lon_lat(point_text)`` and ``st_bounds(rectangle_text)``: the numbers of a
  text, to be read once a row where a join compares the row with many others.

A join on ``st_contains`` or ``st_within`` alone has no equality key, so
Spark can only run it as a nested loop. Adding the tile helpers as an
equality (one side exploded) turns it into a hash or sort-merge join; the
st_* predicate stays the exact test. It reads both texts again for each pair, so
conditions on their numbers come first and leave it only the pairs that fit.
``TILED_CONTAINS_JOIN_SQL`` and ``TILED_WITHIN_JOIN_SQL`` show the pattern.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_MAX_DOUBLE = "1.7976931348623157E308"

# One decimal number (the field rule of geometry.NUMBER_PATTERN, inside a larger pattern).
_NUM = r"([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
# Whole point text after brackets are deleted: two numbers, then anything after a comma.
_POINT_RE = r"(?s)^\s*" + _NUM + r"\s*,\s*" + _NUM + r"\s*(?:,.*)?$"
# Whole rectangle text: four numbers, then anything after a comma.
_RECT_RE = (r"(?s)^\s*" + _NUM + r"\s*,\s*" + _NUM + r"\s*,\s*" + _NUM + r"\s*,\s*" + _NUM
            + r"\s*(?:,.*)?$")


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _num(text: str, pattern: str, group: int) -> str:
    return f"try_cast(regexp_extract({text}, {_sql_literal(pattern)}, {group}) AS DOUBLE)"


def _finite(*values: str) -> str:
    return " AND ".join(f"abs({v}) <= {_MAX_DOUBLE}" for v in values)


def _point(p: str) -> tuple[str, str]:
    text = f"translate({p}, '()', '')"
    return _num(text, _POINT_RE, 1), _num(text, _POINT_RE, 2)


def _rect(r: str) -> tuple[str, str, str, str]:
    return tuple(_num(r, _RECT_RE, i) for i in range(1, 5))


_PLON, _PLAT = _point("p")
_QLON, _QLAT = _point("q")
_X1, _Y1, _X2, _Y2 = _rect("r")
_PAD = "(d * (1 + 1e-9) + 1e-12)"


def _read_once(condition: str, **numbers: str) -> str:
    """A condition on ``v.name`` for each of ``numbers``, which are read from their texts once."""
    fields = ", ".join(f"'{name}', {value}" for name, value in numbers.items())
    return f"transform(array(named_struct({fields})), v -> {condition})[0]"


# Each body refers only to its own parameters, so inlining stays small.
_DEFINITIONS = [
    f"""CREATE OR REPLACE TEMPORARY FUNCTION st_contains(r STRING, p STRING) RETURNS BOOLEAN RETURN
        {_read_once(f"""CASE WHEN {_finite('v.x1', 'v.y1', 'v.x2', 'v.y2', 'v.lon', 'v.lat')}
             THEN v.lon BETWEEN least(v.x1, v.x2) AND greatest(v.x1, v.x2)
              AND v.lat BETWEEN least(v.y1, v.y2) AND greatest(v.y1, v.y2) END""",
             x1=_X1, y1=_Y1, x2=_X2, y2=_Y2, lon=_PLON, lat=_PLAT)}""",
    f"""CREATE OR REPLACE TEMPORARY FUNCTION st_within(p STRING, q STRING, d DOUBLE) RETURNS BOOLEAN RETURN
        {_read_once(f"""CASE WHEN {_finite('v.x1', 'v.y1', 'v.x2', 'v.y2', 'd')}
             THEN sqrt((v.x1 - v.x2) * (v.x1 - v.x2) + (v.y1 - v.y2) * (v.y1 - v.y2)) <= d END""",
             x1=_PLON, y1=_PLAT, x2=_QLON, y2=_QLAT)}""",
    f"""CREATE OR REPLACE TEMPORARY FUNCTION st_point_tile(p STRING, t DOUBLE)
        RETURNS STRUCT<tx: BIGINT, ty: BIGINT> RETURN
        CASE WHEN {_finite(_PLON, _PLAT)}
             THEN named_struct('tx', floor({_PLON} / t), 'ty', floor({_PLAT} / t)) END""",
    f"""CREATE OR REPLACE TEMPORARY FUNCTION st_rect_tiles(r STRING, t DOUBLE)
        RETURNS ARRAY<STRUCT<tx: BIGINT, ty: BIGINT>> RETURN
        CASE WHEN {_finite(_X1, _Y1, _X2, _Y2)} THEN flatten(transform(
          sequence(floor(least({_X1}, {_X2}) / t), floor(greatest({_X1}, {_X2}) / t)),
          gx -> transform(sequence(floor(least({_Y1}, {_Y2}) / t), floor(greatest({_Y1}, {_Y2}) / t)),
                          gy -> named_struct('tx', gx, 'ty', gy)))) END""",
    f"""CREATE OR REPLACE TEMPORARY FUNCTION st_near_tiles(p STRING, d DOUBLE, t DOUBLE)
        RETURNS ARRAY<STRUCT<tx: BIGINT, ty: BIGINT>> RETURN
        CASE WHEN {_finite(_PLON, _PLAT)} AND d >= 0 THEN flatten(transform(
          sequence(floor(({_PLON} - {_PAD}) / t), floor(({_PLON} + {_PAD}) / t)),
          gx -> transform(sequence(floor(({_PLAT} - {_PAD}) / t), floor(({_PLAT} + {_PAD}) / t)),
                          gy -> named_struct('tx', gx, 'ty', gy)))) END""",
    f"""CREATE OR REPLACE TEMPORARY FUNCTION st_lon_lat(p STRING) RETURNS STRUCT<lon: DOUBLE, lat: DOUBLE> RETURN
        CASE WHEN {_finite(_PLON, _PLAT)} THEN named_struct('lon', {_PLON}, 'lat', {_PLAT}) END""",
    f"""CREATE OR REPLACE TEMPORARY FUNCTION st_bounds(r STRING)
        RETURNS STRUCT<xmin: DOUBLE, ymin: DOUBLE, xmax: DOUBLE, ymax: DOUBLE> RETURN
        CASE WHEN {_finite(_X1, _Y1, _X2, _Y2)}
             THEN named_struct('xmin', least({_X1}, {_X2}), 'ymin', least({_Y1}, {_Y2}),
                               'xmax', greatest({_X1}, {_X2}), 'ymax', greatest({_Y1}, {_Y2})) END""",
]


def register_sql(spark: SparkSession) -> None:
    """Define the st_* SQL functions for this session."""
    for statement in _DEFINITIONS:
        spark.sql(statement)


# A range join in SQL: rectangles exploded to tiles of about their own size (2**exponent at level 0,
# twice as large at each next one), points on one tile of every level in use.
# (A SQL function cannot feed explode directly, so the tiles are listed first.)
TILED_CONTAINS_JOIN_SQL = """
WITH bounds AS (SELECT area_id, rectangle, st_bounds(rectangle) AS b FROM {rectangles}),
levelled AS (SELECT *, greatest(0, CAST(ceil(least(log2(greatest(b.xmax - b.xmin, b.ymax - b.ymin)), 1024)) AS INT)
                                   - ({exponent})) AS level FROM bounds WHERE b IS NOT NULL),
areas AS (SELECT area_id, rectangle, b, level, explode(tiles) AS tile
          FROM (SELECT *, st_rect_tiles(rectangle, pow(2, level + ({exponent}))) AS tiles FROM levelled)),
places AS (SELECT landmark_id, point, st_lon_lat(point) AS at, explode(array({levels})) AS level FROM {points}),
landmarks AS (SELECT *, st_point_tile(point, pow(2, level + ({exponent}))) AS tile FROM places)
SELECT a.area_id, l.landmark_id
FROM areas a JOIN landmarks l
  ON a.level = l.level AND a.tile = l.tile
 AND l.at.lon BETWEEN a.b.xmin AND a.b.xmax AND l.at.lat BETWEEN a.b.ymin AND a.b.ymax
 AND st_contains(a.rectangle, l.point)
"""

# A distance self-join in SQL: one side on its tile, the other copied to nearby tiles.
TILED_WITHIN_JOIN_SQL = """
SELECT a.landmark_id AS left_id, b.landmark_id AS right_id
FROM (SELECT landmark_id, point, st_lon_lat(point) AS at, st_point_tile(point, {tile}) AS tile FROM {points}) a
JOIN (SELECT landmark_id, point, at, explode(tiles) AS tile
      FROM (SELECT landmark_id, point, st_lon_lat(point) AS at, st_near_tiles(point, {d}, {tile}) AS tiles FROM {points})
      WHERE tiles IS NOT NULL) b
  ON a.tile = b.tile
 AND sqrt((a.at.lon - b.at.lon) * (a.at.lon - b.at.lon) + (a.at.lat - b.at.lat) * (a.at.lat - b.at.lat)) <= {d}
 AND st_within(a.point, b.point, {d})
"""
