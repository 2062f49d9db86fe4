"""Planar polygon expressions over longitude/latitude degrees.

A polygon is ``rings: array<array<struct<x,y>>>`` (outer ring, then holes,
closing point repeated) and, for containment, a flat ``edges`` array of
``struct<x1,y1,x2,y2>`` over all rings. Containment is strict (a point on an
edge or vertex is outside) and uses the even-odd rule over every ring, so
holes exclude. For an edge let ``c = (x2-x1)(y-y1) - (y2-y1)(x-x1)``; the
rightward ray from the point crosses it when ``(y1 > y) != (y2 > y)`` and
``(c > 0) == (y2 > y1)``; the point lies on it when ``c = 0`` inside the
edge's box.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUM = r"[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_POINT = rf"{_NUM}\s+{_NUM}"
# Possessive repetition keeps the match of a long ring off the call stack.
_RING = rf"\(\s*{_POINT}(?:\s*,\s*{_POINT})*+\s*\)"
# A whole WKT polygon: keyword in any case, one or more rings, free spacing.
POLYGON_PATTERN = rf"(?is)^\s*POLYGON\s*\(\s*{_RING}(?:\s*,\s*{_RING})*+\s*\)\s*$"
# Any ring's inner text, used to split a polygon once it is known to be valid.
_RING_TEXT = r"\(([^()]*)\)"


def parse_polygon_rings(wkt: Column) -> Column:
    """``array<array<struct<x,y>>>`` of a WKT polygon; null unless the text
    matches ``POLYGON_PATTERN``. Closure and point counts are checked by
    :func:`polygon_problem`."""
    ring_texts = F.regexp_extract_all(wkt, F.lit(_RING_TEXT), 1)

    def ring(text: Column) -> Column:
        points = F.split(F.trim(F.regexp_replace(text, r"\s+", " ")), r"\s*,\s*")

        def point(p: Column) -> Column:
            xy = F.split(F.trim(p), " ")
            return F.named_struct(F.lit("x"), F.get(xy, 0).cast("double"),
                                  F.lit("y"), F.get(xy, 1).cast("double"))

        return F.transform(points, point)

    return F.when(wkt.rlike(POLYGON_PATTERN), F.transform(ring_texts, ring))


def polygon_problem(wkt: Column, rings: Column) -> Column:
    """Why an outline is rejected, or null when it is a valid polygon."""
    open_ring = F.exists(rings, lambda r: (F.get(r, 0).x != F.element_at(r, -1).x)
                         | (F.get(r, 0).y != F.element_at(r, -1).y))
    short_ring = F.exists(rings, lambda r: F.size(r) < 4)
    return (F.when(wkt.isNull(), F.lit("null_wkt"))
            .when(wkt.rlike(r"(?i)^\s*POLYGON\s+EMPTY\s*$"), F.lit("empty"))
            .when(rings.isNull(), F.lit("malformed"))
            .when(short_ring, F.lit("too_few_points"))
            .when(open_ring, F.lit("unclosed_ring")))


def ring_edges(rings: Column) -> Column:
    """Flat ``array<struct<x1,y1,x2,y2>>`` of the consecutive point pairs of every ring."""
    def edges_of(r: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(r) - 2),
            lambda i: F.named_struct(F.lit("x1"), F.get(r, i).x, F.lit("y1"), F.get(r, i).y,
                                     F.lit("x2"), F.get(r, i + 1).x, F.lit("y2"), F.get(r, i + 1).y))
    return F.flatten(F.transform(rings, edges_of))


def _cross(e: Column, x: Column, y: Column) -> Column:
    return (e.x2 - e.x1) * (y - e.y1) - (e.y2 - e.y1) * (x - e.x1)


# Added to the crossing count for a point on an edge, so one pass decides both.
_ON_EDGE = 1 << 20


def contains(edges: Column, x: Column, y: Column) -> Column:
    """True when the point lies strictly inside the polygon (even-odd rule).

    One pass over the edges counts crossings of the rightward ray and adds a
    large mark for an edge the point lies on; the point is inside when no
    mark was added and the count is odd.
    """
    def step(acc: Column, e: Column) -> Column:
        c = _cross(e, x, y)
        on_edge = ((c == 0) & x.between(F.least(e.x1, e.x2), F.greatest(e.x1, e.x2))
                   & y.between(F.least(e.y1, e.y2), F.greatest(e.y1, e.y2)))
        crossed = ((e.y1 > y) != (e.y2 > y)) & ((c > 0) == (e.y2 > e.y1))
        return acc + F.when(on_edge, F.lit(_ON_EDGE)).when(crossed, F.lit(1)).otherwise(F.lit(0))

    total = F.aggregate(edges, F.lit(0), step)
    return (total < _ON_EDGE) & (F.pmod(total, F.lit(2)) == 1)


def literal_edges(edges: Sequence[tuple[float, float, float, float]]) -> Column:
    """The edges of one known polygon as a constant for :func:`contains`."""
    return F.from_json(F.lit(json.dumps([dict(zip(("x1", "y1", "x2", "y2"), e)) for e in edges])),
                       "array<struct<x1:double,y1:double,x2:double,y2:double>>")


def ring_bounds(rings: Column) -> tuple[Column, Column, Column, Column]:
    """Least and greatest x and y over every point of every ring."""
    xs = F.flatten(F.transform(rings, lambda r: F.transform(r, lambda p: p.x)))
    ys = F.flatten(F.transform(rings, lambda r: F.transform(r, lambda p: p.y)))
    return F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys)


# Mean radius of the Earth in metres.
EARTH_RADIUS_M = 6_371_008.8


def great_circle_m(lon1: str, lat1: str, lon2: str, lat2: str) -> Column:
    """Metres between two points in degrees along the surface of a sphere (haversine formula)."""
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), F.lit(2))
    chord = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))
