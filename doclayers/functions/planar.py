"""Planar distances between parsed geometries, as native Spark columns.

Shapes are compared by their segments ``struct<ax,ay,bx,by>``; a point is a
segment of length 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from doclayers.functions.bind import let

_FAR = float("inf")


def vertices(geom: Column) -> Column:
    return F.flatten(F.flatten(geom))


def _ring_segments(ring: Column) -> Column:
    n = F.greatest(F.size(ring) - 1, F.lit(1))
    return F.zip_with(
        F.slice(ring, 1, n),
        F.slice(ring, F.when(F.size(ring) > 1, 2).otherwise(1), n),
        lambda a, b: F.struct(a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by")),
    )


def segments(geom: Column) -> Column:
    """The segments of all parts and rings, in order."""
    return F.flatten(F.flatten(F.transform(geom, lambda part: F.transform(part, _ring_segments))))


def _length(s: Column) -> Column:
    return F.hypot(s["bx"] - s["ax"], s["by"] - s["ay"])


def _nearest_share(x: Column, y: Column, s: Column) -> Column:
    """How far along the segment, from 0 to 1, its nearest point to (x, y) lies."""
    dx, dy = s["bx"] - s["ax"], s["by"] - s["ay"]
    square = dx * dx + dy * dy
    share = ((x - s["ax"]) * dx + (y - s["ay"]) * dy) / square
    return F.when(square > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), share))).otherwise(F.lit(0.0))


def _gap(x: Column, y: Column, s: Column, share: Column) -> Column:
    """Distance from (x, y) to the point at ``share`` of the segment; the far end is taken as it is."""
    px = F.when(share == 1, s["bx"]).otherwise(s["ax"] + share * (s["bx"] - s["ax"]))
    py = F.when(share == 1, s["by"]).otherwise(s["ay"] + share * (s["by"] - s["ay"]))
    return F.hypot(x - px, y - py)


def place_on_line(vertex: Column, line: Column) -> Column:
    """``struct<offset, along>``: distance of a vertex to a line's segments, and where its nearest point lies.

    ``along`` is measured on the line from its first vertex. Of equally near
    points the first counts.
    """
    start = F.struct(F.lit(_FAR).alias("offset"), F.lit(0.0).alias("along"), F.lit(0.0).alias("walked"))

    def step(best: Column, s: Column) -> Column:
        found = let(
            _nearest_share(vertex["x"], vertex["y"], s),
            lambda t: F.struct(
                _gap(vertex["x"], vertex["y"], s, t).alias("offset"),
                (best["walked"] + t * _length(s)).alias("along"),
                (best["walked"] + _length(s)).alias("walked"),
            ),
        )
        return let(
            found,
            lambda f: F.struct(
                F.least(f["offset"], best["offset"]).alias("offset"),
                F.when(f["offset"] < best["offset"], f["along"]).otherwise(best["along"]).alias("along"),
                f["walked"].alias("walked"),
            ),
        )

    return F.aggregate(line, start, step, lambda b: F.struct(b["offset"].alias("offset"), b["along"].alias("along")))


def _reach(x: Column, y: Column, s: Column) -> Column:
    """Distance from (x, y) to the nearest point of the segment."""
    return let(_nearest_share(x, y, s), lambda share: _gap(x, y, s, share))


def _side(s: Column, x: Column, y: Column) -> Column:
    return F.signum((s["bx"] - s["ax"]) * (y - s["ay"]) - (s["by"] - s["ay"]) * (x - s["ax"]))


def _segment_distance(s: Column, t: Column) -> Column:
    crossing = (_side(s, t["ax"], t["ay"]) * _side(s, t["bx"], t["by"]) < 0) & (_side(t, s["ax"], s["ay"]) * _side(t, s["bx"], s["by"]) < 0)
    ends = [(s["ax"], s["ay"], t), (s["bx"], s["by"], t), (t["ax"], t["ay"], s), (t["bx"], t["by"], s)]
    return F.when(crossing, F.lit(0.0)).otherwise(
        F.least(*[_reach(x, y, other) for x, y, other in ends])
    )


def _in_ring(v: Column, ring: Column) -> Column:
    """Whether a ray from the vertex to the right crosses the ring an odd number of times."""

    def crosses(s: Column) -> Column:
        at = s["ax"] + (v["y"] - s["ay"]) * (s["bx"] - s["ax"]) / (s["by"] - s["ay"])
        return F.when((s["ay"] > v["y"]) != (s["by"] > v["y"]), v["x"] < at).otherwise(F.lit(False))

    return F.size(F.filter(_ring_segments(ring), crosses)) % 2 == 1


def _holds_part(polygon: Column, shape: Column) -> Column:
    """Whether a part of ``shape``, which crosses no ring, lies inside a part of the polygon."""

    def inside(v: Column, part: Column) -> Column:
        holes = F.slice(part, 2, F.size(part))
        return _in_ring(v, F.get(part, 0)) & ~F.exists(holes, lambda ring: _in_ring(v, ring))

    return F.exists(shape, lambda own: F.exists(polygon, lambda part: inside(F.get(F.get(own, 0), 0), part)))


def shape_distance(a: Column, b: Column) -> Column:
    """Smallest distance between two shapes ``struct<kind, geom, segments>``.

    0 where they touch or cross, or where a part of one lies inside a polygon of
    the other; a polygon's holes are outside it.
    """
    apart = F.aggregate(
        a["segments"],
        F.lit(_FAR),
        lambda least, s: F.least(least, F.aggregate(b["segments"], F.lit(_FAR), lambda m, t: F.least(m, _segment_distance(s, t)))),
    )
    held = ((b["kind"] == "multipolygon") & _holds_part(b["geom"], a["geom"])) | ((a["kind"] == "multipolygon") & _holds_part(a["geom"], b["geom"]))
    return F.when(held, F.lit(0.0)).otherwise(apart)
