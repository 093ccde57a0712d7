"""Distances between shapes, against plain Python over all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from doclayers.functions import planar, wkt
from doclayers.operators import nearby


def parsed(spark, rows):
    """Objects ``(tenant, table_name, _id, linearid, kind, display, geom)`` from WKT."""
    df = spark.createDataFrame(rows, "tenant string, table_name string, _id string, linearid string, wkt string")
    df = df.select("*", wkt.parse_wkt(F.col("wkt")).alias("g"))
    kind = F.when(F.col("g.geom_type").isin(*wkt.POLYGON_TYPES), "multipolygon").when(F.col("g.geom_type") == "point", "point").otherwise("linestring")
    return df.select("tenant", "table_name", "_id", "linearid", kind.alias("kind"), F.col("g.geom").alias("display"), F.col("g.geom").alias("geom"))


SQUARE = "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (4 4, 6 4, 6 6, 4 6, 4 4))"


@pytest.mark.parametrize(
    ("a", "b", "distance"),
    [
        ("POINT (0 0)", "POINT (3 4)", 5.0),
        ("LINESTRING (0 0, 10 0)", "POINT (5 2)", 2.0),
        ("LINESTRING (0 0, 4 4)", "LINESTRING (0 4, 4 0)", 0.0),
        ("LINESTRING (0 0, 4 0)", "LINESTRING (2 0, 2 5)", 0.0),
        ("LINESTRING (0 0, 4 0)", "LINESTRING (7 -5, 7 5)", 3.0),
        (SQUARE, "POINT (2 2)", 0.0),
        (SQUARE, "POINT (5 5.5)", 0.5),  # in the hole
        ("LINESTRING (1 1, 2 1)", SQUARE, 0.0),
        (SQUARE, "MULTILINESTRING ((20 0, 30 0), (1 1, 2 2))", 0.0),  # its second part lies inside
        (SQUARE, "POLYGON ((12 0, 14 0, 14 2, 12 0))", 2.0),
        ("LINESTRING (1 1, 1 1)", "POINT (1 3)", 2.0),
    ],
)
def test_shape_distance(spark, a, b, distance):
    rows = parsed(spark, [("t", "x", "a", None, a), ("t", "x", "b", None, b)])
    shape = F.struct("kind", F.col("display").alias("geom"), planar.segments(F.col("display")).alias("segments"))
    both = rows.groupBy().pivot("_id", ["a", "b"]).agg(F.first(shape))
    there, back = both.select(planar.shape_distance(F.col("a"), F.col("b")), planar.shape_distance(F.col("b"), F.col("a"))).first()
    assert there == pytest.approx(distance) and back == pytest.approx(distance)


def test_nearest_of_many_at_all_scales(spark):
    """Points and long lines from centimetres to a thousand kilometres apart, with copies and ties."""
    rng = random.Random(5)
    lines, defects = [], []
    for i in range(150):
        scale = 10 ** rng.uniform(-2, 6)
        x, y = (rng.uniform(-scale, scale) for _ in range(2))
        reach = 10 ** rng.uniform(-2, 5)
        end = (x + rng.uniform(-reach, reach), y + rng.uniform(-reach, reach))
        lines.append((f"s{i:03}", "pipe" if i % 3 else "lock", (x, y), end))
    lines += [("s900", "lock", *lines[1][2:]), ("s901", "lock", *lines[1][2:])]
    for i in range(200):
        scale = 10 ** rng.uniform(-2, 6.5)
        defects.append((f"d{i:03}", (rng.uniform(-scale, scale), rng.uniform(-scale, scale))))
    defects.append(("d900", lines[1][2]))  # touches three equal ones

    def gap(p, a, b):
        dx, dy = b[0] - a[0], b[1] - a[1]
        t = max(0.0, min(1.0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / (dx * dx + dy * dy)))
        return math.hypot(p[0] - a[0] - t * dx, p[1] - a[1] - t * dy)

    objects = parsed(spark, [("t", "crack", k, None, f"POINT ({x!r} {y!r})") for k, (x, y) in defects] + [("alone", "crack", "d1", None, "POINT (0 0)")])
    others = parsed(spark, [("t", table, k, None, f"LINESTRING ({a[0]!r} {a[1]!r}, {b[0]!r} {b[1]!r})") for k, table, a, b in lines])
    got = {(r["tenant"], r["_id"]): tuple(r)[2:] for r in nearby.nearest_objects(objects, others).collect()}
    assert got.pop(("alone", "d1")) == (None, None, None)
    assert got[("t", "d900")] == ("lock", "s900", 0.0)
    assert len(got) == len(defects)
    for k, p in defects:
        best = min(gap(p, a, b) for _, _, a, b in lines)
        table, near, distance = got[("t", k)]
        assert distance == pytest.approx(best, rel=1e-9, abs=1e-6), k
        assert gap(p, *next(line[2:] for line in lines if line[0] == near)) == pytest.approx(best, rel=1e-9, abs=1e-6)


def test_nearest_without_any_other(spark):
    objects = parsed(spark, [("t", "crack", "d1", None, "POINT (0 0)")])
    assert [tuple(r) for r in nearby.nearest_objects(objects, objects.limit(0)).collect()] == [("t", "d1", None, None, None)]
    assert nearby.nearest_objects(objects.limit(0), objects).count() == 0


def test_places_along_a_section_of_two_parts(spark):
    sections = [
        ("t", "troncondigue", "s1", None, "MULTILINESTRING ((0 0, 10 0), (20 0, 20 10))"),  # 20 m; the gap isn't part of it
        ("t", "troncondigue", "s2", None, "POINT (0 0)"),
    ]
    objects = [
        ("t", "crack", "a", "s1", "POINT (4 3)"),
        ("t", "crack", "b", "s1", "LINESTRING (23 5, 2 -1)"),
        ("t", "crack", "c", "s1", "POINT (15 0)"),  # equally near to both parts
        ("t", "crack", "d", "s1", "POINT (20 99)"),
        ("t", "crack", "e", "s2", "POINT (1 1)"),
        ("t", "crack", "f", None, "POINT (1 1)"),
        ("other", "crack", "a", "s1", "POINT (1 1)"),
    ]
    shown = parsed(spark, sections + objects)
    got = {r["_id"]: tuple(r)[3:] for r in nearby.places_along_sections(shown, shown).collect()}
    assert got == {"a": ("s1", 4.0, 4.0, 3.0), "b": ("s1", 2.0, 15.0, 3.0), "c": ("s1", 10.0, 10.0, 5.0), "d": ("s1", 20.0, 20.0, 89.0)}
