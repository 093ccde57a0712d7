"""Binary geometries read back with a reader of their own."""

import struct

import pyarrow as pa
from pyspark.sql import functions as F

from doclayers.functions import wkb, wkt


def read(data: bytes):
    """Geometry type and parts, rings, vertices of a little-endian binary geometry."""
    at = 0

    def take(form):
        nonlocal at
        values = struct.unpack_from("<" + form, data, at)
        at += struct.calcsize("<" + form)
        return values

    def shape():
        order, kind = take("BI")
        assert order == 1
        if kind == 1:
            return kind, [[[take("dd")]]]
        (n,) = take("I")
        if kind == 2:
            return kind, [take("dd") for _ in range(n)]
        if kind == 3:
            return kind, [[take("dd") for _ in range(take("I")[0])] for _ in range(n)]
        inner = [shape() for _ in range(n)]
        assert {k for k, _ in inner} <= {kind - 3}
        return kind, [[s] if kind == 5 else s for _, s in inner]

    result = shape()
    assert at == len(data)
    return result


SHAPES = [
    ("point", 1, [[[(0.1, -2e300)]]]),
    ("linestring", 5, [[[(0.0, 0.0), (3.0, 4.0), (5.5, 6.25)]], [[(1.0, 1.0), (2.0, 2.0)]]]),
    ("multipolygon", 6, [[[(0.0, 0.0), (9.0, 0.0), (9.0, 9.0), (0.0, 0.0)], [(1.0, 1.0), (2.0, 1.0), (2.0, 2.0), (1.0, 1.0)]], [[(5.0, 5.0)] * 4]]),
    ("linestring", 5, [[[(7.0, 7.0), (8.0, 8.0)]]]),
    ("linestring", 5, []),
    ("point", 1, [[[(5.0, 6.0)]]]),
    ("multipolygon", 6, [[[(float(i), 1.0) for i in range(5000)]]]),
]


def test_shapes_of_all_kinds_read_back(spark):
    rows = spark.createDataFrame([(i, kind, geom) for i, (kind, _, geom) in enumerate(SHAPES)] + [(99, "point", None)], f"i int, kind string, geom {wkt.GEOM_DDL}")
    found = {r.i: r.w for r in rows.repartition(2).select("i", wkb.to_wkb(F.col("geom"), F.col("kind")).alias("w")).collect()}
    assert found.pop(99) is None
    for i, (_, number, geom) in enumerate(SHAPES):
        assert read(bytes(found[i])) == (number, geom)


def test_slices_of_arrays(spark):
    vertex = pa.struct([("x", pa.float64()), ("y", pa.float64())])
    shapes = pa.array([[[[{"x": x, "y": y} for x, y in r] for r in p] for p in geom] for _, _, geom in SHAPES], pa.list_(pa.list_(pa.list_(vertex))))
    kinds = pa.array([kind for kind, _, _ in SHAPES])
    for start in range(len(SHAPES)):
        assert [read(w)[1] for w in wkb.encode(shapes.slice(start), kinds.slice(start)).to_pylist()] == [g for _, _, g in SHAPES[start:]]
    assert wkb.encode(shapes.slice(0, 0), kinds.slice(0, 0)).to_pylist() == []
