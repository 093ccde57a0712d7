import math

import pytest
from pyspark.sql import functions as F

from doclayers.functions import wkt

CASES = [
    # text, valid, type, empty, length, area, kind
    ("POINT (1 2)", True, "point", False, 0.0, 0.0, "point"),
    ("point z (1 2 3)", True, "point", False, 0.0, 0.0, "point"),
    ("POINT Z (1 2)", False, None, None, None, None, None),
    ("POINT EMPTY", True, "point", True, None, None, None),
    ("linestring (0 0, 3 4, 3 10)", True, "linestring", False, 11.0, 0.0, "linestring"),
    ("LINESTRING (2 2, 2 2)", True, "linestring", False, 0.0, 0.0, "point"),
    ("LINESTRING (0 0)", False, None, None, None, None, None),
    ("MULTILINESTRING ((0 0, 0 2), (1 0, 1 3))", True, "multilinestring", False, 5.0, 0.0, "linestring"),
    ("POLYGON ((0 0, 4 0, 0 3, 0 0))", True, "polygon", False, 0.0, 6.0, "multipolygon"),
    ("POLYGON ((0 0, 4 0, 0 3, 0 1))", False, None, None, None, None, None),
    ("MULTIPOLYGON (((0 0, 10 0, 10 10, 0 10, 0 0), (2 2, 4 2, 4 4, 2 4, 2 2)))", True, "multipolygon", False, 0.0, 96.0, "multipolygon"),
    ("POINT (4.4256e+05 6.26747775E+06)", True, "point", False, 0.0, 0.0, "point"),
    ("  LineString(-1.5 +2, .5 2)  ", True, "linestring", False, 2.0, 0.0, "linestring"),
    ("POLYGON ((0 0, 1 1, 2 2, 0 0))", True, "polygon", False, 0.0, 0.0, "point"),
    ("LINESTRING (0 0, 1 1", False, None, None, None, None, None),
    ("CIRCLE (0 0, 1)", False, None, None, None, None, None),
    ("", False, None, None, None, None, None),
    ("LINESTRING\n(0 0,\n\t3 4)\n", True, "linestring", False, 5.0, 0.0, "linestring"),
    ("pointz (1 2 3)", False, None, None, None, None, None),
    ("POINT (1 2, 3 4)", False, None, None, None, None, None),
    ("POINT (1 2))", False, None, None, None, None, None),
    ("LINESTRING ((0 0, 1 1))", False, None, None, None, None, None),
    ("POLYGON (0 0, 1 0, 1 1, 0 0)", False, None, None, None, None, None),
    ("LINESTRING (0 0, 1 1,)", False, None, None, None, None, None),
]


def test_long_line(spark):
    text = "LINESTRING (" + ", ".join(f"{i} {i % 2}" for i in range(100_000)) + ")"
    p = wkt.parse_wkt(F.col("t"))
    row = spark.createDataFrame([(text,)], "t string").select(p["valid"], F.size(p["geom"][0][0])).first()
    assert tuple(row) == (True, 100_000)


def test_parse_measure_kind(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "t string")
    p = wkt.parse_wkt(F.col("t"))
    out = df.select("t", p.alias("p")).select(
        "t", "p.valid", "p.geom_type", "p.is_empty",
        F.when(F.col("p.valid") & ~F.col("p.is_empty"), wkt.geometry_length(F.col("p.geom_type"), F.col("p.geom"))).alias("length"),
        F.when(F.col("p.valid") & ~F.col("p.is_empty"), wkt.geometry_area(F.col("p.geom_type"), F.col("p.geom"))).alias("area"),
    ).withColumn("kind", F.when(F.col("length").isNotNull(), wkt.geometry_kind(F.col("area"), F.col("length"))))
    got = {r["t"]: r for r in out.collect()}
    for text, valid, typ, empty, length, area, kind in CASES:
        r = got[text]
        assert r["valid"] == valid, text
        assert r["geom_type"] == typ, text
        assert r["is_empty"] == empty, text
        if length is not None:
            assert r["length"] == pytest.approx(length), text
            assert r["area"] == pytest.approx(area), text
            assert r["kind"] == kind, text


def test_null_text_gives_null(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.select(wkt.parse_wkt(F.col("t")).alias("p")).first()["p"] is None


def test_area_precise_with_large_coordinates(spark):
    x, y = 644054.0, 6324742.0
    ring = f"(({x} {y}, {x + 0.5} {y}, {x + 0.5} {y + 0.25}, {x} {y + 0.25}, {x} {y}))"
    df = spark.createDataFrame([(f"POLYGON {ring}",)], "t string")
    p = wkt.parse_wkt(F.col("t"))
    a = df.select(wkt.polygons_area(p["geom"]).alias("a")).first()["a"]
    assert math.isclose(a, 0.125, rel_tol=1e-9)


def test_parse_point(spark):
    df = spark.createDataFrame([("point (1 2)",), ("point empty",), ("linestring (0 0, 1 1)",), ("junk",)], "t string")
    got = [r["v"] for r in df.select(wkt.parse_point(F.col("t")).alias("v")).collect()]
    assert got[0]["x"] == 1.0 and got[0]["y"] == 2.0
    assert got[1:] == [None, None, None]


def test_vertices_are_read_without_splitting_by_pattern(spark, capsys):
    # Made-up geometries for the test.
    df = spark.createDataFrame([("POINT Z (1   2  3)",), ("LINESTRING ( 1  2 ,\n3 4 )",)], "t string").select(wkt.parse_wkt(F.col("t"))["geom"].alias("g"))
    assert [[tuple(v) for v in r["g"][0][0]] for r in df.collect()] == [[(1.0, 2.0)], [(1.0, 2.0), (3.0, 4.0)]]
    capsys.readouterr()
    df.explain(True)
    # The pattern would be compiled anew for every vertex.
    assert "split(" not in capsys.readouterr().out


def test_usual_and_unusual_spellings_give_the_same_geometry(spark):
    # Made-up geometries for the test.
    texts = ["point (1.5 -2)", "linestring (0 0, 3 4e1 7)", "multilinestring ((0 0, 0 2), (1 0, 1 3))", "polygon ((0 0, 4 0, 0 3, 0 0))", "multipolygon (((0 0, 4 0, 0 3, 0 0)), ((9 9, 8 9, 8 8, 9 9)))"]
    df = spark.createDataFrame([(t, t.replace(",", " ,").replace(")", " )")) for t in texts], "a string, b string")
    rows = df.select("a", wkt._parse_plain(F.col("a")).alias("plain"), wkt._parse_plain(F.col("b"))["geom"].alias("odd"), *[wkt.parse_wkt(F.col(c)).alias(f"g{c}") for c in "ab"]).collect()
    for r in rows:
        assert r["ga"]["valid"] and r["ga"] == r["gb"] and r["plain"]["geom"] == r["ga"]["geom"], r["a"]
        assert r["odd"] != r["ga"]["geom"], r["a"]
    wrong = ["linestring (1 2 3 4, 5 6)", "linestring (1 2, 3)", "multipoint (1 2)", "linestring (01 2 3 4)", "polygon ((0 0, 1 0, 1 1, 0 0)", "linestring (0 0, 1 1), (2 2, 3 3)", "polygon ((0 0, 4 0, 0 3, 0 0)), ((0 0, 4 0, 0 3, 0 0))", "multilinestring ((0 0, 1 1)), ((0 0, 1 1))", "point (1 2), (1 2)", "point ()"]
    found = spark.createDataFrame([(t,) for t in wrong], "t string").select("t", wkt.parse_wkt(F.col("t"))["valid"].alias("v")).collect()
    assert [r["t"] for r in found if r["v"]] == []
