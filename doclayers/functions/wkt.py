"""Well-known-text geometry as native Spark columns.

A geometry is ``array<array<array<struct<x:double,y:double>>>>``: parts, each a
list of rings (one ring for points and lines), each a list of vertices. All
maths is planar and 2-D; a third ordinate is read and dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from doclayers.functions.bind import let

VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
GEOM = T.ArrayType(T.ArrayType(T.ArrayType(VERTEX)))
GEOM_DDL = "array<array<array<struct<x:double,y:double>>>>"

KINDS = ("point", "linestring", "multilinestring", "polygon", "multipolygon")
LINE_TYPES = ("linestring", "multilinestring")
POLYGON_TYPES = ("polygon", "multipolygon")

_SPACES = " \t\n\x0b\f\r"
_NUM = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:e[-+]?\d+)?"
#: Texts without ``z``, and the vertices in them.
_PLAIN = r"^(?:point|(?:multi)?(?:linestring|polygon)) ?\([-+.0-9e (),]*+\z"
_PLAIN_NUM = r"-?\d++(?:\.\d++)?(?:e[-+]?\d++)?"
_PLAIN_VERTEX = rf"({_PLAIN_NUM}) ({_PLAIN_NUM})(?: {_PLAIN_NUM})?(?=[,)])"
_HEAD = r"^(point|linestring|multilinestring|polygon|multipolygon)(\s+z(?=[\s(]))?(?=[\s(])\s*"


def _vertex(text: Column, has_z: Column) -> Column:
    """One vertex of two or three numbers with a space between, three after ``z``; NULL for anything else."""
    numbers = F.when(has_z, text.rlike(rf"^{_NUM}\s+{_NUM}\s+{_NUM}$")).otherwise(text.rlike(rf"^{_NUM}\s+{_NUM}(?:\s+{_NUM})?$"))
    x, y = F.substring_index(text, " ", 1), F.substring_index(F.substring_index(text, " ", 2), " ", -1)
    return F.when(numbers, F.struct(x.try_cast("double").alias("x"), y.try_cast("double").alias("y")))


def _parse_body(kind: Column, has_z: Column, body: Column) -> Column:
    """Parts, rings and vertices of a body; NULL where its brackets are wrong.

    The body is rewritten as nested JSON arrays of vertex texts, so that the JSON
    parser checks the structure and no pattern has to span all vertices.
    """
    tight = F.regexp_replace(F.regexp_replace(body, r"\s*([(),])\s*", "$1"), " {2,}", " ")
    quoted = F.regexp_replace(tight, r"[^(),]+", '"$0"')
    arrays = F.replace(F.replace(quoted, F.lit("("), F.lit("[")), F.lit(")"), F.lit("]"))
    # Inside an object, so that nothing may follow the outermost array.
    text = F.when(body.rlike(r"^[-+.0-9e\s(),]*$"), F.concat(F.lit('{"g":'), arrays, F.lit("}")))

    def read(shape: str) -> Column:
        return F.from_json(text, f"struct<g:{shape}>")["g"]

    def ring(texts: Column) -> Column:
        return F.transform(texts, lambda v: _vertex(v, has_z))

    flat, lines, parts = "array<string>", "array<array<string>>", "array<array<array<string>>>"
    return (
        F.when(kind.isin("point", "linestring"), F.array(F.array(ring(read(flat)))))
        .when(kind == "multilinestring", F.transform(read(lines), lambda r: F.array(ring(r))))
        .when(kind == "polygon", F.array(F.transform(read(lines), ring)))
        .otherwise(F.transform(read(parts), lambda p: F.transform(p, ring)))
    )


def _well_formed(kind: Column, geom: Column) -> Column:
    """A point has one vertex, lines need two, rings four with the last equal to the first."""
    ok_lines = F.forall(geom, lambda p: F.forall(p, lambda r: F.size(r) >= 2))
    ok_rings = F.forall(
        geom,
        lambda p: F.forall(
            p, lambda r: (F.size(r) >= 4) & (F.get(r, 0) == F.element_at(r, -1))
        ),
    )
    finite = F.forall(
        geom,
        lambda p: F.forall(
            p, lambda r: F.forall(r, lambda v: v["x"].isNotNull() & v["y"].isNotNull())
        ),
    )
    one = F.size(F.get(F.get(geom, 0), 0)) == 1
    return finite & F.when(kind.isin(*LINE_TYPES), ok_lines).when(
        kind.isin(*POLYGON_TYPES), ok_rings
    ).otherwise(one)


def _parse_plain(low: Column) -> Column:
    """``struct<kind, empty, geom>`` of a text in the usual spelling; others may give NULL or a faulty geometry.

    Vertices become JSON objects in one replacement, so that the JSON parser reads
    the numbers too. What JSON would write otherwise, as ``+1`` or ``.5``, breaks it.
    """
    kind = F.rtrim(F.substring_index(low, "(", 1))
    vertices = F.regexp_replace(F.substr(low, F.instr(low, "(")), _PLAIN_VERTEX, '{"x":$1,"y":$2}')
    arrays = F.replace(F.replace(vertices, F.lit("("), F.lit("[")), F.lit(")"), F.lit("]"))

    def read(k: Column) -> Column:
        flat = k.isin("point", "linestring")
        opening = F.when(flat, '{"g":[[').when(k == "multipolygon", '{"g":').otherwise('{"g":[')
        closing = F.when(flat, "]]}").when(k == "multipolygon", "}").otherwise("]}")
        geom = F.from_json(F.concat(opening, arrays, closing), f"struct<g:{GEOM_DDL}>")["g"]
        return F.struct(k.alias("kind"), F.lit(False).alias("empty"), geom.alias("geom"))

    def parts(p: Column) -> Column:
        lines = F.transform(F.get(p["geom"], 0), lambda line: F.array(line))
        geom = F.when(p["kind"] == "multilinestring", lines).otherwise(p["geom"])
        # A second pair of outer brackets would have given another part or ring.
        whole = (p["kind"] == "multipolygon") | (F.size(p["geom"]) == 1) & (~p["kind"].isin("point", "linestring") | (F.size(F.get(p["geom"], 0)) == 1))
        return F.when(whole, F.struct(p["kind"].alias("kind"), p["empty"].alias("empty"), geom.alias("geom")))

    return F.when(low.rlike(_PLAIN), let(let(kind, read), parts))


def parse_wkt(text: Column) -> Column:
    """Parse WKT into ``struct<valid, geom_type, is_empty, geom>``.

    Accepts point, linestring, multilinestring, polygon and multipolygon in any
    case, an optional Z with a third ordinate, EMPTY, signed numbers with
    decimals or exponents and free white space. Anything else is invalid, and
    then type, emptiness and geometry are NULL. NULL text gives NULL.
    """
    def head(low: Column) -> Column:
        return F.struct(
            F.regexp_extract(low, _HEAD, 1).alias("kind"),
            (F.regexp_extract(low, _HEAD, 2) != "").alias("has_z"),
            F.substr(low, F.length(F.regexp_extract(low, _HEAD, 0)) + 1).alias("body"),
        )

    def read(h: Column) -> Column:
        empty = h["body"] == "empty"
        geom = F.when(empty, F.array().cast(GEOM)).otherwise(_parse_body(h["kind"], h["has_z"], h["body"]))
        return F.struct(h["kind"].alias("kind"), empty.alias("empty"), geom.alias("geom"))

    def result(p: Column) -> Column:
        valid = F.coalesce((p["kind"] != "") & (p["empty"] | _well_formed(p["kind"], p["geom"])), F.lit(False))
        return let(
            valid,
            lambda ok: F.struct(
                ok.alias("valid"),
                F.when(ok, p["kind"]).alias("geom_type"),
                F.when(ok, p["empty"]).alias("is_empty"),
                F.when(ok, p["geom"]).alias("geom"),
            ),
        )

    def parse(low: Column) -> Column:
        # Few texts are spelt in an unusual way, empty or wrong.
        return let(let(_parse_plain(low), result), lambda p: F.when(p["valid"], p).otherwise(let(let(head(low), read), result)))

    return F.when(text.isNotNull(), let(F.btrim(F.lower(text), F.lit(_SPACES)), parse))


_POINT = rf"^\s*point(?:\s+z\s*\((?=\s*{_NUM}\s+{_NUM}\s+{_NUM}\s*\))|\s*\()\s*({_NUM})\s+({_NUM})(?:\s+{_NUM})?\s*\)\s*$"


def parse_point(text: Column) -> Column:
    """The vertex of a valid, non-empty WKT point; NULL for anything else.

    Same rules as :func:`parse_wkt` for points, written as one anchored pattern.
    """
    low = F.lower(text)
    x, y = F.regexp_extract(low, _POINT, 1), F.regexp_extract(low, _POINT, 2)
    return F.when(x != "", F.struct(x.try_cast("double").alias("x"), y.try_cast("double").alias("y")))


def _segments_length(ring: Column) -> Column:
    n = F.size(ring) - 1
    steps = F.zip_with(
        F.slice(ring, 1, F.greatest(n, F.lit(1))),
        F.slice(ring, 2, F.greatest(n, F.lit(1))),
        lambda a, b: F.hypot(b["x"] - a["x"], b["y"] - a["y"]),
    )
    return F.when(n >= 1, F.aggregate(steps, F.lit(0.0), lambda acc, d: acc + F.coalesce(d, F.lit(0.0)))).otherwise(F.lit(0.0))


def lines_length(geom: Column) -> Column:
    """Sum of segment lengths over every ring of every part."""
    return F.aggregate(
        geom,
        F.lit(0.0),
        lambda acc, part: acc + F.aggregate(part, F.lit(0.0), lambda a, r: a + _segments_length(r)),
    )


def _ring_area(ring: Column) -> Column:
    """Absolute shoelace area, taken relative to the first vertex for precision."""
    x0 = F.get(ring, 0)["x"]
    y0 = F.get(ring, 0)["y"]
    n = F.size(ring) - 1
    cross = F.zip_with(
        F.slice(ring, 1, F.greatest(n, F.lit(1))),
        F.slice(ring, 2, F.greatest(n, F.lit(1))),
        lambda a, b: (a["x"] - x0) * (b["y"] - y0) - (b["x"] - x0) * (a["y"] - y0),
    )
    return F.when(n >= 1, F.abs(F.aggregate(cross, F.lit(0.0), lambda acc, d: acc + d)) / 2.0).otherwise(F.lit(0.0))


def polygons_area(geom: Column) -> Column:
    """Sum over parts of the shell's area minus the areas of its holes."""
    return F.aggregate(
        geom,
        F.lit(0.0),
        lambda acc, part: acc
        + F.coalesce(_ring_area(F.get(part, 0)), F.lit(0.0))
        - F.aggregate(F.slice(part, 2, F.greatest(F.size(part), F.lit(1))), F.lit(0.0), lambda a, r: a + _ring_area(r)),
    )


def geometry_length(geom_type: Column, geom: Column) -> Column:
    """Planar length: lines only, 0 for points and polygons."""
    return F.when(geom_type.isin(*LINE_TYPES), lines_length(geom)).otherwise(F.lit(0.0))


def geometry_area(geom_type: Column, geom: Column) -> Column:
    """Planar area: polygons only, 0 for points and lines."""
    return F.when(geom_type.isin(*POLYGON_TYPES), polygons_area(geom)).otherwise(F.lit(0.0))


def geometry_kind(area: Column, length: Column) -> Column:
    """Layer kind: area > 0 is a polygon, else length > 0 a line, else a point."""
    return F.when(area > 0, "multipolygon").when(length > 0, "linestring").otherwise("point")


def kind_suffix(kind: Column) -> Column:
    return F.when(kind == "multipolygon", "m").when(kind == "linestring", "l").otherwise("p")


def single_point(v: Column) -> Column:
    """A vertex as a geometry of one part, one ring and one vertex."""
    return F.array(F.array(F.array(v)))
