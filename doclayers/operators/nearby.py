"""Where objects lie: along their levee section, and next to which other objects.

The nearest of many shapes is found without comparing all of them. Cells of a
grid with several sizes first give each shape an upper bound for its distance;
then only shapes within that bound are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doclayers import config
from doclayers.functions import planar
from doclayers.staging import stage

#: Cells of level k are 4^k metres wide; at the last level one cell holds everything.
LEVELS = 13
CELL = ("tenant", "level", "cx", "cy")


def places_along_sections(shown: DataFrame, measured: DataFrame) -> DataFrame:
    """``(tenant, table_name, _id, section_id, start_m, end_m, offset_m)`` of objects on a section with a line.

    ``shown`` has each object once with its ``display`` geometry, ``measured`` the
    stored geometries of the sections. Objects without such a section give no row.
    """
    lines = measured.filter((F.col("table_name") == config.SECTION_TABLE) & (F.col("kind") == "linestring")).select(
        "tenant", F.col("_id").alias("section_id"), planar.segments(F.col("geom")).alias("line")
    )
    objects = shown.select("tenant", "table_name", "_id", F.col(config.SECTION_KEY).alias("section_id"), planar.vertices(F.col("display")).alias("vertices"))
    places = F.transform("vertices", lambda v: planar.place_on_line(v, F.col("line")))
    placed = objects.join(lines, ["tenant", "section_id"]).select("tenant", "table_name", "_id", "section_id", places.alias("places"))
    return placed.select(
        "tenant", "table_name", "_id", "section_id",
        F.array_min("places.along").alias("start_m"), F.array_max("places.along").alias("end_m"), F.array_max("places.offset").alias("offset_m"),
    )


def _cell(value: Column, level: Column) -> Column:
    return F.when(level < LEVELS, F.floor(value / F.pow(F.lit(4.0), level))).otherwise(F.lit(0).cast("long"))


def _own_level(x0: str, y0: str, x1: str, y1: str) -> Column:
    """The finest level at which a box touches only a few cells."""
    width = F.greatest(F.col(x1) - F.col(x0), F.col(y1) - F.col(y0))
    return F.when(width > 1, F.least(F.ceil(F.log(4.0, width)), F.lit(LEVELS))).otherwise(F.lit(0)).cast("int")


def _in_cells(boxes: DataFrame, levels: Column) -> DataFrame:
    """A row per level and cell that the box ``(x0, y0, x1, y1)`` touches."""

    def span(low: str, high: str) -> Column:
        return F.explode(F.sequence(_cell(F.col(low), F.col("level")), _cell(F.col(high), F.col("level"))))

    return boxes.withColumn("level", F.explode(levels)).withColumn("cx", span("x0", "x1")).withColumn("cy", span("y0", "y1"))


def _shapes(shown: DataFrame) -> DataFrame:
    """Objects with their shape and its box."""
    points = planar.vertices(F.col("display"))
    shape = F.struct("kind", F.col("display").alias("geom"), planar.segments(F.col("display")).alias("segments"))
    low = [F.array_min(points[c]).alias(f"{c}0") for c in ("x", "y")]
    high = [F.array_max(points[c]).alias(f"{c}1") for c in ("x", "y")]
    return shown.select("tenant", "table_name", "_id", shape.alias("shape"), *low, *high)


def _upper_bounds(shapes: DataFrame, others: DataFrame) -> DataFrame:
    """``(tenant, _id, bound)``: the distance from a vertex of each shape to some vertex of another one nearby."""

    def in_all_levels(vertices: DataFrame) -> DataFrame:
        levels = vertices.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))))
        return levels.withColumn("cx", _cell(F.col("v.x"), F.col("level"))).withColumn("cy", _cell(F.col("v.y"), F.col("level")))

    marks = in_all_levels(others.select("tenant", F.explode(planar.vertices(F.col("shape.geom"))).alias("v")))
    marks = marks.groupBy(*CELL).agg(F.min("v").alias("mark"))
    own = in_all_levels(shapes.select("tenant", "_id", F.get(planar.vertices(F.col("shape.geom")), 0).alias("v")))
    gap = F.hypot(F.col("v.x") - F.col("mark.x"), F.col("v.y") - F.col("mark.y"))
    return own.join(marks, list(CELL)).groupBy("tenant", "_id").agg(F.min(gap).alias("bound"))


def _close_pairs(shapes: DataFrame, others: DataFrame) -> DataFrame:
    """``(tenant, _id, number)`` of the pairs whose boxes are no farther apart than the shape's bound.

    A pair meets at the coarser of its two levels: either the other shape comes to
    the level of the shape's search box, or the other way round.
    """
    # Slightly wider than the bound, so that rounding loses no pair.
    reach = F.col("bound") + 1e-9 * (F.col("bound") + F.greatest(*[F.abs(c) for c in ("x0", "y0", "x1", "y1")]))
    search = shapes.select(
        "tenant", "_id", *[(F.col(c) - reach).alias(c) for c in ("x0", "y0")], *[(F.col(c) + reach).alias(c) for c in ("x1", "y1")]
    ).withColumn("own", _own_level("x0", "y0", "x1", "y1"))
    boxes = others.select("tenant", "number", "x0", "y0", "x1", "y1").withColumn("own", _own_level("x0", "y0", "x1", "y1"))
    only, coarser = F.array("own"), F.filter(F.sequence(F.lit(0), F.lit(LEVELS)), lambda k: k > F.col("own"))

    def meet(a: DataFrame, b: DataFrame) -> DataFrame:
        a, b = a.alias("a"), b.alias("b")
        overlap = (F.col("a.x0") <= F.col("b.x1")) & (F.col("b.x0") <= F.col("a.x1")) & (F.col("a.y0") <= F.col("b.y1")) & (F.col("b.y0") <= F.col("a.y1"))
        # Boxes may share several cells; the lower left corner of what they share lies in one.
        corner = (F.col("a.cx") == _cell(F.greatest("a.x0", "b.x0"), F.col("a.level"))) & (F.col("a.cy") == _cell(F.greatest("a.y0", "b.y0"), F.col("a.level")))
        same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in CELL]
        return a.join(b, [*same, overlap, corner]).select("a.tenant", "a._id", "b.number")

    at_search = meet(_in_cells(search, only), _in_cells(boxes, F.array_append(coarser, F.col("own"))))
    return at_search.unionByName(meet(_in_cells(search, coarser), _in_cells(boxes, only)))


def nearest_objects(objects: DataFrame, others: DataFrame) -> DataFrame:
    """``(tenant, _id, near_table, near_id, distance_m)``: the nearest of ``others`` in the same tenant.

    Both have ``(tenant, table_name, _id, kind, display)``, each object once. Of
    equally near ones the first table, then the first id counts. Without any
    other object in the tenant the last three are NULL.
    """
    shapes = stage(_shapes(objects), "shapes")
    # Equal shapes are equally near, so the first of them stands for all.
    distinct = _shapes(others).groupBy("tenant", "shape", "x0", "y0", "x1", "y1").agg(F.min(F.struct("table_name", "_id")).alias("near"))
    rivals = stage(distinct.withColumn("number", F.monotonically_increasing_id()), "shapes")
    bounded = shapes.select("tenant", "_id", "x0", "y0", "x1", "y1").join(_upper_bounds(shapes, rivals), ["tenant", "_id"])
    pairs = stage(_close_pairs(bounded, rivals), "pairs")
    nearest = (
        pairs.join(shapes.select("tenant", "_id", F.col("shape").alias("a")), ["tenant", "_id"])
        .join(rivals.select("number", "near", F.col("shape").alias("b")), "number")
        .select("tenant", "_id", F.struct(planar.shape_distance(F.col("a"), F.col("b")).alias("distance_m"), "near").alias("found"))
        .groupBy("tenant", "_id")
        .agg(F.min("found").alias("found"))
    )
    return shapes.select("tenant", "_id").join(nearest, ["tenant", "_id"], "left").select(
        "tenant", "_id", F.col("found.near.table_name").alias("near_table"), F.col("found.near._id").alias("near_id"), F.col("found.distance_m").alias("distance_m")
    )
