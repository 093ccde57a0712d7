"""Stored and displayed geometries of loaded objects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclayers.config import DEFAULT, Settings
from doclayers.functions import wkt

OBJ = ("tenant", "table_name", "_id")


def parsed_geometries(rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per object with a non-null geometry: validity, type, parts."""
    p = wkt.parse_wkt(F.col("geometry"))
    return (
        rows.filter(F.col("geometry").isNotNull())
        .select(*OBJ, p.alias("g"))
        .select(
            *OBJ,
            F.col("g.valid").alias("valid"),
            F.col("g.geom_type").alias("geom_type"),
            F.col("g.is_empty").alias("is_empty"),
            F.when(F.col("g.valid"), F.lit(settings.srid)).alias("srid"),
            F.col("g.geom").alias("geom"),
        )
    )


def measured_geometries(rows: DataFrame, settings: Settings = DEFAULT, keep=()) -> DataFrame:
    """Valid, non-empty stored geometries with length, area, kind and suffix.

    Each text is parsed once: a filter on the parsed column would parse it again,
    so an ``explode`` drops the others. Surveyed positions, and the ``keep``
    columns, are carried along.
    """
    extra = [c for c in ("positiondebut", "positionfin", "linearid", "designation") if c in rows.columns]
    extra += [c for c in keep if c not in extra]
    usable = F.filter(F.array(wkt.parse_wkt(F.col("geometry"))), lambda g: g["valid"] & ~g["is_empty"])
    ok = rows.filter(F.col("geometry").isNotNull()).select(*OBJ, *extra, F.explode(usable).alias("g")).select(
        *OBJ, *extra, F.col("g.geom_type").alias("geom_type"), F.col("g.geom").alias("geom")
    )
    measured = ok.select(
        "*",
        wkt.geometry_length(F.col("geom_type"), F.col("geom")).alias("length"),
        wkt.geometry_area(F.col("geom_type"), F.col("geom")).alias("area"),
    )
    kind = wkt.geometry_kind(F.col("area"), F.col("length"))
    return measured.select("*", kind.alias("kind"), wkt.kind_suffix(kind).alias("suffix"))


def point_geometries(measured: DataFrame) -> DataFrame:
    """Display point of point-kind objects: surveyed start, else first vertex."""
    start = wkt.parse_point(F.col("positiondebut")) if "positiondebut" in measured.columns else F.lit(None)
    first = F.get(F.get(F.get(F.col("geom"), 0), 0), 0)
    return (
        measured.filter(F.col("kind") == "point")
        .withColumn("_start", start)
        .select(
            *OBJ,
            F.coalesce(F.col("_start.x"), first["x"]).alias("x"),
            F.coalesce(F.col("_start.y"), first["y"]).alias("y"),
            F.col("_start").isNotNull().alias("from_position"),
            "linearid" if "linearid" in measured.columns else F.lit(None).cast("string").alias("linearid"),
        )
    )


def line_geometries(measured: DataFrame) -> DataFrame:
    """Display line of line-kind objects: surveyed segment if both ends exist."""
    has = "positiondebut" in measured.columns and "positionfin" in measured.columns
    start = wkt.parse_point(F.col("positiondebut")) if has else F.lit(None)
    end = wkt.parse_point(F.col("positionfin")) if has else F.lit(None)
    df = measured.filter(F.col("kind") == "linestring").withColumn("_s", start).withColumn("_e", end)
    both = F.col("_s").isNotNull() & F.col("_e").isNotNull()
    geom = F.when(both, F.array(F.array(F.array(F.col("_s"), F.col("_e"))))).otherwise(F.col("geom"))
    return df.select(
        *OBJ,
        geom.cast(wkt.GEOM).alias("geom"),
        both.alias("from_positions"),
    ).withColumn("length", wkt.lines_length(F.col("geom")))


def display_geometries(measured: DataFrame) -> DataFrame:
    """Layer geometry of every measured object: point, line or polygon as shown."""
    has_start = "positiondebut" in measured.columns
    has_end = "positionfin" in measured.columns
    s = wkt.parse_point(F.col("positiondebut")) if has_start else F.lit(None)
    e = wkt.parse_point(F.col("positionfin")) if has_end else F.lit(None)
    first = F.get(F.get(F.get(F.col("geom"), 0), 0), 0)
    df = measured.select("*", s.alias("_s"), e.alias("_e"))
    both = F.col("_s").isNotNull() & F.col("_e").isNotNull()
    point = wkt.single_point(F.coalesce(F.col("_s"), first))
    line = F.when(both, F.array(F.array(F.array(F.col("_s"), F.col("_e"))))).otherwise(F.col("geom"))
    shown = (
        F.when(F.col("kind") == "point", point)
        .when(F.col("kind") == "linestring", line)
        .otherwise(F.col("geom"))
    )
    return df.select("*", shown.cast(wkt.GEOM).alias("display")).drop("_s", "_e")
