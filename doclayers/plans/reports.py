"""What map users, inspectors and catalog keepers ask of a refresh.

Each function reads the stages of a ``Refresh`` and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclayers import config
from doclayers.functions.json import entries_to_map
from doclayers.functions.text import ref_code
from doclayers.operators import geometry, nearby
from doclayers.plans import outputs
from doclayers.plans.refresh import Refresh

#: Attributes of an observation, as its readers see them; the urgency is a label.
OBSERVATION_KEYS = (
    "id", "date", "urgence", "designation", "libelle", "evolution", "suite", "observateurid",
    "nombredesordres", "etatgeneral", "photos", "author", "datemaj", "valid",
)

#: Tables of structures through or along which a levee may leak.
STRUCTURE_TABLES = ("ouvragehydrauliqueassocie", "conduitefermee")


def layer_extent(r: Refresh) -> DataFrame:
    """Bounding box and number of objects per layer, over the displayed geometries."""
    vertices = F.flatten(F.flatten("geom"))
    xs, ys = F.transform(vertices, lambda v: v["x"]), F.transform(vertices, lambda v: v["y"])
    boxes = r.layer_rows.select(
        "tenant", "view_name", "_id",
        F.array_min(xs).alias("x0"), F.array_min(ys).alias("y0"), F.array_max(xs).alias("x1"), F.array_max(ys).alias("y1"),
    )
    return boxes.groupBy("tenant", "view_name").agg(
        F.lit(r.settings.srid).alias("srid"),
        F.min("x0").alias("xmin"), F.min("y0").alias("ymin"), F.max("x1").alias("xmax"), F.max("y1").alias("ymax"),
        F.count_distinct("_id").alias("n_objects"),
    )


def undecoded_values(r: Refresh) -> DataFrame:
    """Codes that readers see as NULL, counted, with what the lookup tables lack.

    ``reason`` is 'no_lookup' for an unknown lookup table, 'no_code' for a code
    it doesn't list and 'no_abbreviation' for a class column's code without one.
    """
    found = ["tenant", "object_name", "level", "column_name", "ref_table"]
    columns = r.long.join(r.bindings, ["tenant", "table_name", "column_name"]).select(
        "tenant", F.col("table_name").alias("object_name"), F.lit(0).alias("level"), "column_name", "ref_table", "value"
    )
    keys = r.elements.select("tenant", "view_name", entries_to_map(F.col("entries")).alias("element")).join(
        r.child_bindings, ["tenant", "view_name"]
    ).select(
        "tenant", F.col("view_name").alias("object_name"), F.lit(1).alias("level"), F.col("key").alias("column_name"), "ref_table",
        F.try_element_at("element", F.col("key")).alias("value"),
    )
    used = columns.unionByName(keys.filter(F.col("value").isNotNull())).groupBy(*found, ref_code(F.col("value")).alias("code")).agg(
        F.count(F.lit(1)).alias("n_values")
    )
    tables = r.lookups.select("ref_table").distinct().withColumn("_table", F.lit(True))
    codes = r.lookups.groupBy("ref_table", "code").agg(F.bool_or(F.col("abbr").isNull()).alias("_bare"))
    reason = (
        F.when(F.col("_table").isNull(), "no_lookup")
        .when(F.col("_bare").isNull(), "no_code")
        .when((F.col("level") == 0) & F.col("_bare"), "no_abbreviation")
    )
    return (
        used.join(tables, "ref_table", "left")
        .join(codes, ["ref_table", "code"], "left")
        .select(*found[:4], "ref_table", "code", reason.alias("reason"), "n_values")
        .filter(F.col("reason").isNotNull())
    )


def table_columns(r: Refresh, run_ts: str) -> DataFrame:
    """Names and types of the columns of every class table that a refresh writes, emptied ones too.

    Tables of a model class have that class's columns, others those of the last catalog.
    """
    declared = r.class_columns.select(
        "table_name", F.transform("columns", lambda c: F.struct(c.alias("name"), F.lit("text").alias("type"))).alias("_declared")
    )
    column = F.struct((F.col("column_name") != "_id").alias("later"), F.col("column_name").alias("name"), F.col("data_type").alias("type"))
    old = outputs.catalog_base_tables(r).groupBy("tenant", "table_name").agg(F.array_sort(F.collect_set(column)).alias("_old"))
    kept = F.transform("_old", lambda c: F.struct(c["name"].alias("name"), c["type"].alias("type")))
    return (
        outputs.full_refresh_plan(r).select("tenant", "table_name")
        .join(declared, "table_name", "left")
        .join(old, ["tenant", "table_name"], "left")
        .select(
            "tenant", "table_name", F.coalesce("_declared", kept).alias("columns"),
            F.date_format(F.to_timestamp(F.lit(run_ts)), "yyyy-MM-dd HH:mm").alias("run_time"),
        )
    )


def outdated_views(r: Refresh) -> DataFrame:
    """(tenant, view_name) of cataloged layer and nested views that this refresh no longer produces."""
    schemas = r.pairs.select("tenant", r.settings.schema_name(F.col("tenant")).alias("table_schema")).distinct()
    listed = (
        r.inputs.target_catalog.filter((F.col("table_type") == "VIEW") & F.col("table_name").startswith("v_"))
        .join(schemas, "table_schema")
        .select("tenant", F.col("table_name").alias("view_name"))
        .distinct()
    )
    produced = r.layer_views.select("tenant", "view_name")
    for nested in (r.elements, r.gelements):
        produced = produced.unionByName(nested.select("tenant", "view_name").distinct())
    return listed.join(produced, ["tenant", "view_name"], "left_anti")


def _urgencies(r: Refresh) -> DataFrame:
    return r.child_decoded.filter(F.col("key") == "urgenceid").select("tenant", "view_name", "gid", F.col("label").alias("urgence"))


def observation_table(r: Refresh, column: str = "observations") -> DataFrame:
    """Every observation of every object class with real columns and the label of its urgency.

    A code that the lookup lists twice gives a row per label.
    """
    rows = r.children.filter(F.col("column_name") == column).join(_urgencies(r), ["tenant", "view_name", "gid"], "left")
    keys = [F.col("urgence") if k == "urgence" else F.try_element_at("element", F.lit(k)).alias(k) for k in OBSERVATION_KEYS]
    return rows.select("tenant", "table_name", "gid", "_id", "position", *keys)


def _latest_observations(r: Refresh, table: str, column: str) -> DataFrame:
    """``(tenant, _id, gid, observation_date, n, urgence)`` of each object's latest observation.

    The latest has the greatest date, then the highest position; NULL dates come first.
    """
    observed = r.children.filter(F.col("view_name") == f"v_{table}{column}")
    date = F.try_element_at("element", F.lit("date"))
    latest = observed.groupBy("tenant", "_id").agg(
        F.max(F.struct(date.alias("date"), "position", "gid")).alias("last"), F.count(F.lit(1)).alias("n")
    ).select("tenant", "_id", F.col("last.gid").alias("gid"), F.col("last.date").alias("observation_date"), "n")
    labels = _urgencies(r).filter(F.col("view_name") == f"v_{table}{column}").groupBy("tenant", "gid").agg(F.min("urgence").alias("urgence"))
    return latest.join(labels, ["tenant", "gid"], "left")


def defect_urgency_map(r: Refresh, table: str = "desordre", column: str = "observations") -> DataFrame:
    """Every defect on the map with the date and urgency of its latest observation."""
    defects = r.layer_rows.filter(F.col("table_name") == table).select("tenant", "_id", "view_name", "designation", "geom")
    return (
        defects.dropDuplicates(["tenant", "_id"])
        .join(_latest_observations(r, table, column), ["tenant", "_id"], "left")
        .select(
            "tenant", "_id", "view_name", "designation", "geom", F.col("gid").alias("observation_gid"), "observation_date", "urgence",
            F.coalesce("n", F.lit(0)).alias("n_observations"),
        )
    )


def section_condition_report(r: Refresh, table: str = "desordre", column: str = "observations") -> DataFrame:
    """Every levee section with its defects by current urgency and its last inspection, to plan repairs.

    Defects count whether or not they can be shown on a map. Those whose latest
    observation has no urgency are in ``n_defects`` only. Sections without
    defects have an empty ``by_urgency``; designations behind a broken link are NULL.
    """

    def pick(table: str, **columns: str) -> DataFrame:
        own = [(F.col(c) if c in r.rows.columns else F.lit(None).cast("string")).alias(name) for name, c in columns.items()]
        return r.rows.filter(F.col("table_name") == table).select("tenant", *own)

    sections = pick(config.SECTION_TABLE, section_id="_id", designation="designation", _levee=config.LEVEE_KEY)
    levees = pick(config.LEVEE_TABLE, _levee="_id", levee_designation="designation", _system=config.SYSTEM_KEY)
    systems = pick(config.SYSTEM_TABLE, _system="_id", system_designation="designation")
    shapes = r.rows.filter((F.col("table_name") == config.SECTION_TABLE) & F.col("geometry").isNotNull())
    lengths = geometry.measured_geometries(shapes, r.settings).select("tenant", F.col("_id").alias("section_id"), "length")

    defects = pick(table, section_id=config.SECTION_KEY, _id="_id").join(_latest_observations(r, table, column), ["tenant", "_id"], "left")
    # A section may have very many defects, but few labels.
    labelled = defects.groupBy("tenant", "section_id", "urgence").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("n").isNull()).alias("unobserved"), F.max("observation_date").alias("last")
    )
    state = labelled.groupBy("tenant", "section_id").agg(
        F.sum("n").alias("n_defects"),
        F.sum("unobserved").alias("n_unobserved"),
        F.map_from_entries(F.collect_list(F.when(F.col("urgence").isNotNull(), F.struct("urgence", "n")))).alias("by_urgency"),
        F.max("last").alias("last_observation"),
    )
    return (
        sections.join(levees, ["tenant", "_levee"], "left")
        .join(systems, ["tenant", "_system"], "left")
        .join(lengths, ["tenant", "section_id"], "left")
        .join(state, ["tenant", "section_id"], "left")
        .select(
            "tenant", "section_id", "designation", "levee_designation", "system_designation", "length",
            F.coalesce("n_defects", F.lit(0)).alias("n_defects"),
            F.coalesce("n_unobserved", F.lit(0)).alias("n_unobserved"),
            F.coalesce("by_urgency", F.create_map().cast("map<string,bigint>")).alias("by_urgency"),
            "last_observation",
        )
    )


def objects_along_sections(r: Refresh) -> DataFrame:
    """Where along its levee section each map object starts and ends and how far off it lies, in metres."""
    if config.SECTION_KEY not in r.geometries.columns:  # no class of the model refers to sections
        none = F.lit(None).cast("string").alias(config.SECTION_KEY)
        return nearby.places_along_sections(r.shown.select("*", none), r.geometries)
    return nearby.places_along_sections(r.shown, r.geometries)


def nearest_structures(r: Refresh, table: str = "desordre", structures: tuple[str, ...] = STRUCTURE_TABLES) -> DataFrame:
    """For every defect on the map the closest structure of its tenant and its distance in metres."""
    found = nearby.nearest_objects(r.shown.filter(F.col("table_name") == table), r.shown.filter(F.col("table_name").isin(*structures)))
    return found.withColumnsRenamed({"near_table": "structure_table", "near_id": "structure_id"})
