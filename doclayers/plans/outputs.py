"""Derived outputs of a refresh: plans, catalogs, conflicts and relations.

Each function reads the stages of a ``Refresh`` and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doclayers import config
from doclayers.functions import wkt
from doclayers.functions.json import is_nonempty_array
from doclayers.functions.text import fold_ascii, strip_last
from doclayers.operators import documents, history, ingest, relations
from doclayers.plans.refresh import Refresh
from doclayers.sources import couch
from doclayers.staging import stage

BASE_TABLE = "BASE TABLE"


def catalog_base_tables(r: Refresh) -> DataFrame:
    """(tenant, table_name, column_name, data_type) of base tables in registered tenant schemas."""
    pairs = r.pairs.select("tenant").distinct().withColumn("table_schema", r.settings.schema_name(F.col("tenant")))
    cat = r.inputs.target_catalog.filter(F.col("table_type") == BASE_TABLE)
    return cat.join(F.broadcast(pairs), "table_schema").select(
        "tenant", F.lower(F.col("table_name")).alias("table_name"), F.lower(F.col("column_name")).alias("column_name"),
        "data_type",
    )


def loaded_counts(r: Refresh) -> DataFrame:
    return r.rows.groupBy("tenant", "table_name").agg(F.count(F.lit(1)).alias("n_docs"))


def full_refresh_plan(r: Refresh) -> DataFrame:
    existing = catalog_base_tables(r).select("tenant", "table_name").distinct().withColumn("existed", F.lit(True))
    loaded = loaded_counts(r)
    return existing.join(loaded, ["tenant", "table_name"], "full").select(
        "tenant",
        "table_name",
        F.coalesce(F.col("existed"), F.lit(False)).alias("existed"),
        F.coalesce(F.col("n_docs"), F.lit(0)).cast("long").alias("loaded_rows"),
    )


def new_classes(r: Refresh) -> DataFrame:
    existing = catalog_base_tables(r).select("tenant", "table_name").distinct()
    return loaded_counts(r).join(existing, ["tenant", "table_name"], "left_anti")


def schema_drift(r: Refresh) -> DataFrame:
    cat = catalog_base_tables(r).drop("data_type")
    model_cols = r.class_columns.select("table_name", F.explode("columns").alias("column_name"))
    tables = cat.select("tenant", "table_name").distinct().join(
        r.class_columns.select("table_name"), "table_name", "left_semi"
    )
    declared = tables.join(model_cols, "table_name").withColumn("_m", F.lit(True))
    present = cat.join(tables, ["tenant", "table_name"], "left_semi").distinct().withColumn("_c", F.lit(True))
    j = declared.join(present, ["tenant", "table_name", "column_name"], "full")
    change = F.when(F.col("_c").isNull(), "missing").when(F.col("_m").isNull(), "extra")
    return j.select("tenant", "table_name", "column_name", change.alias("change")).filter(F.col("change").isNotNull())


def table_provenance(r: Refresh, run_date: str = "2026-10-01") -> DataFrame:
    tdb = r.pairs.select("tenant", "database")
    return loaded_counts(r).join(tdb, "tenant").select(
        "tenant",
        "table_name",
        F.concat(
            F.lit("Importe de la base "), F.col("database"), F.lit(" le "),
            F.date_format(F.to_date(F.lit(run_date)), "yyyy-MM-dd"),
        ).alias("comment"),
    )


def run_log(r: Refresh, run_ts: str = "2026-10-01 02:00:00") -> DataFrame:
    ts = F.to_timestamp(F.lit(run_ts))
    plan = full_refresh_plan(r).groupBy("tenant").agg(
        F.array_join(F.array_sort(F.collect_set("table_name")), " ").alias("tables")
    )
    return r.pairs.join(plan, "tenant", "left").select(
        F.date_format(ts, "yyyy-MM-dd").alias("run_day"),
        F.date_format(ts, "yyyy-MM-dd HH:mm").alias("run_time"),
        "database",
        "tenant",
        F.coalesce(F.col("tables"), F.lit("")).alias("tables"),
    )


def registered_tenants(r: Refresh) -> DataFrame:
    exporting = r.inputs.couch_docs.select("database").distinct().withColumn("has_exports", F.lit(True))
    return ingest_pairs(r).join(exporting, "database", "left").select(
        "database",
        "tenant",
        r.settings.schema_name(F.col("tenant")).alias("schema_name"),
        F.coalesce(F.col("has_exports"), F.lit(False)).alias("has_exports"),
    )


def ingest_pairs(r: Refresh) -> DataFrame:
    return r.pairs


def register_tenants(registry: DataFrame, candidates: DataFrame, run_ts=None) -> DataFrame:
    """Registry after inserting the candidate pairs that are missing."""
    ts = F.current_timestamp() if run_ts is None else F.to_timestamp(F.lit(run_ts))
    old = registry.groupBy("database", "tenant").agg(F.min("registered_at").alias("registered_at"))
    new = candidates.select("database", "tenant").distinct().join(old, ["database", "tenant"], "left_anti")
    return old.withColumn("is_new", F.lit(False)).unionByName(
        new.select("database", "tenant", ts.alias("registered_at"), F.lit(True).alias("is_new"))
    )


def object_change_log(r: Refresh) -> DataFrame:
    """What a refresh at the end of each day would have added, changed or removed in the class tables."""
    headers = couch.document_headers(history.daily_winners(r.inputs.couch_docs))
    routed = documents.with_routing(headers, r.class_columns.select("table_name"), r.settings)
    held = ingest.tenant_documents(stage(routed.withColumn("_held", ~F.col("deleted") & (F.col("status") == "loaded")), "winners"), r.pairs)
    key = ["tenant", "database", "doc_id", "day"]
    states = ingest.class_rows(held.where("_held"), r.class_columns, r.names, keep=("day",)).select(
        *key, "table_name", "_id", ingest.present_values(r.names).alias("fields")
    )
    gone = held.where("NOT _held").select(*key)
    return history.object_changes(states.unionByName(gone, allowMissingColumns=True))


# -- layers and nested views ------------------------------------------------


def nonempty_layers(r: Refresh) -> DataFrame:
    return r.layer_rows.groupBy("tenant", "view_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("_id").alias("n_objects")
    )


def child_long(r: Refresh) -> DataFrame:
    """Level-1 rows in long form, bound keys replaced by their labels."""
    kv = r.children.select(
        "tenant", "view_name", "gid", "_id", "position", F.explode("element").alias("key", "value")
    )
    bound = r.child_bindings.select("tenant", "view_name", "key").distinct().withColumn("_b", F.lit(True))
    kv = kv.join(F.broadcast(bound), ["tenant", "view_name", "key"], "left")
    plain = kv.filter(F.col("_b").isNull()).select(
        "tenant", "view_name", "gid", "_id", "position", F.col("key").alias("column_name"), "value"
    )
    dec = r.child_decoded.select(
        "tenant", "view_name", "gid", F.col("output_name").alias("column_name"), F.col("label").alias("value")
    ).join(r.children.select("tenant", "view_name", "gid", "_id", "position"), ["tenant", "view_name", "gid"])
    return plain.unionByName(dec.select(plain.columns)).filter(F.col("value").isNotNull())


def labelled_children(r: Refresh, one_label: Column | None = None) -> DataFrame:
    """Child rows whose ``element`` holds labels in place of bound keys.

    A code that the lookup lists twice has both labels, joined by ' / ', unless
    ``one_label`` picks one of the group's ``label`` values.
    """
    if one_label is None:
        one_label = F.array_join(F.array_sort(F.collect_set("label")), " / ")
    row = ["tenant", "view_name", "gid"]
    labels = (
        r.child_decoded.filter(F.col("label").isNotNull())
        .groupBy(*row, "output_name")
        .agg(one_label.alias("label"))
        .groupBy(*row)
        .agg(F.map_from_entries(F.collect_list(F.struct("output_name", "label"))).alias("_labels"))
    )
    bound = r.child_bindings.groupBy("tenant", "view_name").agg(F.collect_set("key").alias("_bound"))
    none = F.array().cast("array<string>")
    gone = F.concat(F.coalesce("_bound", none), F.coalesce(F.map_keys("_labels"), none))
    plain = F.map_filter("element", lambda k, v: ~F.array_contains(gone, k))
    element = F.when(F.col("_labels").isNull(), plain).otherwise(F.map_concat(plain, "_labels"))
    return (
        r.children.join(bound, ["tenant", "view_name"], "left")
        .join(labels, row, "left")
        .withColumn("element", element)
        .drop("_bound", "_labels")
    )


def build_child_tables(r: Refresh) -> DataFrame:
    c = child_long(r).select(
        "tenant", "view_name", F.lit(1).alias("level"), "gid", F.col("_id").alias("parent_key"),
        "position", "column_name", "value",
    )
    g = r.grandchildren.select(
        "tenant", "view_name", F.lit(2).alias("level"), F.col("gid").cast("string").alias("gid"),
        F.col("parent_id").alias("parent_key"), "position",
        F.explode("element").alias("column_name", "value"),
    )
    return c.unionByName(g)


def relation_graph(r: Refresh) -> DataFrame:
    layers = r.layer_views.select("tenant", "view_name", F.col("table_name").alias("grp"))
    children = r.elements.select("tenant", "view_name", F.col("table_name").alias("grp")).distinct()
    grand = r.profiles1.filter(F.col("role") == "nested").select(
        "tenant", F.concat(F.col("object_name"), F.col("column_name")).alias("view_name"), F.col("object_name").alias("parent")
    )
    return relations.edges(layers, children, grand)


def related_records(r: Refresh) -> DataFrame:
    """Every layer object with all records that the run's relations lead to, at any depth."""
    objects = r.layer_rows.select("tenant", F.col("view_name").alias("layer"), "_id").distinct()
    children = labelled_children(r, F.min("label")).select(
        "tenant", "view_name", "gid", F.map_concat("element", F.create_map(F.lit("_id"), F.col("_id"))).alias("fields")
    )
    key = F.concat(F.lit("id"), F.col("parent_view"))
    own = F.map_filter("element", lambda k, v: k != key)
    grandchildren = r.grandchildren.select(
        "tenant", "view_name", F.col("gid").cast("string").alias("gid"), F.map_concat(own, F.create_map(key, F.col("parent_id"))).alias("fields")
    )
    return relations.follow(objects, children.unionByName(grandchildren), relation_graph(r))


def layer_view_columns(r: Refresh) -> DataFrame:
    """(tenant, view_name, table_name, column_name, ordinal) of every layer."""
    lv = r.layer_views
    attrs = r.layer_cols.select("tenant", "table_name", F.col("output_name").alias("c"))
    own = lv.select("tenant", "table_name").distinct().withColumn("c", F.lit("designation"))
    sorted_cols = attrs.unionByName(own).distinct().groupBy("tenant", "table_name").agg(
        F.array_sort(F.collect_set("c")).alias("mid")
    )
    cols = lv.join(sorted_cols, ["tenant", "table_name"], "left").select(
        "tenant", "view_name", "table_name",
        F.concat(F.array(F.lit("gid1"), F.lit("_id")),
                 F.coalesce(F.col("mid"), F.array().cast("array<string>")), F.array(F.lit("geom"))).alias("cols"),
    )
    return cols.select("tenant", "view_name", "table_name", F.posexplode("cols").alias("pos", "column_name")).select(
        "tenant", "view_name", "table_name", "column_name", (F.col("pos") + 1).cast("int").alias("ordinal")
    )


def child_view_keys(r: Refresh) -> DataFrame:
    """(tenant, view_name, table_name, key) of child views, bound keys renamed."""
    keys = r.profiles1.select("tenant", F.col("object_name").alias("view_name"), F.col("column_name").alias("key"))
    bound = r.child_bindings.select("tenant", "view_name", "key").distinct().withColumn("_b", F.lit(True))
    views = r.elements.select("tenant", "view_name", "table_name").distinct()
    k = keys.join(bound, ["tenant", "view_name", "key"], "left").select(
        "tenant", "view_name", F.when(F.col("_b").isNotNull(), strip_last(F.col("key"), 2)).otherwise(F.col("key")).alias("key")
    ).distinct()
    return views.join(k, ["tenant", "view_name"])


def grandchild_view_keys(r: Refresh) -> DataFrame:
    banned = ["_id", *r.settings.technical_columns]
    g = r.gelements
    views = g.select("tenant", "view_name", "table_name", "parent_view").distinct()
    keys = g.select("tenant", "view_name", F.explode("entries").alias("e")).filter(
        F.col("e.value").isNotNull() & ~F.col("e.key").isin(*banned)
    ).select("tenant", "view_name", F.col("e.key").alias("key")).distinct()
    return views.join(keys, ["tenant", "view_name"], "left")


def _ordered(df: DataFrame, head: list, level: int) -> DataFrame:
    """Columns head..., then sorted keys, numbered from 1."""
    g = df.groupBy("tenant", "object_name", "source_table").agg(
        F.array_sort(F.collect_set("key")).alias("keys")
    )
    cols = F.concat(F.array(*head), F.coalesce(F.col("keys"), F.array().cast("array<string>")))
    return g.select(
        "tenant", "object_name", "source_table", F.posexplode(cols).alias("pos", "column_name")
    ).select(
        "tenant", "object_name", "column_name", (F.col("pos") + 1).cast("int").alias("ordinal"),
        F.lit(level).alias("level"), "source_table",
    )


def table_columns(r: Refresh) -> DataFrame:
    """The columns of class tables, as in ``output_column_catalog``."""
    return r.schemas.join(loaded_counts(r), ["tenant", "table_name"], "left_semi").select(
        "tenant", F.col("table_name").alias("object_name"), F.col("table_name").alias("source_table"),
        F.posexplode("columns").alias("pos", "column_name"),
    ).select(
        "tenant", "object_name", "column_name", (F.col("pos") + 1).cast("int").alias("ordinal"),
        F.lit(0).alias("level"), "source_table",
    )


def layer_columns(r: Refresh) -> DataFrame:
    """The columns of geometry layers, as in ``output_column_catalog``."""
    return layer_view_columns(r).select(
        "tenant", F.col("view_name").alias("object_name"), "column_name", "ordinal",
        F.lit(0).alias("level"), F.col("table_name").alias("source_table"),
    )


def child_columns(r: Refresh) -> DataFrame:
    """The columns of child tables, as in ``output_column_catalog``."""
    keys = child_view_keys(r).select(
        "tenant", F.col("view_name").alias("object_name"), F.col("table_name").alias("source_table"), "key"
    )
    return _ordered(keys, [F.lit("gid"), F.lit("_id"), F.lit("position")], 1)


def grandchild_columns(r: Refresh) -> DataFrame:
    """The columns of grandchild tables, as in ``output_column_catalog``."""
    views = grandchild_view_keys(r).groupBy("tenant", "view_name", "table_name", "parent_view").agg(
        F.array_sort(F.collect_set("key")).alias("keys")
    )
    cols = F.concat(
        F.array(F.lit("gid"), F.concat(F.lit("id"), F.col("parent_view")), F.lit("position")), F.col("keys")
    )
    return views.select("tenant", "view_name", "table_name", F.posexplode(cols).alias("pos", "column_name")).select(
        "tenant", F.col("view_name").alias("object_name"), "column_name", (F.col("pos") + 1).cast("int").alias("ordinal"),
        F.lit(2).alias("level"), F.col("table_name").alias("source_table"),
    )


def output_column_catalog(r: Refresh) -> DataFrame:
    """(tenant, object_name, column_name, ordinal, level, source_table) of everything published."""
    return table_columns(r).unionByName(layer_columns(r)).unionByName(child_columns(r)).unionByName(grandchild_columns(r))


def view_name_conflicts(r: Refresh) -> DataFrame:
    """Names that would collide in the published output."""
    child_plan = r.profiles0.filter(F.col("role") == "nested").select(
        "tenant", F.concat(F.lit("v_"), F.col("object_name"), F.col("column_name")).alias("name"),
        F.concat_ws("|", F.col("object_name"), F.col("column_name")).alias("src"),
    )
    grand_plan = r.profiles1.filter(F.col("role") == "nested").select(
        "tenant", F.concat(F.col("object_name"), F.col("column_name")).alias("name"),
        F.concat_ws("|", F.col("object_name"), F.col("column_name")).alias("src"),
    )
    layer_plan = r.geometries.select(
        "tenant", F.concat(F.lit("v_"), F.col("table_name"), F.lit("_"), F.col("suffix")).alias("name"),
        F.concat_ws("|", F.col("table_name"), F.col("suffix")).alias("src"),
    ).distinct()
    planned = child_plan.unionByName(grand_plan).unionByName(layer_plan)
    dup = planned.groupBy("tenant", "name").agg(F.count_distinct("src").alias("n")).filter(F.col("n") > 1)
    tables = r.rows.select("tenant", F.col("table_name").alias("name")).distinct()
    same_as_table = planned.select("tenant", "name").join(tables, ["tenant", "name"], "left_semi")
    view_conf = dup.select("tenant", F.col("name").alias("object_name"), "name").unionByName(
        same_as_table.select("tenant", F.col("name").alias("object_name"), "name")
    ).withColumn("conflict", F.lit("view_name"))
    # decoded names equal to another column of the same object
    lc = r.layer_cols
    dec_l = lc.filter("decoded").select("tenant", "table_name", F.col("output_name").alias("name"))
    other_l = lc.select("tenant", "table_name", F.col("column_name").alias("name")).unionByName(
        lc.filter(~F.col("decoded")).select("tenant", "table_name", F.col("output_name").alias("name"))
    ).unionByName(
        lc.select("tenant", "table_name").distinct().select(
            "tenant", "table_name", F.explode(F.array(*[F.lit(c) for c in ("gid1", "_id", "designation", "geom")])).alias("name")
        )
    )
    # Two coded columns may also get the same name.
    same_l = dec_l.groupBy("tenant", "table_name", "name").count().filter("count > 1").drop("count")
    dec_layer = dec_l.join(other_l.unionByName(same_l).distinct(), ["tenant", "table_name", "name"], "left_semi").select(
        "tenant", F.col("table_name").alias("object_name"), "name"
    )
    keys1 = r.profiles1.select("tenant", F.col("object_name").alias("view"), F.col("column_name").alias("name"))
    coded_keys = r.child_bindings.select("tenant", F.col("view_name").alias("view"), "key").distinct()
    dec_c = coded_keys.select("tenant", "view", strip_last(F.col("key"), 2).alias("name"))
    same_c = dec_c.groupBy("tenant", "view", "name").count().filter("count > 1").drop("count")
    own_c = dec_c.filter(F.col("name").isin("gid", "_id", "position"))
    dec_child = dec_c.join(keys1.unionByName(same_c).unionByName(own_c).distinct(), ["tenant", "view", "name"], "left_semi").select(
        "tenant", F.col("view").alias("object_name"), "name"
    )
    dec_conf = dec_layer.unionByName(dec_child).withColumn("conflict", F.lit("decoded_column"))
    reserved1 = keys1.filter(F.col("name").isin("gid", "position")).select("tenant", F.col("view").alias("object_name"), "name")
    gk = grandchild_view_keys(r).select("tenant", "view_name", "parent_view", F.col("key").alias("name")).filter(
        F.col("name").isNotNull()
    )
    reserved2 = gk.filter(
        F.col("name").isin("gid", "position") | (F.col("name") == F.concat(F.lit("id"), F.col("parent_view")))
    ).select("tenant", F.col("view_name").alias("object_name"), "name")
    res_conf = reserved1.unionByName(reserved2).withColumn("conflict", F.lit("reserved_key"))
    return view_conf.unionByName(dec_conf).unionByName(res_conf).distinct()


def layer_measures_by_system(r: Refresh) -> DataFrame:
    objs = r.layer_rows.select("tenant", "table_name", "view_name", "_id", "kind", "geom").dropDuplicates(
        ["tenant", "view_name", "_id"]
    )
    q = r.qualified.select("tenant", "table_name", "_id", "system_id", "system_designation")
    j = objs.join(q, ["tenant", "table_name", "_id"])
    length = F.when(F.col("kind") == "linestring", wkt.lines_length(F.col("geom"))).otherwise(F.lit(0.0))
    area = F.when(F.col("kind") == "multipolygon", wkt.polygons_area(F.col("geom"))).otherwise(F.lit(0.0))
    return j.groupBy("tenant", "system_id", "kind").agg(
        F.first("system_designation", ignorenulls=True).alias("system_designation"),
        F.count(F.lit(1)).alias("n_objects"),
        F.sum(length).alias("total_length"),
        F.sum(area).alias("total_area"),
    ).select("tenant", "system_id", "system_designation", "kind", "n_objects", "total_length", "total_area")


def section_object_counts(r: Refresh) -> DataFrame:
    m = r.geometries.filter(~F.col("table_name").isin(config.SECTION_TABLE, config.MARKER_TABLE))
    return m.groupBy("tenant", "linearid", "kind").agg(
        F.count(F.lit(1)).alias("n_objects"), F.sum("length").alias("total_length"), F.sum("area").alias("total_area")
    )


def defect_observation_photos(r: Refresh, table: str = "desordre", column: str = "observations", photos: str = "photos") -> DataFrame:
    lay = r.layer_rows.filter(F.col("table_name") == table).select("tenant", "view_name", "_id")
    child_view = f"v_{table}{column}"
    ch = r.children.filter(F.col("view_name") == child_view).select(
        "tenant", "_id", F.col("gid").alias("observation_gid"),
        F.col("element").getItem("id").alias("observation_id"),
        F.col("element").getItem("date").alias("observation_date"),
    )
    urg = r.child_decoded.filter((F.col("view_name") == child_view) & (F.col("output_name") == "urgence")).select(
        "tenant", F.col("gid").alias("observation_gid"), F.col("label").alias("urgence")
    )
    ph = r.grandchildren.filter(F.col("view_name") == child_view + photos).select(
        "tenant", F.col("parent_id").alias("observation_id"), F.col("gid").alias("photo_gid"),
        F.col("element").getItem("id").alias("photo_id"), F.col("element").getItem("chemin").alias("chemin"),
    )
    ch = ch.join(urg, ["tenant", "observation_gid"], "left")
    j = lay.join(ch, ["tenant", "_id"], "left").join(ph, ["tenant", "observation_id"], "left")
    return j.select(
        "tenant", "view_name", "_id", "observation_gid", "observation_id", "observation_date", "urgence",
        "photo_gid", "photo_id", "chemin",
    )


def observation_urgency_counts(r: Refresh, column: str = "observations") -> DataFrame:
    ch = r.children.filter(F.col("column_name") == column).select(
        "tenant", "table_name", "view_name", "gid", F.col("element").getItem("photos").alias("photos")
    )
    urg = r.child_decoded.filter(F.col("key") == "urgenceid").select("tenant", "view_name", "gid", F.col("label").alias("urgence"))
    j = ch.join(urg, ["tenant", "view_name", "gid"], "left")
    return j.groupBy("tenant", "table_name", "urgence").agg(
        F.count(F.lit(1)).alias("n_observations"),
        F.sum(is_nonempty_array(F.col("photos")).cast("long")).alias("n_with_photos"),
    )


def observation_display_labels(r: Refresh) -> DataFrame:
    d = r.child_decoded.filter(F.col("output_name") == "urgence")
    dates = r.children.select("tenant", "view_name", "gid", F.col("element").getItem("date").alias("date"))
    return d.join(dates, ["tenant", "view_name", "gid"]).select(
        "tenant", "view_name", "gid", F.concat(F.col("date"), F.lit(" : "), F.col("label")).alias("display")
    )


def rejected_documents(r: Refresh) -> DataFrame:
    bad = r.tenant_docs.filter(F.col("status").isin("bad_json", "unknown_class")).select(
        "tenant", "database", "doc_id",
        F.when(F.col("status") == "bad_json", None).otherwise(F.col("table_name")).alias("table_name"),
        F.col("status").alias("reason"),
    )
    parsed = r.rows.filter(F.col("geometry").isNotNull()).select(
        "tenant", "database", "doc_id", "table_name", wkt.parse_wkt(F.col("geometry"))["valid"].alias("ok")
    )
    unread = stage(parsed.filter(~F.col("ok")).drop("ok"), "rejects")
    # Class rows hold every value as text. Only documents tell a string from a number or an object, which is no geometry at all.
    shape = F.from_json(fold_ascii(F.col("raw")), "geometry variant")["geometry"]
    documents = r.tenant_docs.select("tenant", "database", "doc_id", "raw")
    geo = unread.join(documents, ["tenant", "database", "doc_id"]).filter(F.schema_of_variant(shape) == "STRING").select(
        "tenant", "database", "doc_id", "table_name", F.lit("bad_geometry").alias("reason")
    )
    return bad.unionByName(geo)



# Reference SQL (DuckDB) for registered_tenants.
REGISTERED_TENANTS_SQL = """
SELECT DISTINCT r.database, r.tenant, 'digue_' || r.tenant || '_obj' AS schema_name,
       EXISTS (SELECT 1 FROM couch_docs c WHERE c.database = r.database) AS has_exports
FROM tenant_registry r
"""
