"""Named queries over a folder of input tables.

Every function takes a SparkSession and the folder holding the input Parquet
tables and returns a DataFrame with the query's documented columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclayers.functions import wkt
from doclayers.operators import documents as docs
from doclayers.operators import enrich, geometry, model, profile
from doclayers.plans import outputs, reports
from doclayers.plans.refresh import Refresh
from doclayers.sources import couch
from doclayers.sources.tables import read_table

OBJ = ["tenant", "table_name", "_id"]
LAYER = ["tenant", "view_name", "gid1", "_id", "designation", "kind", "geom", "attributes"]


def _r(spark: SparkSession, base_dir: str) -> Refresh:
    return Refresh.load(spark, base_dir)


# -- documents ---------------------------------------------------------------


def current_documents(spark, base_dir):
    return couch.current_documents(read_table(spark, base_dir, "couch_docs"))


def read_documents(spark, base_dir):
    r = _r(spark, base_dir)
    return r.headers.select("database", "doc_id", "is_object", "class_fqn", "body_id")


def typed_documents(spark, base_dir):
    return docs.typed_documents(_r(spark, base_dir).headers)


def business_documents(spark, base_dir):
    r = _r(spark, base_dir)
    return docs.business_documents(r.headers, r.settings)


def class_short_names(spark, base_dir):
    return docs.class_short_names(_r(spark, base_dir).routed).select(
        "class_fqn", "short_name", "table_name", "status", "n_docs"
    )


def folded_documents(spark, base_dir):
    return docs.folded_documents(_r(spark, base_dir).current)


def document_status_counts(spark, base_dir):
    return docs.document_status_counts(_r(spark, base_dir).routed)


def export_quality_counts(spark, base_dir):
    return couch.export_quality(read_table(spark, base_dir, "couch_docs"))


def registered_tenants(spark, base_dir):
    return outputs.registered_tenants(_r(spark, base_dir))


def register_tenants(spark, base_dir, candidates=(("berges_olonne", "olonne"), ("grandval_levees", "grandval"))):
    reg = read_table(spark, base_dir, "tenant_registry")
    cand = spark.createDataFrame(list(candidates), "database string, tenant string")
    return outputs.register_tenants(reg, cand)


# -- model -------------------------------------------------------------------


def read_model_classifiers(spark, base_dir):
    return _r(spark, base_dir).classifiers.select(
        "file_name", "name", "classifier_type", "is_abstract", "supertypes", "features"
    )


def merged_model_classes(spark, base_dir):
    return model.merged_classes(_r(spark, base_dir).classifiers)


def model_features(spark, base_dir):
    return model.features(_r(spark, base_dir).classifiers)


def model_supertypes(spark, base_dir):
    return model.supertypes(_r(spark, base_dir).classifiers)


def inherited_attributes(spark, base_dir):
    r = _r(spark, base_dir)
    return model.inherited_attributes(r.classifiers, r.settings).select(
        "class_name", "attribute", F.col("depth").cast("int").alias("depth")
    )


def all_class_attributes(spark, base_dir):
    r = _r(spark, base_dir)
    return model.all_class_attributes(r.classifiers, r.settings)


def class_table_schemas(spark, base_dir):
    return _r(spark, base_dir).schemas


def schema_drift(spark, base_dir):
    return outputs.schema_drift(_r(spark, base_dir))


# -- class tables --------------------------------------------------------------


def ingest_class_tables(spark, base_dir):
    return _r(spark, base_dir).long


def defect_table(spark, base_dir, table: str = "desordre"):
    r = _r(spark, base_dir)
    cols = r.class_columns.filter(F.col("table_name") == table).first()
    names = list(cols["columns"]) if cols else ["_id"]
    return r.rows.filter(F.col("table_name") == table).select("tenant", *names)


def rejected_documents(spark, base_dir):
    return outputs.rejected_documents(_r(spark, base_dir))


def spatial_tables(spark, base_dir):
    return _r(spark, base_dir).spatial


def new_classes(spark, base_dir):
    return outputs.new_classes(_r(spark, base_dir))


def full_refresh_plan(spark, base_dir):
    return outputs.full_refresh_plan(_r(spark, base_dir))


def table_provenance(spark, base_dir, run_date: str = "2026-10-01"):
    return outputs.table_provenance(_r(spark, base_dir), run_date)


def run_log(spark, base_dir, run_ts: str = "2026-10-01 02:00:00"):
    return outputs.run_log(_r(spark, base_dir), run_ts)


# -- profiles ------------------------------------------------------------------


def column_profiles(spark, base_dir):
    r = _r(spark, base_dir)
    return r.profiles0.unionByName(r.profiles1)


def sample_column_values(spark, base_dir):
    r = _r(spark, base_dir)
    return profile.sample_values(r.long, r.profiles0)


def array_element_keys(spark, base_dir):
    r = _r(spark, base_dir)
    k1 = r.keys1.select(
        "tenant", "object_name", "column_name", "key", "n_elements"
    )
    return r.keys0.unionByName(k1)


# -- lookups and hierarchy -----------------------------------------------------


def lookup_bindings(spark, base_dir):
    return _r(spark, base_dir).bindings


def decoded_lookup_values(spark, base_dir):
    r = _r(spark, base_dir)
    return enrich.decoded_lookup_values(r.long, r.bindings, r.lookups)


def layer_columns(spark, base_dir):
    return _r(spark, base_dir).layer_cols


def qualified_designations(spark, base_dir):
    return _r(spark, base_dir).qualified.drop("system_designation")


def orphan_objects(spark, base_dir):
    r = _r(spark, base_dir)
    return enrich.orphan_objects(r.rows, r.profiles0)


def duplicate_lookup_codes(spark, base_dir):
    return enrich.duplicate_lookup_codes(read_table(spark, base_dir, "lookup_values"))


# -- geometry -------------------------------------------------------------------


def parsed_geometries(spark, base_dir):
    r = _r(spark, base_dir)
    return geometry.parsed_geometries(r.rows, r.settings)


def geometry_lengths(spark, base_dir):
    return _r(spark, base_dir).geometries.select(*OBJ, "length")


def geometry_areas(spark, base_dir):
    return _r(spark, base_dir).geometries.select(*OBJ, "area")


def geometry_kinds(spark, base_dir):
    return _r(spark, base_dir).geometries.select(*OBJ, "kind", "suffix")


def geometry_kinds_per_table(spark, base_dir):
    return _r(spark, base_dir).geometries.groupBy("tenant", "table_name", "kind").agg(
        F.count(F.lit(1)).alias("n_objects")
    )


def point_geometries(spark, base_dir):
    return geometry.point_geometries(_r(spark, base_dir).geometries).select(*OBJ, "x", "y", "from_position")


def line_geometries(spark, base_dir):
    return geometry.line_geometries(_r(spark, base_dir).geometries)


def section_object_counts(spark, base_dir):
    return outputs.section_object_counts(_r(spark, base_dir))


# -- layers ---------------------------------------------------------------------


def build_geometry_layers(spark, base_dir):
    return _r(spark, base_dir).layers.select(*LAYER)


def point_layer(spark, base_dir):
    return _r(spark, base_dir).layers.filter(F.col("kind") == "point").select(*LAYER)


def line_layer(spark, base_dir):
    return _r(spark, base_dir).layers.filter(F.col("kind") == "linestring").select(*LAYER)


def polygon_layer(spark, base_dir):
    return _r(spark, base_dir).layers.filter(F.col("kind") == "multipolygon").select(*LAYER)


def nonempty_layers(spark, base_dir):
    return outputs.nonempty_layers(_r(spark, base_dir))


def layer_measures_by_system(spark, base_dir):
    return outputs.layer_measures_by_system(_r(spark, base_dir))


def layer_extent(spark, base_dir):
    return reports.layer_extent(_r(spark, base_dir))


def defect_urgency_map(spark, base_dir):
    return reports.defect_urgency_map(_r(spark, base_dir))


def section_condition_report(spark, base_dir):
    return reports.section_condition_report(_r(spark, base_dir))


def objects_along_sections(spark, base_dir):
    return reports.objects_along_sections(_r(spark, base_dir))


def nearest_structures(spark, base_dir):
    return reports.nearest_structures(_r(spark, base_dir))


def undecoded_values(spark, base_dir):
    return reports.undecoded_values(_r(spark, base_dir))


# -- nested ---------------------------------------------------------------------


def child_rows(spark, base_dir):
    return _r(spark, base_dir).children.select("tenant", "view_name", "gid", "_id", "position", "element")


def grandchild_rows(spark, base_dir):
    return _r(spark, base_dir).grandchildren.select("tenant", "view_name", "gid", "parent_id", "position", "element")


def build_child_tables(spark, base_dir):
    return outputs.build_child_tables(_r(spark, base_dir))


def child_lookup_bindings(spark, base_dir):
    return _r(spark, base_dir).child_bindings


def ranked_lookup_bindings(spark, base_dir):
    from doclayers.operators.nested import ranked_bindings

    return ranked_bindings(_r(spark, base_dir).child_bindings)


def decoded_child_lookups(spark, base_dir):
    return _r(spark, base_dir).child_decoded.drop("table_name")


def observation_display_labels(spark, base_dir):
    return outputs.observation_display_labels(_r(spark, base_dir))


def observation_urgency_counts(spark, base_dir):
    return outputs.observation_urgency_counts(_r(spark, base_dir))


def defect_observation_photos(spark, base_dir):
    return outputs.defect_observation_photos(_r(spark, base_dir))


# -- relations and catalogs -------------------------------------------------------


def relation_graph(spark, base_dir):
    return outputs.relation_graph(_r(spark, base_dir))


def output_column_catalog(spark, base_dir):
    return outputs.output_column_catalog(_r(spark, base_dir))


def related_records(spark, base_dir):
    return outputs.related_records(_r(spark, base_dir))


def object_change_log(spark, base_dir):
    return outputs.object_change_log(_r(spark, base_dir))


def view_name_conflicts(spark, base_dir):
    return outputs.view_name_conflicts(_r(spark, base_dir))


__all__ = [n for n, v in dict(globals()).items() if callable(v) and not n.startswith("_") and v.__module__ == __name__]
del wkt
