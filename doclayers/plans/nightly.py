"""The nightly refresh: write everything for every registered tenant.

Order of work: class tables, rejects and provenance, then geometry layers,
child and grandchild tables, then relation edges, all into a new folder; then
readers are switched to it and the run log is appended. Summary counts are read back from what was written.

An output root has one registry. The nightly refresh covers the pairs of the input
registry and those added to it, by ``register_tenant_pairs`` or by a refresh of
chosen databases.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclayers.functions.wkb import to_wkb
from doclayers.operators.ingest import present_values
from doclayers.plans import outputs, reports
from doclayers.plans.refresh import Refresh
from doclayers.sources import geoparquet, sinks
from doclayers.sources.tables import Inputs, read_table
from doclayers.staging import stage

RUN_TS = "2026-10-01 02:00:00"
NEW_PAIRS = (("berges_olonne", "olonne"), ("grandval_levees", "grandval"))
REGISTRY = "database string, tenant string, registered_at timestamp"

#: Columns of the published objects, per written dataset.
COLUMNS = {
    "tables": outputs.table_columns,
    "layers": outputs.layer_columns,
    "children": outputs.child_columns,
    "grandchildren": outputs.grandchild_columns,
}


def new_run(root: str, run_ts: str) -> str:
    """A folder of its own for every attempt, so that a stopped one harms nobody."""
    return f"{root}/runs/{run_ts.replace('-', '').replace(':', '').replace(' ', 'T')}-{uuid.uuid4().hex[:8]}"


def write_class_tables(r: Refresh, run_dir: str) -> dict[str, DataFrame]:
    sinks.write_dataset(outputs.rejected_documents(r), f"{run_dir}/rejected", ("tenant",))
    # Few of the model's columns belong to a class: a map keeps the published views quick to resolve.
    tables = r.rows.select("tenant", "database", "table_name", "_id", present_values(r.names).alias("fields"))
    return {
        "tables": sinks.write_dataset(tables, f"{run_dir}/tables", ("tenant", "table_name"), ("_id",)),
        "refresh_plan": sinks.write_dataset(outputs.full_refresh_plan(r), f"{run_dir}/refresh_plan", ("tenant",)),
    }


def binary_layers(r: Refresh) -> DataFrame:
    """Numbered layer rows whose ``geom`` is in the standard binary format."""
    return r.layers.withColumn("geom", to_wkb(F.col("geom"), F.col("kind")))


def write_layers(r: Refresh, run_dir: str) -> dict[str, DataFrame]:
    return {"layers": sinks.write_dataset(binary_layers(r), f"{run_dir}/layers", ("tenant", "view_name"), ("gid1",), dealt=True)}


def write_children(r: Refresh, run_dir: str) -> dict[str, DataFrame]:
    children = outputs.labelled_children(r)
    return {
        "children": sinks.write_dataset(children, f"{run_dir}/children", ("tenant", "view_name"), ("_id", "position")),
        "grandchildren": sinks.write_dataset(r.grandchildren, f"{run_dir}/grandchildren", ("tenant", "view_name"), ("gid",), dealt=True),
    }


def publish(r: Refresh, run_dir: str, written: dict[str, DataFrame], run_ts: str, complete: bool = False) -> DataFrame:
    """Switches readers to the written datasets; returns a row per published object.

    Class tables carry their provenance as a comment, other objects their
    creation date. Classes that no longer occur get an empty table.
    A ``complete`` run, with all layers and nested tables, then drops the views that it no longer has.
    """
    kinds = [k for k in COLUMNS if k in written]
    listed = None
    for kind in kinds:
        columns = COLUMNS[kind](r).groupBy("tenant", "object_name").agg(
            F.transform(F.array_sort(F.collect_set(F.struct("ordinal", "column_name"))), lambda c: c["column_name"]).alias("columns")
        ).withColumn("dataset", F.lit(kind))
        listed = columns if listed is None else listed.unionByName(columns)
    made = F.lit(f"Cree le {run_ts[:10]}")
    if "refresh_plan" in written:
        vanished = written["refresh_plan"].filter("loaded_rows = 0").join(reports.table_columns(r, run_ts), ["tenant", "table_name"]).select(
            "tenant", F.col("table_name").alias("object_name"), F.col("columns.name").alias("columns"), F.lit("tables").alias("dataset")
        )
        notes = outputs.table_provenance(r, run_ts[:10]).groupBy("tenant", F.col("table_name").alias("object_name")).agg(
            F.array_join(F.array_sort(F.collect_set("comment")), "; ").alias("comment")
        )
        listed = listed.unionByName(vanished).join(notes, ["tenant", "object_name"], "left")
    else:
        listed = listed.withColumn("comment", made)
    objects = sinks.write_dataset(
        listed.select(
            "tenant", r.settings.schema_name(F.col("tenant")).alias("schema_name"), "object_name", "dataset", "columns",
            F.coalesce("comment", made).alias("comment"),
        ),
        f"{run_dir}/objects",
    )
    # Names of tenants, objects and their columns are metadata; no data rows reach the driver.
    schemas = r.pairs.select("tenant", r.settings.schema_name(F.col("tenant")).alias("schema_name")).distinct().collect()
    tenants = {t["schema_name"]: t["tenant"] for t in sorted(schemas)}
    named = objects.collect()
    sinks.publish(r.spark, tenants, named, {k: written[k] for k in kinds}, run_dir)
    if complete:
        sinks.drop_outdated_views(r.spark, list(tenants), {(o["schema_name"], o["object_name"]) for o in named})
    return objects


def summary(written: dict[str, DataFrame]) -> DataFrame:
    """(tenant, object_name, kind, row_count) of what was written."""
    out = written["refresh_plan"].select(
        "tenant", F.col("table_name").alias("object_name"), F.lit("table").alias("kind"), F.col("loaded_rows").alias("row_count")
    )
    for name, kind in (("layers", "layer"), ("children", "child"), ("grandchildren", "grandchild")):
        counts = written[name].groupBy("tenant", F.col("view_name").alias("object_name")).agg(F.count(F.lit(1)).alias("row_count"))
        out = out.unionByName(counts.withColumn("kind", F.lit(kind)))
    return out


def stop_on_conflicts(r: Refresh) -> None:
    if not outputs.view_name_conflicts(r).isEmpty():
        raise RuntimeError("refresh stopped: published view names would collide; see view_name_conflicts")


def refresh_tenants(r: Refresh, root: str, run_ts: str) -> DataFrame:
    """Writes everything for the tenants of ``r`` and switches their readers; other tenants stay as they are."""
    stop_on_conflicts(r)
    run_dir = new_run(root, run_ts)
    written = write_class_tables(r, run_dir) | write_layers(r, run_dir) | write_children(r, run_dir)
    sinks.write_dataset(outputs.relation_graph(r), f"{run_dir}/relations", ("tenant",))
    sinks.write_dataset(reports.table_columns(r, run_ts), f"{run_dir}/table_columns")
    publish(r, run_dir, written, run_ts, complete=True)
    sinks.append_dataset(outputs.run_log(r, run_ts), f"{root}/run_log", ("run_day",))
    return summary(written)


def nightly_refresh(spark: SparkSession, base_dir: str, output_root: str | None = None, run_ts: str = RUN_TS) -> DataFrame:
    """Refresh all registered tenants and return (tenant, object_name, kind, row_count).

    Datasets that no reader has used for a day leave the catalog.
    """
    root = output_root or sinks.default_output_root(spark)
    inputs = Inputs.load(spark, base_dir)
    r = Refresh(replace(inputs, tenant_registry=registry(inputs.tenant_registry, root)))
    produced = refresh_tenants(r, root, run_ts)
    sinks.retire_replaced_datasets(spark)
    return produced


def refresh_selected_databases(
    spark: SparkSession, base_dir: str, pairs=NEW_PAIRS, output_root: str | None = None, run_ts: str = RUN_TS
) -> DataFrame:
    """Refresh only the given (database, tenant) pairs, registered or not.

    New pairs join the registry, so the nightly refresh covers them from then on.
    Returns (database, tenant, object_name, kind, row_count).
    """
    root = output_root or sinks.default_output_root(spark)
    chosen = spark.createDataFrame(sorted(set(pairs)), "database string, tenant string").withColumn("registered_at", F.to_timestamp(F.lit(run_ts)))
    inputs = Inputs.load(spark, base_dir)
    r = Refresh(replace(inputs, tenant_registry=chosen))
    produced = refresh_tenants(r, root, run_ts)
    register_pairs(chosen, inputs.tenant_registry, root)
    databases = r.pairs.groupBy("tenant").agg(F.array_join(F.array_sort(F.collect_set("database")), ", ").alias("database"))
    return produced.join(databases, "tenant").select("database", "tenant", "object_name", "kind", "row_count")


def registry(given: DataFrame, root: str) -> DataFrame:
    """The input registry with the pairs added under ``root``, one row per pair with its first registration.

    Two runs may add a pair at the same time; it still counts once.
    """
    added = sinks.read_dataset(given.sparkSession, f"{root}/registry/*", REGISTRY)
    rows = given.select("database", "tenant", "registered_at").unionByName(added)
    return rows.groupBy("database", "tenant").agg(F.min("registered_at").alias("registered_at"))


def register_pairs(pairs: DataFrame, given: DataFrame, root: str) -> None:
    """Adds the pairs that neither the input registry nor earlier additions under ``root`` have.

    Every run adds a folder of its own, so runs at the same time don't disturb each other.
    """
    known = registry(given, root).select("database", "tenant")
    new = pairs.select("database", "tenant", "registered_at").dropDuplicates(["database", "tenant"])
    missing = stage(new.join(known, ["database", "tenant"], "left_anti"), "pairs")
    if not missing.isEmpty():
        sinks.append_dataset(missing, f"{root}/registry/{uuid.uuid4().hex}")


def build_and_publish_layers(spark: SparkSession, base_dir: str, output_root: str | None = None, run_ts: str = RUN_TS) -> DataFrame:
    """Write and publish the geometry layers with their creation note; returns the layer rows."""
    root = (output_root or sinks.default_output_root(spark)) + "/layers_only"
    r = Refresh.load(spark, base_dir)
    stop_on_conflicts(r)
    run_dir = new_run(root, run_ts)
    written = write_layers(r, run_dir)
    publish(r, run_dir, written, run_ts)
    return r.layers.select("tenant", "view_name", "gid1", "_id", "designation", "kind", "geom", "attributes")


def export_layers(spark: SparkSession, base_dir: str, output_root: str | None = None, run_ts: str = RUN_TS) -> DataFrame:
    """Write every layer as a GeoParquet dataset with real columns; returns the rows as read back.

    The datasets lie under ``gis/runs/<run>/tenant=<tenant>/view_name=<view>``. Their
    metadata names the coordinate system, so map software opens them as they are.
    """
    r = Refresh.load(spark, base_dir)
    layers = stage(binary_layers(r), "layers")
    # Column names of layers are metadata; no data rows reach the driver.
    used = layers.select("tenant", "view_name", F.explode(F.map_keys("attributes")).alias("name")).groupBy("tenant", "view_name")
    attributes = {(a["tenant"], a["view_name"]): sorted(a["names"]) for a in used.agg(F.collect_set("name").alias("names")).collect()}
    run_dir = new_run((output_root or sinks.default_output_root(spark)) + "/gis", run_ts)
    stage(geoparquet.write_layers(layers, attributes, run_dir, r.settings.srid), "files")
    rows = sinks.read_dataset(spark, run_dir, "tenant string, view_name string, gid1 long, _id string, geom binary")
    return rows.select("tenant", "view_name", "gid1", "_id", F.lit(r.settings.srid).alias("srid"), F.col("geom").alias("geom_wkb"))


def publish_views(spark: SparkSession, base_dir: str, output_root: str | None = None, run_ts: str = RUN_TS) -> DataFrame:
    """Write layers, child and grandchild tables, publish them and list the views."""
    objects = _publish_all_views(Refresh.load(spark, base_dir), output_root, run_ts)
    return objects.select("tenant", "schema_name", F.col("object_name").alias("view_name"), "dataset")


def drop_outdated_views(spark: SparkSession, base_dir: str, output_root: str | None = None, run_ts: str = RUN_TS) -> DataFrame:
    """Publish all views, drop those no longer produced, and list them from the catalog of the last run."""
    r = Refresh.load(spark, base_dir)
    _publish_all_views(r, output_root, run_ts)
    return reports.outdated_views(r)


def write_table_columns(spark: SparkSession, base_dir: str, output_root: str | None = None, run_ts: str = RUN_TS) -> DataFrame:
    """Write and publish the class tables and store the list of their columns; returns the list."""
    root = (output_root or sinks.default_output_root(spark)) + "/tables_only"
    r = Refresh.load(spark, base_dir)
    run_dir = new_run(root, run_ts)
    publish(r, run_dir, write_class_tables(r, run_dir), run_ts)
    listed = sinks.write_dataset(reports.table_columns(r, run_ts), f"{run_dir}/table_columns")
    return listed.select("tenant", "table_name", "columns", "run_time")


def publish_observations(spark: SparkSession, base_dir: str, output_root: str | None = None, run_ts: str = RUN_TS) -> DataFrame:
    """Write the observations of all tenants, publish them as one table and return them."""
    run_dir = new_run((output_root or sinks.default_output_root(spark)) + "/observations", run_ts)
    rows = reports.observation_table(Refresh.load(spark, base_dir))
    written = sinks.write_dataset(rows, f"{run_dir}/observations", ("tenant",), ("table_name", "_id"))
    sinks.publish_table(spark, "observations", f"{run_dir}/observations", written.schema, ("tenant",))
    return written.select(*rows.columns)


def _publish_all_views(r: Refresh, output_root: str | None, run_ts: str) -> DataFrame:
    root = (output_root or sinks.default_output_root(r.spark)) + "/views"
    stop_on_conflicts(r)
    run_dir = new_run(root, run_ts)
    return publish(r, run_dir, write_layers(r, run_dir) | write_children(r, run_dir), run_ts, complete=True)


def build_and_publish_children(spark: SparkSession, base_dir: str, output_root: str | None = None, run_ts: str = RUN_TS) -> DataFrame:
    """Write and publish child and grandchild tables; returns them in long form."""
    root = (output_root or sinks.default_output_root(spark)) + "/children_only"
    r = Refresh.load(spark, base_dir)
    stop_on_conflicts(r)
    run_dir = new_run(root, run_ts)
    publish(r, run_dir, write_children(r, run_dir), run_ts)
    return outputs.build_child_tables(r)


def load_class_tables(spark: SparkSession, base_dir: str, output_root: str | None = None, run_ts: str = RUN_TS) -> DataFrame:
    """Write and publish class tables with their provenance, log the run; return the loaded values."""
    root = output_root or sinks.default_output_root(spark)
    r = Refresh.load(spark, base_dir)
    run_dir = new_run(f"{root}/ingest", run_ts)
    publish(r, run_dir, write_class_tables(r, run_dir), run_ts)
    sinks.append_dataset(outputs.run_log(r, run_ts), f"{root}/run_log", ("run_day",))
    return r.long


def attach_provenance(spark: SparkSession, base_dir: str, output_root: str | None = None, run_date: str = RUN_TS[:10]) -> DataFrame:
    """Write and publish the class tables with their provenance as the comment of each; returns the notes."""
    r = Refresh.load(spark, base_dir)
    run_dir = new_run((output_root or sinks.default_output_root(spark)) + "/provenance", run_date)
    publish(r, run_dir, write_class_tables(r, run_dir), run_date)
    return outputs.table_provenance(r, run_date)


def append_run_log(spark: SparkSession, base_dir: str, output_root: str | None = None, run_ts: str = RUN_TS) -> DataFrame:
    """Append this run's rows to the log of its day and return them."""
    root = output_root or sinks.default_output_root(spark)
    rows = outputs.run_log(Refresh.load(spark, base_dir), run_ts)
    sinks.append_dataset(rows, f"{root}/run_log", ("run_day",))
    return rows


def register_tenant_pairs(spark: SparkSession, base_dir: str, candidates=NEW_PAIRS, output_root: str | None = None) -> DataFrame:
    """Add the missing candidate pairs to the registry that the nightly refresh reads; return it with is_new."""
    given = read_table(spark, base_dir, "tenant_registry")
    pairs = spark.createDataFrame(list(candidates), "database string, tenant string")
    registered = stage(outputs.register_tenants(given, pairs), "registry")
    register_pairs(registered, given, output_root or sinks.default_output_root(spark))
    return registered


def write_relation_graph(spark: SparkSession, base_dir: str, output_root: str | None = None, run_ts: str = RUN_TS) -> DataFrame:
    """Write the relation edges per tenant, publish them as one table and return them."""
    run_dir = new_run((output_root or sinks.default_output_root(spark)) + "/relations", run_ts)
    written = sinks.write_dataset(outputs.relation_graph(Refresh.load(spark, base_dir)), f"{run_dir}/relations", ("tenant",))
    sinks.publish_table(spark, "relations", f"{run_dir}/relations", written.schema, ("tenant",))
    return written.select("tenant", "name", "level", "parent", "child", "parent_key", "child_key")
