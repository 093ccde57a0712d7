"""The refresh of all registered tenants, stage by stage.

``Refresh`` wires the operators together lazily: each stage is a DataFrame
built on first use from the input tables and shared by the later stages.
Only names, schemas and a few metadata counts reach the driver.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclayers import config
from doclayers.config import DEFAULT, Settings
from doclayers.operators import documents as docs
from doclayers.operators import enrich, geometry, ingest, layers, model, nested, profile
from doclayers.sources import couch
from doclayers.sources.model import read_classifiers
from doclayers.sources.tables import Inputs
from doclayers.staging import stage


class Refresh:
    def __init__(self, inputs: Inputs, settings: Settings = DEFAULT, materialize: bool = True):
        self.inputs = inputs
        self.settings = settings
        self.spark: SparkSession = inputs.couch_docs.sparkSession
        self.materialize = materialize

    def _stage(self, df: DataFrame) -> DataFrame:
        """Write down a stage that later stages read several times.

        Later plans stay small and read only the columns they need, a lost
        executor re-reads the stage instead of re-parsing every document, and
        the planner knows its size: small tables are broadcast, others are not.
        """
        return stage(df, "refresh") if self.materialize else df

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str, settings: Settings = DEFAULT) -> "Refresh":
        return cls(Inputs.load(spark, base_dir), settings)

    # -- documents ---------------------------------------------------------
    @cached_property
    def current(self) -> DataFrame:
        return couch.current_documents(self.inputs.couch_docs)

    @cached_property
    def headers(self) -> DataFrame:
        return couch.document_headers(self.current)

    @cached_property
    def routed(self) -> DataFrame:
        tables = self.class_columns.select("table_name")
        # Class rows, rejects and status counts all read the routed documents;
        # staging them once keeps the winner shuffle of document text single.
        return self._stage(docs.with_routing(self.headers, tables, self.settings))

    @cached_property
    def pairs(self) -> DataFrame:
        return ingest.registry_pairs(self.inputs.tenant_registry)

    @cached_property
    def tenant_docs(self) -> DataFrame:
        return ingest.tenant_documents(self.routed, self.pairs)

    # -- model -------------------------------------------------------------
    @cached_property
    def classifiers(self) -> DataFrame:
        return read_classifiers(self.inputs.model_files)

    @cached_property
    def class_columns(self) -> DataFrame:
        return self._stage(model.class_columns(self.classifiers, self.settings))

    @cached_property
    def names(self) -> list[str]:
        return ingest.model_column_names(self.class_columns)

    @cached_property
    def lookups(self) -> DataFrame:
        return self.inputs.lookup_values

    # -- class tables --------------------------------------------------------
    @cached_property
    def rows(self) -> DataFrame:
        loaded = self.tenant_docs.filter(F.col("status") == "loaded")
        cc = self.class_columns
        return self._stage(ingest.class_rows(loaded, cc, self.names))

    @cached_property
    def long(self) -> DataFrame:
        return ingest.long_rows(self.rows, self.names)

    @cached_property
    def spatial(self) -> DataFrame:
        return self._stage(ingest.spatial_tables(self.rows))

    @cached_property
    def schemas(self) -> DataFrame:
        """(tenant, table_name, columns, ddl) for tables the tenants' documents use."""
        used = self.tenant_docs.filter(F.col("status") == "loaded").select("tenant", "table_name").distinct()
        cc = self.class_columns
        return used.join(cc, "table_name").select(
            "tenant", "table_name", "columns",
            model.table_ddl(self.settings.schema_name(F.col("tenant")), F.col("table_name"), F.col("attributes")).alias("ddl"),
        )

    # -- profiles ------------------------------------------------------------
    @cached_property
    def profiles0(self) -> DataFrame:
        declared = profile.declared_columns(self.class_columns, self.spatial)
        return self._stage(profile.table_profiles(self.rows, self.names, declared))

    @cached_property
    def elements(self) -> DataFrame:
        values = ingest.long_rows(self.rows, profile.nested_columns(self.profiles0))
        return self._stage(nested.child_elements(nested.nested_values(values, self.profiles0)))

    @cached_property
    def children(self) -> DataFrame:
        return nested.child_rows(self.elements)

    @cached_property
    def profiles1(self) -> DataFrame:
        return self._stage(nested.child_profiles(self.elements))

    @cached_property
    def gelements(self) -> DataFrame:
        return self._stage(nested.grandchild_elements(self.elements, self.profiles1))

    @cached_property
    def grandchildren(self) -> DataFrame:
        return nested.grandchild_rows(self.gelements, self.settings)

    @cached_property
    def keys0(self) -> DataFrame:
        return self._stage(nested.element_keys(self.elements, "table_name", "column_name"))

    @cached_property
    def keys1(self) -> DataFrame:
        return nested.element_keys(self.gelements, "parent_view", "key")

    # -- lookups and hierarchy -------------------------------------------------
    @cached_property
    def bindings(self) -> DataFrame:
        return enrich.lookup_bindings(self.profiles0, self.inputs.lookup_mapping)

    @cached_property
    def layer_cols(self) -> DataFrame:
        return enrich.layer_columns(self.profiles0, self.bindings, self.settings)

    @cached_property
    def qualified(self) -> DataFrame:
        return enrich.qualified_designations(self.rows, self.profiles0)

    @cached_property
    def child_bindings(self) -> DataFrame:
        return self._stage(nested.child_lookup_bindings(self.keys0, self.profiles1, self.inputs.lookup_mapping))

    @cached_property
    def child_decoded(self) -> DataFrame:
        return nested.decoded_child_lookups(self.children, self.child_bindings, self.lookups)

    # -- geometry and layers -----------------------------------------------------
    @cached_property
    def geometries(self) -> DataFrame:
        """Stored geometries with their measures, without the objects' other values."""
        return self._stage(geometry.measured_geometries(self.rows, self.settings))

    @cached_property
    def measured(self) -> DataFrame:
        """Stored geometries with their measures and, in ``_vals``, the values that layers show."""
        # A part of the model's column names.
        shown = {r["column_name"] for r in self.layer_cols.select("column_name").distinct().collect()} | {"designation"}
        with_vals = layers.with_values(self.rows.filter(F.col("geometry").isNotNull()), [n for n in self.names if n in shown])
        return geometry.measured_geometries(with_vals, self.settings, keep=("_vals",))

    @cached_property
    def layers(self) -> DataFrame:
        """Layer rows numbered within their view."""
        return layers.number_layers(self.layer_rows)

    @cached_property
    def layer_views(self) -> DataFrame:
        """(tenant, table_name, view_name) of non-empty layers, without decoding."""
        if "layer_rows" in vars(self):
            return self.layer_rows.select("tenant", "table_name", "view_name").distinct()
        return layers.layer_views(self.geometries, enrich.section_chain(self.rows), self.profiles0)

    @cached_property
    def shown(self) -> DataFrame:
        """Every object that a layer shows, once, with its ``display`` geometry."""
        objects = layers.shown_objects(self.geometries, enrich.section_chain(self.rows), self.profiles0)
        return geometry.display_geometries(objects)

    @cached_property
    def layer_rows(self) -> DataFrame:
        """Layer rows with decoded attributes, not yet numbered."""
        specs = layers.layer_specs(self.layer_cols, self.bindings)
        max_coded = specs.select(F.max(F.size("coded")).alias("k")).first()["k"] or 0
        chain = enrich.section_chain(self.rows)
        return self._stage(
            layers.layer_rows(self.measured, chain, self.profiles0, specs, self.lookups, self.names, max_coded, self.settings)
        )
