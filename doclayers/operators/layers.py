"""Point, line and polygon layers of spatial class tables.

A layer row is an object of one kind with its display geometry, its
system-qualified designation and its scalar attributes as a map, coded values
decoded. Decoding is a fixed number of broadcast left joins (the most coded
columns any table has), so no shuffle happens before the row numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclayers.functions.json import dedupe_entries
from doclayers.functions.text import ref_code
from doclayers.operators.enrich import decoded_value, hierarchy_tables
from doclayers.operators.geometry import display_geometries
from doclayers.operators.ids import dense_number
from doclayers.operators.ingest import present_values

LAYER_COLS = ("tenant", "view_name", "gid1", "_id", "designation", "kind", "geom", "attributes")


def layer_specs(layer_cols: DataFrame, bindings: DataFrame) -> DataFrame:
    """Per (tenant, table): plain columns and the sorted decoded-column specs."""
    b = bindings.groupBy("tenant", "table_name", "column_name").agg(
        F.array_sort(F.collect_set("ref_table")).alias("refs")
    )
    lc = layer_cols.join(b, ["tenant", "table_name", "column_name"], "left")
    spec = F.struct("column_name", "output_name", F.col("ref"))
    exploded = lc.select(
        "tenant", "table_name", "column_name", "output_name", "decoded",
        F.explode_outer("refs").alias("ref"),
    )
    return exploded.groupBy("tenant", "table_name").agg(
        F.array_sort(F.collect_set(F.when(~F.col("decoded"), F.col("column_name")))).alias("plain"),
        F.array_sort(F.collect_list(F.when(F.col("decoded"), spec))).alias("coded"),
    )


def with_values(rows: DataFrame, names: list[str]) -> DataFrame:
    """Adds ``_vals``: the column values that are not NULL by name, for per-table column lists."""
    return rows.withColumn("_vals", present_values(names))


def layer_rows(
    measured: DataFrame,
    chain: DataFrame,
    profiles0: DataFrame,
    specs: DataFrame,
    lookups: DataFrame,
    names: list[str],
    max_coded: int,
    settings=None,
) -> DataFrame:
    """All layer rows of all tenants and spatial tables, before numbering.

    One pass over the measured objects (which carry their values in
    ``_vals``): pick the display geometry, resolve the system through the
    (small) section chain where the hierarchy applies, and decode coded
    attributes with broadcast joins. Objects never meet another large table
    on their own key.
    """
    shown = display_geometries(measured)
    applies = hierarchy_tables(profiles0).select("tenant", "table_name", F.lit(True).alias("_applies"))
    ch = chain.select(
        "tenant", F.col("section_id").alias("_sid"), F.col("system_designation").alias("_sysd"), F.lit(True).alias("_resolved")
    )
    section = F.col("linearid") if "linearid" in shown.columns else F.lit(None).cast("string")
    base = shown.join(F.broadcast(applies), ["tenant", "table_name"], "left")
    base = base.select("*", F.when(F.col("_applies").isNotNull(), section).alias("_sid"))
    base = base.join(ch, ["tenant", "_sid"], "left").filter(F.col("_applies").isNull() | F.col("_resolved").isNotNull())
    # Specs are metadata: one row per tenant and spatial table.
    base = base.join(F.broadcast(specs), ["tenant", "table_name"], "left")
    lk = lookups.select("ref_table", "code", decoded_value(F.col("abbr"), F.col("label")).alias("decoded"))
    coded = [F.get(F.col("coded"), k) for k in range(max_coded)]
    values = [F.try_element_at(F.col("_vals"), spec["column_name"]) for spec in coded]
    base = base.select(
        "*",
        *[spec["ref"].alias(f"_ref{k}") for k, spec in enumerate(coded)],
        *[ref_code(v).alias(f"_code{k}") for k, v in enumerate(values)],
    )
    for k in range(max_coded):
        lk_k = lk.select(
            F.col("ref_table").alias(f"_ref{k}"), F.col("code").alias(f"_code{k}"), F.col("decoded").alias(f"_dec{k}")
        )
        base = base.join(lk_k, [f"_ref{k}", f"_code{k}"], "left")
    decoded_entries = [
        F.struct(spec["output_name"].alias("key"), F.when(v.isNotNull(), F.col(f"_dec{k}")).alias("value"))
        for k, (spec, v) in enumerate(zip(coded, values))
    ]
    own = F.try_element_at(F.col("_vals"), F.lit("designation"))
    designation = F.when(
        F.col("_applies").isNotNull(), F.concat(F.coalesce(F.col("_sysd"), F.col("tenant")), F.lit(" "), own)
    ).otherwise(own)
    plain = F.transform(
        F.coalesce(F.col("plain"), F.array().cast("array<string>")),
        lambda c: F.struct(c.alias("key"), F.try_element_at(F.col("_vals"), c).alias("value")),
    )
    entries = F.concat(plain, F.array(*decoded_entries)) if decoded_entries else plain
    # A table with fewer coded columns than another has entries without a key, which equal nothing.
    entries = dedupe_entries(F.filter(entries, lambda e: e["key"].isNotNull()))
    entries = F.filter(entries, lambda e: e["value"].isNotNull())
    out = base.select(
        "tenant",
        F.concat(F.lit("v_"), F.col("table_name"), F.lit("_"), F.col("suffix")).alias("view_name"),
        "table_name",
        "_id",
        designation.alias("designation"),
        "kind",
        F.col("display").alias("geom"),
        F.map_from_entries(entries).alias("attributes"),
    )
    return out


def shown_objects(measured: DataFrame, chain: DataFrame, profiles0: DataFrame) -> DataFrame:
    """The measured objects that a layer shows, each once: the hierarchy rule without decoding."""
    applies = hierarchy_tables(profiles0).select("tenant", "table_name", F.lit(True).alias("_applies"))
    ch = chain.select("tenant", F.col("section_id").alias("_sid"), F.lit(True).alias("_resolved")).distinct()
    section = F.col("linearid") if "linearid" in measured.columns else F.lit(None).cast("string")
    base = measured.join(F.broadcast(applies), ["tenant", "table_name"], "left")
    base = base.select("*", F.when(F.col("_applies").isNotNull(), section).alias("_sid"))
    base = base.join(ch, ["tenant", "_sid"], "left").filter(F.col("_applies").isNull() | F.col("_resolved").isNotNull())
    return base.select(*measured.columns)


def layer_views(measured: DataFrame, chain: DataFrame, profiles0: DataFrame) -> DataFrame:
    """(tenant, table_name, view_name) of layers that will hold rows.

    Decoding can only multiply rows, so a layer is non-empty exactly when an
    object of its kind survives the hierarchy rule.
    """
    return shown_objects(measured, chain, profiles0).select(
        "tenant", "table_name", F.concat(F.lit("v_"), F.col("table_name"), F.lit("_"), F.col("suffix")).alias("view_name")
    ).distinct()


def number_layers(decoded: DataFrame) -> DataFrame:
    """gid1: 1..n per view, by _id, then the attribute values in key order."""
    order = [F.col("_id"), F.array_sort(F.map_entries(F.col("attributes")))]
    return dense_number(decoded, ["tenant", "view_name"], order, "gid1")
