"""Child (level-1) and grandchild (level-2) tables from nested arrays.

A level-0 column is nested when one of its values is a non-empty JSON array of
objects. Each object element becomes a row of view ``v_<table><column>``;
arrays of objects inside those elements become rows of
``v_<table><column><key>``. Keys are discovered from the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doclayers.config import DEFAULT, Settings
from doclayers.functions.json import entries_to_map, is_nested_value, object_elements
from doclayers.functions.text import fold_ascii, ref_code, strip_last
from doclayers.operators.ids import dense_number
from doclayers.operators.profile import role


def nested_values(long: DataFrame, profiles0: DataFrame) -> DataFrame:
    """Values of level-0 columns profiled 'nested' in spatial tables."""
    nested = profiles0.filter(F.col("role") == "nested").select(
        "tenant", F.col("object_name").alias("table_name"), "column_name"
    )
    # Profiles are metadata: tenants x tables x columns.
    return long.join(F.broadcast(nested), ["tenant", "table_name", "column_name"])


def child_elements(values: DataFrame) -> DataFrame:
    """Every object element of the nested values, with deduplicated entries."""
    return values.select(
        "tenant",
        "table_name",
        "column_name",
        F.concat(F.lit("v_"), F.col("table_name"), F.col("column_name")).alias("view_name"),
        "_id",
        F.explode(object_elements(F.col("value"))).alias("e"),
    ).select(
        "tenant", "table_name", "column_name", "view_name", "_id",
        F.col("e.position").alias("position"), F.col("e.entries").alias("entries"),
    )


def element_keys(elements: DataFrame, object_col: str, column_col: str) -> DataFrame:
    """(tenant, object_name, column_name, key, n_elements) over object elements."""
    return (
        elements.select("tenant", F.col(object_col).alias("object_name"), F.col(column_col).alias("column_name"),
                        F.explode(F.transform("entries", lambda e: e["key"])).alias("key"))
        .groupBy("tenant", "object_name", "column_name", "key")
        .agg(F.count(F.lit(1)).alias("n_elements"))
    )


def child_rows(elements: DataFrame) -> DataFrame:
    """Level-1 rows: gid (text), parent _id, position and element map."""
    rows = elements.select(
        "tenant", "table_name", "column_name", "view_name", "_id", "position",
        entries_to_map(F.col("entries"), drop_keys=("_id",)).alias("element"),
    )
    numbered = dense_number(rows, ["tenant", "view_name"], [F.col("_id"), F.col("position")], "_gid")
    return numbered.withColumn("gid", F.col("_gid").cast("string")).drop("_gid")


def child_profiles(elements: DataFrame) -> DataFrame:
    """Level-1 profile of each key of each child view ('_id' is the parent key)."""
    kv = elements.select(
        "tenant", "view_name", F.explode("entries").alias("e")
    ).filter(F.col("e.key") != "_id")
    g = kv.groupBy("tenant", "view_name", F.col("e.key").alias("column_name")).agg(
        F.count(F.col("e.value")).alias("n_values"),
        F.coalesce(F.bool_or(is_nested_value(F.col("e.value"))), F.lit(False)).alias("_x"),
    )
    return g.select(
        "tenant",
        F.col("view_name").alias("object_name"),
        F.lit(1).alias("level"),
        "column_name",
        "n_values",
        role(F.col("n_values"), F.col("_x")).alias("role"),
    )


def grandchild_elements(elements: DataFrame, profiles1: DataFrame) -> DataFrame:
    """Object elements of level-1 keys profiled 'nested', read from child elements.

    Works on the unnumbered child elements: a child's place in its view is
    (parent _id, position), the same order its gid follows.
    """
    nested = profiles1.filter(F.col("role") == "nested").select(
        "tenant", F.col("object_name").alias("view_name"), F.col("column_name").alias("key")
    )

    def member(key: Column) -> Column:
        return F.get(F.filter("entries", lambda e: e["key"] == key), 0)["value"]

    # Profiles are metadata: tenants x child views x keys.
    src = elements.join(F.broadcast(nested), ["tenant", "view_name"]).select(
        "tenant",
        "table_name",
        F.col("view_name").alias("parent_view"),
        "key",
        F.concat(F.col("view_name"), F.col("key")).alias("view_name"),
        F.col("_id").alias("parent_doc"),
        F.col("position").alias("parent_position"),
        member(F.lit("id")).alias("parent_id"),
        member(F.col("key")).alias("value"),
    )
    cols = ["tenant", "table_name", "parent_view", "key", "view_name", "parent_doc", "parent_position", "parent_id"]
    return src.select(*cols, F.explode(object_elements(F.col("value"))).alias("e")).select(
        *cols, F.col("e.position").alias("position"), F.col("e.entries").alias("entries"),
    )


def grandchild_rows(gelements: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    rows = gelements.select(
        "tenant", "table_name", "parent_view", "key", "view_name", "parent_doc", "parent_position", "parent_id", "position",
        entries_to_map(F.col("entries"), drop_keys=("_id", *settings.technical_columns)).alias("element"),
    )
    order = [F.col("parent_doc"), F.col("parent_position"), F.col("position")]
    return dense_number(rows, ["tenant", "view_name"], order, "gid")


def child_lookup_bindings(keys0: DataFrame, profiles1: DataFrame, mapping: DataFrame) -> DataFrame:
    """Keys of child views decoded by a lookup, matched loosely by class name.

    A mapping row binds key K of view v_<T><C> when its attribute equals K
    ignoring case and its class name, lower-cased, contains C without its last
    letter ('observations' matches 'AbstractObservation').
    """
    keys = keys0.select(
        "tenant",
        F.concat(F.lit("v_"), F.col("object_name"), F.col("column_name")).alias("view_name"),
        F.col("column_name").alias("array_column"),
        "key",
    )
    scalar = profiles1.filter(F.col("role") == "scalar").select(
        "tenant", F.col("object_name").alias("view_name"), F.col("column_name").alias("key")
    )
    m = mapping.select(
        fold_ascii(F.col("attribute")).alias("key"),
        fold_ascii(F.col("class_name")).alias("cls"),
        "ref_table",
    ).distinct()
    return (
        keys.join(scalar, ["tenant", "view_name", "key"], "left_semi")
        .join(F.broadcast(m), "key")
        .filter(F.col("cls").contains(strip_last(F.col("array_column"), 1)))
        .select("tenant", "view_name", "key", "ref_table")
        .distinct()
    )


def ranked_bindings(bindings: DataFrame) -> DataFrame:
    from pyspark.sql import Window

    w = Window.partitionBy("tenant", "view_name", "ref_table").orderBy("key")
    return bindings.withColumn("rank", F.row_number().over(w).cast("int"))


def decoded_child_lookups(children: DataFrame, bindings: DataFrame, lookups: DataFrame) -> DataFrame:
    """Label only, per bound key of each child row; a listed-twice code gives two rows."""
    b = children.join(F.broadcast(bindings), ["tenant", "view_name"])
    vals = b.select(
        "tenant", "table_name", "view_name", "gid", "key", "ref_table",
        F.try_element_at(F.col("element"), F.col("key")).alias("value"),
    ).filter(F.col("value").isNotNull())
    vals = vals.select("*", ref_code(F.col("value")).alias("code"), strip_last(F.col("key"), 2).alias("output_name"))
    lk = lookups.select("ref_table", "code", "label")
    return vals.join(lk, ["ref_table", "code"], "left").select(
        "tenant", "table_name", "view_name", "gid", "key", "output_name", "code", "label"
    )
