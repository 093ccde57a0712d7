"""Document routing: which documents are typed, business, loaded or rejected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doclayers.config import DEFAULT, Settings
from doclayers.functions.text import fold_ascii, short_class_name


def is_typed(headers_class: Column) -> Column:
    return headers_class.isNotNull() & (F.length(headers_class) > 0)


def is_skipped_class(short: Column) -> Column:
    """Lookup classes ('Ref' prefix, case-sensitive) and sub-package classes ('.')."""
    return short.startswith("Ref") | short.contains(".")


def with_routing(headers: DataFrame, model_tables: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Adds short_name, table_name and status to document headers.

    status: 'bad_json', 'untyped', 'skipped', 'unknown_class' or 'loaded'.
    ``model_tables`` holds the folded names of model classes (table_name); it
    is model-sized, so the join is broadcast by size.
    """
    short = short_class_name(F.col("class_fqn"), settings.class_prefix_length)
    known = model_tables.select("table_name", F.lit(True).alias("_known")).distinct()
    df = headers.withColumn("short_name", F.when(is_typed(F.col("class_fqn")), short)).withColumn(
        "table_name", fold_ascii(F.col("short_name"))
    )
    df = df.join(known, "table_name", "left")
    status = (
        F.when(~F.col("is_object"), "bad_json")
        .when(~is_typed(F.col("class_fqn")), "untyped")
        .when(is_skipped_class(F.col("short_name")), "skipped")
        .when(F.col("_known").isNull(), "unknown_class")
        .otherwise("loaded")
    )
    return df.withColumn("status", status).drop("_known")


def typed_documents(headers: DataFrame) -> DataFrame:
    return headers.filter(F.col("is_object") & is_typed(F.col("class_fqn"))).select(
        "database", "doc_id", "class_fqn"
    )


def business_documents(headers: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    short = short_class_name(F.col("class_fqn"), settings.class_prefix_length)
    return (
        typed_documents(headers)
        .withColumn("short_name", short)
        .filter(~is_skipped_class(F.col("short_name")) & (F.col("short_name") != ""))
        .select("database", "doc_id", "short_name", fold_ascii(F.col("short_name")).alias("table_name"))
    )


def class_short_names(routed: DataFrame) -> DataFrame:
    typed = routed.filter(F.col("is_object") & is_typed(F.col("class_fqn")))
    status = F.when(is_skipped_class(F.col("short_name")), "skipped").when(
        F.col("status") == "unknown_class", "unknown"
    ).otherwise("loaded")
    return typed.groupBy("class_fqn", "short_name", "table_name").agg(
        F.first(status).alias("status"), F.count(F.lit(1)).alias("n_docs")
    )


def document_status_counts(routed: DataFrame) -> DataFrame:
    return routed.groupBy("database", "table_name", "status").agg(F.count(F.lit(1)).alias("n_docs"))


def folded_documents(current: DataFrame) -> DataFrame:
    return current.select("database", "doc_id", fold_ascii(F.col("raw")).alias("folded"))
