"""Documents of registered tenants loaded into all-text class tables.

Class tables are held as one DataFrame for all tenants and classes: the key
(tenant, table_name, _id), the class's declared ``columns`` and one string
column per attribute of the whole model, NULL where the class does not declare
it. A refresh writes it partitioned by tenant and table, so each class table is
a pruned read, and per-class schemas never multiply the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from doclayers.functions.text import fold_ascii

KEY = ("tenant", "table_name", "_id")


def registry_pairs(tenant_registry: DataFrame) -> DataFrame:
    """Distinct (database, tenant) pairs; a database may feed two tenants."""
    return tenant_registry.select("database", "tenant").distinct()


def tenant_documents(routed: DataFrame, pairs: DataFrame) -> DataFrame:
    """Routed current documents of every registered pair (tenant column added)."""
    return routed.join(pairs, "database")


def model_column_names(class_columns: DataFrame) -> list[str]:
    """Every column name of every class table: a model-sized list for the driver."""
    rows = class_columns.select(F.explode("columns").alias("c")).distinct().collect()
    return sorted({r["c"] for r in rows} | {"_id"})


def class_rows(loaded: DataFrame, class_columns: DataFrame, names: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Wide class rows of loaded documents, with the columns ``keep`` of the documents.

    The folded document is parsed once against a struct of every model column
    (all strings: strings as themselves, other JSON as text; of keys equal
    after folding the later wins) and masked to the class's declared columns.
    Which columns a class declares is looked up once per class, not per document.
    The row id ``_id`` is the document's key in its database.
    """
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    parsed = F.from_json(fold_ascii(F.col("raw")), schema)
    declared = F.array(*[F.array_contains("columns", n) for n in names]).alias("_declared")
    df = loaded.join(class_columns.select("table_name", "columns", declared), "table_name")
    df = df.withColumn("_doc", parsed)
    cols = [
        F.when(F.get("_declared", i), F.col("_doc").getField(n)).alias(n)
        for i, n in enumerate(names)
        if n != "_id"
    ]
    return df.select(
        "tenant",
        "database",
        "table_name",
        # The store key: equal to the body's _id for every document the store
        # wrote itself, and unique even when a copy repeats another's body.
        fold_ascii(F.col("doc_id")).alias("_id"),
        "doc_id",
        "columns",
        *keep,
        *cols,
    )


def _present_pairs(names: list[str]) -> Column:
    """``array<struct<k, v>>``: a class row's column names and values, without NULLs."""
    if not names:
        return F.array().cast("array<struct<k:string,v:string>>")
    return F.filter(F.array(*[F.struct(F.lit(n).alias("k"), F.col(n).alias("v")) for n in names]), lambda p: p["v"].isNotNull())


def present_values(names: list[str]) -> Column:
    """A class row's values by column name, without NULLs."""
    return F.map_from_entries(_present_pairs(names))


def long_rows(rows: DataFrame, names: list[str]) -> DataFrame:
    """(tenant, table_name, _id, column_name, value) for present, non-null values."""
    return rows.select(*KEY, F.explode(_present_pairs(names)).alias("p")).select(
        *KEY, F.col("p.k").alias("column_name"), F.col("p.v").alias("value")
    )


def wide_table(rows: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """One class table in its own shape: tenant, then its columns in order."""
    return rows.filter(F.col("table_name") == table_name).select("tenant", *columns)


def spatial_tables(rows: DataFrame) -> DataFrame:
    """Class tables with a column named exactly 'geometry' and a loaded row."""
    if "geometry" not in rows.columns:
        return rows.sparkSession.createDataFrame([], "tenant string, table_name string, n_rows bigint, n_with_geometry bigint")
    return (
        rows.filter(F.array_contains("columns", "geometry"))
        .groupBy("tenant", "table_name")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count("geometry").alias("n_with_geometry"))
    )
