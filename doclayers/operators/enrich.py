"""Lookups, layer columns and the asset hierarchy.

Coded values '<RefTable>:<code>' are replaced by 'abbr:label' from shared
lookup tables; objects are tied to their levee system through section and
levee, and their designation is prefixed by the system's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclayers import config
from doclayers.config import DEFAULT, Settings
from doclayers.functions.text import fold_ascii, ref_code, strip_last


def lookup_bindings(profiles0: DataFrame, mapping: DataFrame) -> DataFrame:
    """(tenant, table_name, column_name, ref_table) for scalar coded columns."""
    scalar = profiles0.filter(F.col("role") == "scalar").select(
        "tenant", F.col("object_name").alias("table_name"), "column_name"
    )
    m = mapping.select(
        fold_ascii(F.col("class_name")).alias("table_name"),
        fold_ascii(F.col("attribute")).alias("column_name"),
        "ref_table",
    ).distinct()
    return scalar.join(F.broadcast(m), ["table_name", "column_name"]).select(
        "tenant", "table_name", "column_name", "ref_table"
    ).distinct()


def decoded_value(abbr, label):
    return F.concat(abbr, F.lit(":"), label)


def decoded_lookup_values(long: DataFrame, bindings: DataFrame, lookups: DataFrame) -> DataFrame:
    vals = long.join(F.broadcast(bindings), ["tenant", "table_name", "column_name"]).select(
        "tenant", "table_name", "_id", "column_name", "ref_table", "value",
        ref_code(F.col("value")).alias("code"),
        strip_last(F.col("column_name"), 2).alias("output_name"),
    )
    lk = lookups.select("ref_table", "code", decoded_value(F.col("abbr"), F.col("label")).alias("decoded"))
    return vals.join(lk, ["ref_table", "code"], "left").select(
        "tenant", "table_name", "_id", "column_name", "output_name", "code", "decoded"
    )


def layer_columns(profiles0: DataFrame, bindings: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Scalar attribute columns a layer carries, coded ones renamed for labels."""
    excluded = list(config.LAYER_OWN_COLUMNS) + list(settings.technical_columns)
    cols = profiles0.filter((F.col("role") == "scalar") & ~F.col("column_name").isin(*excluded)).select(
        "tenant", F.col("object_name").alias("table_name"), "column_name"
    )
    bound = bindings.select("tenant", "table_name", "column_name", F.lit(True).alias("decoded")).distinct()
    out = cols.join(bound, ["tenant", "table_name", "column_name"], "left").select(
        "tenant", "table_name", "column_name",
        F.coalesce(F.col("decoded"), F.lit(False)).alias("decoded"),
    )
    return out.withColumn(
        "output_name", F.when(F.col("decoded"), strip_last(F.col("column_name"), 2)).otherwise(F.col("column_name"))
    ).select("tenant", "table_name", "column_name", "output_name", "decoded")


def hierarchy_tables(profiles0: DataFrame) -> DataFrame:
    """Spatial tables, other than sections, whose designation and linearid are populated."""
    filled = profiles0.filter(
        F.col("column_name").isin("designation", config.SECTION_KEY) & (F.col("role") != "empty")
    )
    return (
        filled.groupBy("tenant", F.col("object_name").alias("table_name"))
        .agg(F.count_distinct("column_name").alias("n"))
        .filter((F.col("n") == 2) & (F.col("table_name") != config.SECTION_TABLE))
        .select("tenant", "table_name")
    )


def section_chain(rows: DataFrame) -> DataFrame:
    """(tenant, section_id, levee_id, system_id, system_designation).

    Resolved on the dimension tables first, so the large object side joins
    once, on its section id.
    """
    def pick(table, *cols):
        present = [c if c in rows.columns else F.lit(None).cast("string").alias(c) for c in cols]
        return rows.filter(F.col("table_name") == table).select("tenant", "_id", *present)

    sections = pick(config.SECTION_TABLE, config.LEVEE_KEY).select(
        "tenant", F.col("_id").alias("section_id"), F.col(config.LEVEE_KEY).alias("levee_id")
    )
    levees = pick(config.LEVEE_TABLE, config.SYSTEM_KEY).select(
        "tenant", F.col("_id").alias("levee_id"), F.col(config.SYSTEM_KEY).alias("system_id")
    )
    systems = pick(config.SYSTEM_TABLE, "designation").select(
        "tenant", F.col("_id").alias("system_id"), F.col("designation").alias("system_designation")
    )
    return sections.join(levees, ["tenant", "levee_id"]).join(systems, ["tenant", "system_id"])


def qualified_designations(rows: DataFrame, profiles0: DataFrame) -> DataFrame:
    objs = rows.join(F.broadcast(hierarchy_tables(profiles0)), ["tenant", "table_name"]).select(
        "tenant", "table_name", "_id", F.col(config.SECTION_KEY).alias("section_id"), "designation"
    )
    chain = section_chain(rows)
    return objs.join(chain, ["tenant", "section_id"]).select(
        "tenant", "table_name", "_id", "section_id", "levee_id", "system_id",
        F.concat(F.coalesce(F.col("system_designation"), F.col("tenant")), F.lit(" "), F.col("designation")).alias(
            "designation"
        ),
        "system_designation",
    )


def orphan_objects(rows: DataFrame, profiles0: DataFrame) -> DataFrame:
    """Objects the hierarchy join drops, with the first broken link."""
    def pick(table, key):
        c = F.col(key) if key in rows.columns else F.lit(None).cast("string")
        return rows.filter(F.col("table_name") == table).select("tenant", "_id", c.alias(key))

    objs = rows.join(F.broadcast(hierarchy_tables(profiles0)), ["tenant", "table_name"]).select(
        "tenant", "table_name", "_id", F.col(config.SECTION_KEY).alias("sid")
    )
    sec = pick(config.SECTION_TABLE, config.LEVEE_KEY).select(
        "tenant", F.col("_id").alias("sid"), F.col(config.LEVEE_KEY).alias("lid"), F.lit(True).alias("has_s")
    )
    lev = pick(config.LEVEE_TABLE, config.SYSTEM_KEY).select(
        "tenant", F.col("_id").alias("lid"), F.col(config.SYSTEM_KEY).alias("yid"), F.lit(True).alias("has_l")
    )
    sysm = rows.filter(F.col("table_name") == config.SYSTEM_TABLE).select(
        "tenant", F.col("_id").alias("yid"), F.lit(True).alias("has_y")
    )
    chain = sec.join(lev, ["tenant", "lid"], "left").join(sysm, ["tenant", "yid"], "left")
    j = objs.join(chain, ["tenant", "sid"], "left")
    reason = (
        F.when(F.col("sid").isNull(), "no_linearid")
        .when(F.col("has_s").isNull(), "no_section")
        .when(F.col("has_l").isNull(), "no_levee")
        .when(F.col("has_y").isNull(), "no_system")
    )
    return j.select("tenant", "table_name", "_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def duplicate_lookup_codes(lookups: DataFrame) -> DataFrame:
    return (
        lookups.groupBy("ref_table", "code")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_list("label")).alias("labels"))
        .filter(F.col("n_rows") > 1)
    )


# Reference SQL (DuckDB) for duplicate_lookup_codes.
DUPLICATE_LOOKUP_CODES_SQL = """
SELECT ref_table, code, count(*) AS n_rows, list_sort(list(label)) AS labels
FROM lookup_values GROUP BY ref_table, code HAVING count(*) > 1
"""
