"""Column profiles: which columns are empty, scalar or nested, per tenant.

Profiling is one aggregation over the wide class rows, grouped by (tenant,
table), and another over the few columns that hold arrays. Partial aggregation
shrinks each task's rows to one per table before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doclayers.functions.json import is_nested_value
from doclayers.operators.ingest import long_rows
from doclayers.staging import stage

#: Columns whose values are looked at in one pass.
COLUMNS_AT_ONCE = 24
PROFILE_COLS = ("tenant", "object_name", "level", "column_name", "n_values", "role")


def role(n_values, nested):
    return F.when(n_values == 0, "empty").when(nested, "nested").otherwise("scalar")


def nested_columns(profiles0: DataFrame) -> list[str]:
    """The names of columns that are nested in some table: a part of the model's."""
    return [r["column_name"] for r in profiles0.filter("role = 'nested'").select("column_name").distinct().collect()]


def declared_columns(class_columns: DataFrame, spatial: DataFrame) -> DataFrame:
    """(tenant, table_name, column_name) declared by each spatial table."""
    return spatial.join(class_columns, "table_name").select("tenant", "table_name", F.explode("columns").alias("column_name"))


def table_profiles(rows: DataFrame, names: list[str], declared: DataFrame) -> DataFrame:
    """Level-0 profile of each declared column of each spatial table.

    Each row gives the numbers of its filled columns, and these are counted. Only
    columns in which some value may open an array are read again to tell arrays of
    objects from others.
    Declared columns without a value are 'empty'.
    """
    key = ["tenant", "table_name"]
    tables = F.broadcast(declared.select(*key).distinct())

    def mark(i: int) -> Column:
        # White space, which sorts before "!", may stand before the bracket.
        opened = F.col(names[i]).startswith("[") | (F.col(names[i]) < "!")
        return F.when(F.col(names[i]).isNotNull(), F.when(opened, 2 * i + 1).otherwise(2 * i))

    def marks(numbers: range) -> DataFrame:
        return rows.select(*key, F.explode(F.array_compact(F.array(*map(mark, numbers)))).alias("mark"))

    # The JVM compiles no method that handles all columns of a model, so some are read at a time.
    parts = [marks(range(i, min(i + COLUMNS_AT_ONCE, len(names)))) for i in range(0, len(names), COLUMNS_AT_ONCE)]
    counted = reduce(DataFrame.unionAll, parts).groupBy(*key, "mark").agg(F.count(F.lit(1)).alias("n"))
    column = F.get(F.array(*map(F.lit, names)), F.shiftright("mark", 1))
    per_column = counted.groupBy(*key, column.alias("column_name")).agg(F.sum("n").alias("n"), F.max(F.col("mark") % 2 == 1).alias("opened"))
    counts = stage(per_column.join(tables, key, "left_semi"), "counts")
    # A part of the model's column names.
    opened = [r["column_name"] for r in counts.filter("opened").select("column_name").distinct().collect()]
    nested = long_rows(rows.join(tables, key, "left_semi"), opened).groupBy(*key, "column_name").agg(F.bool_or(is_nested_value(F.col("value"))).alias("x"))
    stats = counts.drop("opened").join(nested, [*key, "column_name"], "left")
    j = declared.join(stats, ["tenant", "table_name", "column_name"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return j.select(
        "tenant",
        F.col("table_name").alias("object_name"),
        F.lit(0).alias("level"),
        "column_name",
        n.alias("n_values"),
        role(n, F.coalesce(F.col("x"), F.lit(False))).alias("role"),
    )


def sample_values(long: DataFrame, profiles0: DataFrame) -> DataFrame:
    """Value of each populated column in the row with the smallest _id."""
    populated = profiles0.filter(F.col("role") != "empty").select(
        "tenant", F.col("object_name").alias("table_name"), "column_name"
    )
    s = long.join(F.broadcast(populated), ["tenant", "table_name", "column_name"], "left_semi")
    return s.groupBy("tenant", "table_name", "column_name").agg(
        F.min(F.struct(F.col("_id").alias("i"), F.col("value").alias("v"))).alias("s")
    ).select("tenant", "table_name", "column_name", F.col("s.i").alias("sample_id"), F.col("s.v").alias("sample_value"))
