"""Where a refresh writes: run folders, published views and audit tables.

Each attempt writes into a new folder. Readers use one view per object. All
objects of a tenant select from one view of that tenant, which names the datasets
they are in. Replacing it switches the tenant's readers at once and leaves other
tenants alone, so nobody ever sees a half-written run.
"""

from __future__ import annotations

import hashlib
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def default_output_root(spark: SparkSession) -> str:
    """The session's warehouse folder, where tables of the session go."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/doclayers"


def write_dataset(df: DataFrame, path: str, partition_by=("tenant",), order=(), dealt: bool = False) -> DataFrame:
    """Replace the dataset at ``path`` and read it back, which also works without any rows.

    Rows are range-partitioned on the partition columns and ``order`` first,
    so each task writes a contiguous run of partitions (few files), and a
    large partition is split over several tasks by the ``order`` columns.
    Numbered rows are ``dealt`` out that way already and move no more.
    """
    keys = [*partition_by, *order]
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out = df if dealt or not keys else df.repartitionByRange(n, *keys)
    out = out.sortWithinPartitions(*keys) if keys else out
    out.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_dataset(df: DataFrame, path: str, partition_by=()) -> None:
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_dataset(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The dataset at ``path``, or an empty one if nothing was written there yet."""
    try:
        return spark.read.schema(ddl).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ddl)


RUNS_DATABASE, TABLES_DATABASE = "doclayers_runs", "doclayers"
VIEWS_AT_ONCE = 8
#: Properties of catalog entries: the datasets that a view reads, by kind, and when a dataset was replaced.
READS, REPLACED = "doclayers.reads.", "doclayers.replaced"

#: Per dataset, the columns of its rows that all published objects share.
SHARED = {
    "tables": {"object_name": "table_name", "doc_id": "_id", "fields": "fields"},
    "layers": {"object_name": "view_name", "row_id": "gid1", "doc_id": "_id", "designation": "designation", "geom": "geom", "fields": "attributes"},
    "children": {"object_name": "view_name", "row_id": "gid", "doc_id": "_id", "position": "position", "fields": "element"},
    "grandchildren": {"object_name": "view_name", "row_id": "gid", "parent_id": "parent_id", "position": "position", "fields": "element"},
}
TYPES = {
    "object_name": "string", "row_id": "bigint", "doc_id": "string", "parent_id": "string", "position": "int",
    "designation": "string", "geom": "binary", "fields": "map<string,string>",
}

#: Where a published column comes from, if not from the object's own fields.
ROW_COLUMNS = {
    "tables": {"_id": "doc_id"},
    "layers": {"gid1": "row_id", "_id": "doc_id", "designation": "designation", "geom": "geom"},
    "children": {"gid": "row_id", "_id": "doc_id", "position": "position"},
    "grandchildren": {"gid": "row_id", "position": "position"},
}


def current_view(schema: str) -> str:
    """The view that names the datasets which a tenant's objects are read from."""
    return f"{RUNS_DATABASE}.{_name(schema)}"


def _datasets_of(spark: SparkSession, view: str) -> dict[str, str]:
    """The dataset tables that a view reads, by kind."""
    if not spark.catalog.tableExists(view):
        return {}
    properties = spark.sql(f"SHOW TBLPROPERTIES {view}").collect()
    return {p["key"].removeprefix(READS): p["value"] for p in properties if p["key"].startswith(READS)}


def _reads(datasets: dict[str, str]) -> str:
    return ", ".join(f"{_text(READS + kind)} = {_text(table)}" for kind, table in datasets.items())


def _rows_of(tenant: str, datasets: dict[str, str]) -> str:
    """SQL for one tenant's rows in all datasets, one per row of a published object."""
    parts = []
    for kind, table in datasets.items():
        shared = {name: _name(column) for name, column in SHARED[kind].items()}
        columns = ", ".join(f"CAST({shared.get(name, 'NULL')} AS {kind_of}) AS {name}" for name, kind_of in TYPES.items())
        parts.append(f"SELECT {_text(kind)} AS dataset, {columns} FROM {table} WHERE tenant = {_text(tenant)}")
    return " UNION ALL ".join(parts)


def publish(spark: SparkSession, tenants: dict[str, str], objects: list, written: dict[str, DataFrame], run_dir: str) -> None:
    """Describes every object to readers, then switches tenant after tenant to the datasets ``written`` in ``run_dir``.

    ``tenants`` are names by schema. ``objects`` are rows ``(schema_name,
    object_name, dataset, columns, comment)``. Kinds of datasets that the run didn't
    write stay as they are. An object that a run no longer has keeps its view, which
    is then empty, until ``drop_outdated_views``. Columns new in this run read as
    NULL until the switch.
    """
    new = {
        kind: register_dataset(spark, f"{run_dir}/{kind}", rows.schema, ("tenant", SHARED[kind]["object_name"])) for kind, rows in written.items()
    }
    held = {schema: _datasets_of(spark, current_view(schema)) for schema in tenants}
    for schema, tenant in tenants.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_name(schema)}")
        if not held[schema]:
            spark.sql(f"CREATE VIEW IF NOT EXISTS {current_view(schema)} TBLPROPERTIES ({_reads(new)}) AS {_rows_of(tenant, new)}")

    def describe(o) -> None:
        named = ROW_COLUMNS[o["dataset"]]
        if o["dataset"] == "grandchildren":
            named = named | {c: "parent_id" for c in o["columns"][1:2]}
        columns = ", ".join(f"{named.get(c) or f'fields[{_text(c)}]'} AS {_name(c)}" for c in dict.fromkeys(o["columns"]))
        spark.sql(
            f"CREATE OR REPLACE VIEW {_name(o['schema_name'])}.{_name(o['object_name'])} COMMENT {_text(o['comment'] or '')} AS "
            f"SELECT {columns} FROM {current_view(o['schema_name'])} WHERE dataset = {_text(o['dataset'])} AND object_name = {_text(o['object_name'])}"
        )

    # Most of the time goes into checking each view, which the session does for several at once.
    with ThreadPoolExecutor(VIEWS_AT_ONCE) as pool:
        list(pool.map(describe, objects))
    for schema, tenant in tenants.items():
        reads = held[schema] | new
        spark.sql(f"CREATE OR REPLACE VIEW {current_view(schema)} TBLPROPERTIES ({_reads(reads)}) AS {_rows_of(tenant, reads)}")


def retire_replaced_datasets(spark: SparkSession, waiting_seconds: float = 86_400) -> list[str]:
    """Takes datasets out of the catalog that no view has read for so long; returns their folders.

    A dataset found unread for the first time is marked with the time, so readers
    that started before a switch can finish. The files stay where they are: whoever
    owns the storage removes the returned folders.
    """
    read = set()
    for database in (RUNS_DATABASE, TABLES_DATABASE):
        if spark.catalog.databaseExists(database):
            for view in spark.sql(f"SHOW VIEWS IN {database}").where("NOT isTemporary").collect():
                read |= set(_datasets_of(spark, f"{database}.{_name(view['viewName'])}").values())
    if not spark.catalog.databaseExists(RUNS_DATABASE):
        return []
    retired = []
    for row in spark.sql(f"SHOW TABLES IN {RUNS_DATABASE} LIKE 'ds_*'").where("NOT isTemporary").collect():
        table = f"`{RUNS_DATABASE}`.`{row['tableName']}`"
        since = {p["key"]: p["value"] for p in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}.get(REPLACED)
        if table in read:
            if since:
                spark.sql(f"ALTER TABLE {table} UNSET TBLPROPERTIES ({_text(REPLACED)})")
            continue
        if since is None:
            since = str(time.time())
            spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({_text(REPLACED)} = {_text(since)})")
        if time.time() - float(since) >= waiting_seconds:
            details = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
            spark.sql(f"DROP TABLE {table}")
            retired.append(details["Location"])
    return sorted(retired)


def drop_outdated_views(spark: SparkSession, schemas: list[str], produced: set[tuple[str, str]]) -> None:
    """Drops the layer and nested views (``v_...``) of tenant schemas that are not among ``produced``."""
    known = {(schema.lower(), name.lower()) for schema, name in produced}
    for schema in schemas:
        for view in spark.sql(f"SHOW VIEWS IN {_name(schema)} LIKE 'v_*'").collect():
            if not view["isTemporary"] and (schema.lower(), view["viewName"]) not in known:
                spark.sql(f"DROP VIEW {_name(schema)}.{_name(view['viewName'])}")


def publish_table(spark: SparkSession, name: str, path: str, schema, partition_by) -> None:
    """Switches the readers of ``doclayers.<name>`` to a written dataset."""
    table = register_dataset(spark, path, schema, partition_by)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {TABLES_DATABASE}")
    spark.sql(f"CREATE OR REPLACE VIEW {TABLES_DATABASE}.{_name(name)} TBLPROPERTIES ({_reads({name: table})}) AS SELECT * FROM {table}")


def register_dataset(spark: SparkSession, path: str, schema, partition_by) -> str:
    """Registers a written dataset as an external catalog table."""
    table = f"`{RUNS_DATABASE}`.`ds_{_digest(path)}`"
    columns = ", ".join(f"{_name(f.name)} {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{RUNS_DATABASE}`")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
        f"PARTITIONED BY ({', '.join(map(_name, partition_by))}) LOCATION {_text(path)}"
    )
    # The catalog tracks partitions: register the written ones in one listing.
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return table


def _digest(path: str) -> str:
    return hashlib.sha1(path.encode()).hexdigest()[:16]


def _name(s: str) -> str:
    return "`" + s.replace("`", "``") + "`"


def _text(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"
