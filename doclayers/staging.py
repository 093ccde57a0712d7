"""Intermediate tables and files in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from doclayers.session import checkpoint_dir


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``.

    Without that setting a temporary folder serves, but only where driver and
    executors are one process; a cluster needs a shared folder.
    """
    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="doclayers-"))
        base = checkpoint_dir(spark)
    return base.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name not used before, in the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Writes ``df`` to the shared folder and reads it back.

    This cuts the lineage, survives lost executors, and lets the planner see
    the true size of what it joins next.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(ids: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """A stored table of numbers, marked for broadcast if its row count allows it.

    Two million rows take some tens of megabytes on each executor. Longer
    tables, and those with values of unknown length, are left to the planner.
    """
    fixed = all(isinstance(f.dataType, T.NumericType) for f in ids.schema)
    return F.broadcast(ids) if fixed and ids.count() <= max_rows else ids
