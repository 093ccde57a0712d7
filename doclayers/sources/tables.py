"""Readers for the input tables, one Parquet dataset per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "couch_docs",
    "model_files",
    "lookup_values",
    "lookup_mapping",
    "tenant_registry",
    "target_catalog",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass
class Inputs:
    """The tables a refresh reads, loaded lazily from one folder."""

    couch_docs: DataFrame
    model_files: DataFrame
    lookup_values: DataFrame
    lookup_mapping: DataFrame
    tenant_registry: DataFrame
    target_catalog: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "Inputs":
        return cls(**{t: read_table(spark, base_dir, t) for t in INPUT_TABLES})
