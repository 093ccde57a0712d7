"""Streaming upsert of exported revisions into a keyed table of current documents.

The stream keeps, per (database, doc_id), the winning revision seen so far in
Spark's state store (a streaming ``max`` over the revision rank), so late
older revisions and repeated rows change nothing. Every micro-batch writes
the keys whose winner it touched into its own folder of the table, replacing
that folder when a batch is replayed after a restart. Reading the table takes,
per key, the winner over all batches and leaves out winning tombstones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclayers.sources.couch import revision_rank

DOC_SCHEMA = (
    "doc_id string, database string, rev string, seq bigint, deleted boolean, "
    "exported_at timestamp, raw string"
)


def winners_stream(source: DataFrame) -> DataFrame:
    return source.groupBy("database", "doc_id").agg(F.max(revision_rank(source)).alias("w"))


def _upsert_batch(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.select(
                "database", "doc_id",
                F.col("w.gen").alias("gen"), F.col("w.rev").alias("rev"), F.col("w.seq").alias("seq"),
                F.col("w.deleted").alias("deleted"), F.col("w.raw").alias("raw"),
            )
            .write.mode("overwrite")
            .parquet(f"{table_dir}/batch={batch_id}")
        )

    return write


def start_sync(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
):
    """Start the upsert stream from Parquet exports in ``source_dir``."""
    src = (
        spark.readStream.schema(DOC_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    w = (
        winners_stream(src)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_upsert_batch(table_dir))
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current documents of the keyed table: (database, doc_id, rev, seq, raw)."""
    t = spark.read.parquet(table_dir)
    best = t.groupBy("database", "doc_id").agg(
        F.max(F.struct("gen", "rev", "seq", "deleted", "raw")).alias("w")
    )
    return best.filter(~F.col("w.deleted")).select(
        "database", "doc_id", F.col("w.rev").alias("rev"), F.col("w.seq").alias("seq"), F.col("w.raw").alias("raw")
    )
