"""Benchmark items inside training documents.

Containment search with size-partitioned MinHash sketches. A document holds an
item if it has at least ``threshold`` of the item's distinct word shingles,
wherever they stand. Items are partitioned by shingle count into powers of two.
In each partition an item's sketch is its smallest shingle hashes, one more than
a match may miss in the partition's largest item: whatever a matching document
lacks, at least one sketch hash is left in it. So the search for short items in
long documents loses no match, and exact containment is counted for candidates
only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doclayers.staging import broadcast_if_small, stage
from doclayers.llm.words import shingle_rows, unused_name


def item_sketches(shingles: DataFrame, threshold: float) -> DataFrame:
    """``(shingle, item)`` of each item's sketch, from its distinct shingles ``(item, n, shingle)``."""
    largest = F.pow(F.lit(2), F.floor(F.log2("n")) + 1) - 1
    length = F.floor(largest - F.ceil(largest * threshold - 1e-9)) + 1
    rank = F.row_number().over(Window.partitionBy("item").orderBy("shingle"))
    return shingles.withColumn("_rank", rank).where(F.col("_rank") <= length).select("shingle", "item")


def find_items(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    n: int = 5,
    threshold: float = 0.75,
) -> DataFrame:
    """``(doc_id, item_id, n_shingles, n_found, containment)`` of every match.

    Rows that share an id, NULL included, count as one document or one item.
    Texts that are NULL, empty or shorter than ``n`` words match nothing: a few
    words name no passage. Other columns are ignored.
    """
    parts = shingle_rows(items.select(F.col(item_id).alias("item"), F.col(text).alias("text")), ["item"], "text", n)
    sets = parts.select("item", "shingle").distinct()
    counted = stage(sets.withColumn("n", F.count("*").over(Window.partitionBy("item"))), "items")
    sketches = stage(item_sketches(counted, threshold), "sketches")
    highest = sketches.agg(F.max("shingle")).first()[0]
    if highest is None:
        highest = -(2**63)

    own = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    candidates = stage(
        shingle_rows(own, ["doc"], "text", n)
        .where(F.col("shingle") <= F.lit(highest))
        .join(sketches, "shingle")
        .select("doc", "item")
        .distinct(),
        "candidates",
    )
    hit = broadcast_if_small(stage(candidates.select(F.col("doc").alias("_doc")).distinct(), "near"))
    near = own.join(hit, F.col("doc").eqNullSafe(F.col("_doc")), "left_semi")
    found = (
        shingle_rows(near, ["doc"], "text", n)
        .join(counted, "shingle")
        .groupBy("doc", "item", "n")
        .agg(F.count_distinct("shingle").alias("found"))
    )
    return found.where(F.col("found") >= F.col("n") * F.lit(threshold)).select(
        F.col("doc").alias(doc_id),
        F.col("item").alias(item_id),
        F.col("n").alias("n_shingles"),
        F.col("found").alias("n_found"),
        (F.col("found") / F.col("n")).alias("containment"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """The documents that hold no item, with all their columns."""
    key = unused_name(docs, "_hit")
    hit = find_items(docs, items, doc_id=doc_id, **options).select(F.col(doc_id).alias(key)).distinct()
    hit = broadcast_if_small(stage(hit, "hit"))
    return docs.join(hit, F.col(doc_id).eqNullSafe(F.col(key)), "left_anti")
