"""From raw documents to token files: filter, deduplicate, decontaminate, mix, tokenize.

Every stage takes ``(spark, docs, sf_dir)`` and works on what the stage before it
kept. All but the last return documents with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doclayers.llm import decontaminate, mixing, near_dedup, quality, token_store
from doclayers.llm.queries import tokenizer_path
from doclayers.sources.tables import read_table
from doclayers.staging import new_folder, stage


def pass_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the rules or come from failing hosts."""
    return quality.drop_failing(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate component."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or thins out documents until each source has its share of words."""
    return mixing.mix_documents(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the token files and returns each document's place in them."""
    files = token_store.write_token_files(docs, new_folder(spark, "token-ids"), tokenizer_path())
    return token_store.read_token_files(files, with_ids=False)


STAGES = [
    ("quality rules", pass_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_items),
    ("source mix", mix_sources),
    ("token files", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; each result is stored before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
