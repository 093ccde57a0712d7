"""The operators applied to whole tables of a folder, one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclayers.llm import (
    decontaminate,
    license_scan,
    line_dedup,
    mixing,
    near_dedup,
    quality,
    ranked_search,
    simhash,
    token_counts,
    token_store,
    url_filter,
    warc,
)
from doclayers.sources.tables import read_table
from doclayers.staging import new_folder, stage

#: Example policy: the longest rule that fits a URL decides.
URL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def tokenizer_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of documents and the benchmark items they hold."""
    return decontaminate.find_items(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page as read back from the WARC archives it was written to."""
    files = warc.write_archives(read_table(spark, sf_dir, "pages"), new_folder(spark, "warc"))
    records = warc.read_archives(files, payloads=False).where("gap IS NULL")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def judged_urls(spark: SparkSession, sf_dir: str, redirects: DataFrame | None = None) -> DataFrame:
    """Allow or block for every page's URL; ``redirects (from_url, to_url)`` add to the links in the pages."""
    pages = read_table(spark, sf_dir, "pages")
    links = url_filter.page_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects)
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.judge_urls(pages.select("page_id", "url"), rules, links).select("page_id", "host", "path", "rule", "verdict")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    docs = read_table(spark, sf_dir, "documents")
    sizes = stage(docs.select("doc_id", "source", mixing.document_size(F.col("text")).alias("size")), "sizes")
    taken = mixing.repetitions(sizes, mixing.source_rates(sizes))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_dedup.near_duplicates(read_table(spark, sf_dir, "documents"))


def line_deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines every document loses to others, and the digest of what is left."""
    docs = read_table(spark, sf_dir, "documents")
    later = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1  # the index grows by these, as it does when documents arrive
    index = line_dedup.add_documents(line_dedup.new_index(docs.where(~later)), docs.where(later))
    cleaned = line_dedup.drop_repeated_lines(docs, index)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence labels of every document."""
    return license_scan.scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return quality.judge(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "host_rate", "kept"
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document."""
    return token_counts.count_tokens(read_table(spark, sf_dir, "documents"), tokenizer_path())


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in the token files, as read back from them."""
    docs = read_table(spark, sf_dir, "documents")
    files = token_store.write_token_files(docs, new_folder(spark, "token-ids"), tokenizer_path())
    return token_store.read_token_files(files, with_ids=False)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint of every document and the component of those with nearly equal ones."""
    return simhash.similar_documents(read_table(spark, sf_dir, "documents"))


def best_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.best_documents(read_table(spark, sf_dir, "benchmark"), read_table(spark, sf_dir, "documents"))
