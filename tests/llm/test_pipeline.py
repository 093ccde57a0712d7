"""All stages on a small table against plain Python; the documents are made up for the test."""

import random

import pytest

import corpus_pipeline
from doclayers.llm import decontaminate, near_dedup, quality

SCHEMA = "doc_id long, source string, text string, n_words long, kept boolean, _host string, _gone string, _hit string, size long"


def text(seed: int, n: int = 80) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(100_000)}" for _ in range(n))


ITEM = text(1000, 20)
TEXTS = {
    **{n: text(n) for n in range(1, 13)},
    13: text(1),  # an exact copy
    14: text(2) + " one more word",  # a near copy
    15: f"{text(15)} {ITEM} {text(16)}",  # holds a benchmark item
    16: "too short",
    17: "again and " * 60,
    18: "",
    19: None,
    20: text(20, 60_000),
}
KEPT = {*range(1, 13), 20}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, None if n == 5 else "a" if n < 16 or n == 20 else "b", t, -n, False, "h", "g", "x", n) for n, t in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture
def folder(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_stages_keep_clean_documents_with_their_columns(spark, docs, folder):
    own = {r.doc_id: r for r in docs.collect()}
    wanted = [set(range(1, 16)) | {20}, KEPT | {15}, KEPT]
    for (name, function), ids in zip(corpus_pipeline.STAGES, wanted):
        docs = function(spark, docs, folder)
        assert {r.doc_id: r for r in docs.collect()} == {n: own[n] for n in ids}, name
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    assert mixed.columns == docs.columns and all(r == own[r.doc_id] for r in mixed.collect())


def test_whole_pipeline(spark, folder):
    rows = sorted(corpus_pipeline.run(spark, folder).collect(), key=lambda r: r.start)
    assert rows and {r.doc_id for r in rows} <= KEPT
    at = 0
    for row in rows:
        assert row.start == at
        at += row.n_tokens


def test_filters_take_empty_tables_and_repeated_rows(docs):
    for keep in (quality.drop_failing, near_dedup.drop_near_duplicates, lambda d: decontaminate.drop_contaminated(d, d.limit(0).withColumnRenamed("doc_id", "item_id"))):
        assert keep(docs.limit(0)).count() == 0
        assert keep(docs.limit(0)).columns == docs.columns
    twice = docs.where("doc_id = 3").unionByName(docs.where("doc_id = 3"))
    assert quality.drop_failing(twice).count() == 2


def test_rows_without_an_id_are_kept_without_a_component(spark):
    rows = [(1, text(1)), (None, text(1)), (None, text(1))]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.component_id, r.kept) for r in found), key=str) == [(1, 1, True), (None, None, True), (None, None, True)]
