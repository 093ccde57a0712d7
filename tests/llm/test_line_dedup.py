"""An index that documents were added to and removed from, against a fresh one."""

import pytest

from doclayers.llm import line_dedup, queries
from doclayers.llm.line_dedup import CuckooFilter


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with lines that 60, 12 and 1 of them hold."""
    rows = [(i, f"A line that every document holds\nA line that some documents hold {i % 5}\nA line of its own {i:09d}") for i in range(60)]
    return spark.createDataFrame(rows, "doc_id long, text string")


def references(index):
    rows = [(bytes(r.key), r.doc) for r in index.references.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def check_same(index, fresh, docs):
    assert references(index) == references(fresh)
    keys = {key for key, _ in references(index)}
    filters = [CuckooFilter(bytes(r.filter)) for r in index.filters.collect()]
    assert all(any(key in f for f in filters) for key in keys)
    assert sum(mark != 0 for f in filters for table in f.tables for mark in table) == len(keys)
    cleaned = [sorted(line_dedup.drop_repeated_lines(docs, i).collect()) for i in (index, fresh)]
    assert cleaned[0] == cleaned[1]


def test_added_documents(docs):
    index = line_dedup.new_index(docs.where("doc_id < 20"))
    index = line_dedup.add_documents(index, docs.where("doc_id >= 15"))
    check_same(index, line_dedup.new_index(docs), docs)


def test_removed_documents(docs):
    index = line_dedup.remove_documents(line_dedup.new_index(docs), docs.where("doc_id >= 3").select("doc_id"))
    left = docs.where("doc_id < 3")
    check_same(index, line_dedup.new_index(left), left)


def test_the_query_adds_documents_to_its_index(spark, docs, tmp_path, monkeypatch):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    added, add = [], line_dedup.add_documents
    monkeypatch.setattr(line_dedup, "add_documents", lambda index, more: added.append(more.count()) or add(index, more))
    rows = queries.line_deduplicated_documents(spark, str(tmp_path)).collect()
    assert added and 0 < added[0] < 60
    assert {r.doc_id: r.n_dropped for r in rows} == {i: (i < 59) + (i < 55) for i in range(60)}
