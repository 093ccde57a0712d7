"""Ranks and scores against a plain version of their definition."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from doclayers.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_ranks(items, docs, k=10):
    counts = [(d, Counter(TERM.findall((t or "").translate(FOLD)))) for d, t in docs]
    counts = [(d, c) for d, c in counts if c]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    out = []
    for item, text in items:
        terms = set(TERM.findall((text or "").translate(FOLD)))
        scores = []
        for d, c in counts:
            m = 10 + 90 * c.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if c[t]
            )
            if score > 0 and d is not None:
                scores.append((-score, d))
        out += [(item, rank, d, -score) for rank, (score, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def found(spark, items, docs, **options):
    wanted = spark.createDataFrame(items, "item_id long, text string")
    held = spark.createDataFrame(docs, "doc_id long, text string, score string, item_id string").repartition(3)
    return sorted(tuple(r) for r in ranked_search.best_documents(wanted, held, **options).collect())


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_whole_tables(spark, data_dir, name):
    items, docs = (spark.read.parquet(f"{data_dir}/{name}/{t}.parquet") for t in ("benchmark", "documents"))
    wanted = plain_ranks([(r.item_id, r.text) for r in items.collect()], [(r.doc_id, r.text) for r in docs.collect()])
    assert sorted(tuple(r) for r in ranked_search.best_documents(items, docs).collect()) == wanted


def test_odd_rows(spark):
    """Ties, repeated ids, missing ids, texts without terms, and a long text."""
    items = [(1, "Red fox"), (2, None), (3, "?! ..."), (4, "zebra"), (5, "fox fox FOX"), (None, "blue"), (6, "naïve_42")]
    docs = [(9, "the red fox"), (3, "the red fox"), (3, "blue sky"), (None, "red red"), (4, ""), (5, None), (7, "NAÏVE naïve 42"), (8, "sky " * 300_000 + "fox")]
    docs = [(*d, "own", "own") for d in docs]
    rows = found(spark, [i for i in items if i[0]], docs, k=2)
    assert rows == plain_ranks([i for i in items if i[0]], [d[:2] for d in docs], k=2)
    assert [r[2] for r in rows if r[0] == 1] == [3, 9]
    assert found(spark, [(None, "blue")], docs)[0][:3] == (None, 1, 3)


def test_items_in_several_blocks_and_groups(spark, monkeypatch):
    draw = random.Random(2)
    words = [f"w{int(draw.paretovariate(0.6)) % 500}" for _ in range(20_000)]
    items = [(i, " ".join(draw.choices(words, k=12))) for i in range(150)]
    docs = [(i, " ".join(draw.choices(words, k=draw.randint(0, 60))), None, None) for i in range(700)]
    monkeypatch.setattr(ranked_search, "ITEM_CHARS", 3000)
    monkeypatch.setattr(ranked_search, "GROUP_TERMS", 60)
    monkeypatch.setattr(ranked_search, "CELLS", 60 * 100)
    assert found(spark, items, docs) == plain_ranks(items, [d[:2] for d in docs])


def test_more_tasks_than_workers(spark):
    """Each document ranks once, however many tasks a worker process runs."""
    docs = [(i, f"fox w{i % 7} " + "sky " * (i % 5)) for i in range(400)]
    items = [(1, "fox w3"), (2, "sky w5 w6")]
    wanted = spark.createDataFrame(items, "item_id long, text string")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")  # a task for each file
    try:
        held = spark.createDataFrame(docs, "doc_id long, text string").repartition(40)
        rows = sorted(tuple(r) for r in ranked_search.best_documents(wanted, held).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert rows == plain_ranks(items, docs)


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a", None, None)]) == []
    assert found(spark, [(1, "a")], []) == []


def test_bounds_leave_out_pairs_but_none_that_could_win():
    draw = np.random.default_rng(4)
    uses = (draw.random((40, 60)) < 0.1).astype(float)
    values = np.where(draw.random((900, 60)) < 0.05, draw.integers(1, 100, (900, 60)), 0).astype(float)
    values[::300] *= 5
    scores = values @ uses.T
    weakest = np.sort(scores, axis=0)[-10]
    alive = ranked_search.candidates(values, uses, weakest)
    assert alive[(scores >= weakest) & (scores > 0)].all()
    assert alive.mean() < 0.1
