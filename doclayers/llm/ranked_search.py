"""The best documents for each of a set of items, ranked by the terms they share.

Rare terms weigh more, repeated ones add less each time, and long documents count
less. All scores are whole numbers, so every run gives the same ranks.

The search is a dual-tree search. Items and documents both form hierarchies whose
nodes hold, for every term, the greatest value below them. The product of two nodes
bounds the score of every item under the one with every document under the other.
Where it stays below the weakest of the items' kth best scores so far, the whole
batch of pairs is left out; nothing that could be among the best k is.

Documents are read once to list the terms that items use, and that list is read to
search. Each task keeps the best k of its documents for each item.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from doclayers.llm.words import pieces
from doclayers.staging import stage

#: Characters of items that are searched for together; more items take several passes over the documents.
ITEM_CHARS = 4_000_000
#: Children of a node, and the levels of both hierarchies above items and documents.
FAN_OUT, LEVELS = 8, 3
#: Items and terms under one root, and the numbers held for the documents that meet it.
GROUP_ITEMS, GROUP_TERMS, CELLS = FAN_OUT**2, 4096, 1 << 22

#: Digits, letters and all bytes beyond ASCII stay, A to Z in lower case; the rest separates terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def count_terms(text: str | None) -> Counter:
    """How often each term occurs in a whole text."""
    found = Counter()
    for piece in pieces((text or "").encode().translate(_TERM_BYTES)):
        found.update(piece.split())
    return found


@dataclass
class Group:
    """Items under one root: their numbers, the terms they use and which item uses which."""

    items: np.ndarray
    terms: np.ndarray
    uses: np.ndarray


def group_items(items: list[np.ndarray], rarity: np.ndarray) -> list[Group]:
    """Items in groups, those with the same rarest term side by side."""
    order = sorted((i for i, terms in enumerate(items) if len(terms)), key=lambda i: int(items[i][np.argmin(rarity[items[i]])]))
    groups, now, terms = [], [], set()
    for i in [*order, None]:
        if now and (i is None or len(now) == GROUP_ITEMS or len(terms | set(items[i].tolist())) > GROUP_TERMS):
            columns = np.array(sorted(terms))
            uses = np.zeros((len(now), len(columns)))
            for row, item in enumerate(now):
                uses[row, np.searchsorted(columns, items[item])] = 1
            groups.append(Group(np.array(now), columns, uses))
            now, terms = [], set()
        if i is not None:
            now.append(i)
            terms |= set(items[i].tolist())
    return groups


def _parents(nodes: np.ndarray, merge=np.maximum) -> np.ndarray:
    return merge.reduceat(nodes, np.arange(0, len(nodes), FAN_OUT), axis=0)


def candidates(values: np.ndarray, uses: np.ndarray, weakest: np.ndarray) -> np.ndarray:
    """Which documents (rows) may be among the best for which items (columns).

    ``values`` has what each term adds to a document's score, ``uses`` a 1 for the
    terms of an item, ``weakest`` the score that an item's documents have to reach.
    """
    documents, items, scores = [values], [uses], [weakest]
    for _ in range(LEVELS):
        documents.append(_parents(documents[-1]))
        items.append(_parents(items[-1]))
        scores.append(_parents(scores[-1], np.minimum))
    alive = np.ones((len(documents[-1]), len(items[-1])), bool)
    for level in range(LEVELS, -1, -1):
        rows = np.flatnonzero(alive.any(axis=1))
        # The sums are exact below 2^53; the margin covers rounding beyond.
        bounds = documents[level][rows] @ items[level].T * (1 + 1e-9)
        alive[rows] &= (bounds > 0) & (bounds >= scores[level])
        if level:
            below = len(documents[level - 1]), len(items[level - 1])
            alive = alive.repeat(FAN_OUT, axis=0)[: below[0]].repeat(FAN_OUT, axis=1)[:, : below[1]]
    return alive


class Search:
    """The best ``k`` documents of a task for each item; every task needs its own."""

    def __init__(self, groups: list[Group], weights: np.ndarray, n_docs: int, n_terms: int, k: int):
        self.groups, self.weights, self.n_docs, self.n_terms, self.k = groups, weights, n_docs, n_terms, k
        self.rarity = weights.max(initial=0) - weights
        self.best = {int(i): [] for g in groups for i in g.items}

    def add(self, ids: list, lengths: np.ndarray, starts: np.ndarray, terms: np.ndarray, times: np.ndarray) -> None:
        """Documents as lists of terms; those of document ``i`` are at ``starts[i]`` to ``starts[i + 1]``."""
        held = np.diff(starts)
        length = 100 - 90 + 90 * lengths * self.n_docs // self.n_terms
        value = self.weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * np.repeat(length, held)))
        # Documents with the same rarest term lie side by side, so that their nodes have few high values.
        rarest = np.minimum.reduceat(self.rarity[terms] * len(self.weights) + terms, starts[:-1])
        place = np.empty(len(ids), np.int64)
        order = np.argsort(rarest, kind="stable")
        place[order] = np.arange(len(ids))
        row = np.repeat(place, held)
        column_of = np.full(len(self.weights), -1)
        for group in self.groups:
            column_of[group.terms] = np.arange(len(group.terms))
            column = column_of[terms]
            column_of[group.terms] = -1
            used = column >= 0
            r, c, v = row[used], column[used], value[used]
            step = max(1, CELLS // len(group.terms))
            for at in range(0, len(ids), step):
                here = (r >= at) & (r < at + step)
                values = np.zeros((min(step, len(ids) - at), len(group.terms)))
                values[r[here] - at, c[here]] = v[here]
                self._rank(group, values, [ids[i] for i in order[at : at + step]])

    def _rank(self, group: Group, values: np.ndarray, ids: list) -> None:
        weakest = np.array([-self.best[int(i)][-1][0] if len(self.best[int(i)]) == self.k else 0 for i in group.items], float)
        alive = candidates(values, group.uses, weakest)
        for column in np.flatnonzero(alive.any(axis=0)):
            rows = np.flatnonzero(alive[:, column])
            scores = values[np.ix_(rows, np.flatnonzero(group.uses[column]))].astype(np.int64).sum(axis=1)
            if len(rows) > self.k:
                strong = scores >= np.partition(scores, -self.k)[-self.k]
                rows, scores = rows[strong], scores[strong]
            met = [(-s, ids[i]) for s, i in zip(scores.tolist(), rows.tolist())]
            item = int(group.items[column])
            self.best[item] = heapq.nsmallest(self.k, self.best[item] + met)


def _term_lists(vocabulary):
    """Per document its length and the terms of the ``vocabulary`` it holds, with their counts."""

    def run(batches):
        number = vocabulary.value.get
        for batch in batches:
            lengths, ends, terms, times = [], [0], [], []
            for text in batch.column(1):
                found = count_terms(text.as_py())
                lengths.append(found.total())
                for word, count in found.items():
                    if (term := number(word)) is not None:
                        terms.append(term)
                        times.append(count)
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int64())) for x in (terms, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *lists], ["id", "n", "terms", "times"])

    return run


def _search(search):
    def run(batches) -> Iterator[pa.RecordBatch]:
        # Worker processes keep a broadcast value for their next tasks, so what is found mustn't be stored in it.
        found, id_type = Search(*search.value), None
        for batch in batches:
            id_type = batch.schema.field(0).type
            lists = batch.column(2)
            starts = lists.offsets.to_numpy().astype(np.int64)
            flat = [batch.column(k).flatten().to_numpy() for k in (2, 3)]
            found.add(batch.column(0).to_pylist(), batch.column(1).to_numpy(), starts - starts[0], *flat)
        rows = [(item, doc, -score) for item, best in found.best.items() for score, doc in best]
        if rows:
            items, ids, scores = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(items, pa.int64()), pa.array(ids, id_type), pa.array(scores, pa.int64())], ["item", "doc", "score"])

    return run


def _search_block(docs: DataFrame, block: list, k: int) -> DataFrame | None:
    """``(item, doc, score)`` of each task's best for the items ``(id, text)``, by their place in the list."""
    spark = docs.sparkSession
    counted = [sorted(count_terms(text)) for _, text in block]
    words = sorted({w for terms in counted for w in terms})
    if not words:
        return None
    numbers = {w: i for i, w in enumerate(words)}
    id_field = T.StructField("id", docs.schema["id"].dataType)
    longs = [T.StructField(name, T.ArrayType(T.LongType())) for name in ("terms", "times")]
    schema = T.StructType([id_field, T.StructField("n", T.LongType()), *longs])
    listed = stage(docs.mapInArrow(_term_lists(spark.sparkContext.broadcast(numbers)), schema), "terms")
    totals = listed.where("n > 0").agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    if not totals["docs"]:
        return None
    # One number for each term of the block's items, however many documents there are.
    holding = np.zeros(len(words), np.int64)
    for term, n in listed.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * totals["docs"] + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    groups = group_items([np.array([numbers[w] for w in terms], np.int64) for terms in counted], holding)
    search = spark.sparkContext.broadcast((groups, weights, totals["docs"], totals["terms"], k))
    result = T.StructType([T.StructField("item", T.LongType()), T.StructField("doc", id_field.dataType), T.StructField("score", T.LongType())])
    return listed.where("id IS NOT NULL AND size(terms) > 0").mapInArrow(_search(search), result)


def best_documents(
    items: DataFrame, docs: DataFrame, k: int = 10, item_id: str = "item_id", doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: each item's ``k`` best documents with a score above 0, the best first.

    Equal scores rank by ascending document id. Terms are runs of digits, letters and
    non-ASCII characters of whole texts of any length, A to Z lower-cased; an item's
    terms count once each. NULL and empty texts have no terms, so such items have no
    rows and such documents are not counted. Rows that repeat an id are an item or
    document each. Documents without an id count towards the statistics, but are not
    ranked. Empty tables give no rows; further columns are ignored.
    """
    spark = docs.sparkSession
    wanted = stage(items.select(F.col(item_id).alias("id"), F.col(text).alias("text")), "items")
    chars = wanted.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // ITEM_CHARS
    own = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    names = T.StructType([T.StructField("item", T.LongType()), T.StructField(item_id, items.schema[item_id].dataType)])
    found = None
    for number in range(blocks):
        block = wanted.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == number).collect()
        part = _search_block(own, block, k)
        if part is None:
            continue
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
        ranked = part.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ids = spark.createDataFrame([(i, row["id"]) for i, row in enumerate(block)], names)
        part = ranked.join(ids, "item").select(item_id, "rank", F.col("doc").alias(doc_id), "score")
        found = part if found is None else found.unionByName(part)
    if found is None:
        score = T.StructType([names[1], T.StructField("rank", T.IntegerType()), T.StructField(doc_id, docs.schema[doc_id].dataType), T.StructField("score", T.LongType())])
        found = spark.createDataFrame([], score)
    return found
