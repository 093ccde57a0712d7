"""Drops lines that repeat across documents, reversibly.

An index holds exact references: one row per line key and document. A line key
is repeated while enough documents refer to it, so documents can be added and
taken out again at any time, and the lines that others dropped come back. The
keys known to the index also lie in cuckoo filters, one chain per shard. When
documents arrive, the filters tell most of their lines apart as new without a
look at the references; only possible hits are joined with them. Cuckoo filters,
unlike Bloom filters, forget a key again when its last document goes.
"""

from __future__ import annotations

import hashlib
from array import array
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from doclayers.staging import stage

SPACES = " \t\n\x0b\x0c\r"
MIN_CHARS = 20
MIN_DOCS = 3


class CuckooFilter:
    """Set membership with deletion: 16-bit fingerprints, four to a bucket, two buckets to a key.

    A full filter is followed by another one; keys are 16 random bytes. ``key in
    filter`` is always true for a key that was added, and true for about one in
    3,000 others per table.
    """

    BUCKETS = 1 << 12

    def __init__(self, data: bytes = b""):
        size = self.BUCKETS * 8
        self.tables = [array("H", data[i : i + size]) for i in range(0, len(data), size)]

    def _spots(self, key: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(key[:2], "little") or 1
        one = int.from_bytes(key[2:8], "little") % self.BUCKETS
        return mark, one, self._other(one, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 >> 7) % self.BUCKETS

    def _find(self, key: bytes) -> tuple[array, int] | None:
        mark, one, two = self._spots(key)
        for table in self.tables:
            for bucket in (one, two):
                for slot in range(4 * bucket, 4 * bucket + 4):
                    if table[slot] == mark:
                        return table, slot
        return None

    def __contains__(self, key: bytes) -> bool:
        return self._find(key) is not None

    def add(self, key: bytes) -> None:
        mark, one, two = self._spots(key)
        if not self.tables:
            self.tables.append(array("H", bytes(self.BUCKETS * 8)))
        table = self.tables[-1]
        for bucket in (one, two):
            for slot in range(4 * bucket, 4 * bucket + 4):
                if not table[slot]:
                    table[slot] = mark
                    return
        moved, bucket = [], two
        for turn in range(200):
            slot = 4 * bucket + turn % 4
            moved.append((slot, table[slot]))
            mark, table[slot] = table[slot], mark
            bucket = self._other(bucket, mark)
            for free in range(4 * bucket, 4 * bucket + 4):
                if not table[free]:
                    table[free] = mark
                    return
        for slot, old in reversed(moved):
            table[slot] = old
        self.tables.append(array("H", bytes(self.BUCKETS * 8)))
        self.add(key)

    def remove(self, key: bytes) -> None:
        """Forgets a key that was added."""
        if found := self._find(key):
            table, slot = found
            table[slot] = 0

    def __bytes__(self) -> bytes:
        return b"".join(t.tobytes() for t in self.tables)


@dataclass
class LineIndex:
    """``references (key, doc)`` and ``filters (shard, filter)``, both stored tables."""

    references: DataFrame
    filters: DataFrame
    shards: int


def line_key(line: str) -> bytes | None:
    """The key of a line, without outer white space and A to Z lower-cased; None for short lines."""
    line = line.strip(SPACES)
    return hashlib.md5(line.encode().lower(), usedforsecurity=False).digest() if len(line) >= MIN_CHARS else None


def _keys(batches):
    for batch in batches:
        rows, keys = [], []
        for i, text in enumerate(batch.column(1)):
            own = {k for line in (text.as_py() or "").split("\n") if (k := line_key(line))}
            rows.extend([i] * len(own))
            keys.extend(own)
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(keys, pa.binary())], ["doc", "key"])


def line_references(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``(key, doc)`` for every long line of every document that has an id, as a stored table."""
    own = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")).where(F.col("doc").isNotNull())
    schema = T.StructType([T.StructField("doc", own.schema["doc"].dataType), T.StructField("key", T.BinaryType())])
    return stage(own.mapInArrow(_keys, schema).select("key", "doc").distinct(), "references")


def _per_shard(filters: DataFrame, shards: int, keys: DataFrame, change) -> DataFrame:
    """Applies ``change`` to each shard's different ``keys`` and its filter."""
    dealt = keys.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int"))
    return stage(dealt.groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(*change), "filters")


def _changed(index_filters: DataFrame, shards: int, keys: DataFrame) -> DataFrame:
    """All filters after ``keys`` were added or, where ``new`` is false, removed."""
    return _per_shard(index_filters, shards, keys, UPDATE)


def _probe(keys: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    known = CuckooFilter(filters["filter"].iloc[0] if len(filters) else b"")
    return pd.DataFrame({"key": [k for k in keys["key"] if k in known]}, dtype=object)


def _update(keys: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    known = CuckooFilter(filters["filter"].iloc[0] if len(filters) else b"")
    for key, new in zip(keys["key"], keys["new"]):
        known.add(key) if new else known.remove(key)
    shard = (keys if len(keys) else filters)["shard"].iloc[0]
    return pd.DataFrame({"shard": [shard], "filter": [bytes(known)]})


PROBE = _probe, "key binary"
UPDATE = _update, "shard int, filter binary"


def new_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keys_per_shard: int = 200_000) -> LineIndex:
    """An index of the documents' lines, with as many shards as they need now."""
    references = line_references(docs, doc_id, text)
    shards = max(16, -(-references.count() // keys_per_shard))
    none = docs.sparkSession.createDataFrame([], "shard int, filter binary")
    keys = references.select("key").distinct().withColumn("new", F.lit(True))
    return LineIndex(references, _changed(none, shards, keys), shards)


def add_documents(index: LineIndex, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> LineIndex:
    """The index with more documents. Adding a document twice changes nothing."""
    new = line_references(docs, doc_id, text)
    keys = new.select("key").distinct()
    maybe = _per_shard(index.filters, index.shards, keys, PROBE)
    known = stage(index.references.join(maybe, "key", "left_semi"), "known")
    fresh = keys.join(known.select("key").distinct(), "key", "left_anti").withColumn("new", F.lit(True))
    references = index.references.unionByName(new.join(known, ["key", "doc"], "left_anti"))
    return LineIndex(stage(references, "references"), _changed(index.filters, index.shards, fresh), index.shards)


def remove_documents(index: LineIndex, ids: DataFrame, doc_id: str = "doc_id") -> LineIndex:
    """The index without the documents of these ids."""
    gone = ids.select(F.col(doc_id).alias("doc")).distinct()
    left = stage(index.references.join(gone, "doc", "left_anti").select("key", "doc"), "references")
    lost = index.references.join(gone, "doc", "left_semi").select("key").distinct().join(left.select("key"), "key", "left_anti")
    return LineIndex(left, _changed(index.filters, index.shards, lost.withColumn("new", F.lit(False))), index.shards)


def _clean(batches):
    for batch in batches:
        texts, totals, dropped = [], [], []
        for text, keys in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            lines, keys = (text or "").split("\n"), set(keys or ())
            kept = [x for x in lines if line_key(x) not in keys] if keys else lines
            texts.append("\n".join(kept))
            totals.append(len(lines))
            dropped.append(len(lines) - len(kept))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())],
            ["doc", "text", "n_lines", "n_dropped"],
        )


def drop_repeated_lines(docs: DataFrame, index: LineIndex, doc_id: str = "doc_id", text: str = "text", min_docs: int = MIN_DOCS) -> DataFrame:
    """``(doc_id, text, n_lines, n_dropped)`` with repeated lines left only in the largest id that holds them.

    A line counts as repeated if at least ``min_docs`` indexed documents hold its
    key. A NULL or empty text is one empty line. Documents without an id keep all
    their lines; rows that repeat an id count as one document.
    """
    repeated = (
        index.references.groupBy("key")
        .agg(F.count("*").alias("n_docs"), F.max("doc").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
        .select("key", "keeper")
    )
    drops = (
        index.references.join(repeated, "key")
        .where(F.col("doc") != F.col("keeper"))
        .groupBy(F.col("doc").alias("_doc"))
        .agg(F.collect_list("key").alias("_keys"))
    )
    own = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    schema = T.StructType(
        [
            T.StructField("doc", own.schema["doc"].dataType),
            T.StructField("text", T.StringType()),
            T.StructField("n_lines", T.LongType()),
            T.StructField("n_dropped", T.LongType()),
        ]
    )
    paired = own.join(drops, F.col("doc") == F.col("_doc"), "left").select("doc", "text", "_keys")
    return paired.mapInArrow(_clean, schema).select(F.col("doc").alias(doc_id), F.col("text").alias(text), "n_lines", "n_dropped")
