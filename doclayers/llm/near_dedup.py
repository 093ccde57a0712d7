"""Near-duplicate documents by MinHash.

A document is the set of its distinct word shingles. Documents whose sets have a
Jaccard similarity of at least ``threshold`` are linked, and linked documents
form components. The steps:

1. Each document gets 128 universal hash minima, cut into 32 bands of 4. At a
   similarity of 0.75 two documents miss each other in all bands five times in a
   million.
2. Documents with equal sets are one class; only its first document goes on.
3. In every band's bucket the members are held against one hub. Signatures sort
   out chance meetings, then full shingle sets confirm. Buckets of thousands of
   copies fall together here with one link for each. At a similarity of 0.75
   signatures sort out three pairs in a million that are similar; bands and
   signatures together miss eight in a million.
4. Members of one bucket that are still in different components are held
   against further hubs, then against everything else in the bucket, in blocks of
   bounded size, so no pair of a bucket is left out.
5. Components are found by alternating large-star and small-star.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from doclayers.llm.components import connected_components
from doclayers.llm.words import unused_name
from doclayers.staging import broadcast_if_small, stage

BANDS, ROWS = 32, 4
MINIMA = BANDS * ROWS
#: Members of a bucket that are compared together at most, and the shingles that they may have.
BLOCK, BLOCK_LOAD = 512, 1 << 20
#: Further hubs for the members of mixed buckets, in one of so many bands.
HUBS, HUB_BANDS = 8, 4
#: Share of equal one-byte minima below which a pair counts as unlike. At a similarity of 0.75 this misses fewer pairs than the bands do.
MIN_SIGNATURE = 0.57

_random = np.random.default_rng(20)


def _numbers(n: int) -> np.ndarray:
    return _random.integers(0, 2**64, n, dtype=np.uint64)


_BYTE = _numbers(256)
_BYTE[65:91] = _BYTE[97:123]  # A to Z hash as a to z
_SOLID = np.ones(256, bool)
_SOLID[[9, 10, 11, 12, 13, 32]] = False
_BASE = 0x9E3779B97F4A7C13
_PLACE, _FACTOR, _TERM, _ROW, _BAND = _numbers(64) | np.uint64(1), _numbers(MINIMA) | np.uint64(1), _numbers(MINIMA), _numbers(ROWS) | np.uint64(1), _numbers(BANDS)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash's base and of its inverse, modulo 2^64."""
    one = np.ones(n, np.uint64)
    up, down = one.copy(), one.copy()
    up[1:], down[1:] = np.uint64(_BASE), np.uint64(pow(_BASE, -1, 2**64))
    return np.cumprod(up), np.cumprod(down)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash per word, in order: a polynomial over its bytes, read off running sums."""
    found, at = [], 0
    while at < len(text):
        end = at + (1 << 20)
        if end < len(text):  # cut at white space, so that no word is split and memory stays bounded
            while end < len(text) and _SOLID[text[end]]:
                end += 1
        part = np.frombuffer(text[at:end], np.uint8)
        at = end
        edges = np.flatnonzero(np.diff(_SOLID[part], prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        up, down = _powers(1 << max(20, len(part).bit_length()))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[part] * up[: len(part)])])
        found.append(_mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``n`` words; a shorter text is one run."""
    words = word_hashes((text or "").encode())
    if not len(words):
        return words
    k = min(n, len(words))
    runs = sum(words[i : len(words) - k + 1 + i] * _PLACE[i % 64] for i in range(k))
    return np.unique(_mix(runs + np.uint64(k)))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each universal hash ``a * x + b`` over a set, upper 32 bits."""
    least = np.full(MINIMA, 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), 1024):
        least = np.minimum(least, (_FACTOR[:, None] * shingles[None, i : i + 1024] + _TERM[:, None]).min(axis=1))
    return least >> np.uint64(32)


def _features(n: int):
    def run(batches):
        for batch in batches:
            sizes, keys, bands, signatures = [], [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), n)
                sizes.append(len(shingles))
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                if len(shingles):
                    low = minima(shingles)
                    bands.append(_mix((low.reshape(BANDS, ROWS) * _ROW).sum(axis=1, dtype=np.uint64) + _BAND).view(np.int64))
                    signatures.append(low.astype(np.uint8).tobytes())
                else:
                    bands.append(np.zeros(0, np.int64))
                    signatures.append(b"")
            ends = np.cumsum([0] + [len(b) for b in bands]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int64), *bands]))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), lists, pa.array(signatures, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "set_key", "bands", "signature"])

    return run


def _sets(n: int):
    def run(batches):
        for batch in batches:
            sets = [shingle_set(text.as_py(), n).view(np.int64) for text in batch.column(1)]
            ends = np.cumsum([0] + [len(s) for s in sets]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int64), *sets]))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["id", "shingles"])

    return run


def _alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a == b).sum(axis=-1) >= MIN_SIGNATURE * MINIMA


def _keep_alike(batches):
    """Drops the pairs whose signatures differ too much."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, MINIMA) for k in (2, 3))
        yield batch.filter(pa.array(_alike(a, b))).select([0, 1])


def _runs(batches):
    """Rows of equal ``(band, low, high)``, which arrive sorted by those columns and ``block``.

    A run holds two blocks, or one block with itself.
    """
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        keys = np.stack([table.column(k).to_numpy() for k in ("band", "low", "high")])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for a, b in zip([0, *cuts[:-1]], cuts):
            if b - a > 1:
                yield table.slice(a, b - a)
        rest = table.slice(cuts[-1] if len(cuts) else 0)
    if rest is not None and rest.num_rows > 1:
        yield rest


def _alike_members(rows: pa.Table, component: np.ndarray):
    """Each member of a run with the later ones that look alike and lie in other components.

    A pair that shares several bands is told in the first of them only.
    """
    block = rows.column("block").to_numpy()
    marks = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint8).reshape(-1, MINIMA)
    bands = rows.column("bands").combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
    here = rows.column("band")[0].as_py()
    split = int(np.searchsorted(block, block[0], "right"))
    for i in range(split):
        j = np.arange(split if split < len(block) else i + 1, len(block))
        j = j[component[j] != component[i]]
        j = j[_alike(marks[j], marks[i])]
        j = j[bands[i][(bands[j] == bands[i]).argmax(axis=1)] == here]
        if len(j):
            yield i, j


def _components(rows: pa.Table) -> np.ndarray:
    return rows.column("component").combine_chunks().dictionary_encode().indices.to_numpy().copy()


def _with_partner(batches):
    """The members ``(band, id)`` that look like one of another component."""
    for rows in _runs(batches):
        met = np.zeros(rows.num_rows, bool)
        for i, j in _alike_members(rows, _components(rows)):
            met[i] = met[j] = True
        yield from rows.select(["band", "id"]).filter(pa.array(met)).combine_chunks().to_batches()


def _block_links(threshold: float):
    """Links ``(a, b)`` that join all similar members of a run, by their full shingle sets."""

    def links(rows: pa.Table) -> pa.RecordBatch:
        component = _components(rows)
        lists = rows.column("shingles").combine_chunks()
        flat = lists.flatten().to_numpy().view(np.uint64)
        ends = lists.offsets.to_numpy().astype(np.int64)
        ends -= ends[0]
        size = np.diff(ends)
        left, right = [], []
        for i, others in _alike_members(rows, component):
            own = flat[ends[i] : ends[i + 1]]
            for j in others.tolist():
                if component[j] == component[i]:  # joined by an earlier link
                    continue
                theirs = flat[ends[j] : ends[j + 1]]
                both = int((own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs).sum())
                if both >= threshold * (size[i] + size[j] - both) - 1e-9:
                    left.append(i)
                    right.append(j)
                    component[component == component[j]] = component[i]
        ids = rows.column("id").combine_chunks()
        return pa.RecordBatch.from_arrays([ids.take(pa.array(x, pa.int64())) for x in (left, right)], ["a", "b"])

    def run(batches):
        for rows in _runs(batches):
            yield links(rows)

    return run


def _full_sets(ids: DataFrame, docs: DataFrame, n: int) -> DataFrame:
    """``(id, shingles)`` of the documents whose ``_id`` is listed."""
    wanted = broadcast_if_small(stage(ids.distinct(), "wanted"))
    schema = T.StructType([T.StructField("id", docs.schema["id"].dataType), T.StructField("shingles", T.ArrayType(T.LongType()))])
    return stage(docs.join(wanted, F.col("id") == F.col("_id"), "left_semi").mapInArrow(_sets(n), schema), "sets")


def _confirm(pairs: DataFrame, docs: DataFrame, n: int, threshold: float) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""
    sets = _full_sets(pairs.select(F.col("a").alias("_id")).unionByName(pairs.select(F.col("b").alias("_id"))), docs, n)
    both = F.size(F.array_intersect("_x", "_y"))
    return stage(
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("_x")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("_y")), "b")
        .where(both >= threshold * (F.size("_x") + F.size("_y") - both) - 1e-9)
        .select("a", "b"),
        "confirmed",
    )


def _pair_schema(id_type: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("a", id_type), T.StructField("b", id_type)])


def _alike_pairs(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` that their signatures don't rule out."""
    return stage(
        pairs.join(signatures.select(F.col("id").alias("a"), F.col("signature").alias("_x")), "a")
        .join(signatures.select(F.col("id").alias("b"), F.col("signature").alias("_y")), "b")
        .select("a", "b", "_x", "_y")
        .mapInArrow(_keep_alike, _pair_schema(pairs.schema["a"].dataType)),
        "alike",
    )


def _joined(links: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """The components ``(node, component)`` of the links, and of earlier groups with them."""
    if groups is not None:
        links = links.unionByName(groups.select(F.col("component").alias("a"), F.col("node").alias("b")))
    return connected_components(links, "a", "b")


def _mixed_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``(band, id, size, component)`` of the buckets whose members lie in several components."""
    placed = members.join(groups, F.col("id") == F.col("node"), "left").select(
        "band", "id", "size", F.coalesce("component", "id").alias("component")
    )
    spread = placed.groupBy("band").agg(F.min("component").alias("_low"), F.max("component").alias("_high"))
    return stage(placed.join(spread.where("_low < _high").select("band"), "band"), "mixed")


def _hub_pairs(mixed: DataFrame) -> DataFrame:
    """Members with several hubs of other components. Alike documents share many bands, so some bands do."""
    mixed = mixed.where(F.pmod("band", F.lit(HUB_BANDS)) == 0)
    chosen = [F.min(F.struct(F.xxhash64("id", F.lit(k)), "id", "component")) for k in range(HUBS)]
    hubs = mixed.groupBy("band").agg(F.array(*chosen).alias("hubs"))
    met = mixed.join(hubs, "band").select("id", "component", F.explode("hubs").alias("hub"))
    ends = [F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")]
    return met.where(F.col("component") != F.col("hub.component")).select(*ends).distinct()


def _in_blocks(members: DataFrame, load: Column) -> DataFrame:
    """The members of each bucket in blocks of bounded ``load``, dealt so that all of different components meet.

    Members of the bucket's largest component needn't meet each other. They have
    blocks of their own, which only the blocks of the others visit.
    """
    parts = members.groupBy("band", "component").agg(F.sum(load).alias("load"))
    most = parts.groupBy("band").agg(F.max(F.struct("load", "component")).alias("most"), F.sum("load").alias("all")).select(
        "band",
        F.col("most.component").alias("largest"),
        F.ceil(F.col("most.load") / BLOCK_LOAD).alias("inner"),
        F.greatest(F.ceil((F.col("all") - F.col("most.load")) / BLOCK_LOAD), F.lit(1)).alias("outer"),
    )
    number = F.xxhash64("id")
    block = F.when(F.col("component") == F.col("largest"), F.col("outer") + F.pmod(number, F.col("inner"))).otherwise(F.pmod(number, F.col("outer")))
    visited = F.when(F.col("block") < F.col("outer"), F.col("outer") + F.col("inner")).otherwise(F.col("outer"))
    carried = [c for c in members.columns if c != "band"]
    return (
        members.join(most, "band")
        .withColumn("block", block)
        .select("*", F.explode(F.sequence(F.lit(0).cast("long"), visited - 1)).alias("other"))
        .select("band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", *carried)
        .repartition("band", "low", "high")
        .sortWithinPartitions("band", "low", "high", "block")
    )


def _remaining_links(mixed: DataFrame, docs: DataFrame, n: int, threshold: float) -> DataFrame:
    """Links between all similar members of different components in the same bucket.

    Signatures pick the members that look like another one. Only these bring their
    full sets, and what leaves a block are confirmed links, fewer than it has members.
    """
    id_type = mixed.schema["id"].dataType
    picked = T.StructType([T.StructField("band", T.LongType()), T.StructField("id", id_type)])
    members = mixed.select("band", "id", "component", "signature", "bands")
    some = stage(_in_blocks(members, F.lit(BLOCK_LOAD // BLOCK)).mapInArrow(_with_partner, picked).distinct(), "partners")
    sets = _full_sets(some.select(F.col("id").alias("_id")), docs, n)
    whole = stage(members.join(some, ["band", "id"]).join(sets, "id").select(*members.columns, "shingles"), "members")
    load = F.greatest(F.size("shingles"), F.lit(BLOCK_LOAD // BLOCK))
    return stage(_in_blocks(whole, load).mapInArrow(_block_links(threshold), _pair_schema(id_type)), "rest")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = 5, threshold: float = 0.75) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every document.

    ``component_id`` is the smallest id that links lead to, ``kept`` is true for
    that document. Words are runs without ASCII white space, A to Z lower-cased.
    A text of fewer than ``n`` words is one shingle. Documents without words,
    NULL texts among them, are linked with nothing and kept. Rows without an id
    are kept with a NULL component. Rows that repeat an id are one document each,
    in the same component if they are alike.
    """
    own = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    id_type = own.schema["id"].dataType
    schema = T.StructType(
        [
            T.StructField("id", id_type),
            T.StructField("n_shingles", T.LongType()),
            T.StructField("set_key", T.BinaryType()),
            T.StructField("bands", T.ArrayType(T.LongType())),
            T.StructField("signature", T.BinaryType()),
        ]
    )
    features = stage(own.mapInArrow(_features(n), schema), "features")
    named = features.where((F.col("n_shingles") > 0) & F.col("id").isNotNull())
    classes = stage(named.groupBy("set_key").agg(F.min("id").alias("first")), "classes")
    first = classes.select(F.col("first").alias("_first"))
    leaders = named.join(first, F.col("id") == F.col("_first"), "left_semi").dropDuplicates(["id"])

    buckets = leaders.select("id", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("size")).where("size > 1")
    members = stage(buckets.join(shared, "band"), "members")
    signatures = stage(
        leaders.join(members.select(F.col("id").alias("_id")).distinct(), F.col("id") == F.col("_id"), "left_semi").select("id", "signature", "bands"),
        "signatures",
    )

    met = members.where(F.col("id") != F.col("hub")).select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    groups = _joined(_confirm(_alike_pairs(met, signatures), own, n, threshold))
    met = _hub_pairs(_mixed_buckets(members, groups))
    groups = _joined(_confirm(_alike_pairs(met, signatures), own, n, threshold), groups)
    mixed = stage(_mixed_buckets(members, groups).join(signatures, "id"), "mixed")
    final = _joined(_remaining_links(mixed, own, n, threshold), groups)

    located = classes.join(final, F.col("first") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "first").alias("component")
    )
    return features.select("id", "n_shingles", "set_key").join(located, "set_key", "left").select(
        F.col("id").alias(doc_id),
        "n_shingles",
        F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("component")).otherwise(F.col("id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col(doc_id) == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """One document of each component, with all its columns."""
    key = unused_name(docs, "_gone")
    gone = near_duplicates(docs, doc_id=doc_id, **options).where(~F.col("kept")).select(F.col(doc_id).alias(key))
    gone = broadcast_if_small(stage(gone.distinct(), "gone"))
    return docs.join(gone, F.col(doc_id) == F.col(key), "left_anti")
