"""Near-duplicate documents by SimHash fingerprints.

Each bit of a document's 64-bit fingerprint is the majority vote of its shingles'
hashes. Documents whose fingerprints differ in few bits are linked, and linked
documents form components.

Links are found by pigeonring filtering. The fingerprint's bits are cut into
``distance + 1`` segments in a ring. If two fingerprints differ in at most
``distance`` bits, then from at least one segment on, every chain of consecutive
segments stays within its share of the differences: none in the first segment, one
in the first two, two in the first three, and so on. So fingerprints are dealt by
the value of each segment in turn, looked up by the next segment with one bit
changed at most, and held against the longer chains before all bits are compared.

Within a segment's value the fingerprints are explored from link to link: each one
meets only those not reached yet. Large groups of near copies are soon reached, and
each group gives one link less than it has members, whatever its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from doclayers.llm.components import connected_components
from doclayers.llm.words import pieces
from doclayers.staging import broadcast_if_small, stage

BITS = 64
SEED = 42
#: Fingerprints explored together; segments' values with more are cut into blocks that meet pairwise.
BLOCK = 1 << 20


def fingerprint(text: str | None, n: int) -> int:
    """The majority of each bit over the hashes of all runs of ``n`` words; 0 without words.

    A bit that exactly half of the hashes have is 0.
    """
    votes, total, words = np.zeros(BITS, np.int64), 0, []
    # Of bytes, lower() and split() know ASCII letters and white space only.
    for piece in pieces((text or "").encode().lower()):
        words += piece.split()
        if len(words) >= n:
            votes, total = votes + _votes(words, n), total + len(words) - n + 1
            words = words[len(words) - n + 1 :]
    if words and not total:
        votes, total = _votes(words, len(words)), 1
    return int(np.packbits(votes * 2 > total, bitorder="little").view(np.uint64)[0])


def _votes(words: list[bytes], n: int) -> np.ndarray:
    """How many hashes of the runs of ``n`` words have each bit."""
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: len(words) - n].tolist()]
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, (ends[n - 1 :] - 1).tolist())], np.uint64)
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)


def _fingerprints(n: int):
    def run(batches):
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), n) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "print"])

    return run


def segments(distance: int) -> list[tuple[int, int]]:
    """``(first bit, width)`` of ``distance + 1`` nearly equal segments."""
    cuts = [BITS * i // (distance + 1) for i in range(distance + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def spanning_links(prints: np.ndarray, first: int, distance: int) -> Iterator[tuple[int, int]]:
    """Links that join all fingerprints which chains from segment ``first`` on connect.

    The fingerprints are distinct and share that segment. A link ``(a, b)`` is a pair of them.
    """
    ring = segments(distance)
    order = [ring[(first + k) % len(ring)] for k in range(len(ring))]
    masks = np.cumsum([((1 << width) - 1) << at for at, width in order], dtype=np.uint64)
    if len(order) > 1:
        at, width = order[1]
        near = [0, *(1 << k for k in range(width))]
    else:
        at, width, near = 0, 0, [0]
    keys = (prints >> np.uint64(at)) & np.uint64((1 << width) - 1)
    by_key = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.diff(keys[by_key])) + 1
    left = {int(keys[members[0]]): members for members in np.split(by_key, cuts)}
    while left:
        key, members = next(iter(left.items()))
        queue = [(key, int(members[0]))]
        if len(members) > 1:
            left[key] = members[1:]
        else:
            del left[key]
        while queue:
            key, centre = queue.pop()
            for change in near:
                members = left.get(key ^ change)
                if members is None:
                    continue
                differ = prints[members] ^ prints[centre]
                met = np.bitwise_count(differ) <= distance
                for links, mask in enumerate(masks[2:-1], 2):
                    met &= np.bitwise_count(differ & mask) <= links
                if met.any():
                    found = members[met].tolist()
                    queue.extend((key ^ change, other) for other in found)
                    yield from ((centre, other) for other in found)
                    if met.all():
                        del left[key ^ change]
                    else:
                        left[key ^ change] = members[~met]


def _explore(distance: int):
    """Links within runs of equal ``(segment, value, low, high)``; the rows arrive sorted by these."""

    def links(rows: pa.Table) -> pa.RecordBatch:
        prints = rows.column("print").to_numpy().view(np.uint64)
        pairs = np.array(list(spanning_links(prints, rows.column("segment")[0].as_py(), distance)), np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(prints[pairs[:, k]].view(np.int64)) for k in (0, 1)], ["a", "b"])

    def run(batches):
        held = []  # the run that the next batch may continue
        for batch in batches:
            keys = np.stack([batch.column(k).to_numpy() for k in range(4)])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                part = batch.slice(a, b - a)
                if held and [c[0] for c in held[0].columns[:4]] != [c[0] for c in part.columns[:4]]:
                    if sum(h.num_rows for h in held) > 1:
                        yield links(pa.Table.from_batches(held))
                    held = []
                held.append(part)
        if sum(h.num_rows for h in held) > 1:
            yield links(pa.Table.from_batches(held))

    return run


def similar_fingerprints(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints ``print`` that join all within ``distance`` bits of each other."""
    cuts = F.array(*[
        F.struct(F.lit(i).alias("segment"), F.shiftrightunsigned("print", at).bitwiseAND(F.lit((1 << width) - 1 if width < BITS else -1)).alias("value"))
        for i, (at, width) in enumerate(segments(distance))
    ])
    dealt = prints.select("print", F.explode(cuts).alias("s")).select("s.segment", "s.value", "print")
    blocks = dealt.groupBy("segment", "value").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("n")).where("n > 1").drop("n")
    own = F.pmod(F.xxhash64("print"), F.col("blocks"))
    met = (
        dealt.join(broadcast_if_small(stage(blocks, "blocks")), ["segment", "value"])
        .select("segment", "value", "print", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
        .select("segment", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "print")
    )
    keys = ["segment", "value", "low", "high"]
    n = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return met.repartition(n, *keys).sortWithinPartitions(*keys).mapInArrow(_explore(distance), "a long, b long")


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = 4, distance: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    ``component_id`` is the smallest id that links lead to. Words are runs without
    ASCII white space, A to Z lower-cased; a text of fewer than ``n`` words is one
    shingle. Documents without words, NULL texts among them, have the fingerprint
    zero and are linked like any other. Whole texts count, of any length. Rows that
    repeat an id are one document each; rows without an id can link others, and their
    component is NULL only if all its ids are. No rows give no rows; further columns
    are ignored.
    """
    own = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    schema = T.StructType([T.StructField("id", own.schema["id"].dataType), T.StructField("print", T.LongType())])
    named = stage(own.mapInArrow(_fingerprints(n), schema), "fingerprints")
    prints = stage(named.groupBy("print").agg(F.min("id").alias("first")), "prints")
    groups = connected_components(similar_fingerprints(prints.select("print"), distance), "a", "b")
    placed = prints.join(groups, F.col("print") == F.col("node"), "left").select("print", "first", F.coalesce("component", "print").alias("component"))
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    located = stage(placed.join(least, "component").select("print", "component_id"), "located")
    return named.join(broadcast_if_small(located), "print").select(
        F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
