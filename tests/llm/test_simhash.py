"""Fingerprints and components against a plain version of their definition."""

import random
import re

import numpy as np
import pytest
import xxhash

from doclayers.llm import simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_fingerprint(text, n=4):
    words = WORD.findall((text or "").translate(FOLD))
    runs = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(runs))


def plain_components(prints, distance=4):
    """Smallest index reachable over pairs within ``distance`` bits."""
    values = np.array(prints, np.uint64)
    component = list(range(len(prints)))
    for start in range(len(prints)):
        if component[start] < start:
            continue
        queue = [start]
        while queue:
            here = queue.pop()
            for other in np.flatnonzero(np.bitwise_count(values ^ values[here]) <= distance).tolist():
                if other > start and component[other] == other:
                    component[other] = start
                    queue.append(other)
    return component


def test_fingerprints_of_odd_texts():
    texts = [None, "", " \n\t", "one", "One two\x0bTHREE", "a b c d", "É é x y z Z", "w " * 9, " ".join(map(str, range(400_000)))]
    for text in texts:
        assert simhash.fingerprint(text, 4) == plain_fingerprint(text)
    assert simhash.fingerprint("", 4) == 0


def test_components_of_scattered_and_crowded_fingerprints(spark):
    """Chains of single steps, a crowd around one centre, and pairs exactly at and just beyond the limit."""
    draw = random.Random(3)
    prints = [draw.getrandbits(64) for _ in range(200)]
    for _ in range(300):  # chains and pairs at distances up to 6
        prints.append(draw.choice(prints) ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 6))))
    centre = draw.getrandbits(64)
    prints += [centre ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5))) for _ in range(400)]
    prints = sorted(set(prints))
    rows = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints], "print long")
    from doclayers.llm.components import connected_components

    links = simhash.similar_fingerprints(rows).collect()
    assert all(bin((a ^ b) & (2**64 - 1)).count("1") <= 4 for a, b in links)
    assert len(links) <= 5 * len(prints)
    groups = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    signed = [int(np.uint64(p).astype(np.int64)) for p in prints]
    found = {}
    for place, own in enumerate(signed):
        found.setdefault(groups.get(own, own), []).append(place)
    wanted = {}
    for place, component in enumerate(plain_components(prints)):
        wanted.setdefault(component, []).append(place)
    assert sorted(found.values()) == sorted(wanted.values())


def test_blocks_of_large_groups_lose_no_link(spark, monkeypatch):
    draw = random.Random(5)
    prints = {sum(1 << b for b in draw.sample(range(20, 64), draw.randint(0, 4))) for _ in range(300)}
    rows = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints], "print long")
    monkeypatch.setattr(simhash, "BLOCK", 64)
    from doclayers.llm.components import connected_components

    groups = connected_components(simhash.similar_fingerprints(rows), "a", "b").collect()
    assert len(groups) == len(prints) - 1 and len({g.component for g in groups}) == 1


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_documents(spark, data_dir, name):
    docs = spark.read.parquet(f"{data_dir}/{name}/documents.parquet")
    rows = sorted((r.doc_id, r.text) for r in docs.collect())
    prints = [plain_fingerprint(text) for _, text in rows]
    wanted = [(d, f"{p:016x}", rows[c][0]) for (d, _), p, c in zip(rows, prints, plain_components(prints))]
    assert sorted(tuple(r) for r in simhash.similar_documents(docs).collect()) == wanted


def test_repeated_and_missing_ids_and_no_rows(spark):
    ddl = "doc_id string, text string, fingerprint string, component_id string"
    rows = [("b", "some words here now", "x", "y"), ("b", "some words here now", None, None), (None, "some words here now", None, None), ("a", None, None, None)]
    found = simhash.similar_documents(spark.createDataFrame(rows, ddl)).collect()
    assert sorted((r.doc_id or "", r.component_id) for r in found) == [("", "b"), ("a", "a"), ("b", "b"), ("b", "b")]
    assert simhash.similar_documents(spark.createDataFrame([], ddl)).collect() == []
