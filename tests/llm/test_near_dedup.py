import random
from math import comb

import numpy as np

from doclayers.llm import near_dedup
from doclayers.llm.near_dedup import BANDS, MINIMA, ROWS, _alike


def test_signatures_miss_fewer_similar_pairs_than_bands():
    one = np.zeros(MINIMA, np.uint8)
    unlike = [k for k in range(MINIMA + 1) if not _alike(one, (np.arange(MINIMA) >= k).astype(np.uint8))]
    missed = sum(comb(MINIMA, k) * 0.75**k * 0.25 ** (MINIMA - k) for k in unlike)
    assert 0 < missed < (1 - 0.75**ROWS) ** BANDS


def plain_components(sets, threshold=0.75):
    component = list(range(len(sets)))
    for start in range(len(sets)):
        queue = [start] if component[start] == start else []
        while queue:
            here = queue.pop()
            for other in range(start + 1, len(sets)):
                both = len(sets[here] & sets[other])
                if component[other] == other and both and both >= threshold * len(sets[here] | sets[other]) - 1e-9:
                    component[other] = start
                    queue.append(other)
    return component


def test_crowded_groups_in_small_blocks(spark, monkeypatch):
    """Made-up texts around common centres, many of them just below or above the limit, in buckets of several blocks.

    Without the further hubs, blocks have to find all links that the first hubs leave.
    """
    monkeypatch.setattr(near_dedup, "BLOCK", 16)
    monkeypatch.setattr(near_dedup, "_hub_pairs", lambda mixed: mixed.selectExpr("id AS a", "id AS b").where("false"))
    draw = random.Random(6)
    centres = [[f"w{draw.randrange(10**6)}" for _ in range(150)] for _ in range(3)]
    texts = []
    for _ in range(260):
        words = list(draw.choice(centres))
        for at in draw.sample(range(150), draw.randint(0, 6)):
            words[at] = f"x{draw.randrange(10**6)}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(146)} for t in texts]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(rows).collect()}
    assert [found[i] for i in range(len(texts))] == plain_components(sets)
