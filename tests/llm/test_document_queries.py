"""Every document query against a plain Python version of its definition."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from doclayers.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def docs(folder):
    return pd.read_parquet(f"{folder}/documents.parquet")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def result(df):
    """Rows by document id, without NaN in place of missing integers."""
    rows = {r[0]: tuple(r) for r in df.collect()}
    assert len(rows) == df.count()
    return rows


def shingles(text, n=5):
    words = WORD.findall((text or "").translate(FOLD))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_contaminated_documents(spark, folder, docs):
    items = pd.read_parquet(f"{folder}/benchmark.parquet")
    wanted = set()
    sets = [(i, {s for s in shingles(t) if len(s) == 5}) for i, t in zip(items.item_id, items.text)]
    for d, text in zip(docs.doc_id, docs.text):
        own = shingles(text)
        wanted |= {(d, i) for i, s in sets if s and len(s & own) >= 0.75 * len(s)}
    found = [(r.doc_id, r.item_id) for r in queries.contaminated_documents(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == wanted and wanted


def test_mixed_documents(spark, folder, docs):
    rows = result(queries.mixed_documents(spark, folder))
    size = {d: len(WORD.findall(t or "")) for d, t in zip(docs.doc_id, docs.text)}
    source = dict(zip(docs.doc_id, docs.source.where(docs.source.notna(), None)))
    sums = Counter()
    for d, n in size.items():
        sums[source[d]] += n
    order = sorted(sums, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left, open_ = {}, float(sum(size.values())), set(order)
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * sums[s]}
        target.update({s: 3.0 * sums[s] for s in full} if full else share)
        left -= sum(3.0 * sums[s] for s in full)
        open_ = open_ - full if full else set()
    taken = Counter()
    for d, n in size.items():
        assert rows[d][1:3] == (n, sums[source[d]])
        assert rows[d][3] == pytest.approx(target[source[d]])
        assert rows[d][4] <= 3 * n
        taken[source[d]] += rows[d][4]
    largest = max(size.values())
    assert all(abs(taken[s] - target[s]) <= max(0.1 * target[s], largest) for s in order)
    assert result(queries.mixed_documents(spark, folder)) == rows


def test_near_duplicate_documents(spark, folder, docs):
    sets = {d: shingles(t) for d, t in zip(docs.doc_id, docs.text)}
    holders = {}
    for d, own in sets.items():
        for s in own:
            holders.setdefault(s, []).append(d)
    component = {d: d for d in sets}

    def root(d):
        while component[d] != d:
            d = component[d]
        return d

    for d, own in sets.items():
        shared = Counter(x for s in own for x in holders[s] if x < d)
        for other, n in shared.items():
            if 100 * n >= 75 * (len(own) + len(sets[other]) - n):
                low, high = sorted((root(d), root(other)))
                component[high] = low
    rows = result(queries.near_duplicate_documents(spark, folder))
    assert rows == {d: (d, len(sets[d]), root(d), root(d) == d) for d in sets}


def test_line_deduplicated_documents(spark, folder, docs):
    space = " \t\n\x0b\x0c\r"

    def key(line):
        folded = line.strip(space).translate(FOLD)
        return folded if len(folded) >= 20 else None

    holders = {}
    for d, text in zip(docs.doc_id, docs.text):
        for k in {key(x) for x in (text or "").split("\n")} - {None}:
            holders.setdefault(k, []).append(d)
    keeper = {k: max(v) for k, v in holders.items() if len(v) >= 3}
    rows = result(queries.line_deduplicated_documents(spark, folder))
    for d, text in zip(docs.doc_id, docs.text):
        lines = (text or "").split("\n")
        kept = [x for x in lines if keeper.get(key(x), d) == d]
        assert rows[d] == (d, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())


def test_license_labels(spark, folder, docs):
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    rows = result(queries.license_labels(spark, folder))
    for d, text in zip(docs.doc_id, docs.text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
        at = {k: [i for i in range(len(words)) if words[i : i + len(p.split())] == p.split()] for k, p in phrases.items()}
        places = sorted(i for v in at.values() for i in v)
        base = sorted(k for k, v in at.items() if v)
        row = rows[d]
        assert row[:6] == (d, len(words), len(places), places[0] if places else None, places[-1] if places else None, ",".join(base))
        assert set(base) <= set(row[6].split(",")) | {""} and 0 <= row[7] <= 1


def test_quality_verdicts(spark, folder, docs):
    rows = result(queries.quality_verdicts(spark, folder))
    for d, text in zip(docs.doc_id, docs.text):
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        count = Counter(windows)
        repeat = len({j for i, w in enumerate(windows) if count[w] > 1 for j in (i, i + 1, i + 2)})
        lines = [x for x in text.split("\n") if WORD.search(x)]
        failed = len(words) < 50 or 100 * repeat > 50 * len(words)
        wanted = (d, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), repeat, failed)
        assert rows[d][:7] == wanted
        assert not (failed and rows[d][8])


def test_document_token_counts(spark, folder, docs, tokenizer):
    rows = result(queries.document_token_counts(spark, folder))
    for d, text in zip(docs.doc_id, docs.text):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert rows[d] == (d, len((text or "").encode()), n, n > 512)


def test_stored_token_ids(spark, folder, docs, tokenizer):
    rows = result(queries.stored_token_ids(spark, folder))
    start = 0
    for d, text in sorted(zip(docs.doc_id, docs.text), key=lambda x: x[0]):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert rows[d] == (d, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_archived_pages(spark, folder):
    pages = pd.read_parquet(f"{folder}/pages.parquet")
    payload = {p: (h or "").encode() for p, h in zip(pages.page_id, pages.html)}
    last = {}
    for p in sorted(payload):
        last[payload[p]] = p
    rows = result(queries.archived_pages(spark, folder))
    for p, data in payload.items():
        first = last[data] if len(data) >= 1000 else p
        kind = ("response", None) if first == p else ("revisit", first)
        assert rows[p] == (p, len(data), hashlib.sha1(data).hexdigest(), *kind)


def test_judged_urls(spark, folder):
    pages = pd.read_parquet(f"{folder}/pages.parquet")
    rows = result(queries.judged_urls(spark, folder))
    for p, url in zip(pages.page_id, pages.url):
        found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
        host, path = (found[1].translate(FOLD), found[2]) if found else ("", "")
        best = None
        for rule, verdict in queries.URL_RULES:
            h, _, start = rule.partition("/")
            if f".{host}".endswith(f".{h}") and path.startswith("/" + start) and (best is None or len(rule) > len(best[0])):
                best = rule, verdict
        assert rows[p][:4] == (p, host, path, best and best[0])
        assert rows[p][4] == best[1] if best else rows[p][4] in ("allow", "block")
