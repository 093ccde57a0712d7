"""Payload digests stated in other ways, damaged and joined archives, revisits; pages and damage are made up for the test."""

import base64
import gzip
import hashlib

import numpy as np
import pyarrow as pa
import pytest

from doclayers.llm.warc import Damaged, parse_record, read_archives, salvage, warc_record, write_archives

PAYLOAD = b"<p>made-up page</p>"


def record(digest: str) -> bytes:
    own = base64.b32encode(hashlib.sha1(PAYLOAD).digest())
    return warc_record(1, "https://a.org/", PAYLOAD, None, "1970-01-01T00:00:00Z").replace(b"sha1:" + own, digest.encode())


def stated(label: str, name: str) -> list[str]:
    value = hashlib.new(name, PAYLOAD).digest()
    forms = [value.hex(), value.hex().upper(), base64.b32encode(value).decode(), base64.b32encode(value).decode().lower().rstrip("="), base64.b64encode(value).decode()]
    return [f"{label}:{form}" for form in forms]


@pytest.mark.parametrize("label, name", [("sha1", "sha1"), ("SHA-1", "sha1"), ("sha256", "sha256"), ("sha-256", "sha256"), ("md5", "md5"), ("sha512", "sha512")])
def test_digests_are_verified_as_labelled(label, name):
    for digest in stated(label, name):
        found = parse_record(record(digest))
        assert (found["payload"], found["payload_digest"]) == (PAYLOAD, hashlib.new(name, PAYLOAD).hexdigest())
        with pytest.raises(Damaged):
            parse_record(record(digest).replace(b"made-up", b"damaged"))


@pytest.mark.parametrize("digest", ["blake3:00ff", "xxh64:1", hashlib.sha256(PAYLOAD).hexdigest(), ""])
def test_unknown_algorithms_are_left_unverified(digest):
    found = parse_record(record(digest))
    assert (found["payload"], found["payload_digest"]) == (PAYLOAD, None)


def test_unreadable_digests_count_as_damage_of_responses():
    with pytest.raises(Damaged):
        parse_record(record("sha1:too-short"))
    revisit = warc_record(1, "https://a.org/", PAYLOAD, 2, "1970-01-01T00:00:00Z").replace(b"sha1:", b"sha1:x")
    assert parse_record(revisit)["payload_digest"] is None


def page(number: int, payload: bytes = PAYLOAD) -> bytes:
    return warc_record(number, f"https://a.org/{number}", payload, None, "1970-01-01T00:00:00Z")


def found(data: bytes) -> tuple[list[int], list[tuple[int, int]]]:
    """The ids and the gaps in an archive's bytes."""
    rows = list(salvage(pa.BufferReader(data)))
    return [r["page_id"] for _, _, r, _ in rows if r], [(at, n) for at, n, r, _ in rows if not r]


RECORDS = [page(n, PAYLOAD * (1 + 9000 * n)) for n in range(4)]


def test_several_records_in_one_member():
    packed = gzip.compress(b"".join(RECORDS))
    assert found(packed) == ([0, 1, 2, 3], [])
    assert found(packed + gzip.compress(page(4)) + page(5) + page(6) + gzip.compress(page(7))) == (list(range(8)), [])
    damaged = gzip.compress(RECORDS[0] + RECORDS[1].replace(b"made-up", b"damaged", 1) + RECORDS[2])
    assert found(damaged + packed) == ([0, 2, 0, 1, 2, 3], [(0, len(damaged))])


def test_a_member_that_is_cut_off_keeps_what_comes_before():
    noise = [page(n, np.random.default_rng(n).bytes(300_000)) for n in range(4)]
    packed = gzip.compress(b"".join(noise))
    cut = packed[: len(packed) * 7 // 8]
    assert found(cut) == ([0, 1, 2], [(0, len(cut))])
    assert found(cut + gzip.compress(page(9))) == ([0, 1, 2, 9], [(0, len(cut))])


def test_damage_between_members():
    members = [gzip.compress(r) for r in RECORDS]
    for k in range(4):
        broken = bytearray(members[k])
        broken[len(broken) // 2] ^= 255
        start = sum(map(len, members[:k]))
        data = b"".join([*members[:k], bytes(broken), *members[k + 1 :]])
        assert found(data) == ([n for n in range(4) if n != k], [(start, len(broken))])
    assert found(b"junk" + members[0] + b"WARC/1.1 junk" + members[1]) == ([0, 1], [(0, 4), (4 + len(members[0]), 13)])
    assert found(b"") == ([], []) and found(b"junk") == ([], [(0, 4)])


def test_plain_records():
    data = b"".join(RECORDS)
    assert found(data) == ([0, 1, 2, 3], [])
    start = len(RECORDS[0])
    assert found(data.replace(RECORDS[1], RECORDS[1][:-9])) == ([0, 2, 3], [(start, len(RECORDS[1]) - 9)])
    assert found(data[:-5]) == ([0, 1, 2], [(len(data) - len(RECORDS[3]), len(RECORDS[3]) - 5)])


def test_headers_of_any_length():
    long = page(1).replace(b"WARC-Date", b"X-Note: " + b"n" * (3 << 20) + b"\r\nWARC-Date", 1)
    assert found(page(0) + long + page(2)) == ([0, 1, 2], [])
    assert found(gzip.compress(page(0) + long + page(2))) == ([0, 1, 2], [])


def test_revisits_are_read_back(spark, tmp_path):
    text = "made-up page " * 100
    rows = [(1, text), (2, text), (3, "short"), (4, "short"), (5, None), (6, ""), (7, text), (None, text)]
    pages = spark.createDataFrame([(n, None, html) for n, html in rows], "page_id long, url string, html string")
    back = read_archives(write_archives(pages, str(tmp_path))).collect()
    assert {(r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in back} == {
        (n, "revisit" if html == text and n != 7 else "response", 7 if html == text and n != 7 else None, len(html or "")) for n, html in rows
    }
    assert len(back) == len(rows) and not any(r.gap for r in back)
    assert read_archives(write_archives(pages.limit(0), str(tmp_path / "none"))).count() == 0
