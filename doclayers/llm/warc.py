"""Web pages as WARC archives, and a reader that salvages damaged ones.

Each record is a gzip member of its own. Pages with the payload of another page
are written as revisits that refer to it.

The reader takes plain records and gzip members of one or many records. It checks
every record: the member's own checksum, the version line, the content length and
the payload digest, if its algorithm is known. After a failed check it searches
the following bytes for the next member or version line that begins a valid
record, goes on from there, and reports the bytes between as a gap. It holds one
record at a time, however long the file or the member is.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from doclayers.llm.files import new_file, open_file, spread
from doclayers.staging import stage

MIN_REVISIT_BYTES = 1000
FILE_BYTES = 1 << 28
CHUNK = 1 << 20
MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
_START = re.compile(re.escape(MEMBER) + b"|" + re.escape(VERSION))
_FIELD = re.compile(rb"[^\s:]+[ \t]*:|[ \t]")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Algorithms of payload digests, by their labels without hyphens.
DIGESTS = ("md5", "sha1", "sha224", "sha256", "sha384", "sha512")
RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long"


class Damaged(Exception):
    """A record that fails a check."""


class BrokenMember(Damaged):
    """A gzip member that can't be decompressed to its end."""


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit if it refers to another page; its block keeps the HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    digest = base64.b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Refers-To", None if refers_to is None else f"<urn:page:{refers_to}>"),
        ("WARC-Profile", None if refers_to is None else REVISIT_PROFILE),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _gzip(data: bytes) -> bytes:
    coder = zlib.compressobj(6, zlib.DEFLATED, 31)
    return coder.compress(data) + coder.flush()


def write_archives(
    pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html", date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Writes a record per page to ``.warc.gz`` files; returns ``(file, n_records)``.

    Of pages with equal payloads of at least 1000 bytes the one with the largest
    id is the response, the others are revisits. A NULL payload is written as an
    empty one, a NULL id as none. ``date`` is the crawl date in the records.
    """
    own = pages.select(
        F.col(page_id).cast("long").alias("page"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload")
    )
    keyed = own.withColumn("digest", F.when(F.length("payload") >= MIN_REVISIT_BYTES, F.sha1("payload")))
    first = (
        keyed.where("digest IS NOT NULL").groupBy("digest").agg(F.max("page").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    )
    refers = F.when(F.col("page").isNull() | (F.col("page") != F.col("first")), F.col("first"))
    linked = keyed.join(stage(first, "payloads"), "digest", "left").select("page", "url", "payload", refers.alias("refers_to"))

    def write(batches):
        part, number, batch, at = TaskContext.get().partitionId(), 0, next(batches, None), 0
        while batch is not None:
            file, size, n = f"{folder}/pages-{part:06d}-{number:04d}.warc.gz", 0, 0
            with new_file(file) as out:
                while batch is not None and size < FILE_BYTES:
                    row = [c[at].as_py() for c in batch.columns]
                    size += out.write(_gzip(warc_record(row[0], row[1], row[2], row[3], date))) or 0
                    n, at = n + 1, at + 1
                    while batch is not None and at >= batch.num_rows:
                        batch, at = next(batches, None), 0
            number += 1
            yield pa.RecordBatch.from_pydict({"file": [file], "n_records": [n]})

    return stage(linked.mapInArrow(write, "file string, n_records long"), "archives")


def stated_digest(field: str) -> tuple[str, bytes] | None:
    """Algorithm and value of a digest like ``sha1:...`` in hexadecimal, base32 or base64; None if the algorithm is unknown.

    A value that can't be read is empty. A digest without a label is taken for SHA-1 if it has the length of one.
    """
    label, labelled, value = field.rpartition(":")
    name, value = label.strip().lower().replace("-", "") if labelled else "sha1", value.strip().rstrip("=")
    if name not in DIGESTS:
        return None
    size = hashlib.new(name, usedforsecurity=False).digest_size
    try:
        if len(value) == 2 * size:
            return name, bytes.fromhex(value)
        if len(value) == -(-size * 8 // 5):
            return name, base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)
        if len(value) == -(-size * 4 // 3):
            return name, base64.b64decode(value + "=" * (-len(value) % 4), altchars=b"-_" if re.search("[-_]", value) else None, validate=True)
    except ValueError:
        pass
    return (name, b"") if labelled else None


def parse_record(data: bytes) -> dict:
    """The fields of a record and its payload; ``payload_digest`` is the stated one in hexadecimal."""
    head, _, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    if not lines[0].startswith(VERSION.decode()):
        raise Damaged("no version line")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
    if not fields.get("content-length", "").isdigit() or len(rest) != int(fields["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        raise Damaged("the content length is wrong")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    kind, digest = fields.get("warc-type"), stated_digest(fields.get("warc-payload-digest", ""))
    size = len(payload)
    if kind == "revisit" and (told := re.search(rb"(?im)^content-length:\s*(\d+)\s*$", http + b"\r\n")):
        size = int(told[1])
    if kind == "response" and digest and hashlib.new(digest[0], payload, usedforsecurity=False).digest() != digest[1]:
        raise Damaged("the payload digest is wrong")
    page = re.compile(r"<urn:page:(-?\d+)>")
    number = lambda name: int(m[1]) if (m := page.fullmatch(fields.get(name, ""))) else None
    return {
        "page_id": number("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "record_type": kind,
        "refers_to": number("warc-refers-to"),
        "payload_digest": digest[1].hex() or None if digest else None,
        "payload_bytes": size,
        "payload": payload if kind == "response" else None,
    }


class _Content:
    """The records at a position of a file: all of one gzip member, or plain ones that follow each other."""

    def __init__(self, f, at: int):
        f.seek(at)
        start = f.read(len(VERSION))
        if start != VERSION and not start.startswith(MEMBER):
            raise Damaged("neither a member nor a version line")
        f.seek(at)
        self.file, self.at, self.end = f, at, at
        self.decoder = None if start == VERSION else zlib.decompressobj(31)
        self.held, self.step = bytearray(), CHUNK >> 4

    def _read(self) -> bytes:
        data = self.file.read(self.step)
        self.step = min(2 * self.step, CHUNK)
        return data

    def _fill(self, n: int) -> bool:
        """Reads on until ``n`` bytes are held; False if the content ends before."""
        while len(self.held) < n:
            if self.decoder is None:
                data = self._read()
                if not data:
                    return False
                self.held += data
                continue
            if self.decoder.eof:
                return False
            data = self.decoder.unconsumed_tail or self._read()
            try:
                found = self.decoder.decompress(data, CHUNK)
            except zlib.error as e:
                raise BrokenMember("the member can't be decompressed") from e
            if not (data or found or self.decoder.eof):
                raise BrokenMember("the member is cut off")
            self.held += found
            self.end = self.file.tell() - len(self.decoder.unconsumed_tail) - len(self.decoder.unused_data)
        return True

    def _next_record(self) -> bytes:
        """The record that the held bytes begin with. Its header may have any length but must consist of fields."""
        self._fill(len(VERSION))
        if not self.held.startswith(VERSION):
            raise Damaged("no version line")
        line = seen = 0
        while (end := self.held.find(b"\r\n", max(line, seen - 1))) != line:
            if line and (end >= 0 or len(self.held) - line > 1000) and not _FIELD.match(self.held, line):
                raise Damaged("the header has a line that is no field")
            if end >= 0:
                line = end + 2
                continue
            seen = len(self.held)
            if not self._fill(seen + 1):
                raise Damaged("the header has no end")
        length = re.search(rb"(?im)^content-length:\s*(\d+)\s*$", self.held[:line])
        if not length:
            raise Damaged("no content length")
        size = line + 2 + int(length[1]) + 4
        if self.decoder is None and self.end + size > self.file.size() or not self._fill(size):
            raise Damaged("the record is cut off")
        return bytes(self.held[:size])

    def _skip(self) -> None:
        """Moves to the next version line in the member, or to its end."""
        del self.held[:1]
        while (found := self.held.find(VERSION)) < 0:
            del self.held[: max(0, len(self.held) - len(VERSION) + 1)]
            if not self._fill(len(self.held) + 1):
                found = len(self.held)
                break
        del self.held[:found]

    def records(self):
        """Yields ``(offset, end, record, None)`` or, for what is damaged within a member, ``(offset, end, None, reason)``.

        Plain records end before the first damaged one. A member's last record
        counts only once the checksum at the member's end is right.
        """
        why, any_found = None, False
        while self._fill(1):
            try:
                data = self._next_record()
                record = parse_record(data)
            except BrokenMember:
                raise
            except Damaged as e:
                if self.decoder is None and any_found:
                    return
                if self.decoder is None or not (any_found or why or self.held.startswith(VERSION)):
                    raise
                why = why or str(e)
                self._skip()
                continue
            any_found = True
            del self.held[: len(data)]
            if self.decoder is None:
                self.end += len(data)
                yield self.end - len(data), self.end, record, None
                continue
            self._fill(1)
            if why:
                yield self.at, self.end, None, why
                why = None
            yield self.at, self.end, record, None
        if why:
            yield self.at, self.end, None, why


def _next_start(f, at: int) -> int:
    """The next position that looks like the start of a record, or the end of the file."""
    keep = len(VERSION) - 1
    f.seek(at)
    held = b""
    while data := f.read(CHUNK):
        held += data
        if found := _START.search(held):
            return at + found.start()
        at += max(0, len(held) - keep)
        held = held[-keep:]
    return f.size()


def salvage(f):
    """Yields ``(offset, length, record, None)`` or, for a gap, ``(offset, length, None, reason)``.

    Records that share a gzip member have its offset, and reach to where the
    member must be read for them. Of a member that breaks off, the records before
    the break are returned, and its bytes are a gap as well.
    """
    at, size = 0, f.size()
    lost, why = None, None
    while at < size:
        try:
            content = _Content(f, at)
            for begin, end, record, gap in content.records():
                if lost is not None:
                    yield lost, at - lost, None, why
                    lost = None
                yield begin, end - begin, record, gap
            at = content.end
        except Damaged as e:
            if lost is None:
                lost, why = at, str(e)
            at = _next_start(f, at + 1)
    if lost is not None:
        yield lost, size - lost, None, why


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """A row per record and per gap of the archives named in ``file``.

    ``file, offset, length`` say where it lies. Gaps have a ``gap`` reason and no
    record fields; ``payload`` is left out without ``payloads``.
    """
    schema = T._parse_datatype_string(f"file string, offset long, length long, gap string, {RECORD}" + ", payload binary" * payloads)
    names = schema.fieldNames()
    arrow = pa.schema([(n, {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[schema[n].dataType.simpleString()]) for n in names])

    def read(batches):
        for batch in batches:
            for file in batch.column(0).to_pylist():
                with open_file(file) as f:
                    rows, size = [], 0
                    for offset, length, record, gap in salvage(f):
                        rows.append({"file": file, "offset": offset, "length": length, "gap": gap, **(record or {})})
                        size += len((record or {}).get("payload") or b"") if payloads else 1000
                        if not payloads:
                            rows[-1].pop("payload", None)
                        if size > 16 * CHUNK:
                            yield pa.RecordBatch.from_pylist(rows, arrow)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, arrow)

    return spread(files.select("file"), files.count()).mapInArrow(read, schema)
