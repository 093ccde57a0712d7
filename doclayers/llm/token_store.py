"""Token ids of documents as compressed binary files, in ascending order of document id.

A file is a row of segments and ends with an index of them:

    file     = segment* , index, length of the index (8 bytes), magic
    segment  = header length (4 bytes), header, documents, frequency table, blocks
    index    = JSON: offset, length and number of ids per segment

A segment holds whole documents of a few million ids. Its header lists a
checkpoint for each block: position, number of ids and CRC-32 of the coded bytes.
All blocks of a segment share its frequency table and are coded independently,
so readers can start at any segment, and at any block in it.
"""

from __future__ import annotations

import json
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from doclayers.llm import rans
from doclayers.llm.files import new_file, open_file, spread
from doclayers.llm.tokenizing import cuts_at_spaces, load, pieces
from doclayers.staging import stage

MAGIC = b"IDSRANS1"
SEGMENT_IDS = 2_000_000
BLOCK_IDS = 1 << 18
MAX_LANES = 2048
END_ID = 2
#: Pieces of text, and characters of each, that a worker remembers: some 250 MB at most.
REMEMBERED, REMEMBERED_LENGTH = 1_200_000, 40

_ONE_WORD = re.compile(r"\S(?:[^ ]*\S)?")


@lru_cache(maxsize=1)
def byte_level_encoder(definition: str):
    """A function from a list of texts to their token ids, as little-endian 32-bit bytes.

    A worker keeps it from task to task, with the short pieces it has met. Long
    pieces are forgotten after each call, so memory stays bounded whatever the texts.
    """
    tokenizer = load(definition)
    vocabulary = tokenizer.get_vocab()
    opens = np.zeros(max(vocabulary.values()) + 1, bool)
    opens[[i for entry, i in vocabulary.items() if entry.startswith("Ġ")]] = True
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    known: dict[str, bytes] = {}

    def ids(text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def learn(new: set[str]) -> None:
        # Pieces without spaces or special strings start with the only token that
        # has a space in it, so many can be encoded at once and told apart.
        plain = list(filter(_ONE_WORD.fullmatch, new))
        for i in range(0, len(plain), 2000):
            some = plain[i : i + 2000]
            line = " " + " ".join(some)
            if any(s in line for s in special):
                some = [p for p in some if not any(s in p for s in special)]
                line = " " + " ".join(some)
            coded = ids(line) if some else np.zeros(0, "<u4")
            cuts = (np.flatnonzero(opens[coded]) * 4).tolist()
            data = coded.tobytes()
            known.update((p, data[a:b]) for p, a, b in zip(some, cuts, [*cuts[1:], len(data)], strict=bool(some)))
        for piece in new.difference(known):
            known[piece] = ids(" " + piece).tobytes()

    def encode(texts: list[str]) -> list[bytes]:
        split = [pieces(t) for t in texts]
        firsts = [parts.pop(0) for parts in split]
        if len(known) > REMEMBERED:
            known.clear()
        new = set().union(*split).difference(known)
        learn(new)
        coded = [ids(first).tobytes() + b"".join(map(known.__getitem__, parts)) for first, parts in zip(firsts, split)]
        for piece in new:
            if len(piece) > REMEMBERED_LENGTH:
                del known[piece]
        return coded

    encode.known = known
    return encode


def _encoder(definition: str):
    if cuts_at_spaces(definition):
        return byte_level_encoder(definition)
    tokenizer = load(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def pack_segment(doc_ids: list[int | None], documents: list[bytes]) -> bytes:
    """A segment of documents given as little-endian 32-bit ids."""
    ids = np.frombuffer(b"".join(documents), "<u4")
    symbols, freqs = rans.frequency_table(ids)
    starts = np.concatenate([[0], np.cumsum(freqs, dtype=np.uint64)[:-1]]).astype(np.uint64)
    rank = np.zeros(int(symbols.max(initial=0)) + 1, np.uint32)
    rank[symbols] = np.arange(len(symbols), dtype=np.uint32)
    blocks, checkpoints = [], []
    for at in range(0, len(ids), BLOCK_IDS):
        part = ids[at : at + BLOCK_IDS]
        lanes = max(1, min(MAX_LANES, len(part) // 64))
        coded = rans.encode(rank[part], freqs.astype(np.uint64), starts, lanes)
        checkpoints.append([sum(map(len, blocks)), len(part), zlib.crc32(coded), lanes])
        blocks.append(coded)
    docs = zlib.compress(
        np.array([d is None for d in doc_ids], np.uint8).tobytes()
        + np.array([d or 0 for d in doc_ids], "<i8").tobytes()
        + np.array([len(d) // 4 for d in documents], "<i8").tobytes()
    )
    table = zlib.compress(np.diff(symbols, prepend=np.uint32(0)).astype("<u4").tobytes() + freqs.astype("<u4").tobytes())
    header = json.dumps({"docs": [len(doc_ids), len(docs)], "table": [len(symbols), len(table)], "blocks": checkpoints}).encode()
    return b"".join([struct.pack("<I", len(header)), header, docs, table, *blocks])


def unpack_segment(data: bytes) -> tuple[list[int | None], list[np.ndarray]]:
    """The document ids and token ids of a segment. Damaged blocks raise ``ValueError``."""
    (size,) = struct.unpack_from("<I", data)
    header = json.loads(data[4 : 4 + size])
    (n_docs, docs_size), (n_symbols, table_size) = header["docs"], header["table"]
    at = 4 + size
    docs = zlib.decompress(data[at : at + docs_size])
    table = np.frombuffer(zlib.decompress(data[at + docs_size : at + docs_size + table_size]), "<u4")
    at += docs_size + table_size
    symbols = np.cumsum(table[:n_symbols], dtype=np.uint32)
    freqs = table[n_symbols:].astype(np.uint64)
    starts = np.concatenate([[0], np.cumsum(freqs)[:-1]]).astype(np.uint64)
    slots = np.repeat(np.arange(n_symbols, dtype=np.uint32), table[n_symbols:])
    ids = [np.zeros(0, np.uint32)]
    ends = [b[0] for b in header["blocks"][1:]] + [len(data) - at]
    for (offset, n, checksum, lanes), end in zip(header["blocks"], ends):
        coded = data[at + offset : at + end]
        if zlib.crc32(coded) != checksum:
            raise ValueError("a block's checksum is wrong")
        ids.append(symbols[rans.decode(coded, n, freqs, starts, slots, lanes)])
    null = np.frombuffer(docs, np.uint8, n_docs)
    doc_ids = np.frombuffer(docs, "<i8", n_docs, n_docs).tolist()
    lengths = np.frombuffer(docs, "<i8", n_docs, 9 * n_docs)
    return [None if z else d for z, d in zip(null, doc_ids)], np.split(np.concatenate(ids), np.cumsum(lengths)[:-1]) if n_docs else []


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text", end_id: int = END_ID) -> DataFrame:
    """Writes all documents to ``folder``; returns ``(file, part, n_ids)``, a row per file.

    Each document is its token ids and ``end_id``; a NULL text has only that.
    Ids of documents are integers; rows without one come first. ``tokenizer_file``
    is a ``.json`` of the tokenizers library.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(Path(tokenizer_file).read_text())
    end = struct.pack("<I", end_id)

    def write(batches):
        encode, part = _encoder(sent.value), TaskContext.get().partitionId()
        file = f"{folder}/part-{part:06d}.ids"
        doc_ids, documents, held, index, offset = [], [], 0, [], 0
        first = next(batches, None)
        if first is None:
            return
        with new_file(file) as out:

            def flush() -> None:
                nonlocal doc_ids, documents, held, offset
                if doc_ids:
                    data = pack_segment(doc_ids, documents)
                    out.write(data)
                    index.append([offset, len(data), held])
                    offset += len(data)
                    doc_ids, documents, held = [], [], 0

            while first is not None:
                for at in range(0, first.num_rows, 256):
                    some = first.slice(at, 256)
                    coded = encode([t or "" for t in some.column(1).to_pylist()])
                    for key, ids in zip(some.column(0).to_pylist(), coded):
                        doc_ids.append(key)
                        documents.append(ids + end)
                        held += len(ids) // 4 + 1
                        if held >= SEGMENT_IDS:
                            flush()
                first = next(batches, None)
            flush()
            listed = json.dumps(index).encode()
            out.write(listed + struct.pack("<Q", len(listed)) + MAGIC)
        yield pa.RecordBatch.from_pydict({"file": [file], "part": [part], "n_ids": [sum(x[2] for x in index)]})

    own = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    ordered = own.repartitionByRange("doc").sortWithinPartitions("doc")
    return stage(ordered.mapInArrow(write, "file string, part long, n_ids long"), "token-files")


def file_segments(file: str) -> Iterator[tuple[int, int, int]]:
    """``(offset, length, number of ids)`` of a file's segments."""
    with open_file(file) as f:
        tail = f.size() - 16
        f.seek(tail)
        length, magic = struct.unpack("<Q8s", f.read(16))
        if magic != MAGIC:
            raise ValueError(f"{file} is not a whole token file")
        f.seek(tail - length)
        yield from json.loads(f.read(length))


def read_token_files(files: DataFrame, with_ids: bool = True) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32, ids)`` per document of the files ``(file, part, n_ids)``.

    ``start`` counts the ids of all documents before. Segments are read in
    parallel. ``ids`` is left out without ``with_ids``.
    """

    def list_segments(batches):
        for batch in batches:
            for file, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows = []
                for offset, length, n in file_segments(file):
                    rows.append({"file": file, "offset": offset, "length": length, "start": start})
                    start += n
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["file"]) as f:
                    f.seek(row["offset"])
                    doc_ids, documents = unpack_segment(f.read(row["length"]))
                sizes = np.array([len(d) for d in documents], np.int64)
                columns = {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "start": pa.array(row["start"] + np.cumsum(sizes) - sizes),
                    "n_tokens": pa.array(sizes),
                    "ids_crc32": pa.array([zlib.crc32(d.astype("<u4").tobytes()) for d in documents], pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.array([d.astype(np.int32) for d in documents], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    n_files, n_ids = files.agg(F.count("*"), F.coalesce(F.sum("n_ids"), F.lit(0))).first()
    segments = spread(placed, n_files).mapInArrow(list_segments, "file string, offset long, length long, start long")
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return spread(segments, n_files + n_ids // SEGMENT_IDS).mapInArrow(read, schema)
