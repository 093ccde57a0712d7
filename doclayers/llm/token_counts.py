"""Counts tokens per document.

Many pre-tokens are a vocabulary entry and stay one token. Which entries do is
proved beforehand by merging each of them alone. Pre-tokens among them count as
one by a set lookup, and only the rest is merged.
"""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from doclayers.llm.tokenizing import MAX_REMEMBERED, cuts_at_spaces, load, pieces

MAX_TOKENS = 512


def whole_tokens(definition: str) -> frozenset[str]:
    """The vocabulary entries that the tokenizer's own merges leave as one token."""
    tokenizer = load(definition)
    merge = tokenizer.model.tokenize
    return frozenset(entry for entry in tokenizer.get_vocab(with_added_tokens=False) if len(merge(entry)) == 1)


def byte_level_counter(definition: str, whole: frozenset[str]):
    """A function that counts the tokens of a text."""
    tokenizer = load(definition)
    split, merge = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    known: dict[str, int] = {}

    def count_piece(piece: str) -> int:
        if any(s in piece for s in special):
            return len(tokenizer.encode(piece, add_special_tokens=False).ids)
        return sum(1 if part in whole else len(merge(part)) for part, _ in split(piece))

    def count(text: str) -> int:
        first, *rest = pieces(text)
        total = count_piece(first)
        if len(known) > MAX_REMEMBERED:
            known.clear()
        for piece in rest:
            n = known.get(piece)
            if n is None:
                n = known[piece] = count_piece(" " + piece)
            total += n
        return total

    return count


def _counter(kind: str, data: bytes, whole: frozenset[str] | None):
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor

        pieces_of = SentencePieceProcessor(model_proto=data)
        return lambda text: len(pieces_of.encode(text, add_bos=False, add_eos=False))
    if whole is not None:
        return byte_level_counter(data.decode(), whole)
    tokenizer = load(data.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def count_tokens(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text", max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row.

    ``tokenizer_file`` is a ``.json`` of the tokenizers library or a ``.model``
    of sentencepiece, read once here and sent to the tasks. No tokens are added
    to a text; special strings inside it are handled as the library does by
    default. NULL counts as an empty text.
    """
    file = Path(tokenizer_file)
    data, kind = file.read_bytes(), file.suffix
    whole = whole_tokens(data.decode()) if kind == ".json" and cuts_at_spaces(data.decode()) else None
    sent = docs.sparkSession.sparkContext.broadcast((kind, data, whole))

    def run(batches):
        count = _counter(*sent.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            n_bytes = [len((t or "").encode()) for t in texts]
            n_tokens = [count(t) if t else 0 for t in texts]
            columns = [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "n_bytes", "n_tokens"])

    own = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    schema = T.StructType([T.StructField("doc", own.schema["doc"].dataType), T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return own.mapInArrow(run, schema).select(
        F.col("doc").alias(doc_id), "n_bytes", "n_tokens", (F.col("n_tokens") > max_tokens).alias("over_limit")
    )
