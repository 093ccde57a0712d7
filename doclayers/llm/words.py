"""Words and word shingles as native column expressions, and long texts in pieces."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def fold(text: Column) -> Column:
    """Lower-cases A to Z and leaves every other character alone."""
    return F.translate(text, UPPER, UPPER.lower())


def words(text: Column, pattern: str = WORD) -> Column:
    """The words of a text in order; NULL gives NULL."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def shingle_rows(docs: DataFrame, keys: list[str], text: str, n: int, pattern: str = WORD) -> DataFrame:
    """One row per run of ``n`` folded words: ``keys``, its first word's index
    ``at`` and a 64-bit ``shingle`` hash. Shorter texts give none.

    The word array is only referred to, never copied per row: the explode, the
    hash and whatever filter or broadcast join follows run in one generated loop.
    (An outer explode, because for others Spark adds a filter that splits the
    text again.)
    """
    split = docs.select(*keys, words(fold(F.col(text)), pattern).alias("_words"))
    run = [F.get("_words", F.col("at") + k) for k in range(1, n)]
    return (
        split.select(*keys, "_words", F.posexplode_outer("_words").alias("at", "_word"))
        .where(F.col("at") <= F.size("_words") - n)
        .select(*keys, "at", F.xxhash64("_word", *run).alias("shingle"))
    )


_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def pieces(text: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """A text cut at white space, so that the words of long ones never lie in memory together."""
    at = 0
    while at < len(text):
        cut = _SPACE.search(text, at + size)
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end
