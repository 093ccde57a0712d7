"""Shared parts of the operators that apply a public tokenizer file.

Byte-level tokenizers never join text across a single space between two words:
the space belongs to the word after it. So a text can be cut there, and each
different piece needs to be tokenized only once per worker.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

from tokenizers import Tokenizer

#: Pieces remembered per worker; beyond that it starts anew.
MAX_REMEMBERED = 600_000

_TWO_SPACES = re.compile(r"\s\s")
_SINGLE_SPACE = re.compile(r"(?<!\s) (?!\s)")


@lru_cache(maxsize=2)
def load(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


def cuts_at_spaces(definition: str) -> bool:
    """Whether the tokenizer is byte-level with the usual split and changes nothing before it."""
    rules = json.loads(definition)
    split = rules.get("pre_tokenizer") or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    added = all(not (t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"]) for t in rules.get("added_tokens", []))
    return plain and added and not rules.get("normalizer") and not rules.get("truncation") and not rules.get("padding")


def pieces(text: str) -> list[str]:
    """The text cut at single spaces; all but the first piece keep theirs out of sight."""
    return _SINGLE_SPACE.split(text) if _TWO_SPACES.search(text) else text.split(" ")
