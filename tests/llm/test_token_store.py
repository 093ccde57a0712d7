"""Token ids of odd texts, and what a worker remembers of them."""

import os
from pathlib import Path

import numpy as np

from doclayers.llm import token_store


def test_encoder_agrees_with_the_library_and_forgets_long_pieces(monkeypatch):
    definition = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    texts = [
        "", " ", "one", " one  two\n\nthree ", "a\tb c\n d", "x <|endoftext|> y", "<|endoftext|>", "word<|endoftext|>word word", "é ü 漢字 漢字",
        "a b  c", "漢" * 5000 + " end", "tail ", "\nline one\nline two.", "it's we'll  'tis",
    ]
    texts += [f"long{'z' * 200}{i} short{i % 7}" for i in range(400)]
    encode = token_store.byte_level_encoder(definition)
    plain = token_store.load(definition)
    for _ in range(2):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in encode(texts)]
        assert found == [plain.encode(t, add_special_tokens=False).ids for t in texts]
        assert all(len(piece) <= token_store.REMEMBERED_LENGTH for piece in encode.known)
    monkeypatch.setattr(token_store, "REMEMBERED", 3)
    encode(["a b c d e"])
    encode(["f g"])
    assert len(encode.known) < 5
