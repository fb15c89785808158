"""Byte-level encoding by distinct words, compared with tiktoken on whole texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import regex
import tiktoken

from salesmart.llm import byte_bpe
from salesmart.llm.byte_bpe import SPLIT_PATTERN, encode_distinct_words, exact_pattern, read_ranks


def whole_texts():
    return tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(), special_tokens={})


def test_words_of_any_script_are_split_as_tiktoken_splits_them():
    rng, encode, split = random.Random(1), whole_texts().encode_ordinary, regex.compile(exact_pattern()).findall
    usual, every = "ab1 \n\t'\xa0 .sét", [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for _ in range(3000):
        text = "".join(rng.choice(usual) if rng.random() < 0.6 else rng.choice(every) for _ in range(30))
        words = split(text)
        assert "".join(words) == text and [i for w in words for i in encode(w)] == encode(text), text


def test_every_row_is_encoded_and_decoded(texts, monkeypatch):
    rng = random.Random(2)
    rows = [(i, "".join(rng.choice(["the ", "day's", " 12", "\n\n", "  ", "été ", "日本", "<|endoftext|>", "\x00"]) for _ in range(rng.randrange(90))))
            for i in range(150)]
    rows += [(1, None), (2, ""), (None, "no key"), (None, None), rows[5], rows[5], (900, "the day " * 50_000), (901, "x" * 30_000)]
    monkeypatch.setattr(byte_bpe, "BLOCK_WORDS", 40)
    encode = whole_texts().encode_ordinary
    expected = sorted(((key, encode(text or ""), (text or "").encode()) for key, text in rows), key=str)
    for parts in (1, 5):
        done = encode_distinct_words(texts(rows).repartition(parts), read_ranks()).collect()
        assert all(r["n_tokens"] == len(r["token_ids"]) // 4 for r in done)
        assert sorted(((r["doc_id"], np.frombuffer(r["token_ids"], "<u4").tolist(), bytes(r["decoded"])) for r in done), key=str) == expected
    assert encode_distinct_words(texts([]), read_ranks()).count() == 0
