"""Exact BPE encoding and decoding of texts of any length by tree concatenation.

A text is halved until its leaves are short, the leaves are encoded on their
own, and neighbours are joined pairwise. A cut may fall inside a word, so each
join encodes a window around the cut again and widens it until it agrees with
both sides. Two kinds of agreement are exact: white space, which no token ever
spans, and two consecutive tokens that both encodings place alike, because a BPE
encoding is right as soon as each adjacent pair of its tokens is.

Words recur, so each task remembers the encoding of the words it has met.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm.tables import read_corpus

LEAF_CHARS = 4096
WINDOW_CHARS = 64
SLICE_CHARS = 250_000
REMEMBERED_WORDS = 150_000
# Results leave the task after this many rows, so that a worker never holds those of a whole batch.
ROWS_AT_ONCE = 500
TOKENIZER_FILE = "word_bpe_49k.json"

_WORD = re.compile("[^ \t-\r]+")
# What str.split() takes for white space but the tokenizer may not.
_OTHER_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


class Stretch(NamedTuple):
    """A long run of text without white space, encoded with each token's place."""

    text: str
    ids: list[int]
    places: list[tuple[int, int]]


def _words(text: str) -> list[str]:
    return _WORD.findall(text) if _OTHER_SPACE.search(text) else text.split()


def _steady(char: str) -> bool:
    """Whether normalization never combines `char` with what stands before it."""
    return char < "\u0300" or unicodedata.category(char)[0] != "M" and not "\u1160" <= char <= "\u11ff"


class TreeEncoder:
    """Encodes and decodes with one tokenizer, which must drop white space and join decoded tokens by blanks."""

    def __init__(self, spec: str, leaf: int = LEAF_CHARS, window: int = WINDOW_CHARS) -> None:
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self.tokenizer.decoder is not None or self.tokenizer.encode(" \n ", add_special_tokens=False).ids:
            raise ValueError("the tokenizer must drop white space and have no decoder")
        self.leaf, self.window = leaf, window
        self.tokens = {i: t for t, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        self.known: dict[str, tuple[bytes, str]] = {}

    def _stretch(self, text: str) -> Stretch:
        found = self.tokenizer.encode(text, add_special_tokens=False)
        return Stretch(text, found.ids, found.offsets)

    def _packed(self, ids: list[int]) -> tuple[bytes, str]:
        return np.array(ids, dtype="<u4").tobytes(), " ".join(map(self.tokens.__getitem__, ids))

    def _learn(self, words: set[str]) -> None:
        """Encode words not met before. Case and a closing comma or stop after a letter never change the rest."""
        plain: dict[str, tuple[str, str]] = {}
        for word in words:
            stem, close = word, ""
            if word.isascii() and "<|" not in word:
                stem = word.lower()
                if len(stem) > 1 and stem[-1] in ",." and stem[-2].isalpha():
                    stem, close = stem[:-1], stem[-1]
            plain[word] = (stem, close)
        new = list({part for pair in plain.values() for part in pair if part and part not in self.known})
        for part, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[part] = self._packed(found.ids)
        for word, (stem, close) in plain.items():
            if close:
                a, b = self.known[stem], self.known[close]
                self.known[word] = (a[0] + b[0], f"{a[1]} {b[1]}")
            elif stem != word:
                self.known[word] = self.known[stem]

    def _join(self, left: str | Stretch, right: str | Stretch) -> str | Stretch:
        """Encode one run of text that a cut had split into `left` and `right`."""
        a, b = (x if isinstance(x, str) else x.text for x in (left, right))
        width = self.window
        while width < max(len(a), len(b)):
            left, right = (self._stretch(x) if isinstance(x, str) else x for x in (left, right))
            start = max(0, len(a) - width)
            middle = self._stretch(a[start:] + b[:width])
            places = [(s + start, e + start) for s, e in middle.places]
            at = {p: i for i, p in enumerate(places)}

            def agreed(side: Stretch, shift: int, order: range) -> tuple[int, int] | None:
                for i in order:
                    (s, e), (s2, e2) = side.places[i], side.places[i + 1]
                    j = at.get((s + shift, e + shift))
                    if j is not None and e == s2 and j + 1 < len(places) and places[j + 1] == (s2 + shift, e2 + shift) \
                            and middle.ids[j] == side.ids[i] and middle.ids[j + 1] == side.ids[i + 1] \
                            and _steady(side.text[e]):
                        return i, j
                return None

            first = np.searchsorted([s for s, _ in left.places], start) if start else 0
            last = np.searchsorted([s for s, _ in right.places], width) if width < len(b) else 0
            before = agreed(left, 0, range(len(left.ids) - 2, int(first) - 1, -1)) if start else (-1, -1)
            after = agreed(right, len(a), range(int(last) - 1)) if width < len(b) else (len(right.ids) - 1, len(places) - 1)
            if before and after and before[1] <= after[1]:
                tail = [(s + len(a), e + len(a)) for s, e in right.places[after[0] + 1:]]
                return Stretch(a + b, left.ids[:before[0] + 1] + middle.ids[before[1] + 1:after[1] + 1] + right.ids[after[0] + 1:],
                               left.places[:before[0] + 1] + places[before[1] + 1:after[1] + 1] + tail)
            width *= 2
        whole = a + b
        return whole if len(whole) <= 2 * self.window else self._stretch(whole)

    def _tree(self, text: str) -> list[str | Stretch]:
        """The runs of `text`: short ones as words still to look up, long ones encoded."""
        if len(text) <= self.leaf:
            words = _words(text)
            return words if len(text) <= 2 * self.window or max(map(len, words), default=0) <= 2 * self.window else \
                [w if len(w) <= 2 * self.window else self._stretch(w) for w in words]
        half = len(text) // 2
        left, right = self._tree(text[:half]), self._tree(text[half:])
        if left and right and _WORD.fullmatch(text[half - 1:half + 1]):
            right[0] = self._join(left.pop(), right[0])
        left.extend(right)
        return left

    def encode(self, texts: list[str]) -> list[tuple[bytes, str]]:
        """(token ids as little-endian unsigned 32-bit integers, decoded text) of each text.

        Works on about a quarter of a million characters at a time, since words take far more memory than text.
        """
        done, first = [], 0
        while first < len(texts):
            last, held = first, 0
            while last < len(texts) and held < SLICE_CHARS:
                held += len(texts[last])
                last += 1
            done += self._encode_slice(texts[first:last])
            first = last
        return done

    def _encode_slice(self, texts: list[str]) -> list[tuple[bytes, str]]:
        trees = [self._tree(text) for text in texts]
        self._learn({r for runs in trees for r in runs if r.__class__ is str and r not in self.known})
        done = []
        for runs in trees:
            parts = [self.known[r] if r.__class__ is str else self._packed(r.ids) for r in runs]
            done.append((b"".join([p[0] for p in parts]), " ".join([p[1] for p in parts if p[1]])))
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        return done


@lru_cache(maxsize=2)
def _encoder(spec: str) -> TreeEncoder:
    return TreeEncoder(spec)


def _encoded(batches: Iterator, spec: str, text: str, kept: list[str]) -> Iterator:
    """Arrow batches of the `kept` columns with the ids and the decoded text of each row."""
    import pyarrow as pa

    # A task has one core; more threads would only hold memory of their own.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    memory = pa.default_memory_pool()
    memory.release_unused()
    encoder = _encoder(spec)
    for batch in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, ROWS_AT_ONCE)):
        done = encoder.encode([t or "" for t in batch.column(text).to_pylist()])
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(c) for c in kept], pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())],
            names=[*kept, "token_ids", "decoded_text"])
        memory.release_unused()
    # Spark keeps the Python process for later tasks, which need the memory.
    encoder.known.clear()


def encode_and_decode(docs: DataFrame, spec: str, text: str = "text") -> DataFrame:
    """Add `n_tokens`, `token_ids` and `decoded_text` to every row of `docs`.

    `spec` is the JSON of a `tokenizers` file. `token_ids` holds little-endian
    unsigned 32-bit integers, the layout of a token shard. NULL and empty texts
    have no tokens and decode to an empty text. Columns of these names are replaced.
    """
    names = ("n_tokens", "token_ids", "decoded_text")
    kept = [f for f in docs.schema.fields if f.name not in names]
    schema = docs.select(*[F.col(f"`{f.name}`") for f in kept]).schema.add("token_ids", "binary").add("decoded_text", "string")

    def run(batches: Iterator) -> Iterator:
        return _encoded(batches, spec, text, [f.name for f in kept])

    return docs.mapInArrow(run, schema).withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The JSON of a tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return encode_and_decode(docs, read_tokenizer()).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))
