"""Byte-level BPE encoding in which every distinct word of the corpus is encoded once.

Texts are split into words (pre-tokens) block by block. A block keeps each of its
distinct words once and its texts as lists of word numbers. The distinct words of all
blocks are shuffled by a hash of the word, so that equal words meet in one task and
are encoded there once. Their ids go back to the blocks, where each text is put
together by its word numbers. Decoding looks the ids up in the table of token bytes.

Only distinct words, ids and packed word numbers are shuffled, never texts, and a word
that occurs everywhere counts once per block.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import read_corpus, stored

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
BLOCK_WORDS = 400_000
BLOCK_PLACES = 8_000_000
CHUNK_PLACES = 250_000
REMEMBERED_WORDS = 500_000
# Everything shuffled or stored is compressed once at this zstd level, which costs less time than the disk it saves.
COMPRESSION = 15
# No UTF-8 text holds this byte, so it can separate words.
_BETWEEN = b"\xff"


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> dict[bytes, int]:
    """The token table of a rank file in `folder`, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _ranges(chars: set[str]) -> str:
    """The inside of a character class that matches `chars`."""
    codes = np.array(sorted(map(ord, chars)) or [0])
    gaps = np.flatnonzero(np.diff(codes) > 1)
    return "".join(rf"\U{codes[a]:08x}-\U{codes[b]:08x}" for a, b in zip([0, *(gaps + 1)], [*gaps, -1])) if chars else ""


@lru_cache(maxsize=1)
def exact_pattern() -> str:
    """The split pattern for `regex`, with the letters and numbers of tiktoken's own Unicode version."""
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    pattern = SPLIT_PATTERN
    for name in (r"\p{L}", r"\p{N}"):
        only = tiktoken.Encoding("class", pat_str=name, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
        theirs, ours = set(only.decode(only.encode_ordinary(every))), set(regex.findall(name, every))
        more, fewer = _ranges(theirs - ours), _ranges(ours - theirs)
        pattern = pattern.replace(name, f"[[{name}{more}]--[{fewer}]]" if fewer else f"[{name}{more}]")
    return f"(?V1){pattern}"


def _compress(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.Codec("zstd", compression_level=COMPRESSION).compress(data, asbytes=True)


def _decompress(packed: bytes) -> bytes:
    return pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True)


def _pack(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit integers with equal-order bytes side by side, which compresses small numbers well."""
    return _compress(np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes())


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(_decompress(packed), np.uint8).reshape(4, -1).T).view("<u4").ravel()


class _Block:
    """Distinct words of some documents, and the documents as numbers of these words."""

    def __init__(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.keys: list = []
        self.texts: list[np.ndarray] = []

    def add(self, key: object, words: list[str]) -> None:
        self.keys.append(key)
        self.texts.append(np.fromiter(map(self.numbers.__getitem__, words), np.uint32, len(words)))

    def rows(self, block: int, buckets: int) -> Iterator[dict]:
        """One row per bucket of words, then one per chunk of documents. Frequent words get low numbers."""
        places = np.concatenate(self.texts)
        by_use = np.argsort(-np.bincount(places, minlength=len(self.numbers)), kind="stable")
        rank = np.empty(len(by_use), dtype=np.uint32)
        rank[by_use] = np.arange(len(by_use))
        words = [word.encode() for word in self.numbers]
        words = [words[i] for i in by_use]
        bucket = np.fromiter((zlib.crc32(w) % buckets for w in words), np.int64, len(words))
        order = np.argsort(bucket, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            if len(own):
                yield {"block": block, "bucket": int(bucket[own[0]]), "numbers": _pack(np.diff(own, prepend=0)),
                       "data": _compress(_BETWEEN.join([words[i] for i in own]))}
        first, held = 0, 0
        for last, text in enumerate(self.texts, 1):
            held += len(text)
            if held >= CHUNK_PLACES or last == len(self.texts):
                yield {"block": block, "keys": self.keys[first:last], "lengths": [len(t) for t in self.texts[first:last]],
                       "numbers": _pack(rank[np.concatenate(self.texts[first:last])])}
                first, held = last, 0


def _split_texts(buckets: int, schema: pa.Schema, exact: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Up to this character, both libraries agree on letters and numbers, and the plain pattern is faster.
        plain, full, beyond = regex.compile(SPLIT_PATTERN).findall, regex.compile(exact).findall, regex.compile("[\u0370-\U0010ffff]").search
        blocks = count(TaskContext.get().partitionId() << 32)
        block, held = _Block(), 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                whole = text.as_py() or ""
                words = (full if beyond(whole) else plain)(whole)
                block.add(key, words)
                held += len(words)
                if held >= BLOCK_PLACES or len(block.numbers) >= BLOCK_WORDS:
                    yield pa.RecordBatch.from_pylist(list(block.rows(next(blocks), buckets)), schema=schema)
                    block, held = _Block(), 0
        if block.keys:
            yield pa.RecordBatch.from_pylist(list(block.rows(next(blocks), buckets)), schema=schema)
    return run


@lru_cache(maxsize=1)
def _encoding(ranks: tuple[tuple[bytes, int], ...]) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=dict(ranks), special_tokens={})


def _encode_words(ranks: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace the words of each row by their ids and the number of ids per word."""
    table = tuple(ranks.items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, known = _encoding(table).encode_ordinary, {}
        for batch in batches:
            ids, sizes = [], []
            for data in batch.column("data"):
                words = _decompress(data.as_py()).split(_BETWEEN)
                for word in words:
                    if word not in known:
                        known[word] = encode(word.decode())
                found = [known[word] for word in words]
                sizes.append(_pack(np.array([len(f) for f in found])))
                ids.append(_pack(np.array([i for f in found for i in f])))
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("numbers"), pa.array(ids, pa.binary()), pa.array(sizes, pa.binary())],
                                             names=["block", "numbers", "data", "sizes"])
    return run


def _assemble(ranks: dict[bytes, int], key_type: pa.DataType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Put texts together: of each block, the rows with ids come first, then its documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = {rank: token for token, rank in ranks.items()}
        block, parts, ids, starts, sizes = None, [], None, None, None
        for batch in batches:
            for row in range(batch.num_rows):
                own, keys, lengths, numbers, data, counts = (batch.column(i)[row].as_py() for i in range(6))
                if own != block:
                    block, parts, ids = own, [], None
                if keys is None:
                    parts.append((np.cumsum(_unpack(numbers)), _unpack(data), _unpack(counts)))
                    continue
                if ids is None:
                    # Lay out the ids by word number; `starts` tells where those of a word begin.
                    words = np.concatenate([p[0] for p in parts] or [np.empty(0, np.int64)])
                    ids = np.concatenate([p[1] for p in parts] or [np.empty(0, np.uint32)])
                    each = np.concatenate([p[2] for p in parts] or [np.empty(0, np.uint32)]).astype(np.int64)
                    starts, sizes, parts = np.empty(len(words), np.int64), np.empty(len(words), np.int64), []
                    starts[words], sizes[words] = np.cumsum(each) - each, each
                places = _unpack(numbers)
                each = sizes[places]
                ends = np.cumsum(each)
                tokens = ids[np.repeat(starts[places] - (ends - each), each) + np.arange(ends[-1] if len(ends) else 0)]
                borders = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(lengths)])]
                texts = [tokens[a:b] for a, b in zip(borders[:-1], borders[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, key_type), pa.array(np.diff(borders)), pa.array([t.astype("<u4").tobytes() for t in texts], pa.binary()),
                     pa.array([b"".join(map(token_bytes.__getitem__, t.tolist())) for t in texts], pa.binary())],
                    names=["key", "n_tokens", "token_ids", "decoded"])
    return run


def encode_distinct_words(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, token_ids, decoded) of every row of `docs`, encoded by the token table `ranks`.

    `token_ids` holds little-endian unsigned 32-bit integers and `decoded` the bytes
    that they stand for, which are the text in UTF-8. NULL and empty texts have no
    tokens. Repeated and NULL keys are kept, one result per row; other columns are
    left out. The texts are split once and stored in blocks under the checkpoint folder.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()
    shape = f"block long, keys array<{key_type}>, lengths array<long>, numbers binary, data binary, "
    from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

    split = spark.createDataFrame([], shape + "bucket int").schema
    blocks = stored(rows.mapInArrow(_split_texts(buckets, to_arrow_schema(split), exact_pattern()), split), "word-blocks")
    words = blocks.where("keys is null").select("block", "bucket", "numbers", "data").repartition(buckets, "bucket")
    encoded = words.mapInArrow(_encode_words(ranks), "block long, numbers binary, data binary, sizes binary")
    both = blocks.where("keys is not null").drop("bucket").unionByName(encoded, allowMissingColumns=True)
    together = both.repartition("block").sortWithinPartitions("block", F.col("keys").isNotNull())
    done = together.select("block", "keys", "lengths", "numbers", "data", "sizes").mapInArrow(
        _assemble(ranks, to_arrow_type(rows.schema["key"].dataType)), f"key {key_type}, n_tokens long, token_ids binary, decoded binary")
    return done.withColumnRenamed("key", key)


def distinct_word_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded bytes of every document."""
    docs = read_corpus(spark, data_dir, "documents")
    return encode_distinct_words(docs, read_ranks()).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
