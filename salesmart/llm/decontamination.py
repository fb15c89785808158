"""Find benchmark items inside documents of any length.

An item of a few dozen words is a tiny part of a long document, so the MinHash of
the whole document would hide it. Items are therefore partitioned by size, and
each partition looks at the documents through overlapping windows of twice its
size: an item that occurs lies wholly in one of them, where it makes up a
known least share. Windows and items that agree in any MinHash value become
candidates, and exact containment of the item's shingles in the document decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import read_corpus, stored
from salesmart.llm.words import U64, hash_words, inside, phrases

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
# With windows of twice the partition's size, 32 values miss fewer than 1 in 10,000 items at the threshold.
HASHES = 32
ITEMS_AT_ONCE = 20_000

_LEAKS = "array<struct<item_id:bigint,containment:double>>"
_FACTORS = np.random.default_rng(5).integers(1, 2**62, HASHES, dtype=np.int64).astype(U64) * U64(2) + U64(1)


def _whole(hashes: np.ndarray) -> int:
    """The one shingle of a text under five words."""
    return int(phrases(hashes, len(hashes))[0])


@dataclass
class _Partition:
    """Items with nearly as many shingles as `size`, and their MinHash values."""

    size: int
    items: np.ndarray
    order: np.ndarray
    values: np.ndarray
    likely: np.ndarray


class _Items:
    """Shingles and size partitions of one block of items."""

    def __init__(self, ids: list[int], texts: list[bytes | None]) -> None:
        self.ids, self.shingles = ids, []
        self.short: dict[int, list[int]] = {}
        for words in hash_words(texts):
            for a, b in zip(words.offsets, words.offsets[1:]):
                if 0 < b - a < SHINGLE_WORDS:
                    self.short.setdefault(_whole(words.hashes[a:b]), []).append(ids[len(self.shingles)])
                self.shingles.append(np.unique(phrases(words.hashes[a:b], SHINGLE_WORDS)))
        sizes = np.array([len(s) for s in self.shingles])
        classes = np.ceil(2 * np.log2(np.maximum(sizes, 4) / 4)).astype(int)
        self.partitions = []
        for c in np.unique(classes[sizes > 0]):
            items = np.flatnonzero((classes == c) & (sizes > 0))
            values = np.array([[(self.shingles[i] * f).min() for i in items] for f in _FACTORS])
            order = np.argsort(values, axis=1)
            values = np.take_along_axis(values, order, axis=1)
            likely = np.zeros((HASHES, 1 << 16), dtype=bool)
            for k in range(HASHES):
                likely[k, values[k] >> U64(48)] = True
            self.partitions.append(_Partition(int(np.ceil(4 * 2 ** (c / 2))), items, order, values, likely))

    def find(self, texts: list[bytes | None]) -> list[list[dict]]:
        """For each text, the items it contains."""
        found: list[list[dict]] = [[] for _ in texts]
        for words in hash_words(texts):
            lengths = np.diff(words.offsets)
            for text in np.flatnonzero((lengths > 0) & (lengths < SHINGLE_WORDS)) if self.short else ():
                same = self.short.get(_whole(words.hashes[words.offsets[text]:words.offsets[text + 1]]), [])
                found[words.first + text] += [{"item_id": i, "containment": 1.0} for i in same]
            at = inside(words.offsets, SHINGLE_WORDS)
            if not len(at):
                continue
            shingles = phrases(words.hashes, SHINGLE_WORDS)[at]
            offsets = np.searchsorted(at, words.offsets)
            pairs = self._candidates(shingles, offsets)
            for text, item in zip(*(x.tolist() for x in pairs)):
                own = self.shingles[item]
                share = np.isin(own, shingles[offsets[text]:offsets[text + 1]]).mean()
                if share >= CONTAINMENT:
                    found[words.first + text].append({"item_id": self.ids[item], "containment": float(share)})
        return found

    def _candidates(self, shingles: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (text, item) pairs that share a MinHash value in some window."""
        lengths = np.diff(offsets)
        texts = np.flatnonzero(lengths)
        grids = []
        for p in self.partitions:
            blocks = -(-lengths[texts] // p.size)
            owner = np.repeat(texts, blocks)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            grids.append((p, owner, offsets[owner] + place * p.size, np.append(owner[1:] == owner[:-1], False)))
        pairs = [np.empty(0, dtype=np.int64)]
        for k, factor in enumerate(_FACTORS):
            hashed = shingles * factor
            for p, owner, starts, more in grids:
                low = np.minimum.reduceat(hashed, starts)
                low[more] = np.minimum(low[more], low[1:][more[:-1]])
                hit = np.flatnonzero(p.likely[k, low >> U64(48)])
                if not len(hit):
                    continue
                begin = np.searchsorted(p.values[k], low[hit], side="left")
                count = np.searchsorted(p.values[k], low[hit], side="right") - begin
                rows = np.repeat(np.arange(len(hit)), count)
                rank = np.arange(len(rows)) - np.repeat(np.cumsum(count) - count, count) + begin[rows]
                pairs.append(owner[hit[rows]] * len(self.ids) + p.items[p.order[k, rank]])
        return np.divmod(np.unique(np.concatenate(pairs)), len(self.ids))


def _search(known: _Items):
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(known.find(batch.tolist()))

    return F.pandas_udf(search, _LEAKS)


def mark_benchmark_items(docs: DataFrame, items: DataFrame, column: str = "benchmark_items") -> DataFrame:
    """Add the benchmark items that each document contains, as an array of (item_id, containment).

    An item is contained if at least 80% of its distinct five-word shingles occur
    in the document; upper and lower case are alike. A text under five words is one
    shingle, so such an item only matches documents of the same words. NULL and
    empty texts contain nothing. Repeated items are reported each. Items are read in
    blocks of bounded size, and every block is searched for in all documents; the
    finds are stored before the next block is read. `column` replaces a column of
    that name.
    """
    rows = items.select(F.col("item_id").cast("long"), F.encode(F.lower("text"), "utf-8")).toLocalIterator()
    marked = docs.withColumn(column, F.array().cast(_LEAKS))
    for number, block in enumerate(iter(lambda: list(islice(rows, ITEMS_AT_ONCE)), [])):
        if number:
            marked = stored(marked, "marked-documents")
        known = _Items([r[0] for r in block], [bytes(r[1]) if r[1] is not None else None for r in block])
        marked = marked.withColumn(column, F.concat(column, _search(known)(F.encode(F.lower("text"), "utf-8"))))
    return marked


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of its shingles that occur there."""
    marked = mark_benchmark_items(read_corpus(spark, data_dir, "documents").select("doc_id", "text"),
                                  read_corpus(spark, data_dir, "benchmark"))
    return marked.select("doc_id", F.explode("benchmark_items").alias("leak")).select("doc_id", "leak.item_id", "leak.containment")
