"""Remove long word passages that already occur in an earlier document.

Recompression: in a few rounds, neighbouring symbols (words at first) merge into
pairs. Whether two symbols merge, and the name of the pair, depend on the two
names alone, so every task names alike and equal passages get equal symbols
everywhere but at their borders. Equal neighbours never merge, so a run keeps
its symbols; its phrases are equal and are sent only once. Phrases of
high-level symbols that several documents share reveal the possible repeats;
the fingerprints of whole windows there verify them.

With windows of w words and r rounds, the border of a window can differ by at
most 2**r - 1 words, and a symbol has at most 2**r words. A repeated window
therefore holds a known least number of common symbols; the phrase sampling
is set so that at least one common phrase of each repeated window is sent.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import membership, read_corpus, stored
from salesmart.llm.words import U64, hash_words, inside, mix, phrases, sliding_min

WINDOW = 50
ROUNDS = 2
PHRASE = 6


def _recompress(names: np.ndarray, owners: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """(symbol names, index of each symbol's first word) after `rounds` rounds of pairing within each text."""
    starts = np.arange(len(names))
    for level in range(rounds):
        left = (mix(names, 100 + level) & U64(1)).astype(bool)
        pair = np.flatnonzero(left[:-1] & ~left[1:] & (owners[:-1] == owners[1:]))
        names = names.copy()
        names[pair] = mix(names[pair] * U64(0x9FB21C651E98DF25) + names[pair + 1], 200 + level)
        kept = np.ones(len(names), dtype=bool)
        kept[pair + 1] = False
        names, starts, owners = names[kept], starts[kept], owners[kept]
    return names, starts


class _Probes:
    """Sampled phrases of high-level symbols of the texts in one slice.

    Group j covers the words begins[j] to ends[j] of text owners[j]; its least phrase, values[j], stands for it.
    """

    def __init__(self, words, window: int, rounds: int) -> None:
        longest, border = 2**rounds, 2**rounds - 1
        symbols = -(-(window - 2 * border) // longest)
        phrase = min(PHRASE, symbols)
        names, starts = _recompress(words.hashes, words.owners, rounds)
        offsets = np.searchsorted(starts, words.offsets)
        at = inside(offsets, symbols)
        low = sliding_min(phrases(names, phrase, 7), symbols - phrase + 1)
        self.values = low[at].view(np.int64)
        self.begins = starts[at]
        self.ends = np.append(starts, len(words.hashes))[at + symbols]
        self.owners = np.searchsorted(offsets, at, side="right") - 1
        self.border = border


def _distinct(owners: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Positions of the first of each (owner, value), in order of owner."""
    order = np.lexsort((values, owners))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (values[order][1:] != values[order][:-1]) | (owners[order][1:] != owners[order][:-1])
    return order[new]


def _probe_rows(batches: Iterator[pd.DataFrame], window: int, rounds: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        for words in hash_words(batch["body"]):
            probes = _Probes(words, window, rounds)
            first = _distinct(probes.owners, probes.values)
            yield pd.DataFrame({"doc_id": ids[words.first + probes.owners[first]], "phrase": probes.values[first]})


def _kept(body: bytes, removed: np.ndarray | None) -> tuple[int, int, bytes]:
    words = body.split()
    left = words if removed is None else list(compress(words, ~removed))
    return len(words), len(words) - len(left), b" ".join(left)


def _window_keys(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit fingerprints of every window."""
    return phrases(hashes, window, 11).view(np.int64), phrases(hashes, window, 13).view(np.int64)


def _window_rows(batches: Iterator[pd.DataFrame], window: int, rounds: int) -> Iterator[pd.DataFrame]:
    """Texts with the fingerprints of their windows that may occur elsewhere."""
    for batch in batches:
        highs, lows = [], []
        for words in hash_words(batch["body"]):
            probes = _Probes(words, window, rounds)
            shared = batch["phrases"].iloc[words.first:words.first + len(words.offsets) - 1]
            for i, known in enumerate(shared):
                if known is None or not len(known):
                    highs.append([])
                    lows.append([])
                    continue
                hashes = words.hashes[words.offsets[i]:words.offsets[i + 1]]
                own = slice(*np.searchsorted(probes.owners, [i, i + 1]))
                missing = np.concatenate([[0], np.cumsum(~np.isin(probes.values[own], known))])
                start = words.offsets[i] + np.arange(len(hashes) - window + 1)
                low = np.searchsorted(probes.begins[own], start + probes.border)
                high = np.searchsorted(probes.ends[own], start + window - probes.border, side="right")
                at = np.flatnonzero((high <= low) | (missing[np.maximum(high, low)] == missing[low]))
                a, b = _window_keys(hashes, window)
                at = at[_distinct(np.zeros(len(at)), a[at])]
                highs.append(a[at])
                lows.append(b[at])
        yield batch[["doc_id", "body"]].assign(high=highs, low=lows)


def _removal_rows(batches: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows: list[tuple[int, int, bytes]] = []
        for words in hash_words(batch["body"]):
            for i in range(len(words.offsets) - 1):
                repeated = batch["repeated"].iloc[words.first + i]
                covered = None
                if repeated is not None and len(repeated):
                    hashes = words.hashes[words.offsets[i]:words.offsets[i + 1]]
                    at = np.flatnonzero(np.isin(_window_keys(hashes, window)[0], repeated))
                    change = np.zeros(len(hashes) + 1, dtype=np.int64)
                    np.add.at(change, at, 1)
                    np.add.at(change, at + window, -1)
                    covered = np.cumsum(change[:-1]) > 0
                rows.append(_kept(batch["body"].iloc[words.first + i] or b"", covered))
        yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy(), "n_words": [r[0] for r in rows],
                            "n_removed": [r[1] for r in rows], "kept_text": [r[2].decode("utf-8", "replace") for r in rows]})


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, rounds: int = ROUNDS) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) for every row of `docs` (doc_id, text).

    A word goes if it lies in a run of `window` words that also starts in a
    document with a smaller doc_id. Repeats are judged on the input texts, so a
    passage stays in the document with the smallest id. Kept words are joined by
    single blanks. NULL texts have no words. Rows without a doc_id are kept whole
    and are no source of repeats. Rows that share a doc_id don't affect each other.
    """
    body = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.encode("text", "utf-8").alias("body"))
    keyed = body.where(F.col("doc_id").isNotNull())
    probes = keyed.mapInPandas(lambda b: _probe_rows(b, window, rounds), "doc_id long, phrase long")
    shared = stored(probes.groupBy("phrase").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("phrase"),
                    "phrases-in-common")
    # Most phrases occur in one document only and need not be shuffled again.
    known = probes.where(membership(shared, "phrase")(F.xxhash64("phrase"))).join(shared, "phrase").groupBy("doc_id").agg(
        F.collect_set("phrase").alias("phrases"))
    known = stored(known, "shared-phrases")
    body = body.withColumn("maybe", membership(known, "doc_id")(F.xxhash64("doc_id")) & F.col("doc_id").isNotNull())
    plain = body.where("NOT maybe").select("doc_id", "body", F.lit(None).cast("array<long>").alias("repeated"))
    windows = stored(body.where("maybe").drop("maybe").join(known, "doc_id", "left").mapInPandas(
        lambda b: _window_rows(b, window, rounds), "doc_id long, body binary, high array<long>, low array<long>"),
        "passage-windows")
    starts = windows.select("doc_id", F.explode(F.arrays_zip("high", "low")).alias("w")).select("doc_id", "w.high", "w.low")
    origin = stored(starts.groupBy("high", "low").agg(F.min("doc_id").alias("origin"), F.max("doc_id").alias("last")).where(
        "origin < last").drop("last"), "repeated-windows")
    likely = starts.where(membership(origin, "high")(F.xxhash64("high")))
    repeated = likely.join(origin, ["high", "low"]).where("doc_id > origin").groupBy("doc_id").agg(
        F.collect_set("high").alias("repeated"))
    return plain.unionByName(windows.select("doc_id", "body").join(repeated, "doc_id", "left")).mapInPandas(
        lambda b: _removal_rows(b, window), "doc_id long, n_words long, n_removed long, kept_text string")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the removal of repeated 50-word passages leaves of each document, as counts and a digest."""
    kept = remove_repeated_passages(read_corpus(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))
