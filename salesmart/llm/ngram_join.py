"""Join documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Chosen-path join. In each run a set follows a path of sampled shingles; the next
one depends on the path so far, so similar sets tend to stay together. Buckets of
sets on the same path are split at the next shingle until they are small, then
compared one by one. Runs are repeated until the target recall. Comparisons in
buckets use small sketches and only say which texts belong to one cluster; within
a cluster, the full sets decide every link.

Exact copies are one node of the join with a number of copies, so groups of
thousands of them cost no more than one text. Links are counted where they are
found and never listed pair by pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import membership, read_corpus, stored
from salesmart.llm.words import U64, hash_words, mix, phrases
from salesmart.operators.components import connected_components

SHINGLE_WORDS = 5
# Two sets are similar if 9 * common >= 4 * (one + other), that is Jaccard >= 0.8.
SIMILARITY = 0.8
# Runs suffice for pairs at the threshold that are only told apart at the second split.
MISSES = 1e-5
RUNS = ceil(log(MISSES) / log(1 - SIMILARITY**2))
DEPTH = 6
BUCKET = 256
SKETCH = 64
SKETCH_SHARE = 0.6
BLOCK = 256
ROWS_AT_ONCE = 500

_STEPS = np.random.default_rng(11).integers(1, 2**62, SKETCH, dtype=np.int64).astype(U64) * U64(2) + U64(1)

_STARTS = mix(np.arange(RUNS, dtype=U64), 17)


def _shingle_sets(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """The distinct shingles of each text; a text of one to four words is a shingle of its own."""
    for words in hash_words(texts):
        for a, b in zip(words.offsets, words.offsets[1:]):
            yield np.unique(phrases(words.hashes[a:b], min(SHINGLE_WORDS, max(b - a, 1))))


def _least(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """For each factor the smallest product with a shingle: a random choice that similar sets share."""
    low = np.full(len(factors), 2**64 - 1, dtype=U64)
    for first in range(0, len(shingles), 4096):
        low = np.minimum(low, (shingles[first:first + 4096] * factors[:, None]).min(axis=1))
    return low


def _paths(shingles: np.ndarray) -> np.ndarray:
    """Each run's path through a set: at every step the shingle that comes first in an order that the path so far sets."""
    at, steps = _STARTS, []
    for _ in range(DEPTH):
        at = mix(_least(shingles, at | U64(1)) ^ at)
        steps.append(at)
    return np.stack(steps, axis=1)


def _nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The set of each text, handed on every few hundred rows, since paths take far more memory as Python lists."""
    for batch in batches:
        for first in range(0, len(batch), ROWS_AT_ONCE):
            part, rows = batch.iloc[first:first + ROWS_AT_ONCE], []
            for doc_id, text_hash, shingles in zip(part["doc_id"], part["text_hash"], _shingle_sets(part["body"].tolist())):
                if len(shingles):
                    node = int((mix(shingles, 1).sum() ^ U64(len(shingles))).view(np.int64))
                    sketch = (_least(shingles, _STEPS) >> U64(20)).astype(np.uint8)
                    rows.append((doc_id, text_hash, node, _paths(shingles).view(np.int64).tolist(), sketch.tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "text_hash", "node", "paths", "sketch"]).astype({"doc_id": "Int64"})


def _by_key(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Whole groups of two or more rows that arrive sorted by `key`."""
    held = None
    for batch in batches:
        if not len(batch):
            continue
        rows = batch if held is None else pd.concat([held, batch])
        keys = rows[key].to_numpy()
        borders = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
        for i in np.flatnonzero(np.diff(borders) > 1):
            yield rows.iloc[borders[i]:borders[i + 1]]
        held = rows.iloc[borders[-1]:]
    if held is not None and len(held) > 1:
        yield held


def _tree(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that keep the connected parts of a symmetric matrix together: fewer than it has rows."""
    fresh, kept = np.ones(len(linked), dtype=bool), []
    for root in range(len(linked)):
        if not fresh[root]:
            continue
        fresh[root], queue = False, [root]
        while queue:
            at = queue.pop()
            near = np.flatnonzero(linked[at] & fresh)
            fresh[near] = False
            kept += [(at, n) for n in near.tolist()]
            queue += near.tolist()
    return kept


def _bucket_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between the texts of each bucket whose sketches are alike."""
    links: list[tuple[int, int]] = []
    for group in _by_key(batches, "bucket"):
        nodes = group["node"].to_numpy()
        sketches = np.frombuffer(b"".join(group["sketch"]), dtype=np.uint8).reshape(-1, SKETCH)
        alike = (sketches[:, None] == sketches).sum(axis=2)
        links += [(int(nodes[a]), int(nodes[b])) for a, b in _tree(alike >= SKETCH_SHARE * SKETCH)]
        if len(links) > 10_000:
            yield pd.DataFrame(links, columns=["u", "v"])
            links = []
    yield pd.DataFrame(links, columns=["u", "v"])


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common shingles of every two sets, a few thousand shingles at a time."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = often[column] > 1
    owner, column = owner[shared], (np.cumsum(often > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total, width = np.zeros((len(sets), len(sets)), dtype=np.float64), 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        present = np.zeros((len(sets), width), dtype=np.float32)
        present[owner[a:b], column[a:b] - first] = 1
        total += present @ present.T
    return total


def _exact_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each text of a group its number of similar documents there, and links that keep similar texts together."""
    for group in _by_key(batches, "pair"):
        group = group.drop_duplicates("node")
        sets = [s for s in _shingle_sets(group["body"].tolist())]
        sizes = np.array([len(s) for s in sets])
        linked = 9 * _common(sets) >= 4 * (sizes[:, None] + sizes)
        np.fill_diagonal(linked, False)
        block = group["block"].to_numpy()
        if group["mixed"].iloc[0]:
            linked &= block[:, None] != block
        nodes, copies = group["node"].to_numpy(), group["copies"].to_numpy()
        counts = linked @ copies
        tree = _tree(linked)
        yield pd.DataFrame({"node": np.append(nodes, nodes[[a for a, _ in tree]]) if tree else nodes,
                            "links": np.append(counts, np.zeros(len(tree), dtype=np.int64)),
                            "other": pd.array([None] * len(nodes) + [int(nodes[b]) for _, b in tree], dtype="Int64")})


def _sorted_groups(df: DataFrame, key: str, run: Callable, schema: str) -> DataFrame:
    return df.repartition(key).sortWithinPartitions(key).mapInPandas(run, schema)


def _buckets(nodes: DataFrame) -> DataFrame:
    """(bucket, node, sketch): each set in one bucket per run, at the first split that leaves the bucket small."""
    together = nodes.select("node", "sketch", F.posexplode("paths").alias("run", "path"))
    found = []
    for level in range(DEPTH):
        step = F.col("path")[level]
        large = stored(together.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("size")).where(
            F.col("size") > BUCKET), "large-buckets")
        found.append(together.join(large, step == F.col("step"), "left_anti").select(step.alias("bucket"), "node", "sketch"))
        # Only sets in large buckets go on to the next split, so the others cost one look-up.
        together = stored(together.join(large, step == F.col("step")).select(
            "node", "sketch", "run", "path", large["size"]), "sets-in-large-buckets")
    # What the last split leaves together are near copies; each run deals them out anew.
    parts = F.ceil(2 * F.col("size") / BUCKET)
    dealt = F.xxhash64(F.col("path")[DEPTH - 1], F.pmod(F.xxhash64("node", "run"), parts))
    return reduce(DataFrame.unionByName, found, together.select(dealt.alias("bucket"), "node", "sketch"))


def _links_in_clusters(body: DataFrame, nodes: DataFrame, clusters: DataFrame) -> DataFrame:
    """(node, links, other) from comparing the full sets of each cluster, in pairs of blocks of bounded size.

    Only texts in clusters are shuffled.
    """
    sizes = clusters.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    texts = stored(clusters.join(sizes, "component").join(nodes.select("node", "copies", "sample"), "node").select(
        "node", "copies", "component", "blocks", F.col("sample.doc_id").alias("sample_id"), F.col("sample.text_hash").alias("sample_hash"),
        F.pmod(F.xxhash64("node"), "blocks").alias("block")), "clustered-nodes")
    clustered = body.where(membership(texts, "sample_hash")(F.xxhash64("text_hash")))
    placed = clustered.join(texts, F.col("doc_id").eqNullSafe(F.col("sample_id")) & (F.col("text_hash") == F.col("sample_hash"))).withColumn(
        "opposite", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    paired = placed.select(
        F.xxhash64("component", F.least("block", "opposite"), F.greatest("block", "opposite")).alias("pair"),
        (F.col("block") != F.col("opposite")).alias("mixed"), "block", "node", "copies", "body")
    return _sorted_groups(paired, "pair", _exact_links, "node long, links long, other long")


def join_similar(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id, n_links) for every row of `docs` (doc_id, text).

    n_links is the number of other documents with a similarity of 0.8 or more,
    exact copies included. Documents connected by links form a class, named by its
    smallest doc_id. A text under five words is only similar to texts of the same
    words. NULL and empty texts have no links and are classes of their own. Rows
    that share a doc_id count as documents of their own.
    """
    body = docs.select(F.col("doc_id").cast("long"), F.encode("text", "utf-8").alias("body")).withColumn(
        "text_hash", F.xxhash64("body"))
    members = stored(body.mapInPandas(
        _nodes, "doc_id long, text_hash long, node long, paths array<array<long>>, sketch binary"), "join-sets")
    nodes = stored(members.groupBy("node").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("sample"), F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
        F.first("paths").alias("paths"), F.first("sketch").alias("sketch")), "join-nodes")
    rough = _sorted_groups(_buckets(nodes), "bucket", _bucket_links, "u long, v long")
    exact = stored(_links_in_clusters(body, nodes, connected_components(rough)), "exact-links")
    links = exact.groupBy("node").agg(F.sum("links").alias("links"))
    classes = connected_components(exact.where("other IS NOT NULL").select(F.col("node").alias("u"), F.col("other").alias("v")))
    known = nodes.select("node", "first_id", "copies").join(links, "node", "left").join(classes, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    named = known.join(known.groupBy("component").agg(F.min("first_id").alias("class_id")), "component").select(
        "node", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    lonely = body.where("body IS NULL OR NOT decode(body, 'utf-8') RLIKE '[^ \\\\t-\\\\r]'")
    return members.select("doc_id", "node").join(named, "node").select("doc_id", "class_id", "n_links").unionByName(
        lonely.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document and its number of similar documents."""
    return join_similar(read_corpus(spark, data_dir, "documents"))
