"""Nearest neighbours by cosine, found by collision counting.

Every vector is projected onto a few random lines, and the projections are kept
sorted. Around a query's own projections, windows open and widen step by step
(virtual rehashing). A vector that lies in enough of the windows is verified with
its exact cosine. Within a radius r, a vector falls into each window of half-width
r with probability 0.68 or more, so once the k-th best verified distance is below
r, nearly every closer vector has been verified too, and the search ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.tables import read_corpus, stored

LINES = 40
# Of 40 windows, a vector within the radius misses this many hits in under 1% of cases.
COLLISIONS = 20
FIRST_RADIUS = 0.2
GROWTH = 1.3
VECTORS_AT_ONCE = 20_000
QUERIES_AT_ONCE = 10_000


class _SortedLines:
    """The projections of one block of unit vectors, sorted on every line."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.norms = np.sqrt((vectors * vectors).sum(1))
        projected = (vectors / self.norms[:, None]) @ _lines(vectors.shape[1])
        self.order = np.argsort(projected, axis=0).T.astype(np.int32).copy()
        self.sorted = np.sort(projected, axis=0).T.copy()

    def search(self, own_id: int, query: np.ndarray, place: np.ndarray, k: int, best: list[tuple[float, int]]) -> list[tuple[float, int]]:
        """The k best (-cosine, id) of `best` and this block."""
        norm = np.sqrt((query * query).sum())
        counts = np.zeros(len(self.ids), dtype=np.int64)
        verified = self.ids == own_id
        low = high = None
        radius = FIRST_RADIUS
        while not verified.all():
            if radius >= 2:
                new = np.flatnonzero(~verified)
            else:
                a = np.array([np.searchsorted(s, p - radius) for s, p in zip(self.sorted, place)])
                b = np.array([np.searchsorted(s, p + radius) for s, p in zip(self.sorted, place)])
                low, high = (a, a) if low is None else (low, high)
                rings = [part for o, x, y, u, v in zip(self.order, a, low, high, b) for part in (o[x:y], o[u:v])]
                counts += np.bincount(np.concatenate(rings), minlength=len(counts))
                low, high = a, b
                new = np.flatnonzero((counts >= COLLISIONS) & ~verified)
            if len(new):
                verified[new] = True
                cosine = (self.vectors[new] * query).sum(1) / (norm * self.norms[new])
                top = np.lexsort((self.ids[new], -cosine))[:k]
                best = sorted(best + list(zip((-cosine[top]).tolist(), self.ids[new][top].tolist())))[:k]
            if len(best) == k and 2 + 2 * best[-1][0] <= radius * radius:
                break
            radius *= GROWTH
        return best


def _lines(dimensions: int) -> np.ndarray:
    return np.random.default_rng(3).normal(size=(dimensions, LINES))


def _usable(ids: pd.Series, vectors: pd.Series) -> Iterator[tuple[int, np.ndarray]]:
    """Rows with an id and a finite vector other than zero."""
    for number, vector in zip(ids, vectors):
        if vector is None or pd.isna(number):
            continue
        values = np.array([np.nan if v is None else v for v in vector], dtype=np.float64)
        if len(values) and np.isfinite(values).all() and values.any():
            yield int(number), values


def _search_partition(batches: Iterator[pd.DataFrame], queries: dict[int, tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[pd.DataFrame]:
    best: dict[tuple[int, int], list[tuple[float, int]]] = {}
    rows = (row for batch in batches for row in _usable(batch["vec_id"], batch["embedding"]))
    while block := list(islice(rows, VECTORS_AT_ONCE)):
        for size in {len(v) for _, v in block}:
            if size not in queries:
                continue
            same = [(i, v) for i, v in block if len(v) == size]
            index = _SortedLines(np.array([i for i, _ in same]), np.array([v for _, v in same]))
            ids, vectors = queries[size]
            places = vectors / np.sqrt((vectors * vectors).sum(1))[:, None] @ _lines(size)
            for i in range(len(ids)):
                best[size, i] = index.search(ids[i], vectors[i], places[i], k, best.get((size, i), []))
    yield pd.DataFrame([(int(queries[s][0][i]), v, -c) for (s, i), found in best.items() for c, v in found],
                       columns=["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query, the `k` vectors with the largest cosine, ties to the smaller id.

    Both tables have vec_id and embedding. A query's own id is no candidate. Rows
    take no part if the id or vector is NULL, or the vector is empty, zero or holds
    a NULL or a number that is not finite; vectors of another length than the
    query's are no candidates either. A query with fewer than `k` candidates gets
    all. Repeated rows count once. Queries are sent to all vectors in blocks of
    bounded size, whose finds are stored before the next block is read, and each
    task indexes its vectors in such blocks as well.
    """
    rows = queries.select("vec_id", "embedding").dropDuplicates(["vec_id"]).toLocalIterator()
    found = None
    while block := list(islice(rows, QUERIES_AT_ONCE)):
        usable = list(_usable(pd.Series([r[0] for r in block]), pd.Series([r[1] for r in block])))
        by_size = {s: (np.array([i for i, v in usable if len(v) == s]), np.array([v for _, v in usable if len(v) == s]))
                   for s in {len(v) for _, v in usable}}
        part = vectors.select("vec_id", "embedding").mapInPandas(
            lambda batches, by_size=by_size: _search_partition(batches, by_size, k), "query_id long, vec_id long, score double")
        part = stored(part, "neighbours")
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score double")
    ranked = found.distinct().withColumn("rank", F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every 50th embedding among all embeddings."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
