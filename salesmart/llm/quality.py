"""A text-quality classifier learned from trusted positives and unlabelled web text.

Positive-unlabelled learning: good examples are known, bad ones are not. The
share of good texts in the unlabelled ones is estimated first; a small neural
network then minimises the non-negative unbiased risk. Its inputs describe form
only: the mix of characters, word lengths and how much of the text repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import read_corpus
from salesmart.llm.words import hash_words, phrases

# The model is fitted on at most this many trusted and as many unlabelled texts.
SAMPLE_ROWS = 6000

_CLASSES = [range(97, 123), range(65, 91), range(48, 58), [32], [9, 10, 13], range(128, 256),
            *([c] for c in range(33, 127) if not chr(c).isalnum())]
_CLASS_OF = np.zeros(256, dtype=np.int64)
for _number, _bytes in enumerate(_CLASSES, 1):
    _CLASS_OF[list(_bytes)] = _number


def _distinct_share(values: np.ndarray) -> float:
    return len(np.unique(values)) / len(values) if len(values) else 1.0


def text_features(texts: list[bytes | None]) -> np.ndarray:
    """One row of numbers for each UTF-8 text; NULL counts as empty."""
    rows = []
    for words in hash_words(texts):
        for i in range(len(words.offsets) - 1):
            body = texts[words.first + i] or b""
            data = np.frombuffer(body, dtype=np.uint8)
            counts = np.bincount(_CLASS_OF[data], minlength=len(_CLASSES) + 1)
            own = words.hashes[words.offsets[i]:words.offsets[i + 1]]
            size, n = max(len(data), 1), len(own)
            upper = counts[2] / max(counts[1] + counts[2], 1)
            rows.append([*np.sqrt(counts / size), upper, np.log1p(n) / 10, np.log1p(size / max(n, 1)),
                         _distinct_share(own) * np.log1p(n) / 5, _distinct_share(own), _distinct_share(phrases(own, 3))])
    return np.array(rows, dtype=np.float64).reshape(len(rows), len(_CLASSES) + 7)


@dataclass
class QualityModel:
    """A network with one hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    prior: float

    def margin(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        x = np.clip((features - self.mean) / self.scale, -6, 6)
        return np.tanh(x @ w1 + b1) @ w2 + b2[0]

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(features), -50, 50)))


def _fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None, steps: int = 400, hidden: int = 16) -> QualityModel:
    """Minimise the non-negative unbiased risk; without a prior, tell positives from unlabelled texts instead."""
    rng = np.random.default_rng(7)
    both = np.vstack([positive, unlabelled])
    mean, scale = both.mean(0), both.std(0) + 1e-3
    x, n = np.clip((both - mean) / scale, -6, 6), len(positive)
    w = [rng.normal(0, x.shape[1]**-0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, 0.1, hidden), np.zeros(1)]
    first, second = [np.zeros_like(a) for a in w], [np.zeros_like(a) for a in w]
    for step in range(1, steps + 1):
        h = np.tanh(x @ w[0] + w[1])
        z = h @ w[2] + w[3][0]
        p = 1 / (1 + np.exp(-np.clip(z, -50, 50)))
        slope = np.empty(len(z))
        if prior is None:
            slope[:n], slope[n:] = (p[:n] - 1) / n, p[n:] / (len(z) - n)
        else:
            loss = np.logaddexp(0, z)
            negative = loss[n:].mean() - prior * loss[:n].mean()
            if negative >= 0:
                slope[:n], slope[n:] = -prior / n, p[n:] / (len(z) - n)
            else:
                slope[:n], slope[n:] = prior * p[:n] / n, -p[n:] / (len(z) - n)
        back = np.outer(slope, w[2]) * (1 - h * h)
        for k, grad in enumerate((x.T @ back, back.sum(0), h.T @ slope, np.array([slope.sum()]))):
            grad = grad + 1e-4 * w[k]
            first[k] = 0.9 * first[k] + 0.1 * grad
            second[k] = 0.999 * second[k] + 0.001 * grad * grad
            w[k] -= 0.02 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, w, 1.0 if prior is None else prior)


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimated share of positives in the unlabelled texts.

    A classifier is fitted on one half. On the other, above any threshold, the
    share of unlabelled texts is at least the prior times that of positives; the
    smallest quotient is the estimate.
    """
    model = _fit(positive[::2], unlabelled[::2], None)
    known, open_ = model.margin(positive[1::2]), model.margin(unlabelled[1::2])
    if not len(known) or not len(open_):
        return 0.5
    quotients = [(open_ > t).mean() / (known > t).mean() for t in np.quantile(known, np.linspace(0.01, 0.5, 50)) if (known > t).any()]
    return float(np.clip(min(quotients, default=0.5), 0.05, 0.98))


def fit_quality(positive: DataFrame, unlabelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Learn from at most `sample_rows` trusted texts and as many unlabelled ones (doc_id, text).

    The rows are those whose doc_id has the smallest hashes. Without a text on
    either side there is nothing to learn, and the result is None.
    """
    def sample(docs: DataFrame) -> np.ndarray:
        ids = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
        rows = docs.join(F.broadcast(ids), "doc_id").select(F.encode("text", "utf-8").alias("body")).mapInPandas(
            lambda batches: (pd.DataFrame({"f": list(text_features(b["body"].tolist()))}) for b in batches), "f array<double>")
        return np.array([r[0] for r in rows.orderBy("f").collect()], dtype=np.float64)

    known, open_ = sample(positive), sample(unlabelled)
    if not len(known) or not len(open_):
        return None
    return _fit(known, open_, estimate_prior(known, open_))


def score_quality(docs: DataFrame, model: QualityModel | None, column: str = "score") -> DataFrame:
    """Add `column` (0 to 1, higher is better) to every row of `docs`; the text may be NULL or empty.

    Without a model every score is 0.5. A column of that name is replaced.
    """
    kept = docs.drop(column)
    if model is None:
        return kept.withColumn(column, F.lit(0.5))

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.score(text_features(batch.tolist())))

    return kept.withColumn(column, F.pandas_udf(run, "double")(F.encode("text", "utf-8")))


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept for testing: a third, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_on_labels(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit on the documents marked good outside the held-out third, with all documents there as unlabelled text."""
    good = labels.where((F.col("quality") == 1) & ~held_out()).select("doc_id").distinct()
    texts = docs.select("doc_id", "text").where(~held_out())
    ids = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    return fit_quality(texts.join(F.broadcast(ids), "doc_id"), texts)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and mark those whose label took no part in the training."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, train_on_labels(docs, read_corpus(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
