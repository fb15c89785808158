"""Turn a table of crawled documents into clean, tokenised training text.

Each stage is a function of (spark, docs, data_dir). Its result is written as
Parquet and read back as the next stage's documents, so a lost executor never
costs more than the current stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.bpe import encode_and_decode, read_tokenizer
from salesmart.llm.decontamination import mark_benchmark_items
from salesmart.llm.ngram_join import join_similar
from salesmart.llm.pii import learn_labels, mask_personal_data
from salesmart.llm.quality import score_quality, train_on_labels
from salesmart.llm.tables import read_corpus, stored


def _unused(docs: DataFrame, name: str) -> str:
    """`name`, made longer until `docs` has no such column in any case."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.5."""
    model = train_on_labels(docs, read_corpus(spark, data_dir, "labels"))
    score = _unused(docs, "score")
    return score_quality(docs, model, score).where(F.col(score) >= 0.5).drop(score)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of every class of near duplicates, the one with the smallest doc_id.

    Rows with a doc_id in common, or without one, are told apart. `docs` must be a
    stored table, so that every scan numbers its rows alike.
    """
    row = _unused(docs, "row")
    rows = docs.withColumn(row, F.monotonically_increasing_id())
    alike = stored(join_similar(rows.select(F.col(row).alias("doc_id"), "text")).where("n_links > 0").select(
        F.col("doc_id").alias(row), "class_id"), "near-copies")
    first = alike.join(rows.select(row, "doc_id"), row).groupBy("class_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row))[row].alias(row))
    return rows.join(alike.join(first, row, "left_anti"), row, "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    leaks = _unused(docs, "leaks")
    marked = mark_benchmark_items(docs, read_corpus(spark, data_dir, "benchmark"), leaks)
    return marked.where(F.size(leaks) == 0).drop(leaks)


def mask_personal_spans(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind; n_chars follows the new text."""
    return mask_personal_data(docs, learn_labels(docs)).withColumn("n_chars", F.length("text").cast("long"))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids, their number and the decoded text to each document."""
    return encode_and_decode(docs, read_tokenizer())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("PII", mask_personal_spans),
    ("BPE encoding and decoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to `documents` and return the tokenised documents."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs
