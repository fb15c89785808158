"""Phrases whose words occur together far more often than apart.

The counts are kept as stripes: each phrase of up to four words keys a counter of the
words that follow it, and the empty phrase keys a counter of all words. Tasks count
their own texts first; stripes of one prefix are then merged element by element. A
phrase is frequent only if both phrases that it consists of but for one word are, so
each length counts only what the length before left over.

Extensions, totals and the largest count of any longer phrase all come from the merged
stripes. Phrases are told apart by 64-bit fingerprints while counting.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from salesmart.llm.tables import read_corpus, stored
from salesmart.llm.words import U64, hash_bytes, mix

LONGEST = 5
LEAST_COUNT = 100
REPORTED = 2000
# A frequent prefix has very many next words; its stripe is spread over this many tasks.
STRIPE_PARTS = 16
SLICE_BYTES = 1 << 19
ENTRIES_AT_ONCE = 500_000
# Bits of the filter per frequent phrase, and its largest size (64 MB). A fuller filter lets more pass, which only costs time.
BITS_PER_PHRASE = 16
MOST_BITS = 1 << 29
_PIECES = bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9)


def _combined(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Fingerprint of a phrase made longer by one word."""
    return mix(prefix * U64(0xD1342543DE82EF95) + word)


class _Slice:
    """The words of some documents: fingerprints that differ by language, and the piece of text each lies in."""

    def __init__(self, langs: list[str], texts: list[bytes]) -> None:
        self.data = b"\n".join(texts).lower().translate(_PIECES)
        bytes_ = np.frombuffer(self.data, np.uint8)
        self.starts, words = hash_bytes(bytes_)
        begins = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
        self.owner = np.searchsorted(begins, self.starts, "right") - 1
        seeds = np.array([int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()) for lang in langs], dtype=U64)
        self.words = mix(words ^ seeds[self.owner])
        self.piece = np.searchsorted(np.flatnonzero(bytes_ == 10), self.starts)

    def word(self, start: int) -> str:
        end = min((e for e in (self.data.find(c, start) for c in (b" ", b"\t", b"\n")) if e >= 0), default=len(self.data))
        return self.data[start:end].decode()


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], _Slice]]:
    for batch in batches:
        langs, texts, held = [], [], 0
        for lang, text in zip(batch.column("lang"), batch.column("text")):
            langs.append(lang.as_py())
            texts.append((text.as_py() or "").encode())
            held += len(texts[-1])
            if held >= SLICE_BYTES:
                yield langs, _Slice(langs, texts)
                langs, texts, held = [], [], 0
        if texts:
            yield langs, _Slice(langs, texts)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """This task's stripe of the empty phrase."""
    known: dict[int, list] = {}

    def rows() -> pa.RecordBatch:
        lang, phrase, f = zip(*known.values()) if known else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array(list(known), dtype=U64).view(np.int64)), pa.array(lang, pa.string()), pa.array(phrase, pa.string()), pa.array(f, pa.int64())],
            names=["id", "lang", "phrase", "f"])

    for langs, part in _slices(batches):
        ids, first, counts = np.unique(part.words, return_index=True, return_counts=True)
        for word, n, start, owner in zip(ids.tolist(), counts.tolist(), part.starts[first].tolist(), part.owner[first].tolist()):
            if word in known:
                known[word][2] += n
            else:
                known[word] = [langs[owner], part.word(start), n]
        if len(known) >= ENTRIES_AT_ONCE:
            yield rows()
            known.clear()
    yield rows()


def _stripes(prefix: np.ndarray, word: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
    """Counts as one row per prefix and part, with the next words and their counts as arrays."""
    part = (word % U64(STRIPE_PARTS)).astype(np.int32)
    order = np.lexsort((part, prefix))
    prefix, word, count, part = prefix[order], word[order], count[order], part[order]
    new = np.ones(len(prefix), dtype=bool)
    new[1:] = (prefix[1:] != prefix[:-1]) | (part[1:] != part[:-1])
    first = np.flatnonzero(new)
    ends = pa.array(np.append(first, len(prefix)).astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [pa.array(prefix[first].view(np.int64)), pa.array(part[first]), pa.ListArray.from_arrays(ends, pa.array(word.view(np.int64))),
         pa.ListArray.from_arrays(ends, pa.array(count.astype(np.int64)))], names=["prefix", "part", "words", "counts"])


def _count_phrases(length: int, frequent: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """This task's stripes of prefixes of `length` - 1 words. `frequent` is a filter of the phrases of that length."""
    bits = U64(8 * len(frequent) - 1)

    def may_be_frequent(ids: np.ndarray) -> np.ndarray:
        place = ids & bits
        return (frequent[(place >> U64(3)).astype(np.int64)] >> (place & U64(7)).astype(np.uint8) & 1).astype(bool)

    def merged(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        whole, prefix, word, count = (np.concatenate(column) for column in zip(*parts))
        ids, first, place = np.unique(whole, return_index=True, return_inverse=True)
        return ids, prefix[first], word[first], np.bincount(place, count, len(ids)).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for _, part in _slices(batches):
            shorter = part.words
            for n in range(1, length - 1):
                shorter = _combined(shorter[:-1], part.words[n:])
            if len(shorter) < 2:
                continue
            keep = may_be_frequent(shorter)
            at = np.flatnonzero(keep[:-1] & keep[1:] & (part.piece[:len(shorter) - 1] == part.piece[length - 1:]))
            prefix, word = shorter[at], part.words[at + length - 1]
            parts.append(merged([(_combined(prefix, word), prefix, word, np.ones(len(at), np.int64))]))
            held += len(parts[-1][0])
            if held >= 2 * ENTRIES_AT_ONCE:
                parts = [merged(parts)]
                held = len(parts[0][0])
                if held >= ENTRIES_AT_ONCE:
                    yield _stripes(*parts[0][1:])
                    parts, held = [], 0
        if parts:
            yield _stripes(*merged(parts)[1:])
    return run


def _filter(phrases: DataFrame) -> np.ndarray:
    """A bitmap with the fingerprint of every row set, sized by their number."""
    bits = 1 << 15
    while bits < min(MOST_BITS, BITS_PER_PHRASE * phrases.count()):
        bits *= 2
    place = F.pmod("id", F.lit(bits))
    parts = phrases.select(place.alias("place")).groupBy(F.expr("place div 32768").alias("part")).agg(
        F.bitmap_construct_agg(F.col("place") % 32768).alias("bitmap"))
    whole = np.zeros(bits // 8, dtype=np.uint8)
    for part, bitmap in parts.toLocalIterator():
        whole[part * 4096:(part + 1) * 4096] = np.frombuffer(bitmap, np.uint8)
    return whole


@F.arrow_udf(LongType())
def _longer_id(prefix: pa.Array, word: pa.Array) -> pa.Array:
    return pa.array(_combined(*(np.asarray(x).view(U64) for x in (prefix, word))).view(np.int64))


def count_phrases(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases (lang, phrase, words, f) of up to `longest` words, and all words of each language (lang, n).

    Texts are lower-cased (A-Z) and cut at line ends and `.,;:!?`; phrases do not cross a
    cut, and overlapping occurrences all count. Rows without a language belong to `und`;
    NULL and empty texts have no words.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = stored(texts.mapInArrow(_count_words, "id long, lang string, phrase string, f long").groupBy("lang", "phrase").agg(
        F.min("id").alias("id"), F.sum("f").alias("f")), "words")
    singles = stored(words.where(F.col("f") >= least), "phrases-1")
    levels = [singles]
    for length in range(2, longest + 1):
        stripes = texts.mapInArrow(_count_phrases(length, _filter(levels[-1])), "prefix long, part int, words array<long>, counts array<long>")
        merged = stripes.repartition("prefix", "part").select("prefix", "part", F.inline(F.arrays_zip("words", "counts"))).groupBy(
            "prefix", "part", F.col("words").alias("word")).agg(F.sum("counts").alias("f")).where(F.col("f") >= least)
        shorter = levels[-1].select(F.col("id").alias("prefix"), "lang", F.col("phrase").alias("start"))
        end = singles.select(F.col("id").alias("word"), F.col("phrase").alias("end"))
        levels.append(stored(merged.join(shorter, "prefix").join(end, "word").select(
            "lang", F.concat_ws(" ", "start", "end").alias("phrase"), _longer_id("prefix", "word").alias("id"), "f"), f"phrases-{length}"))
    every = None
    for length, level in enumerate(levels, 1):
        own = level.select("lang", "phrase", F.lit(length).alias("words"), "f")
        every = own if every is None else every.unionByName(own)
    return every, stored(words.groupBy("lang").agg(F.sum("f").alias("n")), "word-totals")


def _joined(words: Column, first: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(words, first, length), " ")


def rank_collocations(phrases: DataFrame, totals: DataFrame, share: int = 100, top: int = REPORTED) -> DataFrame:
    """The `top` phrases of each language by how much more often they occur than their parts suggest.

    A phrase of count a, cut into parts of counts l and r, scores floor(1000 * a * n / (l * r));
    its weakest cut counts. Phrases are dropped if some longer one that contains them has at
    least `share` percent of their count. Ties in score and count are ranked by the phrase.
    """
    exact = lambda c: F.col(c).cast("decimal(38,0)")
    longer = phrases.where("words > 1").withColumnRenamed("f", "a").withColumn("list", F.split("phrase", " "))
    # A longer phrase is never more frequent than what it contains, so one word more on either side decides.
    covered = longer.where("words > 2").select("lang", "a", F.explode(F.array(
        _joined(F.col("list"), 2, F.col("words") - 1), _joined(F.col("list"), 1, F.col("words") - 1))).alias("phrase")).groupBy(
        "lang", "phrase").agg(F.max("a").alias("most"))
    free = longer.join(covered, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("most") < share * F.col("a"), F.lit(True)))
    cuts = free.select("lang", "phrase", "a", "words", "list", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _joined(F.col("list"), 1, F.col("k")).alias("left"),
        _joined(F.col("list"), F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    part = lambda side, f: phrases.select("lang", F.col("phrase").alias(side), F.col("f").alias(f))
    scored = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(totals, "lang").withColumns({
        "top": (F.lit(1000).cast("decimal(38,0)") * exact("a")).cast("decimal(38,0)") * exact("n"), "below": exact("l") * exact("r")})
    weakest = scored.select("lang", "phrase", "a", "n", F.struct(F.expr("top div below").alias("score"), "k", "l", "r").alias("cut")).groupBy(
        "lang", "phrase", "a", "n").agg(F.min("cut").alias("cut")).select("lang", "phrase", "a", "n", "cut.*")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return weakest.withColumn("rank", rank).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language over all documents."""
    return rank_collocations(*count_phrases(read_corpus(spark, data_dir, "documents")))
