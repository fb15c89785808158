"""Collocations, compared with counting every phrase in plain Python, on small texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from salesmart.llm.collocations import count_phrases, rank_collocations

ROW = "doc_id long, lang string, text string, phrase string, n int"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(docs, least, top=2000):
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        lang = lang if lang is not None else "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    candidates = {k: a for k, a in counts.items() if len(k) > 2 and a >= least}
    inside = {(k[0], *k[i:j]) for k, a in candidates.items() for i in range(1, len(k)) for j in range(i + 2, len(k) + 1)
              if j - i < len(k) - 1 and a >= candidates[(k[0], *k[i:j])]}
    ranked = {}
    for (lang, *words), a in candidates.items():
        if (lang, *words) not in inside:
            parts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
            score, k = min((1000 * a * totals[lang] // (l * r), k) for k, (l, r) in enumerate(parts))
            ranked.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), *parts[k]))
    return {(lang, rank, phrase.decode(), -a, l, r, totals[lang], -score) for lang, rows in ranked.items()
            for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1)}


@pytest.mark.parametrize("least, top", [(5, 2000), (12, 7)])
def test_collocations_equal_plain_counting(spark, least, top):
    rng = random.Random(1)
    letters = ["the", "The", "a", "of", "ÉTÉ", "été", "x\x1cy", "new", "york", "new york city hall", "z z z z z z"]
    docs = [(rng.choice(["en", "fr", None, ""]), "".join(rng.choice(letters) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", ",", "\r\n"])
                                                       for _ in range(rng.choice([0, 3, 200])))) for _ in range(80)]
    docs += [("en", None), ("und", "the of the of"), docs[0], docs[0]]
    table = spark.createDataFrame([(i, lang, text, "clash", 1) for i, (lang, text) in enumerate(docs)], ROW).repartition(3)
    phrases, totals = count_phrases(table, least)
    assert {tuple(r) for r in rank_collocations(phrases, totals, top=top).collect()} == plain(docs, least, top)


def test_without_texts_there_are_no_collocations(spark):
    empty = spark.createDataFrame([], ROW)
    assert rank_collocations(*count_phrases(empty)).count() == 0
    assert rank_collocations(*count_phrases(spark.createDataFrame([(1, "en", "", "", 1), (2, "en", None, "", 1)], ROW))).count() == 0
