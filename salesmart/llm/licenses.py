"""Find licence notices in documents, whole or slightly changed.

Whole licence texts are found by winnowed three-word fingerprints: of every two
neighbouring phrases the one with the smaller hash counts, in templates and
documents alike, so a run of four shared words always shares one. Short notices are
found by single words, chosen so that any text at the stated coverage has one. These pick the
templates to try and where; a banded alignment of words then measures how much of
the template is there. Of overlapping matches, the best one counts.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import read_corpus
from salesmart.llm.words import U64, hash_words, inside, phrases, sliding_min

PHRASE_WORDS = 3
WINNOW_PHRASES = 2
SHORT_WORDS = 20
BAND = 8
COVERAGE = 0.8

# How licences are named in notices, and how notices begin.
_GNU = {"GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License", "AGPL": "GNU Affero General Public License"}
_GNU_VERSIONS = [("GPL", "1"), ("GPL", "2"), ("GPL", "3"), ("LGPL", "2"), ("LGPL", "2.1"), ("LGPL", "3"), ("AGPL", "3")]
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
       "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_NAMES = {
    "MIT": ["MIT License"], "ISC": ["ISC License"], "Zlib": ["zlib License"], "Unlicense": ["Unlicense"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"], "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1"], "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "EPL-1.0": ["Eclipse Public License, version 1.0", "Eclipse Public License 1.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0", "Eclipse Public License 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0"], "CC0-1.0": ["CC0 1.0 Universal License", "CC0 1.0"],
    **{f"{kind}-{v if '.' in v else v + '.0'}": [f"{_GNU[kind]}, version {v}", f"{_GNU[kind]} v{v}", f"{kind}v{v} License"]
       + [f"{_GNU[kind]}, version {v}.0"] * ("." not in v) for kind, v in _GNU_VERSIONS},
    **{f"CC-{kind}-{v}": [f"Creative Commons {name} {v} {'International' if v == '4.0' else 'Unported'} License", f"CC {kind} {v}", f"CC-{kind}-{v}"]
       for kind, name in _CC.items() for v in ("3.0", "4.0")},
}
_OPENINGS = ("Released under the", "Licensed under the", "Licensed under", "Distributed under the", "This work is licensed under the", "This work is licensed under a")
_COMMON = frozenset("license version public general software creative commons cc international unported universal".split())
_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by
the Free Software Foundation, either version {} of the License, or (at your option) any later version."""
_NOTICES = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}


class Template(NamedTuple):
    """A text that states a licence; a match must contain the words of `required`, which tell licences and versions apart."""

    license: str
    text: str
    required: str = ""


def common_templates() -> list[Template]:
    """Whole texts, file notices and one-line notices of common licences."""
    found = [Template(p.stem, p.read_text("utf-8")) for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]
    # The Affero licence has the GPL's terms under its own name, up to section 13. A match must hold that name.
    terms = next(t.text for t in found if t.license == "GPL-3.0").partition("  13. ")[0]
    found.append(Template("AGPL-3.0", re.sub("(?i)(?<=GNU )(?=General Public License)", "Affero ", terms), "Affero"))
    found += [Template(name, text) for name, text in _NOTICES.items()]
    for kind, v in _GNU_VERSIONS:
        own = {"LGPL": "lesser ", "AGPL": "affero "}.get(kind, "")
        found.append(Template(f"{kind}-{v if '.' in v else v + '.0'}", _GNU_NOTICE.format(_GNU[kind], v), own + v))
    for name, forms in _NAMES.items():
        for form in forms:
            required = " ".join(w for w in form.replace(",", "").split() if w.lower() not in _COMMON)
            found += [Template(name, f"{opening} {form}.", required) for opening in _OPENINGS]
    return found


_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# Left out of words: punctuation, and the marks that begin comment lines in source code.
_MARKS = b".,;:'\"()!#*/%<>|-"
_MATCH = "array<struct<license:string,coverage:double,first_word:int,last_word:int>>"


def _plain(text: bytes | None) -> bytes:
    return (text or b"").translate(_LOWER, _MARKS)


def _align(template: np.ndarray, text: np.ndarray, shift: int) -> tuple[int, int, int]:
    """(words matched, first and last matched word of `text`) within BAND words of the diagonal `shift`."""
    none = (0, 0, 0)
    above: dict[int, tuple[int, int, int]] = {}
    for i, word in enumerate(template.tolist()):
        row: dict[int, tuple[int, int, int]] = {}
        for j in range(max(0, i + shift - BAND), min(len(text), i + shift + BAND + 1)):
            best = max(above.get(j, none), row.get(j - 1, none))
            if text[j] == word:
                count, first, _ = above.get(j - 1, none)
                best = max(best, (count + 1, first if count else j, j))
            row[j] = best
        above = row or above
    return max(above.values(), default=none)


def _hashes(texts: list[str]) -> list[np.ndarray]:
    return [words.hashes[a:b] for words in hash_words([_plain(t.encode()) for t in texts])
            for a, b in zip(words.offsets, words.offsets[1:])]


def _winnow(values: np.ndarray) -> np.ndarray:
    """True where a phrase has the smallest hash of any window of WINNOW_PHRASES neighbours."""
    low = sliding_min(values, WINNOW_PHRASES)
    chosen = np.zeros(len(values), dtype=bool)
    for shift in range(WINNOW_PHRASES):
        chosen[shift:shift + len(low)] |= values[shift:shift + len(low)] == low
    return chosen


class LicenseIndex:
    """Places of the winnowed phrases of long templates, and of a few words of short ones."""

    def __init__(self, templates: list[Template]) -> None:
        self.names = [t.license for t in templates]
        self.words = _hashes([t.text for t in templates])
        self.required = [frozenset(own.tolist()) for own in _hashes([t.required for t in templates])]
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.anchors: dict[int, list[tuple[int, int]]] = defaultdict(list)
        often = Counter(w for own in self.words for w in set(own.tolist()))
        for number, own in enumerate(self.words):
            if len(own) >= SHORT_WORDS:
                values = phrases(own, PHRASE_WORDS)
                for at in np.flatnonzero(_winnow(values)).tolist():
                    self.places[int(values[at])].append((number, at))
                continue
            # A match has every required word, or else lacks so few words that one of the rarest is there.
            rare = sorted(range(len(own)), key=lambda i: (int(own[i]) not in self.required[number], often[int(own[i])], i))
            for at in rare[:1 if self.required[number] else int((1 - COVERAGE) * len(own) + 1e-9) + 1]:
                self.anchors[int(own[at])].append((number, at))
        self.known = [np.array(sorted(places), dtype=U64) for places in (self.places, self.anchors)]

    def find(self, texts: list[bytes | None]) -> list[list[dict]]:
        found: list[list[dict]] = [[] for _ in texts]
        for words in hash_words([_plain(t) for t in texts]):
            values, tries = phrases(words.hashes, PHRASE_WORDS), defaultdict(set)
            hits: Counter[tuple[int, int, int]] = Counter()
            at = inside(words.offsets, PHRASE_WORDS)
            at = at[_winnow(values)[at]]
            for text, place, value in self._known(values, at, words.offsets, self.known[0]):
                hits.update({(text, number, (place - start) // BAND * BAND + BAND // 2) for number, start in self.places[value]})
            for (text, number, shift), count in hits.items():
                # At the stated coverage one winnowed phrase in ten words is whole, on three neighbouring diagonals at most.
                if 30 * count >= len(self.words[number]) - 30:
                    tries[text].add((number, shift))
            for text, place, value in self._known(words.hashes, np.arange(len(words.hashes)), words.offsets, self.known[1]):
                first = int(words.offsets[text])
                near = set(words.hashes[max(first, first + place - SHORT_WORDS - BAND):min(
                    int(words.offsets[text + 1]), first + place + SHORT_WORDS + BAND)].tolist())
                tries[text] |= {(number, place - start) for number, start in self.anchors[value] if self.required[number] <= near}
            for text, own in tries.items():
                found[words.first + text] = self._best(words.hashes[words.offsets[text]:words.offsets[text + 1]], own)
        return found

    @staticmethod
    def _known(values: np.ndarray, at: np.ndarray, offsets: np.ndarray, known: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, word, value) of the values at `at` that are among `known`."""
        if len(at) and len(known):
            place = np.searchsorted(known, values[at])
            at = at[known[np.minimum(place, len(known) - 1)] == values[at]]
            text = np.searchsorted(offsets, at, side="right") - 1
            yield from zip(text.tolist(), (at - offsets[text]).tolist(), values[at].tolist())

    def _best(self, own: np.ndarray, tries: set[tuple[int, int]]) -> list[dict]:
        """The matches that reach the coverage, without overlaps: the most words at the highest coverage win."""
        matches = []
        for number, shift in sorted(tries):
            count, first, last = _align(self.words[number], own, shift)
            share = count / len(self.words[number])
            if share >= COVERAGE and self.required[number] <= set(own[first:last + 1].tolist()):
                matches.append((-count * share, last - first, number, first, last, share))
        kept: list[tuple[int, int, int, float]] = []
        taken = np.zeros(len(own), dtype=bool)
        for _, _, number, first, last, share in sorted(matches):
            if not taken[first:last + 1].any():
                taken[first:last + 1] = True
                kept.append((first, last, number, share))
        return [{"license": self.names[n], "coverage": share, "first_word": a, "last_word": b} for a, b, n, share in sorted(kept)]


def mark_licenses(docs: DataFrame, templates: dict[str, str] | None = None, column: str = "licenses") -> DataFrame:
    """Add the licence notices in each document, as an array of (license, coverage, first_word, last_word).

    A notice is reported if at least 80% of its words occur in order, close
    together. Case, common punctuation and comment marks are ignored, and words are counted
    from 0 without them. Of overlapping notices only the best match is reported. NULL and empty
    texts have none, and an empty table stays empty. `column` replaces a column of that name.
    """
    index = LicenseIndex([Template(*t) for t in templates.items()] if templates else common_templates())

    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(index.find(batch.tolist()))

    return docs.withColumn(column, F.pandas_udf(search, _MATCH)(F.encode("text", "utf-8")))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice found in a document: which, how much of it, and where."""
    return mark_licenses(read_corpus(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", F.explode("licenses").alias("m")).select("doc_id", "m.*")
