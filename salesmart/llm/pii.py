"""Find personal data in texts by weak supervision.

Strict patterns give the certain finds: e-mail and IP addresses, card and phone
numbers. They miss numbers written otherwise, disguised addresses and names. For
those, three labelers vote on every candidate: one on its pattern, one by
gazetteers and one on the words before it. Expectation-maximisation over the whole
corpus estimates how far each labeler can be trusted, and its labels train a
classifier on votes and form, which decides.

A candidate's votes and form take a few hundred values at most, so Spark only
counts them, and the model is a table from value to decision.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import read_corpus

KINDS = ("email", "ip", "card", "phone", "name")
_SPANS = "array<struct<kind:string,start:int,end:int>>"

_DIGIT = re.compile("[0-9]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOTTED = re.compile(r"[0-9][0-9.]*+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_NUMBER = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9]){6,}+")
_DISGUISED = re.compile(r"[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]+(?: ?(?:\.|[\[(]dot[\])]) ?[\w-]+)+")
_DIGITS = re.compile("[0-9]+")
_UPPER, _LOWER = ("".join(c for c in map(chr, range(1 << 16)) if test(c)) for test in (str.isupper, str.islower))
_WORD = f"[{_UPPER}](?:['’][{_UPPER}])?[{_LOWER}]++(?:[-'’]?[{_UPPER}][{_LOWER}]++)*+"
_CAPITALISED = re.compile(_WORD)
_NAMES = re.compile(rf"{_WORD}(?:\.? {_WORD})++")

# Words that stand before personal data of a kind, titles and frequent given names, and signs of other numbers.
_CUES = {
    "email": frozenset("mail email e-mail contact write address".split()),
    "card": frozenset("card visa mastercard amex credit debit account pay".split()),
    "phone": frozenset("phone tel telephone call mobile cell fax contact whatsapp dial".split()),
    "name": frozenset("name by contact dear from regards author signed".split()),
}
_OTHER_NUMBER = frozenset("isbn issn order invoice version token id key no number ref code serial sku price total doi page".split())
_TITLES = frozenset("mr mrs ms dr prof herr frau mme monsieur madame sr sra".split())
_GIVEN_NAMES = frozenset("""james john robert michael william david richard joseph thomas charles mary patricia jennifer linda
elizabeth barbara susan jessica sarah karen hans peter klaus jürgen anna maria sabine pierre jean marie nathalie juan carlos
josé carmen ana luis""".split())

# Capitalised words that begin sentences or headings and are no part of a name, and words of organisations, works and places.
_NO_NAME = frozenset("""the a an of for in on at to and or but if as is are was this that these those it he she we you they our your
with not all der die das den dem ein eine und von für im ist le la les un une et des du de el los las y del en que""".split()) | _CUES["name"] | _CUES["email"]
_OTHER_NAME = frozenset("""university institute college school license public company corporation inc ltd gmbh street road avenue
city county state states united national international north south east west new january february march april may june july august
september october november december monday tuesday wednesday thursday friday saturday sunday""".split())


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def certain_spans(text: str) -> list[Span]:
    """What the strict patterns find, by kind and place; finds of one kind never overlap."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        domain, start = _DOMAIN.match(text, at + 1), at
        while domain and start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            done = domain.end()
            found.append(Span("email", start, done))
        at = text.find("@", max(at + 1, done))
    if not _DIGIT.search(text):
        return found
    for run in _DOTTED.finditer(text):
        if run.group().count(".") >= 3:
            for m in _IP.finditer(text, run.start(), run.end()):
                if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split(".")):
                    found.append(Span("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m.group())) <= 19 and _luhn(d):
            found.append(Span("card", *m.span()))
    found += [Span("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m.group())) <= 15]
    return found


def _numbers(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Split a run of digits and separators into the most plausible card and phone numbers.

    Every way to cut the run between its groups of digits is weighed: valid cards are
    best, then numbers of usual length, and cuts at blanks rather than within a number.
    """
    groups = [m.span() for m in _DIGITS.finditer(text, start, end)]
    count = sum(b - a for a, b in groups)
    if count <= 15 or count <= 19 and _luhn(_digits(text[start:end])):
        yield start, end
        return
    gaps = [text[a[1]:b[0]] for a, b in zip(groups, groups[1:])] + [" "]
    best: list[tuple[int, int, bool]] = [(0, 0, False)]
    for last in range(len(groups)):
        cut = 0 if " " in gaps[last] else 2
        choice = (best[last][0] + 4 + cut, last, False)
        digits = ""
        for first in range(last, -1, -1):
            digits = text[slice(*groups[first])] + digits if groups[first][1] - groups[first][0] <= 19 else "0" * 20
            size = len(digits)
            if size > 19:
                break
            if size >= 7:
                cost = (0 if _luhn(digits) else 2 if len({*gaps[first:last]}) <= 1 else 5) if size >= 16 else 1 if 10 <= size <= 12 else 2
                choice = min(choice, (best[first][0] + cost + cut, first, True))
            if groups[first][1] - groups[first][0] == 1:
                break  # only a country code has one digit
        best.append(choice)
    at, found = len(groups), []
    while at:
        _, first, number = best[at]
        if number:
            found.append((groups[first][0], groups[at - 1][1]))
        at = first
    yield from reversed(found)


def _names(text: str) -> Iterator[tuple[int, int]]:
    """Runs of two or more capitalised words within a sentence, without words that are no part of a name."""
    for run in _NAMES.finditer(text):
        held: list[tuple[int, int]] = []
        for m in _CAPITALISED.finditer(text, *run.span()):
            word = m.group().lower()
            if word not in _NO_NAME and not text[max(m.start() - 1, 0):m.start()].isalnum():
                held.append(m.span())
            stop = text[m.end():m.end() + 1] == "." and word not in _TITLES
            if word in _NO_NAME or stop or m.end() == run.end():
                if len(held) > 1:
                    yield held[0][0], held[-1][1]
                held = []


def _candidates(text: str, certain: list[Span]) -> Iterator[tuple[Span, str]]:
    """Possible personal data with its votes and form, certain finds among it as examples."""
    found = []
    if _DIGIT.search(text):
        for m in _NUMBER.finditer(text):
            for a, b in _numbers(text, *m.span()):
                count = len(_digits(text[a:b]))
                if count <= 19:
                    found.append(Span("card" if count >= 16 else "phone", a, b))
    if "at)" in text or "at]" in text:
        found += [Span("email", *m.span()) for m in _DISGUISED.finditer(text)]
    found += [Span("name", a, b) for a, b in _names(text)]
    sure = sorted(certain, key=lambda s: s.start)
    for span in sure:
        yield span, _signs(text, span, True)
    starts, ends, done = [s.start for s in sure], list(accumulate((s.end for s in sure), max)), 0
    for span in sorted(found, key=lambda s: s.start):
        before = bisect_left(starts, span.end)
        if span.start >= done and not (before and ends[before - 1] > span.start):
            done = span.end
            yield span, _signs(text, span, False)


def _name_form(text: str, span: Span) -> str:
    """Vote on capitals: they say little where a sentence begins, and names do not repeat a word."""
    own, before = text[span.start:span.end].split(), text[max(0, span.start - 3):span.start].rstrip(" ")
    return "-" if len({*own}) < len(own) or len(own) > 4 else "0" if not before or before[-1] in ".!?\n" else "+"


def _signs(text: str, span: Span, sure: bool) -> str:
    """Kind, three votes (+, - or 0) and form of a candidate."""
    value, digits = text[span.start:span.end], _digits(text[span.start:span.end])
    before = [w.strip(":.,;=\"'()#").lower() for w in text[max(0, span.start - 40):span.start].split()[-3:]]
    grouped = not value.isdigit()
    pattern = _name_form(text, span) if span.kind == "name" else "+" if sure or span.kind == "email" or span.kind == "phone" and grouped and len(digits) in (10, 11, 12) \
        or span.kind == "card" and _luhn(digits) else \
        "-" if span.kind == "card" or span.kind == "phone" and not grouped else "0"
    known = "0"
    if span.kind == "card":
        known = "+" if digits[0] in "3456" else "-"
    elif span.kind == "phone":
        known = "+" if value.startswith("+") or grouped and digits[0] in "01" else "0"
    elif span.kind == "ip":
        known = "-" if value.startswith(("0.", "127.", "255.")) else "+"
    elif span.kind == "name":
        parts = {w.lower().rstrip(".") for w in value.split()}
        known = "-" if parts & _OTHER_NAME else "+" if parts & (_TITLES | _GIVEN_NAMES) else "0"
    words = set(before)
    context = "+" if words & _CUES.get(span.kind, frozenset()) else "-" if words & _OTHER_NUMBER else "0"
    form = f"{min(len(digits), 19)}{'g' if grouped else 'p'}" if digits and span.kind in ("card", "phone") else ""
    return f"{span.kind} {pattern}{known}{context} {form}"


class LabelModel(NamedTuple):
    """Which combinations of signs count as personal data, and how reliable each labeler proved (0 to 1)."""

    accepted: frozenset[str]
    reliability: tuple[float, ...]


def _estimate(counts: dict[str, int]) -> LabelModel:
    """Expectation-maximisation over the votes, then logistic regression of its labels on votes and form."""
    if not counts:
        return LabelModel(frozenset(), ())
    signs = sorted(counts)
    weight = np.array([counts[s] for s in signs], dtype=float)
    parts = [s.split(" ") for s in signs]
    kind = np.array([KINDS.index(p[0]) for p in parts])
    votes = np.array([["-0+".index(v) for v in p[1]] for p in parts])
    truth = 1 / (1 + np.exp(-1.5 * (votes - 1).sum(1)))
    for _ in range(100):
        log_odds = np.zeros(len(signs))
        for k in np.unique(kind):
            own = kind == k
            good, all_ = (weight * truth)[own].sum() + 1, weight[own].sum() + 2
            log_odds[own] = np.log(good / (all_ - good))
        given = np.empty((votes.shape[1], 2, 3))
        for j in range(votes.shape[1]):
            for v in range(3):
                own = votes[:, j] == v
                given[j, 1, v], given[j, 0, v] = (weight * truth)[own].sum() + (1, 1, 2)[v], (weight * (1 - truth))[own].sum() + (2, 1, 1)[v]
            given[j] /= given[j].sum(1, keepdims=True)
            log_odds += np.log(given[j, 1, votes[:, j]] / given[j, 0, votes[:, j]])
        truth = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    forms = sorted({p[0] + p[2] for p in parts})
    x = np.hstack([np.eye(3)[votes].reshape(len(signs), -1), np.eye(len(KINDS))[kind],
                   np.eye(len(forms))[[forms.index(p[0] + p[2]) for p in parts]]])
    w, share = np.zeros(x.shape[1]), weight / weight.sum()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (share * (p - truth)) + 1e-4 * w
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(len(w))
        w -= np.linalg.solve(curve, slope)
    right = [float(((given[j, 1, 2] + given[j, 0, 0]) / (given[j, :, 0].sum() + given[j, :, 2].sum()))) for j in range(len(given))]
    return LabelModel(frozenset(s for s, z in zip(signs, x @ w) if z > 0), tuple(right))


def learn_labels(docs: DataFrame) -> LabelModel:
    """Learn from the candidates in all texts of `docs`; only counts of their signs leave the tasks."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter(signs for text in batch["text"] if text for _, signs in _candidates(text, certain_spans(text)))
            if found:
                yield pd.DataFrame({"signs": list(found), "n": list(found.values())})

    total = docs.select("text").mapInPandas(count, "signs string, n long").groupBy("signs").agg(F.sum("n").alias("n"))
    return _estimate({r["signs"]: r["n"] for r in total.collect()})


def mark_personal_data(docs: DataFrame, model: LabelModel) -> DataFrame:
    """Add `certain` and `spans`, arrays of (kind, start, end) by kind and place, to every row of `docs`.

    `certain` holds what the strict patterns find, `spans` also what the model
    accepts. Places count characters from 0; the end is exclusive. NULL and empty
    texts have no spans. Columns of these names are replaced.
    """
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        order = {k: i for i, k in enumerate(KINDS)}
        for batch in batches:
            certain = [certain_spans(t or "") for t in batch]
            spans = [sorted({*c, *(s for s, signs in _candidates(t or "", c) if signs in model.accepted)},
                            key=lambda s: (order[s.kind], s.start)) for t, c in zip(batch, certain)]
            yield pd.DataFrame({"certain": [[s._asdict() for s in c] for c in certain], "spans": [[s._asdict() for s in c] for c in spans]})

    found = docs.withColumn("certain", F.pandas_udf(run, f"certain {_SPANS}, spans {_SPANS}")("text"))
    return found.withColumn("spans", F.col("certain.spans")).withColumn("certain", F.col("certain.certain"))


def mask_personal_data(docs: DataFrame, model: LabelModel) -> DataFrame:
    """`docs` with every span in `text` replaced by its kind in angle brackets; overlapping spans become one."""
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([None if t is None else _masked(t, model) for t in batch])

    return docs.withColumn("text", F.pandas_udf(run, "string")("text"))


def _masked(text: str, model: LabelModel) -> str:
    certain = certain_spans(text)
    spans = sorted({*certain, *(s for s, signs in _candidates(text, certain) if signs in model.accepted)}, key=lambda s: (s.start, -s.end))
    parts, done = [], 0
    for span in spans:
        if span.start >= done:
            parts += [text[done:span.start], f"<{span.kind}>"]
        done = max(done, span.end)
    return "".join(parts) + text[done:]


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document: counts of the certain finds, a digest of them, and all spans."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    marked = mark_personal_data(docs, learn_labels(docs))
    counts = [_count(k).alias(f"n_{k}") for k in KINDS[:4]]
    return marked.select("doc_id", *counts, F.sha2(_listed("certain"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
