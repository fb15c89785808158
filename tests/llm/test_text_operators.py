"""Operators on documents, compared with brute force on small texts made up for the tests."""

from __future__ import annotations

import os
import random
import re
import subprocess
import sys
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from salesmart.llm import decontamination
from salesmart.llm.bpe import TreeEncoder, encode_and_decode, read_tokenizer
from salesmart.llm.decontamination import mark_benchmark_items
from salesmart.llm.licenses import LicenseIndex, common_templates, mark_licenses
from salesmart.llm.ngram_join import BUCKET, DEPTH, _buckets, _nodes, join_similar
from salesmart.llm.pii import LabelModel, certain_spans, learn_labels, mark_personal_data, mask_personal_data
from salesmart.llm.quality import fit_quality, score_quality
from salesmart.llm.substring_dedup import remove_repeated_passages

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def words(rng, n, vocabulary=5000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def strict_matches(text):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            luhn = sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(digits[::-1])) % 10 == 0
            if kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m.group().split(".")) \
                    or kind == "card" and 16 <= len(digits) <= 19 and luhn or kind == "phone" and 8 <= len(digits) <= 15:
                yield kind, *m.span()


def test_certain_spans_equal_plain_pattern_matching():
    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choice(rng.choice(["a@b.c-", "0123.", "0123456789 -", "+1 ().-23"])) for _ in range(40))
        assert [tuple(s) for s in certain_spans(text)] == list(strict_matches(text)), text


def test_certain_spans_take_linear_time_on_long_runs():
    assert certain_spans("1" * 300_000) == [] and certain_spans("a" * 300_000) == []


def test_personal_data_is_marked_and_masked(texts):
    # Invented contact data.
    docs = texts({1: "mail ann@example.org or call +1 (407) 555-7710 now", 2: None, 3: "", 4: "nothing here"})
    model = learn_labels(docs)
    rows = {r["doc_id"]: r for r in mark_personal_data(docs, model).collect()}
    assert [(s["kind"], s["start"]) for s in rows[1]["certain"]] == [("email", 5), ("phone", 29)]
    assert set(rows[1]["certain"]) <= set(rows[1]["spans"]) and not rows[2]["spans"] and not rows[3]["certain"]
    masked = {r["doc_id"]: r["text"] for r in mask_personal_data(docs, model).collect()}
    assert masked == {1: "mail <email> or call <phone> now", 2: None, 3: "", 4: "nothing here"}
    assert learn_labels(docs.limit(0)) == LabelModel(frozenset(), ())


def test_adjoining_numbers_and_names_outside_the_gazetteer_are_masked(texts):
    # Invented contact data.
    docs = texts({1: "call 555-123-4567 555-987-6543 now", 2: "please contact Wolfgang Schmidt today", 3: "a mail from José Núñez came",
                  4: "pay 4111 1111 1111 1111 5500 0000 0000 0004 now", 5: "under the General Public License of the Free The The"}
                 | {i: "see the Public License there" for i in range(10, 50)})
    masked = {r["doc_id"]: r["text"] for r in mask_personal_data(docs, learn_labels(docs)).where("doc_id < 10").collect()}
    assert masked == {1: "call <phone> <phone> now", 2: "please contact <name> today", 3: "a mail from <name> came",
                      4: "pay <card> <card> now", 5: "under the General Public License of the Free The The"}


@pytest.fixture(scope="module")
def tokenizer():
    spec = read_tokenizer()
    return spec, Tokenizer.from_str(spec)


def test_tree_encoding_equals_the_tokenizer(tokenizer):
    spec, whole = tokenizer
    encoder, rng = TreeEncoder(spec, leaf=40, window=4), random.Random(2)
    alphabets = ["abcdefgh etaoin", "aab ", "aaaa", "'sredtlvm'l ", "!?'.,s ", "ȩ̖́ o", "각x",
                 "日本語 ", "<|endoftext|> a", "0123a", "İßΣA ", "\xa0\x85\x1c ab"]
    for _ in range(1500):
        text = "".join(rng.choice(rng.choice(alphabets)) if rng.random() < 0.1 else rng.choice(alphabets[rng.randrange(2) * 5])
                       for _ in range(rng.choice([5, 60, 300])))
        ids = whole.encode(text, add_special_tokens=False).ids
        packed, decoded = encoder.encode([text])[0]
        assert np.frombuffer(packed, "<u4").tolist() == ids, text
        assert decoded == whole.decode(ids, skip_special_tokens=False)


def test_encoding_a_table_keeps_its_columns_and_odd_rows(texts, tokenizer):
    docs = texts([(1, None), (2, ""), (3, "Hello, world"), (3, "Hello, world"), (4, "ab" * 20_000)])
    done = encode_and_decode(docs, tokenizer[0])
    assert done.columns == [*docs.columns, "token_ids", "decoded_text", "n_tokens"]
    rows = sorted((r["doc_id"], r["n_tokens"]) for r in done.collect())
    assert rows[:4] == [(1, 0), (2, 0), (3, 3), (3, 3)]
    assert rows[4][1] == len(tokenizer[1].encode("ab" * 20_000, add_special_tokens=False).ids)


def test_passages_of_earlier_documents_are_removed(texts):
    rng = random.Random(3)
    shared, periodic = words(rng, 70), ["x", "y"] * 60
    rows = {1: words(rng, 30) + shared, 2: shared[:49], 3: words(rng, 9) + shared + words(rng, 5), 4: shared[10:65] + periodic,
            5: periodic[1:90], 6: ["z"] * 200, 7: ["z"] * 60 + words(rng, 3), 8: [], 9: words(rng, 40) + shared[20:]}
    first, expected = {}, {}
    for doc, own in rows.items():
        for i in range(len(own) - 49):
            first.setdefault(tuple(own[i:i + 50]), doc)
    for doc, own in rows.items():
        gone = {j for i in range(len(own) - 49) if first[tuple(own[i:i + 50])] < doc for j in range(i, i + 50)}
        expected[doc] = (len(own), len(gone), " ".join(w for j, w in enumerate(own) if j not in gone))
    got = remove_repeated_passages(texts({d: "\n".join(w) for d, w in rows.items()} | {10: None})).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == expected | {10: (0, 0, "")}


def test_similar_documents_equal_brute_force(texts):
    rng = random.Random(4)
    base, rows = words(rng, 120), {}
    for i in range(60):
        own = list(base)
        for _ in range(rng.randrange(5)):
            own[rng.randrange(len(own))] = "changed"
        rows[i] = own if i % 3 else words(rng, 40)
    rows |= {90: ["short", "text"], 91: ["short", "text"], 92: [], 93: []}
    sets = {d: {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for d, w in rows.items()}
    links, group = dict.fromkeys(rows, 0), {d: {d} for d in rows}
    for a, b in combinations(rows, 2):
        if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
            links[a], links[b] = links[a] + 1, links[b] + 1
            group[a] |= group[b]
            for member in group[a]:
                group[member] = group[a]
    got = join_similar(texts({d: " ".join(w) for d, w in rows.items()})).collect()
    assert {tuple(r) for r in got} == {(d, min(group[d]), links[d]) for d in rows} and len(got) == len(rows)


def test_benchmark_items_are_found_in_long_documents(spark, texts, monkeypatch):
    rng = random.Random(5)
    items = {1: words(rng, 14), 2: words(rng, 59), 3: ["too", "short"]}
    changed = items[2][:50] + ["new"] * 9
    docs = texts({1: " ".join(words(rng, 9000) + items[1] + words(rng, 9000)).upper(), 2: " ".join(words(rng, 20) + changed),
                  3: " ".join(items[2][:30]), 4: None, 5: "", 6: "Too  short", 7: "this is too short to be an item", 8: "short too"})
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(4, None)], "item_id long, text string")
    for at_once in (20_000, 2):
        monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", at_once)
        got = {r["doc_id"]: [x["item_id"] for x in r["benchmark_items"]] for r in mark_benchmark_items(docs, table).collect()}
        assert got == {1: [1], 2: [2], 3: [], 4: [], 5: [], 6: [3], 7: [], 8: []}
    assert mark_benchmark_items(docs, table.limit(0)).where("size(benchmark_items) > 0").count() == 0


def test_licence_notices_are_found_with_their_place(texts):
    notice = "Licensed under the Apache License, Version 2.0."
    docs = texts({1: f"one two {notice} end", 2: notice.replace("Apache", "Apache Software"), 3: "the License", 4: None, 5: ""})
    got = {r["doc_id"]: [(x["license"], x["first_word"]) for x in r["licenses"]] for r in mark_licenses(docs).collect()}
    assert got == {1: [("Apache-2.0", 2)], 2: [("Apache-2.0", 0)], 3: [], 4: [], 5: []}


def test_slightly_changed_short_notices_are_found_and_versions_told_apart(texts):
    docs = texts({1: "Released under an MIT License.", 2: "This work is licensed under the GNU General Public License, version 2.",
                  3: "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
                  4: "This project is licensed under the GNU Lesser General Public License, version 2.1."})
    got = {r["doc_id"]: [x["license"] for x in r["licenses"]] for r in mark_licenses(docs).collect()}
    assert got == {1: ["MIT"], 2: ["GPL-2.0"], 3: ["CC-BY-SA-4.0"], 4: ["LGPL-2.1"]}


def test_whole_licence_texts_are_told_apart_and_first_sentences_are_not_enough():
    whole = {t.license: t.text for t in common_templates() if len(t.text) > 600}
    assert {"MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "LGPL-2.1", "AGPL-3.0", "CC0-1.0", "Unlicense"} <= set(whole)
    index = LicenseIndex(common_templates())
    found = index.find([f"some words before {text}".encode() for text in whole.values()])
    assert [[m["license"] for m in own] for own in found] == [[name] for name in whole]
    assert index.find([" ".join(whole["BSD-3-Clause"].split()[:20]).encode()]) == [[]]


def test_the_affero_licence_is_told_from_the_gpl_by_its_name():
    gpl = next(t.text for t in common_templates() if t.license == "GPL-3.0")
    first, last = gpl[:gpl.index("  13. ")], gpl[gpl.index("  14. "):]
    renamed = f"{first}  13. {'other words ' * 90}{last}".replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")
    found = LicenseIndex(common_templates()).find([renamed.encode(), gpl.encode(), first.encode()])
    # The terms are one match, and the notice that follows them is another.
    assert [m["license"] for m in found[0]] == ["AGPL-3.0", "AGPL-3.0"] and [m["license"] for m in found[1]] == ["GPL-3.0"]
    assert "AGPL-3.0" not in [m["license"] for m in found[2]]


def test_licence_texts_in_source_comments_are_found():
    whole = {t.license: t.text for t in common_templates() if len(t.text) > 600}
    index = LicenseIndex(common_templates())
    for mark in ("#", " *", "//", "--", ";;", "%"):
        found = index.find([f"code\n{mark} ".encode() + f"\n{mark} ".join(text.splitlines()).encode() for text in whole.values()])
        assert [[m["license"] for m in own] for own in found] == [[name] for name in whole], mark


def test_licence_texts_with_one_word_in_six_changed_are_found():
    whole = {t.license: t.text.split() for t in common_templates() if t.license in ("MIT", "ISC", "Zlib", "BSD-2-Clause") and len(t.text) > 600}
    index = LicenseIndex(common_templates())
    for first in range(6):
        changed = [" ".join("changed" if i % 6 == first else w for i, w in enumerate(own)).encode() for own in whole.values()]
        assert [[m["license"] for m in own] for own in index.find(changed)] == [[name] for name in whole]


def test_quality_model_tells_junk_from_prose_without_seeing_junk_labels(texts):
    rng = random.Random(6)
    prose = lambda: " ".join("".join(rng.choice("etaoinshr") for _ in range(rng.randint(2, 8))) for _ in range(80)) + "."
    junk = lambda: "%%% ".join(words(rng, 80, 9))
    good, mixed = texts({i: prose() for i in range(200)}), texts({i: prose() if i % 4 else junk() for i in range(400, 800)})
    model = fit_quality(good, mixed)
    held = texts({i: prose() if i % 2 else junk() for i in range(1000, 1100)})
    scores = {r["doc_id"]: r["score"] for r in score_quality(held, model).collect()}
    assert 0.6 < model.prior < 0.9
    assert np.mean([(s >= 0.5) == bool(d % 2) for d, s in scores.items()]) > 0.95
    odd = score_quality(texts({1: None, 2: ""}), model).collect()
    assert len(odd) == 2 and all(0 <= r["score"] <= 1 for r in odd)
    assert fit_quality(good.limit(0), mixed) is None


def test_sets_are_handed_on_in_small_parts():
    # A task's memory follows the parts it hands on: the paths of a whole batch would be held at once.
    texts = [f"made up text number {i} for this test".encode() for i in range(1200)]
    batch = pd.DataFrame({"doc_id": range(1200), "text_hash": range(1200), "body": texts})
    parts = list(_nodes(iter([batch])))
    assert max(map(len, parts)) <= 500
    assert pd.concat(parts)["doc_id"].tolist() == list(range(1200))


def test_large_groups_of_sets_pass_each_split_once(spark, capsys):
    # 600 sets part at the third split, 600 never do, and three are alone from the start.
    def path(i):
        return [1, 2, *range(10 * i + 10, 10 * i + 8 + DEPTH)] if i < 600 else [-1] * DEPTH if i < 1200 else [10 * i] * DEPTH

    nodes = spark.createDataFrame([(i, [path(i), path(i)], b"s") for i in range(1203)], "node long, paths array<array<long>>, sketch binary")
    found = _buckets(nodes)
    found.explain()
    assert capsys.readouterr().out.count("Generate ") == 1
    rows = [(r["node"], r["bucket"]) for r in found.collect()]
    assert sorted(n for n, _ in rows) == sorted([*range(1203)] * 2)
    assert all(b == path(n)[2] for n, b in rows if n < 600) and all(b == 10 * n for n, b in rows if n >= 1200)
    dealt = pd.Series([b for n, b in rows if 600 <= n < 1200]).value_counts()
    assert dealt.max() <= BUCKET and len(dealt) > 1


def test_sets_in_small_buckets_take_no_part_in_later_splits(spark):
    # 300 sets stay together at every split; 900 are alone from the first one on.
    nodes = spark.createDataFrame(
        [(i, [[-1] * DEPTH if i < 300 else [i] * DEPTH], b"s") for i in range(1200)], "node long, paths array<array<long>>, sketch binary")
    found = _buckets(nodes)
    assert sorted(r["node"] for r in found.collect()) == [*range(1200)]
    joined, plans = 0, [found._jdf.queryExecution().executedPlan()]
    while plans:
        plan = plans.pop()
        kind = plan.getClass().getSimpleName()
        if kind.endswith("JoinExec"):
            joined += plan.metrics().apply("numOutputRows").value()
        if kind == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif kind.endswith("QueryStageExec"):
            plans.append(plan.plan())
        plans += [plan.children().apply(i) for i in range(plan.children().size())]
    assert joined == 900


def test_encoding_starts_no_threads():
    code = """
import os
import pyarrow as pa
from salesmart.llm.bpe import _encoded, _encoder, read_tokenizer
spec = read_tokenizer()
_encoder(spec)
before = len(os.listdir("/proc/self/task"))
batch = pa.RecordBatch.from_pydict({"text": [f"word{i} other{i}" for i in range(2000)]})
assert sum(b.num_rows for b in _encoded(iter([batch]), spec, "text", ["text"])) == 2000
print(len(os.listdir("/proc/self/task")) - before)
"""
    done = subprocess.run([sys.executable, "-c", code], env={**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)}, capture_output=True, text=True)
    assert done.stdout.strip() == "0", done.stderr
