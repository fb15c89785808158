"""Stages of the corpus pipeline, on small texts made up for the tests."""

from __future__ import annotations

import random

from corpus_pipeline import keep_one_of_each_class, run


def test_one_row_of_each_class_stays_whatever_the_ids(spark, texts):
    copy, other, third = (" ".join(f"{w}{i}" for i in range(30)) for w in "abc")
    docs = texts([(1, copy), (5, copy), (5, copy), (5, other), (None, third), (None, third), (7, third), (8, None), (8, None), (9, "")])
    kept = [(r["doc_id"], r["text"]) for r in keep_one_of_each_class(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, copy), (5, other), (7, third), (8, None), (8, None), (9, "")], key=str)
    again = texts([(3, copy), (3, copy), (None, other), (None, other)])
    assert sorted(r["text"] for r in keep_one_of_each_class(spark, again, "").collect()) == [copy, other]


def test_the_whole_pipeline_keeps_clean_texts_and_all_columns(spark, tmp_path):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 9))) for _ in range(3000)]

    def prose(n):
        return ". ".join(" ".join(rng.choices(vocabulary, k=12)).capitalize() for _ in range(n // 12))

    # The addresses are made up for this test.
    good = {i: prose(120) + (f" write to jo.doe{i}@example.com today" if i % 5 == 0 else "") for i in range(300)}
    junk = {i: " ".join(rng.choices(["$$$", "###", "1234", "CLICK", "!!!", "|"], k=120)) for i in range(300, 450)}
    item = prose(24)
    special = {500: good[7] + " Nearly", 501: prose(96) + " " + item + " " + prose(96)}
    rows = [(i, t, len(t), "x", -i, "kept") for i, t in {**good, **junk, **special}.items()]
    spark.createDataFrame(rows, "doc_id long, text string, n_chars long, score string, row long, leaks string").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 300, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    found = {r["doc_id"]: r for r in run(spark, str(tmp_path)).collect()}
    assert len(found.keys() & good.keys()) >= 0.95 * len(good)
    assert len(found.keys() & junk.keys()) <= 0.05 * len(junk)
    assert 501 not in found and not {7, 500} <= found.keys()
    assert all("jo.doe" not in r["text"] and ("<email>" in r["text"]) == (i % 5 == 0) for i, r in found.items() if i < 300)
    assert all((r["score"], r["row"], r["leaks"]) == ("x", -i, "kept") and r["n_chars"] == len(r["text"]) for i, r in found.items())
