"""Operators on pages and embeddings, on small rows made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import random

import numpy as np
import pytest

from salesmart.llm.url_trust import HostRule, judge_urls
from salesmart.llm.vector_search import nearest_neighbours
from salesmart.llm.warc import SEGMENT_CHARS, read_archives, write_archives
from salesmart.session import work_dir

PAGE = "page_id long, url string, html string"


def test_rules_decide_first_and_trust_decides_the_rest(spark):
    rows = [
        (1, "http://Shop.Example.NET/en/a?x", ""), (2, "http://shop.example.net/de/", ""), (3, "https://a.org/fr/#x", ""),
        (4, "https://a.example.com/de/1", '<a href="//b.test/x">b</a>'), (5, "http://b.test/", ""),
        (6, "http://c.test/1", '<a href="http://a.example.com/de/1">a</a>'), (7, None, None), (8, "no address", ""),
        (9, "http://net?x", ""), (10, "http://notexample.com/de/", ""),
    ]
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"])
           for r in judge_urls(spark.createDataFrame(rows, PAGE)).collect()}
    assert got == {
        1: ("shop.example.net", "/en/a", "example.net/en/", "allow"), 2: ("shop.example.net", "/de/", "net/", "block"),
        3: ("a.org", "/fr/", "org/fr/", "allow"), 4: ("a.example.com", "/de/1", "example.com/de/", "block"),
        5: ("b.test", "/", None, "allow"), 6: ("c.test", "/1", None, "block"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"),
        9: ("net", "", None, "allow"), 10: ("notexample.com", "/de/", None, "allow"),
    }


def test_hosts_of_one_site_share_their_standing(spark):
    rows = [(i, f"http://{host}/", "") for i, host in enumerate([
        "bad.site.com", "site.com", "www.site.com", "bad.shop.co.uk", "shop.co.uk", "other.co.uk", "www.other.co.uk", "10.0.0.1", "11.0.0.1"])]
    rules = (HostRule("bad.site.com", "/", "block"), HostRule("bad.shop.co.uk", "/", "block"), HostRule("10.0.0.1", "/", "block"))
    got = {r["host"]: (r["verdict"], r["distrust"] > 0) for r in judge_urls(spark.createDataFrame(rows, PAGE), rules).collect()}
    assert got["site.com"] == got["shop.co.uk"] == ("block", True) and got["www.site.com"][1]
    assert got["other.co.uk"] == got["www.other.co.uk"] == got["11.0.0.1"] == ("allow", False)


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = {i: v.astype(np.float32).tolist() for i, v in enumerate(rng.normal(size=(400, 16)))}
    vectors[7] = vectors[5]
    odd = [(500, None), (501, [0.0] * 16), (502, [float("nan")] * 16), (503, [None] + [1.0] * 15), (None, [1.0] * 16)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    got = nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect()
    matrix = np.array(list(vectors.values()))
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 400, 50):
        cosine = unit @ unit[q]
        cosine[q] = -2
        best = np.lexsort((np.arange(400), -cosine))[:5]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == q)
        hits += len(set(best.tolist()) & {v for _, v, _ in own})
        assert [r for r, _, _ in own] == [1, 2, 3, 4, 5]
        assert np.allclose([s for _, _, s in own], [cosine[v] for _, v, _ in own])
    assert hits >= 0.9 * 40
    assert {r["query_id"] for r in got} == set(range(0, 400, 50))
    assert nearest_neighbours(table, table.limit(0)).count() == 0


def test_archives_round_trip_with_segments_and_revisits(spark):
    long = "é<p>\r\n\r\nWARC/1.1\r\n\r\n\r\n</p>" * (SEGMENT_CHARS // 8)
    rows = [(1, "http://a/", long), (2, "http://b/", long), (3, None, None), (4, "http://c/ d", "short"), (5, "x", "short"), (6, "y", "")]
    path = work_dir(spark, "archive-test")
    write_archives(spark.createDataFrame(rows, PAGE), path)
    got = {r["page_id"]: r for r in read_archives(spark, path).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items()} == {
        1: ("revisit", 2), **{i: ("response", None) for i in range(2, 7)}}
    for page, _, html in rows:
        body = (html or "").encode()
        assert got[page]["digest"] == hashlib.sha1(body).hexdigest()
        assert page == 1 or bytes(got[page]["payload"]) == body


def test_archives_keep_pages_with_line_breaks_at_segment_borders(spark):
    # Made-up pages: every length around the first two borders, and line breaks in runs of every length.
    rng = random.Random(7)
    pages = ["x" * (n * SEGMENT_CHARS - gap) for n in (1, 2) for gap in range(90, 170)]
    pages += ["".join(rng.choice(["\r\n", "\r\n", "\r", "\n", "ab"]) for _ in range(40_000)) for _ in range(40)]
    pages += ["a" * n + "\r\n" * SEGMENT_CHARS for n in range(4)]
    path = work_dir(spark, "border-archive")
    write_archives(spark.createDataFrame([(i, "http://a/", html) for i, html in enumerate(pages)], PAGE), path)
    got = {r["page_id"]: bytes(r["payload"]).decode() for r in read_archives(spark, path).collect()}
    assert got == dict(enumerate(pages))


def test_a_missing_segment_is_an_error(spark):
    path = work_dir(spark, "damaged-archive")
    records = ["WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <a>\r\nWARC-Segment-Number: 1\r\nContent-Length: 3", "abc"]
    spark.createDataFrame([(r,) for r in records], "value string").coalesce(1).write.option("lineSep", "\r\n\r\n").text(path)
    with pytest.raises(Exception, match="do not make up"):
        read_archives(spark, path).collect()


def test_archives_of_other_writers_are_read(spark, tmp_path):
    # Made-up records: a file header, a request, a Latin-1 page, a page that ends in a line break, and a chunked one.
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n"
    blocks = [("warcinfo", b"software: made up\r\n"), ("request", b"GET / HTTP/1.1\r\n\r\n"),
              ("response", http + b"\r\n" + "caf\xe9".encode("latin-1")), ("response", http + b"\r\n<p>\r\n"),
              ("response", http + b"transfer-encoding: chunked\r\n\r\n3;x=1\r\nabc\r\n0\r\n\r\n"), ("response", http + b"\r\nend\r\n")]
    with open(tmp_path / "a.warc.gz", "wb") as f:
        for number, (kind, block) in enumerate(blocks):
            head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{number}>\r\nWARC-Target-URI: http://{number}/\r\nContent-Length: {len(block)}"
            f.write(gzip.compress(head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"))
    got = {r["url"]: bytes(r["payload"]) for r in read_archives(spark, str(tmp_path)).collect()}
    assert got == {"http://2/": b"caf\xe9", "http://3/": b"<p>\r\n", "http://4/": b"abc", "http://5/": b"end\r\n"}


def test_no_pages_make_no_records(spark):
    path = work_dir(spark, "empty-archive")
    write_archives(spark.createDataFrame([], PAGE), path)
    assert read_archives(spark, path).count() == 0
