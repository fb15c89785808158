"""Jobs without a SQL statement of their result, checked against brute force or exact counts.

Buyer grouping is recomputed with a Python union-find over the collected
buyer rows (all pairs within a ZIP or a name block); the sketches are
compared with exact counts and exact ranks.
"""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.operators.components import connected_components
from salesmart.operators.sketches import TRACKED_ITEMS, top_frequent
from salesmart.plans import buyers, marts
from salesmart.plans import warehouse as W
from salesmart.sources.tables import load_sales_sources, read_table


class UnionFind:
    def __init__(self):
        self.parent = {}

    def add(self, x):
        self.parent.setdefault(x, x)

    def find(self, x):
        self.add(x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)

    def groups(self):
        out = defaultdict(set)
        for x in self.parent:
            out[self.find(x)].add(x)
        return {frozenset(g) for g in out.values()}


def _partition(rows, node, comp):
    out = defaultdict(set)
    for r in rows:
        out[r[comp]].add(r[node])
    return {frozenset(g) for g in out.values()}


def test_connected_components_match_union_find(spark):
    rng = random.Random(7)
    nodes = list(range(300))
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(220)]
    edges += [(5, 5), (9, 9)] + edges[:20]  # self loops and repeated edges
    chain = [(i, i + 1) for i in range(400, 460)]  # a long path needs several rounds
    uf = UnionFind()
    for n in nodes + [i for e in chain for i in e]:
        uf.add(n)
    for a, b in edges + chain:
        uf.union(a, b)
    edf = spark.createDataFrame(edges + chain, "u long, v long")
    ndf = spark.createDataFrame([(n,) for n in uf.parent], "node long")
    got = connected_components(edf, ndf).collect()
    assert len(got) == len(uf.parent)
    assert all(r.component == min(g) for g in uf.groups() for r in got if r.node in g)
    assert _partition(got, "node", "component") == uf.groups()


def test_connected_components_stop_only_at_stars(spark):
    edges = [
        (13, 11), (13, 12),        # a fork: 13 has two smaller neighbours, so 11 and 12 join
        (22, 21), (23, 22),        # a chain: 22's smaller neighbour has one of its own
        (32, 31), (33, 31),        # already a star around 31
        (41, 40), (40, 41),        # the same edge both ways
    ]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {11: 11, 12: 11, 13: 11, 21: 21, 22: 21, 23: 21, 31: 31, 32: 31, 33: 31, 40: 40, 41: 40}


def _letters(s):
    return regex.sub(r"[^\p{L}]", "", s.lower())


def _zip_key(z):
    return None if z is None else regex.sub(r"[^\p{L}\p{N}]", "", z).lower()


def _buyer_rows(spark, data_dir):
    rows = buyers.buyer_rows(read_table(spark, data_dir, "shop_addresses"), read_table(spark, data_dir, "dc_lines"))
    return rows.select("standard_name", "full", "zip", "channel").collect()


@pytest.fixture(params=["small", "odd"])
def tables(request, sf_small, data_root):
    path = sf_small if request.param == "small" else os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def test_buyer_groups_match_brute_force(spark, tables):
    uf = UnionFind()
    hubs = {}
    for r in _buyer_rows(spark, tables):
        uf.add(r.standard_name)
        n = _letters(r.full)
        parts = r.full.strip().split()
        s = _letters(parts[-1]) if parts else ""
        z = _zip_key(r.zip)
        tokens = []
        if n:
            tokens.append(("n", n))
        if s and z:
            tokens.append(("sz", s, z))
        for t in tokens:
            uf.union(hubs.setdefault(t, r.standard_name), r.standard_name)
    got = jobs.cross_channel_buyer_groups(spark, tables).collect()
    assert _partition(got, "standard_name", "group_key") == uf.groups()
    sizes = Counter(r.group_key for r in got)
    assert all(r.group_size == sizes[r.group_key] for r in got)


def _variants(s):
    return {s} | {s[:i] + s[i + 1:] for i in range(len(s))}


def _near(a, b):
    return bool(_variants(a) & _variants(b))


def test_fuzzy_groups_match_brute_force(spark, tables):
    rows, channels = set(), defaultdict(set)
    for r in _buyer_rows(spark, tables):
        n, z = _letters(r.full), _zip_key(r.zip)
        if n and z:
            rows.add((r.standard_name, n, z))
            channels[r.standard_name].add(r.channel)
    uf = UnionFind()
    by_zip, by_name = defaultdict(list), defaultdict(list)
    for key, n, z in rows:
        uf.add(key)
        by_zip[z].append((key, n))
        by_name[n].append((key, z))
    for block in list(by_zip.values()) + list(by_name.values()):
        for i, (ka, va) in enumerate(block):
            for kb, vb in block[i + 1:]:
                if _near(va, vb):
                    uf.union(ka, kb)
    expected = {g for g in uf.groups() if len(g) >= 2 and len(set().union(*(channels[k] for k in g))) >= 2}
    got = jobs.fuzzy_buyer_matching(spark, tables).collect()
    assert _partition(got, "standard_name", "group_key") == expected


def test_distinct_buyer_estimates_are_close(spark, tables):
    cols = ["standard_name", "country"]
    rows = read_table(spark, tables, "shop_addresses").select(*cols).unionByName(
        read_table(spark, tables, "dc_lines").select(*cols)).where(F.col("standard_name").isNotNull())
    exact = {r.country_key: r.n for r in rows.groupBy(F.lower("country").alias("country_key")).agg(
        F.count_distinct("standard_name").alias("n")).collect()}
    est = {r.country_key: r.buyers_est for r in jobs.approx_buyers_by_country(spark, tables).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= max(2, 0.05 * n), (k, est[k], n)


def test_net_quantiles_have_exact_rank_at_small_size(spark, tables):
    rows = marts.mart_rows(W.sales_warehouse(load_sales_sources(spark, tables))).select("sales_channel", "net")
    values = defaultdict(list)
    for r in rows.collect():
        if r.net is not None:
            values[r.sales_channel].append(r.net)
    got = jobs.approx_net_quantiles(spark, tables).collect()
    assert {r.sales_channel for r in got} == set(values)
    for r in got:
        xs = sorted(values[r.sales_channel])
        ranks = [i + 1 for i, x in enumerate(xs) if x.quantize(r.value) == r.value]
        assert ranks, (r.sales_channel, r.q)
        assert min(abs(k - r.q * len(xs)) for k in ranks) <= 1 + len(xs) / 10_000


def test_top_listings_keep_the_stated_error(spark, tables):
    lines = read_table(spark, tables, "shop_lines").select("listing_id").collect()
    counts = Counter(r.listing_id for r in lines if r.listing_id is not None)
    slack = 3.5 / TRACKED_ITEMS * counts.total()
    last = sorted(counts.values(), reverse=True)[19]
    got = {r.listing_id: r.lines_est for r in jobs.approx_top_listings(spark, tables).collect()}
    assert len(got) == 20 and all(abs(n - counts[x]) <= slack and counts[x] >= last - 2 * slack for x, n in got.items())
    assert {x for x, n in counts.items() if n > last + 2 * slack} <= set(got)


def test_a_small_summary_still_finds_the_frequent_values(spark):
    rows = spark.range(100_000).select(F.when(F.col("id") % 4 == 0, F.col("id") % 3).otherwise(F.col("id") + 10).alias("x"))
    got = {r.x: r.n for r in top_frequent(rows, "x", 3, "n", tracked=1024).collect()}
    assert set(got) == {0, 1, 2} and all(abs(n - 8333) <= 3.5 / 1024 * 100_000 for n in got.values())
    assert top_frequent(rows.limit(0), "x", 3).count() == 0
