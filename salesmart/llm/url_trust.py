"""Judge web addresses by rules and, where no rule applies, by trust spread over the host graph.

Hosts whose pages the rules allow are trusted seeds, hosts whose pages they
block are distrusted ones. Trust flows along links (personalised PageRank);
distrust flows against them, since a page that links to a blocked site is
itself suspect. Hosts are also tied to their site's registrable domain in both
directions, so that www., m. and blog. hosts of one site share their standing. Everything
runs as DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import read_corpus, stored

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"(?i)(?:href|src)\s*=\s*[\"']?\s*(?:https?:)?//([^/?#\"'\s<>]+)"

# Suffixes of two labels under which anyone can register a domain or a site, by their last label.
_SUFFIXES = {
    "uk": "ac co gov ltd me net nhs org plc police sch", "au": "asn com edu gov id net org", "nz": "ac co geek gen govt iwi kiwi maori net org school",
    "jp": "ac ad co ed go gr lg ne or", "kr": "ac co go ne or pe re", "br": "art blog com edu eco gov net org", "cn": "ac com edu gov net org",
    "tw": "com edu gov idv net org", "hk": "com edu gov idv net org", "sg": "com edu gov net org per", "my": "com edu gov name net org",
    "in": "ac co edu firm gen gov ind net nic org res", "id": "ac co go my net or sch web", "th": "ac co go in mi net or", "ph": "com edu gov net org",
    "vn": "com edu gov net org", "pk": "com edu gov net org", "bd": "com edu gov net org", "lk": "com edu gov net org", "za": "ac co gov net org web",
    "ng": "com edu gov net org", "ke": "ac co go ne or", "eg": "com edu gov net org", "il": "ac co gov muni net org", "tr": "av bel com edu gen gov net org web",
    "sa": "com edu gov med net org", "ae": "ac co gov net org sch", "mx": "com edu gob net org", "ar": "com edu gob gov int net org", "co": "com edu gov net nom org",
    "pe": "com edu gob net nom org", "ve": "co com edu gob net org", "uy": "com edu gub net org", "ec": "com edu gob gov net org", "ua": "com edu gov in kiev kyiv lviv net org",
    "ru": "com msk net org pp spb", "pl": "com edu gov info net org waw", "hu": "co info org", "at": "ac co gv or", "pt": "com edu gov org", "es": "com edu gob nom org",
    "fr": "asso com gouv nom", "it": "edu gov", "gr": "com edu gov net org", "cy": "ac com gov net org", "ro": "com info org", "rs": "ac co edu gov org",
    "com": "blogspot wordpress herokuapp", "io": "github gitlab", "app": "netlify vercel web", "dev": "pages workers",
}
_SUFFIX = "|".join(f"(?:{'|'.join(second.split())})[.]{last}" for last, second in _SUFFIXES.items())
_SITE = rf"(?:^|[.])([^.:]+[.](?:{_SUFFIX}|(?!(?:{_SUFFIX})(?::|$))[^.:]*[^.:0-9][^.:]*)(?::[0-9]*)?)$"


@dataclass(frozen=True)
class HostRule:
    """Allow or block the pages of `host` and its subdomains whose path starts with `path`."""

    host: str
    path: str
    verdict: str


RULES = (
    HostRule("net", "/", "block"),
    HostRule("example.net", "/en/", "allow"),
    HostRule("example.com", "/de/", "block"),
    HostRule("org", "/fr/", "allow"),
)


def _lower(host: Column) -> Column:
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _host(url: Column) -> Column:
    return _lower(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")))


def _longest_rule(host: Column, path: Column, rules: tuple[HostRule, ...]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict, or NULL."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host)))
    return F.coalesce(*[
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
               F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in ordered])


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target) pairs of hosts: links in the html, and ties between the hosts of a site and its registrable domain.

    A domain that only one host belongs to ties nothing together and is left out.
    """
    linked = stored(pages.select(
        _host(F.col("url")).alias("source"),
        F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)))).alias("target")).select(
        "source", _lower(F.col("target")).alias("target")).where("source <> '' AND source <> target").distinct(), "page-links")
    hosts = pages.select(_host(F.col("url")).alias("source")).unionByName(linked.select(F.col("target").alias("source"))).distinct()
    placed = hosts.select("source", F.regexp_extract("source", _SITE, 1).alias("target")).where("target <> ''")
    shared = placed.groupBy("target").agg(F.count(F.lit(1)).alias("hosts")).where("hosts > 1").select("target")
    child = placed.join(shared, "target").where("source <> target").select("source", "target")
    return reduce(DataFrame.unionByName, [
        linked, child, child.select(F.col("target").alias("source"), F.col("source").alias("target"))]).distinct()


def spread_trust(links: DataFrame, seeds: DataFrame, damping: float = 0.5, tolerance: float = 1e-3) -> DataFrame:
    """(host, trust, distrust) after personalised PageRank from `seeds` (host, trusted, distrusted).

    Each step passes on `damping` of a host's standing in equal parts. Steps stop
    once what is left to pass on is below `tolerance` of the seeds. What reaches a
    host without onward links stays there.
    """
    out = links.groupBy("source").agg(F.count(F.lit(1)).alias("out_links"))
    into = links.groupBy("target").agg(F.count(F.lit(1)).alias("in_links"))
    edges = stored(links.join(out, "source").join(into, "target"), "host-links")
    flow = seeds.select("host", F.col("trusted").cast("double").alias("trust"), F.col("distrusted").cast("double").alias("distrust"))
    total, left = flow, 1.0
    while left * damping >= tolerance:
        left *= damping
        forward = flow.where("trust > 0").join(edges, F.col("host") == F.col("source")).select(
            F.col("target").alias("host"), (damping * F.col("trust") / F.col("out_links")).alias("trust"), F.lit(0.0).alias("distrust"))
        backward = flow.where("distrust > 0").join(edges, F.col("host") == F.col("target")).select(
            F.col("source").alias("host"), F.lit(0.0).alias("trust"), (damping * F.col("distrust") / F.col("in_links")).alias("distrust"))
        flow = forward.unionByName(backward).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        flow = stored(flow, "trust-step")
        total = total.unionByName(flow)
    return total.groupBy("host").agg(*[((1 - damping) * F.sum(c)).alias(c) for c in ("trust", "distrust")])


def judge_urls(pages: DataFrame, rules: tuple[HostRule, ...] = RULES, least_distrust: float = 0.25) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust) for every row of `pages` (page_id, url, html).

    The longest fitting rule decides. Without one, a page is blocked if its host's
    distrust exceeds its trust and amounts to `least_distrust` for each of the
    host's pages; it is allowed otherwise, also if nothing is known of the host.
    A NULL url or one without `://` has an empty host and path and is allowed.
    """
    parts = pages.select(
        "page_id", _host(F.col("url")).alias("host"),
        F.coalesce(F.regexp_extract("url", _ADDRESS, 2), F.lit("")).alias("path"))
    ruled = parts.withColumn("fit", _longest_rule(F.col("host"), F.col("path"), rules))
    hosts = stored(ruled.where("host <> ''").groupBy("host").agg(
        F.count(F.lit(1)).alias("host_pages"), F.count_if(F.col("fit.verdict") == "allow").alias("trusted"),
        F.count_if(F.col("fit.verdict") == "block").alias("distrusted")), "host-seeds")
    standing = spread_trust(host_links(pages), hosts.where("trusted + distrusted > 0"))
    judged = hosts.select("host", "host_pages").join(standing, "host", "left").select(
        "host", F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
        F.when((F.col("distrust") > F.col("trust")) & (F.col("distrust") >= least_distrust * F.col("host_pages")), "block")
        .otherwise("allow").alias("standing"))
    return ruled.join(judged, "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", "standing", F.lit("allow")).alias("verdict"), "trust", "distrust")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by the host rules and the host graph."""
    return judge_urls(read_corpus(spark, data_dir, "pages").select("page_id", "url", "html"))
