"""Linking identity keys of one buyer across spellings, addresses and typos.

Links are made through shared tokens, never by pairing rows: every key that
carries a token is linked to the token's smallest key (a star), and the
groups are the connected components of those links. A token shared by a
third of all rows still yields one edge per key, not one per pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import display_name
from salesmart.operators.components import connected_components


def _letters(c: Column) -> Column:
    return F.regexp_replace(F.lower(c), r"[^\p{L}]", "")


def buyer_rows(addresses: DataFrame, dc_lines: DataFrame) -> DataFrame:
    """(standard_name, full name, zip, channel) for every keyed address and line-channel row."""
    shop = addresses.select("standard_name", display_name("name", "buyer_firstname", "buyer_lastname").alias("full"),
                            "zip", "channel")
    dc = dc_lines.select("standard_name", display_name(F.lit(None).cast("string"), "buyer_firstname",
                                                       "buyer_surname").alias("full"), "zip",
                         F.lit("Dc").alias("channel"))
    return shop.unionByName(dc).where(F.col("standard_name").isNotNull())


def _star_edges(tokens: DataFrame) -> DataFrame:
    """Edges (key, smallest key of the token) for every (key, token) pair."""
    tokens = tokens.distinct()
    hubs = tokens.groupBy("token").agg(F.min("standard_name").alias("hub"))
    return tokens.join(hubs, "token").select(F.col("standard_name").alias("u"), F.col("hub").alias("v"))


def _groups(keys: DataFrame, tokens: DataFrame) -> DataFrame:
    comps = connected_components(_star_edges(tokens), keys.select(F.col("standard_name").alias("node")))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("standard_name"), F.col("component").alias("group_key"), "group_size")


def buyer_groups(addresses: DataFrame, dc_lines: DataFrame) -> DataFrame:
    """Groups of identity keys linked by the same letters-only name, or the same surname and ZIP."""
    rows = buyer_rows(addresses, dc_lines).select(
        "standard_name",
        _letters(F.col("full")).alias("n"),
        _letters(F.element_at(F.split(F.trim(F.col("full")), r"\s+"), -1)).alias("s"),
        F.lower(F.regexp_replace(F.col("zip"), r"[^\p{L}\p{N}]", "")).alias("z"),
    )
    by_name = rows.where(F.col("n") != "").select("standard_name", F.concat(F.lit("n:"), "n").alias("token"))
    by_place = rows.where((F.col("s") != "") & (F.col("z") != "")).select(
        "standard_name", F.concat(F.lit("s:"), "s", F.lit("|z:"), "z").alias("token"))
    keys = rows.select("standard_name").distinct()
    return _groups(keys, by_name.unionByName(by_place))


def _deletion_variants(c: Column) -> Column:
    """The string itself and every string made by deleting one character."""
    n = F.length(c)
    dels = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                       lambda i: F.concat(c.substr(F.lit(1), i - 1), c.substr(i + 1, n)))
    return F.array_union(F.array(c), dels)


def fuzzy_buyer_groups(addresses: DataFrame, dc_lines: DataFrame) -> DataFrame:
    """Buyers on two or more channels whose names or ZIPs differ by a typo, beyond exact identity keys.

    Two values within one edit (insertion, deletion or substitution) share a
    one-deletion variant, as do values differing by one adjacent swap; the
    link is exactly "equal after deleting at most one character from each".
    Names are compared at the same ZIP, ZIPs for the same name. Variants are kept
    as 64-bit hashes, since a long name has many. One row per key of a group, with
    the group's channels and where its typos are (`name`, `zip`).
    """
    rows = buyer_rows(addresses, dc_lines).select(
        "standard_name", "channel",
        _letters(F.col("full")).alias("n"),
        F.lower(F.regexp_replace(F.col("zip"), r"[^\p{L}\p{N}]", "")).alias("z"),
    ).where((F.col("n") != "") & (F.col("z") != ""))
    spellings = rows.select("standard_name", "n", "z").distinct()

    def varied(field: str, value: str, same: str) -> DataFrame:
        variants = spellings.select("standard_name", same, F.xxhash64(value).alias("value"), F.explode(_deletion_variants(F.col(value))).alias("v"))
        return variants.select("standard_name", F.lit(field).alias("field"), "value", F.xxhash64(F.lit(field), same, "v").alias("token"))

    tokens = varied("name", "n", "z").unionByName(varied("zip", "z", "n"))
    hubs = tokens.groupBy("token").agg(F.min("standard_name").alias("hub"), F.max("standard_name").alias("last"),
                                       (F.min("value") != F.max("value")).alias("typo")).where("hub < last")
    links = tokens.join(hubs, "token").select("standard_name", "hub", F.when(F.col("typo"), F.col("field")).alias("typo")).distinct()
    groups = connected_components(links.select(F.col("standard_name").alias("u"), F.col("hub").alias("v"))).select(
        F.col("node").alias("standard_name"), F.col("component").alias("group_key"))
    channels = rows.select("standard_name", "channel").distinct().join(groups, "standard_name").groupBy("group_key").agg(
        F.array_sort(F.collect_set("channel")).alias("channels"), F.count_distinct("standard_name").alias("group_size"))
    typos = links.join(groups, "standard_name").groupBy("group_key").agg(F.array_sort(F.collect_set("typo")).alias("typos"))
    return groups.join(channels.where(F.size("channels") >= 2), "group_key").join(typos, "group_key").select(
        "standard_name", "group_key", "group_size", "channels", "typos")
