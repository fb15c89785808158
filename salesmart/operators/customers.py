"""The cross-channel customer dimension and its incremental merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import display_name

DIMENSION_COLUMNS = ["id", "standard_name", "name", "zip"]


def customer_candidates(addresses: DataFrame | None = None, dc_lines: DataFrame | None = None) -> DataFrame:
    """(standard_name, name, zip) for every address and line-channel row with a key."""
    parts = []
    if addresses is not None:
        parts.append(addresses.select(
            "standard_name",
            display_name("name", "buyer_firstname", "buyer_lastname").alias("name"),
            "zip",
        ))
    if dc_lines is not None:
        parts.append(dc_lines.select(
            "standard_name",
            display_name(F.lit(None).cast("string"), "buyer_firstname", "buyer_surname").alias("name"),
            "zip",
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.where(F.col("standard_name").isNotNull())


def customer_rows(df: DataFrame) -> DataFrame:
    """Per key, the (name, zip) pair lowest by code point with NULL last, as a partial aggregation."""
    packed = F.struct(
        F.col("name").isNull().alias("n0"), F.col("name").alias("name"),
        F.col("zip").isNull().alias("z0"), F.col("zip").alias("zip"),
    )
    return df.groupBy("standard_name").agg(F.min(packed).alias("_c")).select(
        "standard_name", F.col("_c.name").alias("name"), F.col("_c.zip").alias("zip"))


def customer_dimension(addresses: DataFrame | None = None, dc_lines: DataFrame | None = None) -> DataFrame:
    """One row per identity key with a display name, ZIP and a stable id.

    The id is the SHA-256 of the key, so it never depends on load order and a
    later merge can assign it without looking at stored rows.
    """
    best = customer_rows(customer_candidates(addresses, dc_lines))
    return best.select(F.sha2(F.col("standard_name"), 256).alias("id"), "standard_name", "name", "zip")


def merge_customers(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Upsert candidate rows into a stored dimension.

    Stored keys keep their id; their (name, zip) moves to a lower candidate
    pair when one appears. New keys are inserted. Merging the same candidates
    again changes nothing, because the lowest pair is idempotent.
    """
    incoming = candidates.select("standard_name", "name", "zip")
    current = stored.select("standard_name", "name", "zip")
    best = customer_rows(current.unionByName(incoming))
    ids = stored.select("standard_name", "id")
    merged = best.join(ids, "standard_name", "left").select(
        F.coalesce("id", F.sha2(F.col("standard_name"), 256)).alias("id"), "standard_name", "name", "zip")
    return merged
