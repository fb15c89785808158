"""Joins in which a few keys hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key counts as frequent from this share of the rows, so there are at most 500 such keys.
FREQUENT_SHARE = 0.002
SPREAD = 32


def frequent_keys(rows: DataFrame, key: str) -> Column:
    """The keys that hold at least FREQUENT_SHARE of the rows, as a subquery over the key column alone."""
    most = int(1 / FREQUENT_SHARE)
    counts = rows.where(F.col(key).isNotNull()).agg(
        F.expr(f"approx_top_k(`{key}`, {most}, {16 * most})").alias("top"), F.count(F.lit(1)).alias("n"))
    often = F.filter("top", lambda t: t["count"] >= F.col("n") * FREQUENT_SHARE)
    return counts.select(F.transform(often, lambda t: t["item"])).scalar()


def spread_join(rows: DataFrame, lookup: DataFrame, key: str, row_id: str, measured: DataFrame, spread: int = SPREAD,
                how: str = "inner") -> DataFrame:
    """Inner (or `left`) join of `rows` with `lookup` on `key`, with the rows of frequent keys dealt over `spread` tasks.

    The frequent keys are measured in the same plan on `measured`, a table that is cheap to
    scan, such as the one that `rows` were made from. Their rows are dealt by `row_id`, which a
    repeated task deals alike, and their few lookup rows are repeated for every share.
    Rows of all other keys are joined as usual.
    """
    frequent = frequent_keys(measured, key)
    hot = F.coalesce(F.array_contains(frequent, F.col(key)), F.lit(False))
    dealt = rows.withColumn("_share", F.when(hot, F.pmod(F.xxhash64(row_id), F.lit(spread)).cast("int")).otherwise(0))
    repeated = lookup.withColumn("_hot", hot).withColumn(
        "_share", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(spread - 1))).otherwise(F.array(F.lit(0))))).drop("_hot")
    return dealt.join(repeated, [key, "_share"], how).drop("_share")
