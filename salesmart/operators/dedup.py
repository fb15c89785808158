"""Keep one row per key, chosen by an ordering, as a partial aggregation.

`first_per_key` is an aggregate (min of a struct), not a window: each map task
keeps one candidate per key before the shuffle, so a key that holds a third of
all rows costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], descending: bool = False) -> DataFrame:
    """One row per `keys`: the row with the lowest (or highest) `order` values.

    The ordering columns should make the choice unique (e.g. end with a row
    id); all columns of the chosen row are returned unchanged.
    """
    keys = list(keys)
    order = list(order)
    payload = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in payload])
    pick = F.max(packed) if descending else F.min(packed)
    chosen = df.groupBy(*keys).agg(pick.alias("_row"))
    restored = [F.col(f"_row._o{i}").alias(c) for i, c in enumerate(order)]
    restored += [F.col(f"_row.{c}").alias(c) for c in payload]
    out = chosen.select(*[F.col(k) for k in keys], *restored)
    return out.select(*df.columns)


def drop_copies(df: DataFrame, key: str | None = None) -> DataFrame:
    """Remove rows sent twice.

    When `key` is given, rows equal in it are known to be copies, so only the
    key is hashed for the shuffle and unused columns are pruned; otherwise the
    whole row is compared.
    """
    return df.dropDuplicates([key]) if key else df.distinct()
