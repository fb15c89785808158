"""Approximate counts and quantiles with bounded per-group state.

HyperLogLog++ (`approx_count_distinct`) and the Greenwald-Khanna style
`percentile_approx` keep a fixed-size sketch per group and merge sketches
across map tasks, so a group holding a third of all rows costs the same
memory as any other group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: 1%, so a 5% error
# bound is five standard deviations away.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Values that a frequent-items summary keeps: counts are off by at most 0.02% of the rows.
TRACKED_ITEMS = 1 << 14


def approx_distinct_by(df: DataFrame, group: Sequence[Column | str], column: str, alias: str,
                       rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct non-NULL values of `column` per group."""
    return df.groupBy(*group).agg(F.approx_count_distinct(column, rsd).alias(alias))


def approx_quantiles_by(df: DataFrame, group: Sequence[str], column: str, qs: Sequence[float],
                        accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per group and quantile: (group..., q, value)."""
    sketch = df.groupBy(*group).agg(
        F.percentile_approx(column, list(qs), accuracy).alias("_vals"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    zipped = sketch.select(*group, F.explode(F.arrays_zip(qarr.alias("q"), F.col("_vals").alias("value"))).alias("z"))
    return zipped.select(*group, F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def top_frequent(df: DataFrame, column: str, k: int, alias: str = "count", tracked: int = TRACKED_ITEMS) -> DataFrame:
    """About the k most frequent non-NULL values with estimated counts, from a frequent-items summary.

    The summary tracks at most `tracked` values, however many there are, and tasks merge
    theirs. A count is off by at most 3.5 / `tracked` of all rows, so only values that
    close to the k-th count may be missing or in its place.
    """
    top = df.where(F.col(column).isNotNull()).agg(F.expr(f"approx_top_k(`{column}`, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias(column), F.col("count").alias(alias))
