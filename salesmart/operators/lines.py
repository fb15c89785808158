"""Per-sale totals over item lines: value, items, line count and lot lines.

The four sums come from one scan and one aggregation with map-side combine,
so the line table is read once for both the totals and the lot test.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import is_whole_amount

SALE_KEY = ("channel", "sale_id")


def line_totals(lines: DataFrame, keys: Sequence[str] = SALE_KEY) -> DataFrame:
    """Per key: `base_total = SUM(price*qty)`, `quantity = SUM(qty)`, `lines`, `lot_lines`.

    NULL products are skipped; a sale with no priced line has a NULL base.
    """
    return lines.groupBy(*keys).agg(
        F.sum(F.col("price") * F.col("qty")).alias("base_total"),
        F.sum("qty").cast("long").alias("quantity"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.coalesce(is_whole_amount("price"), F.lit(False))).alias("lot_lines"),
    )


def order_line_totals(lines: DataFrame) -> DataFrame:
    """Per (channel, sale_id): line value, item count and number of lines."""
    return line_totals(lines).select(
        "channel",
        "sale_id",
        F.col("base_total").cast("decimal(24,2)").alias("base_total"),
        "quantity",
        "lines",
    )


def lot_line_counts(lines: DataFrame) -> DataFrame:
    """Per (channel, sale_id): number of lines with a whole-number price."""
    return line_totals(lines).select("channel", "sale_id", "lot_lines")
