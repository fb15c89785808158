"""Marts as lasting catalog views over a stored warehouse.

The views hold SQL, not rows: other sessions read them, and they show
whatever the stored table holds at that time. Nothing rebuilds the warehouse.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

# The same size classes as `functions.size_bucket`.
_SIZE = """CASE WHEN quantity = 1 THEN '1' WHEN quantity > 1 AND quantity < 6 THEN '2-5'
WHEN quantity > 6 AND quantity <= 10 THEN '6-10' ELSE '11+' END"""

# Each mart's grouping expression and the name shown for a group.
_MARTS = {
    "largest_customers": ("lower(customer)", "min(customer)"),
    "largest_markets": ("lower(country)", "min(country)"),
    "order_size": (_SIZE, f"min({_SIZE})"),
}


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish_stored_marts(spark: SparkSession, table: str, channels: Iterable[str] | None = None, n: int = 20,
                         prefix: str = "stored_") -> DataFrame:
    """Create or replace one view per mart over `table` and return the rows of all three.

    `channels` restricts the marts and their shares to some channels; `n` is the
    number of customers listed. A view's name is `prefix` and the mart's name.
    """
    chosen = "" if channels is None else f"WHERE sales_channel IN ({', '.join(map(_quoted, channels)) or 'NULL'})"
    for mart, (key, label) in _MARTS.items():
        first = f"ORDER BY total_net DESC, group_key LIMIT {int(n)}" if mart == "largest_customers" else ""
        spark.sql(f"""
            CREATE OR REPLACE VIEW {prefix}{mart} AS
            WITH sold AS (SELECT *, base_total + correction AS net FROM {table} {chosen}),
            grouped AS (
                SELECT {key} AS group_key, {label} AS group_name, count(*) AS orders, sum(quantity) AS quantity, sum(net) AS total_net
                FROM sold GROUP BY {key} {first})
            SELECT '{mart}' AS mart, group_name, orders, quantity, CAST(total_net AS DECIMAL(24,2)) AS total_net,
                try_divide(CAST(100 * total_net AS DOUBLE), (SELECT CAST(sum(net) AS DOUBLE) FROM sold)) AS share_in_total_sales
            FROM grouped""")
    return reduce(DataFrame.unionByName, [spark.table(prefix + mart) for mart in _MARTS])
