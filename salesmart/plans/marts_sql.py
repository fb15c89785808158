"""DuckDB SQL that states what the marts return, for comparison in tests.

Averages and shares are computed on integer cents with half-up division so
that the formatted text agrees digit for digit with Spark's decimals.
"""

from __future__ import annotations

from salesmart.plans.warehouse_sql import WAREHOUSE_CTES, half_up


def _text(scaled: str, scale: int) -> str:
    """SQL text for an integer scaled by 10^scale, printed with `scale` places."""
    if scale == 0:
        return f"CAST({scaled} AS VARCHAR)"
    return f"CAST(CAST({scaled} AS DECIMAL(30,0)) * {10 ** -scale:.{scale}f} AS VARCHAR)"


def _avg(cents: str, count: str, scale: int) -> str:
    return _text(half_up(f"{cents} * {10 ** scale}", f"100 * {count}"), scale)


def _pct(part: str, whole: str) -> str:
    return f"CASE WHEN {whole} = 0 THEN NULL ELSE {_text(half_up(f'10000 * {part}', whole), 2)} || '%' END"


MART_CTES = f"""WITH {WAREHOUSE_CTES},
m AS (SELECT *, base_total + correction AS net FROM dw),
tot AS (
  SELECT CAST(sum(net) * 100 AS HUGEINT) AS t_net, CAST(sum(quantity) AS HUGEINT) AS t_items,
         CAST(count(*) AS HUGEINT) AS t_orders,
         sum(net) AS t_net_dec
  FROM m
)"""

_GROUP_MEASURES = """CAST(sum(net) * 100 AS HUGEINT) AS net_c, CAST(count(*) AS HUGEINT) AS n,
    CAST(sum(base_total) * 100 AS HUGEINT) AS base_c, CAST(sum(quantity) AS BIGINT) AS items,
    CAST(max(net) * 100 AS HUGEINT) AS max_c, CAST(min(net) * 100 AS HUGEINT) AS min_c"""

LARGEST_CUSTOMERS_SQL = f"""{MART_CTES},
g AS (
  SELECT lower(customer) AS k, min(customer) AS customer, min(country) AS country, {_GROUP_MEASURES}
  FROM m GROUP BY lower(customer)
),
top AS (SELECT * FROM g ORDER BY net_c DESC, k ASC NULLS FIRST LIMIT 20)
SELECT customer, country,
  {_text(half_up('net_c', '100'), 0)} || ' EUR' AS total_value_of_orders,
  {_avg('net_c', 'n', 1)} || ' EUR' AS average_value_of_orders,
  CASE WHEN items = 0 THEN NULL ELSE {_text(half_up('base_c', 'items'), 2)} || ' EUR' END
    AS average_price_of_purchased_postcards,
  items AS number_of_purchased_postcards,
  {_pct('net_c', 't_net')} AS share_in_total_sales
FROM top CROSS JOIN tot"""

LARGEST_MARKETS_SQL = f"""{MART_CTES},
g AS (
  SELECT lower(country) AS k, min(country) AS country, {_GROUP_MEASURES}
  FROM m GROUP BY lower(country)
)
SELECT country,
  {_text(half_up('net_c', '100'), 0)} || ' EUR' AS total_value_of_orders,
  items AS number_of_purchased_postcards,
  CAST(n AS BIGINT) AS number_of_orders,
  {_avg('net_c', 'n', 1)} || ' EUR' AS average_value_of_orders,
  CASE WHEN items = 0 THEN NULL ELSE {_text(half_up('base_c', 'items'), 2)} || ' EUR' END
    AS average_price_of_purchased_postcards,
  {_text(half_up('max_c', '10'), 1)} || ' EUR' AS largest_order_value,
  {_pct('net_c', 't_net')} AS share_in_total_sales,
  {_pct('items', 't_items')} AS share_in_purchased_cards,
  {_pct('n', 't_orders')} AS share_in_order_number
FROM g CROSS JOIN tot
ORDER BY net_c DESC, k ASC NULLS FIRST"""

SIZE_BUCKET_SQL = """CASE WHEN quantity = 1 THEN '1' WHEN quantity > 1 AND quantity < 6 THEN '2-5'
  WHEN quantity > 6 AND quantity <= 10 THEN '6-10' ELSE '11+' END"""

ORDER_SIZE_SQL = f"""{MART_CTES},
g AS (
  SELECT {SIZE_BUCKET_SQL} AS order_size_category, {_GROUP_MEASURES}
  FROM m GROUP BY 1
)
SELECT order_size_category,
  {_text(half_up('net_c', '100'), 0)} || ' EUR' AS total_value_of_orders,
  CAST(n AS BIGINT) AS number_of_orders,
  {_pct('net_c', 't_net')} AS share_in_total_value,
  {_pct('n', 't_orders')} AS share_in_order_number,
  {_avg('net_c', 'n', 2)} || ' EUR' AS average_order_value,
  {_text('min_c', 2)} || ' EUR' AS smallest_order_value,
  {_text('max_c', 2)} || ' EUR' AS largest_order_value
FROM g CROSS JOIN tot"""

LARGEST_CUSTOMERS_BY_IDENTITY_SQL = f"""{MART_CTES},
g AS (
  SELECT standard_name, min(customer) AS customer, min(country) AS country,
    CAST(sum(net) AS DECIMAL(24,2)) AS total_net, count(*) AS n, sum(base_total) AS base_sum,
    CAST(sum(quantity) AS BIGINT) AS items, count(DISTINCT sales_channel) AS channels
  FROM m GROUP BY standard_name
)
SELECT standard_name, customer, country, total_net,
  CAST(total_net AS DOUBLE) / n AS avg_net,
  CASE WHEN items = 0 THEN NULL ELSE CAST(base_sum AS DOUBLE) / items END AS avg_price,
  items, channels,
  CASE WHEN t_net_dec = 0 THEN NULL ELSE 100 * CAST(total_net AS DOUBLE) / CAST(t_net_dec AS DOUBLE) END AS share_pct
FROM g CROSS JOIN tot
ORDER BY total_net DESC, standard_name ASC NULLS FIRST
LIMIT 20"""


def markets_by_channel_sql(channels: tuple[str, ...] = ("DE", "FR")) -> str:
    tags = ", ".join(f"'{c}'" for c in channels)
    return f"""WITH {WAREHOUSE_CTES},
m AS (SELECT *, base_total + correction AS net FROM dw WHERE sales_channel IN ({tags})),
tot AS (SELECT sum(net) AS t_net, sum(quantity) AS t_items, count(*) AS t_orders FROM m),
g AS (
  SELECT lower(country) AS k, min(country) AS country, CAST(sum(net) AS DECIMAL(24,2)) AS total_net,
    CAST(sum(quantity) AS BIGINT) AS items, count(*) AS orders, sum(base_total) AS base_sum,
    max(net) AS max_net, min(net) AS min_net
  FROM m GROUP BY lower(country)
)
SELECT country, total_net, items, orders,
  CAST(total_net AS DOUBLE) / orders AS avg_net,
  CASE WHEN items = 0 THEN NULL ELSE CAST(base_sum AS DOUBLE) / items END AS avg_price,
  CAST(max_net AS DECIMAL(14,2)) AS max_net, CAST(min_net AS DECIMAL(14,2)) AS min_net,
  CASE WHEN t_net = 0 THEN NULL ELSE 100 * CAST(total_net AS DOUBLE) / CAST(t_net AS DOUBLE) END AS share_net,
  CASE WHEN t_items = 0 THEN NULL ELSE 100.0 * items / t_items END AS share_items,
  CASE WHEN t_orders = 0 THEN NULL ELSE 100.0 * orders / t_orders END AS share_orders
FROM g CROSS JOIN tot"""


LARGEST_MARKETS_BY_CHANNEL_SQL = markets_by_channel_sql()

ORDER_SIZE_CONTIGUOUS_SQL = f"""WITH {WAREHOUSE_CTES},
m AS (SELECT *, base_total + correction AS net FROM dw),
g AS (
  SELECT sales_channel,
    CASE WHEN quantity = 1 THEN '1' WHEN quantity BETWEEN 2 AND 5 THEN '2-5'
         WHEN quantity BETWEEN 6 AND 10 THEN '6-10' WHEN quantity >= 11 THEN '11+' ELSE 'other' END AS bucket,
    count(*) AS orders, CAST(sum(net) AS DECIMAL(24,2)) AS total_net, min(net) AS min_net, max(net) AS max_net
  FROM m GROUP BY 1, 2
),
c AS (SELECT sales_channel, sum(orders) AS ch_orders, sum(total_net) AS ch_net FROM g GROUP BY 1)
SELECT g.sales_channel, bucket, orders, total_net, CAST(total_net AS DOUBLE) / orders AS avg_net,
  CAST(min_net AS DECIMAL(14,2)) AS min_net, CAST(max_net AS DECIMAL(14,2)) AS max_net,
  100.0 * orders / ch_orders AS share_orders,
  CASE WHEN ch_net = 0 THEN NULL ELSE 100 * CAST(total_net AS DOUBLE) / CAST(ch_net AS DOUBLE) END AS share_net
FROM g JOIN c USING (sales_channel)"""
