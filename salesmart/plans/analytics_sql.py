"""DuckDB SQL stating what the warehouse analytics return, for comparison in tests."""

from __future__ import annotations

from salesmart.plans.warehouse_sql import ORIGINAL_CTES, WAREHOUSE_CTES, shipping_day_sql

_NET = "CAST(sum(base_total + correction) AS DECIMAL(24,2))"

CROSS_CHANNEL_BUYERS_SQL = f"""WITH {WAREHOUSE_CTES}
SELECT standard_name, min(customer) AS customer, count(DISTINCT sales_channel) AS channels,
  list_sort(list(DISTINCT sales_channel)) AS channel_list, count(*) AS orders,
  CAST(sum(quantity) AS BIGINT) AS items, {_NET} AS total_net
FROM dw GROUP BY standard_name HAVING count(DISTINCT sales_channel) >= 2"""

RETURNING_CUSTOMERS_SQL = f"""WITH {WAREHOUSE_CTES}
SELECT standard_name, count(DISTINCT shipping_day) AS shipping_days, count(*) AS orders,
  min(shipping_day) AS first_shipping_day, max(shipping_day) AS last_shipping_day, {_NET} AS total_net
FROM dw GROUP BY standard_name HAVING count(DISTINCT shipping_day) >= 2"""

CUSTOMER_CHANNEL_SUMMARY_SQL = f"""WITH {WAREHOUSE_CTES}
SELECT standard_name, sales_channel, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS items,
  {_NET} AS total_net, CAST(sum(postage_and_tax) AS DECIMAL(24,2)) AS postage
FROM dw GROUP BY standard_name, sales_channel"""

BUY_IT_NOW_MERGES_SQL = f"""WITH {ORIGINAL_CTES}
SELECT sales_channel, {shipping_day_sql('sales_date')} AS shipping_day, standard_name, count(*) AS originals,
  sum(CASE WHEN upper(currency) = 'EUR' THEN CAST(postage_and_tax AS DOUBLE)
           ELSE CAST(postage_and_tax AS DOUBLE) / CAST(rate AS DOUBLE) END) AS postage_paid
FROM original_orders GROUP BY 1, 2, 3 HAVING count(*) >= 2"""

SHIPPING_DAY_REVENUE_SQL = f"""WITH {WAREHOUSE_CTES}
SELECT shipping_day, sales_channel, count(*) AS orders, count(DISTINCT standard_name) AS customers,
  CAST(sum(quantity) AS BIGINT) AS items, {_NET} AS total_net
FROM dw GROUP BY shipping_day, sales_channel"""

WEEKLY_CHANNEL_REVENUE_SQL = f"""WITH {WAREHOUSE_CTES},
w AS (
  SELECT sales_channel, substr(shipping_day, 1, 8) AS week, count(*) AS orders, {_NET} AS total_net
  FROM dw GROUP BY 1, 2
)
SELECT sales_channel, week, orders, total_net,
  lag(total_net) OVER (PARTITION BY sales_channel ORDER BY week) AS prev_total_net
FROM w"""

COUNTRY_CHANNEL_MATRIX_SQL = f"""WITH {WAREHOUSE_CTES}
SELECT lower(country) AS country_key, sales_channel, min(country) AS country, count(*) AS orders,
  {_NET} AS total_net
FROM dw GROUP BY 1, 2"""

TOP_CUSTOMERS_PER_COUNTRY_SQL = f"""WITH {WAREHOUSE_CTES},
per AS (SELECT lower(country) AS country_key, standard_name, {_NET} AS total_net FROM dw GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country_key ORDER BY total_net DESC, standard_name) AS country_rank
  FROM per
)
SELECT country_key, CAST(country_rank AS INTEGER) AS country_rank, standard_name, total_net
FROM ranked WHERE country_rank <= 3"""

POSTAGE_SHARE_BY_COUNTRY_SQL = f"""WITH {WAREHOUSE_CTES},
g AS (
  SELECT lower(country) AS country_key, CAST(sum(postage_and_tax) AS DECIMAL(24,2)) AS postage,
    CAST(sum(total) AS DECIMAL(24,2)) AS total
  FROM dw WHERE total IS NOT NULL AND postage_and_tax IS NOT NULL GROUP BY 1
)
SELECT country_key, postage, total,
  CASE WHEN total = 0 THEN NULL ELSE CAST(postage AS DOUBLE) / CAST(total AS DOUBLE) END AS postage_share
FROM g"""

CHANNEL_OVERLAP_PAIRS_SQL = f"""WITH {WAREHOUSE_CTES},
kc AS (SELECT DISTINCT standard_name, sales_channel FROM dw)
SELECT a.sales_channel AS channel_a, b.sales_channel AS channel_b, count(*) AS shared_customers
FROM kc a JOIN kc b ON a.standard_name = b.standard_name AND a.sales_channel < b.sales_channel
GROUP BY 1, 2"""

APPROX_DAILY_DC_BUYERS_SQL = """SELECT CAST(sold_at AS DATE) AS sales_date, count(DISTINCT standard_name) AS buyers_est
FROM dc_lines GROUP BY 1"""

APPROX_BUYERS_BY_COUNTRY_SQL = """SELECT lower(country) AS country_key, count(DISTINCT standard_name) AS buyers_est
FROM (SELECT standard_name, country FROM shop_addresses UNION ALL SELECT standard_name, country FROM dc_lines)
WHERE standard_name IS NOT NULL GROUP BY 1"""


def shipping_day_start_sql(label: str) -> str:
    """SQL text for the first date of a half-week label (Monday or Friday of its ISO week)."""
    year = f"CAST(split_part({label}, '-', 1) AS INTEGER)"
    week = f"CAST(substr(split_part({label}, '-', 2), 2, 2) AS INTEGER)"
    jan4 = f"make_date({year}, 1, 4)"
    half = f"CASE WHEN split_part({label}, '-', 3) = 'day_2' THEN 4 ELSE 0 END"
    return f"CAST({jan4} + CAST(({week} - 1) * 7 + {half} + 1 - isodow({jan4}) AS INTEGER) AS DATE)"


_START = shipping_day_start_sql("shipping_day")

REPEAT_PURCHASE_GAPS_SQL = f"""WITH {WAREHOUSE_CTES},
visits AS (
  SELECT DISTINCT sales_channel, standard_name, {_START} AS start FROM dw WHERE standard_name IS NOT NULL
  UNION
  SELECT DISTINCT 'ALL' AS sales_channel, standard_name, {_START} AS start FROM dw WHERE standard_name IS NOT NULL),
steps AS (
  SELECT sales_channel, standard_name,
    date_diff('day', lag(start) OVER (PARTITION BY sales_channel, standard_name ORDER BY start), start) AS gap_days
  FROM visits),
gaps AS (SELECT * FROM steps WHERE gap_days IS NOT NULL),
ranked AS (
  SELECT sales_channel, gap_days, cume_dist() OVER (PARTITION BY sales_channel ORDER BY gap_days) AS cd FROM gaps),
q AS (
  SELECT sales_channel, min(CASE WHEN cd >= 0.5 THEN gap_days END) AS median_gap_days,
    min(CASE WHEN cd >= 0.9 THEN gap_days END) AS p90_gap_days
  FROM ranked GROUP BY sales_channel)
SELECT g.sales_channel, count(DISTINCT g.standard_name) AS repeat_buyers, count(*) AS gaps,
  avg(CAST(g.gap_days AS DOUBLE)) AS mean_gap_days, CAST(any_value(q.median_gap_days) AS INTEGER) AS median_gap_days,
  CAST(any_value(q.p90_gap_days) AS INTEGER) AS p90_gap_days
FROM gaps g JOIN q USING (sales_channel) GROUP BY g.sales_channel"""

MONTHLY_BUYER_COHORTS_SQL = f"""WITH {WAREHOUSE_CTES},
r AS (
  SELECT standard_name, CAST(date_trunc('month', {_START}) AS DATE) AS month, base_total + correction AS net
  FROM dw WHERE standard_name IS NOT NULL),
firsts AS (SELECT standard_name, min(month) AS cohort_month FROM r GROUP BY standard_name),
sizes AS (SELECT cohort_month, count(*) AS cohort_buyers FROM firsts GROUP BY cohort_month),
act AS (
  SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, r.month) AS INTEGER) AS months_since,
    count(DISTINCT r.standard_name) AS active_buyers, count(*) AS orders, CAST(sum(r.net) AS DECIMAL(24,2)) AS total_net
  FROM r JOIN firsts f USING (standard_name) GROUP BY 1, 2)
SELECT a.cohort_month, a.months_since, s.cohort_buyers, a.active_buyers, a.orders, a.total_net
FROM act a JOIN sizes s USING (cohort_month)"""
