"""DuckDB SQL that states what the warehouse queries return, for comparison in tests.

The SQL reads the source tables under their own names. DuckDB divides
decimals in floating point, so conversions are done on scaled integers:
`half_up(n, d)` is `n / d` rounded half away from zero, and converted amounts
are kept at 13 decimal places, as Spark's `decimal(16,2) / decimal(10,4)` does.
"""

from __future__ import annotations


def half_up(n: str, d: str) -> str:
    """SQL text for integer n / d rounded half away from zero."""
    return f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))))"


def shipping_day_sql(d: str) -> str:
    """SQL text for the half-week label of a date expression."""
    return (f"(CAST(isoyear({d}) AS VARCHAR) || '-W' || lpad(CAST(week({d}) AS VARCHAR), 2, '0') || '-' || "
            f"CASE WHEN isodow({d}) <= 4 THEN 'day_1' ELSE 'day_2' END)")


def _eur13(x: str) -> str:
    """An amount converted to EUR, as an integer scaled by 10^13."""
    cents = f"CAST({x} * 100 AS HUGEINT)"
    rate = "CAST(rate * 10000 AS HUGEINT)"
    return (f"CASE WHEN upper(currency) = 'EUR' THEN {cents} * CAST(100000000000 AS HUGEINT) "
            f"WHEN rate IS NULL OR rate = 0 THEN NULL "
            f"ELSE {half_up(cents + ' * CAST(1000000000000000 AS HUGEINT)', rate)} END")


def _cents_to_money(x13: str) -> str:
    cents = half_up(x13, "CAST(100000000000 AS HUGEINT)")
    return f"CAST(CAST({cents} AS DECIMAL(18,0)) * 0.01 AS DECIMAL(14,2))"


WINDOW = "BETWEEN DATE '2020-11-30' AND DATE '2021-10-28'"

# One header per (channel, sale_id), the lowest id.
FIRST_HEADERS_CTE = """
first_headers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY channel, sale_id ORDER BY id) AS rn FROM shop_orders
  ) WHERE rn = 1
)"""

LINE_TOTALS_CTE = """
line_totals AS (
  SELECT channel, sale_id, sum(price * qty) AS b, CAST(sum(qty) AS BIGINT) AS q, count(*) AS n_lines,
         count(*) FILTER (WHERE price % 1 = 0) AS lots
  FROM shop_lines GROUP BY channel, sale_id
)"""

CUSTOMERS_CTE = """
customer_candidates AS (
  SELECT standard_name, coalesce(name, concat_ws(' ', buyer_firstname, buyer_lastname)) AS name, zip
  FROM shop_addresses WHERE standard_name IS NOT NULL
  UNION ALL
  SELECT standard_name, concat_ws(' ', buyer_firstname, buyer_surname) AS name, zip
  FROM dc_lines WHERE standard_name IS NOT NULL
),
customers AS (
  SELECT sha256(standard_name) AS id, standard_name, name, zip FROM (
    SELECT *, row_number() OVER (PARTITION BY standard_name ORDER BY name ASC NULLS LAST, zip ASC NULLS LAST) AS rn
    FROM customer_candidates
  ) WHERE rn = 1
)"""

PRICED_CTE = f"""
priced AS (
  SELECT h.channel AS sales_channel, h.sale_id, a.standard_name, a.country,
    CAST(CASE WHEN h.channel = 'HIP' THEN h.total + h.postage ELSE h.total END AS DECIMAL(16,2)) AS total,
    CAST(l.b AS DECIMAL(16,2)) AS base_total,
    CAST(CASE WHEN h.channel = 'HIP' THEN h.postage
              WHEN h.total - l.b < 0 THEN 0 ELSE h.total - l.b END AS DECIMAL(16,2)) AS postage_and_tax,
    CAST(CASE WHEN h.channel = 'HIP' THEN h.total - l.b
              WHEN h.total - l.b < 0 THEN h.total - l.b ELSE 0 END AS DECIMAL(16,2)) AS correction,
    l.q AS quantity, h.currency, CAST(h.sold_at AS DATE) AS sales_date
  FROM first_headers h
  JOIN line_totals l ON l.channel = h.channel AND l.sale_id = h.sale_id
  JOIN shop_addresses a ON a.address_id = h.shipping_address_id
  WHERE h.channel IN ('DE', 'FR', 'US', 'HIP')
    AND a.standard_name IS NOT NULL
    AND CAST(h.sold_at AS DATE) {WINDOW}
    AND (h.channel = 'US' OR l.lots = 0)
)"""

ORIGINAL_CTE = """
kept_orders AS (SELECT * FROM priced WHERE base_total + correction > 2),
original_orders AS (
  SELECT o.sales_channel, o.sale_id, o.standard_name, o.country, o.total, o.base_total, o.postage_and_tax,
         o.correction, o.quantity, o.currency, f.rate, o.sales_date
  FROM kept_orders o ASOF LEFT JOIN fx_rates f ON o.sales_date >= f.rate_date
)"""

HEADER_REAL_CTE = f"""
distinct_originals AS (
  SELECT DISTINCT sales_channel, standard_name, country, total, base_total, postage_and_tax, correction,
         quantity, currency, rate, {shipping_day_sql('sales_date')} AS shipping_day
  FROM original_orders
),
converted AS (
  SELECT sales_channel, shipping_day, standard_name, country, quantity,
         {_eur13('total')} AS total13, {_eur13('base_total')} AS base13,
         {_eur13('postage_and_tax')} AS postage13, {_eur13('correction')} AS correction13
  FROM distinct_originals
),
header_real AS (
  SELECT sales_channel, shipping_day, standard_name, min(country) AS country,
         sum(total13) AS total13, sum(base13) AS base13, sum(postage13) AS postage13,
         sum(correction13) AS correction13, CAST(sum(quantity) AS BIGINT) AS quantity
  FROM converted GROUP BY sales_channel, shipping_day, standard_name
),
header_orders AS (
  SELECT sales_channel, standard_name, country,
         {_cents_to_money('total13')} AS total, {_cents_to_money('base13')} AS base_total,
         {_cents_to_money('postage13')} AS postage_and_tax, {_cents_to_money('correction13')} AS correction,
         quantity, shipping_day
  FROM header_real
)"""

DC_CTE = f"""
dc_kept AS (
  SELECT DISTINCT * FROM dc_lines WHERE standard_name IS NOT NULL AND CAST(sold_at AS DATE) {WINDOW}
),
dc_groups AS (
  SELECT {shipping_day_sql('CAST(sold_at AS DATE)')} AS shipping_day, standard_name, min(country) AS country,
         CAST(sum(price * qty) AS DECIMAL(14,2)) AS b, CAST(sum(qty) AS BIGINT) AS quantity
  FROM dc_kept GROUP BY 1, 2
),
dc_orders AS (
  SELECT 'Dc' AS sales_channel, standard_name, country,
         CAST(b + CASE WHEN b > 70 THEN 7 ELSE 2 END AS DECIMAL(14,2)) AS total,
         b AS base_total,
         CAST(CASE WHEN b > 70 THEN 7 ELSE 2 END AS DECIMAL(14,2)) AS postage_and_tax,
         CAST(0 AS DECIMAL(14,2)) AS correction, quantity, shipping_day
  FROM dc_groups WHERE b > 2
)"""

WAREHOUSE_CTE = """
real_orders AS (
  SELECT * FROM header_orders UNION ALL SELECT * FROM dc_orders
),
dw AS (
  SELECT r.sales_channel, r.standard_name, c.name AS customer, r.country, r.total, r.base_total,
         r.postage_and_tax, r.correction, r.quantity, r.shipping_day
  FROM real_orders r LEFT JOIN customers c ON c.standard_name = r.standard_name
)"""

ORIGINAL_CTES = ",".join([FIRST_HEADERS_CTE, LINE_TOTALS_CTE, PRICED_CTE, ORIGINAL_CTE])
WAREHOUSE_CTES = ",".join([FIRST_HEADERS_CTE, LINE_TOTALS_CTE, CUSTOMERS_CTE, PRICED_CTE, ORIGINAL_CTE,
                           HEADER_REAL_CTE, DC_CTE, WAREHOUSE_CTE])

ORIGINAL_ORDERS_SQL = f"WITH {ORIGINAL_CTES}\nSELECT * FROM original_orders"

SALES_WAREHOUSE_SQL = f"WITH {WAREHOUSE_CTES}\nSELECT * FROM dw"

INCLUSIVE_REAL_ORDERS_SQL = f"WITH {WAREHOUSE_CTES}\nSELECT * FROM dw WHERE sales_channel IN ('DE', 'FR', 'US')"

HIP_REAL_ORDERS_SQL = f"WITH {WAREHOUSE_CTES}\nSELECT * FROM dw WHERE sales_channel = 'HIP'"

DC_REAL_ORDERS_SQL = f"WITH {WAREHOUSE_CTES}\nSELECT * FROM dw WHERE sales_channel = 'Dc'"

CUSTOMER_DIMENSION_SQL = f"WITH {CUSTOMERS_CTE}\nSELECT id, standard_name, name, zip FROM customers"

REFUND_ORDERS_DROPPED_SQL = f"""WITH {",".join([FIRST_HEADERS_CTE, LINE_TOTALS_CTE, PRICED_CTE])}
SELECT sales_channel, sale_id, total, base_total, correction, currency
FROM priced WHERE base_total + correction <= 2"""

DC_POSTAGE_ESTIMATE_SQL = f"""WITH {",".join([CUSTOMERS_CTE, DC_CTE])}
SELECT postage_and_tax, count(*) AS orders, CAST(sum(base_total) AS DECIMAL(24,2)) AS base_total,
       CAST(sum(postage_and_tax) AS DECIMAL(24,2)) AS fees
FROM dc_orders GROUP BY postage_and_tax"""

CORRECTIONS_BY_CHANNEL_SQL = f"""WITH {ORIGINAL_CTES}
SELECT sales_channel, count(*) AS orders, count(*) FILTER (WHERE correction < 0) AS discounted,
       count(*) FILTER (WHERE correction > 0) AS overpaid, CAST(sum(correction) AS DECIMAL(24,2)) AS correction_sum
FROM original_orders GROUP BY sales_channel"""
