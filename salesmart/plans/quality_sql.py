"""DuckDB SQL stating what the feed-quality reports and warehouse steps return, for tests."""

from __future__ import annotations

from salesmart.plans.warehouse_sql import FIRST_HEADERS_CTE, LINE_TOTALS_CTE, WINDOW, shipping_day_sql

DEDUP_ORDER_HEADERS_SQL = f"WITH {FIRST_HEADERS_CTE}\nSELECT * FROM first_headers"

ORDERS_WITHOUT_ADDRESS_SQL = """SELECT id, channel, sale_id, shipping_address_id, CAST(sold_at AS DATE) AS sales_date
FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM shop_addresses a WHERE a.address_id = o.shipping_address_id)"""

LINES_WITHOUT_HEADER_SQL = """SELECT id, channel, sale_id, price, qty FROM shop_lines l
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.channel = l.channel AND o.sale_id = l.sale_id)"""


def _differs(col: str) -> str:
    return f"count(DISTINCT coalesce(CAST({col} AS VARCHAR), chr(0))) > 1"


DUPLICATE_SALE_HEADERS_SQL = f"""SELECT channel, sale_id, count(*) AS copies, min(id) AS first_id,
  ({' OR '.join(_differs(c) for c in ['shipping_address_id', 'sold_at', 'total', 'postage', 'currency'])}) AS differs
FROM shop_orders GROUP BY channel, sale_id HAVING count(*) > 1"""

CURRENCY_ANOMALIES_SQL = """SELECT channel, currency, count(*) AS row_count FROM (
  SELECT channel, currency FROM shop_orders
  UNION ALL
  SELECT 'Dc' AS channel, currency FROM (SELECT DISTINCT * FROM dc_lines)
) WHERE currency IS NULL OR currency NOT IN ('EUR', 'USD')
GROUP BY channel, currency"""

LATE_ARRIVAL_REPORT_SQL = """WITH d AS (
  SELECT channel, (epoch_us(fetched_at) - epoch_us(sold_at)) // 86400000000 AS delay FROM shop_orders
), r AS (
  SELECT channel, delay, row_number() OVER (PARTITION BY channel ORDER BY delay) AS pos,
         count(*) OVER (PARTITION BY channel) AS n FROM d
)
SELECT channel, CAST(count(*) AS BIGINT) AS headers,
  CAST(count(*) FILTER (WHERE delay > 30) AS BIGINT) AS late,
  CAST(max(delay) AS BIGINT) AS max_delay_days,
  CAST(max(delay) FILTER (WHERE pos = (n + 1) // 2) AS BIGINT) AS median_delay_days
FROM r GROUP BY channel"""

MISSING_RATE_DAYS_SQL = """SELECT d AS sales_date, count(*) AS headers,
  (SELECT max(rate_date) FROM fx_rates WHERE rate_date < d) AS filled_from
FROM (SELECT CAST(sold_at AS DATE) AS d FROM shop_orders)
WHERE d NOT IN (SELECT rate_date FROM fx_rates)
GROUP BY d"""


def _key_sql(name: str, zip_code: str) -> str:
    raw = f"regexp_replace(lower(coalesce({name}, '') || coalesce({zip_code}, '')), '[^\\p{{L}}\\p{{N}}]', '', 'g')"
    return f"nullif({raw}, '')"


IDENTITY_KEY_AUDIT_SQL = f"""SELECT source, row_id, standard_name, computed FROM (
  SELECT 'address' AS source, address_id AS row_id, standard_name,
    {_key_sql("coalesce(name, concat_ws(' ', buyer_firstname, buyer_lastname))", 'zip')} AS computed
  FROM shop_addresses
  UNION ALL
  SELECT 'dc' AS source, line_id AS row_id, standard_name,
    {_key_sql("concat_ws(' ', buyer_firstname, buyer_surname)", 'zip')} AS computed
  FROM (SELECT DISTINCT * FROM dc_lines)
) WHERE standard_name IS DISTINCT FROM computed"""

ORDER_LINE_TOTALS_SQL = """SELECT channel, sale_id, CAST(sum(price * qty) AS DECIMAL(24,2)) AS base_total,
  CAST(sum(qty) AS BIGINT) AS quantity, count(*) AS lines
FROM shop_lines GROUP BY channel, sale_id"""

LOT_LINE_COUNTS_SQL = """SELECT channel, sale_id, count(*) FILTER (WHERE price % 1 = 0) AS lot_lines
FROM shop_lines GROUP BY channel, sale_id"""

LOT_ORDERS_EXCLUDED_SQL = f"""WITH {FIRST_HEADERS_CTE}, {LINE_TOTALS_CTE}
SELECT h.channel, h.sale_id, l.lots AS lot_lines, CAST(l.b AS DECIMAL(24,2)) AS base_total, h.currency
FROM first_headers h JOIN line_totals l ON l.channel = h.channel AND l.sale_id = h.sale_id
WHERE h.channel IN ('DE', 'FR', 'HIP') AND CAST(h.sold_at AS DATE) {WINDOW} AND l.lots > 0"""

SPLIT_RESIDUAL_SQL = f"""WITH {FIRST_HEADERS_CTE}, {LINE_TOTALS_CTE}
SELECT h.channel, h.sale_id, h.total, CAST(l.b AS DECIMAL(24,2)) AS base_total,
  CAST(CASE WHEN h.total - l.b < 0 THEN 0 ELSE h.total - l.b END AS DECIMAL(24,2)) AS postage_and_tax,
  CAST(CASE WHEN h.total - l.b < 0 THEN h.total - l.b ELSE 0 END AS DECIMAL(24,2)) AS correction
FROM first_headers h JOIN line_totals l ON l.channel = h.channel AND l.sale_id = h.sale_id
WHERE h.channel IN ('DE', 'FR', 'US')"""

CONVERT_ORDER_TOTALS_SQL = """SELECT o.id, o.currency, o.total, f.rate,
  CASE WHEN upper(o.currency) = 'EUR' THEN CAST(o.total AS DOUBLE)
       ELSE CAST(o.total AS DOUBLE) / CAST(f.rate AS DOUBLE) END AS total_eur
FROM (SELECT *, CAST(sold_at AS DATE) AS sales_date FROM shop_orders) o
ASOF LEFT JOIN fx_rates f ON o.sales_date >= f.rate_date"""

SHIPPING_CALENDAR_SQL = f"""SELECT CAST(d AS DATE) AS sales_date, {shipping_day_sql('CAST(d AS DATE)')} AS shipping_day
FROM (SELECT unnest(generate_series(TIMESTAMP '2019-07-24',
  CAST((SELECT max(x) FROM (SELECT CAST(sold_at AS DATE) AS x FROM shop_orders
                            UNION ALL SELECT CAST(sold_at AS DATE) FROM dc_lines)) AS TIMESTAMP),
  INTERVAL 1 DAY)) AS d)"""

FX_RATE_CALENDAR_SQL = """SELECT c.d AS date, f.rate FROM (
  SELECT CAST(unnest(generate_series(TIMESTAMP '2019-07-24', TIMESTAMP '2021-12-31', INTERVAL 1 DAY)) AS DATE) AS d
) c ASOF JOIN fx_rates f ON c.d >= f.rate_date"""

RETAIL_ORDER_DETAILS_SQL = """SELECT o.o_orderkey AS order_number, CAST(o.o_orderdate AS DATE) AS order_date,
  p.p_retailprice AS price_each, l.l_quantity AS quantity_ordered, p.p_name AS product_name,
  p.p_type AS product_line, c.c_custkey AS customer_key, n.n_name AS country
FROM lineitem l
JOIN orders o ON l.l_orderkey = o.o_orderkey
JOIN part p ON l.l_partkey = p.p_partkey
JOIN customer c ON o.o_custkey = c.c_custkey
JOIN nation n ON c.c_nationkey = n.n_nationkey"""

STAFF_CHECKS_CTE = """checked AS (
  SELECT row_no, id, emplyee_name,
    CASE WHEN id IS NULL THEN 'null_id' WHEN emplyee_name IS NULL THEN 'null_name'
         WHEN length(emplyee_name) > 255 THEN 'name_too_long' END AS basic
  FROM staff_roster
), holders AS (
  SELECT id, count(*) AS n FROM checked WHERE basic IS NULL GROUP BY id
), verdicts AS (
  SELECT c.row_no, c.id, c.emplyee_name,
    coalesce(c.basic, CASE WHEN h.n > 1 THEN 'duplicate_id' END) AS reason
  FROM checked c LEFT JOIN holders h ON c.basic IS NULL AND h.id = c.id
)"""

STAFF_KEY_VIOLATIONS_SQL = f"WITH {STAFF_CHECKS_CTE}\nSELECT row_no, id, reason FROM verdicts WHERE reason IS NOT NULL"

STAFF_VALIDATED_WRITE_SQL = f"WITH {STAFF_CHECKS_CTE}\nSELECT id, emplyee_name FROM verdicts WHERE reason IS NULL"

# Months are numbered from year 0; 24261 is October 2021.
EXPECTED_MONTHLY_SALES_SQL = """
WITH firsts AS (SELECT channel, sale_id, arg_min(sold_at, id) AS s, min(fetched_at) AS f
    FROM shop_orders WHERE fetched_at < DATE '2021-11-01' GROUP BY ALL),
sales AS (SELECT channel, year(s) * 12 + month(s) - 1 AS m, year(f) * 12 + month(f) - 1 AS got FROM firsts WHERE s < DATE '2021-11-01'),
months AS (SELECT channel, unnest(range(min(m), 24262)) AS m FROM sales GROUP BY channel),
factors AS (
    SELECT channel, k, count(*) FILTER (greatest(got - m, 0) <= k) AS sooner, count(*) FILTER (greatest(got - m, 0) <= k + 1) AS later
    FROM sales, range(0, 600) AS waits(k) WHERE m + k + 1 <= 24261 GROUP BY ALL)
SELECT channel, make_date(m // 12, m % 12 + 1, 1) AS sales_month, known AS known_sales, known * growth AS expected_sales
FROM (SELECT *, (SELECT count(*) FROM sales s WHERE s.channel = n.channel AND s.m = n.m) AS known,
    coalesce((SELECT product(later / sooner) FROM factors f
        WHERE f.channel = n.channel AND k >= 24261 - n.m AND sooner > 0), 1) AS growth FROM months n)"""

WAREHOUSE_RECONCILIATION_SQL = f"""
WITH {LINE_TOTALS_CTE}, eur AS ({CONVERT_ORDER_TOTALS_SQL}),
headers AS (
    SELECT o.*, rate, total_eur, CAST(sold_at AS DATE) AS day, address_id, standard_name, country, n_lines, b, q, lots,
        row_number() OVER (PARTITION BY o.channel, o.sale_id ORDER BY o.id) AS copy,
        b + CASE WHEN o.channel = 'HIP' OR o.total < b THEN o.total - b ELSE 0 END AS net
    FROM shop_orders o JOIN eur USING (id) LEFT JOIN line_totals l ON l.channel = o.channel AND l.sale_id = o.sale_id
    LEFT JOIN shop_addresses ON address_id = shipping_address_id),
ruled AS (
    SELECT *, CASE WHEN copy > 1 THEN 'resent' WHEN address_id IS NULL THEN 'no_address' WHEN n_lines IS NULL THEN 'no_lines'
        WHEN standard_name IS NULL THEN 'no_buyer' WHEN NOT day {WINDOW} THEN 'outside_period'
        WHEN channel <> 'US' AND lots > 0 THEN 'lot' WHEN net > 2 THEN 'kept' ELSE 'too_small' END AS rule FROM headers),
twins AS (
    SELECT *, row_number() OVER (PARTITION BY rule, channel, standard_name, country, total, CASE WHEN channel = 'HIP' THEN postage END,
        b, q, currency, rate, {shipping_day_sql('day')}) AS twin FROM ruled),
dc AS (SELECT *, CAST(sold_at AS DATE) AS day, row_number() OVER (PARTITION BY line_id) AS copy FROM dc_lines),
dc_ruled AS (
    SELECT *, CASE WHEN copy > 1 THEN 'resent' WHEN standard_name IS NULL THEN 'no_buyer'
        WHEN NOT day {WINDOW} THEN 'outside_period' END AS rule FROM dc),
dc_orders AS (SELECT *, sum(price * qty) OVER (PARTITION BY rule, standard_name, {shipping_day_sql('day')}) AS net FROM dc_ruled),
fates AS (
    SELECT channel, CASE WHEN rule = 'kept' AND twin > 1 THEN 'identical' ELSE rule END AS outcome, total_eur AS value FROM twins
    UNION ALL
    SELECT 'Dc', coalesce(rule, CASE WHEN net > 2 THEN 'kept' ELSE 'too_small' END), CAST(price * qty AS DOUBLE) FROM dc_orders)
SELECT channel, outcome, count(*) AS records, sum(value) AS value_eur FROM fates GROUP BY ALL"""
