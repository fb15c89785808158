"""DuckDB SQL that states what the stock queries return, for comparison in tests."""

from __future__ import annotations

from salesmart.plans.warehouse_sql import ORIGINAL_ORDERS_SQL

_ITEMS = r"""
SELECT *, CASE WHEN num <> '' THEN num END AS number,
    CASE WHEN num <> '' THEN regexp_replace(lower(left(rtrim(title, ' '), length(rtrim(title, ' ')) - length(num))),
        '[^\p{L}\p{Nd}]', '', 'g') END AS description
FROM (SELECT *, regexp_extract(rtrim(title, ' '), '[0-9]+\z') AS num FROM shop_listings)"""

UNIFIED_STOCK_SQL = f"""
SELECT number, description, count(*) AS listings,
    list_sort(list(DISTINCT channel) FILTER (channel IS NOT NULL)) AS channel_list,
    coalesce(list_sort(list(DISTINCT channel) FILTER (channel IS NOT NULL AND closed_at IS NULL)), []) AS open_channels,
    min(listed_at) AS first_listed_at, count(*) OVER (PARTITION BY number) > 1 AS number_shared
FROM ({_ITEMS}) WHERE number IS NOT NULL GROUP BY number, description"""

STOCK_SIZE_HISTORY_SQL = f"""
WITH items AS ({_ITEMS}),
months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(listed_at)),
        date_trunc('month', greatest(max(listed_at), max(closed_at))), INTERVAL 1 MONTH)) AS DATE) AS month FROM shop_listings),
channels AS (SELECT DISTINCT channel FROM shop_listings WHERE channel IS NOT NULL)
SELECT c.channel, last_day(m.month) AS month_end, count(i.row_id) AS listings,
    count(DISTINCT (i.number, i.description)) FILTER (i.number IS NOT NULL) AS items
FROM channels c CROSS JOIN months m LEFT JOIN items i ON i.channel = c.channel AND i.listed_at < m.month + INTERVAL 1 MONTH
    AND (i.closed_at IS NULL OR i.closed_at >= m.month + INTERVAL 1 MONTH) AND (i.closed_at IS NULL OR i.closed_at >= i.listed_at)
GROUP BY ALL"""

LARGEST_CATEGORIES_SQL = f"""
WITH kept AS (SELECT DISTINCT sales_channel AS channel, sale_id, currency, rate FROM ({ORIGINAL_ORDERS_SQL})),
known AS (SELECT channel, listing_id, min(lower(category)) AS category FROM shop_listings GROUP BY ALL),
sold AS (
    SELECT k.category, l.channel, l.sale_id, l.qty,
        CAST(l.price * l.qty AS DOUBLE) / CASE WHEN upper(o.currency) = 'EUR' THEN 1 ELSE CAST(o.rate AS DOUBLE) END AS value
    FROM shop_lines l JOIN kept o USING (channel, sale_id) LEFT JOIN known k USING (channel, listing_id))
SELECT category, count(DISTINCT (channel, sale_id)) AS orders, CAST(sum(qty) AS BIGINT) AS quantity,
    CAST(round(coalesce(sum(value), 0), 2) AS DECIMAL(24, 2)) AS total_value,
    100 * coalesce(sum(value), 0) / sum(sum(value)) OVER () AS share_in_total_sales
FROM sold GROUP BY category"""

# The small addend makes floating point round exact halves up, as decimals do.
CHANNEL_PRICE_DISPERSION_SQL = f"""
WITH known AS (
    SELECT channel, listing_id, min((number, description)) AS item FROM ({_ITEMS})
    WHERE number IS NOT NULL GROUP BY ALL HAVING count(DISTINCT (number, description)) = 1),
headers AS (
    SELECT channel, sale_id, arg_min((sold_at, upper(currency)), id) AS h FROM shop_orders GROUP BY ALL),
rates AS (SELECT 'USD' AS currency, * FROM fx_rates UNION ALL SELECT 'GBP', * FROM gbp_rates UNION ALL SELECT 'EUR', DATE '1900-01-01', 1),
dated AS (SELECT channel, sale_id, CAST(h[1] AS DATE) AS day, h[2] AS currency FROM headers),
sold AS (
    SELECT item, l.channel, price * qty / CAST(rate AS DOUBLE) AS value, qty
    FROM shop_lines l JOIN known USING (channel, listing_id) JOIN dated d USING (channel, sale_id)
    ASOF JOIN rates r ON d.currency = r.currency AND d.day >= r.rate_date WHERE qty >= 1 AND price IS NOT NULL),
prices AS (SELECT item, channel, round(sum(value) / sum(qty) + 1e-9, 2) AS price FROM sold GROUP BY ALL)
SELECT item[1] AS number, item[2] AS description, count(*) AS channels,
    CAST(min(price) AS DECIMAL(14, 2)) AS lowest_price, min((price, channel))[2] AS lowest_channel,
    CAST(max(price) AS DECIMAL(14, 2)) AS highest_price, min((-price, channel))[2] AS highest_channel
FROM prices GROUP BY item HAVING min(price) < max(price)"""

_LIVE = f"""
items AS ({_ITEMS}),
known AS (SELECT channel, listing_id, min((number, description)) AS item FROM items
    WHERE number IS NOT NULL GROUP BY ALL HAVING count(DISTINCT (number, description)) = 1),
headers AS (SELECT channel, sale_id, arg_min(sold_at, id) AS sold_at FROM shop_orders GROUP BY ALL),
sold AS (SELECT item, max(sold_at) AS last_sold FROM shop_lines JOIN known USING (channel, listing_id) JOIN headers USING (channel, sale_id)
    WHERE qty > 0 GROUP BY ALL),
named AS (SELECT i.*, closed_at IS NULL AND coalesce(last_sold < listed_at, true) AS live
    FROM items i LEFT JOIN sold s ON s.item = (i.number, i.description) WHERE number IS NOT NULL)"""

MISSING_LISTINGS_SQL = f"""
WITH {_LIVE},
stock AS (SELECT number, description, coalesce(list_sort(list(DISTINCT channel) FILTER (closed_at IS NULL)), []) AS open_channels
    FROM named GROUP BY ALL HAVING bool_or(live)),
due AS (SELECT *, unnest(['FR', 'Dc', 'HIP']) AS missing FROM stock WHERE open_channels <> ['US'])
SELECT d.number, d.description, missing AS missing_channel, open_channels,
    (SELECT max(closed_at) FROM named n WHERE n.number = d.number AND n.description = d.description AND n.channel = missing) AS last_closed_at
FROM due d WHERE NOT list_contains(open_channels, missing) AND (missing <> 'HIP' OR list_contains(open_channels, 'FR'))"""

# The small addend makes floating point round exact halves up, as decimals do.
WEB_SHOP_CATALOGUE_SQL = f"""
WITH {_LIVE},
rates AS (SELECT 'USD' AS cur, arg_max(rate, rate_date) AS rate FROM fx_rates UNION ALL SELECT 'GBP', arg_max(rate, rate_date) FROM gbp_rates
    UNION ALL SELECT 'EUR', 1),
priced AS (SELECT n.*, CAST(round(CAST(price AS DOUBLE) / CAST(rate AS DOUBLE) + 1e-9, 2) AS DECIMAL(14, 2)) AS price_eur
    FROM named n JOIN rates ON cur = upper(currency) WHERE live AND price IS NOT NULL),
first AS (SELECT number, description, min(listed_at) AS first_listed_at FROM named GROUP BY ALL
    HAVING NOT coalesce(bool_or(lower(item_type) <> 'postcard'), false))
SELECT number, description, title, category, price_eur, first_listed_at FROM priced JOIN first USING (number, description)
QUALIFY row_number() OVER (PARTITION BY number, description ORDER BY channel <> 'FR', listed_at DESC, row_id) = 1"""


SALE_RATE_BY_STOCK_AGE_SQL = f"""
WITH {_LIVE},
sales AS (SELECT item, sold_at FROM shop_lines JOIN known USING (channel, listing_id) JOIN headers USING (channel, sale_id) WHERE qty > 0),
final AS (SELECT max(sold_at) AS e FROM shop_orders),
stock AS (SELECT (number, description) AS item, min(lower(category)) AS category, min(listed_at) AS since,
    CASE WHEN bool_or(closed_at IS NULL) THEN any_value(e) ELSE greatest(min(listed_at), least(max(closed_at), any_value(e))) END AS until
    FROM items, final WHERE number IS NOT NULL GROUP BY number, description HAVING min(listed_at) <= any_value(e)),
fate AS (SELECT *, (SELECT min(sold_at) FROM sales s WHERE s.item = stock.item AND sold_at >= since) AS sold_at FROM stock),
aged AS (SELECT category, sold_at IS NOT NULL AS sold,
    CAST(epoch_us(coalesce(sold_at, until)) - epoch_us(since) AS BIGINT) // (30 * 86400000000) AS age FROM fate),
periods AS (SELECT category, unnest(range(0, max(age) + 1)) AS period FROM aged GROUP BY category),
rates AS (SELECT p.category, period, count(*) AS in_stock, count(*) FILTER (sold AND age = period) AS sold
    FROM periods p JOIN aged a ON a.category IS NOT DISTINCT FROM p.category AND age >= period GROUP BY ALL)
SELECT category, period, in_stock, sold, sold / in_stock AS sale_rate,
    product(1 - sold / in_stock) OVER (PARTITION BY category ORDER BY period) AS unsold_share FROM rates"""
