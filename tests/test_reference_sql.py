"""Each job against the DuckDB SQL that states its result, over the shared test tables.

Every job runs at the smallest scale and over the table copy with NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck_connection, duck_rows, spark_rows
from salesmart import jobs
from salesmart.plans import analytics_sql, incidents_sql, marts_sql, quality_sql, stock_sql, warehouse_sql

CASES = {
    "original_orders": (jobs.original_orders, warehouse_sql.ORIGINAL_ORDERS_SQL),
    "inclusive_real_orders": (jobs.inclusive_real_orders, warehouse_sql.INCLUSIVE_REAL_ORDERS_SQL),
    "hip_real_orders": (jobs.hip_real_orders, warehouse_sql.HIP_REAL_ORDERS_SQL),
    "dc_real_orders": (jobs.dc_real_orders, warehouse_sql.DC_REAL_ORDERS_SQL),
    "sales_warehouse": (jobs.sales_warehouse, warehouse_sql.SALES_WAREHOUSE_SQL),
    "customer_dimension": (jobs.customer_dimension_table, warehouse_sql.CUSTOMER_DIMENSION_SQL),
    "refund_orders_dropped": (jobs.refund_orders_dropped, warehouse_sql.REFUND_ORDERS_DROPPED_SQL),
    "dc_postage_estimate": (jobs.dc_postage_estimate, warehouse_sql.DC_POSTAGE_ESTIMATE_SQL),
    "corrections_by_channel": (jobs.corrections_by_channel, warehouse_sql.CORRECTIONS_BY_CHANNEL_SQL),
    "largest_customers": (jobs.largest_customers, marts_sql.LARGEST_CUSTOMERS_SQL),
    "largest_markets": (jobs.largest_markets, marts_sql.LARGEST_MARKETS_SQL),
    "order_size": (jobs.order_size, marts_sql.ORDER_SIZE_SQL),
    "largest_customers_by_identity": (jobs.largest_customers_by_identity, marts_sql.LARGEST_CUSTOMERS_BY_IDENTITY_SQL),
    "largest_markets_by_channel": (jobs.largest_markets_by_channel, marts_sql.LARGEST_MARKETS_BY_CHANNEL_SQL),
    "order_size_contiguous": (jobs.order_size_contiguous, marts_sql.ORDER_SIZE_CONTIGUOUS_SQL),
    "dedup_order_headers": (jobs.dedup_order_headers, quality_sql.DEDUP_ORDER_HEADERS_SQL),
    "orders_without_address": (jobs.orders_without_address, quality_sql.ORDERS_WITHOUT_ADDRESS_SQL),
    "lines_without_header": (jobs.lines_without_header, quality_sql.LINES_WITHOUT_HEADER_SQL),
    "duplicate_sale_headers": (jobs.duplicate_sale_headers, quality_sql.DUPLICATE_SALE_HEADERS_SQL),
    "currency_anomalies": (jobs.currency_anomalies, quality_sql.CURRENCY_ANOMALIES_SQL),
    "late_arrival_report": (jobs.late_arrival_report, quality_sql.LATE_ARRIVAL_REPORT_SQL),
    "missing_rate_days": (jobs.missing_rate_days, quality_sql.MISSING_RATE_DAYS_SQL),
    "identity_key_audit": (jobs.identity_key_audit, quality_sql.IDENTITY_KEY_AUDIT_SQL),
    "order_line_totals": (jobs.order_line_totals, quality_sql.ORDER_LINE_TOTALS_SQL),
    "lot_line_counts": (jobs.lot_line_counts, quality_sql.LOT_LINE_COUNTS_SQL),
    "lot_orders_excluded": (jobs.lot_orders_excluded, quality_sql.LOT_ORDERS_EXCLUDED_SQL),
    "split_residual": (jobs.split_residual_report, quality_sql.SPLIT_RESIDUAL_SQL),
    "convert_order_totals": (jobs.convert_order_totals, quality_sql.CONVERT_ORDER_TOTALS_SQL),
    "shipping_calendar": (jobs.shipping_calendar_table, quality_sql.SHIPPING_CALENDAR_SQL),
    "fx_rate_calendar": (jobs.fx_rate_calendar, quality_sql.FX_RATE_CALENDAR_SQL),
    "retail_order_details": (jobs.retail_order_details, quality_sql.RETAIL_ORDER_DETAILS_SQL),
    "staff_key_violations": (jobs.staff_key_violations, quality_sql.STAFF_KEY_VIOLATIONS_SQL),
    "staff_validated_write": (jobs.staff_validated_write, quality_sql.STAFF_VALIDATED_WRITE_SQL),
    "state_at_row_145": (jobs.state_at_row_145, incidents_sql.STATE_AT_ROW_145_SQL),
    "latest_flight_date": (jobs.latest_flight_date, incidents_sql.LATEST_FLIGHT_DATE_SQL),
    "fiftieth_highest_cost": (jobs.fiftieth_highest_cost, incidents_sql.FIFTIETH_HIGHEST_COST_SQL),
    "second_non_blank_state": (jobs.second_non_blank_state, incidents_sql.SECOND_NON_BLANK_STATE_SQL),
    "colorado_week52_days_elapsed": (jobs.colorado_week52_days_elapsed, incidents_sql.COLORADO_WEEK52_DAYS_ELAPSED_SQL),
    "speed_category_listing": (jobs.speed_category_listing, incidents_sql.SPEED_CATEGORY_LISTING_SQL),
    "distinct_aircraft_count": (jobs.distinct_aircraft_count, incidents_sql.DISTINCT_AIRCRAFT_COUNT_SQL),
    "min_speed_h_aircraft": (jobs.min_speed_h_aircraft, incidents_sql.MIN_SPEED_H_AIRCRAFT_SQL),
    "rarest_flight_phase": (jobs.rarest_flight_phase, incidents_sql.RAREST_FLIGHT_PHASE_SQL),
    "top_phase_avg_cost": (jobs.top_phase_avg_cost, incidents_sql.TOP_PHASE_AVG_COST_SQL),
    "fastest_short_state": (jobs.fastest_short_state, incidents_sql.FASTEST_SHORT_STATE_SQL),
    "incident_phase_profile": (jobs.incident_phase_profile, incidents_sql.INCIDENT_PHASE_PROFILE_SQL),
    "cross_channel_buyers": (jobs.cross_channel_buyers, analytics_sql.CROSS_CHANNEL_BUYERS_SQL),
    "returning_customers": (jobs.returning_customers, analytics_sql.RETURNING_CUSTOMERS_SQL),
    "customer_channel_summary": (jobs.customer_channel_summary, analytics_sql.CUSTOMER_CHANNEL_SUMMARY_SQL),
    "buy_it_now_merges": (jobs.buy_it_now_merges, analytics_sql.BUY_IT_NOW_MERGES_SQL),
    "shipping_day_revenue": (jobs.shipping_day_revenue, analytics_sql.SHIPPING_DAY_REVENUE_SQL),
    "weekly_channel_revenue": (jobs.weekly_channel_revenue, analytics_sql.WEEKLY_CHANNEL_REVENUE_SQL),
    "country_channel_matrix": (jobs.country_channel_matrix, analytics_sql.COUNTRY_CHANNEL_MATRIX_SQL),
    "top_customers_per_country": (jobs.top_customers_per_country, analytics_sql.TOP_CUSTOMERS_PER_COUNTRY_SQL),
    "postage_share_by_country": (jobs.postage_share_by_country, analytics_sql.POSTAGE_SHARE_BY_COUNTRY_SQL),
    "channel_overlap_pairs": (jobs.channel_overlap_pairs, analytics_sql.CHANNEL_OVERLAP_PAIRS_SQL),
    "repeat_purchase_gaps": (jobs.repeat_purchase_gaps, analytics_sql.REPEAT_PURCHASE_GAPS_SQL),
    "unified_stock": (jobs.unified_stock, stock_sql.UNIFIED_STOCK_SQL),
    "stock_size_history": (jobs.stock_size_history, stock_sql.STOCK_SIZE_HISTORY_SQL),
    "largest_categories": (jobs.largest_categories, stock_sql.LARGEST_CATEGORIES_SQL),
    "channel_price_dispersion": (jobs.channel_price_dispersion, stock_sql.CHANNEL_PRICE_DISPERSION_SQL),
    "missing_listings": (jobs.missing_listings, stock_sql.MISSING_LISTINGS_SQL),
    "web_shop_catalogue": (jobs.web_shop_catalogue, stock_sql.WEB_SHOP_CATALOGUE_SQL),
    "sale_rate_by_stock_age": (jobs.sale_rate_by_stock_age, stock_sql.SALE_RATE_BY_STOCK_AGE_SQL),
    "expected_monthly_sales": (jobs.expected_monthly_sales, quality_sql.EXPECTED_MONTHLY_SALES_SQL),
    "warehouse_reconciliation": (jobs.warehouse_reconciliation, quality_sql.WAREHOUSE_RECONCILIATION_SQL),
    "monthly_buyer_cohorts": (jobs.monthly_buyer_cohorts, analytics_sql.MONTHLY_BUYER_COHORTS_SQL),
}

# Every job also runs over the table copy with NULLs, repeated rows and repeated keys.
ODD_CASES = sorted(CASES)


@pytest.fixture(scope="module")
def small_duck(sf_small):
    return duck_connection(sf_small)


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duck_connection(odd_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf_small, small_duck, name):
    job, sql = CASES[name]
    assert_same_rows(spark_rows(job(spark, sf_small)), duck_rows(small_duck, sql), rel=1e-6)


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, odd_duck, name):
    job, sql = CASES[name]
    assert_same_rows(spark_rows(job(spark, odd_dir)), duck_rows(odd_duck, sql), rel=1e-6)
