"""Runnable jobs: one function per report or table, taking (spark, data_dir).

`data_dir` is the folder holding the source tables as `<name>.parquet`. Each
job reads what it needs with explicit schemas and returns a DataFrame; jobs
that store tables or publish views do so before returning the stored rows.
Marts and analytics take `stored`, the rows of a warehouse that is already
stored; without it they build one.
"""

from __future__ import annotations

import datetime as dt
import secrets
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import split_residual
from salesmart.operators import sketches
from salesmart.operators.calendar import fill_rate_gaps, latest_sale_date, shipping_calendar
from salesmart.operators.customers import customer_dimension
from salesmart.operators.lines import line_totals
from salesmart.operators.lines import lot_line_counts as lot_counts
from salesmart.operators.lines import order_line_totals as line_value_per_sale
from salesmart.plans import analytics, buyers, incidents, marts, operational, quality, reconciliation, retail, sharing, staff, stock
from salesmart.plans import warehouse as W
from salesmart.plans.refresh import refresh_warehouse_and_marts, store_warehouse
from salesmart.session import checkpoint_root
from salesmart.sources.sinks import overwrite_table, publish_view
from salesmart.sources.tables import load_sales_sources, read_table

# Reporting date of the days-elapsed question, fixed so the answer is repeatable.
INCIDENT_AS_OF = dt.date(2022, 1, 1)
# The last month whose headers count as known when monthly sales are projected.
LATE_HEADERS_AS_OF = dt.date(2021, 10, 31)
# Channels of the restricted market mart.
MARKET_CHANNELS = ("DE", "FR")


def _strikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bird_strikes")


def _warehouse(spark: SparkSession, data_dir: str, stored: DataFrame | None = None,
               channels: Iterable[str] = W.ALL_CHANNELS) -> DataFrame:
    """The `stored` warehouse if the caller has one, else one built from the sources."""
    return stored if stored is not None else W.sales_warehouse(load_sales_sources(spark, data_dir), channels=channels)


def _materialized_warehouse(spark: SparkSession, data_dir: str, stored: DataFrame | None = None,
                            channels: Iterable[str] = W.ALL_CHANNELS) -> DataFrame:
    """A stored warehouse, or one computed once and checkpointed: marts read it twice (groups and totals)."""
    if stored is not None:
        return stored
    checkpoint_root(spark)
    return _warehouse(spark, data_dir, channels=channels).checkpoint(eager=True)


# ------------------------------------------------------------ warehouse build

def original_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.original_orders(load_sales_sources(spark, data_dir))


def inclusive_real_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.inclusive_real_orders(load_sales_sources(spark, data_dir))


def hip_real_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.hip_real_orders(load_sales_sources(spark, data_dir))


def dc_real_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    src = load_sales_sources(spark, data_dir)
    return W.dc_real_orders(src.dc_lines, W.build_customers(src))


def sales_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store `dw_postcards`, replacing any previous table."""
    return store_warehouse(W.sales_warehouse(load_sales_sources(spark, data_dir)))


def customer_dimension_table(spark: SparkSession, data_dir: str) -> DataFrame:
    src = load_sales_sources(spark, data_dir)
    return customer_dimension(src.addresses, src.dc_lines)


def shipping_calendar_table(spark: SparkSession, data_dir: str) -> DataFrame:
    src = load_sales_sources(spark, data_dir)
    return shipping_calendar(spark, end=latest_sale_date(src.orders, src.dc_lines))


def fx_rate_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_rate_gaps(read_table(spark, data_dir, "fx_rates"))


# ---------------------------------------------------------------------- marts

def largest_customers(spark: SparkSession, data_dir: str, stored: DataFrame | None = None) -> DataFrame:
    return publish_view(marts.largest_customers_display(_materialized_warehouse(spark, data_dir, stored)), "largest_customers")


def largest_markets(spark: SparkSession, data_dir: str, stored: DataFrame | None = None) -> DataFrame:
    return publish_view(marts.largest_markets_display(_materialized_warehouse(spark, data_dir, stored)), "largest_markets")


def order_size(spark: SparkSession, data_dir: str, stored: DataFrame | None = None) -> DataFrame:
    return publish_view(marts.order_size_display(_materialized_warehouse(spark, data_dir, stored)), "order_size")


def largest_customers_by_identity(spark: SparkSession, data_dir: str, stored: DataFrame | None = None,
                                  channels: Iterable[str] = W.ALL_CHANNELS, n: int = 20) -> DataFrame:
    return marts.largest_customers_by_identity(_materialized_warehouse(spark, data_dir, stored, channels), n, channels)


def largest_markets_by_channel(spark: SparkSession, data_dir: str, stored: DataFrame | None = None,
                               channels: Iterable[str] = MARKET_CHANNELS) -> DataFrame:
    return marts.largest_markets_numeric(_materialized_warehouse(spark, data_dir, stored, channels), channels)


def order_size_contiguous(spark: SparkSession, data_dir: str, stored: DataFrame | None = None) -> DataFrame:
    return marts.order_size_contiguous(_materialized_warehouse(spark, data_dir, stored))


def warehouse_and_marts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh_warehouse_and_marts(load_sales_sources(spark, data_dir))


# ------------------------------------------------------------ warehouse steps

def operational_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed headers with the sale date, stored as one table per channel."""
    return operational.store_orders_by_channel(read_table(spark, data_dir, "shop_orders"))


def operational_layer(spark: SparkSession, data_dir: str, keep: operational.RowRule = operational.postcards_only) -> DataFrame:
    """Store the narrowed exports of every channel with rates, shipping days and customers; report each table's size.

    `keep` decides which sold lines stay, by default those of postcards.
    """
    src = load_sales_sources(spark, data_dir)
    return operational.store_operational_layer({
        **operational.operational_tables(src, read_table(spark, data_dir, "shop_listings"), keep),
        "eur_usd_rates": fx_rate_calendar(spark, data_dir),
        "shipping_days": shipping_calendar_table(spark, data_dir),
        "customers": customer_dimension_table(spark, data_dir),
    })


def order_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_value_per_sale(read_table(spark, data_dir, "shop_lines"))


def lot_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lot_counts(read_table(spark, data_dir, "shop_lines"))


def lot_orders_excluded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Original orders of lot-filtered channels that contain a whole-number price."""
    src = load_sales_sources(spark, data_dir)
    tags = [r.tag for r in W.HEADER_CHANNELS if r.lot_filter]
    headers = W.first_headers(src.orders.where(F.col("channel").isin(tags))).where(
        F.to_date("sold_at").between(F.lit(str(W.WINDOW_START)).cast("date"), F.lit(str(W.WINDOW_END)).cast("date")))
    totals = line_totals(src.lines.where(F.col("channel").isin(tags))).where(F.col("lot_lines") > 0)
    out = headers.join(totals, ["channel", "sale_id"])
    return out.select("channel", "sale_id", "lot_lines", F.col("base_total").cast("decimal(24,2)").alias("base_total"),
                      "currency")


def refund_orders_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders removed by the refund floor: line value plus correction of 2 or less."""
    src = load_sales_sources(spark, data_dir)
    separate = [r.tag for r in W.HEADER_CHANNELS if r.postage_separate]
    priced = W.with_order_amounts(W.priced_headers(src), separate)
    dropped = priced.where(F.col("base_total") + F.col("correction") <= W.NET_FLOOR)
    return dropped.select(F.col("channel").alias("sales_channel"), "sale_id", "total", "base_total", "correction",
                          "currency")


def split_residual_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each inclusive header's paid total split into postage and a correction, without a date window."""
    src = load_sales_sources(spark, data_dir)
    tags = list(W.INCLUSIVE_TAGS)
    headers = W.first_headers(src.orders.where(F.col("channel").isin(tags)))
    totals = line_value_per_sale(src.lines.where(F.col("channel").isin(tags)))
    joined = headers.join(totals, ["channel", "sale_id"])
    postage, correction = split_residual("total", "base_total")
    return joined.select("channel", "sale_id", "total", "base_total",
                         postage.cast("decimal(24,2)").alias("postage_and_tax"),
                         correction.cast("decimal(24,2)").alias("correction"))


def convert_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every header total in EUR at the filled-forward rate of its sale day."""
    converted = quality.totals_in_eur(read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "fx_rates"))
    return converted.select("id", "currency", "total", "rate", F.col("total_eur").cast("double").alias("total_eur"))


def missing_rate_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_rate_days(read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "fx_rates"))


def identity_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.identity_key_audit(read_table(spark, data_dir, "shop_addresses"),
                                      read_table(spark, data_dir, "dc_lines"))


def dc_postage_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the fee estimate splits line-channel real orders between the fee tiers."""
    orders = dc_real_orders(spark, data_dir)
    return orders.groupBy("postage_and_tax").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("base_total").cast("decimal(24,2)").alias("base_total"),
        F.sum("postage_and_tax").cast("decimal(24,2)").alias("fees"),
    )


def retail_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.order_details(*(read_table(spark, data_dir, n)
                                  for n in ("lineitem", "orders", "part", "customer", "nation")))


# ---------------------------------------------------------------------- stock

def unified_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write `stock`, one row per physical item, and `stock_quarantine`; return the items."""
    found = stock.unified_stock(read_table(spark, data_dir, "shop_listings"))
    overwrite_table(found.unidentified, "stock_quarantine")
    return overwrite_table(found.items, "stock")


def stock_size_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.stock_size_history(read_table(spark, data_dir, "shop_listings"))


def largest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the category mart: which kinds of postcards sell."""
    checkpoint_root(spark)
    return publish_view(stock.largest_categories(load_sales_sources(spark, data_dir), read_table(spark, data_dir, "shop_listings")),
                        "largest_categories")


def channel_price_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that sell at different prices on different channels."""
    return stock.channel_price_dispersion(*(read_table(spark, data_dir, n) for n in (
        "shop_lines", "shop_orders", "shop_listings", "fx_rates", "gbp_rates")))


def _item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.item_sales(*(read_table(spark, data_dir, n) for n in ("shop_lines", "shop_orders", "shop_listings")))


def missing_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to upload: available items missing from a channel that should list them."""
    return stock.missing_listings(read_table(spark, data_dir, "shop_listings"), _item_sales(spark, data_dir))


def web_shop_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store `web_shop`, the catalogue of available postcards, and `web_shop_unpriced`, those without a usable price."""
    found = stock.web_shop_catalogue(read_table(spark, data_dir, "shop_listings"), _item_sales(spark, data_dir),
                                     read_table(spark, data_dir, "fx_rates"), read_table(spark, data_dir, "gbp_rates"))
    overwrite_table(found.unpriced, "web_shop_unpriced")
    return overwrite_table(found.products, "web_shop")


def pseudonymised_warehouse(spark: SparkSession, data_dir: str, secret: bytes | None = None,
                            stored: DataFrame | None = None) -> DataFrame:
    """Write `shared_warehouse`, whose buyers carry pseudonyms made with `secret`.

    Without a secret a random one is used and forgotten, so this copy's buyers
    can't be matched with those of any other copy.
    """
    dw = _warehouse(spark, data_dir, stored)
    return overwrite_table(sharing.pseudonymise(dw, secrets.token_bytes(32) if secret is None else secret), "shared_warehouse")


def sale_rate_by_stock_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.sale_rate_by_stock_age(read_table(spark, data_dir, "shop_listings"), _item_sales(spark, data_dir),
                                        read_table(spark, data_dir, "shop_orders"))


def expected_monthly_sales(spark: SparkSession, data_dir: str, as_of: dt.date = LATE_HEADERS_AS_OF) -> DataFrame:
    """Known sales per month, and how many to expect once all late headers are in."""
    return quality.expected_monthly_sales(read_table(spark, data_dir, "shop_orders"), as_of)


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every header and line-channel row went: into the warehouse, or out by which rule."""
    return reconciliation.warehouse_reconciliation(load_sales_sources(spark, data_dir))


# ------------------------------------------------------------ incident questions

def state_at_row_145(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.state_at_row(_strikes(spark, data_dir), 145)


def latest_flight_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.latest_flight_date(_strikes(spark, data_dir))


def fiftieth_highest_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.nth_highest_cost(_strikes(spark, data_dir), 50)


def second_non_blank_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.nth_non_blank_state(_strikes(spark, data_dir), 2)


def colorado_week52_days_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.week52_days_elapsed(_strikes(spark, data_dir), "Colorado", INCIDENT_AS_OF)


def speed_category_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.speed_category_listing(_strikes(spark, data_dir))


def distinct_aircraft_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.distinct_aircraft(_strikes(spark, data_dir))


def min_speed_h_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.min_speed_like(_strikes(spark, data_dir), "h%")


def rarest_flight_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.rarest_phase(_strikes(spark, data_dir))


def top_phase_avg_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.top_phase_avg_cost(_strikes(spark, data_dir))


def fastest_short_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.fastest_short_state(_strikes(spark, data_dir))


def incident_phase_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.phase_profile(_strikes(spark, data_dir))


# ---------------------------------------------------------------------- staff

def staff_validated_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write `employee` and `employee_quarantine`; return the accepted rows."""
    return staff.write_keyed_table(read_table(spark, data_dir, "staff_roster")).accepted


def staff_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff.key_violations(read_table(spark, data_dir, "staff_roster"))


# -------------------------------------------------------------- feed quality

def dedup_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.first_headers(read_table(spark, data_dir, "shop_orders"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrival_report(read_table(spark, data_dir, "shop_orders"), 30)


def orders_without_address(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orders_without_address(read_table(spark, data_dir, "shop_orders"),
                                          read_table(spark, data_dir, "shop_addresses"))


def lines_without_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.lines_without_header(read_table(spark, data_dir, "shop_lines"),
                                        read_table(spark, data_dir, "shop_orders"))


def duplicate_sale_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_sale_headers(read_table(spark, data_dir, "shop_orders"))


def currency_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.currency_anomalies(read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "dc_lines"))


# ------------------------------------------------------------------ analytics

def cross_channel_buyers(spark: SparkSession, data_dir: str, stored: DataFrame | None = None) -> DataFrame:
    return analytics.cross_channel_buyers(_warehouse(spark, data_dir, stored))


def returning_customers(spark: SparkSession, data_dir: str, stored: DataFrame | None = None) -> DataFrame:
    return analytics.returning_customers(_warehouse(spark, data_dir, stored))


def customer_channel_summary(spark: SparkSession, data_dir: str, stored: DataFrame | None = None) -> DataFrame:
    return analytics.customer_channel_summary(_warehouse(spark, data_dir, stored))


def buy_it_now_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.buy_it_now_merges(W.original_orders(load_sales_sources(spark, data_dir)))


def shipping_day_revenue(spark: SparkSession, data_dir: str, stored: DataFrame | None = None) -> DataFrame:
    return analytics.shipping_day_revenue(_warehouse(spark, data_dir, stored))


def weekly_channel_revenue(spark: SparkSession, data_dir: str, stored: DataFrame | None = None) -> DataFrame:
    return analytics.weekly_channel_revenue(_warehouse(spark, data_dir, stored))


def country_channel_matrix(spark: SparkSession, data_dir: str, stored: DataFrame | None = None) -> DataFrame:
    return analytics.country_channel_matrix(_warehouse(spark, data_dir, stored))


def top_customers_per_country(spark: SparkSession, data_dir: str, stored: DataFrame | None = None) -> DataFrame:
    return analytics.top_customers_per_country(_warehouse(spark, data_dir, stored))


def postage_share_by_country(spark: SparkSession, data_dir: str, stored: DataFrame | None = None) -> DataFrame:
    return analytics.postage_share_by_country(_warehouse(spark, data_dir, stored))


def corrections_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.corrections_by_channel(W.original_orders(load_sales_sources(spark, data_dir)))


def channel_overlap_pairs(spark: SparkSession, data_dir: str, stored: DataFrame | None = None) -> DataFrame:
    return analytics.channel_overlap_pairs(_warehouse(spark, data_dir, stored))


def repeat_purchase_gaps(spark: SparkSession, data_dir: str, stored: DataFrame | None = None) -> DataFrame:
    return analytics.repeat_purchase_gaps(_warehouse(spark, data_dir, stored))


def monthly_buyer_cohorts(spark: SparkSession, data_dir: str, stored: DataFrame | None = None) -> DataFrame:
    return analytics.monthly_buyer_cohorts(_warehouse(spark, data_dir, stored))


# ---------------------------------------------------------- buyer identities

def cross_channel_buyer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyers.buyer_groups(read_table(spark, data_dir, "shop_addresses"), read_table(spark, data_dir, "dc_lines"))


def fuzzy_buyer_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyers.fuzzy_buyer_groups(read_table(spark, data_dir, "shop_addresses"),
                                     read_table(spark, data_dir, "dc_lines"))


# ---------------------------------------------------------------- sketches

def approx_buyers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per country (ignoring case) over addresses and line-channel rows."""
    cols = ["standard_name", "country"]
    rows = read_table(spark, data_dir, "shop_addresses").select(*cols).unionByName(
        read_table(spark, data_dir, "dc_lines").select(*cols)).where(F.col("standard_name").isNotNull())
    return sketches.approx_distinct_by(rows, [F.lower("country").alias("country_key")], "standard_name", "buyers_est")


def approx_net_quantiles(spark: SparkSession, data_dir: str, stored: DataFrame | None = None) -> DataFrame:
    rows = marts.mart_rows(_warehouse(spark, data_dir, stored))
    q = sketches.approx_quantiles_by(rows, ["sales_channel"], "net", [0.5, 0.9, 0.99])
    return q.select("sales_channel", "q", F.col("value").cast("decimal(14,2)").alias("value"))


def approx_top_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.top_frequent(read_table(spark, data_dir, "shop_lines"), "listing_id", 20, "lines_est")


def approx_daily_dc_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    dc = read_table(spark, data_dir, "dc_lines")
    return sketches.approx_distinct_by(dc, [F.to_date("sold_at").alias("sales_date")], "standard_name", "buyers_est")
