"""The sales warehouse: real orders of five channels in EUR.

A channel is configuration, not code: the four header channels share one plan
(`original_orders` -> `real_orders`) and differ only in how the paid total is
split and whether the bulk-lot filter applies; the line-only channel `Dc`
builds its orders straight from item lines (`dc_real_orders`).

Plan shape, per header channel:

* headers: one per (channel, sale_id), lowest id  -- partial aggregate
* lines: value, items and lot lines per sale       -- partial aggregate, same key
* headers JOIN line totals                          -- co-partitioned, no extra shuffle
* JOIN addresses on address_id                      -- shuffled; AQE splits hot addresses
* JOIN filled rates on the sale date                -- broadcast, one row per day
* DISTINCT, convert, group by (channel, day, key)   -- partial aggregate
* JOIN customers on the key                         -- after grouping, so few rows

The shipping-day label is computed from the date rather than joined from the
calendar table, which saves a join and gives the same labels.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from salesmart.functions import (
    convert_to_eur,
    shipping_day_label,
    split_residual,
    tiered_postage,
)
from salesmart.operators.calendar import fill_rate_gaps
from salesmart.operators.customers import customer_dimension
from salesmart.operators.dedup import drop_copies, first_per_key
from salesmart.operators.lines import line_totals
from salesmart.operators.skew import spread_join
from salesmart.sources.tables import SalesSources


@dataclass(frozen=True)
class ChannelRule:
    """How one header channel's paid total is read."""

    tag: str
    postage_separate: bool  # True when `total` excludes postage (stated separately)
    lot_filter: bool  # True to drop orders that contain a bulk-lot line


HEADER_CHANNELS: tuple[ChannelRule, ...] = (
    ChannelRule("DE", postage_separate=False, lot_filter=True),
    ChannelRule("FR", postage_separate=False, lot_filter=True),
    ChannelRule("US", postage_separate=False, lot_filter=False),
    ChannelRule("HIP", postage_separate=True, lot_filter=True),
)
INCLUSIVE_TAGS = ("DE", "FR", "US")
LINE_CHANNEL = "Dc"
ALL_CHANNELS = ("DE", "FR", "US", "HIP", "Dc")

WINDOW_START = dt.date(2020, 11, 30)
WINDOW_END = dt.date(2021, 10, 28)
NET_FLOOR = 2
DC_FEE_THRESHOLD = 70

AMOUNTS = ["total", "base_total", "postage_and_tax", "correction"]
WAREHOUSE_COLUMNS = ["sales_channel", "standard_name", "customer", "country", *AMOUNTS, "quantity",
                     "shipping_day"]
ORIGINAL_COLUMNS = ["sales_channel", "sale_id", "standard_name", "country", *AMOUNTS, "quantity",
                    "currency", "rate", "sales_date"]
# Columns whose equality makes two original orders one (the sale number is not among them).
IDENTICAL_ORDER_COLUMNS = ["sales_channel", "standard_name", "country", *AMOUNTS, "quantity", "currency",
                           "rate", "shipping_day"]

# Header columns the warehouse reads; the fetch time is left at the scan.
PRICED_HEADER_COLUMNS = ["id", "channel", "sale_id", "shipping_address_id", "sold_at", "total", "postage", "currency"]

GROUP_COLUMNS = ["sales_channel", "shipping_day", "standard_name", "country", *AMOUNTS, "quantity"]

ORIGINAL_MONEY = "decimal(16,2)"
WAREHOUSE_MONEY = "decimal(14,2)"

WAREHOUSE_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in ["sales_channel", "standard_name", "customer", "country"]]
    + [StructField(c, DecimalType(14, 2), True) for c in AMOUNTS]
    + [StructField("quantity", LongType(), True), StructField("shipping_day", StringType(), True)]
)


def _rules(tags: Iterable[str] | None) -> list[ChannelRule]:
    wanted = set(tags) if tags is not None else None
    return [r for r in HEADER_CHANNELS if wanted is None or r.tag in wanted]


def _in_window(date_col, start: dt.date, end: dt.date):
    return date_col.between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))


def first_headers(orders: DataFrame) -> DataFrame:
    """One header per (channel, sale_id): the lowest id, removing API re-sends."""
    return first_per_key(orders, ["channel", "sale_id"], ["id"])


def priced_headers(src: SalesSources, tags: Iterable[str] | None = None,
                   start: dt.date = WINDOW_START, end: dt.date = WINDOW_END,
                   apply_lot_filter: bool = True) -> DataFrame:
    """Headers in the window joined to their line totals and address.

    Carries `T` (`total`), `postage`, `B` (`base_total`), `quantity`,
    `lot_lines`, the address key and country, and the sale date. Headers
    without lines or address, or whose key is NULL, are dropped; with
    `apply_lot_filter`, so are lot orders on channels that filter them.
    """
    rules = _rules(tags)
    tag_list = [r.tag for r in rules]
    lot_tags = [r.tag for r in rules if r.lot_filter]
    headers = first_headers(src.orders.where(F.col("channel").isin(tag_list)).select(*PRICED_HEADER_COLUMNS))
    headers = headers.withColumn("sales_date", F.to_date("sold_at")).where(
        _in_window(F.col("sales_date"), start, end))
    totals = line_totals(src.lines.where(F.col("channel").isin(tag_list)))
    orders = headers.join(totals, ["channel", "sale_id"], "inner")
    if apply_lot_filter and lot_tags:
        orders = orders.where(~F.col("channel").isin(lot_tags) | (F.col("lot_lines") == 0))
    addresses = src.addresses.where(F.col("standard_name").isNotNull()).select(
        F.col("address_id").alias("shipping_address_id"), "standard_name", "country")
    return spread_join(orders, addresses, "shipping_address_id", "id", src.orders)


def with_order_amounts(df: DataFrame, separate_tags: Sequence[str]) -> DataFrame:
    """Add the four order amounts from `total`, `postage` and `base_total`.

    Inclusive channels split `T - B` into postage and a non-positive
    correction; separate-postage channels take the stated postage and keep
    `T - B` as a correction that may be positive.
    """
    separate = F.col("channel").isin(list(separate_tags)) if separate_tags else F.lit(False)
    t, b, p = F.col("total"), F.col("base_total"), F.col("postage")
    incl_postage, incl_correction = split_residual(t, b)
    return df.select(
        "*",
        F.when(separate, t + p).otherwise(t).cast(ORIGINAL_MONEY).alias("_total"),
        b.cast(ORIGINAL_MONEY).alias("_base"),
        F.when(separate, p).otherwise(incl_postage).cast(ORIGINAL_MONEY).alias("postage_and_tax"),
        F.when(separate, t - b).otherwise(incl_correction).cast(ORIGINAL_MONEY).alias("correction"),
    ).drop("total", "base_total").withColumnRenamed("_total", "total").withColumnRenamed("_base", "base_total")


def original_orders(src: SalesSources, rates: DataFrame | None = None, tags: Iterable[str] | None = None,
                    start: dt.date = WINDOW_START, end: dt.date = WINDOW_END,
                    net_floor: float = NET_FLOOR) -> DataFrame:
    """One row per kept original order of the header channels, in its own currency.

    Orders whose line value plus correction is `net_floor` or less are
    refunds or problems and are dropped (strictly greater is kept). `rate` is
    the filled-forward dollar rate of the sale date.
    """
    rules = _rules(tags)
    separate = [r.tag for r in rules if r.postage_separate]
    priced = with_order_amounts(priced_headers(src, [r.tag for r in rules], start, end), separate)
    kept = priced.where(F.col("base_total") + F.col("correction") > net_floor)
    filled = rates if rates is not None else fill_rate_gaps(src.rates, start, end)
    day_rates = F.broadcast(filled.select(F.col("date").alias("sales_date"), "rate"))
    out = kept.join(day_rates, "sales_date", "left")
    return out.select(F.col("channel").alias("sales_channel"), "sale_id", "standard_name", "country", *AMOUNTS,
                      "quantity", "currency", "rate", "sales_date")


def real_order_groups(originals: DataFrame, collapse_identical: bool = True) -> DataFrame:
    """Original orders regrouped per channel, shipping day and customer key, in EUR, before naming.

    Identical original orders (same buyer, amounts, currency, rate and
    shipping day) count once unless `collapse_identical` is False. Amounts
    are converted to EUR per order and summed; rounding happens once, later.
    """
    df = originals.withColumn("shipping_day", shipping_day_label("sales_date"))
    df = df.select(*IDENTICAL_ORDER_COLUMNS)
    if collapse_identical:
        df = df.distinct()
    converted = df.select(
        "sales_channel", "shipping_day", "standard_name", "country", "quantity",
        *[convert_to_eur(c, "currency", "rate").alias(c) for c in AMOUNTS],
    )
    return converted.groupBy("sales_channel", "shipping_day", "standard_name").agg(
        F.min("country").alias("country"),
        *[F.sum(c).alias(c) for c in AMOUNTS],
        F.sum("quantity").cast("long").alias("quantity"),
    )


def real_orders(originals: DataFrame, customers: DataFrame, collapse_identical: bool = True) -> DataFrame:
    """Real orders of the header channels, named from the customer dimension and rounded to cents."""
    return _finish(real_order_groups(originals, collapse_identical), customers)


def _finish(grouped: DataFrame, customers: DataFrame) -> DataFrame:
    names = customers.select("standard_name", F.col("name").alias("customer"))
    out = grouped.join(names, "standard_name", "left")
    return out.select(
        "sales_channel", "standard_name", "customer", "country",
        *[F.col(c).cast(WAREHOUSE_MONEY).alias(c) for c in AMOUNTS],
        "quantity", "shipping_day",
    )


def dc_order_groups(dc_lines: DataFrame, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END,
                    net_floor: float = NET_FLOOR, fee_threshold: float = DC_FEE_THRESHOLD) -> DataFrame:
    """Line-channel real orders before naming: one row per shipping day and key, with the fee estimate.

    Copies sent twice count once (rows equal in `line_id` are copies, so the
    dedup shuffles on that key alone). Amounts are taken as EUR.
    """
    lines = dc_lines.where(F.col("standard_name").isNotNull()).withColumn("sales_date", F.to_date("sold_at"))
    lines = drop_copies(lines.where(_in_window(F.col("sales_date"), start, end)), "line_id")
    grouped = lines.groupBy(shipping_day_label("sales_date").alias("shipping_day"), "standard_name").agg(
        F.min("country").alias("country"),
        F.sum(F.col("price") * F.col("qty")).alias("base_total"),
        F.sum("qty").cast("long").alias("quantity"),
    ).where(F.col("base_total") > net_floor)
    base = F.col("base_total").cast(WAREHOUSE_MONEY)
    fee = tiered_postage(base, fee_threshold).cast(WAREHOUSE_MONEY)
    return grouped.select(
        F.lit(LINE_CHANNEL).alias("sales_channel"), "shipping_day", "standard_name", "country",
        (base + fee).alias("total"), base.alias("base_total"), fee.alias("postage_and_tax"),
        F.lit(0).cast(WAREHOUSE_MONEY).alias("correction"), "quantity",
    )


def dc_real_orders(dc_lines: DataFrame, customers: DataFrame, start: dt.date = WINDOW_START,
                   end: dt.date = WINDOW_END, net_floor: float = NET_FLOOR,
                   fee_threshold: float = DC_FEE_THRESHOLD) -> DataFrame:
    """Real orders of the line-only channel, with an estimated postage fee."""
    return _finish(dc_order_groups(dc_lines, start, end, net_floor, fee_threshold), customers)


def build_customers(src: SalesSources) -> DataFrame:
    return customer_dimension(src.addresses, src.dc_lines)


def header_real_orders(src: SalesSources, tags: Iterable[str], customers: DataFrame | None = None,
                       rates: DataFrame | None = None, start: dt.date = WINDOW_START,
                       end: dt.date = WINDOW_END) -> DataFrame:
    customers = customers if customers is not None else build_customers(src)
    return real_orders(original_orders(src, rates, tags, start, end), customers)


def inclusive_real_orders(src: SalesSources, **kw) -> DataFrame:
    """Real orders of DE, FR and US, whose totals include postage."""
    return header_real_orders(src, INCLUSIVE_TAGS, **kw)


def hip_real_orders(src: SalesSources, **kw) -> DataFrame:
    """Real orders of HIP, whose totals exclude the stated postage."""
    return header_real_orders(src, ["HIP"], **kw)


def channel_real_orders(src: SalesSources, channel: str, customers: DataFrame | None = None,
                        start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> DataFrame:
    """Real orders of one channel under that channel's rules."""
    customers = customers if customers is not None else build_customers(src)
    if channel == LINE_CHANNEL:
        return dc_real_orders(src.dc_lines, customers, start, end)
    if channel not in {r.tag for r in HEADER_CHANNELS}:
        raise ValueError(f"unknown sales channel {channel!r}")
    return header_real_orders(src, [channel], customers, start=start, end=end)


def sales_warehouse(src: SalesSources, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END,
                    channels: Iterable[str] = ALL_CHANNELS) -> DataFrame:
    """Real orders of all channels as one plan.

    The header and line-channel groups are appended first and named with one
    join to the customer dimension, so the dimension is built and joined once.
    """
    channels = list(channels)
    parts = []
    header_tags = [c for c in channels if c != LINE_CHANNEL]
    if header_tags:
        parts.append(real_order_groups(original_orders(src, None, header_tags, start, end)))
    if LINE_CHANNEL in channels:
        parts.append(dc_order_groups(src.dc_lines, start, end))
    groups = parts[0].select(*GROUP_COLUMNS)
    for part in parts[1:]:
        groups = groups.unionByName(part.select(*GROUP_COLUMNS))
    return _finish(groups, build_customers(src)).select(*WAREHOUSE_COLUMNS)
