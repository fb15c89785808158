"""Marts over the warehouse: largest customers, largest markets, order size.

Marts measure `net = base_total + correction`, so postage is left out; an
order is one warehouse row. Each mart is one partial-then-final aggregation;
warehouse-wide totals come from a scalar subquery that Spark runs once and
inlines as a value, so no cross join and no unpartitioned window is needed.
Numeric marts return exact decimals; the display marts format them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import (
    contiguous_size_bucket,
    exact_ratio,
    format_amount,
    format_percent,
    percent_of,
    size_bucket,
)
from salesmart.operators.ranking import top_k


def net_value() -> Column:
    """Order value without postage: line value plus correction."""
    return F.col("base_total") + F.col("correction")


def mart_rows(dw: DataFrame, channels: Iterable[str] | None = None) -> DataFrame:
    """Warehouse rows of the chosen channels (all by default), with `net`."""
    if channels is not None:
        dw = dw.where(F.col("sales_channel").isin(list(channels)))
    return dw.withColumn("net", net_value())


def _totals(rows: DataFrame) -> dict[str, Column]:
    """Warehouse-wide net, items and order count from one scalar subquery, evaluated once."""
    t = rows.agg(F.struct(
        F.sum("net").alias("net"), F.sum("quantity").alias("items"), F.count(F.lit(1)).alias("orders"),
    )).scalar()
    return {"net": t.getField("net"), "items": t.getField("items"), "orders": t.getField("orders")}


def _measures() -> list[Column]:
    return [
        F.sum("net").alias("total_net"),
        F.sum("quantity").cast("long").alias("items"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("base_total").alias("base_sum"),
        F.max("net").alias("max_net"),
        F.min("net").alias("min_net"),
    ]


def _double_ratio(n: Column, d: Column) -> Column:
    """n / d as a double; NULL when d is 0 or NULL."""
    return F.try_divide(n.cast("double"), d.cast("double"))


# ---------------------------------------------------------------- customers

def customer_groups(rows: DataFrame, by: str = "customer") -> DataFrame:
    """Aggregates per customer; `by='customer'` merges namesakes ignoring case."""
    if by == "customer":
        key = F.lower("customer")
        shown = [F.min("customer").alias("customer")]
    else:
        key = F.col(by)
        shown = [F.min("customer").alias("customer")]
    return rows.groupBy(key.alias("_key")).agg(
        *shown, F.min("country").alias("country"), *_measures(),
        F.count_distinct("sales_channel").alias("channels"),
    )


def largest_customers_display(dw: DataFrame, n: int = 20, channels: Iterable[str] | None = None) -> DataFrame:
    """Top customers by net value, grouped by display name, formatted for display."""
    rows = mart_rows(dw, channels)
    totals = _totals(rows)
    groups = top_k(customer_groups(rows, "customer"), [F.col("total_net").desc(), F.col("_key").asc()], n)
    return groups.select(
        "customer",
        "country",
        format_amount("total_net", 0).alias("total_value_of_orders"),
        format_amount(exact_ratio("total_net", "orders"), 1).alias("average_value_of_orders"),
        format_amount(exact_ratio("base_sum", "items"), 2).alias("average_price_of_purchased_postcards"),
        F.col("items").alias("number_of_purchased_postcards"),
        format_percent(percent_of("total_net", totals["net"])).alias("share_in_total_sales"),
    )


def largest_customers_by_identity(dw: DataFrame, n: int = 20, channels: Iterable[str] | None = None) -> DataFrame:
    """Top n customers by net value, grouped by identity key, as numbers."""
    rows = mart_rows(dw, channels)
    totals = _totals(rows)
    groups = top_k(customer_groups(rows, "standard_name"), [F.col("total_net").desc(), F.col("_key").asc()], n)
    return groups.select(
        F.col("_key").alias("standard_name"),
        "customer",
        "country",
        F.col("total_net").cast("decimal(24,2)").alias("total_net"),
        _double_ratio(F.col("total_net"), F.col("orders")).alias("avg_net"),
        _double_ratio(F.col("base_sum"), F.col("items")).alias("avg_price"),
        "items",
        "channels",
        _double_ratio(F.col("total_net") * 100, totals["net"]).alias("share_pct"),
    )


# ------------------------------------------------------------------ markets

def country_groups(rows: DataFrame) -> DataFrame:
    """Aggregates per country compared ignoring case; NULL is one group."""
    return rows.groupBy(F.lower("country").alias("_key")).agg(F.min("country").alias("country"), *_measures())


def largest_markets_display(dw: DataFrame, channels: Iterable[str] | None = None) -> DataFrame:
    """All countries by net value with counts, averages, largest order and shares."""
    rows = mart_rows(dw, channels)
    totals = _totals(rows)
    groups = country_groups(rows).orderBy(F.col("total_net").desc(), F.col("_key").asc_nulls_first())
    return groups.select(
        "country",
        format_amount("total_net", 0).alias("total_value_of_orders"),
        F.col("items").alias("number_of_purchased_postcards"),
        F.col("orders").alias("number_of_orders"),
        format_amount(exact_ratio("total_net", "orders"), 1).alias("average_value_of_orders"),
        format_amount(exact_ratio("base_sum", "items"), 2).alias("average_price_of_purchased_postcards"),
        format_amount("max_net", 1).alias("largest_order_value"),
        format_percent(percent_of("total_net", totals["net"])).alias("share_in_total_sales"),
        format_percent(percent_of("items", totals["items"])).alias("share_in_purchased_cards"),
        format_percent(percent_of("orders", totals["orders"])).alias("share_in_order_number"),
    )


def largest_markets_numeric(dw: DataFrame, channels: Iterable[str] | None = None) -> DataFrame:
    """The market mart as numbers, with shares within the chosen channels."""
    rows = mart_rows(dw, channels)
    totals = _totals(rows)
    return country_groups(rows).select(
        "country",
        F.col("total_net").cast("decimal(24,2)").alias("total_net"),
        "items",
        "orders",
        _double_ratio(F.col("total_net"), F.col("orders")).alias("avg_net"),
        _double_ratio(F.col("base_sum"), F.col("items")).alias("avg_price"),
        F.col("max_net").cast("decimal(14,2)").alias("max_net"),
        F.col("min_net").cast("decimal(14,2)").alias("min_net"),
        _double_ratio(F.col("total_net") * 100, totals["net"]).alias("share_net"),
        _double_ratio(F.col("items") * 100, totals["items"]).alias("share_items"),
        _double_ratio(F.col("orders") * 100, totals["orders"]).alias("share_orders"),
    )


# --------------------------------------------------------------- order size

def order_size_display(dw: DataFrame, channels: Iterable[str] | None = None) -> DataFrame:
    """Orders and value per size bucket, with shares and order-value range."""
    rows = mart_rows(dw, channels)
    totals = _totals(rows)
    groups = rows.groupBy(size_bucket("quantity").alias("order_size_category")).agg(*_measures())
    return groups.select(
        "order_size_category",
        format_amount("total_net", 0).alias("total_value_of_orders"),
        F.col("orders").alias("number_of_orders"),
        format_percent(percent_of("total_net", totals["net"])).alias("share_in_total_value"),
        format_percent(percent_of("orders", totals["orders"])).alias("share_in_order_number"),
        format_amount(exact_ratio("total_net", "orders"), 2).alias("average_order_value"),
        format_amount("min_net", 2).alias("smallest_order_value"),
        format_amount("max_net", 2).alias("largest_order_value"),
    )


def order_size_contiguous(dw: DataFrame, channels: Iterable[str] | None = None) -> DataFrame:
    """Per channel and contiguous size bucket: orders, value and shares within the channel.

    Channel totals are a second aggregate over the (channel, bucket) rows,
    at most five buckets per channel, joined back by channel.
    """
    rows = mart_rows(dw, channels)
    groups = rows.groupBy("sales_channel", contiguous_size_bucket("quantity").alias("bucket")).agg(*_measures())
    per_channel = groups.groupBy("sales_channel").agg(
        F.sum("orders").alias("ch_orders"), F.sum("total_net").alias("ch_net"))
    out = groups.join(per_channel, "sales_channel")
    return out.select(
        "sales_channel",
        "bucket",
        "orders",
        F.col("total_net").cast("decimal(24,2)").alias("total_net"),
        _double_ratio(F.col("total_net"), F.col("orders")).alias("avg_net"),
        F.col("min_net").cast("decimal(14,2)").alias("min_net"),
        F.col("max_net").cast("decimal(14,2)").alias("max_net"),
        _double_ratio(F.col("orders") * 100, F.col("ch_orders")).alias("share_orders"),
        _double_ratio(F.col("total_net") * 100, F.col("ch_net")).alias("share_net"),
    )
