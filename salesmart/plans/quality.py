"""Data-quality reports on the raw exports: what the warehouse drops or distorts, and why.

Each report is a filter, an anti join or an aggregation that Spark runs
distributed. Where a report needs "the latest earlier date" it works on at
most one row per calendar day, never on the sales rows themselves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import convert_to_eur, display_name, identity_key, whole_days_between
from salesmart.operators.calendar import fill_rate_gaps
from salesmart.operators.dedup import drop_copies


def orders_without_address(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """Headers whose shipping address does not exist; the warehouse drops them silently."""
    known = addresses.select(F.col("address_id").alias("shipping_address_id"))
    missing = orders.join(known, "shipping_address_id", "left_anti")
    return missing.select("id", "channel", "sale_id", "shipping_address_id", F.to_date("sold_at").alias("sales_date"))


def lines_without_header(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines whose sale has no header on the same channel (sale numbers repeat across channels)."""
    headers = orders.select("channel", "sale_id")
    return lines.join(headers, ["channel", "sale_id"], "left_anti").select("id", "channel", "sale_id", "price", "qty")


def duplicate_sale_headers(orders: DataFrame) -> DataFrame:
    """Sale numbers a channel sent more than once, and whether the copies disagree.

    Copies agree when the smallest and largest (address, time, amounts,
    currency) tuples are equal, NULL equal to NULL; min and max are partial
    aggregates, so no group is gathered whole.
    """
    payload = F.struct("shipping_address_id", "sold_at", "total", "postage", "currency")
    g = orders.groupBy("channel", "sale_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("id").alias("first_id"),
        F.min(payload).alias("_lo"),
        F.max(payload).alias("_hi"),
    ).where(F.col("copies") > 1)
    return g.select("channel", "sale_id", "copies", "first_id", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("differs"))


def currency_anomalies(orders: DataFrame, dc_lines: DataFrame) -> DataFrame:
    """Rows per channel and currency where the currency is not exactly EUR or USD.

    The filter runs before the copy removal on the line channel, since copies
    are identical; only the anomalous rows are deduplicated.
    """
    odd = ~F.coalesce(F.col("currency").isin("EUR", "USD"), F.lit(False))
    headers = orders.where(odd).select("channel", "currency")
    dc = drop_copies(dc_lines.where(odd).select("line_id", "currency"), "line_id").select(
        F.lit("Dc").alias("channel"), "currency")
    return headers.unionByName(dc).groupBy("channel", "currency").agg(F.count(F.lit(1)).alias("row_count"))


def late_arrival_report(orders: DataFrame, threshold_days: int = 30) -> DataFrame:
    """Delivery delay per channel: headers, late headers, largest and lower-median delay in days.

    The exact median comes from a histogram of whole-day delays per channel
    (one row per distinct delay) and a running count over it, so no channel's
    rows are sorted or gathered in one task. Both windows share the channel
    partitioning, so the histogram is shuffled once.
    """
    delays = orders.select("channel", whole_days_between("sold_at", "fetched_at").alias("delay"))
    hist = delays.groupBy("channel", "delay").agg(F.count(F.lit(1)).alias("n"))
    channel = Window.partitionBy("channel")
    ordered = channel.orderBy(F.col("delay").asc_nulls_last()).rowsBetween(Window.unboundedPreceding,
                                                                           Window.currentRow)
    running = hist.select(
        "channel", "delay", "n",
        F.sum("n").over(ordered).alias("upto"),
        F.sum(F.when(F.col("delay").isNotNull(), F.col("n")).otherwise(0)).over(channel).alias("known"),
    )
    at_median = F.col("delay").isNotNull() & (F.col("upto") >= F.floor((F.col("known") + 1) / 2))
    out = running.groupBy("channel").agg(
        F.sum("n").alias("headers"),
        F.sum(F.when(F.col("delay") > threshold_days, F.col("n")).otherwise(0)).alias("late"),
        F.max("delay").alias("max_delay_days"),
        F.min(F.when(at_median, F.col("delay"))).alias("median_delay_days"),
    )
    return out.select("channel", F.col("headers").cast("long").alias("headers"), F.col("late").cast("long").alias("late"),
                      F.col("max_delay_days").cast("long").alias("max_delay_days"),
                      F.col("median_delay_days").cast("long").alias("median_delay_days"))


def missing_rate_days(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Sale dates without an observed rate, their header count, and the date the fill takes its rate from.

    Sale dates and rate dates are interleaved in one ordered window of at most
    one row per calendar day; the latest observed date before each sale date
    is a running `last` over it.
    """
    per_day = orders.groupBy(F.to_date("sold_at").alias("sales_date")).agg(F.count(F.lit(1)).alias("headers"))
    observed = rates.select(F.col("rate_date").alias("sales_date"))
    missing = per_day.join(F.broadcast(observed), "sales_date", "left_anti")
    timeline = missing.select("sales_date", "headers", F.lit(None).cast("date").alias("obs")).unionByName(
        observed.select("sales_date", F.lit(None).cast("long").alias("headers"), F.col("sales_date").alias("obs")))
    w = Window.orderBy("sales_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = timeline.withColumn("filled_from", F.last("obs", ignorenulls=True).over(w))
    return filled.where(F.col("headers").isNotNull()).select("sales_date", "headers", "filled_from")


def identity_key_audit(addresses: DataFrame, dc_lines: DataFrame) -> DataFrame:
    """Rows whose stored identity key differs from the key recomputed from name and ZIP."""
    shop = addresses.select(
        F.lit("address").alias("source"), F.col("address_id").alias("row_id"), "standard_name",
        identity_key(display_name("name", "buyer_firstname", "buyer_lastname"), "zip").alias("computed"))
    dc = dc_lines.select(
        F.lit("dc").alias("source"), F.col("line_id").alias("row_id"), "standard_name",
        identity_key(display_name(F.lit(None).cast("string"), "buyer_firstname", "buyer_surname"), "zip")
        .alias("computed"))
    differs = ~F.col("standard_name").eqNullSafe(F.col("computed"))
    dc = drop_copies(dc.where(differs), "row_id")
    return shop.where(differs).unionByName(dc)


def totals_in_eur(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Headers with `sales_date`, `rate` and `total_eur`, the total at the filled-forward rate of the sale day.

    The filled series runs from the first to the last observation (one row
    per day, broadcast); a sale day after the last observation takes that
    observation's rate. The bounds come from the rate table alone, so the
    headers are scanned once.
    """
    last = rates.agg(F.max(F.struct("rate_date", "rate"))).scalar()
    last_date, last_rate = last.getField("rate_date"), last.getField("rate")
    filled = fill_rate_gaps(rates, None, last_date)
    day_rates = F.broadcast(filled.select(F.col("date").alias("sales_date"), F.col("rate").alias("day_rate")))
    joined = orders.withColumn("sales_date", F.to_date("sold_at")).join(day_rates, "sales_date", "left")
    rate = F.coalesce(F.col("day_rate"), F.when(F.col("sales_date") > last_date, last_rate))
    return joined.withColumn("rate", rate).drop("day_rate").withColumn("total_eur", convert_to_eur("total", "currency", "rate"))


def _month_number(date: str) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def expected_monthly_sales(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Sales known per channel and month by the end of `as_of`, and how many to expect in the end.

    Headers arrive up to months late. From older months comes the factor by which a
    month's count grows in each further month of waiting; a recent month's count is
    multiplied by the factors it still has ahead. After the first aggregation there is
    one row per channel, month and delay, so the rest is small at any number of sales.
    """
    after = F.lit(as_of + dt.timedelta(days=1)).cast("timestamp_ntz")
    last = as_of.year * 12 + as_of.month - 1
    sales = orders.where(F.col("fetched_at") < after).groupBy("channel", "sale_id").agg(
        F.min(F.struct("id", "sold_at"))["sold_at"].alias("sold_at"), F.min("fetched_at").alias("fetched_at"))
    month = _month_number("sold_at")
    cells = sales.where(month <= last).groupBy("channel", (last - month).alias("age"), F.greatest(
        F.lit(0), _month_number("fetched_at") - month).alias("delay")).agg(F.count(F.lit(1)).alias("sales"))
    # A sale known after `delay` months is in every later count; the count just before lacks it.
    waits = F.when(F.col("age") > 0, F.sequence(F.greatest(F.lit(0), F.col("delay") - 1), F.col("age") - 1))
    grown = cells.where("greatest(0, delay - 1) < age").select("channel", "sales", "delay", F.explode(waits).alias("age")).groupBy("channel", "age").agg(
        F.sum("sales").alias("later"), F.sum(F.when(F.col("delay") <= F.col("age"), F.col("sales"))).alias("sooner"))
    factors = grown.select("channel", "age", F.coalesce(F.col("later") / F.col("sooner"), F.lit(1.0)).alias("factor"))
    known = cells.groupBy("channel", "age").agg(F.sum("sales").alias("known"))
    months = known.groupBy("channel").agg(F.explode(F.sequence(F.lit(0), F.max("age"))).alias("age"))
    ahead = Window.partitionBy("channel").orderBy(F.desc("age")).rowsBetween(Window.unboundedPreceding, 0)
    count = F.coalesce("known", F.lit(0)).cast("long")
    return months.join(known, ["channel", "age"], "left").join(factors, ["channel", "age"], "left").select(
        "channel", F.add_months(F.lit(as_of.replace(day=1)), -F.col("age")).alias("sales_month"), count.alias("known_sales"),
        (count * F.product(F.coalesce("factor", F.lit(1.0))).over(ahead)).alias("expected_sales"))
