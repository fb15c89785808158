"""Day-grained dimensions: the shipping calendar and the filled rate series.

Both have one row per day, so their size is bounded by the length of the
period, not by the sales data; that bound is what makes them safe to
broadcast and to fill with a single ordered window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions import shipping_day_label

SALES_START = dt.date(2019, 7, 24)
RATES_END = dt.date(2021, 12, 31)


def _date(value: dt.date | str | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(str(value)).cast("date")


def date_spine(spark: SparkSession, start: dt.date | str | Column, end: dt.date | str | Column,
               name: str = "sales_date") -> DataFrame:
    """One row per date from start to end inclusive; empty when end < start."""
    one = spark.range(1).select(_date(start).alias("_s"), _date(end).alias("_e"))
    days = F.when(F.col("_e") >= F.col("_s"), F.sequence("_s", "_e", F.expr("INTERVAL 1 DAY"))).otherwise(
        F.array().cast("array<date>"))
    return one.select(F.explode(days).alias(name))


def latest_sale_date(orders: DataFrame, dc_lines: DataFrame) -> Column:
    """Scalar subquery: the latest sale date over both sale feeds."""
    dates = orders.select(F.to_date("sold_at").alias("d")).unionByName(
        dc_lines.select(F.to_date("sold_at").alias("d")))
    return dates.agg(F.max("d")).scalar()


def shipping_calendar(spark: SparkSession, start: dt.date | str | Column = SALES_START,
                      end: dt.date | str | Column | None = None) -> DataFrame:
    """One row per date with its half-week shipping label."""
    end = F.current_date() if end is None else end
    spine = date_spine(spark, start, end, "sales_date")
    return spine.select("sales_date", shipping_day_label("sales_date").alias("shipping_day"))


def fill_rate_gaps(rates: DataFrame, start: dt.date | str | Column | None = SALES_START,
                   end: dt.date | str | Column = RATES_END) -> DataFrame:
    """Give every date in [start, end] the latest observed rate on or before it.

    Each observation is valid from its own date until the day before the next
    observation (the last one until `end`); exploding those intervals gives
    one row per day. Dates before the first observation get no row, and an
    observation before `start` still supplies the opening rate; with
    `start=None` the series begins at the first observation. The `lead`
    window runs over the observations, at most one row per day.
    """
    lo = F.col("rate_date") if start is None else _date(start)
    hi = _date(end)
    nxt = F.lead("rate_date").over(Window.orderBy("rate_date"))
    spans = rates.select("rate_date", "rate", F.date_sub(nxt, 1).alias("_until"))
    first = F.greatest(F.col("rate_date"), lo)
    last = F.least(F.coalesce(F.col("_until"), hi), hi)
    days = F.when(last >= first, F.sequence(first, last, F.expr("INTERVAL 1 DAY"))).otherwise(
        F.array().cast("array<date>"))
    return spans.select(F.explode(days).alias("date"), "rate")
