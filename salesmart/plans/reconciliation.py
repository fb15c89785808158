"""Account for every row of the channel exports: in the warehouse, or kept out by which rule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import shipping_day_label
from salesmart.operators.lines import SALE_KEY, line_totals
from salesmart.operators.skew import spread_join
from salesmart.plans import warehouse as W
from salesmart.plans.quality import totals_in_eur
from salesmart.sources.tables import SalesSources

IDENTICAL = [c for c in W.IDENTICAL_ORDER_COLUMNS if c != "sales_channel"]


def _part(outcome: Column | str, records: Column | str, value: Column | str) -> Column:
    return F.struct((F.lit(outcome) if isinstance(outcome, str) else outcome).alias("outcome"),
                    F.col(records).alias("records") if isinstance(records, str) else records.alias("records"),
                    (F.col(value) if isinstance(value, str) else value).cast("double").alias("value"))


def header_outcomes(src: SalesSources, start: dt.date = W.WINDOW_START, end: dt.date = W.WINDOW_END,
                    net_floor: float = W.NET_FLOOR) -> DataFrame:
    """(channel, outcome, records, value) of the header channels, in several parts per outcome.

    Rules apply in the order of the warehouse build. Identical orders are counted per
    group before they are shuffled, so a group of any size is one row by then.
    """
    separate = [r.tag for r in W.HEADER_CHANNELS if r.postage_separate]
    filtered = [r.tag for r in W.HEADER_CHANNELS if r.lot_filter]
    first = F.min("id").over(Window.partitionBy(*SALE_KEY))
    headers = totals_in_eur(src.orders, src.rates).withColumn("resent", F.col("id") > first)
    buyers = src.addresses.select(F.col("address_id").alias("shipping_address_id"), "standard_name", "country",
                                  F.lit(True).alias("addressed"))
    rows = spread_join(headers.join(line_totals(src.lines), list(SALE_KEY), "left"), buyers, "shipping_address_id", "id",
                       src.orders, how="left")
    rows = W.with_order_amounts(rows, separate).withColumn("shipping_day", shipping_day_label("sales_date"))
    outcome = F.when(F.col("resent"), "resent").when(F.col("addressed").isNull(), "no_address").when(
        F.col("lines").isNull(), "no_lines").when(F.col("standard_name").isNull(), "no_buyer").when(
        ~F.col("sales_date").between(F.lit(start), F.lit(end)), "outside_period").when(
        F.col("channel").isin(filtered) & (F.col("lot_lines") > 0), "lot").when(
        ~F.coalesce(F.col("base_total") + F.col("correction") > net_floor, F.lit(False)), "too_small")
    marked = rows.withColumn("outcome", outcome)
    groups = marked.groupBy("channel", "outcome", *[F.when(F.col("outcome").isNull(), F.col(c)).alias(c) for c in IDENTICAL]).agg(
        F.count(F.lit(1)).alias("records"), F.sum("total_eur").alias("value"), F.min("total_eur").alias("one"))
    parts = F.when(F.col("outcome").isNotNull(), F.array(_part(F.col("outcome"), "records", "value"))).otherwise(
        F.array(_part("kept", F.lit(1).cast("long"), "one"),
                _part("identical", F.col("records") - 1, F.col("value") - F.col("one"))))
    return groups.select("channel", F.explode(parts).alias("part")).select("channel", "part.*")


def line_channel_outcomes(dc_lines: DataFrame, start: dt.date = W.WINDOW_START, end: dt.date = W.WINDOW_END,
                          net_floor: float = W.NET_FLOOR) -> DataFrame:
    """(channel, outcome, records, value) of the line-only channel, in several parts per outcome.

    Whether a line is too small depends on its whole real order: buyer and shipping day.
    """
    lines = dc_lines.groupBy("line_id", "standard_name", F.to_date("sold_at").alias("sales_date"),
                             (F.col("price") * F.col("qty")).alias("value")).agg(F.count(F.lit(1)).alias("copies"))
    early = F.when(F.col("standard_name").isNull(), "no_buyer").when(
        ~F.col("sales_date").between(F.lit(start), F.lit(end)), "outside_period")
    counted = F.col("outcome").isNull()
    orders = lines.withColumn("outcome", early).groupBy(
        "outcome", F.when(counted, shipping_day_label("sales_date")).alias("shipping_day"),
        F.when(counted, F.col("standard_name")).alias("standard_name")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("value").alias("value"), F.sum(F.col("copies") - 1).alias("resent"),
        F.sum(F.when(F.col("copies") > 1, F.col("value") * (F.col("copies") - 1))).alias("resent_value"))
    decided = F.coalesce("outcome", F.when(F.col("value") > net_floor, "kept").otherwise("too_small"))
    parts = F.array(_part(decided, "records", "value"), _part("resent", "resent", "resent_value"))
    return orders.select(F.lit(W.LINE_CHANNEL).alias("channel"), F.explode(parts).alias("part")).select("channel", "part.*")


def warehouse_reconciliation(src: SalesSources, start: dt.date = W.WINDOW_START, end: dt.date = W.WINDOW_END) -> DataFrame:
    """Rows and EUR value per channel and outcome; the records add up to the rows of both exports.

    Outcomes: `resent` (a copy of an earlier row), `no_address`, `no_lines`, `no_buyer`, `outside_period`,
    `lot` (bulk sale), `too_small` (refund or problem), `identical` (an order listed twice) and `kept`.
    """
    parts = header_outcomes(src, start, end).unionByName(line_channel_outcomes(src.dc_lines, start, end))
    return parts.where("records > 0").groupBy("channel", "outcome").agg(
        F.sum("records").alias("records"), F.sum("value").alias("value_eur"))
