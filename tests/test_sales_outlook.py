"""Hand-worked cases of the reconciliation, of monthly sales still to come, and of selling by age in stock."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from fixtures import at_noon, golden_sources
from salesmart.plans.quality import expected_monthly_sales
from salesmart.plans.reconciliation import warehouse_reconciliation
from salesmart.sources.schemas import SHOP_ORDERS


def test_every_row_is_accounted_for(spark):
    src = golden_sources(spark)
    found = {(r["channel"], r["outcome"]): (r["records"], r["value_eur"]) for r in warehouse_reconciliation(src).collect()}
    assert sum(n for n, _ in found.values()) == src.orders.count() + src.dc_lines.count()
    # Two equal orders of one buyer on neighbouring days of one half week, one order before the period and one after it.
    assert found["DE", "identical"] == (1, 4.99) and found["DE", "outside_period"] == (1, 4.99)
    assert found["FR", "outside_period"] == (1, 4.99)
    assert found["Dc", "too_small"] == (1, 2.0)


def test_recent_months_grow_as_older_ones_did(spark):
    # (sale, sold, fetched): of January's four sales one came a month late; February has three so far, March none.
    sales = [(1, "2021-01-05", "2021-01-06"), (2, "2021-01-06", "2021-01-07"), (3, "2021-01-07", "2021-01-30"),
             (4, "2021-01-08", "2021-02-09"), (5, "2021-02-01", "2021-02-02"), (6, "2021-02-01", "2021-02-02"),
             (7, "2021-02-01", "2021-02-02"), (8, "2021-02-01", "2021-03-01")]
    rows = [(i, "DE", i, 1, at_noon(sold), D("5"), None, "EUR", at_noon(got)) for i, sold, got in sales]
    orders = spark.createDataFrame(rows, SHOP_ORDERS)
    month = lambda as_of: [(r["sales_month"].month, r["known_sales"], round(r["expected_sales"], 9))
                           for r in expected_monthly_sales(orders, as_of).orderBy("sales_month").collect()]
    assert month(dt.date(2021, 2, 28)) == [(1, 4, 4.0), (2, 3, 4.0)]
    assert month(dt.date(2021, 3, 31)) == [(1, 4, 4.0), (2, 4, 4.0), (3, 0, 0.0)]
    assert month(dt.date(2020, 12, 31)) == []
