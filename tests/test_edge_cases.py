"""Hand-made edge cases for rate conversion, delivery delay and purchase gaps.

Every row below is made up for the tests; expected values were worked out by hand.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal as D

import pytest

from salesmart import jobs
from salesmart.sources.schemas import FX_RATES, SHOP_ORDERS


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


@pytest.fixture()
def table_dir(spark, scratch):
    """A fresh folder; `write(name, rows, schema)` stores one table in it as parquet."""
    folder = os.path.join(scratch, f"tables-{uuid.uuid4().hex[:8]}")

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))

    return folder, write


def _order(oid, channel, sold_at, total, currency, fetched_at=None):
    sold = _ts(sold_at)
    fetched = _ts(fetched_at) if fetched_at else sold
    return (oid, channel, oid, 1, sold, None if total is None else D(total), None, currency, fetched)


def test_conversion_uses_the_last_rate_on_or_before_the_sale_day(spark, table_dir):
    folder, write = table_dir
    write("fx_rates", [(dt.date(2021, 1, 4), D("1.2000")), (dt.date(2021, 1, 6), D("1.2500"))], FX_RATES)
    write("shop_orders", [
        _order(1, "US", "2021-01-03T09:00:00", "12.00", "USD"),   # before the first rate: no rate
        _order(2, "US", "2021-01-04T09:00:00", "12.00", "USD"),   # observed day
        _order(3, "US", "2021-01-05T23:59:59", "12.50", "GBP"),   # gap day: carried forward, dollar rate
        _order(4, "DE", "2021-01-06T00:00:00", "7.00", "eur"),    # EUR in any case is kept as is
        _order(5, "US", "2021-02-01T10:00:00", "10.00", None),    # after the last rate: that rate
        _order(6, "US", "2021-02-01T10:00:00", None, "USD"),      # no total
        _order(7, "DE", "2021-01-03T09:00:00", "5.00", "EUR"),    # EUR needs no rate
    ], SHOP_ORDERS)
    rows = {r["id"]: r for r in jobs.convert_order_totals(spark, folder).collect()}
    assert len(rows) == 7
    assert rows[1]["rate"] is None and rows[1]["total_eur"] is None
    assert rows[2]["rate"] == D("1.2000") and rows[2]["total_eur"] == pytest.approx(10.0)
    assert rows[3]["rate"] == D("1.2000") and rows[3]["total_eur"] == pytest.approx(12.5 / 1.2)
    assert rows[4]["rate"] == D("1.2500") and rows[4]["total_eur"] == pytest.approx(7.0)
    assert rows[5]["rate"] == D("1.2500") and rows[5]["total_eur"] == pytest.approx(8.0)
    assert rows[6]["rate"] == D("1.2500") and rows[6]["total_eur"] is None
    assert rows[7]["rate"] is None and rows[7]["total_eur"] == pytest.approx(5.0)


def test_delay_report_truncates_days_and_takes_the_lower_median(spark, table_dir):
    folder, write = table_dir
    sold = "2021-01-01T12:00:00"
    write("shop_orders", [
        _order(1, "DE", sold, "1.00", "EUR", "2021-01-01T12:00:00"),   # 0 days
        _order(2, "DE", sold, "1.00", "EUR", "2021-01-03T11:59:59"),   # 1 day 23:59:59 -> 1
        _order(3, "DE", sold, "1.00", "EUR", "2021-01-02T12:00:00"),   # 1
        _order(4, "DE", sold, "1.00", "EUR", "2021-02-10T12:00:00"),   # 40, late
        _order(5, "FR", sold, "1.00", "EUR", "2021-01-06T12:00:00"),   # 5
        _order(6, "FR", sold, "1.00", "EUR", "2021-02-01T12:00:00"),   # 31, late
        _order(7, "US", sold, "1.00", "USD", "2021-01-31T12:00:00"),   # exactly 30, not late
    ], SHOP_ORDERS)
    got = {tuple(r) for r in jobs.late_arrival_report(spark, folder).collect()}
    assert got == {("DE", 4, 1, 40, 1), ("FR", 2, 1, 31, 5), ("US", 1, 0, 30, 30)}
