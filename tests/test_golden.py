"""A small worked case: every warehouse and mart value below was derived by hand from the rules."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from fixtures import golden_sources
from salesmart.plans import marts
from salesmart.plans import warehouse as W

EXPECTED_WAREHOUSE = {
    ("DE", "bokim10115", "2020-W49-day_1"): ("Bo Kim", "Germany", "14.99", "13.97", "2.00", "-0.98", 3),
    ("DE", "bokim10115", "2020-W49-day_2"): ("Bo Kim", "Germany", "4.99", "2.99", "2.00", "0.00", 1),
    ("FR", "annlee75001", "2021-W43-day_1"): ("Ann Lee", "France", "19.94", "17.94", "2.00", "0.00", 6),
    ("US", "bokim90210", "2020-W53-day_2"): ("Bo Kim", "USA", "12.00", "8.00", "4.00", "0.00", 1),
    ("US", "cyfox10001", "2021-W01-day_1"): ("Cy Fox", "USA", "1.50", "1.50", "0.00", "0.00", 1),
    ("HIP", "annlee75001", "2021-W01-day_1"): ("Ann Lee", "France", "12.00", "9.00", "2.00", "1.00", 3),
    ("Dc", "cyfox10001", "2021-W01-day_1"): ("Cy Fox", "USA", "72.00", "70.00", "2.00", "0.00", 7),
    ("Dc", "annlee75001", "2021-W01-day_2"): ("Ann Lee", "France", "77.01", "70.01", "7.00", "0.00", 11),
}

EXPECTED_CUSTOMERS = [
    ("Ann Lee", "France", "98 EUR", "32.7 EUR", "4.85 EUR", 20, "50.64%"),
    ("Cy Fox", "USA", "72 EUR", "35.8 EUR", "8.94 EUR", 8, "36.96%"),
    ("Bo Kim", "Germany", "24 EUR", "8.0 EUR", "4.99 EUR", 5, "12.40%"),
]

EXPECTED_MARKETS = [
    ("France", "98 EUR", 20, 3, "32.7 EUR", "4.85 EUR", "70.0 EUR", "50.64%", "60.61%", "37.50%"),
    ("USA", "80 EUR", 9, 3, "26.5 EUR", "8.83 EUR", "70.0 EUR", "41.10%", "27.27%", "37.50%"),
    ("Germany", "16 EUR", 4, 2, "8.0 EUR", "4.24 EUR", "13.0 EUR", "8.26%", "12.12%", "25.00%"),
]

EXPECTED_SIZES = {
    ("1", "12 EUR", 3, "6.46%", "37.50%", "4.16 EUR", "1.50 EUR", "8.00 EUR"),
    ("2-5", "23 EUR", 2, "11.89%", "25.00%", "11.50 EUR", "10.00 EUR", "12.99 EUR"),
    ("6-10", "70 EUR", 1, "36.19%", "12.50%", "70.00 EUR", "70.00 EUR", "70.00 EUR"),
    ("11+", "88 EUR", 2, "45.47%", "25.00%", "43.98 EUR", "17.94 EUR", "70.01 EUR"),
}


@pytest.fixture(scope="module")
def golden_dw(spark):
    return W.sales_warehouse(golden_sources(spark)).cache()


def test_warehouse_rows(golden_dw):
    rows = golden_dw.collect()
    got = {(r.sales_channel, r.standard_name, r.shipping_day):
           (r.customer, r.country, str(r.total), str(r.base_total), str(r.postage_and_tax), str(r.correction),
            r.quantity) for r in rows}
    assert got == EXPECTED_WAREHOUSE
    assert len(rows) == len(got)


def test_warehouse_totals(golden_dw):
    rows = golden_dw.collect()
    assert sum(r.base_total + r.correction for r in rows) == D("193.43")
    assert sum(r.quantity for r in rows) == 33
    for r in rows:
        assert abs(r.total - (r.base_total + r.postage_and_tax + r.correction)) <= D("0.02")
        assert r.base_total + r.correction > 0


def test_largest_customers(golden_dw):
    got = [tuple(r) for r in marts.largest_customers_display(golden_dw).collect()]
    assert got == EXPECTED_CUSTOMERS


def test_largest_markets_sorted(golden_dw):
    got = [tuple(r) for r in marts.largest_markets_display(golden_dw).collect()]
    assert got == EXPECTED_MARKETS


def test_order_size(golden_dw):
    assert {tuple(r) for r in marts.order_size_display(golden_dw).collect()} == EXPECTED_SIZES


def test_half_up_average(golden_dw):
    """Ann Lee's average is exactly 32.65, which half-up rounds to 32.7 (half-even would give 32.6)."""
    row = [r for r in marts.largest_customers_display(golden_dw).collect() if r.customer == "Ann Lee"][0]
    assert row.average_value_of_orders == "32.7 EUR"


def test_collapse_identical_opt_out(spark):
    src = golden_sources(spark)
    originals = W.original_orders(src)
    kept = W.real_orders(originals, W.build_customers(src), collapse_identical=False)
    row = kept.where("sales_channel = 'DE' AND shipping_day = '2020-W49-day_2'").first()
    assert str(row.base_total) == "5.98" and row.quantity == 2


def test_shares_add_up(golden_dw):
    numeric = marts.largest_markets_numeric(golden_dw).collect()
    assert abs(sum(r.share_net for r in numeric) - 100) < 1e-9
    assert abs(sum(r.share_orders for r in numeric) - 100) < 1e-9
