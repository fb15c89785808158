"""Small hand-made sales inputs for tests.

All names, ZIPs and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import SparkSession

from salesmart.sources.schemas import DC_LINES, FX_RATES, SHOP_ADDRESSES, SHOP_LINES, SHOP_ORDERS
from salesmart.sources.tables import SalesSources


def at_noon(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day + "T12:00:00")


def build_sources(spark: SparkSession, addresses, orders, lines, dc, rates) -> SalesSources:
    return SalesSources(
        orders=spark.createDataFrame(orders, SHOP_ORDERS),
        lines=spark.createDataFrame(lines, SHOP_LINES),
        addresses=spark.createDataFrame(addresses, SHOP_ADDRESSES),
        dc_lines=spark.createDataFrame(dc, DC_LINES),
        rates=spark.createDataFrame(rates, FX_RATES),
    )


# (channel, sale_id, address key, date, currency, total, postage, [(price, qty), ...])
GOLDEN_ORDERS = [
    ("DE", 1, "de-bo", "2020-11-30", "EUR", "7.99", None, [("5.99", 1)]),
    ("DE", 2, "de-bo", "2020-12-03", "EUR", "7.00", None, [("3.99", 2)]),
    ("DE", 3, "de-bo", "2020-12-04", "EUR", "4.99", None, [("2.99", 1)]),
    ("DE", 4, "de-bo", "2020-12-05", "EUR", "4.99", None, [("2.99", 1)]),
    ("DE", 5, "de-bo", "2020-11-29", "EUR", "4.99", None, [("2.99", 1)]),
    ("FR", 6, "fr-ann", "2021-01-05", "EUR", "29.99", None, [("25.00", 1), ("2.99", 1)]),
    ("FR", 7, "fr-ann", "2021-01-05", "EUR", "2.00", None, [("2.99", 1)]),
    ("FR", 8, "fr-ann", "2021-10-28", "EUR", "19.94", None, [("2.99", 6)]),
    ("FR", 9, "fr-ann", "2021-10-29", "EUR", "4.99", None, [("2.99", 1)]),
    ("US", 1, "us-bo", "2021-01-02", "USD", "15.00", None, [("10.00", 1)]),
    ("US", 2, "us-cy", "2021-01-04", "USD", "2.40", None, [("2.40", 1)]),
    ("HIP", 1, "hip-ann", "2021-01-04", "USD", "16.00", "3.20", [("4.80", 3)]),
]

# address key -> (address_id, channel, name, first, last, zip, country)
GOLDEN_ADDRESSES = {
    "de-bo": (1, "DE", "Bo Kim", None, None, "10115", "Germany"),
    "fr-ann": (2, "FR", "Ann Lee", None, None, "75001", "France"),
    "us-bo": (3, "US", "Bo Kim", None, None, "90210", "USA"),
    "us-cy": (4, "US", "Cy Fox", None, None, "10001", "USA"),
    "hip-ann": (5, "HIP", None, "Ann-Lee", None, "75 001", "France"),
}

# (first, last, zip, country, date, price, qty)
GOLDEN_DC = [
    ("Cy", "Fox", "10001", "USA", "2021-01-05", "10.00", 7),
    ("Ann", "Lee", "75001", "France", "2021-01-08", "6.50", 10),
    ("Ann", "Lee", "75001", "France", "2021-01-10", "5.01", 1),
    ("Bo", "Kim", "10115", "Germany", "2021-01-05", "2.00", 1),
]

GOLDEN_RATES = [("2020-11-27", "1.2000"), ("2020-12-31", "1.2500"), ("2021-01-04", "1.6000")]


def identity(name: str, zip_code: str) -> str:
    return "".join(ch for ch in (name + zip_code).lower() if ch.isalnum())


def golden_sources(spark: SparkSession) -> SalesSources:
    addresses = []
    for key, (aid, ch, name, first, last, zip_code, country) in GOLDEN_ADDRESSES.items():
        full = name if name is not None else " ".join(p for p in (first, last) if p)
        addresses.append((aid, ch, name, first, last, zip_code, country, identity(full, zip_code)))
    orders, lines = [], []
    for i, (ch, sale, addr, day, cur, total, postage, items) in enumerate(GOLDEN_ORDERS):
        sold = at_noon(day)
        orders.append((100 + i, ch, sale, GOLDEN_ADDRESSES[addr][0], sold, D(total),
                       D(postage) if postage else None, cur, sold + dt.timedelta(days=1)))
        for price, qty in items:
            lines.append((1000 + len(lines), ch, 5000 + len(lines), sale, D(price), qty))
    dc = [(7000 + i, first, last, zip_code, country, identity(f"{first} {last}", zip_code), D(price), "EUR", qty,
           at_noon(day)) for i, (first, last, zip_code, country, day, price, qty) in enumerate(GOLDEN_DC)]
    rates = [(dt.date.fromisoformat(d), D(r)) for d, r in GOLDEN_RATES]
    return build_sources(spark, addresses, orders, lines, dc, rates)
