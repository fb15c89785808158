"""Explicit schemas for every source table; nothing is inferred from data.

Money is `decimal(14,2)`, exchange rates `decimal(10,4)`, and timestamps are
stored without a time zone (`TIMESTAMP_NTZ`).
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(14, 2)
RATE = DecimalType(10, 4)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SHOP_ADDRESSES = _schema(
    ("address_id", LongType()),
    ("channel", StringType()),
    ("name", StringType()),
    ("buyer_firstname", StringType()),
    ("buyer_lastname", StringType()),
    ("zip", StringType()),
    ("country", StringType()),
    ("standard_name", StringType()),
)

SHOP_ORDERS = _schema(
    ("id", LongType()),
    ("channel", StringType()),
    ("sale_id", LongType()),
    ("shipping_address_id", LongType()),
    ("sold_at", TimestampNTZType()),
    ("total", MONEY),
    ("postage", MONEY),
    ("currency", StringType()),
    ("fetched_at", TimestampNTZType()),
)

SHOP_LINES = _schema(
    ("id", LongType()),
    ("channel", StringType()),
    ("listing_id", LongType()),
    ("sale_id", LongType()),
    ("price", MONEY),
    ("qty", IntegerType()),
)

DC_LINES = _schema(
    ("line_id", LongType()),
    ("buyer_firstname", StringType()),
    ("buyer_surname", StringType()),
    ("zip", StringType()),
    ("country", StringType()),
    ("standard_name", StringType()),
    ("price", MONEY),
    ("currency", StringType()),
    ("qty", IntegerType()),
    ("sold_at", TimestampNTZType()),
)

FX_RATES = _schema(("rate_date", DateType()), ("rate", RATE))
GBP_RATES = FX_RATES

SHOP_LISTINGS = _schema(
    ("row_id", LongType()),
    ("channel", StringType()),
    ("listing_id", LongType()),
    ("title", StringType()),
    ("item_type", StringType()),
    ("category", StringType()),
    ("price", MONEY),
    ("currency", StringType()),
    ("listed_at", TimestampNTZType()),
    ("closed_at", TimestampNTZType()),
)

BIRD_STRIKES = _schema(
    ("id", LongType()),
    ("aircraft", StringType()),
    ("airline", StringType()),
    ("state", StringType()),
    ("phase_of_flight", StringType()),
    ("bird_size", StringType()),
    ("flight_date", DateType()),
    ("cost", LongType()),
    ("speed", IntegerType()),
)

STAFF_ROSTER = _schema(
    ("row_no", LongType()),
    ("id", IntegerType()),
    ("emplyee_name", StringType()),
)

# Retail star schema: only the columns the order-detail join reads.
LINEITEM = _schema(
    ("l_orderkey", LongType()),
    ("l_partkey", LongType()),
    ("l_quantity", DoubleType()),
)
ORDERS = _schema(
    ("o_orderkey", LongType()),
    ("o_custkey", LongType()),
    ("o_orderdate", TimestampNTZType()),
)
PART = _schema(
    ("p_partkey", LongType()),
    ("p_name", StringType()),
    ("p_type", StringType()),
    ("p_retailprice", DoubleType()),
)
CUSTOMER = _schema(
    ("c_custkey", LongType()),
    ("c_name", StringType()),
    ("c_nationkey", IntegerType()),
)
NATION = _schema(("n_nationkey", IntegerType()), ("n_name", StringType()))

SCHEMAS: dict[str, StructType] = {
    "shop_addresses": SHOP_ADDRESSES,
    "shop_orders": SHOP_ORDERS,
    "shop_lines": SHOP_LINES,
    "dc_lines": DC_LINES,
    "fx_rates": FX_RATES,
    "gbp_rates": GBP_RATES,
    "shop_listings": SHOP_LISTINGS,
    "bird_strikes": BIRD_STRIKES,
    "staff_roster": STAFF_ROSTER,
    "lineitem": LINEITEM,
    "orders": ORDERS,
    "part": PART,
    "customer": CUSTOMER,
    "nation": NATION,
}
