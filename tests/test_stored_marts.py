"""Stored marts, the operational layer, shared copies and stock, on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from fixtures import golden_sources
from salesmart.plans import marts, operational, sharing
from salesmart.plans import warehouse as W
from salesmart.sources.schemas import SHOP_LISTINGS


def _listings(spark, rows):
    """(channel, listing_id, title, item_type, listed, closed) rows."""
    day = lambda d: dt.datetime.fromisoformat(d) if d else None
    return spark.createDataFrame([(i, c, n, t, k, "Towns", D("1.00"), "EUR", day(a), day(b))
                                  for i, (c, n, t, k, a, b) in enumerate(rows)], SHOP_LISTINGS)


def test_the_operational_layer_keeps_postcards_unless_told_otherwise(spark):
    src = golden_sources(spark)
    listings = _listings(spark, [("DE", 5000, "Stamp 1", "STAMP", "2020-01-01", None), ("DE", 5001, "Card 2", "Postcard", "2020-01-01", None),
                                 ("DE", 5002, "Card 3", None, "2020-01-01", None), ("FR", 5001, "Book 4", "book", "2020-01-01", None)])
    size = lambda **kw: operational.operational_tables(src, listings, **kw)["de_sold_listings"].count()
    assert (size(), size(keep=lambda lines, _: lines)) == (4, 5)
    tables = operational.operational_tables(src, listings)
    assert len(tables) == 13 and "postage" in tables["hip_orders"].columns and "postage" not in tables["de_orders"].columns


def test_pseudonyms_follow_the_key_and_the_secret(spark):
    dw = W.sales_warehouse(golden_sources(spark))
    both = dw.select("standard_name").distinct().count()
    one, same, other = (sharing.pseudonymise(dw, s) for s in (b"made-up secret", b"made-up secret", b"another"))
    buyers = lambda df: {r.buyer for r in df.select("buyer").collect()}
    assert len(buyers(one)) == both and buyers(one) == buyers(same) and not buyers(one) & buyers(other)
    assert "made-up" not in one._jdf.queryExecution().toString()
