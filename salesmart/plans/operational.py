"""The operational layer: raw exports narrowed to typed tables, one set per channel.

Reports and the warehouse need few of the exported columns. Items other than
postcards are left out of the sold listings; callers with other stock pass
their own row rule.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.plans import warehouse as W
from salesmart.sources.sinks import overwrite_table
from salesmart.sources.tables import SalesSources

# Which of a channel's sold lines to keep: takes the lines and all listings.
RowRule = Callable[[DataFrame, DataFrame], DataFrame]

ORDER_COLUMNS = ["id", "channel", "sale_id", "shipping_address_id", "sales_date", "total", "postage", "currency"]


def postcards_only(lines: DataFrame, listings: DataFrame) -> DataFrame:
    """Drop lines whose listing is known as something other than a postcard; unknown listings stay."""
    others = listings.where(F.lower("item_type") != "postcard").select("channel", "listing_id").distinct()
    return lines.join(others, ["channel", "listing_id"], "left_anti")


def dated_headers(orders: DataFrame) -> DataFrame:
    """Headers with the date of the sale, without the fetch time."""
    return orders.withColumn("sales_date", F.to_date("sold_at")).select(*ORDER_COLUMNS)


def store_orders_by_channel(orders: DataFrame, prefix: str = "operational_orders") -> DataFrame:
    """Write one table of headers per channel, and one for unknown channels; return all stored rows."""
    headers = dated_headers(orders)
    tags = [r.tag for r in W.HEADER_CHANNELS]
    stored = overwrite_table(headers.where(~F.coalesce(F.col("channel").isin(tags), F.lit(False))), f"{prefix}_other")
    for tag in tags:
        stored = stored.unionByName(overwrite_table(headers.where(F.col("channel") == tag), f"{prefix}_{tag.lower()}"))
    return stored


def operational_tables(src: SalesSources, listings: DataFrame, keep: RowRule = postcards_only) -> dict[str, DataFrame]:
    """The address, order and sold-listing tables of each header channel, and the line-only channel's sales."""
    sold = keep(src.lines, listings).select("id", "channel", "listing_id", "sale_id", "price", "qty")
    tables = {}
    for rule in W.HEADER_CHANNELS:
        own, prefix = F.col("channel") == rule.tag, rule.tag.lower()
        names = ["buyer_firstname", "buyer_lastname"] if rule.tag == "HIP" else ["name"]
        postage = ["postage"] if rule.postage_separate else []
        tables[f"{prefix}_address"] = src.addresses.where(own).select("address_id", "standard_name", "zip", "country", *names)
        tables[f"{prefix}_orders"] = dated_headers(src.orders.where(own)).select(
            "id", "sale_id", "shipping_address_id", "total", "currency", "sales_date", *postage)
        tables[f"{prefix}_sold_listings"] = sold.where(own).drop("channel")
    tables["dc_sales"] = src.dc_lines.withColumn("sales_date", F.to_date("sold_at")).drop("sold_at")
    return tables


def store_operational_layer(tables: dict[str, DataFrame]) -> DataFrame:
    """Write every table, replacing earlier ones, and report its rows and columns."""
    report = []
    for name, rows in tables.items():
        stored = overwrite_table(rows, name)
        report.append((name, stored.count(), sorted(stored.columns)))
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(report, "table_name string, row_count bigint, column_list array<string>")
