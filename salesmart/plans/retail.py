"""The four-table retail join: one row per order line with product and customer location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_details(lineitem: DataFrame, orders: DataFrame, part: DataFrame, customer: DataFrame,
                  nation: DataFrame) -> DataFrame:
    """Inner joins line -> order -> customer -> nation and line -> part.

    Lines and orders are the large sides and are shuffled on the order key;
    parts and customers are dimensions joined by key. The nation table has a
    fixed, tiny size and is broadcast; the others are left to the planner,
    which broadcasts only what its statistics show to be small.
    """
    cust = customer.join(F.broadcast(nation), customer.c_nationkey == nation.n_nationkey).select(
        "c_custkey", "n_name")
    orders_ = orders.select("o_orderkey", "o_custkey", "o_orderdate")
    lines = lineitem.select("l_orderkey", "l_partkey", "l_quantity")
    parts = part.select("p_partkey", "p_name", "p_type", "p_retailprice")
    joined = (lines.join(orders_, lines.l_orderkey == orders_.o_orderkey)
              .join(parts, lines.l_partkey == parts.p_partkey)
              .join(cust, orders_.o_custkey == cust.c_custkey))
    return joined.select(
        F.col("o_orderkey").alias("order_number"),
        F.to_date("o_orderdate").alias("order_date"),
        F.col("p_retailprice").alias("price_each"),
        F.col("l_quantity").alias("quantity_ordered"),
        F.col("p_name").alias("product_name"),
        F.col("p_type").alias("product_line"),
        F.col("c_custkey").alias("customer_key"),
        F.col("n_name").alias("country"),
    )
