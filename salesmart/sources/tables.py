"""Parquet scans of the source tables with their explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one source table with its declared schema.

    Declaring the schema keeps the read independent of file footers and lets
    Catalyst prune columns and push filters into the parquet reader.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class SalesSources:
    """The raw channel exports the warehouse is built from."""

    orders: DataFrame
    lines: DataFrame
    addresses: DataFrame
    dc_lines: DataFrame
    rates: DataFrame


def load_sales_sources(spark: SparkSession, data_dir: str) -> SalesSources:
    return SalesSources(
        orders=read_table(spark, data_dir, "shop_orders"),
        lines=read_table(spark, data_dir, "shop_lines"),
        addresses=read_table(spark, data_dir, "shop_addresses"),
        dc_lines=read_table(spark, data_dir, "dc_lines"),
        rates=read_table(spark, data_dir, "fx_rates"),
    )
