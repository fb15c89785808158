"""Readers for the daily exchange-rate files the central bank publishes.

Both readers declare their schema; nothing is inferred. The CSV reader fails
the whole load on a malformed line (FAILFAST), so a bad file never yields a
partial rate table. LF and CRLF line endings both load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from salesmart.sources.schemas import RATE

XML_OBS = StructType([
    StructField("_TIME_PERIOD", StringType(), True),
    StructField("_OBS_VALUE", StringType(), True),
])


def read_rates_csv(spark: SparkSession, path: str) -> DataFrame:
    """Rows `date, rate` from CSV files with a `date,rate` header and ISO dates.

    The whole load fails if any line lacks a date or rate or holds one that does not
    parse. The file is checked before rows are returned, so even a count fails.
    """
    lines = spark.read.schema("date string, rate string").option("header", "true").option("mode", "FAILFAST").csv(path)
    parsed = lines.select(F.expr("try_to_date(trim(date), 'yyyy-MM-dd')").alias("date"),
                          F.expr("trim(rate)").try_cast(RATE).alias("rate"), F.struct("date", "rate").alias("line"))
    bad = parsed.where("date IS NULL OR rate IS NULL").select("line").first()
    if bad is not None:
        raise ValueError(f"{path} holds a line without a valid date and rate: {tuple(bad['line'])}")
    return parsed.select("date", "rate")


def read_rates_xml(spark: SparkSession, path: str, row_tag: str = "Obs") -> DataFrame:
    """Rows `date, rate` from `<Obs TIME_PERIOD=... OBS_VALUE=.../>` elements.

    Elements without an OBS_VALUE give no row; values are parsed strictly, so
    a malformed date or rate fails the read instead of turning into NULL.
    """
    raw = (spark.read.schema(XML_OBS).option("rowTag", row_tag).option("attributePrefix", "_")
           .option("mode", "FAILFAST").xml(path))
    kept = raw.where(F.col("_OBS_VALUE").isNotNull())
    return kept.select(F.to_date("_TIME_PERIOD", "yyyy-MM-dd").alias("date"),
                       F.col("_OBS_VALUE").cast(RATE).alias("rate"))
