"""Streams over the late-arriving header feed: a current-state table and running daily totals.

Headers arrive in `fetched_at` order, sometimes more than a year after the
sale, and none may be dropped, so neither stream uses a watermark. Spark's
checkpoint records which input files were processed; a restart resumes after the
last committed batch and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.sources.schemas import SHOP_ORDERS
from salesmart.streaming.ledger import LatestRows, Ledger
from salesmart.streaming.sales import first_headers_table, header_changes

HEADER_KEY = ["channel", "sale_id"]
HEADER_COLUMNS = [f.name for f in SHOP_ORDERS.fields]


def header_feed(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """The header feed as a stream of parquet files, oldest file first."""
    return (spark.readStream.schema(SHOP_ORDERS).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(path))


def header_table(location: str) -> LatestRows:
    """One header per sale: the last fetched, ties to the greatest id."""
    return LatestRows(location, HEADER_KEY, ["fetched_at", "id"])


def start_header_upsert(feed: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Upsert each micro-batch into the keyed target: a newer arrival replaces the stored row.

    A batch appends its own rows; what they replace is left out when the table is read.
    """
    table = header_table(target)
    writer = feed.select(*HEADER_COLUMNS).writeStream.foreachBatch(table.append).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_headers(spark: SparkSession, target: str) -> DataFrame:
    """The current-state header table: one row per (channel, sale_id)."""
    stored = header_table(target).read(spark)
    return spark.createDataFrame([], SHOP_ORDERS) if stored is None else stored.select(*HEADER_COLUMNS)


GROUP = ["channel", "sales_date", "currency"]


def daily_ledger(location: str) -> Ledger:
    """Distinct sales and paid totals per channel, sale date and currency; `priced` counts the sales that have a total."""
    return Ledger(location, GROUP, ["sales", "priced", "total"])


def start_daily_sales(feed: DataFrame, result: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running distinct sales and paid totals per (channel, sale date, currency).

    Each sale counts once, through its header with the lowest id. If that header
    arrives after other copies, the sale leaves the group they had put it in.
    """
    headers, ledger = first_headers_table(f"{result}/headers"), daily_ledger(result)

    def update(batch: DataFrame, number: int) -> None:
        changes = header_changes(batch, headers, number, ["sales_date", "currency", "total"])
        ledger.append(changes.select(
            *GROUP, F.col("change").cast("long").alias("sales"),
            F.when(F.col("total").isNull(), 0).otherwise(F.col("change")).cast("long").alias("priced"),
            (F.col("change") * F.coalesce("total", F.lit(0))).cast("decimal(24,2)").alias("total")), number)

    days = feed.withColumn("sales_date", F.to_date("sold_at"))
    writer = days.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_sales(spark: SparkSession, result: str) -> DataFrame:
    """The running daily totals as of the last complete batch; a total is NULL if no sale of the group has one."""
    found = daily_ledger(result).read(spark)
    if found is None:
        return spark.createDataFrame([], "channel string, sales_date date, currency string, sales long, total_sum decimal(24,2)")
    return found.select(*GROUP, "sales", F.when(F.col("priced") > 0, F.col("total")).alias("total_sum"))
