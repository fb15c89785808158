"""Keep stock in step across channels: which listings are still open although their item has been sold.

Order headers and item lines are streams, and either may arrive long before the other.
Which items were sold when is kept as a ledger of changes; the listings are read as they
are at the moment of the report, so closing a listing takes it off the report at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.plans.stock import ITEM, listed_items, sold_but_listed
from salesmart.sources.schemas import SHOP_LINES
from salesmart.sources.versions import own_version
from salesmart.streaming.ledger import Ledger
from salesmart.streaming.sales import SALE, item_sale_changes, sale_facts, sale_facts_table


def line_feed(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """The item lines as a stream of parquet files, oldest file first."""
    return (spark.readStream.schema(SHOP_LINES).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(path))


def sold_items_ledger(location: str) -> Ledger:
    return Ledger(location, [*ITEM, *SALE, "sold_at"], ["sales"])


def start_stock_sync(headers: DataFrame, lines: DataFrame, listings: DataFrame, sold_items: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Keep `sold_items` current: which items were sold in which sale, and when.

    What the listing numbers stand for is found once, at the start, and stored for all batches.
    """
    spark = listings.sparkSession
    # The number has digits only, so the first blank ends it.
    items = listed_items(listings).select("channel", "listing_id", F.concat_ws(" ", *ITEM).alias("item"))
    stored_items = own_version(spark, f"{sold_items}/items")
    items.write.parquet(stored_items)
    sold = lines.where("qty > 0").join(spark.read.schema(items.schema).parquet(stored_items), ["channel", "listing_id"])
    facts, ledger = sale_facts_table(f"{sold_items}/facts"), sold_items_ledger(sold_items)

    def update(batch: DataFrame, number: int) -> None:
        ledger.append(item_sale_changes(batch, facts, number).select(
            F.substring_index("item", " ", 1).alias("number"), F.expr("substring(item, instr(item, ' ') + 1)").alias("description"),
            *SALE, "sold_at", F.col("change").cast("long").alias("sales")), number)

    writer = sale_facts(headers, sold).writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def listings_to_close(spark: SparkSession, sold_items: str, listings: DataFrame) -> DataFrame:
    """Open listings whose item has been sold, as of the last complete batch."""
    sales = sold_items_ledger(sold_items).read(spark)
    if sales is None:
        sales = spark.createDataFrame([], "number string, description string, channel string, sale_id long, sold_at timestamp_ntz")
    return sold_but_listed(listings, sales)
