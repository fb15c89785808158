"""Keep the stored warehouse current while headers and line-channel rows arrive late.

Both feeds are streams; addresses, item lines and rates are read as they
are. What arrives is laid out by warehouse slice (channel and shipping day), and
only the slices that a micro-batch changes are recomputed, from their own folders:

* of a sale, the header with the lowest id counts. The stream keeps it, so
  a header batch states which slices a sale enters and which it leaves;
* a line-channel batch affects its own shipping days. Where it brought a lower
  (name, zip) for a key, the customer is renamed in the other slices.

The affected slices (at most channels x days, a bounded set) are rebuilt with
the batch plan over what has landed in them and replace their rows in
place, in hash buckets of (channel, shipping day). The end state therefore
equals the batch rebuild on the same input, and a replayed batch changes
nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from salesmart.functions import shipping_day_label
from salesmart.operators.customers import customer_dimension
from salesmart.plans import warehouse as W
from salesmart.session import checkpoint_root
from salesmart.sources.schemas import DC_LINES, SHOP_ORDERS
from salesmart.sources.tables import SalesSources
from salesmart.sources.versions import path_exists
from salesmart.streaming.buckets import BUCKET, DEFAULT_BUCKETS, overwrite_buckets, read_buckets, with_bucket
from salesmart.streaming.ledger import Ledger
from salesmart.streaming.sales import SALE, first_headers_table, header_changes

SLICE = ["sales_channel", "shipping_day"]
PERIOD = "period"
HEADER_VALUES = ["header_id", "shipping_address_id", "sold_at", "total", "postage", "currency"]


@dataclass(frozen=True)
class RefreshPaths:
    """Where the refresh keeps its landed input, target table and stream checkpoints."""

    root: str

    @property
    def landed_headers(self) -> str:
        return f"{self.root}/landed/shop_orders"

    @property
    def first_headers(self) -> str:
        return f"{self.root}/landed/first_headers"

    @property
    def landed_dc(self) -> str:
        return f"{self.root}/landed/dc_lines"

    @property
    def target(self) -> str:
        return f"{self.root}/dw_postcards"

    @property
    def header_checkpoint(self) -> str:
        return f"{self.root}/checkpoints/headers"

    @property
    def dc_checkpoint(self) -> str:
        return f"{self.root}/checkpoints/dc_lines"


def header_ledger(paths: RefreshPaths) -> Ledger:
    """The valid header of every sale, in a folder per period."""
    return Ledger(paths.landed_headers, [*SLICE, PERIOD, *SALE, *HEADER_VALUES], ["change"], part_by=PERIOD)


def _with_slice(rows: DataFrame, channel: Column) -> DataFrame:
    """Add the slice of a sale in the warehouse's window, and its period of up to ten weeks, such as `2021-W3`, by which rows are stored."""
    sold = F.to_date("sold_at")
    return rows.where(sold.between(W.WINDOW_START, W.WINDOW_END)).withColumn("sales_channel", channel).withColumn(
        "shipping_day", shipping_day_label(sold)).withColumn(PERIOD, F.substring("shipping_day", 1, 7))


def valid_headers(spark: SparkSession, paths: RefreshPaths, slices: DataFrame, periods: list[str]) -> DataFrame:
    """The headers that count in some slices; only the folders of their `periods` are read.

    They are merged once and stored, since a rebuild needs them for the orders, their lines and their buyers.
    """
    found = header_ledger(paths).read(spark, periods)
    columns = [f for f in SHOP_ORDERS.fields if f.name in W.PRICED_HEADER_COLUMNS]
    if found is None:
        return spark.createDataFrame([], StructType(columns))
    return found.join(slices, SLICE, "left_semi").withColumnRenamed("header_id", "id").select(
        *[f.name for f in columns]).checkpoint(eager=True)


def landed_lines(spark: SparkSession, paths: RefreshPaths, batch: int | None = None) -> DataFrame:
    """Line-channel rows so far, stored by period, or only those of one batch."""
    schema = StructType([*DC_LINES.fields, StructField(PERIOD, StringType())])
    if not path_exists(spark, paths.landed_dc):
        return spark.createDataFrame([], schema)
    folder = paths.landed_dc if batch is None else f"{paths.landed_dc}/batch={batch}"
    return spark.read.schema(schema).option("basePath", paths.landed_dc).parquet(folder).select(*schema.names)


def land_lines(batch: DataFrame, paths: RefreshPaths, epoch_id: int) -> None:
    period = F.substring(shipping_day_label(F.to_date("sold_at")), 1, 7)
    batch.withColumn(PERIOD, period).hint("rebalance", PERIOD).write.mode("overwrite").partitionBy(PERIOD).parquet(
        f"{paths.landed_dc}/batch={epoch_id}")


def stored_warehouse(spark: SparkSession, paths: RefreshPaths) -> DataFrame | None:
    schema = W.WAREHOUSE_SCHEMA
    stored = read_buckets(spark, paths.target, schema)
    if stored is None:
        return None
    return stored.where(F.col("standard_name").isNotNull())


def current_warehouse(spark: SparkSession, paths: RefreshPaths) -> DataFrame:
    """The refreshed warehouse as stored after the last committed batch."""
    stored = stored_warehouse(spark, paths)
    if stored is None:
        return spark.createDataFrame([], W.WAREHOUSE_SCHEMA)
    return stored.select(*W.WAREHOUSE_COLUMNS)


def customer_names(static: SalesSources, dc: DataFrame, keys: DataFrame) -> DataFrame:
    """The display names of some `keys`.

    The rows of a key are merged before the join with `keys`, so the join shuffles no single addresses and lines.
    """
    keys = keys.where(F.col("standard_name").isNotNull()).distinct()
    return customer_dimension(static.addresses, dc).join(keys, "standard_name", "left_semi").select("standard_name", "name")


def _touched_slices(spark: SparkSession, rows: DataFrame) -> DataFrame:
    checkpoint_root(spark)
    # See salesmart.session: the caller's session may lack this setting, and the rebuild unions shared shuffles.
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")
    return rows.select(*SLICE).distinct().checkpoint(eager=True)


def _periods(slices: DataFrame) -> list[str]:
    return [r[0] for r in slices.select(F.substring("shipping_day", 1, 7)).distinct().collect()]


def _replace_slices(spark: SparkSession, paths: RefreshPaths, fresh: DataFrame, slices: DataFrame, touched: DataFrame,
                    customers: DataFrame, buckets: int) -> None:
    """Put `fresh` rows in the place of `slices` in the target.

    The buckets of `slices` and of the `touched` slices are written anew. Their other rows
    stay, under the names that `customers` has for them.
    """
    parts = [r[0] for r in with_bucket(slices.unionByName(touched), SLICE, buckets).select(BUCKET).distinct().collect()]
    if not parts:
        return
    merged = with_bucket(fresh.select(*W.WAREHOUSE_COLUMNS), SLICE, buckets)
    stored = read_buckets(spark, paths.target, W.WAREHOUSE_SCHEMA, parts)
    if stored is not None:
        names = customers.select("standard_name", F.struct("name").alias("now"))
        kept = stored.where(F.col("standard_name").isNotNull()).join(F.broadcast(slices), SLICE, "left_anti").join(names, "standard_name", "left")
        merged = merged.unionByName(kept.withColumn(
            "customer", F.when(F.col("now").isNull(), F.col("customer")).otherwise(F.col("now.name"))).select(*merged.columns))
    # One marker row per touched bucket keeps a bucket folder that became empty from keeping stale rows.
    marker_cols = [F.lit(None).cast(f.dataType).alias(f.name) for f in merged.schema.fields if f.name != BUCKET]
    markers = spark.createDataFrame([(b,) for b in parts], f"{BUCKET} int").select(*marker_cols, BUCKET)
    overwrite_buckets(merged.unionByName(markers), paths.target)


def rebuild_header_slices(spark: SparkSession, paths: RefreshPaths, static: SalesSources, changed: DataFrame,
                          buckets: int = DEFAULT_BUCKETS) -> None:
    """Recompute the slices that `changed` headers enter or leave, and replace them in the target."""
    affected = _touched_slices(spark, changed)
    slices = F.broadcast(affected)
    orders = valid_headers(spark, paths, slices, _periods(affected))
    src = SalesSources(
        orders=orders, lines=static.lines.join(orders.select(*SALE), SALE, "left_semi"),
        addresses=static.addresses, dc_lines=static.dc_lines, rates=static.rates,
    )
    address_keys = static.addresses.select(F.col("address_id").alias("shipping_address_id"), "standard_name")
    keys = orders.select("shipping_address_id").join(address_keys, "shipping_address_id").select("standard_name")
    customers = customer_names(static, landed_lines(spark, paths), keys).checkpoint(eager=True)
    fresh = W.real_orders(W.original_orders(src, tags=[r.tag for r in W.HEADER_CHANNELS]), customers).join(slices, SLICE, "left_semi")
    _replace_slices(spark, paths, fresh, affected, affected.limit(0), customers, buckets)


def rebuild_dc_slices(spark: SparkSession, paths: RefreshPaths, static: SalesSources, batch: DataFrame,
                      buckets: int = DEFAULT_BUCKETS) -> None:
    """Recompute the shipping days of a landed line-channel batch, and rename customers to whom it gave a lower name.

    A new name changes nothing else about an order, so orders of other slices are not computed again.
    """
    own = _touched_slices(spark, _with_slice(batch, F.lit(W.LINE_CHANNEL)))
    dc = landed_lines(spark, paths)
    lines = _with_slice(dc.where(F.col(PERIOD).isin(_periods(own))), F.lit(W.LINE_CHANNEL)).join(
        F.broadcast(own), SLICE, "left_semi").select(*DC_LINES.names)
    buyers = lines.select("standard_name").unionByName(batch.select("standard_name"))
    customers = customer_names(static, dc, buyers).checkpoint(eager=True)
    stored = stored_warehouse(spark, paths)
    renamed = own.limit(0) if stored is None else _touched_slices(spark, stored.join(customers, "standard_name").where(
        ~F.col("customer").eqNullSafe(F.col("name"))))
    _replace_slices(spark, paths, W.dc_real_orders(lines, customers), own, renamed, customers, buckets)


def start_header_refresh(feed: DataFrame, paths: RefreshPaths, static: SalesSources,
                         buckets: int = DEFAULT_BUCKETS) -> StreamingQuery:
    spark = feed.sparkSession
    ledger, first = header_ledger(paths), first_headers_table(paths.first_headers)
    headers = feed.where(F.col("channel").isin([r.tag for r in W.HEADER_CHANNELS])).withColumn("header_id", F.col("id"))

    def refresh(batch: DataFrame, epoch_id: int) -> None:
        ledger.append(_with_slice(header_changes(batch, first, epoch_id, HEADER_VALUES), F.col("channel")), epoch_id)
        changed = ledger.rows_of(spark, epoch_id)
        if changed is not None:
            rebuild_header_slices(spark, paths, static, changed, buckets)

    return (headers.writeStream.foreachBatch(refresh).option("checkpointLocation", paths.header_checkpoint)
            .trigger(availableNow=True).start())


def start_dc_refresh(feed: DataFrame, paths: RefreshPaths, static: SalesSources,
                     buckets: int = DEFAULT_BUCKETS) -> StreamingQuery:
    spark = feed.sparkSession

    def refresh(batch: DataFrame, epoch_id: int) -> None:
        land_lines(batch, paths, epoch_id)
        # Read back, a batch is read by column; as the stream hands it over, each use reads all of it.
        rebuild_dc_slices(spark, paths, static, landed_lines(spark, paths, epoch_id).drop(PERIOD), buckets)

    return (feed.writeStream.foreachBatch(refresh).option("checkpointLocation", paths.dc_checkpoint)
            .trigger(availableNow=True).start())


def refresh_cycle(header_feed: DataFrame, dc_feed: DataFrame, paths: RefreshPaths, static: SalesSources,
                  buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Process everything that has arrived on both feeds, one feed after the other, and return the warehouse.

    The two streams run one after the other so that their slice rewrites never
    race; scheduling this cycle repeatedly keeps the warehouse current.
    """
    spark = header_feed.sparkSession
    start_header_refresh(header_feed, paths, static, buckets).awaitTermination()
    start_dc_refresh(dc_feed, paths, static, buckets).awaitTermination()
    return current_warehouse(spark, paths)
