"""What late headers and lines change about the sales they belong to, batch by batch.

A sale counts through its header with the lowest id, and headers may arrive in any
order and more than a year late. Each batch stores what it says about its sales and
looks up what earlier batches said about them. When a lower id arrives, the changes
take back what the old header had said and state what the new one says. A batch that
is processed again after a stop finds the same earlier rows and gives the same changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.streaming.ledger import LatestRows

SALE = ["channel", "sale_id"]


def first_headers_table(location: str) -> LatestRows:
    """The header with the lowest id of every sale."""
    return LatestRows(location, SALE, ["id"], descending=False)


def sale_facts_table(location: str) -> LatestRows:
    """A row for every `item` of a sale, and one without an item for its header with the lowest id."""
    return LatestRows(location, [*SALE, "item"], ["id"], descending=False)


def _with_earlier(table: LatestRows, batch: DataFrame, number: int) -> DataFrame:
    """Store a batch and return its rows with those stored before about the same sales, which are marked `known`."""
    spark = batch.sparkSession
    table.append(batch, number)
    rows, earlier = table.rows_of(spark, number), table.earlier(spark, number)
    fresh = rows.withColumn("known", F.lit(False))
    if earlier is None:
        return fresh
    sales = rows.select(*SALE)  # a semi join keeps a row once, however often its sale comes here
    same = [earlier[c].eqNullSafe(sales[c]) for c in SALE]
    return fresh.unionByName(earlier.join(sales, same, "left_semi").withColumn("known", F.lit(True)))


def header_changes(batch: DataFrame, headers: LatestRows, number: int, columns: Sequence[str]) -> DataFrame:
    """Changes of the valid headers: sale, `columns` and `change`, which is 1 for a new header and -1 for the one it replaces.

    Rows without an id are no headers.
    """
    rows = _with_earlier(headers, batch.where("id IS NOT NULL").select(*SALE, "id", *columns), number)
    header = F.struct("id", *columns)
    lowest = rows.groupBy(*SALE).agg(F.min(header).alias("new"), F.min(F.when(F.col("known"), header)).alias("old"))
    said = F.explode(F.array(F.struct(F.col("new").alias("header"), F.lit(1).alias("change")),
                             F.struct(F.col("old").alias("header"), F.lit(-1).alias("change")))).alias("said")
    return lowest.where("old IS NULL OR new.id < old.id").select(*SALE, said).where("said.header IS NOT NULL").select(
        *SALE, *[F.col("said.header")[c].alias(c) for c in columns], "said.change")


def sale_facts(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Headers (id and sold_at) and lines (the `item` sold) as rows of one stream."""
    nothing = {c: F.lit(None).cast(headers.schema[c].dataType).alias(c) for c in ("id", "sold_at")}
    return headers.where("id IS NOT NULL").select(*SALE, "id", "sold_at", F.lit(None).cast("string").alias("item")).unionByName(
        lines.where("item IS NOT NULL").select(*SALE, *nothing.values(), "item"))


def item_sale_changes(batch: DataFrame, facts: LatestRows, number: int) -> DataFrame:
    """Changes of which items were sold when: sale, `item`, `sold_at` and `change` (1 or -1), from a batch of `sale_facts`.

    Headers and lines may come in any order; whichever is first waits in the stored facts
    for the other, without a time limit. Changes of an item that cancel out change nothing.
    """
    sale = Window.partitionBy(*SALE)
    header = F.when(F.col("id").isNotNull(), F.struct("id", "sold_at"))
    dated = _with_earlier(facts, batch, number).select(
        *SALE, "item", "known", F.min(header).over(sale)["sold_at"].alias("new"),
        F.min(F.when(F.col("known"), header)).over(sale)["sold_at"].alias("old"))
    items = dated.where("item IS NOT NULL").groupBy(*SALE, "item", "new", "old").agg(F.bool_or("known").alias("known"))
    said = F.explode(F.array(F.struct(F.col("new").alias("sold_at"), F.lit(1).alias("change")),
                             F.struct(F.when(F.col("known"), F.col("old")).alias("sold_at"), F.lit(-1).alias("change")))).alias("said")
    return items.select(*SALE, "item", said).select(*SALE, "item", "said.*").where("sold_at IS NOT NULL")
