"""Streams over headers and lines that arrive late, twice or before their counterpart. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.session import work_dir
from salesmart.sources.schemas import SCHEMAS
from salesmart.sources.tables import SalesSources
from salesmart.streaming import warehouse_refresh as refresh
from salesmart.streaming.dc_lines import dc_feed
from salesmart.streaming.headers import daily_sales, header_feed, start_daily_sales
from salesmart.streaming.sales import first_headers_table, header_changes, item_sale_changes, sale_facts_table
from salesmart.streaming.stock_sync import line_feed, listings_to_close, start_stock_sync


def at(day, hour=12):
    return dt.datetime(2021, 3, day, hour)


def header(id_, sale, day, total="5.00", currency="EUR", channel="DE"):
    return {"id": id_, "channel": channel, "sale_id": sale, "sold_at": at(day), "shipping_address_id": 1, "fetched_at": at(28),
            "total": None if total is None else Decimal(total), "currency": currency}


def table(spark, name, rows):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def arrive(spark, folder, name, rows):
    table(spark, name, rows).coalesce(1).write.mode("append").parquet(folder)


def test_a_sale_moves_when_its_first_header_arrives_late(spark):
    root = work_dir(spark, "moving-sale")
    feed = f"{root}/feed"

    def totals():
        start_daily_sales(header_feed(spark, feed), f"{root}/result", f"{root}/checkpoint").awaitTermination()
        return {(r["channel"], r["sales_date"].day, r["currency"]): (r["sales"], r["total_sum"]) for r in daily_sales(spark, f"{root}/result").collect()}

    arrive(spark, feed, "shop_orders", [header(5, 1, day=2), header(7, 1, day=2, total="9.00"), header(6, 2, day=2, total=None)])
    assert totals() == {("DE", 2, "EUR"): (2, Decimal("5.00"))}
    # Header 3 is the first of sale 1, with another day and currency; a later header of sale 2 changes nothing.
    arrive(spark, feed, "shop_orders", [header(3, 1, day=4, total="4.00", currency=None), header(8, 2, day=9)])
    expected = {("DE", 2, "EUR"): (1, None), ("DE", 4, None): (1, Decimal("4.00"))}
    assert totals() == expected
    assert totals() == expected
    arrive(spark, feed, "shop_orders", [header(2, 2, day=4, currency=None, total="1.00"), header(2, 1, day=1, channel="FR")])
    assert totals() == {("DE", 4, None): (2, Decimal("5.00")), ("FR", 1, "EUR"): (1, Decimal("5.00"))}


def test_stock_is_in_step_whatever_arrives_first(spark):
    root = work_dir(spark, "stock-in-step")
    listing = lambda row, channel, number, title, day, closed=None: {
        "row_id": row, "channel": channel, "listing_id": number, "title": title, "listed_at": at(day), "closed_at": closed}
    listings = table(spark, "shop_listings", [
        listing(1, "DE", 10, "Old Bridge 77", 1), listing(2, "FR", 20, "old  bridge 77", 1), listing(3, "FR", 21, "Old bridge 77", 20),
        listing(4, "US", 30, "Old Bridge 77", 1, closed=at(9)), listing(5, "DE", 11, "Harbour 5", 1), listing(6, "DE", 12, None, 1)])
    line = lambda id_, sale, number, qty=1, channel="DE": {"id": id_, "channel": channel, "sale_id": sale, "listing_id": number, "qty": qty}

    def to_close():
        start_stock_sync(header_feed(spark, f"{root}/headers"), line_feed(spark, f"{root}/lines"), listings, f"{root}/sold",
                         f"{root}/checkpoint").awaitTermination()
        return {r["row_id"]: (r["sales"], r["sold_channels"], r["first_sold_at"].day) for r in listings_to_close(spark, f"{root}/sold", listings).collect()}

    arrive(spark, f"{root}/headers", "shop_orders", [header(5, 1, day=8)])
    arrive(spark, f"{root}/lines", "shop_lines", [line(1, 2, 10), line(2, 3, 11, qty=0)])
    assert to_close() == {}
    # The line of sale 1 and the header of sale 2 arrive after their counterparts.
    arrive(spark, f"{root}/lines", "shop_lines", [line(3, 1, 10), line(4, 1, 10)])
    arrive(spark, f"{root}/headers", "shop_orders", [header(6, 2, day=6), header(9, 3, day=6)])
    assert to_close() == {1: (2, ["DE"], 6), 2: (2, ["DE"], 6)}
    # An earlier header dates sale 2 after the second upload on FR, which is then sold as well.
    arrive(spark, f"{root}/headers", "shop_orders", [header(4, 2, day=22), header(1, 1, day=7, channel="FR")])
    arrive(spark, f"{root}/lines", "shop_lines", [line(5, 1, 20, channel="FR")])
    expected = {1: (3, ["DE", "FR"], 7), 2: (3, ["DE", "FR"], 7), 3: (1, ["DE"], 22)}
    assert to_close() == expected
    assert to_close() == expected


def test_a_batch_processed_again_gives_the_same_changes(spark):
    headers = first_headers_table(work_dir(spark, "first-headers"))
    batch = lambda *rows: table(spark, "shop_orders", rows)
    changes = lambda rows, number: sorted(
        (r["sale_id"], r["total"], r["change"]) for r in header_changes(rows, headers, number, ["total"]).collect())
    assert changes(batch(header(5, 1, day=2), header(6, 1, day=2, total="1.00")), 0) == [(1, Decimal("5.00"), 1)]
    late = batch(header(3, 1, day=2, total="4.00"), header(9, None, day=2, total="7.00"))
    expected = [(1, Decimal("4.00"), 1), (1, Decimal("5.00"), -1), (None, Decimal("7.00"), 1)]
    for _ in range(2):
        found = [(r["sale_id"], r["total"], r["change"]) for r in header_changes(late, headers, 1, ["total"]).collect()]
        assert sorted(found, key=str) == sorted(expected, key=str)
    # A sale without a number is one sale, whose first header is known by now.
    assert changes(batch(header(12, None, day=2)), 2) == []


def test_sales_are_compared_in_bulk(spark):
    root = work_dir(spark, "in-bulk")
    arrive(spark, f"{root}/feed", "shop_orders", [header(5, 1, day=2)])
    query = start_daily_sales(header_feed(spark, f"{root}/feed"), f"{root}/result", f"{root}/checkpoint")
    query.awaitTermination()
    # A state per sale would run Python code once for each of them.
    assert query.lastProgress["numInputRows"] and not query.lastProgress["stateOperators"]


def test_a_late_name_renames_a_customer_without_computing_the_orders_again(spark):
    root = work_dir(spark, "renamed")
    paths = refresh.RefreshPaths(f"{root}/warehouse")
    lines = table(spark, "shop_lines", [{"id": 1, "channel": "DE", "sale_id": 1, "listing_id": 1, "qty": 1, "price": Decimal("5.50")}])
    addresses = table(spark, "shop_addresses", [{"address_id": 1, "channel": "DE", "name": "Zoe", "standard_name": "k", "country": "France"}])
    rates = table(spark, "fx_rates", [{"rate_date": dt.date(2021, 3, 1), "rate": Decimal("1.2")}])
    static = SalesSources(None, lines, addresses, table(spark, "dc_lines", []), rates)
    arrive(spark, f"{root}/headers", "shop_orders", [header(5, 1, day=2, total="5.50")])
    refresh.start_header_refresh(header_feed(spark, f"{root}/headers"), paths, static, buckets=2).awaitTermination()
    orders = lambda: {(r["sales_channel"], r["customer"], r["total"]) for r in refresh.current_warehouse(spark, paths).collect()}
    assert orders() == {("DE", "Zoe", Decimal("5.50"))}
    arrive(spark, f"{root}/dc", "dc_lines", [{"line_id": 1, "sold_at": at(20), "price": Decimal("1.00"), "qty": 1, "buyer_firstname": "Amy",
                                              "buyer_surname": "B", "standard_name": "k", "country": "France"}])
    # Without its lines, the order would be lost if it were computed again.
    without = SalesSources(None, lines.limit(0), addresses, static.dc_lines, rates)
    refresh.start_dc_refresh(dc_feed(spark, f"{root}/dc"), paths, without, buckets=2).awaitTermination()
    assert {(channel, total) for channel, _, total in orders()} == {("DE", Decimal("5.50"))} and "Amy" in next(iter(orders()))[1]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_rebuild_merges_its_headers_once(spark):
    paths = refresh.RefreshPaths(work_dir(spark, "merged-once"))
    changes = [("DE", "2021-W09A", "2021-W0", "DE", sale, id_, 1, at(2), Decimal("5.50"), None, "EUR", change)
               for sale, id_, change in ((1, 5, 1), (1, 5, -1), (1, 3, 1), (None, 9, 1))]
    ledger = refresh.header_ledger(paths)
    ledger.append(spark.createDataFrame(changes, "sales_channel string, shipping_day string, period string, channel string, sale_id long, header_id long,"
                                        "shipping_address_id long, sold_at timestamp_ntz, total decimal(14,2), postage decimal(14,2), currency string, change int"), 0)
    slices = spark.createDataFrame([("DE", "2021-W09A")], "sales_channel string, shipping_day string")
    headers = refresh.valid_headers(spark, paths, slices, ["2021-W0"])
    assert {(r["sale_id"], r["id"]) for r in headers.collect()} == {(1, 3), (None, 9)}
    # Whoever uses them reads the stored rows and doesn't merge the ledger again.
    assert "FileScan" not in plan_of(headers) and "Aggregate" not in plan_of(headers)


def test_names_are_merged_before_they_are_matched(spark):
    address = lambda id_, name, key: {"address_id": id_, "channel": "DE", "name": name, "standard_name": key}
    addresses = table(spark, "shop_addresses", [address(1, "Zoe", "k"), address(2, "Zoe", "k"), address(3, None, "n"), address(4, "Max", None), address(5, "Ida", "other")])
    dc = table(spark, "dc_lines", [{"line_id": i, "sold_at": at(2), "price": Decimal("1.00"), "buyer_firstname": "Amy", "standard_name": key} for i, key in ((1, "k"), (1, "k"), (2, None))])
    keys = spark.createDataFrame([("k",), ("k",), ("n",), (None,), ("unknown",)], "standard_name string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        names = refresh.customer_names(SalesSources(None, None, addresses, dc, None), dc, keys)
        # One shuffle for the merged names and one for the keys, none for the single addresses and lines.
        assert plan_of(names).count("Exchange hashpartitioning") == 2
        assert sorted((r["standard_name"], r["name"]) for r in names.collect()) == [("k", "Amy"), ("n", "")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_a_stored_line_batch_is_read_alone_and_by_column(spark):
    paths = refresh.RefreshPaths(work_dir(spark, "line-batches"))
    lines = table(spark, "dc_lines", [{"line_id": i, "sold_at": at(2), "price": Decimal("1.00"), "standard_name": key} for i, key in ((1, "k"), (1, "k"), (2, None))])
    for number, rows in enumerate((lines.where("line_id = 2"), lines.where("line_id = 1"), lines.limit(0))):
        refresh.land_lines(rows, paths, number)
    keys = [refresh.landed_lines(spark, paths, number).select("standard_name") for number in range(3)]
    assert [[r[0] for r in k.collect()] for k in keys] == [[None], ["k", "k"], []]
    assert "ReadSchema: struct<standard_name:string>" in plan_of(keys[1])


def test_sales_of_a_batch_are_shuffled_once_to_find_earlier_rows(spark):
    facts = sale_facts_table(work_dir(spark, "facts"))
    fact = lambda *rows: spark.createDataFrame(rows, "channel string, sale_id long, id long, sold_at timestamp_ntz, item string")
    assert item_sale_changes(fact(("DE", 1, 5, at(2), None), ("DE", None, 6, at(3), None), ("DE", 2, 7, at(4), None)), facts, 0).collect() == []
    items = [("DE", sale, None, None, item) for sale in (1, None) for item in ("a", "b", "b")]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        changes = item_sale_changes(fact(*items), facts, 1)
        # The batch's sales, the earlier rows, and both together by sale.
        assert plan_of(changes).count("Exchange hashpartitioning") == 3
        found = {(r["sale_id"], r["item"], r["sold_at"].day, r["change"]) for r in changes.collect()}
        assert found == {(1, "a", 2, 1), (1, "b", 2, 1), (None, "a", 3, 1), (None, "b", 3, 1)} and changes.count() == 4
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_items_are_compared_in_bulk(spark):
    root = work_dir(spark, "items-in-bulk")
    arrive(spark, f"{root}/headers", "shop_orders", [header(5, 1, day=8)])
    arrive(spark, f"{root}/lines", "shop_lines", [{"id": 1, "channel": "DE", "sale_id": 1, "listing_id": 10, "qty": 1}])
    listings = table(spark, "shop_listings", [{"row_id": 1, "channel": "DE", "listing_id": 10, "title": "Old Bridge 77", "listed_at": at(1)}])
    query = start_stock_sync(header_feed(spark, f"{root}/headers"), line_feed(spark, f"{root}/lines"), listings, f"{root}/sold", f"{root}/checkpoint")
    query.awaitTermination()
    assert query.lastProgress["numInputRows"] and not query.lastProgress["stateOperators"]
    assert [r["row_id"] for r in listings_to_close(spark, f"{root}/sold", listings).collect()] == [1]


def test_titles_are_parsed_once_for_all_batches(spark):
    root = work_dir(spark, "titles-once")
    for day in (1, 2, 3):
        arrive(spark, f"{root}/headers", "shop_orders", [header(day, day, day=8)])
        arrive(spark, f"{root}/lines", "shop_lines", [{"id": day, "channel": "DE", "sale_id": day, "listing_id": 10, "qty": 1}])
    listings = table(spark, "shop_listings", [{"row_id": 1, "channel": "DE", "listing_id": 10, "title": "Old Bridge 77", "listed_at": at(1)}])
    parsed = spark.sparkContext.accumulator(0)

    def count(title):
        parsed.add(1)
        return title

    counted = listings.withColumn("title", F.udf(count, "string").asNondeterministic()("title"))
    query = start_stock_sync(header_feed(spark, f"{root}/headers"), line_feed(spark, f"{root}/lines"), counted, f"{root}/sold", f"{root}/checkpoint")
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 2 and parsed.value == 1
    assert [r["sales"] for r in listings_to_close(spark, f"{root}/sold", listings).collect()] == [3]
