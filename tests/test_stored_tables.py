"""Stored tables survive failed writes, empty results and stopped merges; rate files load strictly."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from salesmart.operators.skew import spread_join
from salesmart.plans import warehouse as W
from salesmart.session import work_dir
from salesmart.sources.rate_files import read_rates_csv
from salesmart.sources.sinks import overwrite_table, replace_partitions
from salesmart.sources.tables import load_sales_sources
from salesmart.sources.versions import next_version
from salesmart.streaming.buckets import BUCKET, overwrite_buckets, read_buckets, with_bucket


def unfinished(writer, path):
    """Write files without the mark of a complete write."""
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)


def test_a_failed_write_leaves_the_old_table(spark):
    place = work_dir(spark, "safe-write")
    overwrite_table(spark.range(3), "safe_write", place)
    failing = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stop"):
        overwrite_table(failing, "safe_write", place)
    assert spark.table("safe_write").count() == 3
    assert overwrite_table(spark.range(5), "safe_write", place).count() == 5


def test_jobs_may_store_the_same_table_at_once(spark):
    place = work_dir(spark, "stored-at-once")
    rows = spark.range(1000).select("id", (F.col("id") % 3).cast("string").alias("part"))
    with ThreadPoolExecutor(4) as pool:
        counts = list(pool.map(lambda _: overwrite_table(rows, "stored_at_once", place, ["part"]).count(), range(4)))
    assert counts == [1000] * 4 and spark.table("stored_at_once").count() == 1000


def test_empty_results_and_emptied_partitions_are_stored(spark):
    place = work_dir(spark, "by-channel")
    rows = spark.createDataFrame([(1, "DE"), (2, "FR")], "id int, channel string")
    assert overwrite_table(rows.limit(0), "by_channel", place, ["channel"]).count() == 0
    overwrite_table(rows, "by_channel", place, ["channel"])
    left = replace_partitions(rows.limit(0), "by_channel", place, "channel", ["DE"])
    assert [tuple(r) for r in left.collect()] == [(2, "FR")]


def test_replacing_a_partition_leaves_the_files_of_others(spark):
    place = work_dir(spark, "one-partition")
    rows = spark.createDataFrame([(1, "DE"), (2, "FR"), (3, "it's")], "id int, channel string")
    overwrite_table(rows, "one_partition", place, ["channel"])
    files = lambda: {f for f in spark.table("one_partition").inputFiles() if "channel=DE" not in f}
    before = files()
    for _ in range(2):
        replace_partitions(spark.createDataFrame([(9, "DE")], rows.schema), "one_partition", place, "channel", ["DE"])
        assert files() == before and {r["id"] for r in spark.table("one_partition").collect()} == {2, 3, 9}
    replace_partitions(spark.createDataFrame([(8, "US"), (7, "it's")], rows.schema), "one_partition", place, "channel", ["US", "it's"])
    assert {r["id"] for r in spark.table("one_partition").collect()} == {2, 7, 8, 9}
    # A full rewrite forgets replaced partitions and those that are gone.
    overwrite_table(rows.where("id = 1"), "one_partition", place, ["channel"])
    assert [tuple(r) for r in spark.table("one_partition").collect()] == [(1, "DE")]


def test_rows_of_a_frequent_key_are_spread(spark):
    rows = spark.range(40_000).select("id", F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 97 == 0, None).otherwise(F.col("id")).alias("k"))
    lookup = spark.range(50_000).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    joined = spread_join(rows, lookup, "k", "id", rows)
    assert joined.count() == rows.where("k IS NOT NULL").count() == joined.where("v = 2 * k").count()
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    old = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        tasks = spread_join(rows, lookup, "k", "id", rows).where("k = 7").groupBy(F.spark_partition_id()).count().collect()
        assert len(tasks) == 8 and max(r["count"] for r in tasks) < 13_334 / 2
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)


def test_a_bucket_write_stopped_midway_loses_nothing(spark):
    place = work_dir(spark, "buckets")
    batch = lambda v, rows=50: with_bucket(spark.range(rows).select(F.col("id").alias("k"), F.lit(v).alias("v")), ["k"], 4)
    overwrite_buckets(batch(1), place)
    unfinished(batch(2).write.partitionBy(BUCKET), next_version(spark, place))
    assert {r["v"] for r in read_buckets(spark, place).collect()} == {1}
    overwrite_buckets(batch(3).where(f"{BUCKET} = 0"), place)
    moved = batch(3).where(f"{BUCKET} = 0").count()
    assert sorted(r["v"] for r in read_buckets(spark, place).collect()) == [1] * (50 - moved) + [3] * moved


@pytest.mark.parametrize("line", ["2021-01-05,", ",1.3", "2021-01-05,xx", "05.01.2021,1.2"])
def test_a_rate_file_with_a_bad_line_does_not_load(spark, line):
    path = work_dir(spark, "rates")
    spark.createDataFrame([("date,rate",), ("2021-01-04,1.2",), (line,)], "value string").coalesce(1).write.text(path)
    with pytest.raises(ValueError, match="valid date and rate"):
        read_rates_csv(spark, path)


def test_orders_of_any_window_have_a_rate(spark, odd_dir):
    src = load_sales_sources(spark, odd_dir)
    later = src.orders.withColumn("sold_at", F.col("sold_at") + F.expr("INTERVAL 365 DAYS"))
    moved = W.original_orders(type(src)(later, src.lines, src.addresses, src.dc_lines, src.rates),
                              start=dt.date(2022, 2, 1), end=dt.date(2022, 10, 1))
    assert moved.count() > 0 and moved.where("rate IS NULL").count() == 0
