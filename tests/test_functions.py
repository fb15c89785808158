"""Column helpers on literal rows, including NULLs and boundary values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from salesmart import functions as S


def _one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("x")).first().x


def test_shipping_day_labels(spark):
    cases = {
        "2020-11-30": "2020-W49-day_1",  # Monday
        "2020-12-03": "2020-W49-day_1",  # Thursday
        "2020-12-04": "2020-W49-day_2",  # Friday
        "2020-12-06": "2020-W49-day_2",  # Sunday
        "2021-01-02": "2020-W53-day_2",  # New Year weekend stays in the old ISO year
        "2021-01-04": "2021-W01-day_1",
        "2000-01-01": "1999-W52-day_2",
    }
    for day, label in cases.items():
        assert _one(spark, S.shipping_day_label("d"), dt.date.fromisoformat(day), "d date") == label


def test_identity_key(spark):
    df = spark.createDataFrame(
        [("Ann-Lee", "75 001"), ("ÉLODIE  Durand ", "F-31000"), (None, "10115"), ("--", " "), (None, None)],
        "n string, z string")
    got = [r.k for r in df.select(S.identity_key("n", "z").alias("k")).collect()]
    assert got == ["annlee75001", "élodiedurandf31000", "10115", None, None]


def test_display_name(spark):
    df = spark.createDataFrame([("Bo Kim", None, None), (None, "Ann", None), (None, "Ann", "Lee"), (None, None, None)],
                               "n string, f string, l string")
    got = [r.x for r in df.select(S.display_name("n", "f", "l").alias("x")).collect()]
    assert got == ["Bo Kim", "Ann", "Ann Lee", ""]


def test_size_bucket_reproduces_gap_at_six(spark):
    df = spark.createDataFrame([(q,) for q in [1, 2, 5, 6, 7, 10, 11, 0, None]], "q int")
    got = [r.b for r in df.select(S.size_bucket("q").alias("b")).collect()]
    assert got == ["1", "2-5", "2-5", "11+", "6-10", "6-10", "11+", "11+", "11+"]
    got = [r.b for r in df.select(S.contiguous_size_bucket("q").alias("b")).collect()]
    assert got == ["1", "2-5", "2-5", "6-10", "6-10", "6-10", "11+", "other", "other"]


def test_split_residual(spark):
    df = spark.createDataFrame([(D("7.00"), D("7.98")), (D("7.99"), D("5.99")), (None, D("1.00")), (D("3.00"), D("3.00"))],
                               "t decimal(14,2), b decimal(14,2)")
    postage, correction = S.split_residual("t", "b")
    got = [(r.p, r.c) for r in df.select(postage.alias("p"), correction.alias("c")).collect()]
    assert got == [(D("0.00"), D("-0.98")), (D("2.00"), D("0.00")), (None, D("0.00")), (D("0.00"), D("0.00"))]


def test_convert_to_eur(spark):
    df = spark.createDataFrame(
        [(D("2.40"), "USD", D("1.6000")), (D("2.40"), "eur", D("1.6000")), (D("2.40"), None, D("1.6000")),
         (D("2.40"), "GBP", D("1.2000")), (D("2.40"), "USD", D("0.0000")), (D("2.40"), "EUR", None)],
        "a decimal(16,2), c string, r decimal(10,4)")
    got = [r.x for r in df.select(S.convert_to_eur("a", "c", "r").alias("x")).collect()]
    assert got == [D("1.5"), D("2.40"), D("1.5"), D("2"), None, D("2.40")]


def test_formats(spark):
    df = spark.createDataFrame([(D("32.65"),), (D("-0.05"),), (D("1234567.995"),)], "v decimal(20,3)")
    got = [(r.a, r.b) for r in df.select(S.format_amount("v", 1).alias("a"), S.format_percent("v").alias("b")).collect()]
    assert got == [("32.7 EUR", "32.65%"), ("-0.1 EUR", "-0.05%"), ("1234568.0 EUR", "1234568.00%")]


def test_speed_category_and_days(spark):
    df = spark.createDataFrame([(99,), (100,), (None,)], "s int")
    got = [r.c for r in df.select(S.speed_category("s").alias("c")).collect()]
    assert got == ["LOW_SPEED", "HIGH_SPEED", "LOW_SPEED"]
    days = _one(spark, S.days_elapsed("d", dt.date(2022, 1, 1)), dt.date(2000, 1, 1), "d date")
    assert days == (dt.date(2022, 1, 1) - dt.date(2000, 1, 1)).days


def test_whole_days_truncates(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2021, 1, 1, 12), dt.datetime(2021, 1, 3, 11, 59)),
         (dt.datetime(2021, 1, 3, 12), dt.datetime(2021, 1, 1, 13))],
        "a timestamp_ntz, b timestamp_ntz")
    got = [r.d for r in df.select(S.whole_days_between("a", "b").alias("d")).collect()]
    assert got == [1, -1]


def test_non_blank(spark):
    df = spark.createDataFrame([("x",), ("",), (" ",), (None,)], "s string")
    assert [r.k for r in df.select(S.non_blank("s").alias("k")).collect()] == [True, False, True, False]


def test_whole_amount(spark):
    df = spark.createDataFrame([(D("25.00"),), (D("2.99"),), (None,)], "p decimal(14,2)")
    assert [r.k for r in df.select(S.is_whole_amount("p").alias("k")).collect()] == [True, False, None]


def test_shipping_day_start_round_trips_every_date(spark):
    days = spark.range(1).select(F.explode(F.sequence(F.lit("2019-06-01").cast("date"),
                                                      F.lit("2022-02-28").cast("date"))).alias("d"))
    lab = S.shipping_day_label("d")
    start = S.shipping_day_start(lab)
    bad = days.select("d", lab.alias("lab"), start.alias("s")).where(
        (S.shipping_day_label("s") != F.col("lab")) | (F.col("s") > F.col("d"))
        | (F.datediff("d", "s") > 3) | ~F.weekday("s").isin(0, 4))
    assert bad.count() == 0
