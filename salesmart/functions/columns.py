"""Column expressions shared by the warehouse, marts and ad-hoc queries.

All helpers build JVM-side expressions, so they stay inside whole-stage
codegen; none of them is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(precision: int = 14, scale: int = 2) -> DecimalType:
    return DecimalType(precision, scale)


def shipping_day_label(date_col: ColumnLike) -> Column:
    """Half-week label of a date: ISO week-year, ISO week and half.

    Monday to Thursday is `day_1`, Friday to Sunday `day_2`; the ISO week-year
    keeps New Year weekends together, e.g. 2021-01-02 is `2020-W53-day_2`.
    """
    d = _col(date_col)
    half = F.when(F.weekday(d) < 4, F.lit("day_1")).otherwise(F.lit("day_2"))
    return F.concat(
        F.extract(F.lit("YEAROFWEEK"), d).cast("string"),
        F.lit("-W"),
        F.lpad(F.weekofyear(d).cast("string"), 2, "0"),
        F.lit("-"),
        half,
    )


def shipping_day_start(label: ColumnLike) -> Column:
    """First date of a half-week label: the Monday (`day_1`) or Friday (`day_2`) of its ISO week."""
    parts = F.split(_col(label), "-")
    year = parts.getItem(0).cast("int")
    week = F.substring(parts.getItem(1), 2, 2).cast("int")
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    week1_monday = F.date_sub(jan4, F.weekday(jan4))
    offset = (week - 1) * 7 + F.when(parts.getItem(2) == "day_2", 4).otherwise(0)
    return F.date_add(week1_monday, offset)


def display_name(name: ColumnLike, first: ColumnLike, last: ColumnLike) -> Column:
    """A buyer's full name: the one-field name, else first and last joined."""
    return F.coalesce(_col(name), F.concat_ws(" ", _col(first), _col(last)))


def identity_key(name: ColumnLike, zip_code: ColumnLike) -> Column:
    """Cross-channel identity key: lower-cased name plus ZIP, letters and digits only.

    Accents are kept; an empty result is NULL.
    """
    raw = F.lower(F.concat(F.coalesce(_col(name), F.lit("")), F.coalesce(_col(zip_code), F.lit(""))))
    key = F.regexp_replace(raw, r"[^\p{L}\p{N}]", "")
    return F.when(key == "", F.lit(None).cast("string")).otherwise(key)


def is_whole_amount(price: ColumnLike) -> Column:
    """True when a price has zero cents, the mark of a bulk lot; NULL stays NULL."""
    p = _col(price)
    return p == F.floor(p)


def split_residual(total: ColumnLike, base_total: ColumnLike) -> tuple[Column, Column]:
    """Split `total - base_total` into (postage_and_tax, correction).

    A negative difference is a discount and becomes the correction; otherwise
    it is postage. A NULL difference gives NULL postage and a zero correction.
    """
    diff = _col(total) - _col(base_total)
    postage = F.when(diff < 0, F.lit(0)).otherwise(diff)
    correction = F.when(diff < 0, diff).otherwise(F.lit(0))
    return postage, correction


def is_euro(currency: ColumnLike) -> Column:
    """True for EUR in any case; NULL and other currencies are not euros."""
    return F.coalesce(F.upper(_col(currency)) == "EUR", F.lit(False))


def convert_to_eur(amount: ColumnLike, currency: ColumnLike, rate: ColumnLike) -> Column:
    """EUR amounts pass unchanged; every other currency, NULL included, is divided by the rate."""
    return F.when(is_euro(currency), _col(amount)).otherwise(F.try_divide(_col(amount), _col(rate)))


def tiered_postage(base_total: ColumnLike, threshold: float = 70, low: float = 2, high: float = 7) -> Column:
    """Estimated fee for line-only orders: `high` above the threshold, else `low`."""
    return F.when(_col(base_total) > threshold, F.lit(high)).otherwise(F.lit(low))


# Order-size buckets as the marts define them. The tests are `< 6` and `> 6`,
# so a quantity of 6 (and 0, NULL, 11 and above) lands in the last bucket.
SIZE_BUCKETS = ("1", "2-5", "6-10", "11+")


def size_bucket(quantity: ColumnLike) -> Column:
    q = _col(quantity)
    return (
        F.when(q == 1, F.lit("1"))
        .when((q > 1) & (q < 6), F.lit("2-5"))
        .when((q > 6) & (q <= 10), F.lit("6-10"))
        .otherwise(F.lit("11+"))
    )


def contiguous_size_bucket(quantity: ColumnLike) -> Column:
    """The intended buckets: 1, 2-5, 6-10, 11+, and `other` for 0, negatives and NULL."""
    q = _col(quantity)
    return (
        F.when(q == 1, F.lit("1"))
        .when(q.between(2, 5), F.lit("2-5"))
        .when(q.between(6, 10), F.lit("6-10"))
        .when(q >= 11, F.lit("11+"))
        .otherwise(F.lit("other"))
    )


def round_half_up(value: ColumnLike, scale: int, precision: int = 38) -> Column:
    """Round a decimal half away from zero to `scale` places."""
    return F.round(_col(value), scale).cast(DecimalType(precision, scale))


def format_amount(value: ColumnLike, scale: int, suffix: str = " EUR") -> Column:
    """Fixed-scale text such as `3.00 EUR`, without thousands separators."""
    return F.concat(round_half_up(value, scale).cast("string"), F.lit(suffix))


def format_percent(value: ColumnLike, scale: int = 2) -> Column:
    """Text such as `12.40%` for a value already multiplied by 100."""
    return format_amount(value, scale, "%")


def exact_ratio(numerator: ColumnLike, denominator: ColumnLike, precision: int = 22) -> Column:
    """Decimal division keeping many places; NULL when the denominator is 0 or NULL.

    Narrowing both sides first leaves Spark room for at least 15 fractional
    digits, so a later half-up rounding sees the exact value. Each side is
    referenced once, so a scalar-subquery denominator is evaluated once.
    """
    n = _col(numerator).cast(DecimalType(precision, 2))
    d = _col(denominator).cast(DecimalType(precision, 2))
    return F.try_divide(n, d)


def percent_of(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """100 * numerator / denominator as an exact decimal; NULL for a zero denominator."""
    return exact_ratio(_col(numerator) * 100, denominator)


def speed_category(speed: ColumnLike, limit: int = 100) -> Column:
    """`LOW_SPEED` below the limit or when unknown, else `HIGH_SPEED`."""
    s = _col(speed)
    return F.when((s < limit) | s.isNull(), F.lit("LOW_SPEED")).otherwise(F.lit("HIGH_SPEED"))


def days_elapsed(date_col: ColumnLike, as_of: dt.date | str | None = None) -> Column:
    """Whole days from a date to `as_of` (default: today)."""
    end = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return F.datediff(end, _col(date_col))


def non_blank(c: ColumnLike) -> Column:
    """Neither NULL nor the empty string; a value of blanks counts as filled."""
    x = _col(c)
    return x.isNotNull() & (x != "")


def whole_days_between(start_ts: ColumnLike, end_ts: ColumnLike) -> Column:
    """Whole days from one timestamp to another, truncated toward zero."""
    micros = F.timestamp_diff("MICROSECOND", _col(start_ts), _col(end_ts))
    return (micros.cast("decimal(20,0)") / F.lit(86_400_000_000)).cast("long")
