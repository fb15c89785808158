"""Column helpers: labels, keys, conversions, buckets and display formats."""

from salesmart.functions.columns import (
    SIZE_BUCKETS,
    contiguous_size_bucket,
    convert_to_eur,
    days_elapsed,
    display_name,
    exact_ratio,
    format_amount,
    format_percent,
    identity_key,
    is_euro,
    is_whole_amount,
    non_blank,
    percent_of,
    round_half_up,
    shipping_day_label,
    shipping_day_start,
    size_bucket,
    speed_category,
    split_residual,
    tiered_postage,
    whole_days_between,
)

__all__ = [
    "SIZE_BUCKETS",
    "contiguous_size_bucket",
    "convert_to_eur",
    "days_elapsed",
    "display_name",
    "exact_ratio",
    "format_amount",
    "format_percent",
    "identity_key",
    "is_euro",
    "is_whole_amount",
    "non_blank",
    "percent_of",
    "round_half_up",
    "shipping_day_label",
    "shipping_day_start",
    "size_bucket",
    "speed_category",
    "split_residual",
    "tiered_postage",
    "whole_days_between",
]
