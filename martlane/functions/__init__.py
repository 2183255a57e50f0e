"""Column expressions shared by every job. All are built-in Spark expressions,
so they run inside whole-stage code generation with no Python per row."""

from martlane.functions.dates import (
    as_date,
    date_id,
    day_of,
    day_range_filter,
    ts_literal,
    week_start,
)
from martlane.functions.money import parse_amount, amount_is_bad, safe_ratio, to_money_sum
from martlane.functions.urls import page_path, product_id_from_url

__all__ = [
    "as_date",
    "date_id",
    "day_of",
    "day_range_filter",
    "ts_literal",
    "week_start",
    "parse_amount",
    "amount_is_bad",
    "safe_ratio",
    "to_money_sum",
    "page_path",
    "product_id_from_url",
]
