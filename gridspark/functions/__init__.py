"""Column expressions shared by the reports."""

from gridspark.functions.dates import (
    as_date,
    calendar,
    day_key,
    day_keys_between,
    day_start,
    key_of,
    key_to_date,
    on_days,
    ts_literal,
    within_report_window,
)
from gridspark.functions.sizes import format_bytes

__all__ = [
    "as_date",
    "calendar",
    "day_key",
    "day_keys_between",
    "day_start",
    "format_bytes",
    "key_of",
    "key_to_date",
    "on_days",
    "ts_literal",
    "within_report_window",
]
