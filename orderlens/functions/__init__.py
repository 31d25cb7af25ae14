"""Column-level helpers; every one is a built-in Spark expression (no Python UDF)."""

from orderlens.functions.timestamps import (
    ISO_TIME_PATTERN,
    DAY_FIRST_PATTERN,
    parse_iso_time,
    parse_day_first_strict,
    parse_day_first,
    elapsed_days,
    month_start,
)
from orderlens.functions.columns import (
    nan_to_null,
    any_present_flag,
    threshold_label,
    sorted_distinct_concat,
    ordered_concat,
)

__all__ = [
    "ISO_TIME_PATTERN",
    "DAY_FIRST_PATTERN",
    "parse_iso_time",
    "parse_day_first_strict",
    "parse_day_first",
    "elapsed_days",
    "month_start",
    "nan_to_null",
    "any_present_flag",
    "threshold_label",
    "sorted_distinct_concat",
    "ordered_concat",
]
