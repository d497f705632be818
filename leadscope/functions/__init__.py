"""Column expressions shared by the operators (all JVM-side built-ins)."""

from leadscope.functions.columns import (
    digits_only,
    file_hour,
    parse_log_time,
    segment_tokens,
    sigmoid,
    user_id,
    utc_day,
    utc_hour,
)

__all__ = [
    "digits_only",
    "file_hour",
    "parse_log_time",
    "segment_tokens",
    "sigmoid",
    "user_id",
    "utc_day",
    "utc_hour",
]
