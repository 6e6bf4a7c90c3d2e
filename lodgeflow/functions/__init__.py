"""Column expressions shared by the jobs (all JVM-side built-ins)."""

from lodgeflow.functions.exact import (
    date_key,
    month_start,
    null_safe_differs,
    rounded_mean_2dp,
    rounded_ratio,
    title_case,
)

__all__ = [
    "date_key",
    "month_start",
    "null_safe_differs",
    "rounded_mean_2dp",
    "rounded_ratio",
    "title_case",
]
