"""Column expressions shared by the jobs; all of them stay inside the JVM."""

from lakecurate.functions.columns import (
    array_length,
    cents,
    engagement_score,
    exact_sum_2dp,
    from_cents,
    line_total,
    load_stamp,
    normalize_id,
    parse_date,
    parse_timestamp,
    round_half_up,
    safe_ratio,
    starts_with_c,
    threshold_flag,
)

__all__ = [
    "array_length",
    "cents",
    "engagement_score",
    "exact_sum_2dp",
    "from_cents",
    "line_total",
    "load_stamp",
    "normalize_id",
    "parse_date",
    "parse_timestamp",
    "round_half_up",
    "safe_ratio",
    "starts_with_c",
    "threshold_flag",
]
