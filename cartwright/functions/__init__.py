"""Column expressions shared by the operators: cleaning, money, tiers, dates."""

from cartwright.functions.columns import (
    cents_to_euros,
    clean_lower,
    clean_text,
    clean_upper,
    customer_segment,
    days_between,
    lifetime_value_tier,
    line_total,
    midnight_utc,
    price_tier,
    round_ratio_pct,
    utc_date,
    utc_timestamp_text,
)

__all__ = [
    "cents_to_euros",
    "clean_lower",
    "clean_text",
    "clean_upper",
    "customer_segment",
    "days_between",
    "lifetime_value_tier",
    "line_total",
    "midnight_utc",
    "price_tier",
    "round_ratio_pct",
    "utc_date",
    "utc_timestamp_text",
]
