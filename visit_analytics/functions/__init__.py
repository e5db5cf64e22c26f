"""Column expressions shared by every operator.

The stored tables keep ratings, times and days as text and money as float, as
the feeds deliver them. These helpers give each raw column one typed reading,
so that every operator agrees on what a valid rating, time or day is.
"""

from visit_analytics.functions.values import (
    amount,
    as_double,
    money_sum,
    money_total,
    mean_of_total,
    parts_as_double,
    rating_mean,
    rating_parts,
    rated_count,
    rating_total,
    day_of,
    first_favourite,
    half_up,
    is_blank,
    rating,
    round2_ratio,
    total_of_parts,
    utc_date,
    visit_time,
    visit_ts,
)

__all__ = [
    "amount",
    "as_double",
    "money_sum",
    "money_total",
    "mean_of_total",
    "parts_as_double",
    "rating_mean",
    "rating_parts",
    "rated_count",
    "rating_total",
    "day_of",
    "first_favourite",
    "half_up",
    "is_blank",
    "rating",
    "round2_ratio",
    "total_of_parts",
    "utc_date",
    "visit_time",
    "visit_ts",
]
