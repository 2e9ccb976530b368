"""Column expressions shared by the models."""

from storemart.functions.classifiers import (
    EVENT_SEQUENCE,
    LIFECYCLE_EVENT_TYPES,
    customer_segment,
    event_sequence,
    is_successful_completion,
    is_terminal_negative,
    is_weekend,
    nps_category,
    price_type,
    rating_tier,
    review_depth,
    revenue_tier,
    sentiment,
    stock_status,
)
from storemart.functions.macros import (
    cents_to_dollars,
    days_between,
    hours_between,
    mean,
    minutes_between,
    money,
    money_sum,
    month_start,
    ntz_literal,
    safe_divide,
    seconds_between,
)

__all__ = [
    "EVENT_SEQUENCE", "LIFECYCLE_EVENT_TYPES", "cents_to_dollars", "customer_segment",
    "days_between", "event_sequence", "hours_between", "is_successful_completion",
    "is_terminal_negative", "is_weekend", "mean", "minutes_between", "money", "money_sum",
    "month_start", "nps_category", "ntz_literal", "price_type", "rating_tier", "review_depth",
    "revenue_tier", "safe_divide", "seconds_between", "sentiment", "stock_status",
]
