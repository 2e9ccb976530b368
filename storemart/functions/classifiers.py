"""Business classifiers: Column in, label Column out.

Rules are evaluated in order and the first match wins.  A comparison with
NULL is not a match, so NULL inputs fall through to the final branch unless
a rule tests for NULL explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_type(unit_price: Column | str, list_price: Column | str) -> Column:
    """'discounted' below list price, 'full_price' at it, else 'premium'."""
    u, p = _col(unit_price), _col(list_price)
    return (F.when(u < p, "discounted")
            .when(u == p, "full_price")
            .otherwise("premium"))


def customer_segment(orders: Column | str) -> Column:
    """'prospect' for no orders, 'new' for one, 'returning' for 2-3, else 'loyal'."""
    n = _col(orders)
    return (F.when(n.isNull() | (n == 0), "prospect")
            .when(n == 1, "new")
            .when(n.between(2, 3), "returning")
            .otherwise("loyal"))


def revenue_tier(revenue: Column | str) -> Column:
    """'high' from 2000, 'medium' from 500, 'low' above 0, else 'none'."""
    r = _col(revenue)
    return (F.when(r >= 2000, "high")
            .when(r >= 500, "medium")
            .when(r > 0, "low")
            .otherwise("none"))


def stock_status(available: Column | str) -> Column:
    """'out_of_stock' at 0 (or unknown), 'low_stock' below 10, else 'in_stock'."""
    a = F.coalesce(_col(available), F.lit(0))
    return (F.when(a == 0, "out_of_stock")
            .when(a < 10, "low_stock")
            .otherwise("in_stock"))


def rating_tier(avg_rating: Column | str) -> Column:
    """'excellent' from 4.5, 'good' from 4, 'average' from 3, 'poor' below,
    'no_reviews' when there is no rating."""
    r = _col(avg_rating)
    return (F.when(r >= 4.5, "excellent")
            .when(r >= 4.0, "good")
            .when(r >= 3.0, "average")
            .when(r.isNotNull(), "poor")
            .otherwise("no_reviews"))


def sentiment(rating: Column | str) -> Column:
    """'positive' from 4 stars, 'neutral' at 3, otherwise 'negative'."""
    r = _col(rating)
    return (F.when(r >= 4, "positive")
            .when(r == 3, "neutral")
            .otherwise("negative"))


def nps_category(rating: Column | str) -> Column:
    """'promoter' at 5 stars, 'passive' at 3 or 4, otherwise 'detractor'."""
    r = _col(rating)
    return (F.when(r == 5, "promoter")
            .when(r.isin(3, 4), "passive")
            .otherwise("detractor"))


def review_depth(body: Column | str) -> Column:
    """'detailed' over 500 characters, 'moderate' over 100, otherwise 'brief'."""
    n = F.length(_col(body))
    return (F.when(n > 500, "detailed")
            .when(n > 100, "moderate")
            .otherwise("brief"))


def is_weekend(day: Column | str) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(_col(day)).isin(1, 7)


# Lifecycle event types in their normal order, with their sequence numbers.
# Cancellations and refunds get negative numbers; any other text gets 0.
EVENT_SEQUENCE = {
    "placed": 1,
    "confirmed": 2,
    "processing": 3,
    "shipped": 4,
    "out_for_delivery": 5,
    "delivered": 6,
    "cancelled": -1,
    "refunded": -2,
}
LIFECYCLE_EVENT_TYPES = tuple(EVENT_SEQUENCE)


def event_sequence(event_type: Column | str) -> Column:
    """Position of a lifecycle event type; exact text match, else 0."""
    t = _col(event_type)
    expr = None
    for name, seq in EVENT_SEQUENCE.items():
        expr = (F.when(t == name, seq) if expr is None else expr.when(t == name, seq))
    return expr.otherwise(0).cast("int")


def is_terminal_negative(event_type: Column | str) -> Column:
    """True for cancelled or refunded; NULL when the type is NULL."""
    return _col(event_type).isin("cancelled", "refunded")


def is_successful_completion(event_type: Column | str) -> Column:
    """True for delivered; NULL when the type is NULL."""
    return _col(event_type) == "delivered"
