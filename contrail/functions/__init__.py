"""Column expressions: surrogate keys, band labels and text parsing.

Each function returns a built-in Spark ``Column``, so it stays inside
whole-stage code generation and Catalyst can see through it.
"""

from contrail.functions.bands import (
    customer_type,
    plane_size_category,
    price_category,
    trip_distance_category,
)
from contrail.functions.keys import nullable_key, surrogate_key
from contrail.functions.parsing import (
    TIMESTAMP_SHAPE,
    duration_hours,
    has_timestamp_shape,
    hours_between,
    order_date,
    parse_price,
    parse_utc_timestamp,
    utc_date,
    whole_number,
)

__all__ = [
    "TIMESTAMP_SHAPE",
    "customer_type",
    "duration_hours",
    "has_timestamp_shape",
    "hours_between",
    "nullable_key",
    "order_date",
    "parse_price",
    "parse_utc_timestamp",
    "plane_size_category",
    "price_category",
    "surrogate_key",
    "trip_distance_category",
    "utc_date",
    "whole_number",
]
