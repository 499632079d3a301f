"""Band labels.  A NULL input falls to the last band, like a CASE with an ELSE."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plane_size_category(seats: str | Column) -> Column:
    """Seat capacity band: below 20, 100 and 250 seats, then everything else."""
    s = _col(seats)
    return (
        F.when(s < 20, F.lit("Private Jet"))
        .when(s < 100, F.lit("Small Regional"))
        .when(s < 250, F.lit("Medium Haul"))
        .otherwise(F.lit("Large Haul"))
    )


def trip_distance_category(hours: str | Column) -> Column:
    """Haul band from whole flight hours: below 3, below 8, then everything else."""
    h = _col(hours)
    return F.when(h < 3, F.lit("Short Haul")).when(h < 8, F.lit("Medium Haul")).otherwise(F.lit("Long Haul"))


def price_category(price: str | Column) -> Column:
    """Price band in euros: below 500, below 1500, then everything else."""
    p = _col(price)
    return F.when(p < 500, F.lit("Low Cost")).when(p < 1500, F.lit("Standard")).otherwise(F.lit("Premium"))


def customer_type(group_type: str | Column) -> Column:
    """The customer group's type as delivered, or ``Individual`` without one."""
    return F.coalesce(_col(group_type), F.lit("Individual"))
