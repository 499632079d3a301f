"""Active users of any period, from one small summary per day.

A day's summary is a HyperLogLog sketch of its ordering customers: about 16 KB, however many they are.  Sketches merge,
so a period's distinct customers come from its days' sketches, and neither old nor new orders are read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**14 registers: a standard error of 0.8%, so an error of 5% lies six deviations away.
SKETCH_BITS = 14


def daily_sketches(activity: DataFrame, day: str = "order_date", user: str = "customer_key") -> DataFrame:
    """One sketch of its users per ``date_day``; rows without a day or user are left out."""
    active = activity.where(F.col(day).isNotNull() & F.col(user).isNotNull())
    return active.groupBy(F.col(day).alias("date_day")).agg(F.hll_sketch_agg(user, SKETCH_BITS).alias("users"))


def active_users(sketches: DataFrame, first: object, last: object) -> DataFrame:
    """The distinct users of the days from ``first`` to ``last``, both included, as one row."""
    days = sketches.where(F.col("date_day").between(F.lit(first), F.lit(last)))
    return days.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users")), F.lit(0)).alias("active_users"))


def rolling_active_users(sketches: DataFrame, periods: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Distinct users of the last days up to each date, from the first to the last day with a sketch.

    A day may have several sketches, for example one for each load.  Dates without activity have a row too.  Each
    sketch goes to the dates whose longest period it lies in, so the work grows with days, not with users.
    """
    longest = max(periods)
    bounds = sketches.agg(F.min("date_day").alias("first"), F.max("date_day").alias("last"))
    dates = bounds.where(F.col("first").isNotNull()).select(
        F.explode(F.sequence("first", "last")).alias("date_day"), F.lit(longest).alias("ago"), F.lit(None).cast("binary").alias("users")
    )
    later = F.explode(F.sequence(F.lit(0), F.lit(longest - 1))).alias("ago")
    last = bounds.select("last")
    reached = (
        sketches.select("date_day", "users", later)
        .select(F.date_add("date_day", F.col("ago")).alias("date_day"), "ago", "users")
        .join(last, F.col("date_day") <= F.col("last"))
        .select("date_day", "ago", "users")
    )
    counts = [
        F.coalesce(
            F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < days, F.col("users")))), F.lit(0)
        ).alias(f"active_{days}_day{'s' * (days > 1)}")
        for days in periods
    ]
    return dates.union(reached).groupBy("date_day").agg(*counts)
