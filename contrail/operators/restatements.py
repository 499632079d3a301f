"""Restated revenue: what each departure month was worth, as known at the end of every calendar month.

A late cancellation, a re-sent order or a moved trip changes months that were already reported. A record counts at a
month's end if it was loaded before it; of each order and trip, the newest such record counts. Records are cut to one
per id and month's end, so that no task holds more than one row per calendar month of a busy trip or order.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import order_date, parse_utc_timestamp
from contrail.operators.mart import newest_row
from contrail.operators.staging import stage_order


def known_periods(rows: DataFrame, key: str, first: date, last: date) -> DataFrame:
    """The newest row of each key at every month's end from ``first`` to ``last``, as periods without overlap.

    A row counts from ``known_from`` until before ``known_until``. Rows without a key or load time never count.
    """
    month_end = F.greatest(F.add_months(F.trunc("_loaded_at", "month"), 1), F.lit(first))
    known = rows.where("_loaded_at IS NOT NULL").withColumn("known_from", month_end)
    known = known.where(F.col("known_from") <= F.lit(last))
    newest = newest_row(known, key, within=("known_from",))
    later = F.lead("known_from").over(Window.partitionBy(key).orderBy("known_from"))
    return newest.withColumn("known_until", F.coalesce(later, F.add_months(F.lit(last), 1)))


def departure_months(trips: DataFrame, first: date, last: date) -> DataFrame:
    """The month in which each trip departs, as known over time; NULL until the trip's first record."""
    known = known_periods(trips, "trip_id", first, last).select(
        "trip_id",
        F.trunc(order_date(parse_utc_timestamp("start_timestamp")), "month").alias("month"),
        F.col("known_from").alias("trip_from"),
        F.col("known_until").alias("trip_until"),
    )
    unknown = known.groupBy("trip_id").agg(F.min("trip_from").alias("trip_until")).where(F.col("trip_until") > F.lit(first))
    return known.unionByName(unknown.withColumn("trip_from", F.lit(first)), allowMissingColumns=True)


def monthly_restatements(orders: DataFrame, trips: DataFrame, first: date, last: date) -> DataFrame:
    """Orders and revenue of each departure month at every month's end from ``first`` to ``last`` (first days of months).

    A month appears from the first snapshot at which it had an order; orders whose departure isn't known form the
    month NULL. ``revenue_change`` compares with the snapshot before.
    """
    periods = ["known_from", "known_until"]
    price = F.coalesce("price_eur", F.lit(0))
    cancelled = F.when(F.col("status") == "Cancelled", price).otherwise(0)
    figures = {"orders": F.lit(1), "revenue": price, "cancelled_revenue": cancelled}
    # Summed per trip before the join: a trip with a large share of all orders is a few rows by then.
    sold = (
        stage_order(known_periods(orders, "order_id", first, last), keep=periods)
        .groupBy("trip_id", *periods)
        .agg(*[F.sum(value).alias(name) for name, value in figures.items()])
    )
    # greatest and least skip the NULLs of trips that no record names.
    placed = (
        sold.join(departure_months(trips, first, last), "trip_id", "left")
        .withColumn("begins", F.greatest("known_from", "trip_from"))
        .withColumn("ends", F.least("known_until", "trip_until"))
        .where("begins < ends")
    )
    # Each group of orders is added to its month when it becomes known there, and taken out when it no longer holds.
    steps = F.array(
        F.struct(F.col("begins").alias("at"), F.lit(1).alias("sign")),
        F.struct(F.col("ends").alias("at"), F.lit(-1).alias("sign")),
    )
    changes = (
        placed.select("month", *figures, F.explode(steps).alias("step"))
        .where(F.col("step.at") <= F.lit(last))
        .groupBy("month", F.col("step.at").alias("at"))
        .agg(*[F.sum(F.col(name) * F.col("step.sign")).alias(name) for name in figures])
    )
    # One row per month and snapshot from here on.
    in_order = Window.partitionBy("month").orderBy("at")
    next_change = F.coalesce(F.lead("at").over(in_order), F.add_months(F.lit(last), 1))
    holds = F.sequence("at", F.add_months(next_change, -1), F.expr("INTERVAL 1 MONTH"))
    known = changes.select(
        "month",
        "at",
        holds.alias("snapshots"),
        *[F.sum(name).over(in_order).alias(name) for name in figures],
        F.col("revenue").alias("change"),
    ).withColumn("snapshot", F.explode("snapshots"))
    amount = "decimal(28,2)"
    return known.select(
        "snapshot",
        "month",
        F.col("orders").cast("long").alias("orders"),
        F.col("revenue").cast(amount).alias("revenue"),
        F.col("cancelled_revenue").cast(amount).alias("cancelled_revenue"),
        F.when(F.col("snapshot") == F.col("at"), F.col("change")).otherwise(0).cast(amount).alias("revenue_change"),
    )
