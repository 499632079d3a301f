"""Current state from change feeds: newest versions, transitions and seat usage.

Feeds land a new row whenever a record changes, and re-send whole files, so
a record's history is its set of distinct rows.  "Newest" is found with an
aggregate (max load time per id, combined map-side) and a join back on
(id, load time); the join key includes the load time, so even an id with a
great many versions spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import parse_price
from contrail.operators.timelines import last_known

LIVE_STATUSES = ("Booked", "Finished")
ORDER_COLUMNS = ["order_id", "customer_id", "trip_id", "price_eur", "seat_no", "status", "_loaded_at"]


def newest_versions(
    rows: DataFrame, key: str, ts: str = "_loaded_at", count_as: str | None = None, first_as: str | None = None
) -> DataFrame:
    """Distinct rows at each key's newest load time; ties that differ all stay.

    Rows with a NULL key or load time are ignored.  With ``count_as`` the
    number of distinct rows the key has over all load times is added, with
    ``first_as`` its earliest load time.
    """
    distinct = rows.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).distinct()
    aggs = [F.max(ts).alias("_newest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    if first_as:
        aggs.append(F.min(ts).alias(first_as))
    per_key = distinct.groupBy(F.col(key).alias("_key")).agg(*aggs)
    joined = distinct.join(
        per_key, (distinct[key] == per_key["_key"]) & (distinct[ts] == per_key["_newest"]), "inner"
    )
    keep = [*rows.columns, *(c for c in (count_as, first_as) if c)]
    return joined.select(*keep)


def latest_order_status(orders: DataFrame) -> DataFrame:
    """Each order's newest landed version(s), with its number of distinct versions."""
    latest = newest_versions(orders.select(*ORDER_COLUMNS), "order_id", count_as="n_versions")
    return latest.select(
        "order_id",
        "customer_id",
        "trip_id",
        parse_price("price_eur").alias("price_eur"),
        "seat_no",
        "status",
        "_loaded_at",
        F.col("n_versions").cast("bigint"),
    )


def current_customers(customers: DataFrame) -> DataFrame:
    """Each customer's newest landed record(s), under staged column names."""
    latest = newest_versions(customers, "customer_id")
    return latest.select(
        "customer_id",
        F.col("name").alias("customer_name"),
        "customer_group_id",
        "email",
        "phone_number",
        "_loaded_at",
    )


def order_status_transitions(orders: DataFrame) -> DataFrame:
    """Counts of status changes between an order's successive versions.

    Exact repeats collapse first; an order with two different rows at one
    load time has no defined order of versions and is left out.  NULL is a
    status of its own and an unchanged status counts as a transition.

    Versions are paired in two levels so that no order's history has to sit
    in one task: consecutive versions within the same hour come from a
    window over (order, hour); consecutive hours are joined through each
    hour's first and last status, in a window that holds one row per order
    and hour.
    """
    rows = orders.select(*ORDER_COLUMNS).where(
        F.col("order_id").isNotNull() & F.col("_loaded_at").isNotNull()
    ).distinct()
    per_time = rows.groupBy("order_id", "_loaded_at").agg(
        F.count(F.lit(1)).alias("_n"), F.first("status").alias("status")
    )
    ambiguous = per_time.where(F.col("_n") > 1).select("order_id").distinct()
    ordered = per_time.join(ambiguous, "order_id", "left_anti").withColumn(
        "_hour", F.date_trunc("hour", F.col("_loaded_at"))
    )
    within = Window.partitionBy("order_id", "_hour").orderBy("_loaded_at")
    inner = ordered.select(
        F.lag("status").over(within).alias("from_status"),
        F.col("status").alias("to_status"),
        F.lag("_loaded_at").over(within).alias("_prev"),
    ).where(F.col("_prev").isNotNull())
    ends = ordered.groupBy("order_id", "_hour").agg(
        F.min_by("status", "_loaded_at").alias("_first"), F.max_by("status", "_loaded_at").alias("_last")
    )
    across = Window.partitionBy("order_id").orderBy("_hour")
    cross = ends.select(
        F.lag("_last").over(across).alias("from_status"),
        F.col("_first").alias("to_status"),
        F.lag("_hour").over(across).alias("_prev"),
    ).where(F.col("_prev").isNotNull())
    pairs = inner.select("from_status", "to_status").unionByName(cross.select("from_status", "to_status"))
    return pairs.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def rescheduled_orders(orders: DataFrame, stage_trip: DataFrame) -> DataFrame:
    """Booked seats whose trip now departs at another time than was known when the order first landed.

    One row per current order row (see ``newest_versions``) with status exactly ``Booked``.  Orders whose trip had
    no known departure when they landed are left out.  ``shift_minutes`` is negative when the trip leaves earlier.
    """
    latest = newest_versions(orders.select(*ORDER_COLUMNS), "order_id", first_as="_ordered_at")
    booked = latest.where((F.col("status") == "Booked") & F.col("trip_id").isNotNull()).select(
        "order_id", "customer_id", "trip_id", "seat_no", "_ordered_at"
    )
    departures = stage_trip.where(F.col("start_timestamp").isNotNull() & F.col("_loaded_at").isNotNull()).select(
        "trip_id", "_loaded_at", F.col("start_timestamp").alias("booked_departure")
    )
    then = last_known(booked, departures, "trip_id", "_ordered_at", "_loaded_at", "booked_departure")
    now = departures.groupBy("trip_id").agg(
        F.max(F.struct("_loaded_at", "booked_departure"))["booked_departure"].alias("current_departure")
    )
    moved = then.join(now, "trip_id").where(F.col("booked_departure") != F.col("current_departure"))
    return booked.join(moved, ["trip_id", "_ordered_at"]).select(
        "order_id",
        "customer_id",
        "trip_id",
        "seat_no",
        "booked_departure",
        "current_departure",
        F.timestamp_diff("MINUTE", "booked_departure", "current_departure").alias("shift_minutes"),
    )


def trip_departures(stage_trip: DataFrame) -> DataFrame:
    """Earliest known departure per trip (one row per trip)."""
    return (
        stage_trip.where(F.col("trip_id").isNotNull() & F.col("start_timestamp").isNotNull())
        .groupBy("trip_id")
        .agg(F.min("start_timestamp").alias("departure"))
    )


def cancellation_rate_by_month(latest: DataFrame, stage_trip: DataFrame) -> DataFrame:
    """Share of current orders that are cancelled, per departure month."""
    dep = trip_departures(stage_trip)
    dated = latest.join(dep, "trip_id", "inner").select(
        "order_id", "status", F.trunc(F.to_date("departure"), "month").alias("month")
    )
    out = dated.groupBy("month").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct(F.when(F.col("status") == "Cancelled", F.col("order_id"))).alias("cancelled"),
    )
    return out.select("month", "orders", "cancelled", (F.col("cancelled") / F.col("orders")).alias("cancel_rate"))


def live_orders(latest: DataFrame) -> DataFrame:
    return latest.where(F.col("status").isin(*LIVE_STATUSES))


def double_booked_seats(latest: DataFrame) -> DataFrame:
    """Seats on a trip held by two or more different live orders."""
    held = live_orders(latest).where(F.col("trip_id").isNotNull() & F.col("seat_no").isNotNull())
    out = held.groupBy("trip_id", "seat_no").agg(F.count_distinct("order_id").alias("n_orders"))
    return out.where(F.col("n_orders") >= 2)


def seat_load_factor(trips: DataFrame, latest: DataFrame, dim_aeroplane: DataFrame) -> DataFrame:
    """Per trip: distinct live booked seats against the largest capacity of its planes."""
    staged_planes = trips.select("trip_id", F.col("airplane_id").try_cast("bigint").alias("airplane_id"))
    base = trips.select("trip_id").distinct()
    booked = (
        live_orders(latest)
        .where(F.col("seat_no").isNotNull() & F.col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(F.count_distinct("seat_no").alias("booked_seats"))
    )
    capacity = dim_aeroplane.groupBy("aeroplane_id").agg(F.max("max_seats").alias("_cap"))
    trip_capacity = (
        staged_planes.where(F.col("airplane_id").isNotNull())
        .distinct()
        .join(capacity, F.col("airplane_id") == F.col("aeroplane_id"), "inner")
        .groupBy("trip_id")
        .agg(F.max("_cap").alias("max_seats"))
    )
    out = base.join(booked, "trip_id", "left").join(trip_capacity, "trip_id", "left")
    seats = F.coalesce(F.col("booked_seats"), F.lit(0)).cast("bigint")
    factor = F.when(F.col("max_seats").isNotNull() & (F.col("max_seats") != 0), seats / F.col("max_seats"))
    return out.select("trip_id", seats.alias("booked_seats"), F.col("max_seats").cast("int"), factor.alias("load_factor"))


def late_order_loads(orders: DataFrame, stage_trip: DataFrame) -> DataFrame:
    """Per UTC load day: order rows landed after their trip's departure, and the largest delay.

    Rows are first counted per trip and load time, so files landed many times
    over collapse map-side before meeting the departures.
    """
    dep = trip_departures(stage_trip)
    rows = (
        orders.where(F.col("_loaded_at").isNotNull() & F.col("trip_id").isNotNull())
        .groupBy("trip_id", "_loaded_at")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    late = rows.join(dep, "trip_id", "inner").where(F.col("_loaded_at") > F.col("departure"))
    delay = (F.unix_micros("_loaded_at") - F.unix_micros("departure")) / F.lit(3_600_000_000.0)
    return late.groupBy(F.to_date("_loaded_at").alias("load_date")).agg(
        F.sum("_rows").cast("bigint").alias("late_rows"), F.max(delay).alias("max_delay_hours")
    )


def gazetteer_coverage(trips: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Trip cities the gazetteer cannot place, with the trip rows naming them.

    Rows are counted per city before the anti join, so only one row per city
    meets the gazetteer.
    """
    cities = trips.select(F.explode(F.array_distinct(F.array("origin_city", "destination_city"))).alias("city"))

    counted = cities.where(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("trip_rows"))
    geo = gazetteer
    return counted.join(geo.select("city"), "city", "left_anti")


def route_prices(stage_order: DataFrame, stage_trip: DataFrame) -> DataFrame:
    """Non-NULL order prices paired with every staged trip row of their trip, by route."""
    prices = stage_order.where(F.col("price_eur").isNotNull() & F.col("trip_id").isNotNull()).select(
        "trip_id", "price_eur"
    )
    routes = stage_trip.where(F.col("origin_city").isNotNull() & F.col("destination_city").isNotNull()).select(
        F.col("trip_id").alias("_tid"), "origin_city", "destination_city"
    )
    return prices.join(routes, prices["trip_id"] == routes["_tid"], "inner").select(
        "origin_city", "destination_city", "price_eur"
    )


def approx_route_price_quantiles(stage_order: DataFrame, stage_trip: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate median and 90th percentile price per route.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a
    hub route with a third of all prices is summarised map-side and never
    gathered in one task.  The rank error is at most 1/accuracy (0.001 by
    default, ten times inside the 0.01 a dashboard needs), and each summary
    stays small however many prices a route has.
    """
    priced = route_prices(stage_order, stage_trip)
    p = F.col("price_eur").cast("double")
    return priced.groupBy("origin_city", "destination_city").agg(
        F.count(F.lit(1)).alias("n_prices"),
        F.percentile_approx(p, 0.5, accuracy).alias("p50"),
        F.percentile_approx(p, 0.9, accuracy).alias("p90"),
    )


def net_revenue_by_month(latest: DataFrame, stage_trip: DataFrame) -> DataFrame:
    """Revenue of live current orders per departure month.

    Unlike the star's revenue, which counts every landed version and every
    status, this counts each order's current version(s) only, and only when
    the status is exactly Booked or Finished.
    """
    dep = trip_departures(stage_trip)
    live = live_orders(latest).join(dep, "trip_id", "inner")
    month = F.trunc(F.to_date("departure"), "month").alias("month")
    return live.groupBy(month).agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("price_eur").cast("decimal(28,2)").alias("revenue"),
    )


def stale_fact_orders(orders: DataFrame, trips: DataFrame, customers: DataFrame) -> DataFrame:
    """Current orders whose trip or customer record landed a newer version after the order itself.

    An incremental refresh only reacts to an order's own load time, so such
    orders keep the trip or customer details they were built with until the
    fact is rebuilt in full.  One row per order and relation (``trip`` or
    ``customer``): the order's newest load time and the parent's newest load
    time.  Parents are reduced to their newest load time first, one row per
    id, before meeting the orders.
    """
    newest = (
        orders.where(F.col("order_id").isNotNull() & F.col("_loaded_at").isNotNull())
        .groupBy("order_id")
        .agg(F.max("_loaded_at").alias("order_loaded_at"))
    )
    current = orders.join(newest, (orders["order_id"] == newest["order_id"]) & (orders["_loaded_at"] == newest["order_loaded_at"]), "left_semi")
    parts = []
    for relation, col, parent in (("trip", "trip_id", trips), ("customer", "customer_id", customers)):
        parent_newest = (
            parent.where(F.col(col).isNotNull() & F.col("_loaded_at").isNotNull())
            .groupBy(F.col(col).alias("_parent_id"))
            .agg(F.max("_loaded_at").alias("parent_loaded_at"))
        )
        keyed = current.select("order_id", F.col(col).alias("_id"), F.col("_loaded_at").alias("order_loaded_at")).distinct()
        stale = keyed.join(parent_newest, keyed["_id"] == parent_newest["_parent_id"], "inner").where(
            F.col("parent_loaded_at") > F.col("order_loaded_at")
        )
        parts.append(
            stale.select(
                F.lit(relation).alias("relation"), "order_id", F.col("_id").alias("parent_id"), "order_loaded_at", "parent_loaded_at"
            )
        )
    return parts[0].unionByName(parts[1])


__all__ = [
    "approx_route_price_quantiles",
    "cancellation_rate_by_month",
    "current_customers",
    "double_booked_seats",
    "gazetteer_coverage",
    "late_order_loads",
    "latest_order_status",
    "net_revenue_by_month",
    "newest_versions",
    "order_status_transitions",
    "rescheduled_orders",
    "route_prices",
    "seat_load_factor",
    "stale_fact_orders",
    "trip_departures",
]
