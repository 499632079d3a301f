"""Business metrics over the star.

Every metric is a preset of ``slice_orders``: measures of the order fact
grouped by attributes of the fact or of the dimensions, joining only the
dimensions the attributes name.  Joins are left joins, so orders with unknown
trips or customers fall into NULL groups and every breakdown adds up to the
fact's total; every matching dimension row counts.

The fact is reduced before any join: it is first aggregated by the join keys
(and, for distinct counts, by the counted key).  Sums distribute over the
join's multiplicity, so the result is exact, and the shuffle in front of each
join carries one row per key instead of one per seat.  This also folds hot
keys (a single account books a tenth of all seats) map-side before any
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REVENUE_TYPE = "decimal(28,2)"


@dataclass(frozen=True)
class StarTables:
    """The star's tables, as produced by ``contrail.operators.star`` or read back from storage.

    With ``stage_order`` given (the staged orders the fact is built from),
    slices are computed without materialising the fact row by row: orders
    are first summed per trip, customer and order-level attribute, and the
    trip and customer dimensions are joined to those sums.
    """

    fct_orders: DataFrame | None
    dim_trip: DataFrame | None = None
    dim_customer: DataFrame | None = None
    dim_aeroplane: DataFrame | None = None
    dim_location: DataFrame | None = None
    stage_order: DataFrame | None = None


# attribute name -> (dimension role, column in that dimension)
ATTRIBUTES: dict[str, tuple[str, str]] = {
    # fact
    "order_date": ("fact", "order_date"),
    "month": ("fact", "month"),
    "week_start": ("fact", "week_start"),
    "status": ("fact", "status"),
    "price_category": ("fact", "price_category"),
    "seat_no": ("fact", "seat_no"),
    "customer_key": ("fact", "customer_key"),
    "trip_key": ("fact", "trip_key"),
    # customer
    "customer_type": ("customer", "customer_type"),
    "customer_group_type": ("customer", "customer_group_type"),
    "customer_group_name": ("customer", "customer_group_name"),
    "registry_number": ("customer", "registry_number"),
    "customer_name": ("customer", "customer_name"),
    # trip
    "trip_distance_category": ("trip", "trip_distance_category"),
    "duration_hours": ("trip", "duration_hours"),
    # plane, through the trip
    "plane_size_category": ("plane", "plane_size_category"),
    "manufacturer": ("plane", "manufacturer"),
    "model_name": ("plane", "model_name"),
    "engine_type": ("plane", "engine_type"),
    # locations, through the trip
    "origin_city": ("origin", "city"),
    "origin_country": ("origin", "country"),
    "origin_region": ("origin", "region"),
    "origin_continent": ("origin", "continent"),
    "destination_city": ("destination", "city"),
    "destination_country": ("destination", "country"),
    "destination_region": ("destination", "region"),
    "destination_continent": ("destination", "continent"),
}

MEASURES = ("revenue", "seats", "customers", "orders")

# Fact attributes that come from the order row itself, not from a dimension.
ORDER_LEVEL = ("status", "price_category", "seat_no")


def reduced_fact(
    star: StarTables,
    order_attrs: Sequence[str],
    keep_order_id: bool,
    keep_trip_key: bool,
    keep_order_date: bool,
    trip_attrs: Sequence[str] = (),
) -> DataFrame:
    """The fact's sums per customer and the attributes a slice needs, built from staged orders.

    Each order meets its trip's multiplicity (how many trip dimension rows
    share its trip id, per needed trip attribute) and is then summed per
    customer id and needed attribute.  That sum is combined map-side, so an
    account holding a third of all orders reaches the customer join as one
    row per task instead of one row per seat.  The customer dimension's
    multiplicity is applied last.  Every sum over the result equals the same
    sum over the row-level fact.  Columns: ``customer_key``, the kept trip
    columns (``trip_key``, ``order_date``, ``trip_attrs``), the order
    attributes, optionally ``order_id``, and the partial sums ``_revenue`` and
    ``_seats``.

    ``trip_attrs`` (trip dimension columns, for undated slices) are attached
    here instead of by a later join on the trip key.  The trip key is a hash
    of the trip id, so the row-level fact pairs each of an order's fact rows
    (one per trip row of its id) with every trip row of that id; a group of
    attributes therefore weighs (trip rows of the id) x (trip rows with those
    attributes).  The sums are then grouped by the attributes, which are few,
    rather than by trip, and no fact-sized join on the trip key follows.
    """
    from contrail.functions import order_date, price_category

    trip_cols = []
    if keep_trip_key:
        trip_cols.append(F.col("trip_key"))
    if keep_order_date:
        trip_cols.append(order_date("start_timestamp").alias("order_date"))
    if trip_attrs:
        if keep_order_date:
            raise ValueError("trip attributes are attached only to undated slices")
        grouped = star.dim_trip.groupBy(F.col("trip_id").alias("_trip_id"), *trip_cols, *trip_attrs).agg(
            F.count(F.lit(1)).alias("_c")
        )
        total = F.sum("_c").over(Window.partitionBy("_trip_id"))
        trips = grouped.select(
            "_trip_id", *(["trip_key"] if keep_trip_key else []), *trip_attrs, (F.col("_c") * total).alias("_n_trip")
        )
    else:
        trips = star.dim_trip.groupBy(F.col("trip_id").alias("_trip_id"), *trip_cols).agg(
            F.count(F.lit(1)).alias("_n_trip")
        )
    orders = star.stage_order
    # Orders without a trip id match no trip; joined, they would all meet in one task.
    booked = orders.where(F.col("trip_id").isNotNull())
    with_trip = booked.join(trips, booked["trip_id"] == trips["_trip_id"], "left").unionByName(
        orders.where(F.col("trip_id").isNull()), allowMissingColumns=True
    )
    n_trip = F.coalesce(F.col("_n_trip"), F.lit(1))
    attrs = {a: (price_category("price_eur") if a == "price_category" else F.col(a)) for a in order_attrs}
    trip_names = (["trip_key"] if keep_trip_key else []) + (["order_date"] if keep_order_date else []) + list(trip_attrs)
    keys = [F.col("customer_id"), *[F.col(t) for t in trip_names], *[c.alias(a) for a, c in attrs.items()]]
    if keep_order_id:
        keys.append(F.col("order_id"))
    per_customer = with_trip.groupBy(*keys).agg(
        F.sum(F.col("price_eur") * n_trip).alias("_rev"), F.sum(n_trip).alias("_n")
    )
    customers = star.dim_customer.groupBy(F.col("customer_id").alias("_customer_id"), "customer_key").agg(
        F.count(F.lit(1)).alias("_n_customer")
    )
    joined = per_customer.join(customers, per_customer["customer_id"] == customers["_customer_id"], "left")
    n_customer = F.coalesce(F.col("_n_customer"), F.lit(1))
    return joined.select(
        "customer_key",
        *trip_names,
        *attrs,
        *(["order_id"] if keep_order_id else []),
        (F.col("_rev") * n_customer).alias("_revenue"),
        (F.col("_n") * n_customer).alias("_seats"),
    )


def _fact_attribute(fact: DataFrame, name: str) -> Column:
    if name == "month":
        return F.trunc("order_date", "month")
    if name == "week_start":
        return F.date_trunc("week", F.col("order_date")).cast("date")
    return F.col(name)


def slice_orders(
    star: StarTables,
    measures: Sequence[str],
    by: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """Fact measures grouped by any attributes; see ``ATTRIBUTES`` and ``MEASURES``.

    ``where`` filters fact rows before anything else and may use any fact
    column; a filtered slice is computed from the row-level fact, since the
    filter may need columns that the pre-join sums do not keep.
    revenue is the sum of prices (NULL ignored), seats the sum of
    ``num_orders``, customers the distinct non-NULL customer keys and orders
    the distinct non-NULL order ids.
    """
    unknown = [m for m in measures if m not in MEASURES] + [b for b in by if b not in ATTRIBUTES]
    if unknown:
        raise ValueError(f"unknown measures or attributes: {unknown}")
    roles = {ATTRIBUTES[b][0] for b in by}
    if roles & {"plane", "origin", "destination"}:
        roles.add("trip")

    fact_attrs = [b for b in by if ATTRIBUTES[b][0] == "fact"]
    trip_cols = sorted({ATTRIBUTES[b][1] for b in by if ATTRIBUTES[b][0] == "trip"})
    link = []
    if "plane" in roles:
        link.append("aeroplane_key")
    if "origin" in roles:
        link.append("origin_location_key")
    if "destination" in roles:
        link.append("destination_location_key")
    factorized = (
        where is None and star.stage_order is not None and star.dim_trip is not None and star.dim_customer is not None
    )
    # trip columns ride on the pre-join sums (undated slices), so no join on the trip key is needed
    trip_in_fact = False
    if factorized:
        order_attrs = [b for b in fact_attrs if b in ORDER_LEVEL]
        dated = any(b in ("order_date", "month", "week_start") for b in fact_attrs)
        trip_in_fact = "trip" in roles and not dated
        fact = reduced_fact(
            star,
            order_attrs,
            keep_order_id="orders" in measures,
            keep_trip_key="trip_key" in fact_attrs or ("trip" in roles and not trip_in_fact),
            keep_order_date=dated,
            trip_attrs=[*trip_cols, *link] if trip_in_fact else (),
        )
        revenue_part, seats_part = F.sum("_revenue"), F.sum("_seats")
    else:
        fact = star.fct_orders
        revenue_part, seats_part = F.sum("price_eur"), F.sum("num_orders")
    if where is not None:
        fact = fact.where(where)

    # 1. reduce the fact to one row per join key and fact-level attribute
    keys: list[Column] = [_fact_attribute(fact, b).alias(b) for b in fact_attrs]
    if trip_in_fact:
        keys.extend(F.col(c) for c in [*trip_cols, *link])
    elif "trip" in roles and "trip_key" not in fact_attrs:
        keys.append(F.col("trip_key"))
    needs_customer_key = "customer" in roles or "customers" in measures
    if needs_customer_key and "customer_key" not in fact_attrs:
        keys.append(F.col("customer_key"))
    if "orders" in measures:
        keys.append(F.col("order_id"))
    parts = [revenue_part.alias("_revenue"), seats_part.cast("bigint").alias("_seats")]
    reduced = fact.groupBy(*keys).agg(*parts)

    # 2. join only the dimensions that the attributes name
    if "customer" in roles:
        cust_cols = sorted({ATTRIBUTES[b][1] for b in by if ATTRIBUTES[b][0] == "customer"})
        c = star.dim_customer.select(F.col("customer_key").alias("_ck"), *cust_cols)
        reduced = reduced.join(c, reduced["customer_key"] == c["_ck"], "left").drop("_ck")
    if "trip" in roles and not trip_in_fact:
        t = star.dim_trip.select(F.col("trip_key").alias("_tk"), *trip_cols, *link)
        reduced = reduced.join(t, reduced["trip_key"] == t["_tk"], "left").drop("_tk")
    if "plane" in roles:
        plane_cols = sorted({ATTRIBUTES[b][1] for b in by if ATTRIBUTES[b][0] == "plane"})
        p = star.dim_aeroplane.select(F.col("aeroplane_key").alias("_ak"), *plane_cols)
        reduced = reduced.join(p, reduced["aeroplane_key"] == p["_ak"], "left").drop("_ak")
    for role in ("origin", "destination"):
        if role in roles:
            cols = [(b, ATTRIBUTES[b][1]) for b in by if ATTRIBUTES[b][0] == role]
            loc = star.dim_location.select(
                F.col("location_key").alias(f"_{role}_lk"), *[F.col(c).alias(b) for b, c in cols]
            )
            reduced = reduced.join(
                loc, reduced[f"{role}_location_key"] == loc[f"_{role}_lk"], "left"
            ).drop(f"_{role}_lk")

    # 3. final aggregation
    aggs = []
    for m in measures:
        if m == "revenue":
            aggs.append(F.sum("_revenue").cast(REVENUE_TYPE).alias("revenue"))
        elif m == "seats":
            aggs.append(F.sum("_seats").cast("bigint").alias("seats"))
        elif m == "customers":
            aggs.append(F.count_distinct("customer_key").alias("customers"))
        elif m == "orders":
            aggs.append(F.count_distinct("order_id").alias("orders"))
    return reduced.groupBy(*by).agg(*aggs)


# --- presets -----------------------------------------------------------------


def revenue_by_country(star: StarTables, role: str = "origin") -> DataFrame:
    """Revenue by the country of the trip's origin or destination city."""
    return slice_orders(star, ["revenue"], [f"{role}_country"]).withColumnRenamed(f"{role}_country", "country")


def revenue_by_plane_size(star: StarTables) -> DataFrame:
    return slice_orders(star, ["revenue"], ["plane_size_category"])


def revenue_by_customer_type(star: StarTables) -> DataFrame:
    return slice_orders(star, ["revenue"], ["customer_type"])


def customers_by_type(star: StarTables) -> DataFrame:
    """Distinct ordering customers per type; orders without a customer are left out.

    Orders without a customer key match no customer row and form the NULL
    type, while a matched customer always has a type; so dropping the NULL
    type leaves out exactly those orders.
    """
    return slice_orders(star, ["customers"], ["customer_type"]).where(F.col("customer_type").isNotNull())


def orders_by_trip_distance(star: StarTables) -> DataFrame:
    return slice_orders(star, ["seats", "revenue"], ["trip_distance_category"])


def orders_by_price_category(star: StarTables) -> DataFrame:
    return slice_orders(star, ["seats", "revenue"], ["price_category"])


def orders_by_plane_size(star: StarTables) -> DataFrame:
    return slice_orders(star, ["seats", "customers"], ["plane_size_category"])


def _active(star: StarTables, period: str) -> DataFrame:
    """Distinct customers per period, over orders with a date and a customer.

    Orders without a customer add no distinct customer, so a period is kept
    when it has a date and at least one customer.
    """
    out = slice_orders(star, ["customers"], [period])
    out = out.where(F.col(period).isNotNull() & (F.col("customers") > 0))
    return out.withColumnRenamed("customers", "active_users")


def daily_active_users(star: StarTables) -> DataFrame:
    """Distinct ordering customers per departure day."""
    return _active(star, "order_date").withColumnRenamed("order_date", "date_day")


def monthly_active_users(star: StarTables) -> DataFrame:
    """Distinct ordering customers per calendar month (not a sum of daily counts)."""
    return _active(star, "month")


def approx_active_users(star: StarTables, period: str = "order_date", rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ordering customers per day or month, with HyperLogLog++.

    The sketch merges map-side, so memory per group is fixed however many
    customers a day has; ``rsd`` 0.01 keeps estimates well within 5%.
    """
    if star.stage_order is not None and star.dim_trip is not None and star.dim_customer is not None:
        source = reduced_fact(star, [], False, keep_trip_key=False, keep_order_date=True)
    else:
        source = star.fct_orders
    fact = source.where(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
    key = _fact_attribute(fact, period).alias(period)
    out = fact.groupBy(key).agg(F.approx_count_distinct("customer_key", rsd).alias("active_users"))
    return out.withColumnRenamed("order_date", "date_day")


def revenue_by_customer_group(star: StarTables) -> DataFrame:
    """Revenue, seats and distinct customers per customer group account."""
    by = ["customer_group_name", "customer_group_type", "registry_number"]
    return slice_orders(star, ["revenue", "seats", "customers"], by)


def revenue_rollup_by_geography(star: StarTables) -> DataFrame:
    """Revenue and seats by origin continent and country, with subtotals and a total.

    The rollup runs on a per-country reduction, so the grouping-set expansion
    touches one row per country, not one per seat.
    """
    base = slice_orders(star, ["revenue", "seats"], ["origin_continent", "origin_country"])
    rolled = base.rollup("origin_continent", "origin_country").agg(
        F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"),
        F.sum("seats").cast("bigint").alias("seats"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "country").when(F.col("_gid") == 1, "continent").otherwise("total")
    return rolled.select(
        level.alias("level"),
        F.col("origin_continent").alias("continent"),
        F.col("origin_country").alias("country"),
        "revenue",
        "seats",
    )


def top_routes_by_revenue(star: StarTables, stage_trip: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` city pairs with the most revenue, with seats.

    Each fact row counts once per staged trip row of its trip.  Orders only
    learn how many rows their customer has, and are then summed per trip, so no
    task sorts them by trip and no key text travels with them.  Ranking is a
    distributed top-k (each task keeps its best ``n``), never a global sort.
    """
    customers = star.dim_customer.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n_customer"))
    n_customer = F.coalesce("_n_customer", F.lit(1))
    reduced = (
        star.stage_order.where(F.col("trip_id").isNotNull())
        .join(customers, "customer_id", "left")
        .groupBy("trip_id")
        .agg(F.sum(F.col("price_eur") * n_customer).alias("_price"), F.sum(n_customer).alias("_n"))
    )
    repeats = star.dim_trip.groupBy("trip_id").agg(F.count(F.lit(1)).alias("_n_trip"))
    trips = stage_trip.where(F.col("origin_city").isNotNull() & F.col("destination_city").isNotNull()).select(
        "trip_id", "origin_city", "destination_city"
    )
    routes = (
        reduced.join(repeats, "trip_id")
        .join(trips, "trip_id")
        .withColumns({"_revenue": F.col("_price") * F.col("_n_trip"), "_seats": F.col("_n") * F.col("_n_trip")})
        .groupBy("origin_city", "destination_city")
        .agg(F.sum("_revenue").cast(REVENUE_TYPE).alias("revenue"), F.sum("_seats").cast("bigint").alias("seats"))
    )
    order = [F.col("revenue").desc_nulls_last(), F.col("origin_city").asc(), F.col("destination_city").asc()]
    top = routes.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "origin_city", "destination_city", "revenue", "seats")


def weekly_revenue_moving_average(fct_orders: DataFrame, weeks: int = 4) -> DataFrame:
    """Revenue per departure week (weeks start on Monday) with a trailing mean.

    Weeks without priced rows get 0.00 revenue.  The window runs over the
    weekly totals, one row per calendar week, so it stays small at any scale.
    """
    dated = fct_orders.where(F.col("order_date").isNotNull())
    week = F.date_trunc("week", F.col("order_date")).cast("date")
    weekly = dated.groupBy(week.alias("week_start")).agg(F.sum("price_eur").alias("_revenue"))
    bounds = weekly.agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    filled = calendar.join(weekly, "week_start", "left").select(
        "week_start", F.coalesce(F.col("_revenue"), F.lit(0)).cast(REVENUE_TYPE).alias("revenue")
    )
    trailing = Window.orderBy("week_start").rowsBetween(-(weeks - 1), 0)
    return filled.select(
        "week_start", "revenue", F.avg(F.col("revenue").cast("double")).over(trailing).alias(f"trailing_{weeks}wk_mean")
    )


def customer_lifetime_summary(star: StarTables) -> DataFrame:
    """Per customer: distinct orders, seats, revenue and first and last order dates.

    Orders are summed per customer id before they meet the customers, so an account with a third of all seats is joined
    as one row. Each order counts once per trip row of its trip id and customer row of its customer id, as in the fact.
    """
    from contrail.functions import order_date

    day = order_date("start_timestamp")
    trips = (
        star.dim_trip.where(F.col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(F.count(F.lit(1)).alias("_n_trip"), F.min(day).alias("_first"), F.max(day).alias("_last"))
    )
    orders = star.stage_order.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "order_id", "trip_id", "price_eur"
    )
    # Orders without a trip id match no trip; joined, they would all meet in one task.
    with_trip = orders.where(F.col("trip_id").isNotNull()).join(trips, "trip_id", "left")
    every = with_trip.unionByName(orders.where(F.col("trip_id").isNull()), allowMissingColumns=True)
    n_trip = F.coalesce("_n_trip", F.lit(1))
    dates = [F.min("_first").alias("_first"), F.max("_last").alias("_last")]
    per_order = every.groupBy("customer_id", "order_id").agg(
        F.sum(n_trip).alias("_seats"), F.sum(F.col("price_eur") * n_trip).alias("_revenue"), *dates
    )
    per_customer = per_order.groupBy("customer_id").agg(
        F.count("order_id").alias("orders"), F.sum("_seats").alias("_seats"), F.sum("_revenue").alias("_revenue"), *dates
    )
    customers = star.dim_customer.groupBy("customer_id", "customer_key").agg(F.count(F.lit(1)).alias("_n_customer"))
    return per_customer.join(customers, "customer_id").select(
        "customer_key",
        "orders",
        (F.col("_seats") * F.col("_n_customer")).cast("bigint").alias("seats"),
        (F.col("_revenue") * F.col("_n_customer")).cast(REVENUE_TYPE).alias("revenue"),
        F.col("_first").alias("first_order_date"),
        F.col("_last").alias("last_order_date"),
    )


def monthly_cohort_retention(fct_orders: DataFrame) -> DataFrame:
    """Customers by first active month, and how many are active in each later month.

    The fact is first reduced to distinct (customer, month) pairs, bounded by
    customers times months, so no customer's seats are carried further.
    """
    active = (
        fct_orders.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_key", F.trunc("order_date", "month").alias("activity_month"))
        .distinct()
    )
    cohorts = active.groupBy("customer_key").agg(F.min("activity_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    counts = (
        active.join(cohorts, "customer_key")
        .groupBy("cohort_month", "activity_month")
        .agg(F.count("*").alias("active_customers"))
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "activity_month",
        F.months_between("activity_month", "cohort_month").cast("int").alias("months_since"),
        "active_customers",
        "cohort_size",
    )
