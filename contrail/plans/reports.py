"""Report jobs: revenue and activity metrics, order history, routes and the network.

Each job builds the star lazily from the landed feeds; Catalyst prunes every
column and join that a report does not need.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import graph, history, intervals, journeys, staging
from contrail.operators import metrics as M
from contrail.operators.mart import newest_row
from contrail.operators.restatements import monthly_restatements
from contrail.operators.star import Star
from contrail.session import use_utc
from contrail.sources.feeds import Feeds


def _star(spark: SparkSession, root: str) -> Star:
    use_utc(spark)
    return Star.load(spark, root)


def star_tables(star: Star) -> M.StarTables:
    """The star for slicing, with the staged orders so that slices sum orders before joining."""
    return M.StarTables(
        fct_orders=star.fct_orders,
        dim_trip=star.dim_trip,
        dim_customer=star.dim_customer,
        dim_aeroplane=star.dim_aeroplane,
        dim_location=star.dim_location,
        stage_order=star.stage_order,
    )


def _tables(spark: SparkSession, root: str) -> M.StarTables:
    return star_tables(_star(spark, root))


# --- revenue and activity -----------------------------------------------------------


def revenue_by_origin_country(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of all booked seats by the country of the trip's origin city."""
    return M.revenue_by_country(_tables(spark, root), "origin")


def revenue_by_destination_country(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of all booked seats by the country of the trip's destination city."""
    return M.revenue_by_country(_tables(spark, root), "destination")


def revenue_by_plane_size(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of all booked seats by the size band of the plane flying the trip."""
    return M.revenue_by_plane_size(_tables(spark, root))


def revenue_by_customer_type(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of all booked seats by customer type: the group's type or Individual."""
    return M.revenue_by_customer_type(_tables(spark, root))


def customers_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ordering customers per customer type."""
    return M.customers_by_type(_tables(spark, root))


def orders_by_trip_distance(spark: SparkSession, root: str) -> DataFrame:
    """Seats booked and revenue for short, medium and long haul trips."""
    return M.orders_by_trip_distance(_tables(spark, root))


def orders_by_price_category(spark: SparkSession, root: str) -> DataFrame:
    """Seats booked and revenue by price band."""
    return M.orders_by_price_category(_tables(spark, root))


def orders_by_plane_size(spark: SparkSession, root: str) -> DataFrame:
    """Seats booked and distinct customers per plane size band."""
    return M.orders_by_plane_size(_tables(spark, root))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ordering customers per day, dating each order by its trip's departure."""
    return M.daily_active_users(_tables(spark, root))


def monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ordering customers per calendar month of departure."""
    return M.monthly_active_users(_tables(spark, root))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct ordering customers per departure day, for dashboards at scale."""
    return M.approx_active_users(_tables(spark, root), "order_date")


def approx_monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct ordering customers per departure month."""
    return M.approx_active_users(_tables(spark, root), "month")


# The standing slice published for dashboards: revenue, seats and customers by
# origin continent, plane size band and customer type.
SLICE_MEASURES = ("revenue", "seats", "customers")
SLICE_BY = ("origin_continent", "plane_size_category", "customer_type")


def slice_orders(spark: SparkSession, root: str, measures=SLICE_MEASURES, by=SLICE_BY, where=None) -> DataFrame:
    """Any fact measures by any dimension attributes, joining only the dimensions named."""
    return M.slice_orders(_tables(spark, root), list(measures), list(by), where)


def revenue_by_customer_group(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, seats and distinct customers per customer group account."""
    return M.revenue_by_customer_group(_tables(spark, root))


def revenue_rollup_by_geography(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and seats by origin continent and country, with continent subtotals and a grand total."""
    return M.revenue_rollup_by_geography(_tables(spark, root))


def top_routes_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The twenty city pairs with the most revenue, with seats booked."""
    s = _star(spark, root)
    return M.top_routes_by_revenue(star_tables(s), s.stage_trip, 20)


def weekly_revenue_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per departure week (from Monday) with a four-week trailing mean."""
    return M.weekly_revenue_moving_average(_star(spark, root).fct_orders, 4)


def customer_lifetime_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: distinct orders, seats, revenue and first and last order dates."""
    return M.customer_lifetime_summary(_tables(spark, root))


def monthly_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers grouped by first active month, with how many are active in each later month."""
    return M.monthly_cohort_retention(_star(spark, root).fct_orders)


# --- order history ------------------------------------------------------------------------


def latest_order_status(spark: SparkSession, root: str) -> DataFrame:
    """Every order's newest landed version(s), with its number of distinct versions."""
    return history.latest_order_status(_star(spark, root).feeds.orders)


def current_customers(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's newest landed record(s), under staged column names."""
    return history.current_customers(_star(spark, root).feeds.customers)


def order_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How often orders move from one status to another between successive landed versions."""
    return history.order_status_transitions(_star(spark, root).feeds.orders)


def rescheduled_orders(spark: SparkSession, root: str) -> DataFrame:
    """Booked seats whose trip now departs at another time than was known when the order landed."""
    s = _star(spark, root)
    return history.rescheduled_orders(s.feeds.orders, s.stage_trip)


def cancellation_rate_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Share of current orders that are cancelled, per departure month."""
    s = _star(spark, root)
    return history.cancellation_rate_by_month(history.latest_order_status(s.feeds.orders), s.stage_trip)


def double_booked_seats(spark: SparkSession, root: str) -> DataFrame:
    """Seats on a trip held by two or more different live orders."""
    return history.double_booked_seats(history.latest_order_status(_star(spark, root).feeds.orders))


def seat_load_factor(spark: SparkSession, root: str) -> DataFrame:
    """Per trip: distinct live booked seats against the largest seat capacity of its planes."""
    s = _star(spark, root)
    return history.seat_load_factor(s.feeds.trips, history.latest_order_status(s.feeds.orders), s.dim_aeroplane)


def late_order_loads(spark: SparkSession, root: str) -> DataFrame:
    """Per load day: order rows landed only after their trip had departed, and the longest delay."""
    s = _star(spark, root)
    return history.late_order_loads(s.feeds.orders, s.stage_trip)


def gazetteer_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Trip cities the gazetteer cannot place, with how many trip rows name them."""
    s = _star(spark, root)
    return history.gazetteer_coverage(s.feeds.trips, s.gazetteer)


def approx_route_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile seat price per route, with the exact price count."""
    s = _star(spark, root)
    return history.approx_route_price_quantiles(s.stage_order, s.stage_trip)


# --- network and schedule ------------------------------------------------------------------


def city_network_components(spark: SparkSession, root: str) -> DataFrame:
    """Cities grouped into connected parts of the route network, named by their smallest city."""
    return graph.city_network_components(_star(spark, root).feeds.trips)


def hub_reachability_hops(spark: SparkSession, root: str) -> DataFrame:
    """Fewest trip legs from the busiest departure city to every city it reaches."""
    return graph.hub_reachability_hops(_star(spark, root).feeds.trips)


def earliest_arrivals(spark: SparkSession, root: str, first: str = "2024-01-01", last: str = "2025-12-01") -> DataFrame:
    """How soon someone at the busiest departure city can be in every other city, from the start of each month on."""
    s = _star(spark, root)
    months = F.explode(F.sequence(*(F.lit(day).cast("timestamp") for day in (first, last)), F.expr("INTERVAL 1 MONTH")))
    hub = graph.busiest_origin(s.feeds.trips)
    starts = spark.range(1).select(months.alias("ready_at"), F.lit(hub).cast("string").alias("city"))
    trips = staging.stage_trip(newest_row(s.feeds.trips, "trip_id"))
    return journeys.earliest_arrivals(trips, starts.where(F.col("city").isNotNull()))


def plane_overlapping_trips(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of trips flown by the same plane whose flight times overlap."""
    return intervals.plane_overlapping_trips(_star(spark, root).stage_trip)


def order_feed_hourly_loads(spark: SparkSession, root: str) -> DataFrame:
    """Rows landed per hour of load time (batch form of the streaming count)."""
    orders = _star(spark, root).feeds.orders.where(F.col("_loaded_at").isNotNull())
    return orders.groupBy(F.date_trunc("hour", "_loaded_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_records")
    )


def net_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of live current orders (newest version, Booked or Finished) per departure month."""
    s = _star(spark, root)
    return history.net_revenue_by_month(history.latest_order_status(s.feeds.orders), s.stage_trip)


def stale_fact_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current orders whose trip or customer changed after the order landed, so an incremental fact row is stale."""
    f = _star(spark, root).feeds
    return history.stale_fact_orders(f.orders, f.trips, f.customers)


def restate_monthly_revenue(
    spark: SparkSession, root: str, first: date = date(2024, 2, 1), last: date = date(2025, 7, 1)
) -> DataFrame:
    """Revenue per departure month as known at every month's end, and how it changed after it was first reported."""
    use_utc(spark)
    feeds = Feeds.load(spark, root)
    return monthly_restatements(feeds.orders, feeds.trips, first, last)
