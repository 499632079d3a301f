"""The star schema: five dimensions and the order fact.

Dimensions are rebuilt in full from staged feeds.  Joins are left joins that
keep every driving row; a driving row pairs with every matching dimension
row, so repeated dimension rows multiply, exactly as SQL does.  Keys are MD5
hashes of natural keys (``contrail.functions.keys``).

Join strategy: all joins are planned as shuffles.  Adaptive execution switches
to a broadcast only when the measured side is small, and splits skewed
partitions (one travel agency books a tenth of all seats).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import (
    customer_type,
    duration_hours,
    nullable_key,
    order_date,
    plane_size_category,
    price_category,
    surrogate_key,
    trip_distance_category,
)
from contrail.operators import staging
from contrail.operators.specs import flatten_model_specs
from contrail.sources.feeds import Feeds

DIM_CUSTOMER_COLUMNS = [
    "customer_key",
    "customer_id",
    "customer_name",
    "email",
    "phone_number",
    "customer_group_type",
    "customer_group_name",
    "registry_number",
    "customer_type",
]
DIM_AEROPLANE_COLUMNS = [
    "aeroplane_key",
    "aeroplane_id",
    "manufacturer",
    "model_name",
    "max_seats",
    "max_weight_kg",
    "max_distance_nm",
    "engine_type",
    "plane_size_category",
]
DIM_LOCATION_COLUMNS = ["location_key", "city", "country", "region", "continent"]
DIM_TRIP_COLUMNS = [
    "trip_key",
    "trip_id",
    "aeroplane_key",
    "origin_location_key",
    "destination_location_key",
    "start_timestamp",
    "end_timestamp",
    "duration_hours",
    "trip_distance_category",
]
DIM_DATE_COLUMNS = ["date_day", "month"]
FACT_KEYS = ("trip_key", "customer_key")
# The ids that the fact's keys were found by; ``fct_orders`` passes them through if asked to keep them.
FACT_IDS = {"trip_key": "_trip_id", "customer_key": "_customer_id"}
FCT_ORDERS_COLUMNS = [
    "order_id",
    "trip_key",
    "customer_key",
    "order_date",
    "seat_no",
    "status",
    "price_eur",
    "num_orders",
    "price_category",
    "_loaded_at",
]

CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2031, 1, 1)


def dim_customer(customers: DataFrame, groups: DataFrame) -> DataFrame:
    """Staged customers with their group's details, a hashed key and a type."""
    g = groups.select("customer_group_id", "customer_group_type", "customer_group_name", "registry_number")
    joined = customers.join(g, "customer_group_id", "left")
    return joined.select(
        surrogate_key("customer_id").alias("customer_key"),
        "customer_id",
        "customer_name",
        "email",
        "phone_number",
        "customer_group_type",
        "customer_group_name",
        "registry_number",
        customer_type("customer_group_type").alias("customer_type"),
    )


def dim_aeroplane(planes: DataFrame, specs: DataFrame) -> DataFrame:
    """Staged planes with model specs matched on maker and model, keyed and banded."""
    s = specs.select(
        F.col("manufacturer").alias("_spec_maker"),
        F.col("airplane_model").alias("_spec_model"),
        "max_seats",
        "max_weight",
        "max_distance",
        "engine_type",
    )
    joined = planes.join(
        s,
        (planes["manufacturer"] == s["_spec_maker"]) & (planes["airplane_model"] == s["_spec_model"]),
        "left",
    )
    return joined.select(
        surrogate_key("airplane_id").alias("aeroplane_key"),
        F.col("airplane_id").alias("aeroplane_id"),
        "manufacturer",
        F.col("airplane_model").alias("model_name"),
        "max_seats",
        F.col("max_weight").alias("max_weight_kg"),
        F.col("max_distance").alias("max_distance_nm"),
        "engine_type",
        plane_size_category("max_seats").alias("plane_size_category"),
    )


def trip_cities(trips: DataFrame) -> DataFrame:
    """Every distinct origin or destination city, NULL included, in one scan."""
    cities = trips.select(F.explode(F.array("origin_city", "destination_city")).alias("city"))
    return cities.distinct()


def dim_location(trips: DataFrame, gazetteer: DataFrame | None = None) -> DataFrame:
    """Every city that trips name, keyed by hash, with geography when known."""
    locations = trip_cities(trips).select(
        surrogate_key("city").alias("location_key"),
        "city",
        F.lit(None).cast("string").alias("country"),
        F.lit(None).cast("string").alias("region"),
        F.lit(None).cast("string").alias("continent"),
    )
    if gazetteer is None:
        return locations
    return enrich_locations(locations, gazetteer)


def enrich_locations(locations: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Fill country, region and continent from a gazetteer unique by city."""
    geo = gazetteer.select(
        F.col("city").alias("_geo_city"),
        F.col("country").alias("_country"),
        F.col("region").alias("_region"),
        F.col("continent").alias("_continent"),
    )
    joined = locations.join(geo, locations["city"] == geo["_geo_city"], "left")
    return joined.select(
        "location_key",
        "city",
        F.coalesce("_country", "country").alias("country"),
        F.coalesce("_region", "region").alias("region"),
        F.coalesce("_continent", "continent").alias("continent"),
    )


def dim_trip(trips: DataFrame, planes: DataFrame) -> DataFrame:
    """Staged trips with plane and location keys, duration and haul band.

    A location key is the hash of the city text, which is exactly the key the
    location dimension gives that city; a NULL city gets a NULL key.  The
    plane key is looked up, so a trip whose plane is unknown gets NULL.
    """
    p = planes.select(F.col("aeroplane_id").alias("_plane_id"), "aeroplane_key")
    joined = trips.join(p, trips["airplane_id"] == p["_plane_id"], "left")
    hours = duration_hours("start_timestamp", "end_timestamp")
    return joined.select(
        surrogate_key("trip_id").alias("trip_key"),
        "trip_id",
        "aeroplane_key",
        nullable_key("origin_city").alias("origin_location_key"),
        nullable_key("destination_city").alias("destination_location_key"),
        "start_timestamp",
        "end_timestamp",
        hours.alias("duration_hours"),
        trip_distance_category(hours).alias("trip_distance_category"),
    )


def dim_date(spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` up to, not including, ``end``, with its month."""
    days = (end - start).days
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(days).select(day.alias("date_day")).select(
        "date_day", F.trunc("date_day", "month").alias("month")
    )


def fct_orders(orders: DataFrame, trips: DataFrame, customers: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per staged order and matching trip and customer dimension rows.

    Foreign keys are looked up, not hashed in place, so an order for an
    unknown trip or customer keeps a NULL key.  No row is dropped.  ``keep``
    passes extra order columns through (used by upserts that must remember the
    landed row).  Keys that are the hash of their id don't travel through the
    joins; they are hashed again from the id that was found.
    """

    def unhashed(key: str, id: str) -> Column:
        return F.when(F.col(key) != surrogate_key(id), F.col(key))

    def found_key(id: str, unhashed: str) -> Column:
        return F.coalesce(F.col(unhashed), nullable_key(id))

    t = trips.select(
        F.col("trip_id").alias("_trip_id"),
        unhashed("trip_key", "trip_id").alias("_trip_key"),
        order_date("start_timestamp").alias("order_date"),
    )
    c = customers.select(
        F.col("customer_id").alias("_customer_id"), unhashed("customer_key", "customer_id").alias("_customer_key")
    )
    with_trip = orders.join(t, orders["trip_id"] == t["_trip_id"], "left")
    joined = with_trip.join(c, with_trip["customer_id"] == c["_customer_id"], "left")
    return joined.select(
        "order_id",
        found_key("_trip_id", "_trip_key").alias("trip_key"),
        found_key("_customer_id", "_customer_key").alias("customer_key"),
        "order_date",
        "seat_no",
        "status",
        "price_eur",
        F.lit(1).alias("num_orders"),
        price_category("price_eur").alias("price_category"),
        "_loaded_at",
        *keep,
    )


@dataclass(frozen=True)
class Star:
    """The staged feeds and the lazily built star of one landing root."""

    spark: SparkSession
    feeds: Feeds

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Star":
        return cls(spark, Feeds.load(spark, root))

    # staging
    @property
    def stage_customer(self) -> DataFrame:
        return staging.stage_customer(self.feeds.customers)

    @property
    def stage_customer_group(self) -> DataFrame:
        return staging.stage_customer_group(self.feeds.groups)

    @property
    def stage_aeroplane(self) -> DataFrame:
        return staging.stage_aeroplane(self.feeds.planes)

    @property
    def stage_trip(self) -> DataFrame:
        return staging.stage_trip(self.feeds.trips)

    @property
    def stage_order(self) -> DataFrame:
        return staging.stage_order(self.feeds.orders)

    @cached_property
    def model_lookup(self) -> DataFrame:
        """The flattened model lookup."""
        return flatten_model_specs(self.feeds.model_specs)

    @cached_property
    def gazetteer(self) -> DataFrame:
        """The gazetteer."""
        return self.feeds.gazetteer

    # dimensions and fact
    @cached_property
    def dim_customer(self) -> DataFrame:
        return dim_customer(self.stage_customer, self.stage_customer_group)

    @cached_property
    def dim_aeroplane(self) -> DataFrame:
        return dim_aeroplane(self.stage_aeroplane, self.model_lookup)

    @cached_property
    def dim_location(self) -> DataFrame:
        return dim_location(self.feeds.trips, self.gazetteer)

    @cached_property
    def dim_trip(self) -> DataFrame:
        return dim_trip(self.stage_trip, self.dim_aeroplane)

    @property
    def dim_date(self) -> DataFrame:
        return dim_date(self.spark)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return fct_orders(self.stage_order, self.dim_trip, self.dim_customer)
