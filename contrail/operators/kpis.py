"""All KPI tables from one pass over the orders.

Each KPI sums or counts the order fact by one attribute of the trip, the customer or the order.  The fact has one row
per order and matching trip and customer row, and its keys then meet every dimension row with that key again.  These
repeats are counted beforehand as weights of an attribute's values, per trip id and per customer id.  The orders are
summed per trip and customer, meet both lists of weights once, and are summed again for all KPIs together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions import order_date, price_category
from contrail.operators.metrics import REVENUE_TYPE, StarTables


@dataclass(frozen=True)
class Kpi:
    """One KPI table: the attribute it groups by, its column names, and whether the NULL group stays."""

    attribute: str
    group_column: str
    measures: dict[str, str]  # column of the table -> figure
    keep_null: bool = True


KPIS = {
    "revenue_by_origin_country": Kpi("origin_country", "country", {"revenue": "revenue"}),
    "revenue_by_destination_country": Kpi("destination_country", "country", {"revenue": "revenue"}),
    "revenue_by_plane_size": Kpi("plane_size", "plane_size_category", {"revenue": "revenue"}),
    "revenue_by_customer_type": Kpi("customer_type", "customer_type", {"revenue": "revenue"}),
    "customers_by_type": Kpi("customer_type", "customer_type", {"customers": "customers"}, keep_null=False),
    "orders_by_trip_distance": Kpi(
        "trip_distance", "trip_distance_category", {"seats": "seats", "revenue": "revenue"}
    ),
    "orders_by_price_category": Kpi(
        "price_category", "price_category", {"seats": "seats", "revenue": "revenue"}
    ),
    "orders_by_plane_size": Kpi("plane_size", "plane_size_category", {"seats": "seats", "customers": "customers"}),
    "daily_active_users": Kpi("day", "date_day", {"active_users": "customers"}, keep_null=False),
    "monthly_active_users": Kpi("month", "month", {"active_users": "customers"}, keep_null=False),
}
FIGURE_TYPES = {"revenue": REVENUE_TYPE, "seats": "bigint", "customers": "bigint"}
DATES = ("day", "month")
# Attributes whose KPIs count customers.
COUNTED = ("plane_size", "customer_type", *DATES)
TRIP_ATTRIBUTES = ("origin_country", "destination_country", "plane_size", "trip_distance")


def _value(attribute: str | Column, value: str | Column | None, weight: Column | int = 1) -> Column:
    """One value of an attribute, and how many fact rows an order has under it."""
    name = F.lit(attribute) if isinstance(attribute, str) else attribute
    text = F.lit(None) if value is None else F.col(value) if isinstance(value, str) else value
    number = F.lit(weight) if isinstance(weight, int) else weight
    return F.struct(
        name.alias("attribute"), text.cast("string").alias("value"), number.cast("bigint").alias("weight")
    )


def trip_weights(star: StarTables) -> DataFrame:
    """Per trip id: its number of trip rows, and the weights of its values of each trip attribute.

    A trip's list is bounded by the countries, bands and calendar days, however often the trip landed.
    """
    sizes = (
        star.dim_aeroplane.groupBy("aeroplane_key", "plane_size_category")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("aeroplane_key")
        .agg(F.collect_list(_value("plane_size", "plane_size_category", F.col("n"))).alias("_sizes"))
    )
    places = star.dim_location.select("location_key", "country")
    trips = (
        star.dim_trip.join(sizes, "aeroplane_key", "left")
        .join(places.toDF("origin_location_key", "_origin"), "origin_location_key", "left")
        .join(places.toDF("destination_location_key", "_destination"), "destination_location_key", "left")
    )
    day = order_date("start_timestamp")
    values = F.concat(
        F.array(
            _value("origin_country", "_origin"),
            _value("destination_country", "_destination"),
            _value("trip_distance", "trip_distance_category"),
            _value("day", day),
            _value("month", F.trunc(day, "month")),
        ),
        F.coalesce("_sizes", F.array(_value("plane_size", None))),
    )
    each = trips.where(F.col("trip_id").isNotNull()).select("trip_id", F.explode(values).alias("v"))
    summed = each.groupBy("trip_id", "v.attribute", "v.value").agg(F.sum("v.weight").alias("weight"))
    return summed.groupBy("trip_id").agg(
        F.sum(F.when(F.col("attribute") == "day", F.col("weight"))).alias("_trip_rows"),
        F.collect_list(F.struct("attribute", "value", "weight")).alias("_trip_values"),
    )


def customer_weights(star: StarTables) -> DataFrame:
    """Per customer id: its key, its number of customer rows, and the weight of each of its types."""
    types = (
        star.dim_customer.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "customer_key", "customer_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return types.groupBy("customer_id", "customer_key").agg(
        F.sum("n").alias("_customer_rows"),
        F.collect_list(_value("customer_type", "customer_type", F.col("n"))).alias("_customer_values"),
    )


def kpi_figures(star: StarTables) -> DataFrame:
    """Revenue, seats and distinct customers by every attribute that a KPI groups by.

    One row per ``attribute`` and ``value`` (its text).  ``star`` needs the staged orders and the four dimensions.
    Customers are counted only for the attributes whose KPIs need them.
    """
    sums = star.stage_order.groupBy("trip_id", "customer_id", price_category("price_eur").alias("_band")).agg(
        F.sum("price_eur").alias("_revenue"), F.count(F.lit(1)).alias("_seats")
    )
    joined = sums.join(customer_weights(star), "customer_id", "left").join(trip_weights(star), "trip_id", "left")
    trip_rows, customer_rows = F.coalesce("_trip_rows", F.lit(1)), F.coalesce("_customer_rows", F.lit(1))
    fact_rows = trip_rows * customer_rows
    unknown_trip = F.array(*[_value(a, None) for a in TRIP_ATTRIBUTES])

    def weigh(v: Column) -> Column:
        # The fact row carries its own date; other attributes are looked up by key, which meets every row of the id.
        dated = v["attribute"].isin(*DATES)
        return _value(v["attribute"], v["value"], v["weight"] * F.when(dated, customer_rows).otherwise(fact_rows))

    values = F.concat(
        F.transform(F.coalesce("_trip_values", unknown_trip), weigh),
        F.transform(F.coalesce("_customer_values", F.array(_value("customer_type", None))), weigh),
        F.array(_value("price_category", "_band", fact_rows)),
    )
    each = joined.select("customer_key", "_revenue", "_seats", F.explode(values).alias("v"))
    counted = F.when(F.col("v.attribute").isin(*COUNTED), F.col("customer_key"))
    return (
        each.groupBy("v.attribute", "v.value", counted.alias("customer_key"))
        .agg(
            F.sum(F.col("_revenue") * F.col("v.weight")).alias("_revenue"),
            F.sum(F.col("_seats") * F.col("v.weight")).alias("_seats"),
        )
        .groupBy("attribute", "value")
        .agg(
            F.sum("_revenue").cast(REVENUE_TYPE).alias("revenue"),
            F.sum("_seats").cast("bigint").alias("seats"),
            F.count("customer_key").alias("customers"),
        )
    )


def _groups(figures: DataFrame, kpi: Kpi) -> DataFrame:
    groups = figures.where(F.col("attribute") == kpi.attribute)
    if not kpi.keep_null:
        groups = groups.where(F.col("value").isNotNull() & (F.col("customers") > 0))
    return groups


def kpi_table(figures: DataFrame, name: str) -> DataFrame:
    """One KPI's table: its typed group column and measures."""
    kpi = KPIS[name]
    group = F.col("value").cast("date" if kpi.attribute in DATES else "string").alias(kpi.group_column)
    measures = [F.col(figure).cast(FIGURE_TYPES[figure]).alias(column) for column, figure in kpi.measures.items()]
    return _groups(figures, kpi).select(group, *measures)


def long_figures(figures: DataFrame) -> DataFrame:
    """All KPIs in one table: one row per KPI, group and measure."""
    parts = [
        _groups(figures, kpi).select(
            F.lit(name).alias("kpi"),
            F.col("value").alias("group_value"),
            F.lit(column).alias("measure"),
            F.col(figure).cast(REVENUE_TYPE).alias("value"),
        )
        for name, kpi in KPIS.items()
        for column, figure in kpi.measures.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
