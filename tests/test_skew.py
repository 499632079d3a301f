"""Keys holding a large share of all rows.

Adaptive execution splits a customer with a third of all orders in the fact's joins. Orders without a trip id stay out
of the slices' join with trips. The orders are made up or altered for the tests.
"""

from __future__ import annotations

import os
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from contrail.operators import metrics as M
from contrail.operators.staging import stage_order
from contrail.operators.star import fct_orders
from contrail.plans import reports
from contrail.plans.reference_sql import reference_sql
from contrail.sources.feeds import SCHEMAS, read_feed
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck, scale_dir

SKEW_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def skewed_inputs(spark, n=30000):
    orders = (
        spark.range(n)
        .select(
            F.col("id").alias("order_id"),
            F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 997 + 2).cast("bigint").alias("customer_id"),
            (F.col("id") % 501).alias("trip_id"),
            F.format_string("%d.50", F.col("id") % 700).alias("price_eur"),
            F.lit("1A").alias("seat_no"),
            F.lit("Booked").alias("status"),
            F.lit(datetime(2024, 1, 1)).alias("_loaded_at"),
        )
    )
    trips = spark.range(501).select(
        F.col("id").alias("trip_id"),
        F.md5(F.col("id").cast("string")).alias("trip_key"),
        F.lit(datetime(2024, 2, 1, 10)).alias("start_timestamp"),
    )
    customers = spark.range(1, 1000).select(
        F.col("id").alias("customer_id"),
        F.md5(F.col("id").cast("string")).alias("customer_key"),
        F.when(F.col("id") == 1, "Company").otherwise("Individual").alias("customer_type"),
    )
    return orders, trips, customers


def executed_plan(df) -> str:
    """The final adaptive plan, read after the DataFrame itself has run."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_customer_is_split_and_results_unchanged(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        orders, trips, customers = skewed_inputs(spark)
        fact = fct_orders(stage_order(orders.repartition(8)), trips, customers)
        assert "skew=true" in executed_plan(fact)
        totals = fact.groupBy("customer_key").agg(F.count("*").alias("n")).where(F.col("n") >= 10000).collect()
        assert len(totals) == 1 and totals[0]["n"] == 10000
        by_type = M.revenue_by_customer_type(M.StarTables(fct_orders=fact, dim_customer=customers))
        skewed = {r.customer_type: r.revenue for r in by_type.collect()}
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    plain = {r.customer_type: r.revenue for r in by_type.collect()}
    assert skewed == plain


@pytest.fixture(scope="module")
def half_without_trip(spark, scratch):
    """The landed tables with every second order's trip id removed."""
    root = os.path.join(scratch, "half-without-trip")
    for name in SCHEMAS:
        rows = read_feed(spark, scale_dir("sf0.001"), name)
        if name == "order_feed":
            rows = rows.withColumn("trip_id", F.when(F.col("order_id") % 2 == 0, F.col("trip_id")))
        rows.coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def left_sides(plan) -> list[tuple[str, str]]:
    """For each left outer join of a plan: its condition and its left side, as text."""
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    found = [side for child in children for side in left_sides(child)]
    if plan.nodeName() == "Join" and plan.joinType().toString() == "LeftOuter":
        found.append((plan.condition().toString(), children[0].toString()))
    return found


def test_busy_customers_are_summed_before_their_join(spark, half_without_trip):
    rows = reports.customer_lifetime_summary(spark, half_without_trip)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Join Inner, \(customer_id.*\n[:+\- ]*Aggregate \[customer_id#\w+\]", plan)
    with duck(half_without_trip) as con:
        want = rows_of_duck(con, reference_sql()["customer_lifetime_summary"])
    assert_same_rows(rows_of_spark(rows), want, "customer_lifetime_summary")


def test_routes_are_summed_without_key_texts(spark, half_without_trip):
    rows = reports.top_routes_by_revenue(spark, half_without_trip)
    assert "md5(" not in rows._jdf.queryExecution().optimizedPlan().toString()
    with duck(half_without_trip) as con:
        want = rows_of_duck(con, reference_sql()["top_routes_by_revenue"])
    assert_same_rows(rows_of_spark(rows), want, "top_routes_by_revenue")
