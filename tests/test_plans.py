"""Physical plans: no Python UDFs or cartesian products, filters reach the scan."""

from __future__ import annotations

import pytest

from contrail import session
from contrail.plans import build, checks, reports
from tests.conftest import scale_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        reports.revenue_by_origin_country,
        reports.orders_by_plane_size,
        reports.customer_lifetime_summary,
        reports.latest_order_status,
        reports.plane_overlapping_trips,
        reports.seat_load_factor,
        checks.check_order_relationships,
        checks.validate_order_batch,
    ],
)
def test_no_python_udf_or_cartesian_product(spark, job):
    text = plan_text(job(spark, scale_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_recent_window_reaches_parquet_scan(spark):
    df = checks.recent_duplicate_order_ids(spark, scale_dir("sf0.001"))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(_loaded_at), GreaterThanOrEqual(_loaded_at" in text


def test_scans_read_only_needed_columns(spark):
    df = checks.check_accepted_order_status(spark, scale_dir("sf0.001"))
    text = plan_text(df)
    assert "ReadSchema: struct<status:string>" in text


@pytest.mark.parametrize("job", [checks.weekly_full_audit, build.build_order_mart])
def test_larger_tables_are_shuffled_in_more_pieces(spark, monkeypatch, job):
    monkeypatch.setattr(session, "ROWS_PER_PIECE", 100, raising=False)
    root = scale_dir("sf0.001")
    try:
        job(spark, root)
        pieces = spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
        assert int(pieces or 0) == spark.read.parquet(f"{root}/order_feed.parquet").count() // 100 > 8
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.initialPartitionNum")


def test_refresh_stored_fact_merges_new_orders_and_repeats(spark):
    """A fact stored from early orders, refreshed, equals the in-memory refresh; a second run changes nothing."""
    from pyspark.sql import functions as F

    from contrail.operators.staging import stage_order
    from contrail.operators.star import Star, fct_orders
    from contrail.plans.build import refresh_fact, refresh_stored_fact, store_fact
    from tests.compare import assert_same_rows, rows_of_spark

    root = scale_dir("odd")
    s = Star.load(spark, root)
    early = s.feeds.orders.where(F.col("_loaded_at") < F.lit("2024-09-01 00:00:00").cast("timestamp"))
    seeded = fct_orders(stage_order(early), s.dim_trip, s.dim_customer)
    store_fact(seeded, "fct_orders_refresh_test")
    want = rows_of_spark(refresh_fact(s.feeds.orders, s.dim_trip, s.dim_customer, target=seeded))
    got = refresh_stored_fact(spark, root, "fct_orders_refresh_test")
    assert_same_rows(rows_of_spark(got), want, "first refresh")
    again = refresh_stored_fact(spark, root, "fct_orders_refresh_test")
    assert_same_rows(rows_of_spark(again), want, "second refresh")


def test_few_unknown_parents_are_broadcast_by_measured_size(spark):
    """Unknown parent ids are few; adaptive execution sees that and broadcasts them."""
    from contrail.plans.checks import _feeds, order_reasons

    f = _feeds(spark, scale_dir("sf0.01"))
    flagged = order_reasons(f.orders, f.customers, f.trips)
    flagged.collect()
    assert "BroadcastHashJoin" in flagged._jdf.queryExecution().executedPlan().toString()
