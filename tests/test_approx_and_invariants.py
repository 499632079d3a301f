"""Approximate queries against exact answers, and invariants of the star and its refresh."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from contrail.operators import metrics as M
from contrail.operators.staging import stage_order
from contrail.operators.star import Star, fct_orders
from contrail.plans import reports
from tests.conftest import scale_dir

SCALE = "sf0.01"


def test_approx_active_users_within_five_percent(spark):
    root = scale_dir(SCALE)
    for approx, exact, key in (
        (reports.approx_daily_active_users, reports.daily_active_users, "date_day"),
        (reports.approx_monthly_active_users, reports.monthly_active_users, "month"),
    ):
        a = {r[key]: r["active_users"] for r in approx(spark, root).collect()}
        e = {r[key]: r["active_users"] for r in exact(spark, root).collect()}
        assert set(a) == set(e)
        for k, v in e.items():
            assert abs(a[k] - v) <= 0.05 * v, (k, a[k], v)


def test_route_quantiles_are_route_prices_with_rank_error(spark):
    root = scale_dir(SCALE)
    s = Star.load(spark, root)
    out = reports.approx_route_price_quantiles(spark, root).collect()
    from contrail.operators.history import route_prices

    prices = {}
    for r in route_prices(s.stage_order, s.stage_trip).collect():
        prices.setdefault((r.origin_city, r.destination_city), []).append(float(r.price_eur))
    assert len(out) == len(prices)
    for r in out:
        values = sorted(prices[(r.origin_city, r.destination_city)])
        assert r.n_prices == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in values
            share = sum(1 for x in values if x <= v) / len(values)
            lower = sum(1 for x in values if x < v) / len(values)
            # v is a right answer when some rank of v lies within q +- 0.01
            assert lower - 0.01 <= q <= share + 0.01, (r, q, share)


def test_breakdowns_add_up(spark):
    """Without a join a breakdown sums to the fact's total; with one, to the joined rows' total."""
    s = Star.load(spark, scale_dir(SCALE))
    tables = reports.star_tables(s)
    total = s.fct_orders.agg(F.sum("price_eur")).collect()[0][0]
    assert M.orders_by_price_category(tables).agg(F.sum("revenue")).collect()[0][0] == total
    joined = s.fct_orders.join(s.dim_customer.select("customer_key", "customer_type"), "customer_key", "left")
    assert M.revenue_by_customer_type(tables).agg(F.sum("revenue")).collect()[0][0] == joined.agg(
        F.sum("price_eur")
    ).collect()[0][0]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_factorized_slices_equal_row_level_slices(spark, scale):
    """Slices summed before the joins equal slices over the row-level fact.

    The odd tables repeat trip ids with differing cities and planes, so a fact
    row meets several trip rows.
    """
    import dataclasses

    from tests.compare import assert_same_rows, rows_of_spark

    s = Star.load(spark, scale_dir(scale))
    fast = reports.star_tables(s)
    slow = dataclasses.replace(fast, stage_order=None)
    cases = [
        (["revenue", "seats", "customers", "orders"], ["status", "month"]),
        (["revenue", "orders"], ["price_category", "destination_region", "engine_type"]),
        (["seats", "customers"], ["week_start", "customer_group_type"]),
        (["revenue"], ["seat_no", "trip_distance_category", "origin_city"]),
        (["customers", "revenue"], ["order_date", "manufacturer", "customer_name"]),
        (["revenue", "seats", "orders"], ["trip_key", "origin_country", "plane_size_category"]),
        (["revenue", "customers"], ["duration_hours", "destination_city", "customer_type"]),
    ]
    for measures, by in cases:
        got = rows_of_spark(M.slice_orders(fast, measures, by))
        want = rows_of_spark(M.slice_orders(slow, measures, by))
        assert_same_rows(got, want, f"{measures} by {by}")
    where = F.col("status") == "Booked"
    assert_same_rows(
        rows_of_spark(M.slice_orders(fast, ["revenue", "customers"], ["origin_country"], where)),
        rows_of_spark(M.slice_orders(slow, ["revenue", "customers"], ["origin_country"], where)),
        "with where",
    )
