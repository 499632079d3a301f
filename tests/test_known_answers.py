"""Jobs over a few landed rows with answers worked out by hand.

All rows are made up for the test. They hold ties at one load time, repeated rows, NULL keys and near-miss texts.
Customer 2 landed twice, so each of its orders counts twice in the fact.
"""

from __future__ import annotations

import os
from datetime import date, datetime, timezone

import pytest

from contrail.plans import checks, reports
from contrail.sources.feeds import SCHEMAS
from tests.compare import assert_same_rows, norm, rows_of_spark


def at(month: int, day: int, hour: int = 0) -> datetime:
    return datetime(2024, month, day, hour, tzinfo=timezone.utc)


LATE_ORDER = (4, 1, 200, "200.00", "2A", "Finished", at(3, 1, 8))
TIED_CUSTOMER = (3, "Cy Example", 99, "b@example.com", None, at(1, 2))
LANDED = {
    "order_feed": [
        (1, 1, 100, "100.00", "1A", "Booked", at(1, 20)),
        (1, 1, 100, "100.00", "1A", "Cancelled", at(1, 21)),
        (2, 2, 100, "50.00", "1B", "Booked", at(1, 20)),
        (2, 2, 100, "60.00", "1B", "Cancelled", at(1, 20)),
        (3, 1, 100, "40.00", "1B", "Finished", at(1, 22)),
        LATE_ORDER,
        LATE_ORDER,
        (5, None, 300, "30.00", "3A", "Booked", at(1, 22)),
        (6, 2, None, "10.00", "4A", "Booked", at(1, 22)),
        (7, 2, 400, "5.00", "5A", "Booked", at(1, 22)),
        (8, 2, 300, None, "3A", "Booked", at(1, 22)),
        (None, 1, 300, "7.00", "3A", "Booked", at(1, 22)),
        (9, 4, 300, "1.00", "3A", " booked", at(1, 22)),
    ],
    "trip_feed": [
        (100, "Alpha", "Beta", "7", "2024-02-05 10:00:00", "2024-02-05 12:00:00", at(1, 10)),
        (200, "Beta", "Alpha", None, "2024-02-28 08:00:00", "2024-02-28 10:00:00", at(1, 10)),
        (300, "Alpha", "Nowhere", None, "2024-03-12T09:00:00Z", "2024-03-12 11:00:00", at(3, 2)),
        (400, "alpha ", "alpha ", None, None, None, at(1, 10)),
    ],
    "customer_feed": [
        (1, "Ann Example", 10, "ann@example.com", "555-0101", at(1, 1)),
        (2, "Bo Example", None, "bo@example.com", "555-0102", at(1, 1)),
        (2, "Bo Example", None, "bo.new@example.com", "555-0102", at(1, 25)),
        (3, "Cy Example", 99, "a@example.com", None, at(1, 1)),
        TIED_CUSTOMER,
        TIED_CUSTOMER,
        (3, "Cy Example", 99, "c@example.com", None, at(1, 2)),
        (4, "Di Example", None, "di@example.com", None, at(1, 1)),
        (None, "No Id", 98, None, None, at(1, 2)),
    ],
    "customer_group_feed": [(10, "Company", "Example Ltd", "RN-00000001", at(1, 1))],
    "aeroplane_feed": [(7, "M-1", "Maker", at(1, 1))],
    "model_spec_feed": [("models.json", 1, '{"Maker": {"M-1": {"max_seats": 120}}}')],
    "city_gazetteer": [("Alpha", "Country A", None, "Europe"), ("Beta", "Country B", None, "Asia")],
}

FEBRUARY, MARCH = date(2024, 2, 1), date(2024, 3, 1)
ANSWERS = {
    reports.current_customers: [
        (1, "Ann Example", 10, "ann@example.com", "555-0101", at(1, 1)),
        (2, "Bo Example", None, "bo.new@example.com", "555-0102", at(1, 25)),
        TIED_CUSTOMER,
        (3, "Cy Example", 99, "c@example.com", None, at(1, 2)),
        (4, "Di Example", None, "di@example.com", None, at(1, 1)),
    ],
    reports.cancellation_rate_by_month: [(FEBRUARY, 4, 2, 0.5), (MARCH, 3, 0, 0.0)],
    reports.double_booked_seats: [(100, "1B", 2), (300, "3A", 2)],
    reports.late_order_loads: [(date(2024, 3, 1), 2, 48.0)],
    reports.gazetteer_coverage: [("Nowhere", 1), ("alpha ", 1)],
    reports.net_revenue_by_month: [(FEBRUARY, 3, 290), (MARCH, 2, 30)],
    reports.stale_fact_orders: [
        *(("trip", order, 300, at(1, 22), at(3, 2)) for order in (5, 8, 9)),
        ("customer", 2, 2, at(1, 20), at(1, 25)),
        *(("customer", order, 2, at(1, 22), at(1, 25)) for order in (6, 7, 8)),
    ],
    reports.top_routes_by_revenue: [
        (1, "Alpha", "Beta", 460, 7),
        (2, "Beta", "Alpha", 400, 2),
        (3, "Alpha", "Nowhere", 38, 5),
        (4, "alpha ", "alpha ", 10, 2),
    ],
    reports.weekly_revenue_moving_average: [
        (date(2024, 2, 5), 460, 460.0),
        (date(2024, 2, 12), 0, 230.0),
        (date(2024, 2, 19), 0, 460 / 3),
        (date(2024, 2, 26), 400, 215.0),
        (date(2024, 3, 4), 0, 100.0),
        (date(2024, 3, 11), 38, 109.5),
    ],
    reports.monthly_cohort_retention: [
        (FEBRUARY, FEBRUARY, 0, 2, 2),
        (FEBRUARY, MARCH, 1, 2, 2),
        (MARCH, MARCH, 0, 1, 1),
    ],
    reports.revenue_rollup_by_geography: [
        ("country", "Europe", "Country A", 498, 12),
        ("country", "Asia", "Country B", 400, 2),
        ("country", None, None, 30, 4),
        ("continent", "Europe", None, 498, 12),
        ("continent", "Asia", None, 400, 2),
        ("continent", None, None, 30, 4),
        ("total", None, None, 928, 18),
    ],
    checks.check_customer_group_relationship: [(99, 4), (98, 1)],
}


@pytest.fixture(scope="module")
def landed(spark, scratch):
    root = os.path.join(scratch, "known-answers")
    for name, rows in LANDED.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize("job", ANSWERS, ids=lambda job: job.__name__)
def test_known_answers(spark, landed, job):
    assert_same_rows(rows_of_spark(job(spark, landed)), [tuple(map(norm, row)) for row in ANSWERS[job]], job.__name__)
