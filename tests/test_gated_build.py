"""The nightly gate: clean, fresh feeds build the star; a stale feed stops it before any write.

The feeds here are small rows made up for the test, written as Parquet.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest

from contrail.plans.checks import nightly_gated_build
from contrail.sources.feeds import SCHEMAS

AS_OF = datetime(2025, 7, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def clean_root(spark, scratch):
    root = os.path.join(scratch, "clean-feeds")
    t = AS_OF - timedelta(hours=1)
    rows = {
        "customer_feed": [(1, "Ann Example", 10, "ann@example.com", "555-0101", t), (2, "Bo Example", None, "bo@example.com", "555-0102", t)],
        "customer_group_feed": [(10, "Company", "Example Ltd", "RN-00000001", t)],
        "aeroplane_feed": [(100, "M-1", "Maker", t)],
        "model_spec_feed": [("models.json", 1, '{"Maker": {"M-1": {"max_seats": 120, "max_weight": 50000, "max_distance": 3000, "engine_type": "E1"}}}')],
        "trip_feed": [(1000, "Alpha", "Beta", "100", "2025-07-05 10:00:00", "2025-07-05 12:30:00", t)],
        "order_feed": [(5000, 1, 1000, "100.00", "1A", "Booked", t), (5001, 2, 1000, "250.50", "1B", "Finished", t)],
        "city_gazetteer": [("Alpha", "Country A", "North", "Europe"), ("Beta", "Country B", None, "Europe")],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_clean_fresh_feeds_build_the_star(spark, clean_root):
    report = nightly_gated_build(spark, clean_root, as_of="2025-07-01 00:00:00", freshness_as_of="2025-07-01 00:00:00")
    rows = report.collect()
    assert all(r.status != "fail" for r in rows), [tuple(r) for r in rows if r.status == "fail"]
    built = {r.table_name: r.failures for r in rows if r.stage == "build"}
    assert built == {"dim_customer": 2, "dim_aeroplane": 1, "dim_location": 2, "dim_trip": 1, "dim_date": 4018, "fct_orders": 2}
    assert {r.stage for r in rows} == {"freshness", "source", "build", "output"}
    fact = spark.table("star.fct_orders").collect()
    assert sorted(r.order_id for r in fact) == [5000, 5001]


def test_stale_feed_stops_the_build(spark, clean_root):
    warehouse = spark.conf.get("spark.sql.warehouse.dir").replace("file:", "")
    before = sorted(os.listdir(os.path.join(warehouse, "contrail", "star", "fct_orders")))
    report = nightly_gated_build(spark, clean_root, as_of="2025-07-03 00:00:00", freshness_as_of="2025-07-03 00:00:00")
    rows = report.collect()
    assert any(r.stage == "freshness" and r.status == "fail" for r in rows)
    assert [r.status for r in rows if r.stage == "build"] == ["skipped"]
    assert not any(r.stage == "output" for r in rows)
    after = sorted(os.listdir(os.path.join(warehouse, "contrail", "star", "fct_orders")))
    assert before == after
