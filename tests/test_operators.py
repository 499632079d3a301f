"""Operators on rows the tests build: specs, dimensions, upserts and checks."""

from __future__ import annotations

import hashlib
import re
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from contrail.operators import quality
from contrail.operators.specs import flatten_model_specs
from contrail.functions.keys import pack_keys
from contrail.operators.star import FACT_IDS, FACT_KEYS, dim_date, dim_location, dim_trip, fct_orders
from contrail.operators.staging import normalize_columns, stage_order, stage_trip
from contrail.sources.catalog import cluster_rows


def test_flatten_model_specs_edge_cases(spark):
    lines = [
        ('{"M": {"A": {"max_seats": 10, "max_weight": 5, "max_distance": 7, "engine_type": "E"}}}',),
        ("{}",),
        ('{"Empty": {}}',),
        ('{"M": {"Blank": {}}}',),
        ('{"M": {"NoEngine": {"max_seats": 1, "max_weight": 2, "max_distance": 3}}}',),
        ('{"M": {"A": ',),
        # made-up broken lines: none of them may give a row
        ('{"X": {"A": {}}} and more',),
        ("{'X': {'A': {}}}",),
        ('{"X": {"A": {"max_seats": "many"}, "B": {}}}',),
        ('{"X": {"A": {"max_seats": 10.5}}}',),
        ('{"X": {"A": null}}',),
        ('{"X": {"A": {}}}, {"X": {"B": {}}}',),
        ("[]",),
        (None,),
    ]
    df = flatten_model_specs(spark.createDataFrame(lines, "record string"))
    rows = {(r.manufacturer, r.airplane_model): r for r in df.collect()}
    assert set(rows) == {("M", "A"), ("M", "Blank"), ("M", "NoEngine")}
    assert rows[("M", "Blank")].max_seats is None
    assert rows[("M", "NoEngine")].engine_type is None
    assert rows[("M", "A")].max_seats == 10


def test_normalize_columns_snake_case(spark):
    df = spark.createDataFrame([(1, "x", None)], "`Customer ID` int, `Customer Group ID` string, `_loaded_at` string")
    assert normalize_columns(df).columns == ["customer_id", "customer_group_id", "_loaded_at"]


def test_dim_date_default_range(spark):
    df = dim_date(spark)
    stats = df.agg(F.count("*"), F.min("date_day"), F.max("date_day")).collect()[0]
    assert stats[0] == 4018
    assert str(stats[1]) == "2020-01-01" and str(stats[2]) == "2030-12-31"


def test_null_city_gets_location_but_no_trip_key(spark):
    trips = spark.createDataFrame(
        [(1, None, "B", "7", "2024-01-01 00:00:00", "2024-01-01 02:00:00", None)],
        "trip_id long, origin_city string, destination_city string, airplane_id string, start_timestamp string, end_timestamp string, _loaded_at timestamp",
    )
    locations = dim_location(trips).collect()
    assert sorted((r.city or "") for r in locations) == ["", "B"]
    planes = spark.createDataFrame([], "aeroplane_id long, aeroplane_key string")
    t = dim_trip(stage_trip(trips), planes).collect()[0]
    assert t.origin_location_key is None and t.aeroplane_key is None and t.duration_hours == 2


def test_fact_keeps_orphans(spark):
    orders = spark.createDataFrame(
        [(1, 5, 99, "10.00", "1A", "Booked", datetime(2024, 1, 1))],
        "order_id long, customer_id long, trip_id long, price_eur string, seat_no string, status string, _loaded_at timestamp",
    )
    trips = spark.createDataFrame([], "trip_id long, trip_key string, start_timestamp timestamp")
    customers = spark.createDataFrame([], "customer_id long, customer_key string")
    row = fct_orders(stage_order(orders), trips, customers).collect()[0]
    assert row.trip_key is None and row.order_date is None and row.num_orders == 1


def test_hashed_keys_stay_out_of_the_joins(spark):
    orders = spark.createDataFrame([(1, 7, 8), (2, 9, None)], "order_id long, customer_id long, trip_id long").selectExpr(
        "*", "'5' AS price_eur", "'1A' AS seat_no", "'Booked' AS status", "timestamp'2025-01-01' AS _loaded_at"
    )
    trips = spark.sql("SELECT 8L AS trip_id, md5('8') AS trip_key, timestamp'2025-02-01' AS start_timestamp")
    customers = spark.sql("SELECT 7L AS customer_id, md5('7') AS customer_key UNION ALL SELECT 9L, 'own key'")
    fact = fct_orders(stage_order(orders), trips, customers)
    hashes = [hashlib.md5(id).hexdigest() for id in (b"8", b"7")]
    clustered = cluster_rows(fact, "month", F.lit(1), ["customer_key"], FACT_KEYS)
    for rows in (fact, clustered):
        assert {r.order_id: [r.trip_key, r.customer_key] for r in rows.collect()} == {1: hashes, 2: [None, "own key"]}
    joined = fact._jdf.queryExecution().optimizedPlan().children().head().output().toString()
    assert "_customer_id#" in joined and not re.search(r"\b(trip|customer)_key#", joined)


def test_keys_that_are_hashes_of_an_id_take_no_bytes_in_a_shuffle(spark):
    other = hashlib.md5(b"other").hexdigest()
    rows = [(1, hashlib.md5(b"8").hexdigest(), 8), (2, other, 8), (3, None, None), (4, "own key", 8), (5, other, None)]
    fact = spark.createDataFrame(rows, "order_id long, trip_key string, _trip_id long")
    ids = {"trip_key": FACT_IDS["trip_key"]}
    packed = {r.order_id: r._packed_trip_key for r in pack_keys(fact, "trip_key", ids=ids).collect()}
    assert packed == {1: b"", 2: bytes.fromhex(other), 3: None, 4: None, 5: bytes.fromhex(other)}
    clustered = cluster_rows(fact, "month", F.lit(1), ["trip_key"], ["trip_key"], ids)
    assert sorted(tuple(r)[:3] for r in clustered.collect()) == rows


def test_recent_unique_reports_null_and_window(spark):
    as_of = "2024-01-02 00:00:00"
    df = spark.createDataFrame(
        [(None, datetime(2024, 1, 1, 12)), (None, datetime(2024, 1, 1, 13)),
         (5, datetime(2024, 1, 1, 12)), (5, datetime(2023, 12, 1)),
         (6, datetime(2024, 1, 1, 0)), (6, datetime(2024, 1, 3)), (7, None), (7, None)],
        "id long, _loaded_at timestamp",
    )
    got = {(r.id, r.n_records) for r in quality.check_recent_unique(df, "id", hours=24, as_of=as_of).collect()}
    # NULL repeats are reported; 5's twin is older than the window; the cutoff and rows after as_of count
    assert got == {(None, 2), (6, 2)}
    assert quality.check_unique(df, "id").where(F.col("id") == 5).count() == 1


@pytest.mark.parametrize(
    "age_seconds,status",
    [(12 * 3600, "pass"), (12 * 3600 + 1, "warn"), (24 * 3600, "warn"), (24 * 3600 + 1, "error")],
)
def test_freshness_limits(spark, age_seconds, status):
    as_of = datetime(2024, 1, 2, 0, 0)
    loaded = spark.createDataFrame([(as_of.timestamp() - age_seconds,)], "t double").select(
        F.timestamp_seconds("t").alias("_loaded_at")
    )
    row = quality.source_freshness({"s": loaded}, as_of=as_of).collect()[0]
    assert row.status == status and row.age_seconds == pytest.approx(age_seconds)


def test_freshness_empty_source_is_error(spark):
    empty = spark.createDataFrame([], "_loaded_at timestamp")
    row = quality.source_freshness({"s": empty}, as_of="2024-01-01 00:00:00").collect()[0]
    assert row.status == "error" and row.max_loaded_at is None


def test_checks_fire_and_pass(spark):
    df = spark.createDataFrame([(1, "Booked", Decimal("1.00")), (2, "booked", Decimal("0.00"))], "id long, status string, p decimal(18,2)")
    assert quality.check_accepted_values(df, "status", ["Booked"]).count() == 1
    assert quality.check_positive(df, "p").count() == 1
    assert quality.check_accepted_values(df.where("id = 1"), "status", ["Booked"]).count() == 0


def test_interval_overlap_matches_brute_force(spark):
    """Random intervals, some very long, against an all-pairs check on the driver."""
    import random

    from contrail.operators.intervals import overlapping_intervals

    rng = random.Random(7)
    rows = []
    base = datetime(2024, 1, 1).timestamp()
    for item in range(120):
        group = item % 3
        for _ in range(rng.choice([1, 1, 2])):
            start = base + rng.randrange(0, 40 * 86400)
            length = rng.choice([rng.randrange(1, 7200), rng.randrange(3600, 30 * 3600), rng.randrange(86400, 200 * 86400)])
            rows.append((group, item, start, start + length))
    rows.append((0, 500, base, base + 3600))
    rows.append((0, 501, base + 3600, base + 7200))  # touches 500, does not overlap
    df = spark.createDataFrame(rows, "g long, i long, s double, e double").select(
        "g", "i", F.timestamp_seconds("s").alias("s"), F.timestamp_seconds("e").alias("e")
    )
    got = {tuple(r) for r in overlapping_intervals(df, "g", "i", "s", "e").collect()}
    want = set()
    for g1, i1, s1, e1 in rows:
        for g2, i2, s2, e2 in rows:
            if g1 == g2 and i1 < i2 and s1 < e2 and s2 < e1:
                want.add((g1, i1, i2))
    assert got == want
    assert (0, 500, 501) not in got


def test_volume_anomaly_directions_and_row_count_groups(spark):
    days = [(datetime(2024, 1, d), "a") for d in range(1, 16) for _ in range(10)]
    days += [(datetime(2024, 1, 16), "a")] * 60 + [(datetime(2024, 1, 17), "b")]
    df = spark.createDataFrame(days, "_loaded_at timestamp, src string")
    both = {str(r.load_date): r.is_anomaly for r in quality.check_volume_anomaly(df).collect()}
    high = {str(r.load_date): r.is_anomaly for r in quality.check_volume_anomaly(df, direction="high").collect()}
    low = {str(r.load_date): r.is_anomaly for r in quality.check_volume_anomaly(df, direction="low").collect()}
    assert both["2024-01-16"] and both["2024-01-17"] and not both["2024-01-02"]
    assert high["2024-01-16"] and not high["2024-01-17"]
    assert low["2024-01-17"] and not low["2024-01-16"]
    assert not both["2024-01-01"]
    grouped = quality.check_row_count(df, min_value=2, group_by=["src"]).collect()
    assert [(str(r.load_date), r.src, r.n_records) for r in grouped] == [("2024-01-17", "b", 1)]
    with pytest.raises(ValueError):
        quality.check_volume_anomaly(df, direction="sideways")


def test_missing_load_days_with_explicit_range(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 2, 5),), (datetime(2024, 1, 4, 5),), (None,)], "_loaded_at timestamp")
    default = [str(r.load_date) for r in quality.check_missing_load_days(df).collect()]
    assert default == ["2024-01-03"]
    wide = sorted(str(r.load_date) for r in quality.check_missing_load_days(df, start="2024-01-01", end="2024-01-05").collect())
    assert wide == ["2024-01-01", "2024-01-03", "2024-01-05"]


def test_status_transitions_across_and_within_hours(spark):
    from contrail.operators.history import order_status_transitions

    t = datetime(2024, 1, 1, 10, 0)
    rows = [
        # order 1: three versions in one hour, then one two days later, with a NULL status
        (1, 5, 9, "1.00", "1A", "Booked", t),
        (1, 5, 9, "1.00", "1A", "Booked", t),
        (1, 5, 9, "1.00", "1A", None, t.replace(minute=20)),
        (1, 5, 9, "1.00", "1A", "Booked", t.replace(minute=40)),
        (1, 5, 9, "1.00", "1A", "Finished", datetime(2024, 1, 3, 8)),
        # order 2: two different rows at one time: left out
        (2, 5, 9, "1.00", "1B", "Booked", t),
        (2, 5, 9, "1.00", "1B", "Cancelled", t),
        (2, 5, 9, "1.00", "1B", "Finished", datetime(2024, 1, 2)),
        # order 3: one version per hour
        (3, 5, 9, "1.00", "1C", "Booked", t),
        (3, 5, 9, "1.00", "1C", "Cancelled", datetime(2024, 1, 1, 11)),
        (3, 5, 9, "1.00", "1C", "Cancelled", datetime(2024, 1, 1, 13)),
    ]
    df = spark.createDataFrame(
        rows, "order_id long, customer_id long, trip_id long, price_eur string, seat_no string, status string, _loaded_at timestamp"
    )
    got = {(r.from_status, r.to_status): r.transitions for r in order_status_transitions(df).collect()}
    assert got == {
        ("Booked", None): 1,
        (None, "Booked"): 1,
        ("Booked", "Finished"): 1,
        ("Booked", "Cancelled"): 1,
        ("Cancelled", "Cancelled"): 1,
    }


@pytest.mark.parametrize("include_null", [False, True])
def test_fused_row_and_unique_checks_equal_separate_counts(spark, include_null):
    rows = [(1, "a", 5), (1, None, -1), (2, "b", 0), (None, "c", 3), (None, None, 4), (3, "d", 7), (3, "d", 7)]
    df = spark.createDataFrame(rows, "k bigint, v string, p int")
    fused = quality.quality_report(
        [
            quality.row_check("t", "not_null", "v", df, F.col("v").isNull()),
            quality.row_check("t", "positive", "p", df, F.col("p") <= 0),
            quality.unique_check("t", "unique", "k", df, include_null=include_null),
        ]
    )
    got = {r.check_name: r.failures for r in fused.collect()}
    # repeated non-NULL keys are 1 and 3; the NULL key repeats too
    assert got == {"not_null": 2, "positive": 2, "unique": 3 if include_null else 2}
    separate = quality.Check("t", "unique", "k", quality.check_unique(df, "k", include_null=include_null))
    assert got["unique"] == separate.counted().collect()[0].failures
