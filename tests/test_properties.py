"""Column expressions against plain-Python versions, on generated inputs."""

from __future__ import annotations

import hashlib
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from contrail.functions import has_timestamp_shape, parse_price, surrogate_key

FAST = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

texts = st.lists(st.one_of(st.none(), st.text(max_size=30)), min_size=1, max_size=40)


@FAST
@given(values=texts)
def test_surrogate_key_is_md5_of_utf8_text(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(surrogate_key("v")).collect()]
    want = [hashlib.md5((v or "").encode("utf-8")).hexdigest() for v in values]
    assert got == want


amounts = st.decimals(min_value=Decimal("-99999999"), max_value=Decimal("99999999"), places=4, allow_nan=False)


@FAST
@given(values=st.lists(amounts, min_size=1, max_size=40))
def test_price_rounds_half_away_from_zero(spark, values):
    texts_in = [format(v, "f") for v in values]
    df = spark.createDataFrame([(t,) for t in texts_in], "p string")
    got = [r[0] for r in df.select(parse_price("p")).collect()]
    want = [Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for t in texts_in]
    assert got == want


SHAPE = re.compile(r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?")
pieces = st.sampled_from(["2024", "-", "01", "13", " ", "T", ":", "59", ".", "1234567", "123", "Z", "\n", "x", "9"])


@FAST
@given(values=st.lists(st.lists(pieces, max_size=14).map("".join), min_size=1, max_size=40))
def test_timestamp_shape_matches_whole_text(spark, values):
    values = values + ["2024-01-01 10:00:00", "2024-01-01T10:00:00.123456", "2024-01-01 10:00:00\n"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(has_timestamp_shape("v")).collect()]
    want = [SHAPE.fullmatch(v) is not None for v in values]
    assert got == want


rows_strategy = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 5)),  # key
        st.one_of(st.none(), st.integers(0, 3)),  # load time (hours)
        st.sampled_from(["a", "b", "c"]),  # payload
    ),
    max_size=25,
)


def _table(spark, rows):
    from datetime import datetime, timedelta

    base = datetime(2024, 1, 1)
    data = [(k, None if t is None else base + timedelta(hours=t), v) for k, t, v in rows]
    return spark.createDataFrame(data, "order_id long, _loaded_at timestamp, v string")


def _newest_model(rows):
    """Distinct rows at each key's newest time (NULL time oldest); NULL-key rows distinct, all kept."""
    distinct = set(rows)
    out = {r for r in distinct if r[0] is None}
    for key in {r[0] for r in distinct if r[0] is not None}:
        mine = [r for r in distinct if r[0] == key]
        times = [r[1] for r in mine if r[1] is not None]
        newest = max(times) if times else None
        out |= {r for r in mine if r[1] == newest}
    return sorted(out, key=str)


# Small stars for slicing: trip ids repeat with different planes, cities and durations, customers repeat.
trip_rows = st.lists(
    st.tuples(
        st.integers(1, 2),  # trip id
        st.sampled_from([None, "p1", "p2"]),  # plane key
        st.sampled_from([None, "A", "B"]),  # origin city
        st.sampled_from(["A", "B", "C"]),  # destination city
        st.sampled_from([None, 1, 5]),  # duration hours
    ),
    min_size=2,
    max_size=6,
)
order_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 6)),  # order id
        st.one_of(st.none(), st.integers(1, 3)),  # customer id
        st.one_of(st.none(), st.integers(1, 3)),  # trip id (3 is unknown)
        st.one_of(st.none(), st.integers(1, 2000)),  # price
        st.sampled_from(["1A", "2B"]),  # seat
    ),
    min_size=1,
    max_size=8,
)
customer_rows = st.lists(
    st.tuples(st.integers(1, 3), st.sampled_from(["Company", "Individual"])), min_size=1, max_size=5
)


def small_star(spark, trips, orders, customers):
    from contrail.operators import metrics as M
    from contrail.operators.star import fct_orders

    geo = {"A": ("FR", "Europe"), "B": ("FR", "Europe"), "C": ("JP", "Asia")}
    locations = spark.createDataFrame(
        [(k, k, c, r, r) for k, (c, r) in geo.items()],
        "location_key string, city string, country string, region string, continent string",
    )
    planes = spark.createDataFrame(
        [("p1", "Small", "M", "m1", "jet"), ("p2", "Large", "M", "m2", "jet")],
        "aeroplane_key string, plane_size_category string, manufacturer string, model_name string, engine_type string",
    )
    dim_trip = spark.createDataFrame(
        [(t, p, o, d, h, "x" if h is None else ("Short Haul" if h < 3 else "Long Haul")) for t, p, o, d, h in trips],
        "trip_id bigint, aeroplane_key string, origin_location_key string, destination_location_key string, "
        "duration_hours int, trip_distance_category string",
    ).select(
        surrogate_key("trip_id").alias("trip_key"),
        "*",
        F.lit("2024-03-01 10:00:00").cast("timestamp").alias("start_timestamp"),
    )
    dim_customer = spark.createDataFrame(
        [(str(c), c, t) for c, t in customers], "customer_key string, customer_id bigint, customer_type string"
    )
    stage = spark.createDataFrame(
        [
            (o, c, t, None if p is None else Decimal(p), s, "Booked", datetime(2024, 1, 1))
            for o, c, t, p, s in orders
        ],
        "order_id bigint, customer_id bigint, trip_id bigint, price_eur decimal(18,2), seat_no string, "
        "status string, _loaded_at timestamp",
    )
    return M.StarTables(
        fct_orders=fct_orders(stage, dim_trip, dim_customer),
        dim_trip=dim_trip,
        dim_customer=dim_customer,
        dim_aeroplane=planes,
        dim_location=locations,
        stage_order=stage,
    )


SLICES = [
    (["revenue", "seats", "customers", "orders"], ["origin_country"]),
    (["revenue", "seats"], ["plane_size_category", "destination_city"]),
    (["revenue", "customers"], ["trip_distance_category", "customer_type"]),
    (["seats", "orders"], ["trip_key", "origin_city", "price_category"]),
    (["revenue"], ["duration_hours", "destination_continent"]),
]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(trips=trip_rows, orders=order_rows, customers=customer_rows)
@example(trips=[(1, "p1", "A", "A", 1), (1, "p2", "B", "B", 5)], orders=[(1, 1, 1, 100, "1A")], customers=[(1, "Company")])
def test_slices_with_trip_attributes_equal_row_level(spark, trips, orders, customers):
    import dataclasses

    from contrail.operators import metrics as M
    from tests.compare import assert_same_rows, rows_of_spark

    fast = small_star(spark, trips, orders, customers)
    slow = dataclasses.replace(fast, stage_order=None)
    for measures, by in SLICES:
        assert_same_rows(
            rows_of_spark(M.slice_orders(fast, measures, by)),
            rows_of_spark(M.slice_orders(slow, measures, by)),
            f"{measures} by {by}",
        )
