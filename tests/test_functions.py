"""Edge cases of keys, bands and parsing, on rows the tests build."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from contrail.functions import (
    customer_type,
    duration_hours,
    has_timestamp_shape,
    nullable_key,
    parse_price,
    parse_utc_timestamp,
    plane_size_category,
    price_category,
    surrogate_key,
    trip_distance_category,
)


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_surrogate_key_values(spark):
    df = spark.createDataFrame([(1, None, "a"), (None, "a", None), (None, None, "")], "i long, a string, b string")
    rows = df.select(
        surrogate_key("i").alias("k"), surrogate_key("a", "b").alias("ab"), surrogate_key("b", "a").alias("ba"),
        nullable_key("i").alias("n"),
    ).collect()
    assert rows[0]["k"] == "c4ca4238a0b923820dcc509a6f75849b"
    assert rows[1]["k"] == "d41d8cd98f00b204e9800998ecf8427e"
    assert rows[2]["k"] == "d41d8cd98f00b204e9800998ecf8427e"
    # ('a', NULL) and (NULL, 'a') collide: NULL parts are skipped
    assert rows[0]["ab"] == rows[1]["ab"]
    assert rows[1]["n"] is None


def test_plane_size_boundaries(spark):
    df = one_col(spark, [19, 20, 99, 100, 249, 250, None], "s int")
    got = [r[0] for r in df.select(plane_size_category("s")).collect()]
    assert got == ["Private Jet", "Small Regional", "Small Regional", "Medium Haul", "Medium Haul", "Large Haul", "Large Haul"]


def test_duration_truncates_toward_zero(spark):
    df = spark.createDataFrame(
        [(datetime(2024, 1, 1, 10, 50), datetime(2024, 1, 1, 13, 10)),
         (datetime(2024, 1, 1, 13, 10), datetime(2024, 1, 1, 10, 50)),
         (datetime(2024, 1, 1, 10, 50), None)],
        "s timestamp, e timestamp",
    )
    assert [r[0] for r in df.select(duration_hours("s", "e")).collect()] == [2, -2, None]


def test_haul_boundaries(spark):
    df = spark.createDataFrame(
        [(datetime(2024, 1, 1, 0, 0), datetime(2024, 1, 1, h, m)) for h, m in [(2, 59), (3, 0), (7, 59), (8, 0)]]
        + [(datetime(2024, 1, 1, 5, 0), datetime(2024, 1, 1, 0, 0)), (datetime(2024, 1, 1), None)],
        "s timestamp, e timestamp",
    )
    got = [r[0] for r in df.select(trip_distance_category(duration_hours("s", "e"))).collect()]
    assert got == ["Short Haul", "Medium Haul", "Medium Haul", "Long Haul", "Short Haul", "Long Haul"]


def test_price_band_boundaries(spark):
    df = one_col(spark, [Decimal("499.99"), Decimal("500.00"), Decimal("1499.99"), Decimal("1500.00"), Decimal("-1"), None], "p decimal(18,2)")
    got = [r[0] for r in df.select(price_category("p")).collect()]
    assert got == ["Low Cost", "Standard", "Standard", "Premium", "Low Cost", "Premium"]


def test_customer_type_defaults(spark):
    df = one_col(spark, [None, "company", "Company"], "t string")
    assert [r[0] for r in df.select(customer_type("t")).collect()] == ["Individual", "company", "Company"]


def test_price_rounds_half_away_from_zero(spark):
    df = one_col(spark, ["499.995", "250", "-12.345", None], "p string")
    got = [r[0] for r in df.select(parse_price("p")).collect()]
    assert got == [Decimal("500.00"), Decimal("250.00"), Decimal("-12.35"), None]


def test_price_text_that_is_no_number_fails(spark):
    df = one_col(spark, ["12.5", "x"], "p string")
    with pytest.raises(Exception):
        df.select(parse_price("p")).collect()


def test_timestamp_forms_are_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = one_col(spark, ["2024-03-01", "2024-03-01 10:00:00", "2024-03-01T10:00:00.123456Z", "junk", None], "s string")
        got = [r[0] for r in df.select(F.unix_micros(parse_utc_timestamp("s"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    base = 1709251200 * 1_000_000  # 2024-03-01 00:00:00 UTC
    assert got == [base, base + 36_000_000_000, base + 36_000_123_456, None, None]


def test_timestamp_shape(spark):
    values = [
        "2024-13-45 99:99:99",
        "2024-01-01T00:00:00.123456",
        "2024-01-01",
        "2024-01-01 00:00:00Z",
        "2024-01-01 00:00:00.1234567",
        "2024-01-01 00:00:00\n",
    ]
    got = [r[0] for r in one_col(spark, values, "s string").select(has_timestamp_shape("s")).collect()]
    assert got == [True, True, False, False, False, False]
