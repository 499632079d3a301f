"""Refreshing the order mart, restating revenue and copying feeds without personal values."""

from __future__ import annotations

import hashlib
import hmac
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from contrail.operators.anonymise import anonymise, keyed_digest
from contrail.operators.restatements import monthly_restatements
from contrail.plans import build
from contrail.sources.feeds import LOADED_FEEDS, ORDER_FEED, TRIP_FEED, Feeds
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import scale_dir


def test_revenue_moves_with_late_records(spark):
    def at(month, day=5):
        return datetime(2024, month, day, tzinfo=timezone.utc)

    orders = [
        (1, 1, 7, "100", "A", "Booked", at(1)),
        (1, 1, 7, "100", "A", "Cancelled", at(3)),
        (2, 1, 7, "50", "B", "Booked", at(2, 1)),  # at a month's end exactly: known at the next one
        (3, 1, None, None, "C", "Booked", at(2)),
        (4, 1, 7, "9", "D", "Booked", None),
    ]
    trips = [
        (7, "a", "b", "1", "2024-06-01T10:00:00Z", None, at(2)),
        (7, "a", "b", "1", "2024-07-01T10:00:00Z", None, at(3)),
    ]
    rows = monthly_restatements(
        spark.createDataFrame(orders, ORDER_FEED),
        spark.createDataFrame(trips, TRIP_FEED),
        date(2024, 2, 1),
        date(2024, 5, 1),
    )
    june, july = date(2024, 6, 1), date(2024, 7, 1)
    assert sorted((r[0].month, str(r[1]), *map(int, r[2:])) for r in rows.collect()) == sorted(
        [
            (2, "None", 1, 100, 0, 100),  # the trip isn't known yet
            (3, "None", 1, 0, 0, -100),
            (4, "None", 1, 0, 0, 0),
            (5, "None", 1, 0, 0, 0),
            (3, str(june), 2, 150, 0, 150),
            (4, str(june), 0, 0, 0, -150),
            (5, str(june), 0, 0, 0, 0),
            (4, str(july), 2, 150, 100, 150),
            (5, str(july), 2, 150, 100, 0),
        ]
    )


def test_digest_is_a_standard_keyed_hash(spark):
    # A key and values made up for this test.
    secret, values = b"0123456789abcdef", ["", "Zoë", "a" * 500, None]
    df = spark.createDataFrame([(v,) for v in values], "v string").select("v", keyed_digest(F.col("v"), secret).alias("d"))
    for value, digest in df.collect():
        assert digest == (None if value is None else hmac.new(secret, value.encode(), hashlib.sha256).hexdigest())
    with pytest.raises(ValueError):
        keyed_digest(F.col("v"), b"short")


def test_copies_keep_gaps_and_repeats(spark):
    root = scale_dir("odd")
    build.anonymise_feeds(spark, root)
    feeds = Feeds.load(spark, root).by_name()
    for name in LOADED_FEEDS:
        feed, copy = feeds[name], spark.table(f"sandbox.{name}")
        assert copy.dtypes == feed.dtypes
        hidden = list(build.PERSONAL.get(name, {}))
        kept = [c for c in feed.columns if c not in hidden]
        assert_same_rows(rows_of_spark(copy.select(*kept)), rows_of_spark(feed.select(*kept)), name)
        for columns in [[c] for c in hidden] + [hidden, feed.columns]:
            if columns:
                counts = [sorted(r["count"] for r in df.groupBy(*columns).count().collect()) for df in (feed, copy)]
                assert counts[0] == counts[1], (name, columns)
        for c in hidden:
            assert copy.where(F.col(c).isNull()).count() == feed.where(F.col(c).isNull()).count()
            assert copy.select(c).na.drop().intersect(feed.select(c)).isEmpty()


def test_equal_values_match_only_within_a_column(spark):
    rows = spark.createDataFrame([("x", "x"), ("x", "X")], "a string, b string")
    (a1, b1), (a2, b2) = anonymise(rows, {"a": "a {}", "b": "b {}"}, b"0123456789abcdef").collect()
    assert a1 == a2 and b1 != b2 and a1[2:] != b1[2:]
