"""As-of lookups and record histories on made-up rows, against hand-worked answers and brute force."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from contrail.operators.history import rescheduled_orders
from contrail.operators.timelines import last_known, record_history

START = datetime(2024, 1, 1)


def at(minutes):
    return None if minutes is None else START + timedelta(minutes=minutes)


def minutes(df, *columns):
    """Rows with the named times as minutes since ``START``."""
    changed = {c: ((F.unix_micros(c) - F.lit(1_704_067_200_000_000)) / 60_000_000).cast("int") for c in columns}
    return sorted((tuple(r) for r in df.withColumns(changed).collect()), key=repr)


def test_last_known_equals_brute_force(spark):
    rng = random.Random(1)
    moments = [(rng.choice([1, 1, 1, 2, None]), rng.choice([None, *range(0, 6000, 7)])) for _ in range(400)]
    versions = [(rng.choice([1, 2, 2]), rng.choice([None, *range(0, 6000, 21)]), rng.choice([None, 5, 6, 7])) for _ in range(60)]
    known = {}
    for key, moment in moments:
        seen = [(t, v) for k, t, v in versions if k == key and None not in (t, v, moment) and t <= moment]
        if key and seen:
            known[key, moment] = max(seen)[1]
    got = last_known(
        spark.createDataFrame([(k, at(t)) for k, t in moments], "k int, t timestamp"),
        spark.createDataFrame([(k, at(t), v) for k, t, v in versions], "k int, u timestamp, v int"),
        "k", "t", "u", "v",
    )
    assert minutes(got, "t") == sorted(((k, t, v) for (k, t), v in known.items()), key=repr)


def test_record_history_equals_brute_force(spark):
    rng = random.Random(2)
    rows = [(rng.choice([1, 1, 2, None]), rng.choice("ab"), rng.choice([None, 3]), rng.randrange(0, 4000, 50)) for _ in range(90)]
    want = []
    for key in (1, 2):
        loads = {t: {r[1:3] for r in rows if r[0] == key and r[3] == t} for t in sorted(r[3] for r in rows if r[0] == key)}
        changes, previous = [], None
        for t, records in loads.items():
            if records != previous:
                changes.append((t, records))
            previous = records
        for (t, records), later in zip(changes, [*(t for t, _ in changes[1:]), None]):
            want += [(key, *record, t, later, later is None) for record in records]
    feed = spark.createDataFrame([(*r[:3], at(r[3])) for r in rows], "k int, name string, n int, t timestamp")
    for sent in (feed, feed.union(feed)):  # a feed sent twice changes nothing
        assert minutes(record_history(sent, "k", "t", ["name", "n"]), "valid_from", "valid_to") == sorted(want, key=repr)


def test_a_returning_value_starts_a_new_period(spark):
    feed = spark.createDataFrame([(1, v, at(t)) for t, v in enumerate("aab" "ba")], "k int, v string, t timestamp")
    got = minutes(record_history(feed, "k", "t", ["v"]), "valid_from", "valid_to")
    assert got == [(1, "a", 0, 2, False), (1, "a", 4, None, True), (1, "b", 2, 4, False)]


def test_rescheduled_orders(spark):
    trips = spark.createDataFrame(
        [
            (1, at(9000), at(0)),
            (1, at(9090), at(500)),  # delayed
            (1, at(9090), at(500)),  # sent twice
            (2, at(8000), at(10)),
            (2, at(8100), at(10)),  # a tie: the later departure counts
            (2, at(8040), at(900)),  # an hour earlier
            (3, at(7000), at(300)),
            (3, None, at(400)),
            (3, at(7001), None),
        ],
        "trip_id long, start_timestamp timestamp, _loaded_at timestamp",
    )
    orders = spark.createDataFrame(
        [
            (10, 1, "Booked", at(100)),
            (10, 1, "Booked", at(700)),  # first landed before the delay
            (11, 1, "Booked", at(500)),  # landed with the delay: nothing to tell
            (12, 2, "Booked", at(10)),
            (13, 2, "Cancelled", at(10)),
            (14, 3, "Booked", at(299)),  # no departure was known yet
            (15, 3, "Booked", at(301)),
            (16, None, "Booked", at(20)),
            (17, 2, "Booked", None),
        ],
        "order_id long, trip_id long, status string, _loaded_at timestamp",
    ).selectExpr("order_id", "1L AS customer_id", "trip_id", "'5' AS price_eur", "'1A' AS seat_no", "status", "_loaded_at")
    got = rescheduled_orders(orders, trips).select("order_id", "shift_minutes")
    assert sorted(map(tuple, got.collect())) == [(10, 90), (12, -60)]
