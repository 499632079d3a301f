"""Earliest arrivals, matched city names and active users, against brute force on made-up rows."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from contrail.operators.activity import active_users, daily_sketches, rolling_active_users
from contrail.operators.journeys import earliest_arrivals
from contrail.operators.places import match_names
from contrail.operators.star import Star
from contrail.plans import build, reports
from tests.conftest import scale_dir

START = datetime(2024, 1, 1)


def at(hours):
    return START + timedelta(hours=hours)


def test_earliest_arrivals_equal_brute_force(spark):
    rng = random.Random(4)
    trips = [(rng.choice("abcdef"), rng.choice("abcdefg"), h := rng.randrange(200), h + rng.randrange(-2, 60)) for _ in range(250)]
    want = set()
    for ready in (0, 60, 150):
        best, changed = {"a": ready}, True
        while changed:
            changed = False
            for src, dst, leaves, lands in trips:
                if leaves < lands and best.get(src, 999) <= leaves and lands < best.get(dst, 999):
                    best[dst], changed = lands, True
        want |= {(at(ready), city, at(arrival)) for city, arrival in best.items()}
    rows = [(a, b, at(c), at(d)) for a, b, c, d in trips] + [(None, "b", at(1), at(2)), ("a", "b", None, at(2))]
    schema = "origin_city string, destination_city string, start_timestamp timestamp, end_timestamp timestamp"
    starts = spark.createDataFrame([(at(h), "a") for h in (0, 60, 150)], "ready_at timestamp, city string")
    got = {tuple(r) for r in earliest_arrivals(spark.createDataFrame(rows, schema), starts).collect()}
    assert got == want


def test_later_starts_never_arrive_earlier(spark):
    arrivals = reports.earliest_arrivals(spark, scale_dir("sf0.001"))
    rows = sorted((r.city, r.ready_at, r.arrival) for r in arrivals.collect())
    assert len({ready for _, ready, _ in rows}) == 24 == sum(ready == arrival for _, ready, arrival in rows)
    assert all(a[2] <= b[2] for a, b in zip(rows, rows[1:]) if a[0] == b[0])


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_matches_equal_comparing_all_names(spark):
    rng = random.Random(5)
    word = lambda low, high: "".join(rng.choices("aabcé ", k=rng.randint(low, high))).strip() or "a"
    cities = sorted({word(2, 16) for _ in range(150)})
    names = {word(2, 16) for _ in range(150)} | {c[:-1] + "x" for c in cities} | {f" {c.upper()} " for c in cities}
    plain = lambda s: " ".join(s.lower().replace("é", "e").split())
    want = set()
    for name in names:
        near = [(edits(plain(name), plain(c)), c) for c in cities]
        best = min((x for x in near if x[0] <= len(plain(name)) // 5), default=(None, None))
        want.add((name, best[1], best[1] and "x", best[0]))
    gazetteer = spark.createDataFrame([(c, "x") for c in cities], "city string, country string")
    got = match_names(spark.createDataFrame([(n,) for n in names], "city string"), gazetteer)
    assert {tuple(r) for r in got.collect()} == want


def test_rolling_active_users(spark):
    rng = random.Random(6)
    days = [date(2024, 1, 1) + timedelta(days=d) for d in range(60) if not 20 <= d < 55]
    rows = [(rng.choice(days), f"u{rng.randrange(20_000)}") for _ in range(60_000)] + [(days[0], None), (None, "u1")]
    activity = spark.createDataFrame(rows, "order_date date, customer_key string")
    # Two loads give a day two summaries.
    sketches = daily_sketches(activity.where("customer_key < 'u5'")).union(daily_sketches(activity.where("customer_key >= 'u5'")))
    got = {r.date_day: r for r in rolling_active_users(sketches).collect()}
    every = [min(days) + timedelta(days=d) for d in range((max(days) - min(days)).days + 1)]
    assert sorted(got) == every
    for day in every:
        for length, name in ((1, "active_1_day"), (7, "active_7_days"), (30, "active_30_days")):
            exact = len({u for d, u in rows if d and u and day - timedelta(days=length) < d <= day})
            assert abs(got[day][name] - exact) <= 0.05 * exact
    exact = len({u for d, u in rows if d and u and d <= days[9]})
    assert abs(active_users(sketches, days[0], days[9]).first()[0] - exact) <= 0.05 * exact


def test_new_orders_add_to_the_stored_activity(spark):
    root = scale_dir("sf0.001")
    star = Star.load(spark, root)
    before = build.rolling_active_users(spark, root).agg(F.max("active_30_days")).first()[0]
    build.add_activity(spark, star.feeds.orders.limit(200), star)  # known activity changes nothing
    stored = spark.table("star.daily_activity")
    assert rolling_active_users(stored).agg(F.max("active_30_days")).first()[0] == before
    assert stored.count() > stored.select("date_day").distinct().count()
