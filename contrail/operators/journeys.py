"""Earliest arrivals over the trips' timetable, changing planes where needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import checkpoint_dir


def timetable(trips: DataFrame) -> DataFrame:
    """The trips worth taking: no other trip of the route leaves later (or then) and arrives earlier (or then).

    Trips are compared within their route and day, and with the earliest arrival of the route's later days, so a busy
    route's trips are never gathered in one task.
    """
    usable = trips.where(
        F.col("origin_city").isNotNull() & F.col("destination_city").isNotNull()
        & (F.col("start_timestamp") < F.col("end_timestamp"))
    )
    route = ["src", "dst"]
    flights = usable.groupBy(
        F.col("origin_city").alias("src"), F.col("destination_city").alias("dst"), F.col("start_timestamp").alias("leaves")
    ).agg(F.min("end_timestamp").alias("lands"))
    dated = flights.withColumn("_day", F.to_date("leaves"))
    before = (Window.unboundedPreceding, -1)
    same_day = Window.partitionBy(*route, "_day").orderBy(F.desc("leaves")).rowsBetween(*before)
    days = dated.groupBy(*route, "_day").agg(F.min("lands").alias("_first"))
    later_days = Window.partitionBy(*route).orderBy(F.desc("_day")).rowsBetween(*before)
    later = days.select(*route, "_day", F.min("_first").over(later_days).alias("_later"))
    best = F.least(F.min("lands").over(same_day), "_later")
    compared = dated.join(later, [*route, "_day"]).withColumn("_best", best)
    return compared.where(F.col("_best").isNull() | (F.col("lands") < F.col("_best"))).select(*route, "leaves", "lands")


def earliest_arrivals(trips: DataFrame, starts: DataFrame) -> DataFrame:
    """How soon each city can be reached: ``ready_at``, ``city`` and ``arrival``.

    ``starts`` has ``ready_at`` and ``city``: where a traveller is ready, and when.  From a city any trip can be taken
    that leaves at or after the arrival there.  Each round adds one trip to the journeys that the round before
    improved; it ends when none improves.  The state has one row per start and city, and one count a round reaches the
    driver.
    """
    checkpoint_dir(trips.sparkSession)
    flights = timetable(trips).checkpoint()
    best = starts.select("ready_at", "city", F.col("ready_at").alias("arrival")).checkpoint()
    improved = best
    while improved.limit(1).count():
        onward = improved.join(flights, (F.col("city") == F.col("src")) & (F.col("leaves") >= F.col("arrival")))
        reached = onward.groupBy("ready_at", F.col("dst").alias("city")).agg(F.min("lands").alias("_new"))
        merged = best.join(reached, ["ready_at", "city"], "full").checkpoint()
        sooner = F.col("arrival").isNull() | (F.col("_new") < F.col("arrival"))
        improved = merged.where(sooner).select("ready_at", "city", F.col("_new").alias("arrival"))
        best = merged.select("ready_at", "city", F.least("arrival", "_new").alias("arrival"))
    return best
