"""Interval overlap join: pairs of trips flown by one plane at overlapping times.

Spark has no interval join, so time is cut into buckets.  The earlier-
starting trip of a pair is listed in every bucket it covers and the later
one only in the bucket of its start; the later trip's start lies inside the
earlier trip, so each overlapping pair meets in exactly one bucket (per
bucket level).  The
equi-join key (plane, bucket) spreads even the busiest plane over time, and
candidates are pairs that share a bucket, not all pairs of a plane.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Bucket widths in seconds, finest first: an hour, a day, thirty days.
BUCKET_LEVELS = (3600, 86400, 30 * 86400)
# An interval is listed at the finest level where it covers at most this many buckets.
MAX_BUCKETS_PER_INTERVAL = 48


def overlapping_intervals(
    intervals: DataFrame, group: str, item: str, start: str, end: str, levels=BUCKET_LEVELS
) -> DataFrame:
    """Pairs ``(group, item_a < item_b)`` with some versions overlapping: a.start < b.end and b.start < a.end.

    ``intervals`` holds (group, item, start, end) rows with start before end;
    an item may have several versions.  Touching intervals do not overlap.

    Each interval is listed, as the earlier one of a pair, in every bucket it
    covers at the finest level where that is at most 48 buckets, so an
    unusually long interval costs a few coarse rows instead of thousands of
    fine ones.  As the later one it is listed once per level, in the bucket
    of its start.
    """
    s_us, e_us = F.unix_micros(start), F.unix_micros(end) - F.lit(1)
    width = [F.lit(w * 1_000_000) for w in levels]
    spans = [F.floor(e_us / w) - F.floor(s_us / w) + 1 for w in width]
    level = F.lit(len(levels) - 1)
    for i in range(len(levels) - 2, -1, -1):
        level = F.when(spans[i] <= MAX_BUCKETS_PER_INTERVAL, F.lit(i)).otherwise(level)
    chosen = F.element_at(F.array(*width), level + 1)
    covering = intervals.select(
        F.col(group).alias("_g"),
        F.col(item).alias("_a"),
        F.col(start).alias("_a_start"),
        F.col(end).alias("_a_end"),
        level.alias("_level"),
        F.explode(F.sequence(F.floor(s_us / chosen), F.floor(e_us / chosen))).alias("_bucket"),
    )
    starts = F.array(*[F.struct(F.lit(i).alias("level"), F.floor(s_us / w).alias("bucket")) for i, w in enumerate(width)])
    starting = intervals.select(
        F.col(group).alias("_g2"),
        F.col(item).alias("_b"),
        F.col(start).alias("_b_start"),
        F.explode(starts).alias("_at"),
    ).select("_g2", "_b", "_b_start", F.col("_at.level").alias("_b_level"), F.col("_at.bucket").alias("_b_bucket"))
    cond = (
        (covering["_g"] == starting["_g2"])
        & (covering["_level"] == starting["_b_level"])
        & (covering["_bucket"] == starting["_b_bucket"])
        & (covering["_a"] != starting["_b"])
        & (covering["_a_start"] <= starting["_b_start"])
        & (starting["_b_start"] < covering["_a_end"])
    )
    pairs = covering.join(starting, cond, "inner").select(
        F.col("_g").alias(group),
        F.least("_a", "_b").alias(f"{item}_a"),
        F.greatest("_a", "_b").alias(f"{item}_b"),
    )
    return pairs.distinct()


def plane_overlapping_trips(stage_trip: DataFrame) -> DataFrame:
    """Pairs of different trips on one plane whose flight times overlap."""
    trips = (
        stage_trip.select("trip_id", "airplane_id", "start_timestamp", "end_timestamp")
        .where(
            F.col("trip_id").isNotNull()
            & F.col("airplane_id").isNotNull()
            & F.col("start_timestamp").isNotNull()
            & F.col("end_timestamp").isNotNull()
            & (F.col("start_timestamp") < F.col("end_timestamp"))
        )
        .distinct()
    )
    pairs = overlapping_intervals(trips, "airplane_id", "trip_id", "start_timestamp", "end_timestamp")
    return pairs.select("airplane_id", "trip_id_a", "trip_id_b")
