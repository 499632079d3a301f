"""Records over time: what was known at a moment, which load followed which, and how records changed.

One key may hold a large share of all rows, so no window here runs over a key's whole history.  Rows are first
linked within a key's hour; a second window, over one row per key and hour, links the hours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _hour(ts: str):
    return F.date_trunc("hour", F.col(ts))


def last_known(moments: DataFrame, versions: DataFrame, key: str, at: str, known_at: str, value: str) -> DataFrame:
    """An as-of join: for each distinct ``(key, at)``, the ``value`` of the key's newest version at or before ``at``.

    Of versions with the same ``known_at``, the greatest value counts.  Versions without a key, time or value are
    ignored; moments without a key or time, or before the key's first version, give no row.  Moments and versions
    are merged in order of time, so no pair of a moment and a superseded version is ever formed.
    """
    complete = F.col(key).isNotNull() & F.col(known_at).isNotNull() & F.col(value).isNotNull()
    known = versions.where(complete).groupBy(key, F.col(known_at).alias("_at")).agg(F.max(value).alias("_value"))
    asked = moments.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(key, F.col(at).alias("_at")).distinct()
    merged = known.withColumn("_asked", F.lit(False)).unionByName(
        asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True
    )
    # The default frame ends with the rows of the same moment, so a version known at that very moment counts.
    within = Window.partitionBy(key, "_hour").orderBy("_at")
    linked = merged.withColumn("_hour", _hour("_at")).withColumn("_known", F.last("_value", True).over(within))

    hours = linked.groupBy(key, "_hour").agg(F.max_by("_known", "_at").alias("_latest"))
    before = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = hours.select(key, "_hour", F.last("_latest", True).over(before).alias("_earlier"))
    found = linked.where("_asked").join(earlier, [key, "_hour"]).select(
        key, F.col("_at").alias(at), F.coalesce("_known", "_earlier").alias(value)
    )
    return found.where(F.col(value).isNotNull())


def with_next(times: DataFrame, key: str, at: str, name: str) -> DataFrame:
    """Distinct ``(key, at)`` rows with the key's next later time as ``name``, NULL for its last."""
    within = Window.partitionBy(key, "_hour").orderBy(at)
    linked = times.select(key, at, _hour(at).alias("_hour")).withColumn("_next", F.lead(at).over(within))
    hours = linked.groupBy(key, "_hour").agg(F.min(at).alias("_first"))
    across = Window.partitionBy(key).orderBy("_hour")
    later = hours.select(key, "_hour", F.lead("_first").over(across).alias("_later"))
    return linked.join(later, [key, "_hour"]).select(key, at, F.coalesce("_next", "_later").alias(name))


def record_history(rows: DataFrame, key: str, at: str, values: Sequence[str]) -> DataFrame:
    """Every version of every key's records, with the period in which it was current.

    The rows that a key has at one load time form a set of distinct records (NULLs are equal).  A load with the same
    set as the key's previous load is no change and gives no rows; a value that returns later starts a new period.
    Columns: the key, ``values``, ``valid_from``, ``valid_to`` (the next change, NULL if none) and ``is_current``.
    Rows without a key or load time are left out.

    Sets are compared record by record, never gathered: each record also moves on to the key's next load, and a
    record found only on one side there marks a change.
    """
    present = rows.where(F.col(key).isNotNull() & F.col(at).isNotNull())
    records = present.select(key, at, *values).distinct()
    loads = with_next(present.select(key, at).distinct(), key, at, "_next")
    moved_on = records.join(loads.where(F.col("_next").isNotNull()), [key, at]).select(
        key, F.col("_next").alias(at), *values, F.lit(0).alias("_own")
    )
    sides = (
        records.withColumn("_own", F.lit(1))
        .unionByName(moved_on)
        .groupBy(key, at, *values)
        .agg(F.min("_own").alias("_least"), F.max("_own").alias("_most"))
    )
    changes = sides.where(F.col("_least") == F.col("_most")).select(key, at).distinct()
    periods = with_next(changes, key, at, "valid_to")
    return records.join(periods, [key, at]).select(
        key, *values, F.col(at).alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current")
    )
