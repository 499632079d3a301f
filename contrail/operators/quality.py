"""Data-quality checks.

A check is a DataFrame of offending rows or groups; an empty result means it
passes.  Checks stay lazy, so a report reduces each one to a count on the
executors and offending rows never travel to the driver.

"Recent" means ``ts >= as_of - hours`` with no upper bound; rows with a NULL
load time are skipped.  ``as_of`` defaults to the current time; pass it
explicitly to make a run repeatable.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import TIMESTAMP_SHAPE, parse_utc_timestamp, utc_date

AsOf = str | datetime | Column | None


def as_of_column(as_of: AsOf) -> Column:
    """The check time as a timestamp column (UTC text, a datetime, a column or now)."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, datetime):
        return F.lit(as_of)
    return parse_utc_timestamp(F.lit(as_of))


def recent(df: DataFrame, ts: str = "_loaded_at", hours: float = 24, as_of: AsOf = None) -> DataFrame:
    """Rows loaded at or after ``as_of - hours``; the bare column comparison reaches the scan."""
    cutoff = as_of_column(as_of) - F.make_dt_interval(secs=F.lit(float(hours) * 3600.0))
    return df.where(F.col(ts) >= cutoff)


# --- row and group checks ------------------------------------------------------


def check_not_null(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """One row per row and checked column that is NULL in it, named in ``check_column``.

    All columns are checked in one pass: each row yields the names of its NULL
    columns, exploded.
    """
    cols = [cols] if isinstance(cols, str) else list(cols)
    names = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    return df.where(any_null).select(F.explode(names).alias("check_column"), *df.columns)


def check_unique(df: DataFrame, col: str, include_null: bool = False) -> DataFrame:
    """Values seen on more than one row, with ``n_records``.  NULL is skipped unless asked."""
    rows = df if include_null else df.where(F.col(col).isNotNull())
    counted = rows.groupBy(col).agg(F.count(F.lit(1)).alias("n_records"))
    return counted.where(F.col("n_records") > 1)


def check_accepted_values(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Non-NULL values outside ``values`` (exact, case-sensitive), with ``n_records``."""
    bad = df.where(F.col(col).isNotNull() & ~F.col(col).isin(*list(values)))
    return bad.groupBy(col).agg(F.count(F.lit(1)).alias("n_records"))


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-NULL child keys with no parent: ``missing_id`` and the child rows carrying it.

    Child rows are counted per key first, so the anti join sees one row per
    key rather than every child row (and a hot key costs nothing extra).
    """
    keys = child.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("missing_id")).agg(
        F.count(F.lit(1)).alias("n_records")
    )
    parents = parent.select(F.col(field).alias("_parent")).where(F.col("_parent").isNotNull())
    return keys.join(parents, keys["missing_id"] == parents["_parent"], "left_anti")


def orphan_rows(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows, whole and not deduplicated, whose non-NULL key has no parent."""
    parents = parent.select(F.col(field).alias("_parent")).where(F.col("_parent").isNotNull())
    rows = child.where(F.col(col).isNotNull())
    return rows.join(parents, rows[col] == parents["_parent"], "left_anti")


def check_recent_not_null(df: DataFrame, col: str | Sequence[str], ts: str = "_loaded_at", hours: float = 24, as_of: AsOf = None) -> DataFrame:
    return check_not_null(recent(df, ts, hours, as_of), col)


def check_recent_unique(df: DataFrame, col: str, ts: str = "_loaded_at", hours: float = 24, as_of: AsOf = None) -> DataFrame:
    """Values repeated among recent rows, NULL counted as a value of its own."""
    return check_unique(recent(df, ts, hours, as_of), col, include_null=True)


def check_recent_relationships(
    child: DataFrame, col: str, parent: DataFrame, field: str, ts: str = "_loaded_at", hours: float = 24, as_of: AsOf = None
) -> DataFrame:
    """Recent child rows whose non-NULL key has no parent; parents are not limited."""
    return orphan_rows(recent(child, ts, hours, as_of), col, parent, field)


def check_positive(df: DataFrame, col: str, where: Column | None = None) -> DataFrame:
    """Rows at or below zero, within an optional scope; NULL passes."""
    scope = F.col(col) <= 0
    if where is not None:
        scope = scope & where
    return df.where(scope)


def check_timestamp_format(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per row and column whose non-NULL text lacks timestamp shape.

    Only shape counts: month 13 passes, a date alone, a zone suffix or seven
    fraction digits fail.
    """
    entries = F.array(
        *[
            F.when(F.col(c).isNotNull() & ~F.col(c).rlike(TIMESTAMP_SHAPE), F.struct(F.lit(c).alias("check_column"), F.col(c).alias("value")))
            for c in cols
        ]
    )
    bad = F.lit(False)
    for c in cols:
        bad = bad | (F.col(c).isNotNull() & ~F.col(c).rlike(TIMESTAMP_SHAPE))
    exploded = df.where(bad).select(*keep, F.explode(F.array_compact(entries)).alias("_bad"))
    return exploded.select(*keep, "_bad.check_column", "_bad.value")


def check_row_count(
    df: DataFrame,
    ts: str = "_loaded_at",
    min_value: int | None = 1,
    max_value: int | None = None,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Groups whose row count is outside inclusive bounds.

    Rows are grouped by the UTC load date (NULL load times form one group),
    and further by ``group_by`` columns when given.
    """
    counted = df.groupBy(utc_date(ts).alias("load_date"), *group_by).agg(F.count(F.lit(1)).alias("n_records"))
    outside = F.lit(False)
    if min_value is not None:
        outside = outside | (F.col("n_records") < min_value)
    if max_value is not None:
        outside = outside | (F.col("n_records") > max_value)
    return counted.where(outside)


def daily_counts(df: DataFrame, ts: str = "_loaded_at", start=None, end=None) -> DataFrame:
    """Rows per UTC load date for every date of a range, zero-filled.

    The range runs from ``start`` to ``end`` (dates, both included), each
    defaulting to the first or last load date.  The calendar is generated from
    a one-row aggregate, so it is bounded by the span of dates, not by the
    rows.
    """
    loaded = df.where(F.col(ts).isNotNull())
    counts = loaded.groupBy(utc_date(ts).alias("load_date")).agg(F.count(F.lit(1)).alias("_n"))
    bounds = counts.agg(F.min("load_date").alias("lo"), F.max("load_date").alias("hi"))
    if start is not None:
        bounds = bounds.withColumn("lo", F.lit(start).cast("date"))
    if end is not None:
        bounds = bounds.withColumn("hi", F.lit(end).cast("date"))
    calendar = bounds.where(F.col("lo").isNotNull() & (F.col("lo") <= F.col("hi"))).select(
        F.explode(F.sequence("lo", "hi")).alias("load_date")
    )
    return calendar.join(counts, "load_date", "left").select(
        "load_date", F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_records")
    )


def check_missing_load_days(df: DataFrame, ts: str = "_loaded_at", start=None, end=None) -> DataFrame:
    """Dates of a range (default: first to last load date) on which nothing was loaded."""
    return daily_counts(df, ts, start, end).where(F.col("n_records") == 0).select("load_date")


def check_volume_anomaly(
    df: DataFrame,
    ts: str = "_loaded_at",
    lookback_days: int = 14,
    threshold: float = 5.0,
    direction: str = "both",
) -> DataFrame:
    """Daily counts with the mean of the previous ``lookback_days`` dates and an anomaly flag.

    A day is anomalous at or above ``threshold`` times the trailing mean, or
    at or below the mean divided by ``threshold``; days without history, or
    with a zero mean, are not.  ``direction`` "high" or "low" keeps only one
    of the two tests.  The window runs over one row per calendar day.
    """
    if direction not in ("both", "high", "low"):
        raise ValueError(f"direction must be both, high or low, not {direction!r}")
    daily = daily_counts(df, ts)
    w = Window.orderBy("load_date").rowsBetween(-lookback_days, -1)
    with_mean = daily.select("load_date", "n_records", F.avg(F.col("n_records").cast("double")).over(w).alias("trailing_mean"))
    m, n = F.col("trailing_mean"), F.col("n_records")
    high, low = n >= m * threshold, n <= m / threshold
    test = high | low if direction == "both" else (high if direction == "high" else low)
    flag = F.when(m.isNull() | (m == 0), F.lit(False)).otherwise(test)
    return with_mean.select("load_date", "n_records", "trailing_mean", flag.alias("is_anomaly"))


def source_freshness(
    sources: Mapping[str, DataFrame],
    ts: str = "_loaded_at",
    warn_hours: float = 12,
    error_hours: float = 24,
    as_of: AsOf = None,
) -> DataFrame:
    """Per source: newest load time, its age in seconds and pass, warn or error.

    An age must exceed a limit to trip it; a source without any load time is
    an error.
    """
    now = as_of_column(as_of)
    parts = []
    for name, df in sources.items():
        parts.append(df.agg(F.max(ts).alias("max_loaded_at")).select(F.lit(name).alias("source_name"), "max_loaded_at"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = (F.unix_micros(now) - F.unix_micros("max_loaded_at")) / F.lit(1_000_000.0)
    status = (
        F.when(F.col("max_loaded_at").isNull(), "error")
        .when(F.col("age_seconds") > error_hours * 3600, "error")
        .when(F.col("age_seconds") > warn_hours * 3600, "warn")
        .otherwise("pass")
    )
    return out.select("source_name", "max_loaded_at", age.alias("age_seconds")).withColumn("status", status)


# --- reports -------------------------------------------------------------------


@dataclass(frozen=True)
class Check:
    """One declared check: its table, name, column and offending rows or groups.

    A row-level check may instead give ``source`` and ``condition``: its
    failures are the rows of ``source`` meeting ``condition`` (or, with
    ``distinct_values``, the distinct non-NULL values of ``column`` among
    them).  A report counts all row-level checks of one table in a single
    aggregate, so each table is scanned once for them.  A uniqueness check
    made by ``unique_check`` also names its ``source``; the report then
    counts it in that same aggregate, grouped by the checked column.
    """

    table: str
    name: str
    column: str
    failures: DataFrame | None = None
    source: DataFrame | None = None
    condition: Column | None = None
    distinct_values: bool = False
    weight: str | None = None
    unique: bool = False
    include_null: bool = False

    def counted(self) -> DataFrame:
        """Failures as a count of offending rows, or the sum of ``weight`` when rows are pre-counted."""
        total = F.count(F.lit(1)) if self.weight is None else F.coalesce(F.sum(self.weight), F.lit(0))
        return self.failures.agg(total.alias("failures")).select(
            F.lit(self.table).alias("table_name"),
            F.lit(self.name).alias("check_name"),
            F.lit(self.column).alias("column_name"),
            F.col("failures").cast("bigint"),
        )

    def measure(self) -> Column:
        if self.distinct_values:
            return F.count_distinct(F.when(self.condition, F.col(self.column)))
        return F.count_if(self.condition)


def row_check(table: str, name: str, column: str, source: DataFrame, condition: Column, distinct_values: bool = False) -> Check:
    return Check(table, name, column, source=source, condition=condition, distinct_values=distinct_values)


def unique_check(table: str, name: str, column: str, source: DataFrame, include_null: bool = False) -> Check:
    """Values of ``column`` on more than one row of ``source``; NULL counts only with ``include_null``."""
    failures = check_unique(source, column, include_null=include_null)
    return Check(table, name, column, failures, source=source, unique=True, include_null=include_null)


def _stacked(checks: Sequence[Check], counts: DataFrame) -> DataFrame:
    """One row per check from a one-row frame of counts ``_m0``, ``_m1``, ..."""
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c.table).alias("table_name"),
                    F.lit(c.name).alias("check_name"),
                    F.lit(c.column).alias("column_name"),
                    F.col(f"_m{i}").cast("bigint").alias("failures"),
                )
                for i, c in enumerate(checks)
            ]
        )
    )
    return counts.select(stacked.alias("c")).select("c.*")


def _row_and_unique_counted(rows: Sequence[Check], unique: Check) -> DataFrame:
    """Row-level checks and one uniqueness check of the same table in one grouped aggregate.

    Rows are grouped by the checked column, carrying each row check's count
    per group; a second, global aggregate sums those counts and counts the
    repeated values.  The table is read or derived once, and the only shuffle
    is the one the uniqueness check needs anyway, with partial counts
    combined map-side.
    """
    key = F.col(unique.column)
    per_value = unique.source.groupBy(key.alias("_key")).agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(c.condition).alias(f"_r{i}") for i, c in enumerate(rows)]
    )
    repeated = F.col("_n") > 1
    if not unique.include_null:
        repeated = repeated & F.col("_key").isNotNull()
    counts = per_value.agg(
        *[F.coalesce(F.sum(f"_r{i}"), F.lit(0)).alias(f"_m{i}") for i in range(len(rows))],
        F.count_if(repeated).alias(f"_m{len(rows)}"),
    )
    return _stacked([*rows, unique], counts)


def _row_checks_counted(checks: Sequence[Check]) -> DataFrame:
    """All row-level checks of one source in one aggregate, stacked to one row per check."""
    source = checks[0].source
    measures = [c.measure().cast("bigint").alias(f"_m{i}") for i, c in enumerate(checks)]
    return _stacked(checks, source.agg(*measures))


def quality_report(checks: Sequence[Check]) -> DataFrame:
    """One row per check with its failure count and ``pass`` or ``fail``."""
    if not checks:
        raise ValueError("no checks given")
    parts: list[DataFrame] = []
    by_source: dict[int, list[Check]] = {}
    uniques: dict[int, list[Check]] = {}
    for c in checks:
        if c.unique and c.source is not None:
            uniques.setdefault(id(c.source), []).append(c)
        elif c.failures is not None:
            parts.append(c.counted())
        else:
            by_source.setdefault(id(c.source), []).append(c)
    for key, group in by_source.items():
        pending = uniques.get(key, [])
        if pending and not any(c.distinct_values for c in group):
            parts.append(_row_and_unique_counted(group, pending.pop(0)))
        else:
            parts.append(_row_checks_counted(group))
    parts.extend(c.counted() for rest in uniques.values() for c in rest)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


ORDER_STATUSES = ("Booked", "Finished", "Cancelled")
GROUP_TYPES = ("Company", "Private Group", "Organisation")


def source_checks(feeds: Mapping[str, DataFrame], mode: str = "recent", as_of: AsOf = None, hours: float = 24) -> list[Check]:
    """The declared checks of the five landed feeds.

    ``mode="recent"`` is the nightly suite (uniqueness and relationships on
    the last ``hours``); ``mode="full"`` is the weekly audit over all rows.
    """
    full = mode == "full"

    def unique(table: str, col: str) -> Check:
        df = feeds[table]
        if full:
            return unique_check(table, "unique", col, df)
        return Check(table, "recent_unique", col, check_recent_unique(df, col, hours=hours, as_of=as_of))

    def relation(table: str, col: str, parent: str, field: str, child: DataFrame | None = None) -> Check:
        """Orphan child rows, counted per key before the anti join and summed."""
        rows = feeds[table] if child is None else child
        scoped = rows if full else recent(rows, hours=hours, as_of=as_of)
        name = ("relationships" if full else "recent_relationships") + f":{parent}.{field}"
        orphans = check_relationships(scoped, col, feeds[parent], field)
        return Check(table, name, col, orphans, weight="n_records")

    def not_null(table: str, col: str) -> Check:
        return row_check(table, "not_null", col, feeds[table], F.col(col).isNull())

    def accepted(table: str, col: str, values: Sequence[str]) -> Check:
        bad = F.col(col).isNotNull() & ~F.col(col).isin(*values)
        return row_check(table, "accepted_values", col, feeds[table], bad, distinct_values=True)

    trip_planes = feeds["trip_feed"].withColumn("airplane_id", F.col("airplane_id").try_cast("bigint"))
    return [
        not_null("customer_feed", "customer_id"),
        unique("customer_feed", "customer_id"),
        not_null("customer_feed", "email"),
        not_null("customer_group_feed", "id"),
        unique("customer_group_feed", "id"),
        accepted("customer_group_feed", "type", GROUP_TYPES),
        not_null("aeroplane_feed", "airplane_id"),
        unique("aeroplane_feed", "airplane_id"),
        not_null("trip_feed", "trip_id"),
        unique("trip_feed", "trip_id"),
        not_null("trip_feed", "airplane_id"),
        relation("trip_feed", "airplane_id", "aeroplane_feed", "airplane_id", child=trip_planes),
        Check("order_feed", "row_count_min_1_per_load_date", "_loaded_at", check_row_count(feeds["order_feed"])),
        not_null("order_feed", "order_id"),
        unique("order_feed", "order_id"),
        accepted("order_feed", "status", ORDER_STATUSES),
        not_null("order_feed", "customer_id"),
        relation("order_feed", "customer_id", "customer_feed", "customer_id"),
        not_null("order_feed", "trip_id"),
        relation("order_feed", "trip_id", "trip_feed", "trip_id"),
    ]


def star_checks(tables: Mapping[str, DataFrame], mode: str = "recent", as_of: AsOf = None, fact_hours: float = 72) -> list[Check]:
    """The declared checks of the dimensions and the fact.

    Dimension keys are checked over all rows.  The fact is checked on its last
    ``fact_hours`` of loads in ``recent`` mode, over all rows in ``full`` mode,
    where the price check also loses its scope.
    """
    full = mode == "full"
    checks: list[Check] = []
    for table, cols in (
        ("dim_customer", ("customer_key", "customer_id")),
        ("dim_aeroplane", ("aeroplane_key",)),
        ("dim_location", ("location_key",)),
        ("dim_trip", ("trip_key",)),
    ):
        df = tables[table]
        for c in cols:
            checks.append(row_check(table, "not_null", c, df, F.col(c).isNull()))
            checks.append(unique_check(table, "unique", c, df))
    fact = tables["fct_orders"]
    scoped = fact if full else recent(fact, hours=fact_hours, as_of=as_of)
    prefix = "" if full else "recent_"
    for c in ("order_id", "trip_key", "customer_key", "order_date"):
        checks.append(row_check("fct_orders", f"{prefix}not_null", c, scoped, F.col(c).isNull()))
    checks.append(unique_check("fct_orders", f"{prefix}unique", "order_id", scoped, include_null=not full))
    checks.append(row_check("fct_orders", "positive", "price_eur", scoped, F.col("price_eur") <= 0))
    return checks


def fact_recent_checks(fact: DataFrame, hours: float = 72, as_of: AsOf = None) -> DataFrame:
    """Missing keys and repeated order ids among the fact's recent rows, one row per check.

    The four NULL counts share one aggregate over the recent rows.
    """
    rows = recent(fact, hours=hours, as_of=as_of)
    nulls = rows.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in ("order_id", "trip_key", "customer_key", "order_date")]
    )
    stacked = nulls.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f"{c}_not_null").alias("check_name"), F.col(c).cast("bigint").alias("failures"))
                    for c in ("order_id", "trip_key", "customer_key", "order_date")
                ]
            )
        ).alias("c")
    ).select("c.*")
    dupes = check_unique(rows, "order_id", include_null=True).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("order_id_unique").alias("check_name"), F.col("failures").cast("bigint")
    )
    out = stacked.unionByName(dupes)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
