"""Parsing of landed text into typed values, independent of ANSI settings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(18,2)"

# Timestamp shape: date, a space or 'T', hh:mm:ss, an optional 1-6 digit
# fraction, and nothing after it (\z, so a trailing newline fails too).
TIMESTAMP_SHAPE = r"\A\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_price(text: str | Column, name: str = "price_eur") -> Column:
    """Decimal text as ``decimal(18,2)``, rounded half away from zero.

    NULL stays NULL.  Text that is not a number stops the job with an error:
    a price must never silently turn into a missing value.
    """
    t = _col(text)
    amount = t.try_cast(PRICE_TYPE)
    return F.when(
        t.isNotNull() & amount.isNull(),
        F.raise_error(F.concat(F.lit(f"{name} is not a decimal amount: "), t)),
    ).otherwise(amount).cast(PRICE_TYPE)


def whole_number(text: str | Column) -> Column:
    """Text read as a bigint; NULL or text that is no whole number gives NULL."""
    return _col(text).try_cast("bigint")


def parse_utc_timestamp(text: str | Column) -> Column:
    """Timestamp text read as a UTC instant.

    Accepts a date alone (midnight), or a date and a time joined by a space or
    ``T`` with an optional fraction of up to six digits and an optional ``Z``.
    The text is given an explicit ``Z`` so that the session zone never shifts
    it.  Other text gives NULL.
    """
    t = F.regexp_replace(_col(text), "Z$", "")
    with_time = F.when(F.length(t) == 10, F.concat(t, F.lit("T00:00:00"))).otherwise(t)
    return F.try_to_timestamp(F.concat(with_time, F.lit("Z")))


def has_timestamp_shape(text: str | Column) -> Column:
    return _col(text).rlike(TIMESTAMP_SHAPE)


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Whole hours from start to end, truncated toward zero."""
    return F.timestamp_diff("HOUR", _col(start), _col(end))


duration_hours = hours_between


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant; jobs run with the session zone pinned to UTC."""
    return F.to_date(_col(ts))


def order_date(trip_start: str | Column) -> Column:
    """An order is dated by its trip's departure day."""
    return utc_date(trip_start)
