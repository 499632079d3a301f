"""Staging: rename and type each landed feed, keeping every row.

Staging never filters, trims or deduplicates; it only casts and renames, so
it stays a lazy projection that Catalyst folds into the scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import parse_price, parse_utc_timestamp, whole_number


def snake_case(header: str) -> str:
    """``Customer Group ID`` -> ``customer_group_id``; ``_loaded_at`` is kept."""
    return re.sub(r"\s+", "_", header.strip()).lower()


def normalize_columns(df: DataFrame) -> DataFrame:
    """Give display headers snake-case names, keeping every value."""
    return df.toDF(*[snake_case(c) for c in df.columns])


def stage_customer(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("name").alias("customer_name"),
        F.col("customer_group_id").cast("bigint").alias("customer_group_id"),
        "email",
        "phone_number",
        "_loaded_at",
    )


def stage_customer_group(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("id").cast("bigint").alias("customer_group_id"),
        F.col("type").alias("customer_group_type"),
        F.col("name").alias("customer_group_name"),
        "registry_number",
        "_loaded_at",
    )


def stage_aeroplane(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("airplane_id").cast("bigint").alias("airplane_id"),
        "airplane_model",
        "manufacturer",
        "_loaded_at",
    )


def stage_trip(raw: DataFrame) -> DataFrame:
    """Typed ids; departure and arrival text read as UTC instants."""
    return raw.select(
        F.col("trip_id").cast("bigint").alias("trip_id"),
        "origin_city",
        "destination_city",
        whole_number("airplane_id").alias("airplane_id"),
        parse_utc_timestamp("start_timestamp").alias("start_timestamp"),
        parse_utc_timestamp("end_timestamp").alias("end_timestamp"),
        "_loaded_at",
    )


def stage_order(raw: DataFrame, keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Typed ids; the price text as a two-decimal amount (an error if not a number).

    ``keep`` passes further columns of ``raw`` through unchanged.
    """
    return raw.select(
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("trip_id").cast("bigint").alias("trip_id"),
        parse_price("price_eur").alias("price_eur"),
        "seat_no",
        "status",
        "_loaded_at",
        *keep,
    )
