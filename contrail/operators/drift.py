"""Drift of a landed feed: how complete and how varied each column is, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def column_drift(rows: DataFrame, at: str = "_loaded_at") -> DataFrame:
    """Per column and month of load: rows, share of NULLs, distinct values, and values never seen before.

    The feed is read once.  Its rows are counted per column, value and month, which collapses repeated values before
    the shuffle; a value's first month is then found among its counts, at most one per month.  Text is compared
    exactly.  Rows without a load time are left out.
    """
    columns = [c for c in rows.columns if c != at]
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    loaded = rows.where(F.col(at).isNotNull())
    month = F.trunc(F.to_date(at), "month").alias("load_month")
    counts = (
        loaded.select(month, F.explode(cells).alias("cell"))
        .groupBy("cell.column_name", "cell.value", "load_month")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    first = F.min("load_month").over(Window.partitionBy("column_name", "value"))
    has_value = F.col("value").isNotNull()
    monthly = (
        counts.withColumn("_first", first)
        .groupBy("column_name", "load_month")
        .agg(
            F.sum("_rows").alias("n_rows"),
            (F.coalesce(F.sum(F.when(~has_value, F.col("_rows"))), F.lit(0)) / F.sum("_rows")).alias("null_share"),
            F.count_if(has_value).alias("distinct_values"),
            F.count_if(has_value & (F.col("load_month") == F.col("_first"))).alias("new_values"),
        )
    )
    previous = F.lag("null_share").over(Window.partitionBy("column_name").orderBy("load_month"))
    return monthly.select(
        "column_name",
        "load_month",
        "n_rows",
        "null_share",
        previous.alias("previous_null_share"),
        "distinct_values",
        "new_values",
    )
