"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from contrail.session import checkpoint_dir, run_id


# Parquet buffers and reads a whole row group at once, which for small rows may be thousands.
LARGE_ROWS = 4


def stored(rows: DataFrame, large_rows: bool = False) -> DataFrame:
    """Write rows as a Parquet table in the checkpoint folder and read them back.

    What follows starts from the files, so lost executors cost no recomputation and no plan runs twice. With
    ``large_rows``, for rows of megabytes, a task holds only ``LARGE_ROWS`` of them at a time.
    """
    path = f"{checkpoint_dir(rows.sparkSession).rstrip('/')}/{run_id()}"
    writer = rows.write.option("compression", "zstd")
    if large_rows:
        writer = writer.option("parquet.block.row.count.limit", LARGE_ROWS)
    writer.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
