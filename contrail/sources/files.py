"""Readers for landed files: CSV with a header, JSON lines and Parquet.

Each reader takes a declared schema, so no job depends on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv_source(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder of comma-separated files with a header row.

    Columns bind by position to ``schema``; a cell that does not fit its type
    becomes NULL.
    """
    return spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(path)


def read_json_source(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON-lines files under a declared schema."""
    return spark.read.schema(schema).json(path)


def read_parquet_source(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet files, under ``schema`` when one is given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def load_seed(
    spark: SparkSession, path: str, schema: T.StructType, name: str, database: str = "star"
) -> DataFrame:
    """Load a comma-separated lookup file into table ``database.name`` and return the stored table."""
    from contrail.sources.catalog import publish_table

    return publish_table(read_csv_source(spark, path, schema), name, database=database)
