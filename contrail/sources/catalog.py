"""Named tables and views.

Published tables are never overwritten in place: every write goes to a fresh
folder of its own run under the warehouse, and the table name is then pointed
at it.  A reader of the previous version is never disturbed, and replacing a
table in full never has to delete anything.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.keys import pack_keys, unpack_keys, unpacked_key
from contrail.session import run_id, warehouse_dir

DEFAULT_DATABASE = "star"
# Surrogate keys are hexadecimal text, which Parquet's default compression leaves as long as it is.
COMPRESSION = "zstd"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def table_location(spark: SparkSession, qualified: str) -> str | None:
    """Storage folder of a registered table, or None when the name is unknown."""
    if not spark.catalog.tableExists(qualified):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(qualified)}").collect()
    for row in rows:
        if row[0] == "Location":
            return row[1]
    return None


def _same_location(a: str | None, b: str) -> bool:
    if a is None:
        return False

    def norm(p: str) -> str:
        p = p.rstrip("/")
        return p[len("file:") :] if p.startswith("file:") else p

    return norm(a) == norm(b)


def register_source(
    spark: SparkSession,
    name: str,
    path: str,
    fmt: str,
    schema: T.StructType,
    database: str = "raw",
) -> str:
    """Expose landed files as ``database.name`` with a declared schema.

    Safe to repeat: a table already pointing at ``path`` is left as it is.  A
    name pointing elsewhere is re-pointed; dropping an external table's entry
    never touches its files.
    """
    ensure_database(spark, database)
    qualified = f"{database}.{name}"
    if _same_location(table_location(spark, qualified), path):
        return qualified
    if spark.catalog.tableExists(qualified):
        spark.sql(f"DROP TABLE {_quote(qualified)}")
    options = {"header": "true"} if fmt == "csv" else {}
    spark.catalog.createTable(qualified, path=path, source=fmt, schema=schema, **options)
    return qualified


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a result without storing it; the view stays a lazy plan."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def new_table_path(spark: SparkSession, name: str, database: str = DEFAULT_DATABASE) -> str:
    """A fresh folder for one version of a table, never used before."""
    base = warehouse_dir(spark).rstrip("/")
    return f"{base}/contrail/{database}/{name}/{run_id()}"


def _has_columns_of(spark: SparkSession, qualified: str, path: str) -> bool:
    """Whether the name is a table with exactly the columns stored at ``path``, and neither has partitions."""
    if not spark.catalog.tableExists(qualified) or any(c.isPartition for c in spark.catalog.listColumns(qualified)):
        return False
    # Looked up recursively, files show no partition columns.
    in_files = spark.read.option("recursiveFileLookup", "true").parquet(path).schema
    return in_files == spark.read.parquet(path).schema == spark.table(qualified).schema


def point_table(spark: SparkSession, name: str, path: str, database: str = DEFAULT_DATABASE) -> str:
    """Make ``database.name`` the table stored at ``path``, replacing any previous one.

    A table without partitions whose columns stay the same moves in one catalog step, so readers always find it.
    Other tables are dropped and created anew.
    """
    ensure_database(spark, database)
    qualified = f"{database}.{name}"
    if _has_columns_of(spark, qualified, path):
        spark.sql(f"ALTER TABLE {_quote(qualified)} SET LOCATION '{path}'")
        return qualified
    for attempt in range(3):
        spark.sql(f"DROP TABLE IF EXISTS {_quote(qualified)}")
        try:
            spark.catalog.createTable(qualified, path=path, source="parquet", compression=COMPRESSION)
            if any(c.isPartition for c in spark.catalog.listColumns(qualified)):
                # the catalog tracks partitions of a partitioned table: register the written ones
                spark.catalog.recoverPartitions(qualified)
            return qualified
        except Exception:
            # another job may have re-pointed the same name in between; try again
            if attempt == 2:
                raise
    return qualified


def publish_snapshot(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType,
    database: str = DEFAULT_DATABASE,
    where: str = "true",
) -> DataFrame:
    """Move ``database.name`` to the complete rows stored at ``path`` (those that pass ``where``) in one catalog step.

    The name is a view, so replacing it never leaves a moment without a table, as dropping and creating one would.
    """
    ensure_database(spark, database)
    columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema)
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT {columns} FROM parquet.`{path}` WHERE {where}")
    return spark.table(f"{database}.{name}")


def publish_table(
    df: DataFrame,
    name: str,
    *,
    database: str = DEFAULT_DATABASE,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Replace table ``database.name`` in full with ``df`` and return the stored table."""
    spark = df.sparkSession
    path = new_table_path(spark, name, database)
    writer = df.write.mode("errorifexists").format("parquet").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    point_table(spark, name, path, database)
    return spark.table(f"{database}.{name}")


def cluster_rows(
    df: DataFrame,
    partition_col: str,
    partition_value: Column,
    by: Sequence[str],
    keys: Sequence[str] = (),
    ids: Mapping[str, str] | None = None,
) -> DataFrame:
    """Order rows by partition value and ``by`` across all output files, so that filters on them can skip files.

    Range partitioning samples the rows first, which reads the input once more; every later read that filters by
    these columns opens only the files whose range it needs.  Surrogate ``keys`` are shuffled in half their length, or
    not at all if they are the hash of the column that ``ids`` names.
    """
    keyed = pack_keys(df.withColumn(partition_col, partition_value), *keys, ids=ids)
    ranges = [unpacked_key(c, ids) if c in keys else F.col(c) for c in by]
    ranged = unpack_keys(keyed.repartitionByRange(F.col(partition_col), *ranges), *keys, ids=ids)
    return ranged.select(*df.columns, partition_col).sortWithinPartitions(partition_col, *by)


def write_clustered(
    df: DataFrame,
    name: str,
    *,
    by: Sequence[str],
    partition_col: str,
    partition_value: Column,
    database: str = DEFAULT_DATABASE,
    keys: Sequence[str] = (),
    ids: Mapping[str, str] | None = None,
) -> DataFrame:
    """Store a table partitioned by ``partition_col`` and clustered on ``by``.

    For ``keys`` and ``ids`` see ``cluster_rows``; the columns that ``ids`` names are not stored.
    """
    return publish_table(
        cluster_rows(df, partition_col, partition_value, by, keys, ids).drop(*(ids or {}).values()),
        name,
        database=database,
        partition_by=[partition_col],
    )


def month_of(date_col: str) -> Column:
    return F.trunc(F.col(date_col), "month")
