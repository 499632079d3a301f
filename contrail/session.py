"""Session helpers shared by the jobs.

Jobs interpret every timestamp and date in UTC, so the session time zone is
pinned to UTC before a job builds its plan.  Lineage is cut with reliable
checkpoints in the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


STATIC_BROADCAST = "spark.sql.autoBroadcastJoinThreshold"
STATIC_BROADCAST_DEFAULT = ("10485760", "10485760b", "10MB", "10m")
MEASURED_BROADCAST = "spark.sql.adaptive.autoBroadcastJoinThreshold"
# Largest measured size of a join side that adaptive execution broadcasts.
MEASURED_BROADCAST_BYTES = "10MB"


def use_utc(spark: SparkSession) -> SparkSession:
    """Prepare the session for a job.

    Pins the session time zone to UTC: feed times and calendar days are UTC.
    Unless the user has chosen a static broadcast threshold, turns off
    broadcasts decided from size estimates: tables that grow with the data
    are then broadcast only by adaptive execution, from their measured size.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    launched = spark.sparkContext.getConf()
    if not launched.contains(STATIC_BROADCAST) and spark.conf.get(STATIC_BROADCAST, "10485760b") in STATIC_BROADCAST_DEFAULT:
        if not launched.contains(MEASURED_BROADCAST) and spark.conf.get(MEASURED_BROADCAST, None) in (None, "", "-1"):
            spark.conf.set(MEASURED_BROADCAST, MEASURED_BROADCAST_BYTES)
        spark.conf.set(STATIC_BROADCAST, "-1")
    return spark


SHUFFLE_PIECES = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
ROWS_PER_PIECE = 250_000


def split_shuffles(rows: DataFrame) -> None:
    """Let a job shuffle in pieces that don't grow with ``rows``, the largest table it reads.

    Spark cuts every shuffle into the same number of partitions, so a task holds more rows the larger the table is.
    For a large table that number is raised, never lowered; adaptive execution merges partitions that turn out small.
    """
    conf = rows.sparkSession.conf
    pieces = rows.count() // ROWS_PER_PIECE
    if pieces > int(conf.get(SHUFFLE_PIECES, None) or conf.get("spark.sql.shuffle.partitions")):
        conf.set(SHUFFLE_PIECES, pieces)


STATE_STORE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
# Spark's state store on local disk, with a bounded memory footprint.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> SparkSession:
    """Keep streaming state in RocksDB unless the user has chosen a state store.

    The default store holds every state row in executor memory; a stream
    whose state grows with the feed (exact deduplication) needs it on disk.
    A restarted query keeps the store recorded in its checkpoint, so this
    only chooses the store of new queries.
    """
    if not spark.sparkContext.getConf().contains(STATE_STORE_PROVIDER) and spark.conf.get(
        STATE_STORE_PROVIDER, None
    ) in (None, ""):
        spark.conf.set(STATE_STORE_PROVIDER, ROCKSDB_STATE_STORE)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    It is read from ``spark.checkpoint.dir``.  Only when the setting is unset
    (a bare local session) a folder under the warehouse is used and made the
    session's checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        configured = warehouse_dir(spark).rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse folder, where published tables are stored."""
    return spark.conf.get("spark.sql.warehouse.dir")


def run_id() -> str:
    """A fresh, sortable name for the output folder of one run."""
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"run-{now}-{uuid.uuid4().hex[:8]}"
