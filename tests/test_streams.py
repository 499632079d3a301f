"""Streams survive restarts and replayed micro-batches without adding or losing rows.

The landing folder is built by the test: the order feed is split by load
time into several files, which land in two rounds.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from contrail.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck, scale_dir

SCALE = "sf0.001"
SQL = reference_sql()


def land(folder: str, parts: int = 4) -> list[str]:
    """Split the order feed into ``parts`` files by load time (NULL load times in the last)."""
    table = pq.read_table(os.path.join(scale_dir(SCALE), "order_feed.parquet"))
    ts = pc.cast(table["_loaded_at"], "int64")
    lo, hi = pc.min(ts).as_py(), pc.max(ts).as_py()
    step = (hi - lo) // parts + 1
    files = []
    for i in range(parts):
        a, b = lo + i * step, lo + (i + 1) * step
        mask = pc.and_(pc.greater_equal(ts, a), pc.less(ts, b))
        if i == parts - 1:
            mask = pc.or_(pc.fill_null(mask, False), pc.is_null(ts))
        chunk = table.filter(pc.fill_null(mask, False))
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        files.append((path, chunk))
    return files


def write(files, which, folder):
    for path, chunk in files[which]:
        pq.write_table(chunk, path)


def drop_last_commit(checkpoint: str) -> None:
    """Forget the last committed micro-batch, so the next run replays it."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.fixture
def landing(scratch, request):
    folder = os.path.join(scratch, f"landing-{request.node.name}")
    os.makedirs(folder)
    return folder


def run_twice_and_replay(spark, scratch, landing, job, name, **kw):
    files = land(landing)
    target = os.path.join(scratch, f"target-{name}")
    checkpoint = os.path.join(scratch, f"cp-{name}")
    con = duck(scale_dir(SCALE))
    want = rows_of_duck(con, SQL[name])
    root = scale_dir(SCALE)
    # first round: half of the files have landed
    write(files, slice(0, 2), landing)
    job(spark, root, target=target, checkpoint=checkpoint, source=landing, max_files_per_trigger=1, **kw)
    # second round: the rest lands; the stream resumes from its checkpoint
    write(files, slice(2, None), landing)
    got = rows_of_spark(job(spark, root, target=target, checkpoint=checkpoint, source=landing, max_files_per_trigger=1, **kw))
    assert_same_rows(got, want, f"{name} after restart")
    # a replayed micro-batch changes nothing
    drop_last_commit(checkpoint)
    got = rows_of_spark(job(spark, root, target=target, checkpoint=checkpoint, source=landing, max_files_per_trigger=1, **kw))
    assert_same_rows(got, want, f"{name} after replay")


def test_disk_state_store_only_when_none_is_named(spark):
    from contrail.session import ROCKSDB_STATE_STORE, STATE_STORE_PROVIDER, use_disk_state

    hdfs = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    before = spark.conf.get(STATE_STORE_PROVIDER, None)
    try:
        spark.conf.set(STATE_STORE_PROVIDER, hdfs)
        use_disk_state(spark)
        assert spark.conf.get(STATE_STORE_PROVIDER) == hdfs
        spark.conf.unset(STATE_STORE_PROVIDER)
        use_disk_state(spark)
        assert spark.conf.get(STATE_STORE_PROVIDER) == ROCKSDB_STATE_STORE
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE_PROVIDER)
        else:
            spark.conf.set(STATE_STORE_PROVIDER, before)
