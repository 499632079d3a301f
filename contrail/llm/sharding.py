"""Shards of limited size by extendible hashing.

A shard holds all rows whose hash starts with its bits. Only a shard over the limit splits, on one more bit, so the
others keep their rows as a corpus grows. The directory lists the shards in order of their bits; a row's shard is
found by binary search.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import stored

# Bits by which one pass over the sizes deepens the directory at most, and the sums that it may bring to the driver.
PASS_BITS = 12
PASS_SUMS = 1 << 20
ALL_BITS = 60


def directory(sized: DataFrame, limit: int) -> list[tuple[str, int]]:
    """The shards' bits and sizes, in order, for rows of ``hash`` (60 bits) and ``bytes``.

    The driver holds one entry for each shard, and in each pass up to ``PASS_SUMS`` sums, or two for each shard still
    over the limit.
    Rows with equal hashes can't be told apart; if they exceed the limit together, their shard does too.
    """
    done: list[tuple[str, int]] = []
    open_ = [""]
    depth = 0
    while open_:
        prefix = F.lpad(F.conv(F.shiftright("hash", ALL_BITS - depth).cast("string"), 10, 2), depth, "0")
        rows = sized if depth == 0 else sized.join(
            F.broadcast(sized.sparkSession.createDataFrame([(bits,) for bits in open_], "bits string")),
            prefix == F.col("bits"),
            "left_semi",
        )
        first = depth == 0
        step = min(PASS_BITS, max(1, (PASS_SUMS // len(open_)).bit_length() - 1), ALL_BITS - depth)
        depth += step
        cells = rows.groupBy(F.shiftright("hash", ALL_BITS - depth).alias("cell")).agg(F.sum("bytes")).collect()
        sums = {f"{cell:0{depth}b}": size for cell, size in cells}
        levels = [sums]
        for _ in range(step):
            wider: dict[str, int] = {}
            for bits, size in levels[-1].items():
                wider[bits[:-1]] = wider.get(bits[:-1], 0) + size
            levels.append(wider)
        reached = open_
        for level in reversed(levels if first else levels[:-1]):
            if first and level is levels[-1]:
                children = [""]
            else:
                children = [bits + digit for bits in reached for digit in "01"]
            reached = [bits for bits in children if level.get(bits, 0) > limit]
            done += [(bits, level.get(bits, 0)) for bits in children if level.get(bits, 0) <= limit]
        if depth >= ALL_BITS:
            done += [(bits, sums[bits]) for bits in reached]
            reached = []
        open_ = reached
    return sorted(done)


def assign_shards(rows: DataFrame, key: str, size: str, limit: int) -> DataFrame:
    """``rows`` with the bits of each row's ``shard`` and the ``shard_bytes`` of all its rows.

    Shards stay within ``limit`` bytes, save one that holds a single larger row or equal rows only. Rows with the same
    key share a shard unless they exceed the limit by themselves; then all their columns decide. A null size is zero.
    Columns named like the results are replaced. A table without rows gives none.
    """
    rows = rows.drop("shard", "shard_bytes")
    parts = [F.shiftrightunsigned(F.xxhash64(*columns), 34) for columns in ([key], rows.columns)]
    hashed = F.shiftleft(parts[0], 30).bitwiseOR(parts[1])
    sized = stored(rows.select(hashed.alias("hash"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("bytes")))
    shards = directory(sized, limit)
    firsts = np.array([int(bits.ljust(ALL_BITS, "0"), 2) for bits, _ in shards], np.int64)
    names = pa.array([bits for bits, _ in shards], pa.string())
    sizes = pa.array([size for _, size in shards], pa.int64())

    @F.arrow_udf("struct<shard:string,shard_bytes:long>")
    def find(hashes: pa.Array) -> pa.Array:
        at = pa.array(np.searchsorted(firsts, hashes.to_numpy(zero_copy_only=False), "right") - 1)
        return pa.StructArray.from_arrays([names.take(at), sizes.take(at)], ["shard", "shard_bytes"])

    found = rows.select(F.struct(*rows.columns).alias("row"), find(hashed).alias("found"))
    return found.select("row.*", "found.shard", "found.shard_bytes")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write each shard of ``assign_shards`` as one folder of Parquet files under a new path."""
    assigned.repartition("shard").write.partitionBy("shard").parquet(path)
