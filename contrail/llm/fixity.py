"""Finding damaged records in a replica of an archive without comparing every record.

Both archives' records are hashed into trees over ranges of their positions. Equal roots prove equal archives;
otherwise only branches that differ are followed down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import stored

# A node covers 2**6 nodes of the level below.
RANGE_BITS = 6


def _node(children: DataFrame, node: Column) -> DataFrame:
    """Hash children into their nodes.

    A child's digest covers its own position, so adding up digests (in 32-bit words) fixes the order, too. Sums are
    combined before the shuffle, and no task gathers a node's children.
    """
    words = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("decimal(20,0)") for i in range(8)]
    sums = children.groupBy(node.alias("node")).agg(*(F.sum(word).alias(f"w{i}") for i, word in enumerate(words)))
    return sums.select("node", F.sha2(F.concat_ws(",", "node", *(f"w{i}" for i in range(8))), 256).alias("digest"))


def build_tree(records: DataFrame, position: str, levels: int) -> list[DataFrame]:
    """The tree's levels from single positions up to the roots, as stored tables of ``node`` and ``digest``.

    A record's digest covers all columns, null or not. Several records at one position are hashed together. Records
    without a position are spread over negative ones by their digest, under a root of their own.
    """
    digest = F.sha2(F.to_json(F.struct(*records.columns), {"ignoreNullFields": "false"}), 256)
    hashed = records.select(F.col(position).cast("long").alias("node"), digest.alias("digest"))
    spread = -1 - F.pmod(F.xxhash64("digest"), F.lit(1 << RANGE_BITS * 3))
    tree = [stored(_node(hashed, F.coalesce("node", spread)))]
    for _ in range(levels):
        tree.append(stored(_node(tree[-1], F.shiftright("node", RANGE_BITS))))
    return tree


def audit(original: DataFrame, replica: DataFrame, position: str) -> DataFrame:
    """Positions at which the replica differs, each with ``damage``: changed, missing or added.

    Both tables need the same columns. Equal archives, or two without rows, give no rows. Records without a position
    show under negative numbers made from their digests, so a changed one counts as missing and added.
    """
    highest = max(t.agg(F.max(F.abs(F.col(position).cast("long")))).first()[0] or 0 for t in (original, replica))
    levels = -(-max(highest, 1).bit_length() // RANGE_BITS)
    trees = [build_tree(table, position, levels) for table in (original, replica)]
    differing = None
    for ours, theirs in zip(*(reversed(tree) for tree in trees)):
        if differing is not None:
            parents = differing.select(F.col("node").alias("parent"))
            ours, theirs = (
                side.join(parents, F.shiftright(side["node"], RANGE_BITS) == parents["parent"], "left_semi")
                for side in (ours, theirs)
            )
        both = ours.withColumnRenamed("digest", "ours").join(theirs.withColumnRenamed("digest", "theirs"), "node", "full")
        differing = stored(both.where(~F.col("ours").eqNullSafe(F.col("theirs"))))
    damage = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "added").otherwise("changed")
    return differing.select(F.col("node").alias("position"), damage.alias("damage"))
