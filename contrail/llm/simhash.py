"""Near-duplicate documents by SimHash fingerprints.

To find all fingerprints within a few bits of each other, every fingerprint lists all variants within half that
distance. Two fingerprints are close enough exactly if they meet in a variant.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.tables import stored
from contrail.operators.graph import connected_components

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SEED = 42
# Hashes counted at once; each needs 64 bytes.
STEP = 65_536


def fingerprint_text(text: str, shingle: int) -> int:
    """The unsigned fingerprint of one text: each bit that over half of its shingles' hashes have."""
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), map(b" ".join, shingles)), ">u8")
    votes = np.zeros(64, np.int64)
    for low in range(0, len(hashes), STEP):
        part = hashes[low : low + STEP].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def simhash(shingle: int = 3):
    """A column function from texts to 64-bit SimHash fingerprints (as signed longs).

    Only A-Z are lower-cased and ASCII white space separates words. A text with fewer words than a shingle is one
    shingle; a null text or one without words has fingerprint zero. Repeated shingles count each time.
    """

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        values = [fingerprint_text(text.as_py() or "", shingle) for text in texts]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return fingerprint


def close_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(src, dst)`` that connect all distinct fingerprints within ``max_distance`` bits of each other.

    All fingerprints that meet in a variant are within ``max_distance`` of each other, so a chain through them
    connects them as all their pairs would, with no more links than rows. An odd distance has no half and is refused.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    flips = [sum(1 << b for b in bits) for n in range(max_distance // 2 + 1) for bits in combinations(range(64), n)]
    masks = F.array(*(F.lit(flip - (1 << 64) if flip >> 63 else flip).cast("long") for flip in flips))
    variants = fingerprints.select("fingerprint", F.explode(masks).alias("mask")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant")
    )
    before = F.lag("fingerprint").over(Window.partitionBy("variant").orderBy("fingerprint"))
    return (
        variants.select(F.col("fingerprint").alias("src"), before.alias("dst"))
        .where(F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_distance)
        .distinct()
    )


def near_duplicates(docs: DataFrame, id: str = "doc_id", max_distance: int = 2) -> DataFrame:
    """Group documents whose ``fingerprint`` columns chain within ``max_distance`` bits.

    Returns the rows of ``docs`` with ``group_key`` (equal within a group, different between groups) and
    ``component_id`` (the smallest id in the group; null if all ids there are null). Columns of these names in
    ``docs`` are replaced. Repeated rows stay, in one group; a row without a fingerprint stays without a group; a
    table without rows gives none. ``docs`` is read twice, so store it first if it is costly.
    """
    docs = docs.drop("group_key", "component_id")
    distinct = stored(docs.where(F.col("fingerprint").isNotNull()).groupBy("fingerprint").agg(F.min(id).alias("first_id")))
    groups = connected_components(stored(close_links(distinct, max_distance)))
    rooted = distinct.join(groups, distinct["fingerprint"] == groups["vertex"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group_key")
    )
    firsts = rooted.groupBy("group_key").agg(F.min("first_id").alias("component_id"))
    return docs.join(rooted.drop("first_id").join(firsts, "group_key"), "fingerprint", "left")
