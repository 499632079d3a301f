"""Nearest vectors by inner product, through a navigable small-world graph for each shard of the vectors.

A shard's graph has levels: every node is on the lowest, and each level above holds about a sixteenth of the one
below. Neighbours are stored as flat arrays. A search walks down from the top level, keeping the best nodes seen, and
the shards' results are merged. Copies of a vector share one node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.tables import stored

SHARD_VECTORS = 8192
QUERY_BLOCK = 1024
LINKS = 16
LEVEL_SHARE = 16
# Nodes kept in view during a search, and how many of them are followed at a time.
VIEW = 128
STEP = 4


def _nearest_links(points: np.ndarray) -> np.ndarray:
    """For each point ``2 * LINKS`` neighbours (its own number fills gaps); all points have the same length.

    Half are its own choice: near points, first those that no chosen point is nearer to, so that links lead in many
    directions. The other half are points that chose it.
    """
    count = len(points)
    links = np.repeat(np.arange(count)[:, None], 2 * LINKS, axis=1)
    seen = min(3 * LINKS, count - 1)
    if not seen:
        return links
    own = min(LINKS, seen)
    for low in range(0, count, 512):
        rows = np.arange(low, min(low + 512, count))
        near = points[rows] @ points.T
        near[np.arange(len(rows)), rows] = -np.inf
        chosen = np.argpartition(-near, seen - 1, axis=1)[:, :seen]
        order = np.argsort(-np.take_along_axis(near, chosen, 1), axis=1, kind="stable")
        chosen = np.take_along_axis(chosen, order, 1)
        to_point = np.take_along_axis(near, chosen, 1)
        between = points[chosen] @ points[chosen].transpose(0, 2, 1)
        free = np.ones(chosen.shape, bool)
        for at in range(1, seen):
            free[:, at] = ~(free[:, :at] & (between[:, at, :at] > to_point[:, at, None])).any(axis=1)
        order = np.argsort(~free, axis=1, kind="stable")[:, :own]
        links[rows, :own] = np.take_along_axis(chosen, order, 1)
    # Points that chose each point, nearest first.
    source, target = np.repeat(np.arange(count), own), links[:, :own].ravel()
    nearness = np.einsum("ij,ij->i", points[source], points[target])
    order = np.lexsort((-nearness, target))
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    kept = place < LINKS
    links[target[kept], LINKS + place[kept]] = source[kept]
    return links


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The neighbour lists of all levels, one after another from the lowest, and the number of nodes on each.

    A level's nodes are the first of the array. One more coordinate gives all vectors the same length, so the nearest
    points in the graph are also those with the largest inner products.
    """
    lengths = (vectors**2).sum(axis=1)
    points = np.concatenate([vectors, np.sqrt(np.maximum(lengths.max() - lengths, 0))[:, None]], axis=1)
    sizes = [len(points)]
    while sizes[-1] > VIEW:
        sizes.append(sizes[-1] // LEVEL_SHARE)
    return np.concatenate([_nearest_links(points[:size]) for size in sizes]).astype(np.int32), np.array(sizes)


def search_graph(vectors: np.ndarray, links: np.ndarray, sizes: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """The nodes in view of each query at the end, best first; -1 fills up where there are fewer."""
    rows = np.arange(len(queries))[:, None]
    nodes = np.repeat(np.arange(sizes[-1])[None, :VIEW], len(queries), axis=0)
    starts = np.cumsum(sizes) - sizes
    for level in reversed(range(len(sizes))):
        level_links = links[starts[level] : starts[level] + sizes[level]]
        seen = np.zeros((len(queries), sizes[level] + 1), bool)
        seen[rows, nodes] = True
        near = np.where(nodes < 0, -np.inf, np.einsum("qd,qnd->qn", queries, vectors[nodes]))
        followed = nodes < 0
        while not followed.all():
            at = np.argsort(np.where(followed, np.inf, -near), axis=1, kind="stable")[:, :STEP]
            fresh = ~np.take_along_axis(followed, at, 1)
            followed[rows, at] = True
            reached = np.where(fresh[:, :, None], level_links[np.take_along_axis(nodes, at, 1)], -1)
            reached = np.sort(reached.reshape(len(queries), -1), axis=1)
            reached[:, 1:][reached[:, 1:] == reached[:, :-1]] = -1
            reached[seen[rows, reached]] = -1
            seen[rows, reached] = True
            seen[:, -1] = False
            new = np.where(reached < 0, -np.inf, np.einsum("qd,qnd->qn", queries, vectors[reached]))
            nodes, near = np.concatenate([nodes, reached], axis=1), np.concatenate([near, new], axis=1)
            followed = np.concatenate([followed, reached < 0], axis=1)
            best = np.argsort(-near, axis=1, kind="stable")[:, :VIEW]
            nodes, near, followed = (np.take_along_axis(x, best, 1) for x in (nodes, near, followed))
    return nodes


def usable(vector: str):
    """Whether a vector can take part: not null or zero, and every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, id: str, vector: str, top: int) -> DataFrame:
    """One row per shard: its distinct vectors, the ids of each, and the graph; stored.

    Of equal vectors the ``top + 1`` smallest ids are kept: no query can return more of them, itself left out.
    """
    rows = vectors.where(F.col(id).isNotNull() & usable(vector)).select(
        F.col(id).cast("long").alias("id"), F.col(vector).cast("array<float>").alias("vector")
    )
    copies = Window.partitionBy("vector").orderBy("id")
    distinct = stored(
        rows.withColumn("copy", F.row_number().over(copies))
        .where(F.col("copy") <= top + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )
    shards = -(-distinct.count() // SHARD_VECTORS)

    def build(shard: pa.Table) -> pa.Table:
        points = np.stack(shard["vector"].to_numpy())
        links, sizes = build_graph(points)
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "vectors": [points.tobytes()],
                "links": [links.tobytes()],
                "sizes": [sizes],
                "ids": [shard["ids"].to_pylist()],
            }
        )

    return stored(
        distinct.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(max(1, shards))))
        .groupBy("shard")
        .applyInArrow(build, "shard long, vectors binary, links binary, sizes array<long>, ids array<array<long>>")
    )


def _search_shard(row: dict, top: int) -> dict[str, np.ndarray]:
    """The ``top`` nearest rows of one shard for each query of one block, by exact inner products."""
    query_ids = np.array([q["id"] for q in row["queries"]])
    queries = np.array([q["vector"] for q in row["queries"]], np.float32)
    vectors = np.frombuffer(row["vectors"], np.float32).reshape(-1, queries.shape[1])
    links = np.frombuffer(row["links"], np.int32).reshape(-1, 2 * LINKS)
    nodes = search_graph(vectors, links, np.array(row["sizes"]), queries)
    owner, place = np.nonzero(nodes >= 0)
    nodes = nodes[owner, place]
    score = (queries[owner].astype(float) * vectors[nodes].astype(float)).sum(axis=1)
    counts = np.fromiter(map(len, row["ids"]), np.int64)
    owner, score = np.repeat(owner, counts[nodes]), np.repeat(score, counts[nodes])
    found = np.concatenate([row["ids"][n] for n in nodes.tolist()])
    other = found != query_ids[owner]
    owner, score, found = owner[other], score[other], found[other]
    order = np.lexsort((found, -score, owner))
    owner, score, found = owner[order], score[order], found[order]
    kept = np.arange(len(owner)) - np.searchsorted(owner, owner) < top
    return {"query_id": query_ids[owner[kept]], "id": found[kept], "score": score[kept]}


def nearest(vectors: DataFrame, queries: DataFrame, id: str, vector: str, top: int = 20) -> DataFrame:
    """For each query row its ``top`` nearest rows by inner product, as ``query_id``, ``rank``, ``id``, ``score``.

    The query's own id is left out; ties go to the smaller id. Rows with a null id or an unusable vector (see
    ``usable``) take no part. Query ids must be unique, and all vectors must have one length. Every block of queries
    meets every shard, so the work grows with both.
    """
    index = build_index(vectors, id, vector, top)
    asked = queries.where(F.col(id).isNotNull() & usable(vector)).select(
        F.col(id).cast("long").alias("id"), F.col(vector).cast("array<float>").alias("vector")
    )
    blocks = -(-asked.count() // QUERY_BLOCK)
    shards = index.count()
    blocked = (
        asked.groupBy(F.pmod(F.xxhash64("id"), F.lit(max(1, blocks))).alias("block"))
        .agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
        .withColumn("shard", F.explode(F.expr(f"sequence(0L, {max(0, shards - 1)}L)")))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.record_batch(_search_shard(row, top))

    found = (
        blocked.repartition("block", "shard")
        .join(index, "shard")
        .mapInArrow(search, "query_id long, id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "query_id", "rank", "id", "score"
    )
