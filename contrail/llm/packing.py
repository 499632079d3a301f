"""Packing documents into training sequences of one window each, with little padding.

Documents are tokenized once and cut into full windows and a tail. The tails' lengths form a histogram of at most
``window - 1`` counts. On it, non-negative least squares finds how often to use each shallow combination of lengths
that fills a window exactly, so most tails stay whole. The counts are rounded down to what the histogram holds. Tails
left over are laid end to end, longest first, and cut where a window ends. Only the last sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.bpe import encoder
from contrail.llm.tables import stored

# Full windows take sequence ids from here on, in a block for each task; packed tails count up from 0.
BLOCK = 1 << 36


def _places(lengths: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Number each piece among those of its length, counting on from ``seen``, which is updated."""
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths, minlength=len(seen))
    places = np.empty(len(lengths), np.int64)
    places[order] = np.arange(len(lengths)) - np.repeat(np.cumsum(counts) - counts, counts)
    places += seen[lengths]
    seen += counts
    return places


def cut_documents(
    docs: DataFrame, vocabulary: str, id: str = "doc_id", text: str = "text", window: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenize each document once and cut it into pieces of ``window`` ids and a shorter tail.

    Returns a row per piece: the document's id, ``doc_tokens`` (with the closing ``end_id``), ``start``, ``length``,
    ``ids`` (little-endian 32-bit integers), the task that cut it (``part``) and its ``place`` among that task's
    pieces of the same length. A null text is empty and gives the single id ``end_id``.
    """
    rows = docs.select(F.col(id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        seen = np.zeros(window + 1, np.int64)
        for batch in batches:
            ids, counts = encoder(vocabulary).encode(batch.column("text").to_pylist())
            ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
            counts = counts + 1
            pieces = -(-counts // window)
            doc = np.repeat(np.arange(len(counts)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
            length = np.minimum(window, counts[doc] - start)
            ends = np.append(0, np.cumsum(length)) * 4
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id").take(pa.array(doc)),
                    "doc_tokens": counts[doc],
                    "start": start,
                    "length": length,
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(ids)]
                    ).cast(pa.binary()),
                    "part": np.full(len(doc), part),
                    "place": _places(length, seen),
                }
            )

    schema = T.StructType(
        [
            rows.schema["doc_id"],
            *(T.StructField(name, T.LongType()) for name in ("doc_tokens", "start", "length")),
            T.StructField("ids", T.BinaryType()),
            *(T.StructField(name, T.LongType()) for name in ("part", "place")),
        ]
    )
    return rows.mapInArrow(cut, schema)


def combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """All pairs and triples of the given lengths that fill the window; a pair has 0 as its third length."""
    present = np.zeros(window + 1, bool)
    present[lengths] = True
    a, b = (x.ravel() for x in np.meshgrid(lengths, lengths, indexing="ij"))
    c = window - a - b
    fits = (a >= b) & (b >= c) & (c >= 0)
    a, b, c = a[fits], b[fits], c[fits]
    kept = present[c] | (c == 0)
    return np.stack([a[kept], b[kept], c[kept]], axis=1)


def repeat_counts(sets: np.ndarray, histogram: np.ndarray, steps: int = 300) -> np.ndarray:
    """How often to use each combination: least squares against the histogram, no count below zero.

    Multiplicative updates keep all counts positive and never raise the squared error.
    """
    target = histogram.astype(float)
    target[0] = 0
    gain = target[sets].sum(axis=1)
    counts = np.full(len(sets), target.sum() / max(1, 3 * len(sets)))
    for _ in range(steps):
        filled = np.bincount(sets.ravel(), np.repeat(counts, sets.shape[1]), len(target))
        filled[0] = 0
        counts *= gain / np.maximum(filled[sets].sum(axis=1), 1e-12)
    return counts


def plan_sequences(histogram: np.ndarray, window: int) -> np.ndarray:
    """Where each tail goes, as rows (length, first place, position, step), sorted.

    Tail ``place`` of a length starts at ``position + (place - first place) * step`` in the sequences laid end to end.
    """
    left = histogram.copy()
    used = np.zeros_like(left)
    sets = combinations(np.flatnonzero(histogram), window)
    counts = repeat_counts(sets, histogram)
    plan, position = [], 0
    order = np.argsort(-counts, kind="stable")
    # First the rounded counts, then whatever the most used combinations can still fill.
    for limits in (np.floor(counts), np.full(len(counts), np.inf)):
        for at in order:
            members = [int(x) for x in sets[at] if x]
            times = int(min(limits[at], *(left[x] // members.count(x) for x in members)))
            if times < 1:
                continue
            inner = 0
            for x in members:
                plan.append((x, used[x], position + inner, window))
                used[x] += times
                left[x] -= times
                inner += x
            position += times * window
    for x in np.flatnonzero(left)[::-1]:
        plan.append((x, used[x], position, x))
        position += int(left[x]) * int(x)
    return np.array(sorted(plan), np.int64).reshape(-1, 4)


def pack(
    docs: DataFrame, vocabulary: str, id: str = "doc_id", text: str = "text", window: int = 1024, end_id: int = 0
) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` ids.

    Returns a row per piece: ``doc_id``, ``start`` (its document's ids before it), ``length``, ``ids``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence. Each id of each document lies in exactly one
    piece, and the pieces of a sequence leave no gap. Sequence ids are unique but not consecutive. Rows with equal
    or null ids are separate documents; a table without rows gives none. Only the two named columns are read.
    """
    pieces = stored(cut_documents(docs, vocabulary, id, text, window, end_id))
    named = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    full = pieces.where(F.col("length") == window).select(
        "*", ((F.col("part") + 1) * BLOCK + F.col("place")).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )

    tails = pieces.where(F.col("length") < window)
    per_task = tails.groupBy("length", "part").agg((F.max("place") + 1).alias("tails"))
    histogram = np.zeros(window + 1, np.int64)
    for row in per_task.groupBy("length").agg(F.sum("tails").alias("tails")).collect():  # a row per length
        histogram[row["length"]] = row["tails"]
    plan = plan_sequences(histogram, window)
    firsts = (plan[:, 0] << 40) + plan[:, 1]

    @F.arrow_udf(T.LongType())
    def position(length: pa.Array, place: pa.Array) -> pa.Array:
        place = place.to_numpy(zero_copy_only=False)
        at = np.searchsorted(firsts, (length.to_numpy(zero_copy_only=False) << 40) + place, "right") - 1
        return pa.array(plan[at, 2] + (place - plan[at, 1]) * plan[at, 3])

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "part", F.coalesce(F.sum("tails").over(earlier), F.lit(0)).alias("before"))
    placed = tails.join(before, ["length", "part"]).withColumn(
        "position", position("length", F.col("place") + F.col("before"))
    )
    # A tail that a window's end cuts gives two pieces.
    room = F.least(F.col("length"), window - F.col("position") % window)
    cuts = F.array(
        F.struct(F.lit(0).cast("long").alias("skip"), room.alias("size")),
        F.struct(room.alias("skip"), (F.col("length") - room).alias("size")),
    )
    packed = (
        placed.withColumn("cut", F.explode(cuts))
        .where("cut.size > 0")
        .select(
            "doc_id",
            (F.col("start") + F.col("cut.skip")).alias("start"),
            F.col("cut.size").alias("length"),
            F.expr("substring(ids, int(cut.skip * 4 + 1), int(cut.size * 4))").alias("ids"),
            "doc_tokens",
            F.expr(f"(position + cut.skip) div {window}").alias("sequence_id"),
            F.expr(f"(position + cut.skip) % {window}").alias("offset"),
        )
    )
    return full.select(named).unionByName(packed.select(named))
