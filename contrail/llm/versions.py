"""Comparing versions of a document by small sketches of their passages.

A sketch is an invertible Bloom lookup table: each passage's digest is added to three cells. Subtracting two sketches
cancels the passages that both versions have; peeling cells that hold a single digest then recovers those that
differ. If cells are left over, both sketches are built again at four times the size.

Passages end at line ends, and after about every eighth word, at a place that depends only on the characters before
it. An edit therefore changes only the passages it touches.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.chars import SPACE, STOP_MARK, char_kinds, chunks, code_points, span_hashes

# Cells of the sketch that serves as a fingerprint; it recovers about 18 differing passages.
CELLS = 24
TABLES = 3


def _mix(values: np.ndarray, salt: int) -> np.ndarray:
    """Another well-spread 64-bit number for each value and salt."""
    mixed = (values ^ np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(30))


def passage_digests(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The text each passage belongs to and its digest; a passage repeated in a text gets a new digest each time."""
    owners, digests = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    done = 0
    for group in chunks(texts):
        _, codes, stops = code_points(group)
        starts = np.zeros(len(codes), bool)
        starts[0] = True
        starts[1:] = (codes[:-1] == ord("\n")) | (codes[:-1] == STOP_MARK)
        before = codes[1:-3] * np.uint32(31) + codes[:-4] * np.uint32(17) + codes[2:-2]
        ends_here = (char_kinds()[codes[3:-1]] == SPACE) & (before * np.uint32(2654435761) >> np.uint32(29) == 0)
        for back in (codes[:-4], codes[1:-3], codes[2:-2]):  # another text's characters have no say
            ends_here &= back != STOP_MARK
        starts[4:] |= ends_here
        begins = np.flatnonzero(starts)
        ends = np.append(begins[1:], len(codes))
        owner = np.searchsorted(stops, begins)
        real = codes[begins] != STOP_MARK
        begins, ends, owner = begins[real], ends[real], owner[real]
        ends = np.minimum(ends, stops[owner])
        digest = span_hashes(codes, begins, ends)
        order = np.lexsort((digest, owner))
        owner, digest = owner[order], digest[order]
        new = np.ones(len(owner), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (digest[1:] != digest[:-1])
        firsts = np.flatnonzero(new)
        repeat = np.arange(len(owner)) - np.repeat(firsts, np.diff(np.append(firsts, len(owner))))
        owners.append(owner + done)
        digests.append(_mix(digest + repeat.astype(np.uint64), 1))
        done += len(group)
    return np.concatenate(owners), np.concatenate(digests)


def _cells(owners: np.ndarray, digests: np.ndarray, cells: int) -> np.ndarray:
    """The cells of each digest, one in each third of its owner's sketch."""
    part = cells // TABLES
    return np.stack(
        [owners * cells + t * part + (_mix(digests, t + 2) % np.uint64(part)).astype(np.int64) for t in range(TABLES)]
    )


class Sketches:
    """One sketch per text, as flat arrays of cells: how many digests each holds, and the digests and checks XORed."""

    def __init__(self, texts: int, cells: int):
        self.cells = cells
        self.counts = np.zeros(texts * cells, np.int32)
        self.digests = np.zeros(texts * cells, np.uint64)
        self.checks = np.zeros(texts * cells, np.uint64)

    def add(self, owners: np.ndarray, digests: np.ndarray, signs: np.ndarray | int = 1) -> Sketches:
        checks = _mix(digests, 9)
        for at in _cells(owners, digests, self.cells):
            np.add.at(self.counts, at, signs)
            np.bitwise_xor.at(self.digests, at, digests)
            np.bitwise_xor.at(self.checks, at, checks)
        return self

    def subtract(self, other: Sketches) -> Sketches:
        self.counts -= other.counts
        self.digests ^= other.digests
        self.checks ^= other.checks
        return self

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Recover single digests until none is left: their owners, the digests, and +1 or -1 for the side they are on."""
        found = []
        at = np.flatnonzero(self.counts)
        while True:
            at = at[(np.abs(self.counts[at]) == 1) & (_mix(self.digests[at], 9) == self.checks[at])]
            if not len(at):
                break
            owners, digests, signs = at // self.cells, self.digests[at], self.counts[at]
            order = np.lexsort((digests, owners))
            owners, digests, signs = owners[order], digests[order], signs[order]
            new = np.ones(len(at), bool)
            new[1:] = (owners[1:] != owners[:-1]) | (digests[1:] != digests[:-1])
            owners, digests, signs = owners[new], digests[new], signs[new]
            found.append((owners, digests, signs))
            self.add(owners, digests, -signs)
            at = np.unique(_cells(owners, digests, self.cells))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int32)
        return tuple(np.concatenate(x) for x in zip(*found))

    def unfinished(self) -> np.ndarray:
        """Whether each sketch still holds anything."""
        return ((self.counts != 0) | (self.digests != 0)).reshape(-1, self.cells).any(axis=1)

    def text(self) -> list[str]:
        """Each sketch as base64."""
        rows = np.concatenate(
            [x.reshape(-1, self.cells).astype(t).view(np.uint8) for x, t in
             ((self.counts, "<i4"), (self.digests, "<u8"), (self.checks, "<u8"))],
            axis=1,
        )
        return [base64.b64encode(row.tobytes()).decode() for row in rows]


def differing_passages(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], texts: int, cells: int = CELLS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passages that only one side of each pair of texts has: the pair, the digest, and +1 for left or -1 for right."""
    found = []
    # The difference in number is a lower bound of what must be recovered; smaller sketches would fail for sure.
    sizes = [np.bincount(owners, minlength=texts) for owners, _ in (left, right)]
    least = np.abs(sizes[0] - sizes[1])
    waiting = np.arange(texts)
    while len(waiting):
        ready = least[waiting] < cells
        open_, waiting = waiting[ready], waiting[~ready]
        sides = []
        for owners, digests in (left, right):
            place = np.searchsorted(open_, owners)
            held = np.append(open_, -1)[place] == owners
            sides.append(Sketches(len(open_), cells).add(place[held], digests[held]))
        rest = sides[0].subtract(sides[1])
        owners, digests, signs = rest.peel()
        failed = rest.unfinished()
        kept = ~failed[owners]
        found.append((open_[owners[kept]], digests[kept], signs[kept]))
        waiting = np.union1d(waiting, open_[failed])
        cells *= 4
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int32)
    return tuple(np.concatenate(x) for x in zip(*found))


# Pairs of texts compared at once.
PAIRS = 1_000


COMPARED = (
    T.StructType()
    .add("left_fingerprint", T.StringType())
    .add("right_fingerprint", T.StringType())
    .add("likeness", T.DoubleType())
)


@F.arrow_udf(COMPARED)
def compare(left: pa.Array, right: pa.Array) -> pa.Array:
    """Fingerprints of two texts and their likeness: twice the passages they share over all passages of both.

    Null texts are empty. Two empty texts have likeness 1; equal texts have equal fingerprints and likeness 1.
    """
    prints: tuple[list[str], list[str]] = ([], [])
    likeness = [np.zeros(0)]
    for low in range(0, len(left), PAIRS):
        sides = [passage_digests([t or "" for t in x.slice(low, PAIRS).to_pylist()]) for x in (left, right)]
        size = min(PAIRS, len(left) - low)
        for out, side in zip(prints, sides):
            out.extend(Sketches(size, CELLS).add(*side).text())
        passages = sum(np.bincount(owners, minlength=size) for owners, _ in sides)
        differing = np.bincount(differing_passages(*sides, size)[0], minlength=size)
        likeness.append(np.where(passages, 1 - differing / np.maximum(passages, 1), 1.0))
    return pa.StructArray.from_arrays(
        [pa.array(prints[0], pa.string()), pa.array(prints[1], pa.string()), pa.array(np.concatenate(likeness))],
        ["left_fingerprint", "right_fingerprint", "likeness"],
    )


# Documents of one range of ids, which one task sorts. The ends of all ranges are held at once, so at most MOST_RANGES
# are made: beyond RANGE_ROWS * MOST_RANGES documents, the ranges grow instead.
RANGE_ROWS = 5_000
MOST_RANGES = 100_000


PLACE = T.StructType().add("range", T.IntegerType()).add("is_top", T.BooleanType())


def _place(tops: np.ndarray):
    """The range that an id is in, given the greatest id of each range, and whether it is that id.

    Null ids are in range 0; without any tops, everything is there and is a top.
    """

    @F.arrow_udf(PLACE)
    def place(ids: pa.Array) -> pa.Array:
        known = ids.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
        ranges = np.searchsorted(tops, known)
        is_top = np.append(tops, 0)[ranges] == known if len(tops) else np.ones(len(known), bool)
        return pa.StructArray.from_arrays([pa.array(ranges.astype(np.int32)), pa.array(is_top)], ["range", "is_top"])

    return place


def _range_tops(ids: DataFrame, range_rows: int) -> np.ndarray:
    """The greatest ids of ranges that hold about ``range_rows`` ids each, ascending."""
    parts = min(max(1, ids.count() // range_rows), MOST_RANGES)
    cuts = ids.approxQuantile("id", [i / parts for i in range(1, parts)], max(0.1 / parts, 1e-6)) if parts > 1 else []
    # Cuts are rounded to doubles; the ids that end the ranges are exact.
    rough = _place(np.unique(np.array(cuts, np.float64)))("id")["range"]
    tops = ids.where("id IS NOT NULL").groupBy(rough.alias("range")).agg(F.max("id").alias("top")).collect()
    return np.sort(np.array([r.top for r in tops], np.int64))


def with_next_text(docs: DataFrame, id: str = "doc_id", text: str = "text", range_rows: int = RANGE_ROWS) -> DataFrame:
    """Each document's id and text, with the text of the document with the next smaller id as ``next_text``.

    The documents form a ring: the one with the smallest id is followed by the one with the greatest. Null texts are
    empty. Rows with equal ids follow each other in order of their texts, and rows without an id come after the
    smallest id. Ids are integers; other columns are left out.

    Texts are shuffled once, by ranges of ids. The greatest id of a range also goes to the range above it, where it
    follows the last document, so no task needs more than its own range.
    """
    docs = docs.select(F.col(id).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    tops = _range_tops(docs.select("id"), range_rows)
    placed = docs.withColumn("at", _place(tops)("id"))
    home = F.struct(F.col("at.range").alias("range"), F.lit(False).alias("is_copy"))
    above = F.when(F.col("at.range") < len(tops) - 1, F.col("at.range") + 1).otherwise(0)
    guest = F.struct(above.alias("range"), F.lit(True).alias("is_copy"))
    stays = F.when(F.col("at.is_top"), F.array(home, guest)).otherwise(F.array(home))
    dealt = placed.select("id", "text", F.explode(stays).alias("to")).select("id", "text", "to.*")
    in_order = Window.partitionBy("range").orderBy("is_copy", F.col("id").desc_nulls_last(), "text")
    paired = dealt.withColumn("next_text", F.lead("text").over(in_order)).where(~F.col("is_copy"))
    return paired.select(F.col("id").alias(id), F.col("text").alias(text), "next_text")
