"""Group spelling variants: link each word to a far more frequent word that differs by one letter.

Near words are found by pivotal grams.  All pairs of neighbouring letters are ranked from rare to common.  One edit
destroys at most two of a word's pairs, so the three rarest (its prefix) can't all go, and of two pairs that don't
overlap (its pivots, taken from the prefix) one stays.  Of two near words, one thus has a pivot that is in the other's
prefix, at the same place or shifted by one if the lengths differ.  As the edit lies on one side of that pivot, the
words are equal from the pivot to the end on the other side.  Only words that meet in this way are compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from contrail.llm.tables import stored

LETTERS = "A-Za-zÀ-ÿ"  # 122 characters at most, so there are few pairs of letters
PREFIX = 3
# Rows handed to Spark at once.
ROWS = 50_000


def document_words(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """How often each document has each run of letters, as ``(id, word, n)``; only A to Z are lower-cased.

    NULL texts have no words.  Other columns are ignored.
    """
    runs = re.compile(f"[{LETTERS}]+")
    schema = T.StructType([docs.schema[id]]).add("word", "string").add("n", "long")
    fields = to_arrow_schema(schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            rows: list[int] = []
            words: list[str] = []
            counts: list[int] = []

            def counted() -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(rows, pa.int32())), pa.array(words), pa.array(counts, pa.int64())], schema=fields
                )

            for row in range(len(batch)):
                # Lower-casing bytes leaves letters beyond A to Z alone.
                value = (texts[row].as_py() or "").encode().lower().decode()
                found = Counter(runs.findall(value))
                rows.extend([row] * len(found))
                words.extend(found)
                counts.extend(found.values())
                if len(rows) >= ROWS:
                    yield counted()
                    rows, words, counts = [], [], []
            if rows:
                yield counted()

    return docs.select(id, text).mapInArrow(count, schema)


def pivots(places: list[int], weights: list[float]) -> tuple[int, int]:
    """The two places, at least two apart, with the least total weight; ``places`` are ascending."""
    best: tuple[float, int, int] | None = None
    lightest: list[tuple[float, int]] = []  # of the places up to each one
    for i, (place, weight) in enumerate(zip(places, weights)):
        before = next((lightest[j] for j in range(i - 1, -1, -1) if places[j] <= place - 2), None)
        if before and (best is None or before[0] + weight < best[0]):
            best = (before[0] + weight, before[1], place)
        lightest.append(min(lightest[-1], (weight, place)) if lightest else (weight, place))
    assert best, "of three different places, two are always two apart"
    return best[1:]


def letter_set(word: str) -> int:
    """The word's letters as bits; one edit changes at most two of them."""
    return sum(1 << bit for bit in {ord(letter) % 63 for letter in word})


def _grams(words: DataFrame, order: Mapping[str, tuple[int, int]]) -> DataFrame:
    """Each word's prefix: the places of its rarest pairs of letters, and whether they are pivots."""
    schema = T.StructType([*words.schema]).add("letters", "long").add("place", "integer").add("pivot", "boolean")
    fields = to_arrow_schema(schema)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters, places, chosen = [], [], []
            for word in batch.column("word").to_pylist():
                ranked = sorted((order[word[i : i + 2]], i) for i in range(len(word) - 1))[:PREFIX]
                by_place = sorted((i, rank[0]) for rank, i in ranked)
                at = [i for i, _ in by_place]
                two = pivots(at, [count for _, count in by_place])
                letters.extend([letter_set(word)] * PREFIX)
                places.extend(at)
                chosen.extend(i in two for i in at)
            repeated = batch.take(pa.array(np.repeat(np.arange(len(batch)), PREFIX)))
            arrays = [*repeated.columns, pa.array(letters), pa.array(places, pa.int32()), pa.array(chosen)]
            yield pa.RecordBatch.from_arrays(arrays, schema=fields)

    return words.mapInArrow(select, schema)


def _sides(grams: DataFrame, shifts: tuple[int, ...]) -> DataFrame:
    """Each pair of letters with all that stands before it, and with all that stands after it.

    ``length`` is that of the other word; the place there follows from it and from the side that is equal.
    """
    parts = F.array(
        F.struct(F.lit(True).alias("start"), F.substring("word", F.lit(1), F.col("place") + 2).alias("part")),
        F.struct(F.lit(False).alias("start"), F.substring("word", F.col("place") + 1, F.length("word")).alias("part")),
    )
    each = grams.select("word", "n", "letters", F.explode(parts).alias("side"), F.length("word").alias("_length"))
    longer = F.explode(F.array(*map(F.lit, shifts))).alias("_longer")
    return each.select("*", longer).select("word", "n", "letters", "side.*", (F.col("_length") + F.col("_longer")).alias("length"))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by one inserted, deleted or replaced letter, in both directions.

    ``words`` has distinct ``word``s of at least four letters and their count ``n``.  Columns: ``word``, ``n``,
    ``near``, ``near_n``.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))
    counts = words.select(F.explode(pairs).alias("gram")).groupBy("gram").count().collect()
    order = {row.gram: (row["count"], i) for i, row in enumerate(sorted(counts, key=lambda r: (r["count"], r.gram)))}
    grams = stored(_grams(words.select("word", "n"), order))
    asking = _sides(grams.where("pivot"), (-1, 0, 1))
    asked = _sides(grams, (0,)).withColumnsRenamed({"word": "near", "n": "near_n", "letters": "near_letters"})
    # Comparing the sets of letters is far cheaper than comparing the words.
    alike = F.bit_count(F.col("letters").bitwiseXOR(F.col("near_letters"))) <= 2
    met = asking.join(asked, ["start", "part", "length"]).where(alike & (F.levenshtein("word", "near", 1) == 1))
    found = met.select("word", "n", "near", "near_n")
    return found.union(found.select("near", "near_n", "word", "n")).distinct()


def spelling_variants(words: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Each word with the form that it is probably a variant of.

    ``words`` has ``word`` and a count ``n``, on any number of rows.  Words of at least ``least_letters`` letters that
    occur ``least_count`` times are kept.  A word's ``form`` is its most frequent near word (ties: the first in
    code-point order) if that is at least ``ratio`` times as frequent as the word, else NULL.  ``root`` is where
    following the forms ends, ``n_near`` the number of near words.
    """
    if least_letters < 4:
        raise ValueError("pivotal grams need words of at least four letters")
    long = words.where(F.length("word") >= least_letters)
    kept = stored(long.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))
    nearest = near_words(kept).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("_first")
    )
    frequent = -F.col("_first.col1") >= F.col("n") * ratio
    formed = stored(
        kept.join(nearest, "word", "left").select(
            "word",
            F.when(frequent, F.col("_first.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, -F.col("_first.col1")).alias("form_n"),
        )
    )
    # Counts grow by the ratio at each step, so paths are short; each round doubles the steps taken.
    roots = formed.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    most = kept.agg(F.max("n")).first()[0] or 0
    steps = 1
    while least_count * ratio ** (steps + 1) <= most:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("_further", "root").alias("root")))
        steps *= 2
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
