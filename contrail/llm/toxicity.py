"""Toxicity scores from two Kneser-Ney word models, one of toxic and one of ordinary documents.

A model gives each word a probability after the word before it. The count of a pair of words, and below it of a word,
is the number of different words that it follows in the class, so a passage copied a thousand times counts once. Counts
are discounted, and the weight that this frees goes to the level below: from pairs to words, and from words to a
distribution that both classes share. Pairs and words that the classes don't use clearly differently are pruned: they
take the probability of the level below, scaled so that the probabilities after any word add up to 1. A document's raw
score is the difference of its two log-likelihoods per word; a logistic curve turns it into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.chars import LETTER, char_kinds, chunks, code_points, span_hashes
from contrail.llm.tables import stored

DISCOUNT = 0.75
SHARED_WEIGHT = 0.1
# A word is modelled if it stands in so many different contexts, whatever the size of the corpus.
LEAST_CONTEXTS = 3
# Its use must differ between the classes by so many standard deviations, and its log-likelihoods by so much.
LEAST_DEVIATIONS = 5.0
LEAST_DIFFERENCE = 1.0
# Raw scores are counted in bins of this width to fit the logistic curve.
BIN = 0.005
# A pair of words is one number: 40 bits of the second word, then 23 bits of the first. Zero stands for any word.
CONTEXT_BITS = 23
# Words and pairs are sifted by their remainders before they are joined to the model.
SLOT_BITS = 25
SLOTS = 33_554_393  # the largest prime of so many bits
BITMAP_BITS = 15  # Spark's bitmaps hold 2**15 bits
MAX_LONG = (1 << 63) - 1


@dataclass(frozen=True)
class ToxicityModel:
    """A stored table of telling words and pairs with their log-likelihood differences, their slots, and the curve."""

    words: DataFrame
    slots: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    @cached_property
    def first_words(self) -> tuple[np.ndarray, np.ndarray]:
        """Contexts of the first words of telling pairs, in order, and their differences.

        They stand in nearly every text, so they are looked up where it is read. Contexts have 23 bits, so there are
        8.4 million at most.
        """
        firsts = self.words.where(F.col("key") < 1 << CONTEXT_BITS).select("key", "difference").toArrow()
        contexts, differences = (firsts.column(i).to_numpy() for i in range(2))
        order = np.argsort(contexts)
        return contexts[order], differences[order]


def words_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 40-bit hash of each word (a run of letters, any case), and how many words each text has."""
    _, codes, stops = code_points([text.lower() for text in texts])
    letters = np.append(char_kinds()[codes] == LETTER, False)
    begins = np.flatnonzero(letters[1:] & ~letters[:-1]) + 1
    if letters[0]:
        begins = np.append(0, begins)
    ends = np.flatnonzero(letters[:-1] & ~letters[1:]) + 1
    hashes = (span_hashes(codes, begins, ends) >> np.uint64(24)).astype(np.int64)
    return hashes, np.diff(np.searchsorted(begins, stops), prepend=0)


def contexts_of(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A 23-bit hash of the word before each word; a text's first word has a context of its own."""
    before = np.append(0, words[:-1])[: len(words)]
    before[(np.cumsum(counts) - counts)[counts > 0]] = 0
    return (before * 0x9E3779B1 >> 8) % ((1 << CONTEXT_BITS) - 1) + 1


def groups_of(owners: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct combinations of both arrays, and how often each occurs."""
    order = np.lexsort((entries, owners))
    owners, entries = owners[order], entries[order]
    new = np.append(True, (entries[1:] != entries[:-1]) | (owners[1:] != owners[:-1]))[: len(order)]
    firsts = np.flatnonzero(new)
    return owners[firsts], entries[firsts], np.diff(np.append(firsts, len(order)))


def word_pairs(labelled: DataFrame) -> DataFrame:
    """Each ``word`` after each ``context``: how many different words stand before the two.

    ``toxic`` counts those in toxic documents, and ``all`` is the sum for toxic and ordinary ones.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
            done = 0
            for group in chunks([text or "" for text in batch.column("text").to_pylist()]):
                words, counts = words_of(group)
                classes = np.repeat(toxic[done : done + len(group)], counts)
                done += len(group)
                contexts = contexts_of(words, counts)
                found, uses, _ = groups_of(words << CONTEXT_BITS | contexts, contexts_of(contexts, counts) << 1 | classes)
                yield pa.record_batch({"pair": found, "use": uses.astype(np.int32)})

    return (
        labelled.select("text", "toxic")
        .mapInArrow(pairs, "pair long, use int")
        .repartition("pair")  # serves both groupings
        .distinct()
        .groupBy("pair")
        .agg(F.sum(F.col("use").bitwiseAND(1)).alias("toxic"), F.count("*").alias("all"))
        .select(
            F.shiftright("pair", CONTEXT_BITS).alias("word"),
            F.col("pair").bitwiseAND((1 << CONTEXT_BITS) - 1).cast("int").alias("context"),
            "toxic",
            "all",
        )
    )


def word_contexts(pairs: DataFrame) -> DataFrame:
    """Per word: in how many different contexts toxic and ordinary documents use it; ``all`` is the sum of both."""
    toxic, ordinary = F.count_if(F.col("toxic") > 0), F.count_if(F.col("all") > F.col("toxic"))
    return pairs.groupBy("word").agg(toxic.alias("toxic"), (toxic + ordinary).alias("all"))


def likelihood(count: Column, size: Column, kinds: Column, below: Column) -> Column:
    """A discounted share of ``size``, plus the weight freed from ``kinds`` different counts times the level below."""
    own = F.greatest(count - DISCOUNT, F.lit(0.0)) + DISCOUNT * kinds * below
    return F.when(size > 0, own / size).otherwise(below)


def rest_weight(kept: Column, size: Column, kinds: Column, below: Column) -> Column:
    """What scales the level below for everything pruned, so that all probabilities add up to 1.

    ``kept`` is the sum of the discounted counts that stay, and ``below`` the sum of their probabilities one level down.
    """
    pruned = F.greatest(size - DISCOUNT * kinds - kept, F.lit(0.0))
    return F.when(size > 0, (pruned / (1 - below) + DISCOUNT * kinds) / size).otherwise(1.0)


def clearly_differs(toxic: Column, both: Column, share: Column, difference: Column) -> Column:
    """Whether ``toxic`` of ``both`` uses is far from the ``share`` expected, and the likelihoods are far apart."""
    far = F.pow(toxic - both * share, F.lit(2)) >= LEAST_DEVIATIONS**2 * both * share * (1 - share)
    return (both >= LEAST_CONTEXTS) & (share > 0) & (share < 1) & far & (F.abs(difference) >= LEAST_DIFFERENCE)


def word_likelihoods(contexts: DataFrame) -> DataFrame:
    """Every ``word`` with its probability in ``toxic`` and ``ordinary`` documents, whatever the word before.

    ``difference`` is that of the logarithms, less the one that all pruned words have; it is 0 for those.
    """
    toxic, both = F.col("toxic"), F.col("all")
    sizes = contexts.agg(
        F.sum("toxic").alias("toxic_size"),
        F.sum(both - toxic).alias("ordinary_size"),
        F.count_if(toxic > 0).alias("toxic_kinds"),
        F.count_if(both > toxic).alias("ordinary_kinds"),
        F.count("*").alias("kinds"),
    )
    size = F.col("toxic_size") + F.col("ordinary_size")
    # One more word stands for all that the labelled documents don't have.
    shared = likelihood(both, size, F.col("kinds"), 1 / (F.col("kinds") + 1))
    counts = {"toxic": toxic, "ordinary": both - toxic}
    words = contexts.join(F.broadcast(sizes), how="cross").withColumn("shared", shared)
    for name, count in counts.items():
        own = likelihood(count, F.col(f"{name}_size"), F.col(f"{name}_kinds"), F.col("shared"))
        words = words.withColumn(f"own_{name}", own)
    difference = F.log(F.col("own_toxic") / F.col("own_ordinary"))
    words = words.withColumn("telling", clearly_differs(toxic, both, F.col("toxic_size") / size, difference))

    def kept(values: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("telling"), values)), F.lit(0.0))

    def rest(name: str) -> Column:
        discounted = kept(F.greatest(counts[name] - DISCOUNT, F.lit(0.0)))
        return rest_weight(discounted, F.max(f"{name}_size"), F.max(f"{name}_kinds"), kept(F.col("shared")))

    rests = words.agg(*(rest(name).alias(f"rest_{name}") for name in counts))
    return words.join(F.broadcast(rests), how="cross").select(
        "word",
        *(
            F.when(F.col("telling"), F.col(f"own_{name}")).otherwise(F.col(f"rest_{name}") * F.col("shared")).alias(name)
            for name in counts
        ),
        F.when(F.col("telling"), difference - F.log(F.col("rest_toxic") / F.col("rest_ordinary")))
        .otherwise(0.0)
        .alias("difference"),
    )


def word_differences(contexts: DataFrame) -> DataFrame:
    """The words that the two classes use clearly differently: ``key`` and ``difference``."""
    telling = word_likelihoods(contexts).where(F.col("difference") != 0)
    return telling.select(F.shiftleft("word", CONTEXT_BITS).alias("key"), "difference")


def pair_differences(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """What pairs of words add to the differences of their second words: ``key`` and ``difference``.

    Pairs that the classes use clearly differently, given both words, have an entry of their own. So has each first word
    of such pairs, for all other words that may follow it.
    """
    toxic, both = F.col("uses.toxic"), F.col("uses.all")
    counts = {"toxic": toxic, "ordinary": both - toxic}
    sizes = pairs.groupBy("context").agg(
        F.sum("toxic").alias("toxic_size"),
        F.sum(F.col("all") - F.col("toxic")).alias("ordinary_size"),
        F.count_if(F.col("toxic") > 0).alias("toxic_kinds"),
        F.count_if(F.col("all") > F.col("toxic")).alias("ordinary_kinds"),
    )
    frequent = pairs.where(F.col("all") >= LEAST_CONTEXTS).select("word", "context", F.struct("toxic", "all").alias("uses"))
    # After words that only one class uses, no pair tells more than the word does.
    known = frequent.join(sizes.where("toxic_size > 0 AND ordinary_size > 0"), "context").join(words, "word")
    own = {n: likelihood(c, F.col(f"{n}_size"), F.col(f"{n}_kinds"), F.col(n)) for n, c in counts.items()}
    expected = {name: F.col(f"{name}_size") * F.col(name) for name in counts}
    share = expected["toxic"] / (expected["toxic"] + expected["ordinary"])
    further = F.log(own["toxic"] / own["ordinary"]) - F.log(F.col("toxic") / F.col("ordinary"))
    telling = known.withColumn("further", further).where(clearly_differs(toxic, both, share, F.col("further")))

    def rest(name: str) -> Column:
        discounted = F.sum(F.greatest(counts[name] - DISCOUNT, F.lit(0.0)))
        return rest_weight(discounted, F.max(f"{name}_size"), F.max(f"{name}_kinds"), F.sum(name))

    rests = telling.groupBy("context").agg(
        F.log(rest("toxic") / rest("ordinary")).alias("rest"), F.collect_list(F.struct("word", "further")).alias("pairs")
    )
    own_entry = F.struct(F.lit(0).cast("long").alias("word"), F.col("rest").alias("difference"))
    pair_entries = F.transform(
        "pairs", lambda p: F.struct(p["word"].alias("word"), (p["further"] - F.col("rest")).alias("difference"))
    )
    entries = rests.select("context", F.explode(F.concat(F.array(own_entry), pair_entries)).alias("entry"))
    key = F.shiftleft("entry.word", CONTEXT_BITS).bitwiseOR(F.col("context").cast("long"))
    return entries.select(key.alias("key"), "entry.difference")


def telling_words(labelled: DataFrame) -> DataFrame:
    """A stored table of all entries of the model: ``key`` (a word, a first word or a pair) and ``difference``."""
    pairs = stored(word_pairs(labelled))
    contexts = stored(word_contexts(pairs))
    found = contexts.agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("all")).first()
    if not found["toxic"] or found["toxic"] == found["all"]:
        return contexts.select(F.col("word").alias("key"), F.lit(0.0).alias("difference")).limit(0)
    return stored(word_differences(contexts).unionByName(pair_differences(pairs, word_likelihoods(contexts))))


def word_slots(words: DataFrame) -> np.ndarray:
    """A bitmap of the remainders of all words and pairs, 4 MB for any number of them."""
    slot = F.col("key") % SLOTS
    parts = words.where(F.col("key") >= 1 << CONTEXT_BITS).groupBy(F.shiftright(slot, BITMAP_BITS).alias("part")).agg(
        F.bitmap_construct_agg(slot.bitwiseAND((1 << BITMAP_BITS) - 1)).alias("bits")
    )
    slots = np.zeros((1 << SLOT_BITS - BITMAP_BITS, 1 << BITMAP_BITS - 3), np.uint8)
    for part, bits in parts.collect():  # 1,024 rows at most
        slots[part] = np.frombuffer(bits, np.uint8)
    return slots.ravel()


def raw_scores(model: ToxicityModel, docs: DataFrame) -> DataFrame:
    """Each row as ``row``, with ``raw``: the mean log-likelihood difference of its words, 0 without telling words.

    Each document's distinct words and pairs of words are joined to the model's table. The slots only spare the join
    most of those that the table doesn't have. The sum over a document's first words is a row of its own, with a negative
    key that the table doesn't have. Rows find their sums by a 128-bit hash of all columns that can be hashed, so ids may
    repeat or be null; rows alike in these have the same text and sum.
    """
    slots, (firsts, rests) = model.slots, model.first_words

    def telling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(name).to_numpy() for name in ("_key", "_key2")]
            done = 0
            for group in chunks([text or "" for text in batch.column("text").to_pylist()]):
                words, counts = words_of(group)
                contexts = contexts_of(words, counts)
                entries = np.stack([words << CONTEXT_BITS, words << CONTEXT_BITS | contexts])
                slot = entries % SLOTS
                level, known = np.nonzero(slots[slot >> 3] >> (slot & 7).astype(np.uint8) & 1)
                entries, owners = entries[level, known], np.searchsorted(np.cumsum(counts), known, side="right")
                owners, entries, times = groups_of(owners, entries)
                columns = [key[done + owners] for key in keys]
                columns += [entries, times / counts[owners]]
                found = np.flatnonzero(np.isin(contexts, firsts))
                owners = np.searchsorted(np.cumsum(counts), found, side="right")
                sums = np.bincount(owners, rests[np.searchsorted(firsts, contexts[found])], len(group))
                owners = np.unique(owners)
                more = [key[done + owners] for key in keys]
                more += [-1 - (more[0] & MAX_LONG), sums[owners] / counts[owners]]
                columns = [np.concatenate(both) for both in zip(columns, more)]
                done += len(group)
                yield pa.record_batch(dict(zip(("_key", "_key2", "key", "share"), columns)))

    plain = [F.col(f"`{f.name}`") for f in docs.schema if not re.search("map<|variant", f.dataType.simpleString())]
    keys = (F.xxhash64(F.lit(i), *plain).alias(key) for i, key in enumerate(("_key", "_key2")))
    marked = docs.select(F.struct(*docs.columns).alias("row"), "text", *keys)
    found = marked.select("_key", "_key2", "text").mapInArrow(telling, "_key long, _key2 long, key long, share double")
    value = F.when(F.col("key") < 0, F.col("share")).otherwise(F.col("share") * F.col("difference"))
    values = F.when((F.col("key") < 0) | F.col("difference").isNotNull(), F.struct("key", value.alias("value")))
    # Equal rows have equal sets, and sorting makes the sum the same in every run.
    total = F.aggregate(F.array_sort(F.collect_set(values)), F.lit(0.0), lambda seen, x: seen + x["value"])
    sums = found.join(model.words, "key", "left").groupBy("_key", "_key2").agg(total.alias("raw"))
    scored = marked.join(sums, ["_key", "_key2"], "left")
    return scored.select("row", F.coalesce("raw", F.lit(0.0)).alias("raw"))


def fit_curve(scores: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through counts of toxic and ordinary documents per raw score.

    Newton's method with a weak pull towards zero, which keeps the slope finite where the scores separate the
    classes completely.
    """
    features = np.stack([scores / BIN, np.ones(len(scores))], axis=1)
    weights = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        both = toxic + ordinary
        slope = features.T @ (toxic - both * chance) - 1e-2 * weights
        bend = (features * (both * chance * (1 - chance))[:, None]).T @ features + 1e-2 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        weights += step / max(1.0, np.abs(step).max())
    return float(weights[0] / BIN), float(weights[1])


def fit(labelled: DataFrame) -> ToxicityModel:
    """Learn from all rows of ``text`` and ``toxic`` (0 or 1; rows with other labels are left out).

    Without toxic or without ordinary documents, every text scores the same.
    """
    labelled = labelled.where(F.col("toxic").isin(0, 1))
    words = telling_words(labelled)
    model = ToxicityModel(words, word_slots(words))
    bins = F.round(F.greatest(F.lit(-10.0), F.least(F.lit(10.0), F.col("raw"))) / BIN).cast("int")
    rows = (
        raw_scores(model, labelled)
        .select(bins.alias("bin"), "row.toxic")
        .groupBy("bin")
        .agg(F.sum("toxic"), F.sum(1 - F.col("toxic")))
        .collect()  # 4,001 bins at most
    )
    bin, toxic, ordinary = np.array(rows, float).reshape(-1, 3).T
    return ToxicityModel(model.words, model.slots, *fit_curve(bin * BIN, toxic, ordinary))


def toxicity(model: ToxicityModel, docs: DataFrame) -> DataFrame:
    """The rows with ``toxicity``, the probability that their ``text`` is toxic.

    Null and empty texts get the score of a text without telling words. A column named like the result is replaced.
    """
    docs = docs.drop("toxicity")
    chance = 1 / (1 + F.exp(-(F.col("raw") * model.slope + model.offset)))
    return raw_scores(model, docs).select("row.*", chance.alias("toxicity"))


def labelled_texts(docs: DataFrame, labels: DataFrame, id: str = "doc_id", max_labels: int = 500_000) -> DataFrame:
    """Texts with their ``toxic`` label. At most about ``max_labels`` labels take part, so they can be broadcast."""
    labels = labels.where(F.col(id).isNotNull() & F.col("toxic").isNotNull()).select(id, "toxic")
    share = max_labels / max(1, labels.count())
    if share < 1:
        labels = labels.where(F.pmod(F.xxhash64(id), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select(id, "text").join(F.broadcast(labels), id)
