"""Finding personal data in texts: e-mail addresses, IP addresses, payment cards and phone numbers.

Strict patterns with their checks (digits, ranges, Luhn) give the certain spans. Looser patterns propose more, written
without a plus sign, with odd separators or spelled out. Boosted trees score each proposal by its format and the text
around it, and for each kind a threshold calibrated on texts kept out of training selects those to redact.

Everything is a column expression, so texts stay in their partitions and never enter Python. Positions count code
points, and ends are exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and the look-behinds change no match; they keep the search linear in the text.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?(?:@|[(\[]at[)\]]) ?[A-Za-z0-9-]{1,63}+"
    r"(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63}+){1,8}+",
    "ip": r"(?<![0-9.])[0-9]{1,3}+(?: ?(?:\.|\[\.\]) ?[0-9]{1,3}+){3}(?![0-9.])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ ._/-]{1,3}+[0-9]{4}){3}(?![0-9])",
    "phone": r"(?<![0-9A-Za-z])(?:00|\+ ?)?(?:\(?[0-9]{1,4}\)?[ ./-]{1,2}+){2,5}[0-9]{2,6}(?![0-9A-Za-z])",
}
# A text without a match of this holds no strict or loose span of the kind. Cards and phone numbers may be written digit
# by digit.
NEEDED = {"email": r"@|[(\[]at[)\]]", "ip": r"[0-9]", "card": r"[0-9]", "phone": r"\+[0-9]|[0-9]{2}"}
CONTEXT_WORDS = r"tel|phone|call|fax|mobile|mail|contact|write|card|visa|pay|account|host|server|login|addr"
CONTEXT = 24
SPANS = "array<struct<kind:string,start:int,end:int,text:string>>"


# Matches whose places are worked out together; growing one array by every match would take the square of their number.
BLOCK = 128


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, even where functions within ``body`` use it for each element."""
    return F.transform(F.array(value), body)[0]


def _in_blocks(values: Column) -> Column:
    firsts = F.sequence(F.lit(1), F.size(values), F.lit(BLOCK))
    return F.transform(firsts, lambda first: F.slice(values, first, F.lit(BLOCK)))


def find_spans(text: Column, kind: str, pattern: str) -> Column:
    """All matches of a pattern, leftmost first and not overlapping, as ``kind``, ``start``, ``end`` and ``text``."""
    steps = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, match: F.struct(
            F.length(gap).alias("gap"), F.coalesce(F.length(match), F.lit(0)).alias("length"), match.alias("match")
        ),
    )

    def step(seen: Column, x: Column) -> Column:
        begin = seen["at"] + x["gap"]
        end = begin + x["length"]
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), x["match"].alias("text"))
        return F.struct(end.alias("at"), F.concat(seen["spans"], F.array(span)).cast(SPANS).alias("spans"))

    def placed(blocks: Column, sizes: Column) -> Column:
        def spans(block: Column, number: Column) -> Column:
            before = F.aggregate(F.slice(sizes, F.lit(1), number), F.lit(0), lambda a, b: a + b)
            start = F.struct(before.alias("at"), F.array().cast(SPANS).alias("spans"))
            return F.aggregate(block, start, step, lambda seen: seen["spans"])

        return F.flatten(F.transform(blocks, spans))

    def size(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda at, x: at + x["gap"] + x["length"])

    found = _let(_let(steps, _in_blocks), lambda blocks: _let(F.transform(blocks, size), lambda s: placed(blocks, s)))
    found = F.filter(found, lambda span: span["text"].isNotNull())
    return F.when(text.rlike(NEEDED[kind]), found).otherwise(F.array().cast(SPANS))


def is_certain(kind: str, match: Column) -> Column:
    """Whether a match of the strict pattern passes the check of its kind."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return {
        "email": F.lit(True),
        "ip": match.rlike(rf"^{part}(?:\.{part}){{3}}$"),
        "card": F.length(digits).between(13, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def certain_spans(text: Column) -> Column:
    """The spans of all strict patterns that pass their checks, by kind and then start. A null text has none."""
    text = F.coalesce(text, F.lit(""))

    def certain(kind: str) -> Column:
        return F.filter(find_spans(text, kind, STRICT[kind]), lambda span: is_certain(kind, span["text"]))

    return F.concat(*map(certain, KINDS))


def _features(text: Column, span: Column) -> Column:
    """Format and context of a proposal: none tells whether the strict pattern holds."""
    match = span["text"]
    begin = F.greatest(span["start"] - CONTEXT, F.lit(0))
    before = F.lower(F.substr(text, begin + 1, span["start"] - begin))
    after = F.substr(text, span["end"] + 1, F.lit(1))

    def count(signs: str) -> Column:
        return F.length(F.regexp_replace(match, f"[^{signs}]", ""))

    values = [
        *(span["kind"] == kind for kind in KINDS),
        F.length(match),
        count("0-9"),
        count("A-Za-z"),
        count(" "),
        count("."),
        count("()"),
        F.size(F.split(match, "[^0-9]+")),
        F.length(F.regexp_extract(match, "([0-9]+)$", 1)),
        F.length(F.regexp_replace(before, "[^0-9]", "")),
        before.rlike(CONTEXT_WORDS),
        before.rlike(r"\s$"),
        before.rlike("[0-9]\\W{0,3}$"),
        after.rlike(r"[\s.,;)]"),
    ]
    return F.array(*(value.cast("double") for value in values))


def proposals(text: Column) -> Column:
    """The matches of all loose patterns with their features."""
    text = F.coalesce(text, F.lit(""))
    found = F.concat(*(find_spans(text, kind, LOOSE[kind]) for kind in KINDS))
    return F.transform(
        found, lambda span: F.struct(span["kind"], span["start"], span["end"], _features(text, span).alias("features"))
    )


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))


# A leaf's value, or a feature's number, the limit up to which the first branch holds, and both branches.
Tree = float | tuple[int, float, "Tree", "Tree"]


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees with their weights, and the least score to redact for each kind."""

    trees: list[tuple[float, Tree]] = field(default_factory=list)
    thresholds: dict[str, float] = field(default_factory=dict)

    def score(self, features: Column) -> Column:
        """The chance that a proposal with these features is personal data."""
        margin = sum((weight * _value(tree, features) for weight, tree in self.trees), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))


def _value(tree: Tree, features: Column) -> Column:
    if isinstance(tree, float):
        return F.lit(tree)
    number, limit, below, above = tree
    return F.when(features[number] <= limit, _value(below, features)).otherwise(_value(above, features))


def _read_tree(lines: Iterator[str]) -> Tree:
    """The next tree of a model's printed description."""
    line = next(lines)
    if leaf := re.search(r"Predict: (\S+)", line):
        return float(leaf[1])
    number, limit = re.search(r"feature (\d+) <= (\S+)\)", line).groups()
    below = _read_tree(lines)
    next(lines)  # the line that opens the other branch
    return int(number), float(limit), below, _read_tree(lines)


def read_trees(description: str) -> list[tuple[float, Tree]]:
    """The weighted trees of a gradient-boosted model, from its ``toDebugString``."""
    lines = iter(description.splitlines())
    heads = (re.search(r"Tree \d+ \(weight (\S+)\)", line) for line in lines)
    return [(float(head[1]), _read_tree(lines)) for head in heads if head]


def _examples(texts: DataFrame) -> DataFrame:
    """All proposals as ``kind``, ``features`` and ``label``: 1 if a certain span of the kind overlaps, else 0."""
    found = texts.select(certain_spans(F.col("text")).alias("certain"), F.explode(proposals(F.col("text"))).alias("span"))
    same_kind = F.filter("certain", lambda other: other["kind"] == F.col("span.kind"))
    return found.select("span.kind", "span.features", _overlaps(F.col("span"), same_kind).cast("double").alias("label"))


def fit(docs: DataFrame, text: str = "text", max_documents: int = 20_000, least_precision: float = 0.95) -> SpanModel:
    """Train on the proposals in three quarters of about ``max_documents`` texts, chosen by hash.

    A proposal that overlaps a certain span of its kind is a positive example. The features don't show what made that
    span certain, so other proposals of the same form and context score alike. A kind's threshold is the least score
    above which ``least_precision`` of the proposals in all texts kept out of training are positive; a kind for which
    no score reaches that adds no spans. Without both positive and negative examples nothing is added.
    """
    share = min(1.0, max_documents / max(1, docs.count()))
    texts = docs.select(F.col(text).alias("text"))
    # The whole hash is compared, so the sample keeps its size however many texts there are.
    sampled = F.shiftrightunsigned(F.xxhash64("text"), 1) / F.lit(2.0**63) <= share
    trained = sampled & (F.pmod(F.xxhash64("text", F.lit(1)), F.lit(4)) != 0)
    training = _examples(texts.where(trained)).withColumn("vector", array_to_vector("features")).cache()
    try:
        if training.select("label").distinct().count() < 2:
            return SpanModel()
        trees = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=10, maxDepth=3, seed=1).fit(training)
    finally:
        training.unpersist()
    model = SpanModel(read_trees(trees.toDebugString))
    bins = (
        _examples(texts.where(~trained))
        .groupBy("kind", F.floor(model.score(F.col("features")) * 100).alias("bin"))
        .agg(F.sum("label").alias("right"), F.count("*").alias("all"))
        .orderBy(F.desc("bin"))
        .collect()  # 101 bins for each kind at most
    )
    thresholds = {}
    for kind in KINDS:
        right = every = 0
        for row in (row for row in bins if row["kind"] == kind):
            right, every = right + row["right"], every + row["all"]
            if right >= least_precision * every:
                thresholds[kind] = row["bin"] / 100
    return SpanModel(model.trees, thresholds)


def added_spans(model: SpanModel, text: Column, certain: Column) -> Column:
    """Proposals that score high enough and overlap no certain span, as ``kind``, ``start`` and ``end``."""
    if not model.thresholds:
        return F.array().cast("array<struct<kind:string,start:int,end:int>>")
    limits = F.create_map(*(F.lit(x) for pair in model.thresholds.items() for x in pair))
    scored = F.transform(
        proposals(text),
        lambda span: F.struct(
            span["kind"], span["start"], span["end"], span["features"], limits[span["kind"]].alias("limit")
        ),
    )
    free = F.filter(scored, lambda span: span["limit"].isNotNull() & ~_overlaps(span, certain))
    chosen = F.filter(free, lambda span: model.score(span["features"]) >= span["limit"])
    return F.transform(chosen, lambda span: F.struct(span["kind"], span["start"], span["end"]))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans are replaced together."""
    order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def masked(block: Column, at: Column, part: Column) -> Column:
        """``part``, which begins at ``at``, with the spans of one block replaced."""

        def step(seen: Column, s: Column) -> Column:
            gap = F.substr(part, seen["at"] - at + 1, s["start"] - seen["at"])
            mark = F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
            parts = F.when(s["start"] >= seen["at"], F.concat(seen["parts"], F.array(gap, mark))).otherwise(seen["parts"])
            return F.struct(F.greatest(seen["at"], s["end"]).alias("at"), parts.alias("parts"))

        start = F.struct(at.alias("at"), F.array().cast("array<string>").alias("parts"))
        return F.aggregate(block, start, step, lambda seen: F.array_join(seen["parts"], ""))

    def joined(blocks: Column, ends: Column) -> Column:
        # Each block takes its part of the text once; finding a place in a text takes as long as the text before it.
        def replaced(block: Column, number: Column) -> Column:
            at = F.coalesce(F.array_max(F.slice(ends, F.lit(1), number)), F.lit(0))
            length = F.greatest(F.get(ends, number) - at, F.lit(0))
            return _let(at, lambda at: _let(F.substr(text, at + 1, length), lambda part: masked(block, at, part)))

        rest = F.substr(text, F.array_max(ends) + 1, F.lit(2**31 - 1))
        return F.concat(F.array_join(F.transform(blocks, replaced), ""), rest)

    def ends(blocks: Column) -> Column:
        return F.transform(blocks, lambda block: F.array_max(F.transform(block, lambda s: s["end"])))

    whole = _let(_let(order, _in_blocks), lambda blocks: _let(ends(blocks), lambda e: joined(blocks, e)))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
