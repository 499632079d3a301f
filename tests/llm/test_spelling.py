"""Spelling variants against comparing all pairs of made-up words."""

from __future__ import annotations

import random

import pytest

from contrail.llm.spelling import document_words, spelling_variants


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def variants(counts, ratio):
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_variants_equal_all_pairs(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randint(6, 8))) for _ in range(900)} | {"a" * n for n in range(4, 12)}
    rows = [(w, int(1.3 ** rng.uniform(0, 40))) for w in sorted(words)]
    df = spark.createDataFrame(rows + rows[:50], "word string, n long")
    counts = {w: n * (1 + (i < 50)) for i, (w, n) in enumerate(rows)}
    kept = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    got = {tuple(r) for r in spelling_variants(df, ratio=3).collect()}
    assert got == variants(kept, 3)


def test_document_words(spark):
    docs = [(1, "The the×É ÉTÉ, don't"), (2, None), (None, "x"), (3, "")]
    df = spark.createDataFrame(docs, "doc_id int, text string").selectExpr("*", "1 AS word", "2 AS n")
    got = {tuple(r) for r in document_words(df).collect()}
    assert got == {(1, "the", 1), (1, "the×É", 1), (1, "ÉtÉ", 1), (1, "don", 1), (1, "t", 1), (None, "x", 1)}


def test_odd_input(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([], "word string, n long"), least_letters=3)
