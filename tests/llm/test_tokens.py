"""Encoding, decoding, attribution and packing, against public tokenizer libraries. All texts are made up."""

from __future__ import annotations

import base64
import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from contrail.llm import attribution, bpe, packing

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD_TEXTS = [
    None, "", " ", "  a", "a  ", "a \n b", "it's we're 'tis 'lla ''s", "x\0y", "é½²Ⅷ１２", "中文 字", "😀 👍🏽", "a" * 5000,
    "\t\t", "​ a", "a\x1cb\x85c", "same words same words", "same words same words", "word " * 3000,
]


def vocabulary(name="byte_bpe_50k.tiktoken") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def public():
    with open(vocabulary(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, ids string")


def test_both_vocabulary_files_hold_the_same_ranks():
    assert bpe.read_ranks(vocabulary("byte_bpe_50k.json")) == bpe.read_ranks(vocabulary())


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab'strevmld  \n\t1½.!é中 A😀")), max_size=5))
def test_encoding_equals_the_public_library(public, texts):
    coder = bpe.encoder(vocabulary())
    ids, counts = coder.encode(texts)
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts))[:-1]] == [public.encode_ordinary(t) for t in texts]
    data, sizes = coder.decode(ids, counts)
    assert data.tobytes() == "".join(texts).encode() and sizes.tolist() == [len(t.encode()) for t in texts]


def test_words_whose_letters_follow_a_doubling_pattern(public):
    word = "a"
    while len(word) < 2048:
        word += word.translate({97: "b", 98: "a"})
    swapped = word.translate({97: "b", 98: "a"})
    ids, counts = bpe.encoder(vocabulary()).encode([f"{word} {swapped}"])
    assert ids.tolist() == public.encode_ordinary(f"{word} {swapped}")


@settings(max_examples=40, deadline=None)
@given(st.text(st.sampled_from("abenst"), min_size=513, max_size=700), st.integers(1, 150))
def test_long_words_equal_the_public_library(public, word, times):
    ids, _ = bpe.encoder(vocabulary()).encode([word * times])
    assert ids.tolist() == public.encode_ordinary(word * times)


def test_columns_of_ids_and_bytes(spark, odd, public):
    ids = odd.select("text", bpe.encode_texts(vocabulary())("text").alias("ids"))
    rows = ids.withColumn("data", bpe.decode_ids(vocabulary())("ids")).collect()
    assert [r["ids"] for r in rows] == [public.encode_ordinary(r["text"] or "") for r in rows]
    assert [bytes(r["data"]) for r in rows] == [(r["text"] or "").encode() for r in rows]
    assert odd.limit(0).select(bpe.encode_texts(vocabulary())("text")).collect() == []


@pytest.mark.parametrize("rule", attribution.RULES)
def test_every_token_counts_for_one_section(spark, public, rule):
    rows = [("one two three", [2, 5, 0, 6]), ("😀é中 x", [1, 1, 3]), (None, [1]), ("abc", None), ("abc", [1]), ("", [])]
    counts = attribution.section_tokens(vocabulary(), rule)
    got = spark.createDataFrame(rows, "text string, sizes array<long>").select("text", "sizes", counts("text", "sizes").alias("n"))
    for text, sizes, found in got.collect():
        if sizes is None:
            assert found is None
            continue
        expected, token_at = [0] * len(sizes), 0
        ends = np.cumsum(sizes)
        data = (text or "").encode()
        for token in public.encode_ordinary(text or ""):
            size = len(public.decode_single_token_bytes(token))
            byte = token_at if rule == "start" else token_at + size - 1
            while data[byte] & 0xC0 == 0x80:
                byte -= 1
            place = len(data[:byte].decode())
            section = int(np.searchsorted(ends, place, "right"))
            if section < len(sizes):
                expected[section] += 1
            token_at += size
        assert found == expected


def test_packing_keeps_every_id_once_without_gaps(spark, odd, public):
    docs = odd.unionByName(odd.where("doc_id in (3, 17)")).unionByName(odd.where("doc_id = 4").withColumn("doc_id", F.lit(None)))
    pieces = packing.pack(docs.repartition(3), vocabulary("byte_bpe_50k.json"), window=64).toPandas()
    assert len(packing.pack(docs.limit(0), vocabulary("byte_bpe_50k.json")).collect()) == 0
    for doc_id, text in enumerate(ODD_TEXTS):
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in own.ids]).tolist()
        copies = 2 if doc_id in (3, 17) else 1
        assert len(ids) == copies * own.doc_tokens.iloc[0]
        if copies == 1:
            assert ids == public.encode_ordinary(text or "") + [0]
    sequences = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    for _, parts in sequences:
        assert parts.offset.tolist() == (np.cumsum(parts.length) - parts.length).tolist()
    sizes = sequences.length.sum()
    assert sizes.max() <= 64 and (sizes < 64).sum() <= 1


def test_plan_fills_windows_with_whole_tails():
    histogram = np.zeros(65, np.int64)
    histogram[[40, 24, 32, 20]] = [1000, 1000, 500, 3]
    counts = packing.repeat_counts(sets := packing.combinations(np.flatnonzero(histogram), 64), histogram)
    found = {tuple(int(x) for x in members if x): round(count) for members, count in zip(sets, counts)}
    assert abs(found[40, 24] - 1000) <= 5 and abs(found[32, 32] - 250) <= 5
    plan = packing.plan_sequences(histogram, 64)
    assert {length for length, _, _, step in plan if step != 64} <= {40, 24, 20, 32}
