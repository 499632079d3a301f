"""Near-copies, toxicity, versions, sharding, fixity and vector search against brute force. All rows are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from contrail.llm import fixity, neighbours, sharding, simhash, toxicity, versions


def plain_fingerprint(text: str) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = [w for w in lower.translate({i: 32 for i in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_the_definition(spark):
    texts = ["", " \n", "One", "one TWO", "Écoute é a b", "a b c d e f", "a b c " * 900, "x y z w", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(simhash.simhash(3)("text")).collect()
    assert [r[0] % 2**64 for r in rows] == [plain_fingerprint(t or "") for t in texts]


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    prints = [0, 0, 1, 7, -1, -1]
    for _ in range(60):  # chains whose ends are further apart than their links
        prints.append(prints[rng.randrange(len(prints))] ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)))
    prints += [rng.getrandbits(63) for _ in range(40)]
    rows = spark.createDataFrame(list(enumerate(prints)), "doc_id long, fingerprint long").withColumn("component_id", F.lit("x"))
    smallest = list(range(len(prints)))
    for _ in prints:
        for a, x in enumerate(prints):
            smallest[a] = min(smallest[b] for b, y in enumerate(prints) if ((x ^ y) % 2**64).bit_count() <= 2)
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(rows).collect()}
    assert got == dict(enumerate(smallest))
    assert simhash.near_duplicates(rows.limit(0)).count() == 0
    with pytest.raises(ValueError):
        simhash.close_links(rows, 3)


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(1)
    plain = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "pe") for b in ("rat", "sel", "tor", "vin", "dax", "bom")]

    def text(toxic: bool) -> str:
        words = [rng.choice(plain) for _ in range(rng.randrange(30, 120))]
        for at in range(5, len(words), 15) if toxic else ():
            words[at] = rng.choice(["Grubble", "snarkish!"])  # stand-ins for insults
        return " ".join(words)

    rows = [(text(i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    train = spark.createDataFrame(rows[:600] + [(None, 0), ("", None), ("kasel", 7)], "text string, toxic int")
    model = toxicity.fit(train)
    test = spark.createDataFrame(rows[600:], "text string, toxic int")
    scored = toxicity.toxicity(model, test).collect()
    assert len(scored) == 200 and all((r["toxicity"] >= 0.5) == bool(r["toxic"]) for r in scored)
    odd = toxicity.toxicity(model, spark.createDataFrame([(None,), ("",), ("123",)], "text string")).collect()
    assert len(odd) == 3 and len({r["toxicity"] for r in odd}) == 1 and 0 <= odd[0]["toxicity"] < 0.5
    alone = toxicity.fit(train.where("toxic = 0"))
    assert toxicity.toxicity(alone, test).select("toxicity").distinct().count() == 1


def test_first_words_are_summed_where_the_text_is_read(spark):
    first, second = toxicity.words_of(["kasel grubble"])[0]  # an ordinary word, and a stand-in for an insult
    context = int(toxicity.contexts_of(np.array([first, second]), np.array([2]))[1])
    entries = [(context, 0.5), (int(second) << toxicity.CONTEXT_BITS | context, 2.0)]
    words = spark.createDataFrame(entries, "key long, difference double")
    model = toxicity.ToxicityModel(words, toxicity.word_slots(words))
    assert np.unpackbits(model.slots).sum() == 1  # only the pair is left to the join
    docs = spark.createDataFrame([("kasel grubble",), ("kasel lomi kasel mirat",), ("lomi",), (None,)], "text string")
    scores = {r["row"]["text"]: r["raw"] for r in toxicity.raw_scores(model, docs).collect()}
    assert scores == {"kasel grubble": 1.25, "kasel lomi kasel mirat": 0.25, "lomi": 0.0, None: 0.0}


def test_rare_toxic_words_count_in_a_large_corpus(spark):
    (rare, common), _ = toxicity.words_of(["grubble kasel"])  # a stand-in for an insult, and an ordinary word
    contexts = [(int(rare), 12, 12), (int(common), 200_000, 4_000_000)]
    words = toxicity.word_differences(spark.createDataFrame(contexts, "word long, toxic long, all long"))
    model = toxicity.ToxicityModel(words, toxicity.word_slots(words))
    docs = spark.createDataFrame([(1, "kasel Grubble"), (1, "kasel"), (None, "grubble"), (None, "grubble")], "id int, text string")
    scores = {(r["row"]["id"], r["row"]["text"]): r["raw"] for r in toxicity.raw_scores(model, docs).collect()}
    whole = scores[None, "grubble"]
    assert whole > 1 and scores == {(1, "kasel Grubble"): whole / 2, (1, "kasel"): 0, (None, "grubble"): whole}


def plain_models(rows: list[tuple[str, int]]):
    """Both classes' probability of a word after another, and the vocabulary with one unknown word, by definition."""
    texts = [(["^", "^", *text.split()], toxic) for text, toxic in rows]
    triples = {(k, *three) for words, k in texts for three in zip(words, words[1:], words[2:])}
    pairs = Counter((k, v, w) for k, _, v, w in triples)
    counts = Counter((k, w) for k, _, w in pairs)
    vocabulary = sorted({w for _, w in counts}) + ["?"]
    less = toxicity.DISCOUNT

    def level(count: list[dict], below: list[dict], share) -> list[dict]:
        sizes, kinds = [sum(c.values()) for c in count], [sum(n > 0 for n in c.values()) for c in count]
        if not all(sizes):
            return below if share is None else None
        own = [
            {w: (max(c[w] - less, 0) + less * k * b[w]) / n for w in vocabulary}
            for c, b, n, k in zip(count, below, sizes, kinds)
        ]
        kept = set()
        for w in vocabulary:
            n, expected = count[0][w] + count[1][w], share or sizes[1] * below[1][w] / sum(n * b[w] for n, b in zip(sizes, below))
            far = abs(count[1][w] - n * expected) >= toxicity.LEAST_DEVIATIONS * (n * expected * (1 - expected)) ** 0.5
            apart = np.log(own[1][w] / own[0][w]) - np.log(below[1][w] / below[0][w])
            if n >= toxicity.LEAST_CONTEXTS and far and abs(apart) >= toxicity.LEAST_DIFFERENCE:
                kept.add(w)
        rest = [(1 - sum(o[w] for w in kept)) / (1 - sum(b[w] for w in kept)) for o, b in zip(own, below)]
        return [{w: o[w] if w in kept else r * b[w] for w in vocabulary} for o, b, r in zip(own, below, rest)]

    single = [{w: counts[k, w] for w in vocabulary} for k in (0, 1)]
    total, known = sum(counts.values()), len(vocabulary) - 1
    both = {w: single[0][w] + single[1][w] for w in vocabulary}
    shared = {w: (max(n - less, 0) + less * known / (known + 1)) / total for w, n in both.items()}
    words = level(single, [shared, shared], sum(single[1].values()) / total)
    after = {v: level([{w: pairs[k, v, w] for w in vocabulary} for k in (0, 1)], words, None) for v in ["^", *vocabulary]}
    return after, vocabulary


def test_toxicity_follows_two_normalised_models(spark):
    rng = random.Random(3)
    plain = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "pe", "ri", "so", "tu") for b in ("rat", "sel", "tor", "vin", "dax", "bom")]

    def text(toxic: bool) -> str:
        words = [rng.choice(plain) for _ in range(60)]
        for at in range(5, 60, 9) if toxic else ():  # stand-ins for an insult, and for one made of two harmless words
            words[at : at + 2] = rng.choice([["grubble", words[at]], ["karat", "losel"]])
        return " ".join(words)

    rows = [(text(i % 3 == 0), int(i % 3 == 0)) for i in range(150)]
    after, vocabulary = plain_models(rows)
    assert all(sum(model.values()) == pytest.approx(1) for models in after.values() for model in models)

    def score(text: str) -> float:
        words = [w if w in vocabulary else "?" for w in text.split()]
        ratios = [np.log(after[v][1][w] / after[v][0][w]) for v, w in zip(["^", *words], words)]
        return np.mean(ratios) - np.log(after["?"][1]["?"] / after["?"][0]["?"])

    words = toxicity.telling_words(spark.createDataFrame(rows, "text string, toxic int"))
    model = toxicity.ToxicityModel(words, toxicity.word_slots(words))
    texts = [t for t, _ in rows[:30]] + ["karat losel", "losel karat", "karat", "losel", "new grubble words", "new"]
    scored = toxicity.raw_scores(model, spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    scores = {r["row"]["text"]: r["raw"] for r in scored}
    assert scores == pytest.approx({t: score(t) for t in texts})
    assert scores["karat losel"] > 0.5 > max(scores["losel karat"], scores["karat"], scores["losel"])


def test_likeness_counts_shared_passages():
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 8))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=n)) for n in (0, 1, 5, 40, 400, 4000)] + ["line\n" * 500, "line\n" * 400]
    pairs = [(a, b) for a in texts for b in texts] + [(a, a[: len(a) // 2] + b) for a in texts for b in texts]
    got = versions.compare.func(pa.array([a for a, _ in pairs]), pa.array([b for _, b in pairs])).to_pylist()
    for (a, b), found in zip(pairs, got):
        owners, digests = versions.passage_digests([a, b])
        left, right = set(digests[owners == 0].tolist()), set(digests[owners == 1].tolist())
        expected = 2 * len(left & right) / (len(left) + len(right)) if left or right else 1.0
        assert found["likeness"] == pytest.approx(expected)
        assert (found["left_fingerprint"] == found["right_fingerprint"]) == (a == b)


def test_directory_with_few_sums_at_once(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PASS_SUMS", 8)
    table = spark.createDataFrame([(i, 10) for i in range(2000)], "found long, size long")
    got = sharding.assign_shards(table, "found", "size", 300).toPandas()
    assert (got.groupby("shard")["size"].sum() <= 300).all() and sorted(got.found) == list(range(2000))
    prefixes = sorted(set(got.shard))
    assert not any(b.startswith(a) for a, b in zip(prefixes, prefixes[1:]))


def test_rows_without_a_fingerprint_stay(spark):
    table = spark.createDataFrame([(1, 5), (2, 5), (3, None)], "doc_id int, fingerprint long")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(table).collect()}
    assert got == {1: 1, 2: 1, 3: None}


def test_shards_stay_within_the_limit(spark):
    rows = [(i % 400 if i % 3 else 7, 10 + i % 50, i) for i in range(3000)] + [(None, None, 1), (5, 5000, 2)]
    table = spark.createDataFrame(rows, "key long, size long, shard long")  # a third of the rows share key 7
    got = sharding.assign_shards(table, "key", "size", 2000).toPandas()
    assert len(got) == len(rows)
    sums, counts = got.groupby("shard")["size"].sum(), got.groupby("shard").size()
    assert (got.groupby("shard").shard_bytes.first() == sums).all()
    assert (counts[sums > 2000] == 1).all()
    names = sorted(got["shard"].unique())
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert sharding.assign_shards(table.limit(0), "key", "size", 2000).count() == 0
    assert set(sharding.assign_shards(table, "key", "size", 10**9).toPandas()["shard"]) == {""}


def test_audit_finds_exactly_the_damage(spark):
    rows = [(i, f"page {i}" if i % 7 else None) for i in range(0, 5000, 3)]
    table = spark.createDataFrame([*rows, (6, "second at 6"), (None, "no place")], "position long, body string")
    assert fixity.audit(table, table.repartition(5), "position").count() == 0
    replica = [(p, "damaged" if p in (0, 2400) else b) for p, b in rows if p != 4500] + [(4999, "new")]
    other = spark.createDataFrame([*replica, (6, "second at 6"), (None, "no place")], "position long, body string")
    got = {(r["position"], r["damage"]) for r in fixity.audit(table, other, "position").collect()}
    assert got == {(0, "changed"), (2400, "changed"), (4500, "missing"), (4999, "added")}
    assert fixity.audit(table.limit(0), table.limit(0), "position").count() == 0


def test_nearest_vectors_against_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 16))
    points = (centres[rng.integers(20, size=1500)] + 0.3 * rng.normal(size=(1500, 16))).astype(np.float32)
    points[200:700] = points[200]  # a third are copies
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    bad = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + bad, "id long, vector array<float>")
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 400)
    got = neighbours.nearest(table, table.where("id % 20 = 0"), "id", "vector", top=10).toPandas()
    assert got.groupby("query_id").size().eq(10).all() and got.query_id.nunique() == 75
    hits = 0
    for query, found in got.sort_values("rank").groupby("query_id"):
        scores = (points.astype(float) * points[query].astype(float)).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:10]
        hits += len(set(best) & set(found.id))
        assert found.score.tolist() == scores[found.id].tolist()
    assert hits / 750 >= 0.9
    assert neighbours.nearest(table.limit(0), table.limit(0), "id", "vector").count() == 0


@pytest.mark.parametrize("range_rows", [3, 1_000])
def test_next_texts_form_a_ring(spark, range_rows):
    big = 2**60  # such ids differ by less than doubles can tell
    ids = [*range(0, 40, 3), *range(big, big + 9), -5, -(2**63), 2**63 - 1]
    rows = [(i, f"text {i}", "kept out") for i in ids]
    rows += [(6, "a copy of id 6", ""), (None, "no id", ""), (big, None, "")]
    for table in (rows, rows[:1], [(None, "b", ""), (None, "a", "")], []):
        docs = spark.createDataFrame(table, "doc_id long, text string, next_text string").repartition(3)
        got = versions.with_next_text(docs, range_rows=range_rows)
        texts = [(i, t or "") for i, t, _ in table]
        ring = sorted((r for r in texts if r[0] is not None), key=lambda r: (-r[0], r[1]))
        ring += sorted(r for r in texts if r[0] is None)
        want = [(i, t, after) for (i, t), (_, after) in zip(ring, ring[1:] + ring[:1])]
        assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
