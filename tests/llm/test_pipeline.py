"""The corpus pipeline over made-up documents: what each stage removes, changes and keeps."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tmp_path):
    rng = random.Random(4)
    words = [f"{a}{b}{c}" for a in "bdfg" for b in ("al", "em", "or") for c in ("ta", "ni", "so", "ku")]

    def text(extra: str = "") -> str:
        return " ".join(f"{rng.choice(words)} {extra if i % 10 == 4 else rng.choice(words)}" for i in range(60))

    toxic = [text("grubble") for _ in range(60)]  # stand-in for an insult
    clean = [text() for _ in range(140)]
    texts = toxic + clean + [clean[0], clean[0] + " end", clean[1] + " write to me@mail.example", None, "", ""]
    docs = spark.createDataFrame(
        [(i, t, "en", "src", len(t or "")) for i, t in enumerate(texts)],
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    # Names that the stages and operators use themselves, and a column that can't be compared.
    extra = ["row", "raw", "toxicity", "_key", "fingerprint", "group_key", "certain", "added", "masked"]
    docs = docs.select("*", *(F.concat(F.lit(name), "doc_id").alias(name) for name in extra), F.create_map("doc_id", "lang").alias("map"))
    columns = docs.columns
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i < 60)) for i in range(0, 200, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        assert all(r[x] == f"{x}{r['doc_id']}" for r in docs.collect() for x in extra)
        kept[name] = {r["doc_id"]: r for r in docs.collect()}
    assert set(kept["toxicity"]) == set(range(60, 206))
    assert set(range(60, 200)) <= set(kept["near_copies"]) and 200 not in kept["near_copies"]
    assert len({203, 204, 205} & set(kept["near_copies"])) == 1
    assert set(kept["personal_data"]) == set(kept["near_copies"])
    assert all("@" not in (r["text"] or "") for r in kept["personal_data"].values())
    pieces = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(pieces.doc_id) == set(kept["personal_data"])
