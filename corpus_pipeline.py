"""From raw documents to training sequences: drop toxic texts and near-copies, mask personal data, pack tokens."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import packing, pii, simhash, toxicity
from contrail.llm.tables import stored


# Stages keep a document's columns together as one, apart from those that they add, so no names clash.


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are more likely ordinary than toxic, judged by models of the labelled ones."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.fit(toxicity.labelled_texts(docs, labels))
    scored = toxicity.toxicity(model, docs.select(F.struct(*docs.columns).alias("row"), "text"))
    return scored.where(F.col("toxicity") < 0.5).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies: the one with the smallest id."""
    row = F.struct(*docs.columns).alias("row")
    marked = stored(docs.select(row, "doc_id", simhash.simhash(3)("text").alias("fingerprint")))
    grouped = simhash.near_duplicates(marked, max_distance=2)
    firsts = grouped.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return firsts.dropDuplicates(["group_key"]).select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind in brackets; ``n_chars`` follows the new text."""
    model = pii.fit(docs)
    text = F.col("row.text")
    found = docs.select(F.struct(*docs.columns).alias("row"), pii.certain_spans(F.col("text")).alias("certain"))
    found = found.withColumn("added", pii.added_spans(model, text, F.col("certain")))
    certain = F.transform("certain", lambda s: F.struct(s["kind"], s["start"], s["end"]))
    masked = found.select("row", pii.redact(text, F.concat(certain, "added")).alias("masked"))
    changed = {"text": F.col("masked"), "n_chars": F.length("masked").cast("long")}
    return masked.select(*(changed.get(name, F.col("row")[name]).alias(name) for name in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 1024; the result holds the pieces with their ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is stored before the next one starts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
