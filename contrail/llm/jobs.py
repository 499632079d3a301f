"""Jobs ``(spark, root) -> DataFrame`` that apply the operators to whole tables of a folder.

``TOKENIZER_DIR`` names the folder with the vocabularies.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import attribution, bpe, neighbours, packing, pii, ppm, sharding, simhash
from contrail.llm import toxicity as toxic_words
from contrail.llm.tables import stored


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack(_table(spark, root, "documents"), _vocabulary("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint over three-word shingles and the group linked by at most two differing bits."""
    docs = _table(spark, root, "documents").select("doc_id", simhash.simhash(3)("text").alias("fingerprint"))
    grouped = simhash.near_duplicates(stored(docs), max_distance=2)
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def held_out(id: str = "doc_id"):
    """Whether a document is kept out of training: a fifth of all, by checksum of the id."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % 5 == 0


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, by models of the labelled documents that are not held out."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = toxic_words.fit(toxic_words.labelled_texts(docs, labels.where(~held_out())))
    scored = toxic_words.toxicity(model, docs.select("doc_id", "text"))
    scored = scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text decoded from them."""
    vocabulary = _vocabulary("byte_bpe_50k.tiktoken")
    ids = _table(spark, root, "documents").select("doc_id", bpe.encode_texts(vocabulary)("text").alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(bpe.decode_ids(vocabulary)("ids"), 256).alias("decoded_sha256"),
    )


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector, by inner product."""
    vectors = _table(spark, root, "embeddings")
    found = neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), "vec_id", "embedding", top=20)
    return found.withColumnRenamed("id", "vec_id")


def count_line_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The tokens of every line of every document; a token across a line end counts for the line it starts in."""
    docs = _table(spark, root, "documents")
    lines = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: F.length(line) + 1)
    tokens = attribution.section_tokens(_vocabulary("byte_bpe_50k.tiktoken"))("text", lines.cast("array<long>"))
    return docs.select("doc_id", F.posexplode(tokens).alias("line", "n_tokens"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard; shards hold at most 64 MB of text."""
    docs = _table(spark, root, "documents").select("doc_id", F.octet_length("text").alias("bytes"))
    return sharding.assign_shards(docs, "doc_id", "bytes", limit=64_000_000)


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts, digest and positions of the personal data in every document."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    model = pii.fit(docs)
    spans = docs.withColumn("certain", pii.certain_spans(F.col("text"))).withColumn(
        "added", pii.added_spans(model, F.col("text"), F.col("certain"))
    )
    every = F.concat(F.transform("certain", lambda s: F.struct(s["kind"], s["start"], s["end"])), "added")

    def of(kind: str, found):
        return F.filter(found, lambda s: s["kind"] == kind)

    return spans.select(
        "doc_id",
        *(F.size(of(kind, "certain")).cast("long").alias(f"n_{kind}") for kind in pii.KINDS),
        F.sha2(_positions(F.col("certain")), 256).alias("base_sha256"),
        _positions(F.concat(*(F.array_sort(of(kind, every)) for kind in pii.KINDS))).alias("spans"),
    )


def _positions(spans):
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log probability by a language model that is trained on four fifths of them."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return ppm.score_texts(_table(spark, root, "documents"), held_out=fold == 1)
