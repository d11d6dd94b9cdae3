"""The operators applied to the standard tables of a corpus folder.

Each function takes a session and the folder holding ``<table>.parquet`` and returns a
DataFrame over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import (
    alignment, centroids, mixing, packing, quality_rules, secret_scan, sentencepiece_codec, sharding,
    simhash, toxicity, url_rules, vector_links)
from cohortlens.session import new_run_dir

SEQUENCE_TOKENS, END_ID = 1024, 2
LINK_COSINE = 0.9
SHINGLE_WORDS, SHINGLE_RADIUS = 3, 2
SHARD_BYTES = 32 << 20
TOXIC_FROM = 0.5
SENTENCEPIECE_FILE = "piece_bpe_32k.model"

# Hosts and paths that crawled pages are allowed or blocked by.
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure the model on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that learned from four fifths of the labels."""
    documents = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    weights = toxicity.fit(documents, labels.select("doc_id", F.col("toxic").alias("label")))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                              toxicity.scorer(weights)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether fixed limits and learned rules keep it."""
    documents = _table(spark, folder, "documents")
    rules = quality_rules.fit_rules(documents, _table(spark, folder, "labels"))
    judged = quality_rules.text_statistics(documents, "doc_id").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality_rules.base_failed().alias("base_failed"),
        quality_rules.rejected_by(rules).alias("rejected_by"))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())


def sentencepiece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, their number, and whether they decode to the same text."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], SENTENCEPIECE_FILE), "rb") as file:
        model = file.read()
    coded = sentencepiece_codec.encode_and_verify(_table(spark, folder, "documents"), model)
    return coded.select("doc_id", F.size("ids").alias("n_ids"), "ids", "same_text")


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return vector_links.near_duplicate_vectors(_table(spark, folder, "embeddings"), LINK_COSINE)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of every page's URL under the site rules."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return url_rules.judge(_table(spark, folder, "pages"), rules)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), SHINGLE_WORDS, SHINGLE_RADIUS)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents written as shards of limited size: each document's shard, as read back."""
    shards = sharding.write_shards(_table(spark, folder, "documents"),
                                   new_run_dir(spark, "shards"), SHARD_BYTES)
    return shards.select("document.doc_id", "n_bytes", "shard")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's pieces in training sequences, with a checksum of their ids."""
    pieces = packing.pack(_table(spark, folder, "documents"), SEQUENCE_TOKENS, END_ID)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the fixed forms, their digest, and all spans."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    found = _table(spark, folder, "documents").select(
        "doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
    by_form = F.filter("found", lambda s: s["kind"] != secret_scan.LITERAL)
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, form))).cast("bigint").alias(f"n_{form}")
              for form in secret_scan.FORMS]
    return found.select("doc_id", *counts, F.sha2(listed(by_form), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every usable embedding, its distance to the centroid, and how tight clusters are."""
    return centroids.cluster(_table(spark, folder, "embeddings"), clusters=40, rounds=5, seed=2,
                             width=64, scale=256)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    return alignment.align(_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources takes that follows their weights."""
    return mixing.mix(_table(spark, folder, "documents"), weights=(5, 2, 1), share=1.5)
