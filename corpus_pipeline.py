"""From raw documents to packed training sequences.

Poor and toxic documents go, one document of each group of near duplicates stays, secrets
are masked, and what is left is packed. Every stage works on what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import packing, quality_rules, secret_scan, simhash, toxicity
from cohortlens.llm.queries import (
    END_ID, SEQUENCE_TOKENS, SHINGLE_RADIUS, SHINGLE_WORDS, TOXIC_FROM)
from cohortlens.llm.stages import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed limits and the rules learned from quality labels."""
    rules = quality_rules.fit_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rows = docs.select(F.struct("*").alias("document"), "text")
    judged = quality_rules.text_statistics(rows, "document")
    return judged.where(~quality_rules.base_failed() & quality_rules.rejected_by(rules).isNull()
                        ).select("document.*")


def drop_toxic_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learned from toxicity labels does not take for toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    weights = toxicity.fit(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    return docs.where(toxicity.scorer(weights)(F.col("text")) < TOXIC_FROM)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates.

    Rows repeated under one doc_id are one document and stay as they are.
    """
    groups = simhash.near_duplicates(docs, SHINGLE_WORDS, SHINGLE_RADIUS)
    others = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their secrets masked and n_chars brought up to date."""
    return docs.withColumn("text", secret_scan.masked(F.col("text"))).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their place in training sequences."""
    return packing.pack(docs, SEQUENCE_TOKENS, END_ID)


STAGES = [
    ("quality rules", keep_good_texts),
    ("toxicity", drop_toxic_texts),
    ("near duplicates", keep_one_of_each_group),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed sequences of the ``documents`` in ``sf_dir``; each stage's result is written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
