"""Division of documents into shards of a limited size by extendible hashing.

Documents are placed by the leading bits of a hash. A directory, indexed by as many bits as
any shard needs, says which shard holds each value of these bits; only a shard over the
limit is split on one more bit, so the others keep few and long entries.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.stages import stored

SPARE_BITS = 4
HASH_BITS = 60


def _prefix(bits: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - bits) if bits else F.lit(0).cast("bigint")


def _directory(sizes: DataFrame, bits: int, max_bytes: int) -> DataFrame:
    """Shard of each occupied value of the first ``bits`` bits: the shortest prefix that fits."""
    entries = sizes.groupBy(_prefix(bits).alias("entry")).agg(F.sum("bytes").alias("bytes"))
    prefixes = entries.select("entry", "bytes", F.explode(F.sequence(F.lit(0), F.lit(bits)))
                              .alias("depth")).withColumn(
        "prefix", F.expr(f"shiftright(entry, {bits} - depth)"))
    fitting = (prefixes.groupBy("depth", "prefix").agg(F.sum("bytes").alias("total"))
               .where((F.col("total") <= max_bytes) | (F.col("depth") == bits)))
    return (prefixes.join(fitting, ["depth", "prefix"]).groupBy("entry")
            .agg(F.min_by(F.struct("depth", "prefix", "total"), "depth").alias("shard"))
            .select("entry", "shard.*"))


def _hashed(documents: DataFrame, max_bytes: int) -> tuple[DataFrame, DataFrame]:
    """(document, n_bytes, hash), and (hash, bytes) of every row.

    The hash is that of doc_id and text. Rows equal in both that together exceed the limit are
    numbered, and hashed by their number instead, so that any group of rows can be split.
    """
    sized = documents.select(
        F.struct("*").alias("document"), F.xxhash64("doc_id", "text").alias("hash"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    size = ["hash", F.col("n_bytes").alias("bytes")]
    sizes = stored(sized.select(*size), "sizes")
    crowded = stored(sizes.groupBy("hash").agg(F.sum("bytes").alias("total"), F.count("*").alias("rows"))
                     .where((F.col("total") > max_bytes) & (F.col("rows") > 1)).select("hash"), "crowded-hashes")
    if crowded.isEmpty():
        return sized, sizes
    numbered = stored(sized.join(crowded, "hash", "left_semi").withColumn(
        "number", F.monotonically_increasing_id()), "numbered-documents")
    renamed = numbered.withColumn("hash", F.xxhash64("number", "hash")).drop("number")
    return (sized.join(crowded, "hash", "left_anti").unionByName(renamed),
            stored(sizes.join(crowded, "hash", "left_anti").unionByName(renamed.select(*size)), "sizes"))


def assign_shards(documents: DataFrame, max_bytes: int) -> DataFrame:
    """(document, n_bytes, shard): every row with the shard it belongs to.

    ``documents`` has doc_id and text; all of its columns are kept, in ``document``. The size
    of a row is its text in UTF-8, zero if null. Shards are named by their hash prefix in
    binary digits after a ``b``. None holds more than ``max_bytes``, but for a single text
    larger than that, which gets a shard of its own. Rows with null or repeated ids are spread
    like others. An empty table has no shards.
    """
    return _assigned(documents, max_bytes)[0]


def _assigned(documents: DataFrame, max_bytes: int) -> tuple[DataFrame, int]:
    """What :func:`assign_shards` returns, and how many shards the texts would fill."""
    sized, sizes = _hashed(documents, max_bytes)
    small = sizes.where(F.col("bytes") <= max_bytes)
    total = small.agg(F.sum("bytes")).first()[0] or 0
    bits = max(0, math.ceil(math.log2(max(1, total / max_bytes)))) + SPARE_BITS
    while True:
        directory = stored(_directory(small, bits, max_bytes), "shard-directory")
        full = directory.where(F.col("total") > max_bytes)
        crowded = (small.withColumn("entry", _prefix(bits)).join(full, "entry", "left_semi")
                   .groupBy("entry").agg(F.min("hash").alias("low"), F.max("hash").alias("high"))
                   .where("low <> high"))
        if bits >= HASH_BITS or full.isEmpty() or crowded.isEmpty():
            break
        bits += SPARE_BITS
    name = F.when(F.col("n_bytes") > max_bytes, F.concat(F.lit("single-"), F.lower(F.hex("hash")))
                  ).otherwise(F.concat(F.lit("b"), F.expr(
                      "if(depth = 0, '', lpad(bin(prefix), depth, '0'))")))
    return (sized.withColumn("entry", _prefix(bits)).join(directory, "entry", "left")
            .select("document", "n_bytes", name.alias("shard")), math.ceil(total / max_bytes))


def write_shards(documents: DataFrame, path: str, max_bytes: int) -> DataFrame:
    """Write each shard to the folder ``path/shard=<name>`` and return them as read back.

    Returns what :func:`assign_shards` does. The texts are moved once, to the task that
    writes their shard; there are as many tasks as texts of a shard's size would fill.
    """
    placed, full_shards = _assigned(documents, max_bytes)
    tasks = max(full_shards, documents.sparkSession.sparkContext.defaultParallelism)
    placed.repartition(tasks, "shard").write.partitionBy("shard").parquet(path)
    return documents.sparkSession.read.schema(placed.schema).parquet(path)
