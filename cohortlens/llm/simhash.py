"""Near-duplicate documents by SimHash.

A document's 64-bit fingerprint sums up the hashes of its word shingles; documents whose
fingerprints differ in few bits are linked. The comparison is exact: every pair of
fingerprints within the radius is found, none is estimated.

Fingerprints are laid in tiles by their population counts, taken for each quarter of 16
bits. Two fingerprints differ in at least as many bits as their counts differ, so tile
pairs whose counts lie further apart than the radius are never formed. The others are
compared with exclusive-or and bit counts over whole tiles at a time.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components, spanning_links
from cohortlens.llm.stages import stored

SEED = 42
QUARTERS = 4
COUNT_BASE = 32       # a quarter's count is at most 16; neighbours never reach another's key
TILE_ROWS = 512
HASHES_AT_ONCE = 1 << 16


def shingle_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Fingerprint of a UTF-8 text: A-Z lower-cased, words split at ASCII white space.

    Bit i is 1 if it is set in over half the XXH64 hashes of the shingles, repeats
    included. A text with fewer words than a shingle hashes its whole sequence; one without
    words, or a null one, has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    spans = list(zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()))
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(spans), HASHES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[start:end], SEED)
                           for start, end in spans[at:at + HASHES_AT_ONCE]], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    set_bits = np.flatnonzero(2 * ones > len(spans))
    return sum(1 << int(bit) for bit in set_bits)


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The fingerprint's 64 bits as a signed integer."""
    @F.pandas_udf("bigint")
    def hashed(texts: pd.Series) -> pd.Series:
        values = [shingle_fingerprint(one, shingle_words) for one in texts]
        return pd.Series(np.array(values, dtype=np.uint64).view(np.int64))

    return hashed(text.cast("binary"))


def near_fingerprint_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (node, to) that join all fingerprints within ``radius`` bits of each other.

    ``distinct`` holds (fingerprint, node) with each fingerprint once. Links of one pair of
    tiles come as a spanning forest: they connect the same fingerprints as all pairs would.
    """
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * q).bitwiseAND(0xFFFF))
              * COUNT_BASE ** q for q in range(QUARTERS)]
    keyed = distinct.withColumn("key", sum(counts[1:], counts[0]).cast("int"))
    # At most 17^4 keys exist, however many fingerprints there are.
    tiles_of = keyed.groupBy("key").agg(F.ceil(F.count("*") / TILE_ROWS).alias("tiles"))
    tiles = stored(
        keyed.join(F.broadcast(tiles_of), "key")
        .groupBy("key", F.pmod(F.xxhash64("fingerprint"), "tiles").alias("tile"))
        .agg(F.collect_list("fingerprint").alias("prints"), F.collect_list("node").alias("nodes")),
        "fingerprint-tiles")
    # Each pair of keys once: from the lower key to itself and to those above it in reach.
    steps = [sum(d * COUNT_BASE ** q for q, d in enumerate(step))
             for step in itertools.product(range(-radius, radius + 1), repeat=QUARTERS)
             if sum(map(abs, step)) <= radius]
    reach = F.array(*[F.lit(step) for step in sorted(steps) if step >= 0])
    left = tiles.select(F.col("key").alias("own_key"), F.col("tile").alias("own_tile"),
                        F.col("prints").alias("own_prints"), F.col("nodes").alias("own_nodes"),
                        F.explode(F.transform(reach, lambda step: step + F.col("key"))).alias("key"))
    pairs = left.join(tiles, "key").where("key <> own_key or tile >= own_tile")

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: list[tuple[np.ndarray, np.ndarray]] = []
            for own, own_nodes, other, other_nodes in batch.itertuples(index=False):
                differing = own.view(np.uint64)[:, None] ^ other.view(np.uint64)
                bits = np.bitwise_count(differing)
                i, j = np.nonzero(bits <= radius)
                found.append((own_nodes[i], other_nodes[j]))
            if found:
                node, to = spanning_links(*(np.concatenate(side) for side in zip(*found)))
                yield pd.DataFrame({"node": node, "to": to})

    return pairs.select("own_prints", "own_nodes", "prints", "nodes").mapInPandas(
        compared, "node bigint, to bigint")


def near_duplicates(documents: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Fingerprint and group of each document, linked at ``radius`` or fewer differing bits.

    Returns doc_id, fingerprint (16 lower-case hex digits) and component_id: the smallest
    doc_id that links reach, the document itself included. Every input row gives a row,
    repeated ones too. Texts that are null, empty or only white space share fingerprint
    zero and are linked like any other; a null doc_id gets the group of its fingerprint.
    Columns of ``documents`` other than doc_id and text are not read.

    Equal fingerprints count once in the comparison, so groups of copies of any size cost
    no more than one document there.
    """
    hashed = stored(documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    distinct = stored(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
                      "distinct-fingerprints")
    groups = connected_components(near_fingerprint_links(distinct.where("node is not null"), radius))
    grouped = distinct.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return hashed.join(grouped, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
