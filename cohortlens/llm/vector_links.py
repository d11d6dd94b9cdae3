"""Near-duplicate vectors by exact cosine similarity.

Vectors are compared in square blocks, each a task of its own. Within a block, tiles of
8-bit codes are multiplied first; an error bound known for each vector's code tells which
pairs may reach the threshold, and only these are computed again in double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components, spanning_links
from cohortlens.llm.stages import stored

BLOCK_BYTES = 16 << 20     # of one side of a block, in double precision
TILE_ROWS = 1024
DENSE_SHARE = 0.02         # from this share of possible pairs, a whole tile is recomputed
ROUNDING = 1e-9            # far above what the order of a sum changes in a cosine
EXACT_FLOAT_DIM = 1040     # sums of so many products of codes stay exact in single precision


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of unit vectors, their scales, and the length of what the codes miss."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    missed = np.linalg.norm(unit - codes * scale[:, None], axis=1)
    return codes, scale, missed


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float):
    """Row positions (i, j) of all pairs of unit vectors with cosine >= ``threshold``.

    With codes a', b' of a and b and remainders r, s: a.b = a'.b' + r.b + a'.s, which
    differs from a'.b' by at most |r| + (1 + |r|)|s|. Pairs whose product stays below the
    threshold by more than that cannot reach it.
    """
    (a, a_scale, a_missed), (b, b_scale, b_missed) = quantised(left), quantised(right)
    exact = np.float32 if left.shape[1] <= EXACT_FLOAT_DIM else np.float64
    b_wide = b.astype(exact)
    for at in range(0, len(a), TILE_ROWS):
        rows = slice(at, at + TILE_ROWS)
        a_wide = a[rows].astype(exact)
        for to in range(0, len(b), TILE_ROWS):
            cols = slice(to, to + TILE_ROWS)
            near = (a_wide @ b_wide[cols].T) * a_scale[rows, None].astype(exact)
            near *= b_scale[cols].astype(exact)
            slack = a_missed[rows].max() + (1 + a_missed[rows].max()) * b_missed[cols].max()
            possible = near >= threshold - slack - 1e-5   # 1e-5: rounding of the scaling
            count = np.count_nonzero(possible)
            if not count:
                continue
            if count > DENSE_SHARE * possible.size:
                products = left[rows] @ right[cols].T
                i, j = np.nonzero(products >= threshold - ROUNDING)
                # At the threshold itself the sums below decide, so that all tiles judge alike.
                close = np.flatnonzero(products[i, j] < threshold + ROUNDING)
                short = np.einsum("ij,ij->i", left[rows][i[close]], right[cols][j[close]]) < threshold
                i, j = np.delete(i, close[short]), np.delete(j, close[short])
            else:
                i, j = np.nonzero(possible)
                bound = (near[i, j] + a_missed[rows][i] + (1 + a_missed[rows][i]) * b_missed[cols][j]
                         >= threshold - 1e-5)
                i, j = i[bound], j[bound]
                same = np.einsum("ij,ij->i", left[rows][i], right[cols][j]) >= threshold
                i, j = i[same], j[same]
            yield at + i, to + j


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _block_links(distinct: DataFrame, threshold: float) -> DataFrame:
    """Per block and vector: how many vectors it links to, and one link towards its group."""
    size = distinct.agg(F.count("*"), F.max("dim")).first()
    groups = max(1, math.ceil(size[0] * (size[1] or 0) * 8 / BLOCK_BYTES))
    own = F.pmod(F.xxhash64("node"), F.lit(groups)).cast("int")
    blocks = (distinct.withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
              .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))

    def compared(block: pd.DataFrame) -> pd.DataFrame:
        low, high = block["low"].iloc[0], block["high"].iloc[0]
        left, right = block[block["own"] == low], block[block["own"] == high]
        links = {"node": [], "links": [], "to": []}
        if len(left) and len(right):
            a, b = left["node"].to_numpy(), right["node"].to_numpy()
            a_copies, b_copies = left["copies"].to_numpy(), right["copies"].to_numpy()
            a_links, b_links = np.zeros(len(a)), np.zeros(len(b))
            ends = []
            for i, j in linked_pairs(_unit(left["embedding"]), _unit(right["embedding"]), threshold):
                other = a[i] != b[j]
                i, j = i[other], j[other]
                a_links += np.bincount(i, b_copies[j], len(a))
                b_links += np.bincount(j, a_copies[i], len(b))
                ends.append(spanning_links(a[i], b[j]))
            if ends:
                node, to = spanning_links(*(np.concatenate(side) for side in zip(*ends)))
                links = {"node": node, "links": np.zeros(len(node), int), "to": to}
                both = [(a, a_links)] if low == high else [(a, a_links), (b, b_links)]
                nodes, found = (np.concatenate(side) for side in zip(*both))
                some = found > 0
                return pd.concat([pd.DataFrame(links), pd.DataFrame(
                    {"node": nodes[some], "links": found[some].astype(int), "to": nodes[some]})])
        return pd.DataFrame(links)

    return blocks.groupBy("dim", "low", "high").applyInPandas(
        compared, "node bigint, links bigint, to bigint")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Links and group of each vector, linked where the cosine reaches ``threshold``.

    ``vectors`` has vec_id and embedding (an array of numbers); other columns are not read.
    Returns, for every row: vec_id, n_links (other rows linked directly), component_id (the
    smallest vec_id that links reach, itself included) and kept (whether it is that one).
    Vectors that are null, empty, zero, or hold a null, NaN or infinite component link with
    nothing, as do those without a vec_id and vectors of different lengths. An empty table
    gives an empty result.

    Equal vectors are compared once and counted with their number. Blocks hold a bounded
    number of vectors and send a spanning forest of their links, never all pairs.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"),
                          F.col("embedding").cast("array<double>").alias("embedding"))
    usable = (F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                         & (F.abs(x) != float("inf"))))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    distinct = stored(
        rows.where("usable").groupBy("embedding")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        .withColumn("dim", F.size("embedding")), "distinct-vectors")
    found = stored(_block_links(distinct, threshold), "vector-links")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("node <> to").select("node", "to"))
    result = (distinct.join(counts, "node", "left").join(groups, "node", "left")
              .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                      F.coalesce("component", "node").alias("component")))
    judged = rows.where("usable").join(result, "embedding").select("vec_id", "links", "component")
    alone = rows.where("not usable").select(
        "vec_id", F.lit(0).cast("bigint").alias("links"), F.col("vec_id").alias("component"))
    return judged.unionByName(alone).select(
        "vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.col("component")).alias("kept"))
