"""Connected components of links that are spread over a cluster.

Near-duplicate operators find links in many tasks. Each task first reduces its links to a
spanning forest (:func:`spanning_links`), so a dense group of copies sends a few links per
member instead of one per pair; :func:`connected_components` then joins the forests.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.stages import checkpointed


def spanning_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node to the smallest node it reaches over the given links.

    Returns the nodes that are not the smallest of their group and, for each, the smallest.
    """
    nodes, position = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = position[:len(left)], position[len(left):]
    root = np.arange(len(nodes))
    while True:
        lowest = np.minimum(root[a], root[b])
        merged = root.copy()
        for end in (a, b):
            np.minimum.at(merged, root[end], lowest)
            np.minimum.at(merged, end, lowest)
        while not np.array_equal(merged, merged[merged]):
            merged = merged[merged]
        if np.array_equal(merged, root):
            break
        root = merged
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``; component is its smallest node.

    ``links`` has two columns of one orderable type, in any order and with repeats; null ends and links
    of a node to itself are ignored, and an empty input gives an empty result.

    Every round first links the larger neighbours of each node to its smallest neighbour,
    then the node itself and its smaller neighbours to that one, until each group is a star
    around its smallest node. The number of links never grows, and rounds grow with the
    logarithm of a group's diameter. A node with many neighbours is a hot join key only on
    the side whose partitions adaptive execution can split.
    """
    a, b = (F.col(f"`{name}`") for name in links.columns[:2])
    edges = checkpointed(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
        .distinct())
    before = _fingerprint(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = both.groupBy("node").agg(F.least(F.min("to"), "node").alias("low"))
        outward = (both.join(lowest, "node").where("to > node")
                   .select(F.col("to").alias("node"), F.col("low").alias("to")).distinct())
        lowest = outward.groupBy("node").agg(F.min("to").alias("low"))
        inward = outward.join(lowest, "node").where("to <> low").select(
            F.col("to").alias("node"), F.col("low").alias("to"))
        edges = checkpointed(
            inward.unionByName(lowest.select("node", F.col("low").alias("to"))).distinct())
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return edges.select("node", F.col("to").alias("component")).unionByName(roots)


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
    return row[0], row[1]
