"""Toxicity scores from a sparse linear model over hashed word pairs.

Features are single words, pairs of neighbouring words, and pairs with one word between
them, each hashed into a fixed number of buckets. The model is logistic regression trained
online by FTRL-proximal: every coordinate has its own learning rate, and the L1 penalty
leaves most weights at exactly zero, so what scoring needs is small enough to send to
every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 20
BIAS = 1 << BUCKET_BITS                  # the bucket after the features'
PRIOR = float(np.log(0.01 / 0.99))       # log-odds before anything is learned
MAX_EXAMPLES = 10_000
CHUNK_BYTES = 1 << 20

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES)
_IN_WORD = ((_LOWER >= ord("a")) & (_LOWER <= ord("z"))
            | (_BYTES >= ord("0")) & (_BYTES <= ord("9")) | (_BYTES >= 128))
_BASE, _MIX = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Ftrl:
    """Settings of the learner: rate = alpha / (beta + root of a coordinate's squared gradients)."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.1
    passes: int = 3


def hashed_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of every gram of UTF-8 texts, repeats included.

    A word is a run of ASCII letters, digits and non-ASCII characters; A-Z count as a-z.
    """
    data = np.frombuffer(b" ".join(texts), dtype=np.uint8)
    in_word = _IN_WORD[data]
    bounds = np.flatnonzero(np.diff(in_word.view(np.int8), prepend=0, append=0))
    starts, lengths = bounds[::2], bounds[1::2] - bounds[::2]
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(lengths.max(), _BASE))
    words = np.add.reduceat(_LOWER[data[in_word]] * powers[place], first)
    rows = np.searchsorted(np.cumsum([len(text) + 1 for text in texts]), starts, side="right")
    grams, owners = [words], [rows]
    for gap in (1, 2):
        together = rows[:-gap] == rows[gap:]
        pairs = (words[:-gap] * _MIX + np.uint64(gap)) * _BASE + words[gap:]
        grams.append(pairs[together])
        owners.append(rows[gap:][together])
    mixed = np.concatenate(grams)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * _MIX
    return np.concatenate(owners), (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _chunks(texts: pd.Series) -> Iterator[list[bytes]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append(text or b"")
        size += len(chunk[-1])
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def train(examples: list[np.ndarray], labels: np.ndarray, settings: Ftrl) -> dict[int, float]:
    """Weights other than zero, by bucket, from each example's distinct buckets."""
    z, n = np.zeros(BIAS + 1), np.zeros(BIAS + 1)
    l1 = np.full(BIAS + 1, settings.l1)
    l1[BIAS] = 0

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1[at], 0)
        return -shrunk / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2)

    for turn in range(settings.passes):
        for k in np.random.default_rng(turn).permutation(len(examples)):
            at = np.append(examples[k], BIAS)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(PRIOR + w.sum(), -30, 30))) - labels[k]
            grown = n[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / settings.alpha * w
            n[at] = grown
    final = weights(np.arange(BIAS + 1))
    return {int(at): float(final[at]) for at in np.flatnonzero(final)}


def fit(documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES,
        settings: Ftrl = Ftrl()) -> dict[int, float]:
    """Weights learned from at most ``max_examples`` labelled documents.

    ``documents`` has doc_id and text, ``labels`` doc_id and label (1 toxic, 0 not; rows
    with a null are left out). Where more are labelled, those with the lowest hash of their
    doc_id are taken, the same at every run. One task learns from them; at most one weight
    for each of 2^20 buckets comes back. Without labels the model is empty.
    """
    chosen = (labels.select("doc_id", F.col("label").cast("int").alias("label")).dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_examples))
    examples = (documents.select("doc_id", F.col("text").cast("binary").alias("text"))
                .join(F.broadcast(chosen), "doc_id"))

    def buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                found.append(np.unique(hashed_grams([text or b""])[1]).astype(np.int32))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"],
                                "buckets": found})

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"doc_id": [], "label": [], "buckets": []}), *batches])
        rows = rows.sort_values(["doc_id", "label"], kind="stable")
        learned = train(list(rows["buckets"]), rows["label"].to_numpy(float), settings)
        yield pd.DataFrame({"bucket": list(learned), "weight": list(learned.values())})

    hashed = examples.mapInPandas(buckets, "doc_id bigint, label int, buckets array<int>")
    learned = hashed.repartition(1).mapInPandas(learn, "bucket int, weight double")
    return {row["bucket"]: row["weight"] for row in learned.collect()}


def scorer(weights: dict[int, float]) -> Callable[[Column], Column]:
    """A function from a text column to its toxicity between 0 and 1.

    Null and empty texts get the score of a text without features.
    """
    at = np.array(list(weights), dtype=np.int64)
    values = np.array(list(weights.values()), dtype=np.float64)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        table = np.zeros(BIAS + 1)
        table[at] = values
        scores = []
        for chunk in _chunks(texts):
            rows, buckets = hashed_grams(chunk)
            known = table[buckets] != 0
            distinct = np.unique(rows[known] << (BUCKET_BITS + 1) | buckets[known])
            sums = np.bincount(distinct >> (BUCKET_BITS + 1), table[distinct & (2 * BIAS - 1)],
                               len(chunk))
            scores.append(1 / (1 + np.exp(-np.clip(PRIOR + table[BIAS] + sums, -30, 30))))
        return pd.Series(np.concatenate(scores) if scores else np.zeros(0))

    return lambda text: score(text.cast("binary"))
