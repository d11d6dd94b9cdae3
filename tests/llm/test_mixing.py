"""The mix of sources against a plain version of its targets and limits."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cohortlens.llm import mixing


def plain_targets(sizes, weights, share):
    """Words to take per source: shares by weight, what is over the limit dealt out anew until none is."""
    order = sorted(sizes, key=lambda source: (source is None, (source or "").encode()))
    weight = {source: weights[i % len(weights)] for i, source in enumerate(order)}
    left, targets = share * sum(sizes.values()), {}
    while len(targets) < len(sizes):
        others = [source for source in order if source not in targets]
        level = left / sum(weight[source] for source in others)
        full = [source for source in others if level * weight[source] > 2 * sizes[source]]
        for source in full or others:
            targets[source] = 2 * sizes[source] if full else level * weight[source]
            left -= targets[source]
    return targets


def table(spark, rows):
    # The extra columns have the names of results, to show that they do not get in the way.
    return spark.createDataFrame([(i, text, source, -1, "x") for i, (text, source) in enumerate(rows)],
                                 "doc_id bigint, text string, source string, size int, multiplier string")


def test_every_source_comes_near_its_target(spark):
    chosen = random.Random(1)
    rows = [("w " * chosen.randrange(1, 300), source) for source, many in
            (("b", 400), ("a", 60), ("é", 90), ("z", 10), (None, 120)) for _ in range(many)]
    rows += [("long " * 20_000, "b"), (None, "b"), ("", "a"), (" \n", "empty"), ("one\x0btwo", "c")]
    rows += [("the same copy", "b")] * 700
    docs = table(spark, rows)
    got = mixing.mix(docs.repartition(4)).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(rows)))
    sizes, taken = Counter(), defaultdict(int)
    for r in got:
        text, source = rows[r.doc_id]
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        assert r.taken in (0, r.size, 2 * r.size)
        sizes[source] += r.size
        taken[source] += r.taken
    targets = plain_targets(sizes, (5, 2, 1), 1.5)
    for r in got:
        source = rows[r.doc_id][1]
        assert r.source_size == sizes[source] and r.target == pytest.approx(targets[source])
    missed = {source: abs(taken[source] - target) for source, target in targets.items()}
    assert max(missed[source] for source in ("a", "b", "é", None)) <= 1 and missed["z"] <= 20
    again = mixing.mix(docs.repartition(7)).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))


def test_rates_solve_the_balance(spark):
    """The multiplier gives the expected words, and is found for sources far below and near twice their size."""
    cells = [(source, size, 10 + size % 7) for source in "abcd" for size in (1, 2, 3, 50, 400, 90_000)]
    sizes = spark.createDataFrame(cells, "source string, size bigint, documents bigint")
    whole = sum(size * many for source, size, many in cells if source == "a")
    targets = {"a": whole * 0.001, "b": whole * 1.0, "c": whole * 1.9999, "d": whole * 2.0}
    given = spark.createDataFrame([(s, whole, float(t)) for s, t in targets.items()],
                                  "source string, source_size bigint, target double")
    for row in mixing.balanced_rates(sizes, given).collect():
        words = sum(size * many * min(2, math.exp(min(row.multiplier * size, 1)))
                    for source, size, many in cells if source == row.source)
        assert words == pytest.approx(targets[row.source], rel=1e-6)


def test_no_documents_and_only_empty_ones(spark):
    docs = table(spark, [(None, "a"), ("", None)])
    assert mixing.mix(docs.where("false")).collect() == []
    assert {(r.size, r.target, r.taken) for r in mixing.mix(docs).collect()} == {(0, 0.0, 0)}
    equal = docs.withColumn("doc_id", F.lit(None).cast("bigint")).withColumn("text", F.lit("a b"))
    assert sum(r.taken for r in mixing.mix(equal.unionAll(equal)).collect()) == 12
