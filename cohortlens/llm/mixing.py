"""Mixing of sources to target weights by entropy balancing.

The mix should take a given number of words from each source and otherwise change the documents'
share as little as possible. The rates that do so, least in relative entropy to taking every
document once, grow or shrink exponentially with a document's size; one multiplier for each source
solves the convex dual problem and is found by Newton's method. Rates are then rounded into copies.

A rate depends on source and size alone, so all steps but the last work on the number of documents
of each source and size: a table that stays small, since n different sizes need n * n / 2 words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.stages import stored

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 2
MOST_STEPS = 60
CLOSE = 1e-9                 # of a target that the expected words may miss
SPREADS, EXCHANGES = 5, 4    # steps that close the gap left by rounding
DOCUMENTS_AT_ONCE = 4096     # of one source and size, put in order in one place


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float) -> DataFrame:
    """(source, source_size, target): how many words the mix takes from each source.

    ``weights`` repeat over the sources in the order of their code points, null last. All targets
    make ``share`` of all words; a source gives at most twice its words, and what it can't give is
    shared by weight among the others. One row for each source passes through a single task.
    """
    cycle = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighted = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size")).select(
        "source", "source_size", F.get(F.array(*map(F.lit, weights)).cast("array<double>"), F.pmod(
            cycle, F.lit(len(weights)))).alias("weight"), (F.col("source_size") * MOST_COPIES).alias("most"))
    # Sources that give all they can come first. The level that the others share by weight is the
    # highest that leaving out one more of the first sources gives.
    order = [F.col("most") / F.col("weight"), F.asc_nulls_last("source")]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = weighted.withColumn("level", (
        F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0))
    ) / F.sum("weight").over(onward))
    return levels.select("source", "source_size", F.least(
        F.col("most").cast("double"), F.max("level").over(everything) * F.col("weight")).alias("target"))


def _rate(multiplier: Column) -> Column:
    return F.least(F.exp(multiplier * F.col("size")), F.lit(float(MOST_COPIES)))


def balanced_rates(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with the ``multiplier`` whose rates exp(multiplier * size), at most 2, meet the target.

    Newton steps on the logarithm of the expected words, for all sources at once. Known bounds on
    each multiplier close in around it, and a step that leaves them halves them instead.
    """
    ratio = F.col("target") / F.col("source_size")
    found = stored(targets.where("source_size > 0").withColumns({
        "low": F.least(F.lit(0.0), F.log(ratio)), "high": F.lit(math.log(MOST_COPIES)),
        "multiplier": F.when(ratio >= MOST_COPIES, math.log(MOST_COPIES)).otherwise(0.0),
        "missed": F.lit(1.0)}), "multipliers")
    sized = sizes.where("size > 0")
    for _ in range(MOST_STEPS):
        rate = _rate(F.col("multiplier"))
        words = F.col("documents") * F.col("size") * rate
        reached = (sized.join(found, sized["source"].eqNullSafe(found["source"])).groupBy(found["source"])
                   .agg(*[F.first(name).alias(name) for name in found.columns[1:-1]],
                        F.sum(words).alias("words"),
                        F.sum(F.when(rate < MOST_COPIES, words * F.col("size")).otherwise(0.0)).alias("slope")))
        short = F.col("words") < F.col("target")
        low = F.when(short, F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(short, F.col("high")).otherwise(F.col("multiplier"))
        step = F.col("multiplier") + F.try_divide(
            F.log(F.col("target") / F.col("words")) * F.col("words"), F.col("slope"))
        missed = F.abs(F.col("words") / F.col("target") - 1)
        found = stored(reached.select("source", "source_size", "target", low.alias("low"), high.alias("high"), F.when(
            missed <= CLOSE, F.col("multiplier")).when((step > low) & (step < high), step).otherwise(
                (low + high) / 2).alias("multiplier"), missed.alias("missed")), "multipliers")
        if (found.agg(F.max("missed")).first()[0] or 0) <= CLOSE:
            break
    return found.select("source", "multiplier")


def _with_rounded(sizes: DataFrame, name: str, counts: Column) -> DataFrame:
    """``sizes`` with whole numbers whose running totals, from the largest size down, are those of ``counts``."""
    down = Window.partitionBy("source").orderBy(F.desc("size"))
    # Sums are cut to the digits that no order of summation changes, so reruns agree.
    until = F.round(F.round(F.sum(counts).over(down.rowsBetween(Window.unboundedPreceding, 0)), 6)).cast("bigint")
    return sizes.withColumn("until", until).withColumn(
        name, F.col("until") - F.coalesce(F.lag("until").over(down), F.lit(0))).drop("until")


def _copies(sizes: DataFrame) -> DataFrame:
    """``sizes`` with how many ``copies`` all documents of a source and size get together.

    Running totals are rounded from the largest documents down, so a source misses its target by
    one large document at most. What is missed is spread over documents of at most an eighth of
    that, again and again; at last single documents of the size that is missed are exchanged.
    """
    source = Window.partitionBy("source")
    dealt = _with_rounded(sizes, "copies", F.col("documents") * _rate(F.round("multiplier", 12)))
    room = F.when(F.col("gap") > 0, F.col("documents") * MOST_COPIES - F.col("copies")).otherwise(F.col("copies"))
    sign = F.signum(F.col("gap").cast("double")).cast("bigint")
    for step in range(SPREADS + EXCHANGES):
        dealt = dealt.withColumn("gap", F.round(
            F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source)).cast("bigint"))
        if step < SPREADS:
            fine = dealt.withColumn("room", F.when(F.col("size") * 8 <= F.abs("gap"), room).otherwise(0))
            part = F.least(F.lit(1.0), F.try_divide(
                F.abs("gap"), F.sum(F.col("room") * F.col("size")).over(source)))
            more = _with_rounded(fine.withColumn("part", F.coalesce(part, F.lit(0.0))), "more",
                                 F.col("room") * F.col("part"))
        else:
            left = F.when((F.col("size") > 0) & (room > 0), F.abs(F.abs("gap") - F.col("size")))
            best = F.min(F.when(left < F.abs("gap"), F.struct(left.alias("left"), "size"))).over(source)
            more = dealt.withColumn("best", best).withColumn(
                "more", F.coalesce(F.col("size") == F.col("best.size"), F.lit(False)).cast("bigint"))
        dealt = more.withColumn("copies", F.col("copies") + sign * F.col("more")).select(*sizes.columns, "copies")
    return dealt


def mix(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5) -> DataFrame:
    """How many words of each document a mix takes that gives sources their weight.

    ``documents`` has doc_id, text and source; other columns are not read. The size of a document
    is its number of words, zero for a null text. See :func:`source_targets` for ``weights`` and
    ``share``, of at most 2. Null is a source of its own.

    Returns doc_id, size, source_size, target (words to take from the document's source) and taken:
    no, one or two times the size. Every row counts, repeated ones too, and reruns agree: which of
    several documents of one size get a copy more is decided by a hash of id and text. An empty
    table gives an empty result.
    """
    sized = stored(documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64("doc_id", "text").alias("place")), "document-sizes")
    sizes = stored(sized.groupBy("source", "size").agg(F.count("*").alias("documents")), "source-sizes")
    targets = stored(source_targets(sizes, weights, share), "source-targets")
    multipliers = balanced_rates(sizes, targets)
    of_source = targets.join(multipliers, targets["source"].eqNullSafe(multipliers["source"]), "left").select(
        targets["source"].alias("of"), "source_size", "target", F.coalesce("multiplier", F.lit(0.0)).alias("multiplier"))
    copies = stored(_copies(sizes.join(of_source, F.col("source").eqNullSafe(F.col("of"))).drop("of")), "copies")

    # Each document of a source and size gets the same number of copies, and the first ones in the
    # order of their hash one more. The order is cut into stretches, whose lengths say how many
    # documents come before, so that documents of one size need not meet.
    stretches = F.ceil(F.col("documents") / DOCUMENTS_AT_ONCE)
    cells = copies.select(
        F.struct("source", "size").alias("cell"), "source_size", "target", stretches.alias("stretches"),
        F.floor(F.col("copies") / F.col("documents")).alias("each"),
        (F.col("copies") % F.col("documents")).alias("extra"))
    rows = sized.select("doc_id", "place", "size", F.struct("source", "size").alias("cell"))
    placed = rows.join(cells, "cell").withColumn(
        "stretch", F.floor(F.shiftrightunsigned("place", 33) * F.col("stretches") / F.lit(1 << 31)))
    ordered = Window.partitionBy("cell").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    lengths = placed.groupBy("cell", "stretch").agg(F.count("*").alias("length")).select(
        "cell", "stretch", F.coalesce(F.sum("length").over(ordered), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("cell", "stretch").orderBy("place", "doc_id"))
    taken = F.col("each") + (F.col("before") + rank <= F.col("extra")).cast("bigint")
    return placed.join(lengths, ["cell", "stretch"]).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * taken).alias("taken"))
