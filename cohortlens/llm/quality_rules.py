"""Text quality by fixed limits and a learned decision list.

Statistics of each text are computed row by row with built-in functions. From labelled
documents, sequential covering learns rules that find poor texts: a rule is grown one
threshold at a time on one part of the labels and cut back on the other. The result is an
ordered list of readable conditions, applied as one Spark expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
WINDOW_WORDS = 8

# What rules can test, from the columns of text_statistics.
MEASURES = {
    "symbols_per_word": "n_symbols / n_words",
    "exclamations_per_word": "n_exclamations / n_words",
    "capital_share": "n_capitals / word_chars",
    "chars_per_word": "word_chars / n_words",
    "repeated_word_share": "n_repeat_words / n_words",
    "repeated_lines_per_word": "n_dup_lines / n_words",
}
MAX_EXAMPLES = 20_000
CUTS = [0.01, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.9, 0.95, 0.98, 0.99]
MAX_RULES, MAX_CONDITIONS = 12, 4
LEAST_PRECISION, LEAST_FOUND = 0.9, 2


def text_statistics(rows: DataFrame, *keep: str) -> DataFrame:
    """Statistics of each row's ``text``, after the columns named in ``keep``.

    Words are runs of characters other than ASCII white space. n_repeat_words counts the
    words that lie in an eight-word window found twice or more in the text; windows are
    compared by 64-bit hashes. A null text has no words and counts zero everywhere.
    """
    def without(pattern: str) -> Column:
        return F.length("text") - F.length(F.regexp_replace("text", pattern, ""))

    no_hashes = F.array().cast("array<bigint>")
    last = F.size("words") - (WINDOW_WORDS - 1)
    read = (
        rows.select(*keep, F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("trimmed", F.btrim("text", F.lit(SPACE)))
        .withColumn("words", F.when(F.col("trimmed") == "", F.array().cast("array<string>"))
                    .otherwise(F.split("trimmed", f"[{SPACE}]+")))
        .withColumn("lines", F.filter(F.split("text", "\n"),
                                      lambda line: F.btrim(line, F.lit(SPACE)) != ""))
        .withColumn("windows", F.when(last > 0, F.transform(
            F.sequence(F.lit(1), last),
            lambda at: F.xxhash64(F.slice("words", at, WINDOW_WORDS)))).otherwise(no_hashes)))
    # Only texts with a repeated window are sorted: equal hashes then lie side by side.
    repeated = (
        read.withColumn("sorted", F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, at: F.struct(h.alias("h"), at.alias("at"))))))
        .withColumn("starts", F.sort_array(F.filter(F.transform("sorted", lambda one, k: F.when(
            (one["h"] == F.get("sorted", k - 1)["h"]) | (one["h"] == F.get("sorted", k + 1)["h"]),
            one["at"])), lambda at: at.isNotNull())))
        .withColumn("covered", F.transform("starts", lambda at, k: F.least(
            F.lit(WINDOW_WORDS),
            F.coalesce(F.get("starts", k + 1) - at, F.lit(WINDOW_WORDS))))))
    # As a generated row, the statistics are computed once, whatever filters follow.
    return repeated.select(*keep, F.inline(F.array(F.struct(
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        without("[#*$%&|<>]").cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(F.aggregate("covered", F.lit(0), lambda total, n: total + n), F.lit(0))
        .cast("bigint").alias("n_repeat_words"),
        without("!").alias("n_exclamations"),
        without("[A-Z]").alias("n_capitals")))))


def base_failed() -> Column:
    """Whether a text has under 20 words, or over 30 in 100 of them repeat in passages."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """A threshold on one measure."""

    measure: str
    at_least: bool
    cut: float

    def __str__(self) -> str:
        return f"{self.measure} {'>=' if self.at_least else '<'} {self.cut:.6g}"

    def column(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return value >= self.cut if self.at_least else value < self.cut


Rule = tuple[Condition, ...]


@dataclass
class _Cell:
    """Labelled texts that lie between the same cuts of every measure."""

    places: dict[str, int]     # number of the measure's cuts at or below the value
    poor: int
    good: int


def _grow(cells: list[_Cell], cuts: dict[str, list[float]]) -> list[tuple[str, bool, int]]:
    """Thresholds, each the one that gains most information about poor texts."""
    rule: list[tuple[str, bool, int]] = []
    while len(rule) < MAX_CONDITIONS:
        poor, good = sum(c.poor for c in cells), sum(c.good for c in cells)
        if not poor or not good:
            break
        best, gain = None, 1e-9
        for measure, values in cuts.items():
            by_place = [[0, 0] for _ in range(len(values) + 1)]
            for cell in cells:
                by_place[cell.places[measure]][0] += cell.poor
                by_place[cell.places[measure]][1] += cell.good
            below = [0, 0]
            for k in range(1, len(values) + 1):
                below = [below[0] + by_place[k - 1][0], below[1] + by_place[k - 1][1]]
                for at_least, p, g in ((False, *below), (True, poor - below[0], good - below[1])):
                    if p and (found := p * math.log2(p / (p + g) * (poor + good) / poor)) > gain:
                        best, gain = (measure, at_least, k), found
        if not best:
            break
        rule.append(best)
        cells = _matching(cells, [best])
    return rule


def _matching(cells: list[_Cell], rule: list[tuple[str, bool, int]]) -> list[_Cell]:
    return [c for c in cells if all((c.places[m] >= k) == at_least for m, at_least, k in rule)]


def learn_rules(statistics: DataFrame) -> list[Rule]:
    """Rules that find poor texts, most informative first, from labelled statistics.

    ``statistics`` has the columns of :func:`text_statistics`, doc_id, and quality (0 poor,
    1 good). Texts are counted by Spark between cut points taken from the quantiles of
    either label; the driver sees these counts only. A rule is accepted if nine in ten of
    the texts that it finds outside the part it was grown on are poor. Without labels of
    both kinds there are no rules.
    """
    measured = statistics.where("n_words > 0 and quality is not null").select(
        "quality", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held_back"),
        *[F.expr(value).alias(name) for name, value in MEASURES.items()])
    quantiles = measured.groupBy("quality").agg(
        *[F.percentile_approx(name, CUTS, 10_000).alias(name) for name in MEASURES]).collect()
    cuts = {name: sorted({cut for row in quantiles for cut in row[name]}) for name in MEASURES}
    if len(quantiles) < 2:
        return []

    def place(name: str) -> Column:
        passed = F.filter(F.array(*map(F.lit, cuts[name])), lambda cut: cut <= F.col(name))
        return F.size(passed).alias(name)

    counted = (measured.select("held_back", "quality", *map(place, MEASURES)).groupBy("held_back", *MEASURES)
               .agg(F.count_if(F.col("quality") == 0).alias("poor"),
                    F.count_if(F.col("quality") != 0).alias("good")).collect())
    grown, held = ([_Cell({name: row[name] for name in MEASURES}, row["poor"], row["good"])
                    for row in counted if row["held_back"] == part] for part in (False, True))
    rules: list[Rule] = []
    while len(rules) < MAX_RULES and any(c.poor for c in grown):
        rule = _grow(grown, cuts)
        if not rule:
            break

        def worth(length: int) -> tuple[float, int]:
            found = _matching(held, rule[:length])
            poor, good = sum(c.poor for c in found), sum(c.good for c in found)
            return (poor - good) / max(1, poor + good), -length

        rule = rule[:max(range(1, len(rule) + 1), key=worth)]
        found = _matching(held, rule)
        poor, good = sum(c.poor for c in found), sum(c.good for c in found)
        if poor < LEAST_FOUND or poor < LEAST_PRECISION * (poor + good):
            break
        rules.append(tuple(Condition(m, at_least, cuts[m][k - 1]) for m, at_least, k in rule))
        grown, held = ([c for c in cells if c not in _matching(cells, rule)]
                       for cells in (grown, held))
    return rules


def fit_rules(documents: DataFrame, labels: DataFrame,
              max_examples: int = MAX_EXAMPLES) -> list[Rule]:
    """Rules from at most ``max_examples`` labelled documents, the same at every run.

    ``documents`` has doc_id and text, ``labels`` doc_id and quality; rows with a null in
    the latter are left out, and so are texts that fail the fixed limits anyway.
    """
    chosen = (labels.select("doc_id", "quality").dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_examples))
    examples = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    statistics = text_statistics(examples, "doc_id", "quality").where(~base_failed()).persist()
    rules = learn_rules(statistics)
    statistics.unpersist()
    return rules


def rejected_by(rules: list[Rule]) -> Column:
    """The first rule that a text meets, as text, or null; over columns of text_statistics."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        met = F.lit(True)
        for condition in rule:
            met = met & condition.column()
        verdict = F.when((F.col("n_words") > 0) & met,
                         F.lit(" and ".join(map(str, rule)))).otherwise(verdict)
    return verdict
