"""Resolving code lists to vocabulary concepts.

A code list row names a code and a code type; a rule table says which vocabularies a
code type is looked up in. All lists resolve in one pass over the vocabulary: the
listed codes, joined with their rules, are small and broadcast to the concept scan,
so the vocabulary is read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.text import norm_literal, norm_text, text_equals, text_in
from cohortlens.operators.relational import small_side, null_column
from cohortlens.sources.schemas import CODE_SET_COLUMNS, TREATMENT_CODE_COLUMNS

RULE_SCHEMA = T.StructType([
    T.StructField("list_id", T.StringType(), False),
    T.StructField("type_key", T.StringType(), False),
    T.StructField("vocab_key", T.StringType(), False),
])


def rules_frame(spark: SparkSession, rules_by_list: dict[str, dict[str, tuple[str, ...]]]) -> DataFrame:
    """The rule tables as rows of (list_id, normalised code type, normalised vocabulary).

    Built from literals inside the JVM, so scanning it starts no Python worker.
    """
    rows = [F.struct(F.lit(list_id).alias("list_id"),
                     F.lit(norm_literal(code_type)).alias("type_key"),
                     F.lit(norm_literal(vocab)).alias("vocab_key"))
            for list_id, rules in rules_by_list.items()
            for code_type, vocabs in rules.items() for vocab in vocabs]
    if not rows:
        return spark.range(0).select(*[F.lit("").alias(f.name) for f in RULE_SCHEMA.fields])
    return spark.range(1).select(F.inline(F.array(*rows)))


def resolve_codes(concept: DataFrame, code_list: DataFrame,
                  rules_by_list: dict[str, dict[str, tuple[str, ...]]],
                  broadcast: bool | None = None) -> DataFrame:
    """Every matching pair of a list row and a concept, for all the given lists at once.

    Codes match when equal ignoring case and trailing spaces; so do code types and
    vocabulary names. A NULL code matches nothing. Output: ``list_id, code, code_type``
    and ``code_description`` of the list row with the concept's ``concept_id,
    concept_code, concept_name, vocabulary_id, invalid_reason``; not deduplicated.
    """
    spark = code_list.sparkSession
    rules = rules_frame(spark, rules_by_list)
    listed = (code_list
              .where(F.col("list_id").isin(list(rules_by_list)) & F.col("code").isNotNull())
              .select("list_id", "code", "code_type", "code_description",
                      norm_text(F.col("code")).alias("code_key"),
                      norm_text(F.col("code_type")).alias("type_key")))
    wanted = listed.join(F.broadcast(rules), ["list_id", "type_key"], "inner")
    wanted = small_side(wanted, broadcast)
    vocab = concept.select(
        "concept_id", "concept_code", "concept_name", "vocabulary_id", "invalid_reason",
        norm_text(F.col("concept_code")).alias("code_key"),
        norm_text(F.col("vocabulary_id")).alias("vocab_key"))
    pairs = vocab.join(wanted, ["code_key", "vocab_key"], "inner")
    return pairs.select("list_id", "code", "code_type", "code_description", "concept_id",
                        "concept_code", "concept_name", "vocabulary_id", "invalid_reason")


def code_set(resolved: DataFrame, list_id: str) -> DataFrame:
    """The code set of one list: distinct (concept_id, concept_code, vocabulary_id,
    invalid_reason, code_description) over its matching pairs."""
    return (resolved.where(F.col("list_id") == F.lit(list_id))
            .select(*CODE_SET_COLUMNS).distinct())


def treatment_code_set(resolved: DataFrame, code_list: DataFrame, list_id: str,
                       pass_through_type: str) -> DataFrame:
    """Resolved treatment codes plus the pass-through rows.

    A row of the pass-through type (revenue codes) gives a NULL concept id and name,
    its code as the concept code and its code type as the vocabulary, even when the
    code is NULL; such rows can never match an event.
    """
    matched = (resolved.where(F.col("list_id") == F.lit(list_id))
               .select(*TREATMENT_CODE_COLUMNS))
    passed = (code_list.where((F.col("list_id") == F.lit(list_id))
                              & text_equals(F.col("code_type"), pass_through_type))
              .select(null_column("concept_id", "bigint"), F.col("code").alias("concept_code"),
                      null_column("concept_name", "string"),
                      F.col("code_type").alias("vocabulary_id"), "code_description"))
    return matched.unionByName(passed).distinct()


def visit_type_codes(concept: DataFrame, codes: tuple[str, ...], domain: str) -> DataFrame:
    """Concept ids of the given visit codes in the given domain, in any vocabulary."""
    return (concept.where(text_equals(F.col("domain_id"), domain)
                          & text_in(F.col("concept_code"), list(codes)))
            .select("concept_id").distinct())


def unresolved_codes(resolved: DataFrame, code_list: DataFrame, list_ids: list[str],
                     excluded: dict[str, str] | None = None) -> DataFrame:
    """Distinct (list_id, code, code_type) of list rows that resolved to no concept.

    Rows with a NULL code or an unknown code type are reported too. ``excluded`` maps a
    list to a code type left out of the report (the pass-through type of treatments).
    Text is compared exactly here, so ``k10`` and ``K10`` are separate rows.
    """
    keys = code_list.where(F.col("list_id").isin(list_ids))
    for list_id, code_type in (excluded or {}).items():
        drop = (F.col("list_id") == F.lit(list_id)) & text_equals(F.col("code_type"), code_type)
        keys = keys.where(~F.coalesce(drop, F.lit(False)))
    keys = keys.select("list_id", "code", "code_type").distinct()
    matched = resolved.select("list_id", "code", "code_type").distinct()
    cond = [keys[c].eqNullSafe(matched[c]) for c in ("list_id", "code", "code_type")]
    return keys.join(matched, cond, "left_anti")
