"""The cohort: listed index diagnoses of patients who are adults on the reference date.

The cohort is a bag of diagnosis rows, several per person, not a person list. It is
grouped by one column more than it outputs (the concept code), so identical rows can
remain once per distinct code. Helpers here derive what extracts link on: the cohort
persons, their index visits and their first index date.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.dates import age_at_least, birth_date, birth_problem
from cohortlens.functions.text import norm_text, text_equals
from cohortlens.operators.relational import dedupe_hidden_key, fits_broadcast, restrict, small_side
from cohortlens.sources.schemas import COHORT_COLUMNS


class BadBirthDate(ValueError):
    """A candidate's birth parts form no date and the study asked to fail on that."""


def _birth(person: DataFrame):
    return birth_date(F.col("year_of_birth"), F.col("month_of_birth"), F.col("day_of_birth"))


def adult_persons(person: DataFrame, as_of: dt.date, min_age: Decimal | int | float) -> DataFrame:
    """Person ids whose birth date is valid and at least ``min_age`` 365-day years before ``as_of``."""
    return person.where(age_at_least(_birth(person), as_of, min_age)).select("person_id")


def validate_birth_dates(person: DataFrame) -> DataFrame:
    """Persons whose birth parts form no calendar date, with the reason; valid ones are absent."""
    reason = birth_problem(F.col("year_of_birth"), F.col("month_of_birth"), F.col("day_of_birth"))
    return (person.select("person_id", "year_of_birth", "month_of_birth", "day_of_birth",
                          reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def coded_conditions(conditions: DataFrame, code_set: DataFrame,
                     broadcast: bool | None = None,
                     extra: tuple[str, ...] = ()) -> DataFrame:
    """Condition rows whose source concept is in ``code_set``, once per matching code-set row.

    Only the (concept_id, concept_code, *extra) part of the code set is joined, after
    deduplication, so a concept listed under two descriptions does not multiply rows
    unless a description is asked for in ``extra``.
    """
    codes = code_set.select(F.col("concept_id").alias("condition_source_concept_id"),
                            "concept_code", *extra).distinct()
    return conditions.join(small_side(codes, broadcast),
                           "condition_source_concept_id", "inner")


def cohort_adult_diagnosis(conditions: DataFrame, person: DataFrame, index_codes: DataFrame,
                           as_of: dt.date, min_age: Decimal | int | float = 18,
                           on_bad_birth: str = "exclude",
                           broadcast: bool | None = None) -> DataFrame:
    """Listed index diagnoses of adults, grouped with the concept code as a hidden key.

    ``on_bad_birth='error'`` raises :class:`BadBirthDate` when a person with a listed
    diagnosis has birth parts that form no date; by default such persons are excluded.
    """
    coded = coded_conditions(conditions, index_codes, broadcast)
    if on_bad_birth == "error":
        candidates = coded.select("person_id")
        bad = restrict(validate_birth_dates(person), candidates, "person_id")
        if bad.limit(1).count() > 0:
            raise BadBirthDate("a person with a listed diagnosis has no valid birth date")
    adults = restrict(coded, adult_persons(person, as_of, min_age), "person_id")
    return dedupe_hidden_key(adults, COHORT_COLUMNS, "concept_code")


def missed_diagnoses(conditions: DataFrame, person: DataFrame, concept: DataFrame, listed: DataFrame,
                     rules: dict[str, tuple[str, ...]], index_codes: DataFrame, cohort: DataFrame,
                     as_of: dt.date, min_age: Decimal | int | float = 18, small_cohort: bool = False) -> DataFrame:
    """Index diagnoses of adults that :func:`cohort_adult_diagnosis` overlooks, and why.

    Codes are alike if equal without spaces, dots and case. The reason is ``listed code`` for a
    concept that isn't in ``index_codes`` though its code is like a listed one of a type that
    searches its vocabulary, and ``no link`` for a record that names no concept but whose source
    value is like a listed code of any type in ``rules``. Distinct rows; ``new_member`` says
    that the person isn't in the cohort.
    """
    def alike(code: Column) -> Column:
        plain = F.upper(F.translate(code, " .", ""))
        return F.when(plain != "", plain)

    codes = reduce(DataFrame.unionByName, [
        listed.where(text_equals(F.col("code_type"), kind)).select(
            alike(F.col("code")).alias("like"), F.explode(F.array(*map(F.lit, vocabularies))).alias("vocabulary"))
        for kind, vocabularies in rules.items()]).where("like is not null").distinct()
    ids = index_codes.select("concept_id").distinct()
    misspelt = concept.where("concept_id <> 0").join(
        F.broadcast(codes) if fits_broadcast(codes) else codes,
        (alike(concept["concept_code"]) == codes["like"])
        & (norm_text(concept["vocabulary_id"]) == norm_text(codes["vocabulary"])), "left_semi").join(
        ids, "concept_id", "left_anti").select(F.col("concept_id").alias("condition_source_concept_id")).distinct()
    rows = conditions.select("person_id", "condition_start_date", "condition_source_value",
                             "condition_source_concept_id")
    coded = rows.join(small_side(misspelt), "condition_source_concept_id", "left_semi").withColumn(
        "reason", F.lit("listed code"))
    # Few records look like a listed code, so only those are searched for in the vocabulary.
    spelt = small_side(codes.select("like").distinct())
    unlinked = rows.withColumn("like", alike(F.col("condition_source_value"))).join(spelt, "like", "left_semi").drop(
        "like").join(concept.where("concept_id <> 0").select(F.col("concept_id").alias("condition_source_concept_id")),
                     "condition_source_concept_id", "left_anti").withColumn("reason", F.lit("no link"))
    missed = restrict(coded.unionByName(unlinked), adult_persons(person, as_of, min_age), "person_id").drop(
        "condition_source_concept_id").distinct()
    members = cohort_persons(cohort).withColumn("member", F.lit(True))
    return missed.join(F.broadcast(members) if small_cohort else members, "person_id", "left").select(
        *missed.columns, F.col("member").isNull().alias("new_member"))


def cohort_persons(cohort: DataFrame) -> DataFrame:
    """Distinct person ids of the cohort."""
    return cohort.select("person_id").distinct()


def index_visits(cohort: DataFrame) -> DataFrame:
    """Distinct non-null visit ids of the cohort rows."""
    return (cohort.select("visit_occurrence_id")
            .where(F.col("visit_occurrence_id").isNotNull()).distinct())


def first_index_dates(cohort: DataFrame) -> DataFrame:
    """Each cohort person's earliest non-null index date, as ``first_date``.

    Persons whose index dates are all NULL have no row.
    """
    return (cohort.where(F.col("condition_start_date").isNotNull())
            .groupBy("person_id").agg(F.min("condition_start_date").alias("first_date")))


def rows_per_person(cohort: DataFrame) -> DataFrame:
    """How many cohort rows each person has, duplicates included, as ``cohort_rows``."""
    return cohort.groupBy("person_id").agg(F.count(F.lit(1)).alias("cohort_rows"))


def cohort_attrition(conditions: DataFrame, person: DataFrame, index_codes: DataFrame,
                     cohort: DataFrame, as_of: dt.date, min_age: Decimal | int | float = 18,
                     broadcast: bool | None = None) -> DataFrame:
    """Persons and condition rows kept at each step of building the cohort.

    Steps, in order: ``listed_diagnosis`` (condition rows whose source concept is an
    index code), ``valid_birth_date`` (of those, rows of persons whose birth parts form a
    date), ``adult`` (rows of persons old enough on ``as_of``) and ``cohort`` (the cohort's
    own rows, after grouping). Counts are exact; each step aggregates per person first,
    so no person's rows meet in one task.
    """
    ids = index_codes.select(F.col("concept_id").alias("condition_source_concept_id")) \
        .where(F.col("condition_source_concept_id").isNotNull()).distinct()
    listed = conditions.join(small_side(ids, broadcast), "condition_source_concept_id",
                             "left_semi")
    per_person = listed.groupBy("person_id").agg(F.count(F.lit(1)).alias("n"))
    birth = _birth(person)
    flags = person.select("person_id", birth.isNotNull().alias("valid"),
                          F.coalesce(age_at_least(birth, as_of, min_age), F.lit(False))
                          .alias("adult"))
    tagged = per_person.join(flags, "person_id", "left").fillna(False, ["valid", "adult"])
    steps = tagged.agg(
        F.count(F.lit(1)).alias("p0"), F.sum("n").alias("r0"),
        F.count_if("valid").alias("p1"), F.sum(F.when(F.col("valid"), F.col("n"))).alias("r1"),
        F.count_if("adult").alias("p2"), F.sum(F.when(F.col("adult"), F.col("n"))).alias("r2"))
    final = cohort.groupBy("person_id").agg(F.count(F.lit(1)).alias("n")).agg(
        F.count(F.lit(1)).alias("p3"), F.sum("n").alias("r3"))
    def step_rows(df: DataFrame, names: list[tuple[int, str]]) -> DataFrame:
        rows = [F.struct(F.lit(i + 1).alias("step_order"), F.lit(name).alias("step"),
                         F.col(f"p{i}").cast("bigint").alias("persons"),
                         F.coalesce(F.col(f"r{i}"), F.lit(0)).cast("bigint").alias("rows"))
                for i, name in names]
        return df.select(F.inline(F.array(*rows)))

    return step_rows(steps, [(0, "listed_diagnosis"), (1, "valid_birth_date"), (2, "adult")]) \
        .unionByName(step_rows(final, [(3, "cohort")]))
