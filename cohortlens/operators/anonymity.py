"""Demographics generalised until every member looks like several others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.analysis import members_with_zip

ZIP_DIGITS = (5, 4, 3, 2, 1, 0)
TRAITS = ["gender_concept_id", "birth_decade", "race_concept_id", "ethnicity_concept_id"]


def _profile(step: int) -> list[Column]:
    """Zip and traits as released in a step: ever fewer zip digits, at last without race and ethnicity."""
    last = step == len(ZIP_DIGITS)
    digits = 0 if last else ZIP_DIGITS[step]
    shown = [(F.substring("zip", 1, digits) if digits else F.lit(None).cast("string")).alias("zip")]
    return shown + [F.lit(None).cast("bigint").alias(trait) if last and trait.startswith(("race", "ethnicity"))
                    else F.col(trait) for trait in TRAITS]


def k_anonymous_demographics(person: DataFrame, address: DataFrame, cohort: DataFrame, k: int = 5,
                             small_cohort: bool = False) -> DataFrame:
    """Every cohort person's profile with as many zip digits as ``k`` persons share, and ``released``.

    In each step, persons not yet released whose profile is that of at least ``k`` such persons are
    released with it. Nulls compare equal. ``released`` is false for those left after the last
    step, whose profile is null.

    Persons who are alike in full stay together in every step, so the steps work on the number of
    persons of each full profile.
    """
    traits = ["gender_concept_id", "year_of_birth", "race_concept_id", "ethnicity_concept_id"]
    decade = (F.floor(F.col("year_of_birth") / 10) * 10).cast("int").alias("birth_decade")
    members = members_with_zip(person, address, cohort, traits, small_cohort).withColumn(
        "birth_decade", decade).select("person_id", F.struct(*_profile(0)).alias("full"))
    found = members.groupBy("full").agg(F.count("*").alias("persons")).select("full", "full.*", "persons").withColumn(
        "step", F.lit(None).cast("int"))
    for step in range(len(ZIP_DIGITS) + 1):
        waiting = F.when(F.col("step").isNull(), F.col("persons"))
        alike = F.sum(waiting).over(Window.partitionBy(*_profile(step)))
        found = found.withColumn("step", F.coalesce("step", F.when(alike >= k, step)))
    shown = F.coalesce(*[F.when(F.col("step") == step, F.struct(*_profile(step)))
                         for step in range(len(ZIP_DIGITS) + 1)])
    decided = found.select("full", shown.alias("shown"))
    return members.join(decided, "full").select(
        "person_id", F.col("shown").isNotNull().alias("released"), "shown.*")
