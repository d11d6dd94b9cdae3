"""What an analysis of a request starts from: summaries, survival, timelines and risk checks.

All results count each cohort person once. A person's day 0 is their first index date.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import DAYS_PER_YEAR, birth_date
from cohortlens.operators.cohort import cohort_persons, first_index_dates
from cohortlens.operators.privacy import pseudonym
from cohortlens.operators.relational import key_side, restrict, small_side

# Event tables of a timeline: name of the event, its source concept and its date.
TIMELINE_EVENTS: dict[str, tuple[str, str | None, str]] = {
    "condition_occurrence": ("condition", "condition_source_concept_id", "condition_start_date"),
    "drug_exposure": ("drug", "drug_source_concept_id", "drug_exposure_start_date"),
    "measurement": ("measurement", "measurement_source_concept_id", "measurement_date"),
    "procedure_occurrence": ("procedure", "procedure_source_concept_id", "procedure_date"),
    "observation": ("observation", "observation_source_concept_id", "observation_date"),
    "visit_occurrence": ("visit", "visit_concept_id", "visit_start_datetime"),
    "death": ("death", None, "death_date"),
}


def patient_summary(person: DataFrame, cohort: DataFrame, relapses: DataFrame, treatments: DataFrame,
                    deaths: DataFrame, prior_cancers: DataFrame, complications: DataFrame,
                    small_cohort: bool = False) -> DataFrame:
    """One row per cohort person with first dates, age in 365-day years and two flags.

    The last five inputs are extracts of the same cohort. Dates with nothing to take them
    from are null; the flags never are. All facts are stacked and summed up per person at once.
    """
    births = restrict(person, cohort, "person_id", broadcast=small_cohort).select("person_id", birth_date(
        F.col("year_of_birth"), F.col("month_of_birth"), F.col("day_of_birth")).alias("birth"))
    dates = {"first_diagnosis_date": (cohort, "condition_start_date"), "birth": (births, "birth"),
             "first_relapse_date": (relapses, "relapse_date"),
             "first_treatment_date": (treatments, "procedure_date"), "death_date": (deaths, "death_date")}
    flags = {"prior_cancer": prior_cancers, "complication": complications}
    facts = [source.select("person_id", F.col(date).alias(name)) for name, (source, date) in dates.items()]
    facts += [source.select("person_id", F.lit(True).alias(name)) for name, source in flags.items()]
    people = reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), facts).groupBy(
        "person_id").agg(*[F.min(name).alias(name) for name in dates],
                         *[F.coalesce(F.bool_or(name), F.lit(False)).alias(name) for name in flags])
    days = F.datediff("first_diagnosis_date", "birth")
    return people.select(
        "person_id", "first_diagnosis_date",
        F.floor(days / F.lit(int(DAYS_PER_YEAR))).cast("int").alias("age_at_diagnosis"),
        "first_relapse_date", "first_treatment_date", "death_date", *flags)


def follow_up(cohort: DataFrame, death: DataFrame, visits: DataFrame, small_cohort: bool = False) -> DataFrame:
    """(person_id, first_date, last_date, died): how long each member was under observation.

    Observation starts with the first index date and ends with the death, else with the last
    visit. Members with neither, or with an end before the start, are left out.
    """
    persons = cohort_persons(cohort)
    died = restrict(death, persons, "person_id", broadcast=small_cohort).groupBy("person_id").agg(
        F.min("death_date").alias("died"))
    seen = restrict(visits, persons, "person_id", broadcast=small_cohort).groupBy("person_id").agg(
        F.to_date(F.max("visit_start_datetime")).alias("seen"))
    return (first_index_dates(cohort).join(died, "person_id", "left").join(seen, "person_id", "left")
            .select("person_id", "first_date", F.coalesce("died", "seen").alias("last_date"),
                    F.col("died").isNotNull().alias("died")).where("last_date >= first_date"))


def overall_survival(followed: DataFrame) -> DataFrame:
    """Kaplan-Meier curve of :func:`follow_up`: one row per day after the start on which someone died.

    Persons are reduced to counts per day before the curve is formed, so its one ordered pass
    sees days, not people.
    """
    days = followed.groupBy(F.datediff("last_date", "first_date").alias("day")).agg(
        F.count("*").alias("ended"), F.count_if("died").alias("deaths"))
    from_here_on = Window.orderBy(F.desc("day"))
    at_risk = days.withColumn("at_risk", F.sum("ended").over(from_here_on)).where("deaths > 0")
    alive = F.product((F.col("at_risk") - F.col("deaths")) / F.col("at_risk"))
    return at_risk.select("day", "at_risk", "deaths", alive.over(
        Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)).alias("survival"))


def complication_incidence(followed: DataFrame, conditions: DataFrame, complication_codes: DataFrame,
                           broadcast: bool | None = None, small_cohort: bool = False) -> DataFrame:
    """How often each listed complication newly arises in the persons of :func:`follow_up`.

    A complication is a concept code. At risk are persons who don't have it on or before their
    first day; cases get it later, while under observation, and count until then. The rate is
    cases per 1,000 years of 365 days, null without any time. Complications without cases have a row.

    Only persons who have a complication are looked at for it; all others count as a total.
    """
    codes = complication_codes.select(F.col("concept_id").alias("condition_source_concept_id"),
                                      "concept_code").distinct()
    days = F.datediff("last_date", "first_date")
    everyone = followed.agg(F.count("*"), F.coalesce(F.sum(days), F.lit(0))).first()
    had = (conditions.where("condition_start_date is not null")
           .join(small_side(codes, broadcast), "condition_source_concept_id")
           .join(key_side(followed, "person_id", small_cohort), "person_id")
           .groupBy("person_id", "concept_code", "first_date", "last_date")
           .agg(F.min("condition_start_date").alias("since")))
    before, case = F.col("since") <= F.col("first_date"), F.col("since").between(
        F.date_add("first_date", 1), F.col("last_date"))
    counted = had.groupBy("concept_code").agg(
        F.count_if(before).alias("prevalent"), F.count_if(case).alias("cases"),
        F.sum(F.when(before, days).when(case, F.datediff("last_date", "since")).otherwise(0)).alias("not_at_risk"))
    result = codes.select("concept_code").distinct().join(counted, "concept_code", "left").fillna(0)
    person_days = F.lit(everyone[1]) - F.col("not_at_risk")
    return result.select(
        "concept_code", (F.lit(everyone[0]) - F.col("prevalent")).alias("at_risk"), "cases",
        person_days.alias("person_days"), F.try_divide(F.col("cases") * F.lit(365_000.0), person_days).alias("rate"))


def labs_at_diagnosis(measurements: DataFrame, cohort: DataFrame, lab_codes: DataFrame,
                      broadcast: bool | None = None, small_cohort: bool = False) -> DataFrame:
    """Results of each listed lab on the day closest to each member's first index date.

    Of two equally close days the earlier counts. Results need a date and a value, as a
    number or as text; they may lie on any visit or none. Distinct rows.
    """
    codes = small_side(
        lab_codes.select(F.col("concept_id").alias("measurement_source_concept_id")).dropna().distinct(),
        broadcast)
    days = F.datediff("measurement_date", "first_date")
    results = (measurements
               .where("measurement_date is not null "
                      "and (value_as_number is not null or value_source_value is not null)")
               .join(codes, "measurement_source_concept_id", "left_semi")
               .join(key_side(first_index_dates(cohort), "person_id", small_cohort), "person_id")
               .select("person_id", "measurement_source_concept_id", "measurement_date",
                       days.alias("days_from_diagnosis"), "value_as_number", "unit_source_value",
                       "value_source_value").distinct())
    lab = ["person_id", "measurement_source_concept_id"]
    closest = results.groupBy(*lab).agg(F.min_by("days_from_diagnosis", F.struct(
        F.abs("days_from_diagnosis"), "days_from_diagnosis")).alias("days_from_diagnosis"))
    return results.join(closest, [*lab, "days_from_diagnosis"]).select(results.columns)


def dated_events(tables: dict[str, DataFrame]) -> DataFrame:
    """(person_id, event, concept_id, date) of all dated records of the tables in :data:`TIMELINE_EVENTS`."""
    return reduce(DataFrame.unionByName, [
        tables[table].select("person_id", F.lit(event).alias("event"),
                             (F.col(concept) if concept else F.lit(None)).cast("bigint").alias("concept_id"),
                             F.to_date(date).alias("date"))
        for table, (event, concept, date) in TIMELINE_EVENTS.items() if table in tables]).where("date is not null")


def relative_timeline(tables: dict[str, DataFrame], cohort: DataFrame, secret: str,
                      small_cohort: bool = False) -> DataFrame:
    """Everything recorded for cohort members, by pseudonym and days since the first index date.

    ``tables`` holds those named in :data:`TIMELINE_EVENTS`. Records without a date, and
    persons without an index date, are left out. Distinct rows; no id, date or text remains.
    """
    first = key_side(first_index_dates(cohort), "person_id", small_cohort)
    # Each table meets the cohort before they are stacked, so that members' keys can thin it out.
    placed = (reduce(DataFrame.unionByName, [
        dated_events({name: table}).join(first, "person_id") for name, table in tables.items()])
              .select("person_id", "event", "concept_id", F.datediff("date", "first_date").alias("day"))
              .distinct())
    return placed.select(pseudonym(F.col("person_id"), "person", secret).alias("person_key"),
                         "event", "concept_id", "day")


def members_with_zip(person: DataFrame, address: DataFrame, cohort: DataFrame, traits: list[str],
                     small_cohort: bool = False) -> DataFrame:
    """One row per cohort person with the ``traits`` of their record and the zip of their address."""
    members = restrict(person, cohort, "person_id", broadcast=small_cohort).groupBy("person_id").agg(
        F.min(F.struct("location_id", *traits)).alias("member")).select("person_id", "member.*")
    zips = address.groupBy("location_id").agg(F.min("zip").alias("zip"))
    return members.join(zips, "location_id", "left").drop("location_id")


def zip_release_check(person: DataFrame, address: DataFrame, cohort: DataFrame,
                      most_digits: int = 5, small_cohort: bool = False) -> DataFrame:
    """For each number of released zip digits, how many members their profile singles out.

    A profile is the shortened zip with gender, year of birth, race and ethnicity. An empty
    cohort gives zeros and a null smallest profile.
    """
    traits = ["gender_concept_id", "year_of_birth", "race_concept_id", "ethnicity_concept_id"]
    members = members_with_zip(person, address, cohort, traits, small_cohort)
    digits = F.explode(F.sequence(F.lit(0), F.lit(most_digits))).alias("digits")
    profiles = (members.select("zip", *traits, digits)
                .groupBy("digits", F.when(F.col("digits") > 0, F.substring(
                    F.col("zip"), F.lit(1), F.col("digits"))).alias("part"), *traits)
                .agg(F.count("*").alias("persons")))
    counted = profiles.groupBy("digits").agg(
        F.sum("persons").alias("members"), F.count("*").alias("profiles"),
        F.min("persons").alias("smallest_profile"),
        F.count_if(F.col("persons") == 1).alias("unique_members"))
    every = person.sparkSession.range(1).select(digits)
    return every.join(counted, "digits", "left").fillna(0, ["members", "profiles", "unique_members"])
