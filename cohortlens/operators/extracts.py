"""Patient-level extracts of a cohort.

Extracts link to the cohort in three ways: by person (relapses, comorbidities, cancers,
deaths, complications, demographics), by index visit (visits, medications, labs), and
by person and date (treatments on or after the first index date). Code sets are small
and broadcast after a size check; cohort-derived keys are deduplicated before their
shuffle and joined with semi joins, so no extract fans out and then deduplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.text import contains_ignore_case
from cohortlens.operators.cohort import (
    coded_conditions, cohort_persons, first_index_dates, index_visits, rows_per_person)
from cohortlens.operators.relational import (
    small_side, dedupe_hidden_key, key_side, null_column, on_or_after_first, restrict,
    union_positional, with_parameter)
from cohortlens.sources.schemas import (
    COHORT_COLUMNS, DEATH_COLUMNS, DEMOGRAPHIC_COLUMNS, RELAPSE_COLUMNS, VISIT_COLUMNS,
    column_names)

COPIES = "_copies"         # column that says how often an extract repeats a row
COPIES_AT_ONCE = 1000     # of a condition row, made in one place


# --- linked by person -------------------------------------------------------------

def diagnoses_of(coded: DataFrame, persons: DataFrame | None = None,
                 small_cohort: bool = False) -> DataFrame:
    """Coded condition rows, optionally of given persons, grouped with the concept code hidden."""
    if persons is not None:
        coded = restrict(coded, persons, "person_id", broadcast=small_cohort)
    return dedupe_hidden_key(coded, COHORT_COLUMNS, "concept_code")


def extract_code_set_diagnoses(conditions: DataFrame, cohort: DataFrame | None,
                               code_set: DataFrame,
                               broadcast: bool | None = None,
                               small_cohort: bool = False) -> DataFrame:
    """Diagnoses from ``code_set`` of cohort persons at any date (cancers, complications).

    One row per distinct diagnosis and matching concept code, the code not output; with
    ``cohort=None`` all persons are kept. ``small_cohort=True`` (a proven bound on the
    cohort's size) broadcasts the cohort's persons instead of shuffling the conditions.
    """
    coded = coded_conditions(conditions, code_set, broadcast)
    persons = None if cohort is None else cohort_persons(cohort)
    return diagnoses_of(coded, persons, small_cohort)


def relapse_codes(index_codes: DataFrame, keyword: str) -> DataFrame:
    """Index code-set rows whose list description contains ``keyword``, ignoring case."""
    return index_codes.where(contains_ignore_case(F.col("code_description"), keyword))


def relapses_of(coded: DataFrame, cohort: DataFrame, small_cohort: bool = False) -> DataFrame:
    """Relapse rows from conditions already joined to the relapse codes (with descriptions)."""
    rows = restrict(coded, cohort_persons(cohort), "person_id", broadcast=small_cohort)
    return (rows.select("person_id", F.col("condition_start_date").alias("relapse_date"),
                        "concept_code", "code_description")
            .distinct().select(*RELAPSE_COLUMNS))


def extract_relapses(conditions: DataFrame, cohort: DataFrame, index_codes: DataFrame,
                     keyword: str = "relapse",
                     broadcast: bool | None = None,
                     small_cohort: bool = False) -> DataFrame:
    """Cohort persons' index-list diagnoses whose list description mentions ``keyword``.

    The match is on the code list's description, not the concept name, so "without
    relapse" counts; every matching date is returned.
    """
    coded = coded_conditions(conditions, relapse_codes(index_codes, keyword),
                             broadcast, extra=("code_description",))
    return relapses_of(coded, cohort, small_cohort)


def extract_comorbidities(conditions: DataFrame, cohort: DataFrame,
                          small_cohort: bool = False) -> DataFrame:
    """Every condition of every cohort person, repeated once per cohort row of that person.

    Equivalent to joining each cohort row with each condition row of its person, but the
    cohort is first reduced to a row count per person, so the join's shuffle carries one row
    per person.
    """
    return repeat_rows(counted_comorbidities(conditions, cohort, small_cohort))


def counted_comorbidities(conditions: DataFrame, cohort: DataFrame, small_cohort: bool = False) -> DataFrame:
    """:func:`extract_comorbidities` before its copies are made, for work that is the same for all of them."""
    counts = rows_per_person(cohort).withColumnRenamed("cohort_rows", COPIES)
    counted = conditions.join(key_side(counts, "person_id", small_cohort), "person_id", "inner")
    return deal_copies(counted.select(*conditions.columns, COPIES))


def deal_copies(counted: DataFrame) -> DataFrame:
    """Condition rows with their number of copies, dealt out in parts of at most ``COPIES_AT_ONCE``.

    Copies are made where each part arrives, so a person with very many of them is spread over many tasks.
    """
    parts = F.sequence(F.lit(1).cast("bigint"), F.col(COPIES), F.lit(COPIES_AT_ONCE).cast("bigint"))
    dealt = counted.withColumn("_from", F.explode(parts)).repartition("condition_occurrence_id", "_from")
    copies = F.least(F.col(COPIES) - F.col("_from") + 1, F.lit(COPIES_AT_ONCE)).cast("int")
    return dealt.withColumn(COPIES, copies).drop("_from")


def repeat_rows(counted: DataFrame) -> DataFrame:
    """Each row as often as its number of copies says, without that number."""
    repeated = counted.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), F.col(COPIES))))
    return repeated.drop("_copy", COPIES)


def surplus_copies(one: DataFrame, other: DataFrame) -> DataFrame:
    """Condition rows that ``one`` repeats more often than ``other``, as often as it has more of them.

    Equals ``exceptAll`` of the repeated rows, but compares each row once instead of each copy.
    """
    columns = [name for name in one.columns if name != COPIES]
    both = one.unionByName(other.withColumn(COPIES, -F.col(COPIES)))
    more = both.groupBy(*columns).agg(F.sum(COPIES).alias(COPIES)).where(F.col(COPIES) > 0)
    return repeat_rows(deal_copies(more))


def extract_deaths(death: DataFrame, cohort: DataFrame, small_cohort: bool = False) -> DataFrame:
    """Distinct (person_id, death_date) of cohort persons; living persons are absent."""
    persons = cohort_persons(cohort)
    return (restrict(death, persons, "person_id", broadcast=small_cohort)
            .select(*DEATH_COLUMNS).distinct())


def extract_demographics(person: DataFrame, payer: DataFrame, address: DataFrame,
                         cohort: DataFrame, small_cohort: bool = False) -> DataFrame:
    """Demographics, zip and every payer period of each cohort person.

    One row per distinct output tuple; a person with no payer period or address keeps
    one row with NULLs there.
    """
    persons = cohort_persons(cohort)
    members = restrict(person, persons, "person_id", broadcast=small_cohort).select(
        "person_id", "gender_concept_id", "year_of_birth", "race_concept_id",
        "ethnicity_concept_id", "location_id")
    # Only cohort persons' periods can match, so filter them before the outer join's
    # shuffle rather than shuffling the whole payer table.
    periods = restrict(payer.select("person_id", "payer_plan_period_id", "payer_source_value",
                                    "plan_source_value"),
                       persons, "person_id", broadcast=small_cohort)
    zips = address.select("location_id", "zip")
    joined = (outer_join_splittable(members, periods, "person_id")
              .join(zips, "location_id", "left"))
    return joined.select(*DEMOGRAPHIC_COLUMNS).distinct()


def outer_join_splittable(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left`` LEFT JOIN ``right`` on ``key``, written so either side's hot key can split.

    Adaptive execution splits a skewed partition only on a side whose rows may be
    copied to several tasks: both sides of an inner join, but only the left side of a
    left join. So the matches come from an inner join, and the left rows without a
    match from an anti join against the right side's distinct keys (aggregated before
    their shuffle), padded with typed NULLs. The rows equal those of the left join.
    """
    matched = left.join(right, key, "inner")
    keys = right.select(key).where(F.col(key).isNotNull()).distinct()
    unmatched = left.join(keys, key, "left_anti")
    pads = [null_column(f.name, f.dataType) for f in right.schema.fields if f.name != key]
    return matched.unionByName(unmatched.select(*unmatched.columns, *pads))


# --- linked by visit --------------------------------------------------------------

def extract_visits(visits: DataFrame, cohort: DataFrame, visit_types: DataFrame,
                   care_site: str, by: str = "visit",
                   broadcast: bool | None = None, small_cohort: bool = False) -> DataFrame:
    """Visits of an accepted type, stamped with the site label in ``care_site_id``.

    ``by='visit'`` keeps the cohort's index visits; ``by='person'`` keeps every visit of
    a cohort person. One row per distinct output tuple.
    """
    types = small_side(
        visit_types.select(F.col("concept_id").alias("visit_concept_id")).distinct(),
        broadcast)
    typed = visits.join(types, "visit_concept_id", "left_semi")
    if by == "visit":
        linked = restrict(typed, index_visits(cohort), "visit_occurrence_id",
                          broadcast=small_cohort)
    elif by == "person":
        linked = restrict(typed, cohort_persons(cohort), "person_id", broadcast=small_cohort)
    else:
        raise ValueError("by must be 'visit' or 'person'")
    stamped = with_parameter(linked, "care_site_id", care_site)
    return stamped.select(*VISIT_COLUMNS).distinct()


def extract_medications(drugs: DataFrame, visits_extract: DataFrame,
                        small_visits: bool = False) -> DataFrame:
    """Every drug record on a visit of ``visits_extract``; no code, date or person test."""
    linked = restrict(drugs, visits_extract, "visit_occurrence_id", broadcast=small_visits)
    return linked.select(*column_names("drug_exposure")).distinct()


def extract_labs(measurements: DataFrame, cohort: DataFrame, lab_codes: DataFrame,
                 broadcast: bool | None = None, small_cohort: bool = False) -> DataFrame:
    """Listed lab results recorded on an index visit of any type; distinct rows."""
    codes = small_side(
        lab_codes.select(F.col("concept_id").alias("measurement_source_concept_id"))
        .where(F.col("measurement_source_concept_id").isNotNull()).distinct(),
        broadcast)
    listed = measurements.join(codes, "measurement_source_concept_id", "left_semi")
    linked = restrict(listed, index_visits(cohort), "visit_occurrence_id",
                      broadcast=small_cohort)
    return linked.select(*column_names("measurement")).distinct()


# --- linked by person and date ----------------------------------------------------

# How each event table maps onto the treatment history columns:
# (id, concept, date, type, quantity or None, source value, source concept).
TREATMENT_SOURCES: dict[str, tuple[str, str, str, str, str | None, str, str]] = {
    "procedure": ("procedure_occurrence_id", "procedure_concept_id", "procedure_date",
                  "procedure_type_concept_id", "quantity", "procedure_source_value",
                  "procedure_source_concept_id"),
    "observation": ("observation_id", "observation_concept_id", "observation_date",
                    "observation_type_concept_id", None, "observation_source_value",
                    "observation_source_concept_id"),
    "drug": ("drug_exposure_id", "drug_concept_id", "drug_exposure_start_date",
             "drug_type_concept_id", "quantity", "drug_source_value",
             "drug_source_concept_id"),
}


def listed_treatments(events: DataFrame, kind: str, cohort: DataFrame, treatment_codes: DataFrame,
                      broadcast: bool | None = None, small_cohort: bool = False) -> DataFrame:
    """Rows of an event table that :func:`extract_treatments` takes, with all columns and the vocabulary."""
    _, _, date, _, _, _, source = TREATMENT_SOURCES[kind]
    codes = small_side(
        treatment_codes.where(F.col("concept_id").isNotNull())
        .select(F.col("concept_id").alias(source), "vocabulary_id").distinct(),
        broadcast)
    listed = events.join(codes, source, "inner")
    return on_or_after_first(listed, first_index_dates(cohort), date, small_cohort)


def extract_treatments(events: DataFrame, kind: str, cohort: DataFrame,
                       treatment_codes: DataFrame, distinct: bool = True,
                       broadcast: bool | None = None, small_cohort: bool = False) -> DataFrame:
    """Listed treatments of cohort persons on or after their first index date.

    ``kind`` is ``procedure``, ``observation`` or ``drug``. Events match a non-null
    treatment concept on their source concept and take its vocabulary; observations
    get a NULL double quantity. NULL dates and source concepts never qualify.
    """
    ident, concept, date, typ, quantity, value, source = TREATMENT_SOURCES[kind]
    dated = listed_treatments(events, kind, cohort, treatment_codes, broadcast, small_cohort)
    qty = F.col(quantity) if quantity else null_column("quantity", "double")
    out = dated.select(ident, "person_id", concept, date, typ, qty.alias("quantity"),
                       "visit_occurrence_id", value, "vocabulary_id", source)
    return out.distinct() if distinct else out


def treatments_combined(procedures: DataFrame, observations: DataFrame,
                        drugs: DataFrame) -> DataFrame:
    """One treatment history under the procedure column names, by position.

    Quantity becomes double; there is no column naming the source table, so rows equal
    in all ten columns merge even across sources. The branches need not be
    deduplicated first: one distinct over the union gives the same rows.
    """
    first = procedures.withColumn("quantity", F.col("quantity").cast("double"))
    return union_positional(first, observations, drugs)


def treatments_with_kind(procedures: DataFrame, observations: DataFrame,
                         drugs: DataFrame) -> DataFrame:
    """:func:`treatments_combined` with the ``kind`` of record that each id belongs to.

    A row merged from several tables is a drug if one of them holds drugs, else a procedure.
    """
    first = procedures.withColumn("quantity", F.col("quantity").cast("double"))
    stacked = (first.withColumn("kind", F.lit("procedure"))
               .union(observations.withColumn("kind", F.lit("observation")))
               .union(drugs.withColumn("kind", F.lit("drug"))))
    found = [F.when(F.bool_or(F.col("kind") == kind), kind) for kind in ("drug", "procedure", "observation")]
    return stacked.groupBy(*first.columns).agg(F.coalesce(*found).alias("kind"))


# --- stated intents beyond the literal request ------------------------------------

def comorbidities_at_diagnosis(conditions: DataFrame, cohort: DataFrame,
                               index_codes: DataFrame,
                               broadcast: bool | None = None,
                               small_cohort: bool = False) -> DataFrame:
    """Distinct non-index conditions active on each cohort person's first index date.

    Active means started on or before that date and not ended before it (NULL end is
    open). A NULL source concept counts as not listed.
    """
    columns = conditions.columns
    first = first_index_dates(cohort)
    active = (conditions.join(key_side(first, "person_id", small_cohort), "person_id", "inner")
              .where((F.col("condition_start_date") <= F.col("first_date"))
                     & (F.col("condition_end_date").isNull()
                        | (F.col("condition_end_date") >= F.col("first_date")))))
    listed = small_side(
        index_codes.select(F.col("concept_id").alias("condition_source_concept_id"))
        .where(F.col("condition_source_concept_id").isNotNull()).distinct(),
        broadcast)
    unlisted = active.join(listed, "condition_source_concept_id", "left_anti")
    return unlisted.select(*columns).distinct()


def before_first_index(diagnoses: DataFrame, cohort: DataFrame,
                       small_cohort: bool = False) -> DataFrame:
    """Rows of a diagnosis extract dated strictly before the person's first index date.

    Multiplicity is kept; NULL start dates are excluded.
    """
    joined = diagnoses.join(key_side(first_index_dates(cohort), "person_id", small_cohort),
                            "person_id", "inner")
    return (joined.where(F.col("condition_start_date") < F.col("first_date"))
            .select(*COHORT_COLUMNS))
