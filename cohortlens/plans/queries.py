"""Ready-made queries over a folder of clinical tables.

Each function takes a session and the folder holding ``<table>.parquet`` files and
returns a DataFrame. Queries that use code sets resolve these and check their size at once. The parameters of the
standard request are fixed in :data:`REQUEST`. Queries that must write (stages,
extracts, streams, quarantine) write under the session's shared work folder.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import dates
from cohortlens.functions.text import contains_ignore_case, norm_text, text_equals, text_in
from cohortlens.operators import (
    analysis, anonymity, codesets, cohort as cohort_ops, episodes, extracts, links, matching, privacy, risk)
from cohortlens.operators.relational import (
    dedupe_rows, keys_fit_broadcast, null_column, on_or_after_first, project_star as star_join, restrict,
    small_side, union_distinct, union_positional, with_parameter)
from cohortlens.plans.config import StudyConfig
from cohortlens.plans.study import (
    CodeSets, StudyStopped, quarantine_birth_dates, quarantine_unresolved_codes, release_study,
    resolve_study_codes, run_study, tag_diagnoses)
from cohortlens.session import (
    ensure_shuffle_partitions, ensure_skew_handling, new_run_dir, shared_work_dir)
from cohortlens.sources import sinks, tables as src
from cohortlens.sources.schemas import CLINICAL_TABLES, LINKAGE_SCHEMAS

# Parameters of the standard request.
REQUEST = StudyConfig(care_site="SITE_A", as_of=dt.date(2026, 7, 1), min_age=18,
                      relapse_keyword="relapse")
MASK_SECRET = "k0"
ZIP_DIGITS = 3
LONGEST_BREAK = 30     # days between treatments of one episode
LEAST_ALIKE = 5        # members who share a released profile
CODED_EVENTS = ("condition_occurrence", "drug_exposure", "measurement", "procedure_occurrence", "observation")
PROCEDURE_CUT = dt.date(2020, 1, 1)


class _Request:
    """Inputs of one query call: tables read once, code sets and the cohort stored once.

    Both are computed anew for each call, so a replaced table is always seen. Shuffles are
    sized by the tables that the query reads.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        ensure_skew_handling(spark)
        self.spark, self.root = spark, root
        self._tables: dict[str, DataFrame] = {}
        self._codes: CodeSets | None = None
        self._cohort: DataFrame | None = None
        self._small: bool | None = None

    def t(self, name: str) -> DataFrame:
        if name not in self._tables:
            path = src.table_path(self.root, name)
            self._tables[name] = (src.load_code_list(self.spark, path) if name == "code_list"
                                  else src.scan_clinical_table(self.spark, self.root, name))
            ensure_shuffle_partitions(self.spark, list(self._tables.values()))
        return self._tables[name]

    def tables(self, *names: str) -> dict[str, DataFrame]:
        return {n: self.t(n) for n in names}

    @property
    def codes(self) -> CodeSets:
        if self._codes is None:
            self._codes = resolve_study_codes(self.tables("concept", "code_list"), REQUEST)
        return self._codes

    @property
    def cohort(self) -> DataFrame:
        if self._cohort is None:
            shared_work_dir(self.spark)
            self._cohort = cohort_ops.cohort_adult_diagnosis(
                self.t("condition_occurrence"), self.t("person"), self.codes.index,
                REQUEST.as_of, REQUEST.min_age, REQUEST.on_bad_birth, self.codes.broadcast).checkpoint()
        return self._cohort

    @property
    def small(self) -> bool:
        """Whether persons, visits and dates taken from the cohort may be broadcast."""
        if self._small is None:
            self._small = keys_fit_broadcast(self.cohort.count(), REQUEST.max_broadcast_rows,
                                             REQUEST.max_broadcast_bytes)
        return self._small


def _person_dates(r: _Request) -> DataFrame:
    p = r.t("person")
    return p.select("person_id", dates.birth_date(
        F.col("year_of_birth"), F.col("month_of_birth"), F.col("day_of_birth")).alias("birth"))


# --- scans ---------------------------------------------------------------------------

def scan_clinical_table(spark: SparkSession, root: str) -> DataFrame:
    """The condition table read with its declared columns checked and put first."""
    return src.scan_clinical_table(spark, root, "condition_occurrence")


def scan_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Concepts of the vocabularies the diagnosis rules search."""
    vocabularies = sorted({v for vs in REQUEST.diagnosis_rules.values() for v in vs})
    return src.scan_vocabulary(src.scan_clinical_table(spark, root, "concept"), vocabularies)


# --- code sets ---------------------------------------------------------------------

def codes_index_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """Index-diagnosis codes (list A) resolved by the diagnosis rules."""
    r = _Request(spark, root)
    return r.codes.index


def codes_cancer(spark: SparkSession, root: str) -> DataFrame:
    """Cancer codes (list C) resolved by the diagnosis rules."""
    r = _Request(spark, root)
    return r.codes.cancer


def codes_complication(spark: SparkSession, root: str) -> DataFrame:
    """Complication codes (list D) resolved by the diagnosis rules."""
    r = _Request(spark, root)
    return r.codes.complication


def codes_lab(spark: SparkSession, root: str) -> DataFrame:
    """Lab codes (list E) resolved by the lab rules."""
    r = _Request(spark, root)
    return r.codes.lab


def codes_treatment(spark: SparkSession, root: str) -> DataFrame:
    """Treatment codes (list B) resolved by the treatment rules, revenue codes passed through."""
    r = _Request(spark, root)
    return r.codes.treatment


def codes_visit_type(spark: SparkSession, root: str) -> DataFrame:
    """Visit concepts coded as inpatient, outpatient, emergency or emergency-to-inpatient."""
    r = _Request(spark, root)
    return codesets.visit_type_codes(r.t("concept"), REQUEST.visit_codes,
                                     REQUEST.visit_domain)


def unresolved_codes(spark: SparkSession, root: str) -> DataFrame:
    """Listed codes that resolve to no concept, written to a quarantine folder."""
    r = _Request(spark, root)
    return quarantine_unresolved_codes(r.codes, r.t("code_list"), REQUEST,
                                       new_run_dir(spark, "quarantine"))


def validate_birth_dates(spark: SparkSession, root: str) -> DataFrame:
    """Persons whose birth parts form no date, written to a quarantine folder."""
    r = _Request(spark, root)
    return quarantine_birth_dates(r.t("person"), new_run_dir(spark, "quarantine"))


# --- cohort and extracts -----------------------------------------------------------

def cohort_adult_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """Listed index diagnoses of patients who are adults on the reference date."""
    r = _Request(spark, root)
    return r.cohort


def extract_relapses(spark: SparkSession, root: str) -> DataFrame:
    """Cohort members' index diagnoses whose list description mentions relapse."""
    r = _Request(spark, root)
    return extracts.extract_relapses(r.t("condition_occurrence"),
                                     r.cohort, r.codes.index,
                                     REQUEST.relapse_keyword, r.codes.broadcast, r.small)


def extract_comorbidities(spark: SparkSession, root: str) -> DataFrame:
    """Every condition of every cohort member, once per cohort row of that member."""
    r = _Request(spark, root)
    return extracts.extract_comorbidities(r.t("condition_occurrence"), r.cohort, r.small)


def extract_cancers(spark: SparkSession, root: str) -> DataFrame:
    """Cohort members' diagnoses from the cancer code set, at any date."""
    r = _Request(spark, root)
    return extracts.extract_code_set_diagnoses(r.t("condition_occurrence"),
                                               r.cohort, r.codes.cancer, r.codes.broadcast, r.small)


def extract_complications(spark: SparkSession, root: str) -> DataFrame:
    """Cohort members' diagnoses from the complication code set, at any date."""
    r = _Request(spark, root)
    return extracts.extract_code_set_diagnoses(
        r.t("condition_occurrence"), r.cohort,
        r.codes.complication, r.codes.broadcast, r.small)


def extract_deaths(spark: SparkSession, root: str) -> DataFrame:
    """Distinct death dates of cohort members."""
    r = _Request(spark, root)
    return extracts.extract_deaths(r.t("death"), r.cohort, r.small)


def extract_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Demographics, zip and every payer period of each cohort member."""
    r = _Request(spark, root)
    return extracts.extract_demographics(
        r.t("person"), r.t("payer_plan_period"),
        r.t("address"), r.cohort, r.small)


def extract_visits(spark: SparkSession, root: str) -> DataFrame:
    """Index visits of an accepted type, stamped with the site label."""
    r = _Request(spark, root)
    return extracts.extract_visits(r.t("visit_occurrence"), r.cohort,
                                   r.codes.visit_types, REQUEST.care_site,
                                   broadcast=r.codes.broadcast, small_cohort=r.small)


def extract_visits_by_person(spark: SparkSession, root: str) -> DataFrame:
    """All visits of an accepted type of cohort members, not only index visits."""
    r = _Request(spark, root)
    return extracts.extract_visits(r.t("visit_occurrence"), r.cohort,
                                   r.codes.visit_types, REQUEST.care_site,
                                   by="person", broadcast=r.codes.broadcast, small_cohort=r.small)


def extract_medications(spark: SparkSession, root: str) -> DataFrame:
    """Every medication record on a visit of the visits extract."""
    r = _Request(spark, root)
    visits = extracts.extract_visits(r.t("visit_occurrence"), r.cohort, r.codes.visit_types,
                                     REQUEST.care_site, broadcast=r.codes.broadcast, small_cohort=r.small)
    # A visit id may come with several rows, but never with more ids than the cohort has.
    return extracts.extract_medications(r.t("drug_exposure"), visits, r.small)


def extract_labs(spark: SparkSession, root: str) -> DataFrame:
    """Listed lab results recorded on an index visit of any type."""
    r = _Request(spark, root)
    return extracts.extract_labs(r.t("measurement"), r.cohort,
                                 r.codes.lab, r.codes.broadcast, r.small)


def _treatments(r: _Request, kind: str, table: str, distinct: bool = True) -> DataFrame:
    return extracts.extract_treatments(r.t(table), kind, r.cohort, r.codes.treatment,
                                       distinct, r.codes.broadcast, r.small)


def treatments_procedure(spark: SparkSession, root: str) -> DataFrame:
    """Listed procedures of cohort members on or after their earliest index date."""
    r = _Request(spark, root)
    return _treatments(r, "procedure", "procedure_occurrence")


def treatments_observation(spark: SparkSession, root: str) -> DataFrame:
    """Listed observations of cohort members on or after their earliest index date."""
    r = _Request(spark, root)
    return _treatments(r, "observation", "observation")


def treatments_drug(spark: SparkSession, root: str) -> DataFrame:
    """Listed drugs of cohort members on or after their earliest index date."""
    r = _Request(spark, root)
    return _treatments(r, "drug", "drug_exposure")


def _all_treatments(r: _Request) -> DataFrame:
    return extracts.treatments_combined(
        _treatments(r, "procedure", "procedure_occurrence", False),
        _treatments(r, "observation", "observation", False),
        _treatments(r, "drug", "drug_exposure", False))


def treatments_combined(spark: SparkSession, root: str) -> DataFrame:
    """One treatment history from procedures, observations and drugs."""
    return _all_treatments(_Request(spark, root))


def comorbidities_at_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-index conditions active on each member's first index date."""
    r = _Request(spark, root)
    return extracts.comorbidities_at_diagnosis(r.t("condition_occurrence"),
                                               r.cohort, r.codes.index, r.codes.broadcast, r.small)


def cohort_attrition(spark: SparkSession, root: str) -> DataFrame:
    """Persons and diagnosis rows kept at each step of building the cohort."""
    r = _Request(spark, root)
    return cohort_ops.cohort_attrition(r.t("condition_occurrence"), r.t("person"),
                                       r.codes.index, r.cohort, REQUEST.as_of, REQUEST.min_age,
                                       r.codes.broadcast)


def _prior_cancers(r: _Request) -> DataFrame:
    cancers = extracts.extract_code_set_diagnoses(
        r.t("condition_occurrence"), r.cohort, r.codes.cancer, r.codes.broadcast, r.small)
    return extracts.before_first_index(cancers, r.cohort, r.small)


def cancers_before_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """Cancer diagnoses of members dated strictly before their first index date."""
    return _prior_cancers(_Request(spark, root))


# --- analysis of the request -----------------------------------------------------------

def patient_summary(spark: SparkSession, root: str) -> DataFrame:
    """First dates, age and flags of each cohort member, from the extracts."""
    r = _Request(spark, root)
    coded = tag_diagnoses(r.t("condition_occurrence"), r.codes, REQUEST).checkpoint()

    def of_set(tag: str) -> DataFrame:
        return restrict(coded.where(F.col("code_set") == tag), r.cohort, "person_id", broadcast=r.small)

    return analysis.patient_summary(
        r.t("person"), r.cohort, of_set("relapse").withColumnRenamed("condition_start_date", "relapse_date"),
        _all_treatments(r), extracts.extract_deaths(r.t("death"), r.cohort, r.small),
        extracts.before_first_index(of_set("cancer"), r.cohort, r.small), of_set("complication"), r.small)


def _followed(r: _Request) -> DataFrame:
    return analysis.follow_up(r.cohort, r.t("death"), r.t("visit_occurrence"), r.small)


def overall_survival(spark: SparkSession, root: str) -> DataFrame:
    """Survival of the cohort from the first diagnosis on, by day."""
    r = _Request(spark, root)
    return analysis.overall_survival(_followed(r))


def labs_at_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """Each member's results of each listed lab closest to the first diagnosis."""
    r = _Request(spark, root)
    return analysis.labs_at_diagnosis(r.t("measurement"), r.cohort, r.codes.lab, r.codes.broadcast,
                                      r.small)


def relative_timeline(spark: SparkSession, root: str) -> DataFrame:
    """All records of cohort members by pseudonym and days since the first diagnosis."""
    r = _Request(spark, root)
    return analysis.relative_timeline(r.tables(*analysis.TIMELINE_EVENTS), r.cohort, MASK_SECRET,
                                      r.small)


def zip_release_check(spark: SparkSession, root: str) -> DataFrame:
    """How many members each number of zip digits in a release would single out."""
    r = _Request(spark, root)
    return analysis.zip_release_check(r.t("person"), r.t("address"), r.cohort, small_cohort=r.small)


def treatment_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Members' listed treatments joined into courses of therapy."""
    r = _Request(spark, root)
    events = {"procedure": r.t("procedure_occurrence"), "observation": r.t("observation"),
              "drug": r.t("drug_exposure")}
    return episodes.treatment_episodes(events, r.cohort, r.codes.treatment, LONGEST_BREAK, r.codes.broadcast, r.small)


def complication_incidence(spark: SparkSession, root: str) -> DataFrame:
    """How often each listed complication newly arises in members after diagnosis."""
    r = _Request(spark, root)
    return analysis.complication_incidence(_followed(r), r.t("condition_occurrence"), r.codes.complication,
                                           r.codes.broadcast, r.small)


def k_anonymous_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Members' demographics as released so that each looks like several others.

    Members who can't be released are listed by id in a folder of their own.
    """
    r = _Request(spark, root)
    members = anonymity.k_anonymous_demographics(
        r.t("person"), r.t("address"), r.cohort, LEAST_ALIKE, r.small).checkpoint()
    out = new_run_dir(spark, "k-anonymous")
    released = privacy.mask_ids(members.where("released").drop("released"), {"person_id": "person"}, MASK_SECRET,
                                rename={"person_id": "person_key"})
    sinks.write_verified(members.where("not released").select("person_id"), f"{out}/withheld", "withheld")
    sinks.write_verified(released, f"{out}/released", "released")
    return spark.read.parquet(f"{out}/released")


def _matched(r: _Request) -> DataFrame:
    return matching.matched_controls(r.t("person"), r.cohort, REQUEST.as_of, REQUEST.min_age)


def matched_controls(spark: SparkSession, root: str) -> DataFrame:
    """For each member a patient without the diagnosis, of the same sex and nearest in age."""
    return _matched(_Request(spark, root))


def compare_before_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """What was recorded more often before diagnosis in members than in their controls."""
    r = _Request(spark, root)
    return matching.compare_before_diagnosis(_matched(r), r.cohort, r.tables(*CODED_EVENTS), r.small)


def relapse_risk(spark: SparkSession, root: str) -> DataFrame:
    """Each member's risk of a relapse record within a year, from what was known at diagnosis."""
    r = _Request(spark, root)
    relapses = extracts.extract_relapses(r.t("condition_occurrence"), r.cohort, r.codes.index,
                                         REQUEST.relapse_keyword, r.codes.broadcast, r.small)
    return risk.relapse_risk(r.t("person"), r.cohort, relapses, r.tables(*CODED_EVENTS, "visit_occurrence"),
                             REQUEST.as_of, r.small)


def missed_diagnoses(spark: SparkSession, root: str) -> DataFrame:
    """Adults' index diagnoses that the request overlooks for a misspelt code or a missing link."""
    r = _Request(spark, root)
    return cohort_ops.missed_diagnoses(
        r.t("condition_occurrence"), r.t("person"), r.t("concept"),
        r.t("code_list").where(F.col("list_id") == REQUEST.list_ids["index"]), REQUEST.diagnosis_rules,
        r.codes.index, r.cohort, REQUEST.as_of, REQUEST.min_age, r.small)


# --- whole request ------------------------------------------------------------------

def _study_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return src.read_tables(spark, root, CLINICAL_TABLES)


def run_study_query(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole request into a fresh folder; one row per extract with its row count."""
    return run_study(spark, _study_tables(spark, root), REQUEST, new_run_dir(spark, "study"))


def study_rerun_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Stop a run after its fifth extract, start it again, and report the finished run."""
    tables = _study_tables(spark, root)
    out = new_run_dir(spark, "study")
    done: list[str] = []

    def stop_after_five(name: str) -> None:
        done.append(name)
        if len(done) == 5:
            raise StudyStopped(name)

    try:
        run_study(spark, tables, REQUEST, out, on_written=stop_after_five)
    except StudyStopped:
        pass
    return run_study(spark, tables, REQUEST, out)


def deidentified_release(spark: SparkSession, root: str) -> DataFrame:
    """Run the request, then write a release with pseudonymised ids and short zips."""
    raw = new_run_dir(spark, "study")
    run_study(spark, _study_tables(spark, root), REQUEST, raw)
    return release_study(spark, raw, new_run_dir(spark, "release"), MASK_SECRET, ZIP_DIGITS)


def ingest_clinical_tables(spark: SparkSession, root: str) -> DataFrame:
    """Read and type-check every input table; one row per table with its row count."""
    return src.ingest_report(_study_tables(spark, root))


def export_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Compute the twelve extracts and write each to its own checked folder."""
    return run_study(spark, _study_tables(spark, root), REQUEST, new_run_dir(spark, "export"),
                     resume=False)


def materialize_stage(spark: SparkSession, root: str) -> DataFrame:
    """Store the cohort as a stage table twice over the same path; return the stored rows."""
    r = _Request(spark, root)
    path = f"{new_run_dir(spark, 'stage')}/cohort"
    sinks.materialize_stage(r.cohort, path)
    return sinks.materialize_stage(r.cohort, path)


def mask_ids(spark: SparkSession, root: str) -> DataFrame:
    """Cohort rows with person and visit ids replaced by keyed pseudonyms."""
    r = _Request(spark, root)
    return privacy.mask_ids(r.cohort,
                            {"person_id": "person", "visit_occurrence_id": "visit"},
                            MASK_SECRET,
                            rename={"person_id": "person_key",
                                    "visit_occurrence_id": "visit_key"})


def generalize_zip(spark: SparkSession, root: str) -> DataFrame:
    """The demographics extract with zips cut to three characters."""
    return privacy.generalize_zip(extract_demographics(spark, root), "zip", ZIP_DIGITS)


# --- relational building blocks over the clinical tables -----------------------------

def dedupe_rows_query(spark: SparkSession, root: str) -> DataFrame:
    """Death records without repeats, grouped on exactly the output columns."""
    r = _Request(spark, root)
    return dedupe_rows(r.t("death"), ["person_id", "death_date"])


def dedupe_hidden_key(spark: SparkSession, root: str) -> DataFrame:
    """Cancer diagnoses of all persons, grouped with the concept code as a hidden key."""
    r = _Request(spark, root)
    return extracts.extract_code_set_diagnoses(r.t("condition_occurrence"), None,
                                               r.codes.cancer)


def union_distinct_query(spark: SparkSession, root: str) -> DataFrame:
    """Persons with a death record or a payer period, each once."""
    r = _Request(spark, root)
    return union_distinct(r.t("death").select("person_id"),
                          r.t("payer_plan_period").select("person_id"))


def union_many_padded(spark: SparkSession, root: str) -> DataFrame:
    """The treatment code set: codes found by five rules, and revenue codes padded with NULLs."""
    r = _Request(spark, root)
    listed, treatment = r.t("code_list"), REQUEST.list_ids["treatment"]
    found = codesets.resolve_codes(r.t("concept"), listed, {treatment: REQUEST.treatment_rules})
    return codesets.treatment_code_set(found, listed, treatment, REQUEST.pass_through_type)


def union_positional_query(spark: SparkSession, root: str) -> DataFrame:
    """Procedure, observation and drug (id, date) pairs stacked by position."""
    r = _Request(spark, root)
    return union_positional(
        r.t("procedure_occurrence").select("procedure_occurrence_id", "procedure_date"),
        r.t("observation").select("observation_id", "observation_date"),
        r.t("drug_exposure").select("drug_exposure_id", "drug_exposure_start_date"))


def project_alias(spark: SparkSession, root: str) -> DataFrame:
    """Condition columns picked and renamed."""
    r = _Request(spark, root)
    return r.t("condition_occurrence").select(
        "person_id", F.col("condition_start_date").alias("start_date"),
        F.col("condition_source_value").alias("source_value"))


def project_star(spark: SparkSession, root: str) -> DataFrame:
    """Conditions joined to their visits, keeping only the condition columns."""
    r = _Request(spark, root)
    conditions = r.t("condition_occurrence")
    return star_join(conditions, r.t("visit_occurrence"), "visit_occurrence_id")


def project_parameter(spark: SparkSession, root: str) -> DataFrame:
    """Visits stamped with the run's site label."""
    r = _Request(spark, root)
    visits = r.t("visit_occurrence").select("visit_occurrence_id", "care_site_id")
    return with_parameter(visits, "care_site_id", REQUEST.care_site)


def project_null_pad(spark: SparkSession, root: str) -> DataFrame:
    """Observations with a typed NULL quantity."""
    r = _Request(spark, root)
    return r.t("observation").select("observation_id", "person_id",
                                                 null_column("quantity", "double"))


def filter_equals(spark: SparkSession, root: str) -> DataFrame:
    """Concepts in the visit domain, ignoring case and trailing spaces."""
    r = _Request(spark, root)
    return (r.t("concept").where(text_equals(F.col("domain_id"), "visit"))
            .select("concept_id", "domain_id"))


def filter_in_list(spark: SparkSession, root: str) -> DataFrame:
    """Concepts of the ICD10 and ICD10CM vocabularies."""
    r = _Request(spark, root)
    return (src.scan_vocabulary(r.t("concept"), ["ICD10", "ICD10CM"])
            .select("concept_id", "vocabulary_id", "concept_code"))


def filter_conjunction(spark: SparkSession, root: str) -> DataFrame:
    """List A rows that are ICD-10 codes."""
    r = _Request(spark, root)
    cl = r.t("code_list")
    return cl.where((F.col("list_id") == F.lit("A")) & text_equals(F.col("code_type"), "ICD-10"))


def filter_like(spark: SparkSession, root: str) -> DataFrame:
    """Code-list rows whose description contains the relapse keyword."""
    r = _Request(spark, root)
    cl = r.t("code_list")
    return cl.where(contains_ignore_case(F.col("code_description"), REQUEST.relapse_keyword))


def filter_at_least(spark: SparkSession, root: str) -> DataFrame:
    """Procedures dated on or after the cut date."""
    r = _Request(spark, root)
    p = r.t("procedure_occurrence")
    return (p.where(F.col("procedure_date") >= F.lit(PROCEDURE_CUT))
            .select("procedure_occurrence_id", "procedure_date"))


def join_inner_multiway(spark: SparkSession, root: str) -> DataFrame:
    """Conditions chained to the index code set and to persons."""
    r = _Request(spark, root)
    codes = r.codes.index.select(
        F.col("concept_id").alias("condition_source_concept_id"), "concept_code")
    conditions = r.t("condition_occurrence")
    person = r.t("person").select("person_id", "year_of_birth")
    return (conditions.join(small_side(codes, r.codes.broadcast), "condition_source_concept_id")
            .join(person, "person_id")
            .select("condition_occurrence_id", "concept_code", "year_of_birth"))


def join_code_with_predicate(spark: SparkSession, root: str) -> DataFrame:
    """Listed ICD-10 codes joined to ICD10/ICD10CM concepts, with the tests in the join."""
    r = _Request(spark, root)
    cl, concept = r.t("code_list"), r.t("concept")
    cond = ((norm_text(cl["code"]) == norm_text(concept["concept_code"]))
            & text_equals(cl["code_type"], "ICD-10")
            & text_in(concept["vocabulary_id"], ["ICD10", "ICD10CM"]))
    return cl.join(concept, cond, "inner").select(concept["concept_id"], cl["code"],
                                                 cl["code_description"])


def join_code_set_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Lab rows whose source concept is listed, with the listing's code and description."""
    r = _Request(spark, root)
    codes = r.codes.lab.select(
        F.col("concept_id").alias("measurement_source_concept_id"), "concept_code",
        "code_description")
    m = r.t("measurement")
    return (m.join(small_side(codes, r.codes.broadcast), "measurement_source_concept_id")
            .select("measurement_id", "concept_code", "code_description"))


def join_many_to_many(spark: SparkSession, root: str) -> DataFrame:
    """Each cohort row paired with each death record of the same person."""
    r = _Request(spark, root)
    cohort = r.cohort.select("person_id", "condition_start_date")
    death = r.t("death").select("person_id", "death_date")
    return cohort.join(death, "person_id", "inner")


def join_left_outer(spark: SparkSession, root: str) -> DataFrame:
    """Each person's zip, keeping persons without an address."""
    r = _Request(spark, root)
    person = r.t("person").select("person_id", "location_id")
    zips = r.t("address").select("location_id", "zip")
    return person.join(zips, "location_id", "left").select("person_id", "zip")


def join_semi_in_subquery(spark: SparkSession, root: str) -> DataFrame:
    """Visits whose type is an accepted visit concept."""
    r = _Request(spark, root)
    types = codesets.visit_type_codes(r.t("concept"), REQUEST.visit_codes, REQUEST.visit_domain)
    types = types.select(F.col("concept_id").alias("visit_concept_id"))
    return (r.t("visit_occurrence").join(types, "visit_concept_id", "left_semi")
            .select("visit_occurrence_id", "visit_concept_id"))


def join_semi_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Drug records of cohort persons, each record once."""
    r = _Request(spark, root)
    drugs = r.t("drug_exposure")
    return (restrict(drugs, cohort_ops.cohort_persons(r.cohort), "person_id", broadcast=r.small)
            .select("drug_exposure_id", "person_id", "drug_exposure_start_date").distinct())


def join_on_or_after(spark: SparkSession, root: str) -> DataFrame:
    """Procedures of cohort persons on or after any of their index dates."""
    r = _Request(spark, root)
    p = r.t("procedure_occurrence").select(
        "procedure_occurrence_id", "person_id", "procedure_date")
    first = cohort_ops.first_index_dates(r.cohort)
    return on_or_after_first(p, first, "procedure_date", r.small).distinct()


# --- scalar functions, one row per person --------------------------------------------

def fn_concat_skip_null(spark: SparkSession, root: str) -> DataFrame:
    """Birth parts joined with '-', a NULL part read as empty."""
    r = _Request(spark, root)
    p = r.t("person")
    return p.select("person_id", dates.birth_text_skip_null(
        F.col("year_of_birth"), F.col("month_of_birth"), F.col("day_of_birth")).alias("birth_text"))


def fn_concat_strict(spark: SparkSession, root: str) -> DataFrame:
    """Birth month prefixed with '0', NULL propagating."""
    r = _Request(spark, root)
    p = r.t("person")
    return p.select("person_id", dates.zero_prefixed(F.col("month_of_birth")).alias("month_text"))


def fn_right_zero_pad(spark: SparkSession, root: str) -> DataFrame:
    """Two-digit birth month from the last two characters of the zero-prefixed month."""
    r = _Request(spark, root)
    p = r.t("person")
    return p.select("person_id", dates.two_digit(F.col("month_of_birth")).alias("month2"))


def fn_cast_string(spark: SparkSession, root: str) -> DataFrame:
    """Birth year as text."""
    r = _Request(spark, root)
    p = r.t("person")
    return p.select("person_id", F.col("year_of_birth").cast("string").alias("year_text"))


def fn_cast_datetime(spark: SparkSession, root: str) -> DataFrame:
    """Midnight of the birth date, without time zone."""
    r = _Request(spark, root)
    return _person_dates(r).select(
        "person_id", F.col("birth").cast("timestamp_ntz").alias("birth_ts"))


def fn_datediff_days(spark: SparkSession, root: str) -> DataFrame:
    """Days from the birth date to the reference date."""
    r = _Request(spark, root)
    return _person_dates(r).select(
        "person_id", dates.days_until(F.col("birth"), REQUEST.as_of).alias("days"))


def fn_decimal_divide(spark: SparkSession, root: str) -> DataFrame:
    """Age on the reference date in 365-day years, as decimal(17,6)."""
    r = _Request(spark, root)
    days = dates.days_until(F.col("birth"), REQUEST.as_of)
    return _person_dates(r).select(
        "person_id", dates.years_decimal(days).alias("years"))


def fn_birth_date(spark: SparkSession, root: str) -> DataFrame:
    """The birth date assembled from its three parts."""
    r = _Request(spark, root)
    return _person_dates(r).select("person_id", F.col("birth").alias("birth_date"))


def fn_age_at_least(spark: SparkSession, root: str) -> DataFrame:
    """Whether each person is at least the minimum age on the reference date."""
    r = _Request(spark, root)
    return _person_dates(r).select(
        "person_id", dates.age_at_least(F.col("birth"), REQUEST.as_of, REQUEST.min_age)
        .alias("adult"))


def fn_current_time(spark: SparkSession, root: str) -> DataFrame:
    """Whether each person is an adult on the day of the run.

    A request that leaves its reference date open measures age on the run date, taken
    once when the request starts so every extract agrees even across midnight.
    """
    r = _Request(spark, root)
    today = dataclasses.replace(REQUEST, as_of=None).resolved().as_of
    return _person_dates(r).select(
        "person_id", dates.as_of_literal(today).alias("run_date"),
        dates.age_at_least(F.col("birth"), today, REQUEST.min_age).alias("adult"))



def link_external_attribute(spark: SparkSession, root: str) -> DataFrame:
    """Cohort persons' zips from an outside patient source, through an id crosswalk."""
    outside, crosswalk = (src.conform(spark.read.parquet(src.table_path(root, name)), name, schema)
                          for name, schema in LINKAGE_SCHEMAS.items())
    return privacy.link_external_attribute(outside, crosswalk, _Request(spark, root).cohort)


def audit_links(spark: SparkSession, root: str) -> DataFrame:
    """Rows per table and link column whose link is null or leads to no row.

    A request drops such rows silently, as its joins find no partner for them.
    """
    return links.audit_links({name: src.scan_clinical_table(spark, root, name)
                              for name in CLINICAL_TABLES if name != "code_list"})


def cohort_from_condition_stream(spark: SparkSession, root: str) -> DataFrame:
    """The cohort maintained by reading the condition table as a stream, run to the end."""
    r = _Request(spark, root)
    from cohortlens.streaming.cohort_stream import read_cohort, start_cohort_stream
    work = new_run_dir(spark, "stream")
    # A stream takes a table stored as one file only through a glob; this one matches a
    # folder of part files as well.
    source = src.table_path(root, "condition_occurrence")
    query = start_cohort_stream(
        spark, f"{source[:-1]}[{source[-1]}]", r.t("person"), r.codes.index, REQUEST.as_of,
        REQUEST.min_age, f"{work}/cohort", f"{work}/checkpoint",
        adults_dir=f"{work}/adults")
    query.awaitTermination()
    return read_cohort(spark, f"{work}/cohort")


__all__ = [name for name in dir() if not name.startswith("_")]
